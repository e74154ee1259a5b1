"""A small gated recurrent language model in NumPy, with a softmax factored by word classes.

The model reads symbols. The most frequent words have a symbol each; all other
words share one for each of their classes. The next word's probability is that
of its class times that of the word within its class. For a frequent word the
network gives both; within the other classes words keep their share of the
counts, which the caller adds.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from heapq import heapify, heapreplace

import numpy as np

STREAMS = 256
WINDOW = 16
HIDDEN = 24


class Layout:
    """Which symbols belong to which class: the first classes share out the words, each later one is a symbol of its own."""

    def __init__(self, starts: np.ndarray, n_symbols: int):
        """`starts`: the first word of each class of words, and the end of the last."""
        words, alone = np.diff(starts), n_symbols - int(starts[-1])
        self.starts = starts
        self.classes = np.r_[np.repeat(np.arange(len(words)), words), len(words) + np.arange(alone)]
        self.n_classes = len(words) + alone


@dataclass
class Weights:
    inputs: np.ndarray  # symbol x (update, reset, new) gates
    state: np.ndarray  # hidden x the same gates
    classes: np.ndarray  # (hidden + 1) x class; the last row holds the biases
    words: np.ndarray  # word x (hidden + 1)

    def each(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def combined(self, other: Weights, share: float) -> Weights:
        """`share` of these weights and the rest of the other's."""
        return Weights(*(a * np.float32(share) + b * np.float32(1 - share) for a, b in zip(self.each(), other.each(), strict=True)))


def first_weights(layout: Layout, counts: np.ndarray, hidden: int = HIDDEN) -> Weights:
    """Weights with which every symbol is as likely as `counts` say, whatever came before."""
    random = np.random.default_rng(0)
    shares = np.maximum(counts, 0.5)
    by_class = np.bincount(layout.classes, shares, layout.n_classes)
    small = lambda *shape: random.standard_normal(shape, np.float32) * np.float32(hidden**-0.5)
    classes, words = np.zeros((hidden + 1, layout.n_classes), np.float32), np.zeros((int(layout.starts[-1]), hidden + 1), np.float32)
    classes[-1], words[:, -1] = np.log(by_class / by_class.sum()), np.log(shares[:len(words)])
    return Weights(small(len(layout.classes), 3 * hidden), small(hidden, 3 * hidden), classes, words)


@dataclass
class Streams:
    """Texts laid end to end in columns that are read in step; the longest column comes first."""

    symbols: np.ndarray  # step x stream, what is read
    targets: np.ndarray  # what comes next, -1 beyond a column's end
    fresh: np.ndarray  # where a text begins and the state starts anew
    lengths: np.ndarray
    places: np.ndarray  # where in the flat table each token lies


def lay_out(tokens: np.ndarray, before: np.ndarray, sizes: np.ndarray, n_streams: int = STREAMS) -> Streams:
    """Deal texts, `sizes` tokens each, to columns of about the same length; `before` is what precedes each token."""
    n_streams = min(n_streams, len(sizes))
    columns, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    filled = [(0, c) for c in range(n_streams)]
    heapify(filled)
    for text in np.argsort(-sizes, kind="stable").tolist():
        offset[text], columns[text] = filled[0]
        heapreplace(filled, (filled[0][0] + int(sizes[text]), filled[0][1]))
    lengths = np.zeros(n_streams, np.int64)
    for length, column in filled:
        lengths[column] = length
    longest_first = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(longest_first)
    rank[longest_first] = np.arange(n_streams)
    starts = np.cumsum(sizes) - sizes
    places = np.arange(len(tokens)) + np.repeat(offset - starts, sizes)
    places = places * n_streams + np.repeat(rank[columns], sizes)
    shape = int(lengths.max()), n_streams
    symbols, targets, fresh = np.zeros(shape, np.int16), np.full(shape, -1, np.int16), np.zeros(shape, bool)
    symbols.ravel()[places], targets.ravel()[places] = before, tokens
    fresh.ravel()[places[starts]] = True
    return Streams(symbols, targets, fresh, lengths[longest_first], places)


def _run(w: Weights, symbols: np.ndarray, fresh: np.ndarray, h: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The states (step x hidden x stream) after each step, from the state h before; `trace` gets what going backwards needs."""
    size = len(h)
    states = np.empty((len(symbols), *h.shape), np.float32)
    gates = np.ascontiguousarray(w.inputs[symbols].transpose(0, 2, 1))
    anew, to_gates = fresh.any(1), np.ascontiguousarray(w.state.T)
    for t in range(len(symbols)):
        if anew[t]:
            h = h * ~fresh[t]
        own = to_gates @ h
        both, new = gates[t, :2 * size], gates[t, 2 * size:]
        both += own[:2 * size]
        both *= np.float32(0.5)
        np.tanh(both, out=both)
        both *= np.float32(0.5)
        both += np.float32(0.5)
        update, reset = both[:size], both[size:]
        new += reset * own[2 * size:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((h, update, reset, new, own[2 * size:]))
        out = np.subtract(h, new, out=states[t])
        out *= update
        out += new
        h = out
    return states


def _softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities, in place of the logits, and the logarithm of what they were divided by."""
    top = logits.max()
    logits -= top
    np.exp(logits, out=logits)
    total = np.maximum(logits @ np.ones((logits.shape[1], 1), np.float32), np.float32(1e-37))
    logits *= 1 / total
    return logits, (top + np.log(total))[:, 0]


def _outputs(w: Weights, layout: Layout, states: np.ndarray, targets: np.ndarray, gradient: Weights | None = None
             ) -> tuple[np.ndarray, np.ndarray | None]:
    """The natural logarithm of each target's probability; with `gradient`, that is filled and the states' own returned."""
    ones = np.concatenate([states, np.ones((len(states), 1), np.float32)], 1)
    rows, classes = np.arange(len(states)), layout.classes[targets]
    logits = ones @ w.classes
    found = logits[rows, classes]
    shares, total = _softmax(logits)
    found -= total
    back = None
    if gradient is not None:
        shares[rows, classes] -= 1
        gradient.classes[:] = ones.T @ shares
        back = shares @ w.classes[:-1].T
    order = np.argsort(classes, kind="stable")
    cuts = np.searchsorted(classes[order], np.arange(len(layout.starts)))
    for k, (first, last) in enumerate(zip(layout.starts[:-1], layout.starts[1:], strict=True)):
        own = order[cuts[k]:cuts[k + 1]]
        if last - first < 2 or not len(own):
            continue
        each, word, read = np.arange(len(own)), targets[own] - first, ones[own]
        logits = read @ w.words[first:last].T
        picked = logits[each, word]
        shares, total = _softmax(logits)
        found[own] += picked - total
        if gradient is not None:
            shares[each, word] -= 1
            gradient.words[first:last] = shares.T @ read
            back[own] += shares @ w.words[first:last, :-1]
    return found, back


def log_probabilities(w: Weights, layout: Layout, streams: Streams, window: int = 4 * WINDOW) -> np.ndarray:
    """For each token the natural logarithm of its symbol's probability; the state is carried through whole texts."""
    found = np.zeros(streams.targets.shape, np.float32)
    h = np.zeros((len(w.state), len(streams.lengths)), np.float32)
    for at in range(0, len(found), window):
        open_ = int((streams.lengths > at).sum())
        part = slice(at, at + window), slice(0, open_)
        states = _run(w, streams.symbols[part], streams.fresh[part], h[:, :open_])
        h, real = states[-1], streams.targets[part] >= 0
        found[part][real] = _outputs(w, layout, states.transpose(0, 2, 1)[real], streams.targets[part][real])[0]
    return found.ravel()[streams.places]


class Learner:
    """Truncated backpropagation through time, with steps that adapt to each weight (Adam)."""

    def __init__(self, weights: Weights, layout: Layout, rate: float = 0.01):
        self.weights, self.layout, self.rate, self.steps = Weights(*(a.copy() for a in weights.each())), layout, rate, 0
        self.mean, self.square, self.gradient = (Weights(*map(np.zeros_like, weights.each())) for _ in range(3))

    def learn(self, streams: Streams, window: int = WINDOW) -> None:
        h = np.zeros((len(self.weights.state), len(streams.lengths)), np.float32)
        for at in range(0, len(streams.targets), window):
            open_ = int((streams.lengths > at).sum())
            part = slice(at, at + window), slice(0, open_)
            h = self._window(streams.symbols[part], streams.targets[part], streams.fresh[part], h[:, :open_])

    def _window(self, symbols: np.ndarray, targets: np.ndarray, fresh: np.ndarray, h: np.ndarray) -> np.ndarray:
        w, g, trace = self.weights, self.gradient, []
        states, size = _run(w, symbols, fresh, h, trace), len(h)
        for a in g.each():
            a[:] = 0
        real = targets >= 0
        to_states = np.zeros((*symbols.shape, size), np.float32)
        to_states[real] = _outputs(w, self.layout, states.transpose(0, 2, 1)[real], targets[real], g)[1]
        to_states = np.ascontiguousarray(to_states.transpose(0, 2, 1))
        to_gates = np.empty((len(symbols), 3 * size, symbols.shape[1]), np.float32)
        to_h = np.zeros_like(h)
        for t in range(len(symbols) - 1, -1, -1):
            before, update, reset, new, own = trace[t]
            to_h += to_states[t]
            to_old = to_h * update
            to_new = to_h - to_old
            gates = to_gates[t]
            np.multiply(to_old * (1 - update), before - new, out=gates[:size])
            to_new *= 1 - new * new
            through = np.multiply(to_new, reset, out=gates[2 * size:])
            np.multiply(through * (1 - reset), own, out=gates[size:2 * size])
            g.state += before @ gates.T
            to_h = w.state @ gates
            to_h += to_old
            gates[2 * size:] = to_new
            if fresh[t].any():
                to_h *= ~fresh[t]
        flat, gates = symbols.ravel(), to_gates.transpose(0, 2, 1).reshape(-1, 3 * size)
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(flat[order]) != 0])
        g.inputs[flat[order[first]]] = np.add.reduceat(gates[order], first)
        self._step(max(1, int(real.sum())))
        return states[-1]

    def _step(self, n_tokens: int) -> None:
        self.steps += 1
        rate = np.float32(self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps))
        for a, g, mean, square in zip(self.weights.each(), self.gradient.each(), self.mean.each(), self.square.each(), strict=True):
            g /= np.float32(n_tokens)
            mean += np.float32(0.1) * (g - mean)
            square += np.float32(0.01) * (g * g - square)
            a -= rate * mean / (np.sqrt(square) + np.float32(1e-6))
