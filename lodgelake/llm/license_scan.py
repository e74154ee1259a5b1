"""Find licence notices in texts with one suffix automaton over all licence templates.

The templates' words form a generalised suffix automaton. A text streams
through it word by word, which gives its matching statistics: at every word,
the longest run ending there that occurs in some template. Long runs are then
chained, in template order, into the spans of the template that the text covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# Phrases that name a licence; every place where their words follow each other counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening notices of common public licences, each under the label it proves.
NOTICES = {
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                "sublicense, and/or sell copies of the Software",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                  "in compliance with the License. You may obtain a copy of the License at",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation, either version 3 of the "
                  "License, or (at your option) any later version.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met: Redistributions of source code must retain the above copyright "
           "notice, this list of conditions and the following disclaimer.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
               "MPL was not distributed with this file, You can obtain one at",
    "cc-by-notice": "This work is licensed under the Creative Commons Attribution 4.0 International License.",
}

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, spans array<struct<label:string,first_word:long,end_word:long,covered:double>>")


def words_of(text: str | None) -> list[bytes]:
    """Words of digits, letters and non-ASCII characters, A to Z in lower case."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


@dataclass
class State:
    length: int
    link: int
    next: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # template -> where its first occurrence ends
    phrases: list[int] = field(default_factory=list)


class TemplateAutomaton:
    """A generalised suffix automaton over word sequences; phrases first, then notices."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.labels = [*phrases.values(), *notices]
        self.n_phrases = len(phrases)
        templates = [words_of(t) for t in (*phrases, *notices.values())]
        self.lengths = [len(t) for t in templates]
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for t in templates for w in t))}
        self.states = [State(0, -1)]
        for number, template in enumerate(templates):
            last = 0
            for end, word in enumerate(template, 1):
                last = self._extend(last, self.vocabulary[word])
                self.states[last].ends.setdefault(number, end)
        by_length = sorted(range(1, len(self.states)), key=lambda s: self.states[s].length)
        for s in reversed(by_length):
            for number, end in self.states[s].ends.items():
                up = self.states[self.states[s].link].ends
                up[number] = min(up.get(number, end), end)
        for number in range(self.n_phrases):
            state = 0
            for word in templates[number]:
                state = self.states[state].next[self.vocabulary[word]]
            self.states[state].phrases.append(number)
        for s in by_length:
            self.states[s].phrases = self.states[s].phrases + self.states[self.states[s].link].phrases

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        known = states[last].next.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is None:
            new = len(states)
            states.append(State(states[last].length + 1, 0))
            at = last
            while at >= 0 and word not in states[at].next:
                states[at].next[word] = new
                at = states[at].link
            if at >= 0:
                states[new].link = self._state_of_length(at, word)
            return new
        return self._state_of_length(last, word)

    def _state_of_length(self, at: int, word: int) -> int:
        """The state after `word` from `at` whose longest run is one longer than `at`'s, split off if needed."""
        states = self.states
        target = states[at].next[word]
        if states[target].length == states[at].length + 1:
            return target
        copy = len(states)
        states.append(State(states[at].length + 1, states[target].link, dict(states[target].next)))
        states[target].link = copy
        while at >= 0 and states[at].next.get(word) == target:
            states[at].next[word] = copy
            at = states[at].link
        return copy

    def matching_statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(place, state, length) for each word that ends a run found in a template."""
        states, state, length = self.states, 0, 0
        for place, word in enumerate(map(self.vocabulary.get, words)):
            if word is None:
                state = length = 0
                continue
            while state and word not in states[state].next:
                state = states[state].link
                length = states[state].length
            if word in states[state].next:
                state, length = states[state].next[word], length + 1
                yield place, state, length

    def scan(self, words: list[bytes], min_run: int, max_gap: int, min_covered: float) -> tuple[list, list]:
        """Phrase places as (start, label), and covered notices as (label, first word, end word, share)."""
        found, runs, open_run = [], [], None
        for place, state, length in self.matching_statistics(words):
            for p in self.states[state].phrases:
                if self.lengths[p] <= length:
                    found.append((place + 1 - self.lengths[p], self.labels[p]))
            if open_run and (place != open_run[0] + 1 or length <= open_run[2]):
                runs.append(open_run)
            open_run = (place, state, length)
        runs += [open_run] if open_run else []
        return found, self._chain([r for r in runs if r[2] >= min_run], max_gap, min_covered)

    def _chain(self, runs: list[tuple[int, int, int]], max_gap: int, min_covered: float) -> list:
        chains: dict[int, list] = {}  # template -> [first word, end word, end in the template, words covered]
        best: dict[int, tuple] = {}
        for place, state, length in runs:
            for number, end in self.states[state].ends.items():
                if number < self.n_phrases:
                    continue
                start, chain = place + 1 - length, chains.get(number)
                if chain and end > chain[2] and start - chain[1] <= max_gap:
                    chain[3] += min(length, end - chain[2], place + 1 - chain[1])
                    chain[1:3] = place + 1, end
                else:
                    chain = chains[number] = [start, place + 1, end, length]
                share = chain[3] / self.lengths[number]
                if share >= min_covered and share > best.get(number, (0, 0, 0.0))[2]:
                    best[number] = (chain[0], chain[1], share)
        return [(self.labels[n], a, b, c) for n, (a, b, c) in sorted(best.items())]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES, min_run: int = 5, max_gap: int = 12,
                  min_covered: float = 0.5) -> DataFrame:
    """One row per document with its licence phrases, covered notices and labels.

    `spans` has each notice of which the text covers at least `min_covered`, in
    runs of at least `min_run` words that stand at most `max_gap` words apart;
    `score` is the largest share of a phrase or notice found, 0 without any.
    NULL and empty texts have no words, NULL positions and empty labels;
    repeated rows and NULL ids keep a row each. Other columns are not read.
    Texts are scanned where they are read: nothing is shuffled.
    """
    def scan(batches):
        automaton = TemplateAutomaton(phrases, notices)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = words_of(text.as_py())
                found, spans = automaton.scan(words, min_run, max_gap, min_covered)
                places, base = [p for p, _ in found], {label for _, label in found}
                rows.append({
                    "doc_id": doc_id, "n_words": len(words), "n_base": len(found),
                    "first_word": min(places, default=None), "last_word": max(places, default=None),
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {s[0] for s in spans})),
                    "score": 1.0 if found else min(1.0, max((s[3] for s in spans), default=0.0)),
                    "spans": [dict(zip(("label", "first_word", "end_word", "covered"), s, strict=True)) for s in spans],
                })
            yield pa.RecordBatch.from_pylist(rows, ARROW)

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(scan, SCHEMA)


ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()),
                                  ("covered", pa.float64())]))),
])


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
