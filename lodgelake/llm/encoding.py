"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

The model's compiled character map rewrites a text by its longest matching
prefix at each place. Recording where every rewritten byte came from lets the
boundaries of the pieces be projected back onto the original text.
"""

from __future__ import annotations

import os
import struct
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"  # stands for a space inside pieces
MARK_BYTES = MARK.encode()


class CharacterMap:
    """The model's normalisation rules: a double-array trie of prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest rule that matches at `at`, and its replacement."""
        if not self.units:
            return None
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, found = offset(self.units[0]), None
        for place in range(at, len(text)):
            node ^= text[place]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[place]:
                break
            unit = self.units[node]
            node ^= offset(unit)
            if unit & 256:
                found = place + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]


class OffsetEncoder:
    """Ids as the library gives them, with the byte range of each piece."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        self.spec = proto.normalizer_spec
        self.rules = CharacterMap(self.spec.precompiled_charsmap)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.sizes = np.array([1 if self.model.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The rewritten text, and for each of its bytes and its end the original byte it starts from.

        Unchanged bytes come from themselves, replaced ones from the start of what their rule matched.
        """
        if not self.rules.units and not self.spec.remove_extra_whitespaces and self.spec.escape_whitespaces:
            return self._mark_spaces(text)
        raw, out, source, at = text.encode(), bytearray(), [], 0
        space = MARK_BYTES if self.spec.escape_whitespaces else b" "
        trim = self.spec.remove_extra_whitespaces
        blank = trim
        while at < len(raw):
            width = 1 if raw[at] < 0x80 else 2 if raw[at] < 0xE0 else 3 if raw[at] < 0xF0 else 4
            rule = self.rules.longest(raw, at)
            width, new = rule or (width, raw[at:at + width])
            for place, byte in enumerate(new):
                if byte != 0x20:
                    out.append(byte)
                    source.append(at if rule else at + place)
                elif not blank:
                    out += space
                    source += [at] * len(space)
                blank = trim and byte == 0x20
            at += width
        end = len(raw)
        while trim and out.endswith(space):
            del out[-len(space):]
            end = source[len(out)]
            del source[len(out):]
        if out and self.spec.add_dummy_prefix:
            out[:0] = space
            source[:0] = [source[0]] * len(space)
        return bytes(out), np.array([*source, end])

    def _mark_spaces(self, text: str) -> tuple[bytes, np.ndarray]:
        """The same for a model without rules, which only marks spaces."""
        raw = np.frombuffer(text.encode(), np.uint8)
        source = np.repeat(np.arange(len(raw)), np.where(raw == 0x20, len(MARK_BYTES), 1))
        prefix = MARK if text and self.spec.add_dummy_prefix else ""
        return ((prefix + text.replace(" ", MARK)).encode(),
                np.r_[np.zeros(len(prefix.encode()), np.int64), source, len(raw)])

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Where in the text's UTF-8 bytes each of its pieces starts and ends."""
        if self.model.unk_id() in ids:  # only the piece itself tells how much of the text it took
            pieces = self.model.encode(text, out_type=str)
            sizes = [1 if self.model.is_byte(i) else len(p.encode()) for i, p in zip(ids, pieces, strict=True)]
        else:
            sizes = self.sizes[ids] if ids else []
        cuts = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
        cuts = self.normalize(text)[1][cuts].astype(np.int32)
        return cuts[:-1], cuts[1:]


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `ids`, the byte ranges `starts` and `ends`, and the `decoded` text.

    NULL and empty texts have no ids and decode to an empty text. Repeated rows
    and NULL ids keep a row each; other columns are not read. A piece made of
    one byte of a character spans that byte. Every executor needs the model at `model_path`.
    """
    def encode(batches):
        encoder = OffsetEncoder(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = encoder.model.encode(texts, num_threads=1)
                spans = [encoder.spans(t, i) for t, i in zip(texts, ids, strict=True)]
                cuts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                values = [np.fromiter(chain.from_iterable(ids), np.int32, cuts[-1]),
                          *(np.concatenate([s[k] for s in spans]) for k in range(2))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.ListArray.from_arrays(cuts, v) for v in values),
                     pa.array(encoder.model.decode(ids), pa.string())], ["doc_id", "ids", "starts", "ends", "decoded"])

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"),
                          F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("covered_bytes"))
