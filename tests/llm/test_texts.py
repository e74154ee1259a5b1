"""Text operators against brute force, on rows made up for the tests, odd ones included."""

import os
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lodgelake.llm import encoding, license_scan, near_duplicates, packing, quality, repeats, substring_dedup, suffix_dedup
from lodgelake.llm.text import keyed_texts

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, source string, n_words string, kept string"


def prose(seed: int, n: int) -> str:
    return " ".join(f"w{zlib.crc32(f'{seed} {i}'.encode()) % 5000}" for i in range(n))


def odd_texts() -> list[tuple]:
    """Copies, shared passages, ties, NULLs, empty and long texts, and columns named like results."""
    shared, long = prose(1, 80), prose(2, 3000)
    texts = [prose(3, 120), prose(3, 120), prose(4, 60) + " " + shared, shared + "\n" + prose(5, 90), "", None, "   \t", "one two",
             "One TWO", "é" * 70, "x" + "é" * 70, long, long[5:], "again " * 200, "again " * 90, prose(3, 119) + " end"]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "?", None) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, shared, "s1", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_texts(), SCHEMA).repartition(3).cache()


def without_repeats(rows, split, width):
    """What stays of each text when windows of an earlier one go, window by window."""
    rows = [(2**63 - 1 if i is None else i, split((t or "").encode())) for i, t, *_ in rows]
    first = {}
    for i, units in sorted(rows, key=lambda r: r[0]):
        for p in range(len(units) - width + 1):
            first.setdefault(tuple(units[p:p + width]), i)
    out = []
    for i, units in rows:
        gone = [False] * len(units)
        for p in range(len(units) - width + 1):
            if first[tuple(units[p:p + width])] < i:
                gone[p:p + width] = [True] * width
        out.append((None if i == 2**63 - 1 else i, len(units), sum(gone), [u for u, g in zip(units, gone, strict=True) if not g]))
    return out


def ordered(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("max_broadcast", [repeats.MAX_BROADCAST_GRAMS, 0])
def test_passages_and_strings_go_where_an_earlier_text_has_them(docs, monkeypatch, max_broadcast):
    monkeypatch.setattr(repeats.with_candidates, "__defaults__", (max_broadcast,))
    expected = [(i, n, g, b" ".join(k).decode()) for i, n, g, k in without_repeats(odd_texts(), WORD.findall, 50)]
    assert ordered(tuple(r) for r in substring_dedup.remove_repeated_passages(docs).collect()) == ordered(expected)
    expected = [(i, n, g, bytes(k)) for i, n, g, k in without_repeats(odd_texts(), lambda b: b, 50)]
    found = suffix_dedup.remove_repeated_strings(docs)
    assert {"source", "n_removed", "n_spans"} <= set(found.columns)
    assert ordered((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found.collect()) == ordered(expected)


def test_strings_after_very_frequent_bytes_are_dealt_over_several_buckets(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SAMPLED_ONE_IN", 1)
    rows = [(i, f"{'=' * 40}{prose(40 + i % 9, 12)}{'=' * 40}{prose(i, 5)}", None, None, None) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    borders = suffix_dedup._splitters(keyed_texts(docs, "doc_id", "text"), 50, 22)
    assert len(set(borders.tolist())) < len(borders)
    expected = [(i, g, bytes(k)) for i, _, g, k in without_repeats(rows, lambda b: b, 50)]
    found = suffix_dedup.remove_repeated_strings(docs).collect()
    assert ordered((r.doc_id, r.n_removed, bytes(r.kept)) for r in found) == ordered(expected)
    texts = {i: t.encode() for i, t, *_ in rows}
    for r in found:  # the kept bytes are what lies around so many gaps
        assert (r.n_spans == 0) == (r.n_removed == 0) and r.n_spans * 50 <= r.n_removed
        assert r.n_removed == len(texts[r.doc_id]) - len(r.kept)


@pytest.mark.parametrize(("n", "percent", "group"), [(3, 90, 3000), (5, 80, 3000), (3, 90, 3)])
def test_near_duplicates_form_the_groups_of_all_pairs(spark, monkeypatch, n, percent, group):
    monkeypatch.setattr(near_duplicates, "GROUP_SETS", group)
    rows = [r for r in odd_texts() if r[0] is not None][:16]
    base = prose(9, 150).split()
    for i in range(25):  # a chain of edits, so that distant texts link only through others
        base = [*base[:i * 5], f"new{i}", *base[i * 5 + 1:]]
        rows.append((100 + i, " ".join(base), None, None, None))
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").encode().lower())
        sets[i] = {tuple(words[p:p + n]) for p in range(max(len(words) - n + 1, min(len(words), 1)))}
    group_of = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group_of[a] > group_of[b]:
                    group_of[a], changed = group_of[b], True
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group_of[i]) for i, s in sets.items()}


def test_tasks_hold_a_bounded_part_of_a_group_of_unlike_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_SETS", 20)
    monkeypatch.setattr(near_duplicates, "GUIDE_SETS", 2)
    template, held = prose(20, 200).split(), []
    texts = []
    for i in range(240):  # one template, each filled in differently: alike, but under the threshold
        filled = [*template[:100], *prose(1000 + i, 60).split(), *template[100:]]
        texts.append((i, " ".join(filled)))
    texts += [(1000 + i, text + " more") for i, text in texts[:3]] + [(None, texts[5][1])] * 100
    applied = type(texts_frame := spark.createDataFrame(texts, "doc_id long, text string")).groupBy

    def watched(frame, *keys):
        if "grams" in frame.columns:
            held.append(applied(frame, *keys).count().agg(F.max("count")).first()[0])
        return applied(frame, *keys)

    monkeypatch.setattr(type(texts_frame), "groupBy", watched)
    found = near_duplicates.near_duplicates(texts_frame, 5, 80).where("doc_id != component_id").collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1000, 0), (1001, 1), (1002, 2)]
    assert len(held) == 2 and max(held) <= 80


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    first, second, third = prose(30, 100), prose(31, 100), prose(32, 100)
    rows = [(1, first), (7, first + " end"), (7, "clean and unique"), (3, second), (3, second), (None, second + " end"),
            (None, third), (None, third + " end"), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    thirds = [r for r in kept if (r[1] or "").startswith(third)]
    assert len(thirds) == 1
    assert ordered(r for r in kept if r not in thirds) == ordered(
        [(1, first), (7, "clean and unique"), (3, second), (None, None), (8, "")])


def test_packed_pieces_hold_every_token_once_in_full_sequences(docs):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    rows = docs.withColumn("text", F.concat("text", F.lit(" <|endoftext|> it's 12  ok\n")))
    pieces = packing.pack(rows, path, sequence_tokens=64, window_tokens=256).collect()
    tokenizer, expected = Tokenizer.from_file(path), defaultdict(int)
    for row in rows.collect():
        expected[row.doc_id, tuple([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0])] += 1
    total, by_sequence, by_doc = sum(p.length for p in pieces), defaultdict(list), defaultdict(list)
    assert total == sum(len(ids) * n for (_, ids), n in expected.items())
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
        by_doc[p.doc_id].append((p.start, list(memoryview(p.ids).cast("I"))))
    sizes = [sum(n for _, n in s) for _, s in sorted(by_sequence.items())]
    assert all(size == 64 for size in sizes[:total // 64]) and all(size & (size - 1) == 0 for size in sizes)
    for places in by_sequence.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(places), sorted(places)[1:], strict=False))
    for (doc_id, ids), n in expected.items():
        if n == 1 and doc_id is not None:
            assert [t for _, part in sorted(by_doc[doc_id]) for t in part] == list(ids)


def test_many_small_sources_share_a_queue(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 2)
    rows = [(i, prose(i, 20), "big" if i % 2 else f"site{i}.example") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    pieces = packing.pack(docs, f"{TOKENIZERS}/byte_bpe_50k.json", weights={"site6.example": 2.0, "big": 1.0}).collect()
    assert {(p.doc_id, p.source) for p in pieces} == {(i, source) for i, _, source in rows}
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert sum(n for *_, n in places) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    assert all(a + n == b for (s, a, n), (t, b, _) in zip(places, places[1:], strict=False) if s == t)


def test_texts_with_millions_of_spaces_are_packed(spark):
    path, text = f"{TOKENIZERS}/byte_bpe_50k.json", "a" + " " * 2_000_000 + "b <|endoftext|>"
    pieces = packing.pack(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string"), path).collect()
    ids = [t for p in sorted(pieces, key=lambda p: p.start) for t in memoryview(p.ids).cast("I")]
    assert ids == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0]


def test_windows_keep_the_target_mixture():
    import numpy as np

    mixture = packing.Mixture(np.array([9000, 3000, 500]), np.array([1.0, 1.0, 0.5]), 250)
    served = np.array([np.diff([mixture.served(k)[q] for k in range(mixture.n_windows + 1)]) for q in range(3)])
    assert served.sum(1).tolist() == [9000, 3000, 500]
    assert abs(served[:, :4] - np.array([[100], [100], [50]])).max() <= 1


def test_pieces_span_the_bytes_they_stand_for(docs):
    found = encoding.encode_texts(docs, f"{TOKENIZERS}/piece_bpe_32k.model").collect()
    model = encoding.OffsetEncoder(f"{TOKENIZERS}/piece_bpe_32k.model").model
    assert len(found) == docs.count()
    for text in ("a  b\té 漢字😀 ▁x", ""):
        ids = model.encode(text)
        starts, ends = encoding.OffsetEncoder(f"{TOKENIZERS}/piece_bpe_32k.model").spans(text, ids)
        assert b"".join(text.encode()[a:b] for a, b in zip(starts, ends, strict=True)) == text.encode()
    for row in found:
        assert row.ids == model.encode(row.decoded) and (not row.ids or row.ends[-1] == len(row.decoded.encode()))


def test_longest_prefix_rules_normalise_like_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    own = object.__new__(encoding.OffsetEncoder)
    own.spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own.rules = encoding.CharacterMap(own.spec.precompiled_charsmap)
    for text in ("ＡＢＣ ㌔ x", "  ﬁ  ½ café ", "①② ok"):
        assert own.normalize(text)[0].decode() == library.normalize(text)


def test_licences_are_found_by_phrase_and_by_covered_notice(spark):
    notice = license_scan.NOTICES["bsd"].replace("notice,", "notice and")
    rows = [(1, "See the GNU General  Public License; cc-by CC BY"), (2, "x " + notice), (3, None), (4, "general public license")]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (3, 2, 8, "cc-by,gpl")
    assert (found[2].n_base, found[2].labels, found[2].spans[0].first_word) == (0, "bsd", 1) and found[2].score > 0.8
    assert (found[3].n_words, found[3].labels, found[4].n_base, found[4].score) == (0, "", 0, 0.0)


def test_quality_separates_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.document_quality(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    right = [r.predicted == r.quality for r in scored]
    assert len(right) > 100 and sum(right) / len(right) > 0.97
    weights = quality.train_quality(docs.limit(0), labels)
    assert quality.score_quality(docs.limit(3), weights).select("score").distinct().first()[0] == 0.5
