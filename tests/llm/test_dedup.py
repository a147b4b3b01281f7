"""Near-duplicate groups and repeated passages against brute force on small, made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import near_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, lang string, n_chars long, rep string, name string"


def _table(spark, texts):
    rows = [(k, t, "en", len(t or ""), "x", "y") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def _texts():
    draw = random.Random(5)

    def words(n):
        return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n)]

    base, passage = words(300), " ".join(words(90))
    texts = {1: " ".join(base), 2: " ".join(base), 3: None, 4: "", 5: " \n\t", 6: "One", 7: "ONE", 8: "two words"}
    edited = list(base)
    for k in range(10, 22):  # a chain: each differs a little from the one before
        edited[(k * 23) % 300] = f"new{k}"
        texts[k] = " ".join(edited)
    for k in range(30, 36):
        texts[k] = " ".join(words(30)) + f" {passage} " + " ".join(words(30))
    texts[40] = "é" * 900
    texts[41] = "ab " * 4000
    texts[42] = " ".join(words(20_000))
    return texts


def _groups(texts, words, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets, label = {}, {k: k for k in texts}
    for k, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[k] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {k: (len(sets[k]), root(k), root(k) == k) for k in texts}


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_equal_brute_force(spark, words):
    texts = _texts()
    got = near_dedup.near_duplicates(_table(spark, texts), words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _groups(texts, words, 80)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    texts = _texts()
    docs = _table(spark, texts)
    kept = near_dedup.keep_first(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, v in _groups(texts, 5, 80).items() if v[2]}


def test_near_duplicates_without_an_id_stay(spark):
    rows = [(2, "one two"), (1, "one two"), (None, "one two"), (None, "one two"), (None, None)]
    kept = near_dedup.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame(rows[1:], "doc_id long, text string").collect()))


def _covered(texts, length):
    seen = {}
    raw = {k: (t or "").encode() for k, t in texts.items()}
    for k, data in raw.items():
        for i in range(len(data) - length + 1):
            seen.setdefault(data[i : i + length], []).append((k, i))
    gone = {k: bytearray(len(d)) for k, d in raw.items()}
    for places in seen.values():
        if len(places) > 1:
            for k, i in places:
                gone[k][i : i + length] = b"\x01" * length
    return {k: bytes(b for b, g in zip(raw[k], gone[k], strict=True) if not g) for k in raw}


@pytest.mark.parametrize("length", [suffix_dedup.SHORTEST, 400])
def test_repeated_passages_equal_brute_force(spark, length):
    texts = {k: t for k, t in _texts().items() if k != 42}
    docs = _table(spark, texts)
    left = suffix_dedup.remove_repeats(docs, length)
    assert left.columns == docs.columns
    got = {r.doc_id: r for r in left.collect()}
    want = _covered(texts, length)
    assert {k: (r.text or "") for k, r in got.items()} == {k: v.decode("utf-8", "ignore") for k, v in want.items()}
    assert got[3].text is None
    assert all(r.n_chars == len(r.text or "") for r in got.values())


def test_remaining_texts_and_their_figures_equal_brute_force(spark, tmp_path):
    texts = {k: t for k, t in _texts().items() if k != 42}
    shared = "é" + "".join(random.Random(6).choices("abcdefgh", k=450))
    texts |= {50: f"{shared} one {shared}", 51: shared.replace("é", "©")}  # é and © end in the same byte
    _table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in suffix_dedup.repeated_passages(spark, str(tmp_path)).collect()}
    want = _covered(texts, 400)
    assert {k: r.text for k, r in got.items()} == {
        k: None if texts[k] is None else left.decode("utf-8", "ignore") for k, left in want.items()}
    assert {k: (r.n_bytes, r.n_removed, r.kept_sha256) for k, r in got.items()} == {
        k: (len((texts[k] or "").encode()), len((texts[k] or "").encode()) - len(left), hashlib.sha256(left).hexdigest())
        for k, left in want.items()}
    assert (got[30].n_spans, got[50].n_spans, got[6].n_spans) == (1, 2, 0)
    assert want[51] == "©".encode()[:1] and got[51].text == ""


def test_documents_without_an_id_stay_whole(spark):
    passage = " ".join(str(k * k) for k in range(200))
    docs = spark.createDataFrame([(1, passage), (2, passage), (None, passage)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in suffix_dedup.remove_repeats(docs).collect()} == {1: "", 2: "", None: passage}


def test_the_corpus_loses_repeated_passages_of_51_words(spark):
    draw = random.Random(8)

    def words(n):  # five letters on average, as in English text
        return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(3, 7))) for _ in range(n))

    passage = words(51)
    assert len(passage) < suffix_dedup.LENGTH
    texts = {k: f"{words(80)} {passage} {words(80)}" for k in range(4)}
    left = corpus_pipeline.without_repeated_passages(spark, _table(spark, texts), "").collect()
    assert not any(passage in r.text for r in left)
    assert {r.doc_id: r.text.encode() for r in left} == _covered(texts, corpus_pipeline.PASSAGE)


def test_short_lengths_are_refused(spark):
    with pytest.raises(ValueError):
        suffix_dedup.repeated_spans(_table(spark, {1: "a"}), suffix_dedup.SHORTEST - 1)


def test_empty_tables(spark):
    empty = _table(spark, {1: "a"}).where(F.lit(False))
    assert near_dedup.near_duplicates(empty).isEmpty()
    assert suffix_dedup.remove_repeats(empty).isEmpty()
