"""Quality, language, fingerprint, scoring and mixing operators on small, made-up rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import fingerprints, language_id, mixing, packing, quality

SCHEMA = "doc_id long, text string, lang string, quality int, count long"
ODD = {9001: None, 9002: "", 9003: " \n ", 9004: "7 ! 7", 9005: "ab " * 40_000}


def _texts(kind, n, seed):
    """Made-up sentences; each kind has its own letters."""
    draw = random.Random(seed)
    letters = {"aa": "abcdeo", "bb": "vwxyzu"}[kind]
    return [" ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(draw.randint(8, 60)))
            for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "aa", 1, 1) for k, t in enumerate(_texts("aa", 120, 1))]
    rows += [(1000 + k, t, "bb", 1, 1) for k, t in enumerate(_texts("bb", 60, 2))]
    rows += [(2000 + k, t.upper().replace(" ", "!! "), "aa", 0, 1) for k, t in enumerate(_texts("aa", 60, 3))]
    rows += [(k, t, None, None, None) for k, t in ODD.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_separates_held_out_documents(docs):
    model = quality.train(docs, docs.where("doc_id % 3 != 0").select("doc_id", "quality"))
    rows = docs.withColumn("score", quality.quality_score(model)).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id % 3 == 0 and r.quality is not None]
    assert sum((r.score >= quality.ACCEPTED) == (r.quality == 1) for r in held_out) >= 0.98 * len(held_out)


def test_without_labels_every_document_is_kept(docs):
    assert quality.keep_good(docs, docs.where("false").select("doc_id", "quality")).count() == docs.count()


def test_languages_of_held_out_documents(docs):
    models = language_id.train(docs.where("doc_id % 4 != 2"))
    rows = docs.withColumn("found", language_id.language(models, F.col("text"))).collect()
    assert all(r.found.lang == r.lang for r in rows if r.lang)
    assert {r.doc_id: r.found.lang for r in rows if r.doc_id in (9001, 9002, 9003, 9004)} == dict.fromkeys(
        (9001, 9002, 9003, 9004), language_id.UNKNOWN)


def test_no_language_learned(docs):
    assert language_id.train(docs.where("false")) is None
    assert docs.select(language_id.language(None, F.col("text"))["lang"]).distinct().count() == 1


def test_character_chances_add_up():
    import numpy as np

    grams = np.concatenate([language_id.packed_trigrams(t) for t in _texts("aa", 30, 4)])
    keys, counts = np.unique(grams, return_counts=True)
    models = language_id.kneser_ney(["aa"], keys, counts[:, None].astype(float))
    context = keys[len(keys) // 2] >> np.uint64(21)
    following = (context << np.uint64(21)) | models.singles
    assert math.isclose(np.exp(models.logs(following)).sum() + models.unseen[0], 1, abs_tol=0.05)


def test_fingerprints_follow_edits():
    text, other = _texts("aa", 1, 6)[0] * 4, _texts("bb", 1, 7)[0] * 4
    half = text[: len(text) // 2] + other[: len(text) // 2]
    most = text[: len(text) * 9 // 10] + other[: len(text) // 10]

    def near(a, b):
        a, b = fingerprints.fingerprint(a), fingerprints.fingerprint(b)
        return sum(a[k : k + 4] == b[k : k + 4] for k in range(0, len(a), 4)) / fingerprints.PARTS

    assert near(text, text) == 1 > near(text, most) > near(text, half) > near(text, other)
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") == ""
    assert len(fingerprints.fingerprint("a")) == len(fingerprints.fingerprint("ab " * 40_000))


def test_likeness(spark):
    parts = [fingerprints.fingerprint(t) for t in ("one text", "quite another", "")]
    rows = spark.createDataFrame([(a, b) for a in [*parts, None] for b in [*parts, None]], "a string, b string")
    got = rows.withColumn("near", fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    assert all(r.near == (1 if r.a == r.b and r.a is not None else 0) for r in got)


def test_mixing_reaches_its_targets(docs):
    labelled = docs.withColumn("domain", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    rows = mixing.mixing_rates(labelled, {"aa": 1, "bb": 1, "absent": 3}).collect()
    sums = [sum(r.rate * r.tokens * r.chances[k] for r in rows) for k in (0, 1)]
    assert math.isclose(sums[0], sums[1], rel_tol=0.001)
    assert min(r.rate for r in rows) >= 0
    assert mixing.mixing_rates(labelled, {"absent": 1}).isEmpty()


def test_mixing_rates_equal_a_direct_descent(docs):
    rows = mixing.mixing_rates(docs.withColumn("domain", F.col("lang")), {"aa": 3, "bb": 1}).collect()
    chances, tokens = np.array([r.chances for r in rows]), np.array([r.tokens for r in rows])
    rates, start = np.ones(len(rows)), tokens @ chances
    goal = start.sum() * np.array([0.75, 0.25])
    for _ in range(mixing.ROUNDS):
        now = (rates * tokens) @ chances
        if abs(goal - now).max() <= mixing.CLOSE * start.sum():
            break
        rates = np.maximum(0, rates + chances @ ((goal - now) / start))
    assert np.allclose(rates, [r.rate for r in rows])


def test_a_domain_without_a_share_goes_and_the_other_is_not_multiplied(docs):
    out = mixing.mixed(docs, {"aa": 1, "bb": 0})
    copies = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    chances = {r.doc_id: r.chances for r in mixing.mixing_rates(
        docs.withColumn("domain", F.col("lang")), {"aa": 1, "bb": 0}).collect()}
    for row in docs.collect():
        if row.doc_id not in chances:  # no words
            assert copies[row.doc_id] == 1
        elif chances[row.doc_id][0] > 0.99:
            assert 1 <= copies[row.doc_id] <= 2
        elif chances[row.doc_id][0] < 0.01:
            assert row.doc_id not in copies
    assert out.columns == docs.columns


def test_mixing_repeats_but_never_drops(docs):
    out = mixing.mixed(docs, {"aa": 1, "bb": 1})
    assert out.columns == docs.columns
    times = Counter(r.doc_id for r in out.collect())
    assert set(times) == {r.doc_id for r in docs.collect()}
    assert max(times.values()) > 1


def test_packing_keeps_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer, window = Tokenizer.from_file(path), 512
    twice = docs.union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(-3).cast("long")))
    rows = packing.packed(twice, path, window).collect()
    for doc in twice.collect():
        want = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, packing.END]
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == b"".join(i.to_bytes(4, "little") for i in want)
    ends = Counter()
    for r in sorted(rows, key=lambda r: r.offset):
        assert ends[r.sequence_id] == r.offset
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= window
    assert sum(ends.values()) > 0.95 * window * len(ends)
    assert packing.packed(docs.where("false"), path).isEmpty()


def test_case_and_closing_marks_make_no_new_words():
    assert set(packing.words_of("École, ÉCOLE. école")) == {"école", ",", "."}


def test_words_encoded_apart_are_those_of_the_whole_text():
    path = packing.vocabulary_path()
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts: case, accents, contractions, special tokens and letters outside Latin-1.
    for text in ("Ünïque ÿ×ÿ a÷b µ ª. ß, ŸÿŸ", "Don't. o'LL 's, x’s – “Ça”.", "A<|endoftext|>. B <|ENDOFTEXT|>",
                 "ΟΔΟΣ. İI é E\u0301, Ñandú 12a.\n", "\xa0naïve\x85Tab\tend.  "):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert packing.token_ids(text, path) == b"".join(i.to_bytes(4, "little") for i in ids)
