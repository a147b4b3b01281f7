"""Periodic runs against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from blotter.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, n_words long"


def _runs(words, shortest):
    """For each period, stretches in which words that far apart are equal; a stretch counts for
    its smallest period only."""
    best = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for k in range(period, len(words) + 1):
            if k == len(words) or words[k] != words[k - period]:
                if k - start >= max(shortest, 2 * period):
                    best.setdefault((start, k), period)
                start = k - period + 1
    return sorted(((a, b - a, p) for (a, b), p in best.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_a_search_of_every_period(shortest):
    draw = random.Random(shortest)
    total = 0
    for _ in range(400):
        letters = draw.choice([1, 2, 3, 8])
        words = []
        while len(words) < draw.randint(1, 80):
            piece = [draw.randrange(letters) for _ in range(draw.randint(1, 9))]
            words += piece * draw.choice([1, 1, 2, 3, 5]) + piece[: draw.randint(0, len(piece))]
        want = _runs(words, shortest)
        assert periodic_runs.periodic_runs(np.array(words), shortest) == want, words
        total += len(want)
    assert total > 400


def _texts():
    draw = random.Random(4)
    loop = "buy now and save big "
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "a b c"), (5, "x " * 12), (6, "x " * 11), (7, "x " * 30_000),
             (8, f"first\n{loop * 4} then  more"), (8, f"first\n{loop * 4} then  more"), (None, loop * 5),
             (9, "A a " * 9), (10, "é\xa0ü " * 13), (11, " ".join(map(str, range(30_000))))]
    for k in range(20, 60):
        words = [draw.choice("abcdefgh") * draw.randint(1, 2) for _ in range(draw.randint(0, 60))]
        piece = words[: draw.randint(1, 12)]
        texts.append((k, " ".join(words + piece * draw.randint(0, 6) + words)))
    return texts


def test_documents_lose_repeated_periods(spark):
    texts = _texts()
    table = spark.createDataFrame([(k, t, "clash", -1) for k, t in texts], SCHEMA).repartition(3)
    want = []
    for k, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 30_000, 1)] if k == 7 else [] if k == 11 else _runs(words, 12)
        gone = {i for a, n, p in runs for i in range(a + p, a + n)}
        want.append((str(k), len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed)
           for r in periodic_runs.find_runs(table).collect()]
    assert sorted(got) == sorted(want)
    assert [g[3] for g in got if g[0] == "8"] == ["first buy now and save big then more"] * 2


def test_digests(spark):
    table = spark.createDataFrame([(1, "a b c " * 5 + "z " + "x " * 15), (2, None)], "doc_id long, text string")
    one, none = sorted(periodic_runs.run_digests(table).collect())
    assert tuple(one)[1:6] == (2, 0, 15, 3, 5000)
    assert tuple(none)[1:6] == (0, None, None, None, None) and none.runs_sha256 == none.collapsed_sha256


def test_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], SCHEMA)).isEmpty()
