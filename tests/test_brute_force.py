"""Operators against plain-Python versions on generated rows, and date-based analyses
under a session time zone other than UTC."""

import random
from collections import Counter
from itertools import combinations

import pytest

from blotter.operators.tokens import token_occurrences, token_pairs


def _random_codes(rng, n):
    pieces = ["0100", "0200", "0344", "344", "1822", "2000", "0913"]
    gaps = [" ", "  ", "\t", " \r", ""]
    rows = []
    for _ in range(n):
        k = rng.randint(0, 6)
        if k == 0 and rng.random() < 0.3:
            rows.append(None)
            continue
        text = rng.choice(["", " "])
        for _ in range(k):
            text += rng.choice(pieces) + rng.choice(gaps[:-1])
        rows.append(text)
    return rows


def test_token_statistics_match_python(spark):
    rng = random.Random(11)
    texts = _random_codes(rng, 400)
    df = spark.createDataFrame([(t,) for t in texts], "mocodes string")
    occ, rep, pairs = Counter(), Counter(), Counter()
    for t in texts:
        toks = t.split() if t is not None else []
        occ.update(toks)
        rep.update(set(toks))
        pairs.update(combinations(sorted(set(toks)), 2))
    got = {r.code: (r.occurrences, r.reports) for r in token_occurrences(df).collect()}
    assert got == {c: (occ[c], rep[c]) for c in occ}
    got_pairs = {(r.code_a, r.code_b): r.reports for r in token_pairs(df).collect()}
    assert got_pairs == dict(pairs)
