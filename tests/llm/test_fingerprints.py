"""Order MinHash against the share of k-mer pairs that two texts pick alike when every k-mer has
an independent random rank in each part."""

from __future__ import annotations

import random

import numpy as np

from blotter.llm import fingerprints


def _agreement(left, right, random_ranks):
    """The full method on lists of distinct k-mers."""
    numbers = {kmer: n for n, kmer in enumerate(dict.fromkeys([*left, *right]))}
    ranks = random_ranks.random((fingerprints.PARTS, len(numbers)))
    picked = []
    for kmers in (left, right):
        own = np.array([numbers[kmer] for kmer in kmers])
        picked.append(own[np.sort(np.argsort(ranks[:, own], axis=1)[:, : fingerprints.TUPLE], axis=1)])
    return (picked[0] == picked[1]).all(axis=1).mean()


def _likeness(left, right):
    a, b = (bytes.fromhex(fingerprints.fingerprint(text)) for text in (left, right))
    return np.mean([a[k : k + 2] == b[k : k + 2] for k in range(0, len(a), 2)])


def test_texts_of_unequal_length_agree_as_in_the_full_method():
    draw, random_ranks = random.Random(6), np.random.Generator(np.random.PCG64(4))
    for share in (0.25, 0.5, 0.8):
        found, wanted = [], []
        for _ in range(40):
            text = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=3000))
            part = text[: int(share * len(text))]
            found.append(_likeness(text, part))
            wanted.append(_agreement(fingerprints.numbered_kmers(text).tolist(),
                                     fingerprints.numbered_kmers(part).tolist(), random_ranks))
        assert abs(np.mean(found) - np.mean(wanted)) < 0.04


def test_blocks_do_not_change_a_fingerprint(monkeypatch):
    text = "".join(random.Random(7).choices("abcdef ", k=5000))
    whole = fingerprints.fingerprint(text)
    monkeypatch.setattr(fingerprints, "_BLOCK", 1)
    assert fingerprints.fingerprint(text) == whole
