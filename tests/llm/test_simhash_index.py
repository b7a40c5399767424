"""The Gray-order index: its nodes, and that every link comes from it."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from weftgraph.llm import simhash


@pytest.mark.parametrize("n", [1, 600, 10_000, 10**7, 10**10])
@pytest.mark.parametrize("max_bits", [0, 4, 7])
def test_near_codes_agree_under_a_mask(n, max_bits):
    masks = simhash.node_masks(n, max_bits)
    assert all(n / 2 ** m.bit_count() <= simhash.NODE and m < 1 << 64 for m in masks)
    rng = np.random.default_rng(n % 97)
    for _ in range(200):
        flipped = sum(1 << int(b) for b in rng.choice(64, max_bits, replace=False))
        assert any(not flipped & m for m in masks)


def test_every_link_comes_from_the_index(spark, monkeypatch):
    rng = np.random.default_rng(1)
    codes = [int(c) for c in rng.integers(0, 2**63, 1500)]
    codes += [c ^ 1 << int(rng.integers(62)) ^ 1 << int(rng.integers(62)) for c in codes[:300]]
    codes = sorted(set(codes))
    near = {(i, j) for i, j in combinations(range(len(codes)), 2) if (codes[i] ^ codes[j]).bit_count() <= 4}
    table = spark.createDataFrame(list(zip(codes, range(len(codes)))), "fingerprint long, doc_id long")
    found = simhash.components(simhash.links(table)).collect()
    a, b = np.array(sorted(near)).T
    label = simhash.smallest_labels(len(codes), a, b)
    assert {(r.node, r.component) for r in found} == {(i, label[i]) for i in {*a.tolist(), *b.tolist()}}

    rows = np.array(codes, np.uint64)
    same, ids = np.zeros(len(codes), np.int64), np.arange(len(codes))
    assert len(simhash._linked(same, rows, ids, 4)[0]) > 0
    nothing = np.zeros(0, np.int64)
    monkeypatch.setattr(simhash, "index_search", lambda codes, max_bits: (nothing, nothing))
    assert len(simhash._linked(same, rows, ids, 4)[0]) == 0
