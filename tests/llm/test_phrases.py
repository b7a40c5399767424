"""Phrase mining against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from weftgraph.llm import phrases


def _expected(rows: list[tuple[str | None, str | None]], least: int, first: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        of = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            of.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in often.items() for q in (p[1:], p[:-1]) if f[q] == a}
        found = []
        for p, a in often.items():
            cuts = [(1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in inside:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:first], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(out)


def _texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(5)
    common, rare = ["the", "Of", "und", "é"], ["lorem", "ipsum", "dolor", "SIT", "amet", "x y", "\x1c"]
    rows: list[tuple[str | None, str | None]] = [(None, None), ("en", ""), (None, "a b a b a b a b, a b")]
    for i in range(150):
        words = [rng.choice(common if rng.random() < 0.6 else rare) for _ in range(rng.randrange(40))]
        if i % 3 == 0:
            words[3:3] = ["ipsum", "the", "dolor", "of", "amet"]  # a fixed phrase with common words inside
        gaps = [" ", " ", " ", "\t", "  ", ", ", ".\n", "\x0b"]
        rows.append((rng.choice(["en", "de"]), "".join(w + rng.choice(gaps) for w in words)))
    return rows


@pytest.mark.parametrize("batch, first", [(250_000, 2000), (3, 5), (2, 1)])
def test_phrases_equal_full_counts(spark, monkeypatch, batch, first):
    monkeypatch.setattr(phrases, "BATCH", batch)
    monkeypatch.setattr(phrases, "CHUNK", 500)
    rows = _texts()[:60] if batch < 10 else _texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    least = 8 if batch < 10 else 4
    found = sorted(tuple(r) for r in phrases.collocations(docs, least=least, first=first).collect())
    assert found == _expected(rows, least, first)
    assert found


def test_beginnings_out_of_reach_are_not_expanded(spark, monkeypatch):
    seen: list[str] = []
    expanded = phrases.expanded

    def watched(texts, batch, bits):
        seen.extend(batch["phrase"].to_pylist())
        return expanded(texts, batch, bits)

    monkeypatch.setattr(phrases, "BATCH", 1)
    monkeypatch.setattr(phrases, "expanded", watched)
    text = "rare pair. " * 5 + "common word other common. word other " * 50
    docs = spark.createDataFrame([("en", text)], "lang string, text string")
    found = phrases.collocations(docs, least=5, first=1).collect()
    assert [r.phrase for r in found] == ["rare pair"]
    assert "common" not in seen


def test_no_texts(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
