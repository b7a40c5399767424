"""Every column of the corpus jobs against plain Python, over a small folder of tables made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from weftgraph.llm import queries, url_filter
from weftgraph.llm.quality import _features, fit_quality
from weftgraph.llm.subword import byte_encoder, tokenizer_file, word_encoder
from weftgraph.llm.toxicity import FUZZY_LENGTH, LexiconAutomaton

INSULT = "grumblor"  # a made-up word


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghio", k=rng.randint(2, 8))) for _ in range(n))


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(4)
    base = prose(rng, 200).split()
    near = [" ".join(base[:i] + ["other"] + base[i + 1 :]) for i in (50, 100)]
    private = [
        "Mail a.b@x.example.com, c@d or e@f.g-h; call +1 (555) 010-0199 or +12.",
        "Hosts 10.0.0.255 10.0.0.256 1.2.3.4.5 and 001.2.3.4",
        "Cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 12345 6",
        "É@x.example ☃ +44 20 7946 0958\n4111111111111111",
    ]
    texts = [None, "", " ", " ".join(base), " ".join(base), *near, "one Two THREE", "dash – and 数据", *private]
    texts += [prose(rng, 40) + (f" you {INSULT}" if i % 4 == 0 else "") for i in range(120)] + [prose(rng, 2500)]
    return {7 * i + 1: t for i, t in enumerate(texts)}


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "s", "en", None if t is None else len(t), 1, 2) for i, t in TEXTS.items()]
    columns = "doc_id long, text string, source string, lang string, n_chars long, id int, label int"
    spark.createDataFrame(rows, columns).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(bool(t) and INSULT in t), int(len(t or "") % 2)) for i, t in TEXTS.items()]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r["doc_id"]: tuple(r)[1:] for r in rows}


def packed_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, folder):
    prints = {i: fingerprint(t) for i, t in TEXTS.items()}
    group = {i: i for i in TEXTS}
    for a, b in itertools.combinations(sorted(TEXTS), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert by_id(queries.near_duplicate_documents(spark, folder)) == {i: (f"{prints[i]:016x}", group[i]) for i in TEXTS}


def test_token_files_and_round_trip(spark, folder):
    library, start, files, trips = word_encoder(tokenizer_file("word_bpe_49k.json")).library, 0, {}, {}
    for i, text in TEXTS.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        files[i] = (start, len(ids) + 1, crc32(packed_ids([*ids, 2])))
        start += len(ids) + 1
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        trips[i] = (len(ids), hashlib.sha256(packed_ids(ids)).hexdigest(), hashlib.sha256(decoded).hexdigest())
    assert by_id(queries.token_files(spark, folder)) == files
    assert by_id(queries.encode_and_decode(spark, folder)) == trips


def test_packed_documents(spark, folder):
    library, total = byte_encoder(tokenizer_file("byte_bpe_50k.json")).library, 0
    rows = queries.packed_documents(spark, folder).collect()
    for i, text in TEXTS.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        total += len(ids)
        assert [p.piece for p in pieces] == list(range(-(-len(ids) // 1024)))
        assert [p.start for p in pieces] == [0, *itertools.accumulate(p.length for p in pieces)][:-1]
        assert all(p.ids_crc32 == crc32(packed_ids(ids[p.start : p.start + p.length])) for p in pieces)
        assert sum(p.length for p in pieces) == len(ids) and all(p.length == 1024 for p in pieces[1:])
    bins = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 1024 and len(bins) <= math.ceil(total / 1024) + 1


def luhn(digits: str) -> bool:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text: str) -> dict[str, list[str]]:
    def digits(v: str) -> str:
        return re.sub("[^0-9]", "", v)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    return {
        kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if holds(m.group())]
        for kind, (pattern, holds) in kinds.items()
    }


def test_personal_data_spans(spark, folder):
    found = by_id(queries.personal_data_spans(spark, folder))
    kinds = set()
    for i, text in TEXTS.items():
        want = plain_spans(text or "")
        base = ",".join(s for spans in want.values() for s in spans)
        assert found[i][:4] == tuple(len(s) for s in want.values()), text
        assert found[i][4] == hashlib.sha256(base.encode()).hexdigest()
        assert found[i][5].startswith(base)
        kinds |= {k for k, spans in want.items() if spans}
    assert kinds == {"email", "ip", "card", "phone"}


@pytest.mark.parametrize("job, folds, held", [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 5, 0)])
def test_scores_and_folds(spark, folder, job, folds, held):
    for i, (held_out, score, predicted) in by_id(job(spark, folder)).items():
        assert held_out == (crc32(str(i).encode()) % folds == held)
        assert 0 <= score <= 1 and predicted == int(score >= 0.5)
        if job is queries.toxicity_scores:
            assert predicted == int(INSULT in (TEXTS[i] or ""))


def test_quality_score_is_the_sum_over_all_pairs(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 120")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    machine = model.machine
    factors, linear = machine.factors.toArray(), machine.linear.toArray()
    scores = {r.doc_id: r.score for r in model.score(docs).select("row.doc_id", "score").collect()}
    for r in _features(docs.where("length(text) < 100")).select("row.doc_id", "features").collect():
        x = dict(zip(r.features.indices.tolist(), r.features.values.tolist()))
        total = machine.intercept + sum(linear[i] * v for i, v in x.items())
        total += sum(factors[i] @ factors[j] * x[i] * x[j] for i, j in itertools.combinations(x, 2))
        assert scores[r.doc_id] == pytest.approx(1 / (1 + math.exp(-total)), abs=1e-9)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(6)
    terms = sorted({"".join(rng.choices("abc", k=rng.randint(3, 6))) for _ in range(12)})
    automaton = LexiconAutomaton(terms)
    for word in {"".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(800)}:
        # shorter terms count only as they are written
        near = sorted((edits(word, t), t) for t in terms if t == word or len(t) >= FUZZY_LENGTH)
        assert automaton.find(word) == next(((t, n) for n, t in near if n <= 1), None), word


def test_trees_learn_how_blocked_urls_are_written(spark):
    # Made-up urls. The rules decide .com and .org; blocked ones have many parameters and digits, whatever the host.
    rng = random.Random(7)

    def url(host: str, bad: bool) -> str:
        tail = "&".join(f"k{j}={rng.randint(10**6, 10**7)}" for j in range(5)) if bad else rng.choice(["about", "news", "team"])
        return f"http://{host}/" + (f"ad/p?{tail}" if bad else f"en/{tail}")

    known = [url(f"h{i % 9}.{'com' if i % 3 else 'org'}", i % 2 == 0) for i in range(300)]
    other = [url(f"h{i % 9}.net", i % 2 == 0) for i in range(100)]
    rules = [("com/ad/", "block"), ("org/ad/", "block"), ("com/en/", "allow"), ("org/en/", "allow")]
    table = spark.createDataFrame(list(enumerate(known + other)), "page_id long, url string")
    judged = url_filter.judge_urls(table, rules).where(F.col("rule").isNull()).select("row.page_id", "verdict").collect()
    right = sum((r.verdict == "block") == (r.page_id % 2 == 0) for r in judged)
    assert len(judged) == 100 and right >= 95
