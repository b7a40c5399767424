"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from weftgraph.llm import exact_search, packing, personal_data, simhash, token_store, url_filter, vector_dedup, word_table
from weftgraph.llm.components import components
from weftgraph.llm.quality import fit_quality
from weftgraph.llm.subword import byte_encoder, tokenizer_file, word_encoder
from weftgraph.llm.toxicity import LexiconAutomaton, ToxicityModel, fit_toxicity

DOC = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, word string"


def docs(spark, texts):
    rows = [(i, t, None, None, None if t is None else len(t), None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghio", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, repeated, very long, other scripts, control characters, special tokens."""
    rng = random.Random(3)
    base = prose(rng, 300)
    near = base.replace(base.split()[150], "changed", 1)
    return [None, "", " \n\t", base, base, near, base.upper(), "one two", "It's Ünï 12 'S don't..!!", "数据 and İ ﬁ\x1c\x85x",
            "a<|endoftext|>b", "x" * 30_000, prose(rng, 20_000), "tab\tand\xa0nbsp", *(prose(rng, 60) for _ in range(20))]


def test_word_ids_equal_the_library_and_decode(spark, odd_texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = word_encoder(path).library
    rows = word_table.decode(word_table.encode(docs(spark, odd_texts), path), path).collect()
    want = [library.encode(t or "", add_special_tokens=False).ids for t in odd_texts]
    for r in rows:
        assert np.frombuffer(r["ids"], "<u4").tolist() == want[r["doc_id"]]
        assert r["text"] == library.decode(want[r["doc_id"]], skip_special_tokens=False)
    assert len(rows) == len(odd_texts)


def test_token_store_round_trip(spark, odd_texts, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    library, start = word_encoder(path).library, 0
    token_store.write_tokens(docs(spark, odd_texts), path, str(tmp_path / "store"))
    rows = token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("doc_id").collect()
    for r, text in zip(rows, odd_texts, strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, want)
        start += len(want)


@pytest.mark.parametrize("n", [0, 1, 63, 64, 500])
def test_wavelet_matrix_answers_like_a_list(n):
    values = np.random.default_rng(n).integers(0, 40, n)
    matrix = token_store.WaveletMatrix.build(values, 6)
    matrix = token_store.WaveletMatrix.from_bytes(matrix.to_bytes(), n)
    assert matrix.values().tolist() == values.tolist()
    assert [matrix.access(i) for i in range(n)] == values.tolist()
    for v in (0, 7, 39, 41, 99):
        places = np.flatnonzero(values == v).tolist()
        assert [matrix.find(v, k) for k in range(len(places) + 1)] == [*places, -1]
        assert matrix.count(v, n // 2) == (values[: n // 2] == v).sum()


def test_packing_keeps_every_id_within_the_capacities(spark, odd_texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = byte_encoder(path).library
    pieces = packing.token_pieces(docs(spark, odd_texts), path, length=64)
    placed = packing.place_pieces(pieces, length=64, max_docs=3, max_attention=3000 + 64 * 64 // 2)
    by_doc, by_sequence = {}, {}
    for r in placed.orderBy("doc_id", "piece").collect():
        by_doc.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_doc == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(odd_texts)}
    for parts in by_sequence.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64 and len(parts) <= 3 and sum(n * n for _, n in parts) <= 3000 + 64 * 64 // 2
    whole = packing.sequences(placed).agg(F.sum(F.octet_length("ids"))).first()[0]
    assert whole == 4 * sum(map(len, by_doc.values()))


def test_fingerprints_link_like_all_pairs(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(4)]
    codes = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(700)}
    codes = sorted(codes | {0, 1, (1 << 64) - 1} | {rng.getrandbits(64) for _ in range(300)})
    rows = [(c - (1 << 64) if c >> 63 else c, i) for i, c in enumerate(codes)]
    table = spark.createDataFrame(rows, "fingerprint long, doc_id long")
    got = {r["node"]: r["component"] for r in components(simhash.links(table)).collect()}
    array, label = np.array(codes, np.uint64), list(range(len(codes)))
    for i in range(len(codes)):  # a plain flood over all pairs
        todo = [i] if label[i] == i else []
        while todo:
            at = todo.pop()
            for j in np.flatnonzero(np.bitwise_count(array ^ array[at]) <= 4):
                if label[j] > i:
                    label[j] = i
                    todo.append(j)
    assert [got.get(i, i) for i in range(len(codes))] == label


def test_near_duplicate_texts_keep_one_of_each(spark, odd_texts):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs(spark, odd_texts)).collect()}
    assert [found[i]["component_id"] for i in (0, 1, 2, 3, 4)] == [0, 0, 0, 3, 3]
    assert found[6]["fingerprint"] == found[3]["fingerprint"] and found[0]["fingerprint"] == 0
    kept = simhash.one_of_each(docs(spark, odd_texts).union(docs(spark, odd_texts)))
    assert kept.count() == len({r["component_id"] for r in found.values()}) and kept.columns == docs(spark, []).columns


def test_rows_that_share_or_lack_a_doc_id_are_kept(spark):
    rng = random.Random(6)
    texts = [prose(rng, 60) for _ in range(6)]
    rows = [(i, t) for i, t in zip((7, 7, None, None, 2, 9), texts)] + [(1, texts[5]), (None, texts[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["text"] for r in simhash.one_of_each(table).collect()) == sorted(texts)
    found = simhash.near_duplicates(table).collect()
    ids = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found)
    assert ids == [(0, 0), (0, 0), (0, 7), (1, 1), (2, 2), (7, 7), (7, 7), (9, 1)]


def test_top_k_gathers_no_vectors_on_the_driver(spark):
    table = spark.range(200).selectExpr("id as vec_id", "array(double(id % 7), double(id % 11)) as embedding")
    found = exact_search.top_k(table.where("vec_id % 50 = 0"), table)
    assert found.count() == 20
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_top_k_equals_sorting(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-2, 3, 4).astype(float).tolist(), "x") for i in range(300)]
    rows += [(300, None, "x"), (301, [1.0, None, 0.0, 0.0], "x"), (302, [float("nan")] * 4, "x"), (303, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    table = table.withColumn("embedding", exact_search.whole_steps(F.col("embedding")))
    got = exact_search.top_k(table.where("vec_id % 50 = 0"), table).collect()
    v = np.array([r[1] for r in rows[:300]]) * 256
    want = []
    for q in range(0, 300, 50):
        order = [j for j in np.lexsort((np.arange(300), -(v @ v[q]))) if j != q][:5]
        want += [(q, k + 1, j, int(v[j] @ v[q])) for k, j in enumerate(order)]
    assert sorted(map(tuple, got)) == want


def test_top_lists_merge_as_a_tree(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "MERGE", 2)
    monkeypatch.setattr(exact_search, "SHARD_TILE", 20)
    rows = [(i, [float(i % 97)]) for i in range(1, 400)] + [(0, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = exact_search.top_k(table.where("vec_id = 0"), table, 9).orderBy("rank").collect()
    best = sorted(range(1, 400), key=lambda i: (-(i % 97), i))[:9]
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(n + 1, i, i % 97) for n, i in enumerate(best)]


@pytest.mark.parametrize("stripe", [4, 4096])
def test_repeated_vectors_leave_room_for_others(spark, monkeypatch, stripe):
    monkeypatch.setattr(exact_search, "STRIPE", stripe)
    rows = [(0, [1.0])] + [(1, [float(90 + i)]) for i in range(40)] + [(i, [float(i)]) for i in range(2, 60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = exact_search.top_k(table.where("vec_id = 0"), table, 30).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, 129), *((i, i) for i in range(59, 30, -1))]


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LEAF", 100)
    monkeypatch.setattr(vector_dedup, "PART", 64)
    rng = np.random.default_rng(2)
    v = rng.standard_normal((600, 16))
    v[100:300] = v[0] + 0.05 * rng.standard_normal((200, 16))
    v[300:320] = v[5]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(600, None), (601, [0.0] * 16), (602, [float("inf")] * 16), (603, [1.0])]
    got = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (u @ u.T >= 0.95).sum(axis=1) - 1
    assert [r["n_links"] for r in got] == [*links, 0, 0, 0, 0]
    assert {r["component_id"] for r in got[100:300]} == {0} and {r["component_id"] for r in got[300:320]} == {5}
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in got)


def test_large_leaves_are_split_again_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LEAF", 50)
    monkeypatch.setattr(vector_dedup, "SAMPLE", 60)
    rng = np.random.default_rng(4)
    v = rng.standard_normal((6000, 64))
    v[3000:] = v[:3000] + 0.15 * rng.standard_normal((3000, 64))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    whole = table.select(F.col("embedding").alias("v"), "vec_id", F.lit(1).cast("long").alias("copies"))
    sizes = vector_dedup.on_leaves(whole).select(F.explode("leaves").alias("leaf")).groupBy("leaf").count()
    assert sizes.agg(F.max("count")).first()[0] <= 200 < 6000 / 8
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = int((u @ u.T >= 0.95).sum()) - 6000
    found = vector_dedup.near_duplicates(table).agg(F.sum("n_links")).first()[0]
    assert 0.97 * links <= found <= links


def test_url_rules_and_trees(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    urls = [None, "nothing", "http://A.Example.org/es/1?x=1", "https://example.org/en", "http://b.com/de/9#t", "http://notorg/", "http://x.org"]
    urls += [f"http://s{i}.com/de/{i}" for i in range(40)] + [f"http://s{i}.org/en/" for i in range(40)]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["row"]["page_id"]: r for r in url_filter.judge_urls(table, rules).collect()}
    assert [got[i]["rule"] for i in range(7)] == [None, None, "example.org/es/", "org/", "com/de/", None, None]
    assert (got[2]["host"], got[2]["path"], got[0]["host"]) == ("a.example.org", "/es/1", "")
    assert len(got) == len(urls) and {r["verdict"] for r in got.values()} == {"allow", "block"}
    assert url_filter.judge_urls(table.limit(0), rules).count() == 0


def test_personal_data_spans_terms_and_masks(spark):
    """Addresses, numbers and names here are made up."""
    base = ["mail a.b@x-y.example.com, or +49 (170) 123-4567!", "ip 10.0.0.255 not 10.0.0.256 é", "card 4111 1111-1111 1111 ok 4111111111111112",
            "a@b.c_d@e.f \x01 1.2.3.4.5.6.7.8", None, "", "7" * 50_000, "a@b" + ".c" * 20_000]
    place = ["met {} at noon", "wrote to {} twice", "asked {} for help", "thanked {} again", "paid {} back"]
    named = [f"{p.format('Zorblatt')} zor@mail.example.com number{i}{i} {q}" for i, (p, q) in enumerate(zip(place, ("about rain", "on monday", "under trees", "without shoes", "despite snow")))]
    found = {r["row"]["doc_id"]: r for r in personal_data.personal_spans(docs(spark, base + named)).withColumn(
        "clean", personal_data.masked(F.col("row.text"), F.col("spans"))).collect()}
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    for i, text in enumerate(base + named):
        got = [(s["start"], s["end"]) for s in found[i]["spans"] if s["kind"] == "email"]
        assert got == [m.span() for m in email.finditer(text or "")]
    assert found[0]["clean"] == "mail [EMAIL], or [PHONE]!" and found[1]["clean"] == "ip [IP] not 10.0.0.256 é"
    assert found[2]["clean"] == "card [CARD] ok 4111111111111112" and found[4]["clean"] is None
    assert all("orblatt" not in found[len(base) + i]["clean"] for i in range(5))


def test_copies_do_not_hide_a_revealing_name(spark):
    """The name and its address are made up."""
    place = ["met {} at noon", "wrote to {} twice", "asked {} for help", "thanked {} again", "paid {} back"]
    ends = ["about rain", "on monday", "under trees", "without shoes", "despite snow"]
    texts = [f"{p.format('Zorblatt')} zor@mail.example.com {q}" for p, q in zip(place, ends)]
    spans = personal_data.personal_spans(docs(spark, texts * 3)).select("spans").collect()
    assert len(spans) == 15 and all("Zorblatt" in {s["value"] for s in r["spans"] if s["kind"] == "name"} for r in spans)


def test_names_in_signatures_are_found_and_reused_passages_count_once(spark):
    """Names, addresses and letters are made up."""
    rng = random.Random(4)
    letters = [f"{prose(rng, 30)}. Anna Zorblatt, Sales Manager, zor@mail.example.com" for _ in range(5)]
    passage = f"{prose(rng, 20)} Quibberly qui@mail.example.com {prose(rng, 20)}"
    reused = [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(5)]
    spans = personal_data.personal_spans(docs(spark, letters + reused)).select("row.doc_id", "spans").collect()
    names = {r["doc_id"]: {s["value"] for s in r["spans"] if s["kind"] == "name"} for r in spans}
    assert all({"Anna", "Zorblatt"} <= names[i] for i in range(5)) and not any(names[i] for i in range(5, 10))


def test_toxicity_finds_misspellings_and_spares_quotations(spark):
    """The insults are made-up words."""
    automaton = LexiconAutomaton(["grumblor", "snarv"])
    assert [automaton.find(w) for w in ("grumblor", "grumbblor", "grumbor", "grimblor", "grmblr", "snarv", "snar", "")] == [
        ("grumblor", 0), ("grumblor", 1), ("grumblor", 1), ("grumblor", 1), None, ("snarv", 0), ("snarv", 1), None]
    rng = random.Random(1)
    texts = [prose(rng, 40) + (" you grumblor " if i % 4 == 0 else " ") + prose(rng, 5) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs(spark, texts), labels)
    extra = [None, "", "what a grumblorr you are", 'they wrote "grumblor" on the wall']
    scores = {r["doc_id"]: r["score"] for r in model.score(docs(spark, texts + extra)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert [scores[200 + i] >= 0.5 for i in range(4)] == [False, False, True, False]
    assert model.score(docs(spark, texts), only_below=0.5).count() == 150
    assert ToxicityModel({}).score(docs(spark, ["any"])).first()["score"] < 0.5


def test_toxicity_finds_signs_in_place_of_letters():
    """The insult is a made-up word."""
    model = ToxicityModel({("grumblor", 0): 0.9, ("grumblor", 1): 0.9})
    for text in ("you gr0mblor", "you gr*mblor!", "you-grumbl0r", "a grum-blor", "x.y.grumblor", "a" * 50 + "-grumb1or"):
        assert model.score_text(text, {}) >= 0.5, text
    assert model.hits("so,gr_mblor", {}) == [(3, 11, "grumblor", 1)]
    assert model.score_text("gr**mblor gr mblor 9", {}) < 0.5


def test_toxicity_of_abuse_beside_reporting_words():
    """The insult is a made-up word."""
    model = ToxicityModel({("grumblor", 0): 0.9})
    for text in ("I called you twice, you grumblor", "you grumblor, she said", "mark my word, grumblor"):
        assert model.score_text(text, {}) >= 0.5, text
    for text in ("the word grumblor is old", 'he said "you grumblor" to me', "they wrote: grumblor"):
        assert model.score_text(text, {}) < 0.5, text


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    texts = [prose(rng, 50).upper() + "!!" if i % 3 == 0 else prose(rng, 50) for i in range(300)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None)], "doc_id long, quality int")
    model = fit_quality(docs(spark, texts), labels)
    scores = {r["id"]: r["score"] for r in model.score(docs(spark, texts)).select(F.col("row.doc_id").alias("id"), "score").collect()}
    right = sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert right >= 95 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 302
    assert fit_quality(docs(spark, texts), labels.limit(0)).score(docs(spark, [None])).first()["score"] == 0.5


def test_empty_tables(spark):
    none, words, bytes_ = docs(spark, []), tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")
    assert simhash.near_duplicates(none).count() == 0
    assert word_table.encode(none, words).count() == 0
    assert packing.place_pieces(packing.token_pieces(none, bytes_)).count() == 0
    assert personal_data.personal_spans(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_dedup.near_duplicates(vectors).count() == 0
    assert exact_search.top_k(vectors, vectors).count() == 0
