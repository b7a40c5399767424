"""Rows without a doc_id, words close to insults, and extra columns, in the corpus operators."""

from __future__ import annotations

import random

import numpy as np

from weftgraph.llm import personal_data, token_store
from weftgraph.llm.quality import fit_quality
from weftgraph.llm.subword import tokenizer_file, word_encoder
from weftgraph.llm.toxicity import fit_toxicity, quoted


def test_names_are_masked_in_rows_without_a_doc_id(spark):
    """The name and its address are made up."""
    place = ["met {} at noon", "wrote to {} twice", "asked {} for help", "thanked {} again", "paid {} back"]
    texts = [f"{p.format('Zorblatt')} zor@mail.example.com after rain {i}" for i, p in enumerate(place)]
    rows = [(i if i > 1 else None, t) for i, t in enumerate(texts)] + [(None, "another text"), (None, None)]
    found = personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    clean = found.select("row", personal_data.masked(found.row.text, found.spans).alias("clean")).collect()
    assert len(clean) == len(rows)
    assert not any("Zorblatt" in (r.clean or "") for r in clean)
    assert {r.clean for r in clean if r.row.doc_id is None} >= {"another text", None}


def test_token_files_keep_large_and_missing_ids(spark, tmp_path):
    path, large = tokenizer_file("word_bpe_49k.json"), 2**60 + 1
    rows = spark.createDataFrame([(large, "one"), (None, "two words"), (5, None), (None, "")], "doc_id long, text string")
    token_store.write_tokens(rows, path, str(tmp_path / "store"))
    found = token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 5, large]
    library = word_encoder(path).library
    want = [library.encode(t, add_special_tokens=False).ids + [2] for t in ("", "two words", "", "one")]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == want


def test_ordinary_words_close_to_an_insult_are_no_misspellings(spark):
    rng = random.Random(2)
    plain = ["river", "stone", "garden", "window", "paper", "yellow", "morning", "bridge"]
    insults = ["idiot", "loser", "moron", "stupid"]
    texts = ["so " + " ".join(rng.choices(plain, k=12)) + (f" you {rng.choice(insults)}" if i % 3 == 0 else " you") for i in range(120)]
    columns = "doc_id long, text string, id int, label int, known int"
    docs = spark.createDataFrame([(i, t, 0, 1, 2) for i, t in enumerate(texts)], columns)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    for text in ("the idiom is old", "a loner sat there", "the moon rose", "they lose again"):
        assert model.score_text(text, {}) < 0.5, text
    for text in ("you m0ron", "so st*pid", "you idiiot", "what a loser"):
        assert model.score_text(text, {}) >= 0.5, text


def test_quotation_signs_count_in_pairs():
    assert quoted('he wrote "you fool" there', 14, 18)
    assert quoted("sie sagt „du Depp“ dazu", 13, 17)
    assert not quoted('a " b fool’ c', 6, 10)


def test_quality_with_clashing_columns(spark):
    rng = random.Random(3)
    good, bad = ["river", "stone", "garden", "window"], ["click", "win", "cash", "buy"]
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=30)), 1, 2, 3) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, label int, known int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    scores = fit_quality(docs, labels).score(docs).select("row.doc_id", "score").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores)
