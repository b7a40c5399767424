"""The stages from documents to training sequences, with rows made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

from weftgraph.session import cut_lineage

COLUMNS = "doc_id long, text string, source string, lang string, n_chars long, id int, label int, known int, row string, spans int"
PLAIN = ["river", "stone", "garden", "window", "paper", "yellow", "morning", "bridge", "candle", "forest", "harbour", "meadow"]
INSULT = "grumblor"  # a made-up word


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """120 documents: every 4th is spam, every 5th of the others toxic; the last ones repeat a text or lack an id."""
    rng, path = random.Random(5), str(tmp_path_factory.mktemp("pipeline"))
    texts, labels = [], []
    for i in range(120):
        bad, toxic = i % 4 == 0, i % 4 != 0 and i % 5 == 0
        words = rng.choices(["CLICK!!", "WIN", "CA$H", "BUY", "NOW!!"] if bad else PLAIN, k=60)
        texts.append(" ".join(words) + (f" you {INSULT}" if toxic else ""))
        labels.append((i, int(not bad), int(toxic)))
    rows = [(i, t) for i, t in enumerate(texts)] + [(200, texts[1]), (201, texts[1])]
    rows += [(None, " ".join(rng.choices(PLAIN, k=60)) + " write to jo@mail.example.com"), (None, " ".join(rng.choices(PLAIN, k=60)))]
    rows = [(i, t, "s", "en", len(t), 1, 0, 2, "x", 3) for i, t in rows]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")], name
        docs = cut_lineage(docs, name)
        kept[name] = sorted((r.doc_id is not None, r.doc_id or 0) for r in docs.collect())
    good = [i for i in range(120) if i % 4]
    clean = [i for i in good if i % 5]
    missing = [(False, 0)] * 2
    assert kept["quality"] == missing + [(True, i) for i in [*good, 200, 201]]
    assert kept["toxicity"] == missing + [(True, i) for i in [*clean, 200, 201]]
    assert kept["near_duplicates"] == missing + [(True, i) for i in clean]
    assert kept["personal_data"] == kept["near_duplicates"]
    masked = [r for r in docs.collect() if "[EMAIL]" in r.text]
    assert len(masked) == 1 and masked[0].n_chars == len(masked[0].text) and "jo@" not in masked[0].text
    sequences = corpus_pipeline.packed_sequences(spark, docs, folder).collect()
    assert len(sequences) == docs.count()


def test_stages_take_empty_tables_and_rows_of_nulls(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    nulls = spark.createDataFrame([(None,) * 10] * 2, COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name
        assert stage(spark, nulls, folder).count() >= 1, name
