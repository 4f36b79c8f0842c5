"""The corpus pipeline on small tables with null and repeated ids and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, passages string, removed_lines string, kept string"


def prose(seed, words=120):
    r = random.Random(seed)
    return " ".join(r.choice(["the", "of", "and"] + [f"{r.choice('bcdfglmnprst')}{r.choice('aeiou')}{r.choice('lnrst')}{r.choice('aeiou')}" for _ in range(5)]) for _ in range(words))


def folder(spark, tmp_path, rows):
    """A folder with these (doc_id, text) rows as documents, besides labelled ones; toxic texts are made up of one word."""
    labelled = [(1000 + i, prose(i) + " vile" * (i % 2) * 9) for i in range(60)]
    docs = [(i, t, "en", "web", len(t or ""), "a", "b", "c", "d") for i, t in labelled + rows]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 2 == 0), i % 2) for i, _ in labelled]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_judges_rows_by_their_own_text(spark, tmp_path):
    good, other, toxic = prose("good"), prose("other"), prose("bad") + " vile" * 9
    rows = [(1, good), (1, good), (1, "too short"), (1, toxic), (None, other), (None, "short"), (2, None), (3, ""), (4, good + " end")]
    path = folder(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{path}/documents.parquet").where("doc_id is null or doc_id < 1000")
    left = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.written(stage(spark, docs, path), name.replace(" ", "-"))
        left.append(sorted((x.doc_id or 0, x.text or "") for x in docs.collect()))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert {(x.score, x.passages, x.removed_lines, x.kept) for x in docs.collect()} == {("a", "b", "c", "d")}
    assert (1, toxic) not in left[0] and (1, good) in left[0]
    assert left[1] == sorted([(1, good), (1, good), (0, other), (4, good + " end")])
    assert left[2] == left[1]
    assert len(left[3]) == 2 and (0, other) in left[3]
    packed = corpus_pipeline.STAGES[4][1](spark, docs, path)
    assert packed.count() >= 2


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    path = folder(spark, tmp_path, [])
    docs = spark.read.parquet(f"{path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, path)
        assert docs.count() == 0
