"""From raw documents to training sequences: filter, remove repetition, and pack.

Each stage takes the documents that the stage before it kept.  Every row is judged
by its own text, whether its doc_id is null, repeated or unique.  Null and empty
texts are too short for the quality rules and go.  Of rows that agree in doc_id and
text one stays.  Columns of the documents keep their values, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.line_dedup import remove_repeated_passages
from roadwatch.llm.near_dedup import near_duplicates
from roadwatch.llm.packing import pack_documents
from roadwatch.llm.quality import quality_rules
from roadwatch.llm.queries import TOXIC, references, toxicity_model
from roadwatch.llm.shared import written
from roadwatch.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not toxic, by a model learned from the labelled ones."""
    others = [c for c in docs.columns if c != "text"]
    scored = score_toxicity(docs.select(F.struct(*others).alias("others"), "text"), toxicity_model(spark, sf_dir))
    return scored.where(F.col("score") < TOXIC).select("others.*", "text").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass every quality rule."""
    judged = quality_rules(docs.select(_row_key("text", "lang"), "text", "lang"), references(spark, sf_dir), key="row_key")
    rejected = written(judged.where(~F.col("kept")).select(F.col("doc_id").alias("row_key")).distinct(), "rejected")
    return docs.join(rejected, _row_key("text", "lang") == rejected["row_key"], "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has too; n_chars follows the text."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    left = remove_repeated_passages(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    found = {c: F.col("others")[c] for c in others} | {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[found[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    keys = docs.select(_row_key("doc_id", "text"), "text")
    rejected = written(near_duplicates(keys, key="row_key").where(~F.col("kept")).select(F.col("doc_id").alias("row_key")).distinct(), "rejected")
    repeated = written(keys.groupBy("row_key").count().where("count > 1").select("row_key"), "repeated")
    kept = docs.join(rejected, _row_key("doc_id", "text") == rejected["row_key"], "left_anti")
    same_row = _row_key("doc_id", "text") == repeated["row_key"]
    one_each = kept.join(repeated, same_row, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same_row, "left_anti").unionByName(one_each)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents as pieces of sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


def _row_key(*columns: str) -> Column:
    """A number for the values of a row's columns, by which its verdict finds it again."""
    return F.xxhash64(*[F.struct(c) for c in columns]).alias("row_key")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents; each stage's result is written to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
