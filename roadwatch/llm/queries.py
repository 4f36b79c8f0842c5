"""The corpus operators applied to a folder of tables, each as f(spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.language import fit_language, predict_language
from roadwatch.llm.licenses import scan_licenses
from roadwatch.llm.line_dedup import remove_repeated_passages
from roadwatch.llm.near_dedup import near_duplicates
from roadwatch.llm.packing import pack_documents
from roadwatch.llm.phrases import collocations
from roadwatch.llm.pieces import decode_pieces, encode_pieces
from roadwatch.llm.section_tokens import count_section_tokens
from roadwatch.llm.shared import shared_folder
from roadwatch.llm.token_shards import read_shards, write_shards
from roadwatch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from roadwatch.llm.vector_dedup import near_duplicate_vectors

#: Score from which a document counts as toxic.
TOXIC = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards, read them back, and return each one's place and checksum."""
    target = shared_folder(spark, "token-shards")
    write_shards(_table(spark, folder, "documents"), target, _tokenizer(), end_id=2)
    return read_shards(spark, target).withColumnRenamed("key", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; one row per piece, with its ids' checksum."""
    pieces = pack_documents(_table(spark, folder, "documents"), _tokenizer(), end_id=0)
    return pieces.select(
        F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=85)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more, their links and groups."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.93)


def _held_out() -> Column:
    """A third of the documents, never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Word scores learned from the labelled documents outside the held-out third."""
    labels = _table(spark, folder, "labels").where(~_held_out())
    return fit_toxicity(_table(spark, folder, "documents"), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; predicted marks scores of 0.7 or more."""
    scored = score_toxicity(_table(spark, folder, "documents").select("doc_id", "text"), toxicity_model(spark, folder))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages"
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has too."""
    return remove_repeated_passages(_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(_table(spark, folder, "documents"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(_table(spark, folder, "documents"), model), model)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", restored.alias("restored"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each line of every document takes up."""
    return count_section_tokens(_table(spark, folder, "documents"), _tokenizer(), ["text"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model learned from those outside the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predicted = predict_language(docs.select("doc_id", "text"), fit_language(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))
