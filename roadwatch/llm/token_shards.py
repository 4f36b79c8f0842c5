"""Documents as files of raw token ids, with constant-time access by document key.

A shard is a pair of files.  The payload holds nothing but the ids of its
documents in ascending key order, as little-endian integers of 2 or 4 bytes, so
a training loader can map it into memory.  The index holds the documents' keys
and borders, and a minimal perfect hash from key to document.  A manifest table
lists the shards.  Tasks that run again write new files, and only the files of
the finished attempt are listed.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm.encoding import encoder, read_tokenizer
from roadwatch.llm.key_index import build_index, find

#: Bytes of a payload after which the next document opens a new shard.
SHARD_BYTES = 32 << 20
#: Texts encoded in one go.
TEXTS_AT_ONCE = 500

MANIFEST = "file string, n_unkeyed bigint, first_key bigint, last_key bigint, n_docs bigint, n_tokens bigint, id_bytes int"


class _Shard:
    """Collects the documents of one shard; payload bytes go to the file at once."""

    def __init__(self, store: fs.FileSystem, folder: str, id_bytes: int):
        self.store, self.path, self.id_bytes = store, f"{folder}/{uuid.uuid4().hex}", id_bytes
        self.keys: list[int | None] = []
        self.ends: list[int] = [0]
        self.payload = store.open_output_stream(f"{self.path}.ids")

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.payload.write(ids.astype(f"<u{self.id_bytes}").tobytes())
        self.keys.append(key)
        self.ends.append(self.ends[-1] + len(ids))

    def close(self) -> dict:
        self.payload.close()
        unkeyed = self.keys.count(None)
        keys = np.array(self.keys[unkeyed:], np.int64)
        distinct, first = np.unique(keys, return_index=True)
        index = build_index(distinct, first + unkeyed)
        with self.store.open_output_stream(f"{self.path}.index") as out:
            np.savez(held := io.BytesIO(), keys=keys, ends=np.array(self.ends), **index)
            out.write(held.getvalue())
        return {
            "file": self.path.rpartition("/")[2], "n_unkeyed": unkeyed,
            "first_key": int(keys[0]) if len(keys) else None, "last_key": int(keys[-1]) if len(keys) else None,
            "n_docs": len(self.keys), "n_tokens": self.ends[-1], "id_bytes": self.id_bytes,
        }


def write_shards(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, append end_id, and write shards and their manifest to a new folder on shared storage.

    tokenizer is the path of a tokenizers file.  A null or empty text becomes
    end_id alone.  Rows that repeat a key are all stored, next to each other;
    access by key finds the first.  Rows without a key come first in the files
    and can only be read in order.
    """
    spec = read_tokenizer(tokenizer)
    id_bytes = 2 if max(Tokenizer.from_str(spec).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = fs.FileSystem.from_uri(f"{folder}/shards")
        store.create_dir(at, recursive=True)
        end, shard, done = np.array([end_id], "<u4").tobytes(), None, []
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                encoded = encoder(spec).ids([t or "" for t in part.column(1).to_pylist()])
                for k, ids in zip(part.column(0).to_pylist(), encoded):
                    if shard and shard.ends[-1] * id_bytes >= SHARD_BYTES:
                        done.append(shard.close())
                        shard = None
                    shard = shard or _Shard(store, at, id_bytes)
                    shard.add(k, np.frombuffer(ids + end, "<u4"))
        if shard:
            done.append(shard.close())
        schema = pa.schema([(f.name, pa.int64()) for f in manifest_schema])
        schema = schema.set(0, pa.field("file", pa.string())).set(6, pa.field("id_bytes", pa.int32()))
        yield pa.RecordBatch.from_pylist(done, schema)

    manifest_schema = docs.sparkSession.createDataFrame([], MANIFEST).schema
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    ordered.sortWithinPartitions("key").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def _open(folder: str, file: str) -> tuple[dict[str, np.ndarray], pa.NativeFile]:
    store, at = fs.FileSystem.from_uri(f"{folder}/shards")
    with store.open_input_file(f"{at}/{file}.index") as f:
        index = dict(np.load(io.BytesIO(f.read())))
    return index, store.open_input_file(f"{at}/{file}.ids")


def _ids(index: dict[str, np.ndarray], payload: pa.NativeFile, doc: int, id_bytes: int) -> np.ndarray:
    start, end = index["ends"][doc : doc + 2].tolist()
    return np.frombuffer(payload.read_at((end - start) * id_bytes, start * id_bytes), f"<u{id_bytes}").astype("<u4")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document, found through its shard's index: key, position of its first id among all ids, count, checksum.

    start counts the ids of all documents before it in key order; ids_crc32 is
    the checksum of its ids as little-endian 32-bit integers.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy(F.col("first_key").asc_nulls_first(), "last_key", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            index, payload = _open(folder, shard["file"])
            keys, unkeyed = index["keys"], shard["n_unkeyed"]
            repeat = np.arange(len(keys)) - np.searchsorted(keys, keys)
            numbers = [*range(unkeyed), *(find(index, keys) + repeat).tolist()]
            sums = [zlib.crc32(_ids(index, payload, n, shard["id_bytes"])) for n in numbers]
            starts = index["ends"][numbers] + shard["start"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([None] * unkeyed + keys.tolist(), pa.int64()), pa.array(starts, pa.int64()),
                 pa.array(np.diff(index["ends"])[numbers], pa.int64()), pa.array(sums, pa.int64()),
                 pa.array([shard["file"]] * len(numbers))],
                ["key", "start", "n_tokens", "ids_crc32", "shard"],
            )

    spread = placed.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint, shard string")


def find_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The ids of the documents with the keys in the first column of keys; unknown keys give no row.

    The driver holds two numbers for each shard, a few megabytes for a hundred
    terabytes of ids.
    """
    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").where("last_key is not null")
    shards = shards.orderBy("last_key", "first_key").select("last_key", "file", "id_bytes").toPandas()
    last, files, id_bytes = shards["last_key"].to_numpy(np.int64), shards["file"].tolist(), int(shards["id_bytes"].max() if len(shards) else 4)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(0).drop_null().to_numpy(zero_copy_only=False)
            at = np.searchsorted(last, wanted)
            yield pa.RecordBatch.from_arrays([pa.array(wanted[at < len(last)]), pa.array(at[at < len(last)])], ["key", "shard"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, index, payload = None, {}, None
        for batch in batches:
            keys, shards = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for shard in np.unique(shards).tolist():
                if shard != number:
                    number, (index, payload) = shard, _open(folder, files[shard])
                wanted = keys[shards == shard]
                docs = find(index, wanted)
                found = [_ids(index, payload, d, id_bytes) for d in docs[docs >= 0].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted[docs >= 0]), pa.array(found, pa.list_(pa.int64()))], ["key", "ids"]
                )

    wanted = keys.select(F.col(keys.columns[0]).cast("long").alias("key")).mapInArrow(assign, "key bigint, shard bigint")
    return wanted.repartition("shard").sortWithinPartitions("shard").mapInArrow(read, "key bigint, ids array<bigint>")
