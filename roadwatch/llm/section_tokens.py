"""Token counts of the fields and lines of documents, as the whole document is encoded.

Sections encoded one by one give other tokens than the document does, so counts
would not add up.  Here a document is encoded once.  A byte-level token covers
exactly the bytes it was made from, which places it among the sections.  A token
that crosses a border counts for one section, by a fixed rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm.encoding import encoder, read_tokenizer

#: Texts encoded in one go.
TEXTS_AT_ONCE = 500


def _token_bytes(spec: str) -> np.ndarray:
    """How many bytes each id of a byte-level vocabulary covers."""
    tokenizer = Tokenizer.from_str(spec)
    lengths = np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())])
    for i, token in tokenizer.get_added_tokens_decoder().items():
        lengths[i] = len(token.content.encode())
    return lengths


def count_section_tokens(
    docs: DataFrame, tokenizer: str, fields: list[str], key: str = "doc_id", joint: str = "\n",
    crossing: Literal["first", "last"] = "first",
) -> DataFrame:
    """(doc_id, field, line, n_chars, n_tokens) for every line of every field, in documents made of the fields joined.

    tokenizer is the path of a byte-level tokenizers file.  A line holds its line
    break, and the last line of a field the joint that follows.  A token that
    crosses a border counts for the section with its first byte, or its last.  A
    null field counts as empty: one line without characters.  The counts of
    a document's lines add up to its tokens.
    """
    spec = read_tokenizer(tokenizer)
    covers = _token_bytes(spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                keys, *columns = (c.to_pylist() for c in batch.slice(i, TEXTS_AT_ONCE).columns)
                parts = [[t or "" for t in row] for row in zip(*columns)]
                out = [_sections(row, np.frombuffer(ids, "<u4")) for row, ids in zip(parts, encoder(spec).ids([joint.join(p) for p in parts]))]
                sizes = [len(o[0]) for o in out]
                arrays = [np.concatenate(c) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()).take(pa.array(np.repeat(np.arange(len(keys)), sizes))),
                     pa.array(fields).take(pa.array(arrays[0])), *(pa.array(a, pa.int64()) for a in arrays[1:])],
                    ["doc_id", "field", "line", "n_chars", "n_tokens"],
                )

    def _sections(texts: list[str], ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Field, line within it, characters and tokens of each section."""
        data = [np.frombuffer((t + (joint if k < len(texts) - 1 else "")).encode(), np.uint8) for k, t in enumerate(texts)]
        inner = [np.flatnonzero(np.frombuffer(t.encode(), np.uint8) == 10) + 1 for t in texts]
        before = np.cumsum([0, *map(len, data)])
        starts = np.concatenate([np.concatenate([[0], x]) + b for x, b in zip(inner, before)])
        field = np.repeat(np.arange(len(texts)), [len(x) + 1 for x in inner])
        line = np.concatenate([np.arange(len(x) + 1) for x in inner])
        characters = np.concatenate([[0], np.cumsum((np.concatenate(data) & 0xC0) != 0x80)])
        ends = np.cumsum(covers[ids])
        at = ends - covers[ids] if crossing == "first" else ends - 1
        tokens = np.bincount(np.searchsorted(starts, at, side="right") - 1, minlength=len(starts))
        return field, line, np.diff(characters[[*starts, before[-1]]]), tokens

    return docs.select(F.col(key).cast("long").alias("doc_id"), *fields).mapInArrow(
        count, "doc_id bigint, field string, line bigint, n_chars bigint, n_tokens bigint"
    )
