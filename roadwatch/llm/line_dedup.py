"""Passages that several documents share, removed from all but the first of them.

Documents are cut into chunks of lines.  Where a chunk ends depends only on the
lines around the cut (a rolling hash over line hashes), so a passage is cut the
same way wherever it stands, whatever precedes it.  One way of cutting leaves the
lines at a passage's ends joined to their changing neighbours, so several
independent ways are used.  A chunk known from an earlier document says where the
two documents may run parallel; their lines are then compared in step, and a
stretch of equal lines is removed if it is long enough to be a passage.  Lines
that come from different documents never add up to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.shared import written

#: Independent ways of cutting, and the lines that the rolling hash spans on either side of a cut.
CUTTINGS, WINDOW = 8, 2
#: Words from which several repeated lines are a passage, and from which a single line is.
PASSAGE_WORDS, LINE_WORDS = 40, 50


def _rolling(hashes: Column, at: Column) -> Column:
    """Hash of the window of line hashes that begins at the given index (from 0)."""
    return F.xxhash64(*[F.get(hashes, at + k) for k in range(WINDOW)])


def _chunks(hashes: Column) -> Column:
    """(way, first, length, hash) of all chunks of a text's lines, for every way of cutting."""
    size = F.size(hashes)

    def cut(way: int) -> Column:
        # One bit of the hash of the lines after a place, or another of those before it, makes the place a cut.
        def is_cut(place: Column) -> Column:
            after = F.getbit(_rolling(hashes, place), F.lit(way))
            before = F.getbit(_rolling(hashes, F.greatest(place - WINDOW, F.lit(0))), F.lit(way + 32))
            return (place == 0) | (after == 1) | (before == 1)

        starts = F.filter(F.sequence(F.lit(0), size - 1), is_cut)
        return F.get(F.transform(F.array(starts), lambda s: F.transform(s, lambda first, k: F.struct(
            F.lit(way).alias("way"), first.alias("first"), (F.coalesce(F.get(s, k + 1), size) - first).alias("length"),
            F.xxhash64(F.slice(hashes, first + 1, F.coalesce(F.get(s, k + 1), size) - first)).alias("chunk"),
        ))), F.lit(0))

    return F.flatten(F.array(*[cut(way) for way in range(CUTTINGS)]))


def _stretches(lines: Column) -> Column:
    """(first, last) of the runs of consecutive numbers in a sorted array."""

    def runs(x: Column) -> Column:
        firsts = F.filter(x, lambda line, k: F.coalesce(F.get(x, k - 1) != line - 1, F.lit(True)))
        lasts = F.filter(x, lambda line, k: F.coalesce(F.get(x, k + 1) != line + 1, F.lit(True)))
        return F.zip_with(firsts, lasts, lambda first, last: F.struct(first.alias("first"), last.alias("last")))

    return F.get(F.transform(F.array(lines), runs), F.lit(0))


def _without(lines: Column, gone: Column) -> Column:
    """The lines outside the given stretches."""
    before = F.transform(gone, lambda g, k: F.slice(
        lines, F.coalesce(F.get(gone, k - 1)["last"], F.lit(-1)) + 2, g["first"] - F.coalesce(F.get(gone, k - 1)["last"], F.lit(-1)) - 1
    ))
    end = F.coalesce(F.get(gone, F.size(gone) - 1)["last"], F.lit(-1))
    return F.concat(F.flatten(before), F.slice(lines, end + 2, F.size(lines)))


def _parallel(chunks: DataFrame, hashes: DataFrame) -> DataFrame:
    """(doc, version, first, last, from_doc, from_version, shift): the stretches of lines that an earlier document has too.

    Line n of the one equals line n - shift of the other, the first document with a chunk that both hold.
    """
    place = F.min(F.struct("doc", "version", "first")).alias("least")
    shared = written(chunks.groupBy("chunk").agg(place, F.max("doc").alias("most")).where("least.doc < most").select("chunk", "least"), "shared-chunks")
    pairs = chunks.join(shared, "chunk").where("doc > least.doc").select(
        "doc", "version", F.col("least.doc").alias("from_doc"), F.col("least.version").alias("from_version"), (F.col("first") - F.col("least.first")).alias("shift")
    ).distinct()
    earlier = hashes.select(F.col("doc").alias("from_doc"), F.col("version").alias("from_version"), F.col("hashes").alias("earlier"))
    both = pairs.join(earlier, ["from_doc", "from_version"]).join(hashes, ["doc", "version"])
    equal = F.filter(F.sequence(F.lit(0), F.size("hashes") - 1), lambda k: F.get("hashes", k) == F.get("earlier", k - F.col("shift")))
    return both.select("doc", "version", "from_doc", "from_version", "shift", F.inline(_stretches(equal)))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """docs with the passages gone that a document with a smaller key has too; all rows and columns stay.

    Adds removed_lines, the count of lines taken out; a column of this name is
    replaced.  A passage is several lines with passage_words words or one line
    with LINE_WORDS, which one earlier document has in the same order.  The first
    document that holds a passage keeps it, so every line survives somewhere.
    Repetition within one document, or between rows with equal keys, is left
    alone, and so are rows with a null key or text.  A text that holds nothing new
    becomes empty.  A passage that begins or ends inside a line is found without
    that line.
    """
    version = F.xxhash64(text)  # with the key, it names a row even where keys repeat
    hashes = F.transform(F.split(F.col(text), "\n"), lambda line: F.xxhash64(line))
    doc = docs.where(F.col(key).isNotNull() & (F.length(text) > 0)).select(F.col(key).alias("doc"), version.alias("version"), hashes.alias("hashes"))
    doc = written(doc.dropDuplicates(["doc", "version"]), "line-hashes")
    chunks = doc.select("doc", "version", F.explode(F.get(F.transform(F.array("hashes"), _chunks), F.lit(0))).alias("c"))
    chunks = written(chunks.select("doc", "version", "c.first", "c.length", "c.chunk"), "line-chunks")
    parallel = written(_parallel(chunks, doc), "parallel-lines")
    again = parallel.groupBy("doc", "version").agg(F.collect_set(F.struct("first", "last")).alias("again"))
    source = parallel.select(
        F.col("from_doc").alias("doc"), F.col("from_version").alias("version"), F.explode(F.sequence(F.col("first") - F.col("shift"), F.col("last") - F.col("shift"))).alias("line")
    ).groupBy("doc", "version").agg(F.collect_set("line").alias("first_seen"))
    marks = again.join(source, ["doc", "version"], "full")

    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("doc"), version.alias("version"))
    rows = written(rows.join(marks, ["doc", "version"], "left").select("row", "again", "first_seen"), "marked-documents")
    lines = F.split(F.col("row")[text], "\n")

    def is_passage(x: Column, stretch: Column) -> Column:
        joined = F.array_join(F.slice(x, stretch["first"] + 1, stretch["last"] - stretch["first"] + 1), " ")
        least = F.when(stretch["first"] == stretch["last"], max(passage_words, LINE_WORDS)).otherwise(passage_words)
        return F.size(F.array_remove(F.split(joined, r"[\x20\x09-\x0D]+"), "")) >= least

    passages = F.get(F.transform(F.array(lines), lambda x: F.filter("again", lambda stretch: is_passage(x, stretch))), F.lit(0))
    in_passages = F.array_sort(F.array_distinct(F.flatten(F.transform(passages, lambda p: F.sequence(p["first"], p["last"])))))
    rows = rows.withColumn("gone", F.coalesce(_stretches(in_passages), F.array().cast("array<struct<first:int,last:int>>")))

    # Equal hashes stand for equal bytes only if all lines with a hash are the same.
    gone = F.flatten(F.transform("gone", lambda g: F.sequence(g["first"], g["last"])))
    compared = F.concat(gone, F.coalesce("first_seen", F.array().cast("array<int>")))
    texts = rows.where(F.size(compared) > 0).select(
        F.explode(F.get(F.transform(F.array(lines), lambda x: F.transform(compared, lambda k: F.get(x, k))), F.lit(0))).alias("line")
    ).distinct()
    clashing = [r[0] for r in texts.groupBy(F.xxhash64("line").alias("hash")).count().where("count > 1").select("hash").collect()]
    if clashing:  # once in billions of billions of pairs; passages with such a line stay
        differs = F.get(F.transform(F.array(lines), lambda x: F.filter("gone", lambda g: ~F.exists(
            F.slice(x, g["first"] + 1, g["last"] - g["first"] + 1), lambda line: F.xxhash64(line).isin(clashing)
        ))), F.lit(0))
        rows = rows.withColumn("gone", differs)

    left = F.get(F.transform(F.array(lines), lambda x: F.array_join(_without(x, F.col("gone")), "\n")), F.lit(0))
    changed = F.when(F.size("gone") > 0, left).otherwise(F.col("row")[text])
    removed = F.aggregate("gone", F.lit(0), lambda total, g: total + g["last"] - g["first"] + 1)
    return rows.select(
        *[(changed if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c != "removed_lines"], removed.alias("removed_lines")
    )
