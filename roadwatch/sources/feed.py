"""Raw CSV feed: line validation, strict per-file ingestion and lenient ingestion.

A feed line holds the eight report fields ``time,vid,spd,xway,lane,dir,seg,pos``
without a header.  The historical parser splits on commas, drops trailing
empty fields, requires at least eight fields and reads each of the first eight
as a signed decimal integer; fields after the eighth are ignored.  A field is
an optional ASCII ``+`` or ``-`` followed by one or more decimal digits, where
the digits of every script in the Basic Multilingual Plane count with their
digit values; anything else (spaces, quotes, points, letters, an empty field)
is malformed.  ``time``, ``spd`` and ``pos`` must fit 64 bits, the other five 32.

Every check is a built-in column expression: the digit translation is one
``translate`` call, the syntax one regular expression, the range a
``try_cast``.  Lines are judged independently, so validation is a map-only
stage; the per-file verdict is an aggregate with one row per file, which Spark
joins back to the lines (and broadcasts once it has measured it small).
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import POSITION_REPORT, REPORT_FIELDS


def _non_ascii_digits() -> tuple[str, str]:
    """Every decimal digit of the Basic Multilingual Plane outside ASCII, and its ASCII digit."""
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


# The digit translation table, built from the Unicode database by the rule above.
DIGITS_FROM, DIGITS_TO = _non_ascii_digits()

# Fields read as 64-bit integers (time, spd, pos); the other five are 32-bit.
WIDE_FIELDS = frozenset({"time", "spd", "pos"})

REASON_TOO_FEW = "too_few_fields"
REASON_NOT_INTEGER = "not_integer"
REASON_OUT_OF_RANGE = "out_of_range"

LINE_KEYS = ("source_file", "line_no")


def line_fields(line: Column) -> Column:
    """The comma-separated fields of ``line`` with trailing empty fields dropped,
    every decimal digit of another script replaced by its ASCII digit."""
    ascii_digits = F.translate(line, DIGITS_FROM, DIGITS_TO)
    return F.split(F.regexp_replace(ascii_digits, r",+\z", ""), ",", -1)


def _field_checks(fields: Column) -> list[tuple[str, Column, Column]]:
    """(name, syntax ok, typed value) for each of the eight fields."""
    out = []
    for i, name in enumerate(REPORT_FIELDS):
        raw = F.get(fields, i)
        syntax = raw.rlike(r"^[+-]?[0-9]+\z")
        typ = POSITION_REPORT[name].dataType.simpleString()
        out.append((name, syntax, raw.try_cast(typ)))
    return out


def judge_lines(lines: DataFrame) -> DataFrame:
    """Add the verdict of every line and its typed fields.

    Adds ``valid``, ``reason`` (null, 'too_few_fields', 'not_integer' or
    'out_of_range'), ``bad_field`` (1-based, null unless a field decided) and
    the eight typed fields, null unless the line is valid.
    """
    # The fields come out of a one-element generator: a filter on the verdict
    # (valid lines only, bad lines only) then stays above it and reads the
    # split fields as a column, instead of Catalyst inlining the translate,
    # regex and split into the pushed-down predicate once per field check.
    lines = lines.select("*", F.inline(F.array(F.struct(line_fields(F.col("line")).alias("_fields")))))
    fields = F.col("_fields")
    checks = _field_checks(fields)
    enough = F.size(fields) >= 8
    first_bad = F.coalesce(
        *[
            F.when(~syntax, F.struct(F.lit(i + 1).alias("f"), F.lit(REASON_NOT_INTEGER).alias("r")))
            .when(value.isNull(), F.struct(F.lit(i + 1).alias("f"), F.lit(REASON_OUT_OF_RANGE).alias("r")))
            for i, (_, syntax, value) in enumerate(checks)
        ]
    )
    d = lines.withColumn("_bad", F.when(enough, first_bad))
    reason = F.when(~enough, F.lit(REASON_TOO_FEW)).otherwise(F.col("_bad.r"))
    d = d.select(
        "*",
        reason.alias("reason"),
        F.col("_bad.f").cast("int").alias("bad_field"),
        *[value.alias("_v_" + name) for name, _, value in checks],
    ).drop("_bad", "_fields")
    valid = F.col("reason").isNull()
    return d.select(
        *[c for c in d.columns if not c.startswith("_v_") and c not in ("reason", "bad_field")],
        valid.alias("valid"),
        "reason",
        "bad_field",
        *[F.when(valid, F.col("_v_" + name)).alias(name) for name in REPORT_FIELDS],
    )


def report_line_validation(lines: DataFrame) -> DataFrame:
    """One verdict per feed line: source_file, line_no, valid, reason, bad_field."""
    return judge_lines(lines).select(*LINE_KEYS, "valid", "reason", "bad_field")


def lenient_report_ingest(lines: DataFrame) -> DataFrame:
    """The typed reports of every well-formed line, whatever else its file holds."""
    return judge_lines(lines).where(F.col("valid")).select(*LINE_KEYS, *REPORT_FIELDS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """The malformed lines with their reason: source_file, line_no, line, reason."""
    return judge_lines(lines).where(~F.col("valid")).select(*LINE_KEYS, "line", "reason")


def file_ingest_summary(lines: DataFrame) -> DataFrame:
    """One verdict per landed file: lines, malformed lines, first bad line, accepted, landed."""
    j = judge_lines(lines)
    return j.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_bad"),
        F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("first_bad_line"),
        F.min("landed").alias("landed"),
    ).select(
        "source_file", "n_lines", "n_bad", "first_bad_line",
        (F.col("n_bad") == 0).alias("accepted"), "landed",
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files holding a malformed line, with their first bad line and landing time."""
    return (
        file_ingest_summary(lines)
        .where(~F.col("accepted"))
        .select("source_file", "first_bad_line", "n_bad", "landed")
    )


def accepted_file_reports(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed reports of the files whose every line is well formed.

    The judged lines are joined to the per-file verdict (one small row per
    file) on ``source_file``; a rejected file contributes nothing.
    """
    j = judge_lines(lines)
    verdict = j.groupBy("source_file").agg(F.bool_and("valid").alias("_ok"))
    ok = verdict.where(F.col("_ok")).select("source_file")
    return j.join(ok, "source_file", "left_semi").select(*LINE_KEYS, *extra, *REPORT_FIELDS)


def ingest_report_lines(lines: DataFrame) -> DataFrame:
    """Strict ingestion: all lines of a file as typed reports, or none if one is malformed."""
    return accepted_file_reports(lines)


def logical_file(col: str = "source_file") -> Column:
    """The file a delivery stands for: a final ``.retryN.csv`` becomes ``.csv``."""
    return F.regexp_replace(F.col(col), r"\.retry[0-9]+\.csv$", ".csv")


def feed_file_dedup(lines: DataFrame) -> DataFrame:
    """One kept copy per logical feed file, and whether the delivered copies differ.

    The kept copy is the one that landed first (ties by name).  A copy equals
    the kept one when both hold the same set of (line_no, line) pairs: the
    distinct pairs of every copy are matched against the kept copy's pairs
    with an equi-join on (logical_file, line_no, line), whose keys spread any
    file over many tasks, and compared by count.
    """
    copies = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("landed").alias("landed")
    ).withColumn("logical_file", logical_file())
    kept = copies.groupBy("logical_file").agg(
        F.min(F.struct("landed", "source_file", "n_lines")).alias("_kept"),
        F.count_distinct("source_file").alias("n_copies"),
    ).select("logical_file", F.col("_kept.source_file").alias("kept_file"),
             F.col("_kept.n_lines").alias("n_lines"), "n_copies")
    pairs = (
        lines.select("source_file", "line_no", "line").distinct()
        .withColumn("logical_file", logical_file())
    )
    kept_pairs = pairs.join(
        kept.select(F.col("kept_file").alias("source_file")), "source_file", "left_semi"
    ).select("logical_file", "line_no", "line", F.lit(True).alias("_in_kept"))
    per_copy = (
        pairs.join(kept_pairs, ["logical_file", "line_no", "line"], "left")
        .groupBy("logical_file", "source_file")
        .agg(F.count(F.lit(1)).alias("_n"), F.count("_in_kept").alias("_matched"))
    )
    kept_size = per_copy.join(
        kept.select("logical_file", F.col("kept_file").alias("source_file")), ["logical_file", "source_file"]
    ).select("logical_file", F.col("_n").alias("_n_kept"))
    differs = (
        per_copy.join(kept_size, "logical_file")
        .groupBy("logical_file")
        .agg(F.bool_or((F.col("_n") != F.col("_n_kept")) | (F.col("_matched") != F.col("_n"))).alias("copies_differ"))
    )
    return kept.join(differs, "logical_file").select(
        "logical_file", "kept_file", "n_copies", "n_lines", "copies_differ"
    )


def read_feed_text(spark, path: str) -> DataFrame:
    """The lines of one or more landed text files: source_file, line, as Spark reads them."""
    return spark.read.text(path).select(F.input_file_name().alias("source_file"), F.col("value").alias("line"))

