"""Raw-feed ingestion and result files, checked against a plain-Python parser and by round trips.

The feed lines below are made up for the test: good lines in several
spellings (signs, leading zeros, Arabic-Indic digits, extra and trailing
fields), every kind of bad line, repeated lines, and retried copies of files.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import unicodedata
from collections import defaultdict

import pytest

from roadwatch.operators.accidents import accidents
from roadwatch.operators.sessions import avg_speed_fines
from roadwatch.operators.speed import speed_fines
from roadwatch.schema import ACCIDENT, AVG_SPEED_FINE, SPEED_FINE
from roadwatch.sources import feed, upsert
from roadwatch.sources.sinks import read_csv_result, write_csv_file

from tests.conftest import reports_df
from tests.fixtures import ACC_INPUT, AVG_INPUT, SPEED_INPUT

GOOD = [
    "0,1,90,0,1,0,10,16100",
    "+30,-0,091,0,1,0,11,17700,extra,",
    "٣٠,2,1,1,1,1,1,1",
    "60,3,89,1,2,0,20,32200,,,",
    "0,1,90,0,1,0,10,16100",
    "-9223372036854775808,2147483647,0,-2147483648,0,0,0,9223372036854775807",
]
BAD = [
    "time,vid,spd,xway,lane,dir,seg,pos",
    "",
    " 1,2,3,4,5,6,7,8",
    "1,2,3,4,5,6,7",
    "1,2147483648,0,0,0,0,0,0",
    "9223372036854775808,1,0,0,0,0,0,0",
    "1.5,1,0,0,0,0,0,0",
    '"1",1,0,0,0,0,0,0',
    "1,,3,4,5,6,7,8",
    "1,\U0001d7cf,3,4,5,6,7,8",
    "1,2,3,4,5,6,7,+",
    ",,,,,,,,",
]
LANDED = dt.datetime(2026, 3, 2, 6, 0)

# source_file -> (minutes after LANDED, lines)
FILES = {
    "day/a.csv": (0, GOOD),
    "day/a.retry1.csv": (5, GOOD),
    "day/b.csv": (1, GOOD[:2] + [BAD[3]] + GOOD[2:]),
    "day/b.retry12.csv": (2, GOOD),
    "day/c.csv": (3, BAD),
    "day/c.RETRY1.csv": (4, GOOD[:1]),
    "day/d.retry1.csv": (6, GOOD[3:]),
    "day/e.csv": (1, GOOD[:3]),
    "day/e.retry2.csv": (1, GOOD[:3]),
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for name, (minutes, text) in FILES.items():
        for i, line in enumerate(text, start=1):
            rows.append((name, i, line, LANDED + dt.timedelta(minutes=minutes)))
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string, landed timestamp").cache()


def _digit_text(field):
    """The field's digits as ASCII, or None when it is not sign-and-digits."""
    body = field[1:] if field[:1] in ("+", "-") else field
    if not body:
        return None
    out = []
    for ch in body:
        if ord(ch) > 0xFFFF or unicodedata.category(ch) != "Nd":
            return None
        out.append(str(unicodedata.decimal(ch)))
    return (field[0] if field[:1] == "-" else "") + "".join(out)


def judge(line):
    """(reason, bad_field, eight values) of one feed line."""
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 8:
        return "too_few_fields", None, None
    values = []
    for i, f in enumerate(fields[:8]):
        t = _digit_text(f)
        if t is None:
            return "not_integer", i + 1, None
        v = int(t)
        bits = 64 if i in (0, 2, 7) else 32
        if not -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
            return "out_of_range", i + 1, None
        values.append(v)
    return None, None, tuple(values)


def _all_lines():
    for name, (minutes, text) in FILES.items():
        for i, line in enumerate(text, start=1):
            yield name, i, line, LANDED + dt.timedelta(minutes=minutes)


def test_line_validation(lines):
    expected = sorted((f, n, judge(l)[0] is None, judge(l)[0], judge(l)[1]) for f, n, l, _ in _all_lines())
    got = sorted(tuple(r) for r in feed.report_line_validation(lines).collect())
    assert got == expected
    assert {r[3] for r in got} == {None, "too_few_fields", "not_integer", "out_of_range"}


def test_lenient_ingest_and_quarantine_cover_every_line(lines):
    expected = sorted((f, n, *judge(l)[2]) for f, n, l, _ in _all_lines() if judge(l)[0] is None)
    got = sorted(tuple(r) for r in feed.lenient_report_ingest(lines).collect())
    assert got == expected
    bad = sorted((f, n, l, judge(l)[0]) for f, n, l, _ in _all_lines() if judge(l)[0] is not None)
    assert sorted(tuple(r) for r in feed.quarantined_lines(lines).collect()) == bad
    assert len(got) + len(bad) == sum(len(t) for _, t in FILES.values())


def _file_verdicts():
    out = {}
    for name, (minutes, text) in FILES.items():
        bad = [i for i, l in enumerate(text, start=1) if judge(l)[0] is not None]
        out[name] = (len(text), len(bad), min(bad) if bad else None, not bad,
                     LANDED + dt.timedelta(minutes=minutes))
    return out


def test_file_ingest_summary(lines):
    expected = sorted((f, *v) for f, v in _file_verdicts().items())
    got = sorted(tuple(r) for r in feed.file_ingest_summary(lines).select(
        "source_file", "n_lines", "n_bad", "first_bad_line", "accepted", "landed").collect())
    assert got == expected


def test_strict_ingest_takes_whole_files_only(lines):
    verdicts = _file_verdicts()
    expected = sorted((f, n, *judge(l)[2]) for f, n, l, _ in _all_lines() if verdicts[f][3])
    got = sorted(tuple(r) for r in feed.ingest_report_lines(lines).collect())
    assert got == expected
    assert not any(r[0] in ("day/b.csv", "day/c.csv") for r in got)


def _logical(name):
    stem, dot, tail = name.rpartition(".retry")
    if dot and tail.endswith(".csv") and tail[:-4].isascii() and tail[:-4].isdigit():
        return stem + ".csv"
    return name


def test_feed_file_dedup(lines):
    copies = defaultdict(list)
    for name, (minutes, text) in FILES.items():
        copies[_logical(name)].append((minutes, name, text))
    expected = []
    for logical, cs in copies.items():
        cs.sort()
        kept = cs[0]
        kept_set = set(enumerate(kept[2]))
        differ = any(set(enumerate(c[2])) != kept_set for c in cs)
        expected.append((logical, kept[1], len(cs), len(kept[2]), differ))
    got = sorted(tuple(r) for r in feed.feed_file_dedup(lines).select(
        "logical_file", "kept_file", "n_copies", "n_lines", "copies_differ").collect())
    assert got == sorted(expected)
    assert ("day/c.RETRY1.csv", "day/c.RETRY1.csv", 1, 1, False) in got


def _table_by_hand():
    verdicts = _file_verdicts()
    holders = defaultdict(set)
    for f, n, l, landed in _all_lines():
        if verdicts[f][3]:
            holders[judge(l)[2]].add((landed, f))
    return sorted((*k, min(v)[0], min(v)[1], len({f for _, f in v})) for k, v in holders.items())


def test_merged_report_table(lines):
    got = sorted(tuple(r) for r in upsert.merged_report_table(lines).collect())
    assert got == _table_by_hand()


def test_upsert_is_idempotent_and_order_free(spark, lines):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "reports")
    late = lines.where("source_file >= 'day/c'")
    early = lines.where("source_file < 'day/c'")
    upsert.upsert_report_files(spark, table, late)
    upsert.upsert_report_files(spark, table, early)
    upsert.upsert_report_files(spark, table, late)
    view = upsert.report_table_view(upsert.read_report_table(spark, table))
    assert sorted(tuple(r) for r in view.collect()) == _table_by_hand()
    rejected = spark.read.parquet(os.path.join(table, upsert.REJECTED))
    assert {r.source_file for r in rejected.collect()} == {"day/b.csv", "day/c.csv"}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isinf(a) and a == b) or math.isclose(a, b, rel_tol=0, abs_tol=0)
    return a == b


@pytest.mark.parametrize("rule,text,schema,name", [
    (speed_fines, SPEED_INPUT, SPEED_FINE, "speedfines.csv"),
    (avg_speed_fines, AVG_INPUT, AVG_SPEED_FINE, "avgspeedfines.csv"),
    (accidents, ACC_INPUT, ACCIDENT, "accidents.csv"),
])
def test_result_file_round_trip_and_replacement(spark, rule, text, schema, name):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = rule(reports_df(spark, text))
    write_csv_file(result.limit(0), out, name)
    path = write_csv_file(result, out, name)
    # Hidden checksum files of Hadoop's local file system aside, the folder holds the one file.
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == [name]
    back = sorted(tuple(r) for r in read_csv_result(spark, path, schema).collect())
    rows = sorted(tuple(r) for r in result.collect())
    assert len(back) == len(rows) and all(all(_same(x, y) for x, y in zip(a, b)) for a, b in zip(back, rows))
    with open(os.path.join(out, name)) as fh:
        body = fh.read()
    assert body and "," in body and not body.startswith("time")
