"""The three results over landed feed files: live with withdrawals, and written by the command-line job."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from roadwatch.operators.enforcement import tag_results
from roadwatch.operators.accidents import accidents
from roadwatch.operators.sessions import avg_speed_fines
from roadwatch.operators.speed import speed_fines
from roadwatch.plans import job, reports
from roadwatch.sources.feed import accepted_file_reports
from roadwatch.streaming.landed import (
    apply_landed_files,
    create_landed_tables,
    read_landed_fines,
    rejected_feed_files,
    start_landed_feed,
)
from tests.conftest import data_dir, rows_of

SCHEMA = "source_file string, line_no long, line string, landed timestamp"


def feed_files():
    """Made-up files: vehicles cross the zone or stand still over several of them; some copies and malformed lines."""
    r, files = random.Random(2), {}
    for vid in range(12):
        start, speed = r.randrange(0, 400), r.choice([0, 22, 30, 45])
        for k in range(12):
            time, pos = start + 30 * k, 52 * 1609 + speed * 30 * k
            if speed:
                line = f"{time},{vid},{speed * 2 + r.randrange(12)},1,{0 if vid == 3 and k == 6 else 2},0,{pos // 1609},{pos}"
            else:
                line = f"{time},{vid},0,1,2,0,52,{52 * 1609 + k // 8}"
            files.setdefault(f"f{r.randrange(time // 120, time // 120 + 2)}.csv", []).append(line)
    files["f2.retry1.csv"] = files["f2.csv"][:-1]  # another copy, which landed first
    files["bad.csv"] = ["5,1,95,1,2,0,52,84000", "time,vid"]
    landed = {name: dt.datetime(2026, 3, 2, 1, i) for i, name in enumerate(sorted(files, reverse=True))}
    return {name: [(name, i, line, landed[name]) for i, line in enumerate(lines, 1)] for name, lines in files.items()}


def expected_rows(spark, files):
    counting = [row for name, rows in files.items() if name not in ("f2.csv", "bad.csv") for row in rows]
    all_reports = accepted_file_reports(spark.createDataFrame(counting, SCHEMA)).persist()
    return all_rows(tag_results(speed_fines(all_reports), avg_speed_fines(all_reports), accidents(all_reports)))


def all_rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_files_gives_the_rows_of_one_run(spark, tmp_path, seed):
    files = feed_files()
    expected = expected_rows(spark, files)
    order = [*files, "f1.csv", "f2.csv"]  # two files are applied twice
    random.Random(seed).shuffle(order)
    root = str(tmp_path)
    create_landed_tables(spark, root)
    for batch, at in enumerate(range(0, len(order), 3)):
        lines = [row for name in order[at : at + 3] for row in files[name]]
        for _ in range(1 + batch % 2):  # every second batch is repeated, as after a restart
            apply_landed_files(spark.createDataFrame(lines, SCHEMA), root, batch)
    found = read_landed_fines(spark, root)
    assert all_rows(found) == expected
    assert {r.result for r in found.collect()} == {"speedfines", "avgspeedfines", "accidents"}
    assert [tuple(r)[0:1] + tuple(r)[2:] for r in rejected_feed_files(spark, root).collect()] == [("bad.csv", 2, 1)]


def test_later_files_withdraw_fines(spark, tmp_path):
    root = str(tmp_path)
    create_landed_tables(spark, root)
    first = [("a.csv", 1, "0,7,80,1,2,0,52,83668", dt.datetime(2026, 3, 2)), ("a.csv", 2, "60,7,80,1,2,0,54,86900", dt.datetime(2026, 3, 2))]
    apply_landed_files(spark.createDataFrame(first, SCHEMA), root, 0)
    assert [r.result for r in read_landed_fines(spark, root).collect()] == ["avgspeedfines"]
    ramp = [("b.csv", 1, "90,7,80,1,4,0,54,87900", dt.datetime(2026, 3, 2, 1))]
    apply_landed_files(spark.createDataFrame(ramp, SCHEMA), root, 1)
    assert read_landed_fines(spark, root).count() == 0


def test_a_stream_of_files_resumes_from_its_checkpoint(spark, tmp_path):
    files, source, root = feed_files(), f"{tmp_path}/in", f"{tmp_path}/tables"
    names = sorted(files)
    for part in (names[:4], names[4:], []):
        for name in part:
            spark.createDataFrame(files[name], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(source)
        start_landed_feed(stream, root, f"{tmp_path}/checkpoint").awaitTermination()
    assert all_rows(read_landed_fines(spark, root)) == expected_rows(spark, files)


def test_the_command_line_job_writes_three_files_or_nothing(spark, tmp_path):
    files = feed_files()
    (tmp_path / "in").mkdir()
    for name in ("f0.csv", "f1.csv", "f2.csv", "f3.csv"):
        (tmp_path / "in" / name).write_text("\n".join(row[2] for row in files[name]) + "\n")
    job.run_batch(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    lines = [row for name in ("f0.csv", "f1.csv", "f2.csv", "f3.csv") for row in files[name]]
    typed = accepted_file_reports(spark.createDataFrame(lines, SCHEMA))
    assert all_rows(job.read_results(spark, f"{tmp_path}/out")) == all_rows(job.traffic_fines(typed))
    assert {p.name for p in (tmp_path / "out").glob("[a-z]*")} == {"speedfines.csv", "avgspeedfines.csv", "accidents.csv"}

    (tmp_path / "in" / "bad.csv").write_text("time,vid\n")
    with pytest.raises(job.MalformedInput):
        job.run_batch(spark, f"{tmp_path}/in", f"{tmp_path}/none")
    assert not (tmp_path / "none").exists()


def test_one_scan_feeds_all_three_results(spark, tmp_path):
    folder = f"{data_dir()}/sf0.001"
    found = reports.traffic_fines_from_reports(spark, folder, str(tmp_path))
    assert all_rows(found) == all_rows(job.traffic_fines(spark.read.parquet(f"{folder}/vehicle_reports.parquet")))
    assert len(rows_of(found, ["result"])) > 0
