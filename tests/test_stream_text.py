"""The streaming job on raw feed text landing in a folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from roadwatch.operators.accidents import accidents
from roadwatch.operators.sessions import avg_speed_fines
from roadwatch.operators.speed import speed_fines
from roadwatch.operators.traffic import segment_minute_stats
from roadwatch.schema import ACCIDENT, AVG_SPEED_FINE, SPEED_FINE
from roadwatch.sources.sinks import read_csv_result
from roadwatch.streaming import job
from roadwatch.streaming.job import ACCIDENTS_SINK, AVG_SINK, SPEED_SINK, await_all, start_traffic_fines_stream
from roadwatch.streaming.queries import stream_segment_speed_stats
from roadwatch.streaming.sources import read_feed_text

from tests.conftest import reports_df
from tests.fixtures import ACC_INPUT, AVG_INPUT, SPEED_INPUT

# A stopped report in the zone, far beyond the others: it passes both windowed
# branches' filters, so its event time closes every window and session there,
# and alone it gives no fine or alert.
CLOSING_LINE = "100000,99,0,9,1,0,54,86886"


def _land(folder, texts):
    """Write each text as its own file, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, text in enumerate(texts):
        path = os.path.join(folder, f"feed-{i:03d}.csv")
        with open(path, "w") as fh:
            fh.write(text.strip() + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_text_stream_equals_batch_once_closed(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = [AVG_INPUT.strip() + "\n" + ACC_INPUT.strip(), SPEED_INPUT, CLOSING_LINE]
    _land(f"{root}/in", texts)
    stream = read_feed_text(spark, f"{root}/in", files_per_batch=1)
    await_all(start_traffic_fines_stream(stream, f"{root}/out", f"{root}/ck", delay="1 hour"))
    _assert_sinks_equal_batch(spark, f"{root}/out", reports_df(spark, "\n".join(t.strip() for t in texts)))


def _assert_sinks_equal_batch(spark, out, batch):
    for name, schema, rule in (
        (SPEED_SINK, SPEED_FINE, speed_fines),
        (AVG_SINK, AVG_SPEED_FINE, avg_speed_fines),
        (ACCIDENTS_SINK, ACCIDENT, accidents),
    ):
        assert _rows(read_csv_result(spark, f"{out}/{name}", schema)) == _rows(rule(batch)), name


def test_the_command_closes_a_finite_input(spark, tmp_path):
    texts = [AVG_INPUT.strip() + "\n" + ACC_INPUT.strip(), SPEED_INPUT]
    _land(f"{tmp_path}/in", texts[:1])
    run = [f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ck", "--text", "--delay", "1 hour"]
    assert job.main([*run, "--keep-open"]) == 0  # the second file comes later
    _land(f"{tmp_path}/in", texts)
    before = sorted(os.listdir(f"{tmp_path}/in"))
    assert job.main(run) == 0
    _assert_sinks_equal_batch(spark, f"{tmp_path}/out", reports_df(spark, "\n".join(t.strip() for t in texts)))
    assert sorted(os.listdir(f"{tmp_path}/in")) == before
    assert job.main(run) == 1  # nothing more can follow


def test_the_command_closes_a_folder_of_report_tables(spark, tmp_path):
    batch = reports_df(spark, AVG_INPUT.strip() + "\n" + ACC_INPUT.strip() + "\n" + SPEED_INPUT.strip())
    batch.coalesce(2).write.parquet(f"{tmp_path}/in")
    assert job.main([f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ck", "--delay", "1 hour"]) == 0
    _assert_sinks_equal_batch(spark, f"{tmp_path}/out", batch)


def test_malformed_line_stops_the_text_stream(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up feed file whose second line is a header, which the job must refuse.
    _land(f"{root}/in", ["0,1,95,0,1,0,10,16100\ntime,vid,spd,xway,lane,dir,seg,pos"])
    stream = read_feed_text(spark, f"{root}/in")
    with pytest.raises(Exception, match="malformed line"):
        await_all(start_traffic_fines_stream(stream, f"{root}/out", f"{root}/ck"))


def test_text_stream_minute_stats_keep_reports_at_time_zero(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = [AVG_INPUT.strip() + "\n" + ACC_INPUT.strip(), SPEED_INPUT, CLOSING_LINE]
    _land(f"{root}/in", texts)
    stream = read_feed_text(spark, f"{root}/in", files_per_batch=1)
    q = (
        stream_segment_speed_stats(stream, delay="1 hour").writeStream.format("parquet")
        .option("path", f"{root}/out").option("checkpointLocation", f"{root}/ck")
        .outputMode("append").trigger(availableNow=True).start()
    )
    await_all([q])
    got = spark.read.parquet(f"{root}/out")
    batch = segment_minute_stats(reports_df(spark, "\n".join(t.strip() for t in texts)))
    # The closing report's own minute is never closed, so it is left out.
    expected = batch.where("xway != 9")
    assert _rows(got.select(*expected.columns)) == _rows(expected)
    assert got.where("minute = 0").count() > 0
