"""The watermark delay that a table needs, on made-up reports."""

from __future__ import annotations

import random

from roadwatch.operators.quality import covering_delay, max_disorder
from tests.conftest import reports_df


def test_delay_covers_the_largest_disorder(spark):
    draw = random.Random(5)
    for late_s in (0, 40, 900):
        times = [5 * k - draw.randint(0, late_s) for k in range(200, 500)]
        reports = reports_df(spark, "\n".join(f"{t},7,70,0,1,0,54,86900" for t in times), arrived_step_s=5)
        minutes = [times[k : k + 12] for k in range(0, len(times), 12)]
        behind = [max(max(m) for m in minutes[: i + 1]) - min(minute) for i, minute in enumerate(minutes)]
        assert max_disorder(reports) <= covering_delay(reports) == max(behind)


def test_delay_of_one_minute_and_of_no_reports(spark):
    reports = reports_df(spark, "100,7,70,0,1,0,54,86900\n90,7,70,0,1,0,54,86900")
    assert covering_delay(reports) == 10
    assert covering_delay(reports.limit(0)) == 0
