"""Column-level building blocks: validity, report order, event time, speeds.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and can be pushed into scans where Catalyst allows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_FIELDS

# Conversion from metres per second to miles per hour used by average-speed control.
MPS_TO_MPH = 2.237

# The order that stands in for arrival order inside a vehicle's reports: time first,
# then position and location, so that equal times still sort repeatably.
REPORT_ORDER = ("time", "pos", "xway", "dir", "seg")


def all_not_null(cols=REPORT_FIELDS) -> Column:
    """True when none of the given columns is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def report_order(cols=REPORT_ORDER) -> Column:
    """A struct that compares like the report order, for ``min``/``max``/sorting."""
    return F.struct(*[F.col(c) for c in cols])


def floor_div(col, n: int) -> Column:
    """Exact floor division of an integer column by a positive constant."""
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("div", c, F.lit(n)) - F.when(c % F.lit(n) < 0, 1).otherwise(0)


# Seconds from the epoch that a timestamp can hold, with some days to spare for delays and window ends.
MOST_SECONDS = 2**63 // 10**6 - 10**6


def event_time(col: str | Column = "time") -> Column:
    """Event time from a column of whole seconds; null where a timestamp cannot hold it.

    A stream leaves such reports out of its sessions and windows.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.between(-MOST_SECONDS, MOST_SECONDS), F.timestamp_seconds(c))


# The Unix epoch as a timestamp without time zone.
EPOCH = dt.datetime(1970, 1, 1)


def micros_of(col: str) -> Column:
    """Microseconds since the epoch of a timestamp column, read as wall-clock UTC.

    Works for TIMESTAMP_NTZ columns, which ``unix_micros`` does not take, and
    does not depend on the session time zone.
    """
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(col).cast("timestamp_ntz"))


def seconds_of(ts_col: Column) -> Column:
    """Whole seconds of a timestamp column (inverse of :func:`event_time`)."""
    return F.unix_seconds(ts_col)


def average_speed(min_pos: Column, max_pos: Column, time1: Column, time2: Column,
                  to_mph: float = MPS_TO_MPH) -> Column:
    """Average speed in mph from position and time bounds, unrounded.

    Distance over duration, in that order, then the unit factor.  A zero
    duration gives Infinity when the vehicle moved and null when it did not
    (the IEEE result would be NaN, which must never count as fast).
    """
    dist = max_pos - min_pos
    dt = time2 - time1
    return (
        F.when(dt > 0, dist / dt.cast("double") * F.lit(to_mph))
        .when(dist > 0, F.lit(float("inf")))
    )


def normalise_plate(col: str = "plate") -> Column:
    """Licence plate as printed: trimmed, upper case, inner blanks or hyphens as one hyphen."""
    trimmed = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return F.regexp_replace(F.upper(trimmed), r"[\s-]+", "-")


def normalise_class(col: str = "vehicle_class") -> Column:
    """Vehicle class trimmed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
