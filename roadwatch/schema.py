"""Schemas of the report feed and of the three enforcement results."""

from pyspark.sql import types as T

# The eight fields of a position report, in feed order.
REPORT_FIELDS = ("time", "vid", "spd", "xway", "lane", "dir", "seg", "pos")

POSITION_REPORT = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("vid", T.IntegerType()),
        T.StructField("spd", T.LongType()),
        T.StructField("xway", T.IntegerType()),
        T.StructField("lane", T.IntegerType()),
        T.StructField("dir", T.IntegerType()),
        T.StructField("seg", T.IntegerType()),
        T.StructField("pos", T.LongType()),
    ]
)

SPEED_FINE = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("vid", T.IntegerType()),
        T.StructField("xway", T.IntegerType()),
        T.StructField("seg", T.IntegerType()),
        T.StructField("dir", T.IntegerType()),
        T.StructField("spd", T.LongType()),
    ]
)

AVG_SPEED_FINE = T.StructType(
    [
        T.StructField("time1", T.LongType()),
        T.StructField("time2", T.LongType()),
        T.StructField("vid", T.IntegerType()),
        T.StructField("xway", T.IntegerType()),
        T.StructField("dir", T.IntegerType()),
        T.StructField("avg_spd", T.DoubleType()),
    ]
)

ACCIDENT = T.StructType(
    [
        T.StructField("time1", T.LongType()),
        T.StructField("time2", T.LongType()),
        T.StructField("vid", T.IntegerType()),
        T.StructField("xway", T.IntegerType()),
        T.StructField("seg", T.IntegerType()),
        T.StructField("dir", T.IntegerType()),
        T.StructField("pos", T.LongType()),
    ]
)

# The tagged union of the three results, as the combined job reports it.
TRAFFIC_FINE = T.StructType(
    [
        T.StructField("result", T.StringType()),
        T.StructField("time1", T.LongType()),
        T.StructField("time2", T.LongType()),
        T.StructField("vid", T.IntegerType()),
        T.StructField("xway", T.IntegerType()),
        T.StructField("seg", T.IntegerType()),
        T.StructField("dir", T.IntegerType()),
        T.StructField("spd", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("avg_spd", T.DoubleType()),
    ]
)

# File names of the three results, as the job has always written them.
SPEED_FINES_FILE = "speedfines.csv"
AVG_SPEED_FINES_FILE = "avgspeedfines.csv"
ACCIDENTS_FILE = "accidents.csv"
