"""CSV outputs of the enforcement results.

The three results have always been written as headerless CSV files with fixed
names (``speedfines.csv``, ``avgspeedfines.csv``, ``accidents.csv``), replaced
on every run.  Spark writes a folder of part files in parallel; when one file
with a fixed name is wanted, the rows are written by one task into a staging
folder next to the target and the single part file is then renamed into
place through the Hadoop file system of the output path, so the same code
works on local disks, HDFS and object stores.  The staging folder is created
by this module in the same call and removed by it afterwards.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _shortest_double_text(v: pd.Series) -> pd.Series:
    """Each double as the shortest decimal that reads back as itself (``60.0``, ``Infinity``)."""
    def one(x):
        if x is None or pd.isna(x):
            return None
        if x == float("inf"):
            return "Infinity"
        if x == float("-inf"):
            return "-Infinity"
        return repr(float(x))

    return v.map(one)


def double_text(col: str | Column) -> Column:
    """Text of a double column as the result files print it.

    Shortest round-trip decimal with at least one digit after the point, and
    the word Infinity.  Arrow-batched; used only on result rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _shortest_double_text(c)


def csv_ready(df: DataFrame) -> DataFrame:
    """Columns converted to the text the result files hold: integers in plain decimal, doubles as above."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(double_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    _, fs, hpath = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def write_csv_file(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as the single headerless CSV file ``folder/name``, replacing it.

    An empty result gives an empty file.  Returns the file's path.
    """
    spark = df.sparkSession
    jvm, fs, out_dir = _hadoop_fs(spark, folder)
    fs.mkdirs(out_dir)
    staging = f"{folder.rstrip('/')}/_{name}.staging-{uuid.uuid4().hex}"
    (
        csv_ready(df)
        .repartition(1)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
        .option("header", "false")
        .option("quoteAll", "false")
        .option("escapeQuotes", "false")
        .option("emptyValue", "")
        .csv(staging)
    )
    target = jvm.org.apache.hadoop.fs.Path(out_dir, name)
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")]
    if parts:
        _replace(spark, parts[0], target)
    else:
        fs.create(target, True).close()
    fs.delete(staged, True)
    return target.toString()


def _replace(spark: SparkSession, source, target) -> None:
    """Rename ``source`` onto ``target`` in one step, replacing the previous file of that name."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    rename_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(source, target, rename_options)


def write_csv_folder(df: DataFrame, folder: str) -> None:
    """Write ``df`` as headerless CSV part files in parallel, replacing the folder."""
    csv_ready(df).write.mode("overwrite").option("header", "false").csv(folder)


def read_csv_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a result file or folder back with its column types."""
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)
