"""Result tables stored by the UTC date of their insert time.

Reports on recent time read only the folders of the dates they need.  Each
rewrite merges what many small writes left: rows are dealt to tasks by
ranges of insert time, so the number of files of a date follows its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE = "created_date"


def utc_date(t: Column) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86_400).cast("int"))


def store_by_date(path: str, table: DataFrame) -> None:
    """Writes ``table`` under ``path``, divided by insert date; a date that is there already is replaced.

    Rows without ``created_at`` are kept under a null date.  The first column
    splits ranges in which many rows share one insert time.  Old dates stay
    readable until the whole write is done.
    """
    dated = table.withColumn(DATE, utc_date(F.col("created_at")))
    (dated.repartitionByRange("created_at", table.columns[0]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(DATE).parquet(path))


def read_dates(spark: SparkSession, path: str, schema: T.StructType, since=None) -> DataFrame:
    """The stored table with its ``created_date``; with ``since``, only rows inserted from then on."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(DATE, T.DateType())])).parquet(path)
    if since is None:
        return rows
    return rows.where((F.col(DATE) >= utc_date(F.lit(since))) & (F.col("created_at") >= F.lit(since)))


def rows_per_date(stored: DataFrame, name: str) -> DataFrame:
    """Row count and first and last insert time of each date of a stored table."""
    return stored.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    ).select(F.lit(name).alias("table_name"), DATE, "row_count", "first_created", "last_created")
