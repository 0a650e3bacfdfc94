"""Intermediate tables in the shared folder, so that a lost executor loses no finished step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaylake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared folder and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, order: str, number: str, buckets: int = 512) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as column ``number``.

    A group may hold most rows, so it is split into ``buckets`` by a hash of ``order``. Rows
    are numbered inside a bucket and shifted by the rows of the group's earlier buckets; that
    table of shifts has at most ``buckets`` rows for each group. Repeated values of ``order``
    are numbered in any order.
    """
    bucket = F.pmod(F.xxhash64(order), F.lit(buckets)).cast("int")
    sizes = df.groupBy(group, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(group, "_bucket",
                          F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy(group, "_bucket").orderBy(order)
    return (df.withColumn("_bucket", bucket)
            .withColumn("_row", F.row_number().over(inside))
            .join(shifts, [group, "_bucket"])
            .withColumn(number, F.col("_shift") + F.col("_row") - 1)
            .drop("_bucket", "_row", "_shift"))
