"""Read the delivered tables by name from a folder of Parquet tables.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Batch reads let Catalyst
push filters and column pruning into the scan; stream reads pick the one dataset out
of its folder with a glob filter, so the folder itself is the stream source.
"""

from __future__ import annotations

import os.path
import time
import uuid
from collections.abc import Callable

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CUSTOMER_FEED = "customer_feed"
ADDRESS_FEED = "address_feed"
ORDER_FEED = "order_feed"
DELIVERY_LINES = "delivery_lines"
FEED_FILES = "feed_files"

#: A row in the list of a table's published versions.
PUBLICATION = "published_ns long, version string"


def table_path(root: str, name: str) -> str:
    """The Parquet dataset of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one named table."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one named table: new files of the dataset become new rows.

    A dataset stored as a folder is streamed as it is; a dataset stored as a single
    file is picked out of its parent folder with a glob filter.
    """
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def published_version(spark: SparkSession, path: str) -> str:
    """The folder of the table version that was last published at ``path``."""
    return (spark.read.schema(PUBLICATION).parquet(path)
            .agg(F.max(F.struct("published_ns", "version")).alias("last")).first()["last"]["version"])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The table that was last published at ``path``."""
    return spark.read.parquet(published_version(spark, path))


def delete_folder(path: str) -> None:
    """Remove a folder that the caller itself wrote in the same run."""
    filesystem, folder = (pafs.FileSystem.from_uri(path) if "://" in path
                          else (pafs.LocalFileSystem(), path))
    filesystem.delete_dir(folder)


def publish_checked(df: DataFrame, path: str, check: Callable[[], None]) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path``; publish it if ``check()`` allows.

    Every version has a folder of its own under ``<path>.versions``, and ``path`` lists the published
    ones, so ``read_published`` always finds a whole table. Publishing adds one row to that list: no
    folder is moved or overwritten, which suits object stores, and running readers keep their version.
    ``check`` raises to refuse the result; the version, made by this call, is then removed, and
    the one before it stays published. Older versions are left for the storage's own retention.
    """
    spark = df.sparkSession
    version = f"{path.rstrip('/')}.versions/{uuid.uuid4().hex}"
    df.write.parquet(version)
    try:
        check()
    except Exception:
        delete_folder(version)
        raise
    (spark.createDataFrame([(time.time_ns(), version)], PUBLICATION).coalesce(1)
     .write.mode("append").parquet(path))
    return spark.read.parquet(version)
