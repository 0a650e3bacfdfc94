"""Ingest a JSON-lines feed over several runs with a stored, growing schema.

The schema of the feed is stored next to its table.  The first run stores the
schema it infers; every later run keeps the stored columns and types and adds any
new top-level column as nullable, so a column that appears in newer files is null for
rows of earlier runs and a known column never changes type.  A changed schema is stored as a
new version, in one file, before the run's rows.  No version is ever overwritten, so a run that
stops at any point loses no type.

Runs are idempotent: a run's rows go to its own ``run_no`` partition (dynamic
partition overwrite), and the files it loaded are recorded only after its rows are
written.  A rerun skips recorded files, so a run without new files adds nothing and a
run stopped midway is redone whole, each line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.session import new_run_dir, use_utc
from quaylake.sources import inbox
from quaylake.sources.tables import DELIVERY_LINES, FEED_FILES, read_table


#: Columns are only ever added, so their number is the version.
SCHEMA_VERSION = "version int, columns array<struct<name:string,type:string>>"


class TrackedSchemaIngest:
    def __init__(self, spark: SparkSession, root: str, output: list[tuple[str, str]]):
        """``output`` lists the columns to publish (name, type) in order."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.output = output

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def schema_path(self) -> str:
        return f"{self.root}/_schema"

    @property
    def loaded_path(self) -> str:
        return f"{self.root}/_loaded_files"

    def _read_or_none(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise

    def stored_schema(self) -> list[tuple[str, str]]:
        """(column, type) pairs of the latest version, in the order they were added."""
        df = self._read_or_none(self.schema_path)
        if df is None:
            return []
        latest = df.agg(F.max(F.struct("version", "columns"))).first()[0]
        return [(r["name"], r["type"]) for r in latest["columns"]] if latest else []

    def _store_schema(self, schema: list[tuple[str, str]]) -> None:
        (self.spark.createDataFrame([(len(schema), schema)], SCHEMA_VERSION)
         .coalesce(1).write.mode("append").parquet(self.schema_path))

    def loaded_files(self) -> DataFrame | None:
        return self._read_or_none(self.loaded_path)

    def run(self, lines: DataFrame, run_no: int) -> int:
        """Load the lines of files not loaded before; returns the number of new files."""
        loaded = self.loaded_files()
        if loaded is not None:
            lines = lines.join(loaded.select("file_key"), "file_key", "left_anti")
        new_files = lines.select("file_key").distinct()
        n_files = new_files.count()
        if n_files == 0:
            return 0
        schema = self.stored_schema()
        known = {name for name, _ in schema}
        for r in inbox.infer_json_types(lines).orderBy("column_name").collect():
            if r["column_name"] not in known:
                schema.append((r["column_name"], r["data_type"]))
        if len(schema) > len(known):
            self._store_schema(schema)
        types = dict(schema)
        parsed = inbox.parse_json_lines(lines, list(schema), "file_key")
        published = {name for name, _ in self.output}
        cols = [F.col(name) for name, _ in schema if name not in published]
        for name, dtype in self.output:
            if name == "corrupt_record":
                cols.append(F.col("corrupt_record"))
            elif name == "input_file_path":
                cols.append(F.col("file_key").alias("input_file_path"))
            elif name in types:
                cols.append(F.col(name).cast(dtype).alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
        (parsed.select(*cols, F.lit(run_no).cast("int").alias("run_no"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_no").parquet(self.table))
        new_files.withColumn("run_no", F.lit(run_no)).write.mode("append").parquet(self.loaded_path)
        return n_files

    def read(self) -> DataFrame:
        """The published columns and ``run_no``."""
        return self.spark.read.parquet(self.table).select(
            *[name for name, _ in self.output], "run_no")

    def read_all(self) -> DataFrame:
        """Every column ever delivered; null in rows of runs before it appeared."""
        return self.spark.read.option("mergeSchema", "true").parquet(self.table)


TRACKED_CUSTOMER_COLUMNS = [(n, t) for n, t in inbox.CUSTOMER_JSON_FIELDS] + [
    ("corrupt_record", "string"), ("input_file_path", "string")]


def ingest_tracked_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer inbox files, one run per UTC date of their modification time, oldest first.

    The run dates come from the listing (one row per date, bounded by the calendar).
    """
    use_utc(spark)
    lines = inbox.feed_lines(read_table(spark, root, DELIVERY_LINES), "customers")
    listed = inbox.feed_lines(read_table(spark, root, FEED_FILES)
                              .withColumnRenamed("object_key", "file_key"), "customers")
    dated = listed.select("file_key", F.to_date("last_modified").alias("run_date"))
    # Every listed customer file's date is a run, even when its files hold no lines.
    days = [r["run_date"] for r in
            dated.select("run_date").distinct().orderBy("run_date").collect()]
    ingest = TrackedSchemaIngest(spark, new_run_dir(spark, "ingest_tracked_schema"),
                                 TRACKED_CUSTOMER_COLUMNS)
    tagged = lines.join(dated, "file_key")
    for run_no, day in enumerate(days, start=1):
        ingest.run(tagged.where(F.col("run_date") == F.lit(day)).drop("run_date"), run_no)
    return ingest.read()
