"""Parse delivered files given as text lines: JSON-lines and CSV feeds.

Input is a DataFrame of (file_key, line_no, line): the text of inbox files, as
``read_lines`` gives for files on a store, or as a store's line table holds it.  All
parsing is built-in Spark expressions, so it runs in the scan's stage on the executors:

* JSON: a line is parsed as a Variant.  It is accepted only when, after removing
  surrounding white space, it is exactly one complete JSON object (the line is
  wrapped in ``[...]`` so trailing text or a second value make it fail).  Fields are
  read by exact name with ``try_variant_get``.  Any other line keeps its text in
  ``corrupt_record``.
* CSV: fields are split with a quote-aware regular expression, so the number of
  columns is not capped; each file's first line is its header and columns are bound
  by the header's names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.functions.columns import iso_date
from quaylake.session import use_utc
from quaylake.sources.manifest import FEED_PATTERNS, feed_of, glob_regex
from quaylake.sources.tables import DELIVERY_LINES, read_table

CUSTOMER_JSON_FIELDS = [("customer_id", "bigint"), ("customer_name", "string"),
                        ("date_of_birth", "string"), ("telephone", "string"),
                        ("email", "string"), ("created_date", "string"),
                        ("loyalty_tier", "string")]
ITEMS_TYPE = ("array<struct<category:string,details:struct<brand:string,color:string>,"
              "item_id:bigint,name:string,price:bigint,quantity:bigint>>")
ORDER_JSON_FIELDS = [("order_id", "bigint"), ("customer_id", "bigint"),
                     ("order_timestamp", "string"), ("payment_method", "string"),
                     ("order_status", "string"), ("items", ITEMS_TYPE)]
ADDRESS_CSV_TYPES = [("customer_id", "bigint"), ("address_line_1", "string"),
                     ("city", "string"), ("state", "string"), ("postcode", "int"),
                     ("created_date", "date"), ("country", "string")]

# One CSV field: a double-quoted run (a doubled quote is a literal quote) or any run
# of characters without a comma; each match begins with the comma before it, so an
# empty field is a match as well; a comma is put before the first field.
CSV_FIELD_REGEX = r',("(?:[^"]|"")*"|[^,]*)'


def read_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Text lines of files as (file_key, line_no, line); keys are the file paths.

    Files are read in splits like any text input, so a file of any size spreads over
    many tasks.  Lines are split on ``\n`` only (a CSV line keeps its ``\r``).  A split
    holds exactly the lines that start inside it, in file order, so a line's number is
    its position within its split plus the line count of the file's earlier splits:
    a window per split (bounded by the split size) and a running sum over the small
    table of per-split counts.
    """
    raw = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_key"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    in_split = Window.partitionBy("file_key", "_block").orderBy("_id")
    numbered = raw.withColumn("_i", F.row_number().over(in_split))
    splits = numbered.groupBy("file_key", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy("file_key").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("file_key", "_block",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (numbered.join(offsets, ["file_key", "_block"])
            .select("file_key", (F.col("_before") + F.col("_i")).cast("int").alias("line_no"),
                    "line"))


def feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of the files whose key matches the feed's pattern."""
    pattern = dict(FEED_PATTERNS)[feed]
    return lines.where(F.col("file_key").rlike(glob_regex(pattern)))


# --- JSON ---------------------------------------------------------------------------------

def json_object(line: Column) -> Column:
    """The line as a Variant object when it is exactly one complete JSON object; else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    first = F.get(elements, 0)
    is_object = F.try_variant_get(first, "$", "map<string,variant>").isNotNull()
    return F.when((F.size(elements) == 1) & is_object, first)


def _field(v: Column, name: str, dtype: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", dtype)


def parse_json_lines(lines: DataFrame, fields: list[tuple[str, str]],
                     *keep: str) -> DataFrame:
    """One row per line: the named fields (exact names, given types) and corrupt_record."""
    parsed = lines.select(*keep, F.col("line"), json_object(F.col("line")).alias("_v"))
    return parsed.select(
        *[_field(F.col("_v"), name, dtype).alias(name) for name, dtype in fields],
        F.when(F.col("_v").isNull(), F.col("line")).alias("corrupt_record"), *keep)


def ingest_json(lines: DataFrame, fields: list[tuple[str, str]], load_time) -> DataFrame:
    """Typed rows of JSON-lines files with lineage: input_file_path and load time."""
    return (parse_json_lines(lines, fields, "file_key")
            .select(*[n for n, _ in fields], "corrupt_record",
                    F.col("file_key").alias("input_file_path"),
                    F.lit(load_time).cast("timestamp").alias("ingestion_timestamp")))


# --- CSV ------------------------------------------------------------------------------------

def csv_fields(line: Column) -> Column:
    """The fields of a CSV line (trailing ``\\r`` removed); unquoted empty fields are null."""
    body = F.regexp_replace(line, r"\r$", "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(CSV_FIELD_REGEX), 1)

    def unquote(x):
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.regexp_replace(x.substr(F.lit(2), F.length(x) - 2), '""', '"')
        return F.when(quoted, inner).when(x == "", F.lit(None)).otherwise(x)

    return F.transform(raw, unquote)


def bind_csv(lines: DataFrame) -> DataFrame:
    """Data lines of CSV files with their fields and their file's header names.

    The header side has one row per file.  The join on file_key is planned by Spark;
    with adaptive execution it is broadcast when the measured header side is small,
    and a file holding most lines has its partition split by the skew-join handling.
    """
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_key", csv_fields(F.col("line")).alias("_header")))
    data = lines.where(F.col("line_no") > 1).select(
        "file_key", "line_no", "line", csv_fields(F.col("line")).alias("_fields"))
    return data.join(headers, "file_key", "left")


def csv_column(name: str) -> Column:
    """The value of header column ``name`` in a bound row, null when absent or missing."""
    pos = F.array_position(F.col("_header"), name)
    return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))


def ingest_csv(lines: DataFrame, types: list[tuple[str, str]], load_time) -> DataFrame:
    """Typed rows of CSV files bound by each file's header names, with lineage."""
    cols = []
    for name, dtype in types:
        v = csv_column(name)
        if dtype == "date":
            v = iso_date(v)
        elif dtype != "string":
            v = v.try_cast(dtype)
        cols.append(v.alias(name))
    return bind_csv(lines).select(
        *cols, F.col("file_key").alias("input_file_path"),
        F.lit(load_time).cast("timestamp").alias("ingestion_timestamp"))


# --- deliveries with any columns --------------------------------------------------------------

def json_rows(lines: DataFrame, declared: list[tuple[str, str]]) -> DataFrame:
    """One row per JSON line with the declared fields, every other delivered one, and its file.

    Other fields get the type that fits all lines. A line that isn't a JSON object gives nulls
    and keeps its text in ``corrupt_record``.
    """
    fields = hinted_fields(lines, dict(declared), declared)
    return (parse_json_lines(lines, fields, "file_key")
            .withColumnRenamed("file_key", "input_file_path"))


def csv_rows(lines: DataFrame, types: dict[str, str]) -> DataFrame:
    """One row per data line of CSV files with every column that a header names, and its file.

    Columns are text as written, but for those in ``types``; a value that isn't of its type is null.
    The header names are collected: as many as there are different columns.
    """
    bound = bind_csv(lines)
    named = (bound.select(F.explode("_header").alias("name")).where("name IS NOT NULL")
             .distinct().orderBy("name").collect())
    names = [*types, *[row["name"] for row in named if row["name"] not in types]]
    return bound.select(*[csv_column(name).try_cast(types.get(name, "string")).alias(name)
                          for name in names], F.col("file_key").alias("input_file_path"))


def delivered_rows(lines: DataFrame) -> dict[str, DataFrame]:
    """The rows of each feed in the inbox files of a delivery, with all columns delivered."""
    return {"customers": json_rows(feed_lines(lines, "customers"), CUSTOMER_JSON_FIELDS),
            "orders": json_rows(feed_lines(lines, "orders"), ORDER_JSON_FIELDS),
            "addresses": csv_rows(feed_lines(lines, "addresses"), {"customer_id": "bigint"})}


# --- bad lines and column types ---------------------------------------------------------------

def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, per feed.

    JSON feeds: anything but one complete JSON object.  CSV feed: a data line whose
    field count differs from its file's header.  Lines of files matching no feed are
    ignored.
    """
    tagged = lines.withColumn("feed", feed_of("file_key")).where(F.col("feed").isNotNull())
    json_bad = (tagged.where(F.col("feed") != "addresses")
                .where(json_object(F.col("line")).isNull()))
    csv = bind_csv(tagged.where(F.col("feed") == "addresses"))
    csv_bad = (csv.where(F.size("_fields") != F.coalesce(F.size("_header"), F.lit(-1)))
               .withColumn("feed", F.lit("addresses")))
    cols = ["feed", "file_key", "line_no", "line"]
    return json_bad.select(*cols).unionByName(csv_bad.select(*cols))


_VARIANT_TYPE_NAMES = [("OBJECT<", "struct<"), ("ARRAY<", "array<"), ("BIGINT", "bigint"),
                       ("STRING", "string"), ("VOID", "string"), ("BOOLEAN", "boolean"),
                       ("DOUBLE", "double"), ("DECIMAL", "decimal"), ("VARIANT", "string")]


def _spark_type_name(variant_schema: Column) -> Column:
    """Turn a Variant schema (``OBJECT<a: BIGINT>``) into Spark's DDL (``struct<a:bigint>``)."""
    out = variant_schema
    for upper, lower in _VARIANT_TYPE_NAMES:
        out = F.regexp_replace(out, r"(^|[<:,] ?)" + upper.replace("<", r"<"), "$1" + lower)
    return F.regexp_replace(F.regexp_replace(out, ": ", ":"), ", ", ",")


def infer_json_types(lines: DataFrame) -> DataFrame:
    """(column_name, data_type) of JSON-lines records, merged over all parsable lines.

    Top-level fields are exploded to (name, value) pairs and their Variant schemas are
    merged with the ``schema_of_variant_agg`` aggregate, which combines partial
    schemas on the map side; objects list their fields sorted by name.
    """
    obj = F.try_variant_get(json_object(F.col("line")), "$", "map<string,variant>")
    pairs = lines.select(F.explode(obj).alias("column_name", "_value"))
    return (pairs.groupBy("column_name")
            .agg(F.expr("schema_of_variant_agg(_value)").alias("_schema"))
            .select("column_name", _spark_type_name(F.col("_schema")).alias("data_type")))


def infer_csv_types(lines: DataFrame) -> DataFrame:
    """(column_name, data_type) of CSV files: int, bigint, date or string per column."""
    bound = bind_csv(lines).where(F.col("_header").isNotNull())
    pairs = bound.select(F.posexplode("_header").alias("_i", "column_name"),
                         F.col("_fields"))
    value = F.try_element_at(F.col("_fields"), (F.col("_i") + 1).cast("int"))
    filled = value.isNotNull() & (value != "")
    whole = value.rlike(r"^[+-]?[0-9]+$")
    as_long = value.try_cast("bigint")
    stats = (pairs.groupBy("column_name")
             .agg(F.count_if(filled).alias("n"),
                  F.count_if(filled & whole & as_long.between(-(1 << 31), (1 << 31) - 1))
                  .alias("ints"),
                  F.count_if(filled & whole & as_long.isNotNull()).alias("longs"),
                  F.count_if(filled & iso_date(value).isNotNull()).alias("dates")))
    n = F.col("n")
    return stats.select("column_name", F.when(n == 0, "string")
                        .when(F.col("ints") == n, "int").when(F.col("longs") == n, "bigint")
                        .when(F.col("dates") == n, "date").otherwise("string")
                        .alias("data_type"))


def infer_feed_types(lines: DataFrame) -> DataFrame:
    """(feed, column_name, data_type) for the three feeds' inbox files."""
    out = None
    for feed, _ in FEED_PATTERNS:
        part = feed_lines(lines, feed)
        types = infer_csv_types(part) if feed == "addresses" else infer_json_types(part)
        types = types.select(F.lit(feed).alias("feed"), "column_name", "data_type")
        out = types if out is None else out.unionByName(types)
    return out


# --- jobs -------------------------------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DELIVERY_LINES)


def _now():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def hinted_fields(lines: DataFrame, hints: dict[str, str],
                  declared: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Column types inferred from the lines, with ``hints`` pinning named columns.

    The ``declared`` columns always appear, in their order, typed by inference when the
    data holds them (else by the declaration); columns found beyond them follow, sorted.
    Inference is one aggregate (one row per column), so collecting its result is
    bounded by the column count.  Hinted columns may be absent from the data.
    """
    inferred = {r["column_name"]: r["data_type"] for r in infer_json_types(lines).collect()}
    inferred.update(hints)
    fields = [(name, inferred.get(name, dtype)) for name, dtype in declared]
    known = {name for name, _ in declared}
    return fields + [(n, inferred[n]) for n in sorted(set(inferred) - known)]


def ingest_json_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return ingest_json(feed_lines(_lines(spark, root), "customers"), CUSTOMER_JSON_FIELDS, _now())


def schema_hints_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    lines = feed_lines(_lines(spark, root), "orders")
    fields = hinted_fields(lines, {"items": ITEMS_TYPE}, ORDER_JSON_FIELDS)
    return ingest_json(lines, fields, _now())


def ingest_csv_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return ingest_csv(feed_lines(_lines(spark, root), "addresses"), ADDRESS_CSV_TYPES, _now())


def corrupt_record_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return corrupt_lines(_lines(spark, root))


def infer_column_types_job(spark: SparkSession, root: str) -> DataFrame:
    return infer_feed_types(_lines(spark, root))
