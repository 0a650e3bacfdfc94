"""Change application: latest-value (SCD type 1) and full-history (SCD type 2) tables.

Both are set functions of the change log: the same rows in any split or order give the
same table, so a replayed or late batch needs no special handling.

* Latest value per key is a grouped ``max`` over a struct that starts with the
  sequence, then the tie-break columns, then the remaining values.  Spark orders
  structs field by field with null lowest, which is exactly "greatest sequence wins,
  ties go to the greatest values, null lowest".  Being an aggregate, it is combined
  on the map side before the shuffle, so a key holding a third of all rows still
  sends one partial row per map task, never all of its rows to one task.
* History first collapses rows to one per (key, sequence) with the same aggregate,
  then closes each version with the next version's sequence (``lead``).  The window
  holds one row per distinct sequence value of a key (a date here), so its group size
  is bounded by the calendar, not by the row count of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START_AT = "__START_AT"
END_AT = "__END_AT"


def _ordered_struct(cols: Sequence[str]):
    return F.struct(*[F.col(c).alias(c) for c in cols])


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence: str,
                   tie_break: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """SCD type 1: one row per key, the row with the greatest ``sequence``.

    Rows with a null sequence are not applied.  Among rows tied on the sequence the
    greatest ``tie_break`` tuple wins (compared in order, null lowest); the winning row
    is taken whole, nulls included.  ``columns`` fixes the output order (default: keys,
    then the tie-break columns, then the sequence).
    """
    keys = list(keys)
    columns = list(columns) if columns else keys + list(tie_break) + [sequence]
    values = [sequence] + list(tie_break)
    values += [c for c in columns if c not in values and c not in keys]
    return (df.where(F.col(sequence).isNotNull())
            .groupBy(*keys)
            .agg(F.max(_ordered_struct(values)).alias("_w"))
            .select(*[F.col(k) for k in keys],
                    *[F.col(f"_w.{c}").alias(c) for c in columns if c not in keys]))


def version_history(df: DataFrame, keys: Sequence[str], sequence: str,
                    tie_break: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """SCD type 2: one row per distinct (key, sequence) with half-open validity.

    ``__START_AT`` is the version's sequence value and ``__END_AT`` the sequence of the
    key's next later version, null for the open (latest) version.  Intervals of a key
    meet without gap or overlap and each key has exactly one open version.
    """
    keys = list(keys)
    columns = list(columns) if columns else keys + list(tie_break) + [sequence]
    versions = latest_per_key(df, keys + [sequence], sequence, tie_break,
                              columns=keys + [sequence] + [c for c in columns
                                                           if c not in keys and c != sequence])
    w = Window.partitionBy(*keys).orderBy(sequence)
    return versions.select(*columns, F.col(sequence).alias(START_AT),
                           F.lead(sequence).over(w).alias(END_AT))


def open_versions(history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of each key: the rows whose ``__END_AT`` is null."""
    current = history.where(F.col(END_AT).isNull())
    return current.select(*columns) if columns else current.drop(START_AT, END_AT)


def stale_changes(df: DataFrame, keys: Sequence[str], sequence: str, arrival: str) -> DataFrame:
    """Changes that arrived after a newer change for the same key and so were ignored.

    A row is stale when a row of the same key from an earlier arrival (``arrival``
    smaller) has a greater sequence.  ``newest_seen`` is the greatest sequence among the
    key's rows from earlier arrivals.  Arrivals of a key are first reduced to their
    greatest sequence (partial aggregation), then a running max over the key's arrivals
    gives the newest sequence seen before each one; the window holds one row per
    delivery of a key, so its size is bounded by the number of deliveries.
    """
    keys = list(keys)
    per_arrival = (df.where(F.col(sequence).isNotNull())
                   .groupBy(*keys, arrival).agg(F.max(sequence).alias("_arrival_max")))
    w = (Window.partitionBy(*keys).orderBy(arrival)
         .rowsBetween(Window.unboundedPreceding, -1))
    seen = per_arrival.select(*keys, arrival,
                              F.max("_arrival_max").over(w).alias("newest_seen"))
    return (df.where(F.col(sequence).isNotNull())
            .join(seen, keys + [arrival], "inner")
            .where(F.col("newest_seen") > F.col(sequence)))
