"""Deal records out to weighted shards by rendezvous hashing of a stable key.

Every shard draws a number for every key, and the shard with the best draw takes the record. A
record's shard depends on its key and the shards alone. When a shard is added, records move only
into it; when one is removed, only its own records move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.storage import numbered
from quaylake.sources.tables import read_table

SHARDS = 24


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) for a key; a shard gets records in proportion to its weight.

    A null key counts as a key of its own.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / float(weight)).alias("draw"),
                              F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_documents(documents: DataFrame, weights: Sequence[float],
                    added: Sequence[float] = (1.0,)) -> DataFrame:
    """Where each row of (doc_id, text) goes.

    Returns doc_id, size (UTF-8 bytes of the text and 8 for the key), text_crc32, shard, slot (place
    in the shard, from 0 without gaps) and grown_shard (the shard once the ``added`` ones are there).
    A null text has no bytes. Repeated keys share a shard and have slots of their own. Other columns
    are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous(F.col("doc_id"), weights).alias("shard"),
        rendezvous(F.col("doc_id"), [*weights, *added]).alias("grown_shard"))
    return (numbered(placed, "shard", "doc_id", "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"))


def write_shards(records: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write whole records as one folder ``shard=N`` for each shard that has any."""
    shard = rendezvous(F.col(key), weights)
    records.withColumn("shard", shard).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal the documents table out to 24 equal shards, by doc_id."""
    found = shard_documents(read_table(spark, root, "documents"), [1.0] * SHARDS)
    return found.withColumn("law", F.lit("key"))
