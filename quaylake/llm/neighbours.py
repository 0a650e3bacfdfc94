"""Nearest neighbours by inner product, from randomly rotated one-bit codes.

Every vector is scaled to length one and multiplied with a random orthonormal frame; the signs of
the result are its code. The inner product of a query with a code, divided by the one of the vector
with its own code, is an unbiased estimate of the inner product with the vector, and its error has
a known bound. Only vectors whose upper bound reaches the best lower bounds are compared exactly.

Queries and vectors are dealt into blocks of bounded size. A task compares one block of vectors with one
block of queries, and passes on the nearest vectors of the block for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.llm.storage import stored
from quaylake.sources.tables import read_table

#: Bits of a code for each dimension; more bits give tighter bounds.
BITS_PER_DIMENSION = 4
#: Standard deviations in the error bound. An estimate leaves it about once in 10,000 times.
DEVIATIONS = 4.0
#: Vectors and queries in a block, on average.
BLOCK = 4096


def frame(dimensions: int, seed: int = 11) -> np.ndarray:
    """A random matrix with orthonormal columns, of ``BITS_PER_DIMENSION * dimensions`` rows."""
    random = np.random.default_rng(seed).standard_normal(
        (BITS_PER_DIMENSION * dimensions, dimensions))
    return np.linalg.qr(random)[0]


def encode(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and inner products of the scaled vectors with their own codes."""
    lengths = np.sqrt((vectors * vectors).sum(1))
    rotated = (vectors / lengths[:, None]) @ rotation.T
    return np.packbits(rotated > 0, axis=1), lengths, np.abs(rotated).sum(1) / np.sqrt(len(rotation))


def estimates(queries: np.ndarray, codes: np.ndarray, lengths: np.ndarray, own: np.ndarray,
              rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (query, vector), and the bounds of their errors."""
    signs = np.unpackbits(codes, axis=1, count=len(rotation)).astype(np.float32) * 2 - 1
    turned = (queries @ rotation.T).astype(np.float32)
    found = turned @ signs.T * (lengths / (own * np.sqrt(len(rotation)))).astype(np.float32)
    size = np.sqrt((queries * queries).sum(1))
    spread = lengths * np.sqrt(np.maximum(1 - own ** 2, 0)) / own / np.sqrt(len(rotation) - 1)
    return found, DEVIATIONS * np.outer(size, spread).astype(np.float32)


def nearest_in_block(query_rows: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                     vectors: np.ndarray, codes: tuple, rotation: np.ndarray,
                     k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places of its ``k`` nearest vectors in the block and their inner products."""
    for begin in range(0, len(queries), 256):
        part = queries[begin:begin + 256]
        found, error = estimates(part, *codes, rotation)
        for row, query in enumerate(part):
            low, high = found[row] - error[row], found[row] + error[row]
            other = rows != query_rows[begin + row]
            low, high = low[other], high[other]
            if len(low) > k:
                maybe = high >= np.partition(low, len(low) - k)[len(low) - k]
            else:
                maybe = np.ones(len(low), dtype=bool)
            chosen = np.flatnonzero(other)[maybe]
            exact = (vectors[chosen] * query).sum(1)
            order = np.lexsort((ids[chosen], -exact))[:k]
            yield chosen[order], exact[order]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of (vec_id, embedding) whose vector is complete, finite and not zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x)
                   | (F.abs(x) == float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad
                   & F.exists("embedding", lambda x: x != 0)))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors of (vec_id, embedding) with the largest inner product for each query.

    Returns query_id, rank (from 1), vec_id and score, the exact inner product in double precision.
    Ties go to the smaller vec_id. A row isn't its own neighbour, but others with the same vec_id can be; each
    of them that is a query has results of its own. Vectors that are null, zero, or hold null or non-finite components take no part. All
    vectors must have the same length. Other columns are ignored.
    """
    rows = stored(usable(vectors).withColumn("row", F.monotonically_increasing_id()), "vectors")
    sizes = rows.agg(F.count(F.lit(1)), F.count_if(is_query), F.min(F.size("embedding")),
                     F.max(F.size("embedding"))).first()
    if sizes[2] != sizes[3]:
        raise ValueError(f"vectors have between {sizes[2]} and {sizes[3]} components")
    blocks, query_blocks = (-(-max(size, 1) // BLOCK) for size in sizes[:2])
    dimensions = sizes[2] or 1

    def dealt(count: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(count)).cast("int")
    # Each block of vectors meets each block of queries in a task of its own.
    pairs = F.sequence(F.lit(0), F.lit(query_blocks - 1))
    sides = (rows.select("row", "vec_id", "embedding", F.lit(False).alias("query"),
                         dealt(blocks, "v").alias("block"), F.explode(pairs).alias("query_block"))
             .unionByName(rows.where(is_query).select(
                 "row", "vec_id", "embedding", F.lit(True).alias("query"),
                 F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                 dealt(query_blocks, "q").alias("query_block"))))

    def search(table: pa.Table) -> pa.Table:
        numbers, ids = table.column("row").to_numpy(), table.column("vec_id").to_numpy()
        data = (table.column("embedding").combine_chunks().flatten().to_numpy()
                .reshape(-1, dimensions))
        query = table.column("query").to_numpy()
        rotation = frame(dimensions)
        found = []
        if query.any() and not query.all():
            held = data[~query]
            found = list(nearest_in_block(numbers[query], data[query], numbers[~query], ids[~query], held,
                                          encode(held, rotation), rotation, k))
        count = [len(near) for near, _ in found]
        asked = np.repeat(np.flatnonzero(query)[:len(count)], count)
        near = np.concatenate([np.zeros(0, np.int64), *[near for near, _ in found]])
        return pa.table({
            "query_row": numbers[asked], "query_id": ids[asked], "row": numbers[~query][near],
            "vec_id": ids[~query][near], "score": np.concatenate([np.zeros(0), *[score for _, score in found]])})

    near = sides.groupBy("block", "query_block").applyInArrow(
        search, "query_row long, query_id long, row long, vec_id long, score double")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings for every twentieth one."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
