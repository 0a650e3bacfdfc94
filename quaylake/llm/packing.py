"""Pack tokenised documents into sequences of fixed capacity with next to no padding.

A document fills whole sequences by itself first. What is left of it, its tail, is packed with other
tails. How many tails of each length there are is all that a good packing needs to know, so this is
the cutting-stock problem: a pattern says how many tails of each length share a sequence, and a
linear program finds how often to use each pattern. Its columns are generated as needed, by a
knapsack dynamic program that prices patterns with the program's dual values. Lengths are rounded up
to a multiple of ``UNIT`` there, so the problem has the same size for any number of documents.

Pattern counts are rounded to whole sequences. Tails are ranked within their length class, and the
rank decides the sequence. The few tails that are left over are joined and cut at sequence ends.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.llm.bytepairs import BytePairs
from quaylake.llm.storage import numbered, stored
from quaylake.llm.words import text_slices
from quaylake.sources.tables import read_table

CAPACITY = 1024
#: Tokens per length class; half of it is the mean padding for each tail.
UNIT = 8
#: The linear program ends when it is proven to be this close to the best.
GAP = 1e-3
#: How byte-level vocabularies split a text before merging.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE tokenizer file, without its special tokens.

    Such files write each byte as one character: printable Latin-1 ones as themselves, and the
    others, in order, as the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(byte): byte for byte in plain}
    byte_of |= {chr(256 + number): byte for number, byte in enumerate(others)}
    special = {token["content"] for token in content.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): number
            for token, number in content["model"]["vocab"].items() if token not in special}


def _vocabulary(path: str) -> tuple[dict[bytes, int], BytePairs]:
    """What ``_encoder`` needs; the names of special tokens are ordinary text here."""
    pairs = BytePairs(path)
    pairs.special = {}
    return byte_level_ranks(path), pairs


def _encoder(vocabulary: tuple[dict[bytes, int], BytePairs]) -> Callable[[str], np.ndarray]:
    """A function for the ids of a text."""
    ranks, pairs = vocabulary
    fast = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its pattern search gives up on very long white space
            return pairs.encode(pa.array([text])).values.to_numpy()
    return encode


def _ids(encode: Callable[[str], np.ndarray], text: str | None, end: int) -> np.ndarray:
    return np.append(encode(text or ""), end).astype("<u4")


def document_pieces(texts: DataFrame, vocabulary: tuple[dict[bytes, int], BytePairs], end: int = 0,
                    capacity: int = CAPACITY) -> DataFrame:
    """Cut the ids of (doc_id, text, text_key) rows, each with ``end`` after it, at the capacity."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part in text_slices(batch):
                row, start, length, crc, total = [], [], [], [], []
                for number, text in enumerate(part.column("text")):
                    ids = _ids(encoder, text.as_py(), end)
                    for begin in range(0, len(ids), capacity):
                        piece = ids[begin:begin + capacity]
                        row.append(number)
                        start.append(begin)
                        length.append(len(piece))
                        crc.append(zlib.crc32(piece.tobytes()))
                        total.append(len(ids))
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(row)),
                     part.column("text_key").take(pa.array(row)),
                     *[pa.array(column, pa.int64()) for column in (start, length, crc, total)]],
                    names=["doc_id", "text_key", "start", "length", "ids_crc32", "doc_tokens"])
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {kind}, text_key long, start long, length long, "
                                 "ids_crc32 long, doc_tokens long")


def _best_pattern(value: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable set of lengths that fits; ``value[i]`` is that of length i + 1."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    backward = value[::-1]
    for room in range(1, capacity + 1):
        longest = min(room, len(value))
        gains = best[room - longest:room] + backward[len(value) - longest:]
        pick = gains.argmax()
        if gains[pick] > best[room - 1]:
            best[room], last[room] = gains[pick], longest - pick
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(value)), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return pattern, best[capacity]


def cutting_stock(counts: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and how often to use each, to pack ``counts[i]`` tails of length i + 1.

    The use counts are whole, and never ask for more tails than there are.
    """
    present = np.flatnonzero(counts)
    need = counts[present].astype(float)
    size = len(present)
    if not size:
        return np.zeros((0, len(counts)), dtype=np.int64), np.zeros(0, dtype=np.int64)
    fits = capacity // (present + 1)
    basis = np.diag(fits).astype(float)  # at first, each pattern repeats one length
    inverse = np.diag(1.0 / fits)
    use = need / fits
    value = np.zeros(len(counts))
    for _ in range(20 * size + 100):
        dual = inverse.sum(0)
        value[:] = -1.0
        value[present] = dual
        pattern, worth = _best_pattern(value, capacity)
        if worth <= 1 + GAP:
            break
        column = pattern[present]
        change = inverse @ column
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        pivot = inverse[leaving] / change[leaving]
        step = ratio[leaving]
        use = np.maximum(use - step * change, 0)
        use[leaving] = step
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot
        basis[:, leaving] = column
    patterns = np.zeros((size, len(counts)), dtype=np.int64)
    patterns[:, present] = np.round(basis.T).astype(np.int64)
    times = np.floor(use + 1e-6).astype(np.int64)
    left = counts - times @ patterns
    while (left < 0).any():  # rounding errors only
        over = np.flatnonzero((patterns[:, np.flatnonzero(left < 0)[0]] > 0) & (times > 0))[0]
        times[over] -= 1
        left += patterns[over]
    for number in np.argsort(np.floor(use) - use):  # round up where there are tails enough
        if (patterns[number] <= left).all():
            times[number] += 1
            left -= patterns[number]
    return patterns, times


def _use_plan(patterns: np.ndarray, times: np.ndarray) -> list[tuple[int, ...]]:
    """(class, first rank, end rank, tails per sequence, first sequence) for each part of a pattern."""
    rows = []
    ranks = np.zeros(patterns.shape[1], dtype=np.int64)
    first_sequence = np.cumsum(times) - times
    for pattern, uses, sequence in zip(patterns, times, first_sequence):
        for kind in np.flatnonzero(pattern) if uses else ():
            each = pattern[kind]
            rows.append((int(kind) + 1, int(ranks[kind]), int(ranks[kind] + uses * each),
                         int(each), int(sequence)))
            ranks[kind] += uses * each
    return rows


def _joined(left: list, first_sequence: int, capacity: int) -> list[tuple]:
    """The pieces of a few tails laid end to end and cut at sequence ends."""
    rows, sequence, used = [], first_sequence, 0
    for tail in left:
        start, rest = tail["start"], tail["length"]
        while rest:
            length = min(rest, capacity - used)
            crc = tail["ids_crc32"] if length == tail["length"] else None
            rows.append((tail["doc_id"], tail["text_key"], start, length, crc, tail["doc_tokens"],
                         sequence, used))
            start, rest, used = start + length, rest - length, used + length
            if used == capacity:
                sequence, used = sequence + 1, 0
    return rows


def _checksums(pieces: DataFrame, texts: DataFrame, vocabulary: tuple[dict[bytes, int], BytePairs],
               end: int) -> DataFrame:
    """Fill in ids_crc32 of the few pieces that were cut anew, from their texts."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    names = pieces.columns
    cut = pieces.where("ids_crc32 is null")
    found = (texts.select("text_key", "text")
             .join(F.broadcast(cut.select("text_key").distinct()), "text_key")
             .groupBy("text_key").agg(F.first("text").alias("text")))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            crc = [zlib.crc32(_ids(encoder, text.as_py(), end)[start:start + length].tobytes())
                   for text, start, length in zip(batch.column("text"),
                                                  batch.column("start").to_pylist(),
                                                  batch.column("length").to_pylist())]
            kept = [batch.column(c) if c != "ids_crc32" else pa.array(crc, pa.int64())
                    for c in names]
            yield pa.record_batch(kept, names=names)
    filled = (cut.join(found, "text_key").select(*names, "text")
              .mapInArrow(fill, pieces.schema))
    return pieces.where("ids_crc32 is not null").unionByName(filled)


def pack_documents(documents: DataFrame, tokenizer: str, end: int = 0,
                   capacity: int = CAPACITY) -> DataFrame:
    """Place every token of (doc_id, text) rows in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, read where this is called. A
    document is the ids of its text and then the id ``end``; a null text is empty. The name of a special
    token in a text is ordinary text. Returns a row
    per piece: doc_id, start (in its document), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id and offset (in the sequence). Repeated rows are packed each by
    itself. Other columns are ignored.
    """
    if capacity % UNIT:
        raise ValueError(f"the capacity must be a multiple of {UNIT}")
    spark = documents.sparkSession
    vocabulary = _vocabulary(tokenizer)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    pieces = stored(document_pieces(texts, vocabulary, end, capacity), "document_pieces")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    kind = F.ceil(F.col("length") / UNIT).cast("int")
    tails = pieces.where(F.col("length") < capacity).withColumn("kind", kind)
    counts = np.zeros(capacity // UNIT, dtype=np.int64)
    for row in tails.groupBy("kind").count().collect():
        counts[row["kind"] - 1] = row["count"]
    patterns, times = cutting_stock(counts, capacity // UNIT)
    plan = spark.createDataFrame(
        _use_plan(patterns, times),
        "kind int, first_rank long, end_rank long, each long, first_sequence long")

    ranked = numbered(tails, "kind", "doc_id", "rank")
    placed = stored(
        ranked.join(F.broadcast(plan), (ranked["kind"] == plan["kind"])
                    & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")),
                    "left").drop(plan["kind"])
        .withColumn("sequence_id", F.col("first_sequence")
                    + F.floor((F.col("rank") - F.col("first_rank")) / F.col("each"))),
        "ranked_tails")
    before = (Window.partitionBy("sequence_id").orderBy("kind", "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    packed = (placed.where("sequence_id is not null")
              .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))))

    # At most one use of each pattern is left over, so these are few whatever the input.
    left = placed.where("sequence_id is null").orderBy("kind", "rank").collect()
    used = int(times.sum())
    rows = _joined(left, used, capacity)
    joined = spark.createDataFrame(rows, T.StructType([
        texts.schema["doc_id"], *T.StructType.fromDDL(
            "text_key long, start long, length long, ids_crc32 long, doc_tokens long, "
            "sequence_id long, offset long")]))
    if any(row[4] is None for row in rows):
        joined = _checksums(joined, texts, vocabulary, end)

    base = used + len(left) + 1
    full = (pieces.where(F.col("length") == capacity)
            .withColumn("sequence_id", F.monotonically_increasing_id() + base)
            .withColumn("offset", F.lit(0).cast("long")))
    return (full.select(*columns).unionByName(packed.select(*columns))
            .unionByName(joined.select(*columns)))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the documents table into sequences of 1024 tokens of the 50k byte-level vocabulary."""
    return pack_documents(read_table(spark, root, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
