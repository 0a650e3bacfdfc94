"""Link texts whose sets of word shingles have a high Jaccard similarity, and group them.

The join is exact. It keeps an index of each distinct set's rarest shingles. Two sets that are
similar enough must share several of them (prefix filtering), at nearby positions. The relations
between sets save most of the work:

* Equal sets are one set from the start, however many documents hold them.
* Of its indexed shingles, a set leaves out the ones in the longest lists. As similar sets share more
  than that, they still meet. A set with too few entries left in shared lists has no partner.
* In every index list, the other sets are first compared with one leader, and then, for a few rounds,
  with another. A set that is similar to its leader takes over the leader's answers: they are in one
  component, and no index entry of that component is examined for it again.
* What is left in a list are blocks of entries with one component, set size and position. Whole
  blocks are skipped when their positions or sizes rule out the similarity, when they are in the same
  component, or when small bit tables of the sets show that one has too many members the other lacks.
* A candidate pair with a common leader is decided from the overlaps with that leader, where these
  bound the pair's own overlap below the limit. Only the other pairs' texts are read again.

Shingles are ordered by how often they occur, then the longest first, as long ones are rare.
Only the frequent ones need a count; there can't be more than ``HEAVY`` of them, so that table is
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake.llm.storage import stored
from quaylake.llm.words import mix, shingles, split_words, text_slices
from quaylake.plans.identity import connected_components
from quaylake.sources.tables import read_table

#: A shingle is frequent if it makes up at least this share of all: 1 / HEAVY.
HEAVY = 1 << 23
#: Shingles that a task counts at a time.
COUNTED = 1 << 22
#: 64-bit numbers in the bit table of a set, which shows members that another set lacks.
TABLE = 8
#: Rounds in which the sets of an index list are compared with a leader.
LEADERS = 2
#: Bits of the table of wanted texts, which lets a scan skip most other texts.
WANTED_BITS = 1 << 23


def frequent_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the frequent shingles, in order, and the magnitude of their counts (1 to 64).

    Each task counts all of its shingles and reports those above the share, so a reported count
    misses at most that share of the total.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def report() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(2, rows // HEAVY)
            hashes = np.append(values[often].view(np.int64), 0)
            found = np.append(counts[often], 0)
            total = np.zeros(len(hashes), dtype=np.int64)
            total[-1] = rows
            return pa.record_batch([pa.array(hashes), pa.array(found), pa.array(total)],
                                   names=["shingle", "n", "total"])
        for batch in batches:
            for part in text_slices(batch):
                values, _, _ = shingles(split_words(part.column("text")), size)
                held.append(values)
                rows += len(values)
                if rows >= COUNTED:
                    yield report()
                    held, rows = [], 0
        if held:
            yield report()

    counts = stored(texts.select("text").mapInArrow(count, "shingle long, n long, total long")
                    .groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("total").alias("total")),
                    "shingle_counts")
    total = counts.agg(F.sum("total")).first()[0] or 0
    found = counts.where(F.col("n") >= max(2, total // HEAVY)).select("shingle", "n").toArrow()
    hashes = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    magnitude = np.frexp(found.column("n").to_numpy().astype(float))[1].astype(np.uint64)
    return hashes[order], magnitude[order]


#: A set of n indexes n // EXTRA more shingles than needed to share one with each similar set, and
#: leaves out the n // LEFT_OUT of them in the longest lists.
EXTRA, LEFT_OUT = 33, 66


def shingle_sets(texts: DataFrame, size: int, percent: int,
                 frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per row of (doc_id, text, text_key): set size, 128-bit signature and indexed shingles."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, magnitude = frequent.value
        bits = np.zeros(1 << 23, dtype=bool)
        bits[hashes & np.uint64(len(bits) - 1)] = True
        for batch in batches:
            for part in text_slices(batch):
                values, lengths, first = shingles(split_words(part.column("text")), size)
                keys = values >> np.uint64(16)
                keys |= (255 - np.minimum(lengths, 255)).astype(np.uint64) << np.uint64(48)
                if len(hashes):
                    maybe = np.flatnonzero(bits[values & np.uint64(len(bits) - 1)])
                    at = np.minimum(np.searchsorted(hashes, values[maybe]), len(hashes) - 1)
                    hit = hashes[at] == values[maybe]
                    keys[maybe[hit]] |= magnitude[at[hit]] << np.uint64(56)
                sizes, marks, prefixes, tables = [], [], [], []
                for begin, end in zip(first[:-1], first[1:]):
                    own = np.unique(keys[begin:end])
                    n = len(own)
                    spread = mix(own)
                    sizes.append(n)
                    table = np.zeros(64 * TABLE, dtype=bool)
                    table[spread & np.uint64(len(table) - 1)] = True
                    tables.append(np.packbits(table))
                    marks.append((spread.sum(dtype=np.uint64), np.bitwise_xor.reduce(
                        spread * np.uint64(0xD6E8FEB86659FD93)) if n else np.uint64(0)))
                    prefixes.append(own[:n - (percent * n + 99) // 100 + 1 + n // EXTRA]
                                    if n else own)
                marks = np.array(marks, dtype=np.uint64).reshape(-1, 2).view(np.int64)
                ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
                flat = np.concatenate(prefixes).view(np.int64)
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("text_key"),
                     pa.array(sizes, pa.int64()), pa.array(marks[:, 0].copy()),
                     pa.array(marks[:, 1].copy()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(len(tables) + 1, dtype=np.int32) * TABLE),
                         pa.array(np.concatenate(tables).view(np.int64)))],
                    names=["doc_id", "text_key", "n_shingles", "mark_a", "mark_b", "prefix", "table"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(build, f"doc_id {kind}, text_key long, n_shingles long, mark_a long, "
                                   "mark_b long, prefix array<long>, table array<long>")


def _least_overlap(a: str, b: str, percent: int):
    """The smallest intersection with which sets of these sizes are similar enough."""
    return F.ceil(percent * (F.col(a) + F.col(b)) / (100 + percent))


def _least_shared(smaller: Column, larger: Column) -> Column:
    """How many index entries two similar sets of these sizes have in common at least."""
    return 1 + F.floor(smaller / EXTRA) - F.floor(larger / LEFT_OUT)


def _with_partners(entries: DataFrame, percent: int, left_out: Column | None = None) -> DataFrame:
    """Entries of the sets that have enough of them for any similar set."""
    of_set = Window.partitionBy("id")
    if left_out is not None:
        entries = (entries.withColumn("place", F.row_number().over(
            of_set.orderBy(F.desc("held"), "shingle"))).where(F.col("place") > left_out))
    least = _least_shared(F.ceil(percent * F.col("n") / 100), F.floor(100 * F.col("n") / percent))
    return (entries.withColumn("entries", F.count(F.lit(1)).over(of_set))
            .where(F.col("entries") >= least).drop("place", "held"))


def shared_entries(entries: DataFrame) -> DataFrame:
    """Index entries whose shingle other sets have too, with the length of its list as ``held``.

    Most lists have one entry. A list of a shingle that isn't frequent is short, so these are counted
    where they are sorted. Only the frequent ones, which can be long, are counted apart.
    """
    often = F.col("shingle") >= F.lit(1 << 56)
    short = entries.where(~often).withColumn(
        "held", F.count(F.lit(1)).over(Window.partitionBy("shingle")))
    long = entries.where(often)
    return (short.unionByName(long.join(
        long.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")), "shingle"))
        .where("held > 1"))


def likely_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``texts`` (text_key, text) for all of ``keys``, and few others.

    A bit table of fixed size is broadcast, so that most other texts are skipped where they are read.
    """
    place = F.pmod(F.xxhash64("text_key"), F.lit(WANTED_BITS))
    word = F.shiftright(place, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"),
                           F.pmod(place, F.lit(64)).cast("int"))
    bits = keys.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    return (texts.withColumn("word", word).join(F.broadcast(bits), "word")
            .where(F.col("bits").bitwiseAND(mask) != 0).select("text_key", "text"))


def wanted_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """One row (text_key, text) for each of ``keys``."""
    return (likely_texts(texts, keys).join(keys, "text_key", "left_semi")
            .groupBy("text_key").agg(F.first("text").alias("text")))


def overlaps(pairs: DataFrame, found: DataFrame, size: int) -> DataFrame:
    """(a, b, overlap): the exact intersection size of each pair of sets, from their texts."""
    def side(name: str) -> DataFrame:
        return (likely_texts(found, pairs.select(F.col(name).alias("text_key")))
                .withColumnsRenamed({"text_key": name, "text": f"text_{name}"}))
    both = pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            for part in text_slices(batch, "text_b"):
                values, _, first = shingles(split_words(part.column("text_b")), size)
                found = []
                for row, a in enumerate(part.column("a").to_pylist()):
                    if a != last:
                        last, held = a, np.unique(
                            shingles(split_words(part.column("text_a").slice(row, 1)), size)[0])
                    other = np.unique(values[first[row]:first[row + 1]])
                    found.append(len(np.intersect1d(held, other, assume_unique=True)))
                yield pa.record_batch([part.column("a"), part.column("b"),
                                       pa.array(found, pa.int64())], names=["a", "b", "overlap"])
    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long, overlap long")


def _grouped(links: DataFrame) -> DataFrame:
    """(id, component) of the sets that have links."""
    both = stored(links.select(F.inline(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))), "set_links")
    return connected_components(both.select(F.col("a").alias("id")).distinct(), both) \
        .withColumnRenamed("label", "component")


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of ``size``-word shingles.

    Two documents are linked when their intersection is at least ``percent`` of their union.
    Returns one row for each document row: doc_id, n_shingles and component_id, the smallest
    doc_id that links reach. A null, empty or white-space text has no shingles and no links, and
    is its own component. Fewer than ``size`` words are one shingle. Repeated rows stay and share
    a component; a row without doc_id takes part but never names a component. Other columns are
    ignored.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sets = stored(shingle_sets(texts, size, percent, frequent_shingles(texts, size))
                  .withColumn("row", F.monotonically_increasing_id()), "shingle_sets")
    mark = ["mark_a", "mark_b", "n_shingles"]
    classes = stored(sets.where("n_shingles > 0").groupBy(*mark)
                     .agg(F.min("text_key").alias("id"),
                          F.min_by("row", "text_key").alias("row")), "set_classes")
    distinct = (sets.join(classes.select("row"), "row", "left_semi")
                .select(F.col("text_key").alias("id"), F.col("n_shingles").alias("n"), "prefix", "table"))
    entries = distinct.select("id", "n", F.posexplode("prefix").alias("pos", "shingle"))
    index = stored(_with_partners(shared_entries(entries), percent,
                                  left_out=F.floor(F.col("n") / LEFT_OUT)), "shingle_index")

    found = stored(wanted_texts(texts, index.select(F.col("id").alias("text_key")).distinct()),
                   "shingle_texts")

    near = (F.abs(F.col("pos_a") - F.col("pos_b"))
            <= F.col("n_a") + F.col("n_b") - 2 * _least_overlap("n_a", "n_b", percent))
    alike_size = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    # Where one set's indexed shingles end before the other's, those not shared are not in the
    # other set at all, which bounds the intersection.
    least = _least_overlap("n_a", "n_b", percent)
    indexed = [least - F.ceil(percent * F.col(n) / 100) + 1 + F.floor(F.col(n) / EXTRA)
               for n in ("n_a", "n_b")]
    enough = F.col("shared") >= F.least(*indexed) - F.floor(F.greatest("n_a", "n_b") / LEFT_OUT)
    similar = F.col("overlap") >= _least_overlap("n_a", "n_b", percent)

    def candidates(entry_pairs: DataFrame) -> DataFrame:
        return (entry_pairs.where(alike_size & near).groupBy("a", "b", "n_a", "n_b")
                .agg(F.count(F.lit(1)).alias("shared")).where(enough))

    # Sets of a list against one leader, and then only the lists that still touch several components.
    open_index, tested = index.withColumn("component", F.col("id")), None
    for number in range(LEADERS):
        # The set with the most shared shingles is changed least, and so is similar to most others.
        leaders = open_index.groupBy("shingle").agg(F.min(F.struct(
            -F.col("entries"), F.xxhash64("id", F.lit(number)), "id", "n", "pos", "component"))
            .alias("leader"))
        led = stored(candidates(
            open_index.join(leaders, "shingle").where("component != leader.component")
            .select(F.col("leader.id").alias("a"), F.col("id").alias("b"),
                    F.col("leader.n").alias("n_a"), F.col("n").alias("n_b"),
                    F.col("leader.pos").alias("pos_a"), F.col("pos").alias("pos_b"))), "set_leaders")
        known = led.join(overlaps(led, found, size), ["a", "b"])
        tested = stored(known if tested is None else tested.unionByName(known), "led_overlaps")
        links = tested.where(similar).select("a", "b")
        components = _grouped(links)
        placed = (open_index.drop("component").join(components, "id", "left")
                  .withColumn("component", F.coalesce("component", "id")))
        contested = (placed.groupBy("shingle")
                     .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                     .where("low < high").select("shingle"))
        open_index = stored(_with_partners(placed.join(contested, "shingle"), percent), "open_index")

    # Blocks of the lists that still touch several components, with the bits that all of a block's sets
    # have, and those that any has.
    block = ["component", "n", "pos"]
    members = open_index.join(distinct.select("id", "table"), "id")
    blocks = (members.groupBy("shingle", *block).agg(
        *[F.bit_and(F.col("table")[word]).alias(f"all{word}") for word in range(TABLE)],
        *[F.bit_or(F.col("table")[word]).alias(f"any{word}") for word in range(TABLE)]))

    def overlap_allowed(one: str, other: str) -> Column:
        """Whether the members that sets of ``one`` surely have and ``other`` lacks leave enough overlap."""
        lacking = [F.bit_count(F.col(f"all{word}_{one}").bitwiseAND(F.bitwise_not(f"any{word}_{other}")))
                   for word in range(TABLE)]
        return F.col(f"n_{one}") - sum(lacking[1:], lacking[0]) >= least

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("shingle", *[F.col(c).alias(f"{c}_{name}")
                                      for c in df.columns if c != "shingle"])
    open_blocks = (side(blocks, "a").join(side(blocks, "b"), "shingle")
                   .where((F.col("component_a") < F.col("component_b")) & alike_size & near
                          & overlap_allowed("a", "b") & overlap_allowed("b", "a"))
                   .select("shingle", *[f"{c}_{side}" for side in "ab" for c in block]))

    def member_allowed(one: str, other: str) -> Column:
        lacking = [F.bit_count(F.col(f"table_{one}")[word].bitwiseAND(F.bitwise_not(F.col(f"table_{other}")[word])))
                   for word in range(TABLE)]
        return F.col(f"n_{one}") - sum(lacking[1:], lacking[0]) >= least

    pairs = candidates(
        open_blocks.join(side(members, "a"), ["shingle", *[f"{c}_a" for c in block]])
        .join(side(members, "b"), ["shingle", *[f"{c}_b" for c in block]])
        .where(member_allowed("a", "b") & member_allowed("b", "a"))
        .withColumnsRenamed({"id_a": "a", "id_b": "b"}))

    # |b & c| <= |a & c| + |b - a|: known overlaps with a common leader a decide many pairs.
    best = (tested.groupBy("b").agg(F.max(F.struct("overlap", F.col("a").alias("leader")))
                                    .alias("by")))
    bound = F.least(F.col("by_a.overlap") + F.col("n_b") - F.col("by_b.overlap"),
                    F.col("by_b.overlap") + F.col("n_a") - F.col("by_a.overlap"))
    undecided = (pairs.join(best.select(F.col("b").alias("a"), F.col("by").alias("by_a")), "a", "left")
                 .join(best.select("b", F.col("by").alias("by_b")), "b", "left")
                 .where(F.coalesce((F.col("by_a.leader") != F.col("by_b.leader"))
                                   | (bound >= _least_overlap("n_a", "n_b", percent)), F.lit(True)))
                 .select("a", "b", "n_a", "n_b")
                 .join(tested.select("a", "b"), ["a", "b"], "left_anti")
                 .join(tested.select(F.col("b").alias("a"), F.col("a").alias("b")),
                       ["a", "b"], "left_anti"))
    undecided = stored(undecided, "open_pairs")
    more = undecided.join(overlaps(undecided, found, size), ["a", "b"]).where(similar)
    components = _grouped(links.unionByName(more.select("a", "b")))

    rows = (sets.select("doc_id", "n_shingles", "mark_a", "mark_b")
            .join(classes, mark, "left").join(components, "id", "left")
            .withColumn("component", F.coalesce("component", "id")))
    least = (rows.where("component is not null").groupBy("component")
             .agg(F.min("doc_id").alias("component_id")))
    return (rows.join(least, "component", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table: four-word shingles, at least 85 % alike."""
    return similar_documents(read_table(spark, root, "documents"), size=4, percent=85)
