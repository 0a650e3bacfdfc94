"""Group the spelling variants of words: each points to a far more frequent word that is one edit away.

The possible edits of a word are many, but few of them are words. So every word generates its edits as
hashes, and looks them up in Bloom filters of the vocabulary, one for each word length. Only the edits
found there are written out and joined with the vocabulary, which removes the false ones.

A word looks for deletions, and for replacements by greater letters. The other neighbours find it.
Each filter word is one 64-bit block, so a lookup reads one number. Filters hold at most ``PASS_WORDS``
words at a time; for a larger vocabulary the search makes several passes, each over other lengths or
other parts of a length. Their size is therefore bounded whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.llm.storage import stored
from quaylake.llm.words import mix

#: Words in the filters that are broadcast at a time; a filter takes 4 to 8 bytes a word.
PASS_WORDS = 1 << 22
#: Edits that a task looks up at a time.
EDITS = 1 << 21
#: Bits that a word sets in its block.
MARKS = 5

_BASE = 0x9E3779B97F4A7C15


def letter_words(documents: DataFrame, least: int = 1) -> DataFrame:
    """Each run of Latin letters in (doc_id, text) rows, with A-Z in lower case, as doc_id and word.

    Runs shorter than ``least`` are left out. A null text has none.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{least},}}+"), 0)
    return (documents.select("doc_id", F.explode(runs).alias("word"))
            .select("doc_id", F.translate("word", upper, upper.lower()).alias("word")))


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    exponents = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(length + 1, base, dtype=np.uint64)
        powers[0] = 1
        exponents.append(np.cumprod(powers, dtype=np.uint64))
    return exponents[0], exponents[1]


def _letters(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def _sums(letters: np.ndarray) -> np.ndarray:
    """Running hash sums of each row, from 0."""
    power, _ = _powers(letters.shape[1])
    sums = np.zeros((len(letters), letters.shape[1] + 1), dtype=np.uint64)
    np.cumsum(letters * power[:-1], axis=1, out=sums[:, 1:])
    return sums


def _marks(hashes: np.ndarray) -> np.ndarray:
    """The bits that each hash sets in its block."""
    bits, found = mix(hashes + np.uint64(1)), np.zeros(len(hashes), dtype=np.uint64)
    for number in range(MARKS):
        found |= np.uint64(1) << (bits >> np.uint64(6 * number) & np.uint64(63))
    return found


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """(length, words, row numbers) of a batch with a column ``word``."""
    words = batch.column("word").to_pylist()
    lengths = np.array([len(word) for word in words], dtype=np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), [words[row] for row in rows], rows


class Filters:
    """Bloom filters of some (length, part) shards of a vocabulary.

    ``parts`` tells for each length into how many parts its words are dealt.
    """

    def __init__(self, parts: dict[int, int], sizes: dict[tuple[int, int], int]):
        self.parts = parts
        self.blocks = {shard: 1 << max(10, int(np.ceil(np.log2(max(size, 2) / 2))))
                       for shard, size in sizes.items()}
        self.bits = {}

    def place(self, length: int, hashes: np.ndarray) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
        """(shard, positions in ``hashes``, their blocks) of the shards that these filters hold."""
        part = (hashes >> np.uint64(40)) % np.uint64(self.parts.get(length, 1))
        for number in range(self.parts.get(length, 0)):
            if (length, number) in self.blocks:
                at = np.flatnonzero(part == number) if self.parts[length] > 1 else np.arange(len(hashes))
                yield ((length, number), at,
                       (hashes[at] & np.uint64(self.blocks[length, number] - 1)).astype(np.int64))

    def build(self, vocabulary: DataFrame) -> None:
        """Fill the filters; tasks make the blocks, and Spark puts those of one place together."""
        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length, words, _ in _by_length(batch):
                    hashes = mix(_sums(_letters(words))[:, -1])
                    for (_, part), at, block in self.place(length, hashes):
                        size = len(at)
                        yield pa.record_batch(
                            [pa.array(np.full(size, length, np.int32)), pa.array(np.full(size, part, np.int32)),
                             pa.array(block), pa.array(_marks(hashes[at]).view(np.int64))],
                            names=["length", "part", "block", "bits"])
        lengths = sorted({length for length, _ in self.blocks})
        table = (vocabulary.where(F.length("word").isin(lengths)).select("word")
                 .mapInArrow(mark, "length int, part int, block long, bits long")
                 .groupBy("length", "part", "block").agg(F.bit_or("bits").alias("bits")).toArrow())
        columns = [table.column(name).to_numpy() for name in ("length", "part", "block", "bits")]
        for shard, size in self.blocks.items():
            own = (columns[0] == shard[0]) & (columns[1] == shard[1])
            self.bits[shard] = np.zeros(size, dtype=np.uint64)
            self.bits[shard][columns[2][own]] = columns[3][own].view(np.uint64)

    def holds(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that may be words of this length."""
        found = [np.zeros(0, dtype=np.int64)]
        for shard, at, block in self.place(length, hashes):
            bits = self.bits[shard][block]
            maybe = np.flatnonzero(bits)  # most blocks of small filters are empty
            marks = _marks(hashes[at[maybe]])
            found.append(at[maybe[bits[maybe] & marks == marks]])
        return np.concatenate(found)


def _passes(vocabulary: DataFrame, pass_words: int) -> list[Filters]:
    """Deal the vocabulary to filters with at most about ``pass_words`` words each."""
    counted = {row["length"]: row["count"] for row in
               vocabulary.groupBy(F.length("word").alias("length")).count().orderBy("length").collect()}
    parts = {length: -(-count // pass_words) for length, count in counted.items()}
    found, held = [{}], 0
    for length, count in counted.items():
        size = -(-count // parts[length])
        for part in range(parts[length]):
            if held and held + size > pass_words:
                found.append({})
                held = 0
            found[-1][length, part] = size
            held += size
    return [Filters(parts, sizes) for sizes in found if sizes]


def _edits(words: list[str], alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[int, str]]:
    """(row, edit) of the deletions and greater replacements that the filters may hold, each once."""
    letters = _letters(words)
    length = letters.shape[1]
    power, inverse = _powers(length)
    sums = _sums(letters)
    total = sums[:, -1]
    if length > 1 and any(shard[0] == length - 1 for shard in filters.blocks):
        # Deleting any letter of a run of equal ones gives the same word, so the last one stands for all.
        last = np.ones(letters.shape, dtype=bool)
        last[:, :-1] = letters[:, 1:] != letters[:, :-1]
        row, at = np.nonzero(last)
        hashes = mix(sums[row, at] + (total[row] - sums[row, at + 1]) * inverse[1])
        for hit in filters.holds(length - 1, hashes):
            word, place = words[row[hit]], at[hit]
            yield int(row[hit]), word[:place] + word[place + 1:]
    if any(shard[0] == length for shard in filters.blocks):
        for place in range(length):
            change = (alphabet[None, :] - letters[:, place, None]) * power[place]
            row, letter = np.nonzero(alphabet[None, :] > letters[:, place, None])
            hashes = mix(total[row] + change[row, letter])
            for hit in filters.holds(length, hashes):
                word = words[row[hit]]
                yield int(row[hit]), word[:place] + chr(alphabet[letter[hit]]) + word[place + 1:]


def near_words(vocabulary: DataFrame, pass_words: int = PASS_WORDS) -> DataFrame:
    """Pairs of a vocabulary's (word, n) rows that differ by one inserted, deleted or replaced letter.

    Returns word, n, near and near_n, each pair in one direction. Words must be distinct and not null.
    """
    spark = vocabulary.sparkSession
    # As many rows as there are different letters.
    used = (vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter"))
            .distinct().collect())
    alphabet = np.array(sorted(ord(row["letter"]) for row in used if row["letter"]), dtype=np.uint64)
    found = None
    for filters in _passes(vocabulary, pass_words):
        filters.build(vocabulary)
        shared = spark.sparkContext.broadcast(filters)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length, words, rows in _by_length(batch):
                    step = max(1, EDITS // max(length, len(alphabet)))
                    for start in range(0, len(words), step):
                        hits = list(_edits(words[start:start + step], alphabet, shared.value))
                        own = batch.take(pa.array(rows[[start + row for row, _ in hits]]))
                        yield pa.record_batch(
                            [own.column("word"), own.column("n"), pa.array([edit for _, edit in hits],
                                                                          pa.string())],
                            names=["word", "n", "near"])
        part = stored(vocabulary.select("word", "n").mapInArrow(search, "word string, n long, near string"),
                      "possible_neighbours")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "word string, n long, near string")
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near") \
        .select("word", "n", "near", "near_n")


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2,
                      times: int = 10, pass_words: int = PASS_WORDS) -> DataFrame:
    """Point each spelling variant to the word it stands for.

    ``words`` has a row for each occurrence of a ``word``; null, shorter and rarer words are left out.
    Two words are near if they differ by one inserted, deleted or replaced letter. A word's form is the
    most frequent word near it, of equally frequent ones the smallest, if it is at least ``times`` as
    frequent (more than once). Returns word, form, root (the last form that forms lead to, or the word
    itself), n (its occurrences), n_near (how many words are near) and form_n. Other columns are ignored.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent")
    vocabulary = stored(words.where(F.length("word") >= least_length).groupBy("word")
                        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "vocabulary")
    both = near_words(vocabulary, pass_words).select(F.inline(F.array(
        F.struct("word", F.struct((-F.col("near_n")).alias("rarity"), F.col("near").alias("form"))
                 .alias("other")),
        F.struct(F.col("near").alias("word"), F.struct((-F.col("n")).alias("rarity"),
                                                       F.col("word").alias("form")).alias("other")))))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("other").alias("best"))
    frequent = -F.col("best.rarity") >= times * F.col("n")
    formed = stored(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.rarity")).alias("form_n")), "word_forms")

    # Counts grow at least twofold with every step, so forms lead to a root within 63 steps,
    # and each round doubles the steps taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"),
                               F.col("next").isNotNull().alias("moved")), "word_roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
