"""Score texts by the marginal likelihood of all their segmentations into words and word pieces.

The lattice of a word has an arc for the word as a whole, weighted by its count in the texts to learn
from, and arcs for all pieces of an existing subword vocabulary. Their weights start from the
vocabulary's own scores and follow how often the known words need each piece. A forward recursion in
log space adds up all paths. So any text has a probability, known words have one close to their
frequency, and the probabilities of all possible words sum to one at most. A text ends with an end token.

Texts repeat their own words. After t words, of which c were the same word, a word with lattice
probability p has probability (c + REPEAT * p) / (t + REPEAT).

Word counts cover all texts. The most frequent words, of which there can't be more than
``FREQUENT``, are broadcast and scored where a text is read; all others are joined.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.storage import stored
from quaylake.llm.words import LOWER, Words, split_words, text_slices
from quaylake.sources.tables import read_table

#: A word is frequent if it makes up at least this share of all tokens: 1 / FREQUENT.
FREQUENT = 1 << 17
#: Chance that a spelled word ends after a piece, before anything is learned.
STOP = 0.25
#: Words after which a text's own words count as much as those of all texts.
REPEAT = 1000.0
#: Rounds in which a slice of known words adjusts the piece weights.
ROUNDS = 4
#: Pieces that the vocabulary's own scores count for, next to those used by the known words.
PRIOR = 100.0
#: Bytes of a word that are spelled together while learning; longer words are cut into such parts.
LEARNED_BYTES = 32
#: Share of the end token where nothing has been counted.
END_SHARE = 0.01
_BITS = 1 << 20


@dataclass
class Pieces:
    """Log probabilities of pieces by hash, for the start of a word (first) and later (inner)."""

    first: tuple[np.ndarray, np.ndarray]
    inner: tuple[np.ndarray, np.ndarray]
    start: float
    longest: int
    stop: float = STOP

    def weights(self) -> np.ndarray:
        """Probabilities of the empty start, the first pieces, and the inner ones."""
        return np.exp(np.concatenate([[self.start], self.first[1], self.inner[1]]))

    def learned(self, uses: np.ndarray, words: int) -> Pieces:
        """The same pieces, weighted by their ``uses`` in so many words; ordered like weights()."""
        inner = 1 + len(self.first[0])
        share = uses + PRIOR * self.weights()
        first, later = (np.log(part / part.sum()) for part in (share[:inner], share[inner:]))
        return Pieces((self.first[0], first[1:]), (self.inner[0], later), float(first[0]), self.longest,
                      (words + PRIOR * STOP) / (uses.sum() + PRIOR))


def _piece_hash(pieces: list[bytes]) -> np.ndarray:
    """The hash that ``Words.hashes`` gives to the same bytes."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    offsets = np.cumsum([0, *map(len, pieces)])
    return Words(data, offsets, offsets[:1]).hashes()


def read_pieces(path: str) -> Pieces:
    """Pieces of a SentencePiece model in lower case.

    Such vocabularies score their pieces by rank, the best first. A rank becomes a probability
    by Zipf's law: 1 / (rank + 2.7), scaled to sum to one. Single bytes stand last, so any
    word can be spelled.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    usable = [n for n in range(size) if not (model.is_control(n) or model.is_unknown(n)
                                             or model.is_byte(n) or model.is_unused(n))]
    usable.sort(key=lambda n: (-model.get_score(n), n))
    weights: tuple[dict[bytes, float], dict[bytes, float]] = ({}, {})
    for kind in weights:
        kind.update({bytes([byte]): 1 / (size + 2.7) for byte in range(256)})
    for rank, number in enumerate(usable):
        piece = model.id_to_piece(number)
        kind, rest = (0, piece[1:]) if piece.startswith("▁") else (1, piece)
        if "▁" not in rest:
            key = bytes(LOWER[np.frombuffer(rest.encode(), np.uint8)]) if rest else b""
            weights[kind][key] = weights[kind].get(key, 0.0) + 1 / (rank + 2.7)
    weights[0].setdefault(b"", 1 / (size + 2.7))
    tables = []
    for kind in weights:
        total = sum(kind.values())
        names = sorted(name for name in kind if name)
        hashes = _piece_hash(names)
        order = np.argsort(hashes)
        tables.append((hashes[order], np.log([kind[names[n]] / total for n in order])))
    start = float(np.log(weights[0][b""] / sum(weights[0].values())))
    return Pieces(tables[0], tables[1], start, max(map(len, [*weights[0], *weights[1]])))


class _Table:
    """Log probabilities of hashes; minus infinity for unknown ones."""

    def __init__(self, table: tuple[np.ndarray, np.ndarray]):
        self.hashes, self.values = table
        self.bits = np.zeros(_BITS, dtype=bool)
        self.bits[self.hashes & np.uint64(_BITS - 1)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), -np.inf)
        maybe = np.flatnonzero(self.bits[hashes & np.uint64(_BITS - 1)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[maybe]
        found[maybe[hit]] = self.values[at[hit]]
        return found


#: Words of more bytes are spelled one by one, and their pieces are looked up for so many places at once.
LONG_WORD, PLACES = 128, 1 << 16


def _long_spelling(substring: Callable, begin: int, length: int, first: _Table, inner: _Table,
                   pieces: Pieces) -> float:
    """Log probability of one long word, summed over all its segmentations into pieces."""
    width = pieces.longest
    # What leads to a place is kept ``width`` further on, so that pieces never reach before the start.
    reached = np.full(width + length + 1, -np.inf)
    reached[width] = pieces.start
    opening = np.arange(1, min(width, length) + 1)
    opening = first.find(substring(np.full(len(opening), begin), begin + opening))
    for low in range(1, length + 1, PLACES):
        ends = np.arange(low, min(low + PLACES, length + 1))
        arcs = np.full((len(ends), width), -np.inf)
        for size in range(1, width + 1):
            fits = ends >= size
            arcs[fits, width - size] = inner.find(substring(begin + ends[fits] - size, begin + ends[fits]))
        arcs += np.log(1 - pieces.stop)
        for end, arc in zip(ends.tolist(), arcs):
            here = np.logaddexp.reduce(reached[end:end + width] + arc)
            reached[width + end] = np.logaddexp(here, opening[end - 1]) if end <= width else here
    return reached[-1] + np.log(pieces.stop)


def spelling(words: Words, first: _Table, inner: _Table, pieces: Pieces) -> np.ndarray:
    """Log probability of each word, summed over all its segmentations into pieces."""
    lengths = np.diff(words.offsets)
    long = np.flatnonzero(lengths > LONG_WORD)
    lengths[long] = 0
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = words.offsets[:-1][order], lengths[order]
    substring = words.substring_hashes()
    reached = [np.full(len(order), pieces.start)]
    total = np.full(len(order), -np.inf)
    for end in range(1, int(lengths[0]) + 1 if len(lengths) else 1):
        active = int(np.searchsorted(-lengths, -end, side="right"))
        at = begins[:active]
        here = (first.find(substring(at, at + end)) if end <= pieces.longest
                else np.full(active, -np.inf))
        for size in range(1, min(end, pieces.longest) + 1):
            arc = inner.find(substring(at + end - size, at + end))
            some = np.flatnonzero(arc > -np.inf)
            here[some] = np.logaddexp(here[some], reached[end - size][some] + arc[some]
                                      + np.log(1 - pieces.stop))
        reached.append(here)
        if end >= pieces.longest:
            reached[end - pieces.longest] = None  # no piece reaches back that far
        done = lengths[:active] == end
        total[:active][done] = here[done] + np.log(pieces.stop)
    result = np.empty(len(order))
    result[order] = total
    for number in long:
        begin, end = words.offsets[number:number + 2].tolist()
        result[number] = _long_spelling(substring, begin, end - begin, first, inner, pieces)
    return result


def repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each word hash came before in the same text; ``text`` is in ascending order."""
    order = np.lexsort((words, text))  # keeps equal words in the order of the text
    new = np.ones(len(order), dtype=bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    begin = np.flatnonzero(new)
    result = np.empty(len(order), dtype=np.int64)
    result[order] = np.arange(len(order)) - np.repeat(begin, np.diff(np.append(begin, len(order))))
    return result


def piece_uses(words: Words, pieces: Pieces) -> tuple[np.ndarray, int]:
    """Expected uses of each piece in the words, ordered like ``Pieces.weights``, and the word parts.

    Each round weights all segmentations by the uses that the round before it found.
    """
    parts = -(-np.diff(words.offsets) // LEARNED_BYTES)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = np.repeat(words.offsets[:-1], parts) + LEARNED_BYTES * number
    lengths = np.minimum(np.repeat(words.offsets[1:], parts) - begins, LEARNED_BYTES)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths, count = begins[order], lengths[order], len(order)
    size = 1 + len(pieces.first[0]) + len(pieces.inner[0])
    places = np.arange(size, dtype=float)
    first = _Table((pieces.first[0], places[1:1 + len(pieces.first[0])]))
    inner = _Table((pieces.inner[0], places[1 + len(pieces.first[0]):]))
    substring, arcs = words.substring_hashes(), []
    for end in range(1, int(lengths[0]) + 1 if count else 1):
        at = begins[:int(np.searchsorted(-lengths, -end, side="right"))]
        for start in range(max(0, end - pieces.longest), end):
            hashes = substring(at + start, at + end)
            for table in (inner, first) if start == 0 else (inner,):
                place = table.find(hashes)
                some = np.flatnonzero(place > -np.inf)
                arcs.append((start, end, table is first, some.astype(np.int32),
                             place[some].astype(np.int32)))
    uses, now = np.zeros(size), pieces
    for _ in range(ROUNDS if count else 0):
        weights, more = now.weights(), 1 - now.stop
        before = np.zeros((LEARNED_BYTES + 1, count))
        before[0] = weights[0]
        for start, end, opens, some, place in arcs:
            before[end][some] += weights[place] * (1 if opens else before[start][some] * more)
        after = np.zeros_like(before)
        after[lengths, np.arange(count)] = 1 / before[lengths, np.arange(count)]
        uses = np.zeros(size)
        for start, end, opens, some, place in reversed(arcs):
            arc = after[end][some] * weights[place] * (1 if opens else more)
            if not opens:
                after[start][some] += arc
                arc = arc * before[start][some]
            uses += np.bincount(place, arc, size)
        uses[0] = (after[0] * before[0]).sum()
        now = pieces.learned(uses, count)
    return uses, count


def _binary_words(column: pa.Array) -> Words:
    """Each value of a binary column as one word."""
    text = column.cast(pa.large_binary())
    ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:][:len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return Words(data, ends - ends[0], ends[:1])


def learn_pieces(words: DataFrame, pieces: Pieces) -> Pieces:
    """Weight the pieces by their expected uses in the distinct words of (spelled)."""
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, parts = np.zeros(len(shared.value.weights())), 0
        for batch in batches:
            for part in text_slices(batch, "spelled"):
                uses, more = piece_uses(_binary_words(part.column("spelled")), shared.value)
                total, parts = total + uses, parts + more
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(total[used], parts))],
                              names=["piece", "uses"])

    # One row for each piece of the vocabulary at most, and one with the number of words.
    found = (words.select("spelled").mapInArrow(count, "piece long, uses double")
             .groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow())
    place, uses = (found.column(name).to_numpy() for name in ("piece", "uses"))
    total = np.zeros(len(pieces.weights()))
    total[place[place >= 0]] = uses[place >= 0]
    return pieces.learned(total, uses[place < 0].sum())


def word_counts(texts: DataFrame, pieces: Pieces) -> DataFrame:
    """(word, n, spelled) for every word of (text, learn) rows: its hash, its count in the texts to
    learn from, and the log probability of its spelling."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                learn = np.repeat(part.column("learn").to_numpy(zero_copy_only=False),
                                  np.diff(words.first))
                hashes, at, number = np.unique(words.hashes(), return_index=True,
                                               return_inverse=True)
                spelled = pa.Array.from_buffers(
                    pa.large_binary(), len(words.offsets) - 1,
                    [None, pa.py_buffer(words.offsets.astype(np.int64)), pa.py_buffer(words.data)])
                yield pa.record_batch(
                    [pa.array(hashes.view(np.int64)), spelled.take(pa.array(at)).cast(pa.binary()),
                     pa.array(np.bincount(number, learn, len(hashes)).astype(np.int64))],
                    names=["word", "spelled", "n"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, inner = _Table(shared.value.first), _Table(shared.value.inner)
        for batch in batches:
            for part in text_slices(batch, "spelled"):
                found = spelling(_binary_words(part.column("spelled")), first, inner, shared.value)
                yield pa.record_batch([part.column("word"), part.column("n"), pa.array(found)],
                                      names=["word", "n", "spelled"])

    counts = stored(texts.mapInArrow(count, "word long, spelled binary, n long")
                    .groupBy("word", "spelled").agg(F.sum("n").alias("n")), "words")
    shared = texts.sparkSession.sparkContext.broadcast(learn_pieces(counts.where("n > 0"), pieces))
    return stored(counts.mapInArrow(spell, "word long, n long, spelled double"), "word_counts")


def log_likelihood(documents: DataFrame, learn: Column, vocabulary: str) -> DataFrame:
    """Score every row of (doc_id, text), learning from the rows where ``learn`` is true.

    ``vocabulary`` is the path of a SentencePiece model, read where this is called. Returns doc_id,
    learned, n_tokens (words and the end), n_known (those seen while learning), train_tokens,
    base_score (log10 probability by word counts plus one) and score (that of the lattice). A null or
    empty text is just an end. With nothing to learn from, all words are spelled. Repeated rows are
    counted and scored each by itself. Other columns are ignored.
    """
    pieces = read_pieces(vocabulary)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                             F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = word_counts(texts.select("text", "learn"), pieces)
    ends = texts.where("learn").count()
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
        F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    total, distinct = total + ends, distinct + (ends > 0)
    # What a count gives up for unseen words, estimated from the words seen once and twice.
    discount = once / (once + 2 * twice) if once else 0.5
    spelled_mass = discount * distinct + 1

    # log10 of (n + 1), and of the lattice's probability.
    base_part = F.log10(F.col("n") + 1)
    # The spelling of a long word is too small for a float, so it stays a logarithm.
    counted = F.greatest(F.col("n") - discount, F.lit(0.0))
    spelled = F.col("spelled") + float(np.log(spelled_mass * (1 - END_SHARE)))
    lattice_part = (F.when(counted > 0, F.log(counted + F.exp(spelled))).otherwise(spelled)
                    / float(np.log(10)) - float(np.log10(total + 1)))
    parts = counts.select("word", "n", base_part.alias("base"), lattice_part.alias("lattice"))
    often = parts.where(F.col("n") >= max(1, total // FREQUENT)).toArrow()
    order = np.argsort(often.column("word").to_numpy().view(np.uint64))
    frequent = texts.sparkSession.sparkContext.broadcast(
        (often.column("word").to_numpy().view(np.uint64)[order],
         *(often.column(c).to_numpy()[order] for c in ("base", "lattice"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, base, lattice = frequent.value
        table = _Table((hashes, np.arange(len(hashes), dtype=float)))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                own, count = words.hashes(), part.num_rows
                text = np.repeat(np.arange(count), np.diff(words.first))
                at = table.find(own) if len(hashes) else np.full(len(own), -np.inf)
                known = at >= 0
                place = at[known].astype(np.int64)
                rest = np.flatnonzero(~known)
                so_far = np.arange(len(own)) - words.first[text]
                same = repeats(own, text)
                adapted = -np.log10(so_far + REPEAT)
                adapted[known] += np.where(
                    same[known] == 0, np.log10(REPEAT) + lattice[place],
                    np.log10(np.maximum(same[known], 1) + REPEAT * 10 ** lattice[place]))
                ends = np.searchsorted(text[rest], np.arange(count + 1)).astype(np.int32)
                yield pa.record_batch(
                    [pa.array(np.arange(row, row + count)), part.column("doc_id"),
                     part.column("learn"), pa.array(np.diff(words.first)),
                     pa.array(np.bincount(text[known], minlength=count)),
                     pa.array(np.bincount(text[known], base[place], count).astype(float)),
                     pa.array(np.bincount(text, adapted, count).astype(float)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(own[rest].view(np.int64)))],
                    names=["row", "doc_id", "learn", "words", "known", "base", "lattice", "rare"])
                row += count
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(score, f"row long, doc_id {kind}, learn boolean, words long, "
                                          "known long, base double, lattice double, "
                                          "rare array<long>"), "text_scores")
    # The first use of a word stays a logarithm; the later ones have their number before them added.
    share = REPEAT * F.pow(F.lit(10.0), F.col("lattice"))
    later = F.when(F.col("times") > 1, F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.col("times") - 1), F.lit(0.0),
        lambda so_far, before: so_far + F.log10(before + share))).otherwise(0.0)
    rare = (rows.select("row", F.explode("rare").alias("word")).groupBy("row", "word")
            .agg(F.count(F.lit(1)).alias("times")).join(parts, "word").groupBy("row")
            .agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                 F.sum(F.col("times") * F.col("base")).alias("rare_base"),
                 F.sum(F.col("lattice") + float(np.log10(REPEAT)) + later).alias("rare_lattice")))
    n_tokens = F.col("words") + 1
    end_base = float(np.log10(ends + 1))
    end_lattice = float(np.log10(REPEAT * (max(ends - discount, 0) + spelled_mass * END_SHARE)
                                 / (total + 1)))
    zero = F.lit(0)
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", F.col("learn").alias("learned"), n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", zero) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero) + end_base
         - n_tokens * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("lattice") + F.coalesce("rare_lattice", zero) + end_lattice
         - F.log10(F.col("words") + REPEAT)).alias("score"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Score the documents table; a seventh of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = log_likelihood(read_table(spark, root, "documents"), ~held_out,
                           os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")
