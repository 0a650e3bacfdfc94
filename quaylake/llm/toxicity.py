"""Predict toxicity categories with a chain of linear classifiers.

The categories are predicted one after another. Each model sees the terms of the text and the
probabilities of all earlier categories. While training, these come from models that didn't see
the document (out-of-fold predictions), so that a later model learns how far to trust them.

Terms are whole words, the first four to six bytes of longer ones, so that inflected words are found
by their stems, and runs of signs. The terms that tell labelled documents apart best are chosen by
counting them over the whole sample on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.quality import labelled_sample
from quaylake.llm.storage import stored
from quaylake.llm.words import mix, split_words, text_slices
from quaylake.sources.tables import read_table

#: Most labelled documents that a chain is fitted on; those with the smallest hash of doc_id.
SAMPLE = 20_000
#: Most terms per category.
TERMS = 1024
#: A term must be in this many documents of the sample, and its count in a category this many
#: standard deviations from the expected one; rarer or weaker terms are mostly chance.
LEAST_DOCUMENTS = 3
LEAST_SURPRISE = 4.0
FOLDS = 4
PENALTY = 0.3
_TABLE = 1 << 22


LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True
SIGNS = np.zeros(256, dtype=bool)
SIGNS[[*range(0x21, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x7F)]] = True


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of each term of each text, in no certain order."""
    hashes, numbers = [], []
    for kind in (LETTERS, SIGNS):
        words = split_words(texts, kind)
        number = np.repeat(np.arange(len(texts)), np.diff(words.first))
        hashes.append(words.hashes())
        numbers.append(number)
        if kind is LETTERS:
            begins, lengths = words.offsets[:-1], np.diff(words.offsets)
            stem = np.zeros(len(begins), dtype=np.uint64)
            for size in range(1, 7):
                longer = lengths > size
                begins, number, stem = begins[longer], number[longer], stem[longer]
                lengths = lengths[longer]
                stem = (stem << np.uint64(8)) | words.data[begins + size - 1].astype(np.uint64)
                if size >= 4:
                    hashes.append(mix(stem + np.uint64(size)))
                    numbers.append(number)
    return np.concatenate(hashes), np.concatenate(numbers)


class TermTable:
    """Finds the positions of known terms in a list of hashes."""

    def __init__(self, known: np.ndarray):
        self.known = np.sort(known)
        self.bits = np.zeros(_TABLE, dtype=bool)
        self.bits[self.known & np.uint64(_TABLE - 1)] = True

    def presence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(text number, term position) once for each known term of each text, in order."""
        hashes, text = terms(texts)
        maybe = self.bits[hashes & np.uint64(_TABLE - 1)]
        hashes, text = hashes[maybe], text[maybe]
        if not len(self.known) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = self.known[at] == hashes
        pairs = np.unique(text[hit] * len(self.known) + at[hit])
        return pairs // len(self.known), pairs % len(self.known)


@dataclass
class Examples:
    """Sparse rows: row r has the terms ``term[row == r]``, and the dense columns ``earlier[r]``."""

    row: np.ndarray
    term: np.ndarray
    earlier: np.ndarray

    def margin(self, weights: np.ndarray, bias: float) -> np.ndarray:
        n, dense = self.earlier.shape
        split = len(weights) - dense
        return (np.bincount(self.row, weights[self.term], minlength=n)
                + self.earlier @ weights[split:] + bias)

    def gradient(self, errors: np.ndarray, size: int) -> np.ndarray:
        return np.append(np.bincount(self.term, errors[self.row], minlength=size),
                         self.earlier.T @ errors)

    def rows(self, chosen: np.ndarray) -> Examples:
        number = np.cumsum(chosen) - 1
        kept = chosen[self.row]
        return Examples(number[self.row[kept]], self.term[kept], self.earlier[chosen])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: Examples, y: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Logistic regression with a quadratic penalty, by Newton steps with conjugate gradients."""
    if not len(y) or y.min() == y.max():
        return np.zeros(size + x.earlier.shape[1]), -10.0 if not y.any() else 10.0
    x = Examples(x.row, x.term, np.column_stack([x.earlier, np.ones(len(y))]))  # the bias is last
    weights = np.zeros(size + x.earlier.shape[1])
    often = np.append(np.bincount(x.term, minlength=size), (x.earlier ** 2).sum(0))
    for _ in range(10):
        p = _sigmoid(x.margin(weights, 0.0))
        spread = p * (1 - p)
        left = x.gradient(y - p, size) - PENALTY * weights
        scale = often * spread.mean() + PENALTY
        step, ahead = np.zeros_like(weights), left / scale
        size_now = left @ ahead
        for _ in range(15):
            curved = x.gradient(spread * x.margin(ahead, 0.0), size) + PENALTY * ahead
            rate = size_now / (ahead @ curved)
            step += rate * ahead
            left = left - rate * curved
            size_next = left @ (left / scale)
            if size_next < 1e-6 * len(y):
                break
            ahead, size_now = left / scale + size_next / size_now * ahead, size_next
        weights += step * min(1.0, 5 / np.abs(step).max())
        if np.abs(step).max() < 0.01:
            break
    return weights[:-1], float(weights[-1])


@dataclass
class Chain:
    """One linear model per category, in the order of prediction."""

    categories: tuple[str, ...]
    known: np.ndarray
    models: list[tuple[np.ndarray, float]]

    def probabilities(self, row: np.ndarray, term: np.ndarray, texts: int) -> np.ndarray:
        found = np.zeros((texts, 0))
        for weights, bias in self.models:
            p = _sigmoid(Examples(row, term, found).margin(weights, bias))
            found = np.column_stack([found, p])
        return found


def fit_chain(categories: Sequence[str], known: np.ndarray, row: np.ndarray, term: np.ndarray,
              labels: np.ndarray, fold: np.ndarray) -> Chain:
    """``labels`` has a column for each category, ``fold`` the fold of each document."""
    models, earlier = [], np.zeros((len(labels), 0))
    for number in range(len(categories)):
        x, y = Examples(row, term, earlier), labels[:, number].astype(float)
        models.append(fit_linear(x, y, len(known)))
        if number + 1 < len(categories):
            unseen = np.zeros(len(y))
            for k in range(FOLDS):
                test = fold == k
                weights, bias = fit_linear(x.rows(~test), y[~test], len(known))
                unseen[test] = _sigmoid(x.rows(test).margin(weights, bias))
            earlier = np.column_stack([earlier, unseen])
    return Chain(tuple(categories), known, models)


def telling_terms(sample: DataFrame, categories: Sequence[str]) -> np.ndarray:
    """Hashes of the terms whose share of documents differs most between a category and the rest."""
    names = [f"in_{number}" for number in range(len(categories))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, text = terms(part.column("text"))
                order = np.lexsort((text, hashes))
                hashes, text = hashes[order], text[order]
                new = np.ones(len(hashes), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                hashes, text = hashes[new], text[new]
                found, first = np.unique(hashes, return_index=True)
                if not len(found):
                    continue
                columns = [np.add.reduceat(part.column(c).to_numpy()[text].astype(np.int64), first)
                           for c in categories]
                total = np.diff(np.append(first, len(hashes)))
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(total),
                                       *map(pa.array, columns)], names=["term", "n", *names])

    sizes = sample.agg(F.count(F.lit(1)), *[F.sum(c) for c in categories]).first()
    counts = stored(sample.select("text", *categories)
                    .mapInArrow(count, "term long, n long, " + ", ".join(f"{n} long" for n in names))
                    .groupBy("term").agg(*[F.sum(c).alias(c) for c in ("n", *names)])
                    .where(F.col("n") >= LEAST_DOCUMENTS), "term_counts")
    chosen = []
    for name, inside in zip(names, sizes[1:]):
        expected = F.col("n") * ((inside or 0) / max(sizes[0], 1))
        surprise = F.abs(F.col(name) - expected) / F.sqrt(expected + 1)
        chosen.append(counts.where(surprise >= LEAST_SURPRISE).orderBy(surprise.desc(), "term").limit(TERMS).select("term")
                      .toArrow().column("term").to_numpy())
    return np.unique(np.concatenate(chosen)).view(np.uint64)


def learn_toxicity(documents: DataFrame, labels: DataFrame, categories: Sequence[str],
                   limit: int = SAMPLE) -> Chain:
    """Learn from ``labels`` (doc_id and a 0/1 column for each category)."""
    flags = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories])
    sample = stored(labelled_sample(documents, flags, list(categories), limit), "labelled_texts")
    known = telling_terms(sample, categories)
    table = sample.sparkSession.sparkContext.broadcast(known)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermTable(table.value)
        for batch in batches:
            for part in text_slices(batch):
                row, term = finder.presence(part.column("text"))
                ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array(term.astype(np.int32)))
                yield pa.record_batch([found, part.column("fold"),
                                       *[part.column(c) for c in categories]],
                                      names=["terms", "fold", *categories])
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int").alias("fold")
    found = (sample.select("text", fold, *categories)
             .mapInArrow(describe, "terms array<int>, fold int, "
                         + ", ".join(f"`{c}` int" for c in categories)).toArrow())
    lists = found.column("terms").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    return fit_chain(categories, np.sort(known), np.repeat(np.arange(len(sizes)), sizes),
                     lists.flatten().to_numpy().astype(np.int64),
                     np.column_stack([found.column(c).to_numpy() for c in categories]),
                     found.column("fold").to_numpy())


def score_toxicity(documents: DataFrame, chain: Chain, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Each row of ``documents`` as struct ``document`` of the columns to keep, with struct
    ``probability`` of one field per category.

    Only the text is read. Null and empty texts get the probabilities of a text without any known
    term. Repeated rows get equal results.
    """
    shared = documents.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermTable(shared.value.known)
        for batch in batches:
            for part in text_slices(batch):
                row, term = finder.presence(part.column("text"))
                found = shared.value.probabilities(row, term, part.num_rows)
                yield pa.record_batch(
                    [part.column("document"), pa.StructArray.from_arrays(
                        [pa.array(column.copy()) for column in found.T], shared.value.categories)],
                    names=["document", "probability"])
    rows = documents.select(F.struct(*keep).alias("document"), "text")
    kind = rows.schema["document"].dataType.simpleString()
    fields = ", ".join(f"`{c}`: double" for c in chain.categories)
    return rows.mapInArrow(score, f"document {kind}, probability struct<{fields}>")


def label_categories(labels: DataFrame) -> DataFrame:
    """The two kinds of unwanted text that the labels table marks, in the order of the chain."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities of both categories for every document; toxic from one half on."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = label_categories(read_table(spark, root, "labels"))
    chain = learn_toxicity(documents, labels, ("low_quality", "toxic"))
    return (score_toxicity(documents, chain, keep=("doc_id",))
            .select("document.doc_id", "probability.*",
                    (F.col("probability.toxic") >= 0.5).alias("is_toxic")))
