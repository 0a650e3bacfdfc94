"""Rank documents by quality with a Bradley-Terry model learned from preference pairs.

A labelled good document is preferred to a labelled bad one. The model scores a document by a
linear function of its style, and is fitted so that the preferred document of a pair gets the higher
score: logistic loss on the difference of their features. A score is accepted from the quantile on
that equals the share of bad documents among the labelled ones.

The loss counts every pair of a good and a bad document, but no pair is ever formed. How likely a document
loses its pairs depends on its own strength and on how the strengths of the other side are spread. So a
round of fitting reads the labelled documents twice, once for the spread and once for the sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.words import split_words, text_slices
from quaylake.sources.tables import read_table

#: Most rounds of fitting.
ROUNDS = 20
#: Weight of the penalty that keeps the fit of separable data finite.
PENALTY = 1e-3
#: Strengths are counted in so many steps from -LIMIT to LIMIT while fitting.
STEPS, LIMIT = 4096, 64.0
#: Labelled documents that a task sums up at least.
TASK_ROWS = 20_000
#: Accepted documents get at least this score.
ACCEPTED = 0.7

#: Classes of bytes whose shares describe a text: letters by case, digits, white space, bytes
#: beyond ASCII, control characters, and each ASCII sign by itself.
_SIGNS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
_CLASS = np.zeros(256, dtype=np.uint8)
for _number, _bytes in enumerate([range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A), [0x20],
                                  [0x0A], range(0x80, 0x100), *[[b] for b in _SIGNS]], start=1):
    _CLASS[list(_bytes)] = _number
_CLASSES = int(_CLASS.max()) + 1


def measure(texts: pa.Array) -> np.ndarray:
    """For each text a row of its bytes by class, then seven figures of its words and lines.

    That is all that ``style`` is made of, in half the room. Null and empty texts have zeros.
    """
    words = split_words(texts)
    hashes, lengths = words.hashes(), np.diff(words.offsets)
    plain = texts.cast(pa.large_binary()).to_pylist()
    rows = np.zeros((len(plain), _CLASSES + 7))
    for row, (text, begin, end) in enumerate(zip(plain, words.first[:-1], words.first[1:])):
        if not text:
            continue
        rows[row, :_CLASSES] = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=_CLASSES)
        count, distinct = end - begin, len(np.unique(hashes[begin:end]))
        lines = text.split(b"\n")
        rows[row, _CLASSES:] = (
            np.log1p(len(text)), np.log1p(count), lengths[begin:end].mean() if count else 0,
            distinct / max(count, 1), distinct / np.sqrt(max(count, 1)),
            len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)))
    return rows


def style(measures: np.ndarray) -> np.ndarray:
    """A row of features for each row of ``measure``."""
    counts = measures[:, :_CLASSES]
    shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return np.hstack([shares, np.log1p(200 * shares), measures[:, _CLASSES:]])


@dataclass
class Ranking:
    """``score = sigmoid(slope * (features @ weights - threshold) + logit(ACCEPTED))``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    threshold: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.scale @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        shift = np.log(ACCEPTED / (1 - ACCEPTED))
        z = self.slope * (self.strength(features) - self.threshold) + shift
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _gather(features: DataFrame, summary: Callable[[np.ndarray, np.ndarray], np.ndarray],
            merge: Callable = np.add) -> np.ndarray:
    """``summary`` of (style, good) over all rows of ``features``, merged from those of their batches."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = None
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("style").flatten().to_numpy().reshape(batch.num_rows, -1)
                found = summary(rows, batch.column("quality").to_numpy() == 1)
                merged = found if merged is None else merge(merged, found)
        if merged is not None:
            yield pa.record_batch([pa.array([merged])], names=["summary"])
    parts = features.mapInArrow(summarise, "summary array<double>").toArrow().column("summary")
    return merge.reduce([np.asarray(part.values) for part in parts])


def _losses(spread: np.ndarray, sign: int) -> tuple[np.ndarray, np.ndarray]:
    """For each step of strength, the mean chance to lose a pair against ``spread``, and its slope.

    ``sign`` is 1 if the greater strength should win, for good documents, and -1 for bad ones.
    """
    p = 1 / (1 + np.exp(np.clip(sign * np.arange(1 - STEPS, STEPS) * (2 * LIMIT / STEPS), -60, 60)))
    share = spread / spread.sum()
    return tuple(np.convolve(share, kernel)[STEPS - 1:2 * STEPS - 1] for kernel in (p, p * (1 - p)))


def _ordered_strength(features: DataFrame, ranking: Ranking, place: int) -> float:
    """The strength of the labelled document that has ``place`` weaker ones."""
    def ends(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
        strength = ranking.strength(rows)
        return np.array([-strength.min(), strength.max()])
    low, high = _gather(features, ends, np.maximum) * (-1, 1)
    while np.nextafter(low, high) < high:
        edges = np.linspace(low, high, STEPS + 1)

        def spread(rows: np.ndarray, good: np.ndarray, edges: np.ndarray = edges) -> np.ndarray:
            strength = ranking.strength(rows)
            return np.append((strength < edges[0]).sum(), np.histogram(strength, edges)[0]).astype(float)
        step = int(np.searchsorted(np.cumsum(_gather(features, spread)), place, side="right")) - 1
        low, high = edges[step], edges[step + 1]
        if high - low < 1e-9 * max(1, abs(low)):
            break
    return float(low)


def fit_ranking(features: DataFrame) -> Ranking:
    """Fit on all labelled documents, given as (quality: 1 for good, style).

    If one of the labels is missing, every document scores 0.7.
    """
    width = 2 * _CLASSES + 7
    features = features.persist()
    sizes = {row["good"]: row["count"] for row in
             features.groupBy((F.col("quality") == 1).alias("good")).count().collect()}
    if len(sizes) < 2:
        features.unpersist()
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 1.0, 0.0)
    count = sum(sizes.values())
    rows = features.coalesce(-(-count // TASK_ROWS))
    centre = _gather(rows, lambda style, good: style.sum(0)) / count
    scale = np.sqrt(_gather(rows, lambda style, good: ((style - centre) ** 2).sum(0)) / count) + 1e-6
    weights = np.zeros(width)

    def placed(style: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.clip((style - centre) / scale, -10, 10)
        return x, np.clip((x @ weights + LIMIT) * (STEPS / (2 * LIMIT)), 0, STEPS - 1)

    for _ in range(ROUNDS):
        def spread(style: np.ndarray, good: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            step = np.rint(placed(style, weights)[1]).astype(int)
            return np.bincount(step + STEPS * good, minlength=2 * STEPS).astype(float)
        bad_spread, good_spread = _gather(rows, spread).reshape(2, STEPS)
        losses = _losses(good_spread, -1), _losses(bad_spread, 1)

        def sums(style: np.ndarray, good: np.ndarray, weights: np.ndarray = weights,
                 losses: tuple = losses) -> np.ndarray:
            x, step = placed(style, weights)
            found = []
            for side, (loss, slope) in enumerate(losses):
                own, at = x[good == side], step[good == side]
                loss, slope = (np.interp(at, np.arange(STEPS), table) / sizes[bool(side)] for table in (loss, slope))
                found += [loss @ own, slope @ own, [slope.sum()], ((own * slope[:, None]).T @ own).ravel()]
            return np.concatenate(found)
        bad, good = _gather(rows, sums).reshape(2, -1)
        gradient = good[:width] - bad[:width] - PENALTY * weights
        # The curvature takes the two documents of a pair as independent, which only changes the size of a step.
        mixed = np.outer(good[width:2 * width], bad[width:2 * width]) / max(good[2 * width], 1e-300)
        curvature = (good + bad)[2 * width + 1:].reshape(width, width) - mixed - mixed.T
        step = np.linalg.solve(curvature + PENALTY * np.eye(width), gradient)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    ranking = Ranking(centre, scale, weights, 1.0, 0.0)
    # Between the strongest document to refuse and the weakest to accept, as quantiles are interpolated.
    refused, accepted = (_ordered_strength(rows, ranking, sizes[False] - back) for back in (1, 0))
    ranking.threshold = accepted - (accepted - refused) * sizes[False] / count
    features.unpersist()
    return ranking


def labelled_sample(documents: DataFrame, labels: DataFrame, columns: list[str],
                    limit: int) -> DataFrame:
    """(doc_id, text, columns) of at most ``limit`` labelled documents, by hash of doc_id."""
    chosen = (labels.select("doc_id", *columns).dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def learn_quality(documents: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from all ``labels`` (doc_id, quality: 1 for good) of ``documents`` (doc_id, text).

    Documents are measured before they meet their labels, so no text is shuffled.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.record_batch([part.column("doc_id"), pa.array(list(measure(part.column("text"))))],
                                      names=["doc_id", "measures"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("measures").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.record_batch([batch.column("quality"), pa.array(list(style(rows)))],
                                      names=["quality", "style"])
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().dropDuplicates(["doc_id"])
    key = documents.schema["doc_id"].dataType.simpleString()
    measures = documents.select("doc_id", "text").mapInArrow(measured, f"doc_id {key}, measures array<double>")
    return fit_ranking(measures.join(known, "doc_id").select("quality", "measures")
                       .mapInArrow(describe, "quality int, style array<double>"))


def score_quality(documents: DataFrame, ranking: Ranking,
                  keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Each row of ``documents`` as struct ``document`` of the columns to keep, with its ``score``
    from 0 to 1.

    Only the text is read for the score. Null and empty texts are scored as texts without any style.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranking)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = shared.value.score(style(measure(part.column("text"))))
                yield pa.record_batch([part.column("document"), pa.array(found)],
                                      names=["document", "score"])
    rows = documents.select(F.struct(*keep).alias("document"), "text")
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(score, f"document {kind}, score double")


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """True for the documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out for testing."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(documents, learn_quality(documents, labels), keep=("doc_id",))
    return scored.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"),
                         "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
