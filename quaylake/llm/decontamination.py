"""Find benchmark questions and answers in documents with an Aho-Corasick automaton.

Every run of ``window`` words of a benchmark text is a pattern. Each different benchmark word
becomes one character, so that patterns are short and the automaton small; any other word
becomes a blank that no pattern holds. A text is scanned once for all patterns, and hits are
mapped back to the original characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.storage import stored
from quaylake.llm.words import ALPHANUMERIC, LOWER, split_words, text_slices
from quaylake.sources.tables import read_table

#: Words of benchmark text for one automaton. A larger benchmark takes several scans.
AUTOMATON_WORDS = 250_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FIRST = 0x10000  # characters from here on stand for words


def _patterns(items: list[tuple[str | None, np.ndarray]], window: int) -> tuple[np.ndarray, dict]:
    """The sorted hashes of all words, and the items with an item_id that each pattern is in."""
    known = np.unique(np.concatenate([words for _, words in items]))
    patterns: dict[str, set[str]] = {}
    for item, words in items:
        text = _as_characters(words, known)
        for begin in range(max(1, len(text) - window + 1)):
            patterns.setdefault(text[begin:begin + window], set()).update([] if item is None else [item])
    return known, patterns


def _as_characters(hashes: np.ndarray, known: np.ndarray) -> str:
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    codes = np.where(known[at] == hashes, at + _FIRST, 0x20).astype("<u4")
    return codes.tobytes().decode("utf-32-le")


def benchmark_parts(benchmark: DataFrame, window: int) -> Iterator[tuple[np.ndarray, dict]]:
    """Patterns of (item_id, text) rows, in parts of bounded size.

    Items without words have no patterns. Rows that repeat an item_id belong to one item.
    """
    held, count = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    for item, text in rows.toLocalIterator():
        hashes = split_words(pa.array([text]), ALPHANUMERIC).hashes()
        if held and count + len(hashes) > AUTOMATON_WORDS:
            yield _patterns(held, window)
            held, count = [], 0
        if len(hashes):
            held.append((item, hashes))
            count += len(hashes)
    if held:
        yield _patterns(held, window)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                   keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Each row of ``documents`` with the benchmark text that it holds.

    Returns the struct ``document`` of the columns to keep, n_words, hit_words (positions of the
    words inside any hit, from 0), spans (begin and end of each run of hit words, in characters of the
    original text) and item_ids (items hit, sorted as text; those without an item_id are left out). Words are lower-case letters, digits and
    characters beyond ASCII. An item with fewer than ``window`` words is one pattern. A null or empty
    text, like an empty benchmark, gives no words or no hits.
    """
    rows = documents.select(F.struct(*keep).alias("document"), "text", F.lit(0).alias("n_words"),
                            F.expr("array()").cast("array<int>").alias("hit_words"),
                            F.expr("array()").cast("array<string>").alias("item_ids"))
    parts = benchmark_parts(benchmark, window)
    part = next(parts, (np.zeros(1, np.uint64), {}))
    while part:
        following = next(parts, None)
        rows = _scan(rows, part, last=following is None)
        if following:
            rows = stored(rows, "benchmark_hits")
        part = following
    return rows


def _scan(rows: DataFrame, part: tuple[np.ndarray, dict], last: bool) -> DataFrame:
    """Add the hits of one automaton; the last scan gives up the text for the spans."""
    shared = rows.sparkSession.sparkContext.broadcast(part)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, patterns = shared.value
        automaton = ahocorasick.Automaton()
        for pattern, items in patterns.items():
            automaton.add_word(pattern, (len(pattern), items))
        if patterns:
            automaton.make_automaton()
        for batch in batches:
            for piece in text_slices(batch):
                texts = piece.column("text")
                words = split_words(texts, ALPHANUMERIC)
                line = _as_characters(words.hashes(), known)
                hit_words = piece.column("hit_words").to_pylist()
                item_ids = piece.column("item_ids").to_pylist()
                spans: list[list[dict]] = [[] for _ in item_ids]
                for row, (begin, end) in enumerate(zip(words.first[:-1], words.first[1:])):
                    inside, items = set(hit_words[row]), set(item_ids[row])
                    if patterns and end > begin:
                        for at, (size, found) in automaton.iter(line[begin:end]):
                            inside.update(range(at - size + 1, at + 1))
                            items |= found
                    if inside:
                        hit_words[row], item_ids[row] = sorted(inside), sorted(items)
                        if last:
                            spans[row] = _spans(texts[row].as_py(), hit_words[row])
                yield pa.record_batch(
                    [piece.column("document"), pa.array(spans, _SPANS) if last else texts,
                     pa.array(np.diff(words.first), pa.int32()),
                     pa.array(hit_words, pa.list_(pa.int32())),
                     pa.array(item_ids, pa.list_(pa.string()))],
                    names=["document", "spans" if last else "text", "n_words", "hit_words",
                           "item_ids"])
    kind = rows.schema["document"].dataType.simpleString()
    second = "spans array<struct<begin: int, end: int>>" if last else "text string"
    return rows.mapInArrow(scan, f"document {kind}, {second}, n_words int, hit_words array<int>, "
                                 "item_ids array<string>")


_SPANS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))


def _spans(text: str, hit_words: list[int]) -> list[dict]:
    places = [found.span() for found in _WORD.finditer(text.translate(_LOWER_TEXT))]
    runs: list[dict] = []
    for before, word in zip([None, *hit_words], hit_words):
        if before is not None and word == before + 1:
            runs[-1]["end"] = places[word][1]
        else:
            runs.append({"begin": places[word][0], "end": places[word][1]})
    return runs


_LOWER_TEXT = {code: int(LOWER[code]) for code in range(0x41, 0x5B)}


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much benchmark text each row of the documents table holds, in windows of ten words."""
    found = benchmark_hits(read_table(spark, root, "documents"),
                           read_table(spark, root, "benchmark"), keep=("doc_id",))
    return found.select(
        "document.doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"), "spans")
