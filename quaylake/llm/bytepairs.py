"""Encode texts with a byte-level BPE vocabulary, and decode them.

The words of many texts are merged together. Their symbols lie in one flat array, and each round joins
the lowest-ranked pair of every word at all its places. Ranks are found by binary search over the sorted
pairs of the vocabulary. As a merged pair can only take part in pairs of higher rank, this gives the
same ids as merging one pair at a time.

A word is first cut between bytes that are never neighbours within a token, as no merge can cross
such a place. So a word of any length is merged in short parts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.words import text_slices
from quaylake.sources.tables import read_table

#: How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Rows that are decoded at a time.
DECODED = 256


class BytePairs:
    """The merges and token bytes of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair
                  for pair in content["model"]["merges"]]
        self.special = {token["content"]: token["id"] for token in content.get("added_tokens", [])}

        # Such files write printable Latin-1 bytes as themselves, the others as characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in plain]
        letter = {byte: chr(byte) for byte in plain}
        letter |= {byte: chr(256 + number) for number, byte in enumerate(others)}
        byte_of = {character: byte for byte, character in letter.items()}

        self.first_symbols = np.array([vocabulary[letter[byte]] for byte in range(256)])
        pairs = np.array([(vocabulary[a], vocabulary[b]) for a, b in merges]).reshape(-1, 2)
        keys = self._keys(pairs[:, 0], pairs[:, 1])
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)

        tokens = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            tokens[number] = bytes(byte_of[c] for c in token)
        self.joined = np.zeros((256, 256), dtype=bool)
        for token in tokens:
            self.joined[list(token[:-1]), list(token[1:])] = True
        for token, number in self.special.items():
            tokens[number] = token.encode()
        self.tokens = tokens

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _rank(self, symbols: np.ndarray, part: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that begin at these places; ``len(merged)`` where there is none."""
        last = at == len(symbols) - 1
        after = np.where(last, at, at + 1)
        keys = self._keys(symbols[at], symbols[after])
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[found] == keys) & (part[at] == part[after]) & ~last
        return np.where(known, self.ranks[found], len(self.merged))

    def merge(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``data[first[i]:first[i + 1]]``, and where each word's ids begin."""
        begins = np.ones(len(data), dtype=bool)
        begins[1:] = ~self.joined[data[:-1], data[1:]]
        begins[first[:-1][first[:-1] < len(data)]] = True
        part, place = np.cumsum(begins), np.arange(len(data))
        symbols = self.first_symbols[data]
        none = len(self.merged)
        rank = self._rank(symbols, part, place) if none and len(data) else np.full(len(data), none)
        places, ids = [], []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts),
                               np.diff(np.append(starts, len(symbols))))
            done = lowest == none
            places.append(place[done])
            ids.append(symbols[done])
            symbols, part, place, rank, lowest = (
                column[~done] for column in (symbols, part, place, rank, lowest))
            at = np.flatnonzero(rank == lowest)
            # In a run of one repeated symbol the pairs overlap; every other one is merged.
            number = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, number, 0))
            at = at[(number - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            kept = np.ones(len(symbols), dtype=bool)
            kept[at + 1] = False
            symbols, part, place, rank = (column[kept] for column in (symbols, part, place, rank))
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = self._rank(symbols, part, changed)
        place = np.concatenate([*places, place])
        order = np.argsort(place)
        return (np.concatenate([*ids, symbols])[order].astype(np.int32),
                np.searchsorted(place[order], first))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        split = regex.compile(SPLIT)
        special = regex.compile("(" + "|".join(
            regex.escape(token) for token in sorted(self.special, key=len, reverse=True)) + ")")
        words, ends = [], [0]
        for text in texts.to_pylist():
            parts = special.split(text) if text and self.special else [text or ""]
            for number, part in enumerate(parts):
                words.extend([part] if number % 2 else split.findall(part))
            ends.append(len(words))
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary
        _, offsets, data = distinct.buffers()
        first = np.frombuffer(offsets, np.int64)[:len(distinct) + 1] if len(distinct) \
            else np.zeros(1, dtype=np.int64)
        ids, begin = self.merge(np.frombuffer(data or b"", np.uint8)[:first[-1]], first)
        length, begin = np.diff(begin), begin[:-1].copy()
        for token, number in self.special.items():
            at = pc.index(distinct, pa.scalar(token, pa.large_string())).as_py()
            if at >= 0:
                begin[at], length[at] = len(ids), 1
                ids = np.append(ids, np.int32(number))

        word = coded.indices.to_numpy()
        size = length[word]
        end = np.append(0, np.cumsum(size))
        flat = ids[np.repeat(begin[word] - end[:-1], size) + np.arange(end[-1])]
        return pa.ListArray.from_arrays(pa.array(end[ends].astype(np.int32)), pa.array(flat))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that aren't valid UTF-8 become U+FFFD."""
        found = pa.array(self.tokens, pa.large_binary()).take(ids.values)
        _, ends, data = found.buffers()
        # Tokens lie end to end, so a text is all bytes from its first token to the next text's.
        ends = np.frombuffer(ends, np.int64)[ids.offsets.to_numpy()]
        joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data])
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()])


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The token ids of (doc_id, text) rows, as doc_id and ids.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, read where this is called. The names
    of its special tokens are read as these tokens; none is added. A null or empty text has no ids.
    Repeated rows stay, and other columns are ignored.
    """
    pairs = documents.sparkSession.sparkContext.broadcast(BytePairs(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.record_batch([part.column("doc_id"), pairs.value.encode(part.column("text"))],
                                      names=["doc_id", "ids"])
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of (doc_id, ids) with their ids and text; null ids give an empty text."""
    pairs = encoded.sparkSession.sparkContext.broadcast(BytePairs(tokenizer))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED):
                part = batch.slice(start, DECODED)
                ids = pa.concat_arrays([part.column("ids")])
                yield pa.record_batch([part.column("doc_id"), ids, pairs.value.decode(ids)],
                                      names=["doc_id", "ids", "text"])
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return (encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
            .mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the documents' ids in the 50k byte-level vocabulary, and of their decoded texts."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_texts(encode_texts(read_table(spark, root, "documents"), tokenizer), tokenizer)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
