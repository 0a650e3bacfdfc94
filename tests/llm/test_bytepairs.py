"""Token ids and decoded texts against the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quaylake.llm.bytepairs import BytePairs, decode_texts, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(PATH)


def _random_texts():
    """Invented texts of letters, digits, spaces, marks and characters from many scripts."""
    source = random.Random(7)
    few = "aAbBeEtTzZ019+/ \n'　é"
    wide = [(0x20, 0x7F), (0xA0, 0x250), (0x370, 0x600), (0x4E00, 0x4F00), (0x1F600, 0x1F640)]
    for number in range(600):
        size = source.randrange(80)
        if number % 2:
            yield "".join(source.choice(few) for _ in range(size))
        else:
            yield "".join(chr(source.randrange(*source.choice(wide))) for _ in range(size))


def test_ids_and_texts_equal_the_library(pairs, library):
    texts = ["", " ", "a", "aaaaaaa", "  two  blanks ", "it's we'LL", "\n\n\t x", "日本語のテキスト" * 9,
             "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext", *_random_texts()]
    ids = pairs.encode(pa.array(texts))
    expected = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    assert ids.to_pylist() == expected
    assert pairs.decode(ids).to_pylist() == texts


def test_parts_of_characters_decode_as_the_library_does(pairs, library):
    ids = library.encode("é日本😀", add_special_tokens=False).ids
    cut = [ids[begin:end] for begin in range(len(ids)) for end in range(begin, len(ids) + 1)]
    assert pairs.decode(pa.array(cut, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(part, skip_special_tokens=False) for part in cut]


@pytest.mark.parametrize("text", [" " * 2_000_000, "x" * 1_000_000, "qZ7" * 300_000, "ab" * 400_000 + "c"])
def test_very_long_words(pairs, library, text):
    assert pairs.encode(pa.array([text]))[0].as_py() == library.encode(text, add_special_tokens=False).ids


def test_rows_with_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, "one two", 5, "x"), (1, "one two", 5, "x"), (None, "one", 5, "x"), (2, None, 5, "x"), (3, "", 5, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids int, tokens string")
    decoded = decode_texts(encode_texts(documents, PATH), PATH)
    found = sorted((row.doc_id or 0, len(row.ids), row.text) for row in decoded.collect())
    assert found == [(0, 1, "one"), (1, 2, "one two"), (1, 2, "one two"), (2, 0, ""), (3, 0, "")]
    assert decode_texts(encode_texts(documents.limit(0), PATH), PATH).count() == 0
    assert decode_texts(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), PATH).first().text == ""
