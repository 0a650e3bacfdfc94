"""Spelling variants of invented words against brute force."""

import random

import pytest

from quaylake.llm.spelling import letter_words, near_words, spelling_variants


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:at] + b[at + 1:] == a for at in range(len(b)))


def _expected(counts, times):
    forms = {}
    for word, n in counts.items():
        near = [other for other in counts if _one_edit(word, other)]
        form = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = len(near), form if form and counts[form] >= times * n else None
    rows = set()
    for word, (near, form) in forms.items():
        root = word
        while forms[root][1]:
            root = forms[root][1]
        rows.add((word, form, root, counts[word], near, counts[form] if form else None))
    return rows


@pytest.fixture(scope="module")
def counts():
    """Words of few letters, so that many are near; some are far more frequent than others."""
    source = random.Random(4)
    words = {"".join(source.choice("abcé日") for _ in range(source.randrange(1, 6))) for _ in range(400)}
    return {word: source.choice([1, 1, 2, 3, 20, 60, 400]) for word in sorted(words)}


@pytest.mark.parametrize("pass_words", [1 << 22, 40])
def test_variants_equal_brute_force(spark, counts, pass_words):
    rows = [(word,) for word, n in counts.items() for _ in range(n)]
    words = spark.createDataFrame([*rows, (None,)], "word string").repartition(5)
    found = spelling_variants(words, least_length=2, least_count=2, times=3, pass_words=pass_words)
    kept = {word: n for word, n in counts.items() if n > 1 and len(word) > 1}
    got = [(row.word, row.form, row.root, row.n, row.n_near, row.form_n) for row in found.collect()]
    assert len(got) == len(kept)
    assert set(got) == _expected(kept, 3)


def test_very_long_words_are_compared(spark):
    long = "ab" * 5000
    vocabulary = spark.createDataFrame([(long, 1), (long[:-1], 2), ("c" + long[1:], 3), ("x", 4)],
                                       "word string, n long")
    pairs = {frozenset((row.n, row.near_n)) for row in near_words(vocabulary).collect()}
    assert pairs == {frozenset((1, 2)), frozenset((1, 3))}


def test_letter_runs(spark):
    rows = [(1, "Été NAÏVE abc1DEF", "x"), (2, None, "x"), (None, "ab cd", "x"), (3, "", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, word string")
    assert sorted((row.doc_id or 0, row.word) for row in letter_words(documents, 2).collect()) == [
        (0, "ab"), (0, "cd"), (1, "abc"), (1, "def"), (1, "naÏve"), (1, "Été")]
    assert letter_words(documents, 4).count() == 1
    assert spelling_variants(letter_words(documents.limit(0))).count() == 0
