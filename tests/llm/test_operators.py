"""Small tables with nulls, empty and long texts, ties and repeated rows, against plain Python."""

import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quaylake.llm import (decontamination, jaccard, licences, likelihood, neighbours, packing,
                          quality, quotations, sharding, toxicity)
from quaylake.llm.storage import stored

# Invented words; the numbers make texts differ.
LONG = " ".join(f"word{n % 977} other{n % 991}" for n in range(6000))
BASE = " ".join(f"w{n}" for n in range(120))
TEXTS = [(1, BASE), (2, BASE.upper()), (3, BASE.replace("w60 ", "changed ")), (4, None), (5, ""),
         (6, "one two"), (7, "One  two"), (8, LONG), (9, LONG + " end"), (10, " \n"),
         (11, "é ü 日本 x y z"), (6, "one two"), (None, "one two")]


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with a repeated one, one without doc_id, and columns named like the operators' own."""
    rows = [(i, t, "x", 1.5, 7) for i, t in TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, document string, score double, shard int")


def _words(text, pattern=r"[^\x20\x09-\x0D]+"):
    lower = {n: n + 32 for n in range(65, 91)}
    return re.findall(pattern, (text or "").translate(lower))


def test_similar_documents_are_grouped(documents):
    rows = jaccard.similar_documents(documents, size=4, percent=85).collect()
    assert len(rows) == len(TEXTS)
    groups = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8, 10: 10, 11: 11}
    assert {r.component_id for r in rows if r.doc_id is None} == {6}
    sizes = {r.doc_id: r.n_shingles for r in rows}
    assert (sizes[1], sizes[4], sizes[5], sizes[6], sizes[11]) == (117, 0, 0, 1, 3)
    assert jaccard.similar_documents(documents.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    other = " ".join(f"v{n}" for n in range(120))
    rows = [(1, BASE, "a"), (1, BASE, "a"), (2, BASE, "b"), (2, other, "c"), (None, BASE, "d"),
            (None, LONG, "e"), (None, LONG, "e"), (3, None, "f")]
    rows = [(*row, "x", 1, "y") for row in rows]  # columns named like those of the search
    docs = stored(spark.createDataFrame(
        rows, "doc_id long, text string, source string, file string, place int, row string"), "documents")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.source, r.doc_id) for r in kept.collect()) == [("a", 1), ("c", 2), ("e", None), ("f", 3)]


def test_many_dissimilar_sets_share_a_long_list(spark):
    """One passage makes up most of many texts, which are all a bit too different, but for some copies."""
    passage = " ".join(f"common{n}" for n in range(80))
    rows = [(n, passage + " " + " ".join(f"own{n}x{k}" for k in range(16))) for n in range(150)]
    rows += [(1000 + n, text + " end") for n, text in rows[::10]]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {n: n % 1000 for n, _ in rows}


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for group in range(12):
        base = [f"g{group}x{n}" for n in range(int(rng.integers(20, 150)))]
        for copy in range(8):
            words = list(base)
            for at in rng.integers(0, len(words), int(rng.integers(0, 5))):
                words[at] = f"new{rng.integers(1 << 30)}"
            rows.append((len(rows), " ".join(words)))
    sets = {i: {tuple(w[k:k + 4]) for k in range(len(w) - 3)} for i, t in rows for w in [t.split()]}
    label = dict.fromkeys(sets)
    for i in label:
        label[i] = i
    for _ in range(10):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if 100 * both >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == label


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 16))
    vectors[50:90] = vectors[50]  # ties
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(300, None), (320, [0.0] * 16), (340, [float("nan")] * 16), (360, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).collect()
    assert {r.query_id for r in found} == set(range(0, 300, 20))
    hits = 0
    for query in range(0, 300, 20):
        score = (vectors * vectors[query]).sum(1)
        want = [n for n in np.lexsort((np.arange(300), -score)) if n != query][:20]
        near = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, _, _ in near] == list(range(1, 21))
        assert all(score[n] == pytest.approx(s, rel=1e-12) for _, n, s in near)
        hits += len({n for _, n, _ in near} & set(want))
    assert hits >= 0.98 * 300
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_repeated_ids_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    vectors = np.random.default_rng(5).standard_normal((300, 16))
    vectors[1] = vectors[0]
    ids = [0, 0, *range(2, 300)]  # the first vector comes twice, under one id
    table = spark.createDataFrame([(n, v.tolist()) for n, v in zip(ids, vectors)],
                                  "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 3 == 0, k=20).collect()
    assert len(found) == 20 * 101
    score = (vectors * vectors[0]).sum(1)
    best = [ids[n] for n in np.lexsort((ids, -score)) if n != 0][:20]
    near = sorted((r.rank, r.vec_id) for r in found if r.query_id == 0)
    assert near[::2] == near[1::2] and 0 in best
    assert len({n for _, n in near} & set(best)) >= 19


def test_long_words_are_spelled_like_short_ones(monkeypatch):
    pieces = likelihood.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tables = likelihood._Table(pieces.first), likelihood._Table(pieces.inner)
    letters = np.frombuffer(b"etaoinshr", np.uint8)
    data = letters[np.random.default_rng(1).integers(0, 9, 1_000_300)]
    few = likelihood.Words(data[:300], np.array([0, 3, 200, 300]), np.array([0]))
    found = []
    for long, places in ((1000, 7), (128, 7), (0, 64)):
        monkeypatch.setattr(likelihood, "LONG_WORD", long)
        monkeypatch.setattr(likelihood, "PLACES", places)
        found.append(likelihood.spelling(few, *tables, pieces))
    assert found[0] == pytest.approx(found[1], rel=1e-12) and found[0] == pytest.approx(found[2], rel=1e-12)
    monkeypatch.undo()
    begun = time.perf_counter()
    score = likelihood.spelling(likelihood.Words(data, np.array([0, len(data)]), np.array([0])), *tables, pieces)
    assert np.isfinite(score).all() and time.perf_counter() - begun < 60


def test_likelihood_counts_and_spellings(documents):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = likelihood.log_likelihood(documents, F.col("doc_id") != 8, vocabulary).collect()
    assert len(found) == len(TEXTS)
    train = [_words(t) for i, t in TEXTS if i not in (8, None)]
    known = {word for words in train for word in words}
    texts = dict(TEXTS)
    for row in found:
        words = _words(texts[row.doc_id])
        assert row.n_tokens == len(words) + 1
        assert row.n_known == 1 + sum(word in known for word in words)
        assert row.train_tokens == sum(map(len, train)) + len(train)
        assert np.isfinite(row.score) and row.score < 0
    assert likelihood.log_likelihood(documents.limit(0), F.lit(True), vocabulary).count() == 0


def test_every_part_of_a_long_word_counts(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Made up for the test: unbroken runs of letters and signs.
    rows = [(0, "some words to learn from")] + [(n, "q7#日本" * 500 * n) for n in (1, 2, 3)]
    found = {r.doc_id: r.score for r in likelihood.log_likelihood(
        spark.createDataFrame(rows, "doc_id int, text string"), F.col("doc_id") == 0, vocabulary).collect()}
    assert found[1] < -1000
    assert found[3] - found[2] == pytest.approx(found[2] - found[1], rel=1e-6)
    learned = likelihood.log_likelihood(spark.createDataFrame(rows[:2], "doc_id int, text string"),
                                        F.lit(True), vocabulary).collect()
    assert all(np.isfinite(row.score) for row in learned)


def test_repeats_score_alike_for_rare_and_frequent_words(spark, monkeypatch):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(0, "tea " * 300 + "cup pot"), (1, "tea " * 50 + "cup cup new new new")]
    texts, scores = spark.createDataFrame(rows, "doc_id int, text string"), []
    for frequent in (likelihood.FREQUENT, 1):  # all known words are frequent, or none is
        monkeypatch.setattr(likelihood, "FREQUENT", frequent)
        found = likelihood.log_likelihood(texts, F.col("doc_id") == 0, vocabulary).collect()
        scores.append([row.score for row in sorted(found, key=lambda row: row.doc_id)])
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_spelling_sums_over_all_segmentations():
    def table(entries):
        names = [name for name, _ in entries]
        hashes = likelihood._piece_hash(names)
        order = np.argsort(hashes)
        return hashes[order], np.log([entries[n][1] for n in order])
    pieces = likelihood.Pieces(table([(b"a", .3), (b"ab", .2)]), table([(b"b", .5), (b"c", .1),
                                                                       (b"bc", .4)]), np.log(.5), 2)
    data = np.frombuffer(b"abc", np.uint8)
    words = likelihood.Words(data, np.array([0, 3]), np.array([0, 1]))
    found = likelihood.spelling(words, likelihood._Table(pieces.first),
                                likelihood._Table(pieces.inner), pieces)
    go, stop = 1 - likelihood.STOP, likelihood.STOP
    want = stop * (.3 * go * .5 * go * .1 + .3 * go * .4 + .2 * go * .1)
    assert np.exp(found[0]) == pytest.approx(want)


def test_piece_weights_follow_the_words():
    pieces = likelihood.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [f"{a}{b}{c}" for a in ("zorb", "quil") for b in ("vex", "mard") for c in ("ik", "olp")]
    texts.append("zorb" * 40)  # longer than what is spelled together while learning
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    words = likelihood.Words(data, np.cumsum([0, *map(len, texts)]), np.array([0]))
    uses, parts = likelihood.piece_uses(words, pieces)
    assert parts == len(texts) - 1 + 5
    assert uses[:1 + len(pieces.first[0])].sum() == pytest.approx(parts)  # every part starts once

    def total(model):
        return likelihood.spelling(words, likelihood._Table(model.first), likelihood._Table(model.inner),
                                   model).sum()
    learned = pieces.learned(uses, parts)
    assert total(learned) > total(pieces) + 50
    assert learned.weights()[:1 + len(pieces.first[0])].sum() == pytest.approx(1)


def test_repeats_count_within_a_text():
    words = np.array([7, 8, 7, 7, 7, 8], np.uint64)
    assert likelihood.repeats(words, np.array([0, 0, 0, 1, 1, 1])).tolist() == [0, 0, 1, 0, 1, 0]
    assert likelihood.repeats(words[:0], np.array([], int)).tolist() == []


def test_packing_is_an_exact_round_trip(documents):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents, path).toPandas()
    texts = dict(TEXTS)
    for doc, rows in pieces.dropna(subset="doc_id").groupby("doc_id"):
        ids = encoder.encode(texts[doc] or "", add_special_tokens=False).ids
        ids = np.append(np.array(ids, "<u4"), 0).astype("<u4")
        times = 2 if doc == 6 else 1
        assert rows.length.sum() == times * len(ids) and (rows.doc_tokens == len(ids)).all()
        for row in rows.itertuples():
            assert zlib.crc32(ids[row.start:row.start + row.length].tobytes()) == row.ids_crc32
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert (rows.offset == rows.length.cumsum() - rows.length).all()
        assert rows.length.sum() <= 1024
    assert packing.pack_documents(documents.limit(0), path).count() == 0


def test_cutting_stock_fills_sequences():
    counts = 400 - 3 * np.arange(128)  # more short tails than long ones, so no room need be left
    counts[127] = 0
    patterns, times = packing.cutting_stock(counts, 128)
    assert (patterns @ np.arange(1, 129) <= 128).all() and (times @ patterns <= counts).all()
    packed = (times @ patterns @ np.arange(1, 129)) / 128
    assert packed >= 0.98 * times.sum() and (counts - times @ patterns).sum() < 200


def test_quotes_link_messages(spark):
    # Made up for the test: a thread with nested, re-wrapped quotes.
    rows = [("s", "a", 1, "Shall we meet\non Monday?"), ("s", "b", 2, "> Shall we\n> meet on monday\nYes."),
            ("s", "c", 3, "b wrote:\n> > Shall we meet on Monday?\n>\n> Yes.\nFine."),
            ("t", "d", 4, "> Yes.\nOther scope."), ("s", None, 5, "> Yes."), ("s", "e", 6, None)]
    found = quotations.conversations(spark.createDataFrame(
        rows, "scope string, message_id string, sent int, text string"))
    got = {r.message_id: (r.parent_id, r.root_id, r.depth, r.text) for r in found.collect()}
    assert got["a"] == (None, "a", 0, "Shall we meet\non Monday?")
    assert got["b"] == ("a", "a", 1, "Yes.") and got["c"] == ("b", "a", 2, "Fine.")
    assert got["d"] == (None, "d", 0, "Other scope.") and got["e"] == (None, "e", 0, None)


def test_quotes_link_to_the_latest_message_with_the_passage(spark):
    # Made up for the test: short turns that are said again and again.
    rows = [("s", n, n, "Continue." if n % 5 == 3 else f"Part {n}.") for n in range(200)]
    rows += [("s", 1000 + n, n, f"> Continue.\nAnswer {n}.") for n in (3, 4, 8, 9, 150, 199)]
    rows += [("t", 2000, 1, "Thanks.\n\nIt works."), ("t", 2001, 2, "Thanks."),
             ("t", 2002, 3, "> Thanks.\n>\n> It works.\nGood."), ("t", 2003, 4, "> Thanks.\n\n> Good.\nBye.")]
    found = quotations.reply_links(spark.createDataFrame(
        rows, "scope string, message_id int, sent int, text string"))
    assert {r.message_id: r.parent_id for r in found.collect()} == {
        1004: 3, 1008: 3, 1009: 8, 1150: 148, 1199: 198, 2002: 2000, 2003: 2002}


def test_benchmark_text_is_found_in_place(spark, documents):
    items = spark.createDataFrame([(1, "W10, w11 w12 w13 w14 w15 w16 w17 w18 w19 w20!"), (2, "one two"),
                                   (3, None), (4, ""), (None, "é ü")], "item_id int, text string")
    found = {r.document.doc_id: r for r in decontamination.benchmark_hits(documents, items).collect()}
    assert found[1].hit_words == list(range(10, 21)) and found[1].item_ids == ["1"]
    assert [BASE[s.begin:s.end] for s in found[1].spans] == [" ".join(f"w{n}" for n in range(10, 21))]
    assert found[7].item_ids == ["2"] and found[4].n_words == 0
    assert found[11].hit_words == [0, 1] and found[11].item_ids == []
    none = decontamination.benchmark_hits(documents, items.limit(0))
    assert none.where(F.size("hit_words") > 0).count() == 0 and none.count() == len(TEXTS)


def _labelled(spark):
    # Invented insults stand for toxic text, and rows of signs for text of low quality.
    rng = np.random.default_rng(2)
    rows = []
    for n in range(600):
        words = [f"plain{w}" for w in rng.integers(0, 300, 60)]
        toxic, good = n % 5 == 0, n % 4 != 0
        if toxic:
            words[7] = f"grobbel{rng.integers(100)}"
        rows.append((n, " ".join(w if good else w + "$$#" for w in words), int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_quality_is_learned(spark, documents):
    rows = _labelled(spark)
    ranking = quality.learn_quality(rows, rows.where("doc_id < 400").select("doc_id", "quality"))
    right = quality.score_quality(rows.where("doc_id >= 400"), ranking).where(
        (F.col("score") >= quality.ACCEPTED).cast("int") == F.col("document.quality")).count()
    assert right >= 190
    odd = quality.score_quality(documents, ranking).collect()
    assert len(odd) == len(TEXTS) and all(0 <= r.score <= 1 for r in odd)
    unlabelled = quality.learn_quality(rows, rows.limit(0))
    assert quality.score_quality(rows, unlabelled).where("score < 0.69").count() == 0


def test_texts_are_measured_before_they_meet_their_labels(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_ranking", lambda features: features)
    rows = _labelled(spark)
    features = quality.learn_quality(rows, rows.select("doc_id", "quality"))
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.rindex("MapInArrow measured")
    found = {tuple(row["style"]) for row in features.collect()}
    texts = pa.array([row.text for row in rows.select("text").collect()])
    assert found == set(map(tuple, quality.style(quality.measure(texts)).tolist()))


def test_quality_is_fitted_to_every_pair(spark):
    # Made-up styles of more documents than a task sums up, with labels that overlap.
    rng = np.random.default_rng(3)
    width, good = 2 * quality._CLASSES + 7, rng.random(21_000) < 0.6
    styles = np.zeros((len(good), width))
    styles[:, :3] = rng.normal(size=(len(good), 3)) + good[:, None] * [1.0, 0.5, 0.0]
    ranking = quality.fit_ranking(spark.createDataFrame(
        pa.table({"quality": good.astype(int), "style": list(styles)})))
    x = np.clip((styles - styles.mean(0)) / (styles.std(0) + 1e-6), -10, 10)
    strength, gradient = x @ ranking.weights, -quality.PENALTY * ranking.weights
    pairs = good.sum() * (~good).sum()
    for own, at in zip(np.array_split(x[good], 60), np.array_split(strength[good], 60)):
        lost = 1 / (1 + np.exp(at[:, None] - strength[~good]))
        gradient += (lost.sum(1) @ own - lost.sum(0) @ x[~good]) / pairs
    assert np.abs(gradient).max() < 1e-3 and ranking.weights[0] > ranking.weights[1] > 0.1
    assert abs(ranking.threshold - np.quantile(strength, 1 - good.mean())) < 1e-6


def test_toxicity_is_learned(spark, documents):
    rows = _labelled(spark)
    chain = toxicity.learn_toxicity(rows, toxicity.label_categories(rows.where("doc_id < 400")),
                                    ("low_quality", "toxic"))
    found = toxicity.score_toxicity(rows.where("doc_id >= 400"), chain).select(
        "document.*", "probability.*").toPandas()
    assert toxicity.score_toxicity(documents, chain).count() == len(TEXTS)
    toxic = found.iloc[:, -1] >= 0.5
    assert (toxic == (found.doc_id % 5 == 0)).mean() >= 0.97


def test_licences_are_recognised(spark):
    rows = [(1, "Text.\nreleased under the  MIT Licence!"), (2, "no licence"), (3, None), (4, ""),
            (5, "Copyright (c) 2020 Somebody\nLicensed under the Apache\nLicense, Version 2.0"),
            (6, "Licensed under the Apache License, Version 3.0")]
    found = licences.licence_matches(spark.createDataFrame(rows, "doc_id int, text string"),
                                     licences.known_licences(spark))
    assert {r.doc_id: r.licences for r in found.collect()} == {1: ["MIT"], 5: ["Apache-2.0"]}


def test_whole_licence_texts_are_recognised(spark):
    known = {(r.licence, r.text) for r in licences.known_licences(spark).collect()}
    texts = {name: text for name, text in sorted(known) if len(text) > 900}
    rows = [(name, text) for name, text in texts.items()]
    # Made up for the test: owners, other line breaks, and text around the licence.
    rows += [(f"{name} in code", "/*\n * Copyright (c) 2020 Somebody\n *\n * "
              + re.sub(r"(?<=[a-z]\.) ", "\n *\n * ", " ".join(text.split())) + "\n */\nint main() {}")
             for name, text in texts.items()]
    owned = (texts["BSD-3-Clause"].replace("the copyright holder nor", "Example Works, Inc. nor")
             .replace("COPYRIGHT HOLDERS AND", "AUTHORS AND"))
    header = next(text for name, text in known if name == "Apache-2.0" and 500 < len(text) < 600)
    rows += [("owned", "All rights reserved.\n\n" + owned), ("header", "# " + header.replace("\n", "\n# ")),
             ("changed", texts["Apache-2.0"].replace("royalty-free", "paid")),
             ("rights", "Text.\nAll rights reserved.")]
    found = {r.doc_id: r.licences for r in licences.licence_matches(
        spark.createDataFrame(rows, "doc_id string, text string"),
        licences.known_licences(spark)).collect()}
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-3.0-only", "LGPL-2.1-only", "MIT", "MPL-2.0"} <= set(texts)
    for name in texts:
        assert found[name] == found[f"{name} in code"] == [name]
    assert found["owned"] == ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"]
    assert found["header"] == ["Apache-2.0"] and "changed" not in found
    assert found["rights"] == ["LicenseRef-All-Rights-Reserved"]


def test_growing_shards_moves_few_records(spark, documents):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    found = sharding.shard_documents(rows, [1.0, 1.0, 2.0], added=(1.0,)).toPandas()
    moved = found[found.shard != found.grown_shard]
    assert set(moved.grown_shard) == {3} and 1000 < len(moved) < 1400
    assert 2800 < (found.shard == 2).sum() < 3200
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    odd = sharding.shard_documents(documents, [1.0] * 3).collect()
    assert len(odd) == len(TEXTS) and {r["size"] for r in odd if r.doc_id in (4, 5)} == {8}


def test_very_long_white_space_is_packed(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(1, " " * 2_000_000 + "x"), (2, "a <|endoftext|>")]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == doc_id)
        assert own == [(start, length, zlib.crc32(ids[start:start + length].tobytes())) for start, length, _ in own]
        assert sum(length for _, length, _ in own) == len(ids)


def test_message_ids_that_are_used_again_make_no_circle(spark):
    # Invented messages: each quotes the one before, and the first id comes back at the end.
    rows = [("a", "m1", 1, "First words here."), ("a", "m2", 2, "> First words here.\n\nSecond words."),
            ("a", "m1", 3, "> Second words.\n\nThird words."), ("b", "m1", 4, "Another list.")]
    found = quotations.conversations(spark.createDataFrame(rows, "scope string, message_id string, sent int, text string"))
    assert {(r.scope, r.sent): (r.parent_id, r.root_id, r.depth) for r in found.collect()} == {
        ("a", 1): (None, "m1", 0), ("a", 2): ("m1", "m1", 1), ("a", 3): ("m2", "m1", 2), ("b", 4): (None, "m1", 0)}
