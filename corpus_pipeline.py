"""Turn raw documents into packed training sequences.

Each stage gets the documents that the stage before it kept, as a Parquet table, and the folder of
the other tables. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm import decontamination, jaccard, packing, quality, toxicity
from quaylake.llm.storage import stored
from quaylake.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the accepted quantile; with no labels, all of them."""
    ranking = quality.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return (quality.score_quality(docs, ranking).where(F.col("score") >= quality.ACCEPTED)
            .select("document.*"))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    labels = toxicity.label_categories(read_table(spark, sf_dir, "labels"))
    chain = toxicity.learn_toxicity(docs, labels, ("low_quality", "toxic"))
    return (toxicity.score_toxicity(docs, chain).where("probability.toxic < 0.5")
            .select("document.*"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id, if any has one.

    Rows are told apart by their place in the stored table, as a doc_id can be missing or repeated.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("document"), F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")).alias("row"))
    groups = jaccard.similar_documents(keyed.select(F.col("row").alias("doc_id"), "document.text"),
                                       size=5, percent=80)
    kept = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id.file").alias("file"), F.col("doc_id.place").alias("place")))
    return (keyed.join(kept, (F.col("row.file") == F.col("file")) & (F.col("row.place") == F.col("place")),
                       "left_semi").select("document.*"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten consecutive words of a benchmark text."""
    found = decontamination.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents in sequences of 1024 tokens."""
    return packing.pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
