"""From raw documents to training tokens, in stages that each write their result.

Every stage takes all documents that the one before kept. The first four return the
columns of the documents table, the last one the tokens. ``run`` applies them in order:

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_pairs, jaccard_join, mixing, quality_classifier, quality_rules
from eventide.llm.components import stored


def labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null, empty and very short texts do not."""
    model = quality_rules.fit_on(docs, labels(spark, sf_dir))
    judged = docs.select(F.struct("*").alias("row"), quality_rules.judge("text", model).alias("verdict"))
    return judged.where("verdict.kept").select("row.*")


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the byte-level network does not take for bad ones.

    It learns from the whole documents table: the rules have dropped most bad examples.
    """
    net = quality_classifier.fit_on(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels(spark, sf_dir))
    scored = docs.select(F.struct("*").alias("row"), quality_classifier.quality("text", net).alias("score"))
    return scored.where(F.col("score") >= quality_classifier.THRESHOLD).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return jaccard_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights; documents may repeat."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit) and their number."""
    codec = byte_pairs.vocabulary(spark)
    encoded = docs.select("doc_id", "source", "lang", byte_pairs.encode("text", codec).alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("byte-pair tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
