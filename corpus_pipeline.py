"""From raw documents to token ids: the steps that make a training corpus.

Each stage takes the documents that the one before it kept, written as Parquet, and
its decisions take effect: documents go, secrets are masked, texts become tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import byte_bpe, decontaminate, near_duplicates, quality, secrets
from clinlake.sources.sinks import new_run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model, fitted on ``labels``, scores under 0.5."""
    model = quality.train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model, ["n_chars"], docs.columns).where("score >= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, linked from 80% similarity on."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of ``benchmark``."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask and count the characters anew."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same bytes."""
    ranks = byte_bpe.read_ranks()
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return byte_bpe.encode(docs, ranks).select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
        (byte_bpe.decode(F.col("ids"), ranks) == text).alias("round_trip"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_text),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus.

    Each stage's result is written under the shared folder before the next one starts."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
