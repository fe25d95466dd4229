"""Document quality scores from a factorisation machine.

Features are hashed words, structure statistics of the text and numeric metadata. A
factorisation machine weighs each feature and, through low-rank factors, each pair of
features, so "many capitals" can count differently in short and in long texts. MLlib
scores all pairs in linear time with the sum-of-squares identity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.words import text_slices, word_hashes

WORD_BUCKETS, BINS = 128, 12
SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]


def _bins(values: np.ndarray) -> np.ndarray:
    """Logarithmic bin of each non-negative value: 0 for 0, the last for 2 ** 10 and more."""
    return np.minimum(np.ceil(np.log2(values + 1)), BINS - 1).astype(np.int64)


def structure(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Structure statistics of each text, scaled for ``_bins``: its number of words,
    then rates per 1,000 bytes or words."""
    size, count = np.diff(offsets), np.diff(first)
    total = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])
    per = lambda hits, of: 1000 * hits / np.maximum(of, 1)
    again = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])])
    sign = np.zeros(256, bool)
    sign[SIGNS] = True
    signs = sign[data]
    pairs = signs & np.concatenate([[False], signs[:-1]]) if len(data) else signs
    rates = [total((data >= 65) & (data <= 90), offsets), total((data >= 48) & (data <= 57), offsets),
             total(data == 10, offsets), total(data >= 128, offsets), total(signs, offsets), total(pairs, offsets)]
    return np.stack([np.minimum(count, 1000), per(size, 50 * count), *(per(x, size) for x in rates),
                     per(total(again, first), count), per(count - distinct, count)], axis=1)


def featurise(metadata: list[str], carried: list[str]):
    """Turn Arrow batches into ``carried`` columns and ``_features``: hashed words of unit
    length, then one flag for the bin of each structure statistic and metadata value
    (none for a null)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            meta = [np.array(batch[c].cast(pa.float64()).to_numpy(zero_copy_only=False), float) for c in metadata]
            for a, b, data, offsets in text_slices(batch["text"]):
                words, first, *_ = word_hashes(data, offsets, fold_case=True)
                rows = np.arange(b - a)
                row = np.repeat(rows, np.diff(first))
                tf = np.bincount(row * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64),
                                 minlength=len(rows) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
                tf = np.sqrt(tf)
                tf /= np.maximum(np.linalg.norm(tf, axis=1, keepdims=True), 1)
                stats = np.column_stack([structure(data, offsets, words, first), *(m[a:b] for m in meta)])
                flags = np.zeros((len(rows), stats.shape[1] * BINS))
                known = np.isfinite(stats)
                at = _bins(np.where(known, np.maximum(stats, 0), 0)) + np.arange(stats.shape[1]) * BINS
                np.put_along_axis(flags, at, known.astype(float), axis=1)
                values = np.hstack([tf, flags])
                features = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(rows) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(a, b - a) for c in carried), features], [*carried, "_features"])
    return run


def _features(docs: DataFrame, metadata: list[str], carried: list[str]) -> DataFrame:
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(carried).schema)
    return docs.select(*dict.fromkeys(["text", *metadata, *carried])).mapInArrow(
        featurise(metadata, carried), schema + "_features array<double>").withColumn("_features", array_to_vector("_features"))


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: list[str] | None = None,
                max_rows: int = 20_000, seed: int = 7):
    """Fit the model on ``text`` and ``metadata`` of ``docs`` and ``label`` (0 or 1; others
    are ignored) of ``labels``, matched by doc_id.

    Of more labels, a random sample of about ``max_rows`` is used, so the labels travel to
    the documents and no text is shuffled. Returns null if both labels do not occur."""
    metadata = metadata or []
    labels = labels.where("label IN (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    labels = labels.sample(min(1.0, max_rows / sum(counts.values())), seed)
    rows = docs.select(*dict.fromkeys(["doc_id", "text", *metadata])).join(F.broadcast(labels), "doc_id")
    rows = _features(rows, metadata, ["label"]).repartition(8).cache()
    model = FMClassifier(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw",
                         predictionCol="_predicted", factorSize=4, stepSize=0.05, maxIter=80, regParam=1e-4, seed=seed).fit(rows)
    rows.unpersist()
    return model


def score_quality(docs: DataFrame, model, metadata: list[str] | None = None,
                  carried: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """The probability of label 1 for each text: the ``carried`` columns and ``score`` (0
    to 1), which replaces a column of that name.

    Null and empty texts are scored as texts without words. Without a model, 0.5."""
    carried = [c for c in carried if c != "score"]
    if model is None:
        return docs.select(*carried, F.lit(0.5).alias("score"))
    scored = model.transform(_features(docs, metadata or [], carried))
    return scored.select(*carried, F.get(vector_to_array("_probability"), F.lit(1)).alias("score"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: one third of all, by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def train_on_labels(docs: DataFrame, labels: DataFrame):
    """Fit on ``labels.quality`` of the documents that are not held out."""
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(docs, known, ["n_chars"])


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document's quality with a model of the labelled documents.

    Returns doc_id, held_out (its label was not used), score (0 to 1) and predicted."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    model = train_on_labels(docs, spark.read.parquet(f"{location}/labels.parquet"))
    return score_quality(docs, model, ["n_chars"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
