"""Find secrets in texts: three fixed forms, and random strings by character Markov models.

Two first-order Markov models, one of random strings and one of ordinary identifiers,
are counted from labelled samples. A token more likely under the first by a margin per
character is a secret. Everything runs in Spark SQL functions.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.spans import SPAN, count_kind, find_spans, mask_spans, overlaps_none, span_list, spans_where

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS, HEX = r"AKIA[A-Z0-9]{14,}+", r"[0-9a-f]{16,}+"
SYMBOLS = string.ascii_letters + string.digits + "+/_=-"
TOKEN = r"[A-Za-z0-9+/_=-]{16,}+"
#: Only tokens with a digit or of letters alone are scored: rules such as "=====" are neither.
SCORED = "[0-9]|^[A-Za-z]+$"
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_-]{7,}+"


def fixed_secrets(text: Column) -> Column:
    """Spans of the three fixed forms, by start, then kind: a secret's name with a value of
    12 or more characters, an access key id of 18 or more, 16 or more hex digits."""
    assigned = F.filter(
        spans_where(F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")), find_spans(text, ASSIGN, 0)),
        lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 2)) >= 12)
    return F.array_sort(F.concat(
        assigned, spans_where(F.contains(text, F.lit("AKIA")), find_spans(text, ACCESS, 1)),
        spans_where(F.rlike(text, F.lit("[0-9a-f]{16}")), find_spans(text, HEX, 2))), _by_start)


def _by_start(a: Column, b: Column) -> Column:
    order = lambda s: s["start"].cast("long") * 8 + s["kind"]
    return F.signum(order(a) - order(b)).cast("int")


def labelled_samples(docs: DataFrame, max_docs: int = 20_000) -> DataFrame:
    """Tokens of a random sample of about ``max_docs`` documents, as (text, secret): the
    values of fixed-form secrets, and the long identifiers of the other documents."""
    share = min(1.0, max_docs / max(1, docs.count()))
    text = F.coalesce("text", F.lit(""))
    found = docs.sample(share, 11).select(text.alias("text"), fixed_secrets(text).alias("spans"))
    value = lambda s: F.regexp_extract(s["text"], r"([A-Za-z0-9+/_=-]+)[^A-Za-z0-9+/_=-]*$", 1)
    return found.select(F.explode(F.when(F.size("spans") > 0, F.transform("spans", lambda s: F.struct(
        value(s).alias("text"), F.lit(True).alias("secret")))).otherwise(F.transform(
            F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0)),
            lambda t: F.struct(t.alias("text"), F.lit(False).alias("secret"))))).alias("x")).select("x.*")


def fit_markov(samples: DataFrame) -> list[float] | None:
    """Log-likelihood ratio of random strings to identifiers for each pair of symbols.

    Counts pairs of neighbouring characters in ``samples`` (text, secret). A rare first
    character leans on how common the second is in all. Returns null if either label is
    missing. At most two counts for each pair of ``SYMBOLS`` come to the driver."""
    pairs = samples.select("secret", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("text") - 1, F.lit(1))),
        lambda i: F.substring("text", i, F.lit(2)))).alias("pair")).where(F.length("pair") == 2)
    counts = {(r["secret"], r["pair"]): r["count"] for r in pairs.groupBy("secret", "pair").count().collect()}
    if len({secret for secret, _ in counts}) < 2:
        return None

    def chances(secret: bool) -> list[float]:
        out, common = [], [1 + sum(counts.get((secret, a + b), 0) for a in SYMBOLS) for b in SYMBOLS]
        for a in SYMBOLS:
            row = [counts.get((secret, a + b), 0) + 5 * n / sum(common) for b, n in zip(SYMBOLS, common)]
            out += [math.log(n / sum(row)) for n in row]
        return out

    return [r - o for r, o in zip(chances(True), chances(False))]


def random_strings(text: Column, ratios: list[float] | None, margin: float = 0.5) -> Column:
    """Spans of tokens of 16 or more characters, with a digit or of letters alone, whose
    log-likelihood ratio is over ``margin`` per character; none without a model."""
    if ratios is None:
        return F.array().cast(SPAN)
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    at = lambda token, i: F.instr(F.lit(SYMBOLS), F.substring(token, i, F.lit(1))) - 1
    likely = lambda token: F.aggregate(
        F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
        lambda total, i: total + F.get(table, at(token, i) * len(SYMBOLS) + at(token, i + 1)))
    long = F.rlike(text, F.lit("[A-Za-z0-9+/_=-]{16}"))
    return F.filter(spans_where(long, find_spans(text, TOKEN, 3)), lambda s: F.rlike(s["text"], F.lit(SCORED))
                    & (likely(s["text"]) > margin * F.length(s["text"])))


def find_secrets(docs: DataFrame, ratios: list[float] | None) -> DataFrame:
    """Add ``base`` (fixed-form spans) and ``spans`` (those and random strings outside
    them, by start) to ``docs``. A null text has none."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("base", fixed_secrets(text)).withColumn("_random", random_strings(text, ratios)) \
        .withColumn("spans", F.array_sort(F.concat("base", F.filter(
            "_random", lambda s: overlaps_none(s, F.col("base")))), _by_start)).drop("_random")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; other columns unchanged."""
    found = find_secrets(docs.select(F.struct("*").alias("_row"), "text"), fit_markov(labelled_samples(docs)))
    masked = found.select("_row.*", mask_spans(F.col("text"), F.col("spans"), mask).alias("_masked"))
    return masked.withColumn("text", F.col("_masked")).select(docs.columns)


def secret_report(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document, for masking before training.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (SHA-256 of the fixed-form
    spans as kind:start:end, comma-joined) and spans (all of them, in the same form)."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, fit_markov(labelled_samples(docs)))
    return found.select(
        "doc_id", *(count_kind(F.col("base"), k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
        F.sha2(span_list(F.col("base"), KINDS).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans"), KINDS).alias("spans"))
