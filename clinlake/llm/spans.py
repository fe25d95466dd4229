"""Positions of regular-expression matches, in Spark SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,kind:int,text:string>>"


def find_spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches of a Java regular expression, in order.

    Gives structs of start, end (code points, end exclusive), ``kind`` and text. The
    text between matches and the matches themselves come from two passes of the same
    expression; their lengths add up to the positions.
    """
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        first = done["at"] + F.length(pair["gap"])
        end = first + F.length(pair["hit"])
        return F.struct(end.alias("at"), F.array_append(done["spans"], F.struct(
            first.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["hit"].alias("text"))).alias("spans"))

    return F.aggregate(pairs, start, step, lambda done: done["spans"])


def spans_where(condition: Column, spans: Column) -> Column:
    """``spans`` of the rows that meet a cheap condition, none for the others."""
    return F.when(condition, spans).otherwise(F.array().cast(SPAN))


def span_list(spans: Column, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, comma-joined in the order given."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlaps_none(span: Column, others: Column) -> Column:
    return ~F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the text under ``spans`` (sorted by start, may overlap) by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(
            s["start"] >= done["at"], F.concat(done["out"], kept, F.lit(mask))).otherwise(done["out"]).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))
