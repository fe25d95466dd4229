"""Language identification by cross-parsing entropy.

Each language is a suffix automaton of sample text, which recognises every substring of
the sample. A text is cut into phrases, each the longest match with the sample from
where the last one ended. A language needs few phrases for its own texts: phrases times
the logarithm of the sample's length, per character, estimate the cross-entropy, and
the language with the least wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHUNK = 256
SLICE = 1 << 20


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads all substrings of ``text`` from state 0."""
    follow, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new, state = len(follow), last
        follow.append({}), link.append(0), length.append(length[last] + 1)
        while state >= 0 and c not in follow[state]:
            follow[state][c] = new
            state = link[state]
        if state >= 0:
            to = follow[state][c]
            if length[to] == length[state] + 1:
                link[new] = to
            else:
                copy = len(follow)
                follow.append(dict(follow[to])), link.append(link[to]), length.append(length[state] + 1)
                while state >= 0 and follow[state].get(c) == to:
                    follow[state][c] = copy
                    state = link[state]
                link[to] = link[new] = copy
        last = new
    return follow


def phrase_table(text: list[int], width: int) -> tuple[np.ndarray, int]:
    """The automaton as one flat array: ``table[state + symbol]`` is the next state, a
    multiple of ``width``. States from the returned bound on begin a new phrase; the last
    but one is the state to start from. The last symbol is padding at the end of a text."""
    follow = suffix_automaton(text)
    n = len(follow)
    rows = np.tile(np.arange(n, n + width), (n + width, 1))
    for state, out in enumerate(follow):
        for symbol, to in out.items():
            rows[state, symbol] = to
    begun = np.array([follow[0].get(symbol, 0) for symbol in range(width)])
    rows[n:][begun > 0] = rows[begun[begun > 0]]
    rows[:n, -1], rows[n:, -1] = np.arange(n), begun
    return (rows * width).astype(np.int32).ravel(), n * width


def letters(text: str | None) -> str:
    """Lower case, with a space on either side."""
    return f" {(text or '').lower()} "


@lru_cache(maxsize=2)
def build(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list]:
    """The symbol of each code point (0: no letter, last but one: letter in no sample) and
    each language's phrase table with its sample's length."""
    known = sorted({c for _, text in samples for c in text if c.isalpha()})
    symbol = np.fromiter((len(known) + 1 if chr(c).isalpha() else 0 for c in range(0x110000)), np.int32, 0x110000)
    symbol[[ord(c) for c in known]] = np.arange(1, len(known) + 1)
    tables = []
    for _, text in samples:
        codes = squeezed(symbol[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)])
        tables.append((*phrase_table(codes.tolist(), len(known) + 3), len(codes)))
    return symbol, tables


def squeezed(codes: np.ndarray) -> np.ndarray:
    """Leave one of neighbouring non-letters."""
    return codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]


def count_phrases(texts: list[np.ndarray], tables: list, padding: int) -> np.ndarray:
    """Phrases of each text for each table. Texts are parsed in chunks, all side by side."""
    chunks = np.array([-(-len(t) // CHUNK) for t in texts])
    grid = np.full(chunks.sum() * CHUNK, padding, np.int32)
    for t, at in zip(texts, (np.cumsum(chunks) - chunks) * CHUNK):
        grid[at:at + len(t)] = t
    columns = np.ascontiguousarray(grid.reshape(-1, CHUNK).T)
    out = []
    for table, bound, _ in tables:
        start = len(table) - 2 * (padding + 1)
        state, phrases = np.full(columns.shape[1], start, np.int32), np.zeros(columns.shape[1], np.int64)
        for column in columns:
            state = table[state + column]
            phrases += state >= bound
        out.append(np.add.reduceat(phrases, np.cumsum(chunks) - chunks))
    return np.array(out).T


def predict(samples: tuple[tuple[str, str], ...]):
    """From (doc_id, text) to (doc_id, lang_pred, score)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, tables = build(samples)
        names = [name for name, _ in samples]
        weight = np.array([np.log2(size + 1) for *_, size in tables])
        for batch in batches:
            language, score, waiting, size = [], [], [], 0
            for i, text in enumerate(batch["text"]):
                codes = squeezed(symbol[np.frombuffer(letters(text.as_py()).encode("utf-32-le", "replace"), np.uint32)])
                waiting.append(codes)
                size += len(codes)
                if size < SLICE and i + 1 < len(batch):
                    continue
                entropy = count_phrases(waiting, tables, int(symbol.max()) + 1) * weight
                for codes, bits in zip(waiting, entropy):
                    order = np.argsort(bits, kind="stable")
                    known = codes.any()
                    language.append(names[order[0]] if known else "und")
                    score.append(float(1 - bits[order[0]] / bits[order[1]]) if known and len(order) > 1 else float(known))
                waiting, size = [], 0
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(language, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"])
    return run


def language_samples(labelled: DataFrame, max_chars: int = 20_000, max_docs: int = 100) -> tuple[tuple[str, str], ...]:
    """Sample text of each language of ``labelled`` (text, lang), in order of language.

    A language's sample is up to ``max_chars`` characters from ``max_docs`` random texts,
    all different, of which no one gives more than a twentieth; the model is fitted on nothing else."""
    texts = labelled.where("lang IS NOT NULL AND length(trim(text)) > 0").select("lang", F.substring("text", 1, max_chars // 20).alias("text")) \
        .withColumn("hash", F.xxhash64("text"))
    chosen = texts.select("lang", "hash").distinct().withColumn(
        "k", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))).where(F.col("k") <= max_docs)
    rows = texts.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "k").agg(F.min("text").alias("text")).collect()
    joined: dict[str, str] = {}
    for r in sorted(rows):
        joined[r["lang"]] = joined.get(r["lang"], "") + letters(r["text"])
    return tuple((lang, text[:max_chars]) for lang, text in sorted(joined.items()))


def predict_language(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """The language of each text: doc_id, lang_pred and score.

    The score is how much the best language's entropy lies below the second's, from 0 to
    1 (1 for an only language). Null texts and texts without a letter, and all texts if
    there is no sample, are ``und`` with score 0."""
    if not samples:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text").mapInArrow(predict(samples), "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """Whether a document's language is kept for testing: a quarter of all, by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def language_report(spark: SparkSession, location: str) -> DataFrame:
    """Predict every document's language from samples of the labelled documents.

    Returns doc_id, held_out (not used to learn), lang_pred and score."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    samples = language_samples(docs.where(~held_out()).select("text", "lang"))
    return predict_language(docs, samples).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
