"""Remove passages that occur more than once in a corpus, found by recompression.

Recompression shortens a text in rounds: short runs of one word get a name, then pairs
of neighbours do. A name is a hash of what it covers and whether two neighbours pair up
depends on their names alone, so equal passages are named alike wherever they stand,
except near their ends. How near is known (``MARGIN`` words), so each window of ``n``
words has an inner part whose symbols are the same in every copy of the window.

Each window is filed under the least symbol of its inner part, named with the words
around it. Only windows whose symbol occurs twice can be repeated; these are compared,
at equal distance from the symbol. Neighbouring windows share their symbol, so the
corpus is shuffled as one row for every eight words or so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.llm.words import BASE, mix, sequence_hashes, span_hashes, text_slices, word_hashes

LONGEST_RUN, LONGEST_SYMBOL, PAIR_ROUNDS = 3, 4, 2
#: Of a window's hash, so much is kept; windows are equal if the 64-bit hash of the words
#: around their symbol is the same, too.
HASH_BYTES = 7
#: Words at either end of a window whose symbols can depend on the text outside it: those
#: of a run, then for each round of pairs those of the longest symbol before it.
MARGIN = LONGEST_RUN + LONGEST_RUN + LONGEST_SYMBOL * (PAIR_ROUNDS - 1)


def symbols(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name runs and pairs of the words of several texts (``first``: each text's first
    word): the names, and where each symbol starts (one more entry than symbols)."""
    text_start = np.zeros(len(words) + 1, bool)
    text_start[first] = True
    starts = np.flatnonzero(text_start[:-1] | np.concatenate([[True], words[1:] != words[:-1]]))
    size = np.diff(np.concatenate([starts, [len(words)]]))
    keep = np.ones(len(words), bool)
    short = np.repeat(size <= LONGEST_RUN, size)
    keep[short] = False
    keep[starts] = True
    at = np.flatnonzero(keep)
    span = np.diff(np.concatenate([at, [len(words)]])).astype(np.uint64)
    names = np.where(span > 1, mix(words[at] + span * BASE), words[at])
    for round_ in range(PAIR_ROUNDS):
        side = (mix(names + np.uint64(round_ + 1)) & np.uint64(1)).astype(bool)
        span = np.diff(np.concatenate([at, [len(words)]]))
        pair = np.zeros(len(at), bool)
        pair[:-1] = side[:-1] & ~side[1:] & (span[:-1] + span[1:] <= LONGEST_SYMBOL) & ~text_start[at[1:]]
        left = np.flatnonzero(pair)
        names[left] = mix(names[left] * BASE + names[left + 1])
        keep = np.ones(len(at), bool)
        keep[left + 1] = False
        names, at = names[keep], at[keep]
    return names, np.concatenate([at, [len(words)]])


def file_windows(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """File the windows of ``n`` words of several texts under their symbols.

    Returns, for each run of windows with the same symbol, the first word of the first
    window, the number of windows, the distance to the symbol and a hash of the symbol
    with the words around it."""
    count = np.diff(first)
    left = np.repeat(first[1:], count) - np.arange(len(words))
    starts = np.flatnonzero(left >= n)
    if not len(starts):
        return starts, starts, starts, words[:0]
    names, at = symbols(words, first)
    low = np.searchsorted(at, starts + MARGIN)
    high = np.searchsorted(at, starts + (n - MARGIN), "right") - 1
    best, least = low.copy(), names[low]
    for step in range(1, int((high - low).max())):
        k = np.minimum(low + step, len(names) - 1)
        better = (low + step < high) & (names[k] < least)
        best[better], least[better] = k[better], names[k[better]]
    new = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    begin, symbol = starts[new], best[new]
    around = span_hashes(words, at[symbol] - MARGIN, at[symbol + 1] + MARGIN)
    return begin, np.diff(np.concatenate([new, [len(starts)]])), at[symbol] - begin, around


def filed_windows(n: int):
    """From (doc_id, text): a row for each run of windows, with a hash of every window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch["text"]):
                words, first, *_ = word_hashes(data, offsets)
                begin, count, distance, around = file_windows(words, first, n)
                row = np.searchsorted(first, begin, "right") - 1
                hashes = sequence_hashes(words, n).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                ends = np.concatenate([[0], np.cumsum(count)])
                which = np.arange(ends[-1]) - np.repeat(ends[:-1] - begin, count)
                yield pa.RecordBatch.from_arrays([
                    pa.array(around.view(np.int64)), batch["doc_id"].slice(a, b - a).take(pa.array(row)),
                    pa.array((begin - first[row]).astype(np.int32)), pa.array(distance.astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(begin), [
                        None, pa.py_buffer((ends * HASH_BYTES).astype(np.int32)), pa.py_buffer(hashes[which].tobytes())])],
                    ["around", "doc_id", "begin", "distance", "hashes"])
    return run


def repeated_windows(docs: DataFrame, n: int = 35) -> DataFrame:
    """Where windows of ``n`` words start that occur more than once in all of ``docs``.

    Returns doc_id and ``starts``, the 0-based first words, for documents that have any."""
    filed = docs.select("doc_id", "text").mapInArrow(
        filed_windows(n), "around long, doc_id long, begin int, distance int, hashes binary")
    filed = filed.withColumn("n", F.count("*").over(Window.partitionBy("around"))).where("n > 1")
    places = F.sequence(F.lit(0), (F.octet_length("hashes") / HASH_BYTES).cast("int") - 1)
    windows = filed.select("around", "doc_id", "begin", "distance", F.posexplode(F.transform(
        places, lambda k: F.substring("hashes", k * HASH_BYTES + 1, F.lit(HASH_BYTES)))).alias("k", "hash")) \
        .select("around", "doc_id", "hash", (F.col("begin") + F.col("k")).alias("start"), (F.col("distance") - F.col("k")).alias("distance"))
    same = Window.partitionBy("around", "distance", "hash")
    return windows.withColumn("n", F.count("*").over(same)).where("n > 1") \
        .groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def cut_windows(n: int):
    """From (doc_id, text, starts): the words outside the windows, joined by a space, with
    the number of words and of those removed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = (text.as_py() or "").encode().split()
                covered = np.zeros(len(words) + 1, np.int64)
                if starts.is_valid:
                    starts = starts.values.to_numpy()
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + n, -1)
                gone = np.cumsum(covered)[:-1] > 0
                total.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, out in zip(words, gone) if not out) if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_text(docs: DataFrame, n: int = 35) -> DataFrame:
    """Remove each word inside a window of ``n`` words that starts anywhere else, too.

    Words are separated by ASCII white space and compared as they are. Every copy goes,
    the first included; windows are judged on the input. Reads doc_id (unique) and text.
    Returns doc_id, n_words, n_removed and ``kept_text`` (the other words, joined by a
    space). Null and blank texts have no words; shorter texts lose none. Windows are equal
    if a 56-bit hash of them and a 64-bit one of their inner words are."""
    marked = docs.select("doc_id", "text").join(repeated_windows(docs, n), "doc_id", "left")
    return marked.mapInArrow(cut_windows(n), "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_text_report(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document is repeated text, and a SHA-256 of the rest."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return remove_repeated_text(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
