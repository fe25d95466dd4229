"""Hashes of words and of word sequences, computed on Arrow text columns with numpy.

Words are separated by ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return). Equal words have equal 64-bit hashes on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(texts: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes (one longer text is
    a run of its own): first row, end row, UTF-8 bytes and the rows' offsets in them."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, end, data[ends[first]:ends[end]], ends[first:end + 1] - ends[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, ...]:
    """Hash each word of the texts in ``data``: the hashes, the index of each text's
    first word (one more entry than texts), and the words' start and end bytes."""
    if fold_case:
        data = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
    edge = np.ones(len(data) + 1, bool)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge[1:-1] = blank[:-1]
    edge[offsets] = True
    start = np.flatnonzero(~blank & edge[:-1])
    edge[:-1] = blank
    edge[offsets] = True
    end = np.flatnonzero(~blank & edge[1:]) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data))[:-1], out=total[1:])
    hashes = mix((total[end] - total[start]) * _powers(INVERSE, len(data))[start] + (end - start).astype(np.uint64))
    return hashes, np.searchsorted(start, offsets), start, end


def span_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the words from each ``start`` to before its ``end``, in order."""
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(BASE, len(words))[:-1], out=total[1:])
    return mix((total[end] - total[start]) * _powers(INVERSE, len(words))[start] + (end - start).astype(np.uint64))


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash each run of ``n`` consecutive words, in order (at every position that has n)."""
    start = np.arange(max(0, len(words) - n + 1))
    return span_hashes(words, start, start + n)
