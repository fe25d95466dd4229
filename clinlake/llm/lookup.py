"""Look-ups that travel with the tasks: a literal table of texts, and a bit table of ids."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table that ``rows_near`` sends to the tasks: 2 MB.
ID_BITS = 1 << 24

BUCKET, ENTRY, VALUE = "\x1c", "\x1e", "\x1f"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it by name. It stands in the plan once, so a table in
    it is held once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_between(text: Column, before: Column, after: str) -> Column:
    """What follows the last ``before`` in ``text``, up to the next ``after``."""
    rest = F.call_function("substring_index", text, before, F.lit(-1))
    return F.substring_index(rest, after, 1)


def literal_table(entries: Iterable[tuple[str, str]], spread: int = 4) -> Callable[[Column], Column]:
    """Turn unique (key, value) texts into a function from a key column to its value.

    The table is one string literal that the optimizer splits once into buckets by
    the key's CRC-32, so a look-up costs the same at any table size and also works
    inside higher-order functions, where a join can't. An unknown key gives null.
    The table travels with every task: callers keep it within a stated bound. It has
    ``spread`` buckets for each entry; more save time, fewer save memory. Keys
    and values must not hold the control characters U+001C, U+001E and U+001F.
    """
    entries = list(entries)
    size = 1 << max(6, (spread * len(entries)).bit_length())
    buckets = [""] * size
    for key, value in entries:
        at = zlib.crc32(key.encode()) & (size - 1)
        buckets[at] = f"{buckets[at] or ENTRY}{key}{VALUE}{value}{ENTRY}"
    table = F.split(F.lit(BUCKET.join(buckets)), BUCKET)

    def find(key: Column) -> Column:
        bucket = F.get(table, F.crc32(key).bitwiseAND(F.lit(size - 1)).cast("int"))
        probe = F.concat(F.lit(ENTRY), key, F.lit(VALUE))
        return let(bucket, lambda b: F.when(F.contains(b, probe), text_between(b, probe, ENTRY)))

    return find


def rows_near(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` can be among ``ids`` (one column), ahead of a join with them.

    Wide rows without a partner then stay out of the join's shuffle. One bit for each id's
    hash travels with the tasks, ``ID_BITS`` in all however many ids there are. Rows that
    share a bit with an id pass too: a tenth of the others at 1.7 million ids, nearly all
    from 50 million on. The join drops them.
    """
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(ID_BITS))
    words = ids.select(slot(ids.columns[0]).alias("slot")).groupBy(F.expr("slot div 64").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(ID_BITS // 64, np.int64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy()

    @F.pandas_udf("boolean")
    def known(slots: pd.Series) -> pd.Series:
        return pd.Series(bits[slots // 64] >> (slots % 64).to_numpy() & 1 == 1)

    return rows.where(known(slot(key)))
