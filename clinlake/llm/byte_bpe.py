"""Byte-level BPE encoding and decoding in Spark SQL functions.

A text is split into words by the tokenizer's pattern. Each word starts as single bytes
and a fold merges, again and again, the neighbouring pieces whose joined bytes have the
lowest rank in a literal rank map. Merging depends on the word alone, so the distinct
words of the corpus that are in common use are merged once; texts then look them up.
Rare words are merged by the same rule where they stand. No text is shuffled. Bytes are
written as pairs of hex digits.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.lookup import let, literal_table
from clinlake.sources.sinks import saved

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern of the rank files. White space means Unicode white space.
WORD = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
        r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
NO_RANK = 2 ** 31 - 1


def read_ranks(tokenizer_dir: str | None = None, name: str = RANKS_FILE) -> dict[str, int]:
    """Rank of each piece, its bytes in hex, from a file of lines ``base64 rank`` in a
    local folder (by default the one that the environment variable TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(piece).hex().upper(): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_word(word: Column, rank: Callable[[Column], Column]) -> Column:
    """Merge the bytes of a word by rank: its pieces in order, as an array of hex texts.

    The state holds the pieces, for each the rank of joining it with the next one, and
    which piece was merged last. A step refreshes the ranks beside that piece (all of them
    at first) and merges the pair of lowest rank, of equal ones the leftmost. ``rank``
    stands in the expression once, since it carries the whole rank map.
    """
    single = F.regexp_extract_all(F.hex(F.encode(word, "UTF-8")), F.lit(".."), F.lit(0))
    state = lambda parts, ranks, last: F.struct(parts.alias("parts"), ranks.alias("ranks"), last.cast("int").alias("last"))
    rest = lambda array, start: F.slice(array, start, F.size(array))

    def refreshed(s: Column) -> Column:
        low = F.greatest(s["last"] - 1, F.lit(1))
        high = F.when(s["last"] == 0, F.size(s["parts"])).otherwise(s["last"])
        fresh = F.transform(F.sequence(low, high), lambda i: F.when(i < F.size(s["parts"]), F.coalesce(rank(F.concat(
            F.get(s["parts"], i - 1), F.get(s["parts"], i))).cast("int"), F.lit(NO_RANK))).otherwise(NO_RANK))
        return F.concat(F.slice(s["ranks"], F.lit(1), low - 1), fresh, rest(s["ranks"], high + 1))

    def merge(s: Column, ranks: Column, i: Column) -> Column:
        pair = F.array(F.concat(F.get(s["parts"], i - 1), F.get(s["parts"], i)))
        return state(F.concat(F.slice(s["parts"], F.lit(1), i - 1), pair, rest(s["parts"], i + 2)),
                     F.concat(F.slice(ranks, F.lit(1), i), rest(ranks, i + 2)), i)

    def step(s: Column) -> Column:
        return F.when(s["last"] < 0, s).otherwise(let(refreshed(s), lambda ranks: F.when(
            F.array_min(ranks) == NO_RANK, state(s["parts"], ranks, F.lit(-1))).otherwise(
                let(F.array_position(ranks, F.array_min(ranks)).cast("int"), lambda i: merge(s, ranks, i)))))

    return let(single, lambda parts: F.aggregate(
        parts, state(parts, F.transform(parts, lambda _: F.lit(0)), F.lit(0)), lambda s, _: step(s), lambda s: s["parts"]))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def common_words(docs: DataFrame, ranks: dict[str, int], max_docs: int) -> pa.Table:
    """Words used more than once in some ``max_docs`` random documents, with their ids."""
    rank = literal_table(((piece, str(r)) for piece, r in ranks.items()), spread=1)
    sample = docs.sample(min(1.0, max_docs / max(1, docs.count())), 5)
    # Counted first: a plan with a shuffle is planned several times, each time with the whole rank map.
    words = saved(sample.select(F.explode(split_words(F.col("text"))).alias("word")).groupBy("word").count().where("count > 1"))
    merged = words.select("word", merge_word(F.col("word"), rank).alias("parts")).toArrow().combine_chunks()
    parts = pa.concat_arrays(merged["parts"].chunks or [pa.array([], pa.list_(pa.string()))])
    at = pc.index_in(parts.flatten(), value_set=pa.array(ranks.keys(), pa.string()))
    ids = pa.ListArray.from_arrays(parts.offsets, pa.array(ranks.values(), pa.int32()).take(at))
    return pa.table({"word": merged["word"], "ids": ids})


def merge_bytes(word: str, ranks: dict[str, int]) -> list[int]:
    """The ids of one word, merged like ``merge_word``."""
    parts = [f"{b:02X}" for b in word.encode()]
    joined = [ranks.get(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
    while joined and (least := min(joined)) < NO_RANK:
        i = joined.index(least)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del joined[i]
        for k in (i - 1, i):
            if 0 <= k < len(joined):
                joined[k] = ranks.get(parts[k] + parts[k + 1], NO_RANK)
    return [ranks[p] for p in parts]


def look_up_words(common: pa.Table, ranks: dict[str, int], rows: int = 500):
    """Replace the ``words`` of each row by their ``ids``, some ``rows`` rows at a time."""
    known, known_ids = (common[c].combine_chunks() for c in ("word", "ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(a, rows) for a in range(0, len(batch), rows)):
                words = part["words"].flatten()
                at = pc.index_in(words, value_set=known)
                rare = words.filter(pc.is_null(at))
                new = rare.unique()
                ids = pa.concat_arrays([known_ids, pa.array([merge_bytes(w, ranks) for w in new.to_pylist()], known_ids.type)])
                at = pc.replace_with_mask(at, pc.is_null(at), pc.add(pc.index_in(rare, value_set=new), pa.scalar(len(known), pa.int32())))
                found = ids.take(at)
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(found).to_numpy())])
                ends = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(part["words"]).to_numpy())])]
                out = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.flatten())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], out], [*part.schema.names[:-1], "ids"])
    return run


def encode(docs: DataFrame, ranks: dict[str, int], max_docs: int = 10_000) -> DataFrame:
    """Add ``ids`` to ``docs``: the token ids of ``text``, without special tokens.

    Null and empty texts have no ids; a column ``ids`` or ``words`` is replaced. The words
    of some ``max_docs`` documents are merged ahead; their number changes the speed only.
    Sets ``spark.sql.maxPlanStringLength`` of the session."""
    # Spark keeps the text of each plan on the driver, and these hold the whole rank map.
    docs.sparkSession.conf.set("spark.sql.maxPlanStringLength", 100_000)
    common = common_words(docs, ranks, max_docs)
    docs = docs.drop("ids", "words")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.withColumn("words", split_words(F.col("text"))).mapInArrow(
        look_up_words(common, ranks), schema + "ids array<int>")


def decode(ids: Column, ranks: dict[str, int]) -> Column:
    """The bytes that token ids stand for: the pieces of the ids, one after the other.
    An id without a piece gives null."""
    by_id = {r: piece for piece, r in ranks.items()}
    pieces = F.split(F.lit(",".join(by_id.get(i, "") for i in range(max(by_id) + 1))), ",")
    return let(F.transform(ids, lambda i: F.nullif(F.get(pieces, i), F.lit(""))), lambda found: F.when(
        ~F.exists(found, lambda p: p.isNull()), F.unhex(F.array_join(found, ""))))


def token_report(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again, to check a tokenised corpus.

    Returns doc_id, n_tokens, ids_sha256 (SHA-256 of the comma-joined ids) and
    decoded_sha256 (of the decoded bytes). ``tokenizer_dir`` holds the rank file and
    defaults to the environment variable TOKENIZER_DIR."""
    ranks = read_ranks(tokenizer_dir)
    docs = encode(spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text"), ranks)
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))
