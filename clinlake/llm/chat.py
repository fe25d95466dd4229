"""Render logged conversations as training text, without those that go on elsewhere.

Chat logs often hold a conversation again after each turn. A rolling hash names every
prefix of every conversation; one whose whole name is a proper prefix of another is
left out by an anti-join, and of equal conversations one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART_TURNS = 64


def _order(turns: DataFrame) -> DataFrame:
    """Turns with a hash of role and text (a null differs from an empty text), which also
    orders turns of equal number."""
    said = F.to_json(F.struct("role", "text"))
    return turns.withColumn("said", F.xxhash64(said)).withColumn("check", F.xxhash64(F.lit("check"), said))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are no proper prefix of another: conv_id, n_turns and ``copies``.

    Reads conv_id, turn, role and text. Turns go by number, nulls first; repeated rows
    count once. Of equal conversations the smallest conv_id stays and ``copies`` counts
    them. A conversation equals another if all roles and texts do, whatever the turns'
    numbers. No text is shuffled."""
    conv = Window.partitionBy("conv_id").orderBy("turn", "said")
    said = _order(turns).select("conv_id", "turn", "said", "check")
    first = F.struct("turn", "said", "check").eqNullSafe(F.lag(F.struct("turn", "said", "check")).over(conv))
    said = said.withColumn("again", first).where("NOT again").withColumn("n", F.row_number().over(conv).cast("long"))
    prefixes = said.select(
        "conv_id", "n", F.expr("bit_xor(xxhash64(n, said)) OVER (PARTITION BY conv_id ORDER BY turn, said ROWS UNBOUNDED PRECEDING)").alias("a"),
        F.expr("bit_xor(xxhash64(n, check)) OVER (PARTITION BY conv_id ORDER BY turn, said ROWS UNBOUNDED PRECEDING)").alias("b"),
        F.lead("n").over(conv).isNull().alias("whole"))
    whole = prefixes.where("whole").groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    longer = prefixes.where("NOT whole").select("n", "a", "b").distinct()
    return whole.join(longer, ["n", "a", "b"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "copies")


def render_turn(role: Column, text: Column) -> Column:
    """A turn between its markers; markers inside the text are broken up. A null role is
    ``unknown``, a null text is empty."""
    plain = lambda c, other: F.replace(F.coalesce(c, F.lit(other)), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), plain(role, "unknown"), F.lit("|>\n"), plain(text, ""), F.lit("<|end|>\n"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """Training text of the maximal conversations: conv_id, part, n_turns, copies, chat.

    A part holds the turns numbered from a multiple of ``PART_TURNS`` on, so that a
    conversation of any length is rendered in bounded pieces; most have one. The parts'
    texts in order make up the chat."""
    kept = maximal_conversations(turns)
    parts = _order(turns.select("conv_id", "turn", "role", "text")).select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)).alias("part"),
        F.struct("turn", "said", render_turn(F.col("role"), F.col("text")).alias("chat")).alias("x"))
    chats = parts.join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id", "part") \
        .agg(F.array_join(F.sort_array(F.collect_set("x"))["chat"], "").alias("chat"))
    return chats.join(kept, "conv_id").select("conv_id", "part", "n_turns", "copies", "chat")


def chat_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as training text."""
    return render_conversations(spark.read.parquet(f"{location}/conversations.parquet"))
