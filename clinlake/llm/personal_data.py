"""Find personal data: four fixed forms, and identifiers known by their context.

The fixed forms (e-mail and IP addresses, card and phone numbers) are seeds. The two
words before a seed are a pattern. All words that follow a seed's pattern anywhere are
candidates, and so are longer tokens with a digit after any two words. Patterns and the tokens that follow them form a graph
that is scored in turns: a pattern is as good as the share of trusted tokens after it, a
token as good as its best pattern. Tokens after trusted patterns are identifiers that no
fixed form describes. Everything runs in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.spans import SPAN, count_kind, find_spans, overlaps_none, span_list, spans_where
from clinlake.sources.sinks import saved

KINDS = ["email", "ip", "card", "phone", "context"]
# A match can only start where the run of characters before it starts, or where the last
# match ended; saying so keeps long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
#: Stands for each character of a known span while its surroundings are read.
HIDDEN = "\x00"
FILTER_WORDS = 1 << 16
#: What a token after a pattern is: a seed, a longer token with a digit, or any other word.
SEED, LONG, OTHER = range(3)
#: Up to this many scored patterns travel with the tasks (some 50 MB); more are shuffled.
SENT_PATTERNS = 1_000_000


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a digit text passes the Luhn check of card numbers."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def fixed_personal_data(text: Column) -> Column:
    """Spans of the four fixed forms, by kind, then start."""
    has = lambda pattern: F.rlike(text, F.lit(pattern))
    part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
    small = lambda p: (F.length(part(p)) <= 3) & (F.substring(part(p), 1, 3).cast("int") <= 255)
    ip = F.filter(spans_where(has(r"[0-9]\.[0-9]"), find_spans(text, IP, 1)),
                  lambda s: F.forall(F.split(s["text"], r"\."), small))
    card = F.filter(spans_where(has(r"[0-9](?:[\x20-]?[0-9]){15}"), find_spans(text, CARD, 2)),
                    lambda s: F.length(_digits(s["text"])).between(16, 19) & luhn(_digits(s["text"])))
    phone = F.filter(spans_where(has(r"\+[0-9]"), find_spans(text, PHONE, 3)),
                     lambda s: F.length(_digits(s["text"])).between(8, 15))
    return F.concat(spans_where(F.contains(text, F.lit("@")), find_spans(text, EMAIL, 0)), ip, card, phone)


def word_graph(tokens: DataFrame) -> DataFrame:
    """One row for each token of ``tokens`` (pattern, token, kind), with the distinct patterns
    before it: ``seeded``, ``long`` and ``others``, by the least kind they have there.

    Patterns are numbers, so a link takes 8 bytes, and copies are dropped before the shuffle."""
    of_kind = lambda kind: F.collect_set(F.when(F.col("kind") == kind, F.col("pattern")))
    sets = tokens.groupBy("token").agg(of_kind(SEED).alias("seeded"), of_kind(LONG).alias("long"), of_kind(OTHER).alias("others"))
    return sets.select("token", "seeded", F.array_except("long", "seeded").alias("long"),
                       F.array_except(F.array_except("others", "long"), F.col("seeded")).alias("others"))


def trusted_patterns(tokens: DataFrame, turns: int = 3, support: int = 3, trust: float = 0.7) -> DataFrame:
    """Patterns that introduce identifiers, from ``tokens`` (pattern as a long, token, kind).

    Each turn scores a pattern by the sum of its tokens' scores over their number plus
    one, and each token that is no seed by its best pattern. Distinct tokens count, so
    copies of a text add nothing; those of kind ``OTHER`` count only after patterns that a
    seed has. Returns ``pattern`` for those with ``support`` tokens and a score of ``trust``
    or more."""
    graph = saved(word_graph(tokens))
    sides = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(name).alias("patterns"))
                      for kind, name in enumerate(["seeded", "long", "others"])))
    links = lambda words: words.withColumn("side", F.explode(sides)).select(
        "token", "score", "side.kind", F.explode("side.patterns").alias("pattern"))
    seed = F.when(F.size("seeded") > 0, 1.0).otherwise(0.0)
    words = start = graph.withColumn("score", seed)
    for turn in range(turns):
        if turn:
            good = patterns.where("score > 0").select("pattern", "known", F.col("score").alias("best"))
            if good.count() <= SENT_PATTERNS:
                good = F.broadcast(good)
            best = links(start).join(good, "pattern").where((F.col("kind") < OTHER) | F.col("known")) \
                .groupBy("token").agg(F.max("best").alias("best"))
            words = graph.join(best, "token", "left").withColumn("score", F.greatest(seed, F.coalesce("best", F.lit(0.0))))
        known = F.min("kind") == SEED
        total = lambda value: F.when(known, F.sum(value)).otherwise(F.sum(F.when(F.col("kind") < OTHER, value)))
        patterns = saved(links(words).groupBy("pattern").agg(
            known.alias("known"), (total(F.col("score")) / (total(F.lit(1)) + 1)).alias("score"), total(F.lit(1)).alias("n"))
            .where(F.col("n") >= support))
    return patterns.where(F.col("score") >= trust).select("pattern")


def _slots(pattern: Column) -> list[Column]:
    return [F.pmod(part, F.lit(64 * FILTER_WORDS)) for part in (F.xxhash64(pattern), F.shiftright(F.xxhash64(pattern), 32))]


def words_near(texts: DataFrame, patterns: DataFrame, placed: bool = False) -> DataFrame:
    """Words of ``texts`` (doc_id, text) that follow one of ``patterns`` (pattern), and some
    others: doc_id, pattern, token and, if ``placed``, the word's start in the text.

    Two bits for each pattern's hash, at most ``FILTER_WORDS`` longs, travel with the tasks.
    Words after another pattern whose bits are both set are found too."""
    slots = patterns.select(F.explode(F.array(*_slots(F.col("pattern")))).alias("slot")).groupBy(F.expr("slot div 64").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    bits = [0] * FILTER_WORDS
    for r in slots.collect():
        bits[r["at"]] = r["bits"]
    table = F.split(F.lit(",".join(map(str, bits))), ",").cast("array<long>")
    words = F.col("words")
    pattern = lambda i: F.lower(F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1)))
    known = lambda slot: F.get(table, F.floor(slot / 64).cast("int")).bitwiseAND(F.call_function(
        "shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))) != 0
    places = F.when(F.size(words) > 2, F.sequence(F.lit(2), F.greatest(F.size(words) - 1, F.lit(2))))
    for part in range(2):
        places = F.filter(places, lambda i: known(_slots(pattern(i))[part]))
    start = lambda i: F.length("text") - F.length(F.element_at(F.split("text", r"\s+", i + 1), -1))
    found = texts.select("doc_id", "text", F.split("text", r"\s+").alias("words")).select("doc_id", F.explode(F.transform(
        places, lambda i: F.struct(pattern(i).alias("pattern"), F.get(words, i).alias("token"),
                                   *[start(i).alias("start")] * placed))).alias("x"))
    return found.select("doc_id", "x.*").where(F.col("token") != "").where(~F.contains("token", F.lit(HIDDEN)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each text: doc_id, ``base`` (fixed forms) and ``spans`` (those and
    identifiers known by context, outside them), by kind, then start. Null texts have none."""
    text = F.coalesce("text", F.lit(""))
    before = lambda s: F.lower(F.regexp_replace(F.regexp_extract(F.substring(
        text, F.greatest(s["start"] - 60, F.lit(0)) + 1, F.least(s["start"], F.lit(60))), r"(\S+\s+\S+)\s+\S*$", 1), r"\s+", " "))
    tokens = F.filter(spans_where(F.rlike(text, F.lit("[0-9]")), find_spans(text, TOKEN, 4)), lambda s: F.length(s["text"]) >= 6)
    placed = lambda spans: F.transform(spans, lambda s: F.struct(s.alias("span"), before(s).alias("pattern")))
    found = saved(docs.select("doc_id", text.alias("text"), fixed_personal_data(text).alias("base"), tokens.alias("tokens")).select(
        "doc_id", "base", placed(F.col("base")).alias("seeds"),
        placed(F.filter("tokens", lambda s: overlaps_none(s, F.col("base")))).alias("tokens")))
    number = F.xxhash64("pattern")
    listed = lambda name: found.select("doc_id", F.explode(name).alias("t")).select(
        "doc_id", "t.span", "t.pattern", F.col("t.span.text").alias("token")).where("pattern <> ''")
    seeds, tokens = listed("seeds"), listed("tokens")
    known = saved(seeds.select("pattern").distinct())

    hide = lambda t, s: F.overlay(t, F.repeat(F.lit(HIDDEN), s["end"] - s["start"]), s["start"] + 1, s["end"] - s["start"])
    others = docs.select("doc_id", F.aggregate(fixed_personal_data(text), text, hide).alias("text"))
    of_kind = lambda rows, kind: rows.select(number.alias("pattern"), "token", F.lit(kind).alias("kind"))
    trusted = saved(trusted_patterns(of_kind(seeds, SEED).union(of_kind(tokens, LONG)).union(of_kind(words_near(others, known), OTHER))))
    after_trusted = lambda rows: rows.join(trusted.withColumnRenamed("pattern", "number"), number == F.col("number"), "left_semi")

    introducing = after_trusted(known)
    words = words_near(others, introducing, placed=True).join(introducing, "pattern", "left_semi") \
        .select("doc_id", F.struct("start", (F.col("start") + F.length("token")).alias("end"), F.lit(4).alias("kind"),
                                   F.col("token").alias("text")).alias("span"))
    new = after_trusted(tokens).select("doc_id", "span").union(words) \
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("span")).alias("new"))
    return found.join(new, "doc_id", "left").select(
        "doc_id", "base", F.concat("base", F.coalesce("new", F.array().cast(SPAN))).alias("spans"))


def personal_data_report(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document, for masking before training.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (SHA-256 of the
    fixed-form spans as kind:start:end, comma-joined) and spans (all, in that form)."""
    found = find_personal_data(spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", *(count_kind(F.col("base"), k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])),
        F.sha2(span_list(F.col("base"), KINDS).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans"), KINDS).alias("spans"))
