"""Language, quality, vector search and token ids, on made-up texts and vectors."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from clinlake.llm import byte_bpe, language, quality, vector_search

rng = random.Random(9)
SYLLABLES = {"xx": ["ka", "lo", "mi", "tu", "ne"], "yy": ["sch", "ung", "ber", "ein", "ö"]}
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sentence(lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n)).capitalize() + "."


def phrases(text, sample):
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample and text[at:end] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrase_tables_equal_longest_matches():
    for _ in range(100):
        size = rng.randint(1, 4)
        sample = [rng.randrange(size) for _ in range(rng.randint(1, 50))]
        texts = [[rng.randrange(5) for _ in range(rng.randint(1, 200))] for _ in range(3)]
        table, bound = language.phrase_table(sample, 7)
        got = language.count_phrases([np.array(t) for t in texts], [(table, bound, len(sample))], 6)[:, 0]
        assert list(got) == [phrases("".join(map(str, t)), "".join(map(str, sample))) for t in texts]


def test_languages_are_told_apart(spark):
    rows = [(i, sentence(lang), lang) for i in range(60) for lang in ("xx", "yy")] + [(1, None, "xx"), (2, " ", None), (3, "text", None)]
    samples = language.language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [name for name, _ in samples] == ["xx", "yy"]
    texts = [sentence("xx"), sentence("yy", 3000), None, "", "123 !?", "漢字", sentence("yy").upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in language.predict_language(docs, samples).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["xx", "yy", "und", "und", "und", got[5].lang_pred, "yy"]
    assert got[5].lang_pred in ("xx", "yy") and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.predict_language(docs, ()).collect()} == {"und"}


def test_copies_do_not_crowd_out_a_language_sample(spark):
    texts = spark.createDataFrame([(f"{i:02} " + sentence("xx", 400), "xx") for i in range(60)], "text string, lang string")
    order = [r.text for r in texts.orderBy(F.xxhash64(F.substring("text", 1, 1000))).collect()]
    first = spark.createDataFrame([(order[0], "xx")] * 150, "text string, lang string")
    (_, sample), = language.language_samples(texts.union(first))
    assert len(sample) == 20_000
    assert sample.startswith("".join(language.letters(t[:1000]) for t in order[:19]))


def test_quality_on_held_out_texts(spark):
    junk = lambda: rng.choice([lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join([t.split()[0]] * 50), lambda t: t.replace(" ", " | ### ")])
    rows = [(i, sentence("xx", rng.randint(5, 80)), i % 3 > 0) for i in range(450)]
    docs = spark.createDataFrame([(i, t if good else junk()(t), 5, None) for i, t, good in rows], "doc_id long, text string, n_chars long, features string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows if i < 300] + [(1, None)], "doc_id long, label int")
    model = quality.fit_quality(docs, labels, ["n_chars"])
    scored = quality.score_quality(docs.where("doc_id >= 300"), model, ["n_chars"], docs.columns)
    assert scored.columns == [*docs.columns, "score"]
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored.collect()) >= 140
    odd = spark.createDataFrame([(1, None, None), (2, "", 3), (3, "word " * 50_000, 1)], "doc_id long, text string, n_chars long")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model, ["n_chars"]).collect())
    assert quality.fit_quality(docs, labels.where("label = 1")) is None
    assert quality.score_quality(odd, None).agg(F.min("score"), F.max("score")).first() == (0.5, 0.5)


def test_nearest_vectors_equal_brute_force(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.normal(size=(1200, 16)) + 2 * random_.normal(size=(12, 16)).repeat(100, axis=0)
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] + [1.0] * 15), (5200, []), (5250, [1.0, 2.0]), (5300, [2.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {*range(0, 1200, 50), 5250, 5300}
    assert [v for v, _ in got[100]] == [101, 102, 103, 104, 105] and got[5250][0] == (5300, pytest.approx(0.8))
    x = vectors.astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = 0
    for q in range(0, 1200, 50):
        cosine = x @ x[q]
        cosine[q] = -2
        found += len({v for v, _ in got[q]} & set(np.lexsort((np.arange(1200), -cosine.round(12)))[:5]))
        assert [s for _, s in got[q]] == pytest.approx([cosine[v] for v, _ in got[q]])
    assert found >= 0.95 * 5 * 24


def test_queries_are_not_gathered_for_all_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 20)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).normal(size=(400, 4)))]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    assert found.count() == 8 * 5
    found.collect()
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
             if "Join [" in line and "shard#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_token_ids_equal_the_tokenizer_library(spark):
    ranks = byte_bpe.read_ranks()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE), "rb") as lines:
        pieces = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    tokenizer = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=pieces, special_tokens={})
    texts = [None, "", " ", "\n\n  x\t\x85\xa0 y", "I'll we're 'S 123abc", "naïve café 漢字かな 😀👍🏽", "<|endoftext|>", "a" * 3000, "\x1c\x1e\x1f1\x1f",
             "x" + "".join(rng.choice("abcdefgh") for _ in range(2000)), sentence("yy", 500), sentence("yy", 500)]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts * 3)], "doc_id long, text string, words string")
    got = byte_bpe.encode(docs, ranks).select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("bytes")).collect()
    for r in got:
        text = texts[r.doc_id % len(texts)] or ""
        assert r.ids == tokenizer.encode_ordinary(text) and bytes(r.bytes) == text.encode()
    unknown = spark.createDataFrame([([2 ** 20],), ([],)], "ids array<int>").select(byte_bpe.decode(F.col("ids"), ranks).alias("b"))
    assert [r.b for r in unknown.collect()] == [None, b""]


def test_folded_merges_equal_the_plain_rule(spark):
    ranks = byte_bpe.read_ranks()
    words = spark.createDataFrame([(w,) for w in set(sentence("yy", 60).split()) | {"a" * 50, "é", " the"}], "word string")
    rank = byte_bpe.literal_table(((p, str(r)) for p, r in ranks.items()), spread=1)
    for r in words.select("word", byte_bpe.merge_word(F.col("word"), rank).alias("parts")).collect():
        assert [ranks[p] for p in r.parts] == byte_bpe.merge_bytes(r.word, ranks)
