"""Near-duplicates, repeated passages and benchmark text against brute force, on made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinlake.llm import decontaminate, near_duplicates, repeated_text
from clinlake.llm.lookup import rows_near
from clinlake.llm.words import mix, span_hashes, text_slices, word_hashes

SCHEMA = "doc_id long, text string, words string, n long, component string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts):
    """Texts with ids from 0 and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "w", 1, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    base = [[word() for _ in range(rng.randint(1, 150))] for _ in range(25)]
    out = [None, "", " \n\t", "one", "ONE", "one two", "a b c d e", "A b c d e", "\x1f\x1e a b c d", "the " * 200, "the " * 90]
    for words in base:
        out.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = word()
            out.append(rng.choice(["", "x y "]) + "\n".join(copy).title())
    passage = " ".join(word() for _ in range(50))
    return out + [f"{word()} {passage} {word()}" for _ in range(8)] + ["long " + " ".join(word() for _ in range(30_000))]


def shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_components(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    kept = near_duplicates.drop_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert kept.columns == documents(spark, texts).columns


def test_rows_near_keeps_every_listed_id_and_few_others(spark):
    rows = spark.range(-3000, 3000).withColumnRenamed("id", "doc_id")
    listed = spark.range(-3000, 3000, 7)
    kept = {r.doc_id for r in rows_near(rows, "doc_id", listed).collect()}
    assert kept >= set(range(-3000, 3000, 7)) and len(kept) < 1000
    assert rows_near(rows, "doc_id", listed.where("id > 5000")).isEmpty()


def test_near_duplicates_of_no_documents_or_no_partners(spark):
    assert near_duplicates.near_duplicate_components(documents(spark, [])).isEmpty()
    alone = near_duplicates.near_duplicate_components(documents(spark, ["a b c d e f", None, "g h i j k l"]))
    assert all(r.kept for r in alone.collect())


def test_copies_in_a_crowd_with_one_template_are_found(spark):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(10 ** 9)}"
    template = [word() for _ in range(91)]
    crowd = [template + [word() for _ in range(9)] for _ in range(2000)]
    copies = [[word(), *t[1:]] for t in crowd[:200]]
    order = rng.sample(range(2200), 2200)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in zip(order, crowd + copies)], "doc_id long, text string")
    group = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert all(group[order[k]] == group[order[2000 + k]] for k in range(200))
    assert len(set(group.values())) == 2000


def test_sketches_rule_out_different_sets_only(spark):
    rng = np.random.default_rng(3)
    rows = []
    for size in [1, 2, 7, 40, 150, 900, 20_000]:
        for changed in [0, 0.02, 0.08, 0.09, 0.3, 1]:
            x = np.unique(mix(rng.integers(0, 1 << 62, size).astype(np.uint64)))
            y = np.unique(np.concatenate([x[int(changed * size):], mix(rng.integers(0, 1 << 62, int(changed * size)).astype(np.uint64))]))
            share = len(np.intersect1d(x, y)) / len(np.union1d(x, y))
            rows.append((share, *((len(s), near_duplicates.parities(s).tolist()) for s in (x, y))))
    sets = spark.createDataFrame(rows, "share double, " + ", ".join(f"{c} struct<size: long, sketch: array<long>>" for c in "xy"))
    got = sets.select("share", "x.size", near_duplicates.can_be_similar(F.col("x"), F.col("y"), 85).alias("can")).collect()
    assert all(r.can for r in got if r.share >= 0.85)
    assert not any(r.can for r in got if r.share < 0.6 and 7 <= r.size <= 150)


def test_repeated_passages_equal_counting_all_windows(spark, texts):
    words, n = [WORD.findall(t or "") for t in texts], 35
    seen = {}
    for w in words:
        for i in range(len(w) - n + 1):
            seen[tuple(w[i:i + n])] = seen.get(tuple(w[i:i + n]), 0) + 1
    got = {r.doc_id: r for r in repeated_text.remove_repeated_text(documents(spark, texts)).collect()}
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - n + 1) if seen[tuple(w[k:k + n])] > 1 for j in range(k, k + n)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_text == " ".join(x for j, x in enumerate(w) if j not in gone)


def hashed(texts):
    (_, _, data, offsets), = text_slices(pa.array(texts), 1 << 30)
    return word_hashes(data, offsets)


def test_windows_whose_short_hashes_clash_stay(spark):
    n, size = 35, 300_000
    for k in range(20):
        first_words, passage = hashed([f"a{i}" for i in range(size)])[0], hashed([f"p{k}x{i}" for i in range(n - 1)])[0]
        words = np.concatenate([first_words[:, None], np.tile(passage, (size, 1))], axis=1).ravel()
        short = span_hashes(words, np.arange(0, len(words), n), np.arange(n, len(words) + 1, n)) >> np.uint64(32)
        order = np.argsort(short, kind="stable")
        for i in np.flatnonzero(short[order][1:] == short[order][:-1]):
            pair = [" ".join([f"a{j}", *(f"p{k}x{i}" for i in range(n - 1))]) for j in order[i:i + 2]]
            found, first, *_ = hashed(pair)
            *_, around = repeated_text.file_windows(found, first, n)
            if around[0] == around[1]:
                got = repeated_text.remove_repeated_text(documents(spark, pair)).collect()
                assert [r.n_removed for r in got] == [0, 0]
                return
    raise AssertionError("no clash found")


@pytest.mark.parametrize("letters", [1, 2, 4, 500])
def test_equal_windows_are_filed_alike(letters):
    rng = np.random.default_rng(letters)
    texts = [np.repeat(rng.integers(0, letters, 60), rng.integers(1, 6, 60)) for _ in range(20)]
    texts += [np.concatenate([rng.integers(0, letters, k), texts[k][5:70], rng.integers(0, letters, 3)]) for k in range(10)]
    first = np.cumsum([0] + [len(t) for t in texts])
    words = np.concatenate(texts)
    begin, count, distance, around = repeated_text.file_windows(mix(words.astype(np.uint64) + np.uint64(1)), first, 35)
    filed = {}
    for b, c, d, a in zip(begin, count, distance, around):
        for k in range(c):
            filed.setdefault(tuple(words[b + k:b + k + 35]), set()).add((a, d - k))
    assert sum(count) == sum(max(0, len(t) - 34) for t in texts)
    assert all(len(places) == 1 for places in filed.values())


def test_benchmark_text_is_found_word_by_word(spark):
    item = "Alpha beta, gamma delta épsilon zeta eta theta iota kappa lambda mu"
    benchmark = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, "!!"), (None, "no id")], "item_id long, text string")
    docs = documents(spark, [None, "", "nothing here", f"x {item.upper().replace('É', 'é')} y", "a SHORT, item. short item",
                             "alpha beta gamma delta épsilon zeta eta theta iota", "beta gamma delta épsilon zeta eta theta iota kappa lambda"])
    found = {r.doc_id: (r.hit_words, r.hit_items) for r in decontaminate.find_benchmark_text(docs, benchmark).collect()}
    assert found == {0: ([], []), 1: ([], []), 2: ([], []), 3: (list(range(2, 14)), ["1"]), 4: ([2, 3, 4, 5], ["2"]),
                     5: ([], []), 6: (list(range(1, 11)), ["1"])}
    clean = decontaminate.remove_contaminated(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {0, 1, 2, 5} and clean.columns == docs.columns
    with pytest.raises(ValueError):
        decontaminate.find_benchmark_text(docs, benchmark, max_windows=1)


def test_plans_hold_the_benchmark_once(spark):
    benchmark = spark.createDataFrame([("a", "zebra " * 3)], "item_id string, text string")
    plan = decontaminate.remove_contaminated(documents(spark, ["a zebra", "b"]), benchmark)._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("zebra zebra zebra\t") == 1


def test_empty_tables(spark):
    none, benchmark = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert repeated_text.remove_repeated_text(none).count() == 0
    assert decontaminate.remove_contaminated(documents(spark, ["a"]), benchmark).count() == 1
