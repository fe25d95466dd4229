"""Whitened vectors, source mixes and filter orders against brute force, on made-up rows."""

from itertools import permutations

import numpy as np
import pytest

from clinlake.llm import filter_audit, mixing, whitening


def test_whitened_components_match_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2500, 5)).astype(np.float32) @ np.diag([3, 1, 2, 0.5, 0]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(0, x[0].tolist(), "again")]
    odd = [(9001, None, "x"), (9002, [], "x"), (9003, [1.0, None, 0.0, 0.0, 0.0], "x"), (9004, [float("nan")] * 5, "x"),
           (9005, [float("inf")] * 5, "x"), (9006, [1.0, 2.0], "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string").repartition(5)
    got = whitening.whiten(vectors).toPandas()
    grid = np.floor(1024 * np.vstack([x, x[:1]]).astype(float)).astype(int) + 100_000
    n, sums = len(grid), grid.sum(0)
    variance, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    assert len(got) == 4 * n and set(got.n) == {n} and set(got.component) == {1, 2, 3, 4} and got.identity_error.max() < 1e-9
    for k in range(1, 5):
        part = got[got.component == k].drop_duplicates("vec_id").set_index("vec_id").sort_index()
        want = (grid[:-1] - sums / n) @ axes[:, -k] / np.sqrt(variance[-k])
        assert np.abs(np.abs(part.whitened) - np.abs(want)).max() < 1e-9
        assert (part.deviation == ((n * grid[:-1] - sums) ** 2).sum(1)).all()
        assert part.explained.iloc[0] == pytest.approx(variance[-k] / variance.sum())


def test_nothing_to_whiten(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    for none in (vectors, vectors.where("vec_id = 3"), vectors.where("false")):
        out = whitening.whiten(none)
        assert out.count() == 0 and "identity_error" in out.columns


def shared_out(sizes: dict, most: int = 3) -> dict:
    """Hand out all words by weight and move the excess on until there is none."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight, full = {s: 1 + i % 3 for i, s in enumerate(names)}, set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full) or 1
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        new = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not new:
            return target
        full |= new


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 100)
    docs = [(i, {1: "b", 2: "é", 3: None}.get(i % 40, "a"), 1 + i * 37 % 90, "x") for i in range(3000)]
    docs += [(5000, "tiny", 7, "x"), (5001, "void", 0, "x"), (5002, "b", 0, "x"), (5003, "b", 4000, "x")]
    frame = spark.createDataFrame(docs, "doc_id long, source string, size long, target string")
    rows = {r.doc_id: r for r in mixing.mix_sources(frame).collect()}
    assert len(rows) == len(docs)
    sizes = {s: sum(d[2] for d in docs if d[1] == s) for s in {d[1] for d in docs}}
    target = shared_out(sizes)
    for source in sizes:
        own = [rows[d[0]] for d in docs if d[1] == source]
        assert {round(r.target, 6) for r in own} == {round(target[source], 6)} and {r.source_size for r in own} == {sizes[source]}
        assert abs(sum(r.taken for r in own) - target[source]) <= max(5, 0.01 * target[source])
        assert all(r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0) for r in own)
        passes = [r.taken // r.size for r in own if r.size]
        assert max(passes, default=0) - min(passes, default=0) <= 1
    assert {r.doc_id: r for r in mixing.mix_sources(frame.repartition(7)).collect()} == rows
    assert mixing.mix_sources(frame.where("false")).count() == 0 and mixing.mix_sources(frame.where("size = 0")).count() == 2


def test_better_documents_are_likelier(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 4 = 0, 'a', 'b') AS source", "10L AS size", "IF(id % 8 < 4, 4.0, 1.0) AS worth")
    taken = mixing.mix_sources(docs, docs["worth"], weights=(1, 1)).join(docs.select("doc_id", "source", "worth"), "doc_id").where("source = 'b'")
    good, poor = [taken.where(f"worth = {w}").selectExpr("avg(taken)").first()[0] for w in (4.0, 1.0)]
    # Two thirds of the source are drawn: 1 - q**4 and 1 - q of the two halves add up to 4/3.
    assert good == pytest.approx(9.2, abs=0.3) and poor == pytest.approx(4.1, abs=0.5)


def test_tries_find_copies_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARE", 5)
    head = "the same long beginning of many texts " * 20
    texts = [None, "", "a", "ab", "abc", "b", "é", "é" * 17, *[head + str(i % 30) for i in range(90)], *["hot"] * 200, head, head[:16], head[:64], head[:100]]
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts * 2)] + [(2000, "single", "x"), (2000, "single", "x"), (None, "a", "x"), (None, "only", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copied string").repartition(6)
    got = sorted((r.doc_id or 0, r.copied) for r in filter_audit.mark_copied_texts(docs).collect())
    least = {}
    for i, t, _ in rows:
        least[t or ""] = min(least.get(t or "", 10 ** 9), 10 ** 9 if i is None else i)
    assert got == sorted((i or 0, (10 ** 9 if i is None else i) > least[t or ""]) for i, t, _ in rows)
    assert filter_audit.mark_copied_texts(docs.where("false")).count() == 0


def test_filter_conditions(spark):
    plenty = [f"w{i}" for i in range(100)]
    texts = {" ".join(plenty): "", " ".join(plenty[:99]): "A", " ".join(plenty[:80] + ["w1"] * 20): "", " ".join(plenty[:79] + ["w1"] * 21): "B",
             "": "A", "A" + "b" * 9: "A", "AB" + "\U0001f600" * 8: "AC", "5 % of it": "AD", "a|b": "AD", "W1 w1": "AC", "w1\xa0w1 w1\tw1 \n w1": "AB"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = docs.select("text", *[c.alias(k) for k, c in filter_audit.text_filters(docs["text"]).items()]).collect()
    assert {r.text: "".join(k for k in "ABCD" if r[k]) for r in found} == texts


def test_every_order_of_filters(spark):
    fails = ["", "", "A", "AB", "ABC", "C", "BC", "B", "AB"]
    rows = [("p" if i % 2 else "", list(f), i % 3 == 0 if i % 4 else None, i == 3) for i, f in enumerate(fails)]
    got = filter_audit.audit_orders(spark.createDataFrame(rows, "part string, fails array<string>, good boolean, toxic boolean"), "ABC").collect()
    assert len(got) == 2 * 6 * 3
    removed = {}
    for r in got:
        before, name = set(r.filter_order[:r.step - 1]), r.filter_order[r.step - 1]
        mine = [(set(f), good, toxic) for part, f, good, toxic in rows if part == r.part]
        here = [x for x in mine if name in x[0] and not x[0] & before]
        assert (r.kept, r.removed) == (sum(not f & (before | {name}) for f, *_ in mine), len(here))
        assert (r.redundant, r.unique_fails) == (sum(name in f and bool(f & before) for f, *_ in mine), sum(f == {name} for f, *_ in mine))
        assert (r.good_lost, r.toxic_lost) == (sum(bool(x[1]) for x in here), sum(bool(x[2]) for x in here))
        removed[r.part, name] = removed.get((r.part, name), 0) + r.removed
    assert all(r.shapley == removed[r.part, r.filter_order[r.step - 1]] for r in got)
    assert {r.filter_order for r in got} == {"".join(p) for p in permutations("ABC")}
