"""Collapsed chat logs and the whole corpus pipeline, on made-up turns and texts."""

import os

import corpus_pipeline
from clinlake.llm import chat, near_duplicates


def test_only_maximal_conversations_are_rendered(spark):
    talk = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye"), ("assistant", None)]
    rows = [(conv, n, *turn) for conv, length in ((1, 2), (2, 4), (3, 4), (4, 1)) for n, turn in enumerate(talk[:length])]
    rows += [(5, 7, "user", "Hi"), (5, 8, "user", "<|end|> other"), (5, 8, "user", "<|end|> other"), (6, None, None, None)]
    rows += [(7, n, "user", "again") for n in range(150)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string")
    kept = {r.conv_id: (r.n_turns, r.copies) for r in chat.maximal_conversations(turns).collect()}
    assert kept == {2: (4, 2), 5: (2, 1), 6: (1, 1), 7: (150, 1)}
    chats = {(r.conv_id, r.part): r.chat for r in chat.render_conversations(turns).collect()}
    assert chats[2, 0] == ("<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nBye<|end|>\n<|assistant|>\n<|end|>\n")
    assert chats[5, 0] == "<|user|>\nHi<|end|>\n<|user|>\n< |end|> other<|end|>\n" and chats[6, -1] == "<|unknown|>\n<|end|>\n"
    assert [chats[7, k].count("again") for k in range(3)] == [64, 64, 22]
    assert chat.render_conversations(turns.where("false")).count() == 0


def test_pipeline_keeps_one_clean_copy(spark, scratch_dir):
    words = [f"wörd{i} and" for i in range(400)]
    good = [" ".join(words[k:k + 40]) for k in range(0, 320, 8)]
    texts = [*good, good[0] + " more", " ".join(["SPAM!!"] * 40), None, words[1] + " token=0123456789abcdef0123 " + " ".join(words[390:]),
             "leak " + " ".join(words[358:378]), *[f"BUY!! NOW!! {k} ### ###" for k in range(30)]]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labels = [(i, int("!!" not in (t or "!!")), 0) for i, t in enumerate(texts) if t]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([(1, " ".join(words[360:375]))], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality_classifier", "near_duplicates", "benchmark_decontamination", "secret_scan", "byte_bpe"]
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(range(40)) | {43} <= set(kept) and not set(kept) & {40, 41, 44, *range(45, 75)}
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in kept.values())


def test_pipeline_drops_copies_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(104)]
    copy = words[:94] + [f"x{i}" for i in range(10)]  # 90 of 110 shingles in common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()] == [1]
    assert near_duplicates.collections_for(85) == 12 and near_duplicates.collections_for(80) == 16
