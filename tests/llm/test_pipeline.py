"""The whole pipeline on a small folder of made-up documents."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(8)
    text = [" ".join("".join(draw.choices(["an", "the", "ti", "on", "er"], k=3)) for _ in range(150)) for _ in range(40)]
    item = " ".join(text[0].split()[:30])
    rows = [(i, t, "en", "made up", len(t)) for i, t in enumerate(text)]
    rows += [(50, text[1], "en", "made up", 1), (51, "too short", "en", "made up", 1), (52, text[2].upper(), "en", "made up", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in out) == list(range(1, 40))  # 0 holds the item, 50 and 52 are copies, 51 is short
    assert all(r.token_ids for r in out)


def test_filtering_stages_keep_foreign_columns_and_judge_rows_without_ids(spark, tmp_path):
    draw = random.Random(9)
    text = [" ".join("".join(draw.choices(["an", "the", "ti", "on", "er"], k=3)) for _ in range(150)) for _ in range(30)]
    rows = [(None if i < 4 else i, t, "en", f"kept {i}", i, f"lines {i}") for i, t in enumerate(text)]
    rows += [(None, None, None, "", 0, ""), (60, "", "en", "", 0, ""), (None, text[5], "en", "", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, _row long, `n.lines` string")
    spark.createDataFrame([(0, " ".join(text[2].split()[:40])), (1, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        out = stage(spark, out, str(tmp_path))
        assert out.columns == docs.columns
    assert sorted(out.collect(), key=lambda r: r[4]) == [r for i, r in enumerate(rows[:30]) if i != 2]
