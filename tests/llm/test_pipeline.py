"""The filtering stages of the corpus pipeline on small made-up rows."""

import random

import corpus_pipeline


def test_filters_keep_whole_rows_and_clashing_columns(spark, no_docs, tmp_path):
    draw = random.Random(1)
    prose = " ".join("".join(draw.choices(["th", "an", "er", "ing", "ou", "st", "re"], k=draw.randint(1, 4))) for _ in range(300))
    rows = [(1, prose, "en", "web", 5, 0.9), (1, prose, "en", "web", 5, 0.9), (None, prose, None, None, None, None), (3, "too short", "en", "web", 1, 0.1), (4, None, "en", "web", 1, 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _doc int, _toxicity double")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and clean.count() == len(rows)
    good = corpus_pipeline.drop_low_quality(spark, clean, str(tmp_path))
    assert good.columns == docs.columns
    assert sorted(map(repr, map(tuple, good.collect()))) == sorted(map(repr, rows[:3]))
    assert corpus_pipeline.drop_low_quality(spark, no_docs, str(tmp_path)).count() == 0
