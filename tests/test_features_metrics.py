import math

import pytest
from pyspark.sql import functions as F

from ticketry.operators import evaluate, features, profile


def test_tfidf_worked_example(spark):
    rows = spark.createDataFrame([(1, "aa aa bb"), (2, "aa x cc")], "row_id long, text string")
    counts = features.term_counts(rows, F.col("text")).withColumn("field", F.lit("text"))
    vocab = features.fit_vocabulary(counts, rows.select("row_id"), 100)
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert idf["aa"] == pytest.approx(1.0)
    assert idf["aa cc"] == pytest.approx(1 + math.log(1.5))
    vals = {(r["row_id"], r["term"]): r["value"] for r in features.tfidf(counts, vocab).collect()}
    assert vals[(1, "aa")] == pytest.approx(0.5710, abs=1e-4)
    assert vals[(1, "bb")] == pytest.approx(0.4740, abs=1e-4)
    assert vals[(1, "aa aa")] == pytest.approx(0.4740, abs=1e-4)
    assert vals[(2, "aa")] == pytest.approx(0.4494, abs=1e-4)
    assert vals[(2, "aa cc")] == pytest.approx(0.6317, abs=1e-4)


def test_vocabulary_cap_and_training_rows_only(spark):
    rows = spark.createDataFrame([(1, "bb bb cc"), (2, "aa bb"), (3, "zz zz zz")], "row_id long, text string")
    counts = features.term_counts(rows, F.col("text")).withColumn("field", F.lit("text"))
    train = rows.where("row_id < 3").select("row_id")
    vocab = features.fit_vocabulary(counts.join(train, "row_id"), train, 2).collect()
    # bb has the highest count; among terms with count 1 the smaller term wins the last slot
    assert sorted(r["term"] for r in vocab) == ["aa", "bb"]
    assert [r["term_index"] for r in sorted(vocab, key=lambda r: r["term"])] == [0, 1]
    assert all("zz" not in r["term"] for r in vocab)


def test_metrics_worked_example(spark):
    pairs = spark.createDataFrame([("a", "a"), ("a", "c"), ("b", "b"), ("b", "b")], "truth string, pred string")
    m = evaluate.metrics(pairs).collect()[0]
    assert m["accuracy"] == pytest.approx(0.75)
    assert m["macro_f1"] == pytest.approx(0.5556, abs=1e-4)
    assert m["weighted_f1"] == pytest.approx(0.8333, abs=1e-4)
    report = {r["label"]: r for r in evaluate.classification_report(pairs).collect()}
    assert report["c"]["f1"] == 0 and report["c"]["support"] == 0
    assert report["macro avg"]["support"] == 4


def test_cramers_v_cases(spark):
    diag = spark.createDataFrame([(x, x) for x in "abc" for _ in range(5)], "service string, category string")
    assert profile.cramers_v(diag).collect()[0]["v"] == pytest.approx(1.0)
    two = spark.createDataFrame([("a", "x")] * 10 + [("b", "y")] * 10, "service string, category string")
    assert profile.cramers_v(two).collect()[0]["v"] == pytest.approx(0.9)
    const = spark.createDataFrame([("a", "x"), ("a", "y")], "service string, category string")
    assert profile.cramers_v(const).collect()[0]["v"] is None


def test_calibration_bins(spark):
    rows = spark.createDataFrame([(0.6, True, False), (1.0, True, False), (0.39999, False, True)],
                                 "confidence double, correct boolean, abstained boolean")
    bins = {r["bin_order"]: r["n"] for r in evaluate.calibration_table(rows).collect()}
    assert bins == {3: 1, 5: 1}


def test_matrices_have_a_row_for_every_ticket(spark):
    rows = spark.createDataFrame([(n, "A", "S", None if n % 2 else "Anna", "" if n % 3 else "printer broken") for n in range(9)],
                                 "row_id long, category string, service string, sender string, text string")
    made = features.combined_features(rows, F.col("row_id") < 6)
    assert features.uneven_matrices(rows, made).count() == 0
    more = rows.unionByName(rows.limit(1))
    assert [(r["input_rows"], r["matrix_rows"]) for r in features.uneven_matrices(more, made).collect()] == [(10, 9)]
