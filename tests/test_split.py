from pyspark.sql import functions as F

from ticketry.operators import split


def test_split_is_exact_and_partition_independent(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("row_id"),
                                     F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 < 9, "mid")
                                     .otherwise("small").alias("label"))
    a = {r["row_id"]: r["is_test"] for r in split.stratified_split(df.repartition(1), "label").collect()}
    b = {r["row_id"]: r["is_test"] for r in split.stratified_split(df.repartition(13), "label").collect()}
    assert a == b and len(a) == 5000
    assert sum(a.values()) == 1000
    per = split.stratified_split(df, "label").groupBy("label").agg(
        F.sum(F.col("is_test").cast("int")).alias("t"), F.count("*").alias("n")).collect()
    for r in per:
        assert abs(r["t"] - 0.2 * r["n"]) < 1


def test_folds_are_balanced(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("row_id"), (F.col("id") % 3).cast("string").alias("label"))
    folds = split.stratified_folds(df, "label").groupBy("label", "fold").count().collect()
    by_label = {}
    for r in folds:
        by_label.setdefault(r["label"], []).append(r["count"])
    for sizes in by_label.values():
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1


def test_singletons_train_and_small_groups_are_train_only(spark):
    rows = [(i, "g1", "a") for i in range(10)] + [(10 + i, "g1", "b") for i in range(10)] + [(30, "g1", "c")]
    rows += [(40 + i, "g2", "a") for i in range(4)] + [(50 + i, "g2", "b") for i in range(5)]
    df = spark.createDataFrame(rows, "row_id long, category string, subcategory string")
    out = {r["row_id"]: r for r in split.split_with_singletons(df).collect()}
    assert not out[30]["is_test"]
    assert not out[30]["train_only"]
    assert all(out[i]["train_only"] and not out[i]["is_test"] for i in range(40, 55) if i in out)
    assert sum(out[i]["is_test"] for i in range(20)) == 4


def test_groups_with_the_same_ids_are_split_apart(spark):
    rows = spark.range(3000).select(F.col("id").alias("row_id"), F.lit("x").alias("label"))
    both = rows.withColumn("g", F.lit("a")).unionByName(rows.withColumn("g", F.lit("b")))
    halves = split.assign_split(both, "label", groups=["g"], prefix=1)
    assert halves.count() == 6000
    assert [r["count"] for r in halves.where("is_test").groupBy("g").count().collect()] == [600, 600]
