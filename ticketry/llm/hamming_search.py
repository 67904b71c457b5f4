"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, and an index leads from each segment's value to the codes that have it.
If two codes differ in few bits, they differ in even fewer within one of the segments. A search
therefore looks up segment values at distance 0, then 1, 2 and so on, verifies what it finds with
all bits, and ends as soon as no code still unseen can be nearer than the k-th one found: after
radius r in all m segments, everything within m(r + 1) - 1 bits has been seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketry.session import materialize

BITS = 64


def sign_code(vector: Column) -> Column:
    """A 64-bit code of a vector's first 64 components: a bit is 1 where the component is positive."""
    bits = F.transform(F.slice(vector, 1, BITS), lambda x: F.when(x > 0, "1").otherwise("0"))
    text = F.rpad(F.array_join(bits, ""), BITS, "0")
    high, low = (F.conv(F.substring(text, at, 32), 2, 10).cast("long") for at in (1, 33))
    return F.shiftleft(high, 32).bitwiseOR(low)


def _segments(code: Column, segments: int) -> Column:
    size = BITS // segments
    return F.array(*[F.shiftrightunsigned(code, n * size).bitwiseAND(F.lit((1 << size) - 1)) for n in range(segments)])


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10, segments: int = 4) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each query: query_id, neighbour_id, distance and rank.

    Both tables have ``id`` and ``code`` (64 bits in a long). Equal distances are ordered by id. A query
    never finds its own id. Rows with a null id or code are left out; ids are taken to be unique and of
    repeated ones each counts. With fewer than ``k`` other rows, all are returned. ``segments`` divides
    64; segment values should be about as many as the codes, so larger tables take fewer segments.
    """
    if BITS % segments:
        raise ValueError("segments must divide 64")
    spark = codes.sparkSession
    # Of equal codes only the first k + 1 ids can be among the nearest k others.
    within = Window.partitionBy("code").orderBy("id")
    members = codes.select("id", "code").dropna().withColumn("n", F.row_number().over(within)).where(F.col("n") <= k + 1)
    classes = members.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    index = materialize(classes.select("code", "ids", F.posexplode(_segments(F.col("code"), segments)).alias("segment", "value")), spark, "code_index")
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).dropna().distinct()
    probes = materialize(asked.select("*", F.posexplode(_segments(F.col("query"), segments)).alias("segment", "value"), F.lit(-1).alias("flipped")), spark, "probes")
    best = spark.createDataFrame([], "query_id long, neighbour_id long, distance int")
    size = BITS // segments
    for radius in range(size + 1):
        if radius:
            # Each value at this distance arises once: bits are flipped in ascending order.
            bit = F.explode(F.sequence(F.col("flipped") + 1, F.lit(size - 1))).alias("bit")
            probes = probes.where(F.col("flipped") < size - 1).select("query_id", "query", "segment", "value", bit).select(
                "query_id", "query", "segment", F.expr("value ^ shiftleft(1L, bit)").alias("value"), F.col("bit").alias("flipped"))
        distance = F.bit_count(F.col("code").bitwiseXOR(F.col("query")))
        found = probes.join(index, ["segment", "value"]).select("query_id", "ids", distance.alias("distance")).select(
            "query_id", F.explode("ids").alias("neighbour_id"), "distance").where("neighbour_id <> query_id")
        ranked = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
        # A code can be found by several segments.
        best = materialize(best.unionByName(found).distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).drop("rank"), spark, "nearest")
        covered = segments * (radius + 1) - 1
        done = best.groupBy("query_id").agg(F.count("*").alias("n"), F.max("distance").alias("last")).where((F.col("n") == k) & (F.col("last") <= covered))
        probes = materialize(probes.join(done, "query_id", "left_anti"), spark, "probes")
        if probes.isEmpty():
            break
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id")))
