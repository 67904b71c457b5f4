"""Mix a corpus to target shares of sources, languages and topics.

Iterative proportional fitting: the tokens of each combination of source, language and topic get a
weight, and the weights are scaled to the target share of each source, then of each language, then of
each topic, again and again, until all shares hold at once. Documents are then kept with a
probability in proportion to the weight of their combination.

No document can be kept more than once. The weights are therefore held below a bound, at which a
combination is kept whole, while the others make up for it. Rare values with large targets can make the
sample smaller than asked for, but do not miss their share.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketry.session import materialize

#: Strings that mark a topic; a text has the first topic of which it contains one.
TOPICS: dict[str, tuple[str, ...]] = {
    "licensing": ("licensed under", "License", "Copyright"),
    "tables": (" | ",),
    "markup": ("</", "&&", "$$", "%%"),
}


def topic_of(text: Column, topics: Mapping[str, tuple[str, ...]] = TOPICS, other: str = "prose") -> Column:
    found = F.lit(other)
    for topic, marks in reversed(topics.items()):
        contains = [F.contains(text, F.lit(mark)) for mark in marks]
        found = F.when(F.coalesce(F.greatest(*contains, F.lit(False)), F.lit(False)), topic).otherwise(found)
    return found


def damped_shares(cells: DataFrame, column: str, power: float = 0.7) -> DataFrame:
    """Target shares in proportion to a power of each value's tokens: small values gain, large ones lose."""
    sizes = cells.groupBy(column).agg(F.pow(F.sum("tokens"), power).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0]
    return sizes.select(column, (F.col("size") / F.lit(total)).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], rounds: int = 30, tolerance: float = 1e-3, kept_share: float = 0.0) -> DataFrame:
    """``cells`` (with ``tokens``) and the ``weight`` by which their tokens meet all target shares.

    ``targets`` maps each column to a table of its values and their ``share``. Values without a target
    get weight 0. Ends when no share is off by more than
    ``tolerance`` of itself, or after ``rounds`` rounds; shares that exclude each other are met as nearly as then found.
    With a ``kept_share``, weights stay so low that this share of all tokens can be drawn in proportion to them, or
    as much as the targets allow: the bound rises from round to round while they are not met.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    bound = max(1 / kept_share, _highest_need(cells, targets, total)) if kept_share else float("inf")
    fitted = cells.withColumn("weight", F.lit(1.0))
    for done in range(rounds):
        fitted = fitted.withColumn("off", F.lit(0.0))
        for column, target in targets.items():
            sums = fitted.groupBy(column).agg(F.sum(F.col("weight") * F.col("tokens")).alias("mass")).where("mass > 0")
            factors = sums.join(target, column).select(column, (F.col("share") * F.lit(total) / F.col("mass")).alias("factor"))
            factor = F.coalesce("factor", F.lit(0.0))
            fitted = fitted.join(factors, column, "left").withColumns(
                {"weight": F.least(F.col("weight") * factor, F.lit(bound)), "off": F.greatest("off", F.abs(factor - 1))}).drop("factor")
        fitted = materialize(fitted, cells.sparkSession, "raked")
        worst = fitted.where("weight > 0").agg(F.max("off")).first()[0]
        if worst is None or worst <= tolerance:
            break
        bound *= 1 + 0.005 * done
    return fitted.drop("off")


def _highest_need(cells: DataFrame, targets: Mapping[str, DataFrame], total: int | None) -> float:
    """The highest mean weight that any single value needs for its target share."""
    needs = [cells.groupBy(column).agg(F.sum("tokens").alias("own")).join(target, column)
             .agg(F.max(F.col("share") * F.lit(total) / F.col("own"))).first()[0] for column, target in targets.items()]
    return max((need for need in needs if need is not None), default=0.0)


def sampling_rate(weights: DataFrame, kept_share: float) -> float:
    """Factor that turns weights into probabilities which keep ``kept_share`` of all tokens, or less if one would exceed 1."""
    found = weights.agg(F.sum("tokens").alias("all"), F.sum(F.col("tokens") * F.col("weight")).alias("mass"), F.max("weight").alias("highest")).first()
    return min(kept_share * found["all"] / found["mass"], 1 / found["highest"]) if found["mass"] else 1.0


def mix(docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, kept_share: float = 0.5, seed: int = 7) -> DataFrame:
    """``docs`` with topic, n_tokens, ``probability`` and ``sampled``.

    Tokens are white-space separated words. Without ``targets`` the shares are damped (see
    ``damped_shares``) for source, language and topic. Probabilities are in proportion to the weights and
    keep about ``kept_share`` of all tokens, or less where a target share needs more of its value than there is. ``sampled`` depends
    on doc_id and ``seed`` only: a rerun draws the same documents, and repeated doc_ids share their fate.
    Null sources and languages are values of their own (empty). Null texts have no tokens and take the
    probability of their combination, 1 if it has no tokens at all. Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    marked = docs.withColumns({"topic": topic_of(F.col("text")), "n_tokens": F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")})
    keys = {"_source": F.coalesce("source", F.lit("")), "_lang": F.coalesce("lang", F.lit("")), "_topic": F.col("topic")}
    cells = materialize(marked.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), spark, "cells")
    if targets is None:
        targets = {key: materialize(damped_shares(cells, key), spark, "shares") for key in keys}
    else:
        targets = {f"_{column}": shares.withColumnRenamed(column, f"_{column}") for column, shares in targets.items()}
    weights = rake(cells, targets, kept_share=kept_share)
    rate = sampling_rate(weights, kept_share)
    chances = materialize(weights.select(*keys, F.least(F.lit(1.0), F.col("weight") * rate).alias("_chance")), spark, "chances")
    # The upper 52 bits of the hash as a number from 0 up to 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 12) / F.lit(float(1 << 52))
    mixed = marked.withColumns(keys).join(chances, list(keys), "left")
    return mixed.withColumn("probability", F.coalesce("_chance", F.lit(1.0))).withColumn("sampled", draw < F.col("probability")).drop(*keys, "_chance")
