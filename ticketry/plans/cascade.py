"""The stored cascade: service and category from global models, then a routed subcategory.

Texts are cleaned and cut into words once. The words stay with their ticket, as arrays, and all three
stages read them there, so scoring needs no shuffle beyond the one that spreads the tickets over all tasks. Only a
stage whose model is too large for a task is scored by joins instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketry import config
from ticketry.functions.text import terms
from ticketry.operators.features import field_columns
from ticketry.operators.linear import probability_of, score_rows, stage_models, term_values, top_probability
from ticketry.operators.scoring import stage_scorer, term_column, with_terms
from ticketry.session import broadcast_if_small, materialize
from ticketry.sources.models import ModelSet

TERM_COLUMNS = tuple(map(term_column, config.FIELDS))


def row_partitions(spark) -> int:
    """Partition count of the exchange that spreads tickets before their texts are cleaned."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ticket_terms(tickets: DataFrame, keep: tuple[str, ...] = (), org_address: str = config.ORG_ADDRESS,
                 id_col: str = "row_id", combined: bool = False) -> DataFrame:
    """(id, keep..., words of each field): what all stages need of a ticket.

    ``combined`` adds ``text_terms``, the words of the cleaned subject and symptom as one text. Tickets are dealt
    out by id before cleaning, as an export may have few splits.
    """
    spread = tickets.select(id_col, F.struct(*dict.fromkeys([*keep, id_col])).alias("__kept"), *config.FIELDS).repartition(
        row_partitions(tickets.sparkSession), id_col)
    # A generator's output has names that scoring functions can take; lambdas, which cleaning uses, cannot be their arguments.
    kept = [F.col(f"__kept.{c}").alias(f"__kept_{c}") for c in keep]
    cleaned = spread.select(id_col, *kept, *config.FIELDS).select(id_col, *[f"__kept_{c}" for c in keep], F.inline(F.array(F.struct(*[text.alias(field) for field, text in field_columns(org_address).items()]))))
    fields = {field: F.col(field) for field in config.FIELDS}
    if combined:
        fields["text"] = F.trim(F.concat_ws(" ", "subject", "symptom"))
    return with_terms(cleaned, fields).select(id_col, *[F.col(f"__kept_{c}").alias(c) for c in keep], *map(term_column, fields))


def score_stage(tickets: DataFrame, models: ModelSet, stage: str, group: Column, out: str = "score",
                calibrated: bool = True, detail: bool = False, id_col: str = "row_id") -> DataFrame:
    """Add ``out``: the score of each ticket (see ``ticket_terms``) by the stage's model of its ``group``.

    A score has has_model, the label of the highest margin (ties to the smaller label) with its margin and
    calibrated probability (``confidence``, 0 if the calibration folds lack the label), and the label of the
    highest probability. ``detail`` adds margins and probabilities of all labels; without ``calibrated`` the
    probabilities are left out.
    """
    scorer = stage_scorer(models, stage, calibrated, detail)
    if scorer is not None:
        return tickets.withColumn(out, scorer(group))
    own = stage_models(models, stage)
    # Written first: the joins read the tickets twice, and cleaning their texts is what costs most.
    tickets = materialize(tickets, tickets.sparkSession, "ticket-terms")
    rows = tickets.select(id_col, group.alias("model_group"), *TERM_COLUMNS)
    keys = (id_col, "model_group", "field", "term")
    counts = reduce(DataFrame.unionByName, [rows.select(id_col, "model_group", F.lit(field).alias("field"), F.explode(terms(F.col(term_column(field)))).alias("term"))
                                            for field in config.FIELDS]).groupBy(*keys).count()
    scored = score_rows(rows.select(id_col, "model_group"), term_values(counts, own.vocabulary, id_col), own, id_col)
    top = top_probability(F.col("probabilities"))
    score = F.struct("has_model", "label", "margin", probability_of(F.col("probabilities"), F.col("label")).alias("confidence"),
                     top["label"].alias("top_label"), top["probability"].alias("top_probability"), "margins", "probabilities")
    return tickets.join(scored.select(id_col, score.alias(out)), id_col)


def route_by_category(tickets: DataFrame, models: ModelSet, stage: str = config.STAGE_SUBCATEGORY,
                      category_col: str = "category", id_col: str = "row_id", decimals: int = 4) -> DataFrame:
    """Route tickets by ``category_col`` to the flat rule, the category's model, or abstention.

    Adds subcategory, sub_confidence (null for flat rows), abstained and is_flat.
    """
    index = models.stage(stage).groups.select(F.col("model_group").alias("__route"), F.col("status").alias("__status"))
    routed = tickets.withColumn("__route", F.col(category_col)).join(broadcast_if_small(index), "__route", "left")
    scored = score_stage(routed, models, stage, F.when(F.col("__status") == "trained", F.col("__route")), "__score", id_col=id_col)
    flat = F.coalesce(F.col("__status") == "flat", F.lit(False))
    answers = F.col("__score.has_model")
    return scored.withColumns({
        "subcategory": F.when(flat, F.col("__route")).when(answers, F.col("__score.label")).otherwise(F.lit(config.ABSTAIN_LABEL)),
        "sub_confidence": F.when(~flat, F.when(answers, F.round("__score.confidence", decimals)).otherwise(F.lit(0.0))),
        "is_flat": flat, "abstained": ~flat & ~answers,
    }).drop("__route", "__status", "__score")


def hinted_category(predicted: Column, predicted_conf: Column, hint: Column) -> tuple[Column, Column, Column]:
    """A non-empty hint (spaces count) replaces the prediction with confidence 1, unvalidated."""
    use = hint.isNotNull() & (F.length(hint) > 0)
    return (F.when(use, hint).otherwise(predicted), F.when(use, F.lit(1.0)).otherwise(predicted_conf),
            F.coalesce(use, F.lit(False)))


def score_cascade(tickets: DataFrame, models: ModelSet, id_col: str = "row_id",
                  hint_col: str | None = None, org_address: str = config.ORG_ADDRESS,
                  keep: tuple[str, ...] = (), decimals: int = 4) -> DataFrame:
    """Classify every row through the cascade.

    Output: id, keep..., service, category, subcategory, confidences (map of 'service',
    'category' and, unless flat, 'subcategory'), abstained, is_flat, hinted.
    """
    rows = ticket_terms(tickets, (*keep, *([hint_col] if hint_col else [])), org_address, id_col)
    return score_terms(rows, models, id_col, hint_col, keep, decimals)


def score_terms(rows: DataFrame, models: ModelSet, id_col: str = "row_id", hint_col: str | None = None,
                keep: tuple[str, ...] = (), decimals: int = 4) -> DataFrame:
    """``score_cascade`` for rows of ``ticket_terms``."""
    everything = F.lit(config.GLOBAL_GROUP)
    rows = score_stage(rows, models, config.STAGE_SERVICE, everything, "__service", id_col=id_col)
    rows = score_stage(rows, models, config.STAGE_CATEGORY, everything, "__category", id_col=id_col)
    category, confidence, hinted = hinted_category(
        F.col("__category.label"), F.round("__category.confidence", decimals), F.col(hint_col) if hint_col else F.lit(None).cast("string"))
    kept = [F.struct(c).alias(f"__kept_{c}") for c in keep]
    rows = rows.select(id_col, *kept, *TERM_COLUMNS, F.col("__service.label").alias("service"), F.round("__service.confidence", decimals).alias("__service_conf"),
                       category.alias("category"), confidence.alias("__category_conf"), hinted.alias("hinted"))
    sub = route_by_category(rows, models, config.STAGE_SUBCATEGORY, "category", id_col, decimals)
    levels = [F.lit("service"), F.col("__service_conf"), F.lit("category"), F.col("__category_conf")]
    confidences = F.when(F.col("is_flat"), F.create_map(*levels)).otherwise(F.create_map(*levels, F.lit("subcategory"), F.col("sub_confidence")))
    return sub.select(id_col, *[F.col(f"__kept_{c}")[c].alias(c) for c in keep], "service", "category", "subcategory", confidences.alias("confidences"),
                      "abstained", "is_flat", "hinted")
