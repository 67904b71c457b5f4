"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

The folder holds ``tickets``, ``label_decisions``, ``requests`` and the stored model tables
(``model_vocabulary``, ``model_weights``, ``model_classes``, ``model_groups``) as Parquet.
Jobs that produce reports also write them, by default into a fresh folder under the session's
shared work folder (``spark.checkpoint.dir``); pass ``out_dir`` to choose the place.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketry import config
from ticketry.functions.text import clean_text, combine_text, trim_ws
from ticketry.operators import audit, evaluate, features, prepare, profile, split
from ticketry.operators.decisions import resolve_tags as resolve_tag_table
from ticketry.operators.scoring import full_scorer
from ticketry.operators.train import fit_platt
from ticketry.plans.cascade import hinted_category, route_by_category, score_cascade, score_stage, score_terms, ticket_terms
from ticketry.session import materialize, new_run_dir, path_status, table_path
from ticketry.plans.training import train_full_models, train_linear_stage
from ticketry.sources.decisions import load_label_decisions as load_decision_table
from ticketry.sources.model_store import FULL_SCHEMAS, ModelStore
from ticketry.sources.models import ModelSet, ModelStoreError, read_model_set
from ticketry.sources.reports import write_decision_template, write_report
from ticketry.sources.requests import distinct_valid_requests, parse_requests as parse_request_bodies
from ticketry.sources.tickets import read_ticket_export


# ---------------------------------------------------------------- inputs

def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ticket_export(spark, table_path(data_dir, "tickets"))


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_decision_table(spark, table_path(data_dir, "label_decisions"))


def resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_tag_table(decisions(spark, data_dir))


def models(spark: SparkSession, data_dir: str) -> ModelSet:
    return read_model_set(spark, data_dir)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_run_dir(spark, name)


def _staged(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and continue from it.

    Keeps plans short (operators reference their inputs several times) and means the text
    cleaning behind a prepared set runs once, not once per reference.
    """
    return materialize(df, df.sparkSession, name)


def _report(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Compute ``df`` once, write it as a report and return the stored rows."""
    stored = _staged(df, name)
    write_report(stored, os.path.join(_out(spark, out_dir, name), name))
    return stored


# ---------------------------------------------------------------- ingest and decisions

def ingest_ticket_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         null_markers: tuple[str, ...] = ()) -> DataFrame:
    """Read the export, ``tickets.parquet`` or else ``tickets.csv``, into the typed ticket table and write it.

    Either can be one file or a folder of files. Returns the written table.
    """
    export = table_path(data_dir, "tickets")
    if path_status(spark, export) is None:
        export = os.path.join(data_dir, "tickets.csv")
    df = read_ticket_export(spark, export, null_markers=null_markers)
    path = os.path.join(_out(spark, out_dir, "ingest"), "tickets.parquet")
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def load_label_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions(spark, data_dir)


def resolve_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolved(spark, data_dir)


# ---------------------------------------------------------------- label audit

def label_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, audit.label_counts(tickets(spark, data_dir)), "label_counts", out_dir)


def pair_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, audit.pair_counts(tickets(spark, data_dir)), "pair_counts", out_dir)


def flat_categories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, audit.flat_categories(tickets(spark, data_dir)), "flat_categories", out_dir)


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.decision_summary(audit.suggest_tags(tickets(spark, data_dir)))


def label_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Suggested tag per raw pair; writes the audit reports and, if no decisions exist, a template."""
    t = tickets(spark, data_dir)
    out = _out(spark, out_dir, "label_audit")
    suggested = audit.suggest_tags(t)
    for name, df in (("label_counts", audit.label_counts(t)), ("pair_counts", audit.pair_counts(t)),
                     ("flat_categories", audit.flat_categories(t)),
                     ("decision_summary", audit.decision_summary(suggested))):
        write_report(df, os.path.join(out, name))
    if path_status(spark, table_path(data_dir, "label_decisions")) is None:
        write_decision_template(suggested, os.path.join(out, "label_decisions_template.csv"))
    return suggested


# ---------------------------------------------------------------- preparation

def _labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_all(tickets(spark, data_dir))


def _service_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.drop_noise_labels(_labelled_rows(spark, data_dir))


def _category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(prepare.category_rules(_pairs(spark, data_dir), resolved(spark, data_dir)), "category-rules")


def _subcategory_rules(spark: SparkSession, data_dir: str, floor: int = config.SUBCATEGORY_FLOOR) -> DataFrame:
    return _staged(prepare.subcategory_rules(_pairs(spark, data_dir), resolved(spark, data_dir), floor), "subcategory-rules")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.label_pairs(tickets(spark, data_dir))


def _write_records(out: str, **records: DataFrame) -> None:
    """Write what a preparation did, one report each, and log where it is."""
    for name, record in records.items():
        write_report(record, os.path.join(out, name))
    logging.getLogger(__name__).info("records of the preparation (%s): %s", ", ".join(records), out)


def prepare_all_tickets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled tickets with their cleaned text; writes the row ledger."""
    rules = prepare.service_rules(_pairs(spark, data_dir))
    _write_records(_out(spark, out_dir, "all-tickets"), row_ledger=prepare.row_ledger(rules, prepare.LABELLED_STEPS))
    return _labelled_rows(spark, data_dir)


def prepare_service_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows for the service model, without noise labels; writes the row ledger."""
    rules = prepare.service_rules(_pairs(spark, data_dir))
    _write_records(_out(spark, out_dir, "service-set"), row_ledger=prepare.row_ledger(rules, prepare.SERVICE_STEPS))
    return _service_rows(spark, data_dir)


def prepare_category_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows for the category model; writes the row ledger and the categories dropped for having too few rows."""
    rules = _category_rules(spark, data_dir)
    _write_records(_out(spark, out_dir, "category-set"), row_ledger=prepare.row_ledger(rules, prepare.CATEGORY_STEPS),
                   rare_categories=prepare.rare_categories(rules))
    return prepare.keep_pairs(_labelled_rows(spark, data_dir), rules)


def prepare_subcategory_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows for the subcategory models; writes the row ledger, the labels under the floor and each category's status."""
    rules = _subcategory_rules(spark, data_dir)
    _write_records(_out(spark, out_dir, "subcategory-set"), row_ledger=prepare.row_ledger(rules, prepare.SUBCATEGORY_STEPS),
                   excluded_labels=prepare.excluded_labels(rules), group_status=prepare.trainable_groups(rules))
    return prepare.keep_pairs(_labelled_rows(spark, data_dir), rules)


def row_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.row_ledger(_subcategory_rules(spark, data_dir), prepare.SUBCATEGORY_STEPS)


def filter_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.filter_attribution(_subcategory_rules(spark, data_dir))


def support_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.support_floor(_subcategory_rules(spark, data_dir))


def trainable_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.trainable_groups(_subcategory_rules(spark, data_dir))


def flat_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.flat_rule_check(_pairs(spark, data_dir), resolved(spark, data_dir))


# ---------------------------------------------------------------- profiling

def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_summary(tickets(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, profile.missing_values(tickets(spark, data_dir)), "missing_values", out_dir)


def top_labels(spark: SparkSession, data_dir: str, column: str = "category", k: int = 20) -> DataFrame:
    return profile.top_labels(tickets(spark, data_dir), column, k)


def class_imbalance(spark: SparkSession, data_dir: str, column: str = "category") -> DataFrame:
    return profile.class_imbalance(tickets(spark, data_dir), column)


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.categorical_profile(tickets(spark, data_dir))


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.text_profile(tickets(spark, data_dir))


def cramers_v(spark: SparkSession, data_dir: str, a: str = "service", b: str = "category") -> DataFrame:
    return profile.cramers_v(tickets(spark, data_dir), a, b)


def association_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, profile.association_matrix(tickets(spark, data_dir)), "association_matrix", out_dir)


def hierarchy_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hierarchy_fanout(tickets(spark, data_dir))


def top_children(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_children(tickets(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_counts(tickets(spark, data_dir))


def approx_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_categorical_profile(tickets(spark, data_dir))


def profile_ticket_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every profile of the raw export as a report; returns an index of the reports."""
    t = tickets(spark, data_dir)
    out = _out(spark, out_dir, "profile")
    reports = {
        "table_summary": profile.table_summary(t),
        "missing_values": profile.missing_values(t),
        "top_categories": profile.top_labels(t, "category", 20),
        "top_subcategories": profile.top_labels(t, "subcategory", 30),
        "top_services": profile.top_labels(t, "service", 5),
        "class_imbalance": profile.class_imbalance(t, "category"),
        "categorical_profile": profile.categorical_profile(t),
        "text_profile": profile.text_profile(t),
        "association_matrix": profile.association_matrix(t),
        "hierarchy_fanout": profile.hierarchy_fanout(t),
        "top_children": profile.top_children(t),
        "duplicate_counts": profile.duplicate_counts(t),
    }
    rows = []
    for name, df in reports.items():
        path = os.path.join(out, name)
        write_report(df, path)
        rows.append((name, path))
    return spark.createDataFrame(rows, "report string, path string")


# ---------------------------------------------------------------- text and splits

def clean_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tickets(spark, data_dir)
    return t.select("row_id", clean_text(F.col("subject")).alias("subject_clean"),
                    clean_text(F.col("symptom")).alias("symptom_clean"))


def combine_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tickets(spark, data_dir)
    return t.select("row_id", combine_text(F.col("subject"), F.col("symptom")).alias("text"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.stratified_split(_category_rows(spark, data_dir), "category")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.stratified_folds(_category_rows(spark, data_dir), "category")


def _after_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after the TRASHBIN, DEFAULT and FLAT decisions, whatever their support."""
    undecided = (prepare.RULE_FLOOR, prepare.RULE_GROUP)
    return prepare.keep_pairs(_labelled_rows(spark, data_dir), _subcategory_rules(spark, data_dir), undecided)


def _category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.keep_pairs(_labelled_rows(spark, data_dir), _category_rules(spark, data_dir))


def _stored_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Without the combined text, whose cleaning costs more than all else here."""
    return _staged(_category_rows(spark, data_dir).drop("text"), "category-set")


def _singleton_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _staged(_after_drops(spark, data_dir), "after-drops")
    n_sub = rows.groupBy("category").agg(F.count_distinct("subcategory").alias("__n_sub"))
    eligible = rows.join(n_sub.where(F.col("__n_sub") >= 2), "category", "left_semi")
    return _staged(split.split_with_singletons(eligible), "singleton-split")


def split_with_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    return _singleton_split(spark, data_dir).select("row_id", "category", "subcategory", "is_test", "train_only")


# ---------------------------------------------------------------- features

def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.term_counts(_labelled_rows(spark, data_dir), F.col("text"))


def fit_vocabulary(spark: SparkSession, data_dir: str, field: str = "symptom",
                   cap: int = config.FIELD_VOCAB_CAPS["symptom"]) -> DataFrame:
    rows = _staged(split.assign_split(_stored_category_rows(spark, data_dir), "category"), "split").where(~F.col("is_test"))
    text = features.field_columns()[field]
    counts = features.term_counts(rows, text).withColumn("field", F.lit(field))
    vocab = features.fit_vocabulary(counts, rows.select("row_id"), cap)
    return vocab.select("term", "term_index", "term_count", "doc_freq", "idf")


def tfidf_with_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tickets(spark, data_dir)
    vocab = models(spark, data_dir).vocabulary.where(
        (F.col("stage") == config.STAGE_CATEGORY) & (F.col("model_group") == config.GLOBAL_GROUP)
        & (F.col("field") == "symptom")).select("field", "term", "term_index", "idf")
    counts = features.term_counts(t, clean_text(F.col("symptom"))).withColumn("field", F.lit("symptom"))
    return features.tfidf(counts, vocab).select("row_id", "term_index", "value")


def multi_field_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _staged(split.assign_split(_stored_category_rows(spark, data_dir), "category"), "split")
    feats, _ = features.multi_field_tfidf(rows, ~F.col("is_test"))
    return feats.select("row_id", "field", "term", "feature_index", "value")


def grouped_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _staged(split.assign_split(_staged(prepare.keep_pairs(_labelled_rows(spark, data_dir), _subcategory_rules(spark, data_dir)).drop("text"), "subcategory-set"),
                                      "subcategory", groups=["category"]), "split")
    feats, _ = features.multi_field_tfidf(rows, ~F.col("is_test"), groups=["category"])
    return feats.select("category", "row_id", "field", "term", "feature_index", "value")


def encode_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _labelled_rows(spark, data_dir)
    return features.encode_top_senders(rows, rows)


def encode_context(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _labelled_rows(spark, data_dir)
    return features.encode_context(rows, rows)


def _combined(spark: SparkSession, data_dir: str) -> tuple[DataFrame, features.CombinedFeatures]:
    rows = _singleton_split(spark, data_dir)
    return rows, features.combined_features(rows, ~F.col("is_test"))


def combined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _combined(spark, data_dir)[1].features


def feature_checks(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Size and width of each category's feature matrix; fails if one has not a row for every ticket."""
    rows, made = _combined(spark, data_dir)
    for uneven in features.uneven_matrices(rows, made).limit(1).collect():
        raise ValueError(f"the matrix of {uneven['category']!r} has {uneven['matrix_rows']} rows for {uneven['input_rows']} tickets")
    checks = features.feature_checks(rows, ~F.col("is_test"), made.widths)
    if strict:
        errors = checks.where(F.col("status") == "error").limit(1).collect()
        if errors:
            raise ValueError(f"feature check failed for category {errors[0]['category']!r}")
    return checks


def sender_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _staged(split.assign_split(_stored_category_rows(spark, data_dir), "category"), "split")
    return features.sender_leakage(rows, F.col("is_test"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.class_weights(_category_rows(spark, data_dir), "category")


# ---------------------------------------------------------------- stored-model scoring

def _scored_stage(spark: SparkSession, data_dir: str, stage: str, rows: DataFrame | None = None, keep: tuple[str, ...] = (),
                  calibrated: bool = True, detail: bool = False) -> DataFrame:
    """(row_id, keep..., the fields of the score) by a global stage, for all tickets or for ``rows``."""
    terms = ticket_terms(rows if rows is not None else tickets(spark, data_dir), keep)
    return score_stage(terms, models(spark, data_dir), stage, F.lit(config.GLOBAL_GROUP), calibrated=calibrated, detail=detail).select("row_id", *keep, "score.*")


def predict_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_stage(spark, data_dir, config.STAGE_CATEGORY, calibrated=False).select("row_id", "label", "margin")


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_stage(spark, data_dir, config.STAGE_CATEGORY, detail=True).select("row_id", F.inline("probabilities"))


def prediction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored_stage(spark, data_dir, config.STAGE_CATEGORY).select("row_id", "label", F.round("confidence", 4).alias("confidence"))


def margin_probability_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored_stage(spark, data_dir, config.STAGE_CATEGORY)
    return scored.where(F.col("label") != F.col("top_label")).select(
        "row_id", F.col("label").alias("margin_label"), F.col("top_label").alias("probability_label"),
        F.col("confidence").alias("margin_label_probability"), "top_probability")


def _truth_scored(spark: SparkSession, data_dir: str, rows: DataFrame, truth: str, stage: str) -> DataFrame:
    prepared = rows.withColumn("truth", F.col(truth))
    return _scored_stage(spark, data_dir, stage, prepared, ("truth",), calibrated=False).select("row_id", "truth", F.col("label").alias("pred"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _truth_scored(spark, data_dir, _labelled_rows(spark, data_dir), "service", config.STAGE_SERVICE)
    return evaluate.metrics(pairs)


def _category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and predicted categories, written first: reports read them more than once."""
    return _staged(_truth_scored(spark, data_dir, _category_rows(spark, data_dir), "category", config.STAGE_CATEGORY), "category-pairs")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.classification_report(_category_pairs(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, evaluate.confusion_matrix(_category_pairs(spark, data_dir)), "confusion_matrix", out_dir)


def class_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.class_scorecard(classification_report(spark, data_dir))


def evaluate_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    svc = _truth_scored(spark, data_dir, _service_rows(spark, data_dir), "service", config.STAGE_SERVICE)
    cat = _category_pairs(spark, data_dir)
    return (evaluate.metrics(svc).select(F.lit(config.STAGE_SERVICE).alias("stage"), "*")
            .unionByName(evaluate.metrics(cat).select(F.lit(config.STAGE_CATEGORY).alias("stage"), "*")))


def sender_slice_metrics(spark: SparkSession, data_dir: str, gap_threshold: float = 0.05) -> DataFrame:
    rows = _staged(split.assign_split(_stored_category_rows(spark, data_dir), "category"), "split")
    train = rows.where(~F.col("is_test") & F.col("sender").isNotNull())
    multi = train.groupBy("sender").agg(F.count_distinct("category").alias("__n")).where(F.col("__n") > 1) \
        .select("sender").withColumn("__multi", F.lit(True))
    test = rows.where("is_test").join(multi, "sender", "left").withColumn(
        "__multi", F.coalesce("__multi", F.lit(False)))
    # Written first: two reports read it.
    scored = _staged(_scored_stage(spark, data_dir, config.STAGE_CATEGORY, test, ("category", "__multi"), calibrated=False).select(
        F.col("category").alias("truth"), F.col("label").alias("pred"), "__multi"), "sender-slice")
    all_m = evaluate.metrics(scored).select(F.col("rows").alias("all_rows"), F.col("macro_f1").alias("all_macro_f1"))
    slice_m = evaluate.metrics(scored.where("__multi")).select(
        F.col("rows").alias("slice_rows"), F.col("macro_f1").alias("slice_macro_f1"))
    one = spark.range(1).select(F.lit(1).alias("__one"))
    out = one.join(all_m.withColumn("__one", F.lit(1)), "__one", "left").join(
        slice_m.withColumn("__one", F.lit(1)), "__one", "left")
    gap = F.col("all_macro_f1") - F.col("slice_macro_f1")
    return out.select(
        F.coalesce("all_rows", F.lit(0)).cast("long").alias("all_rows"), "all_macro_f1",
        F.coalesce("slice_rows", F.lit(0)).cast("long").alias("slice_rows"), "slice_macro_f1",
        gap.alias("gap"), F.coalesce(gap > gap_threshold, F.lit(False)).alias("flagged"))


def model_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each index entry holds and whether it can answer; fails without the global models."""
    m = models(spark, data_dir)
    final = m.classes.where(F.col("fold") == config.FINAL_FOLD)
    present = {r["stage"] for r in m.groups.where(F.col("model_group") == config.GLOBAL_GROUP)
               .join(final.select("stage", "model_group").distinct(), ["stage", "model_group"], "left_semi")
               .select("stage").collect()}
    missing = [s for s in (config.STAGE_SERVICE, config.STAGE_CATEGORY) if s not in present]
    if missing:
        raise ModelStoreError(f"model set lacks a usable global model for: {', '.join(missing)}")
    labels = final.groupBy("stage", "model_group").agg(F.count_distinct("label").alias("labels"))
    terms = m.vocabulary.groupBy("stage", "model_group").agg(F.count(F.lit(1)).alias("terms"))
    folds = m.classes.where(F.col("fold") >= 0).groupBy("stage", "model_group").agg(
        F.count_distinct("fold").alias("folds"))
    keys = ["stage", "model_group"]
    inv = m.groups.join(labels, keys, "left").join(terms, keys, "left").join(folds, keys, "left").select(
        "stage", "model_group", "status",
        F.coalesce("labels", F.lit(0)).cast("long").alias("labels"),
        F.coalesce("terms", F.lit(0)).cast("long").alias("terms"),
        F.coalesce("folds", F.lit(0)).cast("long").alias("folds"),
        ((F.col("status") == "trained") & (F.coalesce("labels", F.lit(0)) > 0)).alias("answers"),
    )
    _warn_of_missing_models(m)
    return inv


def _warn_of_missing_models(m: ModelSet) -> None:
    """Log the groups that the index calls trained but that have no stored model: they abstain."""
    final = m.classes.where(F.col("fold") == config.FINAL_FOLD).select("stage", "model_group").distinct()
    missing = m.groups.where(F.col("status") == "trained").join(final, ["stage", "model_group"], "left_anti").select("stage", "model_group").collect()
    for row in missing:
        logging.getLogger(__name__).warning("no stored model for %s %r: its tickets abstain", row["stage"], row["model_group"])


# ---------------------------------------------------------------- routing and the cascade

def _by_category(spark: SparkSession, data_dir: str, rows: DataFrame, stage: str, category: str, keep: tuple[str, ...]) -> DataFrame:
    """Score ``rows`` of ``ticket_terms`` by the model of the group named in ``category``; without those that have none.

    Rows whose subcategory the group's model left out for lack of support go as well.
    """
    m = models(spark, data_dir)
    excluded = m.stage(stage).groups.select(F.col("model_group").alias(category), "excluded_labels")
    scored = score_stage(rows, m, stage, F.col(category), detail=True).join(F.broadcast(excluded), category, "left")
    left_out = F.coalesce(F.array_contains("excluded_labels", F.col("subcategory")), F.lit(False))
    return scored.where(F.col("score.has_model") & ~left_out).select("row_id", *keep, "score.*")


def route_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tickets(spark, data_dir).where(F.col("category").isNotNull())
    t = t.withColumn("category", trim_ws(F.col("category")))
    routed = route_by_category(ticket_terms(t, ("category",)), models(spark, data_dir))
    return routed.select("row_id", "subcategory", F.col("sub_confidence").alias("confidence"), "abstained", "is_flat")


def score_ticket_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every ticket through the stored cascade and write the scored table."""
    scored = score_cascade(tickets(spark, data_dir), models(spark, data_dir)).drop("hinted")
    path = os.path.join(_out(spark, out_dir, "scored"), "scored_tickets.parquet")
    scored.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def full_path_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _labelled_rows(spark, data_dir).select(
        "row_id", "subject", "symptom", "sender", F.col("service").alias("t_service"),
        F.col("category").alias("t_category"), F.col("subcategory").alias("t_subcategory"))
    scored = score_cascade(rows, models(spark, data_dir), keep=("t_service", "t_category", "t_subcategory"))
    right = (~F.col("abstained") & (F.col("service") == F.col("t_service")) & (F.col("category") == F.col("t_category"))
             & (F.col("subcategory") == F.col("t_subcategory")))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("service") == F.col("t_service")).cast("double")).alias("service_accuracy"),
        F.avg((F.col("category") == F.col("t_category")).cast("double")).alias("category_accuracy"),
        F.count_if(~F.col("abstained")).alias("covered"),
        F.avg(right.cast("double")).alias("full_path_accuracy"),
        F.avg(F.when(~F.col("abstained"), right.cast("double"))).alias("covered_full_path_accuracy"),
    )


def parse_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse request bodies; invalid deliveries are quarantined with their reason."""
    parsed = parse_request_bodies(spark.read.parquet(table_path(data_dir, "requests")))
    quarantine = os.path.join(_out(spark, out_dir, "requests"), "quarantine.parquet")
    parsed.where(~F.col("valid")).write.mode("error").parquet(quarantine)
    return parsed


def apply_category_hint(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = distinct_valid_requests(parse_request_bodies(spark.read.parquet(table_path(data_dir, "requests"))))
    reqs = reqs.withColumnRenamed("request_id", "row_id")
    scored = _scored_stage(spark, data_dir, config.STAGE_CATEGORY, reqs, ("category_hint",))
    category, conf, hinted = hinted_category(F.col("label"), F.round("confidence", 4), F.col("category_hint"))
    return scored.select(F.col("row_id").alias("request_id"), category.alias("category"),
                         conf.alias("category_confidence"), hinted.alias("hinted"))


# ---------------------------------------------------------------- subcategory evaluation

def confidence_rows(spark: SparkSession, data_dir: str, stage: str = config.STAGE_SUBCATEGORY,
                    threshold: float = config.ABSTAIN_THRESHOLD, decimals: int = 4) -> DataFrame:
    """Per true-routed ticket: prediction by top calibrated probability, abstaining under the threshold."""
    rows = ticket_terms(_after_drops(spark, data_dir), ("category", "subcategory"))
    scored = _by_category(spark, data_dir, rows, stage, "category", ("category", "subcategory"))
    confidence = F.coalesce("top_probability", F.lit(0.0))
    pred = F.when(confidence < threshold, F.lit(config.ABSTAIN_LABEL)).otherwise(F.col("top_label"))
    return scored.select(
        "row_id", "category", F.col("subcategory").alias("true_subcat"), pred.alias("pred_subcat"),
        F.round(confidence, decimals).alias("confidence"), (confidence < threshold).alias("abstained"),
        (pred == F.col("subcategory")).alias("correct"), F.array_contains("margins.label", F.col("subcategory")).alias("in_model"))


def _stored_confidence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows written first: filters on a result would otherwise repeat the scoring inside them."""
    return _staged(confidence_rows(spark, data_dir), "confidence_rows")


def calibration_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report(spark, evaluate.calibration_table(_stored_confidence_rows(spark, data_dir)), "calibration_table", out_dir)


def confidence_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.confidence_by_label(_stored_confidence_rows(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.coverage_summary(_stored_confidence_rows(spark, data_dir))


def evaluate_confidence_variants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Floored against full subcategory models; writes row-level records and reports per variant."""
    out = _out(spark, out_dir, "confidence")
    summaries = []
    for variant in (config.STAGE_SUBCATEGORY, config.STAGE_SUBCATEGORY_FULL):
        records_path = os.path.join(out, variant, "confidence_rows.parquet")
        confidence_rows(spark, data_dir, variant).write.mode("error").parquet(records_path)
        records = spark.read.parquet(records_path)
        write_report(evaluate.calibration_table(records), os.path.join(out, variant, "calibration_table"))
        write_report(evaluate.confidence_by_label(records), os.path.join(out, variant, "confidence_by_label"))
        write_report(evaluate.coverage_summary(records), os.path.join(out, variant, "coverage_summary"))
        summaries.append(evaluate.variant_summary(records, variant))
    return summaries[0].unionByName(summaries[1])


def evaluate_true_routed(spark: SparkSession, data_dir: str, stage: str = config.STAGE_SUBCATEGORY) -> DataFrame:
    rows = confidence_rows(spark, data_dir, stage, threshold=0.0)
    pairs = _staged(rows.select("category", F.col("true_subcat").alias("truth"), F.col("pred_subcat").alias("pred")), "true-routed")
    per_cat = evaluate.metrics(pairs, groups=["category"])
    pooled = evaluate.metrics(pairs).select(F.lit(None).cast("string").alias("category"), "*")
    cols = ["category", F.col("rows").alias("support"), "accuracy", "macro_f1"]
    return per_cat.select(*cols).unionByName(pooled.select(*cols))


def evaluate_end_to_end(spark: SparkSession, data_dir: str, stage: str = config.STAGE_SUBCATEGORY) -> DataFrame:
    rows = _after_drops(spark, data_dir)
    cat = score_stage(ticket_terms(rows, ("subcategory",)), models(spark, data_dir), config.STAGE_CATEGORY, F.lit(config.GLOBAL_GROUP), "__category", calibrated=False)
    scored = _by_category(spark, data_dir, cat.withColumn("pred_category", F.col("__category.label")), stage, "pred_category", ("subcategory",))
    total = rows.agg(F.count(F.lit(1)).alias("rows_total"))
    pairs = _staged(scored.select(F.col("subcategory").alias("truth"), F.col("top_label").alias("pred")), "end-to-end")
    m_all = evaluate.metrics(pairs)
    one = spark.range(1).select(F.lit(1).alias("__one"))
    out = one.join(total.withColumn("__one", F.lit(1)), "__one", "left").join(
        m_all.withColumn("__one", F.lit(1)), "__one", "left")
    return out.select("rows_total", F.coalesce("rows", F.lit(0)).cast("long").alias("rows_scored"),
                      "accuracy", "macro_f1")


def pending_groups(spark: SparkSession, data_dir: str, stage: str = config.STAGE_SUBCATEGORY_FULL) -> DataFrame:
    eligible = _singleton_split(spark, data_dir).select("category").distinct()
    m = models(spark, data_dir)
    stored = (m.groups.where(F.col("stage") == stage).select(F.col("model_group").alias("category"))
              .join(m.classes.where((F.col("stage") == stage) & (F.col("fold") == config.FINAL_FOLD))
                    .select(F.col("model_group").alias("category")).distinct(), "category", "left_semi")
              .withColumn("stored", F.lit(True)))
    return eligible.join(stored, "category", "left").select(
        "category", F.coalesce("stored", F.lit(False)).alias("stored"),
        (~F.coalesce("stored", F.lit(False))).alias("pending"))


# ---------------------------------------------------------------- training

def _train_summary(summary: DataFrame, stage: str) -> DataFrame:
    return summary.select(F.lit(stage).alias("stage"), F.col("train_rows").cast("long"),
                          F.col("test_rows").cast("long"), "holdout_accuracy", "holdout_macro_f1")


def train_service_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold out, refit and calibrate the service SVM; writes the model tables."""
    summary, trained = train_linear_stage(_service_rows(spark, data_dir), "service", config.STAGE_SERVICE)
    ModelStore(spark, _out(spark, out_dir, "models")).add(trained)
    return _train_summary(summary, config.STAGE_SERVICE)


def train_category_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold out, refit and calibrate the one-vs-rest category SVM; writes the model and confusion counts."""
    out = _out(spark, out_dir, "models")
    summary, trained = train_linear_stage(_category_rows(spark, data_dir), "category", config.STAGE_CATEGORY,
                                          confusion_path=os.path.join(out, f"category_confusion-{uuid.uuid4().hex[:8]}"))
    ModelStore(spark, out).add(trained)
    return _train_summary(summary, config.STAGE_CATEGORY)


def noise_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service SVM trained with and without the noise-label filter; held-out scores compared."""
    filtered = _service_rows(spark, data_dir).withColumn("variant", F.lit("filtered"))
    unfiltered = _labelled_rows(spark, data_dir).withColumn("variant", F.lit("unfiltered"))
    summary, _ = train_linear_stage(filtered.unionByName(unfiltered), "service", "ablation",
                                    group_col="variant", holdout_only=True)
    base = summary.where(F.col("model_group") == "filtered").select(F.col("holdout_macro_f1").alias("__base"))
    return summary.withColumn("__one", F.lit(1)).join(base.withColumn("__one", F.lit(1)), "__one").select(
        F.col("model_group").alias("variant"), F.col("train_rows").cast("long"), F.col("test_rows").cast("long"),
        F.col("holdout_accuracy").alias("accuracy"), F.col("holdout_macro_f1").alias("macro_f1"),
        (F.col("holdout_macro_f1") - F.col("__base")).alias("delta_macro_f1"))


def train_subcategory_models(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             floor: int = config.SUBCATEGORY_FLOOR) -> DataFrame:
    """One calibrated SVM per trainable category after the support floor; writes models and index."""
    index, trained = _train_subcategories(_labelled_rows(spark, data_dir), resolved(spark, data_dir), floor)
    ModelStore(spark, _out(spark, out_dir, "models")).add(trained)
    return index


def _train_subcategories(prepared: DataFrame, res: DataFrame, floor: int = config.SUBCATEGORY_FLOOR, holdout: bool = True) -> tuple[DataFrame, ModelSet]:
    """Summary and models of all categories that have rows left after the TRASHBIN and DEFAULT drops."""
    prepared = _staged(prepared, "subcategory-input")
    rules = _staged(prepare.subcategory_rules(prepare.label_pairs(prepared), res, floor), "subcategory-rules")
    left = rules.where(F.col("rule").isNull() | ~F.col("rule").isin(prepare.RULE_TRASHBIN, prepare.RULE_DEFAULT)).select("category").distinct()
    status = prepare.trainable_groups(rules).join(left, "category", "left_semi")
    excluded = prepare.excluded_labels(rules)
    summary, trained = train_linear_stage(prepare.keep_pairs(prepared, rules), "subcategory", config.STAGE_SUBCATEGORY,
                                          group_col="category", holdout=holdout)
    index = _staged(status.join(excluded, "category", "left").join(
        summary.withColumnRenamed("model_group", "category"), "category", "left").select(
        "category", "status",
        F.coalesce("excluded_labels", F.array().cast("array<string>")).alias("excluded_labels"),
        F.when(F.col("status") == "trained", F.col("train_rows")).cast("long").alias("train_rows"),
        F.when(F.col("status") == "trained", F.col("test_rows")).cast("long").alias("test_rows"),
        F.when(F.col("status") == "trained", F.col("holdout_macro_f1")).alias("holdout_macro_f1")), "subcategory-index")
    groups = index.select(F.lit(config.STAGE_SUBCATEGORY).alias("stage"), F.col("category").alias("model_group"),
                          "status", "excluded_labels", "holdout_macro_f1")
    return index, ModelSet(trained.vocabulary, trained.weights, trained.classes, groups)


def retrain_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retrain all stages on one training split, store them as one set, load it and score the held-out tickets.

    Models go to ``out_dir``, next to the held-out predictions. One row per level of the taxonomy, and one for all together.
    """
    out, res = _out(spark, out_dir, "cascade"), resolved(spark, data_dir)
    rows = _staged(split.assign_split(_staged(_labelled_rows(spark, data_dir), "cascade-rows"), "category"), "cascade-split")
    train = rows.where(~F.col("is_test")).drop("is_test")
    store = ModelStore(spark, os.path.join(out, "models"))
    store.add(train_linear_stage(prepare.drop_noise_labels(train), "service", config.STAGE_SERVICE, holdout=False)[1])
    category_rules = _staged(prepare.category_rules(prepare.label_pairs(train), res), "category-rules")
    store.add(train_linear_stage(prepare.keep_pairs(train, category_rules), "category", config.STAGE_CATEGORY, holdout=False)[1])
    store.add(_train_subcategories(train, res, holdout=False)[1])
    stored = store.load(required=(config.STAGE_SERVICE, config.STAGE_CATEGORY))
    _warn_of_missing_models(stored)
    test = rows.where("is_test").withColumns({f"true_{c}": F.col(c) for c in config.LABEL_COLUMNS})
    path = os.path.join(out, f"held_out-{uuid.uuid4().hex[:8]}.parquet")
    score_cascade(test, stored, keep=tuple(f"true_{c}" for c in config.LABEL_COLUMNS)).write.mode("error").parquet(path)
    return evaluate.cascade_levels(spark.read.parquet(path))


def fit_platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigmoid parameters mapping the stored service model's margins to probabilities."""
    rows = _service_rows(spark, data_dir).withColumn("truth", F.col("service"))
    scored = _scored_stage(spark, data_dir, config.STAGE_SERVICE, rows, ("truth",), calibrated=False, detail=True)
    margins = _staged(scored.select("truth", F.inline("margins")).select("label", "margin", (F.col("label") == F.col("truth")).alias("positive")), "margins")
    return fit_platt(margins, ["label"]).select("label", "rows", "platt_a", "platt_b")


def score_request_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the request feed as a stream until all available files are done; returns the result view.

    The feed is the file ``requests.parquet`` or a folder of that name into which files arrive.
    """
    from ticketry.streaming.requests import scored_requests, start_request_stream
    out = _out(spark, out_dir, "request-stream")
    feed = table_path(data_dir, "requests")
    status = path_status(spark, feed)
    source, files = (feed, None) if status and status.isDirectory() else (data_dir, os.path.basename(feed))
    query = start_request_stream(spark, source, models(spark, data_dir), os.path.join(out, "output"),
                                 os.path.join(out, "checkpoint"), path_glob=files)
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
    return scored_requests(spark, os.path.join(out, "output"))


def train_subcategory_full_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-category logistic models without a floor, resumable: stored categories are skipped.

    Each model is stored in ``out_dir`` as soon as it is fitted, as full_vocabulary, full_encoders, full_weights and
    full_classes; a rerun with the same ``out_dir`` fits only the categories not stored yet.
    """
    rows, made = _combined(spark, data_dir)
    made = made._replace(features=_staged(made.features, "combined-features"))
    return train_full_models(rows, made, ModelStore(spark, _out(spark, out_dir, "full-models")))


def full_model_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(table_path(data_dir, name)) for name in FULL_SCHEMAS}


def score_with_full_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every ticket with the full subcategory models, next to the floored models' answer.

    Service and category come from the stored cascade. The full model of the predicted category answers without a
    threshold; flat categories keep their rule, and categories without a full model abstain.
    """
    terms = ticket_terms(tickets(spark, data_dir), ("sender",), combined=True)
    scored = score_terms(terms, models(spark, data_dir), keep=("sender", "text_terms"))
    full = full_scorer(full_model_tables(spark, data_dir))
    group = F.when(~F.col("is_flat"), F.col("category"))
    scored = scored.withColumn("full", full(group, F.col("sender"), F.col("service"), F.col("category")))
    answers = F.col("full.has_model")
    result = scored.select(
        "row_id", "service", "category",
        F.when(F.col("is_flat"), F.col("category")).when(answers, F.col("full.label")).otherwise(F.lit(config.ABSTAIN_LABEL)).alias("subcategory"),
        F.when(~F.col("is_flat"), F.when(answers, F.round("full.probability", 4)).otherwise(F.lit(0.0))).alias("confidence"),
        (~F.col("is_flat") & ~answers).alias("abstained"), "is_flat", F.col("subcategory").alias("floored_subcategory"))
    path = os.path.join(_out(spark, out_dir, "scored"), "full_scored_tickets.parquet")
    result.write.mode("error").parquet(path)
    return spark.read.parquet(path)
