"""Stored models: half-written parts, resumed training, and the same answers after loading."""

import math

import pytest

from ticketry import config
from ticketry.operators import features
from ticketry.plans import jobs
from ticketry.sources.models import ModelSet
from tests.test_scoring import _terms


def small_set(spark, stage, weight):
    """A made-up model with one term."""
    groups = spark.createDataFrame([(stage, "*", "trained", [], None)], "stage string, model_group string, status string, excluded_labels array<string>, holdout_macro_f1 double")
    return ModelSet(
        spark.createDataFrame([(stage, "*", "subject", "printer", 0, 1.0)], "stage string, model_group string, field string, term string, term_index int, idf double"),
        spark.createDataFrame([(stage, "*", -1, "a", 0, weight)], "stage string, model_group string, fold int, label string, term_index int, weight double"),
        spark.createDataFrame([(stage, "*", -1, "a", 0.0, None, None)], "stage string, model_group string, fold int, label string, intercept double, platt_a double, platt_b double"),
        groups)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up tickets of three categories, one with a single-row subcategory."""
    words = {"A": ["printer", "paper"], "B": ["login", "password", "token"], "C": ["cable", "switch"]}
    rows = []
    for n in range(180):
        category = "ABC"[n % 3]
        k = n // 3 % len(words[category])
        rows.append((n, f"{words[category][k]} broken {n % 7} again", f"sender {k if n % 5 else n}", "S", category, f"{category}{k}"))
    rows.append((500, "odd case", None, "S", "B", "B-once"))
    return spark.createDataFrame(rows, "row_id long, text string, sender string, service string, category string, subcategory string")


def test_full_models_equal_a_plain_version(spark, sf001):
    scored = {r.row_id: r for r in jobs.score_with_full_models(spark, sf001).collect()}
    tables = {name: df.distinct().collect() for name, df in jobs.full_model_tables(spark, sf001).items()}
    texts = {r.row_id: r for r in jobs.combine_text_query(spark, sf001).join(jobs.tickets(spark, sf001).select("row_id", "sender"), "row_id").collect()}
    assert scored.keys() == texts.keys()
    checked = 0
    for key, row in list(scored.items())[:150]:
        labels = {r.label: r.intercept for r in tables["full_classes"] if r.model_group == row.category}
        if row.is_flat or not labels:
            assert row.is_flat and row.subcategory == row.category or row.abstained and row.confidence == 0
            continue
        counts = _terms(texts[key].text)
        values = {("text", r.term_index): (1 + math.log(counts[r.term])) * r.idf for r in tables["full_vocabulary"] if r.model_group == row.category and r.term in counts}
        norm = math.sqrt(sum(v * v for v in values.values()))
        values = {place: v / norm for place, v in values.items()}
        for field, value, spare in (("sender", texts[key].sender or "", "__other__"), ("service", row.service, "__unknown__"), ("category", row.category, "__unknown__")):
            codes = {r.value: r.code for r in tables["full_encoders"] if r.model_group == row.category and r.field == field}
            values[field] = codes.get(value, codes[spare])
        for r in tables["full_weights"]:
            if r.model_group == row.category:
                labels[r.label] += r.weight * values.get((r.field, r.term_index) if r.field == "text" else r.field, 0)
        best = min(labels, key=lambda label: (-labels[label], label))
        assert row.subcategory == best
        assert row.confidence == pytest.approx(1 / sum(math.exp(m - labels[best]) for m in labels.values()), abs=1e-4)
        checked += 1
    assert checked > 20
