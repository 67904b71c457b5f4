"""Stored-model scoring against a brute-force NumPy scorer over the same tables."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ticketry.functions.text import clean_text
from ticketry.operators import scoring
from ticketry.plans import jobs
from ticketry.plans.cascade import score_cascade


def _terms(text):
    toks = re.findall(r"\w{2,}", (text or "").lower())
    return Counter(toks + [a + " " + b for a, b in zip(toks, toks[1:])])


def brute_force(data_dir, stage, rows):
    con = duckdb.connect()
    vocab = con.execute(f"SELECT DISTINCT field, term, term_index, idf FROM '{data_dir}/model_vocabulary.parquet' "
                        f"WHERE stage = '{stage}' AND model_group = '*'").fetchall()
    weights = con.execute(f"SELECT DISTINCT fold, label, term_index, weight FROM '{data_dir}/model_weights.parquet' "
                          f"WHERE stage = '{stage}' AND model_group = '*'").fetchall()
    classes = con.execute(f"SELECT DISTINCT fold, label, intercept, platt_a, platt_b FROM "
                          f"'{data_dir}/model_classes.parquet' WHERE stage = '{stage}' AND model_group = '*'").fetchall()
    vmap = {(f, t): (i, idf) for f, t, i, idf in vocab}
    wmap = {}
    for fold, label, i, w in weights:
        wmap.setdefault(i, []).append((fold, label, w))
    out = {}
    for rid, sender, subject, symptom in rows:
        texts = {"sender": sender or "", "subject": subject, "symptom": symptom}
        values = {}
        for field, text in texts.items():
            raw = {vmap[(field, t)][0]: (1 + math.log(c)) * vmap[(field, t)][1]
                   for t, c in _terms(text).items() if (field, t) in vmap}
            norm = math.sqrt(sum(v * v for v in raw.values()))
            values.update({i: v / norm for i, v in raw.items()})
        dots = Counter()
        for i, v in values.items():
            for fold, label, w in wmap.get(i, []):
                dots[(fold, label)] += v * w
        margins = {(f, lab): b + dots[(f, lab)] for f, lab, b, _, _ in classes}
        final = sorted(((round(m, 9), lab) for (f, lab), m in margins.items() if f == -1), key=lambda x: (-x[0], x[1]))
        sig = {(f, lab): 1 / (1 + math.exp(a * margins[(f, lab)] + bb)) for f, lab, _, a, bb in classes if f >= 0}
        folds = sorted({f for f, _ in sig})
        sums = {f: sum(p for (g, _), p in sig.items() if g == f) for f in folds}
        probs = Counter()
        for (f, lab), p in sig.items():
            probs[lab] += p / sums[f] / len(folds)
        out[rid] = (final[0][1], margins[(-1, final[0][1])], dict(probs))
    return out


def test_predict_linear_and_proba_match_brute_force(spark, sf001):
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet")
    rows = [tuple(r) for r in tickets.select("row_id", "sender", clean_text(F.col("subject")), clean_text(F.col("symptom"))).collect()]
    expected = brute_force(sf001, "category", rows)
    got = {r["row_id"]: r for r in jobs.predict_linear(spark, sf001).collect()}
    probs = {}
    for r in jobs.predict_proba(spark, sf001).collect():
        probs.setdefault(r["row_id"], {})[r["label"]] = r["probability"]
    for rid, (label, margin, p) in expected.items():
        assert got[rid]["label"] == label
        assert got[rid]["margin"] == pytest.approx(margin, abs=1e-9)
        assert sum(probs[rid].values()) == pytest.approx(1.0)
        for lab, value in p.items():
            assert probs[rid][lab] == pytest.approx(value, abs=1e-9)


def test_cascade_rules(spark, sf001):
    scored = jobs.score_ticket_table(spark, sf001).collect()
    assert len(scored) == spark.read.parquet(f"{sf001}/tickets.parquet").count()
    for r in scored:
        if r["is_flat"]:
            assert r["subcategory"] == r["category"] and "subcategory" not in r["confidences"]
        elif r["abstained"]:
            assert r["subcategory"] == "unspecified (review)" and r["confidences"]["subcategory"] == 0
        assert set(r["confidences"]) >= {"service", "category"}


def test_joins_and_arrays_score_alike(spark, sf001, monkeypatch):
    """Models too large for a task are scored by joins; both ways give the same scores."""
    columns = ["row_id", "service", "category", "subcategory", "abstained", "is_flat"]
    tickets, models = jobs.tickets(spark, sf001).where("row_id % 10 = 0"), jobs.models(spark, sf001)
    found = {}
    for most in (scoring.MAX_WEIGHTS, 100):
        monkeypatch.setattr(scoring, "MAX_WEIGHTS", most)
        rows = score_cascade(tickets, models).collect()
        found[most] = {tuple(r[c] for c in columns): r["confidences"] for r in rows}
    arrays, joins = found.values()
    assert arrays.keys() == joins.keys()
    for key, confidences in arrays.items():
        assert confidences == pytest.approx(joins[key], abs=1.1e-4)


def test_a_slightly_higher_margin_wins_and_ties_go_to_the_smaller_label():
    vocabulary = pd.DataFrame({"field": ["subject"], "term": ["printer"], "term_index": [3], "idf": [1.0]})
    weights = pd.DataFrame({"fold": [-1, -1], "label": ["a", "b"], "term_index": [3, 3], "weight": [0.5, 0.5 + 1e-12]})
    classes = pd.DataFrame({"fold": -1, "label": ["b", "a", "c"], "intercept": 0.0, "platt_a": None, "platt_b": None})
    model = scoring.GroupModel(vocabulary, weights, classes)
    fields = {"subject": (np.array([0, 1]), ["printer", "unknown"], np.array([1, 1]))}
    assert [score["label"] for score in scoring.score_group(model, fields, 2, detail=False).to_pylist()] == ["b", "a"]
    assert not scoring.score_group(None, fields, 2, detail=True).to_pylist()[0]["has_model"]


def test_tickets_keep_their_order_when_scored_by_group_and_in_parts(monkeypatch):
    monkeypatch.setattr(scoring, "SCORED_AT_ONCE", 2)
    groups = pa.array(["b", "a", None, "b", "a", "b", "b"])
    numbers, parts = pa.array(range(7)), []

    def score(group, own):
        parts.append(len(own))
        return pa.array([f"{group}{n}" for n in own.to_pylist()])

    found = scoring._by_group(groups, [numbers], pa.string(), score)
    assert found.to_pylist() == ["b0", "a1", "None2", "b3", "a4", "b5", "b6"]
    assert max(parts) == 2


@pytest.mark.parametrize("report", [jobs.classification_report, jobs.evaluate_true_routed])
def test_reports_do_not_score_again(spark, sf001, report):
    """The parts of a report read stored scores: none of them scores the tickets once more."""
    plan = report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "regexp" not in plan
