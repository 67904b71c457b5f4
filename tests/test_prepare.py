import os
import tempfile

from pyspark.sql import functions as F

from ticketry.operators import prepare, split
from ticketry.plans import jobs
from ticketry.session import materialize


def report(spark, path):
    return [tuple(r) for r in spark.read.option("header", True).csv(path).collect()]


def test_records_agree_with_the_prepared_rows(spark, sf01):
    total = spark.read.parquet(os.path.join(sf01, "tickets.parquet")).count()
    for job in (jobs.prepare_all_tickets, jobs.prepare_service_set, jobs.prepare_category_set, jobs.prepare_subcategory_set):
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        rows = job(spark, sf01, out).drop("text").count()
        ledger = sorted((int(n), int(left), int(removed)) for n, _, left, removed in report(spark, f"{out}/row_ledger"))
        assert ledger[0] == (1, total, 0) and ledger[-1][1] == rows
        assert sum(removed for *_, removed in ledger) == total - rows


def test_rules_of_the_category_preparation(spark):
    tickets = [("S", "A", "x")] * 5 + [("S", " B", "x")] * 4 + [("S", "B ", "Altro")] * 3 + [("S", "T", "x")] * 9 + [(None, "A", "x")]
    tickets = spark.createDataFrame(tickets, "service string, category string, subcategory string")
    resolved = spark.createDataFrame([("T", "x", "TRASHBIN", "TRASHBIN"), (None, "x", "REAL", None)],
                                     "category string, subcategory string, pair_tag string, category_tag string")
    rules = prepare.category_rules(prepare.label_pairs(tickets), resolved)
    assert [tuple(r) for r in prepare.rare_categories(rules).collect()] == [("B", 4)]
    assert [(r["step"], r["rows_left"], r["rows_removed"]) for r in prepare.row_ledger(rules, prepare.CATEGORY_STEPS).collect()] == [
        ("load", 22, 0), ("require_labels", 21, 1), ("drop_trashbin", 12, 9), ("drop_noise", 9, 3), ("drop_rare", 5, 4)]
    none = prepare.row_ledger(prepare.service_rules(prepare.label_pairs(tickets.limit(0))), prepare.SERVICE_STEPS).collect()
    assert [r["rows_left"] for r in none] == [0, 0, 0]


def test_ticket_texts_are_not_shuffled(spark, sf01):
    """Filtering by label and splitting leave the tickets in the partitions they were read in."""
    tickets = spark.read.parquet(os.path.join(sf01, "tickets.parquet"))
    resolved = jobs.resolved(spark, sf01)
    rules = materialize(prepare.subcategory_rules(prepare.label_pairs(tickets), resolved), spark, "rules")
    kept = prepare.keep_pairs(prepare.prepare_all(tickets), rules)
    for rows in (kept, split.assign_split(kept, "subcategory", groups=["category"])):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_shares_are_exact_for_fine_fractions_and_huge_tables(spark):
    n = [15, 16, 10**6, 9 * 10**17 + 7]
    for p, parts in ((0.2, (1, 5)), (0.000125, (1, 8000)), (0.123456789, (123456789, 10**9))):
        got = spark.createDataFrame([(x,) for x in n], "n long").select(
            split.floor_share(F.col("n"), p), split.ceil_share(F.col("n"), p)).collect()
        assert [tuple(r) for r in got] == [(x * parts[0] // parts[1], -(-x * parts[0] // parts[1])) for x in n]
