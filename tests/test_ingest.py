import csv
import os
import tempfile

import pytest

from ticketry.plans import jobs
from ticketry.sources.decisions import DecisionFileError

HEADER = ["IncidentNumber", "OpenedAt", "Subject", "Symptom", "ProfileFullName", "Service", "Category", "Subcategory"]


def write_export(rows_by_file):
    """A folder with a CSV export in several files; the tickets are made up for the tests."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{folder}/tickets.csv")
    for name, rows in rows_by_file.items():
        with open(f"{folder}/tickets.csv/{name}", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator="\n")
            writer.writerow(HEADER)
            writer.writerows(rows)
    return folder


def ticket(number, subject="s", symptom="t"):
    return [number, "2024-03-01 10:00:00", subject, symptom, "Anna", "Application", " 31-ERP", "Altro"]


def test_csv_export_is_read_exactly(spark):
    folder = write_export({"a.csv": [ticket("1", "", 'two\nlines, "quoted"'), ticket("2", " x ", "cr\r\nlf"), ticket("NULL")]})
    rows = jobs.ingest_ticket_export(spark, folder).orderBy("row_id").collect()
    assert [(r["row_id"], r["subject"], r["symptom"]) for r in rows] == [
        (0, "", 'two\nlines, "quoted"'), (1, " x ", "cr\r\nlf"), (2, "s", "t")]
    assert rows[0]["category"] == " 31-ERP" and rows[0]["title"] is None and rows[0]["opened_at"].year == 2024
    marked = jobs.ingest_ticket_export(spark, folder, null_markers=("NULL", "")).orderBy("row_id").collect()
    assert marked[2]["incident_number"] is None and marked[0]["subject"] is None


def test_row_ids_do_not_depend_on_how_files_are_packed(spark):
    folder = write_export({f"{i}.csv": [ticket(f"{i}-{j}", symptom="long\n" * (7 - i)) for j in range(i + 1)] for i in range(6)})
    expected = [f"{i}-{j}" for i in range(6) for j in range(i + 1)]
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        for cost in ("1", "134217728"):  # many files in one task, then one file in each
            spark.conf.set("spark.sql.files.openCostInBytes", cost)
            rows = jobs.ingest_ticket_export(spark, folder).collect()
            assert {r["row_id"]: r["incident_number"] for r in rows} == dict(enumerate(expected))
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)


def test_missing_decisions_are_reported(spark):
    with pytest.raises(DecisionFileError):
        jobs.load_label_decisions(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
