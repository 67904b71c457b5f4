from ticketry.sources.requests import distinct_valid_requests, parse_requests

# Request bodies made up for the test, including broken and mistyped ones.
BODIES = [
    (1, '{"incident_number": "INC1", "subject": "Citt\\u00e0", "symptom": "x", "sender": "A", "extra": 3}'),
    (2, '{"subject": "Città"}'),
    (3, '{"subject": "trunc'),
    (4, '["not", "an", "object"]'),
    (5, '{"subject": 12}'),
    (6, '{"subject": null}'),
    (7, '{"category_hint": null, "incident_number": null}'),
    (8, '{"category_hint": 5}'),
    (9, None),
    (10, '{"subject": "a"} junk'),
    (11, '{"subject": "a"}, {"subject": "b"}'),
    (12, ''),
]


def test_parse_requests(spark):
    df = spark.createDataFrame([(i, "2024-01-01 00:00:00", b) for i, b in BODIES],
                               "request_id long, received_at string, body string").selectExpr(
        "request_id", "cast(received_at as timestamp) as received_at", "body")
    out = {r["request_id"]: r for r in parse_requests(df).collect()}
    assert out[1]["valid"] and out[1]["subject"] == "Città" and out[1]["incident_number"] == "INC1"
    assert out[2]["valid"] and out[2]["subject"] == out[1]["subject"] and out[2]["symptom"] == ""
    assert out[2]["incident_number"] is None and out[2]["category_hint"] is None
    for bad in (3, 4, 5, 6, 8, 9, 10, 11, 12):
        assert not out[bad]["valid"] and out[bad]["reason"] and out[bad]["subject"] is None
    assert out[7]["valid"] and out[7]["sender"] == ""


def test_redeliveries_collapse_to_earliest(spark):
    df = spark.createDataFrame([(1, "2024-01-02 00:00:00", '{"subject": "late"}'),
                                (1, "2024-01-01 00:00:00", '{"subject": "early"}'),
                                (1, "2023-12-31 00:00:00", '{"subject": 1}')],
                               "request_id long, received_at string, body string").selectExpr(
        "request_id", "cast(received_at as timestamp) as received_at", "body")
    rows = distinct_valid_requests(parse_requests(df)).collect()
    assert len(rows) == 1 and rows[0]["subject"] == "early"
