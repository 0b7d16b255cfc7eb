"""Sheet records with typed nested cells (made-up records)."""

from __future__ import annotations

import datetime as dt
import json
import os

from shelfwise.sources.sheets import read_records, records_on_days, records_to_table

RECORDS = [
    {"record_id": "r1", "fields": {"f1": [{"text": "a"}, {"text": "b"}], "f2": 12.5, "f3": True,
                                   "f4": {"text": "red"}, "f5": [{"name": "x"}, {"name": "y"}],
                                   "f6": 1755705600000}},
    {"record_id": "r2", "fields": {"f1": "plain", "f2": "7", "f3": "yes", "f4": "blue",
                                   "f5": [], "f6": 1755619200000}},
    {"record_id": "r3", "fields": {"f3": "no", "f4": {"type": 3, "value": [{"text": "green"}]}}},
]
FIELDS = [("f1", "name", 1), ("f2", "price", 2), ("f3", "active", 7), ("f4", "colour", 3),
          ("f5", "tags", 4), ("f6", "day", 5)]


def table(spark, scratch, join_sep=None):
    path = os.path.join(scratch, "records.json")
    with open(path, "w", encoding="utf-8") as f:
        for r in RECORDS:
            f.write(json.dumps(r) + "\n")
    schema = spark.createDataFrame(FIELDS, "field_id string, field_name string, field_type int")
    return records_to_table(read_records(spark, path), schema, join_sep=join_sep)


def test_cells_by_type(spark, scratch):
    rows = {r["record_id"]: r for r in table(spark, scratch).collect()}
    assert (rows["r1"]["name"], rows["r1"]["price"], rows["r1"]["active"]) == ("a", 12.5, True)
    assert (rows["r1"]["colour"], rows["r1"]["tags"], rows["r1"]["day"]) == ("red", "x", dt.date(2025, 8, 21))
    assert (rows["r2"]["name"], rows["r2"]["price"], rows["r2"]["active"], rows["r2"]["colour"]) == (
        "plain", 7.0, True, "blue")
    assert rows["r3"]["colour"] == "green"
    assert rows["r2"]["tags"] is None and rows["r3"]["active"] is False and rows["r3"]["price"] is None


def test_joined_lists_and_day_filter(spark, scratch):
    t = table(spark, scratch, join_sep=";")
    assert {r["record_id"]: r["name"] for r in t.collect()}["r1"] == "a;b"
    picked = records_on_days(t, "day", ["2025-08-21"], "active").collect()
    assert [r["record_id"] for r in picked] == ["r1"]
