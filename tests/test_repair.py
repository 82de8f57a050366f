"""Repaired tables hold exactly their expected rows."""

from __future__ import annotations

from arbor.plans.repair import difference, repair_tables
from arbor.sinks.tables import append_table, create_table


def test_surplus_and_missing_copies_are_repaired(spark, scratch):
    rows = lambda *r: spark.createDataFrame(list(r), "h_id string, message string")
    table = create_table(spark, "repair_case", f"{scratch}/table", "h_id string, message string")
    append_table(rows(("a", None), ("a", None), ("b", "x"), ("b", "x"), ("A", "x")), table)
    expected = rows(("a", None), ("b", "x"), ("b", "x"), ("b", "x"), ("a", "x"), (None, None))
    report = repair_tables(spark, {"texts": (table, expected)}).collect()
    assert [tuple(r) for r in report] == [("texts", 5, 6, 2, 3)]
    assert tuple(difference(spark.table(table), expected).first()) == (6, 6, 0, 0)
    assert [tuple(r) for r in repair_tables(spark, {"texts": (table, expected)}).collect()] == [("texts", 6, 6, 0, 0)]


def test_empty_tables_do_not_differ(spark):
    none = spark.createDataFrame([], "h_id string")
    assert tuple(difference(none, none).first()) == (0, 0, 0, 0)
