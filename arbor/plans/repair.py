"""Compare loaded tables with what their files give, and repair what repeated or missed loads left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.sinks.tables import overwrite_table, stored

REPORT = "table_name string, found_rows bigint, expected_rows bigint, surplus_rows bigint, missing_rows bigint"


def difference(found: DataFrame, expected: DataFrame) -> DataFrame:
    """One row: the rows of both sides, and how many copies ``found`` has too many and too few of.

    Rows are compared whole, by columns of the same name; nulls equal each other.
    """
    columns = found.columns
    sides = found.withColumns({"f": F.lit(1), "e": F.lit(0)}).unionByName(
        expected.select(*columns).withColumns({"f": F.lit(0), "e": F.lit(1)}))
    copies = sides.groupBy(*columns).agg(F.sum("f").alias("f"), F.sum("e").alias("e"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return copies.agg(total("f").alias("found_rows"), total("e").alias("expected_rows"),
                      total(F.greatest(F.col("f") - F.col("e"), F.lit(0))).alias("surplus_rows"),
                      total(F.greatest(F.col("e") - F.col("f"), F.lit(0))).alias("missing_rows"))


def repair_tables(spark: SparkSession, expected: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Make each table hold exactly its expected rows; returns one row per table on what was found.

    ``expected`` gives a label, the table's name in the catalog and its rows
    for each.  A table without a difference is not written.
    """
    report = []
    for label, (table, rows) in expected.items():
        rows = stored(rows, f"expected-{label}")
        found = difference(spark.table(table), rows).first()
        if found.surplus_rows or found.missing_rows:
            overwrite_table(rows, table)
        report.append((label, *found))
    return spark.createDataFrame(report, REPORT)
