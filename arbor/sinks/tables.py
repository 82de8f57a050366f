"""Typed Parquet tables that loads append to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbor.schemas import TABLE_DDL
from arbor.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back, for results that are used several times."""
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_table(spark: SparkSession, name: str, location: str, ddl: str | None = None) -> str:
    """Create a Parquet table at ``location`` unless it exists; returns its name."""
    columns = ddl or TABLE_DDL[name]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    return name


def append_table(df: DataFrame, name: str) -> None:
    """Append rows by column name; a rerun appends them again."""
    target = df.sparkSession.table(name)
    df.select(*target.columns).write.insertInto(name)


def overwrite_table(df: DataFrame, name: str) -> None:
    target = df.sparkSession.table(name)
    df.select(*target.columns).write.insertInto(name, overwrite=True)
