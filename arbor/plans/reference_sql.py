"""Reference SQL: the loaded tables stated in DuckDB SQL, for testing the jobs.

``loaded_tables.sql`` (next to this module) computes the loaded tables and
clean views from the raw tables; each query's reference SQL is a SELECT
appended to it, kept as a constant beside the query's code.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def loaded_tables_sql() -> str:
    with open(os.path.join(_HERE, "loaded_tables.sql"), encoding="utf-8") as fh:
        return fh.read()


def with_loaded_tables(select: str) -> str:
    """A complete DuckDB query: the loaded-table CTEs followed by ``select``."""
    return loaded_tables_sql().rstrip() + "\n" + select.strip() + "\n"


def run_duckdb(data_dir: str, select: str):
    """Run reference SQL over the raw tables of ``data_dir``; returns a pandas DataFrame."""
    import duckdb

    con = duckdb.connect()
    for name in ("thread_lines", "comment_texts", "post_records"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(with_loaded_tables(select)).df()
