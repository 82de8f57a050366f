"""Keep-one-row-per-key reductions.

Each reduction aggregates ``min(struct(order..., payload...))``.  As the kept
row holds text, Spark sorts by key to do so; it still combines rows map-side before the shuffle, so a key that holds a third
of all rows costs one row per map task in the exchange, not a third of the
data in one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is smallest in ``order``.

    ``order`` entries are compared left to right; NULL sorts first, so wrap a
    column as ``(col.isNull(), col)`` to put NULLs last.  Returns ``keys`` and
    ``payload`` columns.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(p).alias(p) for p in payload]
    best = F.min(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is largest in ``order``."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(p).alias(p) for p in payload]
    out = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def nulls_last(col: str) -> list[Column]:
    """Order terms that sort ``col`` ascending with NULLs last."""
    return [F.col(col).isNull(), F.col(col)]
