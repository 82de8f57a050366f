"""Bounded samples of labelled documents, for fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str = "doc_id", folds: int = 4) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def _chosen(share: float, *columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 20)) < int(share * (1 << 20))


def sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the rows, all if there are fewer, chosen by the hash of all their columns.

    With an id among these, copies of a text are chosen one by one.
    """
    share = most / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(_chosen(share, *rows.columns))


def with_labels(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                most: int | None = None) -> DataFrame:
    """(text, label, key) of the documents whose label is 0 or 1; ``key`` is the id.

    With ``most``, these are the rows that ``sample`` takes.  Only ids are then
    shuffled: the labels that may be in the sample are few, so they are sent to the texts.
    """
    named = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    if most is None:
        return texts.join(named, "key").select("text", "label", "key")
    share = most / max(texts.select("key").join(named, "key").count(), 1)
    # A text's label is not known yet, so it stays if either label would put it into the sample.
    near = texts if share >= 1 else texts.where(_chosen(share, "text", F.lit(0), "key") | _chosen(share, "text", F.lit(1), "key"))
    few = named.join(near.select("key").distinct(), "key", "left_semi")
    rows = near.join(F.broadcast(few), "key").select("text", "label", "key")
    return rows if share >= 1 else rows.where(_chosen(share, *rows.columns))
