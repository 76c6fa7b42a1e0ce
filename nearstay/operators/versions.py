"""Deduplication and change detection for versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.operators.joins import measured


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the full row with the greatest `order` for each key. Tied rows must be exact duplicates.

    Spark keeps only one row per key in each task before the shuffle, so keys with many versions
    don't cause skew. It also prunes columns that are not selected downstream.
    """
    if rows.isStreaming:
        latest = F.expr(f"max_by(struct(*), {order}) AS latest")
        return rows.groupBy(*keys).agg(latest).select("latest.*")
    recency_rank = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order} DESC)"
    )
    return (
        rows.selectExpr("*", f"{recency_rank} AS recency")
        .filter("recency = 1")
        .drop("recency")
    )


def classify_changes(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows with their matching existing row as a `stored` struct, and `change_type`.

    `change_type` is inserted, updated or unchanged, based on a null-safe comparison. For a small
    batch, the existing table is first filtered to the incoming keys to avoid shuffling all of it.
    """
    batch = measured(incoming)
    if batch.fits_broadcast():
        existing = existing.join(batch.hinted().select(key), key, "semi")
    record = f"struct({', '.join(existing.columns)})"
    return batch.rows.join(
        existing.selectExpr(key, f"{record} AS stored"), key, "left"
    ).selectExpr(
        *incoming.columns,
        "stored",
        f"""CASE
            WHEN stored IS NULL THEN 'inserted'
            WHEN stored <=> {record} THEN 'unchanged'
            ELSE 'updated'
        END AS change_type""",
    )
