"""Equi-joins that handle skewed join keys on either side."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from nearstay.sources.workspace import prepare_for_aggregation, materialize

# Maximum broadcast size. Setting spark.sql.autoBroadcastJoinThreshold to -1 disables broadcasting.
BROADCAST_BYTES = 64 * 2**20

# Target number of rows per salt bucket for a hot key, on the left and right sides.
LEFT_PIECE_ROWS = 2**15
RIGHT_PIECE_ROWS = 2**12

# Rows sampled per right-side bucket to detect hot keys. Sampling does not affect the join result.
SAMPLED_PER_PIECE = 64

# A stream's key frequencies aren't known in advance, so every key gets this many salt buckets.
STREAM_PIECES = 16


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame with a guaranteed upper bound on its size in bytes."""

    rows: DataFrame
    size_bytes: int

    def fits_broadcast(self) -> bool:
        """Return whether broadcasting is enabled and the DataFrame is within the size limit."""
        threshold = self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        return not threshold.startswith("-") and self.size_bytes <= BROADCAST_BYTES

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.fits_broadcast() else "merge")


def row_bytes(rows: DataFrame) -> str:
    """Return a SQL expression for row size: 8 bytes of overhead, 8 per column, plus string and binary lengths."""
    sizes = [f"{8 * (len(rows.columns) + 1)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(f"coalesce(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Can't measure the nested column {field.name}.")
    return " + ".join(sizes)


def measured(rows: DataFrame) -> SizedDataFrame:
    """Materialize the DataFrame and compute its size in bytes."""
    rows = materialize(rows)
    return SizedDataFrame(
        rows,
        prepare_for_aggregation(rows).selectExpr(f"sum({row_bytes(rows)})").first()[0]
        or 0,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame, right: SizedDataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that spreads hot keys across tasks.

    A small right side is broadcast. Otherwise each hot key is salted: its rows are hashed into
    buckets on both sides, and each pair of buckets gets its own join key. For non-inner joins,
    the right side should have few rows per key. Exact duplicates hash to the same bucket, so
    deduplicate or aggregate them first.
    """
    keys = list(keys)
    if right.fits_broadcast():
        return left.join(right.hinted(), keys, how)
    if left.isStreaming:
        salted_stream = left.selectExpr(
            "*", f"pmod(xxhash64(*), {STREAM_PIECES}) AS left_piece"
        )
        replicated_right = right.rows.selectExpr(
            "*", f"explode(sequence(0L, {STREAM_PIECES - 1})) AS left_piece"
        )
        return salted_stream.join(
            replicated_right.hint("merge"), [*keys, "left_piece"], how
        ).drop("left_piece")
    hot_keys = measured(
        _find_hot_keys(left, right.rows, keys, cut_right=how == "inner")
    )
    if hot_keys.size_bytes == 0:
        return left.join(right.hinted(), keys, how)
    salt_columns = ["left_piece", "right_piece"]
    salted_left = _add_salt(left, hot_keys, keys, own="left", other="right")
    salted_right = _add_salt(right.rows, hot_keys, keys, own="right", other="left")
    return salted_left.join(salted_right.hint("merge"), keys + salt_columns, how).drop(
        *salt_columns
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], cut_right: bool
) -> DataFrame:
    """Return the join keys that need more than one salt bucket, with the bucket count for each side."""
    tagged_keys = left.selectExpr(*keys, "true AS on_left")
    if cut_right:
        tagged_keys = tagged_keys.union(right.selectExpr(*keys, "false"))
    sample_fraction = min(SAMPLED_PER_PIECE / RIGHT_PIECE_ROWS, 1.0)
    return (
        tagged_keys.sample(sample_fraction, seed=0)
        .groupBy(keys)
        .agg(
            F.expr(
                f"floor(count_if(on_left) / {sample_fraction * LEFT_PIECE_ROWS}D) + 1 AS left_pieces"
            ),
            F.expr(
                f"floor(count_if(NOT on_left) / {sample_fraction * RIGHT_PIECE_ROWS}D) + 1 AS right_pieces"
            ),
        )
        .filter("left_pieces > 1 OR right_pieces > 1")
        .withColumnsRenamed({key: f"hot_{key}" for key in keys})
    )


def _add_salt(
    rows: DataFrame, hot_keys: SizedDataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Assign each row to one salt bucket on its own side and replicate it for each bucket on the other.

    The salt is a hash of the row, so it is deterministic across task retries. Null keys never
    match, but an outer join must still preserve them, so they are salted like any other key.
    """
    is_hot = " AND ".join(f"{key} <=> hot_{key}" for key in keys)
    return rows.join(hot_keys.hinted(), F.expr(is_hot), "left").selectExpr(
        *rows.columns,
        f"pmod(xxhash64({', '.join(rows.columns)}), coalesce({own}_pieces, 1)) AS {own}_piece",
        f"explode(sequence(0L, coalesce({other}_pieces, 1) - 1)) AS {other}_piece",
    )
