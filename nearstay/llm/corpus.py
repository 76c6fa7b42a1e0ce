"""Shared helpers for reading and deduplicating documents and materializing intermediate results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstay.operators.joins import SizedDataFrame, row_bytes, skew_join
from nearstay.sources.tables import table_path
from nearstay.sources.workspace import materialize_to_parquet

# Approximate size of the Arrow batches sent to Python workers.
BATCH_BYTES = 2**21

_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at BATCH_BYTES unless a limit is already set, and return `df` unchanged.

    Each batch has several copies off-heap and in Python, in allocators that retain their peak allocation.
    The setting is not restored, because Spark reads it only at execution time.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_LIMIT_CONF, None) is None:
        conf.set(_BATCH_LIMIT_CONF, str(BATCH_BYTES))
    return df


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared workspace and have Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_to_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_size(df: DataFrame, row_size: str | None = None) -> SizedDataFrame:
    """Materialize `df` and compute its size, so joins can broadcast it if it is small enough.

    Nested schemas require `row_size`, a SQL expression for the size of a row in bytes.
    """
    df = stored(df)
    return SizedDataFrame(
        df, df.selectExpr(f"sum({row_size or row_bytes(df)})").first()[0] or 0
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string. Applies `limit_arrow_batch_size`."""
    return limit_arrow_batch_size(docs).selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )


def collect_hash_sample(
    df: DataFrame, sample_size: int, hash_expr: str, value_expr: str
) -> list:
    """Collect `value_expr` for the `sample_size` rows with the lowest `hash_expr`, a 64-bit SQL hash.

    Rows are prefiltered by a hash threshold. Otherwise, every partition would send `sample_size` rows to be merged.
    """
    fraction = min((2 * sample_size + 100) / (df.count() or 1), 1)
    hashed = df.selectExpr("*", f"shiftrightunsigned({hash_expr}, 2) AS draw")
    candidates = hashed.filter(f"draw < {int(fraction * 2**62)}L").selectExpr(
        "draw", value_expr
    )
    return [row[1] for row in candidates.orderBy("draw").take(sample_size)]


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Drop null keys and keep the greatest row per key by `order_by`, breaking ties on the row's JSON.

    Duplicates are detected from the keys alone, so a few duplicates do not force a shuffle of all the rows.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = materialize_with_size(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.size_bytes == 0:
        return df
    packed = df.select(
        key, F.struct("*").alias("row"), F.struct(*order_by).alias("precedence")
    )
    max_row = F.expr("max_by(row, struct(precedence, to_json(row))) AS row")
    if not duplicate_keys.fits_broadcast():
        return packed.groupBy(key).agg(max_row).select("row.*")
    duplicate_df, unique_df = (
        packed.join(duplicate_keys.hinted(), key, how)
        for how in ("left_semi", "left_anti")
    )
    return unique_df.select("row.*").union(
        duplicate_df.groupBy(key).agg(max_row).select("row.*")
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one text per `doc_id`, for operators that reference documents by id.

    Rows with a null id are dropped. For duplicate ids, the lexicographically greatest text is kept.
    """
    return deduplicate_by_key(select_texts(docs), "doc_id", "text")


@dataclass(frozen=True)
class DistinctTexts:
    """The lowest-id document for each text, their count and total bytes, and each duplicate's `original_id`."""

    originals: DataFrame
    count: int
    size_bytes: int
    copies: SizedDataFrame


def deduplicate_texts(docs: DataFrame) -> DistinctTexts:
    """Separate out exact duplicates. Only digests are grouped, with partial aggregation before the shuffle."""
    digests = stored(
        docs.selectExpr(
            "doc_id", "unhex(sha2(text, 256)) AS digest", "octet_length(text) AS size"
        )
    )
    groups = stored(
        digests.groupBy("digest", "size").agg(
            F.min("doc_id").alias("original_id"), F.count("*").alias("members")
        )
    )
    count, size_bytes = groups.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
    duplicate_groups = materialize_with_size(
        groups.filter("members > 1").select("digest", "original_id")
    )
    members = skew_join(digests, duplicate_groups, ["digest"])
    duplicates = materialize_with_size(
        members.filter("doc_id > original_id").select("doc_id", "original_id")
    )
    return DistinctTexts(
        docs.join(duplicates.hinted(), "doc_id", "left_anti"),
        count,
        size_bytes,
        duplicates,
    )
