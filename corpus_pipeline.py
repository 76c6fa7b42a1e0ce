"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. Results are written as Parquet to shared
storage and read back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstay.llm import queries
from nearstay.llm.corpus import read, stored
from nearstay.llm.near_duplicates import drop_near_duplicates
from nearstay.llm.packing import pack_documents
from nearstay.llm.quality import drop_low_quality
from nearstay.llm.secret_scan import SecretScanner


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and blank text. Other rows are unchanged."""
    return drop_low_quality(
        docs, queries.load_trusted_ids(spark, data_dir), queries.QUALITY_THRESHOLD
    )


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster. Null ids are dropped."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted = SecretScanner.fit(docs).redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample high-resource languages without replacement. If `lang` is null, the text determines the language."""
    return queries.language_mixture(docs, max_rate=1.0).sample(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents into segments of 2048-token sequences. Null or empty text yields only the end token."""
    return pack_documents(docs, queries.load_byte_bpe(spark, end_id=1)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`. An empty table produces an empty result."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
