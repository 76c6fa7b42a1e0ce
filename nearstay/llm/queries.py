"""Named queries that run each operator with its production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstay.llm import packing, quality, repeats, token_files, top_k
from nearstay.llm.corpus import read, stored
from nearstay.llm.domains import DomainClassifier
from nearstay.llm.language_model import LanguageModel
from nearstay.llm.mixing import Mixture
from nearstay.llm.near_duplicates import cluster_near_duplicates
from nearstay.llm.secret_scan import PATTERNS, SecretScanner
from nearstay.llm.tokenizing import Encoder
from nearstay.sources.workspace import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.7


def load_byte_bpe(
    spark: SparkSession, end_id: int, tokenizer_dir: str | None = None
) -> Encoder:
    """Load the production tokenizer from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return Encoder(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        end_id,
    )


def is_held_out(num_folds: int) -> Column:
    """Return a boolean column flagging the fold held out from training. Folds are assigned by hashing `doc_id`."""
    return F.expr(f"crc32(CAST(doc_id AS STRING)) % {num_folds} <=> 2").alias(
        "held_out"
    )


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of documents labeled high quality, excluding the 25% holdout."""
    return (
        read(spark, data_dir, "labels")
        .filter((F.col("quality") == 1) & ~is_held_out(4))
        .select("doc_id")
    )


def language_mixture(docs: DataFrame, max_rate: float) -> Mixture:
    """Fit sampling rates that weight each predicted language by the square root of its token count."""
    return Mixture.fit(docs, DomainClassifier.fit(docs, "lang"), max_rate=max_rate)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a model trained on positive labels only."""
    scores = quality.quality_scores(
        read(spark, data_dir, "documents"), load_trusted_ids(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        is_held_out(4),
        "score",
        F.expr(f"int(score >= {QUALITY_THRESHOLD}D) AS predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bigram log10 probability and a unigram baseline, training on six of seven folds."""
    docs = read(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~is_held_out(7)))
    train_tokens = F.lit(model.totals.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posterior, sampling rate and sampled copy count for a corpus-sized mixture."""
    docs = read(spark, data_dir, "documents")
    return language_mixture(docs, max_rate=4.0).rates(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its first document."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by quantized inner product for every 100th embedding, excluding itself."""
    vectors = stored(top_k.quantize_embeddings(read(spark, data_dir, "embeddings")))
    return top_k.top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts by kind, a digest of the matches, and all spans as kind:start:end."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read(spark, data_dir, "documents")
    count_exprs = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in PATTERNS
    )
    matches_expr = format_spans("filter(spans, span -> span.kind != 'tagged')")
    spans_df = SecretScanner.fit(docs).scan(docs)
    return spans_df.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({matches_expr}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.pack_documents(
        read(spark, data_dir, "documents"), load_byte_bpe(spark, end_id=1)
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum."""
    output_dir = f"{create_scratch_folder(spark)}/tokens"
    token_files.write_token_files(
        read(spark, data_dir, "documents"), output_dir, load_byte_bpe(spark, end_id=0)
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
