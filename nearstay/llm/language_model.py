"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words plus an end token, which also serves as the context of
the first word. Every n-gram in the training texts is counted, with no pruning. N-grams are keyed by a
63-bit hash, which also partitions them into shards of bounded size. Each shard holds a filter, plus
exact unigram counts for a baseline score.

If the model's measured size is within the broadcast limit, it is broadcast and scoring needs no shuffle.
Otherwise it stays distributed, and the distinct n-grams of each block of texts are shuffled to its shards
for lookup. Both strategies produce the same scores.

A shard that holds a common word receives rows from every block of the corpus. To bound memory, shards
aggregate counts and serve lookups incrementally, holding only their own n-grams and one batch at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.llm.arrays import (
    BLOCK_BYTES,
    split_batches,
    group_sorted_batches,
    pack_by_partition,
    from_binary,
    row_sums,
    run_offsets,
    sum_counts_by_key,
    to_binary,
)
from nearstay.llm.corpus import stored, select_texts
from nearstay.llm.count_filter import build_filter, read_levels, levels_to_counts
from nearstay.llm.words import hash_to_bucket, chained, split_words
from nearstay.session import repartition_by_key

# Target number of n-gram occurrences per shard.
SHARD_NGRAMS = 2**21

# Maximum model size to broadcast. Every Python worker holds its own copy.
BROADCAST_MODEL_BYTES = 192 * 2**20

_SHARDS = "shard long, tokens long, vocabulary binary, counts binary, filter binary"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
_BYTES_PER_TOKEN = 6
_END_TOKEN = np.uint64(2**63 + 1)

# The lowest bit of a key is set for unigrams and clear for higher-order n-grams.
_SINGLE = np.uint64(1)


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002), applied from add-one unigrams up to `order`.

    For a context seen c times, the observed frequencies get the interpolation weight `trust` * c / (c +
    `prior_count`), and the next lower order gets the remainder.
    """

    order: int = 2
    trust: float = 0.6
    prior_count: float = 30.0


@dataclass(frozen=True)
class CorpusStats:
    """Training corpus statistics and settings needed for scoring, besides the n-gram counts."""

    shards: int
    tokens: int
    distinct_tokens: int
    smoothing: Smoothing


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, stored as a DataFrame of shards along with its measured size."""

    shards: DataFrame
    size_bytes: int
    totals: CorpusStats

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        smoothing: Smoothing = Smoothing(),
        bits_per_entry: float = 12,
    ) -> "LanguageModel":
        """Count the n-grams of all rows, including duplicates. At 12 bits per entry, the probe error rate is 1%."""
        texts_df = select_texts(docs).select("text")
        num_shards = (
            ceil(
                _text_bytes(texts_df)
                / _BYTES_PER_TOKEN
                * smoothing.order
                / SHARD_NGRAMS
            )
            or 1
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in split_batches(batches, 4 * BLOCK_BYTES):
                keys, counts = np.unique(
                    _ngram_keys(block["text"], smoothing.order)[0], return_counts=True
                )
                shard_ids, packed = pack_by_partition(
                    hash_to_bucket(keys, num_shards),
                    keys=keys,
                    counts=counts.astype(np.uint32),
                )
                yield pa.record_batch({"shard": shard_ids} | packed)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _build_shard(shard, group, bits_per_entry)
                for shard, group in group_sorted_batches(batches, "shard")
            )

        counts_df = texts_df.mapInArrow(
            count_ngrams, "shard long, keys binary, counts binary"
        )
        shards_df = stored(
            counts_df.repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(build_shards, _SHARDS)
        )
        sum_exprs = (
            "tokens",
            "length(vocabulary) DIV 8",
            "length(vocabulary) + length(counts) + length(filter)",
        )
        tokens, distinct_tokens, size_bytes = shards_df.selectExpr(
            *(f"coalesce(sum({expr}), 0)" for expr in sum_exprs)
        ).first()
        return cls(
            shards_df,
            size_bytes,
            CorpusStats(num_shards, tokens, distinct_tokens, smoothing),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` and `score` for every row.

        Both scores are log10 probabilities of the whole text: `base_score` uses exact add-one unigrams, and
        `score` uses the smoothed model with counts from the filter. Out-of-vocabulary words share one extra
        token. A null or empty text has only the end token, and a model fitted on no rows scores everything 0.
        """
        if self.size_bytes > BROADCAST_MODEL_BYTES:
            return self._score_at_shards(select_texts(docs))
        stats = self.totals
        # Broadcast a plain tuple, since executors may not have this package installed to unpickle its classes.
        broadcast_store = docs.sparkSession.sparkContext.broadcast(
            tuple(_Store.of(self.shards.toLocalIterator(), stats.shards))
        )

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in split_batches(batches):
                yield _score_block(block, _Store(*broadcast_store.value).look_up, stats)

        return select_texts(docs).mapInArrow(score_blocks, _SCORES)

    def _score_at_shards(self, rows: DataFrame) -> DataFrame:
        stats = self.totals

        def build_requests(block: pa.Table) -> pa.Table:
            keys = np.sort(
                _ngram_keys(block["text"], stats.smoothing.order)[0], axis=None
            )
            keys = keys[run_offsets(keys)[:-1]]
            shard_ids, packed = pack_by_partition(
                hash_to_bucket(keys, stats.shards), keys=keys
            )
            return pa.table(
                {
                    "shard": shard_ids,
                    "asking": pa.repeat(block["block"][0], len(shard_ids)),
                }
                | packed
            )

        def serve_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, shard_batches in group_sorted_batches(batches, "shard"):
                yield from _lookup_ngrams(shard_batches, stats.shards)

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            lookup_result = (
                from_binary(responses["counts"], np.int64)[0],
                from_binary(responses["levels"])[0],
            )
            return pa.table(
                _score_block(
                    block.combine_chunks().to_batches()[0],
                    lambda _: lookup_result,
                    stats,
                )
            )

        num_blocks = ceil(_text_bytes(rows) / BLOCK_BYTES) or 1
        blocks_df = rows.withColumn(
            "block", F.expr(f"pmod(xxhash64(doc_id, text), {num_blocks})")
        )
        # Request building and scoring reuse this single shuffle of the texts.
        grouped = repartition_by_key(blocks_df, "block").groupBy("block")
        responses_df = (
            grouped.applyInArrow(build_requests, "shard long, asking long, keys binary")
            .unionByName(self.shards, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", F.asc_nulls_first("asking"))
            .mapInArrow(
                serve_requests, "shard long, asking long, counts binary, levels binary"
            )
        )
        return grouped.cogroup(responses_df.groupBy("asking")).applyInArrow(
            score_block, _SCORES
        )


class _Store(NamedTuple):
    """An in-memory store of some or all shards: each filter's offset and size in `words`, and exact unigram counts."""

    starts: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    vocabulary: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: Iterable, shards: int) -> "_Store":
        """Build a store from shard rows. `shards` is the total number of shards in the model."""
        (starts, sizes), filters, unigram_tables = (
            np.zeros((2, shards), np.int64),
            bytearray(),
            {},
        )
        for row in rows:
            starts[row["shard"]], sizes[row["shard"]] = (
                len(filters) // 8,
                len(row["filter"]) // 8,
            )
            filters += row["filter"]
            unigram_tables[row["shard"]] = row["vocabulary"], row["counts"]
        vocabulary = np.frombuffer(
            b"".join(unigram_tables[shard][0] for shard in sorted(unigram_tables)),
            np.uint64,
        )
        counts = np.frombuffer(
            b"".join(unigram_tables[shard][1] for shard in sorted(unigram_tables)),
            np.int64,
        )
        return cls(starts, sizes, np.frombuffer(filters, np.uint64), vocabulary, counts)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact count of each unigram key and the filter level of every key."""
        counts = np.zeros(len(keys), np.int64)
        if len(self.vocabulary):
            unigram_idx = np.flatnonzero(keys & _SINGLE)
            vocab_idx = np.searchsorted(self.vocabulary[:-1], keys[unigram_idx])
            counts[unigram_idx] = self.counts[vocab_idx] * (
                self.vocabulary[vocab_idx] == keys[unigram_idx]
            )
        shard_ids = hash_to_bucket(keys, len(self.starts))
        return counts, read_levels(
            keys, self.words, self.starts[shard_ids], self.sizes[shard_ids]
        )


def _text_bytes(rows: DataFrame) -> int:
    return rows.selectExpr(
        f"coalesce(sum(octet_length(text) + {_BYTES_PER_TOKEN}L), 0)"
    ).first()[0]


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token, for n up to `order`, and the texts' token offsets."""
    words = split_words(texts)
    offsets = words.bounds + np.arange(len(words.bounds))
    keys = [np.insert(words.hashes | _SINGLE, words.bounds[1:], _END_TOKEN)]
    for length in range(2, order + 1):
        context = np.roll(keys[-1], 1)
        context[offsets[:-1]] = _END_TOKEN
        keys.append(chained(context + np.uint64(length), keys[0]) & ~_SINGLE)
    return np.stack(keys), offsets


def _build_shard(
    shard: int, count_batches: Iterator[pa.RecordBatch], bits_per_entry: float
) -> pa.RecordBatch:
    keys, counts = sum_counts_by_key(count_batches, np.uint32)
    unigram_idx = np.flatnonzero(keys & _SINGLE)
    shard_row = {
        "shard": shard,
        "tokens": int(counts[unigram_idx].sum()),
        "vocabulary": keys[unigram_idx].tobytes(),
        "counts": counts[unigram_idx].tobytes(),
        "filter": build_filter(keys, counts, bits_per_entry).tobytes(),
    }
    return pa.RecordBatch.from_pylist([shard_row])


def _lookup_ngrams(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Serve the lookup requests for one shard. Its model row precedes them, or is absent if the shard is empty."""
    store = _Store.of([], shards)
    for batch in batches:
        if batch["asking"].null_count:
            store, batch = _Store.of(batch[:1].to_pylist(), shards), batch[1:]
        if len(batch):
            keys, offsets = from_binary(batch["keys"], np.uint64)
            counts, levels = (
                to_binary(values, offsets) for values in store.look_up(keys)
            )
            yield batch.select(["shard", "asking"]).append_column(
                "counts", counts
            ).append_column("levels", levels)


def _score_block(
    block: pa.RecordBatch, lookup_fn, stats: CorpusStats
) -> pa.RecordBatch:
    """Score a block, using `lookup_fn` to get the counts and levels of its distinct keys in ascending key order."""
    smoothing = stats.smoothing
    denominator = stats.tokens + stats.distinct_tokens + 1
    keys, offsets = _ngram_keys(block["text"], smoothing.order)
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    exact_counts, levels = lookup_fn(distinct_keys)
    inverse = inverse.reshape(keys.shape)
    exact_counts = exact_counts[inverse[0]]
    estimates = levels_to_counts(levels)[inverse]
    ngram_counts = estimates[0]
    probability = np.minimum((ngram_counts + 1) / denominator, 1)
    for estimate in estimates[1:]:
        context_counts = np.roll(ngram_counts, 1)
        context_counts[offsets[:-1]] = estimates[0, -1]
        # An n-gram is no more frequent than its prefix or suffix, so capping its count removes many false positives.
        ngram_counts = np.minimum(estimate, np.minimum(context_counts, ngram_counts))
        probability += (
            smoothing.trust
            * (ngram_counts - context_counts * probability)
            / (context_counts + smoothing.prior_count)
        )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(exact_counts > 0, offsets),
            "base_score": row_sums(np.log10((exact_counts + 1) / denominator), offsets),
            "score": row_sums(np.log10(probability), offsets),
        }
    )
