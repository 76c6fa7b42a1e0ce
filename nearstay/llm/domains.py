"""A naive Bayes classifier, trained on a labelled table, that assigns domain probabilities to each text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.llm.arrays import split_batches, row_sums
from nearstay.llm.words import hash_to_bucket, split_words

# Together, these limits cap the model size at 64 MB.
WORD_BUCKETS = 2**16
MAX_DOMAINS = 256


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model holding the log probability of each hashed word bucket per domain."""

    domains: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, label_col: str, smoothing: float = 0.2
    ) -> "DomainClassifier":
        """Fit on word counts from rows with a non-null label. If there are none, the only domain is ''.

        Each domain's frequencies are interpolated with a background distribution weighted by `smoothing`,
        so an unseen word does not rule out a domain with few labelled rows.
        """
        df = labelled_df.select(
            F.col(label_col).cast("string").alias("domain"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        df = df.filter("domain IS NOT NULL")
        domains = sorted(
            row.domain for row in df.select("domain").distinct().take(MAX_DOMAINS + 1)
        ) or [""]
        if len(domains) > MAX_DOMAINS:
            raise ValueError(
                f"{label_col} has more than {MAX_DOMAINS} values; group them into domains first."
            )

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(domains) * WORD_BUCKETS, np.int64)
            for block in split_batches(batches):
                words = split_words(block["text"])
                domain_ids = np.array(
                    list(map(domains.index, block["domain"].tolist()))
                )
                domain_offsets = np.repeat(
                    domain_ids * WORD_BUCKETS, np.diff(words.bounds)
                )
                np.add.at(
                    counts,
                    domain_offsets + hash_to_bucket(words.hashes, WORD_BUCKETS),
                    1,
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "words": counts[counts > 0]}
            )

        sparse_counts = (
            df.mapInArrow(count_words, "cell long, words long")
            .groupBy("cell")
            .sum("words")
            .toArrow()
        )
        counts = np.zeros((len(domains), WORD_BUCKETS))
        counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed = (1 - smoothing) * frequencies + smoothing * (
            frequencies.mean(axis=0) + 1 / WORD_BUCKETS
        ) / 2
        return cls(tuple(domains), np.log(smoothed).astype(np.float32))

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and posterior distribution over domains.

        Words are not independent, so the log-likelihood of n words is divided by sqrt(n). A text
        with no words gets a uniform distribution.
        """
        words = split_words(texts)
        buckets = hash_to_bucket(words.hashes, self.log_probabilities.shape[1])
        counts = np.diff(words.bounds)
        logits = np.column_stack(
            [
                row_sums(log_probs[buckets], words.bounds)
                for log_probs in self.log_probabilities
            ]
        )
        odds = np.exp(
            (logits - logits.max(axis=1, keepdims=True))
            / np.sqrt(np.maximum(counts, 1))[:, None]
        )
        return counts, odds / odds.sum(axis=1, keepdims=True)
