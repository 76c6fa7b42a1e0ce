"""Text quality classifier trained with positive-unlabeled (PU) learning, without negative labels.

The corpus is a mixture of positive (high-quality) and negative text. Given the class prior, the risk on
the negatives is the risk on the corpus minus the prior times the risk on the labeled positives.
A model can overfit by driving this estimate below zero, so it is clipped at zero (Kiryo et al., 2017).

The model is linear in document-level features and uses logistic loss. The clipped risk is therefore
convex, and Newton's method minimizes it in about ten aggregations over all rows, without sampling.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.numbers import double
from nearstay.llm.arrays import (
    map_blocks,
    from_binary,
    row_sums,
    offsets_to_row_indices,
)
from nearstay.llm.corpus import materialize_with_size, stored, select_texts
from nearstay.llm.words import chained, split_words
from nearstay.operators.joins import skew_join

# Byte classes whose frequencies are features. Non-ASCII bytes and symbols form two additional classes.
_BYTE_KINDS = {
    "lower_case": ascii_lowercase,
    "upper_case": ascii_uppercase,
    "digits": digits,
    "spaces": " \t",
    "line_breaks": "\n\r",
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
}
_WORD_FEATURES = (
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_phrases",
    "word_length",
    "log_words",
)
FEATURES = (*_BYTE_KINDS, "non_ascii", "symbols", *_WORD_FEATURES)

_NUM_WEIGHTS = 1 + len(FEATURES)
_SCORE_BINS = 1000
_TOLERANCE = 1e-6


class _Quadratic(NamedTuple):
    """Second-order Taylor approximation of a function of the weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def plus(self, other: "_Quadratic", scale: float = 1.0) -> "_Quadratic":
        return _Quadratic(*(left + scale * right for left, right in zip(self, other)))

    def after(self, step: np.ndarray) -> float:
        return self.value + step @ (self.gradient + self.hessian @ step / 2)


_ZERO_QUADRATIC = _Quadratic(
    0.0, np.zeros(_NUM_WEIGHTS), np.zeros((_NUM_WEIGHTS, _NUM_WEIGHTS))
)


class _Losses(NamedTuple):
    """Mean logistic losses for positives with target 1, positives with target 0, and all rows with target 0."""

    missed: _Quadratic
    positives_as_bad: _Quadratic
    all_as_bad: _Quadratic


@dataclass(frozen=True)
class QualityModel:
    """Logistic model holding the estimated class prior and the weights: an intercept, then one per feature."""

    prior: float
    weights: tuple[float, ...] | None

    @classmethod
    def fit(cls, features_df: DataFrame, ridge: float = 1e-3) -> "QualityModel":
        """Fit the model on the output of `describe`.

        Half of the positives train a ranking model, and the other half estimate the class prior from its
        scores. If either half is empty, the model has no weights and treats all text as high quality.
        """
        df = features_df.filter("features IS NOT NULL").select("features", "trusted")
        splits = [
            f"trusted AND pmod(xxhash64(features), 2) = {split}" for split in (0, 1)
        ]
        features = (f"features[{i}]" for i in range(len(FEATURES)))
        variances = (
            f"var_pop(if(trusted, {feature}, null)) + var_pop({feature}) / 1000"
            for feature in features
        )
        count_exprs = (f"count_if({split})" for split in splits)
        *positive_counts, variances = df.selectExpr(
            *count_exprs, f"array({', '.join(variances)})"
        ).first()
        if not all(positive_counts):
            return cls(1.0, None)
        # Scale the L2 penalty by each feature's variance among positives, and increase it when positives are scarce.
        penalty = np.diag(
            (ridge + 2 * _NUM_WEIGHTS / sum(positive_counts))
            * (np.array([0.0, *variances]) + 1e-6)
        )
        train_df, holdout_df = (
            df.withColumn("trusted", F.expr(split)) for split in splits
        )
        ranking_weights = _minimize(
            train_df,
            3 * penalty,
            lambda losses: (losses.missed.plus(losses.all_as_bad), _ZERO_QUADRATIC),
        )
        prior = _estimate_class_prior(holdout_df, ranking_weights)

        def unbiased_risk(losses: _Losses) -> tuple[_Quadratic, _Quadratic]:
            return _ZERO_QUADRATIC.plus(losses.missed, prior), losses.all_as_bad.plus(
                losses.positives_as_bad, -prior
            )

        return cls(prior, tuple(_minimize(df, penalty, unbiased_risk).tolist()))

    def score(self) -> str:
        """Return a SQL expression over `features` for the probability of high quality. Text without words scores 0."""
        return f"if(features IS NULL, 0D, {_probability(self.weights) if self.weights else '1D'})"


def describe(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, text `features`, and a `trusted` flag set if its id is in `trusted_ids`."""
    features_df = select_texts(docs).mapInArrow(
        _extract_features, "doc_id long, features array<double>"
    )
    labels = materialize_with_size(
        trusted_ids.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "true AS trusted"
        ).distinct()
    )
    return stored(
        skew_join(stored(features_df), labels, ["doc_id"], "left").fillna(
            False, "trusted"
        )
    )


def quality_scores(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1, using `trusted_ids` as the positive examples.

    Scores depend only on the text, so identical texts get the same score, and rows with null or duplicate
    ids are scored normally. Null, empty or blank text scores 0. If no document is trusted, all others score 1.
    """
    features_df = describe(docs, trusted_ids)
    return features_df.selectExpr(
        "doc_id", f"{QualityModel.fit(features_df).score()} AS score"
    )


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose quality score is at least `threshold`, preserving all columns."""
    model = QualityModel.fit(describe(docs, trusted_ids))
    features = F.arrow_udf(_feature_column, "array<double>")(
        F.coalesce("text", F.lit(""))
    )
    features_df = docs.select(F.struct("*").alias("row"), features.alias("features"))
    return features_df.filter(f"{model.score()} >= {double(threshold)}").select("row.*")


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "features": _feature_column(batch["text"])}
        )


def _feature_column(column: pa.Array) -> pa.Array:
    return map_blocks(column, _features)


def _features(column: pa.Array) -> pa.Array:
    """Compute `FEATURES` for each text, or null if it has no words. Fractions are square-root transformed."""
    words = split_words(column)
    hashes = words.hashes
    word_offsets = words.bounds
    lengths = words.ends - words.starts
    counts = np.diff(word_offsets)
    positions = (
        np.arange(len(hashes)) - word_offsets[offsets_to_row_indices(word_offsets)]
    )
    lag1, lag2 = (np.where(positions >= lag, np.roll(hashes, lag), 0) for lag in (1, 2))
    trigrams = chained(chained(lag2, lag1), hashes)
    word_stats = [
        lengths <= 3,
        hashes == lag1,
        _mark_duplicates(hashes, word_offsets),
        _mark_duplicates(trigrams, word_offsets),
        lengths,
    ]
    *fractions, mean_length = (
        row_sums(values, word_offsets) / np.maximum(counts, 1) for values in word_stats
    )
    features = np.vstack(
        [
            np.sqrt([*_byte_fractions(column).T, *fractions]),
            np.log1p([mean_length, counts]),
        ]
    ).T
    offsets = np.arange(len(column) + 1) * len(FEATURES)
    return pa.ListArray.from_arrays(
        offsets, features.ravel(), mask=pa.array(counts == 0)
    )


def _byte_fractions(column: pa.Array) -> np.ndarray:
    """Return the fraction of each text's bytes in each byte class."""
    num_classes = len(_BYTE_KINDS) + 2
    byte_classes = np.where(
        np.arange(256) >= 0x80, num_classes - 2, num_classes - 1
    ).astype(np.uint8)
    for class_id, characters in enumerate(_BYTE_KINDS.values()):
        byte_classes[list(characters.encode())] = class_id
    data, offsets = from_binary(column)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * num_classes + byte_classes[data],
        minlength=len(column) * num_classes,
    )
    return counts.reshape(-1, num_classes) / np.maximum(np.diff(offsets), 1)[:, None]


def _mark_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag duplicate values within each row. Flags follow sorted order, so only per-row counts are meaningful."""
    is_duplicate = np.zeros(len(hashes), bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_hashes = np.sort(hashes[start:end])
        is_duplicate[start + 1 : end] = sorted_hashes[1:] == sorted_hashes[:-1]
    return is_duplicate


def _probability(weights) -> str:
    terms = (
        f"{double(weight)} * features[{i}]" for i, weight in enumerate(weights[1:])
    )
    return f"1 / (1 + exp(-({double(weights[0])} + {' + '.join(terms)})))"


def _estimate_class_prior(df: DataFrame, ranking_weights: np.ndarray) -> float:
    """Estimate the class prior with Best Bin Estimation (Garg et al., 2021).

    For a score threshold that only positives reach, the prior is the fraction of the corpus above it divided
    by the fraction of labeled positives above it. The chosen threshold minimizes this ratio plus its error margin.
    """
    binned = df.groupBy(
        F.expr(
            f"floor({_SCORE_BINS} * {_probability(ranking_weights.tolist())}) AS bin"
        )
    )
    histogram = sorted(
        binned.agg(F.count_if("trusted"), F.count("*")).collect(), reverse=True
    )
    cum_positives, cum_total = np.cumsum(histogram, axis=0).T[1:]
    recalls = cum_positives[cum_positives > 0] / cum_positives[-1]
    ratios = cum_total[cum_positives > 0] / cum_total[-1] / recalls
    return float(ratios[np.argmin(ratios + 4 / np.sqrt(cum_positives[-1]) / recalls)])


def _minimize(
    df: DataFrame,
    penalty: np.ndarray,
    risk_fn: Callable[[_Losses], tuple[_Quadratic, _Quadratic]],
) -> np.ndarray:
    """Return the weights minimizing L2 penalty + base + max(clipped, 0), where `risk_fn` gives (base, clipped)."""
    weights = np.zeros(_NUM_WEIGHTS)
    step = np.zeros(_NUM_WEIGHTS)
    best_risk = np.inf
    while True:
        candidate = weights + step
        base, clipped = risk_fn(_compute_losses(df, candidate))
        base = base.plus(
            _Quadratic(
                candidate @ penalty @ candidate / 2, penalty @ candidate, penalty
            )
        )
        if (risk := base.value + max(clipped.value, 0)) < best_risk:
            weights = candidate
            best_risk = risk
            step = _newton_step(base, clipped)
            expected_decrease = risk - base.after(step) - max(clipped.after(step), 0)
        else:
            step = step / 2
            expected_decrease = expected_decrease / 2
        if expected_decrease < _TOLERANCE:
            return weights


def _newton_step(base: _Quadratic, clipped: _Quadratic) -> np.ndarray:
    """Find the step that minimizes base + max(clipped, 0) by bisecting on the multiplier of `clipped`."""
    low, high = 0.0, 1.0
    while high - low > _TOLERANCE**2:
        multiplier = (low + high) / 2
        combined = base.plus(clipped, multiplier)
        step = -np.linalg.solve(combined.hessian, combined.gradient)
        low, high = (multiplier, high) if clipped.after(step) > 0 else (low, multiplier)
    return step


def _compute_losses(df: DataFrame, weights: np.ndarray) -> _Losses:
    """Compute the losses in one pass. Each task emits a few hundred partial sums regardless of partition size."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, _NUM_WEIGHTS + 3, _NUM_WEIGHTS))
        for batch in batches:
            inputs = np.insert(
                batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES)),
                0,
                1.0,
                axis=1,
            )
            for total, x in zip(
                sums, (inputs[batch["trusted"].to_numpy(zero_copy_only=False)], inputs)
            ):
                loss = np.logaddexp(0, x @ weights)
                prob = -np.expm1(-loss)
                total += (
                    np.column_stack(
                        [x[:, 0], loss, prob, x * (prob * (1 - prob))[:, None]]
                    ).T
                    @ x
                )
        yield pa.record_batch({"place": np.arange(sums.size), "amount": sums.ravel()})

    sums_df = (
        df.mapInArrow(sum_partition, "place long, amount double")
        .groupBy("place")
        .sum("amount")
    )
    sums = np.array([amount for _, amount in sorted(sums_df.collect())]).reshape(
        2, _NUM_WEIGHTS + 3, _NUM_WEIGHTS
    )
    positive_means, corpus_means = sums / sums[:, :1, :1]
    negative_losses = [
        _Quadratic(means[1, 0], means[2], means[3:])
        for means in (positive_means, corpus_means)
    ]
    margin = _Quadratic(
        positive_means[0] @ weights, positive_means[0], _ZERO_QUADRATIC.hessian
    )
    return _Losses(negative_losses[0].plus(margin, -1), *negative_losses)
