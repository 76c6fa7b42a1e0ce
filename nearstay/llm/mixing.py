"""Sampling rates that mix a corpus to target domain weights, given soft domain assignments.

A document with n tokens, rate r and posterior p adds n * r * p to each domain's expected token count.
The rates minimize the squared errors between those totals and their targets, each divided by the domain's
available tokens. They are fitted by accelerated projected gradient descent, with one aggregation over all
documents per step. Measured per token, the gradient has a Lipschitz constant of 1, so the step size needs no tuning.

Each step is recorded as one value per domain. Replaying the steps computes a document's rate from its
posterior alone, so rates are never stored, joined or collected. Tokens are words.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearstay.llm.arrays import map_blocks
from nearstay.llm.corpus import stored
from nearstay.llm.domains import DomainClassifier


@dataclass(frozen=True)
class SamplingRateRule:
    """The initial rate, the maximum rate, and each step's momentum and per-domain descent direction."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's sampling rate and the change made by the last gradient update."""
        rates = prev_rates = lookahead = np.full(len(posteriors), self.start)
        for momentum, direction in self.steps:
            lookahead = rates + momentum * (rates - prev_rates)
            prev_rates = rates
            rates = np.clip(lookahead + posteriors @ direction, 0, self.max_rate)
        return rates, rates - lookahead


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture, with the available, target and expected token counts of each domain."""

    classifier: DomainClassifier
    rule: SamplingRateRule
    supply: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float] | None = None,
        budget: float | None = None,
        max_rate: float = 4.0,
        tolerance: float = 1e-5,
    ) -> "Mixture":
        """Fit sampling rates in [0, `max_rate`], iterating until the token-weighted RMS update is within `tolerance`.

        Domains missing from `weights` get zero weight. Weights default to the square roots of the available
        token counts. Without a `budget`, the mixture is as large as the corpus: an exhausted domain is capped
        at `max_rate`, and its shortfall is redistributed. Without upsampling that would reproduce the corpus,
        so the mixture then grows only until domains holding half of the weight are exhausted.
        An explicit `budget` is split by weight alone. Infeasible targets yield the closest feasible totals,
        which are reported in `expected`.
        """
        domains = classifier.domains
        if weights and (
            set(weights) - set(domains)
            or min(weights.values()) < 0
            or not any(weights.values())
        ):
            raise ValueError(
                f"Weights must be of the domains {domains}, not negative and not all 0."
            )
        classified_df = stored(
            docs.select(
                _build_rate_column(docs, classifier, SamplingRateRule(1.0, 1.0))
            ).select("rated.*")
        )
        supply = _compute_totals(
            classified_df, SamplingRateRule(1.0, 1.0), len(domains)
        )[0]
        target_weights = (
            np.array([weights.get(domain, 0.0) for domain in domains], float)
            if weights
            else np.sqrt(supply)
        )
        target_weights = target_weights / (target_weights.sum() or 1)
        total_tokens = supply.sum() or 1.0
        if budget is None:
            budget = (
                supply.sum()
                if max_rate > 1
                else max_rate * _budget_without_repeats(supply, target_weights)
            )
            targets = _allocate_budget(budget, target_weights, max_rate * supply)
        else:
            targets = budget * target_weights
        scale = np.maximum(supply, 1)
        rule = SamplingRateRule(float(min(budget / total_tokens, max_rate)), max_rate)
        totals = prev_totals = rule.start * supply
        steps_since_restart, squared_update = 0, np.inf
        while squared_update > tolerance**2 * total_tokens:
            momentum = steps_since_restart / (steps_since_restart + 3)
            direction = (targets - totals - momentum * (totals - prev_totals)) / scale
            rule = replace(rule, steps=(*rule.steps, (momentum, direction)))
            prev_totals, (totals, squared_update) = totals, _compute_totals(
                classified_df, rule, len(domains)
            )
            steps_since_restart = (
                steps_since_restart + 1
                if (targets - totals) / scale @ (totals - prev_totals) > 0
                else 0
            )
        return cls(
            classifier,
            rule,
            *(
                dict(zip(domains, values.tolist()))
                for values in (supply, targets, totals)
            ),
        )

    def rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return `doc_id`, `n_tokens`, the most likely `domain`, `posterior`, `rate` and `copies` for every row.

        `copies` is the rate stochastically rounded using a hash of the ID and text, so duplicate rows and
        reruns get the same result. A null ID is hashed like any other. A null or empty text has no tokens and
        a uniform posterior. Ties between domains are broken by name, in ascending order.
        """
        return self._drawn(docs, seed).select("row.doc_id", "rated.*", "copies")

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the resampled corpus with all columns, emitting each row `copies` times (see `rates`)."""
        replicated_df = self._drawn(docs, seed).selectExpr(
            "row", "explode(array_repeat(true, int(copies)))"
        )
        return replicated_df.select("row.*")

    def _drawn(self, docs: DataFrame, seed: int) -> DataFrame:
        uniform_expr = f"shiftrightunsigned(xxhash64({seed}L, row.doc_id, row.text), 11) / {2**53}D"
        rates_df = docs.select(
            F.struct("*").alias("row"),
            _build_rate_column(docs, self.classifier, self.rule),
        )
        return rates_df.selectExpr("*", f"ceil(rated.rate - {uniform_expr}) AS copies")


def _budget_without_repeats(supply: np.ndarray, weights: np.ndarray) -> float:
    """Return the token budget at which proportional allocation exhausts domains holding half of the weight.

    Each domain is capped at its weighted share of the corpus, so even a dominant one is downsampled.
    The budget is at least half of the corpus, regardless of how many domains are rare.
    """
    if not weights.any():
        return 0.0
    exhaustion_points = supply[weights > 0] / weights[weights > 0]
    order = np.argsort(exhaustion_points)
    weighted_median = exhaustion_points[order][
        np.searchsorted(np.cumsum(weights[weights > 0][order]), 0.5)
    ]
    return max(
        np.minimum(supply, min(weighted_median, supply.sum()) * weights).sum(),
        supply.sum() / 2,
    )


def _allocate_budget(
    budget: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate a budget by weight, redistributing any excess over a domain's limit proportionally to the others."""
    targets = np.zeros(len(weights))
    has_capacity = weights > 0
    while has_capacity.any():
        targets[has_capacity] = (
            (budget - targets[~has_capacity].sum())
            * weights[has_capacity]
            / weights[has_capacity].sum()
        )
        if (targets <= limits).all():
            break
        has_capacity &= targets < limits
        targets = np.minimum(targets, limits)
    return targets


def _build_rate_column(
    docs: DataFrame, classifier: DomainClassifier, rule: SamplingRateRule
) -> Column:
    """Build the `rated` struct column from `text`: token count, domain, posterior and sampling rate."""
    domains = classifier.domains
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        classifier.log_probabilities
    )

    def compute_block_rates(texts: pa.Array) -> pa.Array:
        token_counts, posteriors = DomainClassifier(
            domains, broadcast_log_probs.value
        ).posteriors(texts)
        posterior_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * posteriors.shape[1], posteriors.ravel()
        )
        predicted_domains = pa.array(domains).take(posteriors.argmax(axis=1))
        columns = [
            token_counts,
            predicted_domains,
            posterior_lists,
            rule.rates(posteriors)[0],
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "domain", "posterior", "rate"]
        )

    @F.arrow_udf("n_tokens long, domain string, posterior array<double>, rate double")
    def compute_rates(texts: pa.Array) -> pa.Array:
        return map_blocks(texts, compute_block_rates)

    return compute_rates(F.coalesce("text", F.lit(""))).alias("rated")


def _compute_totals(
    classified_df: DataFrame, rule: SamplingRateRule, num_domains: int
) -> tuple[np.ndarray, float]:
    """Return the expected tokens per domain under `rule`, and the token-weighted sum of its last squared updates."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_domains + 1)
        for batch in batches:
            posteriors = (
                batch["posterior"].flatten().to_numpy().reshape(-1, num_domains)
            )
            rates, updates = rule.rates(posteriors)
            sums += batch["n_tokens"].to_numpy() @ np.column_stack(
                [posteriors * rates[:, None], updates**2]
            )
        yield pa.record_batch({"place": np.arange(num_domains + 1), "amount": sums})

    partial_sums_df = classified_df.select("n_tokens", "posterior").mapInArrow(
        sum_partition, "place long, amount double"
    )
    sums = dict(partial_sums_df.groupBy("place").sum("amount").collect())
    return np.array([sums.get(i, 0.0) for i in range(num_domains)]), sums.get(
        num_domains, 0.0
    )
