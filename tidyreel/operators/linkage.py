"""Probabilistic record linkage (Fellegi and Sunter, 1969) without enumerating row pairs.

The model needs the number of pairs for each agreement pattern: the set of fields on which a pair
agrees, encoded as a bit mask. Rows that agree on a set of fields form a group, and a group of n rows
contains n(n - 1)/2 pairs, so grouping by every set of fields gives exact counts over all pairs in
the table. The cost doubles with each field, so use about five.

Not all values are equally identifying. A ``<field>_trust`` column, from 0 to 1, weights the
evidence from agreeing on that value, during both training and scoring.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import all_matching_labels
from tidyreel.operators.lookup import join_aggregates

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-9
_EPSILON = 1e-15


@dataclass(frozen=True)
class MatchModel:
    """Per-field agreement rates for matches (m probabilities) and non-matches (u probabilities)."""

    fields: tuple[str, ...]
    match_share: float
    agree_if_same: tuple[float, ...]
    agree_if_different: tuple[float, ...]

    def log_odds(self) -> np.ndarray:
        """Return the log odds that two rows match, indexed by agreement pattern."""
        agreement = _build_agreement_matrix(len(self.fields))

        def log_likelihood(rates: tuple[float, ...]) -> np.ndarray:
            return np.log(np.where(agreement, rates, 1 - np.array(rates))).sum(axis=1)

        prior = np.log(self.match_share / (1 - self.match_share))
        return (
            prior
            + log_likelihood(self.agree_if_same)
            - log_likelihood(self.agree_if_different)
        )

    def probabilities(self) -> np.ndarray:
        """Return the match probability for each pattern, assuming all trust weights are 1."""
        return 1 / (1 + np.exp(-self.log_odds()))


def find_agreement_groups(
    df: DataFrame, id_col: str, fields: Sequence[str]
) -> DataFrame:
    """Return each group of two or more rows that agree on a pattern's fields. Nulls never agree.

    The columns are ``pattern``, ``fingerprint``, ``size``, ``trust``, ``first_id`` and ``last_id``.
    """
    fingerprints = _compute_fingerprints(df, id_col, fields, range(1, 2 ** len(fields)))
    return (
        fingerprints.groupBy("pattern", "fingerprint")
        .agg(
            F.count("*").alias("size"),
            F.min(prod(_trust_weights(fields))).alias("trust"),
            F.min(id_col).alias("first_id"),
            F.max(id_col).alias("last_id"),
        )
        .filter("size > 1")
    )


def count_patterns(groups: DataFrame, row_count: int, field_count: int) -> list[float]:
    """Return the number of pairs that agree on exactly the fields of each pattern.

    Each pair is weighted by the squared trust of its shared values, one factor for each row.
    """
    ordered_pair_count = F.expr("sum(trust * trust * size * (size - 1))")
    inclusive_counts = dict(groups.groupBy("pattern").agg(ordered_pair_count).collect())
    inclusive_counts[0] = row_count * (row_count - 1)
    pair_counts = [
        inclusive_counts.get(pattern, 0) / 2 for pattern in range(2**field_count)
    ]
    for bit in (1 << field for field in range(field_count)):
        for pattern in range(len(pair_counts)):
            if not pattern & bit:
                pair_counts[pattern] -= pair_counts[pattern | bit]
    return [max(count, 0) for count in pair_counts]


def fit_match_model(pair_counts: Sequence[float], fields: Sequence[str]) -> MatchModel:
    """Fit the model to the output of `count_patterns` by unsupervised expectation maximisation.

    Pairs that agree on more than half of the fields are initialised as matches.
    """
    agreement = _build_agreement_matrix(len(fields))
    counts = np.array(pair_counts, dtype=float)
    posterior = (agreement.mean(axis=1) > 0.5).astype(float)

    def estimate_rates(weights: np.ndarray) -> np.ndarray:
        return ((weights @ agreement + 0.5) / (weights.sum() + 1)).clip(
            max=1 - _EPSILON
        )

    for _ in range(_MAX_ITERATIONS):
        expected_matches = counts * posterior
        u_probs = estimate_rates(counts - expected_matches)
        # Agreeing on one more field must never make a match less likely.
        m_probs = np.maximum(estimate_rates(expected_matches), u_probs)
        match_share = (expected_matches.sum() + _EPSILON) / (counts.sum() + 1)
        model = MatchModel(tuple(fields), match_share, tuple(m_probs), tuple(u_probs))
        posterior, previous_posterior = model.probabilities(), posterior
        if np.abs(posterior - previous_posterior).max() < _TOLERANCE:
            break
    return model


def find_best_matches(
    df: DataFrame, id_col: str, groups: DataFrame, model: MatchModel, threshold: float
) -> DataFrame:
    """Return each row's best match in the table, if its probability is at least ``threshold``.

    The columns are ``id_col``, ``match_id``, ``agreeing_fields`` and ``match_probability``.
    """
    match_probs = model.probabilities()
    candidate_patterns = [
        pattern
        for pattern, prob in enumerate(match_probs)
        if pattern and prob >= threshold
    ]
    match_weights = np.log(
        np.divide(model.agree_if_same, model.agree_if_different)
    ).tolist()
    trust_penalty = sum(
        (1 - trust) * weight
        for trust, weight in zip(_trust_weights(model.fields), match_weights)
    )
    log_odds = F.get(F.lit(model.log_odds().tolist()), "pattern") - trust_penalty
    join_keys = ["pattern", "fingerprint"]
    scored = _compute_fingerprints(df, id_col, model.fields, candidate_patterns).select(
        id_col, *join_keys, log_odds.alias("log_odds")
    )
    # Spark's size estimate ignores the explode to one row per pattern, so without the hint
    # it would try to broadcast data many times the size of the table.
    memberships = join_aggregates(
        scored.hint("merge"),
        groups.filter(F.col("pattern").isin(candidate_patterns)),
        join_keys,
    )
    candidate = F.struct(
        "log_odds",
        "pattern",
        F.expr(f"if({id_col} = first_id, last_id, first_id) AS match_id"),
    )
    best = (
        memberships.groupBy(id_col)
        .agg(F.max(candidate).alias("best"))
        .select(id_col, "best.*")
    )
    agreement_flags = {
        name: F.getbit("pattern", F.lit(bit)) == 1
        for bit, name in enumerate(model.fields)
    }
    matches = best.select(
        id_col,
        "match_id",
        all_matching_labels(agreement_flags).alias("agreeing_fields"),
        F.expr("1 / (1 + exp(-log_odds)) AS match_probability"),
    )
    return matches.filter(F.col("match_probability") >= threshold)


def _compute_fingerprints(
    df: DataFrame, id_col: str, fields: Sequence[str], patterns: Sequence[int]
) -> DataFrame:
    """Compute a 64-bit hash of each row's values for each pattern whose fields are all non-null."""
    non_null_mask = sum(
        F.isnotnull(name).cast("int") * (1 << bit) for bit, name in enumerate(fields)
    )
    trust_cols = [f"{name}_trust" for name in fields]
    with_trust = df.withColumns(
        {name: F.lit(1.0) for name in trust_cols if name not in df.columns}
    )
    hashed = with_trust.select(
        id_col,
        non_null_mask.alias("filled"),
        *[F.xxhash64(name).alias(name) for name in fields],
        *trust_cols,
    )
    masked_hashes = [
        F.expr(f"if(getbit(pattern, {bit}) = 1, {name}, 0)")
        for bit, name in enumerate(fields)
    ]
    return (
        hashed.withColumn(
            "pattern", F.explode(F.lit(list(patterns)).cast("array<int>"))
        )
        .filter("(pattern & filled) = pattern")
        .select(
            id_col,
            "pattern",
            F.xxhash64(*masked_hashes).alias("fingerprint"),
            *trust_cols,
        )
    )


def _trust_weights(fields: Sequence[str]) -> list[Column]:
    """Return each field's trust weight, or 1 for fields outside the row's pattern."""
    return [
        F.expr(f"pow({name}_trust, getbit(pattern, {bit}))")
        for bit, name in enumerate(fields)
    ]


def _build_agreement_matrix(field_count: int) -> np.ndarray:
    return (np.arange(2**field_count)[:, None] >> np.arange(field_count) & 1).astype(
        bool
    )
