"""Scoring and selection of the candidate molecules in each agent decision.

Molecular descriptors must be provided as input columns; computing them is out of scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rookwork.functions.columns import finite_or_null, aliased_columns
from rookwork.functions.randomness import DEFAULT_SEED, uniform
from rookwork.operators.joins import with_group_stats

CANDIDATE_KEY = ("decision_id", "candidate_no")
# Number of steps in a molecule-editing episode.
HORIZON = 40


def choose_candidate(candidates: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample one candidate per decision from the softmax of the finite logits, and report the maximum finite value.

    Uses the Gumbel-max trick (argmax of the logits plus Gumbel noise) to avoid a cumulative sum per decision.
    """
    cleaned = candidates.select(*CANDIDATE_KEY, "logit", "value").withColumns(
        {n: finite_or_null(n) for n in ("logit", "value")}
    )
    weighted = (
        with_group_stats(
            cleaned.distinct(), ["decision_id"], *aliased_columns(_top="max(logit)")
        )
        .withColumn("_chance", uniform(CANDIDATE_KEY, seed, "candidate"))
        .selectExpr(
            "*",
            "exp(logit - _top) AS _weight",
            "logit - _top - ln(-ln(_chance)) AS _noisy",
        )
    )
    return weighted.groupBy("decision_id").agg(
        *aliased_columns(
            n_candidates="int(count(*))",
            best_value="max(value)",
            top_probability="1 / sum(_weight)",
            chosen_no="max_by(candidate_no, _noisy)",
            chosen_probability="max_by(_weight, _noisy) / sum(_weight)",
        )
    )


def compute_horizon_reward(
    candidates: DataFrame, discount: float = 0.9, horizon: int = HORIZON
) -> DataFrame:
    """Compute each candidate's reward as its quality discounted by the remaining steps; invalid molecules get 0."""
    is_valid = "atoms IS NOT NULL AND quality != 0 AND abs(quality) < double('inf')"
    return candidates.selectExpr(
        *CANDIDATE_KEY,
        f"{horizon} - step AS steps_left",
        f"if({is_valid}, quality * pow({discount!r}D, {horizon} - step), 0) AS reward",
    ).distinct()


def compute_penalized_score(candidates: DataFrame, max_ring_size: int = 6) -> DataFrame:
    """Compute each candidate's penalized logP: logP minus synthetic accessibility minus a ring penalty.

    The penalty is the number of atoms by which the largest ring exceeds `max_ring_size`.
    """
    descriptors = candidates.withColumns(
        {
            "logp": finite_or_null("logp"),
            "sa": finite_or_null("sa"),
            "largest_ring": expr("coalesce(array_max(ring_sizes), 0)"),
        }
    )
    score_expr = (
        f"round(logp - sa - greatest(largest_ring - {max_ring_size}D, 0), 6) AS score"
    )
    return descriptors.selectExpr(*CANDIDATE_KEY, "largest_ring", score_expr).distinct()
