"""Jobs that sample, score and featurize an agent's candidate molecules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookwork.models import fingerprints
from rookwork.operators import molecules
from rookwork.sources.tables import read_table, spread


def choose_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one candidate per decision in proportion to its policy weight, and include the decision's max value."""
    return molecules.choose_candidate(
        read_table(spark, data_dir, "molecule_candidates")
    )


def horizon_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's reward as its quality discounted by the steps remaining in the episode."""
    return molecules.compute_horizon_reward(
        read_table(spark, data_dir, "molecule_candidates")
    )


def penalized_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's penalized logP: logP minus synthetic accessibility and a large-ring penalty."""
    return molecules.compute_penalized_score(
        read_table(spark, data_dir, "molecule_candidates")
    )


def graph_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's 2,048-bit fingerprint from atom neighbourhoods up to radius 3."""
    candidates = spread(read_table(spark, data_dir, "molecule_candidates"))
    return fingerprints.compute_graph_fingerprints(candidates, molecules.CANDIDATE_KEY)
