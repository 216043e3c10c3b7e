"""DuckDB SQL equivalents of the `plans.molecules` jobs that use neither random sampling nor hashing."""

HORIZON_REWARD = """
    SELECT DISTINCT decision_id, candidate_no, 40 - step AS steps_left,
        CASE WHEN atoms IS NOT NULL AND isfinite(quality) THEN quality * 0.9 ^ steps_left ELSE 0 END AS reward
    FROM molecule_candidates"""

PENALIZED_SCORE = """
    SELECT DISTINCT decision_id, candidate_no, coalesce(list_max(ring_sizes), 0) AS largest_ring,
        CASE WHEN isfinite(logp) AND isfinite(sa) THEN round(logp - sa - greatest(largest_ring - 6, 0), 6) END AS score
    FROM molecule_candidates"""
