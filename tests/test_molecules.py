"""Tests for candidate sampling and graph fingerprints against pure Python references."""

import math
from collections import defaultdict

import numpy as np
import pytest

from rookwork.models.fingerprints import (
    compute_graph_fingerprints,
    pack_observation,
    unpack_observations,
)
from rookwork.operators import molecules
from rookwork.plans import molecules as jobs
from tests.support import assert_same_rows, frame, read_landed_rows


def reference_neighbourhoods(atoms, bonds):
    """Return the distinct (radius, label) pairs, with labels represented as nested tuples."""
    labels = list(atoms or [])
    bond_tuples = [tuple(bond.values()) for bond in bonds or [] if bond]
    valid_bonds = [
        (a, b, order)
        for a, b, order in bond_tuples
        if a != b and {a, b} <= set(range(len(labels)))
    ]
    edges = {
        edge for a, b, order in valid_bonds for edge in [(a, b, order), (b, a, order)]
    }
    neighbourhoods = {(0, label) for label in labels}
    for radius in (1, 2, 3):
        adjacency = [
            sorted((order, labels[b]) for a, b, order in edges if a == atom)
            for atom in range(len(labels))
        ]
        labels = [
            (label, tuple(neighbours)) for label, neighbours in zip(labels, adjacency)
        ]
        neighbourhoods |= {(radius, label) for label in labels}
    return neighbourhoods


def test_fingerprints_count_distinct_neighbourhoods(spark, small_dir):
    fingerprints = {
        row[:2]: row for row in jobs.graph_fingerprints(spark, small_dir).collect()
    }
    bits_by_labels = defaultdict(set)
    for candidate in read_landed_rows(small_dir, "molecule_candidates"):
        labels = reference_neighbourhoods(candidate["atoms"], candidate["bonds"])
        row = fingerprints[candidate["decision_id"], candidate["candidate_no"]]
        assert row.n_labels == len(labels) >= len(row.bits) >= bool(labels)
        assert row.bits == sorted(set(row.bits) & set(range(2048)))
        bits_by_labels[frozenset(labels)].add(tuple(row.bits))
    assert all(len(bit_sets) == 1 for bit_sets in bits_by_labels.values())
    assert sum(len(row.bits) for row in fingerprints.values()) >= 0.9 * sum(
        row.n_labels for row in fingerprints.values()
    )


def test_fingerprints_ignore_atom_order_and_invalid_bonds(spark):
    chain = [(0, 1, 1), (1, 2, 2)]
    graphs = [
        (["C", "N", "O"], chain),
        (
            ["O", "C", "N"],
            [
                (0, 2, 2),
                (2, 1, 1),
                (1, 2, 1),
                (1, 1, 1),
                (0, 3, 1),
                (-1, 0, 1),
                (None, 1, 1),
                None,
            ],
        ),
        (["C", "N", "O", "C"], chain),
        (["C"], None),
        (["C", "N", "O"], [(0, 1, 2), (1, 2, 1)]),
        (None, chain),
        ([], []),
    ]
    rows = [
        {"candidate_no": n, "atoms": atoms, "bonds": bonds}
        for n, (atoms, bonds) in enumerate(graphs)
    ]
    result_df = compute_graph_fingerprints(
        frame(spark, "molecule_candidates", rows * 2), ["candidate_no"]
    ).orderBy("candidate_no")
    base, renumbered, with_isolated_atom, isolated_atom, other, invalid, empty = (
        set(row.bits) for row in result_df.collect()
    )
    assert (
        base == renumbered != other
        and with_isolated_atom == base | isolated_atom
        and invalid == empty == set()
    )


def test_observation_packing_round_trips(spark):
    fingerprints_df = frame(
        spark, "bits array<int>, steps_left int", [([0, 31, 32, 2047], 10), ([], 0)]
    )
    packed = [
        row[0]
        for row in fingerprints_df.select(
            pack_observation("bits", "steps_left")
        ).collect()
    ]
    set_bits, empty = unpack_observations(np.array(packed, np.int32))
    assert (
        np.flatnonzero(set_bits).tolist() == [0, 31, 32, 2047, 2048]
        and set_bits[-1] == 0.25
        and not empty.any()
    )


def test_candidates_are_sampled_by_softmax_probability(spark, large_dir):
    decisions = defaultdict(dict)
    for candidate in read_landed_rows(large_dir, "molecule_candidates"):
        decisions[candidate["decision_id"]][candidate["candidate_no"]] = candidate[
            "logit"
        ]
    chosen = jobs.choose_candidate(spark, large_dir).collect()
    residuals = []
    assert {row.decision_id: row.n_candidates for row in chosen} == {
        key: len(group) for key, group in decisions.items()
    }
    for row in (row for row in chosen if row.chosen_no is not None):
        logits = {
            no: x
            for no, x in decisions[row.decision_id].items()
            if x is not None and math.isfinite(x)
        }
        probs = dict(
            zip(
                logits,
                np.exp([*logits.values()] - np.logaddexp.reduce([*logits.values()])),
            )
        )
        assert row.top_probability == pytest.approx(max(probs.values()))
        assert row.chosen_probability == pytest.approx(probs[row.chosen_no])
        residuals.append(
            row.chosen_probability - sum(prob**2 for prob in probs.values())
        )
    assert residuals and abs(sum(residuals)) <= 1.5 * math.sqrt(len(residuals))


def test_choose_candidate_ignores_non_finite_scores(spark):
    rows = [(1, 0, math.nan, None), (1, 1, None, math.inf)]
    rows += [(2, 0, math.inf, 3.0), (2, 1, 750.0, 1.0), (2, 2, -750.0, 2.0)]
    candidates_df = frame(
        spark,
        "decision_id bigint, candidate_no int, logit double, value double",
        rows * 2,
    )
    assert_same_rows(
        molecules.choose_candidate(candidates_df),
        [(1, 2, None, None, None, None), (2, 3, 3.0, 1.0, 1, 1.0)],
    )
