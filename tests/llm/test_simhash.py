"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from rookwork.llm import queries, simhash
from rookwork.llm.components import connected_components
from rookwork.sources.storage import ScratchDir
from tests.llm.corpora import EDGE_CASE_ROWS, documents, write_corpus, generate_text
from tests.support import assert_same_rows, frame


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_cluster_roots(fingerprints, max_distance):
    clusters = {bits: {bits} for bits in fingerprints}
    for left, right in combinations(clusters, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and clusters[
            left
        ] is not clusters[right]:
            clusters[left] |= clusters[right]
            clusters.update(dict.fromkeys(clusters[right], clusters[left]))
    return {bits: min(cluster) for bits, cluster in clusters.items()}


def test_clusters_match_brute_force_and_dedup_keeps_one_row_per_cluster(spark):
    rng = random.Random(5)
    originals = [generate_text(rng, 400) for _ in range(8)]
    rows = EDGE_CASE_ROWS + [
        (i, f"{rng.choice(originals)} {generate_text(rng, rng.randint(0, 6))}")
        for i in range(60)
    ]
    rows += [(70, "A b"), (71, "a\tB"), (None, "a b"), (72, "x y z " * 25_000)]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_cluster_roots(fingerprints, 4)
    ids_by_root = {}
    for (doc_id, _), bits in zip(rows, fingerprints):
        ids_by_root.setdefault(roots[bits], set()).add(doc_id)
    min_id_by_root = {
        root: min(doc_ids - {None}, default=None)
        for root, doc_ids in ids_by_root.items()
    }
    clusters_df = simhash.near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        clusters_df,
        [
            (row[0], bits, min_id_by_root[roots[bits]])
            for row, bits in zip(rows, fingerprints)
        ],
    )
    assert len(min_id_by_root) < len(set(fingerprints))
    assert_same_rows(
        simhash.drop_near_duplicates(documents(spark, rows)).select("doc_id"),
        zip(min_id_by_root.values()),
    )


@pytest.mark.parametrize(("distance", "max_list"), [(4, 4096), (4, 24), (7, 60)])
def test_components_match_brute_force_when_long_posting_lists_are_intersected_and_tiled(
    spark, distance, max_list
):
    rng, fingerprints = random.Random(6), set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre,
            centre ^ sum(1 << 8 * byte for byte in range(distance)),
        }
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 9)))
            for _ in range(20)
        }
    fingerprints |= {0xABCDEF0123 << 24 | rng.getrandbits(24) for _ in range(150)}
    fingerprints = list(map(signed, fingerprints))
    fingerprints_df = frame(spark, "fingerprint bigint", zip(fingerprints))
    actual = simhash.fingerprint_components(
        fingerprints_df, ScratchDir(spark), distance, max_list
    )
    assert_same_rows(
        actual,
        [
            pair
            for pair in reference_cluster_roots(fingerprints, distance).items()
            if pair[0] != pair[1]
        ],
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(7).sample(range(100, 160), 60)
    edges = [(node + 1, node) for node in range(40)] + [
        (max(pair), min(pair)) for pair in zip(chain, chain[1:])
    ]
    actual = connected_components(
        frame(spark, "node bigint, root bigint", edges), ScratchDir(spark)
    )
    assert_same_rows(
        actual,
        [(node, 0) for node in range(1, 41)]
        + [(node, 100) for node in range(101, 160)],
    )


def test_report_formats_fingerprints_as_16_digit_unsigned_hex(spark, tmp_path):
    rows = [(0, None), *((i, f"word {i}") for i in range(1, 60))]
    report = queries.simhash_groups(spark, write_corpus(tmp_path, rows))
    assert_same_rows(
        report,
        [(i, f"{reference_fingerprint(text) % 2**64:016x}", i) for i, text in rows],
    )


def test_dedup_uses_original_text_without_merging_original_clusters_via_cleaned_text(
    spark,
):
    text_a, text_b, text_c, null_id_text = (
        generate_text(random.Random(seed), 500) for seed in range(4)
    )
    originals = [
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (4, text_b),
        (5, text_a),
        (5, text_b),
        (None, text_a),
    ]
    cleaned = [
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (3, "a rest"),
        (4, "a rest"),
        (5, text_c),
        (6, text_c),
        (None, null_id_text),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, cleaned), documents(spark, originals)
    )
    assert_same_rows(deduplicated_df.select("doc_id"), zip([1, 2, 5, None]))
