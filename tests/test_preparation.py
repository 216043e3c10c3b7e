"""Tests for data profiling, dataset splits, resampling and categorical indexing."""

import math
from collections import Counter

import numpy as np
import pytest

from rookwork.operators import features, profiling, sampling
from rookwork.plans import preparation
from rookwork.sources.tables import read_table
from tests.support import assert_same_rows, frame, land, read_landed_rows


@pytest.fixture
def odd_columns(spark):
    rows = [(0.1, 0.0, None)] * 20 + [
        (0.1, 100.0, 5.0),
        (math.nan, math.inf, None),
        (None, 0.0, None),
    ]
    return frame(spark, "constant double, `with gap` double, single double", rows)


def test_null_and_nan_are_missing_but_infinity_is_not(odd_columns):
    profile_df = profiling.profile_nulls(odd_columns, odd_columns.columns)
    assert_same_rows(
        profile_df,
        [
            ("constant", 2, 200 / 23),
            ("with gap", 0, 0.0),
            ("single", 22, 2200 / 23),
            ("total", 24, 2400 / 69),
        ],
    )


def test_outlier_detection_ignores_non_finite_values(odd_columns):
    profile_df = profiling.profile_columns(odd_columns, odd_columns.columns)
    assert_same_rows(
        profile_df.select("column_name", "n_missing", "deviation", "n_outliers"),
        [
            ("constant", 2, 0.0, 0),
            ("with gap", 1, 100 / math.sqrt(22), 1),
            ("single", 22, None, 0),
        ],
    )


def test_empty_table_profiles_include_every_column(spark, tmp_path):
    data_dir = land(tmp_path, credit_accounts=[])
    assert_same_rows(
        preparation.null_profile(spark, data_dir).drop("column_name"), [(0, None)] * 14
    )
    assert_same_rows(
        preparation.outlier_share(spark, data_dir).drop("column_name"),
        [(None, None, 0, None)] * 13,
    )


def test_categories_are_indexed_with_zero_first(spark):
    df = frame(
        spark,
        "few double, many double",
        [(-1.0, 1.0), (0.0, 2.0), (-0.0, 3.0), (7.0, 4.0), (3.0, 5.0)],
    )
    indexed_df = features.index_categoricals(df, ["few", "many"]).select(
        "features", "n_categorical"
    )
    assert_same_rows(
        indexed_df,
        [
            ([index, value], 1)
            for index, value in zip([1.0, 0.0, 0.0, 3.0, 2.0], np.arange(1.0, 6))
        ],
    )


def test_labels_are_indexed_by_frequency_then_lexicographically(spark):
    df = frame(
        spark,
        "major string",
        [("b",), ("b",), ("a",), ("B",), ("",), (None,), (None,), (None,)],
    )
    indexed_df = features.index_labels(df, "major").distinct()
    assert_same_rows(indexed_df, [("b", 0), ("", 1), ("B", 2), ("a", 3), (None, None)])


def test_normalize_pixels_drops_invalid_images(spark, tmp_path):
    suffixes = [[255], [], [None], [256], [-1]]
    images = [
        (n, "train", None, [0] * 3071 + suffix) for n, suffix in enumerate(suffixes)
    ] + [(9, "test", 1, None)]
    normalized_df = preparation.normalize_pixels(spark, land(tmp_path, images=images))
    assert_same_rows(normalized_df, [(0, None, [-1.0] * 3071 + [1.0])])


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(0, {}), (1, {"test": 1}), (11, {"test": 3, "dev": 3, "train": 5})],
)
def test_three_way_split_handles_small_inputs(spark, n_rows, sizes):
    split_df = sampling.exact_split(
        spark.range(n_rows), ["id"], subset=sampling.three_way
    )
    assert Counter(row.subset for row in split_df.collect()) == sizes


def test_exact_splits_have_exact_sizes_and_no_id_order_bias(spark, large_dir):
    split = preparation.exact_split(spark, large_dir).toPandas()
    assert split.account_id.is_unique and len(split) == 15_000
    assert split.three_way.value_counts().to_dict() == {
        "train": 9000,
        "dev": 3000,
        "test": 3000,
    }
    assert split.dev_split.value_counts().to_dict() == {"train": 12_000, "dev": 3000}
    assert split.test_split.value_counts().to_dict() == {"train": 11_250, "test": 3750}
    for _, is_low_id in (split.account_id < split.account_id.median()).groupby(
        split.three_way
    ):
        assert abs(is_low_id.sum() - len(is_low_id) / 2) <= 2.5 * math.sqrt(
            len(is_low_id)
        )


def test_random_split_assigns_about_seventy_percent_of_each_label_to_train(
    spark, large_dir
):
    split = preparation.random_split(spark, large_dir).toPandas()
    for _, is_train in (split.subset == "train").groupby(split.defaulted, dropna=False):
        assert abs(is_train.sum() - 0.7 * len(is_train)) <= 2.5 * math.sqrt(
            len(is_train)
        )


def test_each_epoch_is_an_independent_permutation(spark, small_dir):
    batches = preparation.assign_minibatches(spark, small_dir).toPandas()
    assert (batches.batch_no == batches.position // 128).all()
    permutations = (
        batches.pivot(index="account_id", columns="epoch", values="position")
        .to_numpy()
        .T
    )
    assert len(permutations) == 3 and (np.sort(permutations) == np.arange(1500)).all()
    assert np.abs(
        np.corrcoef([*permutations, np.arange(1500)]) - np.eye(4)
    ).max() <= 5 / math.sqrt(1500)


def test_minibatch_assignment_is_independent_of_partitioning(
    spark, small_dir, configure
):
    accounts_df = read_table(spark, small_dir, "credit_accounts").select("account_id")
    expected = sampling.assign_minibatches(
        accounts_df, ["account_id"], 128, 2
    ).toArrow()
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        sampling.assign_minibatches(accounts_df.repartition(5), ["account_id"], 128, 2),
        expected,
    )


def test_oversampling_draws_uniformly_with_replacement(spark, large_dir):
    labels = {
        row["account_id"]: row["defaulted"]
        for row in read_landed_rows(large_dir, "credit_accounts")
    }
    class_counts = Counter(labels.values())
    sampled_df = preparation.oversample_minority(spark, large_dir)
    assert sampled_df.subtract(
        read_table(spark, large_dir, "credit_accounts").drop("sex")
    ).isEmpty()
    sample_counts = Counter(
        row.account_id for row in sampled_df.select("account_id").collect()
    )
    assert all(
        sample_counts[account] == (label == 0)
        for account, label in labels.items()
        if label != 1
    )
    assert sample_counts.total() == 2 * class_counts[0]
    n_unsampled = class_counts[0] + class_counts[1] - len(sample_counts)
    expected = class_counts[1] * (1 - 1 / class_counts[1]) ** class_counts[0]
    assert abs(n_unsampled - expected) <= 5 * math.sqrt(expected) + 2


def test_oversampling_keeps_majority_class_when_minority_is_empty(spark):
    df = frame(spark, "id int, label int", [(1, 0), (2, None), (3, 2)])
    assert_same_rows(sampling.oversample_minority(df, ["id"], "label"), [(1, 0)])
