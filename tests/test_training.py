"""Tests for distributed training, checked against a single-node NumPy reference and by accuracy on held-out data."""

import json
import math
import os
import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD

from rookwork.models import supervised
from rookwork.models.shards import CachedShards, _pack_batches, choose_shard_count
from rookwork.plans import molecules_sql, neural
from rookwork.sources.datasets import read_quarantine, read_report
from rookwork.sources.storage import materialize
from rookwork.sources.tables import CREDIT_FEATURES
from tests.support import assert_same_rows, file_lines, land, run_sql


def read_report_as_pandas(location, name):
    return read_report(location, name).toPandas()


def test_sigmoid_unit_matches_single_node_full_batch_adam(spark, large_dir, location):
    accounts = pd.read_parquet(
        f"{large_dir}/credit_accounts.parquet", columns=[*CREDIT_FEATURES, "defaulted"]
    )
    accounts = accounts[np.isfinite(accounts).all(axis=1)]
    y = accounts.pop("defaulted").to_numpy()
    x = ((accounts - accounts.mean()) / accounts.std(ddof=0)).assign(bias=1.0)
    w = m = v = np.zeros(13)
    for t in range(1, 101):
        p = 1 / (1 + np.exp(-x.to_numpy() @ w))
        g = x.to_numpy().T @ (2 * (p - y) * p * (1 - p)) / len(y)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g**2
        w = w - 0.01 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    loss = np.mean((1 / (1 + np.exp(-x.to_numpy() @ w)) - y) ** 2)

    weights_df = neural.fit_sigmoid_unit(spark, large_dir, location.path)
    assert_same_rows(
        weights_df, [(term, weight, loss) for term, weight in zip(x.columns, w)]
    )
    assert sorted(read_report_as_pandas(location, "history").step) == list(range(101))


def test_credit_default_classifier_beats_base_rate(spark, small_dir, location):
    scored = neural.credit_default_classifier(
        spark, small_dir, location.path
    ).toPandas()
    test, base_rate = (
        scored[scored.subset == "test"],
        scored[scored.subset == "train"].defaulted.mean(),
    )

    def mean_nll(p):
        return -np.log(np.where(test.defaulted == 1, p, 1 - p)).mean()

    assert len(test) == (scored.subset == "dev").sum() == math.ceil(len(scored) / 5)
    assert mean_nll(test.p_default) <= 0.9 * mean_nll(base_rate)
    assert (scored.predicted == (scored.p_default > 0.5)).all()
    assert read_report_as_pandas(
        location, "history"
    ).subset.value_counts().to_dict() == {"train": 50, "dev": 50}

    sheets = neural.score_credit_sheets(
        spark, small_dir, weights=f"{location.path}/weights"
    ).toPandas()
    test = sheets.dropna()
    assert len(test) > 200 and mean_nll(test.p_default) <= 0.9 * mean_nll(
        test.defaulted.mean()
    )


def test_saved_credit_weights_reproduce_training_scores(
    spark, small_dir, location, tmp_path
):
    scored_row = neural.credit_default_classifier(
        spark, small_dir, location.path, epochs=1
    ).first()
    account = (
        pd.read_parquet(f"{small_dir}/credit_accounts.parquet")
        .set_index("account_id")
        .loc[scored_row.account_id]
    )
    features = ",".join(str(account[name]) for name in CREDIT_FEATURES)
    lines = [
        f"1,1,{features},1",
        "header",
        f"7,2,{features},1",
        f"x,,{features},2",
        "1," * 13 + "n/a,0",
        "1,2",
    ]
    data_dir = land(tmp_path, file_lines=file_lines("sheets", lines))
    scored_df = neural.score_credit_sheets(
        spark, data_dir, location.path, f"{location.path}/weights"
    )
    expected_score = (scored_row.p_default, scored_row.predicted)
    assert_same_rows(
        scored_df,
        [
            (1, 3, 1, *expected_score),
            (1, 4, None, *expected_score),
            (1, 5, 0, None, None),
        ],
    )
    assert_same_rows(read_quarantine(location, "sheets").select("line"), [("1,2",)])


def test_saved_song_weights_reproduce_training_predictions(spark, small_dir, location):
    expected_df = neural.song_year_regressor(
        spark, small_dir, location.path, steps=3
    ).drop("subset")
    scored_df = neural.score_song_files(
        spark, small_dir, weights=f"{location.path}/weights"
    )
    assert_same_rows(scored_df.dropna(), expected_df)
    assert scored_df.where("prediction IS NULL").count() > 0


def test_song_year_regressor_beats_mean_baseline(spark, small_dir):
    test = (
        neural.song_year_regressor(spark, small_dir).where("subset = 'test'").toPandas()
    )
    assert math.sqrt(
        np.mean((test.year - test.prediction) ** 2)
    ) <= 0.8 * test.year.std(ddof=0)


def test_image_classifier_accuracy_is_well_above_chance(spark, large_dir, location):
    scored = neural.train_image_classifier(spark, large_dir, location.path).toPandas()
    test = scored[scored.role == "test"]
    accuracy = (test.label == test.predicted).mean()
    assert (scored.role == "dev").sum() == (len(scored) - len(test)) // 5
    assert accuracy >= 0.45 and read_report_as_pandas(
        location, "test_metrics"
    ).accuracy[0] == pytest.approx(accuracy)
    assert sorted(set(read_report_as_pandas(location, "history").epoch)) == [
        1,
        *range(5, 51, 5),
    ]


def test_full_batch_updates_are_independent_of_shard_count(spark, monkeypatch):
    df = spark.range(90).selectExpr(
        "id", "id % 2 AS label", "sin(id) AS x", "1 AS constant"
    )
    single_shard_result = supervised.fit_sigmoid_unit(
        df, ["id"], ["x", "constant"], steps=2
    ).result.toArrow()
    monkeypatch.setattr("rookwork.models.shards._ROWS_PER_SHARD", 2)
    assert_same_rows(
        supervised.fit_sigmoid_unit(df, ["id"], ["x", "constant"], steps=2).result,
        single_shard_result,
    )


def test_shard_count_scales_with_data_size():
    assert choose_shard_count(10**9, 12 * 10**9) == 4000
    assert choose_shard_count(10**9, 3072 * 10**9) == 384_000
    assert choose_shard_count(0, 0) == 1


def test_fingerprint_critic_beats_steps_left_baseline(spark, large_dir):
    scored = neural.train_candidate_critic(spark, large_dir).toPandas()
    train = scored[scored.subset == "train"]
    test = scored[scored.subset == "test"]
    baseline = test.steps_left.map(train.groupby("steps_left").reward.mean())
    assert (
        len(scored) == len(run_sql(molecules_sql.HORIZON_REWARD, large_dir))
        and np.isfinite(scored.value).all()
    )
    assert (
        np.mean((test.reward - test.value) ** 2)
        <= np.mean((test.reward - baseline) ** 2) / 2
    )


def test_critic_improves_on_held_out_episodes(spark, small_dir):
    history = (
        neural.train_actor_critic(spark, small_dir)
        .where("subset = 'test'")
        .orderBy("epoch")
        .collect()
    )
    assert len(history) == 6 and history[-1].value_loss < history[0].value_loss / 2
    assert history[-1].loss == pytest.approx(
        history[-1].policy_loss + history[-1].value_loss
    )


@pytest.fixture
def fetched(monkeypatch):
    """Record the size in bytes of each result collected to the driver, using shards of 20 rows."""
    sizes, original_collect = [], RDD.collect

    def spy_collect(rdd):
        collected = original_collect(rdd)
        sizes.append(len(pickle.dumps(collected)))
        return collected

    monkeypatch.setattr(RDD, "collect", spy_collect)
    monkeypatch.setattr("rookwork.models.shards._ROWS_PER_SHARD", 20)
    return sizes


@pytest.mark.parametrize(("n_rows", "n_shards"), [(60, 2), (60, 7), (2, 7)])
def test_executors_aggregate_each_shard_once_in_order(
    spark, monkeypatch, n_rows, n_shards
):
    monkeypatch.setattr("rookwork.models.shards._RESULTS_PER_MERGE", 2)
    df = spark.range(n_rows).selectExpr(
        "id", "'train' AS subset", "array(1F) AS inputs"
    )
    with (
        CachedShards(df, ["id"], count=n_shards) as shards,
        shards.summing(
            lambda subsets: {"keys": subsets["train"]["key_no"].tolist()}, 1 << 20
        ) as aggregate,
    ):
        assert aggregate() == aggregate() == {"keys": list(range(n_rows))}


def measure_max_task_result_bytes(spark, log_dir, action):
    """Return the largest task result size of `action` in bytes, including metrics, using an event log in `log_dir`."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return max(
        event["Task Metrics"]["Result Size"]
        for event in events
        if "Task Metrics" in event
    )


def test_aggregation_does_not_leak_argument_temp_files(spark):
    df = spark.range(5).selectExpr("id", "'train' AS subset", "array(1F) AS inputs")
    with (
        CachedShards(df, ["id"]) as shards,
        shards.summing(lambda _, params: {"sum": params.sum()}, 8) as aggregate,
    ):
        files_before = set(os.listdir(spark.sparkContext._temp_dir))
        assert aggregate(np.ones(300_000)) == {"sum": 300_000}
        assert set(os.listdir(spark.sparkContext._temp_dir)) == files_before


def test_pack_batches_consumes_one_batch_at_a_time():
    batches = iter(
        [
            pa.record_batch({"id": [n], "subset": ["train"], "inputs": [[1.0]]})
            for n in range(5)
        ]
    )
    next(_pack_batches(["id"], ["inputs"], batches))
    assert len(list(batches)) == 4


def test_key_spanning_arrow_batches_gets_one_index(spark, configure):
    def list_keyed_inputs(subsets):
        return {
            name: list(zip(arrays["key_no"], arrays["inputs"][:, 0]))
            for name, arrays in subsets.items()
        }

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    subset_expr = "if(id < 60, 'train', 'test') AS subset"
    df = spark.range(90).selectExpr(
        "id div 10 AS rollout", "id", subset_expr, "array(id % 10) AS inputs"
    )
    with (
        CachedShards(df, ["rollout"], ["id"], count=1) as shards,
        shards.summing(list_keyed_inputs, 1000) as aggregate,
    ):
        assert aggregate() == {
            "train": list(np.ndindex(6, 10)),
            "test": list(np.ndindex(3, 10)),
        }
