"""Jobs that fit linear, random forest, naive Bayes and single-parameter models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rookwork.functions.columns import all_finite, double_literal, aliased_columns
from rookwork.models import bayes, regression, search
from rookwork.operators.metrics import compute_regression_metrics
from rookwork.operators.relational import union_all
from rookwork.operators.sampling import random_split
from rookwork.session import run_concurrently
from rookwork.sources.datasets import write_report
from rookwork.sources.lines import (
    LINE_KEY,
    parse_numeric_rows,
    read_folder,
    parse_series_points,
)
from rookwork.sources.storage import materialize, resolve_output_folder
from rookwork.sources.tables import (
    ACCOUNT_KEY,
    CREDIT_FEATURES,
    read_table,
    create_summary_df,
)

# Feature columns in each folder's CSV files. The label is the last column.
_FEATURES = {"gate_or": ("in_1", "in_2"), "gate_xor": ("in_1", "in_2"), "sine": ("x",)}
_GATES = ("gate_or", "gate_xor")
_GATE_MODEL = (
    "folder string, intercept double, coef_1 double, coef_2 double, iterations int"
)


def gate_elastic_net(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an elastic net per logic gate, write `objective_history` and `residuals`, and return a summary."""
    location = resolve_output_folder(spark, output, "gates")
    gate_dfs = {gate: _read_labelled_folder(spark, data_dir, gate) for gate in _GATES}
    models = run_concurrently(
        spark,
        *(
            partial(regression.fit_elastic_net, gate_dfs[gate], _FEATURES[gate])
            for gate in _GATES
        ),
    )
    predictions_df = union_all(
        [
            regression.predict(model, gate_dfs[gate])
            for gate, model in zip(_GATES, models)
        ]
    )
    summaries = {
        gate: regression.get_training_summary(model)
        for gate, model in zip(_GATES, models)
        if model
    }
    parameter_rows = [
        (gate, summary.intercept, *summary.coefficients, summary.iterations)
        for gate, summary in summaries.items()
    ]
    objective_rows = [
        (gate, *entry)
        for gate, summary in summaries.items()
        for entry in enumerate(summary.objective_history)
    ]
    history_df = create_summary_df(
        spark, objective_rows, "folder string, iteration int, objective double"
    )
    residuals_df, _ = run_concurrently(
        spark,
        lambda: write_report(
            predictions_df.selectExpr("*", "label - prediction AS residual"),
            location,
            "residuals",
        ),
        lambda: write_report(history_df, location, "objective_history"),
    )
    return (
        compute_regression_metrics(residuals_df, ["folder"])
        .join(create_summary_df(spark, parameter_rows, _GATE_MODEL), "folder")
        .selectExpr(
            "folder",
            "n_rows",
            *_round_to_six_decimals("intercept", "coef_1", "coef_2", "rmse", "r2"),
            "iterations",
        )
    )


def sine_elastic_net_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net to about 70% of the sine points; return all predictions and the test RMSE."""
    points_df = random_split(_read_labelled_folder(spark, data_dir, "sine"), LINE_KEY)
    model = regression.fit_elastic_net(
        points_df.where("subset = 'train'"), _FEATURES["sine"]
    )
    predictions_df = regression.with_test_rmse(regression.predict(model, points_df))
    return predictions_df.selectExpr(
        *LINE_KEY, "x", "label AS y", "subset", "prediction", "test_rmse"
    )


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest to about 70% of each dataset (OR, XOR, sine); return all predictions and the test RMSE."""

    def fit_and_evaluate(folder: str) -> DataFrame:
        split_df = random_split(
            _read_labelled_folder(spark, data_dir, folder), LINE_KEY
        )
        model = regression.fit_forest(
            split_df.where("subset = 'train'"), LINE_KEY, _FEATURES[folder]
        )
        predictions_df = regression.with_test_rmse(regression.predict(model, split_df))
        return predictions_df.select(
            "folder", *LINE_KEY, "label", "subset", "prediction", "test_rmse"
        )

    return union_all(
        run_concurrently(
            spark, *(partial(fit_and_evaluate, folder) for folder in _FEATURES)
        )
    )


def describe_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest to all sine points and return the structure of each tree."""
    model = regression.fit_forest(
        _read_labelled_folder(spark, data_dir, "sine"),
        LINE_KEY,
        _FEATURES["sine"],
        max_categories=None,
    )
    return regression.describe_forest(spark, model)


def fit_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate class priors and per-feature normal distributions from the complete, labelled credit accounts."""
    labelled_df = _read_complete_accounts(spark, data_dir).where("defaulted IN (0, 1)")
    return bayes.fit_gaussian_nb(labelled_df, CREDIT_FEATURES, "defaulted")


def score_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both naive Bayes log scores and the predicted class for each complete account, labelled or not."""
    scored_df = bayes.score_gaussian_nb(
        _read_complete_accounts(spark, data_dir),
        fit_gaussian_nb(spark, data_dir),
        [0, 1],
    )
    return scored_df.select(*ACCOUNT_KEY, "log_score_0", "log_score_1", "predicted")


def fit_harmonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sinusoid with period 2 * pi to each file in 'waves'."""
    fits_df = regression.fit_harmonic(
        parse_series_points(read_folder(spark, data_dir, "waves")), ["file_id"]
    )
    return fits_df.selectExpr(
        "file_id",
        "n_points",
        *_round_to_six_decimals("cos_coef", "sin_coef", "intercept", "mse"),
    )


def fit_gradient_descent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a slope to the sine points by gradient descent on the MSE; write each iteration's slope to `history`."""
    points_df = _read_sine_points(spark, data_dir)
    derivative = search.make_mse_derivative(points_df)
    slope_history, converged = (
        search.gradient_descent(derivative) if derivative else ([], False)
    )
    history_df = create_summary_df(
        spark, enumerate(slope_history, start=1), "iteration int, slope double"
    )
    write_report(
        history_df, resolve_output_folder(spark, output, "gradient-descent"), "history"
    )
    slope = double_literal(slope_history[-1] if slope_history else None)
    summary_columns = aliased_columns(
        n_points="count(*)",
        slope=slope,
        loss=f"avg(pow({slope} * x - y, 2))",
        iterations=str(len(slope_history)),
        converged=str(converged),
    )
    return points_df.agg(*summary_columns).where("n_points > 0")


def cross_entropy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slope that minimises absolute error on the sine points using the cross-entropy method."""
    points_df = materialize(_read_sine_points(spark, data_dir))
    search_result = search.cross_entropy_search(
        points_df, lambda slope: F.abs(points_df["y"] - slope * points_df["x"])
    )
    slope = double_literal(search_result.mean)
    summary_columns = aliased_columns(
        n_points="count(*)",
        slope=slope,
        variance=double_literal(search_result.variance),
        rounds=str(search_result.refits),
        loss=f"avg(abs(y - {slope} * x))",
    )
    return points_df.agg(*summary_columns).where("n_points > 0")


def _read_labelled_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    labelled_df = parse_numeric_rows(
        read_folder(spark, data_dir, folder), [*_FEATURES[folder], "label"]
    )
    return labelled_df.withColumn("folder", lit(folder))


def _read_sine_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_numeric_rows(read_folder(spark, data_dir, "sine"), ["x", "y"]).select(
        "x", "y"
    )


def _read_complete_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_accounts").where(
        all_finite(CREDIT_FEATURES)
    )


def _round_to_six_decimals(*column_names: str) -> list[str]:
    return [f"round({name}, 6) AS {name}" for name in column_names]
