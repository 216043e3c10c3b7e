"""Regularised linear regression and random forests on MLlib, and a closed-form harmonic fit per series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rookwork.functions.columns import aliased_columns
from rookwork.functions.randomness import DEFAULT_SEED
from rookwork.models.shards import choose_shard_count
from rookwork.sources.tables import create_summary_df

# A covariance determinant below this fraction of the squared trace is rounding error, so the matrix is singular.
_SINGULARITY_TOLERANCE = 1e-13


class TrainingSummary(NamedTuple):
    """A linear model's parameters, iteration count, and objective value before and after each iteration."""

    intercept: float
    coefficients: list[float]
    iterations: int
    objective_history: list[float]


def fit_elastic_net(
    train: DataFrame,
    features: Sequence[str],
    penalty: float = 0.3,
    l1_ratio: float = 0.8,
    max_iterations: int = 10,
) -> PipelineModel | None:
    """Regress `label` on the features with L1 and L2 regularisation. Return None if `train` is empty."""
    if train.isEmpty():
        return None
    # With the default tolerance, the solver stops a few decimal places short of the optimum.
    regression = LinearRegression(
        maxIter=max_iterations, regParam=penalty, elasticNetParam=l1_ratio, tol=1e-15
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            regression,
        ]
    ).fit(train)


def get_training_summary(model: PipelineModel) -> TrainingSummary:
    """Return the parameters and convergence history of a model from `fit_elastic_net`."""
    lr_model = model.stages[-1]
    summary = lr_model.summary
    coefficients = lr_model.coefficients.toArray().tolist()
    return TrainingSummary(
        lr_model.intercept,
        coefficients,
        summary.totalIterations,
        summary.objectiveHistory,
    )


def fit_forest(
    train: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    max_categories: int | None = 4,
    n_trees: int = 20,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = DEFAULT_SEED,
    n_shards: int | None = None,
) -> PipelineModel | None:
    """Fit a random forest to `label`, or return None if `train` is empty. Low-cardinality features are categorical.

    MLlib's bootstrap sampling depends on partitioning and row order, so rows are first repartitioned into `n_shards`
    and sorted by key. Like the seed, `n_shards` therefore affects the samples. By default it scales with the row
    count to bound the shard size.
    """
    n_rows = train.count()
    if n_rows == 0:
        return None
    stages = [VectorAssembler(inputCols=list(features), outputCol="features")]
    if max_categories:
        stages.append(
            VectorIndexer(
                maxCategories=max_categories, inputCol="features", outputCol="indexed"
            )
        )
    forest = RandomForestRegressor(
        featuresCol=stages[-1].getOutputCol(),
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )
    n_partitions = n_shards or choose_shard_count(
        n_rows, n_rows * (len(features) + n_trees)
    )
    sorted_df = (
        train.repartition(n_partitions, *key)
        .sortWithinPartitions(*key)
        .select(*features, "label")
        .persist()
    )
    try:
        model = Pipeline(stages=[*stages, forest]).fit(sorted_df)
    finally:
        sorted_df.unpersist()
    # MLlib requires a training row for every category, so the category for unseen values is added after fitting.
    for indexer in model.stages[1:-1]:
        indexer.set(indexer.handleInvalid, "keep")
    return model


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add a `prediction` column, which is null if `model` is None (no training data)."""
    if model is None:
        return df.selectExpr("*", "double(NULL) AS prediction")
    return model.transform(df).select(*df.columns, "prediction")


def with_test_rmse(predictions_df: DataFrame) -> DataFrame:
    """Add the root mean squared error of the 'test' subset to every row as `test_rmse`."""
    rmse_df = predictions_df.where("subset = 'test'").agg(
        expr("sqrt(avg(pow(label - prediction, 2)))")
    )
    return predictions_df.withColumn("test_rmse", rmse_df.scalar())


def describe_forest(spark: SparkSession, model: PipelineModel | None) -> DataFrame:
    """Return one row per tree with its size, ascending numeric split thresholds, and leaf values from left to right."""
    trees = model.stages[-1].trees if model else []
    tree_rows = [
        (tree_no, tree.depth, tree.numNodes, tree.toDebugString)
        for tree_no, tree in enumerate(trees)
    ]
    return create_summary_df(
        spark, tree_rows, "tree_no int, depth int, n_nodes int, outline string"
    ).selectExpr(
        "* EXCEPT (outline)",
        r"sort_array(cast(regexp_extract_all(outline, r'<= (\S+)\)') AS array<double>)) AS thresholds",
        r"cast(regexp_extract_all(outline, r'Predict: (\S+)') AS array<double>) AS leaf_values",
    )


def fit_harmonic(points_df: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Fit y = cos_coef * cos(x) + sin_coef * sin(x) + intercept per series by least squares, and report the `mse`.

    A single aggregation computes the covariances, and the 2x2 system is solved with column expressions. The results
    are null where the solution is not unique.
    """
    covariances = {
        left + right: f"covar_pop({left}, {right})"
        for left, right in ("cc", "ss", "yy", "cs", "cy", "sy")
    }
    is_solvable = f"cc + ss > 1e-20D AND cc * ss - cs * cs > {_SINGULARITY_TOLERANCE!r}D * pow(cc + ss, 2)"
    derived_cols = aliased_columns(
        intercept="y - cos_coef * c - sin_coef * s",
        mse="abs(yy - cos_coef * cy - sin_coef * sy)",
    )
    return (
        points_df.selectExpr("*", "cos(x) AS c", "sin(x) AS s")
        .groupBy(*series_key)
        .agg(
            *aliased_columns(
                n_points="count(*)", c="avg(c)", s="avg(s)", y="avg(y)", **covariances
            )
        )
        .selectExpr("*", f"if({is_solvable}, cc * ss - cs * cs, NULL) AS det")
        .selectExpr(
            "*",
            "(cy * ss - sy * cs) / det AS cos_coef",
            "(sy * cc - cy * cs) / det AS sin_coef",
        )
        .select(*series_key, "n_points", "cos_coef", "sin_coef", *derived_cols)
    )
