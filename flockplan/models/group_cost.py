"""Estimate a group's minimum cost from its size and routes, without running the solver.

The model is a weighted linear regression. A single aggregation computes the normal equations for every fold,
leaving a linear system with only one unknown per feature.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockplan.models.folds import ALL_FOLDS, FOLDS
from flockplan.session import create_literal_df

# Each feature is an aggregate over a group's members and their outbound and return flight options.
_FEATURES = {
    "base": "1",
    "companions": "count(*) - 1",
    "root_size": "sqrt(count(*))",
    "lowest_fares": "sum(lowest_fare)",
    "usual_fares": "sum(usual_fare)",
    "usual_arrival_wait": "count(*) * max(usual_arrival) - sum(usual_arrival)",
    "usual_departure_wait": "sum(usual_departure) - count(*) * min(usual_departure)",
    "first_arrival_wait": "count(*) * max(first_arrival) - sum(first_arrival)",
    "last_departure_wait": "sum(last_departure) - count(*) * min(last_departure)",
}
# The ridge penalty, as a fraction of one group's weight. It matters only when there are few groups.
_RIDGE_PENALTY = 0.01
_WEIGHTS_SCHEMA = "model int, weights array<double>"


def group_features(problems: DataFrame) -> DataFrame:
    """Compute the model inputs for each group: ``group_id, group_size, features``."""

    def mean_sql(array_column: str) -> str:
        return f"aggregate({array_column}, 0D, (total, value) -> total + value) / size({array_column})"

    members = problems.selectExpr(
        "group_id",
        "inline(arrays_zip(out_price, out_arrive_min, return_price, return_depart_min))",
    ).selectExpr(
        "group_id",
        "array_min(out_price) + array_min(return_price) AS lowest_fare",
        f"{mean_sql('out_price')} + {mean_sql('return_price')} AS usual_fare",
        f"{mean_sql('out_arrive_min')} AS usual_arrival",
        f"{mean_sql('return_depart_min')} AS usual_departure",
        "array_min(out_arrive_min) AS first_arrival",
        "array_max(return_depart_min) AS last_departure",
    )
    features = ", ".join(f"double({feature})" for feature in _FEATURES.values())
    return members.groupBy("group_id").agg(
        F.expr("count(*) AS group_size"), F.expr(f"array({features}) AS features")
    )


class GroupCostModel:
    """Group cost models saved in ``model_dir``."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        self._spark, self._folder = spark, model_dir

    @classmethod
    def train(cls, examples: DataFrame, model_dir: str) -> GroupCostModel:
        """Train on :func:`group_features` plus ``fold`` and ``min_cost``, and save to a new ``model_dir``.

        Groups are weighted to minimise the error per traveller; otherwise a few large groups would
        dominate the fit.
        """
        dim = len(_FEATURES) + 1
        sums_sql = ", ".join(
            f"sum(weight * point[{i}] * point[{j}])"
            for i, j in zip(*np.triu_indices(dim))
        )
        points = examples.selectExpr(
            "fold",
            "array_append(features, double(min_cost)) AS point",
            "pow(group_size, -2) AS weight",
        )
        folds = (
            points.groupBy("fold")
            .agg(F.expr(f"array({sums_sql}) AS sums"), F.expr("count(*) AS size"))
            .collect()
        )

        models = []
        for model_id in range(ALL_FOLDS, FOLDS):
            train_folds = [fold for fold in sorted(folds) if fold["fold"] != model_id]
            moments = np.zeros((dim, dim))
            moments[np.triu_indices(dim)] = np.sum(
                [fold["sums"] for fold in train_folds], axis=0
            )
            weights = _solve_ridge(
                moments + np.triu(moments, 1).T,
                sum(fold["size"] for fold in train_folds),
            )
            models.append((model_id, weights.tolist()))
        spark = examples.sparkSession
        create_literal_df(spark, models, _WEIGHTS_SCHEMA).write.parquet(
            f"{model_dir}/weights"
        )
        return cls(spark, model_dir)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_cost`` to the :func:`group_features` of new groups."""
        return self._predict(features, str(ALL_FOLDS))

    def predict_held_out(self, examples: DataFrame) -> DataFrame:
        """Add an out-of-fold ``predicted_cost`` to training groups, based on their ``fold``."""
        return self._predict(examples, "fold")

    def _predict(self, groups: DataFrame, model_id_sql: str) -> DataFrame:
        model_weights = F.broadcast(
            self._spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{self._folder}/weights")
        )
        prediction_sql = " + ".join(
            f"weights[{index}] * features[{index}]" for index in range(len(_FEATURES))
        )
        with_weights = groups.selectExpr("*", f"{model_id_sql} AS model").join(
            model_weights, "model"
        )
        return with_weights.selectExpr(
            *groups.columns, f"{prediction_sql} AS predicted_cost"
        )


def _solve_ridge(moments: np.ndarray, group_count: int) -> np.ndarray:
    """Solve the ridge normal equations. The last row and column of ``moments`` correspond to the label."""
    gram, target = moments[:-1, :-1], moments[:-1, -1]
    penalty = _RIDGE_PENALTY * np.diag(gram) / max(group_count, 1) + 1e-9
    return np.linalg.solve(gram + np.diag(penalty), target)
