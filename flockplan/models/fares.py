"""Predict the expected fare of a flight, as a baseline for detecting mispriced records.

Log price is modelled as an intercept plus departure time, duration and route effects. Each effect is a
mean residual shrunk towards zero, so sparse data and unseen routes fall back on the rest of the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockplan.models.folds import ALL_FOLDS, EXPLODE_TRAINING_MODELS_SQL, fold_id_sql
from flockplan.operators.skew import lookup_join
from flockplan.settings import MINUTES_PER_DAY

# Log prices are summed in fixed point (millionths), so the model doesn't depend on row order.
_UNIT = 1_000_000
# Pseudocounts for shrinkage: the number of zero-effect flights added to each time band and each route.
_BAND_PRIOR, _ROUTE_PRIOR = 3, 1
# When fitting route effects, clip each flight's residual from the profile to this bound (a factor of two).
_MAX_RESIDUAL = 700_000

_BAND_MINUTES = 30
# Departure time and duration bands share one index range, with departure bands first.
_DEPARTURE_BAND_SQL = f"int(depart_min div {_BAND_MINUTES})"
_DURATION_BAND_SQL = f"int(({MINUTES_PER_DAY} + pmod(arrive_min - depart_min, {MINUTES_PER_DAY})) div {_BAND_MINUTES})"
_PROFILE_VALUE_SQL = (
    f"level + effects[{_DEPARTURE_BAND_SQL}] + effects[{_DURATION_BAND_SQL}]"
)

_PROFILES_SCHEMA = "model int, level bigint, effects array<bigint>"
_ROUTES_SCHEMA = "model int, origin string, dest string, route_effect bigint"


class FareModel:
    """Fare models saved in ``model_dir``."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        self._spark, self._folder = spark, model_dir

    @classmethod
    def train(cls, flights: DataFrame, model_dir: str) -> FareModel:
        """Train on the ``flights`` with a positive price and save the models to a new ``model_dir``."""
        model = cls(flights.sparkSession, model_dir)
        examples = flights.filter("price > 0").selectExpr(
            "origin",
            "dest",
            "depart_min",
            "arrive_min",
            fold_id_sql("line_no"),
            f"bigint({_UNIT} * ln(price)) AS y",
        )
        _fit_profiles(examples).write.parquet(f"{model_dir}/profiles")
        residual_sql = f"greatest(-{_MAX_RESIDUAL}, least({_MAX_RESIDUAL}, y - ({_PROFILE_VALUE_SQL})))"
        route_effect = F.expr(
            f"sum({residual_sql}) div (count(*) + {_ROUTE_PRIOR}) AS route_effect"
        )
        with_profiles = examples.selectExpr("*", EXPLODE_TRAINING_MODELS_SQL).join(
            model._profiles(), "model"
        )
        with_profiles.groupBy("model", "origin", "dest").agg(
            route_effect
        ).write.parquet(f"{model_dir}/routes")
        return model

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to new flights, based on their route and times."""
        return self._predict(flights, str(ALL_FOLDS))

    def predict_held_out(self, flights: DataFrame) -> DataFrame:
        """Add ``fold`` and an out-of-fold ``predicted_price`` to training flights."""
        return self._predict(flights.selectExpr("*", fold_id_sql("line_no")), "fold")

    def _predict(self, flights: DataFrame, model_id_sql: str) -> DataFrame:
        routes = self._spark.read.schema(_ROUTES_SCHEMA).parquet(
            f"{self._folder}/routes"
        )
        with_model_id = flights.selectExpr("*", f"{model_id_sql} AS model")
        joined = lookup_join(
            with_model_id,
            routes,
            ["model", "origin", "dest"],
            spread_by=flights.columns,
            how="left",
        )
        prediction_sql = f"coalesce(exp(({_PROFILE_VALUE_SQL} + coalesce(route_effect, 0)) / {_UNIT}), 0D)"
        return joined.join(self._profiles(), "model", "left").selectExpr(
            *flights.columns, f"{prediction_sql} AS predicted_price"
        )

    def _profiles(self) -> DataFrame:
        """Load the profiles, which are small enough to broadcast: one row per model, with one effect per band."""
        return F.broadcast(
            self._spark.read.schema(_PROFILES_SCHEMA).parquet(
                f"{self._folder}/profiles"
            )
        )


def _fit_profiles(examples: DataFrame) -> DataFrame:
    banded = examples.selectExpr(
        "fold",
        "y",
        f"explode(array({_DEPARTURE_BAND_SQL}, {_DURATION_BAND_SQL})) AS band",
    )
    by_fold = banded.groupBy("fold", "band").agg(
        F.expr("sum(y) AS total"), F.expr("count(*) AS size")
    )
    by_band = by_fold.selectExpr("*", EXPLODE_TRAINING_MODELS_SQL).groupBy(
        "model", "band"
    )
    by_model = by_band.agg(
        F.expr("sum(total) AS total"), F.expr("sum(size) AS size")
    ).groupBy("model")
    model_stats = by_model.agg(
        F.expr("sum(total) div sum(size) AS level"),
        F.expr(
            "map_from_entries(collect_list(struct(band, struct(total, size)))) AS bands"
        ),
    )
    effect_sql = f"(bands[band].total - level * bands[band].size) div (bands[band].size + {_BAND_PRIOR})"
    last_band = 2 * MINUTES_PER_DAY // _BAND_MINUTES - 1
    return model_stats.selectExpr(
        "model",
        "level",
        f"transform(sequence(0, {last_band}), band -> coalesce({effect_sql}, 0)) AS effects",
    )
