"""Predict the probability that a starter finishes in the points."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.measures import IS_POINTS_FINISH, POINTS_BY_POSITION
from lapledger.operators.combine import join_summary
from lapledger.operators.constraints import TableProvider
from lapledger.operators.learning import fit_probability_model, with_probability
from lapledger.plans.common import dated_races
from lapledger.sources.scratch import materialize
from lapledger.sources.store import open_output

# Grid positions beyond this cap are treated as equally unlikely to score.
GRID_POSITION_CAP = 30

# Pseudo-count of starts that smooths form toward a prior of 0.5, which also covers newcomers.
PRIOR_STARTS = 6

FEATURES = {
    "on_grid": "double(start_position >= 1)",
    "grid_lead": (
        f"if(start_position >= 1, greatest(1 - start_position / {GRID_POSITION_CAP}, 0), 0)"
    ),
    "scoring_share": f"least({len(POINTS_BY_POSITION)} / field_size, 1)",
    "driver_form": "nvl(driver_id_form, 0.5D)",
    "team_form": "nvl(team_id_form, 0.5D)",
}


def predict_points_finish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_before: date = date(2023, 1, 1),
) -> DataFrame:
    """Train on races before ``train_before`` and predict points probabilities for the rest.

    Features are grid position, field size, and driver and team scoring rates in the previous
    calendar year. The model is saved and then reloaded for inference. The mean squared errors
    of the model and of a constant baseline are written to ``points_model_error``.
    """
    store = open_output(spark, data_dir, out_dir)
    starts = materialize(_build_start_features(store)).withColumn(
        "training", F.col("race_day") < train_before
    )
    subfolder = f"points_model/{uuid4().hex}"
    model_path = store.folder.path(subfolder)
    fit_probability_model(starts.where("training"), list(FEATURES), "scored").save(
        model_path
    )

    model = GeneralizedLinearRegressionModel.load(model_path)
    test_df = with_probability(
        starts.where("NOT training"), model, list(FEATURES), "probability"
    )
    predictions = store.stage(
        "points_predictions", test_df.select("race_results_id", "scored", "probability")
    )
    base_rate = starts.where("training").selectExpr("avg(double(scored))").first()[0]
    label = F.col("scored").cast("double")
    errors = predictions.select(
        F.expr("count(*) AS results"),
        F.avg((label - F.col("probability")) ** 2).alias("model_error"),
        F.avg((label - F.lit(base_rate)) ** 2).alias("baseline_error"),
    )
    store.stage("points_model_error", errors)
    store.publish(points_model=subfolder)
    return predictions


def _build_start_features(tables: TableProvider) -> DataFrame:
    """Return each dated result with its label and the features known before the race starts."""
    dated_results = tables["race_results"].join(dated_races(tables), "race_id")
    results = materialize(
        dated_results.selectExpr(
            "race_results_id",
            "race_id",
            "driver_id",
            "team_id",
            "start_position",
            "race_day",
            "year(race_day) AS year",
            f"({IS_POINTS_FINISH}) IS TRUE AS scored",
        )
    )
    field_sizes = results.groupBy("race_id").agg(F.expr("count(*) AS field_size"))
    starts = join_summary(results, field_sizes, ["race_id"])
    form_sql = f"(count_if(scored) + {PRIOR_STARTS} / 2) / (count(*) + {PRIOR_STARTS})"
    for key in ("driver_id", "team_id"):
        lagged_groups = results.groupBy(key, F.expr("year + 1 AS year"))
        starts = join_summary(
            starts,
            lagged_groups.agg(F.expr(f"{form_sql} AS {key}_form")),
            [key, "year"],
        )
    features = (f"{expression} AS {name}" for name, expression in FEATURES.items())
    return starts.selectExpr("race_results_id", "race_day", "scored", *features)
