"""Compute points from the stored ``positions`` table, so totals reflect any corrections to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.combine import join_summary, union_all
from lapledger.operators.constraints import TableProvider
from lapledger.plans.common import driver_names, team_names
from lapledger.plans.loading.first_load import first_sheet_scale, without_bonus_points
from lapledger.schemas import INITIAL_SCHEMAS
from lapledger.sources.scratch import materialize
from lapledger.sources.store import publishing


def rescore_from_stored_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correct the stored points scale and return team and driver points before and after.

    A missing scale is initialized from the first race sheet, exactly as entered. The correction
    removes the bonus point from second place.
    """
    schema = INITIAL_SCHEMAS["positions"]
    with publishing(spark, data_dir, out_dir) as store:
        if not store.can_read("positions"):
            store.stage("positions", first_sheet_scale(store["race_sheets"]), schema)
        before = points_by_stored_scale(store)
        store.stage("positions", without_bonus_points(store["positions"]), schema)
        after = points_by_stored_scale(store)
    keys = ["report_name", "driver_id", "team_id"]
    totals = after.selectExpr(*keys, "total AS total_after")
    return join_summary(
        before.withColumnRenamed("total", "total_before"), totals, keys, "inner"
    )


def points_by_stored_scale(tables: TableProvider) -> DataFrame:
    """Compute the 'team_points' and 'driver_points' reports using the ``positions`` table."""
    scale = tables["positions"].withColumnRenamed("position_id", "finish_position")
    points = materialize(
        tables["race_results"]
        .join(scale, "finish_position")
        .groupBy("driver_id", "team_id")
        .agg(
            F.expr("count(*) AS points_finishes"),
            F.expr("sum(finish_points_award) AS total"),
        )
    )
    measures = ("points_finishes", "total")
    team_totals = points.groupBy("team_id").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    reports = {
        "team_points": team_totals.join(
            team_names(tables).toDF("team_id", "name"), "team_id"
        ),
        "driver_points": points.join(
            driver_names(tables).toDF("driver_id", "name"), "driver_id"
        ),
    }
    labelled = (
        df.withColumn("report_name", F.lit(name)) for name, df in reports.items()
    )
    return union_all(labelled).select(
        "report_name", "driver_id", "team_id", "name", *measures
    )
