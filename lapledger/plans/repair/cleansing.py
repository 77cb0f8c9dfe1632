"""End-to-end warehouse cleansing, published as a single load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.constraints import TableProvider
from lapledger.plans.analytics.standings import driver_standings
from lapledger.plans.common import driver_names
from lapledger.plans.repair.duplicates import consolidate_drivers
from lapledger.plans.repair.values import stage_corrected_results, stage_standard_names
from lapledger.session import run_concurrently
from lapledger.sources.store import TableStore, publishing

_STANDINGS_KEY = ["calendar_year", "driver_id"]


def cleanse_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correct results and names, deduplicate drivers, and return standings before and after.

    Corrections run first because fixing a car number or team can reveal duplicate results.
    Drivers, results and the logs of all three steps are published atomically. Deleted drivers
    have a null name and null ``*_after`` metrics.
    """
    with publishing(spark, data_dir, out_dir) as store:
        before, *_ = run_concurrently(
            spark,
            partial(_standings, store.draft(), "before"),
            partial(stage_corrected_results, store),
            partial(stage_standard_names, store),
        )
        consolidate_drivers(store)
    cleansed_store = TableStore(spark, store.folder.uri)
    joined = before.join(_standings(cleansed_store, "after"), _STANDINGS_KEY, "full")
    named = joined.join(driver_names(cleansed_store), "driver_id", "left")
    return named.select(
        *_STANDINGS_KEY, "driver_full_name", *joined.drop(*_STANDINGS_KEY).columns
    )


def _standings(tables: TableProvider, when: str) -> DataFrame:
    metric_exprs = (
        f"{name} AS {name}_{when}" for name in ("starts", "points", "standing")
    )
    return driver_standings(tables).selectExpr(*_STANDINGS_KEY, *metric_exprs)
