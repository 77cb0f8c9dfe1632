"""Approximate analytics using sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions.measures import HAS_LAP_SPEED
from lapledger.functions.times import decade
from lapledger.operators.profiling import SKETCH_BITS
from lapledger.plans.common import race_lookup, results_by_year
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore, publishing

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_season_participation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct driver and team counts per year, per decade and for all time.

    Stores two HyperLogLog sketches per year in ``participation_sketches``. Longer periods are
    computed by merging those sketches, without rescanning the results.
    """
    with publishing(spark, data_dir, out_dir) as store:
        yearly_sketches = (
            results_by_year(store)
            .groupBy("calendar_year")
            .agg(
                F.expr("count(*) AS starts"),
                F.hll_sketch_agg("driver_id", SKETCH_BITS).alias("drivers"),
                F.hll_sketch_agg("team_id", SKETCH_BITS).alias("teams"),
            )
        )
        return combine_participation_sketches(
            store.stage("participation_sketches", yearly_sketches)
        )


def combine_participation_sketches(sketches: DataFrame) -> DataFrame:
    """Merge yearly sketches into estimates for each year, each decade and all time."""
    periods = sketches.withColumn("decade", decade("calendar_year")).selectExpr(
        "*",
        "stack(3, 'year', calendar_year, 'decade', decade, 'all', 0) AS (period_kind, first_year)",
    )
    return periods.groupBy("period_kind", "first_year").agg(
        F.expr("sum(starts) AS starts"),
        F.expr("hll_sketch_estimate(hll_union_agg(drivers)) AS driver_estimate"),
        F.expr("hll_sketch_estimate(hll_union_agg(teams)) AS team_estimate"),
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 of fastest lap speeds per season and host country."""
    tables = TableStore(spark, data_dir)
    races = race_lookup(tables, "calendar_year", "country_location")
    laps = tables["race_results"].where(HAS_LAP_SPEED).join(races, "race_id")
    quantiles = laps.groupBy("calendar_year", "country_location").agg(
        F.expr("count(*) AS lap_count"),
        F.percentile_approx(
            "fastest_lap_speed", [0.1, 0.5, 0.9], QUANTILE_ACCURACY
        ).alias("at"),
    )
    return quantiles.selectExpr(
        "*", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
    ).drop("at")


def sample_races_for_audit(
    spark: SparkSession, data_dir: str, *, per_season: int = 5, seed: int = 1
) -> DataFrame:
    """Sample up to ``per_season`` races with results from each season, for manual spot checks.

    Races are ordered by a seeded hash of their key, so the sample is independent of partitioning.
    Each task shuffles only its local top ``per_season`` rows for each season.
    """
    tables = TableStore(spark, data_dir)
    counts = (
        tables["race_results"]
        .groupBy("race_id")
        .agg(F.expr("count(*) AS result_count"))
    )
    eligible = materialize(
        counts.join(tables["races"].select("race_id", "season_id"), "race_id")
    )
    season_counts = eligible.groupBy("season_id").agg(
        F.expr("count(*) AS eligible_races")
    )
    sample_window = Window.partitionBy("season_id").orderBy(
        F.xxhash64(F.lit(seed), "race_id"), "race_id"
    )
    ranked = eligible.withColumn("draw", F.row_number().over(sample_window))
    return (
        ranked.where(F.col("draw") <= per_season)
        .join(season_counts, "season_id")
        .select("season_id", "draw", "eligible_races", "race_id", "result_count")
    )
