"""Deduplicate engine makers stored under different spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.constraints import enforce
from lapledger.operators.graph import resolve_chains
from lapledger.plans.loading.engines import (
    MAKERS,
    SUPPLIES,
    ensure_engines,
    team_seasons,
)
from lapledger.plans.matching.variants import find_canonical_spellings
from lapledger.plans.repair.duplicates import consolidate
from lapledger.rules import KEY_RULES
from lapledger.sources.scratch import materialize
from lapledger.sources.store import publishing

_KEY = "engine_man_id"


def consolidate_engine_makers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge engine makers into their canonical spelling; return their totals before and after.

    Each maker maps to the name variant with the most supplies, resolved transitively. Supplies
    are remapped and deduplicated, so a team listed under two spellings is counted once. Engine
    data is loaded first if the warehouse has none.
    """
    with publishing(spark, data_dir, out_dir) as store:
        ensure_engines(store)
        scores = materialize(team_seasons(store))
        makers = materialize(
            _with_totals(store[MAKERS], store[SUPPLIES], scores, "before")
        )
        mapping = find_canonical_spellings(
            makers, _KEY, "manufac_name", "supplies_before"
        )
        survivors = materialize(
            resolve_chains(mapping, _KEY, "better").select(_KEY, "survivor_id")
        )
        consolidate(store, MAKERS, survivors.where(f"{_KEY} != survivor_id"))
        enforce(store, {SUPPLIES: KEY_RULES[SUPPLIES]})
    survivor_names = store[MAKERS].toDF("survivor_id", "survivor_name")
    return (
        _with_totals(makers, store[SUPPLIES], scores, "after")
        .join(survivors, _KEY)
        .join(survivor_names, "survivor_id")
        .select(
            *("manufac_name", "survivor_name"),
            *("supplies_before", "supplies_after", "points_before", "points_after"),
        )
    )


def _with_totals(
    makers: DataFrame, supplies: DataFrame, scores: DataFrame, when: str
) -> DataFrame:
    by_maker = supplies.join(scores, ["season_id", "team_id"], "left").groupBy(_KEY)
    totals = by_maker.agg(
        F.count("*").alias(f"supplies_{when}"), F.sum("points").alias(f"points_{when}")
    )
    return makers.join(totals, _KEY, "left").fillna(0, totals.columns[1:])
