"""Load the mapping of teams to engine manufacturers for each season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.measures import POINTS
from lapledger.functions.text import name_key
from lapledger.operators.combine import join_summary
from lapledger.operators.constraints import (
    NotNull,
    TableProvider,
    first_violation,
    require_unique,
)
from lapledger.operators.evolution import conform_to_schema
from lapledger.operators.keys import assign_surrogate_keys, find_new_names
from lapledger.plans.loading.first_load import ENGINE_MAKERS
from lapledger.rules import fits_text
from lapledger.schemas import INITIAL_SCHEMAS
from lapledger.sources.literals import literal_rows
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore, publishing

MAKERS = "engine_manufacturers"
SUPPLIES = "team_engine_by_season"
SUPPLY_KEY = ["season_id", "team_id", "engine_man_id"]


def load_team_engines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load manually entered engine supplies and report team count and points by maker and season.

    Rows with an invalid maker, or that do not match exactly one season and one team, go to
    ``engine_supplies_quarantine``. Existing makers and supplies are preserved, so the load is
    idempotent. A team with two makers in a season counts fully for both.
    """
    with publishing(spark, data_dir, out_dir) as store:
        _stage_engines(store)
    return _points_by_maker(store)


def ensure_engines(store: TableStore) -> None:
    """Load makers and supplies if no supplies exist; reloading would undo later corrections."""
    if not store.can_read(SUPPLIES) or store[SUPPLIES].isEmpty():
        _stage_engines(store)


def _stage_engines(store: TableStore) -> None:
    supplies = materialize(_with_keys_or_reject_reason(store))
    store.stage("engine_supplies_quarantine", supplies.dropna(subset="reason"))
    valid_supplies = supplies.where("reason IS NULL")
    _add_makers(
        store, literal_rows(store.spark, zip(ENGINE_MAKERS), "manufac_name string")
    )
    _add_makers(store, valid_supplies)
    _add_supplies(store, valid_supplies)


def _with_keys_or_reject_reason(tables: TableProvider) -> DataFrame:
    supplies = tables["engine_supplies"]
    team_key = name_key("team_name").alias("team")
    seasons = tables["seasons"].groupBy("calendar_year")
    seasons = seasons.agg(
        F.expr("count(*) AS seasons"), F.expr("min(season_id) AS season_id")
    )
    teams = tables["teams"].groupBy(team_key)
    teams = teams.agg(F.expr("count(*) AS teams"), F.expr("min(team_id) AS team_id"))
    reason = F.coalesce(
        first_violation([NotNull("manufac_name"), *fits_text("manufac_name")]),
        F.when(name_key("manufac_name").isin("", "null"), "blank:manufac_name"),
        F.when(F.isnull("seasons"), "unmapped:season"),
        F.when(F.col("seasons") > 1, "ambiguous:season"),
        F.when(F.isnull("teams"), "unmapped:team"),
        F.when(F.col("teams") > 1, "ambiguous:team"),
    )
    joined = join_summary(
        join_summary(supplies.select("*", team_key), seasons, ["calendar_year"]),
        teams,
        ["team"],
    )
    return joined.select(
        *supplies.columns, "season_id", "team_id", reason.alias("reason")
    )


def _add_makers(store: TableStore, incoming: DataFrame) -> None:
    existing = store.read_or_create(MAKERS, INITIAL_SCHEMAS[MAKERS])
    new_names = find_new_names(incoming, "manufac_name", known=existing)
    with_keys = assign_surrogate_keys(
        new_names, "engine_man_id", ["manufac_name"], after=existing
    )
    store.append(MAKERS, conform_to_schema(with_keys, existing.schema))


def _add_supplies(store: TableStore, supplies: DataFrame) -> None:
    existing = store.read_or_create(SUPPLIES, INITIAL_SCHEMAS[SUPPLIES])
    maker_key = name_key("manufac_name").alias("maker")
    makers = store[MAKERS].select(maker_key, "engine_man_id")
    incoming = (
        supplies.select("*", maker_key)
        .join(makers, "maker")
        .select(*SUPPLY_KEY)
        .distinct()
    )
    with_keys = assign_surrogate_keys(
        incoming.join(existing, SUPPLY_KEY, "left_anti"),
        "team_engine_id",
        SUPPLY_KEY,
        after=existing,
    )
    new_supplies = conform_to_schema(with_keys, existing.schema)
    require_unique(existing.union(new_supplies), SUPPLY_KEY)
    store.append(SUPPLIES, new_supplies)


def team_seasons(tables: TableProvider) -> DataFrame:
    """Aggregate each team's starts, wins and points for every season in which it raced."""
    return (
        tables["race_results"]
        .join(tables["races"], "race_id")
        .groupBy("season_id", "team_id")
        .agg(
            F.expr("count(*) AS starts"),
            F.expr("count_if(finish_position = 1) AS wins"),
            F.expr(f"sum({POINTS}) AS points"),
        )
    )


def _points_by_maker(tables: TableProvider) -> DataFrame:
    measures = ("starts", "wins", "points")
    return (
        tables[SUPPLIES]
        .join(team_seasons(tables), ["season_id", "team_id"], "left")
        .groupBy("season_id", "engine_man_id")
        .agg(
            F.expr("count(*) AS team_count"),
            *(F.expr(f"nvl(sum({name}), 0) AS {name}") for name in measures),
        )
        .join(tables["seasons"], "season_id")
        .join(tables[MAKERS], "engine_man_id")
        .select("calendar_year", "manufac_name", "team_count", *measures)
    )
