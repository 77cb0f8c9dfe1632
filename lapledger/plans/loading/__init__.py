"""Warehouse creation, file and release ingestion, and end-to-end load workflows."""

from lapledger.plans.loading.by_season import load_results_by_season, merge_one_race
from lapledger.plans.loading.databases import colocate_by_race, load_across_databases
from lapledger.plans.loading.engines import load_team_engines
from lapledger.plans.loading.first_load import (
    append_sheet_drivers,
    create_warehouse,
    load_points_scales,
)
from lapledger.plans.loading.ingest import convert_lap_times, ingest_source_files
from lapledger.plans.loading.layout import relax_nullability
from lapledger.plans.loading.releases import (
    load_source_releases,
    result_version_history,
)
from lapledger.plans.loading.sheet_results import link_sheets_to_races
from lapledger.plans.loading.workflows import build_warehouse, refresh_warehouse

__all__ = [
    "append_sheet_drivers",
    "build_warehouse",
    "colocate_by_race",
    "convert_lap_times",
    "create_warehouse",
    "ingest_source_files",
    "link_sheets_to_races",
    "load_across_databases",
    "load_points_scales",
    "load_results_by_season",
    "load_source_releases",
    "load_team_engines",
    "merge_one_race",
    "refresh_warehouse",
    "relax_nullability",
    "result_version_history",
]
