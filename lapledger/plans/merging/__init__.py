"""Merge external source data into the warehouse."""

from lapledger.plans.merging.dimensions import (
    merge_drivers,
    merge_teams,
    merge_tracks,
    merge_under_collation,
)
from lapledger.plans.merging.races import (
    backfill_races_by_date,
    merge_races,
    merge_seasons,
    resolve_race_collisions,
)
from lapledger.plans.merging.results import (
    merge_results,
    merge_results_by_car,
    preview_result_updates,
)

__all__ = [
    "backfill_races_by_date",
    "merge_drivers",
    "merge_races",
    "merge_results",
    "merge_results_by_car",
    "merge_seasons",
    "merge_teams",
    "merge_tracks",
    "merge_under_collation",
    "preview_result_updates",
    "resolve_race_collisions",
]
