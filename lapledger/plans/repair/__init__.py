"""Jobs that repair keys, values and duplicates in the warehouse."""

from lapledger.plans.repair.cleansing import cleanse_warehouse
from lapledger.plans.repair.duplicates import (
    duplicate_driver_results,
    duplicate_result_conflicts,
    preview_merged_results,
    repair_duplicate_drivers,
    repair_duplicate_teams,
    repair_duplicate_tracks,
    resolve_duplicate_chains,
)
from lapledger.plans.repair.edits import apply_result_edits
from lapledger.plans.repair.keys import (
    assign_result_ids,
    cascade_season_keys,
    cascade_team_keys,
    cascade_track_keys,
    rebuild_race_information,
    rebuild_track_information,
    rekey_teams,
    remap_result_keys,
)
from lapledger.plans.repair.links import (
    link_teams_by_results,
    link_tracks_by_name,
    note_duplicate_drivers,
)
from lapledger.plans.repair.makers import consolidate_engine_makers
from lapledger.plans.repair.migration import (
    audit_migrated_warehouse,
    migrate_to_rekeyed_tables,
)
from lapledger.plans.repair.orphans import quarantine_orphans
from lapledger.plans.repair.retention import (
    archive_old_seasons,
    delete_unused_rows,
    preview_cascading_deletes,
    restore_archived_seasons,
)
from lapledger.plans.repair.values import (
    correct_mistyped_results,
    delete_non_starters,
    fill_missing_times,
    replace_in_driver_names,
    standardize_driver_names,
)

__all__ = [
    "apply_result_edits",
    "archive_old_seasons",
    "assign_result_ids",
    "audit_migrated_warehouse",
    "cascade_season_keys",
    "cascade_team_keys",
    "cascade_track_keys",
    "cleanse_warehouse",
    "consolidate_engine_makers",
    "correct_mistyped_results",
    "delete_non_starters",
    "delete_unused_rows",
    "duplicate_driver_results",
    "duplicate_result_conflicts",
    "fill_missing_times",
    "link_teams_by_results",
    "link_tracks_by_name",
    "migrate_to_rekeyed_tables",
    "note_duplicate_drivers",
    "preview_cascading_deletes",
    "preview_merged_results",
    "quarantine_orphans",
    "rebuild_race_information",
    "rebuild_track_information",
    "rekey_teams",
    "remap_result_keys",
    "repair_duplicate_drivers",
    "repair_duplicate_teams",
    "repair_duplicate_tracks",
    "replace_in_driver_names",
    "resolve_duplicate_chains",
    "restore_archived_seasons",
    "standardize_driver_names",
]
