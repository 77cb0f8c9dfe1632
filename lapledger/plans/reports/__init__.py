"""Standard reports and listings, and jobs that publish them as views and extracts."""

from lapledger.plans.reports.listings import (
    finish_positions,
    race_roster,
    race_schedule,
    race_schedule_since,
    results_detail,
    results_detail_since,
    search_drivers,
    source_race_sheet,
)
from lapledger.plans.reports.publishing import (
    export_report_extracts,
    publish_report_views,
)
from lapledger.plans.reports.stored_scale import rescore_from_stored_scale
from lapledger.plans.reports.totals import (
    avg_driver_quali,
    avg_start_by_track,
    driver_points,
    driver_starts,
    points_finishes,
    team_points,
)

__all__ = [
    "avg_driver_quali",
    "avg_start_by_track",
    "driver_points",
    "driver_starts",
    "export_report_extracts",
    "finish_positions",
    "points_finishes",
    "publish_report_views",
    "race_roster",
    "race_schedule",
    "race_schedule_since",
    "rescore_from_stored_scale",
    "results_detail",
    "results_detail_since",
    "search_drivers",
    "source_race_sheet",
    "team_points",
]
