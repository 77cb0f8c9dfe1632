"""Standings, career, teammate and trend analytics. Duplicate results are counted unless noted."""

from lapledger.plans.analytics.careers import driver_career_summary, driver_team_stints
from lapledger.plans.analytics.estimates import (
    approx_season_participation,
    approx_speed_quantiles,
    sample_races_for_audit,
)
from lapledger.plans.analytics.standings import (
    points_cube,
    season_driver_standings,
    season_team_standings,
    team_points_progression,
)
from lapledger.plans.analytics.teammates import (
    driver_strength_ratings,
    teammate_head_to_head,
    teammate_separation,
)
from lapledger.plans.analytics.trends import (
    grid_to_finish,
    team_reliability_trend,
    track_lap_records,
)

__all__ = [
    "approx_season_participation",
    "approx_speed_quantiles",
    "driver_career_summary",
    "driver_strength_ratings",
    "driver_team_stints",
    "grid_to_finish",
    "points_cube",
    "sample_races_for_audit",
    "season_driver_standings",
    "season_team_standings",
    "team_points_progression",
    "team_reliability_trend",
    "teammate_head_to_head",
    "teammate_separation",
    "track_lap_records",
]
