"""Models trained on warehouse data: points probabilities, lap speeds and track clusters."""

from lapledger.plans.models.lap_speed import forecast_lap_speed
from lapledger.plans.models.points_finish import predict_points_finish
from lapledger.plans.models.track_kinds import cluster_tracks

__all__ = ["cluster_tracks", "forecast_lap_speed", "predict_points_finish"]
