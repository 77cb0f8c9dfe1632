"""Entity resolution plans that propose matches without modifying existing tables."""

from lapledger.plans.matching.links import (
    approx_name_links,
    infer_driver_teams,
    infer_team_links,
    infer_track_links,
)
from lapledger.plans.matching.matcher import learn_driver_links
from lapledger.plans.matching.variants import (
    cluster_driver_identities,
    find_name_variants,
)

__all__ = [
    "approx_name_links",
    "cluster_driver_identities",
    "find_name_variants",
    "infer_driver_teams",
    "infer_team_links",
    "infer_track_links",
    "learn_driver_links",
]
