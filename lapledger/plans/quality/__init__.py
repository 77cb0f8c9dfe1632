"""Data quality checks and audits that report problems without modifying the data."""

from lapledger.plans.quality.audits import (
    audit_crosswalks,
    audit_race_classifications,
    audit_race_links,
    driver_name_frequency,
    reconcile_results,
)
from lapledger.plans.quality.checks import (
    check_delete_restrict,
    check_foreign_keys,
    check_primary_keys,
    check_required_values,
    check_unique_keys,
    check_value_domains,
    validate_warehouse,
)
from lapledger.plans.quality.profiles import (
    approx_key_screening,
    compare_candidate_keys,
    profile_columns,
)
from lapledger.plans.quality.sheets import explain_missing_times, reconcile_sheets

__all__ = [
    "approx_key_screening",
    "audit_crosswalks",
    "audit_race_classifications",
    "audit_race_links",
    "check_delete_restrict",
    "check_foreign_keys",
    "check_primary_keys",
    "check_required_values",
    "check_unique_keys",
    "check_value_domains",
    "compare_candidate_keys",
    "driver_name_frequency",
    "explain_missing_times",
    "profile_columns",
    "reconcile_results",
    "reconcile_sheets",
    "validate_warehouse",
]
