"""Source-to-target reconciliation of two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.combine import union_all

_STATUS_EXPR = """
    CASE WHEN target_rows = 0 THEN 'missing'
         WHEN source_rows = 0 THEN 'extra'
         WHEN source_rows > 1 OR target_rows > 1 THEN 'ambiguous'
         WHEN _source = _target THEN 'equal'
         ELSE 'different' END"""


def reconcile(
    source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return both row counts, a status and the mismatched columns for each key on either side.

    Key and value comparisons are null-safe. ``differing`` lists the mismatched columns when the
    status is 'different'. The inputs are unioned and aggregated rather than joined, which takes
    one shuffle and avoids fan-out on duplicate keys.
    """
    values_expr = f"struct({', '.join(columns)})"
    unioned = union_all(
        [
            source.selectExpr(*keys, f"{values_expr} AS _source"),
            target.selectExpr(*keys, f"{values_expr} AS _target"),
        ]
    )
    per_key = unioned.groupBy(*keys).agg(
        F.expr("count(_source) AS source_rows"),
        F.expr("count(_target) AS target_rows"),
        F.expr("any_value(_source, true) AS _source"),
        F.expr("any_value(_target, true) AS _target"),
    )
    mismatch_exprs = ", ".join(
        f"if(_source.{c} <=> _target.{c}, NULL, '{c}')" for c in columns
    )
    return per_key.selectExpr("*", f"{_STATUS_EXPR} AS status").selectExpr(
        *keys,
        "source_rows",
        "target_rows",
        "status",
        f"if(status = 'different', concat_ws(',', {mismatch_exprs}), NULL) AS differing",
    )
