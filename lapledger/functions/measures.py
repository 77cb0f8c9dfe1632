"""SQL expressions for points, averages and speeds.

These are SQL strings rather than Column objects because stored views are defined in SQL and must
use exactly the same logic as the jobs.
"""

from __future__ import annotations

# Championship points for finishing positions 1 to 10.
POINTS_BY_POSITION = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)

# Evaluates to null for unclassified cars, so it can be used directly in filters and count_if.
IS_POINTS_FINISH = f"finish_position BETWEEN 1 AND {len(POINTS_BY_POSITION)}"

POINTS = (
    f"if({IS_POINTS_FINISH}, element_at(array{POINTS_BY_POSITION}, finish_position), 0)"
)

# NaN sorts above infinity, so the upper bound excludes both.
HAS_LAP_SPEED = "fastest_lap_speed > 0 AND fastest_lap_speed < double('infinity')"


def truncated_mean(total: str, count: str) -> str:
    """Return SQL for a mean position truncated toward zero, which is null if the count is zero."""
    return f"int({total} div nullif({count}, 0))"
