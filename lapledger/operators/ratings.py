"""Bradley-Terry ratings from the rankings of members within groups.

Two members of a group with different ranks form a pairwise comparison, won by the lower rank.
Ratings are fitted by minorization-maximization (Hunter, "MM algorithms for generalized
Bradley-Terry models", 2004). One virtual win and loss against a rating of 1 keep them finite:

    r  <-  (wins + 1) / (2 / (r + 1) + exposure)

where exposure is the sum of 1 / (r + the opponent's rating) over the member's comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.combine import join_summary, disable_broadcast
from lapledger.operators.pairs import tiled_join
from lapledger.sources.scratch import materialize


def rate_members(
    entries: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    rank_col: str,
    iterations: int,
) -> DataFrame:
    """Return ``duels``, ``wins`` and ``rating`` for each member with at least one comparison.

    ``entries`` has one row per group and member. Comparisons are generated with a tiled join and
    aggregated per pair once. Each iteration is then two joins and a partial aggregate, all of
    which can spread a member with many opponents across tasks. The ratings are never broadcast,
    as that would send all of them through the Spark driver twice per iteration.
    """
    entries = materialize(entries.select(*group_cols, member_col, rank_col))
    pair_stats = materialize(
        tiled_join(
            entries, entries.toDF(*group_cols, "opponent", "opposing_place"), group_cols
        )
        .where(f"{rank_col} != opposing_place")
        .groupBy(member_col, "opponent")
        .agg(
            F.expr("count(*) AS duels"),
            F.expr(f"count_if({rank_col} < opposing_place) AS wins"),
        )
    )

    def aggregate_ratings(df: DataFrame, rating_expr: str) -> DataFrame:
        agg_exprs = (
            "sum(duels) AS duels",
            "sum(wins) AS wins",
            f"{rating_expr} AS rating",
        )
        return materialize(df.groupBy(member_col).agg(*map(F.expr, agg_exprs)))

    ratings = aggregate_ratings(pair_stats, "1D")
    for _ in range(iterations):
        current = disable_broadcast(ratings.select(member_col, "rating"))
        with_opponent_rating = join_summary(
            pair_stats, current.toDF("opponent", "opposing"), ["opponent"]
        )
        ratings = aggregate_ratings(
            join_summary(with_opponent_rating, current, [member_col]),
            "(sum(wins) + 1) / (2 / (max(rating) + 1) + sum(duels / (rating + opposing)))",
        )
    return ratings
