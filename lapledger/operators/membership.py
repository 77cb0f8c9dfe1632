"""Group co-membership queries that avoid enumerating all pairs in large groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.combine import join_summary, union_all
from lapledger.operators.pairs import tiled_join
from lapledger.sources.scratch import materialize

# Groups up to this size are self-joined into pairs, at a bounded cost per row. Larger groups use
# a different plan that gives the same result.
MAX_PAIRWISE_MEMBERS = 64


@dataclass(frozen=True)
class Membership:
    """One row per group and member, split by group size.

    ``large`` is None if there are no large groups, which is the usual case.
    """

    group: Sequence[str]
    member: str
    rows: DataFrame
    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        member_col: str,
        *,
        pairwise_members: int = MAX_PAIRWISE_MEMBERS,
    ) -> Membership:
        """Materialize ``df`` and split by group size. Rows must be unique per group and member."""
        df = materialize(df)
        large_groups = (
            df.groupBy(*group_cols).count().where(f"count > {pairwise_members}")
        )
        if large_groups.isEmpty():
            return cls(group_cols, member_col, df, df, None)
        large_groups = materialize(large_groups)
        small = join_summary(df, large_groups, group_cols, "left_anti")
        large = materialize(join_summary(df, large_groups, group_cols, "left_semi"))
        return cls(group_cols, member_col, df, small, large)

    def neighbours(self, members: DataFrame) -> DataFrame:
        """Return all co-members of ``members``; may include duplicates and the input members."""
        small_neighbours = join_summary(self._links, members, [self.member], "inner")
        small_neighbours = small_neighbours.selectExpr(
            f"{self._other} AS {self.member}"
        )
        if self.large is None:
            return small_neighbours
        matched_groups = (
            join_summary(self.large, members, [self.member], "inner")
            .select(*self.group)
            .distinct()
        )
        large_neighbours = join_summary(
            self.large, matched_groups, self.group, "inner"
        ).select(self.member)
        return small_neighbours.unionByName(large_neighbours)

    def count_neighbours(self, output_col: str) -> DataFrame:
        """Return each member with the exact count of other members they share a group with."""
        counts = [self.rows.selectExpr(self.member, "0L AS n")]
        links = self._links
        if self.large is not None:
            classes, overlaps = self._circles()
            class_sizes = classes.groupBy(F.col("circle").alias("other_circle")).count()
            class_totals = (
                join_summary(overlaps, class_sizes, ["other_circle"])
                .groupBy("circle")
                .sum("count")
            )
            member_totals = join_summary(
                classes, class_totals.toDF("circle", "reach"), ["circle"]
            )
            counts.append(member_totals.selectExpr(self.member, "reach - 1 AS n"))
            already_counted = (
                links.join(classes, self.member)
                .join(classes.toDF(self._other, "other_circle"), self._other)
                .join(overlaps, ["circle", "other_circle"], "left_semi")
            )
            links = links.join(already_counted, [self.member, self._other], "left_anti")
        counts.append(links.selectExpr(self.member, "1L AS n"))
        return union_all(counts).groupBy(self.member).agg(F.sum("n").alias(output_col))

    def _circles(self) -> tuple[DataFrame, DataFrame]:
        """Return each member's equivalence class, and the class pairs that share a large group.

        Members of a class (``circle``) belong to exactly the same large groups, so they have the
        same neighbours in those groups. The class id is a 128-bit hash of the group keys.
        """
        group_cols_sql = ", ".join(self.group)
        hash_expr = f"struct(bit_xor(xxhash64(1, {group_cols_sql})), bit_xor(xxhash64(2, {group_cols_sql}))) AS circle"
        classes = materialize(self.large.groupBy(self.member).agg(F.expr(hash_expr)))
        group_classes = materialize(
            self.large.join(classes, self.member)
            .select(*self.group, "circle")
            .distinct()
        )
        class_pairs = tiled_join(
            group_classes, group_classes.toDF(*self.group, "other_circle"), self.group
        )
        return classes, materialize(
            class_pairs.select("circle", "other_circle").distinct()
        )

    @cached_property
    def _links(self) -> DataFrame:
        other_members = self.small.withColumnRenamed(self.member, self._other)
        pairs = self.small.join(other_members, list(self.group)).select(
            self.member, self._other
        )
        return materialize(pairs.where(f"{self.member} != {self._other}").distinct())

    @property
    def _other(self) -> str:
        return f"other_{self.member}"
