"""Integrity constraints implemented as data quality checks.

Parquet does not enforce constraints, so each job validates its staged data and publishes only
if all rules pass.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.errors import IntegrityError
from lapledger.functions.text import name_key
from lapledger.operators.combine import join_summary, union_all
from lapledger.session import run_concurrently
from lapledger.sources.literals import literal_rows

log = logging.getLogger(__name__)


class TableProvider(Protocol):
    """A lookup from table name to DataFrame, such as a table store or a dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ValueRule(ABC):
    """A row-level rule on a single column."""

    kind: ClassVar[str]
    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    @abstractmethod
    def broken(self) -> str:
        """A SQL predicate that is true for rows that violate the rule, otherwise false or null."""


@dataclass(frozen=True)
class NotNull(ValueRule):
    """The value must not be null."""

    kind = "not_null"

    @property
    def broken(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class Range(ValueRule):
    """The value must be between ``low`` and ``high``, inclusive."""

    kind = "range"
    low: int
    high: int

    @property
    def broken(self) -> str:
        return f"{self.column} NOT BETWEEN {self.low} AND {self.high}"


@dataclass(frozen=True)
class Length(ValueRule):
    """The string must have at most ``longest`` characters, including spaces."""

    kind = "length"
    longest: int

    @property
    def broken(self) -> str:
        return f"length({self.column}) > {self.longest}"


@dataclass(frozen=True)
class FormatRule(ValueRule):
    """The string must match a regular expression."""

    kind = "format"
    pattern: str

    @property
    def broken(self) -> str:
        escaped = self.pattern.replace("\\", "\\\\").replace("'", "\\'")
        return f"{self.column} NOT RLIKE '{escaped}'"


class KeyRule(ABC):
    """A rule that spans multiple rows, such as uniqueness or referential integrity."""

    kind: ClassVar[str]

    @abstractmethod
    def offending_keys(self, rows: DataFrame, tables: TableProvider) -> DataFrame:
        """Return the keys that violate the rule, each with its ``row_count``."""


@dataclass(frozen=True)
class Unique(KeyRule):
    """Rows must be unique on these columns. Nulls compare as equal."""

    kind = "unique"
    columns: tuple[str, ...]

    def offending_keys(self, rows: DataFrame, tables: TableProvider) -> DataFrame:
        return _count_rows_per_key(rows, self.columns).where("row_count > 1")


@dataclass(frozen=True)
class UniqueName(Unique):
    """Rows must be unique on these name columns, ignoring case and trailing spaces."""

    def offending_keys(self, rows: DataFrame, tables: TableProvider) -> DataFrame:
        normalized_df = rows.withColumns(
            {name: name_key(name) for name in self.columns}
        )
        return super().offending_keys(normalized_df, tables)


@dataclass(frozen=True)
class PrimaryKey(KeyRule):
    """The column must be non-null and unique."""

    kind = "primary_key"
    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def offending_keys(self, rows: DataFrame, tables: TableProvider) -> DataFrame:
        return _count_rows_per_key(rows, self.columns).where(
            f"row_count > 1 OR {self.column} IS NULL"
        )


@dataclass(frozen=True)
class ForeignKey(KeyRule):
    """Every non-null value must exist in the first column of the parent table."""

    kind = "foreign_key"
    column: str
    parent: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def offending_keys(self, rows: DataFrame, tables: TableProvider) -> DataFrame:
        parent_df = tables[self.parent]
        keys = union_all(
            [
                rows.selectExpr(self.column, "true AS is_child"),
                parent_df.selectExpr(
                    f"{parent_df.columns[0]} AS {self.column}", "false AS is_child"
                ),
            ]
        )
        # Aggregate instead of joining so both sides are reduced to their keys before the shuffle.
        key_counts = keys.groupBy(self.column).agg(
            F.expr("count(*) AS row_count"), F.expr("bool_and(is_child) AS orphaned")
        )
        return key_counts.where(f"orphaned AND {self.column} IS NOT NULL").drop(
            "orphaned"
        )


Rule = ValueRule | KeyRule


def _count_rows_per_key(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.groupBy(*columns).agg(F.expr("count(*) AS row_count"))


def first_violation(rules: Sequence[ValueRule]) -> Column:
    """Return the first rule a row violates, such as 'length:city', or null for a valid row."""
    cases = " ".join(
        f"WHEN {rule.broken} THEN '{rule.kind}:{rule.column}'" for rule in rules
    )
    return F.expr(f"CASE {cases} END" if rules else "string(NULL)")


def find_value_violations(
    rows: DataFrame, rules: Sequence[ValueRule], row_id: str
) -> DataFrame:
    """Return one row per violation: ``row_id``, ``column_name``, ``problem``, ``bad_value``."""
    check_structs = ", ".join(
        f"struct({rule.broken} AS broken, '{rule.column}' AS column_name,"
        f" '{rule.kind}' AS problem, string({rule.column}) AS bad_value)"
        for rule in rules
    )
    return (
        rows.where(" OR ".join(rule.broken for rule in rules))
        .selectExpr(f"{row_id} AS row_id", f"inline(array({check_structs}))")
        .where("broken")
        .drop("broken")
    )


def find_duplicate_key_rows(
    rows: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Return the id, ``group_size`` and ``highest_id`` of each row with a duplicate key."""
    groups = rows.groupBy(*columns).agg(
        F.expr("count(*) AS group_size"), F.expr(f"max({row_id}) AS highest_id")
    )
    duplicates_df = join_summary(rows, groups.where("group_size > 1"), columns, "inner")
    return duplicates_df.select(row_id, "group_size", "highest_id")


def validate(
    tables: TableProvider,
    rules: Mapping[str, Sequence[Rule]],
    suspended: Collection[tuple[str, Rule]] = (),
) -> DataFrame:
    """Return a report with the violation count and status for each table and rule.

    The status is 'passed' or 'failed', or 'suspended' for (table, rule) pairs in ``suspended``.
    """
    report = []
    for (table, rule), violations in count_violations(tables, rules).items():
        outcome = "failed" if violations else "passed"
        status = "suspended" if (table, rule) in suspended else outcome
        report.append((table, rule.kind, ",".join(rule.columns), violations, status))
    return literal_rows(
        tables[next(iter(rules))].sparkSession,
        report,
        "table_name string, rule_type string, rule_columns string, violations long, status string",
    )


def enforce(tables: TableProvider, rules: Mapping[str, Sequence[Rule]]) -> None:
    """Raise IntegrityError if any rule fails, listing every failed rule."""
    failures = [
        f"{violations} rows of {table} break {rule}"
        for (table, rule), violations in count_violations(tables, rules).items()
        if violations
    ]
    if failures:
        raise IntegrityError("; ".join(failures))


def count_violations(
    tables: TableProvider, rules: Mapping[str, Sequence[Rule]]
) -> dict[tuple[str, Rule], int]:
    """Count violating rows per table and rule.

    A table's value rules share a single scan, and each key rule reads only its own columns.
    """
    dfs = {table: tables[table] for table in rules}
    checks = []
    for table, rows in dfs.items():
        if value_rules := [
            rule for rule in rules[table] if isinstance(rule, ValueRule)
        ]:
            counts = rows.selectExpr(
                *(f"count_if({rule.broken})" for rule in value_rules)
            )
            checks.append((table, value_rules, counts))
        checks += [
            (
                table,
                [rule],
                rule.offending_keys(rows, tables).selectExpr("nvl(sum(row_count), 0)"),
            )
            for rule in rules[table]
            if isinstance(rule, KeyRule)
        ]
    spark = next(iter(dfs.values())).sparkSession
    results = run_concurrently(spark, *(counts.first for _, _, counts in checks))
    violations = {
        (table, rule): count
        for (table, checked_rules, _), result in zip(checks, results, strict=True)
        for rule, count in zip(checked_rules, result, strict=True)
    }
    return {
        (table, rule): violations[table, rule]
        for table in rules
        for rule in rules[table]
    }


def require_unique(
    rows: DataFrame, columns: Sequence[str], *, is_new: str = "true"
) -> None:
    """Raise IntegrityError if a row matching ``is_new`` duplicates another row on ``columns``.

    Duplicates among the other rows are only logged, so existing bad data does not block new loads.
    """
    groups = rows.groupBy(*columns).agg(
        F.expr("count(*) AS n"), F.expr(f"any({is_new}) AS new")
    )
    new_count, old_count = (
        groups.where("n > 1").selectExpr("count_if(new)", "count_if(NOT new)").first()
    )
    if old_count:
        log.warning(
            "%d values of (%s) were repeated before this load",
            old_count,
            ", ".join(columns),
        )
    if new_count:
        raise IntegrityError(
            f"{new_count} values of ({', '.join(columns)}) would be repeated"
        )
