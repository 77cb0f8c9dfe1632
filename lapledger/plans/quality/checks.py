"""Find rows that violate constraints. Source checks include duplicates and old row versions."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.errors import IntegrityError
from lapledger.functions.times import CLOCK_TIME_PATTERN
from lapledger.operators.combine import join_summary, union_all
from lapledger.operators.constraints import (
    ForeignKey,
    FormatRule,
    NotNull,
    Rule,
    TableProvider,
    ValueRule,
    find_value_violations,
    find_duplicate_key_rows,
    validate,
)
from lapledger.operators.duplicates import filter_duplicate_rows
from lapledger.plans.common import CROSSWALKS
from lapledger.rules import (
    DUPLICATE_OF_FOREIGN_KEY,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    SEASON_TRACK,
    SOURCE_DOMAINS,
    START_FINISH_CAR,
    TEAM_RACE_CAR,
    fits_small_number,
    fits_text,
)
from lapledger.schemas import SOURCE_SCHEMAS, get_key_column
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore, open_output

log = logging.getLogger(__name__)

# Source columns that populate a required warehouse column.
REQUIRED_IN_SOURCE = {
    "src_circuits": ("circuit_ref", "circuit_name", "city", "country"),
    "src_constructors": ("constructor_name",),
    "src_races": ("race_year", "circuit_id"),
    "src_results": ("src_race_id", "src_driver_id", "constructor_id", "grid"),
}

# The source id column of each table.
SOURCE_ID_COLUMNS = {
    **{table: get_key_column(table) for table in SOURCE_SCHEMAS},
    **{crosswalk.table: crosswalk.link for crosswalk in CROSSWALKS},
    "tracks": "temp_circuit_id",
}

RESULT_KEYS = {"team_race_car": TEAM_RACE_CAR, "start_finish_car": START_FINISH_CAR}

ALL_FOREIGN_KEYS = {
    **FOREIGN_KEYS,
    "drivers": [DUPLICATE_OF_FOREIGN_KEY],
    "src_races": [ForeignKey("circuit_id", "src_circuits")],
    "src_results": [
        ForeignKey("src_driver_id", "src_drivers"),
        ForeignKey("constructor_id", "src_constructors"),
        ForeignKey("src_race_id", "src_races"),
    ],
}

QUALITY_GATE_RULES = {
    "race_results": [
        *PRIMARY_KEYS["race_results"],
        *FOREIGN_KEYS["race_results"],
        *RESULT_KEYS.values(),
        NotNull("start_position"),
        *fits_small_number("car_number"),
        *fits_text("fastest_lap_time"),
    ],
    "races": [*PRIMARY_KEYS["races"], *FOREIGN_KEYS["races"], SEASON_TRACK],
}

# Races may reference missing tracks while track keys are being migrated to the source's keys.
SUSPENDED_RULES = (("races", ForeignKey("track_id", "tracks")),)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source rows with a null where the warehouse requires a value."""
    rules = {
        table: list(map(NotNull, columns))
        for table, columns in REQUIRED_IN_SOURCE.items()
    }
    return _count_findings(TableStore(spark, data_dir), rules).drop(
        "problem", "bad_value"
    )


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source values that are out of range, too long, or not a valid time of day."""
    start_time_rule = FormatRule("race_time", CLOCK_TIME_PATTERN)
    rules = {
        **SOURCE_DOMAINS,
        "src_races": [*SOURCE_DOMAINS["src_races"], start_time_rule],
    }
    return _count_findings(TableStore(spark, data_dir), rules)


def _count_findings(
    tables: TableProvider, rules: Mapping[str, Sequence[ValueRule]]
) -> DataFrame:
    violations = union_all(
        find_value_violations(
            tables[table], rules[table], get_key_column(table)
        ).selectExpr(f"'{table}' AS table_name", "*")
        for table in rules
    )
    return violations.groupBy(*violations.columns).agg(F.expr("count(*) AS row_count"))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and duplicate source ids in the source tables and crosswalk columns.

    ``distinct_rows`` distinguishes harmless exact duplicates from conflicting rows with one id.
    """
    tables = TableStore(spark, data_dir)

    def count_row_occurrences(table: str, key: str) -> DataFrame:
        df = tables[table]
        row_counts = df.groupBy(*df.columns).count()
        return row_counts.selectExpr(
            f"'{table}' AS table_name", f"{key} AS key_value", "count"
        )

    return (
        union_all(
            count_row_occurrences(table, key)
            for table, key in SOURCE_ID_COLUMNS.items()
        )
        .groupBy("table_name", "key_value")
        .agg(
            F.expr("if(key_value IS NULL, 'null', 'repeated') AS problem"),
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS distinct_rows"),
        )
        .where("row_count > 1 OR key_value IS NULL")
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every result that violates either of the fact table's two unique keys."""
    candidates = materialize(
        _duplicate_key_candidates(TableStore(spark, data_dir)["race_results"])
    )
    return union_all(
        find_duplicate_key_rows(candidates, rule.columns, "race_results_id").selectExpr(
            f"'{name}' AS rule_name", "*"
        )
        for name, rule in RESULT_KEYS.items()
    )


def repeated_result_keys(results: DataFrame) -> DataFrame:
    """Return the duplicated values of the fact table's two unique keys."""
    return union_all(
        rule.offending_keys(results, {}).selectExpr(f"'{name}' AS rule_name", "*")
        for name, rule in RESULT_KEYS.items()
    )


def _duplicate_key_candidates(results: DataFrame) -> DataFrame:
    """Prefilter results in one shuffle to duplicates on the columns common to both unique keys."""
    first_key, second_key = (set(rule.columns) for rule in RESULT_KEYS.values())
    result_keys = results.select("race_results_id", *sorted(first_key | second_key))
    return filter_duplicate_rows(result_keys, sorted(first_key & second_key))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign key values with no parent row, in both the warehouse and the source."""
    return missing_parents(TableStore(spark, data_dir), ALL_FOREIGN_KEYS)


def missing_parents(
    tables: TableProvider, rules: Mapping[str, Sequence[ForeignKey]]
) -> DataFrame:
    """Count orphaned rows per child column and foreign key value."""
    return union_all(
        rule.offending_keys(tables[table], tables).selectExpr(
            f"'{table}' AS child_table",
            f"'{rule.column}' AS child_column",
            f"{rule.column} AS key_value",
            "row_count",
        )
        for table in rules
        for rule in rules[table]
    )


def check_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which drivers marked as duplicates still have results that block their deletion."""
    tables = TableStore(spark, data_dir)
    duplicate_drivers = tables["drivers"].where("duplicate_of IS NOT NULL")
    reference_counts = (
        join_summary(
            tables["race_results"], duplicate_drivers, ["driver_id"], "left_semi"
        )
        .groupBy("driver_id")
        .agg(F.expr("count(*) AS results"), F.expr("count(DISTINCT race_id) AS races"))
    )
    return duplicate_drivers.join(reference_counts, "driver_id", "left").selectExpr(
        "driver_id",
        "driver_full_name",
        "nvl(results, 0) AS blocking_results",
        "nvl(races, 0) AS blocking_races",
        "results IS NULL AS can_delete",
    )


def validate_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: Mapping[str, Sequence[Rule]] = QUALITY_GATE_RULES,
    suspended: Collection[tuple[str, Rule]] = SUSPENDED_RULES,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Run named integrity rules as a quality gate and write ``validation_report``.

    Suspended rules are evaluated but do not affect the overall status, which is logged and
    recorded in the manifest. With ``stop_on_failure``, a failure raises after publishing the report.
    """
    store = open_output(spark, data_dir, out_dir)
    report = validate(store, rules, suspended)
    failed_count = report.where("status = 'failed'").count()
    status = "failed" if failed_count else "passed"
    staged = store.stage("validation_report", report.coalesce(1))
    store.publish(validation=status)
    log.info("Validation %s; %d rules are broken", status, failed_count)
    if failed_count and stop_on_failure:
        raise IntegrityError(
            f"{failed_count} rules failed; see validation_report in {store.folder.uri}"
        )
    return staged
