"""Apply a batch of manual corrections to the stored results."""

from __future__ import annotations

import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.operators.combine import union_all
from lapledger.operators.edits import Edit, EditResult, try_edit
from lapledger.operators.keys import get_max_key
from lapledger.plans.common import key_graph, active_rules
from lapledger.rules import START_FINISH_CAR
from lapledger.session import shuffle_partitions
from lapledger.sources.literals import literal_rows
from lapledger.sources.store import TableStore, publishing

TABLE = "race_results"
LOG = "result_edits"
CHANGES = "result_edit_values"

_LOG_SCHEMA = "edit_number long, edit string, status string, reason string"
_CHANGE_SCHEMA = "edit_number long, race_results_id long, column_name string, old_value string, new_value string"


def apply_result_edits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    edits: Sequence[Edit] = (),
    edits_file: str | None = None,
) -> DataFrame:
    """Apply updates and deletes in order, and return all results with their ``edit_count``.

    ``edits_file`` holds a JSON list to append to ``edits``, such as ``[{"where": "car_number = 41",
    "values": {"car_number": 14}}]``; ``"values": null`` deletes the matching rows. An edit that
    violates a constraint is rejected entirely, and later edits still run. An accepted edit
    rewrites only the files containing the affected rows.

    Every edit is logged to ``result_edits`` with its status and any rejection reason. The old and
    new values of accepted edits are logged to ``result_edit_values``.
    """
    if edits_file:
        edits = [
            *edits,
            *(Edit(**entry) for entry in json.loads(Path(edits_file).read_bytes())),
        ]
    with publishing(spark, data_dir, out_dir) as store:
        _cluster_by_driver(store)
        graph = key_graph(store)
        # Two results for the same car may temporarily share positions while one is being corrected.
        rules = [
            rule for rule in active_rules(store, TABLE) if rule != START_FINISH_CAR
        ]
        existing_log = store.read_or_create(LOG, StructType.fromDDL(_LOG_SCHEMA))
        change_dfs = [
            store.read_or_create(CHANGES, StructType.fromDDL(_CHANGE_SCHEMA)).limit(0)
        ]
        log_rows = []
        for edit_number, edit in enumerate(
            edits, get_max_key(existing_log, "edit_number") + 1
        ):
            outcome = try_edit(store, graph, TABLE, edit, rules)
            status = "refused" if outcome.refusal else "accepted"
            log_rows.append((edit_number, str(edit), status, outcome.refusal))
            if not outcome.refusal:
                change_dfs.append(_changed_values(edit_number, edit, outcome))
        store.append(LOG, literal_rows(spark, log_rows, _LOG_SCHEMA).coalesce(1))
        changes = store.append(CHANGES, union_all(change_dfs))
    counts = changes.groupBy("race_results_id").agg(
        F.expr("count(DISTINCT edit_number) AS edits")
    )
    results = store[TABLE]
    with_counts = results.join(counts, "race_results_id", "left")
    return with_counts.selectExpr(*results.columns, "int(nvl(edits, 0)) AS edit_count")


def _cluster_by_driver(store: TableStore) -> None:
    """Range-partition results by driver so a typical single-driver edit touches few files."""
    if TABLE not in store:
        sort_keys = "driver_id", "race_results_id"
        partitioned = store[TABLE].repartitionByRange(
            shuffle_partitions(store.spark), *sort_keys
        )
        store.stage(
            TABLE, partitioned.sortWithinPartitions(*sort_keys), store.schema(TABLE)
        )


def _changed_values(edit_number: int, edit: Edit, outcome: EditResult) -> DataFrame:
    """Unpivot an edit's changes to one row per assigned value; a delete covers every column."""
    columns = list(edit.values or outcome.changes.select("old.*").columns)
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in columns
    )
    return outcome.changes.selectExpr(
        f"{edit_number}L AS edit_number",
        "old.race_results_id",
        f"stack({len(columns)}, {stack_args}) AS (column_name, old_value, new_value)",
    )
