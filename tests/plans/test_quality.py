from __future__ import annotations

from collections import Counter
from operator import itemgetter

import pytest

from lapledger.errors import IntegrityError
from lapledger.operators.constraints import NotNull
from lapledger.plans import quality
from lapledger.sources.store import TableStore
from tests.support import read_rows


def test_key_screening_is_close_to_exact_counts(spark, data_dir):
    results = read_rows(data_dir, "race_results")
    key_estimates = quality.approx_key_screening(spark, data_dir).collect()
    assert len({row.key_columns for row in key_estimates}) == len(key_estimates) == 31
    for key_columns, row_count, estimate in key_estimates:
        exact_count = len(set(map(itemgetter(*key_columns.split(",")), results)))
        assert row_count == len(results)
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_validation_status_ignores_suspended_rules(spark, folder_of, out_dir):
    input_dir = folder_of(
        seasons=[{"season_id": 1, "calendar_year": 2020}],
        races=[{"race_id": 1, "season_id": 1, "track_id": 404}],
    )
    quality.validate_warehouse(spark, input_dir, out_dir, stop_on_failure=True)
    assert TableStore(spark, out_dir).notes["validation"] == "passed"

    rules = {"races": [NotNull("race_day")]}
    with pytest.raises(IntegrityError):
        quality.validate_warehouse(
            spark, input_dir, out_dir, rules=rules, stop_on_failure=True
        )
    store = TableStore(spark, out_dir)
    assert store.notes["validation"] == "failed"
    assert store["validation_report"].collect() == [
        ("races", "not_null", "race_day", 1, "failed")
    ]


def test_reconciliation_accounts_for_every_source_result(spark, data_dirs, out_dir):
    reconciled_rows = quality.reconcile_results(
        spark, data_dirs["small"], out_dir
    ).collect()
    store = TableStore(spark, out_dir)
    totals = store["reconciliation_totals"].select("status", "keys")
    assert dict(totals.collect()) == Counter(row.status for row in reconciled_rows)

    mapped_ids, unmapped_ids = (
        {row.result_id for row in store[table].collect()}
        for table in ("translated_results", "unmapped_results")
    )
    source_ids = {
        row["result_id"] for row in read_rows(data_dirs["small"], "src_results")
    }
    assert unmapped_ids and mapped_ids == source_ids - unmapped_ids
