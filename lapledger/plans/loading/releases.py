"""Incremental loading of source result releases, and their SCD Type 2 version history."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.errors import IntegrityError
from lapledger.operators.duplicates import get_latest_versions, build_version_history
from lapledger.operators.pruning import split_by_candidate_keys
from lapledger.schemas import SOURCE_SCHEMAS
from lapledger.sources.literals import literal_rows
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore, open_output, publishing
from lapledger.sources.versioned import VersionedTable

RELEASED_RESULTS = VersionedTable(
    "released_results",
    StructType(list(SOURCE_SCHEMAS["src_results"])).add("release_number", "integer"),
    key=["result_id"],
    version="release_number",
)

JOURNAL_SCHEMA = (
    "release_number int, rows_read long, inserted long, updated long, unchanged long,"
    " stored_rows long"
)


def load_source_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stop_after: int | None = None,
) -> DataFrame:
    """Load the source archive into ``released_results`` by release and return the journal.

    If a run fails or ends early at ``stop_after``, the next run on the same output directory
    resumes it, skipping the releases already recorded in the journal.
    """
    store = open_output(spark, data_dir, out_dir)
    for release_number, release_df in enumerate(
        split_into_releases(store["src_results"])
    ):
        apply_release(store, release_number, release_df)
        if release_number == stop_after:
            break
    return load_journal(store)


def split_into_releases(
    archive_df: DataFrame, start_years: Sequence[int] = (1980, 1990, 2000, 2010, 2020)
) -> list[DataFrame]:
    """Split by ``published_at``: one release before the first start year, then one per period."""
    boundaries = [
        f"published_at >= TIMESTAMP_NTZ'{year}-01-01'" for year in start_years
    ]
    periods = pairwise(["true", *boundaries, "false"])
    return [archive_df.where(f"{start} AND NOT {end}") for start, end in periods]


def load_journal(store: TableStore) -> DataFrame:
    """Return the load journal, with one row per applied release."""
    return literal_rows(store.spark, store.notes.get("journal", []), JOURNAL_SCHEMA)


def apply_release(
    store: TableStore, release_number: int, release_df: DataFrame
) -> bool:
    """Upsert a release into ``released_results``. Return False if it was already applied.

    The table and its journal entry are published atomically, so a release is applied exactly once.
    """
    journal = store.notes.get("journal", [])
    if any(entry[0] == release_number for entry in journal):
        return False
    last_release, *_, stored_rows = journal[-1] if journal else (release_number, 0)
    if release_number < last_release:
        raise IntegrityError(
            f"Release {release_number} would undo the later release {last_release}"
        )

    snapshot = store.draft()
    latest_df = get_latest_versions(release_df, "result_id", "published_at")
    upserted_df = RELEASED_RESULTS.upsert(
        store, latest_df.withColumn("release_number", F.lit(release_number))
    )
    payload = F.struct(*release_df.drop("result_id", "published_at").columns)
    previous_df = materialize(RELEASED_RESULTS.look_up(snapshot, upserted_df))
    candidates_df, _ = split_by_candidate_keys(upserted_df, previous_df, ["result_id"])
    updated, unchanged = (
        candidates_df.select("result_id", payload.alias("new"))
        .join(previous_df.select("result_id", payload.alias("old")), "result_id")
        .selectExpr("count_if(old != new)", "count_if(old = new)")
        .first()
    )
    inserted = upserted_df.count() - updated - unchanged
    entry = [
        release_number,
        release_df.count(),
        inserted,
        updated,
        unchanged,
        stored_rows + inserted,
    ]
    RELEASED_RESULTS.compact(store)
    store.publish(journal=[*journal, entry])
    return True


def result_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each source result, with validity intervals.

    A redelivery with unchanged values creates no version, but reverting to earlier values does.
    The ``result_history`` table has all source columns; only the main ones are returned.
    """
    with publishing(spark, data_dir, out_dir) as store:
        history_df = build_version_history(
            store["src_results"], "result_id", "published_at"
        )
        return store.stage("result_history", history_df).select(
            "result_id",
            "version_number",
            "valid_from",
            "valid_to",
            "constructor_id",
            "finish_position",
            "race_ms",
        )
