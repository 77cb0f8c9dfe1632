from __future__ import annotations

from pyspark.sql.types import StructType

from lapledger.sources import store as stores
from lapledger.sources.versioned import VersionedTable
from tests.support import to_multiset

LAPS = VersionedTable(
    "laps",
    StructType().add("id", "long").add("v", "integer").add("speed", "double"),
    key=["id"],
    version="v",
)


def test_reads_return_latest_version_per_key(spark, frame, out_dir):
    store = stores.TableStore(spark, out_dir)
    assert LAPS.read(store).isEmpty()
    LAPS.upsert(
        store, frame(LAPS.schema, [(1, 2, 150.0), (2, 1, 150.0), (2, 1, 150.0)])
    )
    LAPS.upsert(store, frame(LAPS.schema, [(1, 1, 160.0), (2, 2, None), (3, 1, None)]))
    assert to_multiset(LAPS.read(store)) == to_multiset(
        [(1, 2, 150.0), (2, 2, None), (3, 1, None)]
    )
    assert to_multiset(
        LAPS.look_up(store, frame("id long", [(2,), (2,), (9,)]))
    ) == to_multiset([(2, 2, None)])


def test_compaction_limits_part_count_without_rewriting_large_part(
    spark, frame, out_dir, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_PARTS", 3)
    store = stores.TableStore(spark, out_dir)
    large_part = LAPS.upsert(
        store, spark.range(20_000).selectExpr("id", "0 AS v", "rand() AS speed")
    )
    for version in range(1, 8):
        LAPS.upsert(
            store, frame(LAPS.schema, [(5, version, None), (15_000, version, None)])
        )
        LAPS.compact(store)
        files = store["laps_changes"].inputFiles()
        assert len({file.rpartition("/")[0] for file in files}) <= 3
        assert set(large_part.inputFiles()) < set(files)
    assert store["laps_changes"].count() == 20_002
    assert to_multiset(LAPS.read(store).where("v > 0")) == to_multiset(
        [(5, 7, None), (15_000, 7, None)]
    )
