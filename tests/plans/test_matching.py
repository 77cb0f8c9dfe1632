"""Tests for fuzzy name matching and entity resolution. All names are fictional."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest

from lapledger.plans import matching
from lapledger.plans.matching import matcher
from lapledger.sources.store import TableStore
from tests import brute_force
from tests.support import to_multiset, read_rows, records


def _read_normalized_drivers(data_dir):
    drivers = sorted(read_rows(data_dir, "drivers"), key=lambda row: row["driver_id"])
    return [
        row | {"folded": brute_force.normalize_name(row["driver_full_name"])}
        for row in drivers
    ]


def test_name_variants_match_brute_force(spark, data_dir):
    expected = [
        (
            a["driver_id"],
            b["driver_id"],
            a["driver_full_name"],
            b["driver_full_name"],
            reason,
        )
        for a, b in combinations(_read_normalized_drivers(data_dir), 2)
        if (reason := brute_force.variant_reason(a["folded"], b["folded"]))
    ]
    assert to_multiset(matching.find_name_variants(spark, data_dir)) == to_multiset(
        expected
    )


def test_name_variants_are_labeled_with_match_reason(spark, folder_of):
    names = [
        "Jon Holm",
        "Jon Holme",
        "Li Wen",
        "wen  LI",
        "Ana Ruiz",
        "Ana Ruíz ",
        " ",
        "",
        "A",
    ]
    data = folder_of(drivers=records("driver_id driver_full_name", *enumerate(names)))
    variants_df = matching.find_name_variants(spark, data).select(
        "driver_id_a", "driver_id_b", "reason"
    )
    assert to_multiset(variants_df) == to_multiset(
        [(0, 1, "one_edit"), (2, 3, "reordered"), (4, 5, "same")]
    )


def test_identity_clusters_match_brute_force(spark, data_dir):
    drivers = _read_normalized_drivers(data_dir)
    source_id_by_driver = {row["driver_id"]: row["temp_driver_id"] for row in drivers}

    def are_linked(a, b):
        if a["duplicate_of"] == b["driver_id"] or b["duplicate_of"] == a["driver_id"]:
            return True
        if None in (a["temp_driver_id"], b["temp_driver_id"]):
            return brute_force.variant_reason(a["folded"], b["folded"])
        return a["temp_driver_id"] == b["temp_driver_id"]

    adjacency = brute_force.neighbours_of(
        (a["driver_id"], b["driver_id"])
        for a, b in combinations(drivers, 2)
        if are_linked(a, b)
    )
    expected = []
    for driver_id in source_id_by_driver:
        cluster = list(brute_force.distances([driver_id], adjacency))
        mapped_members = [
            member for member in cluster if source_id_by_driver[member] is not None
        ]
        source_id_count = len(
            {source_id_by_driver[member] for member in mapped_members}
        )
        expected.append(
            (
                driver_id,
                min(cluster),
                len(cluster),
                source_id_count,
                max(mapped_members or cluster),
            )
        )
    assert to_multiset(
        matching.cluster_driver_identities(spark, data_dir)
    ) == to_multiset(expected)


def test_name_links_match_brute_force(spark, data_dir):
    trigrams_by_source_id = {
        row["src_driver_id"]: brute_force.trigram_set(brute_force.source_name(row))
        for row in read_rows(data_dir, "src_drivers")
    }
    expected = {
        (row["driver_id"], source_id, similarity)
        for row in read_rows(data_dir, "drivers")
        if row["temp_driver_id"] is None
        and (driver_trigrams := brute_force.trigram_set(row["driver_full_name"]))
        for source_id, source_trigrams in trigrams_by_source_id.items()
        if (
            similarity := len(driver_trigrams & source_trigrams)
            / len(driver_trigrams | source_trigrams)
        )
        >= 0.6
    }
    assert to_multiset(matching.approx_name_links(spark, data_dir)) == to_multiset(
        expected
    )


def test_track_links_match_brute_force(spark, data_dir):
    circuits = {
        c["circuit_id"]: c["circuit_ref"] for c in read_rows(data_dir, "src_circuits")
    }
    expected = [
        (
            track["track_id"],
            track["track_name"],
            circuit_id,
            circuit_ref,
            int(normalized_name != normalized_ref),
        )
        for track in read_rows(data_dir, "tracks")
        if track["temp_circuit_id"] is None
        and (normalized_name := brute_force.normalize_name(track["track_name"]))
        for circuit_id, circuit_ref in circuits.items()
        if (normalized_ref := brute_force.normalize_name(circuit_ref or ""))
        and (
            normalized_name == normalized_ref
            or brute_force.one_edit_apart(normalized_name, normalized_ref)
        )
    ]
    assert to_multiset(matching.infer_track_links(spark, data_dir)) == to_multiset(
        expected
    )


def test_each_driver_outside_training_set_gets_one_prediction(spark, data_dir):
    source_ids = {row["src_driver_id"] for row in read_rows(data_dir, "src_drivers")}
    expected = [
        (
            row["driver_id"],
            "held_out" if row["temp_driver_id"] in source_ids else "unlinked",
        )
        for row in read_rows(data_dir, "drivers")
        if row["temp_driver_id"] not in source_ids or row["driver_id"] % 5 == 0
    ]
    predictions = matching.learn_driver_links(spark, data_dir).collect()
    assert to_multiset(
        (row.driver_id, row.split) for row in predictions
    ) == to_multiset(expected)
    for row in predictions:
        assert (row.src_driver_id is None) == (row.confidence is None)
        if row.src_driver_id is not None:
            assert row.src_driver_id in source_ids and 0 <= row.confidence <= 1


def test_same_name_candidates_cover_every_agreement_pattern(frame):
    rng = random.Random(4)
    names = ["jon holm", "ana ruiz", "li wen"]
    attribute_pairs = list(product([None, *"1357"], [None, *"vwxyz"]))
    source_drivers = [("jon holm", "7", None), ("jon holm", None, None)]
    source_drivers += [
        (name, *rng.choice(attribute_pairs))
        for name in ["ana ruiz"] * 200 + ["li wen"] * 9
    ]
    drivers = [(name, *pair) for name in names for pair in attribute_pairs]

    first_pair_by_pattern = {}
    for (driver_id, driver), (candidate_id, candidate) in product(
        enumerate(drivers), enumerate(source_drivers)
    ):
        if driver[0] == candidate[0]:
            agreement_pattern = tuple(
                a and b and a == b for a, b in zip(driver, candidate, strict=True)
            )
            first_pair_by_pattern.setdefault(
                (driver_id, agreement_pattern), (driver_id, candidate_id)
            )

    def create_drivers_df(id_column, rows):
        schema = f"{id_column} long, name string, number string, nationality string"
        indexed_df = frame(schema, [(i, *row) for i, row in enumerate(rows)])
        return indexed_df.selectExpr("*", "name AS folded")

    unlinked_df = create_drivers_df("driver_id", drivers).selectExpr(
        "*", "0L AS truth", "'unlinked' AS split"
    )
    candidates_df = matcher._candidate_pairs(
        unlinked_df, create_drivers_df("src_driver_id", source_drivers)
    )
    assert to_multiset(
        candidates_df.select("driver_id", "src_driver_id")
    ) == to_multiset(first_pair_by_pattern.values())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_matcher_finds_held_out_links(spark, sample_data, scale, out_dir):
    data = sample_data / scale
    source_names = {
        row["src_driver_id"]: brute_force.source_name(row).lower()
        for row in read_rows(data, "src_drivers")
    }
    name_counts = Counter(source_names.values())
    ground_truth = {
        row["driver_id"]: row["temp_driver_id"] for row in read_rows(data, "drivers")
    }
    held_out_df = matching.learn_driver_links(spark, str(data), out_dir).where(
        "split = 'held_out'"
    )
    hits = {
        row.driver_id: row.src_driver_id == ground_truth[row.driver_id]
        for row in held_out_df.collect()
    }
    unique_name_hits = [
        hit
        for driver_id, hit in hits.items()
        if name_counts[source_names[ground_truth[driver_id]]] == 1
    ]

    assert len(unique_name_hits) >= 100
    assert sum(unique_name_hits) / len(unique_name_hits) >= 0.97
    reported_metrics = TableStore(spark, out_dir)["driver_link_accuracy"].first()
    assert tuple(reported_metrics) == (
        len(hits),
        pytest.approx(sum(hits.values()) / len(hits)),
    )
