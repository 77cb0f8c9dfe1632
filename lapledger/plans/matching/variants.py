"""Detect potential duplicate drivers by name, ignoring case, accents and extra spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.text import normalise_name, sort_words
from lapledger.operators.combine import join_summary, union_all
from lapledger.operators.graph import connected_components
from lapledger.operators.pairs import join_via_bridge, tiled_join
from lapledger.operators.similarity import join_within_one_edit
from lapledger.session import run_concurrently
from lapledger.sources.scratch import materialize
from lapledger.sources.store import TableStore


def find_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver pairs whose normalized names are the 'same', 'reordered' or 'one_edit' apart.

    Only distinct names are compared; matches are expanded to one row per driver pair at the end.
    For very common names, :func:`cluster_driver_identities` returns far fewer rows.
    """
    names_df = _with_normalized_names(TableStore(spark, data_dir)["drivers"]).where(
        "folded != ''"
    )
    left_df, right_df = (
        names_df.selectExpr(
            f"driver_id AS driver_id_{side}",
            f"driver_full_name AS name_{side}",
            f"folded AS {side}",
            "words",
        )
        for side in "ab"
    )
    same_words_df, one_edit_df = run_concurrently(
        spark,
        lambda: tiled_join(left_df, right_df, ["words"]),
        lambda: join_via_bridge(
            left_df.drop("words"), _single_edit_pairs(names_df), right_df.drop("words")
        ),
    )
    # An edit changes a name's characters and reordering does not, so the two sets are disjoint.
    pairs_df = union_all(
        [
            same_words_df.selectExpr("*", "if(a = b, 'same', 'reordered') AS reason"),
            one_edit_df.selectExpr("*", "'one_edit' AS reason"),
        ]
    )
    return pairs_df.where("driver_id_a < driver_id_b").select(
        "driver_id_a", "driver_id_b", "name_a", "name_b", "reason"
    )


def cluster_driver_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate drivers and propose a surviving record for each cluster.

    Rows are linked by ``duplicate_of`` or a shared source id. Similar names link rows only if at
    least one has no source id, since the source already distinguishes drivers with the same name.
    The survivor is the highest id that has a source id, falling back to the highest id overall.
    """
    return identity_clusters(TableStore(spark, data_dir)["drivers"])


def identity_clusters(drivers_df: DataFrame) -> DataFrame:
    """Return each driver's ``cluster_id``, ``cluster_size``, ``source_ids`` and ``survivor_id``."""
    drivers_df = _with_normalized_names(drivers_df)
    components_df = connected_components(_identity_links(drivers_df)).toDF(
        "driver_id", "component"
    )
    members_df = drivers_df.join(components_df, "driver_id", "left").selectExpr(
        "driver_id", "nvl(component, driver_id) AS cluster_id", "temp_driver_id"
    )
    max_linked_id_expr = "max(driver_id) FILTER (WHERE temp_driver_id IS NOT NULL)"
    clusters_df = members_df.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size"),
        F.expr("count(DISTINCT temp_driver_id) AS source_ids"),
        F.expr(f"nvl({max_linked_id_expr}, max(driver_id)) AS survivor_id"),
    )
    return join_summary(members_df.drop("temp_driver_id"), clusters_df, ["cluster_id"])


def find_canonical_spellings(
    df: DataFrame, key_col: str, name_col: str, weight_col: str
) -> DataFrame:
    """Map each key to its top-ranked name variant's key in ``better``, or null if it ranks first.

    Variants are defined as in :func:`find_name_variants` and ranked by descending ``weight_col``,
    then by name and key. Identical names are reduced to their top-ranked row before comparison.
    """
    rank = F.expr(f"struct(-{weight_col} AS lighter, {name_col}, {key_col}) AS rank")
    normalized_df = df.select(key_col, rank, normalise_name(name_col).alias("folded"))
    all_names_df = materialize(normalized_df.withColumn("words", sort_words("folded")))
    names_df = all_names_df.where("folded != ''")
    best_by_words_df = names_df.groupBy("words").agg(F.expr("min(rank) AS of_words"))
    best_by_name_df = names_df.groupBy(F.expr("folded AS near")).agg(
        F.expr("min(rank) AS rank")
    )
    one_edit_groups = (
        _single_edit_pairs(names_df)
        .toDF("folded", "near")
        .join(best_by_name_df, "near")
        .groupBy("folded")
    )
    ranks_df = join_summary(all_names_df, best_by_words_df, ["words"])
    ranks_df = join_summary(
        ranks_df, one_edit_groups.agg(F.expr("min(rank) AS of_typos")), ["folded"]
    )
    canonical_key_expr = (
        f"nullif(least(rank, of_words, of_typos).{key_col}, {key_col}) AS better"
    )
    return materialize(ranks_df.selectExpr(key_col, canonical_key_expr))


def _with_normalized_names(drivers_df: DataFrame) -> DataFrame:
    normalized_df = drivers_df.select(
        "driver_id",
        "driver_full_name",
        "temp_driver_id",
        "duplicate_of",
        normalise_name("driver_full_name").alias("folded"),
    )
    return materialize(normalized_df.withColumn("words", sort_words("folded")))


def _single_edit_pairs(df: DataFrame) -> DataFrame:
    """Return normalized name pairs (``a``, ``b``) at edit distance 1, in both directions."""
    names_df = df.select("folded").distinct()
    return join_within_one_edit(names_df, names_df).where("a != b")


def _identity_links(drivers_df: DataFrame) -> DataFrame:
    """Build a linear-size edge list with the same connected components as all pairwise links.

    Each group of matching drivers forms a star, with every member linked to a single hub row.
    """
    duplicates_df = drivers_df.join(
        drivers_df.selectExpr("driver_id AS duplicate_of"), "duplicate_of", "semi"
    )

    linked_df = drivers_df.dropna(subset="temp_driver_id")
    source_hubs_df = linked_df.groupBy("temp_driver_id").agg(
        F.expr("min(driver_id) AS hub")
    )

    # The hub for a name is a driver without a source id. Every driver whose name has the same
    # words, or is one edit away, gets an edge to it.
    names_df = drivers_df.where("folded != ''")
    unlinked_df = names_df.where("temp_driver_id IS NULL")
    word_hubs_df = unlinked_df.groupBy("words").agg(F.expr("min(driver_id) AS hub"))
    name_hubs_df = unlinked_df.groupBy(F.expr("folded AS near")).agg(
        F.expr("min(driver_id) AS hub")
    )
    one_edit_hubs_df = (
        _single_edit_pairs(names_df).toDF("folded", "near").join(name_hubs_df, "near")
    )
    return union_all(
        edges_df.select("driver_id", "hub")
        for edges_df in (
            duplicates_df.withColumnRenamed("duplicate_of", "hub"),
            join_summary(linked_df, source_hubs_df, ["temp_driver_id"], "inner"),
            join_summary(names_df, word_hubs_df, ["words"], "inner"),
            names_df.join(one_edit_hubs_df, "folded"),
        )
    )
