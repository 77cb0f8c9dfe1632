"""Match warehouse drivers to source drivers with a model trained on existing links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions.text import normalise_name, full_name, sort_words
from lapledger.functions.times import is_missing
from lapledger.operators.combine import join_summary, union_all
from lapledger.operators.learning import fit_probability_model, with_probability
from lapledger.operators.pairs import tiled_join
from lapledger.operators.similarity import trigram_similarity, with_deletion_keys
from lapledger.rules import MAX_TEXT_LENGTH
from lapledger.session import run_concurrently
from lapledger.sources.scratch import materialize
from lapledger.sources.store import publishing

# One in every N linked drivers is held out of training to evaluate the model.
HOLDOUT_MODULUS = 5

# Candidate pair features, each in [0, 1]. ``namesakes`` is the number of source drivers
# that match the driver equally well.
FEATURES = {
    "same_spelling": "double(name = source_name)",
    "shared_trigrams": "similarity",
    "nearly_whole_name": "double(overlap = 'whole')",
    "surname_agrees": "double(overlap IN ('whole', 'surname'))",
    "same_number": "double((number = best.number) IS TRUE)",
    "same_nationality": "double((nationality = best.nationality) IS TRUE)",
    "no_clash": "double((number = best.number AND nationality = best.nationality) IS NOT FALSE)",
    "distinctive": "1 / namesakes",
}


def learn_driver_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_confidence: float = 0.01,
) -> DataFrame:
    """Predict a source id and confidence score for each unlinked or held-out driver.

    Features use only name, number and nationality. A candidate is eligible if the surname matches
    or its score reaches ``min_confidence``. Writes ``proposed_driver_links`` and
    ``driver_link_accuracy`` (measured on the holdout set); the drivers table is not modified.
    """
    with publishing(spark, data_dir, out_dir) as store:
        src_drivers_df = store["src_drivers"].distinct()
        labeled_df = _with_split(store["drivers"], src_drivers_df)
        drivers_df, source_df = run_concurrently(
            spark,
            lambda: _matching_attributes(
                labeled_df, "driver_full_name", "driver_id", "truth", "split"
            ),
            lambda: _matching_attributes(
                src_drivers_df, full_name("forename", "surname"), "src_driver_id"
            ),
        )
        matches_df = _best_matches(
            materialize(_candidate_pairs(drivers_df, source_df)), min_confidence
        )
        inference_df = drivers_df.where("split != 'training'").select(
            "driver_id", "split"
        )
        proposals_df = store.stage(
            "proposed_driver_links", inference_df.join(matches_df, "driver_id", "left")
        )

        holdout_df = drivers_df.where("split = 'held_out'").join(
            proposals_df, "driver_id"
        )
        accuracy_expr = "avg(double(src_driver_id <=> truth)) AS accuracy"
        store.stage(
            "driver_link_accuracy",
            holdout_df.selectExpr("count(*) AS held_out", accuracy_expr),
        )
        return proposals_df


def _with_split(drivers_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add the ``truth`` label (the source id, if found in the source) and the dataset ``split``."""
    labels_df = source_df.selectExpr(
        "src_driver_id AS temp_driver_id", "src_driver_id AS truth"
    )
    split_expr = (
        "CASE WHEN truth IS NULL THEN 'unlinked'"
        f" WHEN driver_id % {HOLDOUT_MODULUS} = 0 THEN 'held_out' ELSE 'training' END AS split"
    )
    return drivers_df.join(labels_df, "temp_driver_id", "left").selectExpr(
        "*", split_expr
    )


def _best_matches(candidates_df: DataFrame, min_confidence: float) -> DataFrame:
    """Fit on the training split and return the top eligible candidate for each remaining driver."""
    feature_cols = list(FEATURES)
    is_training = F.col("split") == "training"
    model = fit_probability_model(
        candidates_df.where(is_training), feature_cols, "src_driver_id = truth"
    )
    scored_df = with_probability(
        candidates_df.where(~is_training), model, feature_cols, "chance"
    )
    eligible_df = scored_df.where(
        (F.col("chance") >= min_confidence) | (F.col("surname_agrees") == 1)
    )
    return eligible_df.groupBy("driver_id").agg(
        F.expr(
            "min_by(src_driver_id, struct(-chance, src_driver_id)) AS src_driver_id"
        ),
        F.expr("max(chance) AS confidence"),
    )


def _matching_attributes(
    df: DataFrame, name_col: Column | str, *passthrough_cols: str
) -> DataFrame:
    """Materialize normalized match attributes, nulling placeholder numbers and nationalities."""
    return materialize(
        df.select(
            *passthrough_cols,
            F.lower(name_col).alias("name"),
            normalise_name(name_col).alias("folded"),
            F.when(~is_missing("driver_number"), F.trim("driver_number")).alias(
                "number"
            ),
            F.when(~is_missing("nationality"), F.lower(F.trim("nationality"))).alias(
                "nationality"
            ),
        )
    )


def _candidate_pairs(drivers_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Generate candidate (driver, source driver) pairs and compute their features.

    The model distinguishes source drivers with the same name only by whether their number and
    nationality match, are null or differ. For each of these nine agreement patterns, only the
    lowest id is kept, since it would win the tie-break. This bounds the candidates per name.
    """
    lookup_keys_expr = (
        "stack(4, number, nationality, number, NULL, NULL, nationality, NULL, NULL)"
        " AS (by_number, by_nationality)"
    )
    lookup_keys = ["source_name", "by_number", "by_nationality"]
    source_names_df = source_df.selectExpr(
        "*", "if(folded = '', '', name) AS source_name"
    )
    counts_df = (
        source_names_df.selectExpr("*", lookup_keys_expr)
        .groupBy(*lookup_keys)
        .agg(F.expr("count(DISTINCT src_driver_id) AS namesakes"))
    )
    representatives_df = join_summary(
        _representatives(source_names_df), counts_df, lookup_keys
    )
    name_matches_df = drivers_df.join(_similar_spellings(drivers_df, source_df), "name")
    # A source driver with a blank name can only be matched on both number and nationality.
    blank_name_probes_df = drivers_df.dropna(
        subset=["number", "nationality"]
    ).selectExpr(
        "*",
        "'' AS source_name",
        "'none' AS overlap",
        "0D AS similarity",
        "number AS by_number",
        "nationality AS by_nationality",
    )
    probes_df = union_all(
        [name_matches_df.selectExpr("*", lookup_keys_expr), blank_name_probes_df]
    )
    candidates_df = (
        join_summary(probes_df, representatives_df, lookup_keys, "inner")
        .groupBy(
            *name_matches_df.columns,
            *(F.expr(f"{c} = best.{c}") for c in ("number", "nationality")),
        )
        .agg(F.expr("min(best) AS best"), F.expr("min(namesakes) AS namesakes"))
    )
    feature_exprs = (f"{expression} AS {name}" for name, expression in FEATURES.items())
    return candidates_df.selectExpr(
        "driver_id", "truth", "split", "best.src_driver_id", *feature_exprs
    )


def _representatives(source_df: DataFrame) -> DataFrame:
    """Prune source drivers per lookup key, retaining the lowest id of every agreement pattern.

    Start from the lowest id per name, number and nationality, and rank each null pattern
    separately. Of the two lowest ids for a number, at least one differs from any given driver's
    nationality, and vice versa. Of the rows in the top two on both attributes, at most four share
    the driver's number or nationality, so the top five include the lowest id that shares neither.
    """
    deduped_df = materialize(
        source_df.groupBy("source_name", "number", "nationality").agg(
            F.expr(
                "struct(min(src_driver_id) AS src_driver_id, number, nationality) AS best"
            )
        )
    )

    def keep_lowest_ids(df: DataFrame, limit: int, *partition_cols: str) -> DataFrame:
        null_flags = F.isnull("number"), F.isnull("nationality")
        window = Window.partitionBy("source_name", *null_flags, *partition_cols)
        ranked_df = df.withColumn("place", F.row_number().over(window.orderBy("best")))
        return ranked_df.where(F.col("place") <= limit)

    by_number_df = keep_lowest_ids(deduped_df, 2, "number")
    by_nationality_df = keep_lowest_ids(deduped_df, 2, "nationality")
    by_name_df = keep_lowest_ids(keep_lowest_ids(by_number_df, 2, "nationality"), 5)
    return union_all(
        df.selectExpr("source_name", "best", *(f"{c} AS by_{c}" for c in match_cols))
        for df, match_cols in (
            (deduped_df.dropna(), ["number", "nationality"]),
            (by_number_df.dropna(subset="number"), ["number"]),
            (by_nationality_df.dropna(subset="nationality"), ["nationality"]),
            (by_name_df, []),
        )
    )


def _similar_spellings(drivers_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return distinct candidate name pairs with their ``similarity`` and ``overlap`` type.

    Either the full names match apart from typos, word order or truncation to the column length,
    or one name is just the other's 'surname' or 'forename'.
    """
    target_keys_df, source_keys_df = run_concurrently(
        drivers_df.sparkSession,
        lambda: materialize(_blocking_keys(drivers_df)),
        lambda: materialize(_blocking_keys(source_df)),
    )
    source_keys_df = source_keys_df.toDF(
        "source_name", "source_folded", "source_part", "key"
    )
    # Require a full name on at least one side to avoid pairing all drivers who share a forename.
    matches_df = union_all(
        tiled_join(left_df, right_df, ["key"])
        for left_df, right_df in (
            (target_keys_df.where("part = 'whole'"), source_keys_df),
            (
                target_keys_df.where("part != 'whole'"),
                source_keys_df.where("source_part = 'whole'"),
            ),
        )
    )
    # The labels sort alphabetically from weakest to strongest overlap.
    pairs_df = matches_df.groupBy("name", "source_name", "folded", "source_folded").agg(
        F.expr("max(least(part, source_part)) AS overlap")
    )
    similarity = trigram_similarity("folded", "source_folded").alias("similarity")
    return pairs_df.select("name", "source_name", "overlap", similarity)


def _blocking_keys(df: DataFrame) -> DataFrame:
    names_df = df.where("folded != ''").select("name", "folded").distinct()
    truncated_name = F.rtrim(F.substring("folded", 1, MAX_TEXT_LENGTH))
    variants = F.array_distinct(F.array("folded", sort_words("folded"), truncated_name))
    deletion_keys_df = with_deletion_keys(
        names_df.withColumn("form", F.explode(variants)), "form"
    )
    without_initials = F.regexp_replace("folded", r"^(\p{L}\.? )+", "")
    name_parts_df = names_df.withColumn("bare", without_initials).selectExpr(
        "*",
        "stack(3, 'whole', bare, 'forename', substring_index(folded, ' ', 1),"
        " 'surname', substr(folded, instr(folded, ' ') + 1)) AS (part, text)",
    )
    return deletion_keys_df.selectExpr(
        "name", "folded", "'whole' AS part", "typo_key AS key"
    ).union(name_parts_df.selectExpr("name", "folded", "part", "xxhash64(text)"))
