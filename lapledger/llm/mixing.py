"""Mix sources to target weights using Pareto order sampling.

Each source's target is first filled with full copies of all its documents. The remainder is sampled
without replacement, with probability proportional to size: documents are ranked by random odds
divided by their inclusion odds (Rosén, "On Sampling with Probability Proportional to Size", 1997).
The sample size is fixed in words, the same unit as the targets, so each source ends up within
half a document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.tables import to_valid_utf8, write_scratch_table
from lapledger.llm.tasks import Columns, map_chunks
from lapledger.llm.words import Words
from lapledger.operators.combine import join_summary
from lapledger.operators.ordering import (
    OrderedGroups,
    hot_group_condition,
    number_rows,
    sum_after,
    sum_before,
)
from lapledger.operators.salting import join_summary_salted


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = write_scratch_table(
        docs.select(F.col(source_column).cast("string").alias("source")).distinct()
    )
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "place", first=0)
    weights = F.lit([float(weight) for weight in weight_cycle])
    return numbered.select(
        "source", weights[F.col("place") % len(weight_cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute each document's copy count for a mix of ``budget`` times the corpus word count.

    ``weights`` has one ``weight`` per ``source``. Each source is capped at ``max_copies`` times
    its size, and the excess is redistributed to the other sources by weight. Returns one row per
    input row with ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, the ``probability`` of one extra copy beyond the full copies, ``copies``, and
    ``taken`` (total words across those copies). The result is deterministic for a given seed.

    A null source is treated as a regular source, and sources without a positive weight get no
    copies. Null or blank texts have size 0 and no copies; long texts are never truncated. Every
    row counts as a document, including duplicates and rows with a null id, and ties are broken by
    lowest id. Empty input returns an empty result.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(source_column).cast("string").alias("source"),
        to_valid_utf8(text_column).alias("text"),
    )
    sizes = write_scratch_table(
        map_chunks(texts, _count_doc_words, "doc_id long, source string, size long")
    )
    targets = _compute_source_targets(sizes, weights, budget, max_copies)
    ranked = _pareto_ranks(sizes, targets, seed)
    ordered = OrderedGroups.of(
        ranked, ["source"], ["rank", "doc_id", "size"], hot=F.lit(True)
    )
    is_sampled = "nvl(ahead, 0) + size / 2 <= remainder"
    return (
        ordered.with_running(ahead=sum_before("size"))
        .rows.withColumn(
            "copies", F.expr(f"if(size = 0, 0, whole_copies + int({is_sampled}))")
        )
        .selectExpr(
            *(
                "doc_id",
                "source",
                "size",
                "source_size",
                "target",
                "probability",
                "copies",
            ),
            "size * copies AS taken",
        )
    )


def repeat_rows(
    docs: DataFrame, mix: DataFrame, id_column: str = "doc_id", *, seed: int = 0
) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from :func:`mix_sources`. Ids must be unique.

    The nth copies form the nth epoch. Each epoch has its own partitions and a different random
    order, so that a training batch does not contain the same document twice. All epochs reuse a
    single shuffle of the documents.
    """
    copy_counts = write_scratch_table(
        mix.where("copies > 0").select("doc_id", "copies")
    )

    def build_epoch(epoch: int) -> DataFrame:
        ids = copy_counts.where(F.col("copies") > epoch).select(
            F.col("doc_id").alias(id_column)
        )
        epoch_docs = docs.join(ids, docs[id_column] == ids[id_column], "left_semi")
        return epoch_docs.sortWithinPartitions(
            F.xxhash64(F.lit(seed), F.lit(epoch), id_column)
        )

    num_epochs = copy_counts.agg(F.max("copies")).first()[0] or 1
    return reduce(lambda acc, df: acc.union(df), map(build_epoch, range(num_epochs)))


def _count_doc_words(docs: pa.RecordBatch) -> Columns:
    return docs["doc_id"], docs["source"], Words.of(docs["text"]).counts


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count, split into full copies and a remainder in words."""
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = write_scratch_table(
        join_summary(
            source_sizes, weights.select("source", "weight"), ["source"]
        ).selectExpr(
            "0 AS corpus",
            "source",
            "source_size",
            "double(greatest(weight, 0)) AS weight",
            f"double(source_size * {max_copies}) AS cap",
        )
    )
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    water_level = _water_filling_level(
        sources.withColumn("amount", F.lit(float(budget * total_words))), "corpus"
    )
    target_expr = "least(cap, nvl(level, 0) * weight) AS target"
    return write_scratch_table(
        sources.join(water_level, "corpus", "left")
        .selectExpr("source", "source_size", target_expr)
        .withColumn(
            "whole_copies", F.expr("int(nvl(try_divide(target, source_size), 0))")
        )
        .withColumn(
            "remainder", F.expr("greatest(target - whole_copies * source_size, 0)")
        )
    )


def _pareto_ranks(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add each document's inclusion probability and Pareto rank. Probability 1 ranks first."""
    size_classes = join_summary(
        sizes.groupBy("source", "size").count(), targets, ["source"]
    ).selectExpr(
        "source",
        "double(count) * size AS cap",
        "double(count) * size * size AS weight",
        "remainder AS amount",
    )
    sampling_params = write_scratch_table(
        join_summary(
            targets,
            _water_filling_level(write_scratch_table(size_classes), "source"),
            ["source"],
        )
    )
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}L, doc_id, size), 12) + 0.5d) / pow(2, 52)"
    )
    rank_expr = "try_divide(draw / (1 - draw) * (1 - probability), probability)"
    return (
        join_summary_salted(sizes, sampling_params, ["source"], spread_by="doc_id")
        .selectExpr(
            "*",
            "least(nvl(level, 0) * size, 1) AS probability",
            f"{uniform_expr} AS draw",
        )
        .selectExpr(
            "* EXCEPT (level, draw)", f"nvl({rank_expr}, double('Infinity')) AS rank"
        )
    )


def _water_filling_level(capacities: DataFrame, key: str) -> DataFrame:
    """Find, per key, the ``level`` at which ``least(cap, level * weight)`` sums to ``amount``.

    Rows reach their cap in order of cap / weight. Assuming that only the first k are capped gives
    a lower bound on the level that is exact for the correct k, so the maximum is the solution.
    """
    capacities = capacities.where("weight > 0").withColumn(
        "brim", F.expr("try_divide(cap, weight)")
    )
    breakpoints = capacities.groupBy(key, "amount", "brim").agg(
        F.sum("cap").alias("cap"), F.sum("weight").alias("weight")
    )
    ordered = OrderedGroups.of(
        breakpoints, [key], ["brim"], hot=hot_group_condition(capacities, key)
    )
    running_totals = ordered.with_running(
        held=sum_before("cap"), rising=sum_after("weight")
    ).rows
    level_expr = "max((amount - nvl(held, 0)) / (weight + nvl(rising, 0))) AS level"
    return running_totals.groupBy(key).agg(F.expr(level_expr))
