"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Shingles are globally ordered by 64-bit fingerprint and range-partitioned into fragments. Each set
is stored as one segment per fragment. The overlap of two sets is counted per fragment, in the
tasks that join their segments, and then summed per pair (Rong et al., "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics", 2017).

Four filters prune the candidate pairs without introducing false negatives:

* Deduplication: documents with identical sets share one representative.
* Singleton filter: a set with too many shingles found nowhere else cannot reach the threshold.
* Prefix and positional filter: similar sets share one of their rarest shingles, with enough
  shingles remaining after it to reach the threshold.
* Bitmap filter: with shingles hashed into 512 buckets, similar sets have the same parity in most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lapledger.llm.components import components
from lapledger.llm.tables import select_texts_by_id, write_scratch_table
from lapledger.llm.tasks import Columns, rows_to_columns, map_chunks
from lapledger.llm.words import Words, fingerprints
from lapledger.operators.pairs import tiled_join
from lapledger.operators.salting import join_summary_salted, sample_keys
from lapledger.session import shuffle_partitions

# The fraction of the fingerprint range scanned for singleton shingles is this * (1 - threshold).
_SCREENING_MARGIN = Fraction(3, 2)

_PARITY_WORDS = 8

_CANDIDATE_PAIR_FILTER = (
    "set_id != other_id AND size <= other_reach AND other_size <= reach"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Finds pairs and groups of documents with similar shingle sets.

    ``members`` has ``doc_id``, ``n_shingles`` and ``set_id`` (the lowest id with the same set).
    """

    members: DataFrame
    _segments: DataFrame
    _postings: DataFrame
    _threshold: Fraction
    _fragments: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        *,
        shingle_words: int = 5,
        threshold: float = 0.8,
        fragments: int = 4,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> JaccardJoin:
        """Index full, ASCII-lowercased texts for a Jaccard similarity of at least ``threshold``.

        A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank texts
        have empty sets and match nothing, including each other. Rows with a null id are ignored,
        and the greatest text is used for duplicate ids. Empty input produces empty output. More
        ``fragments`` give long texts smaller segments without changing the result.
        """
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        docs = select_texts_by_id(docs, id_column, text_column)
        profiles = _build_set_profiles(
            docs, shingle_words, min(_SCREENING_MARGIN * (1 - exact_threshold), 1)
        )
        members = _assign_set_ids(profiles)
        candidate_docs = docs.join(
            _filter_candidate_sets(profiles, members, exact_threshold),
            "doc_id",
            "left_semi",
        )
        segments = _segments(candidate_docs, shingle_words, fragments)
        return cls(
            members,
            segments,
            _postings(segments, exact_threshold),
            exact_threshold,
            fragments,
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets.

        The columns are ``set_id`` < ``other_id``, ``overlap`` and ``similarity``. The output is
        quadratic in the size of a near-duplicate cluster; :meth:`groups` avoids this.
        """
        postings = self._with_parity(self._postings)
        return self._count_overlaps(self._meet(postings, postings, ["shingle"]))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the lowest id in the document's connected component. Sets are first
        compared with one hub per shingle, which connects a near-duplicate cluster in linear time.
        All candidate pairs that still span different components are then compared.
        """
        edges = self._count_overlaps(self._hub_candidates()).select(
            "set_id", "other_id"
        )
        component_labels = components(edges).toDF("set_id", "component")
        new_edges = self._count_overlaps(
            self._open_candidates(component_labels)
        ).select("set_id", "other_id")
        if not new_edges.isEmpty():
            component_labels = components(component_labels.union(new_edges)).toDF(
                "set_id", "component"
            )
        return join_summary_salted(
            self.members, component_labels, ["set_id"], spread_by="doc_id"
        ).selectExpr("doc_id", "n_shingles", "nvl(component, set_id) AS component_id")

    def _hub_candidates(self) -> DataFrame:
        """Pair each posting with its shingle's hub, the set with the largest ``reach - size``."""
        hub_expr = F.expr(
            "max_by((set_id, size, reach), (reach - size, set_id)) AS hub"
        )
        hubs = self._postings.where("reach >= size").groupBy("shingle").agg(hub_expr)
        hubs = _rename_as_other(hubs.select("shingle", "hub.*"))
        return self._by_shingle(self._postings, hubs)

    def _open_candidates(self, component_labels: DataFrame) -> DataFrame:
        """Generate candidate pairs of sets from different components.

        Pairs within a shingle's largest (``main``) component are never enumerated. The extra join
        key ``lane`` marks whether the smaller set is in that component, and sets in that component
        probe only the rows where ``lane`` is false.
        """
        labelled = self._postings.join(component_labels, "set_id", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
        cross_component_shingles = (
            labelled.groupBy("shingle", "component")
            .agg(
                F.expr("count(*) AS sets"),
                F.expr("min(if(reach >= size, size, NULL)) AS least"),
            )
            .groupBy("shingle")
            .agg(
                F.expr("count(*) AS groups"),
                F.expr("max_by(component, (sets, component)) AS main"),
                F.expr("min(least) AS least"),
            )
            .where("groups > 1")
        )
        labelled = write_scratch_table(
            self._by_shingle(labelled, cross_component_shingles).where("reach >= least")
        )
        labelled = self._with_parity(labelled)
        columns = ["shingle", "set_id", "size", "reach", "parity", "component"]
        probe_key_expr = (
            "explode(if(component = main, array(false), array(false, true))) AS lane"
        )
        smaller_sets = labelled.selectExpr(*columns, "component = main AS lane")
        candidates = self._meet(
            labelled.selectExpr(*columns, probe_key_expr),
            smaller_sets,
            ["shingle", "lane"],
        )
        return candidates.where("component != other_component")

    def _by_shingle(self, postings: DataFrame, summary: DataFrame) -> DataFrame:
        sample = sample_keys(self._postings)
        return join_summary_salted(
            postings, summary, ["shingle"], "inner", spread_by="set_id", sample=sample
        )

    def _with_parity(self, postings: DataFrame) -> DataFrame:
        """Add each set's ``parity`` bitmap, in which every shingle toggles one bit."""
        bit_index = F.expr(f"pmod(hash(shingle), {64 * _PARITY_WORDS}) AS bit")
        word_exprs = (
            f"bit_xor(if(bit div 64 = {i}, 1L << bit, 0))" for i in range(_PARITY_WORDS)
        )
        bitmaps = (
            self._segments.join(postings.select("set_id").distinct(), "set_id")
            .select("set_id", F.explode("shingles").alias("shingle"))
            .select("set_id", bit_index)
            .groupBy("set_id")
            .agg(F.expr(f"array({', '.join(word_exprs)}) AS parity"))
        )
        return write_scratch_table(postings.join(bitmaps, "set_id"))

    def _meet(
        self, postings: DataFrame, smaller_sets: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Run a tiled join and filter the pairs by the Hamming distance of their parity bitmaps.

        Each differing bit implies at least one shingle that is in only one of the two sets.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        bit_counts = (
            f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(_PARITY_WORDS)
        )
        bitmap_filter = f"({' + '.join(bit_counts)}) * {denominator + numerator}L <= (size + other_size) * {denominator - numerator}"
        return tiled_join(
            postings, _rename_as_other(smaller_sets.where("reach >= size")), join_keys
        ).where(bitmap_filter)

    def _count_overlaps(self, candidates: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the threshold."""
        pairs = candidates.where(_CANDIDATE_PAIR_FILTER).selectExpr(
            "least(set_id, other_id) AS set_id",
            "greatest(set_id, other_id) AS other_id",
        )
        pairs = write_scratch_table(pairs.distinct())
        # Pairs are tiny until joined to their segments, so their size must not set the parallelism.
        repartitioned = pairs.repartition(
            shuffle_partitions(pairs.sparkSession), "set_id", "other_id"
        )
        fragment = F.explode(F.sequence(F.lit(0), F.lit(self._fragments - 1)))
        pair_fragments = repartitioned.withColumn("fragment", fragment)
        sample = sample_keys(pairs).withColumn("fragment", fragment)
        # Salt both joins: a large cluster's hub is in most of its pairs and can be on either side.
        for join_key, salt_column, segments in (
            ("other_id", "set_id", _rename_as_other(self._segments)),
            ("set_id", "other_id", self._segments),
        ):
            pair_fragments = join_summary_salted(
                pair_fragments,
                segments,
                [join_key, "fragment"],
                "inner",
                spread_by=salt_column,
                sample=sample,
            )
        overlaps = pair_fragments.groupBy("set_id", "other_id").agg(
            F.expr("sum(size(array_intersect(shingles, other_shingles))) AS overlap"),
            F.expr("max(size + other_size) AS sizes"),
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        similar_pairs = overlaps.where(
            f"overlap * {denominator} >= (sizes - overlap) * {numerator}"
        )
        similarity_expr = "overlap / (sizes - overlap) AS similarity"
        return write_scratch_table(
            similar_pairs.selectExpr("set_id", "other_id", "overlap", similarity_expr)
        )


def _rename_as_other(df: DataFrame) -> DataFrame:
    renames = {
        name: f"other_{name}"
        for name in ("size", "reach", "parity", "component", "shingles")
    }
    return df.withColumnsRenamed({"set_id": "other_id", **renames})


def _shingle_sets(
    docs: pa.RecordBatch, shingle_words: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each document's id and its sorted, distinct shingle fingerprints."""
    words = Words.of(pc.ascii_lower(docs["text"]))
    hashes = words.hashes()
    shingles = fingerprints(hashes, shingle_words)
    starts = words.offsets[:-1].tolist()
    counts = words.counts.tolist()
    for doc_id, start, count in zip(
        docs["doc_id"].to_pylist(), starts, counts, strict=True
    ):
        if count < shingle_words:
            yield doc_id, fingerprints(hashes[start : start + count], max(count, 1))
        else:
            doc_shingles = np.sort(shingles[start : start + count - shingle_words + 1])
            yield doc_id, doc_shingles[
                np.append(True, doc_shingles[1:] != doc_shingles[:-1])
            ]


def _fingerprint_cutoff(fraction: Fraction) -> int:
    """Return the fingerprint at the given fraction of the signed 64-bit range."""
    return int(fraction * (2**64 - 1)) - 2**63


def _build_set_profiles(
    docs: DataFrame, shingle_words: int, leading_fraction: Fraction
) -> DataFrame:
    """Compute each set's size, digest and shingles in the leading part of the fingerprint range."""
    pivot = _fingerprint_cutoff(leading_fraction)

    def profile_chunk(chunk: pa.RecordBatch) -> Columns:
        return rows_to_columns(
            (
                doc_id,
                len(shingles),
                xxh3_128_digest(shingles),
                shingles[: shingles.searchsorted(pivot)],
            )
            for doc_id, shingles in _shingle_sets(chunk, shingle_words)
        )

    schema = "doc_id long, n_shingles long, digest binary, leading array<long>"
    return write_scratch_table(map_chunks(docs, profile_chunk, schema))


def _assign_set_ids(profiles: DataFrame) -> DataFrame:
    min_ids = profiles.groupBy("digest").agg(F.min("doc_id").alias("lowest"))
    return write_scratch_table(
        join_summary_salted(
            profiles, min_ids, ["digest"], "inner", spread_by="doc_id"
        ).selectExpr(
            "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, lowest) AS set_id"
        )
    )


def _filter_candidate_sets(
    profiles: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the representatives that can reach the threshold without their singleton shingles."""
    representatives = members.where("doc_id = set_id AND n_shingles > 0")
    singleton_counts = (
        profiles.join(representatives, "doc_id", "left_semi")
        .select("doc_id", F.explode("leading").alias("shingle"))
        .groupBy("shingle")
        .agg(F.expr("if(count(*) = 1, min(doc_id), NULL) AS doc_id"))
        .groupBy("doc_id")
        .agg(F.expr("count(*) AS lone"))
    )
    numerator, denominator = threshold.as_integer_ratio()
    can_reach_threshold = (
        f"(n_shingles - nvl(lone, 0)) * {denominator} >= n_shingles * {numerator}"
    )
    return write_scratch_table(
        representatives.join(singleton_counts, "doc_id", "left")
        .where(can_reach_threshold)
        .select("doc_id")
    )


def _segments(docs: DataFrame, shingle_words: int, fragments: int) -> DataFrame:
    """Split every set at the same pivots, returning one row per set and non-empty fragment."""
    pivots = np.array(
        [_fingerprint_cutoff(Fraction(i, fragments)) for i in range(1, fragments)],
        np.int64,
    )

    def split_into_segments(chunk: pa.RecordBatch) -> Columns:
        return rows_to_columns(
            (doc_id, len(shingles), fragment, segment)
            for doc_id, shingles in _shingle_sets(chunk, shingle_words)
            for fragment, segment in enumerate(
                np.split(shingles, shingles.searchsorted(pivots))
            )
            if len(segment)
        )

    schema = "set_id long, size long, fragment int, shingles array<long>"
    return write_scratch_table(map_chunks(docs, split_into_segments, schema))


def _postings(segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set's prefix: the shingles that could be the rarest it shares with a similar set.

    The overlap is then at most ``rest``, the count of that shingle and the more frequent ones. This
    limits the other set's size to ``reach``, and the smaller set of a pair has ``reach >= size``.
    """
    set_shingles = segments.select(
        "set_id", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = set_shingles.groupBy("shingle").count().where("count > 1")
    most_frequent_first = Window.partitionBy("set_id").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    with_counts = join_summary_salted(
        set_shingles,
        shared_shingles,
        ["shingle"],
        "inner",
        spread_by="set_id",
        large_summary=True,
    )
    ranked = with_counts.withColumn(
        "rest", F.row_number().over(most_frequent_first).cast("long")
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_size_expr = f"rest * {numerator + denominator} div {numerator} - size AS reach"
    prefix_shingles = ranked.where(f"rest * {denominator} >= size * {numerator}")
    return write_scratch_table(
        prefix_shingles.selectExpr("shingle", "set_id", "size", max_size_expr)
    )
