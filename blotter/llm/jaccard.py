"""An exact Jaccard self-join of documents on word shingles, by vertical partitioning.

All shingles are sorted into one global order, rarest first, and pivots split that order into
fragments. Each document's set is thus split into segments, one per fragment. The overlap of two
documents is counted per fragment and then summed per pair. See Rong et al., "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics", 2017.

Four filters prune the candidate pairs, none of which drops a link (a pair of similar documents):

1. Documents with identical sets are deduplicated to one representative.
2. A document with too many shingles unique to it cannot match, and is filtered out early.
3. Similar sets share one of their rarest shingles, and its position bounds their overlap (the
   prefix and positional filters), so a passage that many documents quote generates no candidates.
4. When only components are needed, documents that are already connected are not compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from blotter.errors import ConfigurationError
from blotter.llm.components import connected_components, merge_components, relabel
from blotter.llm.frames import (
    keep_canonical_documents,
    salted_join,
    settle,
    with_kernel_columns,
)
from blotter.llm.kernels.batches import to_list_array, iter_slices
from blotter.llm.kernels.shingles import (
    HASH_BITS,
    count_unshared_shingles,
    partition_shingles,
    set_digests,
    shingle_sets,
    sum_counts,
)

_SHINGLES_PER_GROUP = 2**21
_MIN_GROUPS = 32
# Above this many groups, each task processes several groups sequentially.
_MAX_TASKS = 2**16


@dataclass(frozen=True)
class JaccardJoin:
    """An index over a corpus for finding documents with similar shingle sets.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A document's set contains
    its distinct `width`-word shingles, or its whole word sequence if that is shorter. A null or
    blank text has an empty set and matches nothing; long texts are never truncated. Shingles are
    compared by 57-bit hashes. The similarity threshold is inclusive.

    Rows that share a key are treated as duplicates of one document and get the same result. A row
    with a null key matches nothing. Columns other than key and text are ignored.
    """

    key: str
    threshold: Fraction
    members: DataFrame
    segments: DataFrame
    prefixes: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        fragments: int = 16,
        key: str = "doc_id",
        text: str = "text",
    ) -> "JaccardJoin":
        """Index the documents. The number of `fragments` changes the plan, never the result."""
        if width < 1 or fragments < 1 or not 0 < threshold <= 1:
            raise ConfigurationError(
                "width and fragments must be positive, and 0 < threshold <= 1"
            )
        min_jaccard = Fraction(str(threshold)).limit_denominator(10**6)
        texts = documents.select(
            F.col(key).cast("long").alias("id"), F.col(text).alias("text")
        )
        members = _assign_representatives(texts, width)
        candidate_ids = _filter_by_shared_shingles(texts, members, width, min_jaccard)
        segments = _build_segments(
            texts.join(candidate_ids, "id", "left_semi"), width, min_jaccard, fragments
        )
        return cls(
            key,
            min_jaccard,
            members,
            segments,
            _build_prefix_index(segments, min_jaccard),
        )

    def membership(self) -> DataFrame:
        """Return each row's key, `n_shingles` and `representative_id` (min key of its set)."""
        return self.members.toDF(self.key, "n_shingles", "representative_id")

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives: `a` < `b`, `overlap` and `jaccard`.

        The output is quadratic in the size of a near-duplicate cluster; `components` is not.
        """
        return self._verified(
            _cross_component_pairs(self.prefixes.withColumn("component", F.col("id")))
        )

    def components(self) -> DataFrame:
        """Return each row's key, `n_shingles` and `component_id` (min key of its component).

        Documents are first compared only with the leader (best candidate) of each of their prefix
        shingles, which connects a near-duplicate cluster in linear time. All candidate pairs still
        in different components are compared next, so no connection is missed.
        """
        labels = connected_components(
            self._verified(_pairs_with_leaders(self.prefixes))
        )
        labelled_prefixes = relabel(
            self.prefixes.withColumn("component", F.col("id")), "component", labels
        )
        remaining_pairs = settle(_cross_component_pairs(labelled_prefixes))
        if remaining_pairs.count():
            component_edges = relabel(
                relabel(self._verified(remaining_pairs), "a", labels), "b", labels
            )
            labels = merge_components(labels, connected_components(component_edges))
        labelled_members = relabel(self.members, "representative", labels)
        return labelled_members.toDF(self.key, "n_shingles", "component_id")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""

        def alias_segments(side: str) -> DataFrame:
            aliased_columns = (
                f"id AS {side}",
                f"size AS size_{side}",
                f"ranks AS ranks_{side}",
            )
            return self.segments.selectExpr("fragment", *aliased_columns)

        partial_overlaps = (
            pairs.join(alias_segments("a"), "a")
            .join(alias_segments("b"), ["b", "fragment"])
            .selectExpr(
                "a",
                "b",
                "size_a + size_b AS sizes",
                "size(array_intersect(ranks_a, ranks_b)) AS n",
            )
        )
        overlap = F.col("overlap")
        union = F.col("sizes") - F.col("overlap")
        return (
            partial_overlaps.groupBy("a", "b", "sizes")
            .agg(F.sum("n").alias("overlap"))
            .filter(_meets_threshold(overlap, self.threshold, union))
            .select("a", "b", overlap, (overlap / union).alias("jaccard"))
        )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each `JaccardJoin` component.

    Rows with no words or a null key match nothing, so they are kept. Different texts that share a
    key are kept or dropped together. All columns are preserved.
    """
    components = JaccardJoin.of(
        documents, width, threshold, key=key, text=text
    ).components()
    return keep_canonical_documents(documents, components, key, text, "component_id")


def _meets_threshold(part: Column, threshold: Fraction, total: Column) -> Column:
    return part * threshold.denominator >= total * threshold.numerator


def _assign_representatives(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's `id`, the `size` of its shingle set and that set's `representative`."""

    def compute_size_and_digest(column: pa.Array) -> list[pa.Array]:
        hashes, offsets = shingle_sets(column, width)
        return [pa.array(np.diff(offsets)), pa.array(set_digests(hashes, offsets))]

    digests = settle(
        with_kernel_columns(
            texts, "text", compute_size_and_digest, "size long, digest binary"
        )
    )
    is_valid = F.expr("size > 0 AND id IS NOT NULL")
    duplicate_groups = settle(
        digests.filter(is_valid)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return settle(
        salted_join(
            digests.filter(is_valid),
            duplicate_groups,
            ["digest"],
            "copies",
            "id",
            "left",
        )
        .selectExpr("id", "size", "coalesce(first, id) AS representative")
        .union(digests.filter(~is_valid).select("id", "size", "id"))
    )


def _filter_by_shared_shingles(
    texts: DataFrame, members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ids of representatives that share enough shingles with the rest of the corpus.

    This is the only step that shuffles every shingle, so they are packed into a few bytes each.
    """
    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    num_groups = max(math.ceil(total_shingles / _SHINGLES_PER_GROUP), _MIN_GROUPS)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, "text"):
            yield partition_shingles(
                batch["id"].to_numpy(), *shingle_sets(batch["text"], width), num_groups
            )

    def group_by_part(df: DataFrame) -> GroupedData:
        # Hash partitioning on so few keys would give some tasks several groups and others none.
        return df.repartitionById(min(num_groups, _MAX_TASKS), "part").groupBy("part")

    packed_shingles = texts.filter("id IS NOT NULL").mapInArrow(
        partition_batches, "part int, keys binary, holders binary"
    )
    partial_counts = group_by_part(packed_shingles).applyInArrow(
        lambda group: count_unshared_shingles(group, num_groups),
        "part int, holders binary, counts binary",
    )
    unshared_counts = group_by_part(partial_counts).applyInArrow(
        sum_counts, "id long, private long"
    )
    return settle(
        members.filter("size > 0 AND id = representative")
        .join(unshared_counts, "id", "left")
        .filter(
            _meets_threshold(
                F.expr("size - coalesce(private, 0)"), threshold, F.col("size")
            )
        )
        .select("id")
    )


def _build_segments(
    texts: DataFrame, width: int, threshold: Fraction, num_fragments: int
) -> DataFrame:
    """Return one row per document and `fragment` with the sorted `ranks` of its shared shingles.

    `remaining` counts the document's shingles from the segment's start to the end of the global
    order. Unshared shingles would sort first and never overlap, so they count only toward `size`.
    """
    shingled = with_kernel_columns(
        texts,
        "text",
        lambda column: [to_list_array(*shingle_sets(column, width))],
        "hashes array<long>",
    )
    postings = settle(shingled).selectExpr(
        "id", "bigint(size(hashes)) AS size", "explode(hashes) AS hash"
    )
    frequencies = (
        postings.groupBy("hash")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    # Rank by log2 frequency bucket, then by hash, so that near duplicates tend to share a prefix.
    rank = F.shiftleft(F.floor(F.log2("holders")), HASH_BITS) + F.col("hash")
    ranked_shingles = settle(frequencies).withColumn("rank", rank)

    probabilities = [i / num_fragments for i in range(num_fragments)]
    pivots = ranked_shingles.approxQuantile("rank", probabilities, 0.01)[1:]
    fragment = sum(
        ((F.col("rank") >= int(pivot)).cast("int") for pivot in pivots), F.lit(0)
    )
    doc_window = Window.partitionBy("id")
    return settle(
        salted_join(postings, ranked_shingles.drop("rank"), ["hash"], "holders", "id")
        .select("id", "size", rank.alias("rank"))
        .repartition("id")
        .groupBy("id", "size", fragment.alias("fragment"))
        .agg(F.sort_array(F.array_distinct(F.collect_list("rank"))).alias("ranks"))
        .withColumn(
            "remaining",
            F.sum(F.size("ranks")).over(doc_window.orderBy(F.desc("fragment"))),
        )
        .withColumn("shared", F.max("remaining").over(doc_window))
        .filter(_meets_threshold(F.col("shared"), threshold, F.col("size")))
        .drop("shared")
    )


def _build_prefix_index(segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each document's prefix: the shingles that could be the first it shares with a match.

    `reach` is the size of the largest set it could match if this were their first shared shingle.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap = f"(size * {numerator} + {denominator - 1}) div {denominator}"
    return (
        segments.withColumn("length", F.expr(f"int(remaining - {min_overlap} + 1)"))
        .filter("length > 0")
        .selectExpr(
            "id",
            "size",
            "remaining",
            "posexplode(slice(ranks, 1, length)) AS (at, rank)",
        )
        .selectExpr(
            "rank",
            "id",
            "size",
            f"(remaining - at) * {numerator + denominator} div {numerator} - size AS reach",
        )
    )


def _candidate_pairs(prefix_matches: DataFrame) -> DataFrame:
    """Return the distinct (`id`, `other.id`) pairs whose sizes are within each other's `reach`."""
    return (
        prefix_matches.filter(
            "id <> other.id AND size <= other.reach AND other.size <= reach"
        )
        .selectExpr("least(id, other.id) AS a", "greatest(id, other.id) AS b")
        .distinct()
    )


def _pairs_with_leaders(prefixes: DataFrame) -> DataFrame:
    """Pair each prefix shingle's documents with its leader, the one with the highest reach / size.

    Each prefix row joins to one leader. This is a plain join of materialized rows, so Spark can
    split the skewed partitions of very frequent shingles.
    """
    leader = F.expr("min(struct(size / reach, id, size, reach)) AS other")
    leaders = prefixes.groupBy("rank").agg(leader, F.count("*").alias("holders"))
    prefix_matches = prefixes.join(
        settle(leaders.filter("holders > 1").drop("holders")), "rank"
    )
    return settle(_candidate_pairs(prefix_matches))


def _cross_component_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all candidate pairs whose documents are in different components.

    Each shingle's documents are grouped by component and size, and the groups are joined first.
    Only group pairs that contain a candidate pair are then expanded, so a large component is
    neither self-joined nor scanned for every document outside it.
    """
    prefixes = settle(prefixes)
    group_keys = ["rank", "component", "size"]
    other_group_keys = ["rank", "their_component", "their_size"]
    groups = settle(prefixes.groupBy(*group_keys).agg(F.max("reach").alias("furthest")))
    # The smaller set of a matching pair has reach >= size, so only such sets need to probe.
    group_pairs = (
        groups.filter("size <= furthest")
        .join(groups.toDF(*other_group_keys, "their_furthest"), "rank")
        .filter("component <> their_component AND size <= their_furthest")
        .filter("their_size BETWEEN size AND furthest")
    )
    other_prefixes = prefixes.select(*group_keys, F.struct("id", "size", "reach")).toDF(
        *other_group_keys, "other"
    )
    return _candidate_pairs(
        prefixes.join(group_pairs, group_keys).join(other_prefixes, other_group_keys)
    )
