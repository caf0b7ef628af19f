"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one *node*. Nodes with too many
   exclusive shingles to reach the threshold are pruned.
2. Shingles are ordered by ascending frequency. Two similar sets share at least two shingles among
   the first few of each, their *prefixes*.
3. Candidate generation is size-aware, as in Deng, Tao and Li, "Overlap set similarity joins with
   theoretical guarantees" (2018). A small set enumerates the two-element subsets of its prefix and
   needs one match. A large set scans the inverted lists of its prefix and needs two hits. The size
   boundary between the two minimizes the total estimated cost.
4. The inverted lists point to *blocks* of sets rather than single sets, and likely matches share a
   block. Each set *probes* its candidate blocks, and a task computes the exact overlaps between a
   block's members (its *hosts*) and the probing sets.

Block size is bounded, so a large cluster of near-duplicates is neither collected in one task nor
expanded into pairs. To find clusters, each set first probes only the first block of each list,
which already connects close duplicates. Other blocks are probed only across the resulting clusters.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierpay.llm.components import find_local_roots, assign_component_ids
from tierpay.llm.frames import (
    Materializer,
    required_block_count,
    explode_block_ids,
    row_key,
    settle,
    spare_name,
    workspace,
)
from tierpay.llm.shingles import (
    count_exclusive_shingles,
    shingle_hashes,
    shingle_summary,
)
from tierpay.llm.text import mark_group_starts, flatten_lists, has_words
from tierpay.operators.clusters import connected_components
from tierpay.operators.joins import broadcast_if_small, join_summary

_MIN_SHARED_SHINGLES = 2
# Block capacity used by each set in addition to its shingles. This bounds the sets per block.
_CAPACITY_PER_SET = 500
_MAX_BATCH_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles are at least ``threshold`` similar.

    Ids are integers, and shingles are compared by 64-bit hash. Null texts and texts without words
    have an empty set and match nothing. Repeated rows are treated as duplicates. A row with a null
    id is matched normally, but never provides a component's id. Other columns are ignored. Each
    text is read in full and must fit in a task's memory. Empty input produces empty output.

    ``block_room`` is the block capacity in shingles and bounds a task's memory. ``boundary`` sets
    the maximum size of a small set, overriding the cost-based choice. Neither affects the result.
    """

    threshold: float = 0.8
    width: int = 5
    block_room: int = 500_000
    boundary: int | None = None
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if not (0.5 < self.threshold <= 1 and self.width >= 1):
            raise ValueError(
                "threshold must be above 0.5 and at most 1, and width at least 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id`` (the minimum connected id)."""
        labeled = self._grouped(docs).withColumn(self.id_column, F.col("key.id"))
        return labeled.select(
            self.id_column, F.col("size").alias("n_shingles"), "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each component, plus all rows without words."""
        key = spare_name("key")
        min_key = F.min(F.struct(F.isnull("key.id"), "key")).key
        min_keys = (
            self._grouped(docs)
            .filter("size > 0")
            .groupBy("cluster")
            .agg(min_key.alias(key))
        )
        # Cast to the exact stored key type so dropDuplicates and the join shuffle the texts once.
        doc_key = row_key(self.id_column, self.text_column).cast(
            min_keys.schema[key].dataType
        )
        keyed = docs.withColumn(key, doc_key)
        deduplicated = (
            keyed.dropDuplicates([key]).join(min_keys, key, "left_semi").drop(key)
        )
        return deduplicated.union(docs.filter(~has_words(self.text_column)))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and a mapping from documents to sets.

        Pairs have ``left_id`` < ``right_id`` and ``jaccard``. Both ids refer to the mapping's
        ``representative_id``, the minimum id among documents with an identical set.
        """
        with workspace(docs.sparkSession) as materialize:
            rows, nodes, index = self._prepare(docs, materialize)
            edges = index.links(index.visits_to_earlier_blocks(), spanning=False)
            for end in ("node", "other"):
                edges = edges.join(
                    nodes.selectExpr(f"node AS {end}", f"first_id AS {end}_id"), end
                )
            edges = edges.selectExpr(
                "least(node_id, other_id) AS left_id",
                "greatest(node_id, other_id) AS right_id",
                "jaccard",
            )
            members = rows.join(nodes.drop("key"), "fingerprint", "left").select(
                F.col("key.id").alias(self.id_column),
                F.coalesce("first_id", "key.id").alias("representative_id"),
            )
            return settle(edges), settle(members)

    def _grouped(self, docs: DataFrame) -> DataFrame:
        with workspace(docs.sparkSession) as materialize:
            rows, nodes, index = self._prepare(docs, materialize)
            initial_edges = materialize(
                index.links(index.visits_to_first_blocks(), spanning=True)
            )
            # Sets linked to the same block member are already connected and need no comparison.
            labels = initial_edges.groupBy("node").agg(
                F.min_by("other", "block").alias("cluster")
            )
            cross_edges = index.links(
                index.visits_across(labels), spanning=True, within=False
            )
            clusters = materialize(
                connected_components(initial_edges.union(cross_edges), materialize)
            )
            components = assign_component_ids(nodes.drop("key", "size"), clusters)
            return settle(
                join_summary(rows, components, ["fingerprint"], "left").selectExpr(
                    "key",
                    "size",
                    "cluster",
                    "coalesce(component_id, key.id) AS component_id",
                )
            )

    def _prepare(
        self, docs: DataFrame, materialize: Materializer
    ) -> tuple[DataFrame, DataFrame, "_Index"]:
        """Return per-row set summaries, the distinct sets, and an index of the candidate sets."""
        texts = docs.select(
            F.col(self.id_column).cast("long").alias("id"),
            F.col(self.text_column).alias("text"),
        ).withColumn("key", row_key("id", "text"))
        summary = shingle_summary("text", self.width)
        rows = materialize(
            texts.withColumn("summary", summary).select("key", "summary.*")
        )
        nodes = materialize(
            rows.filter("size > 0")
            .groupBy("fingerprint", "size")
            .agg(F.min("key").alias("key"), F.min("key.id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        exclusive_counts = count_exclusive_shingles(
            texts, self.width, rows.agg(F.sum("size")).first()[0] or 0
        )
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        # Exclusive shingle counts are summed per id, so only ids with a single row can be pruned.
        pruned = (
            rows.groupBy("key.id")
            .agg(F.count("*").alias("rows"), F.max("size").alias("size"))
            .filter("rows = 1")
            .join(exclusive_counts, "id")
            .filter(F.col("size") - F.col("private") < _min_overlap(threshold))
        )
        candidates = materialize(
            nodes.join(pruned, nodes.key.id == pruned.id, "left_anti")
        )
        sets = materialize(
            texts.join(
                broadcast_if_small(candidates.select("key", "node", "size")), "key"
            )
            .dropDuplicates(["node"])
            .select(
                "node", "size", shingle_hashes("text", self.width).alias("shingles")
            )
        )
        return (
            rows,
            nodes,
            _Index(sets, threshold, self.block_room, self.boundary, materialize),
        )


def choose_size_boundary(members: DataFrame) -> int:
    """Choose the set size cutoff for subset enumeration that minimizes inverted list accesses.

    A set writes one entry to each of its lists and reads one per ``block`` in that list. A large
    set has a list per ``prefix`` shingle, whose blocks are counted. A small set has a list per
    subset, which is assumed to contain only the ``blocks`` of its likely matches.
    """
    sets = members.withColumn("size_class", F.ceil(4 * F.log2("size")))
    entries = sets.select("size_class", "block", F.explode("prefix").alias("shingle"))
    block_counts = entries.groupBy("shingle").agg(
        F.count_distinct("block").alias("blocks")
    )
    lookups = (
        entries.groupBy("shingle", "size_class").count().join(block_counts, "shingle")
    )
    as_large = lookups.selectExpr(
        "size_class", "0L AS size", "count * (1D + blocks) AS gain"
    )
    subset_count_sql = "0.5D * size(prefix) * (size(prefix) - 1)"
    as_small = sets.selectExpr(
        "size_class", "size", f"-{subset_count_sql} * (1 + blocks)"
    )
    size_classes = (
        as_large.union(as_small).groupBy("size_class").agg(F.max("size"), F.sum("gain"))
    )
    _, sizes, gains = zip((0, 0, 0.0), *sorted(size_classes.collect()))
    return sizes[np.cumsum(gains).argmax()]


class _Index:
    """An inverted index over blocks of sets that finds the ``host`` blocks each ``node`` probes."""

    def __init__(
        self,
        sets: DataFrame,
        threshold: Fraction,
        capacity: int,
        boundary: int | None,
        materialize: Materializer,
    ):
        self._sets = sets
        self._threshold = threshold
        self._room = capacity
        self._keep = materialize
        self._members = materialize(self._in_blocks(materialize(self._prefixes())))
        if boundary is None:
            boundary = choose_size_boundary(self._members)
        self._entries = self._list_entries(boundary)

    def visits_to_first_blocks(self) -> DataFrame:
        hosts = self._entries.groupBy("signature").agg(F.min("block").alias("host"))
        return _filter_by_min_hits(join_summary(self._entries, hosts, ["signature"]))

    def visits_to_earlier_blocks(self) -> DataFrame:
        hosts = self._entries.selectExpr("signature", "block AS host").distinct()
        return _filter_by_min_hits(
            self._entries.join(hosts, "signature").filter("host < block")
        )

    def visits_across(self, clusters: DataFrame) -> DataFrame:
        """Return cross-cluster probes, directed from the smaller cluster to the larger one."""
        with_counts = join_summary(
            clusters, clusters.groupBy("cluster").count(), ["cluster"]
        )
        rank = (
            "struct(coalesce(count, 1) AS members, coalesce(cluster, node) AS cluster)"
        )
        ranked = self._entries.join(with_counts, "node", "left").withColumn(
            "rank", F.expr(rank)
        )
        rank_bounds = ranked.groupBy("signature").agg(
            F.min("rank").alias("least"), F.max("rank").alias("top")
        )
        ranked = self._keep(
            join_summary(ranked, rank_bounds.filter("least < top"), ["signature"])
        )
        hosts = ranked.groupBy("signature", F.col("block").alias("host")).agg(
            F.max("rank").alias("host_rank")
        )
        hits = (
            ranked.filter("rank < top")
            .join(hosts, "signature")
            .filter("rank < host_rank")
        )
        return _filter_by_min_hits(hits)

    def links(
        self, probes: DataFrame, spanning: bool, within: bool = True
    ) -> DataFrame:
        """Return edges from ``node`` to ``other`` between probing sets and similar hosts.

        With ``within``, hosts in the same block are also compared with each other. With
        ``spanning``, each set instead gets an edge to the first host that it is connected to.
        """
        probes = self._keep(probes)
        threshold = self._threshold
        salt_counts = probes.groupBy("block").agg(
            self._blocks_for_all().alias("sittings")
        )
        salted_probes = (
            join_summary(probes, salt_counts, ["block"])
            .withColumn("sitting", F.pmod(F.hash("node"), "sittings"))
            .selectExpr("node", "block", "sitting", "false AS hosts", "true AS asks")
        )
        replicated_hosts = (
            self._members.join(salt_counts, "block", "left" if within else "inner")
            .withColumn("sitting", explode_block_ids(F.coalesce("sittings", F.lit(1))))
            .selectExpr("node", "block", "sitting", "true", f"{within} AND sitting = 0")
        )

        def compare_tile(tile: pa.Table) -> pa.Table:
            return _find_links_in_tile(tile, threshold, spanning)

        tile_assignments = broadcast_if_small(
            self._keep(salted_probes.union(replicated_hosts))
        )
        tiles = self._sets.join(tile_assignments, "node").groupBy("block", "sitting")
        return tiles.applyInArrow(
            compare_tile, "node long, other long, block long, jaccard double"
        )

    def _prefixes(self) -> DataFrame:
        """Compute each set's ``prefix``, omitting shingles that occur in no other set.

        The ``anchor`` is the minimum hash of its shared shingles, usually equal for similar sets.
        """
        postings = self._sets.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        shared = self._keep(postings.groupBy("shingle").count().filter("count > 1"))
        by_frequency = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
        full_window = by_frequency.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prefix = F.sort_array(F.collect_list("shingle"))
        return (
            postings.join(shared, "shingle")
            .withColumn("place", F.row_number().over(by_frequency))
            .withColumn("anchor", F.min("shingle").over(full_window))
            .filter(
                F.col("place") > _min_overlap(self._threshold) - _MIN_SHARED_SHINGLES
            )
            .groupBy("node", "size", "anchor")
            .agg(prefix.alias("prefix"))
            .filter(F.size("prefix") >= _MIN_SHARED_SHINGLES)
        )

    def _list_entries(self, boundary: int) -> DataFrame:
        """Build each set's index entries: a list ``signature`` and its match weight in ``hits``."""
        node_cols = ["node", "size", "block"]
        subsets = (
            self._members.filter(F.col("size") <= boundary)
            .select("*", F.posexplode("prefix").alias("place", "one"))
            .withColumn("two", F.expr("explode(slice(prefix, 1, place))"))
            .selectExpr(
                *node_cols,
                "xxhash64(one, two) AS signature",
                f"{_MIN_SHARED_SHINGLES} AS hits",
            )
        )
        # Small sets that are big enough to match a large set must also be indexed by shingle.
        indexed = self._members.filter(
            F.col("size") >= math.ceil(self._threshold * (boundary + 1))
        )
        return subsets.union(indexed.select(*node_cols, F.explode("prefix"), F.lit(1)))

    def _in_blocks(self, prefixes: DataFrame) -> DataFrame:
        """Group sets by anchor and hash-partition each group into as many blocks as it needs."""
        block_counts = prefixes.groupBy("anchor").agg(
            self._blocks_for_all().alias("blocks")
        )
        block = F.expr("xxhash64(anchor, pmod(xxhash64(node), blocks))")
        return join_summary(prefixes, block_counts, ["anchor"]).withColumn(
            "block", block
        )

    def _blocks_for_all(self) -> Column:
        used_capacity = F.least(F.col("size") + _CAPACITY_PER_SET, F.lit(self._room))
        return required_block_count(F.sum(used_capacity), self._room)


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of a given ``size`` must share with a match."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")


def _filter_by_min_hits(hits: DataFrame) -> DataFrame:
    cross_block = hits.filter("host <> block").groupBy(
        "node", "size", F.col("host").alias("block")
    )
    return cross_block.agg(F.sum("hits").alias("hits")).filter(
        F.col("hits") >= _MIN_SHARED_SHINGLES
    )


def _find_links_in_tile(
    tile: pa.Table, threshold: Fraction, spanning: bool
) -> pa.Table:
    tile = tile.sort_by([("hosts", "descending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    sizes = tile["size"].to_numpy()
    probes, hosts = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("asks", "hosts")
    )
    intersection = _compute_intersection_sizes(
        *flatten_lists(tile["shingles"]), probes, hosts
    )
    union = sizes[probes, None] + sizes[hosts] - intersection
    similar = intersection * threshold.denominator >= union * threshold.numerator
    # Pairs of block members appear in both directions, so keep only one.
    similar &= ~np.isin(probes, hosts)[:, None] | (probes[:, None] > hosts)
    left, right = (
        side[indices] for side, indices in zip((probes, hosts), similar.nonzero())
    )
    jaccard = intersection[similar] / union[similar]
    if spanning:
        roots = find_local_roots(len(tile), left, right)
        left = np.union1d(left, right)
        right = roots[left]
        jaccard = pa.nulls(len(left), pa.float64())
    endpoints = {"node": nodes[left], "other": nodes[right]}
    return pa.table(
        {**endpoints, "block": tile["block"].take(left), "jaccard": jaccard}
    )


def _compute_intersection_sizes(
    shingles: np.ndarray, set_ids: np.ndarray, probes: np.ndarray, hosts: np.ndarray
) -> np.ndarray:
    """Compute exact overlaps by multiplying the shared-shingle incidence matrix in batches."""
    order = np.argsort(shingles)
    is_first = mark_group_starts(shingles[order])
    shared = ~(is_first & np.roll(is_first, -1))
    rows = set_ids[order[shared]]
    columns = np.cumsum(is_first[shared]) - 1
    n_rows = set_ids[-1] + 1
    n_columns = np.count_nonzero(is_first & shared)
    batch_size = max(1, _MAX_BATCH_CELLS // n_rows)
    intersection = np.zeros((len(probes), len(hosts)), np.int64)
    for start in range(0, n_columns, batch_size):
        batch_slice = slice(*np.searchsorted(columns, [start, start + batch_size]))
        batch = np.zeros((n_rows, min(batch_size, n_columns - start)), np.float32)
        batch[rows[batch_slice], columns[batch_slice] - start] = 1
        intersection += (batch[probes] @ batch[hosts].T).astype(np.int64)
    return intersection
