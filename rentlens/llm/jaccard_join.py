"""Near-duplicate detection by Jaccard similarity of word shingles, with no false negatives.

Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingle set contains its
distinct n-grams of `width` words, or its whole word sequence if it is shorter. Null or blank text
has an empty set and matches nothing. Rows with a null `doc_id` are dropped. Rows sharing a `doc_id`
are treated as one document, with the matches of all its texts and the size of the largest.

Documents with identical sets are deduplicated first. The rest are bucketed by PartEnum signature,
and documents that share a bucket are candidates. Buckets are never expanded into pairs: candidates
are packed into blocks of bounded size, with related ones colocated, and each task computes exact
similarities within one block or across two blocks that share a bucket.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    first,
    floor,
    greatest,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from rentlens.llm.arrays import Ragged, concat_ranges, run_starts, mix64
from rentlens.llm.corpus import (
    select_texts_with_id,
    map_texts,
    deduplicate_by_doc_id,
    apply_text_udf,
)
from rentlens.llm.partenum import PartEnum
from rentlens.llm.words import shingles, spaced_words
from rentlens.operators.components import connected_components, compute_component_labels
from rentlens.operators.joins import (
    lookup_join,
    semi_join,
    bitmap_prefilter,
    split_by_bitmap_filter,
)
from rentlens.operators.ordered import ordered
from rentlens.workspace import (
    materialize,
    materialize_counted,
    short_lived_shuffles,
    stored_result,
)

BLOCK_SHINGLES = 1 << 17
# Minimum size charged per document, which bounds the number of documents in a block.
_MIN_SET_COST = 128
_SIGNATURES_PER_TASK = 1_000_000
_BLOCKS_PER_LIST = 64
# Buckets with up to this many blocks skip pruning: the work is bounded and shuffles no shingles.
_FEW_BLOCKS = 8
# Shingles in more than _FEW_HOLDERS of a task's texts are counted by batched matrix multiplication.
_FEW_HOLDERS, _MATRIX_COLUMNS = 16, 2048


@stored_result
def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `n_shingles` and `component_id` (the smallest id in its component) per `doc_id`.

    Each block is first compared along with its documents' lowest-id and closest candidates, which
    connects even a very large cluster of near-duplicates in linear time. Pairs of blocks are then
    compared only for candidates still in different components. In buckets that span many blocks,
    candidates are also pruned by their number of component-exclusive shingles.
    """
    with short_lived_shuffles(docs.sparkSession):
        join = _Join(docs, width, threshold, block_shingles)
        components = connected_components(
            join.spanning_links(join.blocks_with_anchors())
        )
        edges = components.toDF("a", "b").unionByName(join.copies())
        if (tiles := join.tiles_between(components)) is not None:
            edges = edges.unionByName(join.spanning_links(tiles))
        components = connected_components(edges).toDF("doc_id", "component_id")
    labeled = join.sizes.join(components, "doc_id", "left")
    return labeled.withColumn("component_id", coalesce("component_id", "doc_id"))


@stored_result
def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return matching pairs as (`doc_id`, `other_id`, `jaccard`), with the smaller id first.

    Documents with identical sets are represented by their smallest id. Each duplicate is paired
    only with that representative, at a similarity of 1.
    """
    with short_lived_shuffles(docs.sparkSession):
        join = _Join(docs, width, threshold, block_shingles)
        duplicates = join.copies().selectExpr(
            "b AS doc_id", "a AS other_id", "1D AS jaccard"
        )
        pairs = join.all_links(join.all_tiles()).unionByName(duplicates)
    return pairs.where("doc_id < other_id").distinct()


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, choosing the smallest `doc_id`."""
    canonical = near_duplicate_groups(docs, width, threshold).where(
        "doc_id = component_id"
    )
    return deduplicate_by_doc_id(
        docs.join(canonical, docs.doc_id == canonical.doc_id, "semi"), "text"
    )


class _Join:
    """Materialized stages of a similarity join. A tile is the set of texts one task compares."""

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, block_shingles: int
    ):
        self._width = width
        self._scheme = PartEnum(threshold)
        texts = select_texts_with_id(docs)
        schema = "doc_id long, n_shingles long, digest binary, signatures array<long>"
        doc_signatures = map_texts(texts, partial(_sign, width, self._scheme), schema)
        self._signed, n_signatures = materialize_counted(
            doc_signatures, F.size("signatures")
        )
        self.sizes = self._signed.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(parallelism, math.ceil(n_signatures / _SIGNATURES_PER_TASK))
        self._copied = self._store(self._find_copied_sets())
        self._buckets = self._store(self._find_buckets())
        candidates = bitmap_prefilter(texts, self._buckets, ["doc_id"])
        self._blocks = self._store(
            self._pack(block_shingles).join(candidates, "doc_id").distinct()
        )

    def copies(self) -> DataFrame:
        """Return edges from each duplicate `a` to the smallest id `b` with the same shingle set."""
        digests = self._signed.selectExpr("doc_id AS a", "digest")
        return lookup_join(digests, self._copied, "digest").selectExpr(
            "a", "first AS b"
        )

    def blocks_with_anchors(self) -> DataFrame:
        """Build one tile per block, including each document's lowest-id and closest candidates."""
        with_anchor = explode(array("doc_id", "anchor", "closest")).alias("doc_id")
        return self._tiles(
            self._blocks.select(with_anchor, "block", col("block").alias("other"))
        )

    def all_tiles(self) -> DataFrame:
        """Build tiles covering every pair of documents that share a bucket."""
        members = self._buckets.join(self._blocks.select("doc_id", "block"), "doc_id")
        bucket_blocks = materialize(
            members.selectExpr("bucket", "block AS other").distinct()
        )
        return self._tiles(lookup_join(members, bucket_blocks, "bucket"))

    def tiles_between(self, components: DataFrame) -> DataFrame | None:
        """Build tiles for candidate pairs that differ in both block and component, if any."""
        labeled = self._blocks.join(components, col("doc_id") == col("node"), "left")
        labeled = labeled.selectExpr(
            "doc_id", "block", "coalesce(component, doc_id) AS component"
        )
        members = self._store(
            self._buckets.select("bucket", "doc_id").join(labeled, "doc_id")
        )
        is_mixed = expr("min(block) < max(block) AND min(component) < max(component)")
        is_wide = count_distinct("block") > _FEW_BLOCKS
        bucket_flags = members.groupBy("bucket").agg(
            is_mixed.alias("mixed"), is_wide.alias("wide")
        )
        unresolved = self._store(bucket_flags.where("mixed").drop("mixed"))
        if unresolved.isEmpty():
            return None
        wide_buckets = unresolved.where("wide").select("bucket")
        if wide_buckets.isEmpty():
            null_bounds = dict.fromkeys(("own", "room"), lit(None).cast("long"))
            parts = self._parts(members.withColumns(null_bounds), unresolved)
        else:
            bounds = self._room_for_links(
                lookup_join(members, wide_buckets, "bucket", "left_semi")
            )
            parts = self._hopeful(
                self._parts(members.join(bounds, "doc_id", "left"), unresolved)
            )
        return self._tiles(_find_candidate_blocks(parts, self._store))

    def spanning_links(self, tiles: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`), at most one per text, that span each tile's components."""
        width, scheme = self._width, self._scheme

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            ids, edges, _ = _links(width, scheme, tile)
            return pa.table(
                {"a": ids, "b": ids[compute_component_labels(len(ids), edges)]}
            )

        return _per_tile(tiles, find_spanning_edges, "a long, b long")

    def all_links(self, tiles: DataFrame) -> DataFrame:
        """Return all matching pairs within each tile."""
        width, scheme = self._width, self._scheme

        def find_pairs(tile: pa.Table) -> pa.Table:
            ids, (left, right), jaccard = _links(width, scheme, tile.sort_by("doc_id"))
            return pa.table(
                {"doc_id": ids[left], "other_id": ids[right], "jaccard": jaccard}
            )

        return _per_tile(
            tiles, find_pairs, "doc_id long, other_id long, jaccard double"
        )

    def _store(self, df: DataFrame) -> DataFrame:
        """Coalesce and materialize `df`; being smaller than the signatures, it needs no more files."""
        return materialize(df.coalesce(self._tasks))

    def _find_copied_sets(self) -> DataFrame:
        """Return the `digest` and smallest id (`first`) of each duplicated shingle set."""
        by_digest = self._signed.where("n_shingles > 0").groupBy("digest")
        counts = by_digest.agg(
            F.min("doc_id").alias("first"), count("*").alias("holders")
        )
        return counts.where("holders > 1").drop("holders")

    def _distinct_sets(self) -> DataFrame:
        """Deduplicate by shingle set; almost all unique documents bypass the shuffle."""
        duplicates, unique = split_by_bitmap_filter(
            self._signed.drop("n_shingles"), self._copied, ["digest"]
        )
        deduplicated = duplicates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), first("signatures").alias("signatures")
        )
        return unique.unionByName(deduplicated)

    def _find_buckets(self) -> DataFrame:
        """Bucket by signature; range partitioning colocates keys but still splits skewed ones."""
        postings = self._distinct_sets().selectExpr(
            "explode(signatures) AS signature", "doc_id"
        )
        partitioned = postings.repartitionByRange(self._tasks, "signature", "doc_id")
        members = partitioned.mapInArrow(
            _bucket_members, "bucket long, doc_id long, anchor long"
        )
        return members.groupBy(*members.columns).agg(count("*").alias("signatures"))

    def _pack(self, block_shingles: int) -> DataFrame:
        """Sort documents by `anchor`, their lowest-id candidate, and split them into blocks.

        A document's `closest` is the smallest id in the bucket that most of its signatures map to.
        """
        closest = min_by("anchor", struct(-col("signatures"), "anchor")).alias(
            "closest"
        )
        anchors = self._buckets.groupBy("doc_id").agg(
            closest, F.min("anchor").alias("anchor")
        )
        by_anchor = ordered(
            anchors.join(self.sizes, "doc_id"), [], ["anchor", "doc_id"]
        )
        rows = by_anchor.with_sums(
            greatest("n_shingles", lit(_MIN_SET_COST)), "before"
        ).rows
        return rows.selectExpr(
            *anchors.columns, f"before DIV {block_shingles} AS block"
        )

    def _parts(self, members: DataFrame, buckets: DataFrame) -> DataFrame:
        """Collect the `members` of `buckets` per bucket and block; block size bounds each list."""
        member_list = sort_array(
            collect_list(struct("doc_id", "component", "own", "room"))
        )
        parts = members.groupBy("bucket", "block").agg(member_list.alias("members"))
        return self._store(
            lookup_join(parts, buckets.select("bucket"), "bucket", "left_semi")
        )

    def _hopeful(self, parts: DataFrame) -> DataFrame:
        """Prune members that cannot match even their bucket's best-case partner."""
        best_case = "struct(min(partner.own) AS own, max(partner.room) AS room)"
        partner = expr(f"if(count(partner) = count(*), {best_case}, NULL) AS partner")
        bounds = self._store(
            parts.select("bucket", _best_case_partner()).groupBy("bucket").agg(partner)
        )
        filter_expr = f"filter(members, member -> {_may_link('partner')}) AS members"
        pruned = lookup_join(parts, bounds, "bucket").selectExpr(
            "bucket", "block", filter_expr
        )
        return self._store(pruned.where("size(members) > 0"))

    def _room_for_links(self, members: DataFrame) -> DataFrame:
        """Compute the pruning bounds `own` and `room` per `doc_id`, for matches among `members`.

        `own` counts the shingles that occur in no other component. They add to the union with any
        partner but never to the intersection, which caps the partner's `own` at `room`. This
        prunes large groups of documents that share only boilerplate or a template.
        """
        width = self._width
        items = apply_text_udf(
            lambda texts: _shingle_sets(width, texts).to_arrow(), "array<long>", "text"
        )
        texts = self._blocks.join(
            members.select("doc_id", "component").distinct(), "doc_id"
        )
        sets = materialize(texts.select("doc_id", "component", items.alias("items")))
        size = F.size("items").cast("long")
        sizes = sets.groupBy("doc_id").agg(
            F.sum(size).alias("held"), F.min(size).alias("size")
        )
        counts = sizes.join(self._own_shingles(sets), "doc_id", "left").fillna(0, "own")
        max_union = floor(self._scheme.largest_union(expr("held - own")))
        # If a document has several texts, the matching one may contain no exclusive shingles.
        n_exclusive = expr("if(held = size, own, 0) AS own")
        return counts.select(
            "doc_id", n_exclusive, (max_union - col("size")).alias("room")
        )

    def _own_shingles(self, sets: DataFrame) -> DataFrame:
        """Count the shingles of each `doc_id` that occur in no other component, as `own`."""
        postings = sets.select("doc_id", "component", explode("items").alias("item"))
        by_shingle = postings.groupBy("item").agg(
            _single_value_or_null("component"), _single_value_or_null("doc_id")
        )
        exclusive = by_shingle.where("component IS NOT NULL")
        # Most occur in one document and are counted directly; the rest are joined back to postings.
        item_if_shared = expr("if(doc_id IS NULL, item, NULL) AS item")
        counts = self._store(exclusive.groupBy("doc_id", item_if_shared).count())
        shared = semi_join(postings, counts.select("item").dropna())
        partial_counts = (
            counts.drop("item").dropna().union(shared.select("doc_id", lit(1)))
        )
        return partial_counts.groupBy("doc_id").agg(F.sum("count").alias("own"))

    def _tiles(self, assignments: DataFrame) -> DataFrame:
        """Assign each `doc_id` to the tile for its (`block`, `other`) pair and join its text."""
        tile_key = "least(block, other) AS low", "greatest(block, other) AS high"
        tile_docs = assignments.selectExpr("doc_id", *tile_key).distinct()
        return tile_docs.join(self._blocks.select("doc_id", "text"), "doc_id")


def _find_candidate_blocks(parts: DataFrame, materialize_fn: Callable) -> DataFrame:
    """For each document, find the `other` blocks in its buckets that may contain a new match.

    Blocks are joined in lists of bounded length. The many buckets shared by two blocks mostly list
    the same documents, so those lists are deduplicated before they are exploded.
    """
    min_label = array_min("members.component")
    max_label = array_max("members.component")
    summary = struct(
        "block",
        when(min_label == max_label, min_label).alias("sole"),
        _best_case_partner(),
    )
    summaries = parts.select("bucket", "block", summary.alias("part"))
    block_lists = summaries.groupBy(
        "bucket", expr(f"block DIV {_BLOCKS_PER_LIST}")
    ).agg(collect_list("part").alias("parts"))
    joined = lookup_join(
        parts, materialize_fn(block_lists.select("bucket", "parts")), "bucket"
    )
    is_unresolved = "part.block != block AND NOT part.sole <=> member.component"
    doc_ids = f"filter(members, member -> {is_unresolved} AND {_may_link('part.partner')}).doc_id"
    per_block = f"transform(parts, part -> named_struct('other', part.block, 'guests', {doc_ids}))"
    pairs = joined.selectExpr(
        "block", f"inline(filter({per_block}, visit -> size(visit.guests) > 0))"
    )
    merged = pairs.groupBy("block", "other").agg(collect_set("guests").alias("guests"))
    return merged.selectExpr(
        "explode(array_distinct(flatten(guests))) AS doc_id", "block", "other"
    )


def _single_value_or_null(column: str) -> Column:
    """Aggregate `column` to its only distinct value, or null if it has several."""
    return when(F.min(column) == F.max(column), F.min(column)).alias(column)


def _best_case_partner() -> Column:
    """Return the loosest bounds across `members` as `partner`, or null if any member has none."""
    min_exclusive = "array_min(filter(members, member -> member.room >= 0).own)"
    best_case = f"struct({min_exclusive} AS own, array_max(members.room) AS room)"
    all_have_bounds = "forall(members, member -> member.room IS NOT NULL)"
    return expr(f"if({all_have_bounds}, {best_case}, NULL)").alias("partner")


def _may_link(partner: str) -> str:
    """Build the SQL pruning predicate; it rejects a pair only if both sides have bounds."""
    return (
        f"coalesce(member.own <= {partner}.room AND {partner}.own <= member.room, true)"
    )


def _per_tile(tiles: DataFrame, compare: Callable, columns: str) -> DataFrame:
    return tiles.groupBy("low", "high").applyInArrow(compare, columns)


def _shingle_sets(width: int, texts: pa.Array) -> Ragged:
    return shingles(spaced_words(texts).hashes(), width).distinct()


def _sign(width: int, scheme: PartEnum, docs: pa.RecordBatch) -> dict:
    sets = _shingle_sets(width, docs["text"])
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": sets.sizes,
        "digest": [blake2b(items, digest_size=16).digest() for items in sets],
        "signatures": scheme.signatures(sets).to_arrow(),
    }


def _build_inverted_index(
    keys: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, Ragged]:
    """Return the sorted distinct `keys` and their posting lists of `holders`, in input order."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_starts(keys[order]))
    return keys[order[starts]], Ragged(holders[order], np.append(starts, len(keys)))


def _bucket_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket a range partition by signature, dropping singletons (nearly all signatures).

    Bucket ids are hashes of their members, so the many signatures of two near-duplicates collapse
    into one bucket. The first and last buckets may continue in another partition, so they are
    always kept and use their signature as the id.
    """
    all_batches = list(batches)
    if not all_batches:
        return
    postings = (
        column.to_numpy() for column in pa.Table.from_batches(all_batches).columns
    )
    signatures, buckets = _build_inverted_index(*postings)
    keep_mask = buckets.sizes > 1
    keep_mask[[0, -1]] = True
    buckets = buckets.take(np.flatnonzero(keep_mask))
    ids = np.add.reduceat(mix64(buckets.values), buckets.bounds[:-1]).view(np.int64)
    ids[[0, -1]] = signatures[[0, -1]]
    anchors = np.minimum.reduceat(buckets.values, buckets.bounds[:-1])
    row = buckets.owners
    yield pa.record_batch(
        {"bucket": ids[row], "doc_id": buckets.values, "anchor": anchors[row]}
    )


def _links(width: int, scheme: PartEnum, tile: pa.Table) -> tuple[np.ndarray, ...]:
    """Return a tile's ids, the 2 x n row indices of its matching pairs, and their similarities."""
    sets = _shingle_sets(width, tile["text"].combine_chunks())
    overlaps = _count_intersections(sets)
    pairs = np.array(np.nonzero(scheme.reaches(overlaps, sets.sizes) & (overlaps > 0)))
    intersection = overlaps[tuple(pairs)]
    union = sets.sizes[pairs].sum(axis=0) - intersection
    is_match = scheme.reaches(intersection, union)
    return (
        tile["doc_id"].to_numpy(),
        pairs[:, is_match],
        intersection[is_match] / union[is_match],
    )


def _count_intersections(sets: Ragged) -> np.ndarray:
    """Compute an upper triangular matrix of pairwise intersection sizes from an inverted index."""
    n_sets, (_, index) = len(sets), _build_inverted_index(sets.values, sets.owners)
    rare = index.take(np.flatnonzero((index.sizes > 1) & (index.sizes <= _FEW_HOLDERS)))
    next_pos = np.arange(1, len(rare.values) + 1)
    n_after = np.repeat(rare.bounds[1:], rare.sizes) - next_pos
    cells = (
        np.repeat(rare.values, n_after) * n_sets
        + rare.values[concat_ranges(next_pos, n_after)]
    )
    overlaps = np.bincount(cells, minlength=n_sets * n_sets).reshape(n_sets, n_sets)
    frequent = np.flatnonzero(index.sizes > _FEW_HOLDERS)
    for start in range(0, len(frequent), _MATRIX_COLUMNS):
        chunk = index.take(frequent[start : start + _MATRIX_COLUMNS])
        incidence = np.zeros((n_sets, len(chunk)), np.float32)
        incidence[chunk.values, chunk.owners] = 1
        overlaps += np.triu(incidence @ incidence.T, 1).astype(np.int16)
    return overlaps
