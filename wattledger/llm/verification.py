"""Verify near-duplicate candidates by exact Jaccard similarity of their shingle sets.

Candidates are grouped into *pools*, and every match within a pool must be found. Each task handles
a *tile* of at most two blocks from one pool and returns a spanning forest rather than all pairs.

A small pool fits in one tile. For a large pool, a first pass compares every block with a common
anchor block, which connects a large cluster of near duplicates in linear time. Those documents are
marked `settled` and need not be compared with each other. Documents with too many unique shingles
provably have no match and are pruned, which eliminates groups that merely share a passage. Only
the remaining unsettled documents are compared with every block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from wattledger.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from wattledger.llm.union_find import DisjointSets
from wattledger.operators.joins import adaptive_salted_join
from wattledger.sources.folders import materialize, materialize_with_metrics

# For parallelism, a pool is split into up to SMALL_BLOCKS blocks of BLOCK_DOCUMENTS documents.
# Beyond that, blocks grow up to BLOCK_WEIGHT shingles, counting DOCUMENT_WEIGHT extra per document.
BLOCK_DOCUMENTS = 64
SMALL_BLOCKS = 48
BLOCK_WEIGHT = 1 << 20
DOCUMENT_WEIGHT = 256


def required_block_count(n_shingles: Column) -> Column:
    """Return an aggregate for the number of blocks needed, ignoring rows with null `n_shingles`."""
    blocks_for_parallelism = least(
        ceil(count(n_shingles) / BLOCK_DOCUMENTS), lit(SMALL_BLOCKS)
    )
    blocks_for_memory = ceil(F.sum(n_shingles + DOCUMENT_WEIGHT) / BLOCK_WEIGHT)
    return greatest(blocks_for_parallelism, blocks_for_memory).cast("int")


def verify_candidate_links(candidates: DataFrame, percent: int) -> DataFrame:
    """Return (`node`, `root`) edges connecting documents at least `percent` similar within a pool.

    `candidates` has `pool`, `doc_id` and `shingles`, plus the pool's block count (`blocks`) and
    minimum shingle set size (`smallest`).
    """
    tile_count = greatest(col("blocks") - 1, lit(1))
    block = pmod(F.hash("doc_id", "pool"), tile_count + 1)
    tiled = candidates.withColumns(
        {"is_anchor": block == 0, "is_split": tile_count > 1}
    ).withColumn(
        "tile",
        explode(when(block == 0, sequence(lit(1), tile_count)).otherwise(array(block))),
    )
    compared, metrics = materialize_with_metrics(
        tiled.groupBy("pool", "tile").applyInArrow(
            lambda tile: _compare_with_anchors(tile, percent),
            """pool long, smallest long, node long, root long, settled boolean,
            shingles array<long>, novel array<long>""",
        ),
        unsettled=count_if(~col("settled") & col("shingles").isNotNull()),
    )
    links = compared.select("node", "root")
    if not metrics["unsettled"]:
        return links
    split_docs = compared.filter(col("shingles").isNotNull()).withColumnRenamed(
        "node", "doc_id"
    )
    return links.unionByName(
        _find_remaining_links(
            materialize(filter_linkable_documents(split_docs, percent)), percent
        )
    )


def filter_linkable_documents(docs: DataFrame, percent: int) -> DataFrame:
    """Drop documents whose upper bound on Jaccard similarity is below `percent`.

    The bound assumes that a single other document contains all of a document's shared shingles.
    Only `novel` shingles (those absent from every anchor) can be unique to a document, so shingles
    common to the whole pool are never counted.
    """
    docs = docs.withColumn("set_id", xxhash64("doc_id", "shingles"))
    unique_counts = (
        docs.select("pool", "set_id", explode("novel").alias("shingle"))
        .groupBy("pool", "shingle")
        .agg(count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .filter(col("holders") == 1)
        .groupBy("pool", "set_id")
        .agg(count("*").alias("own"))
    )
    max_intersection = size("shingles") - coalesce("own", lit(0))
    min_union = size("shingles") + greatest(col("smallest") - max_intersection, lit(0))
    return (
        docs.join(unique_counts, ["pool", "set_id"], "left")
        .filter(100 * max_intersection >= percent * min_union)
        .select("pool", "doc_id", "settled", "shingles")
    )


def _find_remaining_links(docs: DataFrame, percent: int) -> DataFrame:
    """Compare each block of unsettled documents with every block in its pool."""
    settled = col("settled")
    unsettled_blocks = col("unsettled_blocks")
    pools = docs.groupBy("pool").agg(
        count("*").alias("documents"),
        required_block_count(when(~settled, size("shingles"))).alias(
            "unsettled_blocks"
        ),
        required_block_count(when(settled, size("shingles"))).alias("settled_blocks"),
    )
    pools = materialize(pools.filter(unsettled_blocks > 0))
    doc_hash = F.hash("doc_id")
    block = when(
        settled, unsettled_blocks + pmod(doc_hash, "settled_blocks")
    ).otherwise(pmod(doc_hash, unsettled_blocks))
    blocks_to_compare = unsettled_blocks + when(settled, 0).otherwise(
        col("settled_blocks")
    )
    return (
        adaptive_salted_join(
            docs, pools, "pool", "inner", size="documents", spread_by="doc_id"
        )
        .select(
            "pool",
            "doc_id",
            "shingles",
            block.alias("block"),
            explode(sequence(lit(0), blocks_to_compare - 1)).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("pool", "low", "high")
        .applyInArrow(
            lambda tile: _compare_blocks(tile, percent), "node long, root long"
        )
    )


def _compare_with_anchors(table: pa.Table, percent: int) -> pa.Table:
    """Find all links in a tile and flag its settled documents.

    A document is settled if it connects to the largest anchor component, which is the same in
    every tile of the pool.
    """
    tile = _Tile(table, percent)
    is_anchor = tile.column("is_anchor")
    anchors = np.flatnonzero(is_anchor)
    non_anchors = np.flatnonzero(~is_anchor)
    tile.link_within(anchors)
    largest_root = np.bincount(tile.sets.roots[anchors], minlength=1).argmax()
    tile.link_across(anchors, non_anchors)
    tile.link_within(non_anchors)

    # Only split pools need their shingle sets in the second pass. Emit each set once.
    is_needed = tile.column("is_split") & (~is_anchor | (tile.column("tile") == 1))
    needed_indices = pa.array(np.arange(len(is_needed)), mask=~is_needed)
    return pa.table(
        {
            "pool": tile.rows["pool"],
            "smallest": tile.rows["smallest"],
            **tile.forest(),
            "settled": (tile.sets.roots == tile.sets.roots[largest_root])
            & is_anchor[largest_root],
            "shingles": tile.rows["shingles"].take(needed_indices),
            "novel": tile.shingles_beyond(is_anchor).take(needed_indices),
        }
    )


def _compare_blocks(table: pa.Table, percent: int) -> pa.Table:
    tile = _Tile(table, percent)
    is_low, is_high = (
        tile.column("block") == tile.column(side) for side in ("low", "high")
    )
    if (is_low & is_high).any():
        tile.link_within(np.flatnonzero(is_low))
    else:
        tile.link_across(np.flatnonzero(is_low), np.flatnonzero(is_high))
    return pa.table(tile.forest())


class _Tile:
    """One task's documents, sorted by ID, and their connected components."""

    def __init__(self, table: pa.Table, percent: int):
        self.rows = table.sort_by("doc_id")
        self.percent = percent
        self.sets = DisjointSets(len(table))
        shingles = self.rows["shingles"].combine_chunks()
        self._sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self._distinct, self._all_codes, doc_freqs = np.unique(
            shingles.flatten(), return_inverse=True, return_counts=True
        )

        # A shingle that occurs in only one document cannot be part of an intersection.
        self._codes, self._shared = self._only(doc_freqs > 1)
        self._starts = sizes_to_offsets(self._shared)
        self._marks = np.zeros(len(doc_freqs), bool)

    def column(self, name: str) -> np.ndarray:
        """Return the named column as a NumPy array."""
        return self.rows[name].to_numpy()

    def forest(self) -> dict[str, np.ndarray]:
        """Return each document ID (`node`) with the lowest ID in its component (`root`)."""
        ids = self.column("doc_id")
        return {"node": ids, "root": ids[self.sets.roots]}

    def shingles_beyond(self, doc_mask: np.ndarray) -> pa.Array:
        """Return each document's shingles, excluding any found in the documents in `doc_mask`."""
        is_novel = np.ones(len(self._distinct), bool)
        is_novel[self._all_codes[doc_mask.repeat(self._sizes)]] = False
        codes, sizes = self._only(is_novel)
        return to_list_array(self._distinct[codes], sizes)

    def link_within(self, docs: np.ndarray) -> None:
        """Merge the components of all similar pairs within `docs`."""
        for i, doc in enumerate(docs[:-1]):
            self._link(doc, docs[i + 1 :])

    def link_across(self, docs: np.ndarray, candidates: np.ndarray) -> None:
        """Merge the components of all similar pairs between `docs` and `candidates`."""
        for doc in docs:
            self._link(doc, candidates)

    def _only(self, code_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle codes in `code_mask` and their count per document."""
        is_selected = code_mask[self._all_codes]
        return self._all_codes[is_selected], np.diff(
            sizes_to_offsets(is_selected)[sizes_to_offsets(self._sizes)]
        )

    def _link(self, doc: int, candidates: np.ndarray) -> None:
        candidates = candidates[self.sets.roots[candidates] != self.sets.roots[doc]]
        max_overlap = np.minimum(self._shared[doc], self._shared[candidates])
        candidates = candidates[self._suffices(max_overlap, doc, candidates)]
        if len(candidates):
            doc_codes = self._codes[self._starts[doc] : self._starts[doc + 1]]
            sizes = self._shared[candidates]
            self._marks[doc_codes] = True
            is_shared = self._marks[
                self._codes[concat_ranges(self._starts[candidates], sizes)]
            ]
            self._marks[doc_codes] = False
            overlap = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
            )
            self.sets.union(doc, candidates[self._suffices(overlap, doc, candidates)])

    def _suffices(
        self, overlap: np.ndarray, doc: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (
            self._sizes[doc] + self._sizes[candidates] - overlap
        )
