"""Benchmark contamination detection using size-partitioned containment search.

An item has leaked into a document if the document contains a given fraction of its word shingles.
Jaccard similarity is unsuitable, since the document may be a thousand times longer. Instead, items
are partitioned by size, and each partition's largest item sets its MinHash sketch size: the k
lowest hashes, where k slightly exceeds the number of shingles a leak may be missing. A document's
sketch includes all its hashes up to the partition's maximum, so it grows with the document. Every
leak therefore appears in the sketches, with no false negatives. Candidates are verified against
the full shingle sets.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
)

from wattledger.llm.arrays import (
    sizes_to_offsets,
    to_python_strings,
    concat_ranges,
    make_text_udf,
    iter_text_slices,
)
from wattledger.llm.columns import filter_documents, with_struct_fields
from wattledger.llm.shingles import NOT_ALPHANUMERIC, Hashes, shingle_sets
from wattledger.sources.folders import materialize

# Larger benchmarks are split into blocks of this size, each requiring one scan of the corpus.
BLOCK_BYTES = 32 << 20

# Sketch values beyond the required minimum, so one common phrase does not produce a candidate.
_EXTRA_SKETCH_VALUES = 2
# Latin-1, general and CJK punctuation and spaces.
_UNICODE_PUNCTUATION = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"
)
_LEAKS_SCHEMA = "array<struct<item_id: long, containment: double>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Add `leaks`: each benchmark `item_id` whose `containment` in the text is at least `percent`.

    Case and punctuation are ignored. An item shorter than `words` words only matches a text with
    exactly those words. Null and empty texts and items never match. Duplicate documents each get
    a result, and duplicate items count once. The documents are never shuffled.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "needs at least one word per shingle and a percentage from 1 to 100"
        )
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    num_blocks = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // BLOCK_BYTES + 1
    for block in range(num_blocks):
        in_block = pmod(F.hash("item_id", "text"), num_blocks) == block
        leaks = _search_benchmark_items(items.filter(in_block), words, percent)
        if block:
            docs = materialize(docs)
            leaks = concat("leaks", leaks)
        docs = with_struct_fields(docs, struct(sort_array(leaks).alias("leaks")))
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents in which `find_leaks` finds a leak, leaving other rows unchanged."""
    return filter_documents(
        docs, lambda df: find_leaks(df, benchmark), size("leaks") == 0
    )


def _search_benchmark_items(items: DataFrame, words: int, percent: int) -> Column:
    spark = items.sparkSession
    index = spark.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), words, percent)
    )
    return make_text_udf(spark, lambda texts: index.value.search(texts), _LEAKS_SCHEMA)(
        "text"
    )


def _shingles(texts: pa.Array, words: int) -> Hashes:
    lowercased = pa.array(
        [text.lower() for text in to_python_strings(texts)], pa.large_string()
    )
    normalized = pc.replace_substring_regex(lowercased, _UNICODE_PUNCTUATION, " ")
    return shingle_sets(normalized, words, NOT_ALPHANUMERIC)


class _SketchPartition(NamedTuple):
    """Sorted sketch `values` for items of similar size, with the item index of each value."""

    values: np.ndarray
    items: np.ndarray

    def hits(self, shingles: np.ndarray) -> np.ndarray:
        """Return the item index of each sketch value found in the sorted `shingles`."""
        sketch = shingles[: shingles.searchsorted(self.values[-1], "right")]
        starts = self.values.searchsorted(sketch)
        starts = starts[self.values[starts] == sketch]
        if not len(starts):
            return starts
        ends = self.values.searchsorted(self.values[starts], "right")
        return self.items[concat_ranges(starts, ends - starts)]


class _BenchmarkIndex:
    """Shingle sets and sketches for one block of items, partitioned by power-of-two size class."""

    def __init__(self, items: pa.Table, words: int, percent: int):
        self.ids = items[0].combine_chunks()
        self.words = words
        chunks = [
            _shingles(texts, words)
            for texts in iter_text_slices(items[1].combine_chunks())
        ]
        self.shingles, self.sizes = map(np.concatenate, zip(*chunks))
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        self.may_lack = self.sizes * (100 - percent) // 100

        self.partitions, self.sketch_sizes = [], np.zeros_like(self.sizes)
        _, size_classes = np.frexp(self.sizes)
        for size_class in np.unique(size_classes[self.sizes > 0]):
            members = np.flatnonzero(size_classes == size_class)
            sketch_size = self.may_lack[members].max() + 1 + _EXTRA_SKETCH_VALUES
            sizes = np.minimum(sketch_size, self.sizes[members])
            values = self.shingles[concat_ranges(self.starts[members], sizes)]
            order = values.argsort()
            self.partitions.append(
                _SketchPartition(values[order], members.repeat(sizes)[order])
            )
            self.sketch_sizes[members] = sizes

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaked item IDs and their containment scores for each text."""
        doc_shingles = _shingles(texts, self.words).each()
        return pa.array(
            [list(self._leaks(shingles)) for shingles in doc_shingles],
            _LEAKS_ARROW_TYPE,
        )

    def _leaks(self, shingles: np.ndarray) -> Iterator[tuple[int, float]]:
        for partition in self.partitions:
            if not len(hits := partition.hits(shingles)):
                continue
            items, hit_counts = np.unique(hits, return_counts=True)
            for item in items[
                self.sketch_sizes[items] - hit_counts <= self.may_lack[items]
            ]:
                item_shingles = self.shingles[self.starts[item] :][: self.sizes[item]]
                nearest = shingles.take(
                    shingles.searchsorted(item_shingles), mode="clip"
                )
                overlap = np.count_nonzero(nearest == item_shingles)
                if len(item_shingles) - overlap <= self.may_lack[item]:
                    yield self.ids[item].as_py(), overlap / len(item_shingles)
