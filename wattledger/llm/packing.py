"""Sequence packing for tokenized documents, with little padding and few document splits.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.llm.arrays import iter_text_slices
from wattledger.llm.columns import nested_literal, bucket_index
from wattledger.llm.cutting_stock import Pattern, plan_patterns
from wattledger.llm.prefix_sums import block_count, with_prefix_sums
from wattledger.llm.tokenizer import ENCODING_BYTES, SharedTokenizer
from wattledger.session import make_importable
from wattledger.sources.folders import materialize

ID_BYTES = 4
# Capped because the linear program holds a square matrix with one row per length below `context`.
MAX_CONTEXT = 8192

_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64())
    | {"ids": pa.binary()}
)


class _Placement(NamedTuple):
    """Slots for `pieces` pieces of equal length, `abreast` per sequence, starting at `position`.

    `position` is a global token offset into the concatenation of all sequences.
    """

    length: int
    position: int
    abreast: int
    pieces: int


def pack_documents(
    docs: DataFrame,
    context: int = 1024,
    eos_id: int = 0,
    max_padding: float = 0.005,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per piece: `doc_id, start, length, doc_tokens, sequence_id, offset, ids`.

    Each document is tokenized, terminated with `eos_id` and split every `context` tokens. A null
    or empty text yields only `eos_id`. Full-length pieces form their own sequences and are never
    shuffled; the remainders are packed using the patterns from `plan_patterns`. If padding would
    exceed `max_padding` as a fraction of all tokens, the pieces in the least-filled patterns are
    concatenated instead, which splits some of them once more.

    Packed sequences are numbered from 0. Full-length pieces get higher sequence ids, with gaps
    that depend on the input partitioning. Every input row is packed, including duplicates and
    rows with null ids. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= context <= MAX_CONTEXT:
        raise ValueError(f"the context must be 1 to {MAX_CONTEXT} tokens")
    chunked = _chunk_documents(
        docs, SharedTokenizer(docs.sparkSession, tokenizer_path), context, eos_id
    )
    pieces = materialize(chunked.withColumn("serial", monotonically_increasing_id()))

    histogram = dict(pieces.groupBy("length").count().collect())
    padding_budget = max_padding * sum(
        length * count for length, count in histogram.items()
    )
    histogram.pop(context, None)
    # Allow spare bins: on a small corpus, eliminating the last few would dominate the runtime.
    plan = plan_patterns(histogram, context, spare_bins=3)

    length = col("length")
    full_pieces = pieces.where(length == context).withColumns(
        {"sequence_id": col("serial") + plan.total(), "offset": lit(0).cast("long")}
    )
    ranked = _rank_by_length(
        pieces.where(length < context).drop("serial"), histogram, context
    )
    packed = _place(ranked, _plan_placements(plan, context, padding_budget), context)
    columns = [
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    ]
    return full_pieces.select(columns).unionByName(packed.select(columns))


def assemble_sequences(
    pieces: DataFrame, context: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `ids`.

    `doc_ids` and `offsets` have one entry per piece. `ids` is padded to `context` unless the token
    count is a power of two, which can be batched without padding.
    """
    parts = col("parts")
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(context - n_tokens).cast("int")
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little") * context)
    ids = aggregate(parts["ids"], lit(b""), lambda acc, part: concat(acc, part))
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
        )
        .select(
            "sequence_id",
            n_tokens,
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
            concat(ids, _slice_token_ids(padding, lit(0), pad_length)).alias("ids"),
        )
    )


def _chunk_documents(
    docs: DataFrame, tokenizer: SharedTokenizer, context: int, eos_id: int
) -> DataFrame:
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_text_slices(batch["text"], ENCODING_BYTES):
                rows = []
                for ids, doc_id in zip(tokenizer.encode(texts), doc_ids):
                    token_bytes = (
                        ids.values.to_numpy().astype("<u4").tobytes() + eos_bytes
                    )
                    n_tokens = len(token_bytes) // ID_BYTES
                    for start in range(0, n_tokens, context):
                        piece = token_bytes[
                            start * ID_BYTES : (start + context) * ID_BYTES
                        ]
                        rows.append(
                            (doc_id, start, len(piece) // ID_BYTES, n_tokens, piece)
                        )
                if rows:
                    yield pa.record_batch(list(zip(*rows)), _PIECES_SCHEMA)

    make_importable(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
    return texts.mapInArrow(chunk_batches, from_arrow_schema(_PIECES_SCHEMA))


def _rank_by_length(
    pieces: DataFrame, histogram: Mapping[int, int], context: int
) -> DataFrame:
    """Add a zero-based `rank` by length, salting frequent lengths across blocks to avoid skew."""
    rows_per_block = sum(histogram.values()) // block_count(pieces) + 1
    block_counts = [
        histogram.get(length, 0) // rows_per_block + 1 for length in range(context)
    ]
    length = col("length").cast("int")
    first_block = get(
        nested_literal([0, *accumulate(block_counts)], "array<long>"), length
    )
    salt = pmod(
        xxhash64("doc_id"), get(nested_literal(block_counts, "array<long>"), length)
    )
    salted = pieces.withColumn("block", first_block + salt)
    return with_prefix_sums(salted, ["doc_id", "start", "ids"], {"rank": lit(1)})


def _plan_placements(
    plan: Mapping[Pattern, int], context: int, padding_budget: float
) -> list[_Placement]:
    """Return placements for all pieces in rank order, within `padding_budget` unused tokens."""
    placements = []
    overflow = Counter()
    n_sequences = 0
    # Concatenating the overflow pieces can also leave up to one sequence of padding.
    if (
        sum(n_bins * (context - sum(pattern)) for pattern, n_bins in plan.items())
        < padding_budget + context
    ):
        padding_budget += context
    for pattern in sorted(plan, key=sum, reverse=True):
        padding = context - sum(pattern)
        n_bins = (
            min(plan[pattern], int(padding_budget // padding))
            if padding
            else plan[pattern]
        )
        position = n_sequences * context
        for length, per_sequence in Counter(pattern).items():
            placements.append(
                _Placement(length, position, per_sequence, per_sequence * n_bins)
            )
            overflow[length] += per_sequence * (plan[pattern] - n_bins)
            position += length * per_sequence
        n_sequences += n_bins
        padding_budget -= n_bins * padding

    position = n_sequences * context
    for length, count in overflow.items():
        placements.append(_Placement(length, position, count, count))
        position += length * count
    return sorted(placement for placement in placements if placement.pieces)


def _place(ranked: DataFrame, placements: list[_Placement], context: int) -> DataFrame:
    """Assign each ranked piece a sequence and offset, splitting it at a sequence boundary."""
    first_ranks = [0, *accumulate(placement.pieces for placement in placements)]
    placement_lookup = nested_literal(
        [
            placement._asdict() | {"first_rank": rank}
            for placement, rank in zip(placements, first_ranks)
        ],
        "array<struct<position: long, abreast: long, first_rank: long>>",
    )
    placement = col("place")
    length = col("length")
    position = col("position")
    index = col("rank") - placement["first_rank"]
    sequence = call_function("div", index, placement["abreast"])
    slot = index % placement["abreast"]
    head_length = least(length, context - position % context)

    def make_slice(skip: Column, take: Column) -> Column:
        return struct(skip.cast("long").alias("skip"), take.alias("take"))

    skip, take = col("skip"), col("take")
    placement_index = bucket_index(col("rank"), first_ranks[1:], "long")
    return (
        ranked.withColumn("place", get(placement_lookup, placement_index))
        .withColumn(
            "position", placement["position"] + sequence * context + slot * length
        )
        .select(
            "*",
            inline(
                array(
                    make_slice(lit(0), head_length),
                    make_slice(head_length, length - head_length),
                )
            ),
        )
        .where(take > 0)
        .withColumns(
            {
                "start": col("start") + skip,
                "length": take,
                "sequence_id": call_function("div", position + skip, lit(context)),
                "offset": (position + skip) % context,
                "ids": _slice_token_ids(col("ids"), skip, take),
            }
        )
    )


def _slice_token_ids(ids: Column, start: Column, length: Column) -> Column:
    return ids.substr(
        (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
