"""Test that sequence packing preserves every token and keeps padding low."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_dataframe, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from wattledger.llm.cutting_stock import plan_patterns, solve_relaxed
from wattledger.llm.packing import assemble_sequences, pack_documents


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def sequence_lengths(chunks_df) -> list[int]:
    """Return each sequence's token count, asserting its chunks are contiguous and non-empty."""
    token_counts = Counter()
    for sequence_id, offset, length in rows_of(
        chunks_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id] and length > 0
        token_counts[sequence_id] += length
    return list(token_counts.values())


def test_column_generation_reaches_the_known_optimum():
    demand = {45: 97, 36: 610, 31: 395, 14: 211}
    scaled_demand = {length: 1000 * count for length, count in demand.items()}
    assert sum(solve_relaxed(scaled_demand, 100, 0).values()) == pytest.approx(
        452_250, abs=1
    )
    assert plan_patterns(demand, 100, 0).total() <= 454


def test_patterns_outperform_first_fit_decreasing():
    plan = plan_patterns({51: 600, 27: 600, 26: 600, 23: 1200}, 100)
    assert plan == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    demand=st.dictionaries(
        st.integers(1, 64), st.integers(0, 3) | st.integers(0, 10**11)
    )
)
def test_patterns_satisfy_demand_exactly(demand):
    allocated = Counter()
    for pattern, num_bins in plan_patterns(demand, 64).items():
        assert sum(pattern) <= 64
        for length in pattern:
            allocated[length] += num_bins
    assert allocated == +Counter(demand)


def test_documents_round_trip_through_packed_sequences(spark, random, encode):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, generate_prose(random, 5000)]
    texts += [generate_prose(random, n % 50) for n in range(400)]
    docs = with_conflicting_columns(documents(spark, texts), "length", "ids", "rank")
    chunks_df = pack_documents(docs, context=64).cache()
    lengths = sequence_lengths(chunks_df)
    assert max(lengths) == 64 and sum(lengths) > 0.99 * 64 * len(lengths)

    sequence_rows = rows_of(assemble_sequences(chunks_df, 64), "sequence_id", "ids")
    sequences = {n: decode_token_ids(ids) for n, ids in sequence_rows}
    reconstructed = defaultdict(list)
    for doc_id, start, length, num_tokens, sequence_id, offset, ids in rows_of(
        chunks_df
    ):
        assert start == len(reconstructed[doc_id, num_tokens])
        assert sequences[sequence_id][offset : offset + length] == decode_token_ids(ids)
        reconstructed[doc_id, num_tokens] += decode_token_ids(ids)
    chunks_df.unpersist()
    assert reconstructed == {
        (n, len(encode(text)) + 1): [*encode(text), 0] for n, text in enumerate(texts)
    }


@pytest.mark.parametrize(("max_padding", "sequences"), [(0.0, 188), (1.0, 300)])
def test_splits_poorly_fitting_documents_only_when_padding_is_limited(
    spark, max_padding, sequences
):
    rows = [(n, " a" * 39) for n in [None, 1, 2] * 100]
    chunks_df = pack_documents(
        create_dataframe(spark, "doc_id bigint, text string", rows), 64, 0, max_padding
    )
    lengths = sequence_lengths(chunks_df)
    assert (len(lengths), sum(lengths)) == (sequences, 40 * 300)


@pytest.mark.parametrize(("tokens", "padded"), [(8, 8), (9, 16)])
def test_pads_only_when_length_is_not_a_power_of_two(spark, tokens, padded):
    chunks_df = pack_documents(documents(spark, [" a" * (tokens - 1)]), 16)
    ((ids,),) = rows_of(assemble_sequences(chunks_df, 16, pad_id=5), "ids")
    assert decode_token_ids(ids)[tokens - 1 :] == [0] + [5] * (padded - tokens)
