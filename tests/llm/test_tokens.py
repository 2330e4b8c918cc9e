"""Tests that token IDs and counts match the `tokenizers` library."""

import math
import sys
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from wattledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from wattledger.llm.tokenizer import DEFAULT_FILE, Encoder

FRAGMENTS = st.text(max_size=4) | st.sampled_from(
    [" ", "\n", "\u00a0", "'s", "'ll", "the", "7"]
)
WHITE_SPACE = [char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()]


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return Encoder((tokenizer_dir / DEFAULT_FILE).read_text("utf-8"))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text=st.lists(FRAGMENTS).map("".join))
@example(text=" " * 1_100_000 + "end")
def test_encoder_matches_reference_tokenizer(encoder, encode, text):
    assert encoder.encode(text).tolist() == encode(text)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.lists(FRAGMENTS).map("".join)))
@example(
    texts=[
        "a" + " " * 1_100_000 + "end",
        "",
        "a <|unused|> <|endoftext|> a",
        "it",
        "'s",
    ]
)
@example(texts=[f"a{space}{space} {space}  b {space} " for space in WHITE_SPACE])
def test_batch_encoding_matches_individual_encoding(encoder, encode, texts):
    assert encoder.encode_all(texts).to_pylist() == [encode(text) for text in texts]


def test_encoder_supports_other_tokenizer_types(tokenizer_dir):
    path = tokenizer_dir / "word_bpe_49k.json"
    text = "Mixed CASE,  and   spaces"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert Encoder(path.read_text("utf-8")).encode_all([text]).to_pylist() == [expected]


def test_histogram_statistics_match_per_document_token_counts(spark, random, encode):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_prose(random, 30_000),
        *[generate_prose(random, n % 40) for n in range(73)],
    ]
    lengths = sorted(len(encode(text)) for text in texts)
    histogram = length_histogram(
        with_conflicting_columns(documents(spark, texts), "n_tokens", "block")
    )

    def count_retained(limit):
        return sum(min(n, limit) for n in lengths)

    def lengths_above(limit):
        return [n for n in lengths if n > limit]

    assert rows_of(histogram) == [
        (
            n,
            count,
            len(lengths_above(n)),
            sum(lengths_above(n)),
            (100 - len(lengths_above(n))) / 100,
            count_retained(n),
        )
        + (100, sum(lengths))
        for n, count in Counter(lengths).items()
    ]
    limits = [0, 1, 50, 77, lengths[-1], 10**9]
    assert rows_of(truncated_totals(histogram, limits)) == [
        (
            limit,
            len(lengths_above(limit)),
            count_retained(limit),
            sum(lengths) - count_retained(limit),
        )
        for limit in limits
    ]
    quantiles = [0.0, 0.07, 0.5, 0.995, 1.0]
    assert rows_of(length_quantiles(histogram, quantiles)) == [
        (q, lengths[max(math.ceil(round(100 * q, 9)), 1) - 1]) for q in quantiles
    ]
