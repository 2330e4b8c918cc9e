"""Test near-duplicate clustering and its building blocks against brute-force references."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_dataframe, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
)
from wattledger.llm import verification
from wattledger.llm.arrays import mix64
from wattledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from wattledger.llm.shingles import GOLDEN_RATIO_64, Hashes, shingle_sets
from wattledger.llm.superminhash import EMPTY, Banding, compute_signatures
from wattledger.llm.union_find import find_component_roots


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(texts: list[str | None], width: int, threshold_pct: int) -> list[tuple]:
    sets, roots = [shingles(text, width) for text in texts], list(range(len(texts)))
    for (m, a), (n, b) in combinations(enumerate(sets), 2):
        if (
            roots[m] != roots[n]
            and a
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            low, high = sorted((roots[m], roots[n]))
            roots = [low if root == high else root for root in roots]
    return [(n, len(sets[n]), root, n == root) for n, root in enumerate(roots)]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*"aAéÉ\0 \n", "longer-word"])).map("".join)
    )
)
def test_hashing_preserves_shingle_intersection_sizes(texts):
    hashed_sets = [
        set(hashes) for hashes in shingle_sets(pa.array(texts, pa.string()), 3).each()
    ]
    reference_sets = [shingles(text, 3) for text in texts]
    for hashes, expected in zip(hashed_sets, reference_sets, strict=True):
        assert [len(hashes & x) for x in hashed_sets] == [
            len(expected & x) for x in reference_sets
        ]


def test_early_termination_preserves_signatures():
    num_slots = 16
    sizes = np.array([0, 1, 2, 7, 0, 300])
    sets = Hashes(mix64(np.arange(sizes.sum(), dtype=np.uint64)), sizes)
    expected = np.full((len(sizes), num_slots), EMPTY)
    for signature, elements in zip(expected, sets.each()):
        for element in elements:
            permutation = list(range(num_slots))
            steps = np.arange(1, num_slots + 1, dtype=np.uint64)
            for i, bits in enumerate(mix64(element + steps * GOLDEN_RATIO_64).tolist()):
                j = i + (bits % 2**32 * (num_slots - i) >> 32)
                permutation[i], permutation[j] = permutation[j], permutation[i]
                signature[permutation[i]] = min(
                    signature[permutation[i]], i << 32 | bits >> 32
                )
    assert (compute_signatures(sets, num_slots) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pairs = np.random.default_rng(5).integers(2**63, size=(2000, 40), dtype=np.uint64)
    sizes = np.full(2000, 30)
    a, b = (
        compute_signatures(Hashes(x.ravel(), sizes), 128)
        for x in (pairs[:, :30], pairs[:, 10:])
    )
    estimates = (a == b).mean(1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * 0.25 / 128


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.85, 1.0])
def test_lsh_banding_bounds_false_negative_rate(similarity):
    bands, rows = Banding.for_threshold(similarity, 1e-6)
    assert (1 - similarity**rows) ** bands <= 1e-6


def test_finds_component_roots_of_path_and_star_graphs_with_small_batches(
    spark, random
):
    path = random.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(300, leaf) for leaf in range(200, 300)],
        (400, 400),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    roots = find_component_roots(
        create_dataframe(session, "node bigint, root bigint", edges)
    )
    assert rows_of(roots) == [(n, 0) for n in range(1, 60)] + [
        (n, 200) for n in range(201, 301)
    ]


def test_clusters_match_brute_force(spark, random, monkeypatch):
    monkeypatch.setattr(verification, "BLOCK_DOCUMENTS", 8)
    base_text = generate_prose(random, 120)
    shared_passage = generate_prose(random, 100)
    long_text = generate_prose(random, 100_000)
    variants = [
        make_near_duplicate(random, base_text, random.randrange(7)) for _ in range(150)
    ]
    outliers = [make_near_duplicate(random, base_text, 6) for _ in range(20)]
    chain = [generate_prose(random, 100)]
    for _ in range(20):
        chain.append(make_near_duplicate(random, chain[-1], 2))
    unique_words = [f"w{n}" for n in range(102)]
    texts = [
        *variants
        + outliers
        + [make_near_duplicate(random, text, 1) for text in outliers],
        *[f"{shared_passage} {generate_prose(random, 25)}" for _ in range(80)],
        *[base_text.upper()] * 160 + chain + EDGE_CASE_TEXTS * 2,
        *map(" ".join, [unique_words, unique_words[:87], unique_words[16:]]),
    ]
    random.shuffle(texts)
    docs = with_conflicting_columns(
        documents(
            spark, [*texts, long_text, make_near_duplicate(random, long_text, 500)]
        ),
        "root",
        "kept",
    )
    *actual, long_row, long_duplicate_row = rows_of(
        group_near_duplicates(docs, SimilarityConfig(3, 85))
    )
    assert actual == brute_force(texts, 3, 85)
    assert long_row[1:] == (len(shingles(long_text, 3)), len(texts), True)
    assert long_duplicate_row[2:] == (len(texts), False)


def test_prunes_candidates_that_only_share_a_passage(spark):
    suffixes = {n: [*range(100 * n, 100 * n + 20)] for n in range(1, 30)}
    suffixes[30] = suffixes[1]
    candidates_df = spark.createDataFrame(
        [
            (0, n, False, [*range(80), *suffix], suffix, 100)
            for n, suffix in suffixes.items()
        ],
        ["pool", "doc_id", "settled", "shingles", "novel", "smallest"],
    )
    assert rows_of(
        verification.filter_linkable_documents(candidates_df, 85), "doc_id"
    ) == [(1,), (30,)]


def test_keeps_one_row_per_cluster(spark, random):
    text = generate_prose(random, 200)
    other_text = generate_prose(random, 200)
    rows = [
        (2**62, text),
        (-5, make_near_duplicate(random, text, 2)),
        (1, other_text),
        (1, other_text),
        (None, other_text),
    ]
    rows += [(3, ""), (4, "")]
    docs = with_conflicting_columns(
        create_dataframe(spark, "doc_id bigint, text string", rows), "document"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id") == [(None,), (-5,), (1,), (3,), (4,)]
