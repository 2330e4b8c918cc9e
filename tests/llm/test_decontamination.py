"""Test benchmark leak detection against exact shingle containment, using a synthetic benchmark."""

import re

import pytest

from tests.builders import create_dataframe, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_prose,
    with_conflicting_columns,
)
from wattledger.llm import decontamination
from wattledger.llm.decontamination import drop_contaminated, find_leaks


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 3000])
def test_leaks_match_exact_containment(spark, random, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [
        generate_prose(random, n) for n in (3, 5, 6, 9, 14, 20, 35, 60, 100, 200, 400)
    ]
    leaks = [
        make_near_duplicate(random, item, num_edits)
        for item in items
        for num_edits in (0, 1, 3)
    ]
    texts = [
        f"{generate_prose(random, 300)} {leak} {generate_prose(random, 30)}"
        for leak in leaks
    ]
    texts += [
        f"{generate_prose(random, 100_000)} {items[4]}",
        " ".join(items),
        items[0],
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(items), (4, items[4]), (90, None), (91, ""), (92, "?!")]

    docs = with_conflicting_columns(documents(spark, texts), "leaks")
    benchmark = create_dataframe(spark, "item_id bigint, text string", rows)
    actual = rows_of(find_leaks(docs, benchmark), "doc_id", "leaks")
    for (_, leaks), doc_shingles in zip(actual, map(shingles, texts), strict=True):
        containment = {
            n: len(item_shingles & doc_shingles) / len(item_shingles)
            for n, item_shingles in enumerate(map(shingles, items))
        }
        assert leaks == [
            {"item_id": n, "containment": x} for n, x in containment.items() if x >= 0.8
        ]


def test_drops_reformatted_item_but_keeps_partial_overlap(spark, random):
    item = generate_prose(random, 30, "south")
    reformatted = "“" + item.upper().replace(" ", " —\n") + "”"
    texts = [
        f"{generate_prose(random, 50)}{reformatted}",
        " ".join(item.split()[:12]),
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "leaks", "document")
    benchmark = create_dataframe(spark, "item_id bigint, text string", [(None, item)])
    assert (
        rows_of(drop_contaminated(docs.union(docs), benchmark))
        == rows_of(docs.union(docs))[2:]
    )
