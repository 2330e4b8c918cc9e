"""Builders for small test corpora. All texts and addresses are synthetic."""

from collections.abc import Iterable
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import arrow_table, create_dataframe
from wattledger.llm.tables import SCHEMAS

# Maps each synthetic language to its stop words and the syllables used to build its other words.
LANGUAGES = {
    "north": ("ut ek sa vik og til fra".split(), "sk vor fj ald ny gr ost bek".split()),
    "south": ("la di é che per non una".split(), "zio ma lli che ré pa no ta".split()),
    "east": ("и не на что он как но".split(), "ст во ра ни ко пре лю ды".split()),
}
RARE_WORDS = {
    lang: ["".join(parts) for n in (2, 3, 4) for parts in product(syllables, repeat=n)]
    for lang, (_, syllables) in LANGUAGES.items()
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\v\f",
        "12 34 !!",
        "one",
        "ONE",
        "two  words",
        "nul\0byte",
        "nul byte",
    ),
    *(
        "😀 𝒳 İstanbul ß\u00a0K",
        "<|endoftext|>",
        "x" * 5000,
        "line\nline\n\n \nline\r\nline",
    ),
]


def words(random: Random, num_words: int, lang: str = "north") -> list[str]:
    """Sample random words, about a third of which are stop words."""
    pools = [LANGUAGES[lang][0], RARE_WORDS[lang], RARE_WORDS[lang]]
    return [random.choice(random.choice(pools)) for _ in range(num_words)]


def generate_prose(random: Random, num_words: int, lang: str = "north") -> str:
    """Generate `num_words` words of random text in ten-word sentences."""
    sampled_words = words(random, num_words, lang)
    return " ".join(
        " ".join(sampled_words[n : n + 10]).capitalize() + "."
        for n in range(0, num_words, 10)
    )


def make_near_duplicate(random: Random, text: str, num_edits: int) -> str:
    """Create a near-duplicate of `text` by replacing `num_edits` random words."""
    edited_words = text.split()
    for index in random.sample(range(len(edited_words)), num_edits):
        edited_words[index] = words(random, 1)[0]
    return " ".join(edited_words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "north"
) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    rows = [(n, text, lang) for n, text in enumerate(texts)]
    return create_dataframe(spark, "doc_id bigint, text string, lang string", rows)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that test an operator's handling of name collisions and identifier quoting."""
    return docs.select(
        "*", *[lit("extra").alias(name) for name in (*names, "odd.`name")]
    )


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
