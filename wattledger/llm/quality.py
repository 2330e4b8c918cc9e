"""Rejecting documents whose characters or words are not distributed like those of their language.

Prose in one language has a steady mix of letters, capitals, digits and punctuation, and a steady
share of each common word. Menus, tables, shouting and keyword lists do not. The corpus itself gives
the references, and a document is measured against them by Jensen-Shannon distance. Everything is
written with built-in functions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    length,
    lit,
    log2,
    regexp_count,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wattledger.llm import text_measures as measures
from wattledger.llm.columns import nested_literal, let, let_each, with_struct_fields
from wattledger.sources.folders import materialize

MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet.

    Base rules: at least `min_words`, of which at most `max_repeat_percent` repeat. The histogram of
    words has a bin for each of a language's `common_words`, one for words without a letter and one
    for all others. Common words are those of up to `common_word_chars` that most documents hold.

    Length guards: a distance may exceed its maximum by what chance explains in so short a text;
    words are judged only from `min_words_to_compare` on; and a language judges only once it has
    `min_reference_texts` different texts.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.22
    max_word_distance: float = 0.3
    common_words: int = 16
    common_word_chars: int = 5
    min_words_to_compare: int = 40
    min_reference_texts: int = 10


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per row of `docs`, which need `doc_id`, `text` and `lang`, with the verdict `kept`.

    Also gives `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed`,
    the `reference_lang`, both distances to it (0 to 1) and a `text_hash`.

    A document is compared with the language whose common words it uses most, so its `lang` may be
    null or wrong; a tie goes to that `lang`, else to the first by name. Null and empty texts have
    no words and fail the base rules. Without a reference, the distances are null and the base
    rules decide. Repeated rows stay, but copies count once in a reference.
    """
    record = _compute_text_metrics(
        coalesce("text", lit("")), col("lang"), common_words(docs, rules)
    )
    words = col("n_words")
    repeats = col("n_repeat_words")
    too_repetitive = 100 * repeats > rules.max_repeat_percent * words
    measured = materialize(
        with_struct_fields(docs.select("doc_id", "text", "lang"), record)
        .withColumn("base_failed", (words < rules.min_words) | too_repetitive)
        .withColumn("text_hash", xxhash64("text"))
        .drop("text", "lang")
    )

    # Junk shifts the first references, so they are taken again from the texts that they keep.
    texts = measured.filter(~col("base_failed")).drop("doc_id").distinct()
    typical = _compare_to_references(
        texts, _reference_distributions(texts, rules), rules
    ).filter("kept")
    return _compare_to_references(
        measured, _reference_distributions(typical, rules), rules
    ).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split(),
        *"kept reference_lang character_distance word_distance text_hash".split(),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of `docs`, unchanged, that `assess_quality` keeps."""
    rejected = assess_quality(docs, rules).filter(~col("kept"))
    keys = rejected.select("doc_id", "text_hash").distinct()
    same_id = docs["doc_id"].eqNullSafe(keys["doc_id"])
    return docs.join(
        keys, same_id & (xxhash64(docs["text"]) == keys["text_hash"]), "left_anti"
    )


def common_words(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, list[str]]:
    """The short words, as written, that the most documents of each non-null `lang` hold."""
    short = F.filter(
        measures.split_words(col("text")),
        lambda word: length(word) <= rules.common_word_chars,
    )
    by_count = Window.partitionBy("lang").orderBy(desc("count"), "word")
    rows = (
        docs.filter(col("lang").isNotNull())
        .select("lang", explode(array_distinct(short)).alias("word"))
        .groupBy("lang", "word")
        .count()
        .filter(col("word").rlike(r"^[\p{Ll}\p{Lo}\p{M}]+\z"))
        .withColumn("rank", row_number().over(by_count))
        .filter(col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    return dict(rows)


def jensen_shannon(counts: Column, shares: Column) -> Column:
    """The distance, from 0 to 1, of a histogram to a distribution; null if either is missing."""

    def surprise(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def distance(n: Column) -> Column:
        terms = zip_with(
            counts, shares, lambda k, q: surprise(k / n, q) + surprise(q, k / n)
        )
        divergence = aggregate(terms, lit(0.0), lambda so_far, term: so_far + term) / 2
        return when(n > 0, sqrt(F.abs(divergence)))

    return let(measures.total(counts), distance)


def _compare_to_references(
    measured: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add both distances and `kept`. There is one reference per language, so they are few."""
    distances = {
        f"{kind}_distance": jensen_shannon(col(f"{kind}_counts"), col(f"{kind}_shares"))
        for kind in ("character", "word")
    }
    odd_characters = _diverges("character", rules.max_character_distance)
    odd_words = _diverges("word", rules.max_word_distance)
    odd = odd_characters | (odd_words & (col("n_words") >= rules.min_words_to_compare))
    return (
        measured.join(broadcast(references), "reference_lang", "left")
        .withColumns(distances)
        .withColumn("kept", ~col("base_failed") & ~odd.eqNullSafe(True))
    )


def _diverges(kind: str, limit: float) -> Column:
    """Whether a distance exceeds the limit by more than the length of the text explains.

    n draws from the reference itself show a squared distance of about (bins - 1) / (8 n ln 2).
    """
    counts = col(f"{kind}_counts")
    chance = try_divide(F.size(counts) - 1, 8 * math.log(2) * measures.total(counts))
    return col(f"{kind}_distance") ** 2 > limit**2 + chance


def _compute_text_metrics(
    text: Column, lang: Column, vocabularies: dict[str, list[str]]
) -> Column:
    """The base counts and both histograms of a text, from one split into words."""
    languages = nested_literal(
        [{"lang": lang, "words": words} for lang, words in vocabularies.items()],
        "array<struct<lang: string, words: array<string>>>",
    )
    any_common = sorted({word for words in vocabularies.values() for word in words})

    def nearest_language(common: Column) -> Column:
        def fit(language: Column) -> Column:
            used = F.size(array_intersect(common, language["words"]))
            return 2 * used + language["lang"].eqNullSafe(lang).cast("int")

        best = let(transform(languages, fit), lambda x: array_position(x, array_max(x)))
        return get(languages, best.cast("int") - 1)

    def word_counts(words: Column, common: Column, vocabulary: Column) -> Column:
        each = transform(
            vocabulary, lambda x: F.size(common) - F.size(array_remove(common, x))
        )
        return let(
            concat(each, array(measures.count_letterless_words(text))),
            lambda counts: concat(
                counts, array(F.size(words) - measures.total(counts))
            ),
        )

    def record(
        words: Column, common: Column, language: Column, chars: Column, rest: Column
    ):
        counts = {
            "n_words": F.size(words),
            "word_chars": chars,
            "n_symbols": regexp_count(rest, lit(measures.SYMBOL)),
            "n_dup_lines": measures.count_duplicate_lines(text),
            "n_repeat_words": measures.count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            language["lang"].alias("reference_lang"),
            measures.count_character_classes(length(text), chars, rest).alias(
                "character_counts"
            ),
            word_counts(words, common, language["words"]).alias("word_counts"),
        )

    return let_each(
        lambda: measures.split_words(text),
        lambda words: F.filter(words, lambda word: word.isin(any_common)),
        lambda words, common: nearest_language(common),
        lambda words, *_: length(concat_ws("", words)),
        lambda *_: measures.without_letters(text),
        record,
    )


def _reference_distributions(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Each language's mean distributions, in which long and short texts weigh the same."""
    bins = {
        "character": len(measures.CHARACTER_CLASSES),
        "word": rules.common_words + 2,
    }

    def mean_shares(kind: str) -> Column:
        counts = col(f"{kind}_counts")
        size = col(f"{kind}_total")
        means = [avg(try_divide(get(counts, n), size)) for n in range(bins[kind])]
        # Rounding hides the order in which the shares were added up.
        return array_compact(array(*[F.round(x, 9) for x in means])).alias(
            f"{kind}_shares"
        )

    totals = {f"{kind}_total": measures.total(col(f"{kind}_counts")) for kind in bins}
    return (
        texts.withColumns(totals)
        .groupBy("reference_lang")
        .agg(F.count("*").alias("texts"), *map(mean_shares, bins))
        .filter(col("texts") >= rules.min_reference_texts)
    )
