"""Per-document text metrics, as column expressions whose cost scales with text length."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    concat,
    get,
    least,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattledger.llm.columns import let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Character classes other than lowercase or caseless letters and whitespace. The last matches
# ordinary sentence punctuation; characters outside every class count as symbols.
_RARER_CLASSES = [r"[\p{Lu}\p{Lt}]", r"\p{N}", r"""[.,;:!?'"()\-–—‘’“”«»¿¡…。，、]"""]
CHARACTER_CLASSES = ["letter", "space", "capital", "digit", "punctuation", "symbol"]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    # Splitting on a single literal character avoids a regex match for every word.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def without_letters(text: Column) -> Column:
    """Remove lowercase or caseless letters and whitespace. For prose, the result is short."""
    return regexp_replace(
        regexp_replace(text, r"[a-z ]+", ""), r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\x09-\x0D]+", ""
    )


def count_character_classes(
    n_chars: Column, word_chars: Column, remainder: Column
) -> Column:
    """Count each of `CHARACTER_CLASSES`. `remainder` is the output of `without_letters`."""
    letters = word_chars - F.length(remainder)
    spaces = n_chars - word_chars
    rare_counts = array(
        *[regexp_count(remainder, lit(pattern)) for pattern in _RARER_CLASSES]
    )
    with_symbols = let(
        rare_counts, lambda x: concat(x, array(F.length(remainder) - total(x)))
    )
    return concat(array(letters, spaces), with_symbols)


def count_letterless_words(text: Column) -> Column:
    """Count words that contain no letters, such as numbers, bullets and separators."""
    pattern = r"[\x20\x09-\x0D][^\x20\x09-\x0D\p{L}]++(?!\p{L})"
    return regexp_count(concat(lit(" "), text), lit(pattern))


def count_duplicate_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda x: size(x) - size(array_distinct(x)))


def count_repeated_words(words: Column, ngram_size: int = REPEAT_WINDOW) -> Column:
    """Count words covered by an n-gram of `ngram_size` words that occurs more than once in the text.

    N-grams are compared by 64-bit hashes, each built from the hashes of two n-grams half as long.
    """

    def extend_ngrams(hashes: Column, shift: int) -> Column:
        def combine(x: Column) -> Column:
            left, right = (
                F.slice(x, start, size(x) - shift) for start in (1, shift + 1)
            )
            return zip_with(left, right, lambda a, b: xxhash64(a, b))

        return let(hashes, combine)

    ngrams = transform(words, lambda word: xxhash64(word))
    length = 1
    while shift := min(length, ngram_size - length):
        ngrams = extend_ngrams(ngrams, shift)
        length = length + shift

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return total(transform(gaps, lambda gap: least(gap, lit(ngram_size))))

    def count_repeats(hashes: Column) -> Column:
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(_repeated_positions(hashes), count_covered_words)
        )

    return when(size(words) > ngram_size, let(ngrams, count_repeats)).otherwise(0)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def _repeated_positions(values: Column) -> Column:
    """Return the positions of values that occur more than once, in ascending order."""

    def find_duplicate_positions(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["value"].isin(
                [get(sorted_entries, i + offset)["value"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["position"])

    entries = transform(
        values, lambda x, i: struct(x.alias("value"), i.alias("position"))
    )
    return let(sort_array(entries), find_duplicate_positions)
