"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length one to three, with words padded by a
space on each side. A document's distance from a language is the sum of its n-grams' out-of-place
distances in that language's profile. A missing n-gram incurs a penalty equal to the profile size.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from wattledger.llm import arrays
from wattledger.llm.columns import filter_documents, with_struct_fields
from wattledger.session import make_importable

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BLANK = ord(" ")
# An n-gram is packed at 16 bits per character; the higher bits hold its text's index in the slice.
_CHARACTER_BITS = 16
_NGRAM_BITS = 3 * _CHARACTER_BITS


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `size` n-grams per language, in descending order of frequency."""

    ranked: dict[str, list[int]]
    size: int


def learn_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Count and rank n-grams per language over the full `text` of rows with a known `lang`."""
    make_importable(docs.sparkSession)
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "ngram")
    rows = (
        docs.filter(col("lang") != UNDETERMINED)
        .select("lang", "text")
        .mapInArrow(_count_by_language, "lang string, ngram long, count long")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "ngram")))["ngram"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(dict(rows), size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, max_ngrams: int = 300
) -> DataFrame:
    """Add `lang_pred` and `lang_score`, based on the top `max_ngrams` n-grams of the full text.

    The score is 1 if every n-gram's rank matches the profile and 0 if no n-gram is known. Ties are
    broken by language name. Null texts and texts without letters get 'und' with score 0, as do all
    texts if there are no profiles. Rows are classified independently, without a shuffle.
    """
    rank_table = docs.sparkSession.sparkContext.broadcast(_RankTable(profiles))
    identify_udf = arrays.make_text_udf(
        docs.sparkSession,
        lambda texts: rank_table.value.nearest(texts, max_ngrams),
        "lang_pred string, lang_score double",
    )
    return with_struct_fields(docs, identify_udf("text"))


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.25
) -> DataFrame:
    """Return the rows in a known language, unchanged. Keep all rows if there are no profiles."""
    if not profiles.ranked:
        return docs
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("lang_score") >= min_score
    )
    return filter_documents(
        docs, lambda df: identify_languages(df, profiles), is_identified
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, texts = batch.columns
        for language in languages.unique():
            for chunk in arrays.iter_text_slices(
                texts.filter(pc.equal(languages, language))
            ):
                _, ngrams, counts = _count_ngrams(
                    [" ".join(arrays.to_python_strings(chunk))]
                )
                columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["lang", "ngram", "count"])


@cache
def _letter_codes() -> np.ndarray:
    """Map letters to 16-bit codes and the rest to a space. Non-BMP letters share unused codes."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    codes = np.where(
        code_points >> _CHARACTER_BITS, 0xD800 + code_points % 0x2000, code_points
    )
    return np.where(np.char.isalpha(code_points.view("U1")), codes, _BLANK).astype(
        np.uint16
    )


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices, n-grams and counts; n-grams ascend within a text.

    Only trigrams are sorted. Shorter n-grams are derived from their prefixes.
    """
    padded = [f" {text.lower()}" for text in texts]
    codes = _letter_codes()[arrays.code_points("".join(padded) + "  ")]
    keys = np.repeat(
        np.arange(len(texts)), np.array([len(text) for text in padded], int)
    )
    for shifted in (codes[:-2], codes[1:-1], codes[2:]):
        keys <<= _CHARACTER_BITS
        keys |= shifted
    keys, counts = np.unique(keys, return_counts=True)

    results = []
    for length in (3, 2, 1):
        text_ids, ngrams = np.divmod(keys, 1 << length * _CHARACTER_BITS)
        last_is_letter, prev_is_letter = (
            (ngrams >> bits & 0xFFFF) != _BLANK for bits in (0, _CHARACTER_BITS)
        )
        in_one_word = {
            3: prev_is_letter,
            2: prev_is_letter | last_is_letter,
            1: last_is_letter,
        }[length]
        results.append(
            (text_ids[in_one_word], ngrams[in_one_word], counts[in_one_word])
        )
        starts = arrays.run_starts(keys := keys >> _CHARACTER_BITS)
        keys = keys[starts]
        counts = np.add.reduceat(counts, starts)
    return tuple(map(np.concatenate, zip(*reversed(results))))


class _RankTable:
    """Lookup table of (n-gram, language, rank) entries from all profiles, sorted by n-gram."""

    def __init__(self, profiles: LanguageProfiles):
        self.names = [*sorted(profiles.ranked), UNDETERMINED]
        self.penalty = profiles.size
        entries = [
            (ngram, language, rank)
            for language, name in enumerate(self.names[:-1])
            for rank, ngram in enumerate(profiles.ranked[name])
        ]
        columns = np.array(sorted(entries), np.int64).reshape(-1, 3).T
        self.ngrams, self.languages, self.ranks = np.ascontiguousarray(columns)

    def nearest(self, texts: pa.Array, max_ngrams: int) -> pa.Array:
        """Return each text's nearest language by out-of-place distance, with its score."""
        text_ids, ngrams, counts = _count_ngrams(arrays.to_python_strings(texts))
        distinct_counts = np.bincount(text_ids, minlength=len(texts))
        sizes = np.minimum(distinct_counts, max_ngrams)
        order = np.argsort((text_ids << _NGRAM_BITS) - counts, kind="stable")
        top = order[
            arrays.concat_ranges(arrays.sizes_to_offsets(distinct_counts)[:-1], sizes)
        ]

        # Start from the maximum penalty per n-gram and subtract a credit for each profile match.
        start, end = (
            self.ngrams.searchsorted(ngrams[top], side) for side in ("left", "right")
        )
        entries = arrays.concat_ranges(start, end - start)
        out_of_place = np.abs(
            arrays.concat_ranges(0, sizes).repeat(end - start) - self.ranks[entries]
        )
        flat_indices = (
            text_ids[top].repeat(end - start) * len(self.names)
            + self.languages[entries]
        )
        ngram_scores = np.maximum(self.penalty - out_of_place, 0)
        scores = np.bincount(flat_indices, ngram_scores, len(texts) * len(self.names))
        scores = scores.reshape(-1, len(self.names))

        best = np.where(sizes > 0, scores.argmax(1), len(self.names) - 1)
        return arrays.to_struct_array(
            lang_pred=pa.array(self.names).take(best),
            lang_score=scores.max(1) / (np.maximum(sizes, 1) * self.penalty),
        )
