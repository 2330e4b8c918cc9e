"""Licence detection using a positional inverted index of each template's rarest words.

Each template is indexed by its few words with the highest inverse document frequency (IDF) in the
corpus. A file's words are looked up in the index, and each posting votes for a template start
position. Positions with enough votes are then verified against the template.
Matching uses only column expressions: files are scanned twice and never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wattledger.llm.columns import ascii_lower, nested_literal, let, with_struct_fields
from wattledger.llm.license_templates import DEFAULT_TEMPLATES, Template

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEXED_WORDS = 4
MIN_MATCHING_POSTINGS = 2
# Capped because the templates and their word counts are embedded in the query plan.
MAX_TEMPLATE_WORDS = 100_000

_TEMPLATES_SCHEMA = """array<struct<label: string, length: int, slack: int, quorum: int,
    phrases: array<string>, weights: array<struct<word: string, idf: double>>>>"""


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Scan each full `text` and add `n_words`, `license_matches` and the sorted `licenses`.

    Each match has a `start` (zero-based word offset), a `template` index, a `label` and a `score`:
    the fraction of the template's IDF weight present, which must be at least `min_score`. All key
    phrases must appear verbatim. ASCII case and punctuation are ignored. A notice with inserted
    or deleted words may match at two neighbouring start positions.

    Null or empty texts have no words or matches. Duplicate rows are kept and count towards the IDF.
    """
    if (
        not 0
        < sum(len(_template_words(t.text)) for t in templates)
        <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(f"the templates must hold 1 to {MAX_TEMPLATE_WORDS} words")
    idf = compute_idf(files, {w for t in templates for w in _template_words(t.text)})
    postings = _build_postings(templates, idf)
    template_table = nested_literal(
        [_build_template_record(template, idf) for template in templates],
        _TEMPLATES_SCHEMA,
    )

    def scan(words: Column) -> Column:
        candidates = _candidate_starts(_look_up_votes(words, postings), template_table)
        scored = transform(
            candidates, lambda vote: _verify_match(words, vote, template_table)
        )
        return let(
            F.filter(scored, lambda match: match["score"] >= min_score),
            lambda matches: struct(
                size(words).cast("long").alias("n_words"),
                matches.alias("license_matches"),
                sort_array(array_distinct(matches["label"])).alias("licenses"),
            ),
        )

    return with_struct_fields(files, let(_file_words(), scan))


def compute_idf(files: DataFrame, vocabulary: Iterable[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word across all files."""
    vocabulary = sorted(vocabulary)
    matched_words = array_intersect(
        _file_words(), nested_literal(vocabulary, "array<string>")
    )
    # Append an empty-string sentinel to every file to get the file count in the same pass.
    words_df = files.select(explode(array_append(matched_words, "")).alias("word"))
    counts = dict(words_df.groupBy("word").count().collect())
    return {
        w: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0)))
        for w in vocabulary
    }


def _file_words() -> Column:
    return regexp_extract_all(
        ascii_lower(coalesce("text", lit(""))), lit(WORD_PATTERN), 0
    )


def _template_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_postings(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Index the positions of each template's rarest words, preferring key phrase words on ties."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        words, keywords = map(
            _template_words, [template.text, " ".join(template.key_phrases)]
        )
        rarest = sorted(
            range(len(words)), key=lambda i: (-idf[words[i]], words[i] not in keywords)
        )
        for position in rarest[:INDEXED_WORDS]:
            postings[words[position]].append(
                {"template": template_id, "position": position}
            )
    return postings


def _build_template_record(template: Template, idf: Mapping[str, float]) -> dict:
    words = _template_words(template.text)
    phrases = template.key_phrases or [template.text]
    return {
        "label": template.label,
        "length": len(words),
        "slack": len(words) // 4 if template.key_phrases else 0,
        "quorum": min(MIN_MATCHING_POSTINGS, len(words)),
        "phrases": [f" {' '.join(_template_words(phrase))} " for phrase in phrases],
        "weights": [{"word": word, "idf": idf[word]} for word in dict.fromkeys(words)],
    }


def _look_up_votes(words: Column, postings: Mapping[str, list[dict]]) -> Column:
    """Return a (`start`, `template`) vote for each posting of each indexed word in a file."""
    index = nested_literal(
        postings, "map<string, array<struct<template: int, position: int>>>"
    )

    def get_word_votes(word: Column, position: Column) -> Column:
        def build_vote(posting: Column) -> Column:
            start = (position - posting["position"]).alias("start")
            return struct(start, posting["template"].alias("template"))

        return when(word.isin(list(postings)), transform(index[word], build_vote))

    return flatten(
        F.filter(transform(words, get_word_votes), lambda votes: votes.isNotNull())
    )


def _candidate_starts(votes: Column, template_table: Column) -> Column:
    """Return the distinct votes that reach their quorum. Sorting makes equal votes adjacent."""

    def select_candidates(sorted_votes: Column) -> Column:
        def has_quorum(vote: Column, i: Column) -> Column:
            return vote == get(
                sorted_votes, i + template_table[vote["template"]]["quorum"] - 1
            )

        return F.filter(
            sorted_votes,
            lambda vote, i: has_quorum(vote, i)
            & ~vote.eqNullSafe(get(sorted_votes, i - 1)),
        )

    return let(sort_array(votes), select_candidates)


def _verify_match(words: Column, vote: Column, template_table: Column) -> Column:
    """Build a scored match for a candidate start. The score is null if a key phrase is missing."""
    template = template_table[vote["template"]]
    start = greatest(vote["start"] - template["slack"], lit(0))
    end = vote["start"] + template["length"] + template["slack"]
    # Unlike `slice`, this does not copy all of the file's words for each match.
    passage_words = transform(sequence(start, end - 1), lambda i: get(words, i))
    passage = concat(lit(" "), array_join(passage_words, " "), lit(" "))

    def sum_idf(entries: Column) -> Column:
        return aggregate(entries, lit(0.0), lambda total, entry: total + entry["idf"])

    def score_passage(text: Column) -> Column:
        matched = F.filter(
            template["weights"],
            lambda entry: text.contains(concat(lit(" "), entry["word"], lit(" "))),
        )
        has_phrases = forall(template["phrases"], lambda phrase: text.contains(phrase))
        return when(has_phrases, sum_idf(matched) / sum_idf(template["weights"]))

    return struct(
        greatest(vote["start"], lit(0)).cast("long").alias("start"),
        vote["template"].alias("template"),
        template["label"].alias("label"),
        let(passage, score_passage).alias("score"),
    )
