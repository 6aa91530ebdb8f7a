"""Licence notice detection using a positional index of each template's rarest words.

A document's rare licence words are looked up in the index, and each posting votes for a template
start offset. Offsets with multiple votes become candidates, which match if the template's key
phrases are present. Matching uses only row-level built-in functions and needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    length,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from cohortlab.functions.barrier import bind_once
from cohortlab.llm.license_templates import TEMPLATES, LicenseTemplate
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import typed_literal

# In lower-cased text, a word is a run of ASCII letters, digits and non-ASCII characters.
# Java checks the ranges of a character class in order, so the most common range comes first.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
_WORDS_PER_SHIFT = 8
_POSTINGS_SCHEMA = "array<array<struct<template: int, position: int>>>"
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, words: array<string>, weights: array<double>, "
    "phrases: array<string>, slack: int>>"
)


@dataclass(frozen=True)
class LicenseIndex:
    """Licence templates and the inverse document frequency (IDF) of their words.

    The two rarest words of each key phrase are indexed. Any document containing the phrase contains
    both, so the frequencies affect the number of candidates but never cause a false negative.

    Texts are not truncated. Duplicate rows each count towards the frequencies and get identical
    matches. Other columns are ignored, and an empty corpus gives all words equal weight.
    """

    templates: Sequence[LicenseTemplate]
    idf: Mapping[str, float]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        words: Column | None = None,
    ) -> LicenseIndex:
        """Build the index from the document frequency of each template word.

        For pre-tokenized input, pass ``words`` with either all words or just the template words.
        """
        vocabulary = _build_vocabulary(templates)
        matched_words = _template_words(
            tokenize_license_text() if words is None else words, templates
        )
        # Append an empty-string sentinel to each document; its count is the number of documents.
        words_df = docs.select(explode(array_append(matched_words, "")).alias("word"))
        counts = defaultdict(int, words_df.groupBy("word").count().collect())
        idf = {
            word: 1 + math.log((1 + counts[""]) / (1 + counts[word]))
            for word in vocabulary
        }
        return cls(templates, idf)

    def matches(self, words: Column) -> Column:
        """Find template matches in a column produced by ``tokenize_license_text``.

        Returns ``array<struct<start, template, label, score>>`` with one element per occurrence of
        each template, sorted by ``start`` (a zero-based word offset) and then by template index.
        ``score`` is the IDF-weighted fraction of template words found at their expected positions.
        A key phrase may be shifted by one word per eight template words. Null or empty text has no
        matches.
        """
        templates = typed_literal(
            [self._describe(template) for template in self.templates], _TEMPLATES_SCHEMA
        )

        def find_matches(words: Column) -> Column:
            def is_match(candidate: Column) -> Column:
                return _has_key_phrases(
                    words, candidate["start"], templates[candidate["template"]]
                )

            def build_match(candidate: Column) -> Column:
                template = templates[candidate["template"]]
                return struct(
                    greatest(candidate["start"], lit(0)).alias("start"),
                    candidate["template"].alias("template"),
                    template["label"].alias("label"),
                    _match_score(words, candidate["start"], template).alias("score"),
                )

            return transform(
                F.filter(
                    bind_once(self._votes(words), _find_candidate_positions), is_match
                ),
                build_match,
            )

        return bind_once(words, find_matches)

    def _votes(self, words: Column) -> Column:
        """Return sorted ``(start, template)`` votes, one per posting of each anchor word found."""
        postings = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            for position, word in self._anchors(template).items():
                postings[word].append({"template": template_id, "position": position})
        anchors = typed_literal(list(postings), "array<string>")
        index = map_from_arrays(
            anchors, typed_literal(list(postings.values()), _POSTINGS_SCHEMA)
        )

        def get_votes(pos: Column) -> Column:
            return transform(
                index[words[pos]],
                lambda posting: struct(
                    (pos - posting["position"]).alias("start"),
                    posting["template"].alias("template"),
                ),
            )

        positions = transform(
            words, lambda word, pos: when(word.isin(list(postings)), pos)
        )
        return sort_array(flatten(transform(array_compact(positions), get_votes)))

    def _anchors(self, template: LicenseTemplate) -> dict[int, str]:
        words, anchors = _split_words(template.text), {}
        for phrase in _tokenize_key_phrases(template):
            starts = [
                pos
                for pos in range(len(words))
                if words[pos : pos + len(phrase)] == phrase
            ]
            if len(phrase) < 2 or not starts:
                raise ValueError(
                    f"{phrase} is not two or more words of {template.text!r}"
                )
            positions = range(starts[0], starts[0] + len(phrase))
            rarest = sorted(positions, key=lambda pos: -self.idf[words[pos]])[:2]
            anchors |= {pos: words[pos] for pos in rarest}
        return anchors

    def _describe(self, template: LicenseTemplate) -> dict:
        words = _split_words(template.text)
        total_idf = sum(self.idf[word] for word in words)
        return {
            "label": template.label,
            "words": words,
            "weights": [self.idf[word] / total_idf for word in words],
            "phrases": [
                f" {' '.join(phrase)} " for phrase in _tokenize_key_phrases(template)
            ],
            "slack": len(words) // _WORDS_PER_SHIFT,
        }


def tokenize_license_text(text: Column | str = "text") -> Column:
    """Split the full text into words, lower-casing only A-Z. Null returns an empty array."""
    non_null = coalesce(text, lit(""))
    # ``lower`` is faster but also changes non-ASCII letters, so use it only for ASCII text.
    lowered = when(
        length(non_null) == octet_length(non_null), lower(non_null)
    ).otherwise(translate(non_null, string.ascii_uppercase, string.ascii_lowercase))
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def preprocess_texts(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Materialize one row of scan input per document, so that each text is tokenized only once.

    The columns are ``doc_id``, ``n_words``, the distinct ``template_words`` and ``words``. A text
    missing at least one keyword from every template cannot match, so its ``words`` array is empty.
    """
    keywords = [
        sorted(set().union(*_tokenize_key_phrases(template))) for template in templates
    ]
    may_match = exists(
        typed_literal(keywords, "array<array<string>>"),
        lambda required: forall(
            required, lambda word: array_contains("template_words", word)
        ),
    )
    tokenized_df = (
        docs.select("doc_id", tokenize_license_text().alias("words"))
        .withColumn("template_words", _template_words(col("words"), templates))
        .withColumn("n_words", size("words"))
        # Store the words as a space-delimited string, which is never longer than the source text.
        .withColumn("words", when(may_match, concat_ws(" ", "words")))
    )
    return materialize(tokenized_df).withColumn(
        "words", coalesce(split("words", " "), array())
    )


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    return sorted(
        {word for template in templates for word in _split_words(template.text)}
    )


def _template_words(words: Column, templates: Sequence[LicenseTemplate]) -> Column:
    return array_intersect(
        words, typed_literal(_build_vocabulary(templates), "array<string>")
    )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _tokenize_key_phrases(template: LicenseTemplate) -> list[list[str]]:
    return [_split_words(phrase) for phrase in template.key_phrases or [template.text]]


def _find_candidate_positions(votes: Column) -> Column:
    """Return the distinct ``(start, template)`` pairs occurring at least twice in sorted votes."""

    def is_second_occurrence(vote: Column, i: Column) -> Column:
        return vote.eqNullSafe(get(votes, i - 1)) & ~vote.eqNullSafe(get(votes, i - 2))

    return F.filter(votes, is_second_occurrence)


def _has_key_phrases(words: Column, start: Column, template: Column) -> Column:
    end = start + size(template["words"]) - 1
    positions = sequence(start - template["slack"], end + template["slack"])
    region = array_join(transform(positions, lambda pos: get(words, pos)), " ")
    padded = concat(lit(" "), region, lit(" "))
    return bind_once(
        padded,
        lambda text: forall(template["phrases"], lambda phrase: text.contains(phrase)),
    )


def _match_score(words: Column, start: Column, template: Column) -> Column:
    matched_weights = F.filter(
        template["weights"], lambda _, i: get(words, start + i) == template["words"][i]
    )
    return F.round(
        aggregate(matched_weights, lit(0.0), lambda acc, weight: acc + weight), 9
    )
