from __future__ import annotations

import math
import random
import re

import pytest

from cohortlab.llm.license_templates import BASE_TEMPLATES, TEMPLATES, LicenseTemplate
from cohortlab.llm.licenses import (
    WORD_PATTERN,
    LicenseIndex,
    preprocess_texts,
    tokenize_license_text,
)
from cohortlab.llm.queries import license_labels
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower
from tests.support import assert_rows, physical_plan, write_tables

MIT_NOTICE = next(
    template.text for template in TEMPLATES if "free of charge" in template.text
)


def scan_licenses(spark, texts, templates=TEMPLATES) -> list[list]:
    docs = documents(spark, enumerate(texts))
    matches = LicenseIndex.build(docs, templates).matches(tokenize_license_text())
    return [
        doc_matches
        for _, doc_matches in sorted(docs.select("doc_id", matches).collect())
    ]


def brute_force_license_summary(text: str | None) -> tuple:
    words, matches = re.findall(WORD_PATTERN, lower(text)), []
    for template in BASE_TEMPLATES:
        phrase = re.findall(WORD_PATTERN, lower(template.text))
        starts = (i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        matches += [(start, template.label) for start in starts]
    first, last = (
        agg((start for start, _ in matches), default=None) for agg in (min, max)
    )
    return (
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


def test_base_phrases_match_at_any_position(spark, tmp_path):
    rng = random.Random(0)
    parts = ["Under the MIT", "license", "APACHE License,\nVersion", "2.0", "é"]
    parts += ["cc", "CC_by", "nc"]
    texts = [rng.choice(" - ").join(rng.choices(parts, k=n % 40)) for n in range(300)]
    texts += [*EDGE_CASE_TEXTS, "cc by nc " * 20_000]
    data_dir = write_tables(
        tmp_path, documents=[(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    result = license_labels(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", physical_plan(result))
    rows = result.collect()
    assert_rows(
        [row[:6] for row in rows],
        [(n, *brute_force_license_summary(t)) for n, t in enumerate(texts)],
    )
    assert all(
        (row.labels, row.score) == (row.base_labels, row.n_base > 0) for row in rows
    )


def test_tokenizer_preserves_non_ascii_case(spark):
    texts = ["Derivative WORKS", "WOR\N{KELVIN SIGN}S", "MİT, É Σ-LICENSE", None]
    words = documents(spark, enumerate(texts)).select("doc_id", tokenize_license_text())
    assert_rows(
        words, [(n, re.findall(WORD_PATTERN, lower(t))) for n, t in enumerate(texts)]
    )


def test_tokenizer_splits_only_on_non_alphanumeric_ascii(spark):
    code_points = [*range(0x180), 0x2028, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x10FFFF]
    texts = [f"a{chr(code_point)}b" for code_point in code_points]
    rows = [(1, text) for text in [*texts, "", None]]
    words = documents(spark, rows).select("text", tokenize_license_text())
    word_flags = [text.isalnum() or not text.isascii() for text in texts]
    expected = [
        (text, [lower(text)] if is_word else ["a", "b"])
        for text, is_word in zip(texts, word_flags)
    ]
    assert_rows(words, [*expected, ("", []), (None, [])])


def test_tokenizer_regex_avoids_negated_character_class(spark):
    plan = physical_plan(
        spark.range(1).selectExpr("string(id) as text").select(tokenize_license_text())
    )
    assert "[a-z" in plan and "[^" not in plan


def brute_force_notices(texts: list[str]) -> list[list[tuple]]:
    """Match every template at every word offset of each text, without using an index."""

    def tokenize(text):
        return re.findall(WORD_PATTERN, lower(text))

    corpus = list(map(tokenize, texts))
    matches_by_doc = [[] for _ in texts]
    for template_id, template in enumerate(TEMPLATES):
        template_words = tokenize(template.text)
        phrases = list(map(tokenize, template.key_phrases)) or [template_words]
        idf = [
            1 + math.log((1 + len(texts)) / (1 + sum(w in t for t in corpus)))
            for w in template_words
        ]
        anchors, margin = set(), len(template_words) // 8
        for phrase in phrases:
            offset = next(
                i
                for i in range(len(template_words))
                if template_words[i : i + len(phrase)] == phrase
            )
            anchors.update(
                sorted(range(offset, offset + len(phrase)), key=lambda i: -idf[i])[:2]
            )
        for words, matches in zip(corpus, matches_by_doc):
            word_by_pos = dict(enumerate(words))
            for start in range(-len(template_words), len(words)):
                aligned = {
                    i
                    for i, word in enumerate(template_words)
                    if word_by_pos.get(start + i) == word
                }
                region = " ".join(
                    words[max(start - margin, 0) : start + len(template_words) + margin]
                )
                has_phrases = all(
                    f" {' '.join(phrase)} " in f" {region} " for phrase in phrases
                )
                if len(aligned & anchors) > 1 and has_phrases:
                    score = sum(idf[i] for i in aligned) / sum(idf)
                    matches.append((max(start, 0), template_id, template.label, score))
    return matches_by_doc


def test_fuzzy_matches_and_scores_equal_brute_force(spark):
    rng = random.Random(1)

    def perturb_template(template):
        words = template.text.split()
        return " ".join(
            rng.choice([word] * 25 + ["", "la", f"{word} mi"]) for word in words
        )

    texts = [
        " ".join(map(perturb_template, rng.choices(TEMPLATES, k=n % 5)))
        for n in range(120)
    ]
    expected = brute_force_notices(texts)
    assert sum(score < 0.99 for matches in expected for *_, score in matches) > 20
    for matches, expected_matches in zip(scan_licenses(spark, texts), expected):
        assert_rows(matches, expected_matches)


def test_each_template_matches_only_its_own_license(spark):
    matches_by_doc = scan_licenses(
        spark, [f"Two words: {template.text.upper()}." for template in TEMPLATES]
    )
    for template_id, (template, matches) in enumerate(zip(TEMPLATES, matches_by_doc)):
        assert (2, template_id, template.label, 1.0) in matches
        assert {match.label for match in matches} == {template.label}


def test_matching_tolerates_edits_only_outside_key_phrases(spark):
    edits = [("any person", "any company"), ("this", "this fine"), ("without", "with")]
    reworded, shifted, negated = scan_licenses(
        spark, [MIT_NOTICE.replace(*edit) for edit in edits]
    )
    assert [match.label for match in reworded] == ["mit"]
    assert 0.9 < reworded[0].score < 1
    assert {match.label for match in shifted} == {"mit"}
    assert not negated


def test_each_text_is_tokenized_once(spark, tmp_path, written_plans):
    result = license_labels(
        spark, write_tables(tmp_path, documents=[(1, "CC BY-NC", None)])
    )
    assert "".join(written_plans).count("regexp_extract_all") == 1
    assert "regexp_extract_all" not in physical_plan(result)


def test_preprocessing_preserves_idf_weights_and_matches(spark):
    texts = [template.text for template in TEMPLATES] + [
        *EDGE_CASE_TEXTS,
        "nc by cc",
        "the MIT",
        None,
    ]
    texts += [MIT_NOTICE.replace("any person", "any company")]
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (0, "other"), (None, MIT_NOTICE)]
    )
    preprocessed = preprocess_texts(docs)
    index = LicenseIndex.build(docs)
    assert (
        LicenseIndex.build(preprocessed, words=preprocessed["template_words"]) == index
    )
    expected = docs.select("doc_id", index.matches(tokenize_license_text())).collect()
    assert_rows(
        preprocessed.select("doc_id", index.matches(preprocessed["words"])), expected
    )


def test_rarer_words_have_higher_idf(spark):
    docs = documents(spark, [(1, "the the MIT"), (1, "the"), (None, None)])
    idf = LicenseIndex.build(docs, BASE_TEMPLATES).idf
    assert idf["the"] < idf["mit"] < idf["apache"]


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="two or more words"):
        scan_licenses(
            spark, ["any"], [LicenseTemplate("own", "some own terms", ["other terms"])]
        )
