"""Tests for secret scanning and redaction. All keys, tokens and passwords are dummy values."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col, struct

from cohortlab.llm.queries import secret_spans
from cohortlab.llm.secret_scan import (
    ALLOW_LIST,
    CANDIDATE_PATTERN,
    CHARACTER_CLASSES,
    SecretScanner,
    max_window_entropy,
    redact_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, physical_plan, write_tables

RANDOM_KEY = "q8Zr3/Lw0Xc7+Tn5Vb1Hy9Kd4Mf6Gs2J"
ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_RULES = {
    "assign": (re.compile(ASSIGNMENT, re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def evaluate_column(spark, texts, column) -> list:
    rows = documents(spark, enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


def generate_fuzz_texts() -> list[str | None]:
    rng = random.Random(0)
    parts = [
        "token",
        "API_key",
        "to\u212aen",
        "=",
        '": "',
        " ",
        "\n",
        "é🙂",
        "\ufeff",
        "AKIA",
        "x",
    ]
    parts += ["Q7" * 4, "3f9a0c1b", "5e7d2468acef0", "Token = ", RANDOM_KEY]
    return ["".join(rng.choices(parts, k=n % 60)) for n in range(400)] + EDGE_CASE_TEXTS


def brute_force_scan(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule, f"{kind}:{match.start()}:{match.end()}")
        for rule, (kind, (pattern, group, min_length)) in enumerate(BASE_RULES.items())
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule for _, rule, _ in spans)
    serialized_spans = ",".join(span for _, _, span in spans)
    return (
        counts[0],
        counts[1],
        counts[2],
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_base_rule_spans_match_brute_force(spark, tmp_path):
    texts = [
        *generate_fuzz_texts(),
        "token=token: abcdefg",
        "é secret=hunter22 " * 20_000,
    ]
    data_dir = write_tables(
        tmp_path, documents=[(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    result = secret_spans(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", physical_plan(result))
    rows = result.collect()
    assert_rows(
        [row[:5] for row in rows],
        [(n, *brute_force_scan(t)) for n, t in enumerate(texts)],
    )
    for row in rows:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("entropy")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def window_entropies(run: str, width: int) -> list[float]:
    windows = (Counter(run[i : i + width]) for i in range(len(run) - width + 1))
    return [
        -sum(n / width * math.log2(n / width) for n in window.values())
        for window in windows
    ]


def all_spans(text: str | None) -> list[tuple]:
    """Find base rule matches, plus high-entropy runs outside the allow-list, by brute force."""
    spans = [
        (match.start(), rule, match.end(), kind)
        for rule, (kind, (pattern, group, min_length)) in enumerate(BASE_RULES.items())
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    allow_regex = regex.compile("|".join(f"(?:{pattern})" for pattern in ALLOW_LIST))
    for candidate in re.finditer(CANDIDATE_PATTERN, text or ""):
        masked = allow_regex.sub(lambda match: " " * len(match[0]), candidate[0])
        for segment in re.finditer(
            r"\S+", "" if allow_regex.fullmatch(candidate[0]) else masked
        ):
            offset = candidate.start() + segment.start()
            spans += [
                (offset + run.start(), rule, offset + run.end(), chars.kind)
                for rule, chars in enumerate(CHARACTER_CLASSES, len(BASE_RULES))
                for run in re.finditer(
                    chars.pattern,
                    "" if allow_regex.fullmatch(segment[0]) else segment[0],
                )
                if round(max(window_entropies(run[0], chars.window)), 9)
                >= chars.min_bits
            ]
    return sorted(spans)


def test_all_spans_match_brute_force(spark):
    rng = random.Random(3)
    parts = [
        "/",
        "-",
        " ",
        "example",
        "0123456789",
        "sha256-",
        "EXAMPLE",
        "zzzzzzzz",
        "Quick_fox",
    ]
    parts += [
        "1e9f4c2a-7b3d-4e85-a60f-9d2c8b71e354",
        "9F3B7A1C5E",
        "XK42QZ97MB",
        RANDOM_KEY[:14],
    ]
    texts = generate_fuzz_texts() + [
        "".join(rng.choices(parts, k=n % 30)) for n in range(400)
    ]
    expected = list(map(all_spans, texts))
    assert len({kind for spans in expected for *_, kind in spans}) == 6
    assert evaluate_column(spark, texts, SecretScanner().spans()) == expected


def test_megabyte_run_is_one_span_regardless_of_high_entropy_position(spark):
    noise = "".join(random.Random(4).choices(string.ascii_lowercase + "+/XYZ", k=2**20))
    texts = [noise, "z+X" * (2**20 // 3) + RANDOM_KEY]
    expected = [[(0, 5, len(text), "entropy_mixed")] for text in texts]
    assert (
        evaluate_column(spark, texts, SecretScanner(allow_list=[]).spans()) == expected
    )


@pytest.mark.parametrize("chars", CHARACTER_CLASSES, ids=lambda chars: chars.kind)
def test_incremental_window_entropy_matches_brute_force(spark, chars):
    rng, width = random.Random(1), chars.window
    runs = [
        "".join(rng.choices(chars.alphabet[-n:], k=width + n % 30))
        for n in range(1, 70)
    ]
    expected = [max(window_entropies(run, width)) for run in runs]
    actual = evaluate_column(spark, runs, max_window_entropy(col("text"), chars))
    assert actual == pytest.approx(expected, abs=1e-8)


def test_detects_high_entropy_strings_even_inside_low_entropy_runs(spark):
    texts = [
        f"🙂 {RANDOM_KEY}.",
        "z" * 90 + RANDOM_KEY + "z" * 90,
        "id-9f3b7A1C5e0d2846bfa9",
    ]
    actual = evaluate_column(spark, texts, SecretScanner().spans())
    assert [
        [(span.kind, span.start, span.end) for span in spans] for spans in actual
    ] == [
        [("entropy_mixed", 2, 34)],
        [("entropy_mixed", 0, 212)],
        [("entropy_hex", 3, 23)],
    ]


def test_allow_list_suppresses_false_positives_but_not_base_rule_matches(spark):
    false_positives = [
        "job/x1e9f4c2a-7b3d-4e85-a60f-9d2c8b71e354",
        f"sha384-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        string.ascii_letters,
        "src/quick_brown/FoxJumpsOverLazyDog2",
    ]
    assert all(
        evaluate_column(spark, false_positives, SecretScanner(allow_list=[]).spans())
    )
    texts = [
        *false_positives,
        generate_text(random.Random(2), 2000),
        "password=changeme",
    ]
    actual = evaluate_column(spark, texts, SecretScanner().spans())
    assert [len(spans) for spans in actual] == [0] * 6 + [1]


def test_allow_list_exempts_only_matched_substring(spark):
    uuid = "1e9f4c2a-7b3d-4e85-a60f-9d2c8b71e354"
    digest = (RANDOM_KEY * 2)[:43]
    benign_path = f"examples/quick_brown/FoxJumpsOverLazyDog2/{uuid}"
    expected = {
        f"🙂 hooks/{uuid}/{RANDOM_KEY} b": f"🙂 hooks/{uuid}# b",
        f"example_prod_{RANDOM_KEY}": "example#",
        f"EXAMPLE{RANDOM_KEY}": "EXAMPLE#",
        f"{RANDOM_KEY}_EXAMPLE": "#EXAMPLE",
        f"{RANDOM_KEY}0123456789{RANDOM_KEY}changeme": "#0123456789#changeme",
        f"sha256-{digest}/{RANDOM_KEY}": f"sha256-{digest}#",
        benign_path: benign_path,
    }
    assert evaluate_column(spark, expected, SecretScanner().redact(marker="#")) == list(
        expected.values()
    )


def test_redaction_masks_exactly_the_detected_spans(spark):
    scanner = SecretScanner()
    texts = generate_fuzz_texts()
    results = evaluate_column(
        spark, texts, struct(scanner.spans(), scanner.redact(marker="#"))
    )
    for text, (spans, redacted) in zip(texts, results):
        secret_offsets = {i for span in spans for i in range(span.start, span.end)}
        masked = "".join(
            "#" if i in secret_offsets else char for i, char in enumerate(text or "")
        )
        assert redacted == (text and re.sub("#+", "#", masked))


def test_redact_documents_preserves_rows_and_schema(spark):
    docs = documents(
        spark, [(None, "a passwd: hunter22 b"), (1, None), (2, "clean"), (2, "clean")]
    )
    redacted = redact_documents(docs)
    assert redacted.dtypes == docs.dtypes
    expected = [
        (None, "a <SECRET> b", 12),
        (1, None, None),
        (2, "clean", 5),
        (2, "clean", 5),
    ]
    assert_rows(redacted.select("doc_id", "text", "n_chars"), expected)
