"""Tests for token counting. The texts and small vocabularies defined here are synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortlab.llm import queries, token_parts
from cohortlab.llm.compiled_tokenizer import CompiledTokenizer, Vocabulary
from cohortlab.llm.token_counts import PART_CHARS, TokenCounter, count_tokens
from cohortlab.llm.transducer import Transducer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, physical_plan, read_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\x85\x1c　'!.=$\0stmdrvelSx19½é日🙂́",
    "  ",
    "<|endoftext|>",
    "<|end",
]


def vocabulary_path(name: str = queries.COUNTING_VOCABULARY_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_path()))


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.parse(vocabulary_path().read_text("utf-8"))


@pytest.fixture(scope="module")
def compiled(vocabulary) -> CompiledTokenizer:
    return CompiledTokenizer(vocabulary)


def reference_token_counts(reference: Tokenizer, texts: list) -> list[int]:
    return [
        len(reference.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def assert_counts(
    compiled: CompiledTokenizer, reference: Tokenizer, texts: list
) -> None:
    assert compiled.count(
        pa.array(texts, pa.string())
    ).tolist() == reference_token_counts(reference, texts)


@pytest.mark.parametrize("length", [1, 63, 64, 65, 20_000])
def test_chunked_run_matches_sequential_run_for_non_synchronizing_transducer(length):
    def step(state, byte):
        return (3 * state + byte) % 7, state * byte % 5

    symbols = np.random.default_rng(length).integers(256, size=length, dtype=np.uint8)
    state, counts = 4, []
    for byte in symbols.tolist():
        state, count = step(state, byte)
        counts.append(count)
    totals, final_state = Transducer(0, step).run(symbols, 4)
    assert (totals.tolist(), final_state) == (np.cumsum(counts).tolist(), state)


@settings(deadline=None)
@given(texts=st.lists(st.none() | st.text()))
def test_counts_match_reference_for_arbitrary_text(compiled, library, texts):
    assert_counts(compiled, library, texts)


def test_counts_match_reference_for_contractions_whitespace_and_special_tokens(
    compiled, library
):
    rng = random.Random(0)
    assert_counts(
        compiled,
        library,
        ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 40)) for n in range(8000)],
    )


def test_counts_match_reference_for_concatenated_vocabulary_tokens(compiled, library):
    rng = random.Random(1)
    texts = [library.decode(rng.choices(range(50_000), k=8)) for _ in range(2000)]
    assert_counts(
        compiled, library, [*texts, *(text.replace(" ", "") for text in texts)]
    )


def test_counts_match_reference_for_long_periodic_and_random_strings(compiled, library):
    noise = "".join(random.Random(2).choices(string.ascii_letters, k=30_000))
    patterns = ["y", "ab", "abc", "0", "-", "=", " ", "\n", "ÃÂ", "🙂"]
    assert_counts(
        compiled, library, [noise, *(f"q{pattern * 30_001}" for pattern in patterns)]
    )


def test_small_window_and_state_limit_do_not_affect_counts(vocabulary, library):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 9) + "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=9)) + "y" * n
        for n in range(30)
    ]
    assert_counts(CompiledTokenizer(vocabulary, window=7, max_states=5), library, texts)


@pytest.mark.parametrize("seed", range(30))
def test_counts_match_reference_for_random_conflicting_bpe_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if len(merged := "".join(pair)) < 7 and merged not in tokens:
            merges.append(pair)
            tokens.append(merged)
    ids = {
        token: n
        for n, token in enumerate({*pre_tokenizers.ByteLevel.alphabet(), *tokens})
    }
    reference = Tokenizer(models.BPE(ids, merges))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    texts = ["".join(rng.choices("ab", [1 + n % 7, 2], k=n)) for n in range(200)]
    assert_counts(
        CompiledTokenizer(Vocabulary.parse(reference.to_str())), reference, texts
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.parse(vocabulary_path(queries.VOCABULARY_FILE).read_text("utf-8"))


def test_counts_tokens_in_every_row_without_truncation(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 512,
        " a" * 513,
        generate_text(random.Random(4), 100_000),
    ]
    rows = [*enumerate(texts), (None, "la mi"), (None, "la mi")]
    counter = TokenCounter(spark, str(vocabulary_path()))
    result = count_tokens(documents(spark, rows), counter, 512)
    counts = reference_token_counts(library, [text for _, text in rows])
    sizes = [(doc_id, len((text or "").encode())) for doc_id, text in rows]
    assert_rows(result, [(*size, n, n > 512) for size, n in zip(sizes, counts)])


def test_splitting_at_arbitrary_offsets_preserves_counts(spark, library):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n)) + generate_text(rng, n % 9)
        for n in range(60)
    ]
    rows = [*enumerate([None, *texts]), *[(None, texts[-1]), (7, texts[-2])] * 2]
    counter = TokenCounter(spark, str(vocabulary_path()))
    result = count_tokens(documents(spark, rows), counter, 40, part_chars=11)
    counts = reference_token_counts(library, [text for _, text in rows])
    sizes = [(doc_id, len((text or "").encode())) for doc_id, text in rows]
    assert_rows(result, [(*size, n, n > 40) for size, n in zip(sizes, counts)])


def test_periodic_text_parts_are_counted_in_one_pass(spark, library, written_plans):
    texts = [
        f"q{pattern * (20_001 // len(pattern))}"
        for pattern in ("y", "ab", "0", "🙂", "\n")
    ]
    counter = TokenCounter(spark, str(vocabulary_path()))
    result = count_tokens(
        documents(spark, enumerate(texts)), counter, 512, part_chars=1001
    )
    assert_rows(
        result.select("doc_id", "n_tokens"),
        enumerate(reference_token_counts(library, texts)),
    )
    assert sum("run_batch" in plan for plan in written_plans) == 1


def test_mispredicted_start_states_are_resolved_in_extra_passes(
    spark, library, written_plans, monkeypatch
):
    monkeypatch.setattr(token_parts, "_LEAD_IN_CHARS", 0)
    monkeypatch.setattr(token_parts, "_IDLE_LEAD_INS", 1)
    texts = [
        generate_text(random.Random(6), 60),
        "internationalization's responsibilities " * 9,
    ]
    counter = TokenCounter(spark, str(vocabulary_path()))
    result = count_tokens(
        documents(spark, enumerate(texts)), counter, 512, part_chars=23
    )
    assert_rows(
        result.select("doc_id", "n_tokens"),
        enumerate(reference_token_counts(library, texts)),
    )
    assert sum("run_batch" in plan for plan in written_plans) > 1


def test_counts_match_reference_for_texts_exceeding_default_part_size(spark, library):
    patterns = [generate_text(random.Random(7), 20_000), "a", "é日🙂 <|endoftext|>"]
    texts = [pattern * (PART_CHARS // len(pattern) + 2) for pattern in patterns]
    counter = TokenCounter(spark, str(vocabulary_path()))
    result = count_tokens(documents(spark, enumerate(texts)), counter, 512)
    assert_rows(
        result.select("doc_id", "n_tokens"),
        enumerate(reference_token_counts(library, texts)),
    )


def test_sample_documents_are_counted_in_one_scan_without_shuffle(
    spark, sample_dir, library, written_plans
):
    doc_ids, texts, _ = zip(*read_rows(sample_dir, "documents"))
    result = queries.document_token_counts(spark, sample_dir)
    plans = "".join([*written_plans, physical_plan(result)])
    assert re.findall("Exchange|EvalPython", plans) == ["EvalPython"]
    assert len(re.findall("FileScan .*text:string", plans)) == 1
    assert_rows(
        result.select("doc_id", "n_tokens"),
        zip(doc_ids, reference_token_counts(library, texts)),
    )
