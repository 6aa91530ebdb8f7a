"""Detect copied or paraphrased benchmark items in a training corpus.

Passages and items are embedded in a latent semantic space. Pairs that are similar in that space, or
share an exact n-gram, are then compared word by word. A fuzzy match counts only if the item's
answer appears nearby. Items that are too short for this, or are written in a script without spaces,
are matched exactly.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit
from pyspark.sql.pandas.types import from_arrow_type

from cohortlab.llm.batches import per_text
from cohortlab.llm.documents import (
    with_join_hint,
    select_id_and_text,
    row_key,
    anti_join_by_row_key,
)
from cohortlab.llm.latent_space import (
    LatentSpace,
    fit_latent_spaces,
    compute_idf,
    count_passages_by_term,
)
from cohortlab.llm.passages import (
    MARGIN_WORDS,
    PASSAGE_WORDS,
    UNSPACED_SCRIPT_PATTERN,
    Passages,
    NGramIndex,
    weighted_lcs,
    fine_words,
    plain_words,
    to_term_ids,
)
from cohortlab.llm.words import hash_ngrams
from cohortlab.sources.scratch import materialize
from cohortlab.sources.small import create_small_df

_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "near_word": pa.int64(),
    }
)
_ITEMS_SCHEMA = "text string, answer string, item_id bigint"
_STRIDE = PASSAGE_WORDS // 2
_CELLS_PER_MATMUL = 2**19
_PAIRS_PER_CHECK = 1024
_PREFIX_WORDS = 6


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a passage to a piece of an item; both are 32-word sliding windows.

    A pair is a candidate if, in ``rank`` latent dimensions, its cosine similarity is at least
    ``min_cosine`` and the passage's projection onto the piece is at least ``min_share`` of the
    piece's norm. A pair that shares an n-gram of ``min_words`` words is also a candidate, so
    detecting a copy never depends on the embedding. The overlap is the IDF-weighted fraction of the
    piece's words in the pair's longest common subsequence. Reaching ``copy_overlap`` is sufficient
    for a match; ``paraphrase_overlap`` also requires the answer within ``answer_reach`` words. An
    item without an answer uses its last ``closing_words`` words instead.

    For items shorter than ``min_words`` words, a partial match is not evidence of contamination, so
    a text must contain the whole item, with its answer (if any) nearby. This exact search also
    applies to items of any length in scripts without spaces, where each character counts as a word.
    Short items made of common words are not evidence either. They are skipped if the words of the
    item and its answer would co-occur by chance in more than ``max_chance_share`` of the corpus's
    passages. This is a fraction rather than a count, so adding similar text changes no result.

    The benchmark is processed in blocks of about ``block_bytes`` to bound the broadcast size; each
    block takes two passes over the corpus. A block is split across enough latent spaces that each
    has at most ``pieces_per_dimension``, because an overloaded space loses rare words.
    """

    rank: int = 128
    min_cosine: float = 0.35
    min_share: float = 0.4
    copy_overlap: float = 0.65
    paraphrase_overlap: float = 0.5
    answer_reach: int = 128
    closing_words: int = 3
    min_words: int = 6
    max_chance_share: float = 0.01
    block_bytes: int = 2**20
    pieces_per_dimension: int = 4


class _PieceIndex:
    """Similarity index over the benchmark item pieces that share a latent space."""

    def __init__(
        self,
        pieces: Passages,
        idf: np.ndarray,
        space: LatentSpace,
        criteria: MatchCriteria,
    ):
        self._space, self._criteria = space, criteria
        self._runs = NGramIndex(pieces, min(max(1, criteria.min_words), _STRIDE))
        self._item_of = pieces.owners
        self._words = pieces.read(np.arange(len(pieces.starts)))
        word_idf = idf[to_term_ids(self._words)]
        self._weights = word_idf / np.maximum(word_idf.sum(axis=1, keepdims=True), 1)
        embeddings = space.embed(pieces.terms())
        self._lengths = np.maximum(np.linalg.norm(embeddings, axis=1), 1e-6)
        self._directions = embeddings / self._lengths[:, None]

    def close_pairs(self, passages: Passages) -> Iterator[tuple[float, int, int]]:
        """Yield ``(1 - overlap, item, passage)`` for pairs that meet the paraphrase threshold."""
        for passage_idx, piece_idx in self._candidates(passages):
            context = passages.read(passage_idx, MARGIN_WORDS)
            overlap = weighted_lcs(
                self._words[piece_idx], self._weights[piece_idx], context
            )
            mask = overlap >= self._criteria.paraphrase_overlap
            distances = (1 - overlap[mask].astype(float)).round(4)
            yield from zip(
                distances.tolist(), self._item_of[piece_idx[mask]], passage_idx[mask]
            )

    def _candidates(self, passages: Passages) -> Iterator[np.ndarray]:
        embeddings = self._space.embed(passages.terms())
        ngram_bits = self._runs.shared(passages)
        passage_thresholds = self._criteria.min_cosine * np.sqrt(
            np.vecdot(embeddings, embeddings)
        )
        piece_thresholds = self._criteria.min_share * self._lengths
        step = _CELLS_PER_MATMUL // len(self._lengths) + 1
        pending = np.empty((2, 0), np.int64)
        for start in range(0, len(embeddings), step):
            products = embeddings[start : start + step] @ self._directions.T
            rows, cols = np.divmod(
                np.flatnonzero(products >= piece_thresholds), products.shape[1]
            )
            is_similar = products[rows, cols] >= passage_thresholds[start + rows]
            mask = np.unpackbits(
                ngram_bits[start : start + step], axis=1, count=products.shape[1]
            )
            mask[rows[is_similar], cols[is_similar]] = 1
            rows, cols = np.divmod(np.flatnonzero(mask.view(bool)), products.shape[1])
            pending = np.hstack([pending, [start + rows, cols]])
            while pending.shape[1] >= _PAIRS_PER_CHECK:
                yield pending[:, :_PAIRS_PER_CHECK]
                pending = pending[:, _PAIRS_PER_CHECK:]
        yield pending


class _LatentSearch:
    """Fuzzy matcher for one benchmark block, called inside Spark tasks."""

    def __init__(
        self,
        items: pa.RecordBatch,
        indexes: Sequence[_PieceIndex],
        criteria: MatchCriteria,
    ):
        self._indexes, self._criteria = indexes, criteria
        self._item_ids = items["item_id"].to_pylist()
        self._answers = _answers(items, criteria.closing_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's best match or null, breaking ties by item order, then position."""
        passages = Passages.cut(texts, _STRIDE)
        criteria = self._criteria
        matches = [None] * len(texts)
        positions = passages.positions
        pairs = (
            pair for index in self._indexes for pair in index.close_pairs(passages)
        )
        for distance, item, passage in sorted(pairs):
            row = passages.owners[passage]
            overlap = round(1 - distance, 4)
            if matches[row] is None:
                has_answer = passages.has_nearby(
                    passage, self._answers[item], criteria.answer_reach
                )
                if has_answer or overlap >= criteria.copy_overlap:
                    matches[row] = (
                        self._item_ids[item],
                        overlap,
                        has_answer,
                        positions[passage],
                    )
        return pa.array(matches, _MATCH_TYPE)


class _ExactSearch:
    """Exact matcher for whole items that locates candidates by hashing each item's prefix."""

    def __init__(self, items: pa.RecordBatch, criteria: MatchCriteria):
        self._reach = criteria.answer_reach
        self._item_ids = items["item_id"].to_pylist()
        self._needs_answer = plain_words(items["text"]).sizes < criteria.min_words
        texts, answers = (fine_words(items[name]) for name in ("text", "answer"))
        self._answers = [
            part.tobytes() for part in np.split(answers.values, answers.offsets[1:-1])
        ]
        self._items_of: dict[bytes, list[int]] = {}
        self._sizes_of: dict[int, set[int]] = {}
        self._widths = set(np.minimum(texts.sizes, _PREFIX_WORDS).tolist()) - {0}
        for item, words in enumerate(np.split(texts.values, texts.offsets[1:-1])):
            if len(prefix := words[:_PREFIX_WORDS]):
                self._items_of.setdefault(words.tobytes(), []).append(item)
                prefix_hash = hash_ngrams(prefix, len(prefix)).item()
                self._sizes_of.setdefault(prefix_hash, set()).add(len(words))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the earliest occurrence of the first matching item in each text, or null."""
        words, best_by_row = fine_words(texts), {}
        prefix_hashes = pa.array(list(self._sizes_of), pa.uint64())
        word_rows = words.owners
        for width in self._widths:
            hashes = hash_ngrams(words.values, width)
            for pos in np.flatnonzero(pc.is_in(hashes, prefix_hashes)):
                row = word_rows[pos]
                offset, end = words.offsets[row : row + 2]
                for match in self._copies(
                    words.values[offset:end], pos - offset, int(hashes[pos])
                ):
                    best_by_row[row] = min(best_by_row.get(row, match), match)
        matches = [None] * len(texts)
        for row, (item, start, has_answer) in best_by_row.items():
            matches[row] = (self._item_ids[item], 1.0, has_answer, start)
        return pa.array(matches, _MATCH_TYPE)

    def _copies(
        self, text: np.ndarray, start: int, prefix_hash: int
    ) -> Iterator[tuple[int, int, bool]]:
        """Yield ``(item, start, has_answer)`` for items with this prefix found at ``start``."""
        before = text[max(0, start - self._reach) : start].tobytes()
        for end in (
            start + n for n in self._sizes_of[prefix_hash] if start + n <= len(text)
        ):
            for item in self._items_of.get(text[start:end].tobytes(), ()):
                answer = self._answers[item]
                after = text[end : end + self._reach].tobytes()
                has_answer = answer in after or answer in before
                if has_answer or not self._needs_answer[item]:
                    yield item, start, has_answer


@dataclass
class _Corpus:
    """Corpus texts with statistics that are computed lazily when a benchmark block needs them."""

    texts: DataFrame
    criteria: MatchCriteria

    @cached_property
    def idf(self) -> np.ndarray:
        return compute_idf(self.texts)

    @cached_property
    def fine_counts(self) -> np.ndarray:
        return count_passages_by_term(self.texts, fine_words)

    def searches(
        self, block: pa.RecordBatch
    ) -> Iterator[Callable[[pa.Array], pa.Array]]:
        """Yield an exact and a latent search, each only if the block has eligible items."""
        is_short = self._is_short(block)
        too_common = self.is_too_common(block)
        if ids := block["item_id"].filter(too_common).to_pylist():
            warnings.warn(
                f"{len(ids)} benchmark items are too common to search for: {ids[:10]}"
            )
        is_unspaced = np.asarray(
            pc.match_substring_regex(block["text"], UNSPACED_SCRIPT_PATTERN)
        )
        if (needs_exact := (is_short | is_unspaced) & ~too_common).any():
            yield _ExactSearch(block.filter(needs_exact), self.criteria)
        if not is_short.all():
            yield self._latent_search(block.filter(~is_short))

    def is_too_common(self, block: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the short items whose words often co-occur by chance."""
        if not (is_short := self._is_short(block)).any():
            return is_short
        full_texts = pc.binary_join_element_wise(
            block["text"], block["answer"].fill_null(""), " "
        )
        words = fine_words(full_texts).distinct()
        n_passages = max(self.fine_counts[0], 1)
        probs = words.reduce(
            self.fine_counts[to_term_ids(words.values)] / n_passages, np.multiply
        )
        return is_short & (probs > self.criteria.max_chance_share)

    def _is_short(self, block: pa.RecordBatch) -> np.ndarray:
        return plain_words(block["text"]).sizes < self.criteria.min_words

    def _latent_search(self, items: pa.RecordBatch) -> _LatentSearch:
        criteria = self.criteria
        idf = self.idf
        all_pieces = Passages.cut(items["text"], _STRIDE)
        groups = all_pieces.split(criteria.rank * criteria.pieces_per_dimension)
        queries = [pieces.tiling().terms() for pieces in groups]
        spaces = fit_latent_spaces(self.texts, queries, idf, criteria.rank)
        indexes = [
            _PieceIndex(group, idf, space, criteria)
            for group, space in zip(groups, spaces)
        ]
        return _LatentSearch(items, indexes, criteria)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_id, overlap, has_answer, near_word)`` per ``docs`` row.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. The item with the highest
    overlap is reported with its approximate word position, and ties go to the smallest id. The
    match columns are null for clean documents. Null and empty texts are clean, as are all texts if
    the benchmark is empty. Rows are evaluated independently, regardless of id, and other columns
    are ignored. Items with no words are skipped, and a warning reports the items that
    ``find_unsearchable_items`` would return.
    """
    texts = select_id_and_text(docs)
    matches = _find_best_matches(texts, benchmark, criteria)
    joined = texts.select("doc_id", row_key(texts)).join(
        with_join_hint(matches), "row_key", "left"
    )
    return joined.selectExpr("doc_id", "match is not null as contaminated", "match.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    return anti_join_by_row_key(
        docs, _find_best_matches(select_id_and_text(docs), benchmark, criteria)
    )


def find_unsearchable_items(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return distinct ``(text, answer, item_id)`` rows too short and common to indicate leakage."""
    spark = docs.sparkSession
    corpus = _Corpus(select_id_and_text(docs), criteria)
    items = create_small_df(spark, [], _ITEMS_SCHEMA)
    for block in _iter_benchmark_blocks(benchmark, criteria):
        too_common = pa.table(block.filter(corpus.is_too_common(block)))
        items = materialize(
            items.union(spark.createDataFrame(too_common, items.schema))
        )
    return items


def _find_best_matches(
    texts: DataFrame, benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return one materialized ``(row_key, match)`` row per contaminated text."""
    corpus = _Corpus(texts, criteria)
    match_type = from_arrow_type(_MATCH_TYPE).simpleString()
    result = texts.select(
        row_key(texts), lit(None).cast(match_type).alias("match")
    ).limit(0)
    for block in _iter_benchmark_blocks(benchmark, criteria):
        if match_cols := [
            per_text(search, match_type) for search in corpus.searches(block)
        ]:
            matches = texts.select(
                row_key(texts), explode(array(match_cols)).alias("match")
            )
            best_match = expr(
                "min_by(match, struct(-match.overlap, match.item_id)) as match"
            )
            result = materialize(
                result.union(matches.dropna()).groupBy("row_key").agg(best_match)
            )
    return result


def _iter_benchmark_blocks(
    benchmark: DataFrame, criteria: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of deduplicated items, each sorted by id, skipping items with no words."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    grouped = benchmark.groupBy(
        col("text").cast("string"), answer.cast("string").alias("answer")
    )
    items = materialize(grouped.agg(expr("bigint(min(item_id)) as item_id")))
    n_bytes = (
        items.selectExpr("sum(octet_length(concat_ws(' ', text, answer)))").first()[0]
        or 0
    )
    n_blocks = -(-n_bytes // criteria.block_bytes)
    for block_id in range(n_blocks):
        block = items.where(
            f"pmod(xxhash64(text, answer), {n_blocks}) = {block_id}"
        ).toArrow()
        non_empty = block.filter(plain_words(block["text"]).sizes > 0)
        if len(non_empty):
            yield from non_empty.sort_by("item_id").combine_chunks().to_batches()


def _answers(items: pa.RecordBatch, closing_words: int) -> list[np.ndarray]:
    texts, answers = (plain_words(items[name]) for name in ("text", "answer"))
    pairs = zip(
        *(np.split(words.values, words.offsets[1:-1]) for words in (texts, answers))
    )
    return [
        answer if len(answer) else text[len(text) - closing_words :]
        for text, answer in pairs
    ]
