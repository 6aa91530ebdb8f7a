"""Latent semantic analysis of passages, by randomised SVD (Halko, Martinsson and Tropp, 2011)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.batches import sum_over_partitions
from cohortlab.llm.passages import N_TERMS, Passages, Splitter, plain_words
from cohortlab.llm.words import ranges, split_batches

_OVERSAMPLING = 8
_ROWS_PER_GATHER = 2048
_ROWS_PER_GROUP = 16
_TEXT_BYTES_PER_MATMUL = 2 * 2**20


class LatentSpace(NamedTuple):
    """Term vectors with a term-to-row lookup. Out-of-vocabulary terms map to the all-zero row 0."""

    row_of: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: np.ndarray, idf: np.ndarray, basis: np.ndarray
    ) -> LatentSpace:
        """Build an IDF-weighted space from a ``basis`` with one row per ``vocabulary`` term."""
        term_to_row = np.zeros(N_TERMS, np.int32)
        term_to_row[vocabulary] = np.arange(len(vocabulary))
        return cls(term_to_row, (idf[vocabulary, None] * basis).astype(np.float32))

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project each passage's TF-IDF vector into the latent space."""
        return _sum_rows(self.vectors, self.row_of[terms])


def count_passages_by_term(
    docs: DataFrame, splitter: Splitter = plain_words
) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total number of passages."""

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for terms in _iter_batch_terms(batch, splitter):
            ordered = np.sort(terms, axis=1)
            total += np.bincount(
                ordered[np.diff(ordered, prepend=np.int32(0)) > 0], None, N_TERMS
            )
            total[0] += len(terms)

    return sum_over_partitions(docs.select("text"), accumulate, (N_TERMS,))


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF over all passages. The padding term gets 0."""
    counts = count_passages_by_term(docs)
    idf = 1 + np.log((1 + counts[0]) / (1 + counts))
    idf[0] = 0
    return idf.astype(np.float32)


def fit_latent_spaces(
    docs: DataFrame,
    query_groups: Sequence[np.ndarray],
    idf: np.ndarray,
    rank: int,
    passes: int = 1,
    seed: int = 0,
) -> list[LatentSpace]:
    """Fit one latent space per query group.

    Each basis holds the top right singular vectors of the L2-normalised TF-IDF rows of the group's
    queries and all passages. The queries, given as rows of terms, have the same total weight as the
    corpus; otherwise the space would capture only the most frequent corpus words. Columns are
    restricted to query terms, since no other term contributes to an inner product with a query.

    A random block is first refined by power iteration on the queries. Each of the ``passes`` over
    the corpus then multiplies every group's block by the TF-IDF Gram matrix, partition by
    partition. The Nystrom approximation recovers the vectors from the final product.
    """
    rng = np.random.default_rng(seed)
    vocabularies = [np.union1d(rows, [0]) for rows in query_groups]
    products = [
        rng.normal(size=(len(terms), rank + _OVERSAMPLING)) for terms in vocabularies
    ]
    for step in range(2 + passes):
        blocks = [np.linalg.qr(product)[0] for product in products]
        spaces = [
            LatentSpace.of(terms, idf, block)
            for terms, block in zip(vocabularies, blocks)
        ]
        corpus_products = (
            _compute_corpus_gram_products(docs, idf, spaces)
            if step >= 2
            else [0] * len(query_groups)
        )
        products = []
        for queries, terms, space, corpus_product in zip(
            query_groups, vocabularies, spaces, corpus_products
        ):
            query_product = _gram_product(queries, _squared_norms(queries, idf), space)
            products.append(
                idf[terms, None] * (query_product / len(queries) + corpus_product)
            )
    bases = map(_nystrom_basis, blocks, products)
    return [
        LatentSpace.of(terms, idf, basis[:, :rank])
        for terms, basis in zip(vocabularies, bases)
    ]


def _compute_corpus_gram_products(
    docs: DataFrame, idf: np.ndarray, spaces: Sequence[LatentSpace]
) -> list[np.ndarray]:
    """Compute each space's mean Gram product over all passages, reading and splitting text once."""
    *offsets, n_rows = np.cumsum([len(space.vectors) for space in spaces]).tolist()
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (idf, list(map(tuple, spaces)))
    )

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        idf_weights, space_tuples = broadcast.value
        for terms in _iter_batch_terms(batch):
            squared_norms = _squared_norms(terms, idf_weights)
            for space_total, space_tuple in zip(np.split(total, offsets), space_tuples):
                space_total += _gram_product(
                    terms, squared_norms, LatentSpace(*space_tuple)
                )
            total[0] += len(terms)

    total = sum_over_partitions(
        docs.select("text"), accumulate, (n_rows, spaces[0].vectors.shape[1])
    )
    broadcast.destroy()
    total /= max(total[0, 0], 1)
    return np.split(total, offsets)


def _nystrom_basis(block: np.ndarray, product: np.ndarray) -> np.ndarray:
    eigvals, eigvecs = np.linalg.eigh(block.T @ product)
    significant = eigvals > 1e-6 * eigvals[-1]
    return np.linalg.svd(
        product @ eigvecs[:, significant] / np.sqrt(eigvals[significant]),
        full_matrices=False,
    )[0]


def _iter_batch_terms(
    batch: pa.RecordBatch, splitter: Splitter = plain_words
) -> Iterator[np.ndarray]:
    for chunk in split_batches([batch], _TEXT_BYTES_PER_MATMUL):
        yield Passages.cut(chunk["text"], split=splitter).terms()


def _gram_product(
    terms: np.ndarray, squared_norms: np.ndarray, space: LatentSpace
) -> np.ndarray:
    """For each term, sum ``passage embedding / squared norm`` over its occurrences."""
    embeddings = np.zeros((len(terms) + 1, space.vectors.shape[1]), np.float32)
    embeddings[1:] = space.embed(terms) / np.maximum(squared_norms, 1)[:, None]

    # Sort occurrences by term and pad them into fixed-size groups so ``_sum_rows`` can be reused.
    packed = (
        space.row_of[terms].astype(np.int64) << 32
        | np.arange(1, len(terms) + 1)[:, None]
    )
    occurrences = np.sort(packed[packed >= 2**32])
    counts = np.bincount(occurrences >> 32, minlength=len(space.vectors))
    n_groups = -(-counts // _ROWS_PER_GROUP)
    first_group = np.cumsum(n_groups) - n_groups
    groups = np.zeros((n_groups.sum(), _ROWS_PER_GROUP), np.int64)
    groups.ravel()[ranges(first_group * _ROWS_PER_GROUP, counts)] = occurrences & (
        2**32 - 1
    )
    product = np.zeros_like(space.vectors)
    product[counts > 0] = np.add.reduceat(
        _sum_rows(embeddings, groups), first_group[counts > 0]
    )
    return product


def _squared_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute squared TF-IDF row norms. A term's ``n``-th repeat adds ``(2n + 1) * idf ** 2``."""
    ordered = np.ascontiguousarray(np.sort(terms, axis=1).T)
    squared_weights = idf[ordered] ** 2
    total = squared_weights[0].copy()
    repeats = np.zeros(len(terms), np.float32)
    for previous, term, squared_weight in zip(
        ordered, ordered[1:], squared_weights[1:]
    ):
        repeats = (repeats + 1) * (term == previous)
        total += (2 * repeats + 1) * squared_weight
    return total


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather and sum the ``matrix`` rows for each row of ``indices``, in cache-sized chunks."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    chunk_size = _ROWS_PER_GATHER // indices.shape[1]
    for start in range(0, len(indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        matrix.take(indices[chunk].T, axis=0, mode="clip").sum(axis=0, out=sums[chunk])
    return sums
