"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlab.llm.documents import select_id_and_text
from cohortlab.llm.tokenizing import ID_TYPE, BroadcastTokenizer
from cohortlab.llm.words import split_batches
from cohortlab.sources.scratch import materialize

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_WINDOWS_SCHEMA = pa.schema(
    {
        "leftover": pa.bool_(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_WINDOWS_PER_BATCH = 512
_TEXT_BYTES_PER_CALL = 2 * 2**20
_MAX_PASSES = 32
_get_remaining_capacity = attrgetter("room")


@dataclass(frozen=True)
class PackingPolicy:
    """Configuration for sequence packing.

    Each sequence has a capacity of ``length`` tokens, and all but one need at most ``max_padding``
    padding tokens. A task keeps up to ``open_windows`` sequences open, and each merge combines the
    underfilled windows of about ``fan_in`` tasks.
    """

    length: int = 2048
    max_padding: int = 8
    open_windows: int = 64
    fan_in: int = 64

    def __post_init__(self):
        if (
            not 0 <= self.max_padding < self.length
            or self.open_windows < 1
            or self.fan_in < 2
        ):
            raise ValueError(f"cannot pack with {self}")


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, begin: int, end: int | None = None) -> Piece:
        # Copy the slice so an open window does not keep a long document's full array in memory.
        return Piece(
            self.doc_id, self.doc_tokens, self.start + begin, self.ids[begin:end].copy()
        )


@dataclass
class Window:
    """A sequence being packed, with ``room`` tokens of remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> Window:
        self.pieces.append(piece)
        self.room -= len(piece.ids)
        return self


def pack_best_fit(pieces: Iterable[Piece], policy: PackingPolicy) -> Iterator[Window]:
    """Add each piece to the best-fitting open window, and yield windows as they close.

    If a piece fits in no window and the open window limit is reached, the fullest window is closed.
    If that window would need more than ``max_padding`` padding tokens, the piece is split to fill
    it first. Windows still open at the end of the input are yielded last.
    """
    windows: list[Window] = []
    for input_piece in pieces:
        for begin in range(0, len(input_piece.ids), policy.length):
            piece = input_piece.part(begin, begin + policy.length)
            fills_window = len(piece.ids) >= policy.length - policy.max_padding
            at_capacity = len(windows) == policy.open_windows and windows[
                -1
            ].room < len(piece.ids)
            if at_capacity and not fills_window:
                fullest = windows.pop(0)
                if fullest.room > policy.max_padding:
                    head = piece.part(0, fullest.room)
                    piece = piece.part(fullest.room)
                    fullest.add(head)
                yield fullest
            best_idx = bisect_left(windows, len(piece.ids), key=_get_remaining_capacity)
            window = (
                windows.pop(best_idx)
                if best_idx < len(windows)
                else Window(policy.length)
            )
            insort(windows, window.add(piece), key=_get_remaining_capacity)
            if len(windows) > policy.open_windows or windows[0].room == 0:
                yield windows.pop(0)
    yield from windows


def pack_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    eos_token_id: int,
    policy: PackingPolicy = PackingPolicy(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, including every token exactly once.

    Returns ``(sequence_id, n_tokens, token_ids, pieces)``. ``token_ids`` holds unpadded
    little-endian uint32 values. Each entry in ``pieces`` maps the ``length`` ids at ``offset`` in
    the sequence to position ``start`` in document ``doc_id``, which has ``doc_tokens`` tokens.

    Every input row is treated as a document and terminated with ``eos_token_id``, even if its text
    is null or empty or its id is null or duplicated. Empty input produces no sequences. Extra
    columns are ignored.

    Documents are packed within their input partition, and only underfilled windows are shuffled.
    Each pass is materialized, so sequences and their ids remain stable if an executor is lost.
    """
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_CALL):
            for doc_id, data in zip(
                batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"])
            ):
                ids = np.frombuffer(data + eos_bytes, ID_TYPE)
                yield Piece(doc_id, len(ids), 0, ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_batches(pack_best_fit(tokenize_documents(batches), policy), policy)

    def merge_leftovers(windows: pa.Table) -> pa.Table:
        pieces = sorted(_read_pieces(windows), key=lambda piece: -len(piece.ids))
        return pa.Table.from_batches(
            _to_batches(_pack_and_compact(pieces, policy), policy), _WINDOWS_SCHEMA
        )

    schema = from_arrow_schema(_WINDOWS_SCHEMA)
    windows, completed_passes = (
        select_id_and_text(docs).mapInArrow(pack_partition, schema),
        [],
    )
    n_groups = None
    while n_groups != 1:
        materialized = materialize(_with_sequence_id(windows, len(completed_passes)))
        completed_passes.append(materialized.where("not leftover"))
        leftovers = materialized.where("leftover")
        # Each group leaves at most one underfilled window, so the passes shrink geometrically.
        n_groups = max(
            1, -(-leftovers.count() // (policy.open_windows * policy.fan_in))
        )
        groups = leftovers.withColumn(
            "group", pmod(xxhash64("sequence_id"), lit(n_groups))
        )
        windows = groups.groupBy("group").applyInArrow(merge_leftovers, schema)
    sequences = materialize(_with_sequence_id(windows, len(completed_passes)))
    for pass_output in completed_passes:
        sequences = sequences.unionByName(pass_output)
    return sequences.select("sequence_id", "n_tokens", "token_ids", "pieces")


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's ``token_ids``."""
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    byte_offset, byte_length = (
        col(name) * ID_TYPE.itemsize for name in ("offset", "length")
    )
    return pieces.withColumn(
        "token_ids", substring("token_ids", byte_offset + 1, byte_length)
    )


def _with_sequence_id(windows: DataFrame, pass_number: int) -> DataFrame:
    sequence_id = monotonically_increasing_id() * _MAX_PASSES + pass_number
    return windows.withColumn("sequence_id", sequence_id)


def _pack_and_compact(
    pieces: Iterable[Piece], policy: PackingPolicy
) -> Iterator[Window]:
    """Run best-fit packing, then compact the underfilled windows by repacking them sequentially."""
    leftover_pieces: list[Piece] = []
    for window in pack_best_fit(pieces, policy):
        if window.room > policy.max_padding:
            leftover_pieces += window.pieces
        else:
            yield window
    yield from pack_best_fit(leftover_pieces, replace(policy, open_windows=1))


def _read_pieces(windows: pa.Table) -> Iterator[Piece]:
    for window in windows.sort_by("sequence_id").to_pylist():
        ids = np.frombuffer(window["token_ids"], ID_TYPE)
        for piece in window["pieces"]:
            piece_ids = ids[piece["offset"] : piece["offset"] + piece["length"]]
            yield Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], piece_ids)


def _to_batches(
    windows: Iterator[Window], policy: PackingPolicy
) -> Iterator[pa.RecordBatch]:
    while rows := [
        _describe(window, policy) for window in islice(windows, _WINDOWS_PER_BATCH)
    ]:
        yield pa.RecordBatch.from_pylist(rows, _WINDOWS_SCHEMA)


def _describe(window: Window, policy: PackingPolicy) -> dict:
    pieces, offset = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {
        "leftover": window.room > policy.max_padding,
        "n_tokens": offset,
        "token_ids": b"".join(piece.ids for piece in window.pieces),
        "pieces": pieces,
    }
