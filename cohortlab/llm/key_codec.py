"""Lossless packing of unsigned 64-bit numbers for the shuffle, whose own codec gains little."""

from __future__ import annotations

import numpy as np

_COUNT_BYTES = 4


def pack(numbers: np.ndarray) -> bytes:
    """How many there are, a bit for each of their bytes, and those bytes that are not zero.

    All first bytes come together, then all second bytes and so on, so similar numbers compress.
    """
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.ravel()
    count = len(numbers).to_bytes(_COUNT_BYTES, "little")
    filled = planes != 0
    return b"".join([count, np.packbits(filled), planes[filled]])


def unpack(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:_COUNT_BYTES], "little")
    bits, filled = np.split(np.frombuffer(data, np.uint8)[_COUNT_BYTES:], [count])
    planes = np.zeros(8 * count, np.uint8)
    planes[np.unpackbits(bits).view(bool)] = filled
    return planes.reshape(8, count).T.ravel().view("<u8")


def pack_sorted(keys: np.ndarray) -> bytes:
    """Pack ascending keys, whose upper halves become the small steps from one to the next."""
    halves = keys.astype("<u8").view("<u4")
    halves[3::2] = np.diff(halves[1::2])
    return pack(halves.view("<u8"))


def unpack_sorted(data: bytes) -> np.ndarray:
    halves = unpack(data).view("<u4")
    halves[1::2] = np.cumsum(halves[1::2], dtype=np.uint32)
    return halves.view("<u8")
