"""Byte n-grams of many texts at once, packed into 64-bit integers.

Texts lie end to end in one buffer, each after ``depth`` padding bytes and closed by an end
mark.  Neither byte occurs in UTF-8, so a gram never mixes two texts unnoticed.  The last
byte of a gram is its lowest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PAD, END = 0xFE, 0xFF
# Positions worked on at once.
_STEP = 1 << 22


def grams(texts: list[bytes], depth: int, step: int = _STEP) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: the gram of ``depth + 1`` bytes that ends at each position, and the
    position in ``texts`` it belongs to.  Runs hold about ``step`` grams; a longer text comes in several."""
    pad = bytes([PAD]) * depth
    run, held = [], 0
    for number, text in enumerate(texts):
        run.append(number)
        held += len(text) + depth + 1
        if held >= step or number == len(texts) - 1:
            buffer = np.frombuffer(b"".join(part for at in run for part in (pad, texts[at], bytes([END]))), np.uint8)
            owners = np.repeat(run, [len(texts[at]) + depth + 1 for at in run])
            for start in range(0, len(buffer), step):
                piece = buffer[max(0, start - depth):start + step]
                packed = np.zeros(len(piece) - depth, np.uint64)
                for offset in range(depth + 1):
                    packed = (packed << np.uint64(8)) | piece[offset:len(piece) - depth + offset]
                real = piece[depth:] != PAD
                yield packed[real], owners[max(0, start - depth) + depth:start + step][real]
            run, held = [], 0


def tally(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts."""
    everything, weights = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(everything, kind="stable")
    everything = everything[order]
    starts = np.flatnonzero(np.r_[True, everything[1:] != everything[:-1]][:len(everything)])
    return everything[starts], np.add.reduceat(weights[order], starts) if len(starts) else weights


def gram_counts(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams of all texts and how often each occurs."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for packed, _ in grams(texts, depth):
        packed = np.sort(packed)
        starts = np.flatnonzero(np.r_[True, packed[1:] != packed[:-1]][:len(packed)])
        found.append((packed[starts], np.diff(np.r_[starts, len(packed)])))
    return tally(*map(list, zip(*found)))


class Table:
    """Positions of many keys in a sorted array of distinct ones, through a hash table that
    fits the processor's cache better than a binary search."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._shift = np.uint64(64 - max(8, int(4 * len(keys) + 1).bit_length()))
        self._slots = np.zeros(1 << (64 - int(self._shift)), np.int32)
        self._slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self._shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = self._slots[self._slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        if len(missed):
            asked = keys[missed]
            place = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
            at[missed] = np.where(self.keys[place] == asked, place, -1)
        return at
