"""Splitting texts into terms, one by one or as arrays of 64-bit keys.

Keys are polynomial hashes of the terms' bytes. They are computed for whole blocks
of text at once, without making an object of each word.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

import numpy as np

LETTERS = string.ascii_letters
LETTERS_AND_DIGITS = LETTERS + string.digits
WHITE_SPACE = string.whitespace

#: Closes each text of a block. No UTF-8 text contains this byte.
END = b"\xff"

#: Bytes hashed at once, as far as terms allow.
PIECE = 1 << 20

_STEP = 0xA24BAED4963EE407
_BYTE_VALUES = np.random.default_rng(77).integers(0, 2**64, 256, dtype=np.uint64)


def term_table(characters: str, wanted: bool = True) -> bytes:
    """What each UTF-8 byte becomes before a text is split at blanks.

    Terms are made of the ASCII ``characters``, or of all others if those are not
    ``wanted``, and of every character beyond ASCII. ASCII letters are lower-cased.
    """
    return bytes(b if b > 127 else ord(chr(b).lower()) if (chr(b) in characters) == wanted else 32 for b in range(256))


def split_terms(text: bytes | None, table: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats; null has none."""
    return (text or b"").translate(table).split()


def closed_texts(texts: Iterable[bytes | None], table: bytes) -> bytes:
    """The texts one after the other, ready to be split at spaces, with `END` as an extra term after each."""
    return b" ".join(part for t in texts for part in (t or b"", END)).translate(table)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences in any bits of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def word_keys(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, start and end of each term of a text whose terms end at spaces."""
    found, at, up = [(np.zeros(0, dtype=np.uint64), *[np.zeros(0, dtype=np.int64)] * 2)], 0, np.zeros(0)
    while at < len(text):
        edge = len(text) if len(text) - at <= PIECE else text.rfind(b" ", at, at + PIECE)
        if edge < 0:
            edge = text.find(b" ", at + PIECE)
            edge = len(text) if edge < 0 else edge
        data = np.frombuffer(text, dtype=np.uint8, count=edge - at, offset=at)
        if len(up) < len(data):
            up, down = _powers(_STEP | 1, len(data)), _powers(pow(_STEP | 1, -1, 2**64), len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = data != 32
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        found.append((mixed((sums[last] - sums[first]) * down[first]), first + at, last + at))
        at = edge + 1
    keys, first, last = (np.concatenate(x) for x in zip(*found))
    return keys, first, last


END_KEY = word_keys(END)[0][0]


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the number of each key among them.

    Positions ride in the low bits of the keys, because sorting values is several
    times faster than sorting positions. Keys that differ in those bits alone are
    rare; then positions are sorted after all.
    """
    low = np.uint64(len(keys).bit_length())
    places = (np.uint64(1) << low) - np.uint64(1)
    order = (np.sort(keys & ~places | np.arange(len(keys), dtype=np.uint64)) & places).astype(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = np.argsort(keys)
        ordered = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(keys), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], number


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    ordered = np.sort(values)
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
    return ordered[starts], np.diff(np.r_[starts, len(ordered)])
