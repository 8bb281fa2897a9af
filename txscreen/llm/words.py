"""64-bit hashes of the words of a text, computed with numpy for a whole text at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
BYTE_VALUES[0] = 0  # 0 stands for a separator

SHINGLE_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse for the byte positions 0 to n - 1."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 17)
        for i, factor in enumerate((BASE, INVERSE)):
            column = np.full(size, factor, np.uint64)
            column[0] = 1
            _powers[i] = np.multiply.accumulate(column)
    return _powers[0][:n], _powers[1][:n]


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """Maps each byte to itself, A-Z to lower case, and separators to 0."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but the space and the controls from tab to carriage return.
BLANKS = byte_table(b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
PUNCTUATION = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: bytes, table: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in order, and the byte at which each begins.

    A NUL byte in the text counts as an ordinary character of its word.
    """
    raw = np.frombuffer(text, np.uint8)
    codes = table[raw]
    inside = codes != 0
    if table[1] and 0 in text:
        inside |= raw == 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64), starts
    values = BYTE_VALUES[codes]
    if table[1] and 0 in text:
        values[raw == 0] = np.uint64(0xD6E8FEB86659FD93)
    powers, inverses = _powers_up_to(len(raw))
    return mix(np.add.reduceat(values * powers, starts) * inverses[starts]), starts


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole sequence where it is shorter."""
    if not len(words):
        return words
    width = min(width, len(words))
    last = len(words) - width + 1
    total = np.full(last, width, np.uint64)
    for k in range(width):
        total += words[k:last + k] * SHINGLE_FACTORS[k % len(SHINGLE_FACTORS)]
    return distinct(mix(total))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted values, each once."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
