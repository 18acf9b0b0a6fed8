"""Cutting texts into the pre-tokens of a byte-level BPE, a whole batch at a time.

The cuts equal the matches of this pattern, tried from left to right:
's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

from functools import cache

import numpy as np
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)


@cache
def _kinds() -> np.ndarray:
    """Kind of each code point."""
    kinds = np.zeros(0x110000, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, everything):
            kinds[ord(m[0][0]) : ord(m[0][-1]) + 1] = kind
    return kinds


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """Kind of the character that each byte belongs to."""
    table = _kinds()
    kind = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    first = data[lead].astype(np.int64)
    length = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0xFF >> (length + 1))
    for k in (1, 2, 3):
        more = length > k
        code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
    for k in range(4):
        more = length > k
        kind[lead[more] + k] = table[code[more]]
    return kind


def cuts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Starts of the pre-tokens in UTF-8 bytes; each ends where the next one or the next row starts."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    kind = _byte_kinds(data)
    opens = np.zeros(n + 1, bool)
    opens[rows] = True
    change = np.ones(n + 1, bool)
    change[1:n] = kind[1:] != kind[:-1]
    run = np.flatnonzero(change | opens)[:-1]
    after = np.append(run[1:], n)
    spaced = (run > 0) & ~opens[run] & (data[run - 1] == 32)  # the pre-token begins with that space
    white = kind[run] == SPACE
    start = np.zeros(n + 1, bool)
    start[run[white | ~spaced]] = True
    # The last white-space character before other text is cut off from those before it.
    last = after[white & ~opens[after]] - 1
    while (inner := (data[last] & 0xC0) == 0x80).any():
        last = last - inner
    start[last] = True
    # Contractions, where no space precedes the apostrophe.
    mark = run[(data[run] == 39) & ~spaced & (after == run + 1) & ~opens[after]]
    padded = np.append(data, [0, 0, 0])
    one, two = padded[mark + 1], padded[mark + 2]
    within = ~opens[np.minimum(mark + 2, n)]
    pair = within & (((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108))
    size = np.where(np.isin(one, [115, 116, 109, 100]), 1, np.where(pair, 2, 0))
    mark, size = mark[size > 0], size[size > 0]
    start[mark + 1] = False
    rest = mark + 1 + size
    start[rest[~opens[rest] & (np.append(kind, OTHER)[rest] == LETTER)]] = True
    return np.flatnonzero(start[:n])
