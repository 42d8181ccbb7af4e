"""Words and five-word shingles of a text, as bytes and 64-bit hashes.

A word is a run of ASCII letters and digits and non-ASCII characters, with
A-Z lower-cased; everything else separates words.  Texts are handled as
UTF-8 bytes: one table lookup lower-cases and blanks separators in a single
pass, and splitting at blanks gives the words.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_TABLE = bytes(
    b + 32 if 0x41 <= b <= 0x5A                                     # A-Z -> a-z
    else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80   # word characters
    else 0x20
    for b in range(256))

LONG_WORD = 64  # bytes; longer words are hashed one by one

# Masks for the first 0 to 8 bytes of a little-endian number.  No word holds a zero byte, so words differ if the rest is 0.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)

# One odd 64-bit weight per position of a shingle, so that word order counts.
_POSITION = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                      0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, in order; no words for null."""
    return text.translate(_TABLE).split() if text else []


def word_hashes(text: bytes | None) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, in order."""
    return hashes_and_stems([text])[1]


def hashes_and_stems(texts: list[bytes | None], *stems: int) -> tuple[np.ndarray, ...]:
    """The words of some UTF-8 texts, in order: the number of their text and their 64-bit hash.

    ``stems`` are numbers up to 8; for each follow the hashes of the words' first bytes, as many as it says.

    All words are hashed at once, eight bytes at a time: a text's first-seen words
    cost no more than others, and nothing is remembered between texts.
    """
    ends = np.cumsum([len(text or b"") + 1 for text in texts])
    text = b" " + b" ".join([text or b"" for text in texts]).translate(_TABLE) + b" " * 8
    inside = np.frombuffer(text, dtype=np.uint8) != 0x20
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, size = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(text) - 7, dtype="<u8", buffer=text, strides=(1,))  # the bytes from every place on
    begin = eight[start] & _FIRST[np.minimum(size, 8)]
    found = _mixed(begin)
    result = np.searchsorted(ends, start), found, *[_mixed(begin & _FIRST[n]) for n in stems]
    for done in range(8, LONG_WORD, 8):
        more = np.flatnonzero(size > done)
        if not len(more):
            return result
        found[more] = _mixed(found[more] ^ (eight[start[more] + done] & _FIRST[np.minimum(size[more] - done, 8)]))
    for i in np.flatnonzero(size > LONG_WORD):
        found[i] = xxhash.xxh64_intdigest(text[start[i]:start[i] + size[i]])
    return result


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def shingles(word_hashes: np.ndarray) -> np.ndarray:
    """Distinct shingle hashes, ascending.

    A text with fewer than five words is one shingle of all its words; a
    text without words has none.
    """
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    span = min(SHINGLE_WORDS, n)
    total = word_hashes[:n - span + 1] * _POSITION[0]
    for k in range(1, span):
        total += word_hashes[k:n - span + 1 + k] * _POSITION[k]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    total ^= total >> np.uint64(32)
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]
