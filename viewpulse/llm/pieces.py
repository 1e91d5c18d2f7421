"""Token ids of many whole texts at once, from the ids of their pieces.

Byte-level tokenizers split a text into pieces (words with the blank before
them, numbers, marks, white space) before merging bytes.  The same pieces come
again and again, so each different one is encoded once and remembered.  Texts
are cut only where a piece surely ends; beside apostrophes and characters that
are neither ASCII nor Latin or Cyrillic letters some pieces stay together, which
gives the same ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces remembered by a Python worker; those with more characters are not kept.
REMEMBERED, LONGEST = 500_000, 64
#: Bytes of text that are encoded together.
TOGETHER = 1 << 21

_LETTER, _DIGIT, _MARK, _APOSTROPHE, _BLANK, _SPACE, _OTHER_START, _OTHER = range(8)


def _kinds() -> np.ndarray:
    kinds = np.full(256, _MARK, dtype=np.uint8)
    kinds[[b for b in range(128) if chr(b).isalpha()]] = _LETTER
    kinds[[b for b in range(128) if chr(b).isdigit()]] = _DIGIT
    kinds[ord("'")], kinds[ord(" ")], kinds[9:14] = _APOSTROPHE, _BLANK, _SPACE
    kinds[128:192], kinds[192:] = _OTHER, _OTHER_START
    kinds[[0xC2, 0xE1, 0xE2, 0xE3]] = _OTHER  # white space outside ASCII starts with these
    return kinds


def _kinds_of(data: np.ndarray) -> np.ndarray:
    """The kind of each byte; both bytes of a Latin or Cyrillic letter count as letters."""
    kinds = _KINDS[data]
    second = np.flatnonzero(_STARTS_LETTER[data]) + 1
    second = second[(data[second - 1] != 0xC3) | ((data[second] != 0x97) & (data[second] != 0xB7))]  # not the signs × and ÷
    kinds[second - 1] = kinds[second] = _LETTER
    return kinds


def _pairs(firsts: list[int], seconds: list[int]) -> np.ndarray:
    table = np.zeros((8, 8), dtype=bool)
    table[np.ix_(firsts, seconds)] = True
    return table


_KINDS = _kinds()
#: U+00C0 to U+027F and U+0400 to U+047F.
_STARTS_LETTER = np.isin(np.arange(256), [*range(0xC3, 0xCA), 0xD0, 0xD1])
#: Surely one piece.
is_word = re.compile(" ?(?:[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u027F\u0400-\u047F]+|[0-9]+)").fullmatch
_SEEN = [_LETTER, _DIGIT, _MARK, _APOSTROPHE, _OTHER_START]  # surely no white space
#: Two neighbours between which a piece ends; an apostrophe may belong to the letters after it.
_BETWEEN = (_pairs([_LETTER], [_DIGIT, _MARK, _APOSTROPHE]) | _pairs([_DIGIT], [_LETTER, _MARK, _APOSTROPHE])
            | _pairs([_MARK], [_LETTER, _DIGIT]) | _pairs([_LETTER, _DIGIT, _MARK, _APOSTROPHE], [_BLANK, _SPACE])
            | _pairs([_SPACE], _SEEN)).ravel()
#: Two neighbours before which a piece ends: the last white space before a word stands apart from the rest.
_BEFORE = _pairs([_BLANK, _SPACE], _SEEN).ravel()


def cut(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 bytes of texts that start at ``starts``, none of them empty."""
    kinds = _kinds_of(data)
    pairs = (kinds[:-1] << 3) | kinds[1:]
    opens = np.zeros(len(data), dtype=bool)
    opens[:-1] = _BEFORE[pairs]
    opens[starts[1:] - 1] = False  # what follows is another text
    opens[1:] |= _BETWEEN[pairs]
    opens[starts] = True
    return np.flatnonzero(opens)


class PieceEncoder:
    """Encodes texts with ``encode``, which gives the ids of many pieces, each
    as little-endian unsigned 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode, self.known = encode, {}

    def __call__(self, texts: pa.StringArray, end_id: int) -> pa.ListArray:
        """The ids of each text, closed by ``end_id``; a null text is empty."""
        offsets = _offsets(texts := texts.fill_null(""))
        first, size = int(offsets[0]), int(offsets[-1] - offsets[0])
        if not size:
            return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), np.full(len(texts), end_id, np.int32))
        offsets = offsets - first
        data = texts.buffers()[2].slice(first, size)
        starts = cut(np.frombuffer(data, dtype=np.uint8), offsets[:-1][np.diff(offsets) > 0])
        bounds = np.append(starts, size).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), data).dictionary_encode()
        ids = pa.array(self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(pieces.indices)
        ends = _offsets(ids)[np.searchsorted(bounds, offsets)] // 4
        values = np.insert(np.frombuffer(ids.buffers()[2], dtype="<i4", count=ends[-1]), ends[1:], end_id)
        return pa.ListArray.from_arrays((ends + np.arange(len(ends))).astype(np.int32), values)

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces."""
        known = self.known
        if len(known) > REMEMBERED:  # forget what was learnt first
            for piece in list(islice(known, REMEMBERED // 2)):
                del known[piece]
        found = list(map(known.get, pieces))
        new = [n for n, ids in enumerate(found) if ids is None]
        for n, ids in zip(new, self.encode([pieces[n] for n in new])):
            found[n] = ids
            if len(pieces[n]) <= LONGEST:
                known[pieces[n]] = ids
        return found


def _offsets(array: pa.Array) -> np.ndarray:
    return np.frombuffer(array.buffers()[1], dtype=np.int32)[array.offset:array.offset + len(array) + 1]


def groups_of_texts(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """A column in slices of bounded size, or of one text."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + TOGETHER, "right")))
        yield texts.slice(start, stop - start)
        start = stop
