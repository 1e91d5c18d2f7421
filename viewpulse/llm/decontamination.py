"""Finding benchmark passages in documents, with a few characters changed.

By the q-gram lemma an item of m characters that occurs with at most k edits
shares at least m - q + 1 - k*q of its q-grams with that place, all on diagonals
(text position minus item position) that differ by k at most.  Shared q-grams
are therefore counted in overlapping bands of diagonals; only regions that
reach the bound are aligned, and the alignment too stays within the band.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a gram; eight fit one machine word.
Q = 8
#: Upper bound of the item text that is held by a task at once.
BLOCK_BYTES = 4 << 20
#: Texts are searched together up to about this many bytes; a longer one alone.
SEARCH_BYTES = 1 << 20
#: Places that share a gram with an item are compared in slices of about this many.
HITS_TOGETHER = 1 << 20
_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: White space becomes a blank.
_PLAIN = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))


def plain(text: str | None) -> bytes:
    """The text without differences of case, in any script, or of white space."""
    return (text or "").casefold().encode().translate(_PLAIN)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * _MIX) >> np.uint64(64 - _BITS)


def _grams(data: bytes) -> np.ndarray:
    """The grams of ``data`` by position."""
    out = np.empty(max(len(data) - Q + 1, 0), dtype=np.uint64)
    for shift in range(min(Q, len(out))):
        part = out[shift::Q]
        part[:] = np.frombuffer(data, dtype="<u8", count=len(part), offset=shift)
    return out


def edit_distance_within(item: bytes, text: bytes, budget: int) -> int | None:
    """Fewest edits that turn ``item`` into some part of ``text``, or None if
    over ``budget``.  ``text`` starts ``2 * budget`` diagonals before the first
    possible one at most, which bounds the width of the table."""
    width = max(len(text) - len(item), 0) + 2 * budget + 1
    over = budget + 1
    pattern = np.frombuffer(item, dtype=np.uint8)
    padded = np.full(len(item) + width + 2 * budget + 2, -1, dtype=np.int16)
    padded[budget:budget + len(text)] = np.frombuffer(text, dtype=np.uint8)
    # Column c of row i stands for text position i + c - budget.
    steps = np.arange(width)
    ends = lambda i: (steps + i - budget >= 0) & (steps + i - budget <= len(text))
    row = np.where(ends(0), 0, over)
    for i in range(1, len(item) + 1):
        fresh = row + (padded[i - 1:i - 1 + width] != pattern[i - 1])
        fresh[:-1] = np.minimum(fresh[:-1], row[1:] + 1)
        fresh = np.where(ends(i), fresh, over)
        row = np.minimum(np.minimum.accumulate(fresh - steps) + steps, over)
        if row.min() > budget:
            return None
    return int(row.min())


def _single(grams: np.ndarray) -> np.ndarray:
    """Which grams occur once only and are no repeat of up to four bytes."""
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    single = counts[which] == 1
    for period in range(1, Q // 2 + 1):
        shifted = grams ^ (grams >> np.uint64(8 * period))
        single &= (shifted << np.uint64(8 * period)) != 0
    return single


class ItemIndex:
    """The q-grams of a block of benchmark items.

    Grams that repeat, within an item or in themselves as runs of blanks do,
    would meet every repeat in a text.  They are left out, which lowers the
    item's bound by as many.  Items that have too few others are looked for by the places where
    their grams lie close together, wherever in the item they come from.
    """

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.ids = [i for i, _ in items]
        self.texts = [plain(t).strip() for _, t in items]
        lengths = np.array([len(t) for t in self.texts], dtype=np.int64)
        # No more edits than leave one shared gram to look for.
        self.budget = np.minimum((lengths * edit_rate).astype(int), (lengths - Q) // Q).clip(0)
        grams = [_grams(t) for t in self.texts]
        single = [_single(g) for g in grams]
        self.least = np.array([np.count_nonzero(s) for s in single], dtype=np.int64) - self.budget * Q
        self.repetitive = [(i, np.unique(grams[i])) for i in np.flatnonzero(self.least < 1)]
        for i, _ in self.repetitive:
            single[i][:] = False
        values = np.concatenate([g[s] for g, s in zip(grams, single)])
        order = np.argsort(values, kind="stable")
        self.grams = values[order]
        self.item = np.repeat(np.arange(len(items)), [np.count_nonzero(s) for s in single])[order]
        self.position = np.concatenate([np.flatnonzero(s) for s in single])[order]
        self.known = np.zeros(1 << _BITS, dtype=bool)
        self.known[_slot(self.grams)] = True
        # In any stretch as long as the longest item a true region has this many hits.
        self.stretch = int(lengths.max() + self.budget.max())
        self.fewest = int(self.least[self.least > 0].min(initial=self.stretch))

    def search(self, data: bytes, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text number, item number, edits)`` for texts laid end to end."""
        best: dict[tuple[int, int], int] = {}
        grams = _grams(data)
        hit = self.known[_slot(grams)]
        if np.count_nonzero(hit) >= self.fewest:
            total = np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])
            at = np.flatnonzero(hit)
            reach = (total[np.minimum(at + self.stretch, len(hit))]
                     - total[np.maximum(at - self.stretch, 0)])
            at = at[reach >= self.fewest]
            for part in self._slices(grams, at):
                self._search_slice(data, ends, grams, part, best)
        for item, known in self.repetitive:
            self._search_repetitive(data, ends, grams, item, known, best)
        for (d, i), edits in best.items():
            yield d, self.ids[i], edits

    def _slices(self, grams: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
        """``at`` in parts with a bounded number of hits, each long enough into the next to hold whole regions."""
        hits = np.cumsum(np.searchsorted(self.grams, grams[at], "right") - np.searchsorted(self.grams, grams[at], "left"))
        start = 0
        while start < len(at):
            stop = max(int(np.searchsorted(hits, (hits[start - 1] if start else 0) + HITS_TOGETHER, "right")), start + 1)
            until = int(np.searchsorted(at, at[stop - 1] + self.stretch, "right"))
            yield at[start:until]
            start = stop if until < len(at) else len(at)

    def _search_slice(self, data: bytes, ends: np.ndarray, grams: np.ndarray, at: np.ndarray, best: dict[tuple[int, int], int]) -> None:
        first = np.searchsorted(self.grams, grams[at], "left")
        count = np.searchsorted(self.grams, grams[at], "right") - first
        place = np.repeat(at, count)
        found = np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        item, diagonal = self.item[found], place - self.position[found]
        doc = np.searchsorted(ends, place, "right")
        # Every k + 1 diagonals a band starts that is 2k + 2 wide: any k + 1 lie in one band.
        width = self.budget[item] + 1
        band = diagonal // width
        doc, item, place, band = (np.concatenate([x, y]) for x, y in ((doc, doc), (item, item), (place, place), (band, band - 1)))
        order = np.lexsort((place, band, item, doc))
        doc, item, place, band = doc[order], item[order], place[order], band[order]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (band[1:] != band[:-1])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(doc)))
        for s in starts[sizes >= self.least[item[starts]]]:
            key = (int(doc[s]), int(item[s]))
            if best.get(key) == 0:
                continue
            edits = self._align(data, ends, *key, int(band[s]))
            if edits is not None:
                best[key] = min(edits, best.get(key, edits))

    def _search_repetitive(self, data: bytes, ends: np.ndarray, grams: np.ndarray, item: int, known: np.ndarray,
                           best: dict[tuple[int, int], int]) -> None:
        text, budget = self.texts[item], int(self.budget[item])
        at = np.flatnonzero(np.isin(grams, known))
        least, longest = len(text) - Q + 1 - budget * Q, len(text) + budget
        if len(at) < least:
            return
        first, last = at[:len(at) - least + 1], at[least - 1:]
        close = last - first <= longest - Q
        low, high = last[close] + Q - longest, first[close] + longest
        # Places that overlap are searched as one.
        new = np.ones(len(low), dtype=bool)
        new[1:] = low[1:] > high[:-1]
        for a, b in zip(low[new], high[np.append(np.flatnonzero(new)[1:] - 1, len(high) - 1)] if len(high) else high):
            for doc in range(int(np.searchsorted(ends, max(a, 0), "right")), int(np.searchsorted(ends, b, "left")) + 1):
                if doc == len(ends) or best.get((doc, item)) == 0:
                    continue
                region = data[max(int(a), int(ends[doc - 1]) if doc else 0):min(int(b), int(ends[doc]))]
                edits = 0 if text in region else edit_distance_within(text, region, budget) if budget else None
                if edits is not None:
                    best[doc, int(item)] = min(edits, best.get((doc, int(item)), edits))

    def _align(self, data: bytes, ends: np.ndarray, doc: int, item: int, band: int) -> int | None:
        text, budget = self.texts[item], int(self.budget[item])
        start = int(ends[doc - 1]) if doc else 0
        low = max(band * (budget + 1) - budget, start)
        high = min((band + 2) * (budget + 1) + len(text) + budget, int(ends[doc]))
        region = data[low:high]
        return 0 if text in region else edit_distance_within(text, region, budget) if budget else None


class ShortItems:
    """Items too short for edits, found as they are between word ends."""

    def __init__(self, items: list[tuple[int, str]]):
        self.automaton = ahocorasick.Automaton()
        same: dict[str, list[int]] = {}
        for number, text in items:
            same.setdefault(plain(text).strip().decode("latin-1"), []).append(number)
        for text, numbers in same.items():
            self.automaton.add_word(text, (len(text), numbers))
        self.automaton.make_automaton()

    def search(self, data: bytes, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text number, item number, 0)``, once for each text and item."""
        found = set()
        for last, (size, numbers) in self.automaton.iter(data.decode("latin-1")):
            if not _in_word(data[last - size:last - size + 2]) and not _in_word(data[last:last + 2]):
                found.update((int(np.searchsorted(ends, last, "right")), n) for n in numbers)
        yield from ((d, n, 0) for d, n in found)


def _in_word(pair: bytes) -> bool:
    """Whether two bytes belong to one word; those of other scripts always may."""
    return len(pair) == 2 and all(b >= 128 or chr(b).isalnum() for b in pair)


def find_leaks(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str,
               edit_rate: float = 0.05, least_bytes: int = 32) -> DataFrame:
    """``(key, item_key, edits)``: each benchmark item found in each document.

    An item counts as found where at most ``edit_rate`` of its bytes are edited;
    case and the kind of white space never matter.  Items under ``least_bytes``
    would be met by chance with edits and count only where they stand unedited
    between word ends.  Null and blank items are left out.  Null and empty
    documents hold nothing; repeated documents are each reported.  Other
    columns are ignored.

    Items are searched for in blocks of bounded size, each against all rows.
    """
    items = items.where(F.col(item_text).rlike(r"\S")).select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(math.ceil(2 * size / BLOCK_BYTES), 1)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, number int, edits int"
    found = None
    for block in range(blocks):
        members = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        if members:
            numbers = items.sparkSession.createDataFrame(
                [(n, m.item) for n, m in enumerate(members)], f"number int, item {items.schema['item'].dataType.simpleString()}")
            hits = rows.mapInArrow(_searcher([m.text for m in members], edit_rate, max(least_bytes, 2 * Q)), schema)
            hits = hits.join(F.broadcast(numbers), "number").select("key", "item", "edits")
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        none = F.lit(None).cast(items.schema["item"].dataType)
        found = rows.select("key", none.alias("item"), F.lit(0).alias("edits")).limit(0)
    return found.select(F.col("key").alias(key), F.col("item").alias(item_key), "edits")


def _searcher(texts: list[str], edit_rate: float, least_bytes: int):
    numbered = [(number, text, len(plain(text).strip()) >= least_bytes) for number, text in enumerate(texts)]
    long_items = [(number, text) for number, text, is_long in numbered if is_long]
    short_items = [(number, text) for number, text, is_long in numbered if not is_long and plain(text).strip()]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [ItemIndex(long_items, edit_rate)] if long_items else []
        indexes += [ShortItems(short_items)] if short_items else []
        for batch in batches:
            keys, numbers, edits = [], [], []
            for first, texts in _pieces(batch.column(1)):
                # A gap of zeros after each text keeps grams from crossing into the next.
                data = (b"\0" * Q).join(texts)
                ends = np.cumsum([len(t) + Q for t in texts])
                for d, i, e in chain.from_iterable(index.search(data, ends) for index in indexes):
                    keys.append(first + d)
                    numbers.append(i)
                    edits.append(e)
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(keys)), pa.array(numbers, pa.int32()), pa.array(edits, pa.int32())],
                    names=["key", "number", "edits"])

    return search


def _pieces(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    first, held, size = 0, [], 0
    for n, text in enumerate(texts):
        held.append(plain(text.as_py()))
        size += len(held[-1])
        if size >= SEARCH_BYTES:
            yield first, held
            first, held, size = n + 1, [], 0
    if held:
        yield first, held


def drop_leaks(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str,
               edit_rate: float = 0.05) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a
    null key are kept only if no text under a null key holds one."""
    leaks = find_leaks(docs, key, text, items, item_key, item_text, edit_rate)
    keys = leaks.select(F.col(key).alias("_leaked")).distinct()
    return docs.join(keys, docs[key].eqNullSafe(keys["_leaked"]), "left_anti")
