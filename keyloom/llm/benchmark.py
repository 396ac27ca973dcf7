"""Finds benchmark questions in documents, also when their numbers, names or units were changed.

Both sides are turned into templates: numbers, names and units become placeholders of their type.
Windows of template words are joined by hash; a window is as long as it takes to say enough. Where
five words say too little as a template, they are joined with their values too, and so are items
of up to five words as a whole. Where an item and a document share a window, their words are
compared: a changed value must be changed in the same way wherever the item repeats it.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import computed
from keyloom.llm.shingles import FACTOR, mixed, sequence_hashes
from keyloom.llm.storage import stored

WINDOW = 5
SIMILARITY = 0.8
#: So many matching words of one item are a leak however long the item is.
LONG_MATCH = 13
#: Templates with fewer plain words say too little: lists of numbers share them.
PLAIN_WORDS = 3
#: Words whose types and hashes a task keeps, about 100 MB.
CACHED_WORDS = 500_000
#: Windows of documents are looked up by so many bits before they are joined.
LOOKUP_BITS = 19
SHIFT = np.uint64(64 - LOOKUP_BITS)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))

#: Units of measure and currencies, as words.
UNITS = frozenset(
    "% $ € £ cent cents dollar dollars euro euros pound pounds mm cm km metre metres meter meters kilometre kilometres kilometer kilometers "
    "mile miles inch inches foot feet yard yards mg kg gram grams kilogram kilograms ounce ounces tonne tonnes ton tons ml litre litres liter liters "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years percent degrees mph kmh".split()
)
CORE = re.compile(r"[^\W_](?:.*[^\W_])?|[%$€£]", re.S)
PLAIN, NUMBER, NAME, UNIT = range(4)


class Templates(dict):
    """For raw words (bytes) their row in `rows`: hash and type inside a sentence, hash and type
    at its start, whether the word ends a sentence, and the hash of its value. Words without
    letters or digits have none (-1)."""

    def __init__(self) -> None:
        super().__init__()
        self.rows = np.zeros((1024, 6), np.uint64)
        self.used = 0

    def __missing__(self, raw: bytes) -> int:
        word = core = raw.decode()
        if not word.isalnum():
            found = CORE.search(word)
            if not found:
                self[raw] = -1
                return -1
            core = found[0]
        lower = core.lower()
        if core[0].isdigit():
            inside = start = NUMBER
        elif lower in UNITS:
            inside = start = UNIT
        else:
            inside, start = NAME if core[0] != lower[0] else PLAIN, PLAIN
        value = int.from_bytes(blake2b(lower.encode(), digest_size=8).digest(), "little")
        if self.used == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[self.used] = (inside or value, inside, start or value, start, word[-1] in ".!?:", value)
        self[raw] = self.used
        self.used += 1
        return self[raw]

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """The text's template words as hashes, their types, hashes of their values, and the raw words."""
        if len(self) >= CACHED_WORDS:
            self.__init__()
            self.clear()
        words = text.encode().split()
        places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if (places < 0).any():
            words = [w for w, p in zip(words, places) if p >= 0]
            places = places[places >= 0]
        rows = self.rows[places]
        starts = np.ones(len(rows), bool)
        starts[1:] = rows[:-1, 4] == 1
        return np.where(starts, rows[:, 2], rows[:, 0]), np.where(starts, rows[:, 3], rows[:, 1]), rows[:, 5], words


def template_windows(words: np.ndarray, types: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the template windows. From each place a window reaches as far as it
    takes to hold five words, three of them plain; near the end of a text there is none."""
    plain = np.flatnonzero(types == PLAIN)
    if len(words) < WINDOW or len(plain) < PLAIN_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places = np.arange(min(len(words) - WINDOW, plain[-PLAIN_WORDS]) + 1)
    ends = np.maximum(places + WINDOW, plain[np.searchsorted(plain, places) + PLAIN_WORDS - 1] + 1)
    # Sums of words times powers of an odd factor; its inverse moves each window to power 0.
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words) - 1, FACTOR)]))
    inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(places) - 1, INVERSE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers)])
    return places, mixed((sums[ends] - sums[places]) * inverse)


def value_windows(values: np.ndarray, types: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows of five words that say too little as a template."""
    plain = np.concatenate([[0], np.cumsum(types == PLAIN)])
    places = np.flatnonzero(plain[WINDOW:] - plain[:-WINDOW] < PLAIN_WORDS)
    return places, sequence_hashes(values, WINDOW)[places]


def windows(texts: DataFrame, key: str, sizes: list[int] | None = None, lookup: np.ndarray | None = None) -> DataFrame:
    """key, words, place, window: the hashes of every text's windows and its number of words.

    Without `sizes` a text of up to five words is a window as a whole. With them, all so many
    neighbouring words are, where they first stand in a text. Only windows whose first bits
    `lookup` holds are returned.
    """

    def prepare():
        templates = Templates()

        def hashed(text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
            words, types, values, _ = templates.of(text or "")
            found = [template_windows(words, types), value_windows(values, types)]
            for size in [len(words)] * (0 < len(words) <= WINDOW) if sizes is None else sizes:
                hashes = sequence_hashes(values, size)
                places = np.arange(len(hashes)) if lookup is None else np.flatnonzero(lookup[hashes >> SHIFT])
                hashes, first = np.unique(hashes[places], return_index=True)
                found.append((places[first], hashes))
            places, hashes = (np.concatenate(parts) for parts in zip(*found))
            if lookup is not None:
                known = lookup[hashes >> SHIFT]
                places, hashes = places[known], hashes[known]
            return len(words), places, hashes.view(np.int64)

        return lambda found: [list(values) for values in zip(*map(hashed, found))]

    return (
        computed(texts, "text", [key], "words long, places array<long>, windows array<long>", prepare)
        .select(key, "words", F.inline(F.arrays_zip("places", "windows")).alias("place", "window"))
    )


def matching_words(document: str, item: str, shifts: list[int], templates: Templates) -> tuple[int, int, int]:
    """How many words of the item the document has in runs of a window at least, how many it has
    in all, and how many words the item has.

    Each shift aligns the two: the item's words stand so many places further on in the document.
    A word more or less in the middle splits an item into alignments. Their runs add up, each word
    once; to them come the single words of that alignment which adds most.
    """
    theirs, own = templates.of(document), templates.of(item)
    same = np.array([matches(theirs, own, shift) for shift in shifts])
    in_runs = np.zeros(len(own[0]), bool)
    for row in same:
        edges = np.flatnonzero(np.diff(np.concatenate([[0], row.astype(np.int8), [0]])))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= WINDOW:
                in_runs[start:end] = True
    return int(in_runs.sum()), int((same | in_runs).sum(axis=1).max()), len(in_runs)


def matches(theirs: tuple, own: tuple, shift: int) -> np.ndarray:
    """Which words of an item stand in a document `shift` places further on.

    Words match by value or as templates. Placeholders do so only if each value of the item stands
    for one value of the document throughout and the other way round; the commonest pairing of a
    value counts.
    """
    (document, _, their_values, raw), (words, types, values, own_raw) = theirs, own
    first, last = max(0, -shift), min(len(words), len(document) - shift)
    same = np.zeros(len(words), bool)
    if last > first:
        there = slice(first + shift, last + shift)
        same[first:last] = (words[first:last] == document[there]) | (values[first:last] == their_values[there])
    bare = lambda w: w.strip(b".,;:!?()\"'").lower()
    pairs = {i: (bare(own_raw[i]), bare(raw[i + shift])) for i in np.flatnonzero(same & (types != PLAIN))}
    forth: dict[bytes, bytes] = {}
    back: dict[bytes, bytes] = {}
    for (ours, other), _ in Counter(pairs.values()).most_common():
        if ours not in forth and other not in back:
            forth[ours], back[other] = other, ours
    for i, (ours, other) in pairs.items():
        same[i] = forth.get(ours) == other
    return same


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents (doc_id, text) that hold benchmark items (item_id, text), a row for each:
    doc_id, item_ids, similarity (the largest share of an item's words that the document has).

    An item counts as held if that share is at least 0.8, or if 13 of its words match in runs of
    five or more. Either way the document must have one window of the item: five words in a row,
    or more if fewer than three of them are plain, whose numbers, names and units may be changed;
    or five words with their values. Items of up to five words are found word for word at least.
    Items without a letter or digit are never found. Null texts count as empty. Rows that repeat
    an id are one document or item; rows without an id are left out. Other columns are ignored.
    """
    item_windows = stored(windows(items.filter("item_id is not null"), "item_id").withColumnRenamed("place", "at"))
    sizes = [r["words"] for r in item_windows.filter(F.col("words") <= WINDOW).select("words").distinct().collect()]
    lookup = np.zeros(1 << LOOKUP_BITS, bool)
    first_bits = item_windows.select(F.shiftrightunsigned("window", 64 - LOOKUP_BITS).alias("bits")).distinct()
    lookup[first_bits.toArrow()["bits"].to_numpy()] = True
    shared = windows(docs.filter("doc_id is not null"), "doc_id", sizes, lookup).join(item_windows.drop("words"), "window")
    aligned = stored(shared.groupBy("doc_id", "item_id").agg(F.collect_set(F.col("place") - F.col("at")).alias("shifts")))

    def prepare():
        templates = Templates()

        def compare(pairs: list[dict]) -> np.ndarray:
            return np.array([matching_words(p["text"] or "", p["item"] or "", p["shifts"], templates) for p in pairs], np.int64).T

        return compare

    item_texts = items.select("item_id", F.col("text").alias("item"))
    texts = docs.select("doc_id", "text").join(aligned, "doc_id").join(item_texts, "item_id")
    pairs = texts.withColumn("pair", F.struct("text", "item", "shifts"))
    compared = computed(pairs, "pair", ["doc_id", "item_id"], "in_runs long, matched long, words long", prepare)
    return (
        compared.withColumn("share", F.col("matched") / F.greatest("words", F.lit(1)))
        .filter((F.col("share") >= SIMILARITY) | (F.col("in_runs") >= LONG_MATCH))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("share").alias("similarity"))
    )
