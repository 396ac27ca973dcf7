"""Periodic runs of words: stretches where a phrase follows itself several times.

A run that starts at word i and has period q is a pair of places, i and i + q, whose texts are the
same up to the run's end: the words before the two places differ, and so do the words after the
common text. Such maximal pairs lie in the tree of common-prefix intervals of the sorted suffixes:
the two places come from different children of the interval of their common length. The tree is
walked bottom-up. Every interval holds its places with the words to their left, the smaller child is
looked up in the larger one, and only pairs at a distance that the repetitions allow are formed.
What is found is a whole run; nothing is extended.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyloom.llm.batches import computed

#: A run repeats its period this often at least, and has this many words at least.
REPETITIONS = 4
SHORTEST = 6
#: Hence the two places of a pair share this many words at least.
COMMON = SHORTEST - 1
#: Texts are sorted together up to about this many words; a longer text is sorted alone.
WORDS_AT_ONCE = 200_000
BUCKET_BITS = 9
FIELDS = ("start", "length", "period")
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in FIELDS]))


def numbered(words: list[bytes]) -> np.ndarray:
    """The words as numbers from 0, equal for equal words."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted keys: where its group of equal keys starts, and whether that group has
    several members."""
    new = np.r_[True, keys[1:] != keys[:-1]]
    firsts = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    return firsts[group], (np.diff(np.r_[firsts, len(keys)]) > 1)[group]


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that may share COMMON words with another one, sorted by the text from there on, and how
    many words each shares with the next one (the last: 0). The last word must be unique.

    Ranks by the first 1, 2, 4, ... words are refined until all are unique. A place that is unique
    already keeps its rank and is not sorted again.
    """
    order = np.argsort(words, kind="stable")
    first, several = grouped(words[order])
    rank = np.empty(len(words), np.int32)
    rank[order] = first
    levels, length = [rank], 1
    places = active = np.sort(order[several])
    while len(active):
        keys = rank[active].astype(np.int64) << 32 | rank[active + length]
        order = np.argsort(keys, kind="stable")
        keys, active = keys[order], active[order]
        first, several = grouped(keys)
        rank = rank.copy()
        rank[active] += (first - grouped(keys >> 32)[0]).astype(np.int32)
        levels.append(rank)
        active, length = np.sort(active[several]), 2 * length
        if length <= COMMON:
            places = active
    places = places[np.argsort(rank[places])]
    a, b = places[:-1].copy(), places[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][a] == levels[level][b]
        a[same] += 1 << level
        b[same] += 1 << level
    return places, np.r_[a - places[:-1], np.zeros(min(1, len(places)), np.int64)]


class Places:
    """Places in text order, in buckets of neighbours, so that adding one moves few others."""

    def __init__(self, place: int):
        self.buckets = {place >> BUCKET_BITS: [place]}
        self.size = 1

    def __iter__(self) -> Iterator[int]:
        for bucket in self.buckets.values():
            yield from bucket

    def add(self, place: int) -> None:
        insort(self.buckets.setdefault(place >> BUCKET_BITS, []), place)
        self.size += 1

    def first(self, low: int, high: int) -> int | None:
        """The first place from `low` to before `high`."""
        for number in range(low >> BUCKET_BITS, ((high - 1) >> BUCKET_BITS) + 1):
            bucket = self.buckets.get(number)
            if bucket and bucket[-1] >= low:
                found = bucket[bisect_left(bucket, low)]
                return found if found < high else None
        return None


def maximal_pairs(places: list[int], common: list[int], left: dict[int, int]) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run, from suffixes as `sorted_suffixes` gives them and the
    word before each of them. A run of many repetitions is also found with multiples of its period.

    Places of one interval that lie within reach of each other are whole periods apart, and the words
    before them are the same, except before the first. So a place has at most one partner on each
    side: the first place within reach before it, and the next one after it.
    """
    found: list[tuple[int, int, int]] = []

    def joined(length: int, one: Places, other: Places) -> Places:
        """Both children of an interval as one, after the pairs between them are found."""
        small, large = (one, other) if one.size < other.size else (other, one)
        reach = length // (REPETITIONS - 1)
        for place in small:
            before = large.first(place - reach, place)
            if before is not None and left[before] != left[place]:
                found.append((before, place - before, length + place - before))
            after = large.first(place + 1, place + reach + 1)
            if after is not None and left[after] != left[place]:
                found.append((place, after - place, length + after - place))
        for place in small:
            large.add(place)
        return large

    intervals: list[tuple[int, Places]] = []  # those still open, by growing common length
    for place, shared in zip(places, common):
        done = Places(place)
        while intervals and intervals[-1][0] >= shared:
            length, earlier = intervals.pop()
            done = joined(length, earlier, done)
            if length == shared:
                break
        if shared >= COMMON:
            intervals.append((shared, done))
    return found


def runs_of(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """For each text, as numbers of its words, its runs (start, length, period) by start and period."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = ends - [len(t) + 1 for t in texts]
    # Numbers of different texts differ, and so do the ends of texts: nothing is common to two texts.
    sizes = [int(t.max()) + 2 if len(t) else 1 for t in texts]
    offsets = np.cumsum([0, *sizes])
    words = np.concatenate([np.r_[t, size - 1] + offset for t, size, offset in zip(texts, sizes, offsets)])
    places, common = sorted_suffixes(words)
    found: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    if len(places):
        left = dict(zip(places.tolist(), np.where(places > 0, words[places - 1], -1).tolist()))
        text_of = np.searchsorted(ends, places, side="right")
        text_of = dict(zip(places.tolist(), text_of.tolist()))
        for start, period, length in maximal_pairs(places.tolist(), common.tolist(), left):
            text = text_of[start]
            key = start - int(starts[text]), length
            found[text][key] = min(period, found[text].get(key, period))
    in_order = [sorted((start, period, length) for (start, length), period in runs.items()) for runs in found]
    return [[(start, length, period) for start, period, length in runs] for runs in in_order]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words outside runs and of each run's first period, joined by one space."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def in_groups(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for words in texts:
        if group and size + len(words) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, runs, collapsed.

    A run is a stretch of words with smallest period q (words q apart are equal) that no neighbour
    extends, of at least REPETITIONS * q and SHORTEST words. `runs` has start (word number from 0),
    length and period of each, ordered by start and period. `collapsed` is the text with only the
    first period of every run, its words joined by one space; where runs overlap, a word goes if any
    of them repeats it. Words are what ASCII white space separates, and are compared exactly. A null
    or empty text has no run and collapses to an empty one. Repeated rows are judged one by one, and
    other columns are ignored.
    """

    def prepare():
        def judge(texts: list[str | None]) -> tuple:
            runs, short = [], []
            for group in in_groups([(t or "").encode().split() for t in texts]):
                found = runs_of([numbered(words) for words in group])
                runs += found
                short += map(collapsed, group, found)
            return pa.array([[dict(zip(FIELDS, run)) for run in of_one] for of_one in runs], RUNS), short

        return judge

    fields = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return computed(docs, "text", ["doc_id"], fields, prepare)
