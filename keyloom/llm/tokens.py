"""Counts the tokens of a byte-level BPE vocabulary with a finite-state transducer.

The vocabulary is compiled into a deterministic machine that reads bytes and emits, on every
transition, by how much the token count changes. Its states are built when first reached: a state
is the longest suffix read that can still grow into a token, with the last token and the relative
token count at each place of that suffix. This is all that the next byte's tokens depend on,
because in BPE a tokenization's prefix is the tokenization of that prefix's text, and a sequence
of tokens is a tokenization exactly if each two neighbours are one.

Texts are read in chunks. Each chunk yields its effect on the machine, whatever state it is
entered in, and the effects are composed in a prefix scan.
"""

from __future__ import annotations

import gc
import json
import os
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame

from keyloom.llm.batches import computed

CHUNK_CHARS = 1 << 16
#: Words whose counts, and states of the machine, that a Python worker keeps at most.
CACHED_WORDS = 800_000
CACHED_STATES = 300_000
#: The split of byte-level BPE: no token crosses the border of two pieces.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A place between a visible character and ASCII white space is always a border of two pieces.
WORD = regex.compile(r"\s*\S+(?:[^\S \t\n\r]\s*\S+)*|\s+")
BORDER = regex.compile(r"(?<=\S)(?=[ \t\n\r])")


class Vocabulary(NamedTuple):
    """Merge ranks of byte pairs, and special strings that are one token each."""

    ranks: dict[tuple[bytes, bytes], int]
    special: tuple[str, ...]


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: Latin-1's visible
    characters stand for themselves, the other bytes for the characters from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a tokenizer file (JSON) whose model is byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    if content["model"]["type"] != "BPE" or (content["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    symbols = byte_symbols()
    ranks = {}
    for rank, pair in enumerate(content["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[bytes(symbols[c] for c in left), bytes(symbols[c] for c in right)] = rank
    return Vocabulary(ranks, tuple(t["content"] for t in content["added_tokens"]))


class State:
    """A state of the machine, with the transitions that have been built."""

    __slots__ = ("suffix", "last", "next")

    def __init__(self, suffix: bytes, last: tuple[tuple[bytes, int], ...]):
        self.suffix = suffix
        #: For each place in the suffix, its start first: the last token that ends there, and the
        #: token count there less the count at the suffix's end.
        self.last = last
        self.next: dict[int, tuple[State, int]] = {}


class CountingTransducer:
    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks
        #: For each token the rank of the merge that makes it, and the merged halves.
        self.made = {bytes([b]): (-1, b"", b"") for b in range(256)}
        for (left, right), rank in self.ranks.items():
            self.made.setdefault(left + right, (rank, left, right))
        self.prefixes = {t[:i] for t in self.made for i in range(1, len(t) + 1)}
        self.whole: dict[bytes, bool] = {}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.start = State(b"", ((b"", 0),))
        self.states = {(b"", self.start.last): self.start}

    def merged(self, text: bytes) -> list[bytes]:
        """The tokens of a short text, by merging the pair of the lowest rank again and again."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def is_token(self, text: bytes) -> bool:
        """Whether the text is a token, and merging its bytes makes that token."""
        if text not in self.made:
            return False
        if text not in self.whole:
            self.whole[text] = self.merged(text) == [text]
        return self.whole[text]

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens are the tokenization of their joined text."""
        if not left:
            return True
        if (left, right) not in self.neighbours:
            self.neighbours[left, right] = self.border_holds(left, right)
        return self.neighbours[left, right]

    def border_holds(self, left: bytes, right: bytes) -> bool:
        """Undoes the merges next to the border, the latest first. The border falls if the parts
        beside it at some time would merge before the next of those merges; of equal merges the
        left one comes first."""
        next_merge = len(self.ranks)
        while self.ranks.get((left, right), len(self.ranks)) >= next_merge:
            (rank_left, _, end), (rank_right, begin, _) = self.made[left], self.made[right]
            if rank_left == rank_right == -1:
                return True
            if rank_left > rank_right:
                left, next_merge = end, rank_left
            else:
                right, next_merge = begin, rank_right + 1
        return False

    def step(self, state: State, byte: int) -> tuple[State, int]:
        """Builds the transition from the state on the byte: the next state and the change in the
        token count."""
        text = state.suffix + bytes([byte])
        for start in range(len(text)):
            before, count = state.last[start]
            token = text[start:]
            if self.is_token(token) and self.may_follow(before, token):
                break
        change = count + 1
        places = [(last, n - change) for last, n in state.last] + [(token, 0)]
        keep = next((i for i in range(len(text)) if text[i:] in self.prefixes), len(text))
        key = (text[keep:], tuple(places[keep:]))
        if key not in self.states:
            self.states[key] = State(*key)
        state.next[byte] = (self.states[key], change)
        return state.next[byte]

    def count(self, piece: bytes) -> int:
        """Runs the machine over one piece."""
        state, total = self.start, 0
        for byte in piece:
            state, change = state.next.get(byte) or self.step(state, byte)
            total += change
        return total


class Effect(NamedTuple):
    """What a chunk does to the token count: `tokens` between its first and last border, plus the
    text outside them, which counts together with the neighbouring chunks. Without a border the
    whole chunk is `head` and `tail` is None."""

    head: str
    tokens: int
    tail: str | None


class TokenCounter(dict):
    """Token counts of texts; as a dictionary it holds the counts of words."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.machine = CountingTransducer(vocabulary)
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special))) if vocabulary.special else None

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(self.machine.states) >= CACHED_STATES:
            self.machine.reset()
        self[word] = n = sum(self.machine.count(piece.encode()) for piece in PIECE.findall(word))
        return n

    def between_borders(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self[word] for part in parts for word in WORD.findall(part))

    def effect(self, chunk: str) -> Effect:
        first = BORDER.search(chunk)
        if not first:
            return Effect(chunk, 0, None)
        last = max(chunk.rfind(c) for c in " \t\n\r")
        while not BORDER.match(chunk, last):
            last -= 1
        return Effect(chunk[: first.start()], self.between_borders(chunk[first.start() : last]), chunk[last:])

    def compose(self, left: Effect, right: Effect) -> Effect:
        """The effect of two neighbouring chunks. It is associative, so chunks may be composed in
        any grouping. The place where they meet may itself be a border, which is then inside."""
        if left.tail is None:
            return Effect(left.head + right.head, right.tokens, right.tail)
        if right.tail is None:
            return Effect(left.head, left.tokens, left.tail + right.head)
        return Effect(left.head, left.tokens + self.between_borders(left.tail + right.head) + right.tokens, right.tail)

    def count(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return self.between_borders(text)
        effects = (self.effect(text[i : i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS))
        *_, whole = accumulate(effects, self.compose)
        return self.between_borders(whole.head) + whole.tokens + self.between_borders(whole.tail or "")


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    `tokenizer` is the path of a byte-level BPE tokenizer file, by default byte_bpe_50k.json in
    the folder TOKENIZER_DIR. Counts equal the tokenizers library's, without added begin or end
    tokens; a special string inside a text is one token. A null text counts as empty and has no
    tokens. Repeated rows are counted one by one; other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": tuple(vocabulary)})

    def prepare():
        kept = shared.value  # a Python worker keeps it for its later tasks
        if "counter" not in kept:
            kept["counter"] = TokenCounter(Vocabulary(*kept["vocabulary"]))
        gc.set_threshold(1_000_000)  # the machine's many small objects stay; tracing them is slow

        def count(texts: list[str | None]) -> tuple:
            tokens = np.array([kept["counter"].count(t or "") for t in texts], np.int64)
            return np.array([len((t or "").encode()) for t in texts], np.int64), tokens, tokens > limit

        return count

    return computed(docs, "text", ["doc_id"], "n_bytes long, n_tokens long, over_limit boolean", prepare)
