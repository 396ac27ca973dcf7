"""Language identification with a convolutional network over bytes.

The network reads windows of a fixed number of bytes. Filters of several widths slide over a
window, each keeps its largest response, and a softmax over these responses gives the language.
It is trained here, in numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.batches import computed

WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
#: Labelled texts of each language that are collected for training, one window of each.
TRAINING_TEXTS = 1500
EPOCHS = 6
BATCH = 64
#: Windows that are classified at once; their responses stay in the processor's cache.
SLAB = 32

LETTER = regex.compile(r"\p{L}")


def byte_symbols() -> np.ndarray:
    """Maps bytes to the symbols the filters read: letters without case, the bytes of other
    scripts one by one, and all else as one symbol, 0."""
    symbols = np.zeros(256, np.int32)
    for i in range(26):
        symbols[ord("a") + i] = symbols[ord("A") + i] = i + 1
    symbols[128:] = np.arange(27, 27 + 128)
    return symbols


SYMBOLS = byte_symbols()
N_SYMBOLS = int(SYMBOLS.max()) + 1


def windows(text: str) -> np.ndarray:
    """The whole text as rows of WINDOW symbols, the last one filled up with 0. Each row holds
    the next row's first symbols too, so that filters also see what crosses a border."""
    data = SYMBOLS[np.frombuffer(text.encode(), np.uint8)]
    n = max(1, -(-len(data) // WINDOW))
    padded = np.zeros(n * WINDOW + max(WIDTHS) - 1, np.int32)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + max(WIDTHS) - 1)[::WINDOW]


class ByteNetwork:
    def __init__(self, labels: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [rng.normal(0, 0.3, (w, N_SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)
        self.pairs: list[tuple[np.ndarray, np.ndarray | None]] = []

    def compile(self) -> ByteNetwork:
        """Adds up each filter's weights for every two neighbouring symbols, so that a response
        takes half as many look-ups."""
        self.pairs = []
        for f in self.filters:
            first = (f[0][:, None] + f[1][None]).reshape(-1, FILTERS)
            second = None if len(f) == 2 else f[2] if len(f) == 3 else (f[2][:, None] + f[3][None]).reshape(-1, FILTERS)
            self.pairs.append((first, second))
        return self

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """The largest response of every filter in every window, after compile()."""
        two = rows[:, :-1] * N_SYMBOLS + rows[:, 1:]
        out = np.empty((len(rows), len(WIDTHS) * FILTERS), np.float32)
        for at in range(0, len(rows), SLAB):
            part, pair = rows[at : at + SLAB], two[at : at + SLAB]
            for k, (width, (first, second)) in enumerate(zip(WIDTHS, self.pairs)):
                response = first[pair[:, :WINDOW]]
                if second is not None:
                    response += second[(part if width == 3 else pair)[:, 2 : WINDOW + 2]]
                out[at : at + SLAB, k * FILTERS : (k + 1) * FILTERS] = response.max(axis=1)
        return out

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, rows: np.ndarray, targets: np.ndarray, seed: int = 0, rate: float = 0.01) -> ByteNetwork:
        """Minimises the cross entropy with Adam; each language weighs the same."""
        rng = np.random.default_rng(seed)
        weight = len(targets) / (len(self.labels) * np.maximum(1, np.bincount(targets, minlength=len(self.labels))))
        values = [*self.filters, self.dense, self.bias]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), BATCH):
                step += 1
                chosen = order[at : at + BATCH]
                for value, gradient, m, v in zip(values, self.gradients(rows[chosen], targets[chosen], weight), first, second):
                    m += 0.1 * (gradient - m)
                    v += 0.001 * (gradient**2 - v)
                    value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def gradients(self, rows: np.ndarray, targets: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        places, pooled = [], []
        for f in self.filters:
            response = sum(f[j][rows[:, j : j + WINDOW]] for j in range(len(f)))
            places.append(response.argmax(axis=1))
            pooled.append(response.max(axis=1))
        pooled = np.concatenate(pooled, axis=1)
        error = self.softmax(pooled)
        error[np.arange(len(rows)), targets] -= 1
        error *= (weight[targets] / len(rows))[:, None]
        back = (error @ self.dense.T) * (pooled > 0)
        gradients = []
        for k, (f, place) in enumerate(zip(self.filters, places)):
            gradient = np.zeros_like(f)
            for j in range(len(f)):
                symbols = np.take_along_axis(rows, place + j, axis=1)
                np.add.at(gradient[j], (symbols, np.arange(FILTERS)), back[:, k * FILTERS : (k + 1) * FILTERS])
            gradients.append(gradient)
        return [*gradients, np.maximum(pooled, 0).T @ error, error.sum(axis=0)]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the language with the highest mean probability over its windows, and
        that mean."""
        rows = [windows(t) for t in texts]
        starts = np.cumsum([0, *map(len, rows)])[:-1]
        shares = self.softmax(self.pooled(np.concatenate(rows)))
        mean = np.add.reduceat(shares, starts) / np.array([[len(r)] for r in rows])
        best = mean.argmax(axis=1)
        return np.array(self.labels, object)[best], np.minimum(1.0, mean[np.arange(len(best)), best].astype(float))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents that no model learns from. A null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, sample: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """Learns from the text of at most `sample` documents of each lang outside the held-out third,
    chosen by a hash of their ids; None if none has a label. Of each text one window is read."""
    labelled = docs.filter(~held_out() & F.col("lang").isNotNull() & (F.length("text") > 0))
    order = F.xxhash64(F.lit(5), "doc_id")
    start = F.pmod(order, F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    chosen = labelled.select(F.substring("text", start, F.lit(WINDOW)).alias("text"), "lang", order.alias("order"))
    chosen = chosen.filter(F.col("text").rlike(r"\p{L}"))
    languages = chosen.groupBy("lang").agg(F.count("*").alias("n"), F.min("order").alias("least"))
    # About twice the sample lies below this share of the hashes, so that few rows are sorted.
    low = (F.col("order") / 2.0**64 + 0.5) * F.col("n") < 2 * sample
    few = chosen.join(F.broadcast(languages), "lang").filter(low | (F.col("order") == F.col("least")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    rows = few.withColumn("place", place).filter(F.col("place") <= sample).select("order", "text", "lang").collect()
    if not rows:
        return None
    rows.sort()
    labels = sorted({r["lang"] for r in rows})
    data = np.stack([windows(r["text"])[0] for r in rows])
    return ByteNetwork(labels).fit(data, np.array([labels.index(r["lang"]) for r in rows])).compile()


def identify_languages(
    docs: DataFrame, network: ByteNetwork | None, kept: list[str], names: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """The columns `kept` of `docs` with the predicted language and its score (0 to 1).

    A text that is null or has no letter gets `und` and score 0, as do all texts without a
    network. The prediction reads the whole text and nothing else. Repeated rows are judged one
    by one. `names` are the new columns, for tables that have columns of these names already.
    """

    def identify(texts: list[str | None]) -> tuple:
        languages, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)]
        if known and network is not None:
            languages[known], scores[known] = network.predict([texts[i] for i in known])
        return languages, scores

    return computed(docs, "text", kept, f"{names[0]} string, {names[1]} double", lambda: identify)
