import random

from keyloom.llm import periods


def by_hand(words):
    """Runs by comparing the words at every distance."""
    n, found = len(words), {}
    for period in range(1, n // periods.REPETITIONS + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(periods.SHORTEST, periods.REPETITIONS * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def shortened(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def judged(spark, rows, schema="doc_id long, text string"):
    table = periods.periodic_runs(spark.createDataFrame(rows, schema)).collect()
    return sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in table)


def test_equals_comparing_all_distances(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(1500):
        words = []
        for _ in range(rng.randint(0, 6)):
            phrase = rng.choices("a b c".split(), k=rng.randint(1, 6))
            words += (phrase * rng.randint(1, 9))[: rng.randint(1, 45)]
        texts.append(words)
    expected = [(i, by_hand(w), shortened(w, by_hand(w))) for i, w in enumerate(texts)]
    assert sum(len(runs) for _, runs, _ in expected) > 1000
    assert judged(spark, [(i, " ".join(w)) for i, w in enumerate(texts)]) == expected


def test_long_texts(spark):
    phrase = [f"word{i}" for i in range(1000)]
    rows = [(1, "a " * 300_000), (2, " ".join(phrase * 200)), (3, " ".join(map(str, range(300_000))))]
    (_, one, short), (_, many, once), (_, none, same) = judged(spark, rows)
    assert (one, short) == ([(0, 300_000, 1)], "a")
    assert (many, once) == ([(0, 200_000, 1000)], " ".join(phrase))
    assert (none, same) == ([], rows[2][1])


def test_words_are_exact_and_split_at_ascii_white_space_only(spark):
    rows = [(1, "a\tb\n\na b  a\x0bb\ra b "), (2, "a A " * 4), (3, "a b " * 6), (4, "x\x1fx " * 5)]
    runs = {doc: (found, text) for doc, found, text in judged(spark, rows)}
    assert runs == {1: ([(0, 8, 2)], "a b"), 2: ([(0, 8, 2)], "a A"), 3: ([(0, 6, 1)], "a b"), 4: ([], " ".join(["x\x1fx"] * 5))}


def test_odd_rows(spark):
    rows = [(1, None, 1, 2), (2, "", 1, 2), (3, " \n", 1, 2), (None, "b " * 6, 1, 2), (4, "c " * 6, 1, 2), (4, "c " * 6, 1, 2)]
    table = periods.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed int"))
    found = sorted(((r.doc_id or 0, len(r.runs), r.collapsed) for r in table.collect()))
    assert found == [(0, 1, "b"), (1, 0, ""), (2, 0, ""), (3, 0, ""), (4, 1, "c"), (4, 1, "c")]
    assert judged(spark, []) == []
