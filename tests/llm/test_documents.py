"""Document operations against brute force, on small tables that the tests make up."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyloom.llm import benchmark, exact, language, licences, mixing, near, pages, repeats, sharding, tokens

SCHEMA = "doc_id long, text string, lang string, source string, score double"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, a shared passage, odd white space, empty and null."""
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choice("abcdefghij") * rng.randint(1, 4) + rng.choice("klmnop") for _ in range(n))
    base, passage = words(120), words(60)
    copies = []
    for _ in range(12):
        changed = base.split()
        for place in rng.sample(range(120), rng.randint(0, 5)):
            changed[place] = "edited%d" % rng.randint(0, 99)
        copies.append(" ".join(changed))
    shared = [f"{words(rng.randint(1, 12))} {passage} {words(rng.randint(1, 12))}" for _ in range(10)]
    odd = [None, "", "  \n", "one", "one  two", "One two", "one\ttwo", "été 中文 \U0001f600", "<|endoftext|> it's", "ab " * 300]
    return [*copies, *shared, *odd, base, base + "\n", words(2000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, ["big", "big", "small", None][i % 4], 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_near_copies_match_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = by_id(near.near_duplicates(docs, words=4))
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_exact_copies(docs, texts):
    found = by_id(exact.exact_duplicates(docs, capacity=2))
    plain = [" ".join(("x" + (t or "") + "x").split())[1:-1] for t in texts]
    for i, t in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == t]
        assert (found[i]["keep_id"], found[i]["group_size"]) == (same[0], len(same))
        assert found[i]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


@pytest.mark.parametrize("common", [2, 30_000])
def test_repeats_match_brute_force(docs, texts, common, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", common)
    data = [(t or "").encode() for t in texts]
    places: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 199):
            places[d[i : i + 200]] = places.get(d[i : i + 200], 0) + 1
    found = by_id(repeats.remove_repeats(docs))
    for n, d in enumerate(data):
        gone = {j for i in range(len(d) - 199) if places[d[i : i + 200]] > 1 for j in range(i, i + 200)}
        left = bytes(b for j, b in enumerate(d) if j not in gone)
        assert (found[n]["n_removed"], found[n]["kept_sha256"]) == (len(gone), hashlib.sha256(left).hexdigest())


def test_swapped_blocks_are_no_repeat(spark):
    texts = ["".join(random.Random(n).choices("0123456789", k=200)) for n in range(20)]
    swapped = [t[56:64] + t[8:56] + t[:8] + t[64:] for t in texts]  # made up: as in tables of numbers
    rows = spark.createDataFrame(list(enumerate(texts + swapped)), "doc_id long, text string")
    assert {r["n_removed"] for r in repeats.remove_repeats(rows).collect()} == {0}


def test_places_of_one_common_passage_are_divided_among_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 100)
    settings = {
        "autoBroadcastJoinThreshold": "-1", "files.openCostInBytes": "128m",
        "adaptive.coalescePartitions.enabled": "false", "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(f"spark.sql.{k}") for k in settings}
    passage = "".join(random.Random(1).choices("0123456789", k=200))  # made up
    docs = spark.createDataFrame([(n, passage) for n in range(4000)], "doc_id long, text string")
    try:
        for k, v in settings.items():
            spark.conf.set(f"spark.sql.{k}", v)
        spans = repeats.repeated_spans(docs)
        assert sorted(map(tuple, spans.collect())) == [(n, 0, 200) for n in range(4000)]
        plan = spans._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(f"spark.sql.{k}", v)
    assert re.search(r"SortMergeJoin\(skew=true\) \[rank#\d+L, passage#", plan)


def test_many_places_of_an_anchor_take_little_memory():
    around = [random.Random(i // 2).randbytes(336) for i in range(12_000)]  # made up: each text occurs twice
    rows = pa.table({"doc_id": range(12_000), "rank": [7] * 12_000, "start": [0] * 12_000, "around": around})
    tracemalloc.start()
    found = repeats.repeated_near(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pydict() == {"doc_id": list(range(12_000)), "first": [0] * 12_000, "last": [336] * 12_000}
    assert peak < 25 * 336 * 12_000


def test_token_counts_equal_the_library(docs, texts, monkeypatch):
    library = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = library.Tokenizer.from_file(path).encode
    want = [len(encode(t or "", add_special_tokens=False).ids) for t in texts]
    found = by_id(tokens.count_tokens(docs, path))
    assert [found[i]["n_tokens"] for i in range(len(texts))] == want
    counter = tokens.TokenCounter(tokens.read_vocabulary(path))
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 7)
    assert [counter.count(t or "") for t in texts] == want


def test_shards_are_even_and_mixed(docs, texts):
    rows = sharding.assign_shards(docs, shards=4).collect()
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (len(texts) // 4, len(texts) // 4 + 1)
    big = [sum(r["source"] == "big" for r in rows if r["shard"] == s) for s in range(4)]
    assert max(big) - min(big) <= 2
    assert sharding.shard_documents(docs, shards=4).count() == len(texts)


def test_mixture_repeats_small_sources(spark):
    rows = [(i, "w " * 10, None, "big" if i % 10 else "small", 0.0) for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), max_passes=1.5)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == 1800 and abs(counts["small"] - 300) <= 1
    assert mixed.select("doc_id").distinct().count() == 2000
    exponent = mixing.fit_exponent([900.0, 100.0], min_entropy=0.6)
    assert mixing.entropy(mixing.weights([900.0, 100.0], exponent)) == pytest.approx(0.6, abs=1e-6)


def test_licence_notices(spark):
    texts = ["Released under the MIT License. Under the mit-license", "Apache License, Version 2.0 and CC BY-NC", "mit license", None, "Eclipse Public License"]
    found = by_id(licences.scan_licences(spark.createDataFrame([(i, t, None, None, 0.0) for i, t in enumerate(texts)], SCHEMA)))
    assert [found[i]["n_base"] for i in range(5)] == [2, 2, 0, 0, 0]
    assert (found[0]["first_word"], found[0]["last_word"], found[0]["n_words"]) == (1, 5, 9)
    assert [found[i]["labels"] for i in range(5)] == ["mit", "apache-2,cc-by-nc", "", "", "epl"]


def test_changed_questions_are_found(spark):
    item = "A farmer named Anna sold 12 kg of apples on Monday and then 30 kg of pears, so how much fruit did Anna sell in total"
    changed = item.replace("Anna", "Boris").replace("12", "17").replace("30", "44")
    texts = ["Some text. " + changed + " and more", "Apples and pears are fruit that farmers sell by the kg", None, ""]
    docs = spark.createDataFrame([(i, t, None, None, 0.0) for i, t in enumerate(texts)], SCHEMA)
    found = benchmark.contaminated(docs, spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_ids"]) for r in found] == [(0, [7])]


def test_words_beside_a_changed_one_count(spark):
    item = "every morning the old baker carries warm bread across the narrow bridge to seven schools"
    words = item.split()
    texts = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(15)]
    half = " ".join(words[:7])
    texts += [" ".join([*words[:7], "very", *words[7:]]), f"{half} and {half}"]
    docs = spark.createDataFrame([(i, t, None, None, 0.0) for i, t in enumerate(texts)], SCHEMA)
    found = by_id(benchmark.contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string")))
    assert {i: r["similarity"] for i, r in found.items()} == {**{i: pytest.approx(14 / 15) for i in range(15)}, 15: 1.0}


def test_questions_of_few_plain_words_are_found(spark):
    # Made-up questions: many numbers, or few words.
    items = ["Solve 3x + 5 = 20 for x", "12 30 41 7 8 95", "Define entropy", "Is 91 a prime?", "Compute 7 times 8 now", "+ ?", "Add 3 4 5 6 7"]
    texts = [f"Some words before, then {item} and some words after" for item in items]
    texts += ["As homework solve 4x + 6 = 31 for x please", "12 30 41 9 9 95", "Define the entropy", "Is 93 a prime?", "add 3 4 5 6 8 or 7"]
    texts += ["3 4 5 6 7 " * 40 + "Define entropy " * 40]
    docs = spark.createDataFrame([(i, t, None, None, 0.0) for i, t in enumerate(texts)], SCHEMA)
    found = by_id(benchmark.contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")))
    assert {i: r["item_ids"] for i, r in found.items()} == {0: [0], 1: [1], 2: [2], 3: [3], 4: [4], 6: [6], 7: [0], 11: [6], 12: [2, 6]}


def test_languages_of_held_out_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path)
    judged = language.identify_languages(docs.filter(language.held_out()), language.train(docs), ["doc_id", "lang"])
    right = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (2, "12 %"), (3, "")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language.identify_languages(odd, None, ["doc_id"]).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = [(i, "the quick brown fox", "en", None, 0.0) for i in range(5000)] + [(i, "ταχεία αλεπού", "el", None, 0.0) for i in range(5000, 5005)]
    docs = spark.createDataFrame(rows, SCHEMA)
    network = language.train(docs, sample=100)
    assert network.labels == ["el", "en"]
    assert list(network.predict(["αλεπού ταχεία", "brown fox"])[0]) == ["el", "en"]


def test_unlabelled_documents_stay(spark):
    texts = ["Some text", "12 %", None, "", "été", "\n\n中文"]
    docs = spark.createDataFrame([(i, t, None, "web", 0.0) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(by_id(corpus_pipeline.keep_identified(spark, docs, ""))) == [0, 4, 5]


def test_main_text_of_pages(spark):
    page = (
        "<body><header><h1>Site</h1></header><div class=cookie-notice>We use cookies</div><article><h1>Title &amp; more</h1>"
        "<p>First <b>bold</b>\n text of some length.<p>Second text of some length.</article><form>Mail<button>Send</button></form>"
        "<section id=comments><h2>Comments</h2><p>I liked this article very much indeed</p></section><footer>Imprint</footer>"
    )
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in pages.extract_main_text(rows).collect()}
    assert found == {1: "Title & more\nFirst bold text of some length.\nSecond text of some length.", 2: "", 3: ""}


def test_empty_tables(docs):
    none = docs.filter("false")
    for result in (
        near.near_duplicates(none), exact.exact_duplicates(none), repeats.remove_repeats(none), sharding.assign_shards(none),
        mixing.mix_sources(none), licences.scan_licences(none), sharding.shard_documents(none),
    ):
        assert result.count() == 0
    assert language.train(none) is None
