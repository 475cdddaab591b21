"""URL rules, shards, nearest neighbours and benchmark search against brute force on made-up rows."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelkit.llm import neighbours
from panelkit.llm.decontamination import benchmark_passages, without_benchmark
from panelkit.llm.neighbours import nearest
from panelkit.llm.packing import pack_shards, token_counts
from panelkit.llm.queries import URL_RULES, WORD_TOKENIZER, tokenizer_file
from panelkit.llm.url_rules import judge_urls

URLS = [
    "http://Example.COM/en/a?x=/fr/", "https://www.example.com/en/", "https://a.www.example.com/en/x#y", "http://example.com",
    "http://example.com/en", "http://notexample.com/en/", "http://b.net/es/1", "http://b.net/ES/1", "http://net/fr/",
    "ftp://x.org/en/", "no address", None, "", "://", "http://a.com://b.net/es/", "http://É.com/", "http://a..net/fr/?q",
]


def plain_verdict(url, rules):
    head, found, rest = (url or "").partition("://")
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_url_verdicts(spark):
    rules = [*URL_RULES, ("com", "/", "block"), ("b.net", "/es/1", "allow"), ("org", "/e", "block")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(0, URLS[0], "x"), (None, "http://b.net/fr/", "x")],
                                  "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = Counter(map(tuple, judge_urls(pages, table).collect()))
    assert found == Counter((r.page_id, *plain_verdict(r.url, rules)) for r in pages.collect())
    assert judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in judge_urls(pages, table.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("copies", [10, 400, 3000])
def test_shards_are_whole_and_near_equal(spark, copies):
    rng = random.Random(3)
    rows = [(i, "é" * rng.randint(0, 400) + f" {i}") for i in range(1000)]
    rows += [(2000 + i, "the same text " * 8) for i in range(copies)] + [(5000, None), (5001, ""), (None, "x"), (None, "x")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, shard int, hash int")
    found = pack_shards(docs, 8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.03 * sum(sizes) / 8
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    where = defaultdict(set)
    for r in found:
        where[r.text_crc32].add(r.shard)
    assert max(map(len, where.values())) == 1 or copies == 3000
    assert pack_shards(docs.limit(0), 8).count() == 0


def test_nearest_equals_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(16)]) for i in range(400)]
    rows += [(400 + i, rows[50][1]) for i in range(30)]
    odd = [(500, None), (550, [0.0] * 16), (600, [math.nan] * 16), (650, [None] + [1.0] * 15), (700, [math.inf] * 16), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, rank int")
    vectors = {r.vec_id: r.embedding for r in table.collect()[: len(rows)]}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    found = defaultdict(list)
    for r in nearest(table, every=50, k=5).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(cosine(vectors[r.query_id], vectors[r.vec_id]), abs=1e-12)
        found[r.query_id].append(r.vec_id)
    assert set(found) == {i for i in vectors if i % 50 == 0}
    hits = 0
    for query, ids in found.items():
        best = sorted((-round(cosine(vectors[query], v), 9), i) for i, v in vectors.items() if i != query)[:5]
        hits += len(set(ids) & {i for _, i in best})
    assert hits >= 0.9 * 5 * len(found)
    assert found[50] == [400, 401, 402, 403, 404]
    assert nearest(table.where("vec_id IN (0, 1, 2)"), every=50).count() == 2
    assert nearest(table.limit(0), every=50).count() == 0


@pytest.fixture()
def many_tasks(spark, monkeypatch):
    """Small blocks, each in a task of its own, as in a large table."""
    monkeypatch.setattr(neighbours, "BLOCK", 15)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_all_blocks_of_vectors_meet_all_blocks_of_queries(spark, many_tasks):
    vectors = [(i, [math.cos(i * i), math.sin(i * i)]) for i in range(200)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest(table, every=10, k=5).collect()}
    for query, (x, y) in vectors[::10]:
        best = sorted((-x * a - y * b, i) for i, (a, b) in vectors if i != query)[:5]
        assert [found.get((query, rank)) for rank in range(1, 6)] == [i for _, i in best]


@pytest.mark.parametrize("kind", ["sparse", "wide", "clustered"])
def test_nearest_misses_none(spark, kind):
    rng = np.random.default_rng(6)
    vectors = {
        "sparse": lambda: rng.random((2000, 300)) * (rng.random((2000, 300)) < 0.02) + 1e-3 * rng.random((2000, 300)),
        "wide": lambda: rng.normal(size=(2000, 384)),
        "clustered": lambda: rng.normal(size=(12, 32))[rng.integers(0, 12, 2000)] + 0.01 * rng.normal(size=(2000, 32)),
    }[kind]()
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest(table, every=50, k=5).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = units[::50] @ units.T
    scores[np.arange(40), np.arange(0, 2000, 50)] = -2
    best = np.argsort(-scores, axis=1)[:, :5]
    assert found == {(50 * q, rank + 1): best[q, rank] for q in range(40) for rank in range(5)}


def test_benchmark_passages(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("bcdfglmnprst", k=1) + rng.choices("aeiou", k=1) + rng.choices("lmnrst", k=2)) for _ in range(900)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    items = [(i, text(20 + i)) for i in range(20)]
    docs = [(i, text(rng.randint(1, 300))) for i in range(200)]
    planted = {}
    for i in range(0, 200, 10):
        item, passage = items[i // 10]
        if i % 20:  # a paraphrase: every eighth word replaced
            passage = " ".join(rng.choice(words) if k % 8 == 3 else w for k, w in enumerate(passage.split()))
        docs[i] = (i, f"{text(70)}\n{passage.upper().replace(' ', ', ', 3)}. {text(40)}")
        planted[i] = item
    docs += [(900, None), (901, ""), (902, items[3][1]), (902, items[3][1]), (None, text(50))]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (77, None), (78, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(table, benchmark).collect()}
    assert found == {*planted.items(), (902, 3)}
    clean = without_benchmark(table, benchmark)
    assert clean.columns == table.columns and clean.count() == len(docs) - len(planted) - 2
    assert benchmark_passages(table.limit(0), benchmark).count() == 0
    assert benchmark_passages(table, benchmark.limit(0)).count() == 0


def test_loose_paraphrases_are_found(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("bcdfglmnprst", k=2) + rng.choices("aeiou", k=2) + rng.choices("lmnrst", k=2)) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=20 + 2 * i))) for i in range(20)]
    docs, expected = [], {}
    for item, passage in items:
        own = passage.split()
        for share in (0.4, 0.55, 0.65, 0.72, 0.8):
            for answered in (True, False):
                # Other words replace some of the item's, with or without one in the answer (the last five words).
                kept = round(share * len(own))
                free = rng.sample(range(len(own) - 5), len(own) - kept - (not answered))
                changed = {*free, *([] if answered else [len(own) - 3])}
                text = [rng.choice(words) if k in changed else w for k, w in enumerate(own)]
                at = len(docs)
                docs.append((at, " ".join([*rng.choices(words, k=rng.randint(0, 90)), *text, *rng.choices(words, k=rng.randint(0, 90))])))
                if kept >= (0.5 if answered else 0.75) * len(own):
                    expected[at] = item
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == set(expected.items())


def test_numbers_are_words_of_items_and_answers(spark):
    items = [
        (1, "how many apples lie in both of the large red baskets", "42"),
        (2, "31 41 59 26 53 58 97 93", None),
        (3, "add 17 and 25 then take 8 and 9", None),
    ]
    docs = [
        (1, "how many apples are in those two large red baskets: 42"),
        (2, "how many apples are in those two large red baskets: 43"),
        (3, "It begins with 31, 41, 59, 26, 53, 58, 97, 93."),
        (4, "Add 17 and 25, then take 8 and 9."),
        (5, "Add 11 and 12, then take 3 and 4."),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string, answer string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2), (4, 3)}


def test_only_rows_with_a_benchmark_item_go(spark):
    item = "which of these seven rivers flows north through the old harbour town"
    rows = [(None, f"Tell me, {item}?"), (None, "a clean text"), (5, item), (5, "another clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = without_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {tuple(r) for r in clean.collect()} == {rows[1], rows[3]}


def test_shards_balance_tokens_of_texts_without_blanks(spark):
    tokenizer = tokenizer_file(WORD_TOKENIZER).decode()
    # Equal bytes, but the texts of one script have many more tokens.
    rows = [(i, ("水火木金土日月山" * 20 if i % 2 else "information " * 40)[: 160 if i % 2 else 470] + f"{i:010}") for i in range(64)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = {r.doc_id: r.n for r in docs.select("doc_id", token_counts(docs.text, tokenizer).alias("n")).collect()}
    assert min(counts[i] for i in range(1, 64, 2)) > 2 * max(counts[i] for i in range(0, 64, 2))
    shards = Counter()
    for r in pack_shards(docs, 4, tokenizer).collect():
        shards[r.shard] += counts[r.doc_id]
    assert max(shards.values()) - min(shards.values()) < 0.1 * sum(shards.values()) / 4


def test_many_shards_all_get_texts(spark):
    docs = spark.range(12000).selectExpr("id AS doc_id", "concat('text of equal length ', lpad(id, 6, '0')) AS text")
    sizes = Counter(r.shard for r in pack_shards(docs, 100).select("shard").collect())
    assert len(sizes) == 100 and max(sizes.values()) < 1.5 * min(sizes.values())
