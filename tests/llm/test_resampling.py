"""Importance resampling equals a plain computation of features, weights and ranks."""

import hashlib
import math
import re
import zlib

from panelkit.llm.resampling import resample


def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lower)
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain_rows(rows, target):
    features = [plain_features(t) for _, t in rows]
    s, t = [0] * 10000, [0] * 10000
    for _, found in features:
        for b in found:
            s[b] += 1
    for text in target:
        for b in plain_features(text)[1]:
            t[b] += 1
    gain = [math.floor(1000 * math.log((y + 1) * (sum(s) + 10000) / ((x + 1) * (sum(t) + 10000)))) for x, y in zip(s, t)]
    out = []
    for (name, _), (words, found) in zip(rows, features):
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out.append([name, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[: 5 * len(able) // 100])}
    return sorted((r[0], *r[2:], ranks.get(r[0])) for r in out)


def test_equals_plain_computation(spark):
    topics = ["sums of whole numbers and their roots".split(), "a walk along the river with old friends".split()]
    rows = [(k, " ".join(topics[k % 2][(k * i + i * i) % 7] + ("É" if i % 9 == 8 else "") for i in range(10 + k % 40))) for k in range(150)]
    rows += [(900, None), (901, ""), (902, "?! -- \n"), (903, "one"), (904, "Two  WORDS"), (905, "x_y,z\t1st 日本 語"),
             (906, "very long text of many words " * 20_000)]
    target = ["Whole numbers, and the sums of their roots.", None, "", "whole numbers"]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, rank int, ngrams string")
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_rows(rows, target)


def test_documents_like_the_target_are_drawn(spark):
    rows = [(k, ("prime number theorem proof lemma " if k % 10 == 0 else "cheap shoes buy now online ") * 10) for k in range(400)]
    docs, target = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("lemma proof prime",)], "text string")
    drawn = [r.doc_id for r in resample(docs, target).where("rank IS NOT NULL").collect()]
    assert len(drawn) == 20 and all(d % 10 == 0 for d in drawn)


def test_empty_tables_repeated_rows_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    rows = [(None, "a b c " * 10), (None, None), (3, "a b c " * 10), (3, "a b c " * 10)]
    found = resample(spark.createDataFrame(rows, "doc_id long, text string"), none, percent=50).collect()
    assert len(found) == 4 and sorted(r["rank"] for r in found if r["rank"]) == [1]
