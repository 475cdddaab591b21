"""SimHash groups equal a brute-force comparison of all fingerprints."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from panelkit.llm import simhash
from panelkit.llm.components import connected_components
from panelkit.llm.decontamination import without_benchmark
from panelkit.llm.simhash import keep_one_of_each, near_duplicates

WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    marks = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 4:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
           for g in group}
    return sorted(((r[0], f"{m:016x}", ids[g]) for r, m, g in zip(rows, marks, group)), key=str)


def made_up_rows():
    rows = []
    for k in range(60):
        words = [WORDS[(k * 7 + i * i + i * k) % 12] + str((k * i) % 5) for i in range(80)]
        rows.append((3 * k, " ".join(words)))
        if k % 3 == 0:
            rows.append((3 * k + 1, " ".join([*words[:-1], "changed"])))
            rows.append((3 * k + 2, " ".join(words).upper()))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "short text"), (903, "short text"), (None, "short text")]
    return rows + [(904, "é è one"), (None, "alone without an id at all")]


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, fingerprint string, bucket int")
    found = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert found == plain_groups(rows)
    assert len({r[2] for r in found}) < len(rows)


@pytest.mark.parametrize("points", [1000, 20_000])
def test_many_buckets_give_the_same_groups(spark, monkeypatch, points):
    monkeypatch.setattr(simhash, "POINTS_IN_BUCKET", points)
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    assert sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str) == plain_groups(made_up_rows())


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    groups = {r[2] for r in plain_groups(made_up_rows())}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(groups, key=str)


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(WORDS[(k * 7 + i * i + i * k) % 12] + str((k * i) % 5) for i in range(80)) for k in range(1, 6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[4]), (9, texts[4]), (8, texts[4])]
    assert len({plain_fingerprint(t) for t in texts}) == 5
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[:4], rows[6]], key=str)


def test_stages_keep_a_column_that_is_named_like_a_row_number(spark):
    docs = spark.createDataFrame([(1, "one two three four five", "mine"), (2, "one two three four five", "yours")],
                                 "doc_id long, text string, _Row string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and list(map(tuple, kept.collect())) == [(1, "one two three four five", "mine")]
    items = spark.createDataFrame([("a", "something else that nobody wrote here at all")], "item_id string, text string")
    clean = without_benchmark(docs, items)
    assert clean.columns == docs.columns and sorted(map(tuple, clean.collect())) == sorted(map(tuple, docs.collect()))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(100, 160).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1, 50).select(F.lit(0).alias("a"), F.col("id").alias("b"))
    odd = spark.createDataFrame([(7000, 7000), (None, 3)], "a long, b long")
    found = dict(map(tuple, connected_components(chain.union(star).union(odd)).collect()))
    assert found == {n: 100 for n in range(100, 161)} | {n: 0 for n in range(50)}
