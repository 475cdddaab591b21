"""Quality, toxicity and language models on small made-up corpora, with held-out rows and odd texts."""

import random
import re

import pytest

from panelkit.llm import hashed, language, quality, toxicity

ODD = [(9001, None), (9002, ""), (9003, " \n"), (9004, "12 34 ..."), (None, None), (9001, None)]
SYLLABLES = {"aa": "ba do ki mu ne ra so ti".split(), "bb": "xel qor zil vun jax wep hyk gym".split()}


def sentence(rng, lang="aa", words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def rng():
    return random.Random(5)


def test_language_of_held_out_texts(spark, rng):
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(i, text, "aa") for i, text in ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 4 <> 2"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    held_out = [r for r in rows[:120] if r[0] % 4 == 2]
    assert sum(found[i][0] == lang for i, _, lang in held_out) >= 0.95 * len(held_out)
    assert all(0 <= score <= 1 for _, score in found.values())
    assert all(found[i] == ("und", 0.0) for i, _ in ODD)
    assert language.keep_determined(docs).count() == 120


def test_language_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.identify(docs, language.train(docs)).collect()] == [(1, "und", 0.0)]
    empty = docs.limit(0)
    assert language.identify(empty, language.train(empty)).count() == 0


def test_texts_without_any_language_label_stay(spark, rng):
    rows = [(i, sentence(rng), None) for i in range(20)] + [(i, text, None) for i, text in ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language.keep_determined(docs).collect()) == list(range(20))


def test_quality_separates_made_up_junk(spark, rng):
    good = [(i, "\n".join(sentence(rng, words=12) for _ in range(5))) for i in range(120)]
    shout = [(200 + i, sentence(rng).upper().replace(" ", "!! ")) for i in range(12)]
    signs = [(300 + i, sentence(rng).replace(" ", "$$$ ")) for i in range(12)]
    again = [(400 + i, " ".join(w for w in sentence(rng, words=6).split() for _ in range(10))) for i in range(12)]
    docs = spark.createDataFrame([(*r, 0) for r in good + shout + signs + again + ODD], "doc_id long, text string, quality int")
    found = {r.doc_id: r.quality for r in quality.score_quality(docs, quality.train(docs)).collect()}
    assert sum(found[i] >= 0.2 for i, _ in good) == len(good)
    assert sum(found[i] < 0.2 for i, _ in shout + signs + again) == 36
    assert found[9001] == found[9002] == found[9003] == 0.0
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {i for i, _ in good}
    assert quality.score_quality(docs.limit(0), quality.train(docs.limit(0))).count() == 0


def test_accuracies_trust_agreeing_heuristics():
    every = sum(3**i for i in range(len(quality.HEURISTICS)))
    good = quality.accuracies({every: 900, every - 3 - 1: 60, every - 27 - 9: 40, -1: 5})
    assert good[every] > 0.9 and good[every - 4] < 0.1 and good[every - 36] < 0.1


def test_severity_of_held_out_texts(spark, rng):
    # The bad words are made up for the test.
    bad = ["grobnik", "flunzer", "snarvel"]
    rows = []
    for i in range(300):
        words = sentence(rng).split()
        toxic = i % 3 == 0
        for _ in range(toxic * rng.randint(1, 6)):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows + [(i, t, 1) for i, t in ODD], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id % 5 <> 0"))
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    scored = toxicity.score_severity(docs, model).collect()
    assert len(scored) == docs.count()
    found = {r.doc_id: r for r in scored}
    held_out = [r for r in rows if r[0] % 5 == 0]
    assert sum(found[i].toxic == bool(t) for i, _, t in held_out) >= 0.95 * len(held_out)
    assert found[9001].severity == found[9002].severity == 0.0
    mild, severe = (found[i].severity for i in (min(held_out, key=lambda r: count(r, bad))[0], max(held_out, key=lambda r: count(r, bad))[0]))
    assert mild < severe
    nothing = toxicity.train(docs.where("toxic = 0"))
    assert {r.severity for r in toxicity.score_severity(docs, nothing).collect()} == {0.0}


def test_texts_stay_in_place_while_labels_are_joined(spark, capsys):
    docs = spark.createDataFrame([(i, f"text {i % 40}") for i in range(60)] + [(None, "no id"), (60, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 62, 3)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    found = hashed.sample_texts(docs, "toxic", 100, labels=labels)
    joined = docs.join(labels, "doc_id")
    assert {(r.toxic, r.text) for r in found.collect()} == {
        (r.toxic, r.text) for r in joined.collect() if r.toxic is not None and r.text is not None
    }
    assert found.count() == hashed.sample_texts(joined, "toxic", 100).count()
    found.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(moved) > 3 and not any("text#" in columns for columns in moved)


def count(row, bad):
    return sum(row[1].count(b) for b in bad)
