"""Spelling variants equal a comparison of every word with every other."""

import random
import re
from collections import Counter

import pytest

from panelkit.llm.spelling import group_variants, near_words, rarest_disjoint


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k + 1 :] == b[k:] or a[k:] == b[k + 1 :]


def plain_variants(texts):
    lower = lambda m: m[0].lower()
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lower, t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def made_up_texts():
    """Words from few letters, so that most have near words, each repeated a different number of times."""
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(4, 9))) for _ in range(900)}
    words |= {"a" * k for k in range(4, 12)} | {"separate", "seperate", "seprate", "Separate", "ÉCOLES", "éCOLES"}
    return [" ".join([w, w.upper(), w][: draw.randint(1, 3)] * draw.randint(1, 9)) for w in sorted(words)]


def test_variants_equal_brute_force(spark):
    texts = [*made_up_texts(), None, "", "1234 ... !", "short a b", "x" * 3000 + " " + "x" * 3000, ("y" * 40 + " ") * 5000]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    expected = plain_variants(texts)
    found = [tuple(r) for r in group_variants(docs).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(r[1] != r[2] for r in expected)  # chains of forms occur


def test_every_pair_one_edit_apart_is_found(spark):
    draw = random.Random(2)
    words = {"".join(draw.choices("abcdefgh", k=draw.randint(4, 12))) for _ in range(300)}
    for word in sorted(words)[:150]:
        at = draw.randint(0, len(word))
        words |= {word[:at] + "z" + word[at:], word[:at] + "h" + word[at + 1 :]}
    words = {w for w in words if len(w) >= 4}
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"))
    pairs = {(a, b) for a in words for b in words if one_apart(a, b)}
    rows = found.select("word", "near").collect()
    assert len(rows) == len(pairs) and set(map(tuple, rows)) == pairs


def test_pivots_share_no_letter_and_weigh_least():
    assert rarest_disjoint([(4, 1), (5, 1), (9, 7)]) == (4, 9)
    assert rarest_disjoint([(2, 5), (0, 9), (3, 1)]) == (0, 3)


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "text string")).count() == 0
    assert group_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0


def test_settings_that_cannot_work_are_refused(spark):
    docs = spark.createDataFrame([("some text",)], "text string")
    with pytest.raises(ValueError):
        group_variants(docs, least_letters=3)
    with pytest.raises(ValueError):
        group_variants(docs, ratio=1)
