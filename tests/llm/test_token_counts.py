"""Token counts of the compiled machine equal the tokenizer library's."""

import os
import random

import pytest
import sentencepiece

from panelkit.llm import token_counts
from panelkit.llm.token_counts import CountingMachine, count_tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = ["", " ", "   a", "a  ", "\n", "<s> </s> <unk> <0x41>", "▁", "▁▁a", "日本語 text", "a日a", "\0a\0", "😀 ok", "\t\ttab", " " * 70,
       "a" * 3000, "ab" * 20_000, "no-break space", "é", "word, word. " * 30_000]
PARTS = ["a", "b", "e", "th", " ", "  ", "\n", "é", "日", "ing", ".", ",", "1", "▁", "😀", "ß", "о", "в", "the", " the", "ation", "_", "("]


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as file:
        return file.read()


def library_counts(texts):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    return [len(ids) for ids in library.encode([t or "" for t in texts], num_threads=1)]


def made_up_texts(n):
    draw = random.Random(3)
    return ["".join(draw.choices(PARTS, k=draw.randint(1, 80))) for _ in range(n)]


@pytest.mark.parametrize("chunk", [1, 7, 128])
def test_counts_equal_the_library_for_any_chunks(model, monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    texts = ODD + made_up_texts(2000)
    machine = CountingMachine(model)
    assert machine.count(texts).tolist() == library_counts(texts)
    machine.restart()
    assert machine.count(texts[::-1]).tolist() == library_counts(texts[::-1])


def test_rows_of_a_table(spark, model):
    texts = [None, *ODD, *made_up_texts(50), "tie", "tie"]
    rows = [(None if k == 3 else k // 2, t, 9) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = count_tokens(docs, model, limit=3000)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    expected = [(r[0], len((r[1] or "").encode()), n, n > 3000) for r, n in zip(rows, library_counts(texts))]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert {r[3] for r in expected} == {True, False}


def test_empty_table(spark, model):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
