"""Token stores and piece ids against the tokenizer libraries and plain readings of the ids."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelkit.llm import queries, token_store
from panelkit.llm.transducer import Transducer, encode_and_decode

TEXTS = [
    "The quick, brown fox; doesn't JUMP!", None, "", " ", "  two  spaces ", "été Straße ÀÉ naïve", "日本 語 🙂 ok",
    "a\tb\nc\r\nd", "1234 5.6 $$$ ### <|endoftext|> x", "é combining", "long " * 3000,
]


@pytest.fixture(scope="module")
def pieces():
    model = queries.tokenizer_file(queries.PIECE_MODEL)
    return sentencepiece.SentencePieceProcessor(model_proto=model), Transducer(model)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abcdeghinorst  .,\n\t▁éß日🙂"), max_size=60))
def test_paths_equal_the_library(pieces, text):
    library, transducer = pieces
    ids = np.frombuffer(transducer.encode(text), np.int32).tolist()
    assert ids == library.encode(text)
    assert transducer.decode(ids) == library.decode(ids)


def test_piece_table(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "a", "y")], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in encode_and_decode(docs, queries.tokenizer_file(queries.PIECE_MODEL)).collect()}
    assert len(found) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        assert found[i].text == text
        assert (found[i].ids is None) == (text is None) and (text is None or len(found[i].ids) == found[i].n_tokens)


def test_store_equals_plain_encoding(spark, scratch):
    tokenizer = queries.tokenizer_file(queries.WORD_TOKENIZER).decode()
    plain = Tokenizer.from_str(tokenizer)
    rows = [(7 * i % 31, t) for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(3)
    token_store.write_token_store(docs, f"{scratch}/tokens", tokenizer, 2)
    found = sorted(map(tuple, token_store.read_token_store(spark, f"{scratch}/tokens").collect()))
    want, start, every = [], 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
        every += ids
    assert found == want
    assert token_store.count_token(spark, f"{scratch}/tokens", every[0]) == every.count(every[0])


def test_words_are_encoded_once_whatever_their_case_and_marks(monkeypatch):
    tokenizer = queries.tokenizer_file(queries.WORD_TOKENIZER).decode()
    plain, words = Tokenizer.from_str(tokenizer), token_store.WordIds(tokenizer)
    monkeypatch.setattr(token_store, "BYTES_IN_SLICE", 64)
    monkeypatch.setattr(token_store, "WORDS_REMEMBERED", 20)
    letters = [f"{chr(c)}x{chr(c)}. {chr(c)}" for c in range(32, 0x180)]
    texts = [*TEXTS, *letters, "a<|endoftext|>b <|ENDOFTEXT|>", *TEXTS]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(pa.array(texts))]
    assert found == [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert list(words.encode(pa.array([], pa.string()))) == []

    words = token_store.WordIds(tokenizer)
    list(words.encode(pa.array(["Word word, WORD. word", "wOrd, (word) word.", "(word)"])))
    assert set(words.parts) == {"word", ",", ".", ""} and set(words.others) == {"(word)"}


def test_empty_store(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_token_store(docs, f"{scratch}/none", queries.tokenizer_file(queries.WORD_TOKENIZER).decode(), 2)
    assert token_store.read_token_store(spark, f"{scratch}/none").count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 70_000), max_size=1200), st.data())
def test_wavelet_matrix(ids, data):
    matrix = token_store.WaveletMatrix.from_bytes(token_store.WaveletMatrix.build(np.array(ids, np.uint32)).to_bytes())
    assert matrix.ids().tolist() == ids
    if ids:
        at = data.draw(st.integers(0, len(ids) - 1))
        token = ids[at]
        assert matrix.access(at) == token
        assert matrix.rank(token, at) == ids[:at].count(token)
        assert matrix.select(token, ids[:at].count(token)) == at
        assert matrix.count(token) == ids.count(token) and matrix.count(70_001) == 0
