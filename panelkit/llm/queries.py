"""The corpus operators applied to the tables of one folder, each with its production settings.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR
names, unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import (
    decontamination, language, neighbours, packing, quality, resampling, simhash, token_counts, token_store, toxicity,
    transducer, url_rules,
)
from panelkit.sources.storage import run_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into a store of wavelet matrices and check the ids read back from it."""
    path = run_folder(spark, "tokens")
    tokenizer = tokenizer_file(WORD_TOKENIZER).decode()
    token_store.write_token_store(table(spark, sf_dir, "documents"), path, tokenizer, END_ID)
    return token_store.read_token_store(spark, path)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by the host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, sf_dir, "pages"), rules)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into 16 shards of near equal bytes, and tokens as far as possible."""
    return packing.pack_shards(table(spark, sf_dir, "documents"), 16, tokenizer_file(WORD_TOKENIZER).decode())


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    return toxicity.score_severity(docs, toxicity.train(docs, labels=table(spark, sf_dir, "labels")))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(table(spark, sf_dir, "embeddings"), every=50, k=5)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from heuristics alone."""
    docs = table(spark, sf_dir, "documents")
    return quality.score_quality(docs, quality.train(docs))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at most four differing bits."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"), words=4, distance=4)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.benchmark_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a fixed quarter of them, by id, is held out from learning."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document and the text decoded from them."""
    return transducer.encode_and_decode(table(spark, sf_dir, "documents"), tokenizer_file(PIECE_MODEL))


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the rank of the five percent drawn by it."""
    return resampling.resample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    return token_counts.count_tokens(table(spark, sf_dir, "documents"), tokenizer_file(PIECE_MODEL))
