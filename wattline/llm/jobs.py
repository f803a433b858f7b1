"""One function per job over a folder of corpus tables.

Each takes the session and the folder that holds ``documents``, ``labels`` and so on as
``{name}.parquet``, and returns one row per document or item with integer ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattline.llm import class_model, collocations, mixing, personal_data, perspectives, \
    pieces, quality, secrets, shingle_join, url_model, vector_links


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot of every document in a stream to which all sources give equal shares."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.schedule(docs).select(
        "doc.doc_id", "doc.source", "block", "release", "deadline", "slot", "place")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document: counts, spans and a digest."""
    return secrets.scan_secrets(table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is fit for training."""
    return quality.quality_verdicts(table(spark, tables_dir, "documents"),
                                    table(spark, tables_dir, "labels"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return pieces.encode(table(spark, tables_dir, "documents"), piece_model_file())


def join_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by five-word shingles."""
    return shingle_join.ngram_jaccard_join(table(spark, tables_dir, "documents"))


def rotate_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The turns of every conversation as seen by each of its speakers."""
    return perspectives.rotate_perspectives(table(spark, tables_dir, "conversations"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the character models."""
    return url_model.judge_urls(table(spark, tables_dir, "pages"))


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near duplicates every embedding has, and its group of them."""
    return vector_links.link_near_vectors(table(spark, tables_dir, "embeddings"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document under word and class models of the corpus."""
    return class_model.score_documents(table(spark, tables_dir, "documents"))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.mine_collocations(table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document: counts, spans and a digest."""
    return personal_data.find_personal_data(table(spark, tables_dir, "documents"))
