"""The corpus operators applied to the tables of a folder, each a function of
``(spark, tables_dir)`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    page_text,
    personal_data,
    pieces,
    quality,
    sharding,
    simhash,
    token_counts,
    vector_codes,
)
from tillsight.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, with every document's place."""
    return sharding.shard_documents(documents(spark, tables_dir))


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokens of every document; the tokenizer defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(documents(spark, tables_dir), file)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document, learnt from the labelled ones."""
    return quality.judge_quality(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    return language.identify_languages(documents(spark, tables_dir))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and credentials in every document."""
    return personal_data.personal_data(documents(spark, tables_dir))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document, with their coverage and place."""
    return licenses.license_notices(documents(spark, tables_dir))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or but for one word in eight."""
    return line_dedup.without_repeated_lines(documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its covered share."""
    return decontamination.leaked_passages(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def default_piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document and the text they decode to; the model defaults to
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    model = model_file or default_piece_model()
    return pieces.decode_pieces(pieces.encode_pieces(documents(spark, tables_dir), model), model)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return page_text.main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding vector, with its label's error and the codebooks' digest."""
    return vector_codes.code_report(read_table(spark, tables_dir, "embeddings"))
