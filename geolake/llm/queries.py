"""The operators applied to the ``documents`` table of a data folder, one function per result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geolake.llm.exact_duplicates import find_copies
from geolake.llm.licenses import find_licenses
from geolake.llm.mixing import mix_sizes
from geolake.llm.near_duplicates import near_duplicates
from geolake.llm.packing import pack_documents
from geolake.llm.quality_classifier import fit_classifier, quality_score
from geolake.llm.quality_rules import apply_rules
from geolake.llm.repeated_passages import repeated_passages
from geolake.llm.similar_vectors import similar_vectors
from geolake.llm.token_counts import count_tokens
from geolake.llm.toxicity import fit_toxicity, toxicity_score
from geolake.llm.whitening import whiten
from geolake.session import read_table

#: Scores from here on count as the label 1.
PREDICTED_FROM = 0.3

#: Id that closes a document in packed sequences.
END_ID = 2


def tokenizer_content(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def held_out(parts: int, part: int, key: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def _scored(docs: DataFrame, fold: Column, score: Column) -> DataFrame:
    return docs.select("doc_id", fold.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= PREDICTED_FROM).cast("int"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_content("byte_bpe_50k.json"), limit=512)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 ids, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_content("word_bpe_49k.json"), END_ID, size=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    docs, fold = read_table(spark, data_dir, "documents"), held_out(4, 2)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~fold))
    return _scored(docs, fold, toxicity_score(model))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources by weight takes from every document."""
    return mix_sizes(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents kept by rules that provably spare good ones in every language."""
    return apply_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    docs, fold = read_table(spark, data_dir, "documents"), held_out(5, 0)
    model = fit_classifier(docs, read_table(spark, data_dir, "labels").filter(~fold))
    return _scored(docs, fold, quality_score(model))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its equal copies stays."""
    return find_copies(read_table(spark, data_dir, "documents")).drop("rows_at_keep")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences whose notices every document carries."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate documents that every document belongs to, and which one stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicate embeddings that every vector belongs to, and its number of links."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every embedding on the 16 strongest components, with variance 1 each."""
    return whiten(read_table(spark, data_dir, "embeddings"))
