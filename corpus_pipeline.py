"""Turn raw documents into packed training sequences, one stage after the other.

``STAGES`` lists (name, function) pairs. Each function takes (spark, docs, data_dir) and returns the
documents that go on, with the columns of ``documents``; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geolake.llm.exact_duplicates import drop_copies
from geolake.llm.mixing import mix_documents
from geolake.llm.near_duplicates import drop_near_duplicates
from geolake.llm.packing import pack_documents
from geolake.llm.quality_classifier import fit_classifier, quality_score
from geolake.llm.queries import END_ID, PREDICTED_FROM, tokenizer_content
from geolake.session import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = fit_classifier(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(quality_score(model) >= PREDICTED_FROM)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 ids."""
    return pack_documents(docs, tokenizer_content("word_bpe_49k.json"), END_ID, size=4096)


STAGES = [
    ("quality classifier", keep_good),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if k < len(STAGES) - 1:
            docs = stored(docs, f"pipeline-{k}")
    return docs
