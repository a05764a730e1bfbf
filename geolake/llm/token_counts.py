"""Token counts of whole texts by a two-tier lookup inside map tasks.

The lengths of frequent words are computed once and broadcast; every other word is encoded when a
Python worker first meets it. No word is ever shuffled: the first pass sends only each task's
frequent words, and the second nothing but counts.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolake.llm.tokens import TokenLengths, WordEncoder, pieces
from geolake.llm.workers import worker_cache

#: A word is frequent from this share of all words on; at most 1 / FREQUENT_SHARE words can be.
FREQUENT_SHARE = 1 / 20_000

#: Different words a task counts before it lets go of those met once so far.
_COUNTED_WORDS = 500_000


def frequent_words(docs: DataFrame, text: str = "text", share: float = FREQUENT_SHARE) -> list[str]:
    """Words that make up at least ``share`` of all words, from one pass over every text.

    Such a word has that share in at least one task, so each task sends no more than 1 / share words
    and the result is as small, whatever the corpus.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if value:
                    words = pieces(value)[1:]
                    total += len(words)
                    seen.update(words)
            if len(seen) > _COUNTED_WORDS:
                seen = Counter({w: n for w, n in seen.items() if n > 1 and n >= total * share / 2})
        often = [(w, n) for w, n in seen.items() if n >= total * share]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64()), pa.array([total] * len(often), pa.int64())],
            names=["word", "n", "total"],
        )

    counts = docs.select(text).mapInArrow(tally, "word string, n long, total long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(round(1 / share))
    return [row.word for row in top.collect()]


def count_tokens(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", limit: int = 512) -> DataFrame:
    """One row per document: the key, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer_json`` is the content of a tokenizers file. Counts equal those of the library over
    the whole text, without special tokens added. A null text counts as empty: 0 bytes, 0 tokens.
    Repeated rows and null keys give a row each; other columns are not carried; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    encoder = WordEncoder(tokenizer_json)
    lengths = {w: len(encoder.ids(w, led=True)) for w in frequent_words(docs, text)}
    shared = spark.sparkContext.broadcast((tokenizer_json, lengths))
    job = uuid.uuid4().hex

    @F.pandas_udf("long")
    def tokens(values: pd.Series) -> pd.Series:
        lookup = worker_cache("lengths", job, lambda: TokenLengths(WordEncoder(shared.value[0]), shared.value[1]))
        return pd.Series([lookup.count(v) if v else 0 for v in values], dtype="int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.select(F.col(key), F.octet_length(whole).cast("long").alias("n_bytes"), tokens(F.col(text)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
