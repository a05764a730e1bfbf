"""Packing of tokenized documents into training sequences of a fixed length.

Each task keeps a bounded number of open sequences. A document goes whole into the open sequence
that it fills best; when it fits nowhere, the fullest one is closed. What is still open at the end
of a task is laid end to end with that of neighbouring tasks and cut at sequence borders.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geolake.llm.tokens import TokenIds, WordEncoder
from geolake.llm.workers import release_memory, worker_cache
from geolake.session import stored

#: Open sequences of a task: 64 of 4096 ids take about a megabyte.
OPEN_SEQUENCES = 64

#: Tasks whose leftovers are merged together: at most this times OPEN_SEQUENCES sequences.
MERGED_TASKS = 32

_PIECES = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, is_open boolean"


class _Packer:
    """The open sequences of one task; ``done`` receives the pieces of each closed one."""

    def __init__(self, size: int, first_id: int, open_sequences: int):
        self.size, self.next_id, self.limit = size, first_id, open_sequences
        self.room: list[tuple[int, int]] = []  # (free places, sequence), fullest first
        self.pieces: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def _close(self, sequence: int, is_open: bool = False) -> None:
        self.done += [(*piece, sequence, offset, is_open) for offset, *piece in self.pieces.pop(sequence)]

    def add(self, key, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.size:  # these fill a sequence each
            self.pieces[self.next_id] = [(0, key, start, self.size, total, ids[4 * start : 4 * (start + self.size)])]
            self._close(self.next_id)
            self.next_id += 1
            start += self.size
        length = total - start
        if not length:
            return
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            free, sequence = self.room.pop(at)
        else:
            if len(self.room) >= self.limit:
                self._close(self.room.pop(0)[1])
            free, sequence = self.size, self.next_id
            self.next_id += 1
            self.pieces[sequence] = []
        self.pieces[sequence].append((self.size - free, key, start, length, total, ids[4 * start :]))
        if free == length:
            self._close(sequence)
        else:
            insort(self.room, (free - length, sequence))

    def finish(self) -> None:
        for _, sequence in self.room:
            self._close(sequence, is_open=True)
        self.room = []


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    size: int = 4096,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` ids.

    Columns: the key, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``
    (ids of the document with the closing ``end_id``), ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps from 0). Every id of every
    document lies in exactly one piece. A null or empty text is just ``end_id``. Repeated rows are
    packed once each, null keys stay null, other columns are not carried, and an empty table gives
    no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    job = uuid.uuid4().hex
    kind = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_cache("ids", job, lambda: TokenIds(WordEncoder(shared.value)))
        packer = _Packer(size, TaskContext.get().partitionId() << 40, open_sequences)
        closing, key_type = np.array([end_id], "<u4").tobytes(), None

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.done, strict=True)) or [()] * 8
            packer.done = []
            types = [key_type, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
            names = ["key", "start", "length", "doc_tokens", "ids", "sequence_id", "offset", "is_open"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            key_type = batch.column(0).type
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(name, encoder.encode(value.as_py() or "") + closing)
                if len(packer.done) >= 2000:
                    yield rows()
        if key_type is not None:
            packer.finish()
            yield rows()
        release_memory()

    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(pack, f"key {kind}, {_PIECES}")
    packed = stored(packed, "packed-pieces")
    closed = packed.filter(~F.col("is_open")).drop("is_open")
    return closed.unionByName(_merged(packed.filter("is_open").drop("is_open"), size)).withColumnRenamed("key", key)


def _merged(left: DataFrame, size: int) -> DataFrame:
    """Lay the pieces of open sequences end to end within each group of tasks and cut at borders."""
    group = F.shiftright("sequence_id", 40) / MERGED_TASKS
    line = Window.partitionBy("group").orderBy("sequence_id", "offset").rowsBetween(Window.unboundedPreceding, -1)
    # The order needs no ids: they join their place afterwards and never pass through the window.
    placed = (
        left.select(F.floor(group).alias("group"), "sequence_id", "offset", "length")
        .withColumn("before", F.coalesce(F.sum("length").over(line), F.lit(0)))
        .withColumn("sequence", F.explode(F.sequence(F.floor(F.col("before") / size), F.floor((F.col("before") + F.col("length") - 1) / size))))
    )
    cut_from = F.greatest(F.col("sequence") * size - F.col("before"), F.lit(0))
    cut_to = F.least((F.col("sequence") + 1) * size - F.col("before"), F.col("length"))
    placed = placed.select("sequence_id", "offset", "group", "sequence", "before", cut_from.alias("cut_from"), cut_to.alias("cut_to"))
    # Sequence numbers of merged leftovers follow those of the group's first task, from the half up.
    number = F.shiftleft(F.col("group") * MERGED_TASKS, 40) + F.lit(1 << 39) + F.col("sequence")
    return left.join(placed, ["sequence_id", "offset"]).select(
        "key",
        (F.col("start") + F.col("cut_from")).alias("start"),
        (F.col("cut_to") - F.col("cut_from")).alias("length"),
        "doc_tokens",
        F.expr("substring(ids, int(4 * cut_from + 1), int(4 * (cut_to - cut_from)))").alias("ids"),
        number.alias("sequence_id"),
        (F.col("before") + F.col("cut_from") - F.col("sequence") * size).alias("offset"),
    )
