"""Packing tokens into training sequences of fixed length by first-fit decreasing.

Each document's tokens, with an end token behind them, are cut every ``capacity`` tokens.
Full pieces are sequences of their own. What is left of the documents is dealt at random
into groups of about ``group_pieces``, and each group is packed by itself: the longest piece
first, each into the first sequence that has room for it. A tournament tree over the
sequences, whose nodes hold the most room below them, finds that one in a few steps.

The end of each group is a few part-filled sequences. With thousands of pieces to a group
they are few against the others. No token is dropped or repeated.

Texts are tokenised once, where they lie, and stored. Only the pieces that are packed are
shuffled, so a group's memory is bounded by ``group_pieces`` times ``capacity``, however long
the documents are. Pieces are numbered as they are stored, so documents that share an id,
and repeated rows, are packed like others. Null and empty texts are one end token. An empty
table gives no sequences.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.common import text_of
from learnlens.llm.tokens import encoder
from learnlens.runtime import store


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """The sequence of each length, taken in the given order."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    place = []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        place.append(node - leaves)
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return place


def cut_tokens(docs: DataFrame, tokenizer: str, capacity: int, end_token: int) -> DataFrame:
    """One row per piece of a document, numbered in a way that a repeated task keeps."""
    end = np.uint32(end_token).tobytes()
    columns = ["number", "doc_id", "start", "length", "doc_tokens", "tokens"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches):
        encode, number = encoder(tokenizer), TaskContext.get().partitionId() << 33
        for part in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                ids = encode(text) + end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start:start + 4 * capacity]
                    rows.append((number, doc_id, start // 4, len(piece) // 4, len(ids) // 4, piece))
                    number += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    return docs.select(F.col("doc_id").cast("long"), text_of()) \
        .mapInArrow(cut, "number long, doc_id long, start long, length long, doc_tokens long, tokens binary")


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_token: int = 1, group_pieces: int = 8192) -> DataFrame:
    """One row per piece: doc_id, where it starts there, its ``length``, the document's ``doc_tokens``,
    ``sequence_id``, the ``offset`` there, and ``tokens`` as little-endian unsigned 32-bit ids."""
    pieces = store(cut_tokens(docs, tokenizer, capacity, end_token), "tokens")
    left = pieces.where(F.col("length") < capacity)
    groups = max(1, math.ceil(left.count() / group_pieces))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("number", "ascending")])
        lengths = table.column("length").to_pylist()
        offsets, names, filled, ids = [], [], {}, {}
        for n, length, number in zip(first_fit(lengths, capacity), lengths, table.column("number").to_pylist()):
            offsets.append(filled.get(n, 0))
            filled[n] = offsets[-1] + length
            names.append(ids.setdefault(n, number))  # a sequence is named after its first piece
        return table.drop(["number", "group"]).append_column("sequence_id", pa.array(names, pa.int64())) \
            .append_column("offset", pa.array(offsets, pa.int64()))

    columns = "doc_id long, start long, length long, doc_tokens long, tokens binary, sequence_id long, offset long"
    packed = left.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups))).groupBy("group").applyInArrow(pack, columns)
    full = pieces.where(F.col("length") == capacity) \
        .select("doc_id", "start", "length", "doc_tokens", "tokens", F.col("number").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return full.unionByName(packed)
