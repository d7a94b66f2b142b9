"""Packing documents into sequences of fixed length by best fit with conflicts.

A sequence holds at most ``capacity`` words. It holds no two documents of one source
and no two copies of one text, so that nothing in it predicts its neighbour. Documents
are cut into pieces of ``capacity`` words; full pieces are sequences of their own, and
the last pieces are packed, longest first, in blocks of ``block_pieces``.

Open sequences stand in order of the room that they have left. Each has a bitmap of its
sources and one of its duplicate clusters. A piece goes to the tightest sequence that has
room and shares no bit with it: the search starts at the piece's length and goes on to
roomier sequences until one is compatible, or opens a new one.

Documents are dealt out evenly before packing, so a source that fills whole files meets
the others. Documents that are stored in training order keep it with ``in_order``: each block
takes the next ones, and sequences are numbered by their earliest document. A block leaves a few sequences part-filled; with thousands of pieces to a block
that is little. Nothing is dropped or shortened: joined in order, a document's pieces give
its text, apart from the white space between pieces.

Texts without words, null ones included, are placed as one piece of no words. Rows with a
null source form one source. Repeated rows are copies of each other. Clusters are equal
texts unless a column names them. An empty table gives no sequences.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.common import text_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def best_fit(pieces: list[tuple[int, object, object]], capacity: int, one_per_source: bool = True) -> list[int]:
    """The sequence of each piece, given as (words, source, cluster)."""
    source_bits: dict = {}
    cluster_bits: dict = {}
    open_: list[tuple[int, int]] = []  # room left and number of each sequence, in order
    sources: list[int] = []
    clusters: list[int] = []
    place = [0] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        words, source, cluster = pieces[i]
        source_bit = 1 << source_bits.setdefault(source, len(source_bits)) if one_per_source else 0
        cluster_bit = 1 << cluster_bits.setdefault(cluster, len(cluster_bits))
        at = bisect_left(open_, (words, -1))
        while at < len(open_) and (sources[open_[at][1]] & source_bit or clusters[open_[at][1]] & cluster_bit):
            at += 1
        if at < len(open_):
            room, n = open_.pop(at)
        else:
            room, n = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        sources[n] |= source_bit
        clusters[n] |= cluster_bit
        insort(open_, (room - words, n))
        place[i] = n
    return place


def cut(text: str, capacity: int) -> list[tuple[int, str]]:
    """``text`` in pieces of ``capacity`` words and a rest, as (words, text)."""
    pieces, begin, end, words = [], 0, 0, 0
    for word in WORD.finditer(text):
        if words == capacity:
            pieces.append((words, text[begin:end]))
            begin, words = word.start(), 0
        end, words = word.end(), words + 1
    return [*pieces, (words, text[begin:])]


def pack_documents(docs: DataFrame, capacity: int = 1024, cluster: str | None = None, one_per_source: bool = True,
                   block_pieces: int = 4000, block_chars: int = 1 << 24, in_order: bool = False) -> DataFrame:
    """One row per piece: its sequence ``pack_id``, its ``slot`` there, doc_id, the number of
    the piece in its document, n_words and text. ``in_order`` needs ``docs`` as read from files."""
    columns = ["pack_id", "slot", "doc_id", "piece", "n_words", "text"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.string()]

    def pack(batches):
        first = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # the documents' last pieces: words, source, cluster, doc_id, piece, text, number
        chars = 0

        def batch(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

        def packed():
            nonlocal chars
            slots: dict[int, int] = {}
            numbers: dict[int, int] = {}  # a sequence has the number of its earliest piece
            rows = []
            for n, (words, _, _, doc_id, piece, text, number) in zip(best_fit([w[:3] for w in waiting], capacity, one_per_source), waiting):
                slots[n] = slots.get(n, -1) + 1
                rows.append((numbers.setdefault(n, number), slots[n], doc_id, piece, words, text))
            waiting.clear()
            chars = 0
            return batch(rows)

        for part in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            full = []
            for doc_id, source, copy, text in zip(*(c.to_pylist() for c in part.columns)):
                *whole, rest = cut(text, capacity)
                for piece, (words, own) in enumerate(whole):
                    full.append((first, 0, doc_id, piece, words, own))
                    first += 1
                waiting.append((rest[0], source, copy, doc_id, len(whole), rest[1], first))
                first += 1
                chars += len(rest[1])
                if len(waiting) >= block_pieces or chars >= block_chars:
                    yield packed()
            if full:
                yield batch(full)
        if waiting:
            yield packed()

    copies = F.xxhash64(text_of()) if cluster is None else F.col(cluster)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns_in = [F.col("doc_id"), F.col("source"), copies.alias("copy"), text_of().alias("text")]
    if in_order:
        place = ["file_name", "row_index"]
        dealt = docs.select(*columns_in, *[f"_metadata.{c}" for c in place]).repartitionByRange(parts, *place).sortWithinPartitions(*place).drop(*place)
    else:
        dealt = docs.select(*columns_in).repartition(parts)
    return dealt.mapInArrow(pack, "pack_id long, slot int, doc_id long, piece int, n_words long, text string")
