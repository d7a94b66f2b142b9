"""Shards of near-equal bytes by histogram sort.

Documents are sorted by a key and cut at splitters. The splitters are found by
counting: each round counts the exact bytes of all documents in even cells of
the ranges where splitters can lie, and goes on with the one cell that holds
each, until the bytes below every splitter meet the tolerance. Only then do the
documents move, once.

The key is a hash of the text followed by a hash of the id. So equal texts stand
together and share a shard. Only a group of copies that is larger than ``LARGEST_WHOLE``
of a shard may be cut, between documents; a smaller one puts a shard off its size by half
the group at most.

A null text has no bytes. Every document weighs one byte more than its text, so
empty ones are spread too. Repeated rows each count. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.llm.common import boxed, text_of
from learnlens.runtime import store

KEY_BITS, ID_BITS, CELL_BITS = 62, 24, 10
LARGEST_WHOLE = 0.1


def with_key(docs: DataFrame) -> DataFrame:
    """Each document as ``doc`` with its ``sort_key`` and ``size``."""
    of_text = F.shiftrightunsigned(F.xxhash64(text_of("doc.text")), 64 - KEY_BITS + ID_BITS)
    key = F.shiftleft(of_text, ID_BITS) + F.shiftrightunsigned(F.xxhash64("doc.doc_id", F.lit(1)), 64 - ID_BITS)
    return boxed(docs).select("doc", key.alias("sort_key"), (F.octet_length(text_of("doc.text")) + 1).cast("long").alias("size"))


def _cell_bits(bits: int) -> int:
    """The width of the cells of a range. On the way down, one round has cells of exactly one text."""
    return ID_BITS if ID_BITS < bits <= ID_BITS + CELL_BITS else max(0, bits - CELL_BITS)


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Keys that cut ``sizes`` (sort_key, size) into ``shards`` parts of near-equal
    size: part i holds the keys from splitter i - 1 up to, not including, splitter i.
    A round brings at most ``2 ** CELL_BITS`` counts per splitter to the driver."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    wanted = [total * i / shards for i in range(1, shards)]
    found: dict[int, int] = {}
    open_ranges = {i: (0, KEY_BITS, 0) for i in range(shards - 1)}  # first key, width in bits, bytes below
    while open_ranges:
        counts = _count_cells(sizes, sorted({(low, bits) for low, bits, _ in open_ranges.values()}))
        for i, (low, bits, below) in list(open_ranges.items()):
            step = _cell_bits(bits)
            cell, end = low, below
            for cell, size in counts[low, bits]:
                end = below + size
                if end >= wanted[i]:
                    break
                below = end
            off, key = min((abs(wanted[i] - below), cell), (abs(end - wanted[i]), cell + 2**step))
            one_text = step == ID_BITS and end - below <= LARGEST_WHOLE * total / shards
            if step == 0 or one_text or off <= tolerance * total / shards:
                found[i] = key
                del open_ranges[i]
            else:
                open_ranges[i] = (cell, step, below)
    return [found[i] for i in sorted(found)]


def _count_cells(sizes: DataFrame, ranges: list[tuple[int, int]]) -> dict:
    """The bytes in each cell of each range (first key, width in bits), by the cell's first key."""
    at = F.lit(None)
    for low, bits in ranges:
        step = _cell_bits(bits)
        cell = F.shiftleft(F.shiftright(F.col("sort_key") - low, step), step) + low
        at = F.when((F.col("sort_key") >= low) & (F.col("sort_key") < low + 2**bits),
                    F.struct(F.lit(low).cast("long").alias("low"), F.lit(bits).alias("bits"), cell.alias("cell"))).otherwise(at)
    rows = sizes.select(at.alias("at"), "size").where(F.col("at").isNotNull()).groupBy("at").agg(F.sum("size").alias("size"))
    counts: dict = {r: [] for r in ranges}
    for row in rows.orderBy("at").collect():
        counts[row["at"]["low"], row["at"]["bits"]].append((row["at"]["cell"], row["size"]))
    return counts


def write_shards(docs: DataFrame, path: str, shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """Write the documents to ``path`` with a folder for each shard, sorted, and return
    them as read from there with ``size``, ``shard`` and ``slot``, their place in the
    shard. These replace columns of the same names."""
    keyed = with_key(docs)
    splitters = find_splitters(store(keyed.select("sort_key", "size"), "shard-keys"), shards, tolerance)
    shard = F.lit(0)
    for s in splitters:
        shard = shard + (F.col("sort_key") >= s).cast("int")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = keyed.withColumn("shard", shard).repartitionByRange(parts, "sort_key", "doc.doc_id") \
        .sortWithinPartitions("shard", "sort_key", "doc.doc_id").select("doc", "size", F.monotonically_increasing_id().alias("place"), "shard")
    placed.write.partitionBy("shard").parquet(path)
    # The upper bits of a place name the task that wrote the row.
    written = docs.sparkSession.read.schema(placed.schema).parquet(path).withColumn("part", F.shiftright("place", 33))
    counts = written.groupBy("shard", "part").agg(F.count("*").alias("rows"), F.min("place").alias("begin"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    slots = written.join(counts.withColumn("start", before), ["shard", "part"])
    return slots.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")],
                        "size", "shard", (F.col("start") + F.col("place") - F.col("begin")).alias("slot"))
