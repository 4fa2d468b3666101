"""Finds the stretches of a corpus that may repeat, without comparing everything with everything.

Texts are rows of units, bytes or words. Every window of a given length gets an
anchor, the smallest hash of the short runs of units in it. Equal windows have
equal anchors, and neighbouring windows mostly share theirs, so a text boils
down to a few stretches of windows. Only stretches whose anchor turns up again
can hold a repeated window. All windows of an anchor then meet in one shard,
where an exact method compares them. Anchors with too many stretches for one
shard are compared window by window instead, by hash and with plain grouping.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import sparkmine
from sparkmine.llm.common import save, spread_if_small
from sparkmine.session import ship_by_value

#: Stretches that one anchor may bring into a shard; anchors with more are compared by window hashes.
SHARD_STRETCHES = 20_000

#: Bytes of stretches in a shard, about.
SHARD_BYTES = 2_000_000

#: Recurring stretches or spans, of some dozen bytes each, that every task may hold at once.
STRETCHES_AT_ONCE = 50_000

#: Bytes of text whose hashes a task holds at a time.
BLOCK_BYTES = 1_000_000

#: Turns a text's UTF-8 bytes into unit codes.
Units = Callable[[bytes], np.ndarray]


def document_number(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The id as a number that is never null: documents without one follow all others."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text), 2))


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` codes from each place on, joined from hashes of half the length."""
    parts, size, total, done = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1, None, 0
    parts ^= parts >> np.uint64(29)
    while True:
        if length & size:
            if total is None:
                total = parts
            else:
                n = len(parts) - done
                total = total[:n] * np.uint64(0xBF58476D1CE4E5B9 + 2 * size) + parts[done:]
            done += size
        if done == length:
            break
        parts = parts[:-size] * np.uint64(0x94D049BB133111EB + 2 * size) + parts[size:]
        size *= 2
    total = total ^ (total >> np.uint64(31))
    total = total * np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` keys from each place on."""
    size = 1
    while 2 * size <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    rest = width - size
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def stretches(codes: np.ndarray, sizes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Stretches of texts laid end to end: text, first window, number of windows, anchor, and whether the anchor stands at several places."""
    room = np.maximum(sizes - window + 1, 0)  # windows of each text
    if not room.sum():
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes = run_hashes(codes, gram)
    low = np.uint64(0xFFFFFFFF)
    keys = window_minima((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), window - gram + 1)
    texts = np.repeat(np.arange(len(sizes)), room)
    places = np.arange(len(texts)) - np.repeat(np.cumsum(room) - room, room)
    at = (keys & low).astype(np.int64)[np.repeat(np.cumsum(sizes) - sizes, room) + places]
    anchors = hashes[at]
    other = texts[1:] != texts[:-1]
    new = np.flatnonzero(np.concatenate(([True], other | (anchors[1:] != anchors[:-1]))))
    moved = np.concatenate(([0], np.cumsum(at[1:] != at[:-1])))
    end = np.concatenate((new[1:], [len(texts)]))
    return texts[new], places[new], end - new, anchors[new].astype(np.int64), moved[end - 1] > moved[new]


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of a batch as bytes, in blocks of about ``most`` bytes, with the place of each block."""
    block, begin, size = [], 0, 0
    for i, text in enumerate(column.cast(pa.large_binary()).to_pylist()):
        block.append(text or b"")
        size += len(block[-1])
        if size >= most:
            yield begin, block
            block, begin, size = [], i + 1, 0
    if block:
        yield begin, block


def anchored(texts: DataFrame, units: Units, window: int, gram: int) -> DataFrame:
    """All stretches of the texts: doc, start, n (windows), anchor and twice (the anchor stands at several places in it)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for begin, block in text_blocks(batch.column("text")):
                codes = [units(t) for t in block]
                text, start, n, anchor, twice = stretches(np.concatenate(codes), np.array([len(c) for c in codes]), window, gram)
                columns = {"doc": docs[begin + text], "start": start.astype(np.int32), "n": n.astype(np.int32), "anchor": anchor, "twice": twice.astype(bool)}
                yield pa.RecordBatch.from_pydict(columns)

    ship_by_value(sparkmine)
    return texts.select("doc", "text").mapInArrow(run, "doc bigint, start int, n int, anchor bigint, twice boolean")


def recurring(found: DataFrame, within: bool) -> DataFrame:
    """The stretches whose anchor recurs, saved, with crowded: whether the anchor has too many for a shard.

    An anchor recurs if two documents have it or, with ``within``, if it stands
    at two places of one. All stretches of an anchor meet in a single shuffle
    that tells so, whatever their number.
    """
    of_anchor = Window.partitionBy("anchor")
    several = lambda column: F.min(column).over(of_anchor) < F.max(column).over(of_anchor)
    again = several("doc") | several("start") | F.max("twice").over(of_anchor) if within else several("doc")
    met = found.select("doc", "start", "n", "anchor", again.alias("again"), (F.count("*").over(of_anchor) > SHARD_STRETCHES).alias("crowded"))
    return save(met.where("again").drop("again"), "recurring")


def marked_texts(read: DataFrame, compared: Column, copied: Column, *others: str) -> DataFrame:
    """doc, text, marks and ``others``: the one table that ``cut_out`` and ``with_spans`` join by doc.

    As both take all its columns and rows, Spark shuffles the texts once for them.
    That is why the marks are numbers in one column: 1 for texts to compare, 2 for whole copies.
    """
    return read.select("doc", "text", *others, (F.when(compared, 1).otherwise(0) + F.when(copied, 2).otherwise(0)).alias("marks"))


def to_compare(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows of marked texts that are to be compared."""
    return batch.filter(pa.array(batch.column("marks").to_numpy() % 2 == 1))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Adds to all texts their merged spans, null if there are none, and whether they are whole copies."""
    return texts.join(spans, "doc", "left").withColumn("copied", F.col("marks") >= 2)


def cut_out(texts: DataFrame, rows: DataFrame, cut: Callable[[bytes, list[tuple[int, int]]], list], kind: str) -> DataFrame:
    """Reads stretches from the marked texts: doc, start, n, anchor and content, which is of type ``kind``.

    ``cut`` takes a text and the (start, n) of its stretches and gives a content for each.
    """
    listed = spread_if_small(save(rows.groupBy("doc").agg(F.collect_set(F.struct("start", "n", "anchor")).alias("found")), "stretches"), STRETCHES_AT_ONCE, "found")
    arrow = {"binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(to_compare, batches):
            for doc, text, found in zip(batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("found").to_pylist(), strict=True):
                content = cut(text, [(f["start"], f["n"]) for f in found])
                columns = {k: pa.array([f[k] for f in found], t) for k, t in (("start", pa.int32()), ("n", pa.int32()), ("anchor", pa.int64()))}
                yield pa.RecordBatch.from_pydict({"doc": pa.array([doc] * len(found), pa.int64())} | columns | {"content": pa.array(content, arrow)})

    ship_by_value(sparkmine)
    return texts.join(listed, "doc").mapInArrow(run, f"doc bigint, start int, n int, anchor bigint, content {kind}")


def in_shards(content: DataFrame, size: int, compare: Callable[[list[tuple[int, int, int, int, bytes]]], Iterator[tuple[int, int, int]]]) -> DataFrame:
    """Compares stretches that share an anchor: ``compare`` gets all rows of a shard and gives spans (doc, begin, end).

    ``size`` is about the bytes of all contents; it sets the number of shards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: set[tuple] = set()
        for batch in batches:
            rows.update(zip(*(c.to_pylist() for c in batch.columns), strict=True))
        spans = list(compare(sorted(rows)))
        yield pa.RecordBatch.from_pydict({name: pa.array([s[i] for s in spans], pa.int64()) for i, name in enumerate(("doc", "begin", "end"))})

    ship_by_value(sparkmine)
    return content.repartition(size // SHARD_BYTES + 1, "anchor").mapInArrow(run, "doc bigint, begin bigint, end bigint")


def by_hash(hashed: DataFrame, window: int, than: str | None) -> DataFrame:
    """Compares single windows by their hashes: spans of those that recur.

    With ``than``, only those that a smaller document (``doc``) or an earlier place (``place``) has too.
    """
    windows = hashed.select("doc", "start", F.posexplode("content").alias("i", "hash")).select("doc", (F.col("start") + F.col("i")).cast("long").alias("begin"), "hash")
    place = F.struct("doc", "begin")
    stats = windows.groupBy("hash").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low.doc < high.doc" if than == "doc" else "low < high")
    after = {"doc": F.col("doc") > F.col("low.doc"), "place": place > F.col("low"), None: F.lit(True)}[than]
    return windows.join(stats, "hash").where(after).select("doc", "begin", (F.col("begin") + window).alias("end"))


def merged(spans: DataFrame) -> DataFrame:
    """One row per document: doc and its spans in order, joined where they touch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = []
            for spans in batch.column("spans").to_pylist():
                row: list[dict] = []
                for begin, end in sorted((s["begin"], s["end"]) for s in spans):
                    if row and begin <= row[-1]["end"]:
                        row[-1]["end"] = max(row[-1]["end"], end)
                    else:
                        row.append({"begin": begin, "end": end})
                joined.append(row)
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_pydict({"doc": batch.column("doc"), "spans": pa.array(joined, kind)})

    ship_by_value(sparkmine)
    listed = spans.groupBy("doc").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    return listed.mapInArrow(run, "doc bigint, spans array<struct<begin: bigint, end: bigint>>")


def gaps(spans: Column, size: Column) -> Column:
    """What lies between, before and after sorted spans of 0 to ``size``."""
    first = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    last = F.concat(F.transform(spans, lambda s: s["begin"]), F.array(size.cast("long")))
    return F.arrays_zip(first.alias("begin"), last.alias("end"))
