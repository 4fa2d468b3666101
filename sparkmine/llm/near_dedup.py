"""Near-duplicate documents by DartMinHash signatures.

A text is a set of shingles, runs of five words, with a weight each. Hashed darts
fall on every shingle's region of weight and rank; where they fall depends on the
shingle alone. A signature keeps, for each of 64 coordinates, the dart of lowest rank
that hits the text. Two texts agree in a coordinate as often as their weighted
Jaccard similarity says. Texts that agree in a whole band of coordinates are
candidates, and candidates are then compared shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import sparkmine
from sparkmine.llm.common import save, spread_if_small
from sparkmine.llm.repeats import document_number, run_hashes, text_blocks
from sparkmine.session import ship_by_value

SHINGLE = 5
SIMILAR = 0.8

#: 16 bands of 4 coordinates: a pair of similarity 0.8 is missed about twice in 10,000 times.
BANDS, BAND = 16, 4

#: Texts handled at a time at most: each one takes some 400 darts, however short it is.
TEXTS = 500


def mixed(codes: np.ndarray, salt: int) -> np.ndarray:
    """A hash of each code."""
    codes = codes + np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def uniform(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(11)).astype(float) / 2.0**53


def poisson_steps(mean: float) -> np.ndarray:
    """Cumulated chances of 0, 1, 2 ... darts in a region of area ``mean``."""
    most = int(mean + 12 * math.sqrt(mean) + 12)
    return np.cumsum([math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(most)])


def shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct shingles and how often each occurs. A text of under five words is one shingle."""
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    if not len(codes):
        return codes, np.empty(0, np.int64)
    return np.unique(run_hashes(codes, min(SHINGLE, len(codes))), return_counts=True)


def throw(elements: np.ndarray, weights: np.ndarray, texts: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, rank and number of all darts that hit: those below an element's weight and of a rank below its text's ``reach``.

    The plane is cut into strips of weight one, and of rank up to 1/64, 1/32, 1/16 and so on.
    A region holds as many darts as its hash says, on average its area.
    """
    strips = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), strips)
    strip = np.arange(len(owner)) - np.repeat(np.cumsum(strips) - strips, strips)
    cells, text = mixed(elements[owner] + strip.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), 1), texts[owner]
    found, low, high, level = [], 0.0, 1 / 64, 2
    while low < reach.max(initial=0):
        within = np.flatnonzero(reach[text] > low)
        region = mixed(cells[within], level)
        count = np.searchsorted(poisson_steps(high - low), uniform(region), side="right")
        at = np.repeat(np.arange(len(within)), count)
        number = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        darts = mixed(region[at] + number.astype(np.uint64), 0)
        rank, weight = low + (high - low) * uniform(mixed(darts, 1)), strip[within[at]] + uniform(mixed(darts, 2))
        hit = (rank < reach[text[within[at]]]) & (weight < weights[owner[within[at]]])
        found.append((text[within[at]][hit], rank[hit], darts[hit]))
        low, high, level = high, 2 * high, level + 1
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0), np.empty(0, np.uint64))


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """One row of ``size`` darts for each weighted set. No set may be empty."""
    made = np.zeros((len(sets), size), np.uint64)
    elements, weights = np.concatenate([e for e, _ in sets]), np.concatenate([w for _, w in sets]).astype(float)
    texts = np.repeat(np.arange(len(sets)), [len(e) for e, _ in sets])
    # So many darts leave a coordinate empty in one text of seven; these get twice the reach and another try.
    reach = (size * math.log(size) + 2 * size) / np.bincount(texts, weights, len(sets))
    while reach.any():
        text, rank, darts = throw(elements, weights, texts, reach)
        cell = text * size + (darts % np.uint64(size)).astype(np.int64)
        order = np.lexsort((rank, cell))
        cell, first = np.unique(cell[order], return_index=True)
        full = np.bincount(cell // size, minlength=len(sets)) == size
        kept = full[cell // size]
        made.reshape(-1)[cell[kept]] = darts[order][first][kept]
        reach = np.where(full, 0, 2 * reach)
        left = reach[texts] > 0
        elements, weights, texts = elements[left], weights[left], texts[left]
    return made


def _in_blocks(batch: pa.RecordBatch, counted: bool) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    docs = batch.column("doc").to_numpy()
    for at in range(0, len(docs), TEXTS):
        for begin, texts in text_blocks(batch.column("text").slice(at, TEXTS)):
            sets = [(e, n if counted else np.ones(len(e))) for e, n in map(shingles, texts)]
            some = np.array([i for i, (e, _) in enumerate(sets) if len(e)], np.int64)
            yield docs[at + begin + some], [sets[i] for i in some]


def band_keys(texts: DataFrame, counted: bool) -> DataFrame:
    """doc and the keys of its bands, for all texts with a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, sets in _in_blocks(batch, counted):
                if len(docs):
                    parts = signatures(sets, BANDS * BAND).reshape(len(docs), BANDS, BAND)
                    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
                    for i in range(BAND):
                        keys = mixed(keys ^ parts[:, :, i], i + 1)
                    yield pa.RecordBatch.from_pydict({"doc": docs, "keys": pa.array(list(keys.astype(np.int64)), pa.list_(pa.int64()))})

    ship_by_value(sparkmine)
    return texts.select("doc", "text").mapInArrow(run, "doc bigint, keys array<bigint>")


def shingle_sets(texts: DataFrame, counted: bool) -> DataFrame:
    """doc and its shingles as an array; with ``counted``, the second occurrence of a shingle is an element of its own, and so on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, sets in _in_blocks(batch, counted):
                every = [np.concatenate([mixed(e[n > i], i) for i in range(int(n.max()))]).astype(np.int64) for e, n in sets]
                yield pa.RecordBatch.from_pydict({"doc": docs, "elements": pa.array(every, pa.list_(pa.int64()))})

    ship_by_value(sparkmine)
    return texts.select("doc", "text").mapInArrow(run, "doc bigint, elements array<bigint>")


def linked(pairs: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """The pairs, of a and b, whose sets are at least so similar."""
    both = pairs.join(sets.select(F.col("doc").alias("a"), F.col("elements").alias("x")), "a").join(sets.select(F.col("doc").alias("b"), F.col("elements").alias("y")), "b")
    common, total = F.size(F.array_intersect("x", "y")), F.size("x") + F.size("y")
    return both.where(common >= F.lit(similar) * (total - common)).select("a", "b")


def matchable(sets: DataFrame, similar: float) -> DataFrame:
    """The sets that may have a set of another group so similar: enough of their elements occur in several groups."""
    elements = sets.select("doc", "group", F.explode("elements").alias("element"))
    split = elements.groupBy("element").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g < h")
    common = elements.join(split, "element").groupBy("doc").agg(F.count("*").alias("common"))
    enough = F.col("common") >= F.lit(similar) * F.size("elements") - 1e-9
    return save(sets.join(common, "doc").where(enough).drop("common"), "matchable")


def rare_pairs(sets: DataFrame, similar: float) -> DataFrame:
    """Pairs, of a and b, from different groups that hold all pairs of at least such similarity.

    Similar sets lack at most a fixed share of each other's elements, so they have
    one in common among that share, plus one, of each set's rarest elements. After
    the first one in common, enough elements must be left in both sets.
    """
    for _ in range(2):  # sets that leave take elements with them that others counted on
        sets = matchable(sets, similar)
    elements = sets.select("doc", "group", F.explode("elements").alias("element"))
    counts = elements.groupBy("element").agg(F.count("*").alias("n"))
    ranked = elements.join(counts, "element").groupBy("doc", "group").agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("ranked"))
    size = F.size("ranked")
    needed = size - F.ceil(F.lit(similar) * size - 1e-9) + 1
    rare = ranked.select("doc", "group", size.alias("size"), F.posexplode(F.slice("ranked", F.lit(1), needed.cast("int"))).alias("at", "r")).where("r.n > 1")
    a = save(rare.select("doc", "group", "r.element", "size", (F.col("size") - F.col("at")).alias("left")), "rare-shingles")
    b = a.select("element", *(F.col(c).alias(f"other_{c}") for c in ("doc", "group", "size", "left")))
    common = F.lit(similar / (1 + similar)) * (F.col("size") + F.col("other_size")) - 1e-9
    fits = (a["element"] == b["element"]) & (F.col("group") < F.col("other_group")) & (F.least("left", "other_left") >= common)
    return a.join(b, fits).select(F.col("doc").alias("a"), F.col("other_doc").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """doc and group, the smallest document it is linked to over any number of links."""
    ends = save(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = save(ends.groupBy(F.col("a").alias("doc")).agg(F.least("doc", F.min("b")).alias("group")), "groups")
    while True:
        near = ends.join(groups.select(F.col("doc").alias("b"), "group"), "b").groupBy(F.col("a").alias("doc")).agg(F.min("group").alias("near"))
        lower = groups.join(near, "doc").select("doc", F.least("group", "near").alias("lower"), F.col("group").alias("old"))
        ahead = groups.select(F.col("doc").alias("lower"), F.col("group").alias("ahead"))
        groups = save(lower.join(ahead, "lower").select("doc", F.least("lower", "ahead").alias("group"), "old"), "groups")
        if groups.where("group < old").isEmpty():
            return groups.select("doc", "group")


def near_duplicates(docs: DataFrame, similar: float = SIMILAR, counted: bool = False) -> DataFrame:
    """Groups documents whose shingles have a Jaccard similarity of ``similar`` or more, directly or over others.

    Returns for every row the columns of ``docs``, group (the number of the
    group's first document, which is its doc_id if it has one) and first
    (true for one row of that document); input columns of these names give way. With ``counted``, shingles weigh as often as they occur. Null
    texts and texts without words are alone in their group. Repeated rows with
    an id are the same document.
    """
    key = F.struct(F.xxhash64("text"), F.octet_length("text"))
    columns = [c for c in docs.columns if c not in ("group", "first")]
    read = docs.select(F.struct(*columns).alias("row"), "text", document_number().alias("doc"), key.alias("key"))
    spoken = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    copied = read.where(spoken).groupBy("key").agg(F.min("doc").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    copied = spread_if_small(save(copied, "copied-texts"))
    marked = read.join(copied, "key", "left").withColumn("original", F.coalesce("original", "doc"))
    texts = marked.where(spoken & (F.col("doc") == F.col("original")))

    bands = band_keys(texts, counted).select("doc", F.explode("keys").alias("band")).distinct()
    bands = save(bands, "bands")
    shared = bands.groupBy("band").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    members = save(bands.join(shared.select("band", "low"), "band"), "candidates")
    sets = save(shingle_sets(texts.join(spread_if_small(save(members.select("doc").distinct(), "compared")), "doc"), counted), "shingles")

    # In each band, the first document is compared with all others, then the one with the most links so far.
    tried = members.where("doc > low").select(F.col("low").alias("a"), F.col("doc").alias("b")).distinct()
    links = save(linked(tried, sets, similar), "links")
    groups = components(links)
    degrees = links.select(F.explode(F.array("a", "b")).alias("doc")).groupBy("doc").agg(F.count("*").alias("degree"))
    for last in (False, True):
        placed = members.join(groups, "doc", "left").join(degrees, "doc", "left").select("band", "doc", F.coalesce("group", "doc").alias("group"), F.coalesce("degree", F.lit(0)).alias("degree"))
        placed = save(placed, "placed")
        open_bands = placed.groupBy("band").agg(F.min("group").alias("g"), F.max("group").alias("h"), F.max(F.struct("degree", "doc", "group")).alias("lead")).where("g < h")
        if last:  # what is still apart is compared where it shares a rare shingle
            apart = placed.join(open_bands.select("band"), "band").select("doc", "group").distinct()
            tried = rare_pairs(sets.join(apart, "doc"), similar)
        else:
            tried = placed.join(open_bands, "band").where("group != lead.group").select(F.col("lead.doc").alias("a"), F.col("doc").alias("b"))
        links = save(links.unionByName(linked(tried.distinct(), sets, similar)), "links")
        groups = components(links)
    groups = spread_if_small(groups.withColumnRenamed("doc", "original"))
    group = F.coalesce("group", "original")
    told = marked.join(groups, "original", "left").select("row", "doc", group.alias("group"))
    leads = F.col("doc") == F.col("group")
    repeated = save(read.groupBy("doc").agg(F.count("*").alias("n")).where("n > 1").select("doc"), "repeated-documents")
    if repeated.isEmpty():
        return told.select("row.*", "group", leads.alias("first"))
    # Rows of one document may all lead their group; saved with a number each, one of them is picked.
    repeated = spread_if_small(repeated)
    rows = save(told.join(repeated, "doc", "left_semi").withColumn("place", F.monotonically_increasing_id()), "repeated-rows")
    picked = rows.where(leads).groupBy("doc").agg(F.min(F.struct(F.xxhash64("row.text"), "place")).alias("least")).select("least.place", F.lit(True).alias("picked"))
    chosen = rows.join(spread_if_small(save(picked, "picked-rows")), "place", "left").select("row.*", "group", F.coalesce("picked", F.lit(False)).alias("first"))
    return told.join(repeated, "doc", "left_anti").select("row.*", "group", leads.alias("first")).unionByName(chosen)
