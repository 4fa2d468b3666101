"""Exact substring deduplication with suffix arrays.

Finds every byte string of a given length that stands at two places of a corpus,
in different documents or in one. Stretches of text that may repeat are dealt
into shards, equal strings into the same one, so that shards need not be merged.
Each shard gets a suffix array, by Larsson and Sadakane's refinement, and the
length of the prefix that neighbouring suffixes share, by Kasai's rule. Passages
of a given number of words are found in the same way, with a code for each word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import sparkmine
from sparkmine.llm import repeats
from sparkmine.llm.common import save, spread_if_small
from sparkmine.llm.phrase_dedup import SPACE, word_codes
from sparkmine.llm.repeats import run_hashes, to_compare
from sparkmine.session import ship_by_value

LENGTH = 400

#: Bytes that are hashed to choose anchors.
GRAM = 32

#: Words that are hashed to choose anchors of passages.
WORD_GRAM = 8

#: Bytes of a word's code.
CODE = 4

#: Ends every piece of a shard's text; no UTF-8 text has this byte.
END = b"\xff"


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Order of all suffixes of an array of bytes by their first ``depth`` bytes at least.

    They are sorted by eight bytes first. Then only groups that are still tied
    are refined, each round by the rank of what follows, which doubles the depth.
    """
    n = len(text)
    word = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    for size in (1, 2, 4):
        word = (word[:-size] << np.uint64(8 * size)) | word[size:]
    word = word[:n]
    order = np.argsort(word).astype(np.int32)
    rank = np.empty(n + 1, np.int32)
    rank[n] = -1

    def rerank(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Ranks the suffixes at ``places`` of the order, whose keys are sorted; gives the places still tied."""
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        rank[order[places]] = places[np.maximum.accumulate(np.where(new, np.arange(len(places), dtype=np.int32), 0))]
        alone = new & np.concatenate((new[1:], [True]))
        return places[~alone]

    tied = rerank(np.arange(n, dtype=np.int32), word[order])
    del word
    size = 8
    while len(tied) and size < depth:
        suffixes = order[tied]
        keys = rank[suffixes].astype(np.int64) * (n + 1) + rank[np.minimum(suffixes + size, n)] + 1
        by = np.argsort(keys)
        order[tied] = suffixes[by]
        tied = rerank(tied, keys[by])
        size *= 2
    # Equal ones go by place, so that two neighbours are mostly followed by two neighbours.
    keys = rank[order[tied]].astype(np.int64) * n + order[tied]
    keys.sort()
    order[tied] = keys % n
    return order


def shared_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, the length of the prefix that it shares with the one before it in the order.

    By Kasai's rule the length falls by one from a place to the next as long as
    the bytes before the two suffixes are equal. Only where they differ are
    suffixes compared, eight bytes at a time.
    """
    n = len(text)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    place = np.arange(n, dtype=np.int32)
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (before[:-1] >= 0) & (before[1:] == before[:-1] + 1) & (text[:-1] == text[np.maximum(before[1:] - 1, 0)])
    padded = np.concatenate((text, np.zeros(16, np.uint8)))
    word = padded.astype(np.uint64)
    for size in (1, 2, 4):
        word = (word[:-size] << np.uint64(8 * size)) | word[size:]
    heads = np.flatnonzero(~follows & (before >= 0))
    length = np.zeros(n, np.int32)
    active = heads
    while len(active):
        a, b = active + length[active], before[active] + length[active]
        inside = np.maximum(a, b) < n
        active, a, b = active[inside], a[inside], b[inside]
        differ = word[a] ^ word[b]
        same = differ == 0
        rest = active[~same]
        top = differ[~same]
        equal = np.zeros(len(rest), np.int32)
        for k in range(1, 8):
            equal += top < (np.uint64(1) << np.uint64(64 - 8 * k))
        length[rest] += equal
        active = active[same]
        length[active] += 8
    length = np.minimum(length, n - np.maximum(place, before))
    start = np.maximum.accumulate(np.where(follows, 0, place))
    return np.where(follows, np.maximum(length[start] - (place - start), 0), length)


def repeated_starts(pieces: list[bytes], length: int, later: bool = False) -> list[np.ndarray]:
    """For each piece, the places where a string of ``length`` bytes begins that begins at another place of any piece too.

    With ``later``, the other place must come before it.
    """
    text = np.frombuffer(END.join(pieces) + END, np.uint8)
    order = suffix_array(text, length)
    shared = shared_prefixes(text, order)
    long = shared[order] >= length
    either = np.zeros(len(text), bool)
    if later:
        new = np.flatnonzero(~long)  # where another string begins in the order
        first = np.repeat(np.minimum.reduceat(order, new), np.diff(np.concatenate((new, [len(order)]))))
        either[order] = order != first
    else:
        either[order] = long | np.concatenate((long[1:], [False]))
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes + 1) - sizes - 1
    return [np.flatnonzero(either[b : b + max(s - length + 1, 0)]) for b, s in zip(begins, sizes, strict=True)]


def compare(length: int, rows: list[tuple[int, int, int, int, bytes]], step: int = 1, later: bool = False) -> Iterator[tuple[int, int, int]]:
    """Spans of repeated strings in stretches of (doc, start, n, anchor, content). Strings begin at multiples of ``step``.

    A stretch that stands at several places is repeated as a whole. Only anchors
    with a stretch that stands at one place need the suffix array. With
    ``later``, a string's first place is not among the spans. Then the first
    places of all stretches are compared.
    """
    at: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
    for doc, start, _, anchor, content in rows:
        at.setdefault((anchor, content), []).append((doc, start))
    single = {anchor for (anchor, _), places in at.items() if later or len(places) == 1}
    sorted_ones = [key for key in at if key[0] in single]
    starts = dict(zip(sorted_ones, repeated_starts([content for _, content in sorted_ones], length, later), strict=True)) if sorted_ones else {}
    for key, places in at.items():
        if later:
            for doc, start in places[1:]:
                yield doc, start, start + len(key[1])
            places = places[:1]
        if len(places) > 1:
            runs = [(0, len(key[1]))]
        elif len(found := starts[key][starts[key] % step == 0]):
            breaks = np.flatnonzero(np.diff(found) > length)
            runs = list(zip(found[np.concatenate(([0], breaks + 1))].tolist(), (found[np.concatenate((breaks, [len(found) - 1]))] + length).tolist(), strict=True))
        else:
            continue
        for doc, start in places:
            for begin, end in runs:
                yield doc, start + begin, start + end


def word_code(number: int) -> bytes:
    """Only the first byte of a code is above 127, so equal strings of codes begin at the same byte of a code."""
    return bytes((128 | number >> 21, number >> 14 & 127, number >> 7 & 127, number & 127))


def compare_words(length: int, rows: list[tuple[int, int, int, int, bytes]], later: bool = False) -> Iterator[tuple[int, int, int]]:
    """Like ``compare``, with starts, lengths and spans in words."""
    listed = [content.split() for *_, content in rows]
    codes = {word: word_code(i) for i, word in enumerate(sorted(set().union(*listed)))}
    coded = [(doc, CODE * start, n, anchor, b"".join([codes[w] for w in words])) for (doc, start, n, anchor, _), words in zip(rows, listed, strict=True)]
    for doc, begin, end in compare(CODE * length, coded, CODE, later):
        yield doc, begin // CODE, end // CODE


def repeated_strings(texts: DataFrame, length: int, later: bool = False) -> DataFrame:
    """Spans (doc, begin, end) of strings of ``length`` bytes that start at several places; with ``later``, not the first one."""
    found = repeats.anchored(texts.where("marks % 2 = 1"), lambda t: np.frombuffer(t, np.uint8), length, GRAM)
    again = repeats.recurring(found, within=True)
    pieces = lambda text, cuts: [text[start : start + n + length - 1] for start, n in cuts]
    hashes = lambda text, cuts: [run_hashes(np.frombuffer(text, np.uint8)[start : start + n + length - 1], length).astype(np.int64) for start, n in cuts]
    return _compared(texts, again, length, pieces, hashes, 1, lambda rows: compare(length, rows, later=later), later)


def repeated_passages(texts: DataFrame, length: int, later: bool = False) -> DataFrame:
    """Like ``repeated_strings``, for passages of ``length`` words, whatever space is between them. Spans are in bytes too."""
    found = repeats.anchored(texts.where("marks % 2 = 1"), word_codes, length, min(WORD_GRAM, length))
    again = repeats.recurring(found, within=True)

    def pieces(text: bytes, cuts: list[tuple[int, int]]) -> list[bytes]:
        words = text.split()
        return [b" ".join(words[start : start + n + length - 1]) for start, n in cuts]

    def hashes(text: bytes, cuts: list[tuple[int, int]]) -> list[np.ndarray]:
        codes = word_codes(text)
        return [run_hashes(codes[start : start + n + length - 1], length).astype(np.int64) for start, n in cuts]

    spans = save(repeats.merged(_compared(texts, again, length, pieces, hashes, 2 * CODE, lambda rows: compare_words(length, rows, later), later)), "word-spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(to_compare, batches):
            rows = []
            for doc, text, found in zip(batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words = [m.span() for m in re.finditer(rb"\S+", text)]
                rows += [(doc, words[s["begin"]][0], words[s["end"] - 1][1]) for s in found]
            yield pa.RecordBatch.from_pydict({name: pa.array([r[i] for r in rows], pa.int64()) for i, name in enumerate(("doc", "begin", "end"))})

    return texts.join(spread_if_small(spans, repeats.STRETCHES_AT_ONCE, "spans"), "doc").mapInArrow(run, "doc bigint, begin bigint, end bigint")


def _compared(texts: DataFrame, again: DataFrame, length: int, pieces: Callable, hashes: Callable, unit: int, within_shard: Callable, later: bool) -> DataFrame:
    """Spans of what repeats in recurring stretches, whose units take ``unit`` bytes each: compared in shards, crowded anchors by hash."""
    ship_by_value(sparkmine)
    size = unit * again.agg(F.coalesce(F.sum(F.col("n") + length), F.lit(0))).first()[0]
    usual = repeats.in_shards(repeats.cut_out(texts, again.where("NOT crowded"), pieces, "binary"), size, within_shard)
    crowded = again.where("crowded")
    return usual if crowded.isEmpty() else usual.unionByName(repeats.by_hash(repeats.cut_out(texts, crowded, hashes, "array<bigint>"), length, "place" if later else None))


def repeated_spans(docs: DataFrame, length: int = LENGTH, others: Sequence[str] = (), words: int | None = None, later: bool = False) -> DataFrame:
    """Finds all bytes inside strings of ``length`` bytes that start at another place of the corpus too.

    With ``words``, passages of so many words count as well, however short. With
    ``later``, the first place of each string does not count, by doc_id.

    Returns for every document doc_id, text (null: empty), n_bytes and spans
    (begin and end of each maximal run of such bytes), one row per input row,
    and the columns named in ``others``.
    A text that several rows have is one span if it is long enough.
    """
    kept = [F.struct(*(docs[c] for c in others)).alias("others")] if others else []
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *kept)
    read = read.withColumns({"doc": repeats.document_number(), "hash": F.xxhash64("text"), "n_bytes": F.octet_length("text")})
    least = min(length, 2 * words - 1) if words else length
    long = F.col("n_bytes") >= length
    if words:
        long = long | (F.size(F.array_remove(F.split("text", SPACE), "")) >= words)
    copied = read.where(F.col("n_bytes") >= least).groupBy("hash", "n_bytes").agg(F.count("*").alias("rows"), F.min("doc").alias("first")).where("rows > 1")
    copied = spread_if_small(save(copied, "copied-texts"))
    marked = read.join(copied, ["hash", "n_bytes"], "left")

    compared = F.expr(f"n_bytes >= {least} AND (first IS NULL OR doc = first)")
    copied_text = (F.col("doc") > F.col("first")) if later else (F.col("rows") > 1)
    texts = repeats.marked_texts(marked, compared, copied_text & long, "doc_id", *(["others"] if others else []))
    spans = repeated_strings(texts, length, later)
    if words:
        spans = spans.unionByName(repeated_passages(texts, words, later))
    n_bytes = F.octet_length("text").cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("begin"), n_bytes.alias("end")))
    none = F.array().cast("array<struct<begin: bigint, end: bigint>>")
    return repeats.with_spans(texts, repeats.merged(spans)).select(
        "doc_id", "text", n_bytes.alias("n_bytes"), F.when(F.col("copied"), whole).otherwise(F.coalesce("spans", none)).alias("spans"),
        *(F.col("others")[c].alias(c) for c in others),
    )


def remaining_bytes(text: Column, spans: Column) -> Column:
    """The text's bytes outside the spans."""
    raw = text.cast("binary")
    part = lambda kept, gap: F.concat(kept, F.substring(raw, (gap["begin"] + 1).cast("int"), (gap["end"] - gap["begin"]).cast("int")))
    return F.when(F.size(spans) == 0, raw).otherwise(F.aggregate(repeats.gaps(spans, F.octet_length(text)), F.lit(b""), part))


def without_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """Every document, all columns kept, without the strings of its text that an earlier place has, so that one place keeps each.

    Spans are cut at characters: one that a span enters halfway stays, one that
    it leaves halfway goes.
    """
    raw = F.col("text").cast("binary")
    begun = lambda at: F.length(F.substring(raw, F.lit(1), at.cast("int")).cast("string")).cast("long")
    spans = F.transform("spans", lambda s: F.struct(begun(s["begin"]).alias("begin"), begun(s["end"]).alias("end")))
    part = lambda gap: F.substring(F.col("text"), (gap["begin"] + 1).cast("int"), (gap["end"] - gap["begin"]).cast("int"))
    kept = F.array_join(F.transform(repeats.gaps(spans, F.length("text")), part), "")
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(kept)
    return repeated_spans(docs, length, [c for c in docs.columns if c not in ("doc_id", "text")], words, later=True).withColumn("text", text).select(*docs.columns)
