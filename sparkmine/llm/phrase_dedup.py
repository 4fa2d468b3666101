"""Removes passages that an earlier document has already, with automata of repeated phrases.

Stretches of words that may repeat are dealt into shards, equal phrases into the
same one. A shard confirms which phrases of 13 words recur, compiles them into an
Aho-Corasick automaton and streams its stretches through it, which finds every
occurrence of every phrase in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import sparkmine
from sparkmine.llm import repeats
from sparkmine.llm.common import save, spread_if_small
from sparkmine.llm.repeats import run_hashes
from sparkmine.session import ship_by_value

PHRASE = 13

#: Words that are hashed to choose anchors. Runs of so many seldom recur unless the whole phrase does.
GRAM = 8

#: White space between words; any other character belongs to one.
SPACE = r"[\x20\x09-\x0D]+"


def word_codes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def letter(number: int) -> str:
    """A character of its own for each word of a shard; surrogates are left out."""
    return chr(number + 1 if number < 0xD7FF else number + 0x801)


def compare(length: int, rows: list[tuple[int, int, int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """Spans of words, in stretches of (doc, start, n, anchor, content), whose phrase a document with a smaller number has."""
    listed = [content.split() for *_, content in rows]
    letters = {word: letter(i) for i, word in enumerate(sorted(set().union(*listed)))}
    texts = ["".join([letters[word] for word in words]) for words in listed]
    first: dict[str, int] = {}
    recurring: set[str] = set()
    for (doc, _, n, _, _), text in zip(rows, texts, strict=True):  # rows come by doc
        for i in range(n):
            phrase = text[i : i + length]
            if first.setdefault(phrase, doc) != doc:
                recurring.add(phrase)
    if not recurring:
        return
    automaton = ahocorasick.Automaton()
    for phrase in recurring:
        automaton.add_word(phrase, first[phrase])
    automaton.make_automaton()
    for (doc, start, *_), text in zip(rows, texts, strict=True):
        begin = end = -1
        for last, owner in automaton.iter(text):
            if owner < doc:
                if last - length + 1 > end:
                    if end > 0:
                        yield doc, start + begin, start + end
                    begin = last - length + 1
                end = last + 1
        if end > 0:
            yield doc, start + begin, start + end


def earlier_passages(docs: DataFrame, length: int = PHRASE) -> DataFrame:
    """Finds the words inside phrases of ``length`` words that a document with a smaller doc_id has too.

    Returns for every document doc_id, words (null text: none) and spans (begin
    and end of each run of such words), one row per input row. Rows with equal
    ids are one document; those without an id come after all others.
    """
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    read = read.withColumns({"doc": repeats.document_number(), "hash": F.xxhash64("text"), "n_bytes": F.octet_length("text")})
    copied = read.where(F.col("n_bytes") >= 2 * length - 1).groupBy("hash", "n_bytes").agg(F.count("*").alias("rows"), F.min("doc").alias("first")).where("rows > 1")
    copied = spread_if_small(save(copied, "copied-texts"))
    marked = read.join(copied.drop("rows"), ["hash", "n_bytes"], "left")

    compared = F.expr(f"n_bytes >= {2 * length - 1} AND (first IS NULL OR doc = first)")
    texts = repeats.marked_texts(marked, compared, F.col("doc") > F.col("first"), "doc_id")
    found = repeats.anchored(marked.where(compared), word_codes, length, min(GRAM, length))
    again = repeats.recurring(found, within=False)

    def pieces(text: bytes, cuts: list[tuple[int, int]]) -> list[bytes]:
        words = text.split()
        return [b" ".join(words[start : start + n + length - 1]) for start, n in cuts]

    def hashes(text: bytes, cuts: list[tuple[int, int]]) -> list[np.ndarray]:
        codes = word_codes(text)
        return [run_hashes(codes[start : start + n + length - 1], length).astype(np.int64) for start, n in cuts]

    ship_by_value(sparkmine)
    size = 8 * again.agg(F.coalesce(F.sum(F.col("n") + length), F.lit(0))).first()[0]
    usual = repeats.in_shards(repeats.cut_out(texts, again.where("NOT crowded"), pieces, "binary"), size, lambda rows: compare(length, rows))
    crowded = again.where("crowded")
    spans = usual if crowded.isEmpty() else usual.unionByName(repeats.by_hash(repeats.cut_out(texts, crowded, hashes, "array<bigint>"), length, "doc"))

    words = F.array_remove(F.split("text", SPACE), "")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.size("words").cast("long").alias("end")))
    none = F.array().cast("array<struct<begin: bigint, end: bigint>>")
    told = repeats.with_spans(texts, repeats.merged(spans)).select("doc_id", "copied", "spans", words.alias("words"))
    copy = F.col("copied") & (F.size("words") >= length)
    return told.select("doc_id", "words", F.when(copy, whole).otherwise(F.coalesce("spans", none)).alias("spans"))


def remaining_words(words: Column, spans: Column) -> Column:
    """The words outside the spans."""
    part = lambda gap: F.slice(words, (gap["begin"] + 1).cast("int"), (gap["end"] - gap["begin"]).cast("int"))
    return F.when(F.size(spans) == 0, words).otherwise(F.flatten(F.transform(repeats.gaps(spans, F.size(words)), part)))
