"""Aligns the tokens of two tokenizers by the bytes that they stand for.

Both tokenizers cut the same bytes. Where both cut at one place, a group of tokens
ends, and only tokens of one group can overlap. Mostly a group is one token of
each with the same bytes. A table made once from the vocabularies tells such pairs
apart, and counting them takes a vector as long as the vocabulary. Only the pairs
of other groups are shuffled to be counted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import sparkmine
from sparkmine.llm.bpe import WordEncoder, byte_characters
from sparkmine.llm.common import save, spread_if_small
from sparkmine.llm.repeats import text_blocks
from sparkmine.session import ship_by_value

#: What sentencepiece writes for a space.
SPACE = "▁"

#: Bytes of text that are aligned at a time; each takes a few hundred in memory.
BLOCK_BYTES = 300_000

#: Pairs of ids with their counts, 32 bytes each, that every task may hold at once.
PAIRS_AT_ONCE = 1_000_000


@dataclass
class Vocabularies:
    """Both tokenizers as their files hold them, and the bytes of each token by id."""

    a_json: str
    b_model: bytes
    a_bytes: list[bytes]
    b_bytes: list[bytes]

    def twins(self) -> np.ndarray:
        """For each id of A the id of B with the same bytes, -1 if there is none. A whole piece goes before a lone byte."""
        ids = {token: i for i, token in reversed(list(enumerate(self.b_bytes)))}
        pieces = SentencePieceProcessor(model_proto=self.b_model)
        ids |= {token: i for i, token in enumerate(self.b_bytes) if not pieces.is_byte(i)}
        return np.array([ids.get(token, -1) for token in self.a_bytes])


def read_vocabularies(a_path: str, b_path: str) -> Vocabularies:
    """Reads a byte-level BPE of the tokenizers library (A) and a sentencepiece model with byte fallback (B)."""
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        a_json, b_model = a.read(), b.read()
    shown = {c: byte for byte, c in enumerate(byte_characters())}
    vocabulary = json.loads(a_json)["model"]["vocab"]
    a_bytes = [b""] * (max(vocabulary.values()) + 1)
    for word, i in vocabulary.items():
        a_bytes[i] = bytes(shown[c] for c in word) if all(c in shown for c in word) else word.encode()
    pieces = SentencePieceProcessor(model_proto=b_model)
    named = [(pieces.id_to_piece(i), pieces.is_byte(i)) for i in range(pieces.get_piece_size())]
    b_bytes = [bytes([int(piece[1:-1], 16)]) if byte else piece.replace(SPACE, " ").encode() for piece, byte in named]
    return Vocabularies(a_json, b_model, a_bytes, b_bytes)


@dataclass
class Side:
    """One tokenizer's tokens of a block of texts, laid end to end."""

    ids: np.ndarray
    counts: np.ndarray  # tokens of each text
    ends: np.ndarray  # where each token ends, in bytes

    @classmethod
    def of(cls, ids: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> Side:
        return cls(ids.astype(np.int64), counts, np.cumsum(sizes[ids]))

    def of_texts(self, chosen: np.ndarray, sizes: np.ndarray) -> Side:
        return Side.of(self.ids[np.repeat(chosen, self.counts)], np.where(chosen, self.counts, 0), sizes)


def same_bytes(side: Side, tokens: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Whether the joined tokens of each text are the text."""
    _, _, joined = tokens.take(pa.array(side.ids)).buffers()
    joined = memoryview(joined).cast("B") if joined else b""
    ends = np.concatenate(([0], side.ends))[np.cumsum(np.concatenate(([0], side.counts)))]
    return np.array([joined[begin:end] == text for begin, end, text in zip(ends[:-1], ends[1:], texts, strict=True)], bool)


def listed(texts: np.ndarray, count: int, **columns: np.ndarray) -> pa.Array:
    """Rows sorted by text as one list of structs for each of ``count`` texts."""
    ends = np.searchsorted(texts, np.arange(count + 1)).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(ends), rows)


class Aligner:
    """Aligns blocks of texts within a task."""

    def __init__(self, vocabularies: Vocabularies, twins: np.ndarray):
        tokenizer = Tokenizer.from_str(vocabularies.a_json)
        tokenizer.encode_special_tokens = True
        self.a, self.b, self.twins = WordEncoder(tokenizer), SentencePieceProcessor(model_proto=vocabularies.b_model), twins
        self.tokens = [pa.array(t, pa.large_binary()) for t in (vocabularies.a_bytes, vocabularies.b_bytes)]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (vocabularies.a_bytes, vocabularies.b_bytes)]
        # An id as it is written: within its side of a group, at the start of it, and, for A, at the start of a text.
        a, b = ([str(i) for i in range(len(t))] for t in self.tokens)
        self.written = pa.array([f",{i}" for i in a] + [f";{i}" for i in a] + a + [f",{i}" for i in b] + [f"|{i}" for i in b], pa.large_string())

    def encode(self, texts: list[bytes]) -> tuple[Side, Side]:
        """Both sides of the texts that both tokenizers give back unchanged, after a space; others have no token."""
        plain = [t.decode() for t in texts]
        a = self.a([f" {t}" if t else "" for t in plain])
        b = self.b.encode(plain, num_threads=1)
        counts = np.array([len(ids) for ids in b], np.int64)
        sides = Side.of(a.flatten().to_numpy(), a.value_lengths().to_numpy().astype(np.int64), self.sizes[0]), Side.of(np.fromiter(chain.from_iterable(b), np.int64, counts.sum()), counts, self.sizes[1])
        spaced = [b" " + t if t else t for t in texts]
        right = same_bytes(sides[0], self.tokens[0], spaced) & same_bytes(sides[1], self.tokens[1], spaced)
        if not right.all():
            sides = sides[0].of_texts(right, self.sizes[0]), sides[1].of_texts(right, self.sizes[1])
        return sides

    def align(self, texts: list[bytes]) -> dict[str, pa.Array]:
        a, b = self.encode(texts)
        cuts = [np.zeros((a.ends[-1] if len(a.ends) else 0) + 1, bool) for _ in "ab"]
        cuts[0][a.ends], cuts[1][b.ends] = True, True
        a_last, b_last = cuts[1][a.ends], cuts[0][b.ends]  # tokens that end a group
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_size, b_size = np.bincount(a_group), np.bincount(b_group)
        a_text, b_text = (np.repeat(np.arange(len(texts)), s.counts) for s in (a, b))
        groups = np.bincount(a_text[a_last], minlength=len(texts))

        single = (a_size == 1) & (b_size == 1)
        regular = single.copy()
        regular[single] = self.twins[a.ids[single[a_group]]] == b.ids[single[b_group]]
        left, right = self.overlapping(a, b, ~regular[a_group])
        twin_left = self.twins[a.ids[left]] == b.ids[right]  # twins may overlap without being a group
        same = np.concatenate((np.flatnonzero(regular[a_group]), left[twin_left]))
        text, token, times = counted(a_text[same], a.ids[same], len(self.twins))
        columns = {"same": listed(text, len(texts), a=token, times=times)}
        left, right, size = left[~twin_left], right[~twin_left], len(self.sizes[1])
        text, code, times = counted(a_text[left], a.ids[left] * size + b.ids[right], len(self.twins) * size)
        columns["other"] = listed(text, len(texts), a=code // size, b=code % size, times=times)

        n_a, n_b = (pa.array(s.counts) for s in (a, b))
        links = pa.array(a.counts + b.counts - groups)  # in a group each token overlaps the next one of the other side
        return {"n_a": n_a, "n_b": n_b, "n_groups": pa.array(groups), "n_links": links, "groups": self.spelled(a, b, a_last, b_last, a_size, b_size)} | columns

    def overlapping(self, a: Side, b: Side, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pairs of overlapping tokens, of A and B, for the chosen ones of A."""
        at = np.flatnonzero(chosen)
        first = np.searchsorted(b.ends, a.ends[at] - self.sizes[0][a.ids[at]], side="right")
        last = np.searchsorted(b.ends, a.ends[at], side="left")
        count = last - first + 1
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), np.repeat(first, count) + within

    def spelled(self, a: Side, b: Side, a_last: np.ndarray, b_last: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        a_new, b_new = (np.concatenate(([True], last[:-1])) if len(last) else last for last in (a_last, b_last))
        form = a_new.astype(np.int64)
        form[(np.cumsum(a.counts) - a.counts)[a.counts > 0]] = 2
        # Tokens of A come before those of B in each group.
        a_at = np.arange(len(a.ids)) + np.repeat(np.cumsum(b_size) - b_size, a_size)
        b_at = np.arange(len(b.ids)) + np.repeat(np.cumsum(a_size), b_size)
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        order[a_at] = a.ids + form * len(self.sizes[0])
        order[b_at] = b.ids + 3 * len(self.sizes[0]) + b_new * len(self.sizes[1])
        taken = self.written.take(pa.array(order))
        ends = np.cumsum(np.concatenate(([0], a.counts + b.counts)))
        _, offsets, joined = taken.buffers()
        offsets = np.frombuffer(offsets, np.int64)[ends] if len(order) else ends
        return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(offsets), joined).cast(pa.string())


def counted(texts: np.ndarray, codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes of each text, sorted by text, and how often each occurs."""
    both, times = np.unique(texts * most + codes, return_counts=True)
    return both // most, both % most, times


def align(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Aligns the whole text of every document, one row per input row.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that
    overlap), groups (ids as ``a1,a2|b1;a3|b2,b3``), same (linked twins, tokens of
    the same bytes: a, times) and other (all other linked pairs: a, b, times). A text has no tokens if it is null or empty or if a tokenizer
    changes it. Other columns of ``docs`` are not kept.
    """
    # A worker keeps broadcast values from task to task, and with them the aligner, which takes long to make.
    kept = docs.sparkSession.sparkContext.broadcast({"parts": (vars(vocabularies), vocabularies.twins())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "aligner" not in kept.value:
            parts, twins = kept.value.pop("parts")
            kept.value["aligner"] = Aligner(Vocabularies(**parts), twins)
        aligner = kept.value["aligner"]
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text"), BLOCK_BYTES):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(begin, len(texts))} | aligner.align(texts))

    ship_by_value(sparkmine)
    kind = dict(docs.dtypes)["doc_id"]
    pairs = "same array<struct<a: int, times: int>>, other array<struct<a: int, b: int, times: int>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, {pairs}")


def twin_counts(aligned: DataFrame, size: int) -> DataFrame:
    """a and n: how many documents link this id of A with its twin. Each task adds them up in one vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("same").flatten().field("a").to_numpy(), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"a": some, "n": total[some]})

    return aligned.select("same").mapInArrow(run, "a bigint, n bigint").groupBy("a").agg(F.sum("n").alias("n"))


def twin_scores(aligned: DataFrame, count: np.ndarray, top: np.ndarray) -> DataFrame:
    """The documents, with n_best and count_sum over their links of twins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = batch.column("same")
            a, times = (same.flatten().field(name).to_numpy() for name in ("a", "times"))
            ends = np.cumsum(np.concatenate(([0], same.value_lengths().to_numpy())))
            for name, value in (("n_best", times * (count[a] == top[a])), ("count_sum", times * count[a])):
                total = np.concatenate(([0], np.cumsum(value, dtype=np.int64)))
                batch = batch.append_column(name, pa.array(total[ends[1:]] - total[ends[:-1]]))
            yield batch.drop_columns(["same"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in aligned.dtypes if name != "same")
    return aligned.mapInArrow(run, f"{schema}, n_best bigint, count_sum bigint")


def with_pair_counts(aligned: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Replaces same and other by n_best and count_sum, which tell how usual a document's links are.

    The count of a pair of ids is the number of documents that link it.
    count_sum adds up the counts of the document's links; n_best is how many of
    them have a pair that no other one with the same id of A exceeds.
    """
    ship_by_value(sparkmine)
    rows = save(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    size = len(vocabularies.a_bytes)
    twins = save(twin_counts(rows, size), "twin-counts")
    pairs = save(rows.select(F.inline("other")).groupBy("a", "b").agg(F.count("*").alias("n")), "pair-counts")
    tops = save(pairs.select("a", "n").unionByName(twins).groupBy("a").agg(F.max("n").alias("top")), "top-counts")
    count, top = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for vector, table in ((count, twins), (top, tops)):  # at most a row for each id of A
        for a, n in table.collect():
            vector[a] = n

    weighed = pairs.join(F.broadcast(tops), "a").select("a", "b", "n", (F.col("n") == F.col("top")).cast("long").alias("best"))
    links = rows.select("row", F.inline("other")).join(spread_if_small(weighed, PAIRS_AT_ONCE), ["a", "b"])
    others = links.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("best"), F.sum(F.col("times") * F.col("n")).alias("sum"))
    told = twin_scores(rows.drop("other"), count, top).join(others, "row", "left")
    sums = {name: F.col(name) + F.coalesce(more, F.lit(0)) for name, more in (("n_best", "best"), ("count_sum", "sum"))}
    return told.withColumns(sums).drop("row", "best", "sum")
