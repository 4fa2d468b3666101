"""Byte-level BPE encoding and decoding of whole corpora with the tokenizers library.

Rank files list tokens as bytes. The library works on characters, so every byte
gets a printable character of its own; decoding turns the characters back into
bytes. A token may hold only part of a character: its offsets then cover the
whole character, and only the joined bytes of neighbouring tokens are text again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

import sparkmine
from sparkmine.session import ship_by_value

#: How the rank files' vocabularies split text before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What the library's patterns call white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

#: A word with the white space before it. SPLIT_PATTERN always splits there, so words can be encoded one by one.
WORD = f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"

#: Characters of text that are encoded at a time, so that results stay small.
BLOCK_CHARS = 500_000

#: Characters of words whose ids a task remembers at most; then it starts anew.
KNOWN_CHARS = 4_000_000

#: The same for tasks that only encode and decode: words are cheap to encode again, and every worker keeps its own.
ENCODED_CHARS = 2_000_000


def rank_file(name: str, folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """One printable character per byte: itself where it has one, else the next from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


def tokenizer_json(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """The tokenizer of a rank file in the library's own format.

    Any two neighbours whose joined bytes are a token may merge, the lowest rank first.
    """
    shown = byte_characters()
    spell = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = [
        (spell[token[:i]], spell[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    made = Tokenizer(models.BPE(vocab={spell[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return made.to_str()


def _blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        block.append(text)
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen."""

    def __init__(self, tokenizer: Tokenizer, most: int = KNOWN_CHARS):
        self.tokenizer, self.most = tokenizer, most
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.ids = pa.array([], pa.large_list(pa.int32()))  # of each known word

    def __call__(self, texts: list[str]) -> pa.Array:
        words = [re.findall(WORD, text) for text in texts]
        if self.chars > self.most:
            self.forget()
        new = list(set().union(*words) - self.known.keys())
        self.chars += sum(map(len, new))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.ids = pa.concat_arrays([self.ids, pa.array(found, self.ids.type)])
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64)
        taken = self.ids.take(pa.array(numbers))
        ends = taken.offsets.to_numpy()[np.cumsum([0, *map(len, words)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), taken.flatten())


#: Work on the Arrow batches of a task.
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _encoder(ranks: dict[bytes, int], offsets: bool = False) -> Step:
    source = tokenizer_json(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        tokenizer = Tokenizer.from_str(source)
        words, whole = WordEncoder(tokenizer, ENCODED_CHARS), pa.list_(pa.int32())
        for batch in batches:
            at = 0
            for block in _blocks(text.as_py() or "" for text in batch.column("text")):
                columns = {"doc_id": batch.column("doc_id").slice(at, len(block))}
                if not offsets:
                    columns["ids"] = words(block)
                else:
                    found = tokenizer.encode_batch(block, add_special_tokens=False)
                    spans = [f.offsets for f in found]
                    columns["ids"] = pa.array([f.ids for f in found], whole)
                    columns["starts"] = pa.array([[s for s, _ in x] for x in spans], whole)
                    columns["ends"] = pa.array([[e for _, e in x] for x in spans], whole)
                at += len(block)
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _decoder(ranks: dict[bytes, int]) -> Step:
    characters = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = {i: bytes(characters[c] for c in word) for word, i in Tokenizer.from_str(tokenizer_json(ranks)).get_vocab().items()}
    listed = [vocabulary.get(i) for i in range(max(vocabulary, default=-1) + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(listed, pa.large_binary())
        for batch in batches:
            ids = batch.column("ids")
            taken = tokens.take(ids.flatten())
            if taken.null_count:
                raise ValueError("an id is not in the vocabulary")
            # The tokens' bytes lie end to end already; a document's are those from its first token to its last.
            _, ends, joined = taken.buffers()
            sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.frombuffer(ends, np.int64)[np.cumsum([0, *sizes])] if len(taken) else np.zeros(len(ids) + 1, np.int64)
            whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), joined])
            yield batch.append_column("bytes", whole.cast(pa.binary()))

    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], offsets: bool = False) -> DataFrame:
    """Encodes the whole text of every document: doc_id and ids, one row per input row.

    With ``offsets``, starts and ends give the characters that each token covers.
    Null and empty texts have no ids. Other columns of ``docs`` are not kept.
    """
    ship_by_value(sparkmine)
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>" + ", starts array<int>, ends array<int>" * offsets
    return docs.select("doc_id", "text").mapInArrow(_encoder(ranks, offsets), schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds the bytes that ``ids`` stand for, as column ``bytes``.

    Bytes are joined before anyone reads them as text, so a character split
    between tokens is whole again. Null ids give no bytes; an unknown id fails.
    """
    ship_by_value(sparkmine)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(_decoder(ranks), f"{schema}, bytes binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encodes every document and decodes its ids again: doc_id, ids and bytes.

    Like :func:`decode` after :func:`encode`, but a task needs one Python worker for both instead of two.
    """
    encoded, decoded = _encoder(ranks), _decoder(ranks)
    ship_by_value(sparkmine)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: decoded(encoded(batches)), f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>, bytes binary")
