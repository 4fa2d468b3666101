"""Aligned tokens against a plain walk over their bytes."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkmine.llm import alignment

# Texts made up for this test; some hold marks that a tokenizer may change.
TEXTS = [
    "The quick brown fox, the quick fox.", "the quick brown fox", "aaaaaaaaaa aaa aa a", None, "", " ", "  two  spaces\n\n\tand a tab ", "naïve café 日本語 🙂🙂 ok",
    "▁marked▁", "<|endoftext|> is plain text </s> <s>", "x\u0000y\r\n", "ﬁne ½ Å", "The quick brown fox, the quick fox.", "ab" * 3000,
]


@pytest.fixture(scope="module")
def vocabularies():
    return alignment.read_vocabularies(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))


def walked(vocabularies, texts):
    """Each text's tokens, groups and links, found one by one."""
    a = Tokenizer.from_str(vocabularies.a_json)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=vocabularies.b_model)
    rows = []
    for text in texts:
        text = text or ""
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        tokens = [[(i, names[i]) for i in side] for side, names in zip(ids, (vocabularies.a_bytes, vocabularies.b_bytes))]
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in tokens):
            rows.append((0, 0, "", []))
            continue
        spans = []
        for side in tokens:
            at = 0
            spans.append([])
            for i, token in side:
                spans[-1].append((i, at, at + len(token)))
                at += len(token)
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [[[str(i) for i, s, e in side if low <= s and e <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        rows.append((len(ids[0]), len(ids[1]), ";".join("|".join(map(",".join, g)) for g in groups), links))
    return rows


def test_against_a_plain_walk(spark, vocabularies):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, row int")
    found = alignment.align(docs, vocabularies)
    rows = {r["doc_id"]: r for r in alignment.with_pair_counts(found, vocabularies).collect()}
    plain = walked(vocabularies, TEXTS)
    counts = Counter(pair for *_, links in plain for pair in set(links))
    top = {}
    for (a, _), n in counts.items():
        top[a] = max(n, top.get(a, 0))
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        row = rows[i]
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (n_a, n_b, groups, len(links)), TEXTS[i]
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert (row["n_best"], row["count_sum"]) == (sum(counts[x] == top[x[0]] for x in links), sum(counts[x] for x in links)), TEXTS[i]


def test_no_rows_and_repeated_rows(spark, vocabularies):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], "doc_id long, text string")
    score = lambda d: alignment.with_pair_counts(alignment.align(d, vocabularies), vocabularies)
    assert [r["count_sum"] for r in score(docs).collect()] == [6, 6, 6]
    assert score(docs.where(F.lit(False))).collect() == []
