"""Each corpus job against a plain version of itself, over small rows made up for the test."""

import os
import random
import re
import textwrap

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from sparkmine.llm import common, bpe, decontaminate, fingerprints, licenses, near_dedup, phrase_dedup, quality, repeats, sharding, suffix_dedup, url_rules

SCHEMA = "doc_id long, text string, `group` string, size int, score string"


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared, base = line(90), line(200).split()
    texts = [None, "", " \n ", "one", "É" * 450, "same " * 120, "same " * 120 + "end", line(3000)]
    texts += [line(40) + "\n" + shared + " " + line(30) for _ in range(6)] + [line(60)] * 3 + [line(120) for _ in range(8)]
    for i in range(6):
        near = list(base)
        near[20 * i] = "new"
        texts.append(" ".join(near))
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts.items()], SCHEMA).repartition(3)


def runs(covered, size):
    kept = sorted(i for i in covered if i < size)
    return [(i, next(j for j in range(i, size + 1) if j not in covered)) for i in kept if i - 1 not in covered]


@pytest.mark.parametrize("limit", [20_000, 1])
def test_repeated_strings(docs, texts, monkeypatch, limit):
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", limit)
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = {}
    for i, b in raw.items():
        for k in range(len(b) - 399):
            seen.setdefault(b[k : k + 400], []).append((i, k))
    covered = {i: set() for i in raw}
    for places in seen.values():
        for i, k in places if len(places) > 1 else ():
            covered[i].update(range(k, k + 400))
    rows = suffix_dedup.repeated_spans(docs).withColumn("left", suffix_dedup.remaining_bytes(F.col("text"), F.col("spans"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(s.begin, s.end) for s in r.spans] == runs(covered[r.doc_id], len(raw[r.doc_id]))
        assert bytes(r.left) == bytes(b for k, b in enumerate(raw[r.doc_id]) if k not in covered[r.doc_id])
    assert suffix_dedup.without_repeats(docs).columns == docs.columns


@pytest.mark.parametrize("find", [suffix_dedup.repeated_spans, phrase_dedup.earlier_passages])
def test_texts_are_shuffled_once(spark, docs, monkeypatch, capsys, find):
    monkeypatch.setattr(repeats, "STRETCHES_AT_ONCE", 0)  # as if there were too many for a broadcast
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = find(docs)
        found.collect()
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "ReusedExchange" in capsys.readouterr().out


@pytest.mark.parametrize("limit", [20_000, 1])
def test_passages_of_many_words_keep_one_place(spark, monkeypatch, limit):
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", limit)
    rng = random.Random(7)
    line = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    passage, shorter, solid = line(51), line(50), "x" * 420
    assert 290 < len(passage) < 310
    own = [line(60) for _ in range(8)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{passage.replace(' ', chr(10))}\n{own[3]}", f"{own[4]} {shorter} {own[5]}", f"{own[6]} {shorter}", f"{solid} {own[7]}", solid, passage, passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # In a run of one letter each string begins again one letter on, so only the first letter is left.
    left = {r.doc_id: r.text.split() for r in corpus_pipeline.distinct_passages(spark, docs, "").collect()}
    assert left == {i: t.split() for i, t in enumerate([texts[0], f"{own[2]} {own[3]}", texts[2], texts[3], f"x {own[7]}", "", "", ""])}


@pytest.mark.parametrize("limit", [20_000, 1])
def test_earlier_passages(docs, texts, monkeypatch, limit):
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", limit)
    found = phrase_dedup.earlier_passages(docs)
    got = {r.doc_id: r.left for r in found.select("doc_id", phrase_dedup.remaining_words(F.col("words"), F.col("spans")).alias("left")).collect()}
    first = {}
    for i, t in texts.items():
        words, covered = re.findall(r"[^\x20\x09-\x0D]+", t or ""), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) != i:
                covered.update(range(k, k + 13))
        assert got[i] == [w for k, w in enumerate(words) if k not in covered]


def test_recurring_stretches_meet_in_one_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(repeats, "save", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    found = spark.createDataFrame([(1, 0, 2, 7, False), (1, 5, 1, 7, False), (2, 0, 1, 8, False), (3, 0, 1, 8, False), (3, 9, 1, 9, True), (4, 1, 1, 6, False)], "doc long, start int, n int, anchor long, twice boolean")
    anchors = lambda within: {r.anchor for r in repeats.recurring(found, within).collect()}
    assert anchors(within=True) == {7, 8, 9} and anchors(within=False) == {8}
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_suffix_array_and_shared_prefixes():
    text = np.frombuffer(b"banana bandana banana" * 3, np.uint8)
    order = suffix_dedup.suffix_array(text, len(text))
    whole = bytes(text)
    assert order.tolist() == sorted(range(len(whole)), key=lambda i: whole[i:])
    shared = suffix_dedup.shared_prefixes(text, order)
    for a, b in zip(order[:-1], order[1:]):
        same = next((k for k in range(len(whole)) if whole[a + k : a + k + 1] != whole[b + k : b + k + 1] or b + k >= len(whole)), 0)
        assert shared[b] == same


def test_near_duplicates(docs, texts):
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    sets = {i: {tuple((t or "").split()[k : k + 5]) for k in range(max(len((t or "").split()) - 4, 1))} if (t or "").split() else set() for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    group[b] = min(group[a], group[b])
    assert {i: r.group for i, r in rows.items()} == group
    assert all(r.first == (r.group == i) for i, r in rows.items())


def test_one_of_repeated_rows_and_of_copies_without_id_is_kept(spark):
    rng = random.Random(9)
    a, b, c = (" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(90)) for _ in range(3))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, b), (4, c), (5, c), (5, c), (None, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    distinct = corpus_pipeline.distinct_documents(spark, docs, "")
    left = corpus_pipeline.distinct_passages(spark, distinct, "").collect()
    assert sorted(((r.doc_id, r.text or "") for r in left), key=str) == sorted([(1, a), (None, b), (4, c), (None, ""), (7, "")], key=str)


def test_rare_pairs_hold_all_similar_sets_of_different_groups(spark):
    rng = random.Random(11)
    sets = []
    for size in (5, 20, 21, 60):
        base = rng.sample(range(500), size)
        for _ in range(12):
            kept = rng.sample(base, size - rng.randint(0, size // 5))
            sets.append(sorted({*kept, *rng.sample(range(500), rng.randint(0, size // 8))}))
    group = [i - i % 3 for i in range(len(sets))]
    rows = spark.createDataFrame(list(zip(range(len(sets)), group, sets, strict=True)), "doc long, `group` long, elements array<long>")
    pairs = [(r.a, r.b) for r in near_dedup.rare_pairs(rows, 0.8).collect()]
    alike = lambda a, b: len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})
    wanted = {(a, b) for a in range(len(sets)) for b in range(len(sets)) if group[a] < group[b] and alike(a, b)}
    assert len(wanted) > 20
    assert wanted <= set(pairs)


def test_weighted_signatures_estimate_similarity():
    shared = np.arange(1, 4, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    a, b = near_dedup.signatures([(shared, np.array([3.0, 1.0, 2.5])), (shared, np.array([1.0, 2.0, 2.5]))], 4096)
    assert (a == b).mean() == pytest.approx(4.5 / 7.5, abs=0.04)


def test_items_in_documents(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = {1: " ".join(texts[8].split()[10:35]), 2: "ONE", 3: None, 4: "same same", 5: "not there at all"}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows = {(i, tuple(w[k : k + 10])) for i, t in items.items() if (w := words(t)) for k in range(max(len(w) - 10, 0) + 1)}
    for r in decontaminate.find_items(docs, table).collect():
        w = words(texts[r.doc_id])
        hits = [(i, k, len(p)) for i, p in windows for k in range(len(w) - len(p) + 1) if tuple(w[k : k + len(p)]) == p]
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len({x for _, k, n in hits for x in range(k, k + n)}), sorted({str(i) for i, _, _ in hits}))
    assert decontaminate.find_items(docs, table.limit(0)).where("n_hit > 0").isEmpty()


def test_long_text_with_an_item_at_every_word(spark):
    # Made up for the test. Its matches can't be held once for each of them: that would take over a terabyte.
    n = 200_000
    docs = spark.createDataFrame([(1, "same " * n + "end"), (2, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "same"), (2, "same same"), (3, "same end"), (4, "end same")], "item_id long, text string")
    rows = {r.doc_id: r[1:] for r in decontaminate.find_items(docs, items).collect()}
    assert rows == {1: (n + 1, n + 1, ["1", "2", "3"]), 2: (1, 0, [])}


def test_words_keep_their_ids_when_forgotten():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256}
    words = bpe.WordEncoder(bpe.Tokenizer.from_str(bpe.tokenizer_json(ranks)), 3)
    for text, ids in [("ab ab", [256, 32, 256]), ("abc", [256, 99]), ("ab", [256]), ("", [])]:
        assert words([text]).to_pylist() == [ids]
        assert words.chars <= 8


def test_token_ids_and_bytes(docs, texts):
    ranks = bpe.read_ranks(bpe.rank_file("byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.decode(bpe.encode(docs, ranks, offsets=True), ranks).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == known.encode_ordinary(text) and bytes(r.bytes) == text.encode() and len(r.starts) == len(r.ids)
    assert {r.doc_id: r.ids for r in bpe.encode(docs, ranks).collect()} == {i: known.encode_ordinary(t or "") for i, t in texts.items()}
    both = bpe.round_trip(docs, ranks)
    assert both._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1  # each would start a worker
    assert {r.doc_id: (r.ids, bytes(r.bytes)) for r in both.collect()} == {i: (known.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts.items()}


def test_shards(docs, texts):
    rows = sharding.shard_documents(docs, 3).collect()
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    sizes = [5, 9, 2, 7, 7, 1, 4, 3]
    grown = sharding.rebalance(sharding.first_map(2, 8), sizes, 3)
    loads = [sum(s for s, g in zip(sizes, grown) if g == k) for k in range(3)]
    assert max(loads) - min(loads) <= 2


def test_url_rules(spark):
    urls = [None, "no scheme", "http://A.com", "http://a.com/x/y?q", "http://b.A.com/x", "http://b.a.com/xy/z#f", "http://aa.com/x", "http://b.a.com/xy/z#f"]
    rules = [("a.com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/xy/", "allow"), (None, "/", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    none, top = (None, "allow"), ("b.a.com/xy/", "allow")
    assert got == {0: none, 1: none, 2: none, 3: ("a.com/x", "block"), 4: ("a.com/x", "block"), 5: top, 6: none, 7: top}


def test_licenses_of_directories(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "plain words"), ("d.txt", None), ("a/e.txt", "words\nLicensed under the Apache License, Version 2.0.\nmore words here")]
    got = {r.path: (r.license, r.origin, r.directory) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "notice", None), "a/b/c.txt": ("MIT", "directory", "a"), "d.txt": (None, "none", None), "a/e.txt": ("Apache-2.0", "notice", None)}


def test_full_texts_headers_and_tags_of_licenses(spark):
    text = lambda name: (licenses.TEXTS / f"{name}.txt").read_text()
    wrap = lambda t, mark: "\n".join(mark + line for line in textwrap.wrap(t, 70))
    gnu = licenses.GNU_HEADER.format("General Public License", "3")
    files = {
        "m/LICENSE": (text("MIT").replace("Copyright (c)", "Copyright (c) 2019 Some Body"), "MIT"),
        "m/src/a.py": ("x = 1", "MIT"),
        "b/LICENSE": (wrap(text("BSD-2-Clause"), ""), "BSD-2-Clause"),
        "c/LICENSE": (text("BSD-3-Clause"), "BSD-3-Clause"),
        "g/COPYING": (text("GPL-3.0"), "GPL-3.0"),
        "g/a.c": ("int a;", "GPL-3.0"),
        "s/a.c": ("/* A tool. Copyright 2020 Some Body\n" + wrap(gnu, " * ") + "\n */\n" + "\n".join(f"int value{i} = {i};" for i in range(20)), "GPL-3.0"),
        "s/b.c": ("/* SPDX-License-Identifier: (ISC OR Apache-2.0) */\nint b;", "(ISC OR Apache-2.0)"),
        "s/c.c": ("// SPDX-License-Identifier: MIT\nint c;", "MIT"),
        "s/d.txt": ("We wrote this long ago for our friends and nobody else. Released under the MIT License. Please write to us.", "MIT"),
        "s/e.txt": ("The program was free for all work of the public.", None),
    }
    table = spark.createDataFrame([(path, t) for path, (t, _) in files.items()], "path string, text string")
    assert {r.path: r.license for r in licenses.scan_licenses(table).collect()} == {path: name for path, (_, name) in files.items()}


def test_fingerprints(docs, texts):
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[after] or ""
        third = len(text) // 3
        assert rows[i].edited_text == text[: len(text) - third] + other[:third]
        assert rows[i].next_fingerprint == rows[after].fingerprint


def test_likeness_is_near_the_true_share_of_common_shingles(spark):
    rng = random.Random(11)
    shingles = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    pairs = []
    for changed in range(0, 400, 4):
        words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        other = words[: 400 - changed] + [f"x{rng.randrange(10**6)}" for _ in range(changed)]
        a, b = shingles(words), shingles(other)
        pairs.append((" ".join(words), " ".join(other), len(a & b) / len(a | b)))
    made = spark.createDataFrame(pairs, "a string, b string, truth double")
    error = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))) - F.col("truth")
    found = made.agg(F.avg(error).alias("bias"), F.max(F.abs(error)).alias("worst")).first()
    assert abs(found.bias) < 0.02 and found.worst < 0.2


def test_quality_rules_tell_unseen_texts_apart(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    good, bad = (lambda: " ".join(word() for _ in range(60))), (lambda: " | ".join(word() for _ in range(60)))
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(table, table.where("doc_id < 300").select("doc_id", "quality"), trees=4)
    scored = quality.score_quality(table.where("doc_id >= 300"), model)
    assert scored.where((F.col("score") >= 0.5).cast("int") != F.col("quality")).isEmpty()
    empty = quality.fit(table, table.select("doc_id", "quality").limit(0))
    assert quality.score_quality(table.limit(1), empty).first().score == pytest.approx(0.5)


def test_all_stages_carry_other_columns(spark, data_root):
    """Columns named like those that stages add come through unchanged, with rows that are null, empty or repeated."""
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in ("group", "first", "score", "n_bytes", "spans", "row")))
    odd = docs.limit(1).select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), *(F.lit(None).cast("string").alias(c) for c in docs.columns[2:]))
    docs = docs.union(docs.limit(3)).union(odd).union(odd.fillna({"text": ""}))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = common.save(stage(spark, docs, folder), "stage")
        rows = docs.collect()
        assert rows and all(r[c] == f"{c} {r['doc_id']}" for r in rows for c in docs.columns[2:] if r["doc_id"] is not None), name
    name, stage = corpus_pipeline.STAGES[-1]
    assert {r["doc_id"]: r["text"] for r in stage(spark, docs, folder).collect()} == {r["doc_id"]: r["text"] or "" for r in rows}
