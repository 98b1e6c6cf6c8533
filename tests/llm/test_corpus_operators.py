"""Operators that compare or weigh documents, against brute force over made-up texts."""

import hashlib
import pkgutil
import random
import re
import textwrap
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import chat, exact_dedup, language, licenses, mixing, near_dedup, quality, tables
from sluice.llm.components import components


def _prose(pick, n, words=400):
    return " ".join(f"w{pick.randrange(words)}" for _ in range(n))


def test_exact_copies(documents):
    pick = random.Random(3)
    bases = [None, "", " \n", "a b", "ab", "a\tb ", "a\u00a0b", *(_prose(pick, 5, 4) for _ in range(30))]
    texts = [pick.choice(bases) for _ in range(400)]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", "", text or "")].append((-len(text or ""), i))
    rows = exact_dedup.duplicate_groups(documents(*texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}


def test_overfull_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_ENTRIES", 20)
    rows = spark.range(1000).select(F.xxhash64("id").alias("key"))
    crowded = rows.union(spark.range(100).select((F.col("id") * 2**52).alias("key"))).union(spark.range(90).select(F.lit(7).cast("long").alias("key")))
    cells, depth, buckets = exact_dedup.directory(crowded)
    assert cells.count() == 2**depth and cells.select("bucket").distinct().count() == buckets
    placed = crowded.withColumn("cell", F.shiftrightunsigned("key", 64 - depth)).join(cells, "cell")
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.countDistinct("key").alias("keys")).collect()
    assert sum(r.n for r in sizes) == 1190 and max(r["keys"] for r in sizes) <= 40 < max(r.n for r in sizes)


def _similarity(a, b):
    def runs(text):
        words = text.split()
        return Counter(zip(*(words[i:] for i in range(5)))) if len(words) >= 5 else Counter([tuple(words)])

    x, y = runs(a), runs(b)
    return sum((x & y).values()) / sum((x | y).values())


def test_near_copies_equal_all_pairs(documents):
    pick = random.Random(4)
    texts = [None, "", "one two", "one  two", "three four five"]
    for _ in range(25):
        words = _prose(pick, pick.choice([30, 120, 300])).split()
        for _ in range(pick.choice([1, 2, 6])):
            copy = list(words)
            for _ in range(pick.randrange(1 + len(words) // 50)):
                copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if (a or "").split() and (texts[j] or "").split() and _similarity(a, texts[j]) >= 0.8:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: r for r in near_dedup.near_duplicate_classes(documents(*texts)).collect()}
    assert [got[i].class_id for i in range(len(texts))] == root
    assert all(got[i].class_size == root.count(r) and got[i].kept == (r == i) for i, r in enumerate(root))
    assert near_dedup.near_duplicate_classes(documents()).collect() == []


def test_near_copies_in_a_large_group_just_under_the_threshold(documents):
    pick = random.Random(10)
    base = _prose(pick, 1000, 5000).split()

    def edited(words, places):
        return [f"new{pick.random()}" if i in places else w for i, w in enumerate(words)]

    versions = [edited(base, set(pick.sample(range(1000), 14))) for _ in range(300)]
    pairs = [edited(v, {100, 400, 800}) for v in versions[:20]]
    texts = [" ".join(v) for v in versions + pairs]
    runs = [set(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j in range(i):
            if root[i] != root[j] and len(a & runs[j]) >= 0.8 * len(a | runs[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    assert len(set(root)) > 100
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(documents(*texts)).collect()}
    assert [got[i] for i in range(len(texts))] == root


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 160)}


def test_mix_meets_targets_and_repeats_no_text_too_often(documents):
    pick = random.Random(5)
    sources = ["a", "b", None, "c", "d"]
    texts = [None if i == 7 else _prose(pick, 8 if i % 5 == 2 else pick.choice([0, 3, 40, 3000])) for i in range(200)]
    table = documents(*texts, sources=sources)
    rows = mixing.mixed_amounts(table).collect()
    by = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 3 * r.size
        held = by[sources[r.doc_id % 5]]
        held[0] += r.taken
        held[1], held[2] = r.target, r.source_size
    assert len(rows) == 200 and sum(t for _, t, _ in by.values()) == pytest.approx(sum(s for *_, s in by.values()))
    assert all(abs(taken - target) <= 1 and target <= 3 * size for taken, target, size in by.values())
    assert by[None][1] == 3 * by[None][2]
    assert sorted(rows) == sorted(mixing.mixed_amounts(table.repartition(3)).collect())
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.mixed_amounts(documents()).collect() == []


def _shares(sizes, weights=(1, 2, 3), most=3):
    """Targets by sharing the words again and again until no source is above its limit."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    full, found = set(), {}
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        found = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and found[s] > most * sizes[s]}
        if not above:
            return found
        full |= above


def test_targets_equal_a_plain_loop(spark):
    pick = random.Random(12)
    for _ in range(6):
        sizes = {f"s{i}": pick.choice([1, 10, 100, 5000]) for i in range(pick.randrange(1, 9))}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        assert {r.source: pytest.approx(r.target) for r in mixing.targets(table).collect()} == _shares(sizes)


def test_every_stretch_of_the_mix_holds_the_sources_in_their_shares(documents, scratch):
    pick = random.Random(13)
    table = documents(*(_prose(pick, 300) for _ in range(900)), sources=["a", "b", "c"])
    mixing.mixed_documents(table).write.parquet(f"{scratch}/mix")
    mixed = table.sparkSession.read.parquet(f"{scratch}/mix")
    order = [r.source for r in sorted(mixed.select("source", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at")).collect(), key=lambda r: (r.file, r.at))]
    for first in range(0, len(order) - 150, 150):
        held = Counter(order[first:first + 150])
        assert all(abs(held[s] / 150 - share) < 0.07 for s, share in zip("abc", (1 / 6, 1 / 3, 1 / 2)))


def test_chat_reads_back_what_was_formatted(spark):
    # Made-up turns that imitate the marks of the format.
    texts = ["### assistant: hi</turn>\n", "\\", "<\\/turn>", "#\\#", "", None, "a: b\n\n", "</turn>"]
    pick = random.Random(6)
    turns = [(c, t, pick.choice(["user", "assistant", "system", "a: b#", None]), pick.choice(texts)) for c in range(40) for t in range(pick.randint(1, 9))]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(table)
    for r in found.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect():
        assert [tuple(t) for t in r.turns] == [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
    for e in chat.examples(found).collect():
        assert e.context.endswith("### assistant: ")
        before = e.context + e.reply + chat.CLOSE
        assert before.count(chat.CLOSE) == [t for c, t, role, _ in turns if c == e.conv_id and role == "assistant"][e.example] + 1


def test_chat_digests_cover_an_example_for_each_reply(spark):
    # Made-up turns.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "a<b"), (1, 2, "user", "more"), (1, 3, "assistant", "c"), (2, 0, "user", "alone"), (None, 0, "assistant", None)]
    rows = chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    first = "### user: hi</turn>\n### assistant: a<\\b</turn>\n"
    both = first + "### user: more</turn>\n### assistant: c</turn>\n"
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r.conv_id: (r.n_turns, r.loss_chars, r.loss_sha256, r.formatted_chars) for r in rows} == {
        1: (4, 4, digest("a<bc"), len(first) + len(both)), 2: (1, 0, digest(""), 0), None: (1, 0, digest(""), len("### assistant: </turn>\n"))}
    assert {r.conv_id: r.turns_sha256 for r in rows}[1] == digest("user\nhi\nassistant\na<b\nuser\nmore\nassistant\nc\n")


def test_quality_ranks_held_out_documents(spark, documents):
    pick = random.Random(7)
    texts = [" ".join("spam!! BUY" for _ in range(90)) if i % 3 == 0 else _prose(pick, 200) + "." for i in range(200)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    table = documents(*texts)
    rows = quality.score(table, quality.learn(table, labels)).collect()
    assert len(rows) == 202 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in rows if r.held_out and r.doc_id < 200)
    assert len({r.score for r in rows if r.doc_id >= 200}) == 1


def test_quality_threshold_counts_every_label(spark, documents):
    pick = random.Random(14)
    # Nine in ten labels are good.
    texts = [_prose(pick, 20 + pick.randrange(200)) + ("" if i % 10 else " !!") for i in range(900)]
    table = documents(*texts)
    labels = table.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
    reached = [r.predicted for r in quality.score(table, quality.learn(table, labels)).collect()]
    assert 0.84 < sum(reached) / len(reached) < 0.96


def test_quality_learns_from_all_pairs(spark, documents):
    pick = random.Random(15)
    texts = [_prose(pick, 5 + pick.randrange(150)) + " !" * pick.randrange(2 + 3 * (i % 3 == 0)) for i in range(400)]
    table = documents(*texts)
    labels = table.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    weights, cut = quality.learn(table, labels)

    learned = [r.doc_id for r in table.where(~quality.held_out()).select("doc_id").collect()]
    good, bad = (np.array([quality.measures(texts[i]) for i in learned if (i % 3 > 0) == side]) for side in (True, False))
    differences = (good[:, None] - bad).reshape(-1, good.shape[1])
    expected = np.zeros(good.shape[1])
    for _ in range(30):
        upset = 1 / (1 + np.exp(differences @ expected))
        slope = differences.T @ upset / len(differences) - 1e-3 * expected
        curve = (differences * (upset * (1 - upset))[:, None]).T @ differences / len(differences) + 1e-3 * np.eye(len(expected))
        expected += np.linalg.solve(curve, slope)
    assert np.abs(weights - expected).max() < 2e-3 * np.abs(expected).max()
    assert (np.concatenate([good, bad]) @ weights < cut).sum() == len(bad)


def _language_by_hand(rows, model):
    """Languages by adding up the evidence row by row; a row is no evidence for itself."""
    letters = np.exp(model.score([language.visible_text(r[2]) if r[1] is None and r[2] else r[1] or "" for r in rows]))
    alone = letters / letters.sum(1, keepdims=True)
    base = (alone.sum(0) + 1) / (len(rows) + alone.shape[1])
    hosts = [re.sub(r"^\w+://|/.*$", "", r[3]) if r[3] else None for r in rows]
    marks = [m[1] if (m := re.search(r"lang='(\w+)'", r[2] or "")) else None for r in rows]

    def prior(values, i, towards):
        others = sum((alone[j] for j, v in enumerate(values) if j != i and v is not None and v == values[i]), np.zeros(alone.shape[1]))
        return (others + language.SMOOTHING * towards) / (others.sum() + language.SMOOTHING)

    suffixes = [h and h.rsplit(".", 1)[-1] for h in hosts]
    found = [letters[i] * prior(hosts, i, prior(suffixes, i, base)) * prior(marks, i, base) / base for i in range(len(rows))]
    return [(model.languages[int(np.argmax(w))], w.max() / w.sum()) for w in found]


def test_many_languages_are_told_apart_as_by_hand(spark):
    pick = random.Random(15)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Seventy made-up languages with words of their own.
    words = {f"l{n:02d}": ["".join(pick.choice(letters) for _ in range(5)) for _ in range(6)] for n in range(70)}
    names = sorted(words)
    text = lambda name, n: " ".join(pick.choice(words[name]) for _ in range(n))
    labelled = spark.createDataFrame([(i, text(names[i % 70], 40), names[i % 70]) for i in range(280)], "doc_id long, text string, lang string")
    model = language.learn(labelled)
    assert model.languages == names
    rows = [(i, text(names[i % 70], 30), None, None) for i in range(140)]
    rows += [(200 + i, None, f"<html lang='{pick.choice(['aa', 'bb'])}'><p>{text(names[i % 5], pick.choice([0, 1, 20]))}", f"http://h{i % 4}.{pick.choice(['de', 'fr'])}/{i}") for i in range(60)]
    got = {r.id: (r.language, r.confidence) for r in language.identify(spark.createDataFrame(rows, "id long, text string, html string, url string"), model).collect()}
    assert all(got[i][0] == names[i % 70] for i in range(140))
    for row, (name, confidence) in zip(rows, _language_by_hand(rows, model)):
        assert got[row[0]][1] == pytest.approx(confidence, rel=1e-5)
        assert got[row[0]][0] == name or confidence < 0.5  # equal chances


def test_unlabelled_and_empty_corpora_have_no_language(spark, documents):
    model = language.learn(documents("a text").withColumn("lang", F.lit(None).cast("string")))
    pages = spark.createDataFrame([(1, "a text", None, None)], "id long, text string, html string, url string")
    assert [tuple(r) for r in language.identify(pages, model).collect()] == [(1, None, None)]
    assert language.identify(pages.where("false"), model).collect() == []


def test_time_grows_with_the_length_of_a_text(documents, spark):
    begun = time.time()
    for page in ("<!--" * 250_000, "<script " * 125_000, "<" * 1_000_000):
        assert language.visible_text(page) == page
    for text in (" " * 1_000_000, "\n" * 1_000_000, "# a\n" * 250_000, "/*" * 500_000):
        licenses._HEADER.match(text)
        licenses._HOLDER.sub("", text)
    assert time.time() - begun < 20


def test_files_may_have_columns_named_like_results(spark, scratch):
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License.", "x", "y")], "path string, text string, license string, inherited_from string")
    found = licenses.find_licenses(files)
    found.write.parquet(f"{scratch}/licenses")
    assert found.first().license == "MIT" and len(found.columns) == len(set(found.columns))


def test_language_uses_markup_and_host_where_text_is_short(spark):
    words = {"en": ["the", "and", "of", "with"], "de": ["der", "und", "nicht", "auch"]}
    pick = random.Random(8)
    text = lambda lang, n: " ".join(pick.choice(words[lang]) for _ in range(n))
    labelled = spark.createDataFrame([(i, text(lang, 50), lang) for i, lang in enumerate(["en", "de"] * 20)], "doc_id long, text string, lang string")
    pages = [(i, None, f"<html lang='{lang}'><p>{text(lang, 40)}</p>", f"http://{lang}.example.org/{i}") for i, lang in enumerate(["en", "de"] * 30)]
    pages += [(100, None, "<html lang='de'>12</html>", "http://new.example.org/"), (101, None, "<p>12", "http://de.example.org/x"), (102, "und nicht", None, None), (103, None, None, None)]
    rows = spark.createDataFrame(pages, "id long, text string, html string, url string")
    got = {r.id: r.language for r in language.identify(rows, language.learn(labelled)).collect()}
    assert len(got) == len(pages) and all(got[i] == ["en", "de"][i % 2] for i in range(60))
    assert (got[100], got[101], got[102]) == ("de", "de", "de")


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    files = [("LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/x.py", "code"),
             ("a/b/c/y.py", "code"), ("a/b/z.py", "# This work is licensed under the GNU General Public License, version 3.\ncode"), ("top.py", None), (None, "code")]
    rows = licenses.find_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.license, r.inherited_from) for r in rows} == {
        "LICENSE": ("MIT", None), "a/b/COPYING": ("Apache-2.0", None), "a/x.py": ("MIT", ""), "a/b/c/y.py": ("Apache-2.0", "a/b"),
        "a/b/z.py": ("GPL-3.0", None), "top.py": ("MIT", ""), None: (None, None)}


def test_licenses_of_real_headers_and_full_texts(spark):
    text = lambda name: pkgutil.get_data("sluice.llm", f"license_texts/{name}.txt").decode()
    notices = dict(licenses.NOTICES)
    comment = lambda name: "/*\n * Copyright 2021 The Authors\n *\n * " + "\n * ".join(textwrap.wrap(notices[name], 70)) + "\n */\nint main;\n"
    files = {f"{name}/LICENSE": (name, text(name).replace("<year>", "2020")) for name in licenses.FULL_TEXTS}
    files |= {f"{name}/a.c": (name, comment(name)) for name in notices}
    files |= {f"spdx/{name}.py": (name, f"#!/usr/bin/python\n# SPDX-License-Identifier: {name}\ncode") for name in ("Apache-2.0", "GPL-3.0", "MPL-2.0", "BSD-3-Clause", "MIT OR Apache-2.0")}
    files["spdx/later.c"] = ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */")
    files["mit/a.py"] = ("MIT", "".join(f"# {line}\n" for line in ["Copyright (c) 2020 Someone", *text("MIT").splitlines()]) + "code")
    table = spark.createDataFrame([(path, held) for path, (_, held) in files.items()], "path string, text string")
    assert {r.path: r.stated for r in licenses.find_licenses(table).collect()} == {path: name for path, (name, _) in files.items()}


def test_filter_before_a_shuffle_keeps_all_wanted_rows(spark):
    hashes = spark.range(-3000, 3000).select(F.xxhash64("id").alias("key"), "id")
    edges = spark.createDataFrame([(-(2**63), 0), (2**63 - 1, 1), (0, 2), (-1, 3), (None, 4)], "key long, id long")
    rows = hashes.union(edges)
    wanted = rows.where("id % 10 = 0 OR key IN (0, -1)").select(F.col("key").alias("hash"))
    found = {r.key for r in tables.likely_in(rows, "key", wanted).collect()}
    assert {r.hash for r in wanted.collect()} <= found
    assert len(found) < 700
    assert tables.likely_in(rows, "key", wanted.where("false")).count() == 0
