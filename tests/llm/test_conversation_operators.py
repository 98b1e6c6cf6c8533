"""Repair and shared beginnings of conversations, and the language model, against brute force over made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import markov, prefix_trie, turn_repair

TURNS = "conv_id long, turn long, role string, text string, cost long"


def _ordered(rows):
    """Conversations by id, with (turn, role, text) in order and nulls first."""
    found = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(turns) for c, turns in found.items()}


def _cheapest(turns):
    """(cost, audit, repaired lines) by trying all edits of few turns."""
    seen, best = set(), (10**9, "", [])
    faults = []
    for _, _, role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("must go" if not end or (role, text) in seen else "cut" if end[-1] not in ".!?" else None)
        seen.add((role, text))

    def go(i, cost, audit, lines, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(x[:1] or "-" for x in lines)):
            best = min(best, (cost, audit, lines))
        if inserted < 4:
            for role in ("user:", "assistant:"):
                go(i, cost + 3, audit + "I", [*lines, role], inserted + 1)
        if i < len(turns):
            go(i + 1, cost + 4, audit + "D", lines, inserted)
            if faults[i] != "must go":
                extra, (_, _, own, text) = 3 * (faults[i] == "cut"), turns[i]
                go(i + 1, cost + extra, audit + "K", [*lines, f"{own}:{text}"], inserted)
                for role in ("user", "assistant"):
                    go(i + 1, cost + extra + 3, audit + "R", [*lines, f"{role}:{text}"], inserted)

    go(0, 0, "", [], 0)
    return best


def test_repairs_are_the_cheapest_of_all_edits(spark):
    pick = random.Random(5)
    # Made-up turns with every fault, odd roles and missing values.
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None], ["Yes.", "No! ", "cut off", " \n", "", None, "a?", "b.", "c."]
    rows = [(c, pick.choice([None, *range(5)]), pick.choice(roles), pick.choice(texts), 1) for c in range(60) for _ in range(pick.randrange(1, 5))]
    turns = spark.createDataFrame(rows, TURNS)
    repairs = turn_repair.repair_conversations(turns)
    found = {r.conv_id: r for r in repairs.collect()}
    lines = defaultdict(list)
    for r in turn_repair.repaired_turns(turns, repairs).orderBy("conv_id", "turn").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert found.keys() == _ordered(rows).keys()
    for c, given in _ordered(rows).items():
        cost, audit, expected = _cheapest(given)
        assert (found[c].cost, found[c].audit) == (cost, audit)
        assert found[c].repaired_sha256 == hashlib.sha256("\n".join(expected).encode()).hexdigest()
        assert lines[c] == expected
        numbers = [t for known, t, *_ in given if known]
        assert found[c].gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        initials = [r[:1] for _, _, r, _ in given]
        assert found[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_conversations_are_repaired_as_they_stream(spark):
    rows = spark.range(30_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                      F.when(F.col("id") % 7 == 3, " ").otherwise(F.concat(F.col("id"), F.lit("."))).alias("text"))
    found = turn_repair.repair_conversations(rows).first()
    assert found.blank == found.audit.count("D") == 4286 and found.duplicate == 0
    assert turn_repair.repair_conversations(rows.where("turn < 0")).count() == 0


def _trie(rows, every):
    turns = {c: [t[2:] for t in given] for c, given in _ordered(rows).items()}
    members = defaultdict(list)
    for c in sorted(every):
        for d in range(len(turns.get(c, [])) + 1):
            members[tuple(turns.get(c, [])[:d])].append(c)
    result = {}
    for node, owners in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in owners if len(turns.get(c, [])) == len(node))
        result[owners[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(owners), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return result


@pytest.mark.parametrize("shard", [1, 3, 512])
def test_nodes_of_shared_beginnings(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 8)
    pick = random.Random(shard)
    rows = [(c, t if t != 2 else None, pick.choice(["user", "user", None]), pick.choice(["é", "b", "b"]), 1) for c in range(50) for t in range(pick.randrange(7))]
    rows += [(c, t, "user", "same", 1) for c in range(50, 80) for t in range(5)]
    every = spark.range(81).toDF("conv_id")
    nodes = prefix_trie.prefix_nodes(spark.createDataFrame(rows, TURNS), every).collect()
    found = {(n.conv_id, n.depth): tuple(n)[2:] for n in nodes}
    assert len(found) == len(nodes) and found == _trie(rows, range(81))


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([(None, 1, "user", "lost", 1)], TURNS)).count() == 0


def test_double_arrays_hold_just_their_sequences():
    pick = random.Random(2)
    sequences = sorted({tuple(pick.randrange(1, 40) for _ in range(pick.randrange(6))) for _ in range(800)})
    trie = prefix_trie.DoubleArray([list(s) for s in sequences])
    beginnings = {s[:d] for s in sequences for d in range(1, len(s) + 1)}
    assert len(trie.states) == len({state for state, _ in trie.states}) == len(beginnings)
    for s in [*sequences, *(tuple(pick.randrange(1, 60) for _ in range(5)) for _ in range(500))]:
        known = next((d for d in range(len(s), 0, -1) if s[:d] in beginnings), 0)
        assert len(list(trie.walk(list(s)))) == known


def _model(pick):
    moves, lift = pick.random((markov.STATES, markov.STATES)), pick.random((markov.CODES, markov.STATES)) + 0.1
    return markov.Model(np.full(markov.STATES, 1 / markov.STATES), moves / moves.sum(1)[:, None], lift)


def _plain_forward(codes, model):
    state, log = model.start, 0.0
    for code in codes:
        state = (state @ model.moves) * model.lift[code]
        log += math.log(state.sum())
        state = state / state.sum()
    return log


def test_cut_texts_have_exact_likelihoods_and_counts(monkeypatch):
    monkeypatch.setattr(markov, "PART", 7)
    pick = np.random.default_rng(3)
    model, lengths = _model(pick), np.array([1, 7, 8, 40, 3, 21])
    codes = pick.integers(0, 50, lengths.sum())
    texts = np.split(codes, np.cumsum(lengths)[:-1])
    assert np.allclose(markov._Parts(codes, lengths, model).logs, [_plain_forward(t, model) for t in texts])
    cut, whole = (np.zeros((markov.CODES + markov.STATES + 1, markov.STATES)) for _ in range(2))
    markov._expected(codes, lengths, model, cut)
    monkeypatch.setattr(markov, "PART", 1000)
    markov._expected(codes, lengths, model, whole)
    assert np.allclose(cut, whole) and np.isclose(whole[:markov.CODES].sum(), lengths.sum())


def test_scores_of_texts(spark, documents):
    pick = random.Random(6)
    # Two made-up languages, and texts that are missing, blank, unknown or hold a very long word.
    texts = [" ".join(f"{'xy'[i % 2]}{pick.randrange(30)}" for _ in range(60)) for i in range(200)]
    texts += [None, "", " \n", "X1 x1  \x0b x1", "q" * 100_000, "new words only"]
    table = documents(*texts).withColumn("n_known", F.lit("other"))
    rows = {r.doc_id: r for r in markov.log_probabilities(table, F.col("doc_id") % 5 == 0).collect()}
    words = [[w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [""] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 5 for w in ws)
    total, room = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    assert rows.keys() == set(range(len(texts)))
    for i, ws in enumerate(words):
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (i % 5 == 0, len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(rows[i].base_score, sum(math.log10(counts[w] + 1) - room for w in ws), abs_tol=1e-6)
    held_out = [r for i, r in rows.items() if i % 5 == 0 and i < 200]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.15 * sum(r.n_tokens for r in held_out)


def test_untrained_model_scores_too(documents):
    rows = markov.log_probabilities(documents("a b", None), F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in sorted(rows)] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert markov.log_probabilities(documents().where("false"), F.lit(False)).count() == 0
