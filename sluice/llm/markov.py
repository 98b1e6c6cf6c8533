"""A hidden Markov model of a corpus, and the log probability of every text under it.

Each token of a text, and its end, is emitted by a latent state that follows from the one before.  A state emits one
of ``CODES`` word classes, which a hash tells from the word; within a class, words have their add-one shares of the
class in the corpus.  So the states are learned over classes, while the word counts grow with the corpus.

Baum-Welch training runs over all training texts: every task adds up the expected transitions and emissions of its
texts, and Spark adds up the tasks.  Probabilities come from the scaled forward recursion over the whole text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import tables

STATES = 8
CODES = 8192
#: Part of the training texts, by a hash of their rows, that each pass of the training reads: the last one reads them all.
PASSES = (1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1)
#: Tokens' worth of the corpus average that each state's emissions start from, and added chances of a transition.
PRIOR_TOKENS, PRIOR_MOVES = 1000.0, 1.0
#: Words with at least this share of all tokens go to every task; there can be no more than 2**20 of them.
COMMON = 2.0**-20
#: Longer words are counted by their digest.
LONGEST_WORD = 64
SLICE_BYTES = 4 << 20
#: Tokens in a row; a longer text is cut, and its parts are chained by their transition matrices.
PART = 2048
END = ""
ONES = np.ones(STATES)


@dataclass
class Model:
    """``start`` and ``moves`` of the states; ``lift`` has by code and state how much likelier than on average a state emits it."""

    start: np.ndarray
    moves: np.ndarray
    lift: np.ndarray


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text number of each token, its word number, and the words; ASCII letters are in lower case."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(tokens), 0)
    coded = tokens.filter(real).dictionary_encode()
    words = coded.dictionary
    if (pc.max(pc.binary_length(words)).as_py() or 0) > LONGEST_WORD:
        words = pa.array([w if len(w) <= LONGEST_WORD else hashlib.sha256(w.encode()).hexdigest() + "~" for w in words.to_pylist()], "string")
    return owner.filter(real).to_numpy(), coded.indices.to_numpy(), words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tables.slices(iter([batch]), 0, SLICE_BYTES):
            _, numbers, words = _tokens(part.column(0))
            counts = np.bincount(numbers, minlength=len(words))
            yield pa.RecordBatch.from_arrays([words, pa.array(counts, "int64")], ["word", "n"])


def word_counts(documents: DataFrame) -> DataFrame:
    """(``word``, ``n``) of all texts; the empty word counts their ends."""
    counts = documents.select("text").mapInArrow(_count, "word string, n long")
    ends = documents.agg(F.count("*").alias("n")).where("n > 0").select(F.lit(END).alias("word"), "n")
    return counts.union(ends).groupBy("word").agg(F.sum("n").alias("n"))


def _code(words: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(w.encode()) % (CODES - 1) + 1 if w else 0 for w in words], "uint16")


def _encoder(common):
    """Turns texts into codes, the sum of log10(count + 1) over common words, and the other words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = common.value
        for part in tables.slices(batches, 0, SLICE_BYTES):
            owner, numbers, words = _tokens(part.column(0))
            rows = part.num_rows
            found = pc.index_in(words, value_set=known).fill_null(-1).to_numpy()
            value = np.where(found < 0, 0.0, logs[found]) if len(logs) else np.zeros(len(words))
            codes, common_one = _code(words.to_pylist())[numbers], found[numbers] >= 0
            length = np.bincount(owner, minlength=rows)
            ends = np.cumsum(length)
            rare = np.concatenate([[0], np.cumsum(np.bincount(owner[~common_one], minlength=rows))])
            rest = words.take(pa.array(numbers[~common_one]))
            yield pa.RecordBatch.from_arrays([
                *part.columns[1:],
                pa.array(length + 1, "int64"),
                pa.array([codes[e - n:e].tobytes() + b"\0\0" for e, n in zip(ends, length)], "binary"),
                pa.array(np.bincount(owner[common_one], minlength=rows), "int64"),
                pa.array(np.bincount(owner, value[numbers], minlength=rows), "double"),
                pa.ListArray.from_arrays(pa.array(rare, "int32"), rest),
            ], [*part.schema.names[1:], "n_tokens", "codes", "n_common", "common_log", "rare"])

    return encode


def _forward(codes: np.ndarray, first: np.ndarray, length: np.ndarray, begin: np.ndarray, model: Model, keep: bool = False):
    """The scaled forward recursion over many sequences at once, longest first.

    Returns the state chances after each sequence and the natural logarithm of its likelihood; with ``keep`` also
    the chances after, and the scale of, every step.
    """
    now, logs = begin.copy(), np.zeros(len(begin))
    steps, scales = [], []
    active = len(length) - np.searchsorted(length[::-1], np.arange(length[0] if len(length) else 0), side="right")
    for t, n in enumerate(active):
        after = (now[:n] @ model.moves) * model.lift.take(codes.take(first[:n] + t), axis=0)
        scale = after @ ONES
        after /= scale[:, None]
        now[:n] = after
        logs[:n] += np.log(scale)
        if keep:
            steps.append(after)
            scales.append(scale)
    return now, logs, steps, scales


class _Parts:
    """Texts cut into parts of ``PART`` tokens; ``begin`` has the state chances before each part, ``logs`` the texts' likelihoods."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, model: Model):
        count = -(-lengths // PART)
        offset = np.cumsum(lengths) - lengths
        text = np.repeat(np.arange(len(lengths)), count)
        rank = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        self.codes, self.first = codes, offset[text] + rank * PART
        self.length = np.minimum(PART, lengths[text] - rank * PART)
        self.begin, self.end = np.tile(model.start, (len(text), 1)), np.ones((len(text), STATES))
        # A part after the first runs from each state on its own, which gives its transition matrix.
        later = np.flatnonzero(rank > 0)
        later = later[np.argsort(-self.length[later], kind="stable")]
        wide = np.repeat(later, STATES)
        ends, logs, *_ = _forward(codes, self.first[wide], self.length[wide], np.tile(np.eye(STATES), (len(later), 1)), model)
        logs = logs.reshape(-1, STATES)
        top = logs.max(1, initial=-np.inf)
        matrices = dict(zip(later.tolist(), ends.reshape(-1, STATES, STATES) * np.exp(logs - top[:, None])[:, :, None]))
        heads = np.flatnonzero(rank == 0)
        heads = heads[np.argsort(-self.length[heads], kind="stable")]
        after, head_logs, *_ = _forward(codes, self.first[heads], self.length[heads], self.begin[heads], model)
        state, self.logs = np.empty((len(text), STATES)), np.zeros(len(lengths))
        state[heads], self.logs[text[heads]] = after, head_logs
        tops = dict(zip(later.tolist(), top.tolist()))
        for part in np.sort(later).tolist():
            self.begin[part] = state[part - 1]
            state[part] = state[part - 1] @ matrices[part]
            scale = state[part].sum()
            state[part] /= scale
            self.logs[text[part]] += np.log(scale) + tops[part]
        for part in np.sort(later)[::-1].tolist():
            self.end[part - 1] = matrices[part] @ self.end[part]
            self.end[part - 1] /= self.end[part - 1].sum()


def _expected(codes: np.ndarray, lengths: np.ndarray, model: Model, sums: np.ndarray) -> None:
    """Add the texts' expected emissions (by code), transitions and start states to ``sums``."""
    parts = _Parts(codes, lengths, model)
    order = np.argsort(-parts.length, kind="stable")
    first, length, begin = parts.first[order], parts.length[order], parts.begin[order]
    _, _, steps, scales = _forward(codes, first, length, begin, model, keep=True)
    back, moves, seen = parts.end[order], np.zeros((STATES, STATES)), np.empty((len(codes), STATES))
    starts = np.isin(first, np.cumsum(lengths) - lengths)
    for t in range(len(steps) - 1, -1, -1):
        n = len(steps[t])
        place = first[:n] + t
        share = steps[t] * back[:n]
        seen[place] = share / (share @ ONES)[:, None]
        before = steps[t - 1][:n] if t else begin
        onward = model.lift.take(codes.take(place), axis=0) * back[:n] / scales[t][:, None]
        back[:n] = onward @ model.moves.T
        before = before / ((before * back[:n]) @ ONES)[:, None]
        moves += before.T @ onward
        if not t:
            sums[CODES + STATES] += (before * back[:n])[starts[:n]].sum(0)
    sums[CODES:CODES + STATES] += moves * model.moves
    for state in range(STATES):
        sums[:CODES, state] += np.bincount(codes, seen[:, state], minlength=CODES)


def _flat(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    column = part.column(0)
    return np.frombuffer(b"".join(column.to_pylist()), "uint16").astype("int64"), pc.binary_length(column).to_numpy() // 2


def _expectations(model):
    names = ["place", *(f"s{i}" for i in range(STATES))]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((CODES + STATES + 1, STATES))
        for part in tables.slices(batches, 0, SLICE_BYTES // 4):
            _expected(*_flat(part), model.value, sums)
        used = np.flatnonzero(sums.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used, "int64"), *(pa.array(sums[used, i]) for i in range(STATES))], names)

    return add


def train(encoded: DataFrame, share: np.ndarray, passes: tuple[float, ...] = PASSES) -> Model:
    """Learn the model from the ``codes`` of texts by Baum-Welch; ``share`` is each code's part of the corpus.

    Early passes, which only tell the states apart, read a part of the texts, and the last one counts all.  Only the sums by code and state reach the driver, which are equally many for every corpus.
    """
    context = encoded.sparkSession.sparkContext
    lift = np.random.default_rng(1).gamma(4.0, 0.25, (CODES, STATES))
    moves = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    model = Model(np.full(STATES, 1 / STATES), moves, lift / (share @ lift))
    schema = "place long, " + ", ".join(f"s{i} double" for i in range(STATES))
    dealt = F.pmod(F.xxhash64(tables.ROW), F.lit(1 << 20))
    for part in passes:
        sent = context.broadcast(model)
        sums = encoded.where(dealt < int(part * (1 << 20))).select("codes").mapInArrow(_expectations(sent), schema).groupBy("place").agg(*(F.sum(f"s{i}") for i in range(STATES)))
        total = np.zeros((CODES + STATES + 1, STATES))
        for place, *values in sums.collect():
            total[place] = values
        sent.unpersist()
        emitted = total[:CODES] + PRIOR_TOKENS * share[:, None]
        moves, start = total[CODES:-1] + PRIOR_MOVES, total[-1] + PRIOR_MOVES
        model = Model(start / start.sum(), moves / moves.sum(1)[:, None], emitted / emitted.sum(0) / share[:, None])
    return model


def _scorer(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tables.slices(batches, 0, SLICE_BYTES // 4):
            logs = _Parts(*_flat(part), model.value).logs / np.log(10)
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(logs, "double")], [*part.schema.names[1:], "sequence"])

    return score


def log_probabilities(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every text, learning from those that are not held out.

    Returns one row per document: ``doc_id``, ``held_out``, ``n_tokens`` (its words and its end), ``n_known`` (those that
    occur in training texts), ``train_tokens``, ``base_score`` (log10 probability by add-one word counts alone) and
    ``score`` (log10 probability by the model).  A null text is empty and consists of its end; a document whose
    ``held_out`` is null is learned from.  Rows with a repeated ``doc_id`` are scored each.  Other columns are not used.
    """
    context = documents.sparkSession.sparkContext
    rows = tables.with_text(documents.select("text", "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out")))
    counts = tables.stored(word_counts(rows.where("NOT held_out")), "word-counts")
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") >= max(1.0, tokens * COMMON)).toArrow()
    sent = context.broadcast((common["word"].combine_chunks(), np.log10(common["n"].to_numpy() + 1.0)))
    code = F.when(F.col("word") == END, 0).otherwise(F.crc32(F.col("word").cast("binary")) % (CODES - 1) + 1)
    share = np.ones(CODES)  # one unseen word in each class
    for place, size in counts.groupBy(code).agg(F.sum(F.col("n") + 1)).collect():
        share[place] += size
    slots = share.sum()

    encoded = rows.mapInArrow(_encoder(sent), "doc_id " + rows.schema["doc_id"].dataType.simpleString()
                              + ", held_out boolean, n_tokens long, codes binary, n_common long, common_log double, rare array<string>")
    encoded = tables.stored(tables.numbered(encoded), "encoded")
    model = context.broadcast(train(encoded.where("NOT held_out"), share / slots))
    kept = [tables.ROW, "doc_id", "held_out", "n_tokens", "n_common", "common_log"]
    scored = encoded.select("codes", *kept).mapInArrow(_scorer(model), encoded.select(*kept).schema.add("sequence", "double"))
    rare = encoded.select(tables.ROW, F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy(tables.ROW).agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))

    end = counts.where(F.col("word") == END).first()
    end_log, end_known = (float(np.log10(end.n + 1)), 1) if end else (0.0, 0)
    found = F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) + end_log
    return scored.join(rare, tables.ROW, "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + end_known).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (found - F.col("n_tokens") * float(np.log10(tokens + words + 1))).alias("base_score"),
        (found - F.col("n_tokens") * float(np.log10(slots)) + F.col("sequence")).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; every seventh, by a checksum of its id, is held out of training."""
    documents = tables.read(spark, folder, "documents")
    return log_probabilities(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
