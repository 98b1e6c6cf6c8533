"""Near duplicates by BagMinHash signatures, banding and a check of the real overlap.

A text is the multiset of its runs of five words.  Two texts are near duplicates
if their weighted Jaccard similarity, shared runs over all runs, is at least 0.8.

BagMinHash lets every run emit a Poisson process of points, each with a time, a
slot of the signature and a height; a point counts if its height is below the
run's weight.  Heights are divided into intervals that double, each with its own
process, so a heavy run takes few more steps than a light one.  A slot keeps the
earliest point, and two texts agree in a slot with a chance equal to their
similarity.

Texts that agree in a whole band of slots share a bucket.  Each text is compared
with one leader of its buckets; texts still apart are then compared with the
leaders of all their buckets and along a chain, which gives a bucket of n texts fewer
than 2 n comparisons.  In buckets whose texts are not all connected by then, every
text is compared with all that it is not connected with, block by block.  Equal texts
are one node.  Two texts at exactly 0.8 share no bucket in about one of 400 cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm import tables
from sluice.llm.components import components

RUN = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 6
SLOTS = BANDS * ROWS
SLICE_BYTES = 3_000_000
#: Members of a bucket that one window orders; larger buckets are dealt out by a hash.
CHAIN = 1000
#: Texts of a bucket that are compared with as many others at a time.
BLOCK = 128
#: Different runs whose presence in a block's texts is held at a time.
COLUMNS = 8192

_ODD = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, 32-bit hash) of every run of five words; a shorter text is one run.

    A word's hash is a polynomial of its bytes, taken for all words of the texts at once.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    letters = np.where(space, np.uint64(0), data.astype(np.uint64) + np.uint64(1)) * _powers(_ODD, len(data))
    words = _mixed(np.add.reduceat(letters, starts) * _powers(pow(_ODD, -1, 2**64), len(data))[starts])
    first_bytes = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    text = np.searchsorted(first_bytes, starts, side="right") - 1
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    n_words = np.bincount(text, minlength=len(texts))
    for size in range(1, RUN + 1):
        first = np.arange(len(words) - size + 1)
        first = first[text[first] == text[first + size - 1]]
        if size < RUN:
            first = first[n_words[text[first]] == size]
        run = np.zeros(len(first), np.uint64)
        for place in range(size):
            run = _mixed(run * np.uint64(_ODD) + words[first + place])
        found.append((text[first], run >> np.uint64(32)))
    return np.concatenate([t for t, _ in found]), np.concatenate([r for _, r in found])


def signatures(text: np.ndarray, run: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """The BagMinHash signature (slots) of each text from its different runs and their weights."""
    slots = np.full((n_texts, SLOTS), np.inf)
    total = np.bincount(text, weights=weight, minlength=n_texts)
    # By this time every slot has a point, but for one text in about fifty; those go on for twice as long.
    until = SLOTS * (np.log(SLOTS) + 4) / np.maximum(total, 1)
    low = np.zeros(len(run))
    level = np.zeros(len(run), np.uint64)
    parts = [(text, run, weight, low, low + 1, level)]
    while len(parts[-1][0]):  # intervals [0,1), [1,2), [2,4), [4,8), ... as far as the weight reaches
        t, r, w, _, high, k = parts[-1]
        more = w > high
        parts.append((t[more], r[more], w[more], high[more], 2 * high[more], k[more] + np.uint64(1)))
    text, run, weight, low, high, level = (np.concatenate(x) for x in zip(*parts))
    seed = _mixed(run + (level << np.uint64(32)) + np.uint64(_ODD))
    open_texts = np.unique(text)
    while len(open_texts):
        active = np.isin(text, open_texts)
        t, s, w, lo, hi = text[active], seed[active], weight[active], low[active], high[active]
        time = np.zeros(len(t))
        while len(t):
            s = _mixed(s + np.uint64(_ODD))
            time = time - np.log(((s >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (hi - lo)
            on = time < until[t]
            t, s, w, lo, hi, time = t[on], s[on], w[on], lo[on], hi[on], time[on]
            where = _mixed(s ^ np.uint64(_ODD))
            height = lo + (hi - lo) * ((where >> np.uint64(32)).astype(np.float64) * 2.0**-32)
            counts = height < w
            np.minimum.at(slots, (t[counts], ((where & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)).astype(np.int64)[counts]), time[counts])
        open_texts = open_texts[np.isinf(slots[open_texts]).any(axis=1)]
        until[open_texts] *= 2
    return slots


def describe(texts: list[bytes]) -> tuple[list, list, list]:
    """Per text a key of its multiset of runs, its band hashes and its sorted runs; nulls where it has no word.

    The second and later copies of a run get hashes of their own, which makes the multiset a set.
    """
    text, run = word_runs(texts)
    packed = np.sort((text.astype(np.uint64) << np.uint64(32)) | run)
    first = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else np.zeros(0, np.int64)
    weight = np.diff(np.append(first, len(packed)))
    copy = np.arange(len(packed)) - np.repeat(first, weight)
    owner, plain = (packed >> np.uint64(32)).astype(np.int64), packed & np.uint64(0xFFFFFFFF)
    marked = np.where(copy > 0, _mixed(plain + (copy.astype(np.uint64) << np.uint64(32))) >> np.uint64(32), plain)
    sums = np.zeros(len(texts), np.uint64)
    np.add.at(sums, owner, _mixed(marked + np.uint64(_ODD)))
    slots = signatures(owner[first], plain[first], weight.astype(np.float64), len(texts)).view(np.uint64)
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], len(texts), axis=0)
    for row in range(ROWS):
        bands = _mixed(bands * np.uint64(_ODD) + slots[:, row::ROWS])
    marked = np.sort((owner.astype(np.uint64) << np.uint64(32)) | marked)
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    keys, lists, runs = [], [], []
    for i, (start, end) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends)):
        full = end > start
        keys.append(int(sums[i].astype(np.int64)) if full else None)
        lists.append(bands[i].astype(np.int64) if full else None)
        runs.append(marked[start:end].astype(np.uint32).tobytes() if full else None)
    return keys, lists, runs


def _described(documents: DataFrame) -> DataFrame:
    rows = documents.select("text", "doc_id", tables.row_of(documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches, 0, SLICE_BYTES):
            found = describe([(text or "").encode() for text in batch.column(0).to_pylist()])
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, found, kinds)], names=["doc_id", tables.ROW, "key", "bands", "runs"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, {tables.ROW} long, key long, bands array<long>, runs binary")


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose runs overlap enough."""
    for batch in batches:
        close = []
        for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
            x, y = np.frombuffer(left, np.uint32), np.frombuffer(right, np.uint32)
            shared = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
            close.append(shared >= SIMILARITY * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))


def _checked(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """The candidate pairs (a, b, each with its number of runs) that are near duplicates."""
    possible = pairs.where(f"least(a_size, b_size) >= {SIMILARITY} * greatest(a_size, b_size)").select("a", "b").distinct()
    left = possible.join(runs.toDF("a", "left"), "a")
    return left.join(runs.toDF("b", "right"), "b").select("a", "b", "left", "right").mapInArrow(_overlaps, "a long, b long")


def shared_runs(runs: list[np.ndarray]) -> np.ndarray:
    """How many runs each two of the texts share."""
    owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    _, place, times = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    common = times > 1
    column = (np.cumsum(common) - 1)[place]
    owner, column = owner[common[place]], column[common[place]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(runs), len(runs)), np.float32)
    for first in range(0, int(common.sum()), COLUMNS):
        start, end = np.searchsorted(column, [first, first + COLUMNS])
        present = np.zeros((len(runs), min(COLUMNS, int(common.sum()) - first)), np.float32)
        present[owner[start:end], column[start:end] - first] = 1
        shared += present @ present.T
    return shared


def _block_links(block: pa.Table) -> pa.Table:
    """Links that connect the roots of a block's near duplicates, fewer than it has texts."""
    roots = block.column("root").to_pylist()
    runs = [np.frombuffer(r, np.uint32) for r in block.column("runs").to_pylist()]
    shared, size = shared_runs(runs), np.array([len(r) for r in runs])
    close = np.triu(shared >= SIMILARITY * (size[:, None] + size[None, :] - shared), 1)
    above = {root: root for root in roots}

    def top(root: int) -> int:
        while above[root] != root:
            above[root] = root = above[above[root]]
        return root

    links = []
    for i, j in np.argwhere(close).tolist():
        a, b = top(roots[i]), top(roots[j])
        if a != b:
            above[max(a, b)] = min(a, b)
            links.append((a, b))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _remaining_links(members: DataFrame, roots: DataFrame, runs: DataFrame) -> DataFrame:
    """Links (a, b) between the roots of all near duplicates that share a bucket and are not connected yet.

    The texts of a bucket outside its largest connected part are compared with each other and with that part.  Both
    sides are dealt into blocks by a hash, and each two blocks are a task's work of their own.
    """
    placed = members.where("n > 2").join(roots.toDF("key", "root"), "key", "left").select("bucket", "key", F.coalesce("root", "key").alias("root"))
    parts = placed.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    parts = parts.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    blocks = lambda n: F.ceil(n / BLOCK)
    parts = parts.select("bucket", F.col("main.root").alias("main"), blocks(F.col("n") - F.col("main.n")).alias("others"), blocks(F.col("main.n")).alias("mains"))
    apart = F.col("root") != F.col("main")
    own = F.when(apart, F.pmod(F.xxhash64("key"), "others")).otherwise(F.col("others") + F.pmod(F.xxhash64("key"), "mains"))
    partners = F.sequence(F.lit(0).cast("long"), F.when(apart, F.col("others") + F.col("mains")).otherwise(F.col("others")) - 1)
    dealt = tables.stored(placed.join(parts, "bucket").select("bucket", "key", "root", own.alias("own"), partners.alias("partners")), "near-apart")
    whole = dealt.join(runs, "key").select("bucket", "root", "runs", "own", F.explode("partners").alias("other"))
    whole = whole.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "root", "runs")
    return whole.groupBy("bucket", "low", "high").applyInArrow(_block_links, "a long, b long")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    A class holds the documents that chains of near duplicates connect, and is named by its smallest ``doc_id``,
    which is the one that stays.  Words are divided by ASCII white space.  A text of fewer than five words is one
    run of its own; a text without words, or null, is in a class by itself.  Rows that repeat a ``doc_id`` are one
    document if their texts are near duplicates.  If the documents have a unique ``_row``, the result has it too
    and exactly one row of each class stays.
    """
    rows = tables.stored(_described(documents), "near-runs")
    nodes = rows.where("key IS NOT NULL")
    size = F.octet_length("runs").alias("size")
    members = nodes.select(F.explode("bands").alias("bucket"), "key", size).distinct()
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct("key", "size")).alias("leader")).where("n > 1")
    members = tables.stored(members.join(buckets, "bucket"), "near-buckets")
    # Most texts share no bucket; a filter of fixed size keeps their runs out of the shuffle.
    partnered = members.select("key").distinct()
    runs = tables.likely_in(nodes.select("key", "runs"), "key", partnered)
    runs = runs.join(partnered, "key").dropDuplicates(["key"])
    runs = tables.stored(runs, "near-texts")

    # At first each text is compared with one leader only; that settles most texts of large classes.
    leaders = members.where("key <> leader.key").groupBy("key", "size").agg(F.min("leader").alias("leader"))
    stars = leaders.select(F.col("leader.key").alias("a"), F.col("key").alias("b"), F.col("leader.size").alias("a_size"), F.col("size").alias("b_size"))
    roots = components(tables.stored(_checked(stars, runs), "near-links"))
    placed = members.join(roots, F.col("key") == F.col("node"), "left").withColumn("root", F.coalesce("root", "key")).drop("node")
    led = placed.join(roots.toDF("node", "leader_root"), F.col("leader.key") == F.col("node"), "left")
    leader = F.struct(F.col("leader.key").alias("key"), F.col("leader.size").alias("size"), F.coalesce("leader_root", "leader.key").alias("root"))
    cell = F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / CHAIN))
    before = F.lag(F.struct("key", "size", "root")).over(Window.partitionBy("bucket", cell).orderBy("size", "key"))
    compared = led.select("key", "size", "root", leader.alias("leader"), before.alias("before"))
    rest = compared.select("key", "size", "root", F.explode(F.array("leader", "before")).alias("other")).where("other.root <> root")
    rest = rest.select(F.least("key", "other.key").alias("a"), F.greatest("key", "other.key").alias("b"),
                       F.col("size").alias("a_size"), F.col("other.size").alias("b_size"))
    more = tables.stored(_checked(rest, runs), "near-links")
    roots = components(roots.union(more))
    roots = components(roots.union(tables.stored(_remaining_links(members, roots, runs), "near-links")))

    known = rows.select("doc_id", tables.ROW, "key").join(roots, F.col("key") == F.col("node"), "left")
    known = tables.stored(known.select("doc_id", tables.ROW, F.coalesce("root", "key").alias("root")), "near-classes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", tables.ROW)).alias("first")
    classes = known.where("root IS NOT NULL").groupBy("root").agg(first, F.count("*").alias("class_size"))
    named = known.join(classes, "root", "left")
    alone = F.col("root").isNull()
    kept = alone | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & F.col(tables.ROW).eqNullSafe(F.col(f"first.{tables.ROW}")))
    return named.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
                        F.coalesce("class_size", F.lit(1)).alias("class_size"), kept.alias("kept"), *({tables.ROW} & set(documents.columns)))


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into classes of near duplicates."""
    return near_duplicate_classes(tables.read(spark, folder, "documents"))
