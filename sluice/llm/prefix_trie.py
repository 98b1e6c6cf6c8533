"""The beginnings that conversations share, found with double-array tries.

A node of the trie is a sequence of turns with which at least one conversation begins.  Conversations are dealt into
shards by their first ``depth`` turns, with ``depth`` so large that no shard gets too many.  A task numbers the distinct
turns of its shard, packs the shard's trie into the arrays BASE and CHECK, and walks them for the nodes.  Nodes at that
depth and below are complete in one shard.  Those above are shared, and Spark adds up what the shards found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm import tables

#: Different conversations that a shard may hold on average, and that may share the turns by which they are dealt.
SHARD = 512
#: Range of conversation ids whose list is made as one text.
ID_RANGE = 4096
#: Free slots that are tried for the children of a node before they go to the end of the arrays.
TRIES = 32
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
         " ends_sha256 string, n_ends long, bytes long, path array<string>")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation the ``keys`` (digests of role and text) and the text ``bytes`` of its turns in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    key = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    placed = rows.select("conv_id", F.struct(F.row_number().over(order).alias("place"), key.alias("key"), F.octet_length("text").alias("bytes")).alias("turn"))
    listed = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    every = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(listed, "conv_id", "left")
    none = F.array()
    return every.select("conv_id", F.coalesce("turns.key", none.cast("array<string>")).alias("keys"),
                        F.coalesce("turns.bytes", none.cast("array<int>")).alias("bytes"))


def _beginning(depth: int):
    return F.md5(F.array_join(F.slice("keys", 1, depth), "").cast("binary"))


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sequence the digest of its conversations' ids, from texts of ids in order, without holding them all."""
    now = least = digest = None
    size = 0

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": [least], "n": [size], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for row in batch.to_pylist():
            if row["sequence"] != now:
                if now is not None:
                    yield done()
                now, least, digest, size = row["sequence"], row["least"], hashlib.sha256(), 0
            digest.update(("," * (size > 0) + row["ids"]).encode())
            size += row["n"]
    if now is not None:
        yield done()


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """Conversations with equal turns as one: the smallest ``conv_id``, their number ``n`` and the digest of their ids."""
    whole = F.md5(F.array_join("keys", "").cast("binary")).alias("sequence")
    part = F.floor(F.col("conv_id") / ID_RANGE).alias("part")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    lists = conversations.groupBy(whole, part).agg(ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("least"))
    lists = lists.repartition("sequence").sortWithinPartitions("sequence", "part")
    return conversations.join(lists.mapInArrow(_digest_lists, "conv_id long, n long, ends_sha256 string"), "conv_id")


class DoubleArray:
    """A trie over sequences of numbers from 1 on: the child of ``state`` by ``code`` is ``base[state] + code``, if ``check`` there is ``state``.

    Sequences are distinct and sorted.  ``states`` has the states after the root from the top down, with their depth.
    """

    def __init__(self, sequences: list[list[int]]):
        self.base, self.check, self.free = [0], [0], 1
        self.states: list[tuple[int, int]] = []
        waiting = [(0, 0, 0, len(sequences))]
        for state, depth, first, last in waiting:
            while first < last and len(sequences[first]) == depth:
                first += 1
            children, begin = [], first
            for i in range(first, last):
                if i + 1 == last or sequences[i + 1][depth] != sequences[i][depth]:
                    children.append((sequences[i][depth], begin, i + 1))
                    begin = i + 1
            if children:
                self.base[state] = self._room([code for code, _, _ in children])
            for code, begin, end in children:
                child = self.base[state] + code
                self.check[child] = state
                self.states.append((child, depth + 1))
                waiting.append((child, depth + 1, begin, end))

    def _room(self, codes: list[int]) -> int:
        """A base with free slots for all codes; the arrays grow to hold them."""
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1
        for slot in range(self.free, self.free + TRIES):
            base = slot - codes[0]
            if all(base + c >= len(self.check) or self.check[base + c] < 0 for c in codes):
                break
        else:
            base = len(self.check) - codes[0]
        more = base + codes[-1] + 1 - len(self.check)
        self.base.extend([0] * more)
        self.check.extend([-1] * more)
        return base

    def walk(self, sequence: list[int]) -> Iterator[int]:
        """The states after each code of a sequence; it ends where the trie does not have the next one."""
        state = 0
        for code in sequence:
            after = self.base[state] + code
            if not 0 < after < len(self.check) or self.check[after] != state:
                return
            state = after
            yield state


def _nodes(depth: int):
    """Finds the nodes of a shard.  Those above ``depth`` are partial, and have their ``path`` of digests."""

    def find(shard: pa.Table) -> pa.Table:
        numbers: dict[str, int] = {}
        rows = shard.to_pylist()
        for row in rows:
            row["codes"] = [numbers.setdefault(k, len(numbers) + 1) for k in row["keys"]]
        rows.sort(key=lambda row: row["codes"])
        trie = DoubleArray([row["codes"] for row in rows])
        nodes: dict[int, dict] = {}

        def visit(state: int, row: dict, at: int) -> dict:
            node = nodes.get(state)
            if node is None:
                node = nodes[state] = {"conv_id": row["conv_id"], "depth": at, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0,
                                       "ends_sha256": NO_ENDS, "n_ends": 0, "bytes": row["bytes"][at - 1] if at else 0}
                if at <= depth:
                    node["path"] = [hashlib.md5("".join(row["keys"][:d]).encode()).hexdigest() for d in range(min(at, depth - 1) + 1)]
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            node["n_convs"] += row["n"]
            return node

        for row in rows:
            node = visit(0, row, 0)
            for at, state in enumerate(trie.walk(row["codes"]), 1):
                node = visit(state, row, at)
            node["ends_sha256"], node["n_ends"] = row["ends_sha256"], row["n"]
        for state, at in reversed(trie.states):
            if at < depth:
                break
            node, parent = nodes[state], nodes[trie.check[state]]
            node["n_leaves"] += not node["n_children"]
            node["saved_tokens"] += (node["n_convs"] - 1) * node["bytes"]
            if at > depth:
                node["parent_conv_id"] = parent["conv_id"]
                for name in ("n_leaves", "saved_tokens"):
                    parent[name] += node[name]
                parent["n_children"] += 1
        return pa.Table.from_pylist(list(nodes.values()), SCHEMA)

    return find


SCHEMA = pa.schema([(name, pa.list_(pa.string()) if kind.startswith("array") else kind.replace("long", "int64"))
                    for name, kind in (c.split() for c in NODES.split(","))])


def _dealing_depth(sequences: DataFrame) -> int:
    """How many turns must be equal so that at most ``SHARD`` conversations share them."""
    depth, longest = 1, sequences.agg(F.max(F.size("keys"))).first()[0] or 0
    while depth < longest and sequences.groupBy(_beginning(depth)).count().agg(F.max("count")).first()[0] > SHARD:
        depth *= 2
    return depth


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` has the ``conv_id`` of all, if some have no turns.
    A node is known by its smallest member ``conv_id`` and its ``depth`` in turns.  ``n_convs`` counts the conversations that
    begin with it, ``n_children`` the nodes one turn longer, ``n_leaves`` the nodes without children in its subtree.
    ``saved_tokens`` adds up, over its subtree, the bytes of each node's last text for every member after the first.
    ``ends_sha256`` is the digest of the ids of the conversations that end there, ascending and joined by commas.

    Turns stand in order of ``turn``, of equals by role and text, nulls first; repeated turns stay.  A null role or text
    counts as empty.  Turns without a ``conv_id`` belong to no conversation.  Without conversations there is no node.
    A task holds 40 bytes for each turn of a conversation.  Other columns are not used.
    """
    sequences = tables.stored(turn_keys(turns, turns if conversations is None else conversations), "turn-keys")
    sequences = tables.stored(distinct_sequences(sequences), "sequences")
    depth = _dealing_depth(sequences)
    shards = max(1, -(-sequences.count() // SHARD))
    shard = F.pmod(F.xxhash64(_beginning(depth)), F.lit(shards)).alias("shard")
    nodes = tables.stored(sequences.groupBy(shard).applyInArrow(_nodes(depth), NODES), "nodes")

    complete, partial = nodes.where(F.col("depth") >= depth), nodes.where(F.col("depth") < depth)
    shared = partial.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_ends").alias("n_ends"), F.first("bytes").alias("bytes"), F.max(F.when(F.col("n_ends") > 0, F.col("ends_sha256"))).alias("ends"))
    shared = shared.withColumn("id", F.element_at("path", -1)).withColumn("parent", F.try_element_at("path", F.lit(-2)))
    # What a node adds to those above it and to itself; the ones at the dealing depth bring their subtrees.
    own = shared.select(F.explode("path").alias("id"), F.col("parent").alias("parent"), (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"),
                        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    below = complete.where(F.col("depth") == depth).select(F.explode("path").alias("id"), F.element_at("path", -1).alias("parent"), "n_leaves", "saved_tokens")
    sums = own.union(below).groupBy("id").agg(F.count_if(F.col("id") == F.col("parent")).alias("n_children"),
                                              F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    columns = [c.split()[0] for c in NODES.split(",")][:8]
    owners = shared.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    upper = shared.join(sums, "id").join(owners, "parent", "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS)))
    tops = complete.where(F.col("depth") == depth).drop("parent_conv_id").withColumn("parent", F.element_at("path", -1)).join(owners, "parent")
    return complete.where(F.col("depth") > depth).select(*columns).union(tops.select(*columns)).union(upper.select(*columns))
