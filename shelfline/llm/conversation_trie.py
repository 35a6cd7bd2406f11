"""The prefix tree of conversations, built as double-array tries.

A turn is known by a digest of its role and text, a conversation by the digests of its turns in order. Equal
conversations are counted once. The others are dealt out by their first turns into shards of a bounded number
of turns; where too many share those, by twice as many turns, and so on. Each shard packs its prefixes
into two arrays: the child of node s for turn c lies at BASE[s] + c, if CHECK there says s. Turns have dense numbers,
given in the order in which they appear level by level, so that the children of a node lie close together.

Walking all conversations of a shard through its arrays gives the figures of its nodes. Upper nodes, those above
the turns by which conversations were dealt out, occur in several shards. There are few; their figures are
merged over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import sized, stored, word_count

SHARD_TURNS = 1 << 15
_NO_IDS = hashlib.sha256(b"").hexdigest()
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, node string, parent_node string, words long, above array<string>")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``: the digest and the number of words of each turn, by ``turn`` (null first),
    then role, then digest. Null role or text counts as empty; rows without a conv_id are left out.

    A conversation's digests are held together, 32 characters for each turn, but never its texts."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 32)
    turns = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), word_count(F.col("text")).alias("words")).alias("turn"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


class DoubleArrayTrie:
    """A trie of number sequences, given as one array of their numbers and their lengths, longest first."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.starts = np.cumsum(lengths) - lengths
        self.symbols, self.lengths = symbols, lengths
        self.label = np.full(symbols.max(initial=-1) + 1, -1)  # dense numbers, by first appearance
        self.base, self.check = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.check[0] = -2  # the root has no parent; -1 is a free slot
        self.holes = np.zeros(0, np.int64)
        self._fill()

    def live(self, depth: int) -> int:
        """How many sequences are longer than ``depth``: they come first."""
        return int(np.searchsorted(-self.lengths, -depth))

    def _fill(self) -> None:
        at, named = np.zeros(len(self.lengths), np.int64), 0
        for depth in range(self.lengths.max(initial=0)):
            rows = self.live(depth)
            symbol = self.symbols[self.starts[:rows] + depth]
            edges, back = np.unique(np.stack([at[:rows], symbol]), axis=1, return_inverse=True)
            new = edges[1][self.label[edges[1]] < 0]
            new = new[np.sort(np.unique(new, return_index=True)[1])]
            self.label[new] = np.arange(named, named + len(new))
            named += len(new)
            at[:rows] = self._place(edges[0], self.label[edges[1]])[back.ravel()]

    def _place(self, parent: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Slots for the edges, which are sorted by parent. Only children take up slots of one BASE together."""
        slot = np.zeros(len(parent), np.int64)
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        count = np.diff(np.append(first, len(parent)))
        for a, n in zip(first[count > 1], count[count > 1]):
            mine = np.sort(symbol[a:a + n])
            base = self._room(mine)
            self._take(base + mine)
            slot[a:a + n] = base + symbol[a:a + n]
        alone = first[count == 1]
        reuse = self.holes[:len(alone)]
        slot[alone] = np.append(reuse, len(self.check) + np.arange(len(alone) - len(reuse)))
        self._take(slot[alone])
        self.base[parent] = slot - symbol
        self.check[slot] = parent
        return slot

    def _room(self, symbols: np.ndarray) -> int:
        """A base at which all the symbols' slots are free: among the first holes, or else at the end."""
        for hole in self.holes[:16]:
            slots = hole - symbols[0] + symbols
            if (self.check[slots[slots < len(self.check)]] == -1).all():
                return int(hole - symbols[0])
        return len(self.check) - int(symbols[0])

    def _take(self, slots: np.ndarray) -> None:
        size = len(self.check)
        if (more := slots.max(initial=-1) + 1 - size) > 0:
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))
            self.holes = np.append(self.holes, np.arange(size, size + more))
        self.check[slots] = -3  # taken; the parent follows
        self.holes = self.holes[self.check[self.holes] == -1]

    def walk(self) -> Iterator[np.ndarray]:
        """For each depth the nodes that the sequences reach, longest first; shorter ones are gone."""
        at = np.zeros(len(self.lengths), np.int64)
        yield at
        for depth in range(self.lengths.max(initial=0)):
            at = at[:self.live(depth)]
            down = self.base[at] + self.label[self.symbols[self.starts[:len(at)] + depth]]
            if not np.array_equal(self.check[down], at):
                raise RuntimeError("a sequence left the trie that holds it")
            at = down
            yield at


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard. ``node`` names upper nodes, whose figures cover this shard only and whose sums
    leave out other upper nodes; ``parent_node`` names a node's parent if that is one."""
    rows = rows.take(pa.array(np.argsort(-rows.column("n_turns").to_numpy(), kind="stable"))).combine_chunks()
    conv, convs, open_ = (rows.column(c).to_numpy() for c in ("conv_id", "n_convs", "open"))
    digests = rows.column("digests").combine_chunks().flatten().dictionary_encode()
    trie = DoubleArrayTrie(digests.indices.to_numpy().astype(np.int64), rows.column("n_turns").to_numpy())
    turn_words = rows.column("words").combine_chunks().flatten().to_numpy()
    size = len(trie.check)
    least, depth, row = np.full(size, np.iinfo(np.int64).max), np.full(size, -1), np.zeros(size, np.int64)
    members, words, children, leaves, saved = (np.zeros(size, np.int64) for _ in range(5))
    upper, ends, levels = np.zeros(size, bool), np.full(size, -1), []
    for d, at in enumerate(trie.walk()):
        some = np.arange(len(at))
        np.add.at(members, at, convs[some])
        np.minimum.at(least, at, conv[some])
        depth[at], row[at], upper[at] = d, some, open_[some] > d
        words[at] = turn_words[trie.starts[some] + d - 1] if d else 0
        over = trie.lengths[some] == d
        ends[at[over]] = some[over]
        levels.append(np.unique(at))
    own = ~upper
    for level in levels[1:]:
        np.add.at(children, trie.check[level[own[level]]], 1)
    leaves[own & (children == 0) & (depth >= 0)] = 1
    saved[own] = ((members - 1) * words)[own]
    for level in levels[:0:-1]:
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])
    names: dict[int, list[str]] = {}
    for level in levels:
        for s in level[upper[level]].tolist():
            over = names.get(int(trie.check[s]), [])
            turn = digests[int(trie.starts[row[s]] + len(over) - 1)].as_py() if over else ""
            names[s] = [*over, hashlib.sha256(((over[-1] if over else "") + turn).encode()).hexdigest()]
    node = np.concatenate(levels)
    up = np.maximum(trie.check[node], 0)
    inner = (node > 0) & own[up]
    last = [names[s][-1] if s in names else None for s in node.tolist()]
    return pa.table({
        "conv_id": least[node], "depth": depth[node], "parent_conv_id": pa.array(least[up], mask=~inner), "n_convs": members[node],
        "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node],
        "ends_sha256": rows.column("ends_sha256").take(pa.array(ends[node], mask=ends[node] < 0)),
        "node": pa.array(last, pa.string()), "parent_node": pa.array([names[s][-1] if s in names else None for s in trie.check[node].tolist()], pa.string()),
        "words": words[node], "above": pa.array([names.get(s) for s in node.tolist()], pa.list_(pa.string()))})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal conversations, which come sorted by digest and id, as one row each: the smallest id, their number
    and a digest of their ids. Ids are read one batch at a time, however many share a digest."""
    whole, first, count, ids = None, 0, 0, hashlib.sha256()
    for batch in batches:
        keys, conv = batch.column("whole").to_pylist(), batch.column("conv_id").to_numpy()
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        out = []
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if keys[a] != whole:
                if count:
                    out.append((first, count, ids.hexdigest()))
                whole, first, count, ids = keys[a], int(conv[a]), 0, hashlib.sha256()
            ids.update((("," if count else "") + ",".join(map(str, conv[a:b].tolist()))).encode())
            count += b - a
        yield _members(out)
    yield _members([(first, count, ids.hexdigest())] if count else [])


def _members(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      ["first_id", "n_convs", "ends_sha256"])


def _dealt(sequences: DataFrame, limit: int) -> DataFrame:
    """Stored ``sequences`` with their ``shard`` and ``open``, the number of levels, from the root down, whose
    nodes other shards may hold too."""
    total = sequences.agg(F.sum(F.col("n_turns") + 1)).first()[0] or 0
    done, todo, open_ = None, sequences, 1

    def prefix(length: int) -> Column:
        return F.xxhash64(F.slice("digests", 1, length))

    while True:
        placed = todo.withColumns({"open": F.lit(open_).cast("long"), "shard": F.pmod(prefix(open_), F.lit(-(-total // limit) or 1))})
        large = stored(todo.groupBy(prefix(open_).alias("_large")).agg(F.sum(F.col("n_turns") + 1).alias("n"), F.count("*").alias("rows"))
                       .filter((F.col("n") > limit) & (F.col("rows") > 1)).select("_large"))
        if large.isEmpty():
            return done.unionAll(placed) if done else placed
        small = placed.join(sized(large), prefix(open_) == F.col("_large"), "left_anti")
        done = done.unionAll(small) if done else small
        todo = stored(todo.join(sized(large), prefix(open_) == F.col("_large"), "left_semi"))
        open_ *= 2


def prefix_nodes(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included, of the conversations in
    ``sequences`` (``conv_id``, unique, and ``turns`` as from ``turn_sequences``):

    - ``conv_id``: the smallest of the conversations that start with it, ``n_convs`` their number, ``depth`` its turns
    - ``parent_conv_id``: that of the sequence without the last turn; null for the empty one
    - ``n_children``, ``n_leaves``: longer sequences by one turn; sequences without longer ones, from here down
    - ``saved_tokens``: words that need no second processing when each shared turn is processed once, from here down
    - ``ends_sha256``: digest of the ids, in ascending order, of the conversations that end here

    Without conversations there are no rows."""
    held = stored(sequences.select(
        "conv_id", F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns.digest", "").cast("binary"), 256).alias("whole")))
    counted = held.select("whole", "conv_id").repartition("whole").sortWithinPartitions("whole", "conv_id").mapInArrow(
        _counted, "first_id long, n_convs long, ends_sha256 string")
    distinct = stored(held.join(counted, F.col("conv_id") == F.col("first_id")).drop("first_id", "whole"))
    nodes = stored(_dealt(distinct, shard_turns).groupBy("shard").applyInArrow(_shard_nodes, _NODE))

    parts = nodes.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_node").alias("parent_node"), F.max("ends_sha256").alias("ends_sha256"),
        F.max("words").alias("words"), F.max("depth").alias("depth"), F.max("above").alias("above"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    parts = stored(parts)
    below = parts.groupBy(F.col("parent_node").alias("node")).agg(F.count("*").alias("_below"))
    parts = parts.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("_below", F.lit(0)))
    # The sums of a shard leave out the upper nodes themselves, each of which counts for all above it.
    own = parts.select(F.explode("above").alias("node"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    own = own.groupBy("node").agg(F.sum("leaf").alias("_leaves"), F.sum("saved").alias("_saved"))
    upper = stored(parts.join(own, "node").withColumns({
        "n_leaves": F.col("n_leaves") + F.col("_leaves"), "saved_tokens": F.col("saved_tokens") + F.col("_saved")}))
    name = sized(upper.select(F.col("node").alias("_node"), F.col("conv_id").alias("_conv")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    both = nodes.filter("node IS NULL").select(*columns, "parent_node").unionAll(
        upper.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns, "parent_node"))
    return both.join(name, F.col("parent_node") == F.col("_node"), "left").withColumns({
        "parent_conv_id": F.coalesce("parent_conv_id", "_conv"), "ends_sha256": F.coalesce("ends_sha256", F.lit(_NO_IDS))}).select(*columns)
