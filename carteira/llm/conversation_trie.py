"""The prefix trie of conversations: every distinct sequence of first turns is a node.

Conversations are sorted by their turns, so those that share their first turns stand together. Two neighbours are
linked at the depth of their longest common prefix. Taking these links from the deepest to the shallowest and
joining the conversations on both sides makes one branching node per join; the turns between two joins are nodes
with a single child.

Every partition of the sorted conversations grows its own forest. A node that also has conversations in a
neighbouring partition is open: only such nodes, which lie on the first or the last path of a partition, leave it
unfinished. All measures are sums and minima, so the open nodes of all partitions are merged by one aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.operators.joins import join_small
from carteira.session import shared_dir

# Bytes that stand for one turn in the path of a conversation.
TURN_BYTES = 16

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_FOREST = pa.schema([
    *((name, pa.int64()) for name in NODE_COLUMNS[:-1]), ("ends_sha256", pa.string()), ("node", pa.string()),
    ("parent_node", pa.string()), ("first_end", pa.int64()), ("ends", pa.large_string()),
])
_FOREST_DDL = ", ".join(f"{name} long" for name in NODE_COLUMNS[:-1]) + (
    ", ends_sha256 string, node string, parent_node string, first_end long, ends string")


def gather_turns(rows: DataFrame) -> DataFrame:
    """Conversations from a table of turns: ``conv_id`` and ``turns``, an array of (role, text) in turn order.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. A null turn comes first, equal turns are ordered by role
    and text, and a null role or text is empty. Rows without a conv_id belong to no conversation.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    gathered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def _turn_key(turn: Column) -> Column:
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))


def shared_turns(first: bytes, second: bytes) -> int:
    """How many turns two paths have in common from the start."""
    low, high = 0, min(len(first), len(second)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if first[:middle * TURN_BYTES] == second[:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_names(path: bytes, depth: int) -> list[str]:
    """A name for the first 0, 1, ... ``depth`` turns of a path; equal prefixes have equal names in every task."""
    state, names = hashlib.md5(), []
    for d in range(depth + 1):
        names.append(state.hexdigest())
        state.update(path[d * TURN_BYTES:(d + 1) * TURN_BYTES])
    return names


def grow_forest(conv_ids: list[int], paths: list[bytes], sizes: list[list[int]], left: int, right: int) -> dict[str, list]:
    """The nodes of some consecutive conversations, sorted by path and then conv_id.

    ``sizes`` holds the text bytes of every turn. ``left`` and ``right`` are the turns that the first and the last
    conversation share with their neighbours outside, -1 where there is none. Nodes up to that depth are open and
    get a name; their measures cover these conversations only, and what the left neighbours count too is left out.
    """
    n = len(paths)
    lengths = [len(path) // TURN_BYTES for path in paths]
    from_left, from_right = prefix_names(paths[0], left), prefix_names(paths[-1], right)
    shared = [-1] + [shared_turns(paths[i - 1], paths[i]) for i in range(1, n)]
    owner = list(range(n))                      # union-find over conversations
    first, last, least = list(range(n)), list(range(n)), list(conv_ids)
    level = [length + 1 for length in lengths]  # depth of the component's newest node
    below = [[] for _ in range(n)]              # its nodes that have no parent yet
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    nodes = {name: [] for name in _FOREST.names}

    def find(i: int) -> int:
        while owner[i] != i:
            owner[i] = owner[owner[i]]
            i = owner[i]
        return i

    def descend(c: int, depth: int) -> None:
        """Add the nodes of component ``c`` above its newest one, down to ``depth``."""
        for d in range(level[c] - 1, depth - 1, -1):
            at, members = first[c], last[c] - first[c] + 1
            counted_left, goes_on = at == 0 and d <= left, last[c] == n - 1 and d <= right
            size = sizes[at][d - 1] if d else 0
            saved[c] += members * size - (0 if counted_left else size)
            leaves[c] += not below[c] and not goes_on
            end = at
            while end <= last[c] and lengths[end] == d:
                end += 1
            ends = ",".join(map(str, conv_ids[at:end]))
            name = from_left[d] if counted_left else from_right[d] if goes_on else None
            row = len(nodes["depth"])
            for child in below[c]:
                nodes["parent_conv_id"][child] = least[c] if name is None else None
                nodes["parent_node"][child] = name
            for column, value in zip(_FOREST.names, (
                    least[c], d, None, members, children[c], leaves[c], saved[c],
                    hashlib.sha256(ends.encode()).hexdigest() if name is None else None, name, None,
                    conv_ids[at] if name and ends else None, ends if name and ends else None)):
                nodes[column].append(value)
            below[c], children[c] = [row], int(not counted_left)
        level[c] = min(level[c], depth)

    for i in sorted(range(1, n), key=lambda i: -shared[i]):
        a, b = find(i - 1), find(i)
        descend(a, shared[i] + 1)
        descend(b, shared[i] + 1)
        if len(below[a]) < len(below[b]):
            a, b = b, a
        owner[b] = a
        first[a], last[a], least[a] = min(first[a], first[b]), max(last[a], last[b]), min(least[a], least[b])
        below[a] += below[b]
        for total in (children, leaves, saved):
            total[a] += total[b]
    descend(find(0), 0)
    return nodes


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its texts, which arrive in order and are never held together."""
    node, state = None, None
    for batch in batches:
        done = []
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends")):
            if name != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256()
            else:
                state.update(b",")
            state.update(ends.as_py().encode())
        yield _digests(done)
    if node is not None:
        yield _digests([(node, state.hexdigest())])


def _digests(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conversations``, which has ``conv_id`` and ``turns`` (see :func:`gather_turns`).

    A node of depth d stands for one distinct sequence of d first turns; its members are the conversations that
    start with it. The root has depth 0 and all conversations, those without turns included. Per node:

    - ``conv_id``, its smallest member, ``depth``, and ``parent_conv_id``, its parent's conv_id (null for the root);
    - ``n_convs`` members, ``n_children``, and ``n_leaves``, the childless nodes in its subtree, itself included;
    - ``saved_tokens``: what storing shared turns once saves in its subtree, in bytes of text;
    - ``ends_sha256``: digest of the comma-joined conv_ids that end here, in ascending order.

    Null turns count as none, and a null role or text as empty. A repeated conv_id is a conversation of its own each
    time, rows without a conv_id are left out, and an empty table has no nodes. A conversation is one record, as a
    text is: 16 bytes for each of its turns are held together. Copies of one conversation are spread over partitions.
    """
    shared_dir(conversations.sparkSession)
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    paths = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, _turn_key), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0))).alias("sizes"))
    ordered = (paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    # Two paths per partition.
    ranges = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).collect()
    ranges.sort(key=lambda r: r["part"])
    between = [-1, *(shared_turns(a["last"], b["first"]) for a, b in zip(ranges, ranges[1:])), -1]
    around = {r["part"]: (between[i], between[i + 1]) for i, r in enumerate(ranges)}

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if rows is not None:
            columns = (rows.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))
            nodes = grow_forest(*columns, *around[rows.column("part")[0].as_py()])
            yield from pa.table(nodes, schema=_FOREST).to_batches(max_chunksize=20_000)

    forest = ordered.mapInArrow(grow, _FOREST_DDL).checkpoint()
    closed = forest.where("node IS NULL").select(*NODE_COLUMNS, "parent_node")
    ends = (forest.where("ends IS NOT NULL").select("node", "first_end", "ends").repartition("node")
            .sortWithinPartitions("node", "first_end").mapInArrow(_hash_ends, "node string, ends_sha256 string"))
    merged = forest.where("node IS NOT NULL").groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_node").alias("parent_node"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    merged = merged.join(ends, "node", "left").withColumns({
        "parent_conv_id": F.lit(None).cast("long"), "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))}).checkpoint()
    nodes = closed.unionByName(merged.select(*closed.columns))
    # Only nodes right below an open one still lack their parent.
    parents = merged.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("found"))
    below_open = join_small(nodes.where("parent_node IS NOT NULL"), parents, "parent_node", "left")
    return (below_open.withColumn("parent_conv_id", F.col("found")).select(*NODE_COLUMNS)
            .unionByName(nodes.where("parent_node IS NULL").select(*NODE_COLUMNS)))
