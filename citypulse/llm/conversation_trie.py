"""The trie of all beginnings that conversations share.

A node of depth d is a distinct row of d turns (role and text) with which conversations begin;
these are its members.  The root has depth 0 and every conversation as a member.

Each conversation is read in order once, giving a digest of every beginning.  Nodes are then
groups of equal digests, counted before rows travel, so a first turn that a third of all
conversations share is one row of each task.  A node is named by its depth and its smallest
member, as no two nodes of one depth share a member.

Totals over subtrees are rolled up by bands of depth: nodes go to their ancestors within their
own band only, in one pass for all bands; then the totals of the nodes at the top of each band
go to the nodes of the band above it, from the deepest band on.  With bands about as high as the
square root of the greatest depth, neither the rows nor the rounds grow faster than that.

Null roles and texts are empty.  Turns stand in the order of their number, null first; those
that share one, in the order of role and text digest.  Rows without a conversation are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.settled import settled

#: The least height of a band.
BAND = 4
#: Ids of conversations that are joined into one text before they are digested.
JOINED_IDS = 50_000

_ROOT = b""
_BEGINNINGS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("depth", pa.int32()),
        ("node", pa.binary()),
        ("above", pa.list_(pa.binary())),
        ("words", pa.int64()),
    ]
)


def _beginnings(batches, band: int) -> Iterator[pa.RecordBatch]:
    """A row for each turn, read in order: the digest of the turns up to it, and those of the
    beginnings above it down from the top of its band (at the top, of the band before)."""
    current, path = None, []
    for batch in batches:
        conversations, turns, words = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "words"))
        depths, nodes, above = [], [], []
        for conversation, turn in zip(conversations, turns):
            if conversation != current:
                current, depth, path = conversation, 0, [_ROOT]
            node = hashlib.sha256(path[-1] + turn).digest()[:16]
            depth += 1
            depths.append(depth)
            nodes.append(node)
            above.append(path)
            path = [node] if depth % band == 0 else [*path, node]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip((conversations, depths, nodes, above, words), _BEGINNINGS.types)],
            schema=_BEGINNINGS,
        )


def _joined_ids(batches, most: int) -> Iterator[pa.RecordBatch]:
    """Runs of the sorted ids of each node, as text."""
    kind = pa.schema([("node", pa.binary()), ("first_id", pa.int64()), ("ids", pa.binary())])
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        cuts = [0, *(k for k in range(1, len(ids)) if nodes[k] != nodes[k - 1]), len(ids)]
        rows = [
            (nodes[a], ids[a], ",".join(map(str, ids[a:b])).encode())
            for start, end in zip(cuts, cuts[1:])
            for a in range(start, end, most)
            for b in [min(a + most, end)]
        ]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kind.types)], schema=kind)


def _digests(batches) -> Iterator[pa.RecordBatch]:
    """The digest of all ids of each node, from runs in order."""
    kind = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    current, digest = None, hashlib.sha256()
    for batch in batches:
        found = []
        for node, ids in zip(batch.column("node"), batch.column("ids")):
            node = node.as_py()
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    found.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(ids.as_buffer())
        columns = zip(*found) if found else [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kind.types)], schema=kind)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], schema=kind)


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """``node`` and the digest of the ids in ``ends`` that end there.  The ids of a node with very
    many are sorted and joined in several tasks; one only digests the joined text."""
    most = JOINED_IDS
    runs = (
        ends.repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
        .mapInArrow(lambda b: _joined_ids(b, most), "node BINARY, first_id BIGINT, ids BINARY")
    )
    return runs.repartition("node").sortWithinPartitions("node", "first_id").mapInArrow(
        _digests, "node BINARY, ends_sha256 STRING"
    )


def _rolled_up(nodes: DataFrame, deepest: int, band: int) -> DataFrame:
    """``leaves`` and ``saved`` summed over the subtree of each of ``nodes``."""
    sums = F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    top = F.col("depth") % band == 0
    path = F.when(top, F.array("node")).otherwise(F.concat("above", F.array("node")))
    inside = settled(nodes.select(F.explode(path).alias("node"), "leaves", "saved").groupBy("node").agg(*sums))
    tops = nodes.where(top & (F.col("depth") > 0)).select("node", "depth", "above").join(inside, "node")
    parts, risen = [inside], None
    for depth in range(deepest // band * band, 0, -band):
        own = tops.where(F.col("depth") == depth)
        if risen is not None:
            more = risen.select("node", F.col("leaves").alias("l"), F.col("saved").alias("s"))
            own = own.join(more, "node", "left").select(
                "above",
                (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved"),
            )
        risen = settled(own.select(F.explode("above").alias("node"), "leaves", "saved").groupBy("node").agg(*sums))
        parts.append(risen)
    return reduce(DataFrame.union, parts).groupBy("node").agg(*sums)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` names all conversations (``conv_id``) where some may have no turn.  A
    node has ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (null at the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in its subtree),
    ``saved_words`` (words of turns that need not be stored again, over its subtree) and
    ``ends_sha256`` (digest of the ids of the conversations that end there, in order and joined
    by commas).  Without any conversation there is no node.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    named = F.col("conv_id").isNotNull()
    told = settled(
        turns.where(named).select(
            F.col("conv_id").cast("bigint").alias("conv_id"),
            F.col("turn").alias("number"),
            role.alias("role"),
            F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("turn"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
        )
    )
    lengths = told.groupBy("conv_id").agg(F.count(F.lit(1)).alias("depth"))
    everyone = (turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id")))
    everyone = everyone.where(named).select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    deepest = lengths.agg(F.max("depth")).first()[0] or 0
    band = max(BAND, isqrt(deepest))
    order = "conv_id", "number", "role", "turn"
    rows = settled(
        told.repartition("conv_id")
        .sortWithinPartitions(*order)
        .select("conv_id", "turn", "words")
        .mapInArrow(
            lambda b: _beginnings(b, band),
            "conv_id BIGINT, depth INT, node BINARY, above ARRAY<BINARY>, words BIGINT",
        )
    )
    start = everyone.select(
        "conv_id", F.lit(0).alias("depth"), F.lit(_ROOT).alias("node"),
        F.array().cast("array<binary>").alias("above"), F.lit(0).cast("bigint").alias("words"),
    )
    members = rows.union(start).groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.first("words").alias("words"),
        F.first("above").alias("above"),
    )
    members = settled(members)
    parent = F.element_at("above", -1)
    children = members.where("depth > 0").groupBy(parent.alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = settled(
        members.join(children, "node", "left").select(
            "*",
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("bigint").alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        )
    )
    ends = rows.join(lengths, ["conv_id", "depth"]).select("node", "conv_id").union(
        everyone.join(lengths, "conv_id", "left_anti").select(F.lit(_ROOT).alias("node"), "conv_id")
    )
    parents = members.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.withColumn("parent", F.when(F.col("depth") > 0, parent))
        .drop("leaves", "saved")
        .join(_rolled_up(nodes, deepest, band), "node")
        .join(_digests_of_ends(settled(ends)), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            F.col("depth").cast("bigint").alias("depth"),
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_words"),
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
