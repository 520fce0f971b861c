"""A hash tree over a dataset: one digest for all rows, and a proof for each.

Every group of rows has a tree of its own, and the groups' roots form a tree
above them. A parent is the digest of up to eight children in a row. A task
computes a chunk of a tree: three levels over 512 nodes. While a parent is
hashed, the state before each child is copied and kept. To check a changed
child, hashing goes on from the copy with the new digest and the siblings to
its right; those to its left are not hashed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseport.session import stage

#: Children of a parent, and levels that one task climbs.
WIDTH = 8
LEVELS = 3
CHUNK = WIDTH ** LEVELS
STEP = "struct<left: string, right: string>"
STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
PATH = f"steps array<{STEP}>, subroot string"


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value, ``-`` for null."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def climbed(total: int) -> int:
    """Levels that a chunk climbs in a tree of ``total`` nodes; a lone node is the root."""
    levels = 0
    while total > 1 and levels < LEVELS:
        total, levels = -(-total // WIDTH), levels + 1
    return levels


@dataclass(frozen=True)
class Slot:
    """A child's place in its parent: its siblings, and the state of the parent's hash just before the child."""

    left: str
    right: str
    state: "hashlib._Hash"

    def parent_with(self, child: str) -> str:
        """The parent's digest if the child had the digest ``child``."""
        state = self.state.copy()
        state.update((child + self.right).encode())
        return state.hexdigest()


def parent(children: list[str]) -> tuple[str, list[Slot]]:
    """The digest over ``children``, with the slot of each."""
    state, slots = hashlib.sha256(), []
    for place, child in enumerate(children):
        slots.append(Slot("".join(children[:place]), "".join(children[place + 1:]), state.copy()))
        state.update(child.encode())
    return state.hexdigest(), slots


def chunk_tree(nodes: list[str], total: int) -> tuple[str, list[list[Slot]]]:
    """The top of a chunk's nodes, and the slots on the way from each node to it."""
    count, levels = len(nodes), []
    for _ in range(climbed(total)):
        parents = [parent(nodes[start:start + WIDTH]) for start in range(0, len(nodes), WIDTH)]
        nodes = [own for own, _ in parents]
        levels.append([slot for _, slots in parents for slot in slots])
    return nodes[0], [[level[place // WIDTH ** height] for height, level in enumerate(levels)] for place in range(count)]


def placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``place`` (from 0) in their ``tree`` by ``order``, and the tree's ``total``.

    Rows are sorted across ranges and written with running numbers; the few
    numbers at which a tree enters a range turn them into places.
    """
    keys = ["tree", *order]
    rows = stage(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()), "nodes")
    part = F.shiftright("row", 33).alias("part")
    runs = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    starts = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("total"))
    return rows.withColumn("part", part).join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def in_chunks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("chunk", F.floor(F.col("place") / CHUNK)).groupBy("tree", "chunk")


def chunk_tops(nodes: DataFrame) -> DataFrame:
    """The nodes above ``nodes`` (``tree``, ``place``, ``total``, ``digest``), three levels up or at the root."""

    def climb(chunk: pa.Table) -> pa.Table:
        first = chunk.slice(0, 1).to_pylist()[0]
        top, _ = chunk_tree(chunk.sort_by("place")["digest"].to_pylist(), first["total"])
        return pa.table({"tree": [first["tree"]], "place": [first["place"] // CHUNK], "total": [-(-first["total"] // CHUNK)], "digest": [top]})

    return in_chunks(nodes.select("tree", "place", "total", "digest")).applyInArrow(climb, "tree string, place long, total long, digest string")


def grown(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tables of chunk tops above them, until every tree has one node."""
    tables = [nodes]
    while not tables[-1].where("total > 1").isEmpty():
        tables.append(stage(chunk_tops(tables[-1]), "nodes"))
    return tables


def paths_below(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The way from each of ``nodes`` to the root, from ``paths`` of the chunk tops above them.

    ``steps`` are the siblings to the left and right, level by level; ``subroot`` is passed on.
    """

    def descend(chunk: pa.Table, path: pa.Table) -> pa.Table:
        chunk, above = chunk.sort_by("place"), path.to_pylist()[0]
        _, slots = chunk_tree(chunk["digest"].to_pylist(), chunk["total"][0].as_py())
        steps = [[{"left": slot.left, "right": slot.right} for slot in own] + above["steps"] for own in slots]
        return pa.table({"tree": chunk["tree"], "place": chunk["place"], "steps": pa.array(steps, STEPS), "subroot": [above["subroot"]] * len(steps)})

    chunks = in_chunks(nodes.select("tree", "place", "total", "digest"))
    return chunks.cogroup(paths.groupBy("tree", "place")).applyInArrow(descend, f"tree string, place long, {PATH}")


def folded(rows: DataFrame, paths: DataFrame) -> DataFrame:
    """Digest of each row's siblings on the way to the root, and the root that its ``now`` leads to."""

    def fold(chunk: pa.Table, path: pa.Table) -> pa.Table:
        chunk, top = chunk.sort_by("place"), path.to_pylist()[0]
        above = [Slot(**step, state=hashlib.sha256(step["left"].encode())) for step in top["steps"]]
        siblings_above = "".join(slot.left + slot.right for slot in above)
        _, slots = chunk_tree(chunk["digest"].to_pylist(), chunk["total"][0].as_py())
        proofs, roots = [], []
        for now, steps in zip(chunk["now"].to_pylist(), slots, strict=True):
            siblings = "".join([slot.left + slot.right for slot in steps]) + siblings_above
            proofs.append(hashlib.sha256(siblings.encode()).hexdigest())
            for slot in (*steps, *above):
                now = slot.parent_with(now)
            roots.append(now)
        return pa.table({"doc_id": chunk["doc_id"], "leaf": chunk["digest"], "subroot": [top["subroot"]] * len(roots),
                         "proof_sha256": proofs, "folded_root": roots})

    return in_chunks(rows).cogroup(paths.groupBy("tree", "place")).applyInArrow(
        fold, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")


def check_rows(documents: DataFrame, fields: Sequence[str], group: str, present: dict[str, Column] | None = None) -> DataFrame:
    """Build the tree over ``documents`` and check what each row holds at present against it.

    A leaf is the digest of a row's ``fields``. Each value of ``group`` has a
    tree over its rows by ascending ``doc_id``; the trees' roots, by ascending
    group, null first, have a tree above them. ``present`` gives fields their
    present values, where these can differ from those the tree was built on.

    Returns a row per document: ``doc_id``, ``leaf``, ``subroot`` (of its
    group), ``root``, ``proof_sha256`` (all siblings on the way to the root),
    ``folded_root`` (the root that the present values lead to) and ``verified``
    (both roots agree). Any column may be null; rows that repeat an id are
    ordered by their digests; an empty table gives no rows; other columns are
    ignored.
    """
    now = {name: F.col(name) for name in fields} | (present or {})
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # before every group that has a name
    leaves = documents.select(F.col("doc_id").cast("long"), tree.alias("tree"), row_digest([F.col(name) for name in fields]).alias("digest"),
                              row_digest([now[name] for name in fields]).alias("now"))
    groups = grown(placed(leaves, ["doc_id", "digest"]))
    subroots = groups[-1].select(F.col("tree").alias("name"), F.col("digest"))
    top = grown(placed(subroots.withColumn("tree", F.lit("")), ["name"]))

    paths = top[-1].select("tree", "place", F.array().cast(f"array<{STEP}>").alias("steps"), F.lit("").alias("subroot"))
    for nodes in reversed(top[:-1]):
        paths = paths_below(nodes, paths)
    paths = stage(top[0].select("name", "digest", "place").join(paths, "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "steps", F.col("digest").alias("subroot")), "paths")
    for nodes in reversed(groups[1:-1]):
        paths = stage(paths_below(nodes, paths), "paths")
    root = top[-1].select("digest").first()
    return folded(groups[0], paths).select(
        "doc_id", "leaf", "subroot", F.lit(root and root.digest).cast("string").alias("root"), "proof_sha256", "folded_root",
        F.col("folded_root").eqNullSafe(F.lit(root and root.digest)).alias("verified"))
