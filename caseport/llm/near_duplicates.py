"""Near-duplicate documents: MinHash signatures, banding, verification and connected components.

Each document becomes the set of its word shingles, and each distinct set a
signature of universal hash minima. Signatures that agree in a whole band share
a bucket. In every bucket the member with the most bucket neighbours is the hub
(usually the original that others were copied from), and the others are
compared with it, so a group of n copies costs n comparisons. Members that stay
apart after that meet in blocks of bounded size, which give one link for each two
components that they join. Every link is confirmed on the full shingle sets;
linked sets are gathered by alternating large-star and small-star steps.
"""

from __future__ import annotations

import hashlib
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseport.llm.batches import LOWER_CASE, WORD, WordHashes, map_slices, mix, only_ids
from caseport.session import stage

WORD_HASHES = WordHashes()
#: Shingles of a bucket's members that one block holds, on average.
BLOCK_SHINGLES = 1 << 19


@dataclass(frozen=True)
class MinHash:
    """``bands`` bands of ``rows`` minima each.

    A pair at the similarity 0.75 misses all 50 bands of 5 with a probability of 1.3e-6.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 50
    rows: int = 5


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; of all its words where there are fewer."""
    words = WORD_HASHES.of(WORD.findall((text or "").translate(LOWER_CASE)))
    if not len(words):
        return words
    width = min(size, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + words[place:place + len(joined)])
    return np.unique(joined)


def minima(values: np.ndarray, count: int) -> np.ndarray:
    """Minimum of each of ``count`` universal hash functions over ``values``."""
    generator = np.random.default_rng(11)
    factors = generator.integers(0, 1 << 31, (count, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = generator.integers(0, 1 << 32, (count, 1), np.uint32)
    low = values.astype(np.uint32)
    found = np.full(count, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 256):
        hashed = factors * low[start:start + 256]
        hashed += shifts
        np.minimum(found, hashed.min(axis=1), out=found)
    return found


def describe_sets(documents: DataFrame, how: MinHash) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, a digest of the shingle set, and its ``minima``."""

    def describe(batch: pa.RecordBatch) -> dict:
        sets = [shingles(text, how.shingle_words) for text in batch["text"].to_pylist()]
        return {
            "doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": [len(own) for own in sets],
            "set_hash": [hashlib.blake2b(own.tobytes(), digest_size=16).digest() for own in sets],
            "minima": [minima(own, how.bands * how.rows).tobytes() if len(own) else None for own in sets]}

    schema = "doc_id long, text_hash long, n_shingles long, set_hash binary, minima binary"
    return map_slices(documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")), describe, schema)


def band_keys(signatures: np.ndarray, how: MinHash) -> np.ndarray:
    """One 64-bit key per row of minima and band."""
    parts = signatures.reshape(len(signatures), how.bands, how.rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(how.bands, dtype=np.uint64), parts.shape[:2])
    for place in range(how.rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, place])
    return keys.view(np.int64)


def matrix(column: pa.Array, how: MinHash) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, how.bands * how.rows)


def bucket_members(nodes: DataFrame, how: MinHash) -> DataFrame:
    """``bucket``, ``node`` and the bucket's ``size``, for buckets of two nodes or more."""

    def explode(batch: pa.RecordBatch) -> dict:
        keys = band_keys(matrix(batch["minima"], how), how)
        return {"bucket": keys.ravel(), "node": np.repeat(batch["node"].to_numpy(), how.bands)}

    rows = map_slices(nodes, explode, "bucket long, node long", rows=2048).repartition("bucket")
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(sizes, "bucket")


def hub_pairs(members: DataFrame) -> DataFrame:
    """Each member with the hub of its bucket, as distinct pairs ``u`` < ``v``."""
    degrees = members.groupBy("node").agg(F.sum("size").alias("degree"))
    hubs = (members.join(degrees, "node").groupBy("bucket")
            .agg(F.max(F.struct("degree", "node")).alias("hub")).select("bucket", F.col("hub.node").alias("hub")))
    pairs = members.join(hubs, "bucket").where("node != hub")
    return pairs.select(F.least("node", "hub").alias("u"), F.greatest("node", "hub").alias("v")).distinct()


def shingle_sets(documents: DataFrame, ids: DataFrame, how: MinHash) -> DataFrame:
    """``node`` and its whole set (64-bit hashes, sorted) for the documents among ``ids``."""

    def build(batch: pa.RecordBatch) -> dict:
        return {"node": batch["doc_id"], "own": [shingles(text, how.shingle_words).tobytes() for text in batch["text"].to_pylist()]}

    return map_slices(only_ids(documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", ids), build, "node long, own binary")


def joining_links(component: np.ndarray, side: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of places whose sets are similar, one for each two components that they join.

    Members of different sides are compared, or all where there is one side.
    Two members of one component never are, so only those outside the largest
    component are compared with the rest.
    """
    component = np.unique(component, return_inverse=True)[1]
    outside = np.flatnonzero(component != np.bincount(component).argmax())
    sizes = np.array([len(own) for own in sets])
    starts = np.cumsum(sizes) - sizes
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    held, waiting, links = np.zeros(shingle.max() + 1, np.int32), np.ones(len(sets), bool), []
    two_sides = side.min() != side.max()
    for at in outside.tolist():
        waiting[at] = False
        others = waiting & (component != component[at]) & (100 * np.minimum(sizes, sizes[at]) >= percent * np.maximum(sizes, sizes[at]))
        if two_sides:
            others &= side != side[at]
        if not others.any():
            continue
        own = shingle[starts[at]:starts[at] + sizes[at]]
        held[own] = 1
        both = np.add.reduceat(held[shingle], starts)
        held[own] = 0
        for other in np.flatnonzero(others & (100 * both >= percent * (sizes + sizes[at] - both))).tolist():
            if component[other] != component[at]:
                links.append((at, other))
                component[component == component[other]] = component[at]
    return links


def links_across(members: DataFrame, nodes: DataFrame, found: DataFrame, documents: DataFrame, how: MinHash) -> DataFrame:
    """Links between members of one bucket that are in different components of ``found``.

    ``nodes`` has the ``n_shingles`` of each node. A bucket is dealt out in
    blocks, and each pair of blocks is compared in one task, which returns fewer
    links than the blocks have members.
    """
    labelled = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")).join(nodes.select("node", "n_shingles"), "node")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n_shingles").alias("total")).where("low != high")
    labelled = stage(labelled.join(mixed.select("bucket", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")), "bucket"), "buckets")
    sets = stage(shingle_sets(documents, labelled.select(F.col("node").alias("doc_id")).distinct(), how), "sets")

    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    names = ["bucket", "first", "second"]
    rows = (labelled.withColumn("side", own).withColumn("other", other).join(sets, "node")
            .withColumns({"first": F.least("side", "other"), "second": F.greatest("side", "other")})
            .select(*names, "side", "node", "component", "own"))

    def compare(rows: list[dict]) -> pa.RecordBatch:
        node, component, side = (np.array([row[name] for row in rows]) for name in ("node", "component", "side"))
        links = np.array(joining_links(component, side, [np.frombuffer(row["own"], np.uint64) for row in rows], how.percent), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_pydict({"u": node[links].min(axis=1), "v": node[links].max(axis=1)})

    def run(batches):
        every = (row for batch in batches for start in range(0, batch.num_rows, 256) for row in batch.slice(start, 256).to_pylist())
        for _, block in itertools.groupby(every, key=lambda row: [row[name] for name in names]):
            yield compare(list(block))

    return rows.repartition(*names).sortWithinPartitions(*names).mapInArrow(run, "u long, v long")


def confirmed(pairs: DataFrame, documents: DataFrame, how: MinHash) -> DataFrame:
    """The pairs of document ids whose full shingle sets are similar enough."""
    pairs = stage(pairs, "pairs")
    ids = pairs.select(F.col("u").alias("doc_id")).union(pairs.select("v")).distinct()
    sets = stage(shingle_sets(documents, ids, how), "sets")

    def compare(batch: pa.RecordBatch) -> dict:
        kept = []
        for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist(), strict=True):
            a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            kept.append(100 * both >= how.percent * (len(a) + len(b) - both))
        chosen = pa.array(kept, pa.bool_())
        return {name: batch[name].filter(chosen) for name in ("u", "v")}

    joined = (pairs.join(sets.select(F.col("node").alias("u"), F.col("own").alias("left")), "u")
              .join(sets.select(F.col("node").alias("v"), F.col("own").alias("right")), "v"))
    return map_slices(joined, compare, "u long, v long", rows=1024)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``u``, ``v``.

    Alternates two steps until nothing changes. Large-star links the larger
    neighbours of each node to its smallest neighbour, small-star the smaller
    ones and the node itself. Minima are grouped sums of parts and are joined
    back, so a hub's neighbours need not meet in one task.
    """
    edges = stage(edges.select(F.greatest("u", "v").alias("high"), F.least("u", "v").alias("low")).where("high != low").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("low", "high"))
        smallest = both.groupBy("high").agg(F.min("low").alias("least"))
        large = (both.where("low > high").join(smallest, "high")
                 .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        linked = large.join(smallest, "high")
        edges = stage(linked.select(F.col("low").alias("high"), F.col("least").alias("low"))
                      .union(smallest.select("high", "least")).where("high != low").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def near_duplicates(documents: DataFrame, how: MinHash = MinHash()) -> DataFrame:
    """Group the near copies among ``documents`` (``doc_id``, ``text``).

    Returns a row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links lead to), ``text_hash`` (to tell rows that share
    an id apart) and ``kept`` (the document with the component's id). Texts without words and rows without an id are linked with nothing and
    kept. Repeated rows get equal results; an empty table gives no rows; other
    columns are ignored.
    """
    table = stage(describe_sets(documents, how), "signatures")
    with_words = table.where("n_shingles > 0 and doc_id is not null")
    nodes = stage(with_words.groupBy("set_hash").agg(
        F.min("doc_id").alias("node"), F.min("minima").alias("minima"), F.min("n_shingles").alias("n_shingles")), "nodes")
    members = stage(bucket_members(nodes.select("node", "minima"), how), "buckets")
    links = stage(confirmed(hub_pairs(members), documents, how), "links")
    further = stage(links_across(members, nodes, connected_components(links), documents, how), "links")
    found = connected_components(links.union(further))

    labels = nodes.select("set_hash", "node").join(found, "node", "left").select(
        F.col("set_hash"), F.coalesce("component", "node").alias("component_id"))
    in_groups = with_words.select("doc_id", "text_hash", "n_shingles", "set_hash").join(labels, "set_hash")
    alone = table.where("n_shingles = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id", "text_hash"]
    return in_groups.select(*columns).union(alone.select(*columns)).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
