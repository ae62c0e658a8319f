"""Near copies among all documents, by the overlap of their five-word shingles.

Candidates come from a forest of chosen paths. In each tree a document starts
in the node of one of its minwise tokens. Nodes with many documents branch:
their documents go on to the children named by one or, in a third of the nodes,
two further tokens, about 1 / 0.75 on average, so that similar pairs keep
meeting. Small nodes are compared exhaustively on short sketches. Independent
trees repeat this until a missed pair is very unlikely.

Sketches only gather documents into clusters; links are confirmed on full
shingle sets. Exact copies count as one document throughout. Within a cluster a
search follows links from document to document and looks only at those not yet
reached, so a large group of copies costs few comparisons and gives no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import components
from cohortlab.llm.tables import ROW, Batches, map_batches, materialize, numbered, runs, slices, with_group
from cohortlab.llm.words import grams, mix, word_hashes

SHINGLE = 5
SHARE = 75
TREES = 16
SKETCH = 128
#: Four standard errors of a sketch below the similarity that links.
CLOSE = 0.6
LEAF = 1000
DEPTH = 12
#: Shingles that one task compares at a time.
BLOCK_SHINGLES = 1 << 21
_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text; one with fewer words is one shingle."""
    return np.unique(grams(words, min(SHINGLE, len(words)))) if len(words) else words


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    words, cuts = word_hashes(column, lower=True)
    return (shingles(words[a:b]) for a, b in zip(cuts, cuts[1:]))


def _sketches(docs: DataFrame) -> DataFrame:
    """Size, identity, tree tokens and sketch of each document's shingle set."""

    def sketch(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            rows = []
            for found in _sets(batch.column("text")):
                least = np.full(SKETCH, 2**64 - 1, dtype=np.uint64)
                for i in range(0, len(found), 4096):
                    least = np.minimum(least, (_MULTIPLIERS[:, None] * found[i:i + 4096]).min(axis=1))
                rows.append((len(found), found.sum().astype(np.int64),
                             mix(found ^ np.uint64(SHINGLE)).sum().astype(np.int64),
                             least[:TREES].astype(np.int64), least.astype(np.uint8).tobytes()))
            size, one, two, tokens, bits = zip(*rows)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("name"), pa.array(size, pa.int64()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(list(tokens), pa.list_(pa.int64())), pa.array(bits)],
                ["doc_id", "name", "n_shingles", "one", "two", "tokens", "sketch"])

    return map_batches(docs.select("doc_id", "name", "text"), sketch,
                       "doc_id long, name long, n_shingles long, one long, two long, tokens array<long>, "
                       "sketch binary")


def _close_in_nodes(rows: DataFrame) -> DataFrame:
    """Edges that connect all documents of a node whose sketches are close."""

    def compare(batches: Batches) -> Batches:
        for table in runs(batches, "node"):
            nodes, ids = table["node"].to_numpy(), table["doc_id"].to_numpy()
            bits = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
            starts = np.flatnonzero(np.diff(nodes, prepend=nodes[0] - 1))
            sizes = np.diff(starts, append=len(nodes))
            pairs = starts[sizes == 2]
            near = pairs[(bits[pairs] == bits[pairs + 1]).mean(axis=1) >= CLOSE]
            a, b = [ids[near]], [ids[near + 1]]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                left, stack = np.arange(start, start + size), []
                while len(left) or stack:
                    if not stack:
                        stack, left = [left[0]], left[1:]
                    at = stack.pop()
                    near = (bits[left] == bits[at]).mean(axis=1) >= CLOSE
                    a.append(np.full(near.sum(), ids[at]))
                    b.append(ids[left[near]])
                    stack.extend(left[near].tolist())
                    left = left[~near]
            yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return map_batches(rows.select("node", "doc_id", "sketch").repartition("node")
                       .sortWithinPartitions("node"), compare, "a long, b long")


def _candidates(docs: DataFrame) -> DataFrame:
    """Edges between documents that share a leaf of a tree and look similar."""

    def counted(rows: DataFrame) -> DataFrame:
        return with_group(rows, "node", "doc_id", F.count("*").alias("n"),
                          F.min("doc_id").alias("hub")).where("n > 1")

    tokens = docs.select("doc_id", F.posexplode("tokens").alias("tree", "token"))
    roots = counted(tokens.select("doc_id", F.xxhash64("tree", "token").alias("node")))
    rows = materialize(roots.join(docs.select("doc_id", "sketch"), "doc_id"), "nodes")
    edges = None
    for _ in range(DEPTH):
        leaves = _close_in_nodes(rows.where(F.col("n") <= LEAF))
        edges = leaves if edges is None else edges.unionByName(leaves)
        large = rows.where(F.col("n") > LEAF)
        if large.isEmpty():
            return edges
        child = ("xxhash64(node, {0}, substring(sketch, pmod(xxhash64(node, {0}), " + str(SKETCH) + ") + 1, 1))")
        children = F.expr(f"IF(pmod(xxhash64(node, 0), 3) = 0, array({child.format(1)}, {child.format(2)}), "
                          f"array({child.format(1)}))")
        rows = materialize(counted(large.select("doc_id", "sketch", F.explode(children).alias("node"))), "nodes")
    return edges.unionByName(rows.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))


def link(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that links lead to: similarity at least SHARE
    per cent, directly or over other sets."""
    sizes = np.array([len(s) for s in sets])
    _, values = np.unique(np.concatenate(sets), return_inverse=True)
    cuts = np.cumsum([0, *sizes])
    first, left = np.arange(len(sets)), np.arange(len(sets))
    owner, rest, marked = np.repeat(left, sizes), values, np.zeros(values.max() + 1, dtype=bool)
    stack: list[int] = []
    while len(left) or stack:
        if not stack:
            stack, root, left = [int(left[0])], int(left[0]), left[1:]
            waiting = np.zeros(len(sets), dtype=bool)
            waiting[left] = True
        at = stack.pop()
        own = values[cuts[at]:cuts[at + 1]]
        marked[own] = True
        common = np.bincount(owner[marked[rest]], minlength=len(sets))[left]
        marked[own] = False
        near = 100 * common >= SHARE * (sizes[left] + sizes[at] - common)
        if near.any():
            stack.extend(left[near].tolist())
            first[left[near]] = root
            waiting[left[near]] = False
            left = left[~near]
        if 2 * sizes[left].sum() < len(rest):
            keep = waiting[owner]
            owner, rest = owner[keep], rest[keep]
    return first


def _confirmed(docs: DataFrame, sizes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Edges that connect all documents linked by their full shingle sets.

    A cluster too large for one task is dealt into blocks, and every two blocks
    meet in a task of their own."""
    members = clusters.unionByName(clusters.select(F.col("b").alias("a"), "b").distinct())
    members = members.select(F.col("a").alias("doc_id"), F.col("b").alias("cluster")).join(
        sizes.select("doc_id", "n_shingles"), "doc_id")
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    tasks = F.expr("transform(sequence(0, blocks - 1), other -> xxhash64(cluster, "
                   "least(block, other), greatest(block, other)))")
    dealt = (with_group(members, "cluster", "doc_id", blocks)
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .select("doc_id", tasks.alias("tasks")))
    rows = (docs.select("doc_id", "text").join(dealt, "doc_id")
            .select("doc_id", "text", F.explode("tasks").alias("task")))

    def confirm(batches: Batches) -> Batches:
        for table in runs(batches, "task"):
            tasks, ids = table["task"].to_numpy(), table["doc_id"].to_numpy()
            text = table["text"].cast(pa.large_string()).combine_chunks()
            sets = list(_sets(text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text))
            starts = np.flatnonzero(np.diff(tasks, prepend=tasks[0] - 1)).tolist()
            first = np.concatenate([a + link(sets[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])])
            yield pa.record_batch([pa.array(ids), pa.array(ids[first])], ["a", "b"])

    return map_batches(rows.repartition("task").sortWithinPartitions("task"), confirm, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """Per document: n_shingles, component_id (the smallest doc_id that links
    lead to, itself included) and kept (whether the document is the one that
    stands for its group: that with this doc_id).

    Two documents are linked if they share 75 per cent or more of the shingles
    that either has. Case of A-Z and white space do not count. Null and blank
    texts have no shingles and no links. Every row is a document of its own, also
    if its doc_id is null or repeated: one row of a group is kept, and
    component_id is null only if no row of the group has a doc_id."""
    return judged(numbered(docs.select("doc_id", "text"))).drop(ROW)


def judged(rows: DataFrame) -> DataFrame:
    """near_copies of numbered rows, with their numbers."""
    docs = rows.select(F.col(ROW).alias("doc_id"), F.col("doc_id").alias("name"), "text")
    sketches = materialize(_sketches(docs), "sketches")
    worded = sketches.where("n_shingles > 0")
    copies = materialize(worded.groupBy("one", "two").agg(F.min("doc_id").alias("copy_of")), "copies")
    distinct = worded.join(copies.select(F.col("copy_of").alias("doc_id")), "doc_id")
    clusters = components(_candidates(distinct))
    linked = components(_confirmed(docs, distinct, clusters))
    heads = (copies.join(linked, copies["copy_of"] == linked["a"], "left")
             .select("one", "two", F.coalesce("b", "copy_of").alias("head")))
    found = (sketches.select("doc_id", "name", "n_shingles", "one", "two").join(heads, ["one", "two"], "left")
             .withColumn("head", F.when(F.col("n_shingles") > 0, F.col("head")).otherwise(F.col("doc_id"))))
    first = F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name", "doc_id")).alias("first")
    return with_group(found.select("doc_id", "name", "n_shingles", "head"), "head", "doc_id", first).select(
        F.col("doc_id").alias(ROW), F.col("name").alias("doc_id"), "n_shingles",
        F.col("first.name").alias("component_id"), (F.col("doc_id") == F.col("first.doc_id")).alias("kept"))
