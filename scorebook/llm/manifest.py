"""Merkle manifest of a table: one digest for all rows, and for each row a proof that it belongs to them.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a last
tree.  Digests reach their parents by time-forward processing: a node sends its digest
to its parent's label, and nodes are worked off in the order of their labels, each
finding its children's digests at the head of a priority queue.  Then the nodes are
passed in reverse, and each sends its children what their proofs have in common.

A task holds one block of 1024 neighbouring nodes in its queue.  What blocks send each
other goes through Spark's sorted shuffle, the part of the queue that lies on disk.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.llm.staging import staged
from scorebook.operators.positions import number_rows

#: Levels of a tree that one task works off; it holds twice as many nodes as 2 to this power.
LEVELS = 10
#: Stands for the digest under way in a step of a proof.
SELF = "*"
_NODE = "tree string, pos long, digest string"
Label = tuple[int, int]


def row_digest(*columns: Column | str) -> Column:
    """Lowercase hex SHA-256 of the columns' values as text, each led by its length in bytes; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it differs from the true one if either was altered."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit(SELF), digest), 256))


def siblings_digest(proof: Column) -> Column:
    """Digest of the other nodes' digests that a proof names, from the leaf to the root."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(SELF), F.lit("")), 256)


def merkle_manifest(
    rows: DataFrame, leaf: Column, group: str, order: str, keep: Sequence[str] | None = None, levels: int = LEVELS
) -> DataFrame:
    """One row per row of ``rows``: ``doc`` (its columns, or those in ``keep``), ``leaf``, ``subroot``, ``root``, ``proof``.

    ``leaf`` is a row's digest (see ``row_digest``).  The leaves of a group stand in
    ascending ``order``, null first, equal ones by digest.  As long as a tree has several
    nodes on a level, each two neighbours become the SHA-256 digest of their digests'
    hex text; a last node without neighbour becomes the digest of its own.  The groups' roots
    stand in the order of the groups (null first) and become ``root`` alike.

    ``proof`` has one step per level up to ``root``: the text to digest next, in which ``*``
    stands for the digest reached so far.  An empty table gives an empty result.
    A task works off ``levels`` levels of a tree at a time.
    """
    leaves = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in (keep if keep is not None else rows.columns)]).alias("doc"),
        # Keeps the order of the groups, and null apart from empty text.
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{order}`").alias("place"),
        leaf.alias("digest"),
    )
    leaves = number_rows(leaves, ["place", "digest"], by=["tree"], start=-1).drop("place")
    trees = _levels(leaves, levels)
    tops = number_rows(trees[-1].select("tree", "digest"), ["tree"], start=-1)
    forest = _levels(tops.select(F.lit("").alias("tree"), "pos", "digest", F.struct(F.col("tree").alias("name")).alias("doc")), levels)
    first_block = F.lit(0).cast("long").alias("block")
    root = forest[-1].select("tree", first_block, F.array().cast("array<string>").alias("proof"), F.col("digest").alias("top"))
    below = _with_proofs(forest, root, levels).select(
        F.col("doc.name").alias("tree"),
        first_block,
        "proof",
        F.concat("digest", "top").alias("top"),
    )
    return _with_proofs(trees, below, levels).select(
        "doc", F.col("digest").alias("leaf"), F.substring("top", 1, 64).alias("subroot"), F.substring("top", 65, 64).alias("root"), "proof"
    )


def _levels(leaves: DataFrame, step: int) -> list[DataFrame]:
    """The leaves, then the nodes ``step`` levels above and so on, up to the one node of each tree."""
    last = leaves.agg(F.max("pos")).first()[0] or 0
    levels = [leaves]
    while last > 0 or len(levels) == 1:
        nodes = _in_blocks(levels[-1].select("tree", "pos", "digest"), step).applyInArrow(_block_root(step), _NODE)
        levels.append(staged(nodes) if len(levels) == 1 else nodes)
        last >>= step
    return levels


def _in_blocks(nodes: DataFrame, step: int):
    return nodes.withColumn("block", F.shiftright("pos", step)).groupBy("tree", "block")


def _with_proofs(levels: list[DataFrame], above: DataFrame, step: int) -> DataFrame:
    """The leaves with the proofs that start at them; ``above`` has those that start at the trees' tops."""
    for nodes in levels[-2::-1]:
        doc = [nodes.schema["doc"]] if "doc" in nodes.columns else []
        schema = T.StructType([*doc, *T.StructType.fromDDL(f"{_NODE}, proof array<string>, top string").fields])
        above = _in_blocks(nodes, step).cogroup(above.groupBy("tree", "block")).applyInArrow(_block_proofs(step), schema)
        if not doc:
            above = above.select("tree", F.col("pos").alias("block"), "proof", "top")
    return above


def _height(block: int, nodes: int, step: int) -> int:
    """Levels that a block of nodes rises: a tree of one block ends where one node is left."""
    return step if block else (nodes - 1).bit_length()


def _block_root(step: int):
    def root(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tree, block = key[0].as_py(), key[1].as_py()
        digests = table.sort_by("pos")["digest"].to_pylist()
        digest, _ = send_up(digests, _height(block, len(digests), step))
        return pa.table({"tree": [tree], "pos": pa.array([block], pa.int64()), "digest": [digest]})

    return root


def _block_proofs(step: int):
    def proofs(key: tuple[pa.Scalar, ...], table: pa.Table, above: pa.Table) -> pa.Table:
        order = pc.sort_indices(table["pos"])
        table = table.drop_columns("block").take(order)
        digests = table["digest"].to_pylist()
        height = _height(key[1].as_py(), len(digests), step)
        found = send_down(send_up(digests, height)[1], height, above["proof"][0].as_py())
        columns = [name for name in ("doc", "tree", "pos", "digest") if name in table.column_names]
        table = table.select(columns).append_column("proof", pa.array(found, pa.list_(pa.string())))
        return table.append_column("top", pa.array([above["top"][0].as_py()] * len(table), pa.string()))

    return proofs


def send_up(digests: Sequence[str], height: int) -> tuple[str, dict[Label, list[str]]]:
    """The digest ``height`` levels above, and what each node, labelled (level, place), got from its children."""
    received: dict[Label, list[str]] = {}
    digest = digests[0]
    queue = [((1, place // 2), place, digest) for place, digest in enumerate(digests)] if height else []
    while queue:
        label = queue[0][0]
        children = []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        received[label] = children
        digest = sha256("".join(children).encode()).hexdigest()
        if label[0] < height:
            heapq.heappush(queue, ((label[0] + 1, label[1] // 2), label[1], digest))
    return digest, received


def send_down(received: dict[Label, list[str]], height: int, proof: list[str]) -> list[list[str]]:
    """Each leaf's proof, from that of the node ``height`` levels above."""
    if not height:
        return [proof]
    proofs = []
    queue = [(-height, 0, proof)]
    while queue:
        above, place, proof = heapq.heappop(queue)
        children = received[-above, place]
        for k in range(len(children)):
            step = "".join([*children[:k], SELF, *children[k + 1 :]])
            if above == -1:
                proofs.append([step, *proof])
            else:
                heapq.heappush(queue, (above + 1, 2 * place + k, [step, *proof]))
    return proofs
