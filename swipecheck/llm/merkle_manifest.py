"""A hash tree over the rows of a dataset, with proofs and with a version of the tree for each changed row.

Each source has a tree over its documents, and the roots of those trees form the tree of the whole dataset.  Trees are
stored in aligned blocks of a few levels.  Inside a block, a changed leaf gives a new version that copies only the nodes
above it and shares all others.  The version goes on above the block with the digests of the blocks beside it, so no task
ever holds more than one block of a tree and the path above it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipecheck.session import materialize

ARITY = 3
LEVELS = 5  # of one block
BLOCK = ARITY**LEVELS
_ROWS = 64  # blocks in one Arrow batch

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each value after its length in bytes, so that no two rows write the same text; ``-`` is null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Node(NamedTuple):
    """A node of a persistent tree; a leaf has no children."""

    digest: str
    children: tuple = ()


class Tree(NamedTuple):
    """The top node of one block and the levels below it."""

    top: Node
    levels: int


def build(digests: list[str], size: int) -> Tree:
    """The part of a tree of ``size`` leaves that stands on one block of them."""
    nodes, levels = [Node(d) for d in digests], 0
    while levels < LEVELS and size > 1:
        runs = [tuple(nodes[i : i + ARITY]) for i in range(0, len(nodes), ARITY)]
        nodes = [Node(digest(*(n.digest for n in run)), run) for run in runs]
        levels, size = levels + 1, -(-size // ARITY)
    return Tree(nodes[0], levels)


def with_leaf(node: Node, levels: int, place: int, leaf: str) -> Node:
    """A version of the tree under ``node`` with another leaf; only the nodes above the leaf are new."""
    if not levels:
        return Node(leaf)
    child, below = divmod(place, ARITY ** (levels - 1))
    children = (*node.children[:child], with_leaf(node.children[child], levels - 1, below, leaf), *node.children[child + 1 :])
    return Node(digest(*(n.digest for n in children)), children)


def siblings(tree: Tree, place: int) -> list[str]:
    """Digests beside a leaf and its ancestors, from the leaf's level upwards: in turn those before it and those after it."""
    path, node = [], tree.top
    for level in reversed(range(tree.levels)):
        child, place = divmod(place, ARITY**level)
        digests = [n.digest for n in node.children]
        path = ["".join(digests[:child]), "".join(digests[child + 1 :]), *path]
        node = node.children[child]
    return path


def _each_block(blocks: DataFrame, function: Callable[[dict, Tree], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``function`` gives for every block and the tree built on it."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                rows = []
                for block in batch.slice(start, _ROWS).to_pylist():
                    rows += function(block, build([m["digest"] for m in block["members"]], block["size"]))
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))

    return blocks.mapInArrow(run, schema)


def _blocks(nodes: DataFrame) -> DataFrame:
    """One stored row per block of ``nodes`` (``tree``, ``place``, ``size`` and any others) with its members in order."""
    member = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "size")])
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "size")
    return materialize(grouped.agg(F.sort_array(F.collect_list(member)).alias("members")), "tree-blocks")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all trees, lowest first, and the root of each tree (``tree``, ``digest``)."""
    rounds, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or not rounds:
        rounds.append(_blocks(nodes))
        top = lambda block, tree: [(block["tree"], block["block"], -(-block["size"] // BLOCK), tree.top.digest)]
        nodes = _each_block(rounds[-1], top, "tree string, place bigint, size bigint, digest string")
        largest = -(-largest // BLOCK)
    return rounds, nodes.select("tree", "digest")


def _descend(rounds: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The lowest blocks with the ``path`` above them and the tree's ``subroot``, given both for each tree's root."""
    above = paths.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(rounds[1:]):

        def below(block: dict, tree: Tree) -> Iterator[tuple]:
            for at, member in enumerate(block["members"]):
                yield block["tree"], member["place"], block["subroot"], siblings(tree, at) + block["path"]

        above = _each_block(blocks.join(above, ["tree", "block"]), below, "tree string, block bigint, subroot string, path array<string>")
    return rounds[0].join(above, ["tree", "block"])


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    The leaves are sorted over all partitions and stored.  A tree's rows then follow one another in each partition, and the
    rows it has in earlier partitions are added up from one count per tree and partition.
    """
    stored = materialize(leaves.orderBy("tree", *order).withColumn("_row", F.monotonically_increasing_id()), "leaves")
    stored = stored.withColumn("_part", F.shiftright("_row", 33))
    counts = stored.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    placed = stored.join(starts, ["tree", "_part"])
    return placed.withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def manifest(docs: DataFrame, found_text: Column | None = None) -> DataFrame:
    """Digests and proofs of every row of ``docs``, checked against the texts found now.

    ``docs`` has the columns ``LEAF_FIELDS``, others are ignored; ``found_text`` is each row's present text, by default its
    own.  Returns ``doc_id``, ``leaf``, ``subroot`` (root of its source), ``root`` (of all rows), ``proof_sha256`` (digest of the
    leaf's siblings, level by level up to the root), ``folded_root`` (the root that the found text gives) and ``verified``
    (whether that is the root).  Documents of a source are ordered by ``doc_id``, those with equal ones by their digest;
    a null comes before all values, also as a source.
    """
    found = leaf_digest([found_text if found_text is not None and name == "text" else F.col(name) for name in LEAF_FIELDS])
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("bigint"), leaf_digest([F.col(name) for name in LEAF_FIELDS]).alias("digest"), found.alias("found"))
    rounds, subroots = _climb(_placed(leaves, ["doc_id", "digest", "found"]))
    sources = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), ["source"])
    upper, top = _climb(sources)
    root = (top.first() or {"digest": ""})["digest"]

    def paths(block: dict, tree: Tree) -> Iterator[tuple]:
        for at, member in enumerate(block["members"]):
            yield member["source"], member["digest"], siblings(tree, at) + block["path"]

    start = docs.sparkSession.range(1).select(F.lit("").alias("tree"), F.lit("").alias("subroot"), F.array().cast("array<string>").alias("path"))
    above = _each_block(_descend(upper, start), paths, "tree string, subroot string, path array<string>")

    def proofs(block: dict, tree: Tree) -> Iterator[tuple]:
        for at, member in enumerate(block["members"]):
            proof = "".join(siblings(tree, at) + block["path"])
            folded = with_leaf(tree.top, tree.levels, at, member["found"]).digest
            for before, after in zip(block["path"][::2], block["path"][1::2]):
                folded = digest(before, folded, after)
            yield member["doc_id"], member["digest"], block["subroot"], root, digest(proof), folded, folded == root

    schema = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _each_block(_descend(rounds, above), proofs, schema)
