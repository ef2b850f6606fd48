"""A Merkle tree over a dataset's documents, with a proof for each document and versions for changed ones.

The documents of a source are the leaves of a tree, and the roots of these trees are
the leaves of the tree over all sources. The tree is persistent: a changed document
makes a new version, which shares all nodes with the tree but the document's own
ancestors. Only those are copied.

Trees are worked on in aligned blocks of 4,096 nodes, whatever the size of a source.
Blocks become the nodes of the tier above, in blocks again, until one node remains.
The way back down gives each block the path from its root to the root of all.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lakegate.session import stored

#: So many consecutive nodes have a parent in common.
FANOUT = 16
#: A block spans so many levels above its nodes.
LEVELS = 3
BLOCK = FANOUT**LEVELS


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _block_levels(nodes: list[str], total: int) -> list[list[str]]:
    """A block's nodes and their ancestors by level: up to the root, or ``LEVELS`` up if the tree has other blocks."""
    levels = [nodes]
    while len(levels) <= LEVELS and (total > BLOCK or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([_digest(*below[first : first + FANOUT]) for first in range(0, len(below), FANOUT)])
    return levels


def _path(levels: list[list[str]], index: int) -> list[str]:
    """What lies beside a node and its ancestors: for each level the siblings before, joined, then those after."""
    path = []
    for nodes in levels[:-1]:
        first = index - index % FANOUT
        path += ["".join(nodes[first:index]), "".join(nodes[index + 1 : first + FANOUT])]
        index //= FANOUT
    return path


def copied_nodes(leaf: str, path: list[str]) -> list[str]:
    """The nodes that a version with another leaf has of its own: the leaf and its ancestors up to the new root."""
    own = [leaf]
    for before, after in zip(path[::2], path[1::2]):
        own.append(_digest(before, own[-1], after))
    return own


def _ordered(table: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    """The nodes of one block by position, and the levels above them."""
    table = table.sort_by("position")
    return table, _block_levels(table["digest"].to_pylist(), table["total"][0].as_py())


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """Adds ``position``, from 0 within each ``tree`` by the columns ``order``, and ``total``, the tree's leaves.

    Rows are sorted in ranges over all trees, so that a large tree fills many tasks.
    A row's position is its place in its range plus the rows of its tree in earlier ones.
    """
    ranges = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "merkle")
    ranges = ranges.withColumn("range", F.shiftright("place", 33))
    counts = ranges.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(
        "tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("total")
    )
    placed = ranges.join(counts, ["tree", "range"]).withColumn("position", F.col("place") + F.col("shift"))
    return placed.drop("place", "range", "shift")


def _blocks(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("position") / BLOCK))


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The given nodes, the roots of their blocks, the roots of those roots' blocks, up to one root for each tree."""

    def block_root(nodes: pa.Table) -> pa.Table:
        nodes, levels = _ordered(nodes)
        row = nodes.slice(0, 1).to_pylist()[0]
        above = {"position": row["position"] // BLOCK, "total": -(-row["total"] // BLOCK), "digest": levels[-1][0]}
        return pa.Table.from_pylist([{"tree": row["tree"]} | above])

    tiers = [leaves.select("tree", "position", "total", "digest")]
    while len(tiers) == 1 or (tiers[-1].agg(F.max("total")).first()[0] or 0) > 1:
        roots = _blocks(tiers[-1]).applyInArrow(block_root, "tree string, position long, total long, digest string")
        tiers.append(stored(roots, "merkle"))
    return tiers


def _paths(tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The ``path`` of each node in the lowest of ``tiers``, given those in the highest."""

    def extended(nodes: pa.Table, block: pa.Table) -> pa.Table:
        nodes, levels = _ordered(nodes)
        rest = block["path"][0].as_py()
        path = pa.array([_path(levels, index) + rest for index in range(nodes.num_rows)], pa.list_(pa.string()))
        return nodes.select(["tree", "position"]).append_column("path", path)

    for nodes in reversed(tiers[:-1]):
        blocks = _blocks(nodes).cogroup(paths.groupBy("tree", "position"))
        paths = blocks.applyInArrow(extended, "tree string, position long, path array<string>")
    return paths


def field(value: Column) -> Column:
    """A value as it enters a leaf: its UTF-8 length, a colon and the value, or a hyphen for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: Column) -> Column:
    """The digest of a document that has this text."""
    return F.sha2(F.concat(*map(field, map(F.col, ["doc_id", "source", "lang", "n_chars"])), field(text)), 256)


def manifest(docs: DataFrame, changed: Column, new_text: Column) -> DataFrame:
    """Each document's place in the tree, and the version that the tree has with its new text.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other columns
    are ignored. Where ``changed`` is true, ``new_text`` replaces the text. Returns, per row:

    - ``doc_id`` and ``leaf``, the digest of the document as it is,
    - ``subroot`` and ``root`` of the source's tree and of all, without any change,
    - ``path``: for each level up to the root, the siblings before and those after,
    - ``version``: the nodes that the changed document's version doesn't share with the
      tree, from the leaf up; null for documents without a change,
    - ``folded_root``: the root computed anew from the document, changed or not, and its path.

    Documents of null source form a tree of their own, the first. Null ids come first in a
    source, and rows of equal id are ordered by digest, so repeated rows are leaves side by side.
    """
    leaves = docs.select(
        "doc_id",
        "source",
        field(F.col("source")).alias("tree"),
        leaf_digest(F.col("text")).alias("digest"),
        F.when(changed, leaf_digest(new_text)).alias("changed"),
    )
    leaves = _placed(stored(leaves, "merkle"), "source", "doc_id", "digest").drop("source")
    tiers = _tiers(leaves)

    # A source's key in ``tree`` begins with its length; the name alone gives the order.
    name = F.when(F.col("tree") != "-", F.expr("substring(tree, instr(tree, ':') + 1)"))
    subroots = tiers[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("source"), name.alias("name"))
    subroots = stored(_placed(subroots, "name"), "merkle")
    top = _tiers(subroots)
    paths = _paths(top, top[-1].select("tree", "position", F.array().cast("array<string>").alias("path")))
    paths = paths.join(subroots.select("position", "source"), "position")
    paths = stored(paths.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), "path"), "merkle")

    def proved(nodes: pa.Table, block: pa.Table) -> pa.Table:
        nodes, levels = _ordered(nodes)
        rest, found = block["path"][0].as_py(), []
        for index, (leaf, new) in enumerate(zip(levels[0], nodes["changed"].to_pylist())):
            path = _path(levels, index) + rest
            own = copied_nodes(new or leaf, path)
            found.append({"path": path, "version": own if new else None, "folded_root": own[-1]})
        lists = pa.list_(pa.string())
        rows = pa.Table.from_pylist(found, pa.schema({"path": lists, "version": lists, "folded_root": pa.string()}))
        for column in rows.column_names:
            nodes = nodes.append_column(column, rows[column])
        return nodes.drop_columns(["position", "total", "changed"])

    schema = f"tree string, doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest string"
    schema += ", path array<string>, version array<string>, folded_root string"
    blocks = _blocks(leaves).cogroup(_paths(tiers[1:], paths).groupBy("tree", "position"))
    root = top[-1].first()
    return (
        blocks.applyInArrow(proved, schema)
        .join(subroots.select(F.col("source").alias("tree"), F.col("digest").alias("subroot")), "tree")
        .select(
            "doc_id",
            F.col("digest").alias("leaf"),
            "subroot",
            F.lit(root["digest"] if root else None).cast("string").alias("root"),
            "path",
            "version",
            "folded_root",
        )
    )
