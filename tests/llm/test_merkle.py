"""The Merkle manifest against trees built plainly, with changed documents and odd rows."""

from hashlib import sha256

from pyspark.sql import functions as F

from lakegate.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, position int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        below = found[-1]
        found.append([digest("".join(below[i : i + 16])) for i in range(0, len(below), 16)])
    return found


def path(tree, index):
    beside = []
    for nodes in tree[:-1]:
        first = index - index % 16
        beside += ["".join(nodes[first:index]), "".join(nodes[index + 1 : first + 16])]
        index //= 16
    return beside


def plain_manifest(rows, changes):
    """Sorted rows of ``doc_id``, leaf, subroot, root, path and the root after the document's change."""
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = [(row[0] is not None, row[0] or 0, digest("".join(map(field, row[:5]))), row) for row in rows if row[1] == source]
        leaves.sort(key=lambda leaf: leaf[:3])
        trees.append((leaves, levels([leaf[2] for leaf in leaves])))
    top = levels([tree[-1][0] for _, tree in trees])
    found = []
    for at, (leaves, tree) in enumerate(trees):
        for index, (_, _, leaf, row) in enumerate(leaves):
            beside = path(tree, index) + path(top, at)
            folded = digest("".join(map(field, [*row[:4], row[4].upper()]))) if changes(row) else leaf
            for before, after in zip(beside[::2], beside[1::2]):
                folded = digest(before + folded + after)
            found.append((row[0], leaf, tree[-1][0], top[-1][0], beside, folded))
    return sorted(found, key=str)


def check(spark, rows, parts):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    found = merkle.manifest(docs, F.col("doc_id") % 3 == 0, F.upper("text")).collect()
    expected = plain_manifest(rows, lambda row: row[0] is not None and row[0] % 3 == 0 and row[4] is not None)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.path, r.folded_root) for r in found), key=str) == expected
    for r in found:
        assert (r.version is None) == (r.doc_id is None or r.doc_id % 3 != 0)
        if r.version:  # the new root, and as many copied nodes as the tree has levels
            assert r.version[-1] == r.folded_root and len(r.version) == len(r.path) // 2 + 1


def test_manifest_equals_plain_trees(spark):
    rows = [(i, f"s{i % 40}", "en", i, f"text {i}", "mine", 1) for i in range(1, 90)]
    rows += [(i, "large", None, None, "é" * (i % 7) + "\n", None, None) for i in range(1000, 1000 + merkle.BLOCK + 17, 1)]
    rows += [(None, None, None, None, "", None, 0), (7, None, "de", 1, "x", "t", 0), (7, None, "de", 1, "x", "t", 0), (8, "", "", 0, "long " * 500_000, "t", 0)]
    check(spark, rows, 7)


def test_manifest_of_one_source_one_document_and_none(spark):
    check(spark, [(i, "a", "en", 1, "t", None, None) for i in range(17)], 3)
    check(spark, [(1, "a", "en", 1, "t", None, None)], 1)
    check(spark, [], 1)
