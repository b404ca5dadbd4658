"""The Merkle manifest against a plain tree built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from scorebook.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """Root of the leaves, and for each leaf the digests beside its path."""
    beside, where, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, k in enumerate(where):
            pair = range(k // 2 * 2, min(k // 2 * 2 + 2, len(level)))
            beside[leaf] += [level[j] for j in pair if j != k]
            where[leaf] = k // 2
        level = [digest(*level[k : k + 2]) for k in range(0, len(level), 2)]
    return level[0], beside


def plain_manifest(table):
    """{id: (leaf, subroot, root, siblings' digest)} of (id, text, group) rows."""
    groups = {}
    for key, text, group in sorted(table, key=lambda row: row[0]):
        groups.setdefault(group, []).append((key, digest(field(key), field(text))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([leaf for _, leaf in groups[name]]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    return {
        key: (leaf, trees[name][0], root, digest(*trees[name][1][k], *above[names.index(name)]))
        for name in names
        for k, (key, leaf) in enumerate(groups[name])
    }


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_manifest_equals_a_plain_tree(spark, rows, levels):
    table = [(k, text, [None, "", "en", "en", "en", "é", "~"][k % 7] if k else "alone") for k, text in rows]
    df = spark.createDataFrame([(*row, "x", "y") for row in table], "id long, text string, lang string, leaf string, tree string")
    found = manifest.merkle_manifest(
        df.repartition(4), manifest.row_digest("id", "text"), group="lang", order="id", levels=levels
    ).select(
        "doc.*", F.struct(F.col("leaf"), "subroot", "root", manifest.siblings_digest(F.col("proof"))).alias("found"),
        manifest.folded(F.col("leaf"), F.col("proof")).alias("again"),
        manifest.folded(manifest.row_digest("doc.id", F.lit("other text")), F.col("proof")).alias("altered"),
    ).drop("leaf", "tree").collect()
    assert {row.id: tuple(row.found) for row in found} == plain_manifest(table)
    assert all(row.again == row.found.root != row.altered for row in found)


def test_repeated_rows_missing_keys_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "id long, text string").withColumn("lang", F.lit(None).cast("string"))
    leaf = manifest.row_digest("id", "text")
    found = manifest.merkle_manifest(df, leaf, group="lang", order="id").collect()
    assert len(found) == 4 and len({row.root for row in found}) == 1 and all(row.root == row.subroot for row in found)
    assert manifest.merkle_manifest(df.limit(0), leaf, group="lang", order="id").count() == 0
