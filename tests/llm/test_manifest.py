"""The manifest against a tree built in one piece."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from panelkit.llm import manifest
from panelkit.llm.scratch import Scratch


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree_of(nodes):
    """The root, and for every node the digests of its siblings, level by level, as text before and after it."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            run = p - p % 8
            paths[i].append(("".join(nodes[run:p]), "".join(nodes[p + 1:run + 8])))
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        place = [p // 8 for p in place]
    return nodes[0], paths


def test_proofs_lead_to_the_root(spark):
    rng = random.Random(3)
    sizes = {"de": 4100, "aé": 9, None: 64, "": 1, "e": 513}
    rows = [(rng.randrange(10 ** 9), group, digest(f"{group}{i}"), digest("changed") if i % 5 == 0 else None)
            for group, n in sizes.items() for i in range(n)]
    rows[0] = (None, *rows[0][1:])
    rows.append(rows[1])  # a repeated row
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, tree string, digest string, received string")
    got = {(r.doc_id, r.leaf): r for r in manifest.prove_rows(table, Scratch(spark)).collect()}

    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    roots, members = [], []
    for group in groups:
        leaves = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        root, paths = tree_of([r[2] for r in leaves])
        roots.append(root)
        members.append((leaves, paths))
    root, upper = tree_of(roots)
    for (leaves, paths), subroot, above in zip(members, roots, upper):
        for row, path in zip(leaves, paths):
            r, node = got[row[0], row[2]], row[3] or row[2]
            for before, after in path + above:
                node = digest(before + node + after)
            if row != rows[1] and leaves.count(row) == 1:  # copies stand side by side, in either order
                assert r.proof == "".join(b + a for b, a in path + above)
                assert r.folded_root == node
            assert (r.subroot, r.root, r.verified) == (subroot, root, row[3] is None)
    assert len(got) == len(rows) - 1


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(1, None, None, None)], "doc_id int, tree string, digest string, received string")
    r = manifest.prove_rows(one, Scratch(spark)).first()
    assert (r.leaf, r.subroot, r.root, r.proof, r.folded_root, r.verified) == ("", "", "", "", "", True)
    assert manifest.prove_rows(one.limit(0), Scratch(spark)).collect() == []


def test_row_digest_separates_its_values(spark):
    table = spark.createDataFrame([(12, "é|", None), (None, "", "x" * 200_000)], "a long, b string, c string")
    got = [r[0] for r in table.select(manifest.row_digest([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [digest("2:123:é|-"), digest("-0:200000:" + "x" * 200_000)]
