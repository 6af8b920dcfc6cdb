"""Manifests against plain Merkle trees in Python."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shoplens.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(leaves):
    """The root, and for each leaf the siblings on its way up."""
    ways, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i : i + 8] for i in range(0, len(level), 8)]
        for i, p in enumerate(at):
            ways[i].append((runs[p // 8][: p % 8], runs[p // 8][p % 8 + 1 :]))
            at[i] = p // 8
        level = [h(*r) for r in runs]
    return level[0], ways


def expected(rows):
    """Proofs of (doc_id, part, digest, claimed) rows."""
    parts = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])):
        parts.setdefault(r[1], []).append(r)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: climb([r[2] for r in parts[p]]) for p in names}
    root, over = climb([trees[p][0] for p in names])
    out = []
    for p, above in zip(names, over):
        for r, way in zip(parts[p], trees[p][1]):
            way, folded = way + above, r[3]
            for before, after in way:
                folded = h(*before, folded, *after)
            out.append((r[0], r[2], trees[p][0], root, h(*(x for b, a in way for x in (*b, *a))), folded, folded == root))
    return out


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_plain_trees(spark, levels):
    sizes = {None: 1, "": 8, "de": 9, "en": 300, "é": 65, "z": 64}
    rows = [(10 * i, p, h(str(p), str(i)), h(str(p), str(i - i % 3))) for p, n in sizes.items() for i in range(n)]
    rows += [(None, "en", h("x"), h("x")), (None, "en", h("x"), h("x")), (20, "en", h("y"), h("z"))]
    got = manifest.prove_rows(spark.createDataFrame(rows, "doc_id long, part string, digest string, claimed string").repartition(3), levels)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected(rows), key=repr)


def test_addresses_fill_a_subtree_and_keep_lower_parts_together():
    at = manifest.addresses(5)
    assert sorted(a for level in at for a in level) == list(range(1 + 8 + 64 + 512 + 4096))
    below = [at[2][0], *at[3][:8], *at[4][:64]]  # the first part under the upper two levels
    assert sorted(below) == list(range(9, 9 + 73))


def test_digests_of_documents(spark, tmp_path):
    rows = [(1, "a:b", None, 3, "Ünd So"), (None, "", "en", None, None), (3, None, "en", 0, ""), (5, "s", "en", 2, "UP")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.withColumn("digest", docs.text).write.parquet(f"{tmp_path}/documents.parquet")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: h(*map(field, r))
    got = {r.doc_id: r for r in manifest.manifest_proofs(spark, str(tmp_path)).collect()}
    for r in rows:
        changed = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0 and r[4] and r[4] != r[4].lower()
        assert got[r[0]].leaf == leaf(r) and got[r[0]].verified is not bool(changed)
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert manifest.manifest_proofs(spark, f"{tmp_path}/none").count() == 0


def test_row_digests_work_each_field_out_once(spark):
    rows = spark.createDataFrame([(1, "É\n"), (2, ""), (None, None)], "id long, text string")
    found = rows.select("id", manifest.row_digest([F.col("id"), F.lower("text")]).alias("digest"))
    want = {1: "1:13:é\n", 2: "1:20:", None: "--"}
    assert {r.id: r.digest for r in found.collect()} == {i: manifest.digest(x) for i, x in want.items()}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1
