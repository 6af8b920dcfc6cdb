"""Web archives and embeddings against plain Python over small tables."""

import gzip
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shoplens.lake import Lake
from shoplens.llm import embeddings, warc


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 200
    pages = [(1, "http://b.example/x", big), (9, "http://a.example/", big), (4, "http://a.example/y z", big), (5, None, None), (6, "http://a.example/", "WARC/1.1\r\n\r\n"), (7, "x", "short"), (8, "x", "short")]
    folder = Lake.fresh(spark, "test").path("warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    rows = warc.capture_histories(spark, folder).collect()
    want = {(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), 9 if h == big and i != 9 else None) for i, _, h in pages}
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in rows} == want
    keys = [(r.url_key, r.captured_at) for r in rows]
    assert keys == sorted(keys)
    for row in rows:  # each record can be fetched by itself, and common tools read the whole file
        archive = Path(folder.removeprefix("file:"), row.archive).read_bytes()
        record = gzip.decompress(archive[row.offset : row.offset + row.length])
        assert f"<urn:page:{row.page_id}>" in record.decode() and record in gzip.decompress(archive)


def test_a_damaged_payload_is_noticed(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([(1, "http://a.example/", "all is well")], "page_id long, url string, html string").coalesce(1), str(tmp_path / "warc"))
    (archive,) = (tmp_path / "warc").glob("part-*")
    damaged = tmp_path / "damaged"
    damaged.mkdir()
    (damaged / "one.gz").write_bytes(gzip.compress(gzip.decompress(archive.read_bytes()).replace(b"all is well", b"all is ill!")))
    with pytest.raises(Exception, match="damaged payload"):
        warc.capture_histories(spark, str(damaged)).collect()


def test_members_of_any_length_are_found():
    parts = [b"", b"a", random.Random(2).randbytes(5000), b"", b"b" * 9000]
    archive = b"".join(gzip.compress(p) for p in parts)
    for chunk in (1, 7, 1 << 16):
        found = list(warc.read_members(memoryview(archive), chunk))
        assert [content for _, _, content in found] == [p for p in parts if p]
        assert all(gzip.decompress(archive[at : at + length]) == content for at, length, content in found)
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_members(memoryview(archive[:-3])))


def test_loser_tree_merges_any_runs():
    draw = random.Random(3)
    for k in range(9):
        runs = [sorted((str(draw.randrange(9)), "", draw.randrange(9)) for _ in range(draw.randrange(6))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_links_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((30, 16))
    vectors = [(i, (base[i % 30] + 0.04 * draw.standard_normal(16)).tolist(), i % 2) for i in range(240)]
    vectors += [(300, vectors[0][1], 0), (301, [0.0] * 16, 0), (302, None, 0), (303, vectors[0][1], None), (304, [float("nan")] * 16, 1), (305, [None] * 16, 1)]
    rows = embeddings.near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int"))
    got = {r.vec_id: r.n_links for r in rows.collect()}
    usable = [(i, np.array(v, np.float32).astype(float), c) for i, v, c in vectors if c is not None and i not in (301, 302, 304, 305)]
    for i, v, c in usable:
        close = sum(v @ w >= 0.98 * np.linalg.norm(v) * np.linalg.norm(w) for j, w, d in usable if d == c and j != i)
        assert got[i] == close
    assert all(got[i] == 0 for i in (301, 302, 303, 304, 305))


def test_small_blocks_are_compared_in_one_go(monkeypatch):
    """Blocks of 1 to 300 rows, with vectors of two lengths, over several batches."""
    draw = np.random.Generator(np.random.PCG64(3))
    rows, links = [], {}
    for address, n in enumerate([1, 300, *[2, 3, 5, 1] * 40, 150]):
        size = 8 if address % 50 else 6
        base = draw.standard_normal((3, size))
        vectors = base[draw.integers(0, 3, n)] + 0.05 * draw.standard_normal((n, size))
        x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        keys = range(len(rows), len(rows) + n)
        links |= {k: c for k, c in zip(keys, ((x @ x.T >= 0.98).sum(axis=1) - 1).tolist()) if c}
        rows += [
            {"key": k, "copies": 1, "label": "a", "vector": v, "size": size, "table": 0, "address": address, "all": bytes(4), "own": 0, "i": 0, "j": 0}
            for k, v in zip(keys, vectors.tolist())
        ]
    calls, compare = [], embeddings.compare_blocks
    monkeypatch.setattr(embeddings, "compare_blocks", lambda *x: calls.append(1) or compare(*x))
    got = [r for b in embeddings._compare(iter(pa.Table.from_pylist(rows).to_batches(100))) for r in b.to_pylist()]
    assert {r["key"]: r["links"] for r in got} == links
    assert len(calls) < 15
