"""A manifest of a dataset: Merkle trees that prove what every row held.

Each partition of the dataset has a tree over its rows, and one more tree stands
over the partitions' roots, so that a single digest vouches for all rows.  Trees
are cut into aligned subtrees, LEVELS merges high.  Spark builds a subtree in
one group, and the subtrees' roots are the leaves of the next tier, until one is
left.  A subtree is stored in van Emde Boas order: the upper half of its levels,
then each part that hangs below, one after the other, all by the same rule.  A way
from leaf to root thus stays within few neighbouring runs at every scale.

A digest is the lower-case hex SHA-256 of its inputs joined; nodes are joined as text.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import corpus_table, saved
from shoplens.operators.ranking import rank_within

FANOUT = 8
LEVELS = 4
HEX = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SUBTREE = "tree string, block long, height int, nodes array<string>"
#: The nodes that merge together on the way to the root, as one text, and which of
#: them is on the way.
_ABOVE = "above array<struct<run string, place int>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(fields: Iterable[Column]) -> Column:
    """The digest of a row: of each field its bytes' number, a colon and the value; of a null ``-``."""

    def part(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    # A part needs its value twice; within transform, Spark works it out once.
    values = F.array(*[c.cast("string") for c in fields])
    return F.sha2(F.concat_ws("", F.transform(values, part)), 256)


@lru_cache(maxsize=None)
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """For each depth of a full subtree with so many levels of nodes, where its nodes are stored."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    first = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(FANOUT ** (levels // 2))
    return (*upper, *((first[:, None] + part).ravel() for part in lower))


def build_subtree(leaves: list[str], height: int) -> list[str | None]:
    """All nodes over ``leaves``, ``height`` merges high; the first is the root."""
    at = addresses(height + 1)
    nodes: list[str | None] = [None] * sum(map(len, at))
    for address, leaf in zip(at[height], leaves):
        nodes[address] = leaf
    for depth in reversed(range(height)):
        for address, run in zip(at[depth], _runs(nodes, at[depth + 1])):
            nodes[address] = digest(run)
    return nodes


def _runs(nodes: list[str | None], at: np.ndarray) -> list[str]:
    """The nodes at these addresses, FANOUT at a time, as far as there are any."""
    held = [nodes[a] for a in at]
    held = held[: held.index(None)] if None in held else held
    return ["".join(held[i : i + FANOUT]) for i in range(0, len(held), FANOUT)]


def _build(group: pa.Table, levels: int) -> pa.Table:
    """The subtree over one block.  Only the first block can be its tree's last,
    and then it ends where a single node is left."""
    leaves = group.sort_by("position").column("digest").to_pylist()
    block, height = group.column("block")[0].as_py(), levels
    while block == 0 and height and len(leaves) <= FANOUT ** (height - 1):
        height -= 1
    row = {"tree": group.column("tree")[0].as_py(), "block": block, "height": height, "nodes": build_subtree(leaves, height)}
    return pa.Table.from_pylist([row], pa.schema([("tree", pa.string()), ("block", pa.int64()), ("height", pa.int32()), ("nodes", pa.list_(pa.string()))]))


def _blocks(rows: DataFrame, levels: int):
    return rows.withColumn("block", F.expr(f"position div {FANOUT**levels}")).groupBy("tree", "block")


def grow(leaves: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """The subtrees of all trees, by tier; the last has one for each tree.

    ``leaves`` has ``tree``, ``position`` (from 0, gapless in a tree) and ``digest``.
    """
    tiers = []
    while not tiers or not leaves.where("position > 0").isEmpty():
        subtrees = _blocks(leaves, levels).applyInArrow(lambda group: _build(group, levels), _SUBTREE)
        tiers.append(saved(subtrees, "subtrees"))
        leaves = tiers[-1].select("tree", F.col("block").alias("position"), F.col("nodes")[0].alias("digest"))
    return tiers


def _ways(positions: list[int], subtree: pa.Table) -> list[list[tuple[str, int]]]:
    """For each leaf of the subtree, the runs from it to the last root, and its place in each."""
    height = subtree.column("height")[0].as_py()
    nodes = subtree.column("nodes")[0].as_py()
    runs = [_runs(nodes, level) for level in addresses(height + 1)]
    above = [(r["run"], r["place"]) for r in subtree.column("above")[0].as_py()]
    return [
        [(runs[height - k][p % FANOUT**height // FANOUT ** (k + 1)], p // FANOUT**k % FANOUT) for k in range(height)] + above
        for p in positions
    ]


def _descend(tiers: list[DataFrame], top: DataFrame, levels: int) -> DataFrame:
    """The lowest tier with ``above`` and ``subroot``; ``top`` is the highest with both."""

    def place(children: pa.Table, parent: pa.Table) -> pa.Table:
        above = [[{"run": r, "place": p} for r, p in way] for way in _ways(children.column("position").to_pylist(), parent)]
        children = children.append_column("above", pa.array(above, parent.schema.field("above").type))
        subroot = parent.column("subroot")[0].as_py()
        children = children.append_column("subroot", pa.array([subroot] * len(children), pa.string()))
        return children.drop_columns("block").rename_columns({"position": "block"}).select(names)

    names = ["tree", "block", "height", "nodes", "above", "subroot"]
    for tier in reversed(tiers[:-1]):
        children = _blocks(tier.withColumnRenamed("block", "position"), levels)
        top = children.cogroup(top.groupBy("tree", "block")).applyInArrow(place, f"{_SUBTREE}, {_ABOVE}, subroot string")
    return top


def _prove(rows: pa.Table, subtree: pa.Table) -> pa.Table:
    siblings, folded = [], []
    for claimed, way in zip(rows.column("claimed").to_pylist(), _ways(rows.column("position").to_pylist(), subtree)):
        cut = [(run[: HEX * p], run[HEX * (p + 1) :]) for run, p in way]
        siblings.append(digest("".join(before + after for before, after in cut)))
        folded.append(reduce(lambda node, c: digest(c[0] + node + c[1]), cut, claimed))
    return pa.table(
        {
            "doc_id": rows.column("doc_id"), "leaf": rows.column("digest"),
            "subroot": pa.array([subtree.column("subroot")[0].as_py()] * len(rows), pa.string()),
            "proof_sha256": pa.array(siblings, pa.string()), "folded_root": pa.array(folded, pa.string()),
        }
    )


def prove_rows(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check what each is now claimed to hold.

    ``rows`` has ``doc_id``, ``part`` (whose null comes first), ``digest`` and
    ``claimed``, the digest to be checked.  Rows are ordered by doc_id within a part,
    null first, and those that share one by digest.  Returns doc_id, leaf, subroot
    (of the part), root, proof_sha256 (of the siblings on the way to the root, from
    below and from the left), folded_root (what the claimed digest leads to) and
    verified.  No rows, no result.
    """
    rows = saved(rows.select("doc_id", F.coalesce(F.concat(F.lit("="), "part"), F.lit("")).alias("tree"), "digest", "claimed"), "leaves")
    leaves = rank_within(rows, "tree", [F.col("doc_id"), F.col("digest"), F.col("claimed")], "position")
    leaves = leaves.withColumn("position", F.col("position") - 1)
    tiers = grow(leaves.select("tree", "position", "digest"), levels)

    subroots = tiers[-1].select(F.lit("").alias("all"), F.col("tree").alias("part"), F.col("nodes")[0].alias("digest"))
    subroots = rank_within(subroots, "all", [F.col("part")], "position").select(
        F.col("all").alias("tree"), F.col("position") - 1, "part", "digest"
    )
    subroots = saved(subroots.toDF("tree", "position", "part", "digest"), "subroots")
    over = grow(subroots, levels)
    root = over[-1].select(F.col("nodes")[0]).first()
    summit = over[-1].selectExpr("*", f"cast(array() as {_ABOVE.split(' ', 1)[1]}) as above", "cast(null as string) as subroot")

    def place(parts: pa.Table, parent: pa.Table) -> pa.Table:
        above = [[{"run": r, "place": p} for r, p in way] for way in _ways(parts.column("position").to_pylist(), parent)]
        return pa.table({"tree": parts.column("part"), "above": pa.array(above, parent.schema.field("above").type)})

    lowest = _descend(over, summit, levels).groupBy("tree", "block")
    ways = _blocks(subroots, levels).cogroup(lowest).applyInArrow(place, f"tree string, {_ABOVE}")
    top = tiers[-1].join(ways, "tree").withColumn("subroot", F.col("nodes")[0])
    proven = _blocks(leaves, levels).cogroup(_descend(tiers, top, levels).groupBy("tree", "block")).applyInArrow(
        _prove, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    root = F.lit(root[0] if root else None).cast("string")
    return proven.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs of all documents, a third of which are tried in lower case, as if someone
    had changed them after the manifest was made."""
    documents = corpus_table(spark, tables_dir, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = [F.translate("text", upper, upper.lower()) if c == "text" else F.col(c) for c in FIELDS]
    tried = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    return prove_rows(
        documents.select(
            F.col("doc_id").cast("long"),
            F.col("lang").alias("part"),
            row_digest(map(F.col, FIELDS)).alias("digest"),
            F.when(tried, row_digest(changed)).otherwise(row_digest(map(F.col, FIELDS))).alias("claimed"),
        )
    )
