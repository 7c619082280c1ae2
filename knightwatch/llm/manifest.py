"""A Merkle manifest of a dataset: one root for all rows, and a witness for each.

Every row is hashed into a leaf. The leaves of a group, in id order, form a
tree with eight children a node; the group roots, in order, form one more tree.

Leaves are appended as a stream to subtrees that are still open. A leaf's
witness refers to its place in the open subtree, so each sibling completed
later extends it. Tasks append aligned blocks of leaves; the roots of the
blocks are then appended in the same way, until each tree has one root, and
what they learn of their siblings is handed back down to the leaves.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knightwatch.llm.components import saved

ARITY = 8
BLOCK_LEVELS = 4
BLOCK = ARITY**BLOCK_LEVELS
ROWS_PER_RANGE = 100_000
WITNESS = "array<struct<left:string, right:string>>"


def leaf(columns: list[Column]) -> Column:
    """The hash of a row: each value as its UTF-8 length, a colon and itself; null as a hyphen."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t))
                             for t in text]).cast("binary"), 256)


def folded(start: Column, witness: Column) -> Column:
    """The root that ``start`` leads to with the siblings of ``witness``."""
    return F.aggregate(witness, start, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]).cast("binary"), 256))


class OpenSubtree:
    """Up to ``ARITY`` siblings in order; its own place is known once it is complete."""

    def __init__(self):
        self.digests: list[str] = []
        self.place: tuple[OpenSubtree, int] | None = None


class Appender:
    """Appends digests to a tree of ``levels`` levels and keeps where each one stands."""

    def __init__(self, levels: int):
        self.levels, self.root = levels, ""
        self.open = [OpenSubtree() for _ in range(levels)]

    def append(self, digest: str, level: int = 0) -> tuple[OpenSubtree, int] | None:
        if level == self.levels:
            self.root = digest
            return None
        siblings = self.open[level]
        siblings.digests.append(digest)
        place = (siblings, len(siblings.digests) - 1)
        if len(siblings.digests) == ARITY:
            self.complete(level)
        return place

    def complete(self, level: int) -> None:
        done, self.open[level] = self.open[level], OpenSubtree()
        done.place = self.append(sha256("".join(done.digests).encode()).hexdigest(), level + 1)

    def finish(self) -> str:
        """Complete what is still open, from the leaves up; returns the root."""
        for level in range(self.levels):
            if self.open[level].digests:
                self.complete(level)
        return self.root


def witness(place: tuple[OpenSubtree, int] | None) -> list[dict[str, str]]:
    """The siblings left and right of a node and of each node above it."""
    steps = []
    while place:
        siblings, at = place
        steps.append({"left": "".join(siblings.digests[:at]), "right": "".join(siblings.digests[at + 1 :])})
        place = siblings.place
    return steps


def block_levels(size: int) -> int:
    """Levels that a block of a tree of ``size`` nodes spans: all of the tree's, if it fits one block."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def _filled(nodes: pa.Table) -> tuple[Appender, list, pa.Table]:
    nodes = nodes.sort_by("position")
    tree = Appender(block_levels(nodes["size"][0].as_py()))
    places = [tree.append(digest) for digest in nodes["digest"].to_pylist()]
    tree.finish()
    return tree, places, nodes


def _block_root(nodes: pa.Table) -> pa.Table:
    tree, _, nodes = _filled(nodes)
    first = nodes.slice(0, 1)
    return pa.table({"tree": first["tree"], "position": [first["position"][0].as_py() // BLOCK], "row": first["row"],
                     "digest": [tree.root], "size": [-(-first["size"][0].as_py() // BLOCK)]})


def _witnesses(nodes: pa.Table, above: pa.Table) -> pa.Table:
    _, places, nodes = _filled(nodes)
    rest = above["witness"][0].as_py()
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"tree": nodes["tree"], "position": nodes["position"], "row": nodes["row"], "digest": nodes["digest"],
                     "witness": pa.array([witness(place) + rest for place in places], kind)})


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its tree by ``order`` and the tree's ``size``.

    Rows are dealt by ranges of (tree, order), so a large tree spreads over
    many tasks; a range's first position follows from the sizes of those before.
    """
    ranges = 1 + nodes.count() // ROWS_PER_RANGE
    placed = saved(nodes.repartitionByRange(ranges, "tree", *order).withColumn("range", F.spark_partition_id()), "manifest")
    sizes = placed.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("tree", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                         F.sum("n").over(whole).alias("size"))
    inside = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return (placed.withColumn("inside", inside).join(sizes, ["tree", "range"])
            .withColumn("position", F.col("before") + F.col("inside")).drop("range", "inside", "before"))


def _blocks(nodes: DataFrame):
    return nodes.select("tree", "position", "size", "row", "digest").groupBy(
        "tree", F.floor(F.col("position") / BLOCK).alias("block"))


def _schema(nodes: DataFrame, *others: str) -> str:
    return ", ".join(["tree string", "position long", f"row {nodes.schema['row'].dataType.simpleString()}", "digest string", *others])


def grown(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (tree, position, size, row, digest), the roots of their blocks, and so on up to one root a tree."""
    levels = [nodes]
    while len(levels) == 1 or levels[-1].filter("size > 1").limit(1).count():
        levels.append(saved(_blocks(levels[-1]).applyInArrow(_block_root, _schema(nodes, "size long")), "manifest"))
    return levels


def witnessed(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with each node's witness; ``above`` has that of each tree's root (tree, witness)."""
    above = above.select("tree", F.lit(0).cast("long").alias("position"), "witness")
    for level in reversed(levels[:-1]):
        found = _blocks(level).cogroup(above.groupBy("tree", F.col("position").alias("block"))).applyInArrow(
            _witnesses, _schema(level, f"witness {WITNESS}"))
        above = found if level is levels[0] else saved(found, "manifest")
    return above


def merkle_manifest(rows: DataFrame, columns: list[str], id_col: str, group_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``rows``: its group, id and ``keep`` columns, leaf, subroot, root and witness.

    ``columns`` enter the leaf in this order. Leaves of a group ascend by id,
    null first, and by leaf where ids repeat; groups ascend by name in UTF-8
    order, null first. A tree of one node is that node. The witness lists the
    siblings left and right on every level up to the root: see ``folded``.
    Repeated rows have a leaf each. An empty table gives no rows. Other
    columns are ignored.
    """
    nodes = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)]).alias("row"),
        leaf([F.col(c) for c in columns]).alias("digest"))
    levels = grown(saved(numbered(nodes, ["row.id", "digest"]), "manifest"))
    groups = levels[-1].select(F.lit("").alias("tree"), F.struct("tree").alias("row"), "digest")
    top = grown(saved(numbered(groups, ["row.tree"]), "manifest"))
    groups = saved(witnessed(top, top[-1].select("tree", F.array().cast(WITNESS).alias("witness"))).select(
        "row.tree", F.col("digest").alias("subroot"), "witness"), "manifest")
    root = folded(F.col("subroot"), F.col("witness")).alias("root")
    return witnessed(levels, groups).join(groups.select("tree", "subroot", root), "tree").select(
        F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias(group_col), F.col("row.id").alias(id_col),
        *[F.col(f"row.keep_{i}").alias(c) for i, c in enumerate(keep)],
        F.col("digest").alias("leaf"), "subroot", "root", "witness")


def verified_rows(rows: DataFrame, recorded: list[str], present: list[str], id_col: str, group_col: str) -> DataFrame:
    """Check each row's ``present`` values against the manifest of its ``recorded`` ones.

    Adds to the manifest's id, leaf, subroot and root: proof_sha256 (of all
    siblings, from the leaf up, left to right), folded_root (where the present
    values lead with those siblings) and verified (that this is the root).
    """
    found = merkle_manifest(rows.withColumn("_present", leaf([F.col(c) for c in present])), recorded, id_col, group_col, ("_present",))
    siblings = F.array_join(F.transform("witness", lambda at: F.concat(at["left"], at["right"])), "")
    return found.select(
        id_col, "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        folded(F.col("_present"), F.col("witness")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))
