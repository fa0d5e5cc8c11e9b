"""A Merkle tree over a dataset, with a proof for every row.

Each group of rows has a tree of its own; the roots of the groups are the
leaves of one more tree.  On every level, nodes find their siblings by
equijoins on computed indices, and the first node of each run emits the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from theolens.llm.storage import light, saved
from theolens.operators.ranking import numbered

PROOF = "array<struct<before:string,after:string>>"


def field(value: str | Column) -> Column:
    """A value as text that cannot be mistaken for two: its length in bytes, a colon and itself, or ``-`` for NULL."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: str | Column) -> Column:
    """The SHA-256 of a row's values, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*map(field, values)), 256)


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with the digests of their run that stand ``before`` and ``after`` them."""
    slot = F.col("at") % fanout
    for step in range(1, fanout):
        other = nodes.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("node").alias(f"_node{step}"))
        wanted = F.col("at") - slot + (slot + step) % fanout
        nodes = nodes.join(other, (F.col("tree") == F.col("_tree")) & (wanted == F.col("_at")), "left").drop("_tree", "_at")
    others = F.array(*[F.coalesce(f"_node{step}", F.lit("")) for step in range(1, fanout)])
    at_slot = lambda k: F.get(others, ((F.lit(k) - slot + fanout) % fanout - 1).cast("int"))
    text = lambda here: F.concat(*[F.when(here(k), at_slot(k)).otherwise("") for k in range(fanout)])
    return nodes.withColumns({"before": text(lambda k: slot > k), "after": text(lambda k: slot < k)}).drop(
        *[f"_node{step}" for step in range(1, fanout)])


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of every level, from the leaves up to the last one with a single node."""
    levels, nodes = [], leaves
    while True:
        nodes = saved(_with_siblings(nodes, fanout), "tree-level")
        levels.append(nodes)
        if not nodes.filter("of > 1").head(1):
            return levels
        parent = F.sha2(F.concat("node", "after"), 256).alias("node")
        nodes = nodes.filter((F.col("of") > 1) & (F.col("at") % fanout == 0)).select(
            "tree", (F.col("at") / fanout).cast("long").alias("at"), F.ceil(F.col("of") / fanout).alias("of"), parent)


def _proofs(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The lowest level's rows, each with the siblings on its way up and then the proof of its tree in ``tops``."""
    above = None
    for depth, nodes in reversed(list(enumerate(levels))):
        own = F.array(F.struct("before", "after"))
        found = nodes.filter("of = 1").join(light(tops), "tree").withColumn("subroot", F.col("node"))
        if above is not None:
            up = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "subroot", "root", "proof")
            run = (F.col("at") / fanout).cast("long")
            inner = nodes.filter("of > 1").join(up, (F.col("tree") == F.col("_tree")) & (run == F.col("_at")))
            found = found.unionByName(inner.withColumn("proof", F.concat(own, "proof")).select(found.columns))
        if depth:
            above = saved(found.select("tree", "at", "subroot", "root", "proof"), "proofs")
    return found


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = 3) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of the dataset and their ``proof``.

    ``leaf`` holds each row's digest (see :func:`row_digest`); keep other columns
    short, as they travel with it.  Leaves stand in the order of ``order``, equal ones in
    the order of their digests; groups in the order of their values, NULL first.
    Every ``fanout`` consecutive nodes have one parent, and so has a shorter last
    run.  ``proof`` lists, level by level, the digests before and after the node;
    :func:`folded` turns it and a leaf into a root.  Repeated rows are leaves of
    their own, and an empty table has no root and no rows.  Columns of ``rows`` named like
    one of the three new ones are replaced.
    """
    leaves = numbered(rows.select(F.struct("*").alias("row"), F.col(group).alias("name"), F.col(order).alias("key"),
                                  F.col(leaf).alias("node"), field(group).alias("tree")), "name", ["key", "node"])
    lower = _levels(leaves, fanout)
    subroots = reduce(DataFrame.unionByName, [nodes.filter("of = 1").select("tree", "node") for nodes in lower])
    names = rows.select(field(group).alias("of_tree"), F.col(group).alias("name")).distinct()
    upper = _levels(numbered(subroots.join(names, F.col("tree") == F.col("of_tree")).withColumn("tree", F.lit("")),
                             "tree", ["name"]), fanout)
    top = upper[-1].select("tree", F.col("node").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = saved(_proofs(upper, top, fanout).select(F.col("of_tree").alias("tree"), "root", "proof"), "group-proofs")
    new = ("subroot", "root", "proof")
    return _proofs(lower, tops, fanout).select(*[F.col("row")[c].alias(c) for c in rows.columns if c not in new], *new)


def folded(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf has by its proof; any change of the row gives another one."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(proof: str = "proof") -> Column:
    """One digest of all siblings in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)
