"""Seal a table in a Merkle tree, and prove for every row whether it is still what was sealed.

Each row is hashed to a leaf.  The leaves of a group form a binary tree in key
order, and the roots of all groups form one more above them.  The tree is
stored as node rows that link to their parents.  A node row covers ``SPAN``
levels of the tree, so that a climb from leaf to root takes few joins.

A recursive query then ascends from every row's leaf as it is found now: at
each node it appends the siblings on the way and folds the hash with them.
What comes out at the top equals the root only if the row is unchanged.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.operators.joins import bounded_broadcast
from quarry.operators.sequence import ordered_sequence

SPAN = 10
WIDTH = 1 << SPAN
BROADCAST_NODES = 100_000  # node rows of at most SPAN digests

# All levels of a node's subtree, from its children up.  The only node of a group stops at one digest.
SUBTREE = f"""aggregate(sequence(1, {SPAN}), array(children.digest), (built, level) -> concat(built, array(
    if(rest <= {WIDTH} and size(built[level - 1]) = 1, built[level - 1],
       transform(sequence(0, cast((size(built[level - 1]) - 1) div 2 as int)),
                 i -> sha2(concat(built[level - 1][2 * i], coalesce(get(built[level - 1], 2 * i + 1), '')), 256))))))"""
# A child's siblings on the way up; the digest is NULL where a node has none.
LINKED = f"""transform(children, child -> struct(child as node, transform(
    filter(sequence(0, {SPAN - 1}), level -> not (rest <= {WIDTH} and size(subtree[level]) = 1)),
    level -> struct(get(subtree[level], cast(shiftright(child.place % {WIDTH}, level) as int) ^ 1) as digest,
                    shiftright(child.place, level) % 2 = 1 as left)) as path))"""
FOLD = """unhex(aggregate({path}, lower(hex({start})), (hash, sibling) -> sha2(
    if(sibling.left, concat(sibling.digest, hash), concat(hash, coalesce(sibling.digest, ''))), 256)))"""
SIBLINGS = "unhex(array_join(transform({path}, sibling -> sibling.digest), ''))"

CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT number, of_tree, leaf, siblings, folded, depth, tree, place FROM {{start}}
    UNION ALL
    SELECT climb.number, climb.of_tree, climb.leaf, concat(climb.siblings, {SIBLINGS.format(path='node.path')}),
           {FOLD.format(path='node.path', start='climb.folded')}, climb.depth + 1, node.parent_tree, node.parent_place
    FROM climb JOIN {{nodes}} AS node
      ON climb.depth = node.depth AND climb.tree = node.tree AND climb.place = node.place
)
SELECT number, of_tree, leaf, siblings, folded, depth, tree, place FROM climb WHERE depth = {{top}}
"""


def leaf_hash(columns: list[Column]) -> Column:
    """SHA-256 of all values in order, each as its UTF-8 length, a colon and the value, or ``-`` for NULL."""
    value = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*[value(c) for c in columns]), 256)


def tree_depth(nodes: int) -> int:
    """How many node rows a climb takes in a tree with ``nodes`` leaves."""
    depth = 0
    while nodes > 1:
        nodes, depth = -(-nodes // WIDTH), depth + 1
    return depth


@contextmanager
def unlimited_recursion(spark: SparkSession):
    """Lift the row limit of recursive queries, which is meant for runaway ones; a climb ends at the root."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def with_subtrees(nodes: DataFrame, extra: list[str]) -> DataFrame:
    """Group the nodes (tree, place, digest, rest) by parent: tree, parent, rest, children and their subtree.

    A parent has at most ``WIDTH`` children; ``rest`` is the number of nodes beside and including each one.
    """
    return (nodes.groupBy("tree", F.shiftright("place", SPAN).alias("parent"))
            .agg(F.max("rest").alias("rest"), F.array_sort(F.collect_list(F.struct("place", "digest", *extra))).alias("children"))
            .withColumn("subtree", F.expr(SUBTREE)))


def linked_children(parents: DataFrame, extra: list[str], group_root: bool) -> DataFrame:
    """One row per child: its place, its path to the parent, and the parent's place.

    The parent that is a group's root stands in the tree of all groups.
    """
    tree, parent = (F.lit(0).cast("long"), F.col("tree")) if group_root else (F.col("tree"), F.col("parent"))
    children = parents.select("tree", tree.alias("parent_tree"), parent.alias("parent_place"), F.explode(F.expr(LINKED)).alias("child"))
    return children.select("tree", "child.node.place", "child.node.digest", *[f"child.node.{c}" for c in extra],
                           "parent_tree", "parent_place", "child.path")


def climb(start: DataFrame, nodes: DataFrame, top: int) -> DataFrame:
    """Ascend from ``start`` through the node rows to depth ``top``."""
    spark = start.sparkSession
    with unlimited_recursion(spark):
        return stored(spark.sql(CLIMB, start=start, nodes=nodes, top=top), "climbed")


def prove_rows(rows: DataFrame, key: str, group: str, columns: list[str], found: dict[str, str] | None = None) -> DataFrame:
    """Seal ``rows`` and check every row, as found now, against the root.

    ``columns`` are the sealed values, in order.  ``found`` names, for columns
    that were read again later, the column with the value found then.  Returns
    per row: the key, leaf, subroot (of its group), root, proof_sha256 (of its
    siblings from leaf to root), folded_root and verified.

    Within a group leaves ascend by key, NULL first; rows with the same key
    follow each other by leaf.  Groups ascend by value, NULL first.  Repeated
    rows are leaves of their own.  Other columns are ignored, texts are hashed
    whole, and an empty table gives an empty result.
    """
    later = {**{c: c for c in columns}, **(found or {})}
    leaves = stored(rows.select(
        F.col(key).alias("number"), F.col(group).alias("of_group"), leaf_hash([F.col(c) for c in columns]).alias("digest"),
        F.unhex(leaf_hash([F.col(later[c]) for c in columns])).alias("found")), "leaves")
    sizes = leaves.groupBy("of_group").agg(F.count(F.lit(1)).alias("rest"))
    groups = stored(ordered_sequence(sizes, [F.col("of_group").asc_nulls_first()], position_col="tree"), "groups").select(
        F.col("of_group").alias("name"), (F.col("tree") - 1).alias("tree"), "rest")
    count, largest, total = groups.agg(
        F.count(F.lit(1)), F.coalesce(F.max("rest"), F.lit(0)), F.coalesce(F.sum("rest"), F.lit(0))).first()
    placed = ordered_sequence(leaves, [F.col("number").asc_nulls_first(), F.col("digest").asc()], ["of_group"], position_col="place")
    nodes = placed.join(bounded_broadcast(groups), F.col("of_group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("place") - 1).alias("place"), "digest", "rest", "number", "found")

    lower = max(tree_depth(largest), 1)
    top = lower + tree_depth(count)
    links = []
    for depth in range(top):
        extra = [] if depth else ["number", "found"]
        parents = stored(with_subtrees(nodes, extra), f"subtrees_{depth}")
        links.append(linked_children(parents, extra, depth + 1 == lower).withColumn("depth", F.lit(depth)))
        nodes = parents.select("tree", F.col("parent").alias("place"), F.col("subtree")[SPAN][0].alias("digest"),
                               F.shiftright(F.col("rest") + (WIDTH - 1), SPAN).alias("rest"))
        if depth + 1 == lower:
            subroots = nodes.select(F.col("tree").alias("of_tree"), F.col("digest").alias("subroot"))
            nodes = nodes.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
                                 F.lit(count).alias("rest"))
    root = nodes.first()

    found_leaves = links[0].select(
        "number", F.col("tree").alias("of_tree"), F.unhex("digest").alias("leaf"), F.expr(SIBLINGS.format(path="path")).alias("siblings"),
        F.expr(FOLD.format(path="path", start="found")).alias("folded"), F.lit(1).alias("depth"),
        F.col("parent_tree").alias("tree"), F.col("parent_place").alias("place"))
    # Near the leaves there are many node rows with few rows below each: a shuffle join.  The node rows
    # above are few, and each has many rows below: a broadcast join.
    at_depth = lambda d: total // WIDTH**d + count if d < lower else count // WIDTH**(d - lower) + 1
    few = next((d for d in range(1, top) if sum(map(at_depth, range(d, top))) <= BROADCAST_NODES), top)
    climbed = stored(found_leaves, "found_leaves")
    for first, last, hint in ((1, few, lambda df: df), (few, top, F.broadcast)):
        if first < last:
            part = stored(reduce(DataFrame.unionByName, links[first:last]), "nodes")
            climbed = climb(climbed, hint(part), last)
    text = lambda c: F.lower(F.hex(c))
    return climbed.join(bounded_broadcast(stored(subroots, "subroots")), "of_tree").select(
        F.col("number").alias(key), text("leaf").alias("leaf"), "subroot", F.lit(root.digest if root else None).alias("root"),
        F.sha2(text("siblings"), 256).alias("proof_sha256"), text("folded").alias("folded_root"),
        (text("folded") == F.lit(root.digest if root else None)).alias("verified"))
