"""A hash tree over a table, with a proof for every row.

Leaves hash one row each.  The rows of a group (such as a language), in order
of their id, form a tree, and the groups' roots form the tree above them.  Who
knows only the root can check a single row with the proof of that row.

Several levels are built at once: the nodes below one ancestor are spread into
one column per slot by conditional aggregates.  Hashing neighbouring columns
gives the levels above them, and leaving out a node's own column gives its
siblings.  Each step leaves a sixteenth of the rows, so the work is about that
of one shuffle of the leaves, whatever the number of levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import prepare, stored
from .totals import running_totals

#: Nodes that become columns of one row.
SLOTS = 16
#: The columns that a document's leaf covers, in this order.
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(fields: list[Column]) -> Column:
    """Lowercase hex SHA-256 over the values, each as byte count, colon and text, or ``-`` if null.

    The counts keep values apart: no value can be moved into its neighbour.
    """
    def framed(c: Column) -> Column:
        value = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)).cast("binary"), 256)


def _levels(fanout: int) -> int:
    """Levels that one step builds."""
    levels = 1
    while fanout ** (levels + 1) <= SLOTS:
        levels += 1
    return levels


def _joined(digests: list[Column]) -> Column:
    return F.concat(*(F.coalesce(d, F.lit("")) for d in digests)) if digests else F.lit("")


def _pivot(nodes: DataFrame, fanout: int, payload: list[str]) -> DataFrame:
    """Spread the nodes (tree, place, size, digest) below each ancestor into columns n0_0, n0_1, ...

    Column n<level>_<slot> has the digest of a node ``level`` levels up.
    ``size`` is the number of nodes in the tree at the lowest level, so a tree
    that is down to one node grows no further.
    """
    levels = _levels(fanout)
    width = fanout ** levels
    slot = F.col("place") % width
    wide = nodes.groupBy("tree", F.floor(F.col("place") / width).alias("place")).agg(
        F.max("size").alias("size"),
        *(F.max(F.when(slot == i, F.col("digest"))).alias(f"n0_{i}") for i in range(width)),
        *(F.max(F.when(slot == i, F.col(p))).alias(f"{p}_{i}") for p in payload for i in range(width)))
    for level in range(1, levels + 1):
        grows = F.col("size") > fanout ** (level - 1)
        above = {}
        for i in range(width // fanout ** level):
            run = [F.col(f"n{level - 1}_{fanout * i + k}") for k in range(fanout)]
            above[f"n{level}_{i}"] = F.when(run[0].isNull() | ~grows, run[0]).otherwise(F.sha2(_joined(run), 256))
        wide = wide.withColumns(above)
    return wide.withColumnRenamed(f"n{levels}_0", "digest")


def _siblings(slot: int, fanout: int) -> Column:
    """What a node's ancestors below the top of its row are hashed with, level by level."""
    steps = []
    for level in range(_levels(fanout)):
        own = slot // fanout ** level
        first = own - own % fanout
        run = [F.col(f"n{level}_{first + k}") for k in range(fanout)]
        step = F.struct(_joined(run[: own - first]).alias("before"), _joined(run[own - first + 1:]).alias("after"))
        steps.append(F.when(F.col("size") > fanout ** level, step))
    return F.array_compact(F.array(*steps))


def _grow(nodes: DataFrame, largest: int, fanout: int, payload: list[str]) -> list[DataFrame]:
    """The rows of slots from the given nodes up to one row per tree; ``largest`` is the size of the largest tree."""
    width = fanout ** _levels(fanout)
    rows = [stored(_pivot(nodes, fanout, payload), "hash-tree")]
    while largest > width:
        largest = -(-largest // width)
        above = rows[-1].select("tree", "place", F.ceil(F.col("size") / width).alias("size"), "digest")
        rows.append(stored(_pivot(above, fanout, []), "hash-tree"))
    return rows


def _descend(rows: list[DataFrame], tops: DataFrame, fanout: int, payload: list[str], kept: list[str]) -> DataFrame:
    """The lowest nodes with their proofs, from those of the tops (tree, place, proof and the columns ``kept``)."""
    width = fanout ** _levels(fanout)
    for wide in reversed(rows):
        below = payload if wide is rows[0] else []
        slots = F.array(*(F.when(F.col(f"n0_{i}").isNotNull(), F.struct(
            (F.col("place") * width + i).alias("place"), F.col(f"n0_{i}").alias("leaf"),
            _siblings(i, fanout).alias("own"), *(F.col(f"{p}_{i}").alias(p) for p in below))) for i in range(width)))
        nodes = wide.withColumn("node", slots).select("tree", "place", "node").join(tops, ["tree", "place"])
        nodes = nodes.select("tree", F.explode(F.array_compact("node")).alias("node"), "proof", *kept)
        tops = nodes.select("tree", "node.place", "node.leaf", F.concat("node.own", "proof").alias("proof"),
                            *(f"node.{p}" for p in below), *kept)
        tops = tops if wide is rows[0] else tops.drop("leaf")
    return tops


def row_proofs(rows: DataFrame, order: list[str], group: str, leaf: Column, fanout: int = 2,
               carry: dict[str, Column] | None = None) -> DataFrame:
    """The hash tree of ``rows`` and one proof per row.

    Returns the columns ``order``, ``group``, leaf, subroot (the root of the
    row's group), root, proof and those of ``carry``.  A group's leaves follow
    in the order of ``order``, ties in that of their digests; groups follow by
    value, null first.  Every ``fanout`` consecutive nodes, and fewer at the
    end, become the digest of their joined digests until one is left.

    ``proof`` lists, from the leaf up, what stands before and after the node
    when it is hashed with its siblings; see ``folded``.  Rows that are equal
    each have a place and a proof.  An empty table gives no rows.
    """
    prepare(rows.sparkSession)
    if fanout < 2 or fanout > SLOTS:
        raise ValueError(f"fanout must be from 2 to {SLOTS}")
    carry = carry or {}
    ids = {f"id_{i}": F.col(c) for i, c in enumerate(order)}
    extra = {f"with_{i}": c for i, c in enumerate(carry.values())}
    leaves = rows.select(F.col(group).alias("group"), *(c.alias(n) for n, c in (ids | extra).items()),
                         leaf.alias("digest"))
    leaves = running_totals(leaves, ["group", *ids, "digest"], [])
    groups = running_totals(rows.groupBy(F.col(group).alias("group")).agg(F.count(F.lit(1)).alias("size")),
                            ["group"], ["size"])
    groups = stored(groups.select("group", "size", F.col("before_rows").alias("tree"),
                                  F.col("before_size").alias("first")), "groups")
    count, largest = groups.agg(F.count(F.lit(1)), F.max("size")).first()
    placed = leaves.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    placed = placed.withColumn("place", F.col("before_rows") - F.col("first"))
    payload = [*ids, *extra]
    trees = _grow(placed.select("tree", "place", "size", "digest", *payload), largest or 0, fanout, payload)
    tops = trees[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                            F.lit(count).alias("size"), "digest")
    forest = _grow(tops, count, fanout, [])
    root = forest[-1].select("tree", "place", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    subroots = _descend(forest, root, fanout, [], ["root"])
    subroots = subroots.join(groups.select(F.col("tree").alias("place"), "group"), "place").select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "root", "group",
        F.col("leaf").alias("subroot"))
    out = _descend(trees, subroots, fanout, payload, ["group", "subroot", "root"])
    return out.select(*(F.col(i).alias(c) for i, c in zip(ids, order)),
                      *([] if group in order else [F.col("group").alias(group)]), "leaf", "subroot", "root", "proof",
                      *(F.col(e).alias(c) for e, c in zip(extra, carry)))


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: str = "proof") -> Column:
    """One digest over all siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def document_manifest(docs: DataFrame, fanout: int = 2, carry: dict[str, Column] | None = None) -> DataFrame:
    """One tree per language over whole documents, and one root above them; see ``row_proofs``.

    A leaf covers doc_id, source, lang, n_chars and text; other columns are
    ignored.  Returns doc_id, lang, leaf, subroot, root, proof and ``carry``.
    """
    return row_proofs(docs, ["doc_id"], "lang", document_leaf(), fanout, carry)


def document_leaf(**changed: Column) -> Column:
    """The digest of a document; ``changed`` replaces columns by other values."""
    return leaf_digest([changed.get(f, F.col(f)) for f in DOCUMENT_FIELDS])


def check_copy(copy: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check a received copy of the documents against a stored manifest.

    One row per id in either: doc_id, and status ``intact``, ``changed``,
    ``missing`` (not in the copy) or ``unknown`` (not in the manifest).  Where
    rows share an id, it is intact if each row of the copy leads to the root
    by the proof of a row with its digest, and none is missing.
    """
    got = copy.groupBy("doc_id", document_leaf().alias("leaf")).agg(F.count(F.lit(1)).alias("received"))
    have = manifest.withColumn("holds", folded("leaf") == F.col("root")).groupBy("doc_id", "leaf").agg(
        F.count(F.lit(1)).alias("listed"), F.min("holds").alias("holds"))
    got, have = (d.withColumn("doc_id", F.struct("doc_id")) for d in (got, have))  # a null id matches a null id
    both = got.join(have, ["doc_id", "leaf"], "full")
    both = both.groupBy("doc_id").agg(F.sum("received").alias("received"), F.sum("listed").alias("listed"),
                                      F.min(F.coalesce(F.col("holds") & (F.col("received") == F.col("listed")),
                                                       F.lit(False))).alias("intact"))
    status = F.when(F.col("received").isNull(), "missing").when(F.col("listed").isNull(), "unknown").when(
        F.col("intact"), "intact").otherwise("changed")
    return both.select("doc_id.doc_id", status.alias("status"))
