"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Each row's digest is a leaf. Within a group, runs of 16 consecutive leaves are hashed
together, then runs of 16 of these nodes, until one node stands for the group; the
groups' nodes are hashed in the same way into the root. The levels are stored as one
table of nodes, each linked to its parent and with the siblings on either side.

To prove rows, a recursive query climbs that table from every leaf: at each node it
folds the climbing digest in between the siblings and appends these to the proof. The
16 leaves of a run climb together, because they share all siblings above the run.
Nodes near the root, which every climb meets, exist in several copies, so that no
task gets all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.llm.common import stored
from trackspark.operators.ranking import rank_within_groups

#: Nodes that are hashed together.
RUN = 16
#: Runs of leaves that meet in one copy of a node.
RUNS_PER_COPY = 256
#: Columns of a document that its leaf covers.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Digests travel as bytes and are written out as text where they are hashed: each step of the recursion shuffles its rows.
CLIMB_SQL = """
with recursive climb(run, node, copy, spread, folded, above, subroot) as (
    select node, node, 0L, spread, folded, cast('' as binary), cast(null as string) from {runs}
    union all
    select c.run,
           n.parent,
           pmod(c.spread, n.parent_copies),
           c.spread,
           transform(c.folded, one -> unhex(sha2(lower(concat(hex(n.before), hex(one), hex(n.after))), 256))),
           concat(c.above, n.before, n.after),
           coalesce(c.subroot, n.subroot)
    from climb c join {nodes} n on n.node = c.node and n.copy = c.copy
    where c.node <> {root}
)
select run, folded, above, subroot from climb where node = {root} limit all
"""


def digest(*values: Column) -> Column:
    """SHA-256 as lowercase hexadecimal text of values, each as its length in UTF-8 bytes, a colon and itself; '-' for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _beside(hashes: Column, at: Column) -> tuple[Column, Column]:
    """Digests before and after place ``at`` (from 0) of a run, each joined to one text."""
    return F.array_join(F.slice(hashes, F.lit(1), at), ""), F.array_join(F.slice(hashes, at + 2, F.lit(RUN)), "")


def _hashed(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash the nodes of each tree up to one node: these top nodes, and links from all nodes below them to their parents.

    ``nodes`` has tree, place (in the tree's lowest level), n (nodes of that
    level), node (its name), runs (of leaves below it), hash and subroot.
    """
    tops, links, level = [], [], 1
    most = nodes.agg(F.max("n")).first()[0] or 0
    copies = F.ceil(F.col("runs") / RUNS_PER_COPY)
    while True:
        tops.append(nodes.where("n = 1"))
        if most <= 1:
            break
        level, most = level + 1, -(-most // RUN)
        inside = F.array_sort(F.collect_list(F.struct("place", "node", "hash", "subroot", copies.alias("copies"))))
        runs = nodes.where("n > 1").groupBy("tree", F.expr(f"place div {RUN}").alias("place"), F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n"))
        upper = runs.agg(inside.alias("inside"), F.sum("runs").alias("runs")).withColumn("hashes", F.transform("inside", lambda child: child["hash"]))
        name = F.concat("tree", F.lit(f"/{level}/"), F.col("place").cast("string"))
        upper = stored(upper.withColumns({"node": name, "hash": F.sha2(F.array_join("hashes", ""), 256), "subroot": F.lit(None).cast("string")}), "manifest-nodes")
        before, after = _beside(F.col("hashes"), F.col("at"))
        links.append(
            upper.select(F.col("node").alias("parent"), copies.alias("parent_copies"), "hashes", F.posexplode("inside").alias("at", "child")).select(
                "child.node", F.explode(F.expr("sequence(0L, child.copies - 1)")).alias("copy"), "parent", "parent_copies", F.unhex(before).alias("before"), F.unhex(after).alias("after"), "child.subroot"
            )
        )
        nodes = upper.drop("inside", "hashes")
    return reduce(DataFrame.unionByName, tops), links


def verified_rows(leaves: DataFrame) -> DataFrame:
    """Prove each of ``leaves`` (id, group, leaf, found) against the manifest of all ``leaf`` digests.

    ``found`` is the digest of the row as it is now. Columns: id, leaf, subroot
    (of the row's group), root, proof (SHA-256 of all siblings, from the leaf's
    run upwards), folded_root (the root that ``found`` gives in the leaf's place),
    verified (whether that is the root). Leaves are in order of id within their
    group, null first, rows of equal ids in order of their digests; groups are in
    order of their names, null first. A group of one row has its leaf as subroot,
    and a lone group its subroot as root. One row per input row.
    """
    spark = leaves.sparkSession
    ranked = rank_within_groups(leaves, ["group"], ["id", "leaf", "found"], "place", "of")
    inside = F.array_sort(F.collect_list(F.struct("place", "id", "leaf", "found")))
    runs = ranked.groupBy("group", "of", F.expr(f"place div {RUN}").alias("place")).agg(inside.alias("inside"))
    hashes = F.transform("inside", lambda one: one["leaf"])

    def fold(one: Column, at: Column) -> Column:
        before, after = _beside(hashes, at)
        folded = F.when(F.col("of") == 1, one["found"]).otherwise(F.sha2(F.concat(before, one["found"], after), 256))
        return F.struct(one["id"].alias("id"), one["leaf"].alias("leaf"), F.unhex(folded).alias("folded"))

    runs = runs.withColumn("tree", F.coalesce(F.concat(F.lit("+"), F.col("group")), F.lit("-")))
    runs = stored(
        runs.select(
            "group",
            "tree",
            "place",
            F.expr(f"(of + {RUN - 1}) div {RUN}").alias("n"),
            F.concat("tree", F.lit("/1/"), F.col("place").cast("string")).alias("node"),
            F.when(F.col("of") == 1, hashes[0]).otherwise(F.sha2(F.array_join(hashes, ""), 256)).alias("hash"),
            F.transform("inside", fold).alias("leaves"),
        ),
        "manifest-runs",
    )
    lowest = runs.drop("leaves").withColumns({"runs": F.lit(1).cast("long"), "subroot": F.lit(None).cast("string")})
    groups, links = _hashed(lowest.drop("group"))
    by_name = [F.col("tree") != "-", F.col("tree")]
    groups = rank_within_groups(groups.drop("place", "n"), [], by_name, "place", "n").withColumns({"tree": F.lit("^"), "subroot": F.col("hash")})
    top, more = _hashed(groups)
    root = top.select("node", "hash").first()
    if not root:
        return spark.createDataFrame([], "id long, leaf string, subroot string, root string, proof string, folded_root string, verified boolean")
    links = links + more
    none = "node string, copy long, parent string, parent_copies long, before binary, after binary, subroot string"
    nodes = stored(reduce(DataFrame.unionByName, links), "manifest-links") if links else spark.createDataFrame([], none)
    climbing = runs.select("node", F.col("place").alias("spread"), F.transform("leaves", lambda one: one["folded"]).alias("folded"))
    climbed = spark.sql(CLIMB_SQL, runs=climbing, nodes=nodes, root=root["node"])
    own = runs.select(F.col("node").alias("run"), "leaves", F.transform("leaves", lambda one: one["leaf"]).alias("hashes"))
    proved = own.join(climbed, "run").select("folded", "above", "subroot", "hashes", F.posexplode("leaves").alias("at", "one"))
    siblings = F.concat(*_beside(F.col("hashes"), F.col("at")), F.lower(F.hex("above")))
    folded = F.lower(F.hex(F.get("folded", F.col("at"))))
    return proved.select(
        "one.id",
        "one.leaf",
        F.coalesce("subroot", F.lit(root["hash"])).alias("subroot"),
        F.lit(root["hash"]).alias("root"),
        F.sha2(siblings, 256).alias("proof"),
        folded.alias("folded_root"),
        (folded == root["hash"]).alias("verified"),
    )


def document_proofs(docs: DataFrame) -> DataFrame:
    """Check documents against the manifest of all of them, one tree per source.

    ``docs`` has LEAF_COLUMNS as they were when the manifest was made, and the
    text as it is now in ``text_now``. Columns: doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified, as in :func:`verified_rows`; null
    values have a digest of their own, different from that of empty text.
    """
    then = digest(*map(F.col, LEAF_COLUMNS))
    now = digest(*[F.col("text_now" if name == "text" else name) for name in LEAF_COLUMNS])
    same = F.col("text").eqNullSafe(F.col("text_now"))
    leaves = docs.select(F.col("doc_id").alias("id"), F.col("source").alias("group"), then.alias("leaf"), F.when(~same, now).alias("now"))
    proved = verified_rows(leaves.select("id", "group", "leaf", F.coalesce("now", "leaf").alias("found")))
    return proved.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified")
