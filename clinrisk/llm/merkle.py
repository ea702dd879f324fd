"""A Merkle tree over a table, with a proof for every row.

Rows are leaves, in order within their group. Runs of consecutive nodes are hashed into a parent
until one is left per group, and the groups' nodes likewise form the tree above them. A proof is
the list of steps from a leaf to the root: what stands left and right of a node in its run.

Proofs grow by pointer jumping: every inner node first points to its parent and knows one step.
Joining each node with the one it points to doubles the distance and joins their steps, so a tree
of a billion leaves takes four rounds. Leaves only fetch the finished proof of their parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinrisk.llm.rows import pack, store, unpack

RUN = 8
#: Nodes pointed to that are few enough to send to every task; each carries at most a few kilobytes.
FEW_NODES = 4000
NODE = "tree long, level int, at long"
STEPS = "array<struct<before: binary, after: binary, ends_group: boolean>>"


def sha256(*parts: Column) -> Column:
    """SHA-256 of the parts, joined: texts as UTF-8, digests as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """A digest of a row: each value after its length in bytes and a colon, or ``-`` for null."""
    values = [c.cast("string") for c in columns]
    return sha256(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def numbered(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with ``at``, the place of each row in its group from 0, and ``n``, the group's rows.

    Rows are cut into ranges, counted per range and numbered within it, so no group has to fit a task.
    """
    ranged = store(df.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()))
    counts = ranged.groupBy(group, "range").agg(F.count("*").alias("rows"))
    counts = counts.selectExpr(f"{group} as own", "range as part", f"sum(rows) over (partition by {group} order by range) - rows as before",
                               f"sum(rows) over (partition by {group}) as n")
    place = F.expr(f"row_number() over (partition by {group}, range order by {', '.join(order) or group}) - 1")
    rows = ranged.withColumn("place", place).join(counts, F.col(group).eqNullSafe(F.col("own")) & (F.col("range") == F.col("part")))
    return rows.select(*df.columns, (F.col("before") + F.col("place")).alias("at"), "n")


def _node(tree: Column, level: Column, at: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), at.cast("long").alias("at"))


def _levels(nodes: DataFrame, top: bool) -> tuple[list[DataFrame], DataFrame]:
    """Hash runs of nodes (``tree``, ``at``, ``n``, ``digest``) level by level.

    Returns the runs of every level, each with its parent's name ``up`` and its members' digests,
    and the last node of every tree.
    """
    runs, done, level = [], [nodes.where("n = 1")], 0
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        most, level = -(-most // RUN), level + 1
        members = F.array_sort(F.collect_list(F.struct("at", "digest")))
        grouped = nodes.where("n > 1").groupBy("tree", "n", F.expr(f"at div {RUN}").alias("run")).agg(members.alias("members"))
        joined = F.aggregate("members", F.expr("X''"), lambda all_, m: F.concat(all_, m["digest"]))
        parents = F.ceil(F.col("n") / RUN)
        ends = (parents == 1) & F.lit(not top)  # a group's last node is a leaf of the tree above
        up = F.when(ends, _node(F.lit(-1), F.lit(0), F.col("tree"))).otherwise(_node(F.col("tree"), F.lit(level), F.col("run")))
        own = store(grouped.select("tree", "run", parents.alias("n"), joined.alias("members"), up.alias("up"), ends.alias("ends_group")))
        runs.append(own.withColumn("level", F.lit(level - 1)))
        nodes = own.select("tree", F.col("run").alias("at"), "n", F.unhex(sha256(_hex(F.col("members")))).alias("digest"))
        done.append(nodes.where("n = 1"))
    return runs, reduce(DataFrame.union, [d.select("tree", "digest") for d in done])


def _step(members: Column, place: Column, ends_group: Column) -> Column:
    """What surrounds the digest at a place among joined digests of 32 bytes."""
    return F.struct(F.substring(members, F.lit(1), (place * 32).cast("int")).alias("before"),
                    F.substring(members, (place * 32 + 33).cast("int"), F.length(members)).alias("after"), ends_group.alias("ends_group"))


def _proofs(runs: list[DataFrame], depth: int) -> DataFrame:
    """Per inner node its name ``id`` and all its ``steps`` to the root, by pointer jumping."""
    members = reduce(DataFrame.unionByName, runs).selectExpr("*", "explode(sequence(0, length(members) div 32 - 1)) as place")
    nodes = store(members.select(
        _node(F.col("tree"), F.col("level"), F.col("run") * RUN + F.col("place")).alias("id"), F.col("up").alias("pointer"),
        F.array(_step(F.col("members"), F.col("place"), F.col("ends_group"))).alias("steps")))
    distance = 1
    while distance < depth:
        next_ = nodes.select(F.col("id").alias("other"), F.col("pointer").alias("further"), F.col("steps").alias("more"))
        pointed = nodes.select(F.col("pointer").alias("other")).distinct()
        if pointed.limit(FEW_NODES + 1).count() <= FEW_NODES:
            next_ = F.broadcast(next_.join(F.broadcast(pointed), "other", "left_semi"))
        nodes = store(nodes.join(next_, F.col("pointer") == F.col("other"), "left").select(
            "id", F.coalesce("further", "pointer").alias("pointer"),
            F.concat("steps", F.coalesce("more", F.array().cast(STEPS))).alias("steps")))
        distance *= 2
    return nodes.select("id", "steps")


def prove_rows(df: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """``df`` with the Merkle ``root`` over all its rows and each row's ``proof``.

    ``digest`` names a column of SHA-256 digests in hex, the leaves. Groups are ordered by value,
    null first. Rows of equal order follow their digest, so repeated rows have places of their own.
    An empty table gives no rows. Columns ``root`` and ``proof`` are replaced.
    """
    rows = pack(df, digest_hex=digest, own_group=group, own_order=order).withColumn("digest", F.unhex("digest_hex")).drop("digest_hex")
    leaves = numbered(rows, "own_group", "own_order", "digest")
    groups = leaves.where("at = 0").select("own_group", F.lit(0).alias("all_groups"))
    trees = store(numbered(groups, "all_groups", "own_group").select(F.col("own_group").alias("name"), F.col("at").alias("tree")))
    leaves = store(leaves.join(trees, F.col("own_group").eqNullSafe(F.col("name"))).select("kept", "digest", "tree", "at", "n"))

    runs, subroots = _levels(leaves.select("tree", "at", "n", "digest"), top=False)
    number = trees.count()
    tops = store(subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(number).cast("long").alias("n"), "digest"))
    top_runs, root = _levels(tops, top=True)
    root = root.first()
    inner = [*runs[1:], *top_runs]
    nothing = F.array().cast(STEPS)
    first = runs[0].select(F.col("tree").alias("own_tree"), "run", "up", "members", "ends_group") if runs else None
    if inner:
        proofs = _proofs(inner, len(runs) + len(top_runs))
        above = proofs.select("id", F.col("steps").alias("more"))
        first = first.join(above, F.col("up") == F.col("id"), "left") if runs else None
        lone = leaves.where("n = 1").join(above, F.col("id") == _node(F.lit(-1), F.lit(0), F.col("tree")), "left")
    else:
        first = first.withColumn("more", nothing) if runs else None
        lone = leaves.where("n = 1").withColumn("more", nothing)
    # a leaf alone in its group ends it at once: its first step has nothing on either side
    alone = F.array(F.struct(F.expr("X''").alias("before"), F.expr("X''").alias("after"), F.lit(True).alias("ends_group")))
    out = lone.select("kept", F.concat(alone, F.coalesce("more", nothing)).alias("proof"), F.lit(True).alias("lone"))
    if first is not None:
        joined = leaves.where("n > 1").join(first, (F.col("tree") == F.col("own_tree")) & (F.expr(f"at div {RUN}") == F.col("run")))
        step = _step(F.col("members"), F.col("at") % RUN, F.col("ends_group"))
        out = joined.select("kept", F.concat(F.array(step), F.coalesce("more", nothing)).alias("proof"), F.lit(False).alias("lone")).union(out)
    proof = F.struct("lone", F.col("proof").alias("steps"))
    return unpack(out, {"root": F.lit(None if root is None else root.digest.hex()), "proof": proof})


def fold(leaf: Column, proof: Column) -> Column:
    """The root and the group's own root (``root``, ``group_root``) that a leaf's digest and proof lead to."""
    def up(now: Column, step: Column) -> Column:
        single = (F.length(step["before"]) + F.length(step["after"]) == 0) & step["ends_group"] & proof["lone"]
        digest = F.when(single, now["root"]).otherwise(sha256(_hex(step["before"]), now["root"], _hex(step["after"])))
        return F.struct(digest.alias("root"), F.when(step["ends_group"], digest).otherwise(now["group_root"]).alias("group_root"))

    return F.aggregate(proof["steps"], F.struct(leaf.alias("root"), F.lit(None).cast("string").alias("group_root")), up)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's run up and from left to right."""
    return sha256(_hex(F.aggregate(proof["steps"], F.expr("X''"), lambda all_, s: F.concat(all_, s["before"], s["after"]))))
