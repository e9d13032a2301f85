"""A Merkle tree over a dataset, with a proof for every row.

Every row is a leaf with a digest of its columns.  Leaves are ranked within
their part, and a node carries the interval of leaf ranks that it covers.
Eight neighbours have one parent, whose digest is that of their digests.
Each part has a tree of its own, and the parts' roots are the leaves of a
last tree in the same way.

Proofs come from above: each level's nodes are joined with the parent whose
interval contains theirs, on the part and the bucket of ranks that the level
gives a parent.  What the parent's interval holds outside the node's own are
the node's siblings.  A level has an eighth of the rows of the one below, and
a run of siblings is the largest group that meets in a task.

Digests are lowercase hex text of SHA-256 over the inputs' text.  Nulls are
values of their own; rows with equal doc_id are ordered by digest, so the
tree doesn't depend on the order of the input.  An empty table has no tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctus.llm.storage import written

FANOUT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: string, right: string>>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest_of(*values: Column) -> Column:
    """Digest of values, each as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*texts), 256)


def ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` as nodes: rank interval ``lo`` to ``hi`` within ``part``, and the part's number of leaves.

    Rows are dealt out by ranges of (part, order), numbered inside each
    range and shifted by the number of rows in the ranges before.
    """
    spark = leaves.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = written(leaves.repartitionByRange(tasks, "part", *order).withColumn("range", F.spark_partition_id()))
    sizes = dealt.groupBy("part", "range").agg(F.count(F.lit(1)).alias("n"))
    part = Window.partitionBy("part")
    before = F.sum("n").over(part.orderBy("range")) - F.col("n")
    offsets = sizes.select("part", "range", before.alias("before"), F.sum("n").over(part).alias("leaves"))
    number = F.row_number().over(Window.partitionBy("part", "range").orderBy(*order))
    return (dealt.withColumn("number", number).join(offsets, ["part", "range"])
            .withColumn("lo", F.col("before") + F.col("number") - 1).withColumn("hi", F.col("lo"))
            .drop("range", "number", "before"))


def levels_above(nodes: DataFrame) -> list[DataFrame]:
    """The inner nodes level by level: parents with their ``children`` (intervals and digests) in order.

    A part has a next level while it has several nodes, so parts of
    different sizes end at different levels.  The lowest level is written;
    those above, a seventh of its size in all, are computed where needed.
    """
    levels, width = [], 1
    most = nodes.agg(F.max("leaves")).first()[0] or 0
    while width < most:
        width *= FANOUT
        child = F.struct("lo", "hi", "digest")
        nodes = (
            nodes.where(F.col("leaves") > width // FANOUT)
            .groupBy("part", F.floor(F.col("lo") / width).alias("bucket"))
            .agg(F.first("leaves").alias("leaves"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                 F.sort_array(F.collect_list(child)).alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)))
        nodes = nodes if levels else written(nodes)
        levels.append(nodes)
    return levels


def part_roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(part, digest) of each part's last node; a lone leaf is its own root."""
    roots = leaves.where("leaves = 1").select("part", "digest")
    for i, level in enumerate(levels):
        roots = roots.unionByName(level.where(F.col("leaves") <= FANOUT ** (i + 1)).select("part", "digest"))
    return roots


def siblings(children: Column, child: Column) -> Column:
    """The digests that a parent's interval holds to the left and to the right of one child's interval."""
    def joined(outside) -> Column:
        return F.array_join(F.transform(F.filter(children, outside), lambda c: c["digest"]), "")
    return F.struct(joined(lambda c: c["hi"] < child["lo"]).alias("left"),
                    joined(lambda c: c["lo"] > child["hi"]).alias("right"))


def with_proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with ``path``: the siblings of the node and of its ancestors, from the leaf upwards.

    ``above`` gives, for each part, the path from its root on.  Its other columns are handed down to the leaves.
    """
    handed_down = [c for c in above.columns if c not in ("part", "path")]
    found = None  # the level above with its paths
    for i in range(len(levels), -1, -1):
        width = FANOUT ** i
        nodes = leaves if i == 0 else levels[i - 1]
        attached = nodes.where(F.col("leaves") <= width).join(above, "part")  # roots of their parts
        if found is not None:
            p, n = found.alias("p"), nodes.where(F.col("leaves") > width).alias("n")
            contained = ((F.col("n.part") == F.col("p.part"))
                         & (F.floor(F.col("n.lo") / (width * FANOUT)) == F.col("p.bucket"))
                         & (F.col("n.lo") >= F.col("p.lo")) & (F.col("n.hi") <= F.col("p.hi")))
            own = F.struct(F.col("n.lo").alias("lo"), F.col("n.hi").alias("hi"))
            attached = attached.unionByName(n.join(p, contained).select("n.*", *[f"p.{c}" for c in handed_down], F.concat(
                F.array(siblings(F.col("p.children"), own)), F.col("p.path")).alias("path")))
        found = attached
    return found


def fold_path(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def merkle_manifest(docs: DataFrame) -> DataFrame:
    """Digest, subroot, root and proof of every document, and whether the proof still holds.

    Parts are the languages, null first.  The proof is checked against the
    document as it may be changed on the way: one in three has its capitals
    A-Z turned into small letters.
    """
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    # Written first, because dealing rows out by ranges reads them twice.
    rows = written(docs.select(
        # A key that isn't null and sorts like the language.
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("part"), "doc_id",
        digest_of(*map(F.col, LEAF_COLUMNS)).alias("digest"),
        F.when(changed, digest_of(*[lowered if c == "text" else F.col(c) for c in LEAF_COLUMNS])).alias("changed")))
    leaves = written(ranked(rows, ["doc_id", "digest"]))
    levels = levels_above(leaves)
    names = part_roots(leaves, levels).select(F.lit("").alias("part"), F.col("part").alias("name"), "digest")
    subroots = written(ranked(names, ["name"]))
    upper = levels_above(subroots)
    root = part_roots(subroots, upper).select("part", F.col("digest").alias("root"), F.expr(f"CAST(array() AS {PATH})").alias("path"))
    above = with_proofs(subroots, upper, root).select(F.col("name").alias("part"), F.col("digest").alias("subroot"), "root", "path")
    siblings_text = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return with_proofs(leaves, levels, written(above)).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings_text, 256).alias("proof_sha256"),
        fold_path(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
