"""A Merkle manifest of a table: digests that prove which rows a dataset holds.

Each row's digest is a leaf. Within a group, every run of eight consecutive nodes becomes
the digest of its members, level by level, until one is left; the groups' last nodes become
the root in the same way. A row's proof names the other members of each run on its way up.

Proofs come from pointer jumping. Every node starts with a pointer to its parent and the
siblings that it has there. Joining the nodes with those that they point to doubles each
pointer's distance and appends the siblings found on the way, so a tree of depth d needs
log2(d) joins. A pointer of distance 2^r leads only to nodes at least 2^r levels up: few of
them where many rows share one, so no task gets a whole subtree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.storage import checkpointed

RUN = 8
LOOKED_UP_NODES = 50_000
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
DIGEST_BYTES = 32
TOP = -1
PROOF = "array<struct<before: binary, after: binary>>"


def digest_of(text: Column) -> Column:
    """The SHA-256 of a text in lowercase hex."""
    return F.sha2(text, 256)


def row_digest(fields: Sequence[Column]) -> Column:
    """The digest of a row's fields, each written with its length, so that no two rows run together."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return digest_of(F.concat(*written))


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, level: digest_of(F.concat(_hex(level["before"]), node, _hex(level["after"]))))


def siblings_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, from the leaf up and left to right."""
    return digest_of(F.array_join(F.transform(proof, lambda level: F.concat(_hex(level["before"]), _hex(level["after"]))), ""))


def _small(table: DataFrame) -> DataFrame:
    """A stored table, sent to every task if it has few rows."""
    return F.broadcast(table) if table.count() <= LOOKED_UP_NODES else table


def numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Leaves with `tree`, a number for each `group` that ascends with it (null first), `at`, their
    place in the group, and `size`, the number of its leaves.

    A range sort deals the rows out however large a group is; places follow from the number of
    rows that each group has in each partition."""
    part = F.spark_partition_id()
    rows = leaves.orderBy(F.col("group").asc_nulls_first(), *(F.col(c).asc_nulls_first() for c in order))
    rows = checkpointed(rows.withColumn("part", part).withColumn("line", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)))
    runs = checkpointed(rows.groupBy("part", F.struct("group").alias("key")).agg(F.count("*").alias("n"), F.min("line").alias("first")))
    parts = runs.groupBy("part").agg(F.sum("n").alias("rows"))
    before = checkpointed(parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before")))
    group = Window.partitionBy("key")
    begins = runs.join(_small(before), "part").select("part", "key", "before", F.min(F.col("before") + F.col("first")).over(group).alias("tree"), F.sum("n").over(group).alias("size"))
    placed = rows.withColumn("key", F.struct("group")).join(_small(checkpointed(begins)), ["part", "key"])
    return placed.withColumn("at", F.col("before") + F.col("line") - F.col("tree")).drop("part", "key", "line", "before", "group")


def _above(nodes: DataFrame, level: int) -> list[DataFrame]:
    """The nodes over `nodes`, level by level, each with `members`, the digests of its run as bytes."""
    levels: list[DataFrame] = []
    while True:
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("at") / RUN).alias("at"), F.ceil(F.col("size") / RUN).alias("size"))
        members = runs.agg(F.array_sort(F.collect_list(F.struct("at", "node"))).alias("run"))
        joined = members.withColumn("run", F.array_join(F.transform("run", lambda member: member["node"]), ""))
        level += 1
        nodes = checkpointed(joined.select(F.lit(level).alias("level"), "tree", "at", "size", digest_of(F.col("run")).alias("node"), F.unhex("run").alias("members")))
        if nodes.isEmpty():
            return levels
        levels.append(nodes)


def _pointing(nodes: DataFrame, groups: DataFrame, parents: DataFrame, height: int) -> DataFrame:
    """Nodes with `up`, the parent that they point to, and `proof`, their siblings there. The last
    node of a group stands among those of the other groups; the root points nowhere."""
    inside = nodes.where("size > 1").select("*", F.lit(None).cast("string").alias("subroot"), F.struct("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("at") / RUN).alias("at")).alias("up"), (F.col("at") % RUN).alias("place"))
    last = nodes.where("size = 1").join(groups, "tree", "left").select(*nodes.columns, F.when(F.col("tree") != TOP, F.col("node")).alias("subroot"), F.struct(F.lit(TOP).alias("tree"), F.lit(height + 1).alias("level"), F.floor(F.col("rank") / RUN).alias("at")).alias("up"), (F.col("rank") % RUN).alias("place"))
    joined = inside.unionByName(last).join(parents, "up", "left")
    cut = (F.col("place") * DIGEST_BYTES).cast("int")
    siblings = F.struct(F.substring("members", F.lit(1), cut).alias("before"), F.substring("members", cut + DIGEST_BYTES + 1, F.lit(RUN * DIGEST_BYTES)).alias("after"))
    return joined.withColumn("proof", F.when(F.col("members").isNull(), F.array().cast(PROOF)).otherwise(F.array(siblings))).drop("members", "place")


def _jumped(nodes: DataFrame, ahead: DataFrame) -> DataFrame:
    """Nodes whose pointer and proof go on to where the nodes that they point to have got."""
    ahead = ahead.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("proof").alias("more"), F.col("subroot").alias("found"))
    joined = nodes.join(ahead, "up", "left").withColumn("up", F.col("next")).withColumn("subroot", F.coalesce("subroot", "found"))
    return joined.withColumn("proof", F.when(F.col("more").isNull(), F.col("proof")).otherwise(F.concat("proof", "more"))).drop("next", "more", "found")


def manifest(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Leaves (columns `leaf`, `group` and any others) with the `subroot` of their group, the
    `root` of the table and their `proof`: for each level, the digests before and after the
    node in its run, as bytes.

    A group's leaves stand in the given order, null first, and then in that of their digests.
    A group of one leaf has it as its subroot; null is a group. No leaves give no rows."""
    keys = {f"order{i}": F.col(c) for i, c in enumerate([*order, "leaf"])}
    # The range sort reads its input twice, so what the leaves are made of is read before.
    rows = checkpointed(leaves).select(F.struct("*").alias("row"), "group", F.col("leaf").alias("node"), *(c.alias(name) for name, c in keys.items()))
    rows = checkpointed(numbered(rows, list(keys)).select("row", "tree", "at", "size", "node", F.lit(0).alias("level")))
    columns = ["level", "tree", "at", "size", "node"]
    levels = _above(rows, 0)
    nodes = reduce(DataFrame.unionByName, (level.select(*columns, "members") for level in levels), rows.select(columns).where("size = 1").withColumn("members", F.lit(None).cast("binary")))
    height = len(levels)
    groups = checkpointed(numbered(nodes.where("size = 1").select(F.lit(0).alias("group"), F.col("tree").alias("own"), "node"), ["own"]))
    upper = _above(groups.withColumn("tree", F.lit(TOP)), height)
    nodes = checkpointed(reduce(DataFrame.unionByName, (level.select(*columns, "members") for level in upper), nodes.where("level > 0")))
    root = (upper[-1] if upper else groups).select("node").first()

    ranks = _small(groups.select(F.col("own").alias("tree"), F.col("at").alias("rank")))
    identity = F.struct("tree", "level", "at")
    parents = _small(nodes.select(identity.alias("up"), "members"))
    found = _pointing(rows, ranks, parents, height)
    ahead = checkpointed(_pointing(nodes.select(columns), ranks, parents, height).withColumn("id", identity))
    distance = 1
    while distance < height + len(upper):
        ahead = _small(ahead)
        found = _jumped(found, ahead)
        distance *= 2
        ahead = checkpointed(_jumped(ahead, ahead).where(F.col("level") >= distance))
    return found.select("row.*", F.coalesce("subroot", F.lit(root and root["node"])).alias("subroot"), F.lit(root and root["node"]).alias("root"), "proof")


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the stored documents, by language, with a trial of its proofs: where the
    CRC-32 of a document's id is divisible by three, the proof is folded from a copy of the row
    whose text has lost its capital letters, which must fail wherever the text had any."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(*FIELDS)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = [F.translate("text", capitals, capitals.lower()) if c == "text" else F.col(c) for c in FIELDS]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", F.col("lang").alias("group"), row_digest([F.col(c) for c in FIELDS]).alias("leaf"), F.when(tampered, row_digest(lowered)).alias("changed"))
    proven = manifest(leaves, ["doc_id"])
    result = proven.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"), folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
