"""A Merkle manifest of a corpus: one digest for all rows, and a proof for each.

Every source has a tree of its own, whose leaves ascend by document id, and
the sources' digests are the leaves of one more tree.  A leaf's place in its
tree is its id's rank, which is read off bitmaps of the ids instead of
sorting them: an id's rank is the number of ids in earlier bitmap words plus
the bits below its own.  Nodes then meet in groups of 16 by place, each in
its slot, level by level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pursefit.llm.tables import corpus_table, settled

FAN_OUT = 16
WORD_BITS = 6
# Ids in one entry of the next level of the rank directory, as a power of two.
DIRECTORY_BITS = 10
COPIES_AT_ONCE = 4096

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values, each with its length, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                               F.lit("-")) for t in texts])


def earlier(counts: DataFrame, lowest: int, highest: int) -> DataFrame:
    """Add ``before``: how many rows of the same ``tree`` lie in smaller ``word``s.

    A directory with one entry for 1,024 neighbouring words, then for 1,024
    such entries and so on.  No sum runs over more than 1,024 rows, however
    large a tree is.
    """
    def up_to_here(*group: str) -> Column:
        before = Window.partitionBy("tree", *group).orderBy("word").rowsBetween(
            Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(before), F.lit(0))

    if highest - lowest < 1 << DIRECTORY_BITS:
        return counts.withColumn("before", up_to_here())
    counts = (counts.withColumn("up", F.shiftright("word", DIRECTORY_BITS))
              .withColumn("inside", up_to_here("up")))
    above = earlier(counts.groupBy("tree", F.col("up").alias("word")).agg(F.sum("n").alias("n")),
                    lowest >> DIRECTORY_BITS, highest >> DIRECTORY_BITS)
    return (counts.join(above.select("tree", F.col("word").alias("up"), "before"), ["tree", "up"])
            .withColumn("before", F.col("before") + F.col("inside")).drop("up", "inside"))


def ranked(rows: DataFrame, key: str, leaf: str) -> DataFrame:
    """Add ``position``: the rank from 0 of each row's ``key`` within its ``tree``.

    Null keys come first.  Rows that share a key follow each other by
    ``leaf``; only where a key repeats are rows sorted at all, in groups of
    equal ones.
    """
    # The least number stands for null; an id that has it comes next, by the sort of repeats.
    number = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    bit = number.bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int")
    placed = rows.withColumn("word", F.shiftright(number, WORD_BITS)).withColumn("bit", bit)

    def shifted(value: int) -> Column:
        return F.call_function("shiftleft", F.lit(value).cast("long"), F.col("bit"))

    words = settled(placed.groupBy("tree", "word").agg(
        F.bit_or(shifted(1)).alias("bits"), F.count("*").alias("n")))
    ends = words.agg(F.min("word"), F.max("word")).first()
    words = earlier(words, ends[0] or 0, ends[1] or 0).select(
        "tree", "word", "bits", "before", (F.bit_count("bits") < F.col("n")).alias("repeats"))
    found = placed.join(words, ["tree", "word"])
    below = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1)))).cast("long")
    kept = [*rows.columns, "position"]
    plain = found.where(~F.col("repeats")).withColumn("position", F.col("before") + below)

    alike = (found.where("repeats").groupBy("tree", "word", "before", *rows.drop("tree").columns)
             .agg(F.count("*").alias("copies")))
    start = F.coalesce(F.sum("copies").over(
        Window.partitionBy("tree", "word").orderBy(key, leaf).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
    # Expanded in two steps, for one document can stand for very many rows.
    lots = F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_AT_ONCE)))
    last = F.least(F.col("lot") + COPIES_AT_ONCE, F.col("copies")) - 1
    expanded = (alike.withColumn("start", F.col("before") + start).withColumn("lot", lots)
                .withColumn("copy", F.explode(F.sequence(F.col("lot"), last)))
                .withColumn("position", F.col("start") + F.col("copy")))
    return plain.select(*kept).unionByName(expanded.select(*kept))


def runs_of(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, position, size, digest, ...) in their runs of 16, each in its slot.

    ``size`` is the number of nodes in the tree's level.  A tree that is down
    to one node passes it on as it is.
    """
    rest = [c for c in nodes.columns if c not in ("tree", "position", "size")]
    slot = F.struct((F.col("position") % FAN_OUT).alias("slot"), *rest)
    runs = (nodes.groupBy("tree", F.floor(F.col("position") / FAN_OUT).alias("run"), "size")
            .agg(F.array_sort(F.collect_list(slot)).alias("slots")))
    joined = F.when(F.col("size") > 1, digest(F.array_join("slots.digest", ""))).otherwise(
        F.col("slots")[0]["digest"])
    return settled(runs.withColumn("digest", joined))


def levels_of(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The runs of every level from the leaves to the roots; ``largest`` is the greatest size."""
    levels = [runs_of(nodes)]
    while largest > FAN_OUT:
        largest = -(-largest // FAN_OUT)
        levels.append(runs_of(levels[-1].select(
            "tree", F.col("run").alias("position"),
            F.ceil(F.col("size") / FAN_OUT).alias("size"), "digest")))
    return levels


def with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first level's nodes with ``path``, the texts to their left and right up to the root.

    ``above`` has a row per tree with the path from there on, and any columns to hand down.
    """
    nodes = above.withColumn("position", F.lit(0).cast("long"))
    handed = [c for c in above.columns if c not in ("tree", "path")]
    for runs in reversed(levels):
        digests = F.col("slots.digest")
        beside = F.struct(
            F.array_join(F.slice(digests, F.lit(1), F.col("at")), "").alias("left"),
            F.array_join(F.slice(digests, F.col("at") + 2, F.lit(FAN_OUT)), "").alias("right"))
        own = F.when(F.col("size") > 1, F.array(beside)).otherwise(
            F.array().cast("array<struct<left: string, right: string>>"))
        nodes = (runs.drop("digest").join(
            nodes.withColumnRenamed("position", "run"), ["tree", "run"])
            .select("*", F.posexplode("slots").alias("at", "node"))
            .select("tree", (F.col("run") * FAN_OUT + F.col("node.slot")).alias("position"),
                    F.concat(own, "path").alias("path"), *handed, "node"))
        last, nodes = nodes, nodes.drop("node")
    return last


def group_order(rows: DataFrame, group: str) -> DataFrame:
    """(``group``, tree, size): each group's number from 0 in order, null first, and its rows."""
    # A sorted partition's rows count up from a multiple of 2**33.
    sizes = settled(rows.groupBy(group).agg(F.count("*").alias("size"))
                    .orderBy(F.col(group).asc_nulls_first())
                    .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    return (sizes.withColumn("part", part).join(F.broadcast(starts), "part")
            .select(group, "size", (F.col("start") + F.col("at")
                                    .bitwiseAND(F.lit((1 << 33) - 1))).alias("tree")))


def manifest(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to rows with a ``leaf`` digest.

    Each ``group`` (null is one too) is a tree with its leaves in order of ``key``.
    """
    leaves = settled(leaves)
    groups = settled(group_order(leaves, group))
    whole = groups.agg(F.count("*").alias("groups"), F.max("size").alias("largest")).first()
    rows = leaves.join(groups.withColumnRenamed(group, "own_group"),
                       F.col(group).eqNullSafe(F.col("own_group"))).drop("own_group")
    nodes = ranked(rows, key, "leaf").withColumn("digest", F.col("leaf"))
    trees = levels_of(nodes, whole["largest"] or 0)

    top = levels_of(trees[-1].select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
        F.lit(whole["groups"]).alias("size"), "digest"), whole["groups"])
    crown = top[-1].select("tree", F.col("digest").alias("root"),
                           F.array().cast("array<struct<left: string, right: string>>").alias("path"))
    subroots = with_paths(top, crown).select(
        F.col("position").alias("tree"), "path", "root", F.col("node.digest").alias("subroot"))
    return with_paths(trees, subroots).select("node.*", "path", "subroot", "root").drop(
        "slot", "digest")


def folded(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(path, leaf, lambda own, level: digest(level["left"], own, level["right"]))


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Every document's leaf, its proof, and whether the proof still holds after a change.

    A fifth of the documents, picked by id, are checked with the capitals of
    their text turned small; those that hold any no longer verify.  Nulls are
    values of their own.  A null source comes first and so does a null id;
    rows that share an id follow each other by digest, and equal rows are
    leaves of their own.
    """
    docs = corpus_table(spark, base, "documents", "doc_id", "source", "lang", "n_chars", "text")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    changed = F.when(picked, leaf_digest(*values, F.translate("text", CAPITALS, SMALL)))
    leaves = docs.select("doc_id", "source", leaf_digest(*values, F.col("text")).alias("leaf"),
                         changed.alias("changed"))
    proof = digest(F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), ""))
    return (manifest(leaves, "source", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"),
                    folded(F.col("path"), F.coalesce("changed", "leaf")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
