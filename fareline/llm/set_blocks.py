"""Blocking for the set similarity join: assign sets to bounded-size blocks and find candidate block pairs.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): similar sets share a prefix element, so only blocks
that share one need to be joined. Sets with the same frequent prefix elements form a *family*, which usually fits in
one block.

Larger families are split. A family's *core* is the elements found in most of its sets, and a set is *close* if it
differs from the core by at most half of what the threshold allows. Any two close sets are therefore similar, so their
blocks need not be joined, and a tight cluster of near-duplicates takes linear time regardless of its size. Only the
remaining sets are compared with the whole family.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from fareline.operators.joins import lookup_join
from fareline.workspace import stage

# Sets with more elements than this take up proportionally more of a block's capacity.
ELEMENTS_PER_SET = 256


def assign_blocks(sets: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Return the sets that share prefix elements, adding those as `prefix` and a `block` (family, close, part)."""
    set_cost = greatest(size("elements"), lit(ELEMENTS_PER_SET))
    n_parts = ceil(F.sum(set_cost) / (block_sets * ELEMENTS_PER_SET)).alias("parts")

    members = stage(sets.join(_assign_families(sets, percent), "doc_id"))
    large_families = (
        members.groupBy("family")
        .agg(count("*").alias("members"), n_parts)
        .filter("parts > 1")
    )
    close_sets = _find_close_sets(
        lookup_join(members, large_families, "family"), percent
    ).withColumn("close", lit(True))
    members = lookup_join(members, close_sets, "doc_id", "left").fillna(False, "close")

    group_keys = ["family", "close"]
    block = struct(*group_keys, pmod(xxhash64("doc_id"), "parts").alias("part"))
    with_part_counts = lookup_join(
        members, members.groupBy(group_keys).agg(n_parts), group_keys
    )
    return with_part_counts.select(*sets.columns, "prefix", block.alias("block"))


def find_candidate_block_pairs(blocked_sets: DataFrame) -> DataFrame:
    """Return the block pairs (`first`, `second`) to join: all self-pairs, plus pairs that share a prefix element.

    Blocks are joined to (family, close) groups first, to avoid generating pairs among a family's close blocks.
    """
    prefix_index = stage(
        blocked_sets.select("block", explode("prefix").alias("element")).distinct()
    )
    candidates = prefix_index.select(
        "element", "block.family", "block.close", col("block").alias("second")
    )
    return (
        prefix_index.toDF("first", "element")
        .join(candidates.drop("second").distinct(), "element")
        .filter("NOT (close AND first.close AND family = first.family)")
        .join(candidates, ["element", "family", "close"])
        .filter("first < second")
        .select("first", "second")
        .union(prefix_index.select("block", "block"))
        .distinct()
    )


def count_close_block_links(blocked_sets: DataFrame) -> DataFrame:
    """Return each close set's `doc_id`, `n_links` to its family's other close blocks, and minimum close id (`root`)."""
    close_sets = blocked_sets.filter("block.close").select(
        "doc_id", "copies", "block.family", "block.part"
    )
    blocks = close_sets.groupBy("family", "part").agg(
        F.sum("copies").alias("here"), F.min("doc_id").alias("smallest")
    )
    totals = blocks.groupBy("family").agg(
        F.sum("here").alias("everywhere"), F.min("smallest").alias("root")
    )
    link_counts = (
        blocks.join(totals, "family")
        .withColumn("n_links", expr("everywhere - here"))
        .filter("n_links > 0")
    )
    return close_sets.join(link_counts, ["family", "part"]).select(
        "doc_id", "n_links", "root"
    )


def _prefix(percent: int) -> Column:
    """Return a set's prefix: the leading elements at which the remaining weight still meets the minimum overlap."""

    def extend_prefix(acc: Column, element: Column) -> Column:
        prefix_length = acc["taken"] + (
            100 * acc["left"] >= percent * col("size")
        ).cast("int")
        return struct(
            prefix_length.alias("taken"),
            (acc["left"] - element["weight"]).alias("left"),
        )

    initial = struct(lit(0), "shared").cast("struct<taken:int,left:long>")
    return F.slice(
        "elements.element", 1, aggregate("elements", initial, extend_prefix)["taken"]
    )


def _assign_families(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to a family based on its top (most frequent) prefix element.

    The family is the most frequent top element among all sets with that element in their prefix. This second hop
    picks up near-duplicates that happen to lack their cluster's top element.
    """
    prefixes = sets.select("doc_id", explode(_prefix(percent)).alias("element"))
    shared_prefixes = lookup_join(
        prefixes, prefixes.groupBy("element").count().filter("count > 1"), "element"
    )
    top_element = F.max(struct("count", "element")).alias("favourite")
    per_doc = stage(
        shared_prefixes.groupBy("doc_id").agg(
            top_element, collect_list("element").alias("prefix")
        )
    )
    candidates = per_doc.select("favourite", explode("prefix").alias("element"))
    families = candidates.groupBy("element").agg(
        F.max("favourite")["element"].alias("family")
    )
    return lookup_join(
        per_doc.select("doc_id", "prefix", "favourite.element"), families, "element"
    ).drop("element")


def _find_close_sets(members: DataFrame, percent: int) -> DataFrame:
    """Return the `doc_id` of each set that is close to its family's core.

    The overlap of two sets is at least the sum of their overlaps with the core, minus the core's weight. A set is
    close if it contributes its half of the bound needed to meet the threshold.
    """
    member_elements = members.select(
        "doc_id", "size", "family", "members", inline("elements")
    )
    # A core has at most twice as many elements as its family's average set, so the window partitions are small.
    core = (
        member_elements.groupBy("family", "members", "element", "weight")
        .count()
        .filter("2 * count > members")
        .select(
            "family",
            "element",
            F.sum("weight").over(Window.partitionBy("family")).alias("core"),
        )
    )
    return (
        lookup_join(member_elements, core, ["family", "element"])
        .groupBy("doc_id", "size", "core")
        .agg(F.sum("weight").alias("held"))
        .filter(
            (100 + percent) * (2 * col("held") - col("core"))
            >= 2 * percent * col("size")
        )
        .select("doc_id")
    )
