"""An exact self-join of documents on the Jaccard similarity of their word shingles, using prefix trees.

1. `shingles` converts each document to a short list of weighted elements, sorted by ascending global frequency.
2. Documents with the same size and elements, such as exact duplicates, are deduplicated to one representative.
3. `set_blocks` assigns each set to one block of bounded size and generates the candidate block pairs.
4. `set_trie` joins those pairs. Each task emits only link counts and a spanning forest, whose connected components
   are the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    first,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from fareline.llm.columns import empty_if_null
from fareline.llm.set_blocks import (
    find_candidate_block_pairs,
    count_close_block_links,
    assign_blocks,
)
from fareline.llm.set_trie import (
    summarise_links,
    unpack_blocks,
    meets_jaccard_threshold,
)
from fareline.llm.shingles import count_distinct_shingles, find_shared_elements
from fareline.llm.workers import map_batches
from fareline.operators.components import connected_components
from fareline.workspace import stage

# Broadcast up to this many duplicate ids (about 100 MB) to avoid shuffling the texts.
MAX_BROADCAST_IDS = 2_000_000


def find_similarity_components(
    docs: DataFrame,
    percent: int = 75,
    shingle_size: int = 5,
    block_sets: int = 512,
    hot_documents: int = 100_000,
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `n_links`.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Two documents are linked if the Jaccard
    similarity of their `shingle_size`-word shingles is at least `percent` / 100. `component_id` is the smallest id in
    the connected component, and `n_links` counts the other documents that are linked directly. `block_sets` and
    `hot_documents` (see `find_shared_elements`) limit the work per task and never change the result.

    A text with fewer than `shingle_size` words is a single shingle. A null text or one without words has no shingles
    and no links. Texts are never truncated. Rows with a null `doc_id` are dropped, and duplicate ids are deduplicated
    by keeping the lexicographically greatest text. Empty input returns no rows. Other columns are ignored.
    """
    if not 0 < percent <= 100 or min(shingle_size, block_sets, hot_documents - 1) < 1:
        raise ValueError(
            "percent must lie in 1 to 100, width and block_sets be positive, and hot_documents above 1"
        )
    docs = _deduplicate_by_doc_id(
        docs.select(
            col("doc_id").cast("long"), empty_if_null(text_column).alias("text")
        )
    )
    sizes = stage(count_distinct_shingles(docs, shingle_size))
    elements = find_shared_elements(
        docs, shingle_size, sizes.agg(F.sum("size")).first()[0] or 0, hot_documents
    )
    candidate_sets = stage(_build_candidate_sets(elements, sizes, percent))
    distinct_sets = stage(
        candidate_sets.groupBy("shape").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("size", "shared", "elements")),
        )
    )
    blocked_sets = stage(
        assign_blocks(distinct_sets.drop("shape"), percent, block_sets)
    )
    summaries = stage(
        _join_blocks(blocked_sets, percent).unionByName(
            count_close_block_links(blocked_sets)
        )
    )

    duplicate_links = when(
        meets_jaccard_threshold(col("shared"), col("size"), col("size"), percent),
        col("copies") - 1,
    )
    linked_sets = (
        distinct_sets.join(_assign_components(summaries), "doc_id", "left")
        .select(
            "shape",
            coalesce("component_id", "doc_id").alias("component_id"),
            (zeroifnull("n_links") + duplicate_links.otherwise(0)).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    return sizes.join(
        candidate_sets.select("doc_id", "shape").join(linked_sets, "shape"),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_size: int = 5, text_column: str = "text"
) -> DataFrame:
    """Keep the rows with the smallest `doc_id` in each component and rows with a null id, preserving all columns."""
    components = find_similarity_components(
        docs, percent, shingle_size, text_column=text_column
    )
    duplicate_ids = stage(components.filter("doc_id != component_id").select("doc_id"))
    if duplicate_ids.count() <= MAX_BROADCAST_IDS:
        duplicate_ids = broadcast(duplicate_ids)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`. Texts are shuffled only if there are duplicate ids."""
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    return stage(docs.groupBy("doc_id").agg(F.max("text").alias("text")))


def _build_candidate_sets(
    elements: DataFrame, sizes: DataFrame, percent: int
) -> DataFrame:
    """Collect the sorted elements of each document that has enough shared shingles to reach the threshold.

    `shape` is a hash of the size and elements, used as the deduplication key.
    """
    sorted_elements = sort_array(collect_list(struct("frequency", "element", "weight")))
    return (
        elements.groupBy("doc_id")
        .agg(sorted_elements.alias("elements"), F.sum("weight").alias("shared"))
        .join(sizes, "doc_id")
        .filter(100 * col("shared") >= percent * col("size"))
        .withColumn(
            "shape", unhex(sha2(struct("size", "elements.element").cast("string"), 256))
        )
    )


def _join_blocks(blocked_sets: DataFrame, percent: int) -> DataFrame:
    """Run `summarise_links` on every candidate block pair."""
    sorted_sets = sort_array(
        collect_list(struct("doc_id", "size", "copies", "elements"))
    )
    pairs = find_candidate_block_pairs(blocked_sets)
    blocks = stage(blocked_sets.groupBy("block").agg(sorted_sets.alias("sets")))
    tasks = pairs.join(blocks.toDF("first", "stored"), "first").join(
        blocks.toDF("second", "probing"), "second"
    )

    def summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
        for batch in batches:
            block_pairs = zip(batch["stored"], batch["probing"])
            summaries = [
                summarise_links(*unpack_blocks(build.values, probe.values), percent)
                for build, probe in block_pairs
            ]
            yield map(np.concatenate, zip(*summaries))

    return map_batches(
        tasks.select("stored", "probing"),
        summarise_batches,
        "doc_id long, n_links long, root long",
    )


def _assign_components(summaries: DataFrame) -> DataFrame:
    """Return `component_id` and `n_links` for each set that is linked to another."""
    labels = connected_components(
        summaries.select(col("doc_id").alias("a"), col("root").alias("b")).distinct()
    )
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    link_counts = summaries.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    return (
        labels.join(component_ids, "component")
        .selectExpr("node AS doc_id", "component_id")
        .join(link_counts, "doc_id")
    )
