"""Detect benchmark passages in documents, even if they were reformatted or slightly reworded."""

import math
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    nvl,
    pmod,
    sha2,
    size,
    unhex,
    xxhash64,
)

from fareline.llm.arrays import iter_text_blocks
from fareline.llm.columns import empty_if_null
from fareline.llm.qgram_filter import MatchTolerance, WindowIndex
from fareline.llm.workers import with_batch_results, with_row_results
from fareline.operators.joins import lookup_join
from fareline.operators.unions import union_all
from fareline.workspace import stage

LEAKS_SCHEMA = "array<struct<item_id:long,start:int,end:int,edits:int>>"
BLOCK_BYTES = 1 << 19

# An index over this many window characters uses about 150 MB.
MAX_INDEX_CHARS = 2_000_000

Leak = tuple[int | None, int, int, int]


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    max_index_chars: int = MAX_INDEX_CHARS,
    text_column: str = "text",
) -> DataFrame:
    """Add `leaks`, the passages of each text that match `benchmark_df` (`item_id`, `text`), and a `contaminated` flag.

    Matching ignores case, punctuation and whitespace; `tolerance` controls other differences. Each leak has the item
    id, its end-exclusive span in code points, and the minimum edit distance among its windows. A window shared by
    several items is attributed to the smallest id.

    The benchmark is sized and broadcast in shards of about `max_index_chars`. With one shard, documents are scanned
    once with no shuffle. Each additional shard rescans the texts and stages only its leaks, which are joined back.

    Null or empty texts have no leaks, and null or short items never match. Texts of any length are searched in full,
    and duplicate rows get the same result. Empty input produces no rows, and an empty benchmark flags no documents.
    Input columns with the same name as a result column are replaced.
    """
    items_df = benchmark_df.select(
        col("item_id").try_cast("long"), empty_if_null("text").alias("text")
    )
    split_df = with_row_results(
        items_df,
        lambda text: (tolerance.windows(text),),
        "windows array<string>",
        col("text"),
    )
    windows_df = split_df.select("item_id", explode("windows").alias("passage"))
    windows_df = stage(
        windows_df.groupBy("passage").agg(F.min("item_id").alias("item_id"))
    )
    n_shards = max(
        math.ceil(windows_df.count() * tolerance.window / max_index_chars), 1
    )

    first, *rest = (
        windows_df.filter(pmod(xxhash64("passage"), lit(n_shards)) == i)
        for i in range(n_shards)
    )
    partial_df = _add_sharded_leaks(
        docs_df.drop("leaks", "contaminated"), rest, tolerance, text_column
    )
    return _add_leaks(partial_df, first, tolerance, text_column).withColumn(
        "contaminated", size("leaks") > 0
    )


def _add_sharded_leaks(
    docs_df: DataFrame,
    shards: list[DataFrame],
    tolerance: MatchTolerance,
    text_column: str,
) -> DataFrame:
    """Add the `leaks` found in `shards`. Each shard runs as a separate job so a worker holds one index at a time."""
    empty_leaks = array().cast(LEAKS_SCHEMA)
    base_df = docs_df.withColumn("leaks", empty_leaks)
    if not shards:
        return base_df
    join_key = f"digest_{uuid.uuid4().hex}"
    digest = unhex(sha2(empty_if_null(text_column), 256))

    def search_shard(shard_df: DataFrame) -> DataFrame:
        matched_df = _add_leaks(base_df, shard_df, tolerance, text_column).filter(
            size("leaks") > 0
        )
        return stage(matched_df.select(digest.alias(join_key), "leaks").distinct())

    leaks_df = (
        union_all(map(search_shard, shards))
        .groupBy(join_key)
        .agg(flatten(collect_list("leaks")).alias("leaks"))
    )
    return (
        lookup_join(docs_df, leaks_df, digest == col(join_key), "left")
        .withColumn("leaks", nvl("leaks", empty_leaks))
        .drop(join_key)
    )


def _add_leaks(
    df: DataFrame, windows_df: DataFrame, tolerance: MatchTolerance, text_column: str
) -> DataFrame:
    shard = windows_df.toArrow().sort_by("passage")
    index = WindowIndex(shard["passage"].to_pylist(), tolerance)
    broadcast_index = df.sparkSession.sparkContext.broadcast(
        (index, shard["item_id"].to_pylist())
    )

    def search_batch(texts: pa.Array, existing_leaks: pa.Array) -> list[tuple]:
        index, item_ids = broadcast_index.value
        leaks = [
            [tuple(leak.values()) for leak in row_leaks]
            for row_leaks in existing_leaks.to_pylist()
        ]
        row_offset = 0
        for block in iter_text_blocks(texts, BLOCK_BYTES):
            for text_idx, window_idx, *span_and_edits in index.search(
                block.to_pylist()
            ):
                leaks[row_offset + text_idx].append(
                    (item_ids[window_idx], *span_and_edits)
                )
            row_offset += len(block)
        return [(_merged(row_leaks),) for row_leaks in leaks]

    return with_batch_results(
        df,
        search_batch,
        f"leaks {LEAKS_SCHEMA}",
        empty_if_null(text_column),
        col("leaks"),
    )


def _merged(leaks: Iterable[Leak]) -> list[Leak]:
    """Merge overlapping or adjacent spans of each item, keeping the minimum edit distance."""
    merged: list[Leak] = []
    for item_id, start, end, edits in sorted(
        leaks, key=lambda leak: (leak[0] is None, leak)
    ):
        if merged and merged[-1][0] == item_id and start <= merged[-1][2]:
            _, start, prev_end, prev_edits = merged.pop()
            end = max(end, prev_end)
            edits = min(edits, prev_edits)
        merged.append((item_id, start, end, edits))
    return merged
