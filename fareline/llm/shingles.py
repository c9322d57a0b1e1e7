"""Extract word shingles from documents and compress them for a similarity join.

A shingle unique to one document cannot contribute to an intersection, so it is only counted. Shingles that occur in
exactly the same documents always match together, so they are merged into one *element* weighted by their count. This
reduces a duplicated passage to a single element while preserving exact intersection sizes. Shingles and elements are
identified by 64-bit hashes; a collision matters only between two documents that are being compared.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc

from fareline.llm.arrays import lengths_to_offsets
from fareline.llm.corpus import is_sampled
from fareline.llm.workers import map_batches

# Shingles are counted in hash buckets, each of which is sorted in a worker's memory.
BUCKET_SHINGLES = 1 << 20
MIN_BUCKETS = 256

# Hot shingles are broadcast, at 16 bytes each. The sample is sized so that one at the threshold
# appears about HOT_SAMPLE_OCCURRENCES times.
MAX_HOT_SHINGLES = 1_000_000
HOT_SAMPLE_OCCURRENCES = 16


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step to mix the bits of unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate(
            [[len(sorted_values) > 0], sorted_values[1:] != sorted_values[:-1]]
        )
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct `width`-word shingle hashes of each text. A shorter text's words form a single shingle."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)),
        np.uint64,
        len(vocabulary),
    )
    codes = encoded.indices.to_numpy()
    is_word = pc.binary_length(vocabulary).to_numpy()[codes] > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]

    # Zero-pad each text so that a short text still produces one full-width shingle.
    words = np.insert(hashes[codes[is_word]], np.repeat(offsets[1:], width), 0)
    shingles = np.zeros(max(len(words) - width, 0), np.uint64)
    for shift in range(width):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += words[shift : shift + len(shingles)]

    sets = []
    for text_index, (start, end) in enumerate(pairwise(offsets.tolist())):
        first = start + text_index * width
        sorted_shingles = np.sort(
            shingles[first : first + max(end - start - width + 1, end > start)].view(
                np.int64
            )
        )
        sets.append(sorted_shingles[_find_run_starts(sorted_shingles)])
    return sets


def count_distinct_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's `doc_id` and its number of distinct shingles as `size`."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (batch["doc_id"], list(map(len, build_shingle_sets(batch["text"], width))))
            for batch in batches
        )

    return map_batches(docs, count_shingles, "doc_id long, size long")


class _HotShingles:
    """Sampled frequency estimates for very common shingles. They affect load balancing and ordering, not results."""

    def __init__(self, docs: DataFrame, width: int, hot_documents: int) -> None:
        def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            return (
                [np.concatenate(build_shingle_sets(batch["text"], width))]
                for batch in batches
            )

        sample_fraction = min(HOT_SAMPLE_OCCURRENCES / hot_documents, 1.0)
        hot = (
            map_batches(
                docs.filter(is_sampled(sample_fraction, "doc_id")),
                extract_shingles,
                "shingle long",
            )
            .groupBy("shingle")
            .agg(ceil(count("*") / sample_fraction).alias("frequency"))
            .filter(col("frequency") >= hot_documents)
            .orderBy(desc("frequency"), "shingle")
            .limit(MAX_HOT_SHINGLES)
            .toArrow()
        )
        self._shingles = hot["shingle"].combine_chunks()
        self._frequencies = np.append(hot["frequency"].to_numpy(), 0)

    def frequencies(self, shingles: np.ndarray) -> np.ndarray:
        """Return the estimated document frequency of each shingle, or 0 if it is not hot."""
        return self._frequencies[
            pc.index_in(shingles, self._shingles).fill_null(-1).to_numpy()
        ]


def find_shared_elements(
    docs: DataFrame, width: int, total_shingles: int, hot_documents: int
) -> DataFrame:
    """Return each document's elements: `doc_id`, `frequency` (document count), `element`, `weight` (shingle count).

    All shingles are shuffled once, packed into arrays by bucket. To avoid skew, a shingle found in roughly
    `hot_documents` or more documents is partitioned by document instead and remains a separate element.
    """
    hot = docs.sparkSession.sparkContext.broadcast(
        _HotShingles(docs, width, hot_documents)
    )
    n_buckets = max(math.ceil(total_shingles / BUCKET_SHINGLES), MIN_BUCKETS)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sets = build_shingle_sets(batch["text"], width)
            shingles, doc_ids = np.concatenate(sets), np.repeat(
                batch["doc_id"].to_numpy(), list(map(len, sets))
            )
            keys = np.where(
                hot.value.frequencies(shingles) > 0, doc_ids, shingles
            ).view(np.uint64)
            buckets = (_splitmix64(keys) % np.uint64(n_buckets)).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            starts = _find_run_starts(buckets[order])
            packed = (
                pa.ListArray.from_arrays([*starts, len(order)], values[order])
                for values in (shingles, doc_ids)
            )
            yield buckets[order[starts]].astype(np.int64), *packed

    def find_elements(bucket: pa.Table) -> pa.Table:
        shingles, doc_ids = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("shingles", "holders")
        )
        order = np.argsort(shingles)
        shingles = shingles[order]
        doc_ids = doc_ids[order]
        starts = _find_run_starts(shingles)
        counts = np.diff(starts, append=len(order))
        estimates = hot.value.frequencies(shingles[starts])
        doc_set_hashes = np.add.reduceat(
            _splitmix64(doc_ids.view(np.uint64)), starts
        ).view(np.int64)
        frequencies = np.repeat(np.where(estimates > 0, estimates, counts), counts)
        elements = np.repeat(
            np.where(estimates > 0, shingles[starts], doc_set_hashes), counts
        )
        shared = pa.table(
            {"doc_id": doc_ids, "frequency": frequencies, "element": elements}
        ).filter(frequencies > 1)
        weights = shared.group_by(shared.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return weights.rename_columns({"count_all": "weight"})

    return (
        map_batches(
            docs,
            assign_buckets,
            "bucket long, shingles array<long>, holders array<long>",
        )
        .groupBy("bucket")
        .applyInArrow(
            find_elements, "doc_id long, frequency long, element long, weight long"
        )
        .groupBy("doc_id", "frequency", "element")
        .agg(F.sum("weight").alias("weight"))
    )
