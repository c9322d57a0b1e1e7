import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fareline.llm import jobs
from fareline.llm.jaccard_join import find_similarity_components
from fareline.llm.set_blocks import find_candidate_block_pairs, assign_blocks
from fareline.llm.set_trie import unpack_blocks, find_similar_sets
from fareline.llm.shingles import build_shingle_sets
from fareline.llm.statements import NEAR_DUPLICATE_COMPONENTS_SQL
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    thorough_settings,
)


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(
    texts: list[str | None], threshold_percent: int, width: int
) -> list[tuple]:
    sets = [get_shingles(text, width) for text in texts]
    labels, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((labels[a], labels[b]))
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return [
        (doc_id, len(sets[doc_id]), labels[doc_id], degrees[doc_id])
        for doc_id in range(len(texts))
    ]


def mutate_text(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = rng.choices(
            ["x", "y", str(rng.random())], k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str | None]:
    """Build exact duplicates, tight and loose near-duplicate clusters, a chain, a shared passage and pairs at the threshold."""
    rng = random.Random(1)
    chain_words = generate_text(3, 140).split()
    boundary_words = generate_text(5, 12).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 30)] * 20,
        generate_text(1, 30).upper().replace(" ", "\n\t"),
        *(mutate_text(generate_text(2, 70), rng, rng.randint(0, 4)) for _ in range(90)),
        *(
            mutate_text(generate_text(6, 200), rng, rng.randint(1, 3))
            for _ in range(60)
        ),
        *(" ".join(chain_words[start : start + 44]) for start in range(0, 90, 5)),
        *(
            f"{generate_text(4, 40)} {generate_text(100 + i, i % 12)}"
            for i in range(48)
        ),
        *(" ".join(boundary_words[:size]) for size in range(1, 13)),
        "É a",
        "é a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "width", "bounds"),
    [(75, 5, {"block_sets": 8, "hot_documents": 30}), (50, 3, {"block_sets": 40})],
)
def test_components_and_degrees_match_brute_force(
    spark, as_if_large, percent, width, bounds
):
    texts = make_near_duplicate_corpus()
    result_df = find_similarity_components(
        documents(spark, texts), percent, width, **bounds
    )
    assert collect_sorted_by_id(result_df) == brute_force_jaccard_join(
        texts, percent, width
    )


def test_tight_cluster_has_no_cross_block_candidates(spark):
    # Each set omits a different small subset of the same 60 elements.
    sets_df = spark.range(400).selectExpr(
        "id AS doc_id",
        "filter(sequence(0L, 59L), e -> e NOT IN (id % 60, id div 60)) AS held",
        "transform(held, e -> struct(1L AS frequency, e AS element, 1L AS weight)) AS elements",
        "60L AS size",
        "bigint(size(held)) AS shared",
    )
    pairs = find_candidate_block_pairs(
        assign_blocks(sets_df.coalesce(1), percent=75, block_sets=20)
    ).collect()
    assert len(pairs) == 20 and all(first == second for first, second in pairs)


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.near_duplicate_components(spark, small_dir),
        small_dir,
        NEAR_DUPLICATE_COMPONENTS_SQL,
    )


def test_handles_null_and_duplicate_ids_long_texts_and_extra_columns(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "a"),
        (None, "a b"),
        (3, None),
        (-4, long_text),
        (5, f"{long_text} end"),
    ]
    docs_df = (
        spark.createDataFrame(rows, "doc_id int, text string")
        .coalesce(1)
        .withColumn("size", lit("clash"))
    )
    expected = [
        (-4, 49_996, -4, 1),
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 0, 3, 0),
        (5, 49_997, -4, 1),
    ]
    assert collect_sorted_by_id(find_similarity_components(docs_df)) == expected


@thorough_settings
@given(
    st.lists(st.text("aAb é\t\v\x1c", max_size=30), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [set(values) for values in build_shingle_sets(pa.array(texts), width)]
    unhashed = [get_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


weighted_sets = st.lists(
    st.tuples(st.sets(st.integers(1, 7), min_size=1), st.integers(0, 3)),
    min_size=1,
    max_size=10,
)


@thorough_settings
@given(weighted_sets, weighted_sets, st.integers(1, 100))
def test_trie_pruning_keeps_all_similar_pairs(indexed_sets, probe_sets, percent):
    def make_block(sets: list[tuple]) -> pa.Array:
        return pa.array(
            {
                "doc_id": doc_id,
                "size": sum(elements) + num_unshared,
                "copies": 1,
                "elements": [
                    {"frequency": value, "element": -value, "weight": value}
                    for value in sorted(elements)
                ],
            }
            for doc_id, (elements, num_unshared) in enumerate(sets)
        )

    matches = find_similar_sets(
        *unpack_blocks(make_block(indexed_sets), make_block(probe_sets)), percent
    )
    assert {(a, b) for a, neighbours in matches for b in neighbours} == {
        (a, b)
        for a, (left, left_unshared) in enumerate(indexed_sets)
        for b, (right, right_unshared) in enumerate(probe_sets)
        if 100 * sum(left & right)
        >= percent * (sum(left | right) + left_unshared + right_unshared)
    }
