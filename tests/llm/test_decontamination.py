import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fareline.llm import jobs, qgram_filter
from fareline.llm.decontamination import find_leaks
from fareline.llm.qgram_filter import MatchTolerance, WindowIndex
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    generate_text,
    read_texts,
    thorough_settings,
)


def fewest_edits(window: str, text: str, anywhere: bool = True) -> int:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, window_char in enumerate(window, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (window_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def add_typos(text: str, num_edits: int, seed: int) -> str:
    """Apply `num_edits` random character deletions, substitutions or insertions to the text."""
    rng, chars = random.Random(seed), list(text)
    for i in sorted(rng.sample(range(len(text)), num_edits), reverse=True):
        chars[i] = rng.choice(["", "0", chars[i] + "0"])
    return "".join(chars)


@thorough_settings
@given(
    st.lists(st.text("ab", min_size=6, max_size=14), min_size=1, max_size=3),
    st.lists(st.text("abc", max_size=50), max_size=3),
    st.sampled_from([5, 1000]),
)
def test_qgram_filter_matches_full_alignment(windows, texts, hit_batch_size):
    tolerance = MatchTolerance(window=14, edit_percent=25, min_chars=6, q=2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(qgram_filter, "HITS_AT_ONCE", hit_batch_size)
        hits = list(WindowIndex(windows, tolerance).search(texts))
    for text, window, start, end, edits in hits:
        assert (
            fewest_edits(windows[window], texts[text][start:end], anywhere=False)
            <= edits
        )
    min_edits = {hit[:2]: hit.edits for hit in sorted(hits, key=lambda hit: -hit.edits)}
    assert min_edits == {
        (text_idx, window_idx): edits
        for text_idx, text in enumerate(texts)
        for window_idx, window in enumerate(windows)
        if (edits := fewest_edits(window, text)) <= tolerance.edit_budget(len(window))
    }


def test_finds_all_matches_within_default_edit_budget():
    window = generate_text(1, 30).replace(" ", "")[:100]
    texts = [
        f"{generate_text(seed, 20)} {add_typos(window, 10, seed)} {generate_text(-seed, 9)}"
        for seed in range(2, 202)
    ]
    assert {
        hit.text for hit in WindowIndex([window], MatchTolerance()).search(texts)
    } == set(range(200))


@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(window=60), MatchTolerance(edit_percent=0)],
)
def test_finds_verbatim_passage_at_any_item_offset(tolerance):
    item = generate_text(1, 80).replace(" ", "")
    passages = [
        item[start : start + tolerance.window]
        for start in range(len(item) + 1 - tolerance.window)
    ]
    texts = [
        *passages,
        *(
            f"{generate_text(2, 20)} {passage} {generate_text(3, 20)}"
            for passage in passages
        ),
    ]
    hits = WindowIndex(tolerance.windows(item), tolerance).search(texts)
    assert {hit.text for hit in hits} == set(range(len(texts)))


def test_sharding_preserves_edge_case_rows_and_columns(spark, as_if_large):
    items = [generate_text(seed, 30) for seed in range(4)]
    benchmark_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    docs_df = documents(
        spark, [None, "", generate_text(9, 30), " ".join(items), *[items[1]] * 40]
    )
    docs_df = docs_df.union(docs_df).select(
        "*", lit("clash").alias("LEAKS"), lit(8).alias("x"), lit(9).alias("x")
    )
    unsharded_rows = collect_sorted_by_id(find_leaks(docs_df, benchmark_df))
    assert (
        collect_sorted_by_id(find_leaks(docs_df, benchmark_df, max_index_chars=1_000))
        == unsharded_rows
    )
    assert sum(row.contaminated for row in unsharded_rows) == 2 * 41


@pytest.mark.parametrize("max_index_chars", [10_000, 500])
def test_locates_passages_regardless_of_shard_count(spark, max_index_chars):
    long_text = generate_text(1, 50)
    short_text = generate_text(2, 9)
    items = [
        (1, long_text),
        (2, short_text),
        (3, short_text),
        (4, "yes"),
        (5, None),
        (None, generate_text(3, 12)),
    ]
    texts = [
        f"😀 {generate_text(4, 30)}: {long_text}; {generate_text(5, 30)}. {short_text}",
        long_text.upper().replace(" ", ",\n  "),
        f"{generate_text(6, 30)} {long_text[90:250]}",
        add_typos(long_text, 20, seed=1),
        generate_text(3, 12),
        f"yes {long_text[:60]} {generate_text(7, 30)}",
        short_text[:25],
        short_text[25:],
    ]
    benchmark_df = spark.createDataFrame(items, "item_id int, text string").coalesce(1)
    rows = collect_sorted_by_id(
        find_leaks(
            documents(spark, texts), benchmark_df, max_index_chars=max_index_chars
        )
    )
    assert [{leak.item_id for leak in row.leaks} for row in rows] == [
        {1, 2},
        {1},
        {1},
        {1},
        {None},
    ] + [set()] * 3
    assert [row.contaminated for row in rows] == [True] * 5 + [False] * 3
    assert [
        (texts[0][leak.start : leak.end].strip(), leak.edits) for leak in rows[0].leaks
    ] == [(long_text, 0), (short_text, 0)]


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = read_texts(medium_dir, "benchmark")
    rows = collect_sorted_by_id(jobs.benchmark_leaks(spark, medium_dir))
    windows = [
        item[start : start + 30].lower()
        for item in items
        for start in range(0, len(item) - 30, 10)
    ]
    for text, row in zip(read_texts(medium_dir), rows, strict=True):
        if any(item in text for item in items):
            assert row.contaminated and row.fewest_edits == 0
        elif row.contaminated:
            assert any(window in text.lower() for window in windows)
    assert any(row.contaminated for row in rows)
