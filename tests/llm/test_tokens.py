"""Test encoding, decoding and token counting against tiktoken with the same vocabulary."""

import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from fareline.llm import jobs
from fareline.llm.bpe import Tokenizer
from fareline.llm.bpe_batches import BatchEncoder
from fareline.llm.edits import EDITS_SCHEMA, Edit, normalise_edits, edited
from fareline.llm.encoding import append_text, decode, edit_text, encode_editable
from fareline.llm.personal_data import find_pii_spans, build_redaction_edits
from fareline.llm.pieces import (
    PRETOKENIZE_PATTERN,
    find_next_boundary,
    find_previous_boundary,
    pretokenize_batch,
)
from fareline.llm.token_counts import (
    SegmentTree,
    count_tokens,
    update_token_trees,
    recount_edited,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_documents_table,
    generate_text,
    read_texts,
    thorough_settings,
    write_corpus,
)

TEXT_FRAGMENTS = [
    *"  '''\n\t\x1c  slrevtd1²=.é漢😀\0",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
    "aaaa",
]
texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
edit_lists = st.lists(
    st.builds(
        dict, start=st.integers(-1, 90), end=st.integers(0, 60), replacement=texts
    ),
    max_size=4,
)


def random_text(rng: random.Random, max_fragments: int) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


@thorough_settings
@given(st.lists(texts | st.text(), max_size=6))
def test_batch_pretokenization_matches_regex(batch):
    pieces, offsets = pretokenize_batch(batch)
    actual = [
        [piece.decode() for piece in pieces[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [PRETOKENIZE_PATTERN.findall(text) for text in batch]


@thorough_settings
@given(texts, st.integers(0, 80))
def test_splitting_at_boundary_preserves_pretokenization(text, position):
    for boundary in (
        find_previous_boundary(text, position),
        find_next_boundary(text, position),
    ):
        assert PRETOKENIZE_PATTERN.findall(
            text[:boundary]
        ) + PRETOKENIZE_PATTERN.findall(text[boundary:]) == PRETOKENIZE_PATTERN.findall(
            text
        )


@thorough_settings
@given(texts)
def test_single_text_encoding_matches_tiktoken(tokenizer, expected_ids, text):
    assert tokenizer.encode(text) == expected_ids(text)


def test_batch_encoding_matches_tiktoken(encoder, expected_ids):
    rng = random.Random(1)
    batch = [random_text(rng, 60) for _ in range(1500)] + [
        char * size for char in "=a -" for size in range(140)
    ]
    assert encoder.encode(batch).to_pylist() == list(map(expected_ids, batch))


@pytest.mark.parametrize("seed", range(5))
def test_last_token_of_each_prefix_matches_tiktoken_with_merge_ties(seed):
    rng = random.Random(seed)
    ranks = {bytes([byte]): byte for byte in range(256)}
    while len(ranks) < 280:
        reference = tiktoken.Encoding(
            "ties", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        token_pair = reference.encode_ordinary("".join(rng.choices("ab", k=20)))[:2]
        ranks.setdefault(reference.decode_bytes(token_pair), len(ranks))
    reference = tiktoken.Encoding(
        "ties", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = Tokenizer(ranks)
    words = ["".join(rng.choices("aab", k=30)) for _ in range(100)]
    for word in words:
        assert tokenizer.last_tokens(word.encode()) == [
            reference.encode_ordinary(word[:end])[-1] for end in range(1, 31)
        ]
    assert BatchEncoder(tokenizer).encode(words).to_pylist() == list(
        map(reference.encode_ordinary, words)
    )


def test_rejects_invalid_bpe_vocabularies():
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer({b"a": 0})
    with pytest.raises(ValueError, match="lower rank"):
        Tokenizer({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def test_normalise_edits_handles_invalid_and_overlapping_edits():
    raw_edits = [
        (8, 99, None),
        (-5, 1, "<"),
        (2, 5, "x"),
        (3, 4, "inside"),
        (None, 2, "no"),
        (6, 0, "1"),
        (6, 6, "2"),
    ]
    edits = normalise_edits([None, *(Edit(*edit)._asdict() for edit in raw_edits)], 10)
    assert edited("0123456789", edits) == "<1x51267"


@thorough_settings
@given(texts, st.lists(edit_lists, max_size=4), st.integers(1, 9))
def test_segment_tree_counts_stay_correct_across_edits(
    encoder, expected_ids, initial_text, edit_batches, leaf_chars
):
    tree, text = SegmentTree.over([]), ""
    for raw_edits in [[Edit(0, 0, initial_text)._asdict()], *edit_batches]:
        edits = normalise_edits(raw_edits, len(text))
        update_token_trees([(tree, text, edits)], encoder, leaf_chars)
        text = edited(text, edits)
        assert (tree.chars[1], tree.tokens[1]) == (len(text), len(expected_ids(text)))


def test_incremental_counts_and_ids_match_full_encoding(spark, tokenizer, expected_ids):
    rng = random.Random(2)
    starts_by_doc = [
        [rng.randint(0, 50) for _ in range(rng.randint(0, 4))] for _ in range(400)
    ]
    rows = [(None, None), (None, [(0, 0, "new")]), ("gone", [(0, 4, None)])] + [
        (
            random_text(rng, 40),
            [
                (start, start + rng.randint(0, 5), random_text(rng, 3))
                for start in starts
            ],
        )
        for starts in starts_by_doc
    ]
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    docs = spark.createDataFrame(
        indexed_rows, f"id int, text string, edits {EDITS_SCHEMA}"
    )
    recounted = collect_sorted_by_id(
        recount_edited(count_tokens(docs.coalesce(1), tokenizer, 4), tokenizer, 4)
    )
    reencoded = collect_sorted_by_id(
        edit_text(encode_editable(docs.coalesce(1), tokenizer), tokenizer)
    )
    for (text, raw_edits), count_row, encoded_row in zip(
        rows, recounted, reencoded, strict=True
    ):
        new_text = edited(
            text or "",
            normalise_edits(
                [Edit(*edit)._asdict() for edit in raw_edits or ()], len(text or "")
            ),
        )
        assert count_row.text == encoded_row.text == new_text
        assert encoded_row.ids == expected_ids(new_text) and count_row.n_tokens == len(
            encoded_row.ids
        )


def test_reencodes_only_text_around_an_edit(spark, tokenizer, expected_ids):
    text = generate_text(1, 2000) + " unbelie"
    docs = documents(spark, [text])
    editable_df = encode_editable(docs, tokenizer).withColumn("more", lit("vable"))
    appended = append_text(editable_df, tokenizer, "more").first()
    assert (
        appended.ids == expected_ids(text + "vable") and appended.recomputed_bytes == 5
    )

    counts_df = count_tokens(docs, tokenizer).withColumn(
        "edits", expr("array((5000, 5003, 'x'))").cast(EDITS_SCHEMA)
    )
    recounted = recount_edited(counts_df, tokenizer).first()
    assert (
        recounted.n_tokens == len(expected_ids(recounted.text))
        and 0 < recounted.reencoded_chars < 600
    )


def test_unknown_ids_decode_to_null(spark, tokenizer):
    ids_df = spark.createDataFrame(
        list(enumerate([[64, 65], None, [64, None], [-1], [10**6]])),
        "id int, ids array<int>",
    )
    assert [
        row.decoded
        for row in collect_sorted_by_id(decode(ids_df.coalesce(1), tokenizer))
    ] == [b"ab", b"", None, None, None]


def test_jobs_match_tiktoken(spark, small_dir, tmp_path, expected_ids):
    corpus = [*EDGE_CASE_TEXTS, *read_texts(small_dir)]
    data_dir = write_corpus(tmp_path, make_documents_table(corpus))
    round_trip_rows = collect_sorted_by_id(jobs.token_round_trip(spark, data_dir))
    count_rows = collect_sorted_by_id(jobs.redacted_token_counts(spark, data_dir))
    for text, round_trip_row, count_row in zip(
        [text or "" for text in corpus], round_trip_rows, count_rows, strict=True
    ):
        ids = expected_ids(text)
        assert round_trip_row.n_tokens == count_row.n_tokens == len(ids)
        assert (
            round_trip_row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            round_trip_row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        )
        assert count_row.n_tokens_after_edits == len(
            expected_ids(edited(text, build_redaction_edits(find_pii_spans(text))))
        )
    assert any(count_row.n_edits for count_row in count_rows)
