import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fareline.llm import jobs
from fareline.llm.languages import identify_languages, infer_mixtures, train_model
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    generate_text,
    write_corpus,
)

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "efghij", "cc": "ijklmñ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 400, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(3)
    ]
    ignored_rows = [(None, "aa"), ("abc", None), ("123", "digits"), ("abc", "und")]
    return train_model(
        spark.createDataFrame(rows + ignored_rows, "text string, lang string").coalesce(
            1
        )
    )


def test_recovers_language_mixture_proportions(spark, model):
    def make_mixed_text(**word_counts: int) -> str:
        return " ".join(
            generate_text(9, count, ALPHABETS[lang])
            for lang, count in word_counts.items()
        )

    texts = [
        make_mixed_text(aa=200),
        make_mixed_text(bb=140, cc=60).upper(),
        make_mixed_text(aa=40, bb=60, cc=100),
        "12 + 3 😀",
        "Совсем другой язык",
    ]
    *known_lang_rows, no_letters_row, unseen_lang_row = collect_sorted_by_id(
        identify_languages(documents(spark, texts), model)
    )
    assert model.languages == list(ALPHABETS)
    for row, proportions in zip(
        known_lang_rows,
        [{"aa": 1}, {"bb": 0.7, "cc": 0.3}, {"cc": 0.5, "bb": 0.3, "aa": 0.2}],
    ):
        assert dict(row.languages) == pytest.approx(proportions, abs=0.03)
        assert (row.lang_pred, row.score) == row.languages[0] and row.lang_pred == next(
            iter(proportions)
        )
        assert row.familiarity > 0.95
    assert (no_letters_row.lang_pred, no_letters_row.score) == ("und", 0)
    assert (unseen_lang_row.lang_pred, unseen_lang_row.familiarity < 0.2) == (
        "aa",
        True,
    )


def test_ignores_emoji_and_typographic_symbols(spark, model):
    text = generate_text(9, 30, ALPHABETS["cc"])
    noisy_text = f"«{text.replace(' ', ' — ')}» " + "😀 \u2764\ufe0f ━━━ " * 100
    plain_row, noisy_row = collect_sorted_by_id(
        identify_languages(documents(spark, [text, noisy_text]), model)
    )
    assert (noisy_row.languages, noisy_row.familiarity) == (
        plain_row.languages,
        plain_row.familiarity,
    )


def test_penalty_controls_whether_outlier_word_adds_language():
    likelihoods = np.array([[1.0] * 99 + [0.001], [0.01] * 99 + [1.0]], np.float32)
    assert infer_mixtures(
        likelihoods, np.array([100]), penalty=1.5
    ).ravel().tolist() == [1, 0]
    assert infer_mixtures(
        likelihoods, np.array([100]), penalty=0
    ).ravel() == pytest.approx([0.99, 0.01], abs=0.002)


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, ["some words", "1"], lang=None)
    rows = collect_sorted_by_id(identify_languages(docs_df, train_model(docs_df)))
    assert [(row.lang_pred, row.familiarity) for row in rows] == [
        ("und", None),
        ("und", 0),
    ]


def test_held_out_accuracy_is_high_without_label_leakage(spark, medium_dir, tmp_path):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id")
    true_labels = docs["lang"].to_pylist()
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in docs["doc_id"].to_pylist()
    ]
    corrupted_labels = pa.array(
        "wrong" if is_held_out else lang
        for lang, is_held_out in zip(true_labels, held_out)
    )
    rows = collect_sorted_by_id(
        jobs.language_predictions(
            spark, write_corpus(tmp_path, docs.set_column(2, "lang", corrupted_labels))
        )
    )
    assert [row.held_out for row in rows] == held_out
    assert {row.lang_pred for row in rows} <= {*true_labels, "und"} and all(
        0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(rows, true_labels)
                if row.held_out
            ]
        )
        > 0.95
    )
