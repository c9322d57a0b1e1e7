"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, TACL 2014).

Each word is assumed to come from one language, with a likelihood given by its byte trigrams. Expectation-maximisation
estimates each language's mixture weight in a document. Languages are then selected greedily by descending weight,
as long as each improves the log-likelihood by more than a penalty that grows with the document's length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from fareline.llm.arrays import concatenate_ranges, lengths_to_offsets, iter_text_blocks
from fareline.llm.columns import empty_if_null
from fareline.llm.corpus import is_sampled
from fareline.llm.workers import map_batches, with_batch_results

UNDETERMINED = "und"
RESULT_SCHEMA = "lang_pred string, score double, familiarity double, languages array<struct<lang:string,share:double>>"

# The model is broadcast. It uses four bytes per language and hash bucket, so 128 MB at most.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

# Longer words, such as in scripts without spaces, are split into chunks of this size.
WORD_BYTES = 24
# Floor the likelihood so that a single word, such as a name or loanword, cannot rule out a language.
MIN_RELATIVE_LIKELIHOOD = 1e-4
POOLED_WEIGHT = 0.01
EM_STEPS = 6
BLOCK_BYTES = 1 << 18

# Non-ASCII symbols are rare enough to replace by regex; ASCII non-letters become spaces via a byte lookup table.
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\p{L}\p{M}]\p{M}*"
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


class LanguageModel(NamedTuple):
    """Per-language log-likelihoods of each trigram bucket, and a mask of the buckets seen in training."""

    languages: list[str]
    log_likelihoods: np.ndarray
    seen: np.ndarray


class _Trigrams(NamedTuple):
    buckets: np.ndarray
    word_starts: np.ndarray
    text_starts: np.ndarray


def _extract_trigrams(texts: pa.Array) -> _Trigrams:
    """Return the hash bucket of the trigram centred on each letter byte, with word and text offsets into that array."""
    lowered = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL_PATTERN, " ")
    )
    cleaned = [
        text.translate(_LETTER_BYTES) for text in lowered.cast(pa.binary()).to_pylist()
    ]
    stream = np.frombuffer(b" ".join([b"", *cleaned, b""]), np.uint8).astype(np.uint32)
    letter_offsets = np.flatnonzero(stream[1:-1] != ord(" "))
    trigrams = (stream[:-2] << 16 | stream[1:-1] << 8 | stream[2:])[letter_offsets]
    buckets = (trigrams * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)

    word_starts = np.flatnonzero(trigrams >> 16 == ord(" "))
    n_chunks = -(-np.diff(word_starts, append=len(letter_offsets)) // WORD_BYTES)
    word_starts = np.repeat(word_starts, n_chunks) + WORD_BYTES * concatenate_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    text_starts = np.searchsorted(
        letter_offsets, lengths_to_offsets([len(text) + 1 for text in cleaned])
    )
    return _Trigrams(buckets.astype(np.intp), word_starts, text_starts)


def train_model(labelled: DataFrame, texts_per_language: int = 2_000) -> LanguageModel:
    """Train a model on `text` and `lang`, sampling about `texts_per_language` distinct texts per language.

    Rows with a null or the label `und` are ignored. Languages whose texts contain no letters are omitted.
    """
    labelled = labelled.select(
        empty_if_null("text").alias("text"), col("lang").cast("string")
    )
    labelled = labelled.filter(col("lang") != UNDETERMINED)
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")

    lang_index = (
        array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
    ).cast("int")
    sample_rates = lit(
        [texts_per_language / n_docs for n_docs in doc_counts.values()]
    ).cast("array<double>")
    sample = (
        labelled.select("text", lang_index.alias("number"))
        .filter(is_sampled(get(sample_rates, "number"), "text"))
        .distinct()
    )
    partial_counts = map_batches(
        sample, _count_trigrams, "number int, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("number", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    counts = np.zeros((len(doc_counts), 1 << BUCKET_BITS), np.float32)
    counts[totals["number"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    trained_indices = np.flatnonzero(counts.any(axis=1))
    lang_probs = counts[trained_indices] / counts[trained_indices].sum(
        axis=1, keepdims=True
    )
    pooled_probs = lang_probs.sum(axis=0) / max(len(trained_indices), 1)
    # Unseen trigrams score equally in all languages. Divide by 3 because every byte appears in three trigrams.
    log_likelihoods = (
        np.log((1 - POOLED_WEIGHT) * lang_probs + POOLED_WEIGHT * pooled_probs + 1e-9)
        / 3
    )
    return LanguageModel(
        [list(doc_counts)[i] for i in trained_indices],
        log_likelihoods,
        pooled_probs > 0,
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for lang_index in batch["number"].unique().to_pylist():
            counts = np.zeros(1 << BUCKET_BITS, np.int64)
            for texts in iter_text_blocks(
                batch["text"].filter(pc.equal(batch["number"], lang_index)), BLOCK_BYTES
            ):
                counts += np.bincount(
                    _extract_trigrams(texts).buckets, minlength=len(counts)
                )
            buckets = np.flatnonzero(counts)
            yield np.full(len(buckets), lang_index), buckets, counts[buckets]


def _fit_shares(
    likelihoods: np.ndarray, n_words: np.ndarray, weights: np.ndarray, steps: int
) -> tuple:
    """Run EM and return the updated mixture weights and each text's log-likelihood.

    `likelihoods` has shape (languages, words) and `weights` has shape (languages, texts).
    """
    starts = lengths_to_offsets(n_words)[:-1]
    weights = weights / weights.sum(axis=0)
    for _ in range(steps):
        joint = likelihoods * np.repeat(weights.astype(np.float32), n_words, axis=1)
        marginal = joint.sum(axis=0)
        weights = np.add.reduceat(joint / marginal, starts, axis=1) / n_words
    return weights, np.add.reduceat(np.log(marginal), starts, dtype=np.float64)


def infer_mixtures(
    likelihoods: np.ndarray, n_words: np.ndarray, penalty: float
) -> np.ndarray:
    """Return mixture weights of shape (languages, texts), with 0 for languages not selected for a text."""
    full_weights, _ = _fit_shares(
        likelihoods, n_words, np.ones((len(likelihoods), len(n_words))), EM_STEPS
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    best_weights, log_lik = _fit_shares(
        likelihoods, n_words, full_weights * (ranks == 0), steps=1
    )
    active_indices = np.arange(len(n_words))
    for n_languages in range(2, len(likelihoods) + 1):
        word_counts = n_words[active_indices]
        weights, new_log_lik = _fit_shares(
            likelihoods,
            word_counts,
            (full_weights * (ranks < n_languages))[:, active_indices],
            EM_STEPS // 2,
        )
        improved = new_log_lik - log_lik > penalty * np.log(word_counts + 1)
        if not improved.any():
            break
        active_indices = active_indices[improved]
        log_lik = new_log_lik[improved]
        likelihoods = likelihoods[:, np.repeat(improved, word_counts)]
        best_weights[:, active_indices] = weights[:, improved]
    return best_weights


def _identify_batch(
    model: LanguageModel, texts: pa.Array, penalty: float
) -> Iterator[tuple]:
    buckets, word_starts, text_starts = _extract_trigrams(texts)
    word_log_lik = np.stack(
        [
            np.add.reduceat(table.take(buckets), word_starts)
            for table in model.log_likelihoods
        ]
    )
    likelihoods = np.maximum(
        np.exp(word_log_lik - word_log_lik.max(axis=0)), MIN_RELATIVE_LIKELIHOOD
    )
    mixtures = infer_mixtures(
        likelihoods, np.diff(np.searchsorted(word_starts, text_starts)), penalty
    )
    coverages = np.add.reduceat(
        model.seen.take(buckets), text_starts[:-1], dtype=np.int64
    ) / np.diff(text_starts)
    for weights, coverage in zip(
        mixtures.T.round(4).tolist(), coverages.round(4).tolist()
    ):
        detected = sorted(
            (pair for pair in zip(model.languages, weights) if pair[1]),
            key=lambda pair: -pair[1],
        )
        yield *detected[0], coverage, detected


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 1.5,
    text_column: str = "text",
) -> DataFrame:
    """Add `languages` (labels and mixture weights), `lang_pred` (the top language) and `score` (its weight).

    Each additional language must improve the log-likelihood by `penalty` times the log of the word count. Ties are
    broken alphabetically by label. `familiarity` is the fraction of the text's trigrams seen in training, and is low
    for languages missing from the model. Only the text column is read, and there is no shuffle.

    A null text or one without letters gets `und` with score and familiarity 0. If the model has no languages, all
    other texts get the same result but with null familiarity. Texts are never truncated, and duplicate rows get the
    same result. Empty input returns no rows. Result columns overwrite input columns of the same name.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> list[tuple]:
        letter_mask = pc.match_substring_regex(texts, r"\p{L}")
        if not model_bc.value.languages:
            return [
                (UNDETERMINED, 0.0, None if has_letter else 0.0, [])
                for has_letter in letter_mask.to_pylist()
            ]
        blocks = iter_text_blocks(texts.filter(letter_mask), BLOCK_BYTES)
        results = (
            result
            for block in blocks
            for result in _identify_batch(model_bc.value, block, penalty)
        )
        return [
            next(results) if has_letter else (UNDETERMINED, 0.0, 0.0, [])
            for has_letter in letter_mask.to_pylist()
        ]

    return with_batch_results(
        docs, predict_batch, RESULT_SCHEMA, empty_if_null(text_column)
    )
