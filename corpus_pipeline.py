"""Corpus preprocessing: language filtering, near-deduplication, decontamination, PII redaction and tokenisation.

Each stage consumes the output of the previous one. Columns outside the `documents` schema are ignored, texts are
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, size, when

from fareline.llm.bpe import Tokenizer
from fareline.llm.columns import empty_if_null
from fareline.llm.corpus import DOCUMENT_COLUMNS, read_table
from fareline.llm.decontamination import find_leaks
from fareline.llm.encoding import encode_and_decode
from fareline.llm.jaccard_join import drop_near_duplicates
from fareline.llm.jobs import held_out
from fareline.llm.languages import identify_languages, train_model
from fareline.llm.personal_data import redact_personal_data
from fareline.workspace import stage

MIN_PRIMARY_LANGUAGE_SHARE = 0.4
MIN_TRIGRAM_COVERAGE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, is in an unknown language, or has no primary language.

    The model is trained on the documents' own labels; a null `lang` only excludes a row from training.
    Without usable training data, every text containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    scored = identify_languages(docs, train_model(docs.filter(~held_out())))
    meets_thresholds = (col("score") >= MIN_PRIMARY_LANGUAGE_SHARE) & (
        col("familiarity") >= MIN_TRIGRAM_COVERAGE
    )
    return scored.filter(meets_thresholds | isnull("familiarity")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's smallest `doc_id`. Rows without words or an id are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the `benchmark` table. Null and empty texts are kept."""
    flagged = find_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. Rows with no PII or null text are unchanged."""
    redacted = redact_personal_data(docs.select(*DOCUMENT_COLUMNS))
    n_chars = when(col("n_redacted") > 0, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token `ids`, the token count and a `lossless` round-trip flag. Null text is treated as empty."""
    return encode_and_decode(
        docs.select(*DOCUMENT_COLUMNS), Tokenizer.from_file()
    ).select(
        *DOCUMENT_COLUMNS,
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        col("decoded")
        .eqNullSafe(empty_if_null("text").cast("binary"))
        .alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
