"""Jobs that run each corpus operator on a full table in a data directory and return one summary row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from fareline.llm import (
    chats,
    decontamination,
    encoding,
    languages,
    licences,
    personal_data,
    quality,
    secret_scan,
)
from fareline.llm.bpe import Tokenizer
from fareline.llm.corpus import read_table
from fareline.llm.jaccard_join import find_similarity_components
from fareline.llm.token_counts import count_tokens_with_edits

# The notices whose occurrences are counted in the licence report.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(items: Column) -> Column:
    return size(items).cast("long")


def _count_spans_of_kind(spans: Column, kind: str) -> Column:
    return _array_size(F.filter(spans, lambda span: span["kind"] == kind)).alias(
        f"n_{kind}"
    )


def _format_spans(spans: Column) -> Column:
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
    )


def held_out() -> Column:
    """Return a predicate for the test split: the third of the documents excluded from language model training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the prose quality rules. `base_failed` flags documents that are too short or too repetitive."""
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality.evaluate_quality(_read_texts(spark, data_dir), report=signals)
    base_failed = quality.TOO_SHORT.rejects(
        evaluated
    ) | quality.REPEATED_PASSAGES.rejects(evaluated)
    return evaluated.select(
        "doc_id", *signals, base_failed.alias("base_failed"), "kept"
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document and report the positions of `BASE_NOTICES` matches."""
    base_spans = F.filter(
        "licence_spans", lambda span: span["notice"].isin(*BASE_NOTICES)
    )
    return licences.scan_licences(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(base_spans).alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        concat_ws(",", sort_array(array_distinct(base_spans["label"]))).alias(
            "base_labels"
        ),
        concat_ws(",", "licences").alias("labels"),
        col("licence_score").alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The counts and digest cover only unobfuscated spans."""
    plain_spans = F.filter("personal_data", lambda span: span["plain"])
    return personal_data.find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(_count_spans_of_kind(plain_spans, kind) for kind in personal_data.PII_KINDS),
        sha2(_format_spans(plain_spans), 256).alias("base_sha256"),
        _format_spans(col("personal_data")).alias("spans"),
    )


def redacted_token_counts(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Count each document's tokens before and after PII redaction."""
    edit_fns = [
        lambda text: personal_data.build_redaction_edits(
            personal_data.find_pii_spans(text)
        )
    ]
    return count_tokens_with_edits(
        _read_texts(spark, data_dir), Tokenizer.from_file(ranks_file), edit_fns
    ).select(
        "doc_id",
        col("n_tokens_before").alias("n_tokens"),
        "n_edits",
        col("n_tokens").alias("n_tokens_after_edits"),
        "reencoded_chars",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return find_similarity_components(_read_texts(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identification model on two thirds of the documents and run it on all of them."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out().alias("held_out")
    )
    model = languages.train_model(docs.filter(~col("held_out")))
    language_labels = concat_ws(",", "languages.lang").alias("languages")
    return languages.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", language_labels, "familiarity"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark passages and list the matching benchmark items."""
    item_ids = sort_array(array_distinct("leaks.item_id"))
    return decontamination.find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        _array_size(item_ids).alias("n_items"),
        concat_ws(",", item_ids).alias("item_ids"),
        array_min("leaks.edits").alias("fewest_edits"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document. The counts and digest cover only known secret formats."""
    docs = _read_texts(spark, data_dir)
    model = secret_scan.train_model(secret_scan.generate_training_samples(docs))
    known_format_spans = F.filter(
        "secrets", lambda span: span["kind"].isin(*secret_scan.KNOWN_FORMATS)
    )
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            _count_spans_of_kind(known_format_spans, kind)
            for kind in secret_scan.KNOWN_FORMATS
        ),
        sha2(_format_spans(known_format_spans), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def chat_packs(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Pack all conversations into training sequences, deduplicating shared prefix turns."""
    return chats.pack_conversations(
        read_table(spark, data_dir, "conversations"), Tokenizer.from_file(ranks_file)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    return encoding.encode_and_decode(
        _read_texts(spark, data_dir), Tokenizer.from_file(ranks_file)
    ).select(
        "doc_id",
        _array_size(col("ids")).alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
