"""Read corpus tables and draw samples of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fareline.session import configure
from fareline.sources import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SAMPLE_HASH_BUCKETS = 1 << 48


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `benchmark` or `conversations` from a data folder."""
    return configure(spark).read.parquet(
        files.escape_glob(files.join(data_dir, f"{name}.parquet"))
    )


def is_sampled(fraction: Column | float, *columns: str) -> Column:
    """Return a predicate matching about `fraction` of rows. It hashes only `columns`, so retries are deterministic."""
    return (
        pmod(xxhash64(lit("sample"), *columns), lit(SAMPLE_HASH_BUCKETS))
        / SAMPLE_HASH_BUCKETS
        < fraction
    )


def sample_texts(docs_df: DataFrame, size: int, text_column: str = "text") -> DataFrame:
    """Sample about `size` distinct texts (all, if fewer) into a `text` column. Duplicates are sampled as one text."""
    texts_df = docs_df.select(col(text_column).cast("string").alias("text"))
    return texts_df.filter(
        is_sampled(size / max(texts_df.count(), 1), "text") & col("text").isNotNull()
    ).distinct()
