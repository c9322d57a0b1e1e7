"""Small test corpora. All texts, addresses, numbers and keys in these tests are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from pyspark.sql import DataFrame, Row, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "😀 ﬁ İstanbul x y\0z",
    "same words",
    "same words",
    "word " * 3000,
]

thorough_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def make_documents_table(
    texts: Iterable[str | None], lang: str | None = "en"
) -> pa.Table:
    rows = [
        (doc_id, text, lang, "test", None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "en"
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(make_documents_table(texts, lang)).coalesce(2)


def write_corpus(
    folder, docs: pa.Table, benchmark_items: Iterable[str | None] = ()
) -> str:
    """Write the documents and benchmark items to `folder` as Parquet and return its path."""
    pq.write_table(docs, folder / "documents.parquet")
    rows = [
        {"item_id": item_id, "text": text}
        for item_id, text in enumerate(benchmark_items)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, BENCHMARK_SCHEMA), folder / "benchmark.parquet"
    )
    return str(folder)


def read_texts(data_dir: str, table: str = "documents") -> list[str]:
    return pq.read_table(f"{data_dir}/{table}.parquet")["text"].to_pylist()


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[0])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
