"""Audits of exports before they are loaded.

The CSV audits take one row per record: `file_path`, `record_no` (0 is the header) and `record_text`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    create_map,
    element_at,
    explode,
    expr,
    floor,
    isnull,
    lit,
    regexp_extract,
    size,
    to_date,
    transform,
    when,
)

from fareline.functions import csv_text
from fareline.functions.cleaning import bare_amount, is_missing, parse_decimal, strip
from fareline.functions.money import zero_if_null
from fareline.functions.times import parse_time, seconds_between
from fareline.ingest.feeds import clean_feed
from fareline.operators.ranking import compute_exact_percentiles
from fareline.operators.unions import union_all
from fareline.sources.layouts import LAYOUTS, MAPPING, ORDERS
from fareline.workspace import stage


def audit_headers(records: DataFrame) -> DataFrame:
    """Classify each header name of each file in the drop folders as 'ok', 'padded', 'missing' or 'extra'."""
    headers_by_folder = create_map(
        *(
            lit(item)
            for layout in LAYOUTS.values()
            for item in (layout.folder, layout.headers)
        )
    )
    folder = regexp_extract("file_path", r"\A([^/]+)/[^/]*\.csv\z", 1)
    headers = (
        records.filter("record_no = 0")
        .select(
            "file_path",
            headers_by_folder[folder].alias("declared"),
            csv_text.parse_header_fields(col("record_text")).alias("written"),
        )
        .filter("declared IS NOT NULL")
        .withColumn("present", transform("written", strip))
        .withColumn("header", explode(array_union("declared", "present")))
        .withColumn(
            "file_position", expr("int(nullif(array_position(present, header), 0))")
        )
        .withColumn(
            "declared_position",
            expr("int(nullif(array_position(declared, header), 0))"),
        )
    )
    finding = (
        when(isnull("file_position"), "missing")
        .when(isnull("declared_position"), "extra")
        .when(element_at("written", col("file_position")) != col("header"), "padded")
        .otherwise("ok")
    )
    return headers.select(
        "file_path",
        "header",
        finding.alias("finding"),
        "file_position",
        "declared_position",
    )


def find_ragged_records(records: DataFrame) -> DataFrame:
    """Return the CSV records whose field count differs from that of their file's header."""
    record_text = csv_text.strip_carriage_return(col("record_text"))
    records = records.filter(col("file_path").endswith(".csv"))
    # Staging gives Spark size statistics for the headers, so it can broadcast them and avoid shuffling the records.
    header_field_counts = stage(
        records.filter("record_no = 0").select(
            "file_path",
            size(csv_text.parse_header_fields(col("record_text"))).alias(
                "expected_fields"
            ),
        )
    )
    return (
        records.filter((col("record_no") > 0) & (record_text != ""))
        .withColumn("found_fields", size(csv_text.split_fields(record_text)))
        .join(header_field_counts, "file_path")
        .filter("found_fields != expected_fields")
        .withColumn(
            "problem", expr("if(found_fields < expected_fields, 'short', 'surplus')")
        )
        .select(
            "file_path",
            "record_no",
            "expected_fields",
            "found_fields",
            "problem",
            "record_text",
        )
    )


def audit_amount_parsing(order_feed: DataFrame, mapping_feed: DataFrame) -> DataFrame:
    """Count the values per amount column that are 'missing', 'plain', 'repaired' or 'lost' (coerced to 0)."""
    raw_amounts = union_all(
        feed.unpivot([], layout.amounts, "column_name", "value")
        for feed, layout in ((order_feed, ORDERS), (mapping_feed, MAPPING))
    )
    value = col("value")
    outcome = (
        when(is_missing(value), "missing")
        .when(isnull("amount"), "lost")
        .when(col("bare") != value, "repaired")
        .otherwise("plain")
    )
    return (
        raw_amounts.withColumn("bare", bare_amount(value))
        .withColumn("amount", parse_decimal(col("bare")))
        .groupBy("column_name", outcome.alias("outcome"))
        .agg(
            count("*").alias("n_values"),
            zero_if_null(F.sum("amount")).alias("amount_total"),
        )
        .withColumn(
            "share", expr("n_values / sum(n_values) OVER (PARTITION BY column_name)")
        )
    )


def compute_export_delays(order_feed: DataFrame) -> DataFrame:
    """Summarise the delay from order creation to export, in whole minutes, per export date.

    The maximum delay is the lookback a backfill needs. Records with unparseable create times are excluded.
    """
    minutes = floor(seconds_between(parse_time(col("create_time")), "exported_at") / 60)
    delays = clean_feed(order_feed, ORDERS).withColumns(
        {"export_date": to_date("exported_at"), "minutes": minutes}
    )
    percentiles = {
        "p50_minutes": 50,
        "p90_minutes": 90,
        "p99_minutes": 99,
        "max_minutes": 100,
    }
    summary = compute_exact_percentiles(delays, ["export_date"], "minutes", percentiles)
    return summary.withColumnsRenamed({"n_values": "records", "mean": "mean_minutes"})
