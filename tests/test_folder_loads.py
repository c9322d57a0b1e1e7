"""Tests for loading CSV files from disk. The data is synthetic, and much of it is deliberately malformed."""

import csv
import re
from collections.abc import Mapping, Sequence
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from fareline.functions.cleaning import MISSING_TOKENS, NULL_LITERALS
from fareline.ingest.conform import conform_to_layout
from fareline.ingest.folders import (
    MalformedExportError,
    deduplicate_by_order_id,
    load_exports,
    load_folder,
    build_load_report,
)
from fareline.plans.project import refresh_from_exports
from fareline.session import temporary_settings
from fareline.sources.csv_files import (
    list_csv_files,
    read_numbered_records,
    read_csv_files,
)
from fareline.sources.layouts import MAPPING, ORDERS, ExportLayout
from fareline.sources.tables import VersionedTable
from fareline.streaming.folder_loads import FolderIngestStream
from tests.awkward_tables import generate_edge_case_files
from tests.comparing import assert_rows, collect_tuples
from tests.rows import write_exports

SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture(scope="module")
def exports() -> dict[str, list[str]]:
    return generate_edge_case_files(Random(11), 300)


@pytest.fixture(scope="module")
def exports_dir(exports, tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("exports"), exports)


def read_with_stdlib_csv(
    folder: Path, layout: ExportLayout, across_files: bool = False
) -> list[tuple]:
    """Compute the expected rows of a folder load using the standard library's CSV reader."""
    rows, seen_keys = [], set()
    for path in sorted(path for path in folder.glob("*.csv") if path.is_file()):
        with path.open(encoding="utf-8-sig", newline="") as file:
            header, *records = filter(None, csv.reader(file))
        columns = [name.strip() for name in header]
        for record in records:
            fields = [
                "" if field in MISSING_TOKENS else field
                for field in record + [""] * (len(columns) - len(record))
            ]
            layout_fields = [
                fields[columns.index(name)] if name in columns else ""
                for name in layout.headers
            ]
            dedup_key = (
                (across_files or path, layout_fields[0])
                if "Order ID" in columns
                else (path, *fields)
            )
            if dedup_key not in seen_keys:
                seen_keys.add(dedup_key)
                rows.append(
                    tuple(
                        map(
                            clean_by_hand,
                            layout_fields,
                            (name in layout.amounts for name in layout.columns),
                        )
                    )
                )
    return rows


def clean_by_hand(field: str, is_amount: bool) -> str | Decimal:
    if not is_amount:
        text = field.strip().removesuffix(".0")
        return "" if text in NULL_LITERALS else text.strip()
    digits = field.strip().replace(",", "")
    if (
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", digits, re.ASCII)
        and abs(Decimal(digits)) < 10**29
    ):
        return Decimal(digits).quantize(
            Decimal("1e-9"), ROUND_HALF_UP, Context(prec=38)
        )
    return Decimal(0)


def load_orders(
    warehouse,
    folder: Path,
    files: Mapping[str, Sequence[str]],
    across_files: bool = False,
) -> list[tuple]:
    table = warehouse.table("orders")
    load_folder(write_exports(folder, files), ORDERS.table, table, across_files)
    return sorted(collect_tuples(table.read().select("order_id", "status")))


@pytest.mark.parametrize(
    ("layout", "across_files"), [(ORDERS, False), (ORDERS, True), (MAPPING, False)]
)
def test_load_folder_matches_stdlib_csv_reference(
    warehouse, exports_dir, layout, across_files
):
    folder = Path(exports_dir, layout.folder)
    loaded_df = load_folder(
        str(folder), layout.table, warehouse.table("loaded"), across_files
    ).table.read()
    assert loaded_df.schema == layout.schema
    assert_rows(loaded_df, read_with_stdlib_csv(folder, layout, across_files))


def write_irregular_files(folder: Path) -> None:
    """Write CSV files with unusual names, mixed line endings and minimal quoting."""
    rng, tokens = Random(3), [
        '"',
        '"',
        ",",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\\",
        "#",
        "x",
        "é🛵",
    ]

    def random_field() -> str:
        value = "".join(rng.choices(tokens, k=rng.randrange(6)))
        return (
            '"' + value.replace('"', '""') + '"'
            if re.search(r'\A"|[,\r\n]', value)
            else value
        )

    folder.mkdir()
    endings_by_file = {
        "_late.csv": ["\n"],
        "_a=b.csv": ["\r\n"],
        "export 08:00.csv": ["\r"],
        "-late.csv": ["\n", "\r\n"],
    }
    for name, endings in (endings_by_file | {"_[1] 9:00 +5%.csv": ["\r"]}).items():
        records = [
            ",".join(
                [str(n), *(random_field() for _ in range(rng.choice((0, 2, 7, 7))))]
            )
            for n in range(150)
        ]
        lines = ["", ",".join(MAPPING.headers), 'A1,Pizza 12" Hut', "", *records]
        (folder / name).write_bytes(
            "".join(line + rng.choice(endings) for line in lines).encode()
        )


@pytest.mark.parametrize("streamed", [False, True])
def test_load_handles_bare_quotes_mixed_line_endings_and_unusual_file_names(
    warehouse, tmp_path, streamed
):
    folder = tmp_path / "drop"
    write_irregular_files(folder)
    if streamed:
        loaded = FolderIngestStream(warehouse, MAPPING, str(folder))
        loaded.run()
        loaded.run()
    else:
        loaded = load_folder(
            str(folder), MAPPING.table, warehouse.table("loaded")
        ).table
    assert_rows(loaded.read().drop("file_path"), read_with_stdlib_csv(folder, MAPPING))
    assert loaded.read().filter("""platform = 'Pizza 12" Hut'""").count() == 5


def test_multi_block_files_are_read_correctly_without_shuffle(
    spark, exports_dir, capsys
):
    folder = Path(exports_dir, MAPPING.folder)
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        raw_df = read_csv_files(spark, list_csv_files(spark, str(folder)), MAPPING)
        assert_rows(
            conform_to_layout(deduplicate_by_order_id(raw_df), MAPPING),
            read_with_stdlib_csv(folder, MAPPING),
        )
        raw_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_read_numbered_records_preserves_records_across_block_boundaries(
    spark, tmp_path, exports
):
    files = {
        "deep/er/long + note.csv": [
            "a,b",
            '1,"' + 'line ""of"" a note\n' * 400 + '"',
            "",
            '"2\n","\n3"',
        ],
        "_odd.txt": ["alone", '"one, quoted"', '12" pizza,x,y'],
        "plain.csv": [
            record.removeprefix("\ufeff")
            for record in exports["raw_mapping/plain.csv"]
            if "," in record
        ],
    }
    expected = {
        path: [record.removesuffix("\r") for record in records if record]
        for path, records in files.items()
    }
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        actual_df = read_numbered_records(spark, write_exports(tmp_path, files))
        assert_rows(
            actual_df,
            [
                (path, *record)
                for path, records in expected.items()
                for record in enumerate(records)
            ],
        )


def test_load_deduplicates_on_raw_order_id(warehouse, tmp_path):
    files = {
        "b.csv": ["Status,Order ID", "later file,A1"],
        "a.csv": [
            "Order ID,Status",
            "A1,first",
            "A1,again",
            " A1,padded",
            "NA,missing",
            ",also missing",
        ],
    }
    first_file_rows = [("", "missing"), ("A1", "first"), ("A1", "padded")]
    assert load_orders(warehouse, tmp_path, files) == sorted(
        [*first_file_rows, ("A1", "later file")]
    )
    assert load_orders(warehouse, tmp_path, files, across_files=True) == first_file_rows


@pytest.mark.parametrize(
    ("record", "problem"),
    [
        *((record, "surplus fields") for record in ("A2,x,y", "A2,x,", '"A,2",x,,\r')),
        *((record, "unbalanced quotes") for record in ('A2,"x', '"A2,x\nA4,y')),
    ],
)
def test_malformed_record_fails_load_and_retry_needs_no_cleanup(
    warehouse, tmp_path, record, problem
):
    load_orders(warehouse, tmp_path, {"a.csv": ["Order ID,Status", "A1,old"]})
    with pytest.raises(MalformedExportError, match=rf"b\.csv \({problem}\)"):
        load_orders(
            warehouse,
            tmp_path,
            {
                "a.csv": ["Order ID", "A3"],
                "b.csv": ["Order ID,Status", "A2,ok", record],
            },
        )
    assert collect_tuples(warehouse.table("orders").read().select("status")) == [
        ("old",)
    ]
    assert load_orders(warehouse, tmp_path, {"b.csv": ["Order ID"]}) == [("A3", "")]


def test_failed_write_preserves_existing_rows_and_can_be_retried(
    warehouse, tmp_path, monkeypatch
):
    existing_rows = load_orders(
        warehouse, tmp_path, {"a.csv": ["Order ID,Status", "A1,old"]}
    )
    files = {"a.csv": ["Order ID", *(f"B{i:03}" for i in range(500))]}
    original_write = VersionedTable._write

    def failing_write(table: VersionedTable, df):
        status = expr(
            "if(monotonically_increasing_id() = 300, raise_error('power cut'), status)"
        )
        return original_write(table, df.withColumn("status", status))

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="power cut"
    ):
        patch.setattr(VersionedTable, "_write", failing_write)
        load_orders(warehouse, tmp_path, files)
    table = warehouse.table("orders")
    assert (
        collect_tuples(table.read().select("order_id", "status")) == existing_rows
        and len(table.unused_folders()) == 1
    )
    assert load_orders(warehouse, tmp_path, files) == [
        (order_id, "") for order_id in files["a.csv"][1:]
    ]


def test_load_is_noop_without_csv_files_but_empty_files_truncate_table(
    warehouse, tmp_path
):
    loaded = load_orders(
        warehouse, tmp_path / "full", {"a.csv": ["Order ID,Status", "A1,old"]}
    )
    assert load_orders(warehouse, tmp_path / "absent", {}) == loaded
    assert (
        load_orders(
            warehouse,
            tmp_path / "others",
            {"a.csv.bak": ["Order ID", "A2"], "sub/a.csv": ["x"]},
        )
        == loaded
    )
    assert (
        load_orders(
            warehouse,
            tmp_path / "bare",
            {"header.csv": ["Order ID"], "nothing.csv": []},
        )
        == []
    )


def test_unknown_target_raises_before_any_write(warehouse, exports_dir):
    with pytest.raises(ValueError, match="unknown target"):
        load_exports(exports_dir, warehouse, [ORDERS.table, "raw_payments"])
    assert not Path(warehouse.folder).exists()


def test_load_report_counts_rows_read_and_written(warehouse, tmp_path):
    files = {
        "raw_orders/a.csv": [
            "Order ID,Total Fee Display,Note",
            'A1,"1,000","two\nlines"',
            "",
            "A1,5",
            ",0.5",
        ],
        "raw_orders/header.csv": ["Order ID"],
    }
    assert_rows(
        build_load_report(load_exports(write_exports(tmp_path, files), warehouse)),
        [
            (ORDERS.table, 2, 3, 2, 1, 1, Decimal("1000.5")),
            (MAPPING.table, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_failed_load_blocks_model_build_but_not_other_loads(warehouse, tmp_path):
    files = {
        "raw_orders/a.csv": [
            "Order ID,Pickup City,Total Fee Display",
            "A1,Quảng Nam,7",
        ],
        "raw_mapping/a.csv": ["Order ID", "A1,surplus"],
        "raw_mapping/b.csv": ["Order ID", "A1"],
    }
    with pytest.raises(ExceptionGroup, match=f"failed: {MAPPING.table}"):
        refresh_from_exports(warehouse, write_exports(tmp_path, files))
    assert (
        warehouse.table(ORDERS.table).exists()
        and not warehouse.table("daily_mart").exists()
    )

    models = refresh_from_exports(
        warehouse, write_exports(tmp_path, {"raw_mapping/a.csv": ["Order ID", "A1"]})
    )
    assert_rows(models["daily_mart"].select("total_requests", "total_gmv"), [(1, 14)])


def test_stream_ingests_files_exactly_once_across_restarts(
    warehouse, tmp_path, exports
):
    folder = tmp_path / MAPPING.folder
    paths = sorted(exports)
    for batch in (paths[::2], [], paths[1::2], []):
        write_exports(tmp_path, {path: exports[path] for path in batch})
        FolderIngestStream(warehouse, MAPPING, str(folder)).run()
    loaded_df = FolderIngestStream(warehouse, MAPPING, str(folder)).read()
    assert_rows(loaded_df.drop("file_path"), read_with_stdlib_csv(folder, MAPPING))
    assert {path for (path,) in collect_tuples(loaded_df.select("file_path"))} <= set(
        paths
    )
