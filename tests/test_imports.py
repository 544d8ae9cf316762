"""Test importing feeds and CSV exports whose schemas vary by file. All files are synthetic."""

import csv
import json
import random
import re
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from basketlake import cli
from basketlake.jobs.imports import import_exports, publish_feeds
from basketlake.schemas import (
    DATE,
    INDEX,
    NAME,
    QUANTITY,
    REFINED_SCHEMA,
    TICKER,
    WEIGHT,
)
from basketlake.session import materialize, create_small_dataframe
from basketlake.sources.csv_files import (
    infer_export_layouts,
    has_line_breaks,
    read_by_layout,
)
from basketlake.sources.foreign_files import read_members_from_paths
from tests.builders import july_date
from tests.support import assert_same_rows


def write_page(feed_dir: Path, day: str, page: int = 1, **columns) -> None:
    folder = feed_dir / f"ano=2025/mes=07/dia={day}"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), folder / f"page{page}.parquet")


def write_numbered_files(spark, folder: Path, tables: list[dict]):
    for number, columns in enumerate(tables):
        pq.write_table(pa.table(columns), folder / f"{number}.parquet")
    file_rows = [
        (f"file:{folder}/{number}.parquet", number) for number in range(len(tables))
    ]
    return create_small_dataframe(spark, file_rows, "path string, number int")


def test_small_files_are_combined_into_arrow_batches(spark, tmp_path, configure):
    configure(
        {"spark.sql.shuffle.partitions": 1, "spark.sql.adaptive.enabled": "false"}
    )
    row_counts = [*[15] * 100, 3000, 1, 1]
    tables = [
        {"cod": [f"T{number}"] * count} for number, count in enumerate(row_counts)
    ]
    members_df = read_members_from_paths(write_numbered_files(spark, tmp_path, tables))
    assert_same_rows(
        [(row.number, row.cod) for row in members_df.collect()],
        [
            (number, f"T{number}")
            for number, count in enumerate(row_counts)
            for _ in range(count)
        ],
    )
    plan = members_df._jdf.queryExecution().executedPlan()
    bytes_received = plan.metrics().apply("pythonDataReceived").value()
    # Each Arrow batch adds several hundred bytes of header overhead.
    assert bytes_received - members_df.toArrow().nbytes < 100 * len(row_counts)


def test_nonconforming_file_does_not_affect_other_files_in_batch(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": 1})
    tables = [
        {"cod": ["A", "A", None, ""], "part": ["1,5", "1,5", None, ""]},
        {"cod": pa.array([], pa.string())},
        # These synthetic bytes are deliberately invalid UTF-8.
        {"cod": [b"\xff"], "part": [2.5]},
        {"cod": [b"B"], "part": [2.5]},
        {"COD": pa.array(["C"], pa.large_string()), "part": [None]},
        {"cod": pa.array(["D"]).dictionary_encode()},
        {"other": [1]},
    ]
    files_df = write_numbered_files(spark, tmp_path, tables)
    assert_same_rows(
        read_members_from_paths(files_df).select("number", "cod", "part"),
        [
            *[(0, "A", "1,5")] * 2,
            (0, None, None),
            (0, "", ""),
            (2, None, "2,5"),
            (3, "B", "2,5"),
            (4, "C", None),
            (5, "D", None),
            (6, None, None),
        ],
    )
    assert read_members_from_paths(files_df.filter("number = 1")).isEmpty()


def test_files_in_one_folder_can_have_different_schemas(spark, lake, tmp_path):
    write_page(
        tmp_path,
        "01",
        1,
        cod=["A", "B"],
        part=[1.0005, 1e300],
        theoricalQty=[1234.0, -2.5],
    )
    write_page(
        tmp_path,
        "01",
        2,
        COD=["C"],
        cod=["no"],
        part=["1,5"],
        theoricalqty=["1.5"],
        x=[1],
    )
    write_page(
        tmp_path,
        "01",
        3,
        cod=["no"],
        Cod=["D"],
        part=[None],
        theoricalqty=[float("nan")],
    )
    write_page(
        tmp_path, "01", 4, cod=["E"], part=[[1.0]], theoricalqty=[7], index_code=["no"]
    )
    write_page(tmp_path, "1", 5, other=[True, True])
    published_df = publish_feeds(spark, {str(tmp_path): "IX"}, lake.refined).read()
    expected = [
        ("A", Decimal("1.001"), 1234),
        ("B", None, -3),
        ("C", Decimal("1.5"), 15),
        ("D", None, None),
        ("E", None, 7),
        *[(None, None, None)] * 2,
    ]
    assert_same_rows(
        published_df.select(INDEX, "dia", DATE, TICKER, WEIGHT, QUANTITY),
        [("IX", "01", july_date(1), *row) for row in expected],
    )


def test_feeds_overwrite_only_their_own_index_days(spark, lake, tmp_path):
    first_feed = tmp_path / "first feed"
    second_feed = tmp_path / "second"
    for feed, day, ticker in [
        (first_feed, "01", "A"),
        (first_feed, "02", "B"),
        (second_feed, "01", "C"),
    ]:
        write_page(feed, day, cod=[ticker])
    write_page(first_feed, "031", cod=["in no day"])
    write_page(first_feed / "_temporary", "01", cod=["unfinished"])

    def publish(feeds: dict):
        index_by_path = {str(folder): index for folder, index in feeds.items()}
        return (
            publish_feeds(spark, index_by_path, lake.refined)
            .read()
            .select(INDEX, "dia", TICKER)
        )

    expected = [("X", "01", "A"), ("X", "02", "B"), ("Y", "01", "C")]
    publish({first_feed: "X"})
    assert_same_rows(publish({second_feed: "Y"}), expected)
    assert_same_rows(
        publish({first_feed: "X", second_feed: "Y", first_feed / "ano=2025": "X"}),
        expected,
    )
    write_page(first_feed, "01", cod=["D"])
    corrected_df = publish({first_feed / "ano=2025/mes=07/dia=01": "X"})
    assert_same_rows(corrected_df, [("X", "01", "D"), *expected[1:]])


def test_missing_feed_fails_before_writing(spark, lake, tmp_path):
    with pytest.raises(PySparkException, match="misspelt"):
        publish_feeds(spark, {str(tmp_path / "misspelt"): "IX"}, lake.refined)
    assert not spark.catalog.tableExists(lake.refined.name)


def test_cli_accepts_feeds_as_json(spark, lake, tmp_path):
    write_page(tmp_path, "01", cod=["A"])
    table_name = f"{lake.refined.database}.feeds"
    options = ["--feeds", json.dumps({str(tmp_path): "IX"}), "--refined", table_name]
    command = ["publish-feeds", *options, "--refined-location", lake.output]
    cli.run(spark, cli.build_parser().parse_args(command))
    assert_same_rows(spark.table(table_name).select(INDEX, TICKER), [("IX", "A")])


@pytest.mark.parametrize("splittable", [False, True])
def test_each_export_is_parsed_with_its_own_header(spark, lake, tmp_path, splittable):
    files = {
        "a b.csv": f"\ufeffSYMBOL,Note,Mes,{QUANTITY}\r\nA,x,7,2.5\r\nA,x,7,2.5\r\n#B,,12,1e18\r\n",
        "c.csv": f'{DATE},{TICKER.upper()},symbol\n2025-07-01, C ,no\n,"",no\n',
        "header.csv": ",".join(REFINED_SCHEMA.names) + "\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    exports_dir = str(tmp_path)
    column_mapping = {"Symbol": TICKER}
    imported_df = import_exports(
        spark, exports_dir, lake.output, lake.reports, column_mapping, splittable
    ).read()

    missing_in_first = [
        name for name in REFINED_SCHEMA.names if name not in (TICKER, "mes", QUANTITY)
    ]
    missing_in_second = [
        name for name in REFINED_SCHEMA.names if name not in (TICKER, DATE)
    ]
    assert imported_df.columns == [*REFINED_SCHEMA.names, "absent_columns"]
    assert_same_rows(
        imported_df.select(TICKER, "mes", QUANTITY, DATE, "absent_columns"),
        [
            *[("A", "07", 3, None, ",".join(missing_in_first))] * 2,
            ("#B", "12", None, None, ",".join(missing_in_first)),
            (" C ", None, None, july_date(1), ",".join(missing_in_second)),
            (None, None, None, None, ",".join(missing_in_second)),
        ],
    )
    report_df = (
        spark.read.parquet(f"{lake.reports}/export_layouts")
        .orderBy("path")
        .drop("path")
    )
    assert report_df.collect() == [
        (missing_in_first, ["Note"]),
        (missing_in_second, ["symbol"]),
        ([], []),
    ]


def test_arbitrary_text_round_trips_with_lf_and_crlf(spark, lake, tmp_path):
    rng = random.Random(1)
    fragments = [*' ,"\\\r\n\t#aç', "\r\n", '""']
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(6000)]
    records = list(zip(texts[::2], texts[1::2]))
    for name, line_ending in {"unix.csv": "\n", "windows.csv": "\r\n"}.items():
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [(NAME, TICKER), *records]
            )
    imported_df = import_exports(spark, str(tmp_path), lake.output, lake.reports).read()
    expected = [(name or None, ticker or None) for name, ticker in records]
    assert_same_rows(imported_df.select(NAME, TICKER), expected * 2)


def test_generated_methods_stay_below_jit_size_limit(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(",".join(REFINED_SCHEMA.names) + "\nIX\n")
    layouts_df = materialize(infer_export_layouts(spark, str(tmp_path)), "layouts")
    df = read_by_layout(str(tmp_path), layouts_df, splittable=True)
    assert df.collect() == [("IX", *[None] * 11, "")]
    df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("name", ["A B", "A\nB", "A\rB", None])
def test_line_break_check_skips_numeric_columns(spark, name):
    df = spark.range(1).select(
        lit(name).cast("string").alias(NAME),
        raise_error("a number was read").cast("int").alias(QUANTITY),
    )
    assert has_line_breaks(df) == (name in ("A\nB", "A\rB"))


def test_empty_folder_imports_no_rows(spark, lake, tmp_path):
    assert (
        import_exports(spark, str(tmp_path), lake.output, lake.reports).read().isEmpty()
    )
