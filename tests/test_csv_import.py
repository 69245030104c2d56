"""Test block-based CSV parsing against Python's csv reader. All records are synthetic, many deliberately malformed."""

import csv
import gzip
import io
import random
from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from pressgauge.operators import running
from pressgauge.plans import layers
from pressgauge.sources import csv_records, numbering, schemas
from pressgauge.sources.exports import HEADER_ALIASES, read_export
from pressgauge.sources.layers import BRONZE, LayerStore
from pressgauge.sources.numbering import IN_ALL, IN_FILE
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows

COLUMN_NAMES = list(HEADER_ALIASES)


@pytest.fixture
def small_blocks(spark, many_partitions, monkeypatch) -> Iterator[None]:
    """Shrink file splits and line segments so that small inputs are partitioned like a large import."""
    monkeypatch.setattr(running, "SEGMENT_POSITIONS", 7)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def format_csv_record(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def parse_reference_records(content: str) -> list[tuple[int, str]]:
    """Return the starting line number and text of each non-empty record, as parsed by Python's csv reader."""
    lines = content.splitlines(keepends=True)
    reader = csv.reader(lines)
    records = []
    lines_read = 0
    for fields in reader:
        if fields:
            records.append(
                (
                    lines_read + 1,
                    "".join(lines[lines_read : reader.line_num])
                    .removesuffix("\n")
                    .removesuffix("\r"),
                )
            )
        lines_read = reader.line_num
    return records


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_running_aggregates_span_segments_and_gaps(spark, small_blocks, aggregate):
    rng = random.Random(1)
    rows = [
        (position, rng.choice([None, -2, position]))
        for position in sorted(rng.sample(range(-40, 300), 90))
    ]
    totals_df = running.with_preceding_aggregate(
        samples.table(spark, "at long, x long", *rows),
        "at",
        "total",
        aggregate,
        F.col("x"),
    )
    preceding_values = [
        [value for _, value in rows[:index] if value is not None]
        for index in range(len(rows))
    ]
    expected = [
        (sum if aggregate is F.sum else max)(values) if values else None
        for values in preceding_values
    ]
    assert [
        total for _, total in collect_sorted_rows(totals_df, "at", "total")
    ] == expected


def test_parallel_parsing_matches_python_csv_on_random_quotes_and_line_endings(
    spark, small_blocks, tmp_path, monkeypatch
):
    rng = random.Random(1)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "é", "text", " "]
    contents = [
        "".join(rng.choices(tokens, k=size)) + ',"never closed'
        for size in (20_000, 50, 300)
    ]
    contents.append('a,"' + "a quoted line\n" * 400 + '"\nb\n')
    for index, content in enumerate(contents):
        name, encoded = f"{index} +.csv", content.encode()
        name, encoded = (
            (f"{name}.gz", gzip.compress(encoded)) if index == 2 else (name, encoded)
        )
        (tmp_path / name).write_bytes(encoded)
    scans = []
    monkeypatch.setattr(
        csv_records,
        "in_file_order",
        lambda df: scans.append(df) or numbering.in_file_order(df),
    )

    records = collect_sorted_rows(
        csv_records.read_records(spark, str(tmp_path)), IN_ALL, IN_FILE, "text"
    )

    assert [record[1:] for record in records] == [
        record for content in contents for record in parse_reference_records(content)
    ]
    partition_ids_df = (
        scans[0]
        .filter(F.col(numbering.FILE).endswith("0 +.csv"))
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() >= 20


def test_unclosed_quote_does_not_consume_rest_of_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MOST_LINES", 10)
    (tmp_path / "stray.csv").write_text('a,"stray\n' + "b,c\n" * 10)
    assert csv_records.read_records(spark, str(tmp_path)).count() == 11


def test_handles_trailing_commas_mixed_line_endings_and_oversized_record(
    spark, tmp_path
):
    overrides = [{}, {"actor1name": "two\r\nlines"}, {"sourceurl": None}, {}]
    header = ",".join(COLUMN_NAMES) + ","
    first, *rest = (
        format_csv_record([row.get(name) for name in COLUMN_NAMES]) + ","
        for row in samples.make_raw_events(*overrides)
    )
    content = (
        f"{header}\r\n{first}\n{header}\n{',' * 5_000_000}\r\n"
        + "\n".join(rest)
        + "\r\n"
    )
    (tmp_path / "export.csv").write_bytes(content.encode())
    export = read_export(spark, str(tmp_path), "csv")
    assert_same_rows(export.rows, samples.create_bronze_df(spark, *overrides))
    assert (export.headers, export.malformed) == (2, 1)


def test_concatenated_exports_use_their_own_headers_and_record_lineage(
    spark, small_blocks, tmp_path
):
    rng = random.Random(1)
    content = ""
    expected_origins = []
    expected_rejects = []
    overrides = [
        {"actor1name": rng.choice(["A", 'say "hi"', f"x\n{','.join(COLUMN_NAMES)}\n"])}
        for _ in range(60)
    ]
    for index, row in enumerate(samples.make_raw_events(*overrides)):
        if index % 15 == 0:
            columns = rng.sample(COLUMN_NAMES, len(COLUMN_NAMES)) + rng.choice(
                [[], [""], ["extra", "two\nlines"]]
            )
            header_line = content.count("\n") + 1
            content += (
                "\ufeff"
                + format_csv_record(
                    [name.replace("eventyear", "year").upper() for name in columns]
                )
                + "\n"
            )
        if index % 7 == 0:
            expected_rejects.append(
                (content.count("\n") + 1, header_line, 2, 'too,"few\r\nfields"')
            )
            content += expected_rejects[-1][-1] + "\r\n\n"
        expected_origins.append(
            (content.count("\n") + 1, header_line, len(columns), index + 1)
        )
        content += format_csv_record([row.get(name) for name in columns]) + rng.choice(
            ["\n", "\r\n"]
        )
    (tmp_path / "joined.csv").write_bytes(content.encode())
    store = LayerStore(spark, str(tmp_path / "store"))

    result = layers.import_bronze(store, str(tmp_path / "joined.csv"), "joined")

    assert (result.headers, result.size.rows, result.malformed) == (4, 60, 9)
    assert_same_rows(store.read(BRONZE), samples.create_bronze_df(spark, *overrides))
    assert_same_rows(store.read_csv(BRONZE), store.read(BRONZE))
    assert collect_sorted_rows(result.origins.drop("file_path")) == expected_origins
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{store.root}/bronze/rejects").drop("file_path")
        )
        == expected_rejects
    )


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (None, FileNotFoundError),
        (f"1,2\n{','.join(COLUMN_NAMES)}", schemas.MissingColumnError),
    ],
    ids=repr,
)
def test_missing_file_or_record_before_header_fails_without_writing_bronze(
    spark, tmp_path, content, error
):
    if content:
        (tmp_path / "joined.csv").write_text(content)
    with pytest.raises(error, match="joined.csv"):
        layers.import_bronze(
            LayerStore(spark, str(tmp_path / "store")),
            str(tmp_path / "joined.csv"),
            "joined",
        )
    assert not (tmp_path / "store").exists()
