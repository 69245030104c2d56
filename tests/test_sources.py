"""Tests for CSV round trips, external exports, lookup tables, the warehouse and scratch storage."""

import csv
import random
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from pressgauge import execution
from pressgauge.operators import actors, enrichment, joins
from pressgauge.queries import layers as queries
from pressgauge.sources import (
    codebook,
    csv_files,
    files,
    schemas,
    scratch,
    training_files,
)
from pressgauge.sources.exports import read_export
from pressgauge.sources.layers import read_gold
from pressgauge.sources.warehouse import ExtractionSpec, Warehouse
from tests import samples
from tests.comparing import assert_same_rows, collect_sorted_rows

LOAD_DAYS = [
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 1),
    date(2025, 12, 30),
    date(2025, 12, 31),
    None,
]


def make_events_loaded_on(days: list[date | None]) -> list[dict]:
    return samples.make_raw_events(*({"partition_date": day} for day in days))


def bronze_schema_without(column: str) -> StructType:
    return StructType([field for field in schemas.BRONZE if field.name != column])


def get_parquet_size_bytes(base_dir: Path, pattern: str) -> int:
    return sum(path.stat().st_size for path in base_dir.glob(f"{pattern}/*.parquet"))


def test_csv_round_trips_special_characters_with_spark_and_python_readers(
    spark, tmp_path
):
    # Generate random strings from characters that CSV dialects handle differently.
    rng = random.Random(2)
    alphabet = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "𠮷",
        "\ufeff",
        "\x85",
        "\0",
        "null",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)
    ] + ["x" * 100_000, "y"]
    rows = sorted(zip(texts[::2], texts[1::2]))
    source_df = samples.table(spark, "first string, last string", *rows)
    csv_files.write_csv(source_df, str(tmp_path))

    assert (
        collect_sorted_rows(csv_files.read_csv(spark, str(tmp_path), source_df.schema))
        == rows
    )
    records = []
    for part_path in tmp_path.glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as file:
            records += [
                (record["first"], record["last"]) for record in csv.DictReader(file)
            ]
    assert sorted(records) == rows


def test_training_files_are_read_by_header_and_numbered_in_file_order_across_splits(
    spark, tmp_path
):
    for name, article_counts in {"b.csv": range(300, 500), "a.csv": range(300)}.items():
        records = [f'{n}.0,"Hill, ""North""",2025-01-06,nan' for n in article_counts]
        lines = [
            "NumArticles,ActionGeo_FullName,date,AvgTone",
            "too,few",
            *records,
            "far,too,many,fields,here",
        ]
        (tmp_path / name).write_text("\r\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        records = training_files.read_labelled_events(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [
        articles
        for _, articles in collect_sorted_rows(records, "row_id", "numarticles")
    ] == list(range(500))
    other_values = collect_sorted_rows(
        records, "actiongeo_fullname", "event_day", "avgtone"
    )
    assert set(other_values) == {('Hill, "North"', date(2025, 1, 6), None)}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_export_without_ingest_seq_is_converted_to_bronze(spark, tmp_path, file_format):
    overrides = [
        {"ingest_seq": 1, "globaleventid": 9, "numarticles": None},
        {"ingest_seq": 2, "actor1name": 'a,"\nb'},
    ]
    expected_df = samples.create_bronze_df(spark, *overrides)
    export_pdf = (
        expected_df.drop("ingest_seq")
        .toPandas()
        .rename(columns=str.upper)
        .rename(columns={"EVENTYEAR": "YEAR"})
    )
    path = str(tmp_path / "export")
    getattr(export_pdf, f"to_{file_format}")(path, index=False)
    assert_same_rows(read_export(spark, path, file_format).rows, expected_df)


def test_read_with_schema_fails_on_missing_column_or_table(spark, tmp_path):
    path = samples.write_parquet(
        tmp_path / "events.parquet", samples.make_raw_events({}), schemas.BRONZE
    )
    with pytest.raises(schemas.MissingColumnError, match="partition_date"):
        Warehouse.at(spark, path).extract()
    with pytest.raises(FileNotFoundError):
        files.read_parquet_with_schema(spark, str(tmp_path / "absent"), schemas.BRONZE)


def test_read_gold_uses_first_existing_path(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("absent", "second", "third")]
    spark.range(2).write.parquet(paths[1])
    spark.range(3).write.parquet(paths[2])
    assert read_gold(spark, paths).count() == 2
    with pytest.raises(FileNotFoundError, match="absent"):
        read_gold(spark, paths[0])


def test_read_gold_requires_success_marker_unless_accept_unmarked_is_set(
    spark, tmp_path
):
    unmarked_path = str(tmp_path / "unfinished")
    complete_path = str(tmp_path / "complete")
    spark.range(2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(unmarked_path)
    spark.range(3).write.parquet(complete_path)
    assert read_gold(spark, [unmarked_path, complete_path]).count() == 3
    assert (
        read_gold(spark, [unmarked_path, complete_path], accept_unmarked=True).count()
        == 2
    )
    with pytest.raises(FileNotFoundError, match="no complete Gold"):
        read_gold(spark, unmarked_path)


@pytest.mark.parametrize("column", ["goldsteinscale", "actor2name", "numsources"])
def test_missing_column_in_later_file_is_reported_with_file_name(
    spark, tmp_path, column
):
    null_column_rows = samples.make_raw_events(
        {column: None}, {column: None, "avgtone": samples.NAN}
    )
    samples.write_parquet(tmp_path / "a.parquet", null_column_rows, schemas.BRONZE)
    assert (
        files.read_parquet_with_schema(spark, str(tmp_path), schemas.BRONZE).count()
        == 2
    )
    samples.write_parquet(
        tmp_path / "b.parquet",
        samples.make_raw_events({}),
        bronze_schema_without(column),
    )
    with pytest.raises(
        schemas.MissingColumnError, match=rf"b\.parquet lacks the column\(s\) {column}"
    ):
        files.read_parquet_with_schema(spark, str(tmp_path), schemas.BRONZE)
    with pytest.raises(schemas.MissingColumnError, match=column):
        read_export(spark, str(tmp_path))


def test_check_columns_reads_only_parquet_footers(spark, tmp_path):
    path = Path(
        samples.write_parquet(
            tmp_path / "a.parquet", samples.make_raw_events({}, {}), schemas.BRONZE
        )
    )
    content = path.read_bytes()
    footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    # Zero out the data pages so that any attempt to read them fails.
    path.write_bytes(content[:4] + bytes(footer_start - 4) + content[footer_start:])
    files.check_columns(spark, str(tmp_path), schemas.BRONZE)


def test_extract_validates_columns_only_in_selected_partitions(spark, tmp_path):
    for day, schema in (
        ("2020-01-01", bronze_schema_without("avgtone")),
        ("2025-03-01", schemas.BRONZE),
    ):
        samples.write_parquet(
            tmp_path / f"partition_date={day}" / "part.parquet",
            samples.make_raw_events({}),
            schema,
        )
    warehouse = Warehouse.at(spark, str(tmp_path))
    assert warehouse.extract().count() == 1
    with pytest.raises(schemas.MissingColumnError, match="2020-01-01.*avgtone"):
        warehouse.extract(ExtractionSpec(start=date(2019, 1, 1)))


def test_lookup_tables_support_thousands_of_entries(spark, tmp_path):
    codes = range(5000)
    tables = {
        "root_codes": [
            {"root_code": f"{n:02}", "gold_label": f"g{n}", "serving_label": f"s{n}"}
            for n in codes
        ],
        "actor_types": [{"type_code": f"T{n}", "type_label": f"t{n}"} for n in codes],
        "source_markers": [
            {"rule_set": "origin", "media_group": "Nationale", "marker": f"/m{n}."}
            for n in codes
        ],
    }
    stored_codebook = codebook.StoredCodebook(
        spark, samples.write_data_dir(tmp_path, tables)
    )
    matched_event = {
        "eventrootcode": "4999",
        "actor1type1code": "T7",
        "actor2type1code": "X",
        "sourceurl": "//M4999.example",
    }
    events_df = samples.events(spark, [matched_event, {"eventrootcode": "4"}])
    label_columns = [
        "pilier_label",
        "source_type",
        "event_root_label",
        "actor1_type_label",
    ]
    labelled_df = enrichment.derive_columns(
        events_df, *label_columns, codebook=stored_codebook
    )
    assert labelled_df.columns == events_df.columns + label_columns
    default_labels = ("Autre", "Internationale", "Autre", "Non spécifié")
    assert collect_sorted_rows(labelled_df, *label_columns) == [
        default_labels,
        ("g4999", "Nationale", "s4999", "t7"),
    ]
    assert collect_sorted_rows(
        actors.actor_type_crosstab(events_df, stored_codebook)
    ) == [("t7", "X", 1, 0.5)]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_large_marker_table_is_joined_without_being_collected(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    rng = random.Random(1)

    def make_random_string(min_length: int, max_length: int) -> str:
        return "".join(rng.choices("abcdé𠮷%_", k=rng.randint(min_length, max_length)))

    groups = [
        ("origin", "Nationale"),
        ("language", "francophone"),
        ("language", "anglophone"),
        ("language", "other"),
    ]
    markers = {
        group: [
            make_random_string(2, 3),
            *(f"news{make_random_string(5, 8)}" for _ in range(12_500)),
        ]
        for group in groups
    }
    rows = [
        dict(zip(schemas.SOURCE_MARKERS.names, (*group, marker)))
        for group in groups
        for marker in markers[group]
    ]
    stored_codebook = codebook.StoredCodebook(
        spark, samples.write_data_dir(tmp_path, {"source_markers": rows})
    )
    url_parts = [
        (
            f"{make_random_string(0, 3)}news{make_random_string(5, 9)}",
            f"news{make_random_string(0, 9)}",
        )
        for _ in range(200)
    ]
    urls = [f"//{host.upper()}/{path}" for host, path in url_parts] + [None]
    events_df = samples.create_bronze_df(spark, *({"sourceurl": url} for url in urls))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    original_collect = type(events_df).collect
    collected = []
    monkeypatch.setattr(
        type(events_df),
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )

    labelled_df = enrichment.derive_columns(
        events_df, "media_lang_group", "source_type", codebook=stored_codebook
    )

    def find_first_group(text: str, candidates: list, default: str) -> str:
        return next(
            (
                group[1]
                for group in candidates
                if any(marker in text for marker in markers[group])
            ),
            default,
        )

    assert max(map(len, collected)) <= codebook.MAX_LITERAL_ENTRIES + 1
    expected = [
        (
            find_first_group(host, groups[1:3], "autre"),
            find_first_group(f"{host}/{path}", groups[:1], "Internationale"),
        )
        for host, path in [*url_parts, ("", "")]
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            labelled_df, "ingest_seq", "media_lang_group", "source_type"
        )
    ] == expected
    assert len(set(expected)) == 6


def test_training_csv_files_and_lines_table_yield_same_records(
    spark, awkward_dir, tmp_path
):
    lines_path = f"{awkward_dir}/training_csv.parquet"
    header = ",".join(["DATE", *schemas.TRAINING_RECORD.names[1:]])
    lines = [
        line
        for _, line in collect_sorted_rows(spark.read.parquet(lines_path))
        if line is not None
    ]
    (tmp_path / "all lines+.csv").write_text(
        "\n".join([header, *lines[:50], header, *lines[50:]])
    )
    table_df = training_files.read_labelled_events(spark, lines_path, "lines")
    csv_df = training_files.read_labelled_events(spark, str(tmp_path))
    assert [row[1:] for row in collect_sorted_rows(csv_df)] == [
        row[1:] for row in collect_sorted_rows(table_df)
    ]

    (tmp_path / "undated.csv").write_text("sentiment\nNeutre")
    with pytest.raises(schemas.MissingColumnError, match="undated.csv"):
        training_files.read_files(spark, str(tmp_path))


def test_each_exported_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    export_columns = schemas.BRONZE.names[:-1]
    overrides = [
        {"actor2name": ' say "a,\nb" '},
        {"avgtone": None},
        {"actiongeo_fullname": "back\\"},
    ]
    rows = samples.make_raw_events(*overrides)
    layouts = {
        "b.csv": (["", *export_columns[::-1], "Extra"], rows[1:], "\r\n"),
        "a b.csv": (export_columns, rows[:1], "\n"),
    }
    for name, (columns, file_rows, line_ending) in layouts.items():
        header = [
            "YEAR" if column == "eventyear" else column.upper() for column in columns
        ]
        # Inject invalid records: too few fields, an empty line, a repeated header and far too many fields.
        invalid_records = [["1", "2"], [], header, ["x"] * 30_000]
        with (tmp_path / name).open("w", newline="") as file:
            records = [
                header,
                *invalid_records,
                *([row.get(column) for column in columns] for row in file_rows),
            ]
            csv.writer(file, lineterminator=line_ending).writerows(records)
    export = read_export(spark, str(tmp_path), "csv")
    assert_same_rows(export.rows, samples.create_bronze_df(spark, *overrides))
    assert export.malformed == 4

    (tmp_path / "c.csv").write_text(",".join(export_columns[1:]))
    with pytest.raises(
        schemas.MissingColumnError, match=r"c\.csv lacks the column\(s\) globaleventid"
    ):
        read_export(spark, str(tmp_path), "csv")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_warehouse_includes_partitions_with_custom_locations(
    spark, tmp_path, file_format
):
    table = f"archived_{file_format}"
    events_df = samples.create_df(
        spark, make_events_loaded_on(LOAD_DAYS), schemas.WAREHOUSE
    )
    events_df.write.saveAsTable(
        table, file_format, partitionBy="partition_date", path=str(tmp_path / "table")
    )

    def add_external_partition(day: str, df) -> None:
        df.write.save(f"{tmp_path}/table {day}", file_format)
        spark.sql(
            f"ALTER TABLE {table} ADD PARTITION (partition_date = '{day}') LOCATION '{tmp_path}/table {day}'"
        )

    add_external_partition(
        "2025-06-01", samples.create_bronze_df(spark, {}, {}, {"numarticles": 0})
    )
    warehouse = Warehouse.named(spark, table)
    partition_globs = ("table/*=2025-01-01", "table/*=2025-12-30", "table 2025-06-01")
    sizes = [
        sum(path.stat().st_size for path in tmp_path.glob(f"{pattern}/part-*"))
        for pattern in partition_globs
    ]
    estimate = warehouse.estimate().first()
    partition_stats = collect_sorted_rows(warehouse.account())
    assert (warehouse.extract().count(), estimate.num_rows, estimate.scan_gb) == (
        5,
        9,
        sum(sizes) / 1e9,
    )
    assert partition_stats[1] == ("2025-01-01", False, 2, sizes[0], True, 2, 4)
    assert partition_stats[2] == ("2025-06-01", True, 3, sizes[2], True, 2, 4)
    assert [
        row[4:] for row in partition_stats if row[0] in ("inconnu", "2025-12-31")
    ] == [(False, 0, 0)] * 2

    add_external_partition(
        "2025-06-02", samples.create_bronze_df(spark, {}).drop("avgtone")
    )
    with pytest.raises(schemas.MissingColumnError, match="avgtone"):
        warehouse.extract()
    with pytest.raises(FileNotFoundError):
        Warehouse.named(spark, "no_such_table")


def test_py4j_call_count_does_not_grow_with_partition_count(
    spark, tmp_path, monkeypatch
):
    partition_file = Path(
        samples.write_parquet(
            tmp_path / "day.parquet", samples.make_raw_events({}), schemas.BRONZE
        )
    )
    gateway = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = gateway.send_command
    monkeypatch.setattr(
        gateway,
        "send_command",
        lambda command, **kwargs: calls.append(command[0])
        or original_send(command, **kwargs),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 8)

    def count_py4j_calls(num_days: int) -> int:
        table = f"days_{num_days}"
        days = [date(2025, 12, 30) - timedelta(offset) for offset in range(num_days)]
        samples.create_df(session, [], schemas.WAREHOUSE).write.saveAsTable(
            table, partitionBy="partition_date"
        )
        for day in days:
            (tmp_path / table / str(day)).mkdir(parents=True)
            (tmp_path / table / str(day) / "part.parquet").hardlink_to(partition_file)
        partition_clauses = (
            f"PARTITION (partition_date = '{day}') LOCATION '{tmp_path}/{table}/{day}'"
            for day in days
        )
        session.sql(f"ALTER TABLE {table} ADD {' '.join(partition_clauses)}")
        calls.clear()
        warehouse = Warehouse.named(session, table)
        last_two_days = ExtractionSpec(start=days[1])
        volume = warehouse.scan_volume(last_two_days).first()
        assert volume[:2] == (
            round(num_days * partition_file.stat().st_size / 1e6, 1),
            2 * partition_file.stat().st_size / 1e9,
        )
        assert warehouse.extract(last_two_days).count() == 2
        return calls.count("c")

    assert count_py4j_calls(2) >= count_py4j_calls(2000) > 0


def test_estimate_matches_stored_files_and_writes_no_layers(spark, tmp_path):
    input_dir = samples.write_data_dir(
        tmp_path / "tables", {"world_events": make_events_loaded_on(LOAD_DAYS)}
    )
    output_dir = tmp_path / "output"
    estimate = queries.estimate_extraction(spark, input_dir, str(output_dir)).first()

    scan_bytes = sum(
        get_parquet_size_bytes(output_dir, f"warehouse/partition_date={day}")
        for day in ("2025-01-01", "2025-12-30")
    )
    size_mb = round(get_parquet_size_bytes(output_dir, "warehouse/*") / 1e6, 1)
    assert tuple(estimate) == (
        "partition_date",
        "DAY",
        [],
        6,
        size_mb,
        2,
        3,
        scan_bytes / 1e9,
        False,
    )
    assert [path.name for path in output_dir.iterdir()] == ["warehouse"]


@pytest.mark.parametrize("days", [[], [None], [date(2020, 1, 1)]])
def test_scan_estimate_is_zero_when_no_partitions_are_in_range(spark, tmp_path, days):
    input_dir = samples.write_data_dir(
        tmp_path, {"world_events": make_events_loaded_on(days)}
    )
    estimate = queries.estimate_extraction(spark, input_dir).first()
    assert (
        estimate.num_rows,
        estimate.partitions_read,
        estimate.rows_read,
        estimate.scan_gb,
    ) == (len(days), 0, 0, 0)


def test_catalog_table_reports_layout_and_supports_extraction(spark):
    events_df = samples.create_df(
        spark, make_events_loaded_on(LOAD_DAYS), schemas.WAREHOUSE
    )
    events_df.write.partitionBy("partition_date").bucketBy(
        2, "actiongeo_countrycode"
    ).saveAsTable("loaded_events")
    warehouse = Warehouse.named(spark, "loaded_events")
    assert warehouse.estimate().first()[:4] == (
        "partition_date",
        "DAY",
        ["actiongeo_countrycode"],
        6,
    )
    assert warehouse.extract(ExtractionSpec(end=date(2026, 1, 1))).count() == 4
    assert warehouse.extract(ExtractionSpec(country="TO")).isEmpty()


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(spark):
    session = spark.newSession()
    execution.tune_shuffle_partitions(session, 10**6)
    assert execution.get_shuffle_partitions(session) == 8
    execution.tune_shuffle_partitions(session, 2**40)
    assert execution.get_shuffle_partitions(session) == 16_384
    execution.tune_shuffle_partitions(session, 100 * 2**40)
    assert execution.get_shuffle_partitions(session) == 1_638_400


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3), "test")
    permanent_df = files.store_table(spark.range(3), str(tmp_path))
    scratch_file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
    scratch.release(scratch_df)
    scratch.release(permanent_df)
    assert not scratch_file.parent.exists() and permanent_df.count() == 3


def test_temporary_tables_releases_tables_from_concurrent_steps_and_keeps_outer_tables(
    spark,
):
    outer_df = scratch.materialize(spark.range(3), "test")
    with scratch.temporary_tables():
        (inner_df,) = execution.run_concurrently(
            spark, lambda: scratch.materialize(outer_df, "test")
        )
        inner_file = Path(inner_df.inputFiles()[0].removeprefix("file:"))
    assert not inner_file.exists() and outer_df.count() == 3


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_stub_session("yarn", {}))
