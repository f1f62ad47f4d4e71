"""Readers and sinks: lossless round trips, clear errors, and no overwriting of existing output."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import format_string, xxhash64

from millrace.sources import files, landing, paths, topics, workspace
from tests.compare import assert_rows, collect_rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "a,b",
    '"',
    '""',
    "a\r\nb",
    "\n",
    "\\",
    "#x",
    "NULL",
    "\ufeff😀ё",
]


@pytest.fixture
def texts(frame):
    rows = [
        (n, text, datetime(2024, 1, 1, 0, 0, 0, n))
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    return frame("n int, text string, time timestamp_ntz", *rows)


def write(folder, name, content):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content, encoding="utf-8")
    return str(path)


def test_csv_round_trip(spark, texts, folder):
    path = files.write_csv(texts, f"{folder}/out")
    schema = "n int, text string, time timestamp_ntz"
    assert_rows(
        files.read_csv_typed(spark, path, schema, strict=True, multiline=True), texts
    )
    assert_rows(
        files.read_csv(spark, path, multiline=True).select("text"), texts.select("text")
    )


def test_avro_parquet_and_json_round_trips(spark, texts, folder):
    assert_rows(files.read_avro(spark, files.write_avro(texts, f"{folder}/a")), texts)
    assert_rows(
        files.read_parquet(spark, files.write_parquet(texts, f"{folder}/p")), texts
    )
    assert_rows(
        spark.read.schema(texts.schema).json(files.write_json(texts, f"{folder}/j")),
        texts,
    )


def test_malformed_value_is_null_or_raises_in_strict_mode(spark, folder):
    path = write(folder, "a.csv", '\ufeffid,name\nx,Lamp 11"\n')
    assert collect_rows(files.read_csv_typed(spark, path, "id int, name string")) == [
        (None, 'Lamp 11"')
    ]
    assert files.read_csv(spark, path).columns == ["id", "name"]
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        files.read_csv_typed(spark, path, "id int, name string", strict=True).collect()


@pytest.mark.parametrize(
    "read", [files.read_csv, files.read_avro, files.read_parquet, landing.read_lines]
)
def test_missing_input_raises_file_not_found(spark, folder, read):
    with pytest.raises(FileNotFoundError, match="absent"):
        read(spark, f"{folder}/absent*.csv")


def test_existing_output_is_not_overwritten(spark, folder):
    output_paths = [
        files.write_parquet(spark.range(n), f"{folder}/out") for n in (1, 2)
    ]
    assert output_paths == [f"{folder}/out", f"{folder}/out-2"]
    assert [spark.read.parquet(path).count() for path in output_paths] == [1, 2]


def test_report_is_ordered_across_part_files(spark, setting, folder):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    line = format_string("item\n%d", "id")
    shuffled = spark.range(500).repartition(4)
    path = files.write_report(["b", "a"], shuffled, line, "id", f"{folder}/r")
    part_files = sorted(Path(path).glob("part-*"))
    assert len(part_files) > 1
    text = "".join(part.read_text() for part in part_files)
    assert text.splitlines() == ["b", "a", *[f"item {n}" for n in range(500)]]


def test_lines_are_numbered_across_splits_and_files(spark, setting, folder):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    write(folder, "a_2024-07-02.log", "later\n")
    write(folder, "2024-07-01/б +%20.log", "".join(f"{n}\n" for n in range(3000)))
    expected = [(n + 1, "б +%20.log", date(2024, 7, 1), str(n)) for n in range(3000)]
    expected.append((3001, "a_2024-07-02.log", date(2024, 7, 2), "later"))
    assert_rows(landing.read_lines(spark, folder), expected)


@pytest.mark.parametrize("multiline", [False, True])
def test_read_csv_rows_validates_header(spark, folder, multiline):
    write(folder, "a.csv", "\ufeffid,name\n1,x\n2\n")
    write(folder, "b.csv", "id,name\n3,z\n")
    df = landing.read_csv_rows(
        spark, folder, ["id", "name"], first_id=10, multiline=multiline
    )
    expected = [(10, "1", "x"), (11, "2", None), (12, "3", "z")]
    assert_rows(df.drop("landed_on", "file_name"), expected)
    write(folder, "c.csv", "name,id\nw,4\n")
    with pytest.raises(Exception, match="c.csv"):
        landing.read_csv_rows(spark, folder, ["id", "name"], multiline=multiline)


def test_small_files_are_packed_into_few_tasks(spark, setting, folder):
    setting("spark.sql.files.maxPartitionBytes", "8m")
    setting("spark.sql.files.openCostInBytes", "4m")
    cores = spark.sparkContext.defaultParallelism
    file_indices = range(20 * cores)
    for n in file_indices:
        write(folder, f"{n:05d}.csv", f'id,name\n{n},"two\nlines"\n')
    df = landing.read_csv_rows(spark, folder, ["id", "name"])
    expected = [(n + 1, f"{n:05d}.csv", str(n), "two\nlines") for n in file_indices]
    assert_rows(df.drop("landed_on"), expected)
    # Each scan task writes one file, so the file count equals the task count.
    assert len(df.inputFiles()) <= 3 * cores
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "4m"


def test_line_numbering_handles_split_hash_collisions(spark, monkeypatch, folder):
    monkeypatch.setattr(landing, "key_hash", lambda keys: xxhash64(*keys) % 1)
    write(folder, "2024-07-01.log", "a\nb\n")
    write(folder, "2024-07-02.log", "c\nd\ne\n")
    assert_rows(
        landing.read_lines(spark, folder).select("line_id", "line"),
        enumerate("abcde", 1),
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_records_can_span_and_exceed_parser_buffer(spark, folder, ending):
    long_value = "x,\n" * landing.CSV_BUFFER_CHARS
    cases = [
        ("", None),
        ('""', ""),
        (" ё ", " ё "),
        ('"a,\nb"', "a,\nb"),
        ('"a""b"', 'a"b'),
    ]
    fields = list(enumerate([*cases * 10_000, (f'"{long_value}"', long_value), *cases]))
    lines = ["id,name", *[f"{n},{raw}" for n, (raw, _) in fields]]
    write(folder, "a.csv", ending.join(lines))
    df = landing.read_csv_rows(spark, folder, ["id", "name"], first_id=0)
    assert_rows(df.select("row_id", "name"), [(n, parsed) for n, (_, parsed) in fields])


def test_reads_documents_from_json_lines_or_arrays(spark, folder):
    jsonl_path = write(folder, "lines.json", '{"a": 1}\n\n{"a": \n')
    actual = landing.read_documents(spark, jsonl_path).select("doc_id", "body")
    assert_rows(actual, [(1, '{"a": 1}'), (2, '{"a": ')])
    write(folder, "arrays/a.json", '\ufeff[\n{"a": "ё"},\n{"a": [2.0]}, null]')
    write(folder, "arrays/b.json", '[{"cut": ')
    actual = landing.read_documents(spark, f"{folder}/arrays", arrays=True).select(
        "doc_id", "body"
    )
    assert_rows(
        actual, [(1, '{"a":"ё"}'), (2, '{"a":[2.0]}'), (3, None), (4, '[{"cut": ')]
    )


def test_empty_export_writes_header_only_when_requested(frame, folder):
    empty_df = frame("a int, b int")
    assert not list(Path(files.write_csv(empty_df, f"{folder}/none")).iterdir())
    (file,) = Path(
        files.write_csv(empty_df, f"{folder}/bare", header_if_empty=True)
    ).glob("*.csv")
    assert file.read_text() == "a,b\n"


def test_topic_uri_parsing_and_kafka_record_conversion(frame):
    assert topics.open_topic("/shared/topic") == topics.FolderTopic("/shared/topic")
    kafka = topics.open_topic("kafka://a:9092,b:9092/logins")
    assert kafka == topics.KafkaTopic("a:9092,b:9092", "logins")
    assert collect_rows(kafka.to_records(frame(topics.MESSAGE_SCHEMA, (7, "ё")))) == [
        ("7", "ё")
    ]
    records = frame("offset bigint, value binary", (3, "ё".encode()))
    assert collect_rows(kafka.from_records(records)) == [(3, "ё")]
    with pytest.raises(ValueError):
        topics.open_topic("kafka://a:9092")


def test_scratch_data_is_written_to_checkpoint_folder(spark):
    file_path, *_ = workspace.materialize(spark.range(3), "test").inputFiles()
    assert workspace.get_shared_root(spark).removeprefix("file:") in file_path


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_df = workspace.materialize(spark.range(3), "test")
    with workspace.scratch_scope():
        scoped_folder = workspace.create_scratch_folder(spark, "test")
    assert not paths.exists(spark, scoped_folder)
    assert unscoped_df.count() == 3
