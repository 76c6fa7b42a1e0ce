"""Test file I/O, directory handling and stored tables. The edge-case text is synthetic."""

import datetime
import gzip
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from nearstay import schemas
from nearstay.session import create_local_df
from nearstay.sources.folders import commit_output, list_committed_outputs
from nearstay.sources.lines import first_record, read_lines
from nearstay.sources.staged import read_staged_table, write_staged_table
from nearstay.sources.tables import export_results
from nearstay.sources.workspace import create_scratch_folder, get_shared_folder
from tests.helpers import assert_rows

NOTES_SCHEMA = schemas.schema(key=schemas.LONG, note=schemas.TEXT)


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_lines_are_numbered_in_file_order_regardless_of_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    files = {
        "a.csv": [f"line {i}" for i in range(500)],
        "b.csv.gz": ["packed", "too"],
        "c.csv": [
            "ends in a return\r",
            "",
            "a return\rinside",
            "no line feed at the end",
        ],
    }
    for name, lines in files.items():
        data = "\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    expected_lines = [(name, line) for name, lines in files.items() for line in lines]

    lines = read_lines(spark, str(tmp_path))
    # Change the input splits for later scans, as happens when executors are added or removed.
    configure("spark.sql.files.maxPartitionBytes", "1500")
    assert {Path(file).name for file in lines.inputFiles()} == set(files)
    assert_rows(
        lines, [(line_id, *line) for line_id, line in enumerate(expected_lines, 1)]
    )
    assert_rows(first_record(lines), [(1, "a.csv", "line 0")])


def test_staged_table_round_trips_arbitrary_text(spark, tmp_path):
    rng = Random(0)
    tokens = [
        '"',
        "\t",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "\\n",
        " ",
        ",",
        "#",
        "é😀",
        "null",
        "\0",
        "\u2028",
        "\ufeff",
    ]
    tokens.append("\uffff")

    def make_random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5))) or None

    day = datetime.date(2018, 2, 28)
    rows = [
        (
            make_random_text(),
            rng.choice([None, 1e-7, rng.random()]),
            day,
            make_random_text(),
        )
        for _ in range(10_000)
    ]
    rows.append((None, None, None, None))
    source_df = create_local_df(
        spark, rows, "first string, number double, day date, last string"
    ).repartition(32)
    path = str(tmp_path / "staged")
    write_staged_table(source_df, path)
    assert_rows(read_staged_table(spark, path, source_df.schema), rows, tolerance=0)


def test_truncated_staged_records_are_dropped_even_if_missing_column_is_pruned(
    spark, tmp_path
):
    (tmp_path / "part").write_text("1\twhole\n2\n3\t\n")
    assert_rows(
        read_staged_table(spark, str(tmp_path), NOTES_SCHEMA).select("key"),
        [(1,), (3,)],
    )


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "kept").write_text("precious")
    with pytest.raises(AnalysisException):
        export_results(spark.range(3), str(tmp_path))
    assert (tmp_path / "kept").read_text() == "precious"


def test_commit_output_is_atomic_and_idempotent(spark, tmp_path):
    output_path = str(tmp_path / "output")

    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        commit_output(spark, output_path, write_then_fail)
    assert list_committed_outputs(spark, output_path) == {}

    committed_path = commit_output(spark, output_path, spark.range(5).write.parquet)
    assert commit_output(spark, output_path, write_then_fail) == committed_path
    assert spark.read.parquet(committed_path).count() == 5


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert Path(first).parent == Path(spark.sparkContext.getCheckpointDir())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
