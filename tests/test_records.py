"""Tests for reading CSV records across input splits. The malformed files are synthetic."""

import random

import pytest

from searchtrail.sources.listing import list_csv_files
from searchtrail.sources.records import read_records, parse_cells
from tests.csv_model import parse_csv
from tests.helpers import plan_metrics, session_settings, write_files


def read_all(spark, folder: str) -> dict[str, list[list[str]]]:
    files = list_csv_files(spark, folder)
    rows = (
        parse_cells(read_records(spark, files), missing_tokens=())
        .orderBy("record_no")
        .collect()
    )
    return {
        file.key: [row.cells for row in rows if row.file == file.uri] for file in files
    }


def random_file(seed: int) -> str:
    rng = random.Random(seed)

    def generate_field() -> str:
        if rng.random() < 0.5:
            return rng.choice(
                ["", "x", ' "spaced"', '5" disk', "back\\", "é🔍", "a\rb", "#"]
            )
        content = "".join(
            rng.choices(['""', ",", "\n", "\n\n", "a", "\\", "x,y\n"], k=4)
        )
        return f'"{content}"' + rng.choice(["", "", "", 'tail"'])

    records = [
        ",".join(generate_field() for _ in range(rng.randrange(4))) for _ in range(40)
    ]
    return "\n".join(["a,b,c", *records]) + rng.choice(["", "\n"])


@pytest.mark.parametrize("split_bytes", [13, 100, 1 << 20])
def test_records_are_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    contents = {
        f"file-{seed}.csv": random_file(split_bytes + seed) for seed in range(4)
    }
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        actual = read_all(spark, write_files(tmp_path, contents))
    assert actual == {key: parse_csv(text) for key, text in contents.items()}


def test_long_field_is_not_truncated(spark, tmp_path):
    long_text = 'say "hi",' * 30_000 + "\nend"
    folder = write_files(
        tmp_path, {"a.csv": 'h,i\n"' + long_text.replace('"', '""') + '",2\n'}
    )
    assert read_all(spark, folder) == {"a.csv": [["h", "i"], [long_text, "2"]]}


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    text = "a,b\n" + '1,"quoted"\n' * 5000 + '2,"two\nlines"\n'
    records_df = read_records(
        spark, list_csv_files(spark, write_files(tmp_path, {"a.csv": text}))
    )
    assert len(records_df.collect()) == 5002
    shuffled_row_counts = plan_metrics(records_df, "shuffleRecordsWritten")
    assert shuffled_row_counts and max(shuffled_row_counts) == 1


def test_unclosed_quote_does_not_merge_following_lines(spark, tmp_path):
    parts = {"a.csv/part-0": 'h\n"x\ny"\n"open\nb\nc\n', "a.csv/part-1": 'h\n"d\ne"\n'}
    files = list_csv_files(spark, write_files(tmp_path, parts))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5"}):
        records = read_records(spark, files).orderBy("record_no").collect()
    assert [(row.record_no, row.text, row.is_closed) for row in records] == [
        (1, "h", True),
        (2, '"x\ny"', True),
        (4, '"open', False),
        (5, "b", False),
        (6, "c", False),
        (7, "h", True),
        (8, '"d\ne"', True),
    ]


def test_handles_crlf_line_endings_and_byte_order_mark(spark, tmp_path):
    contents = {
        "windows.csv": '\ufeffa,b\r\n1,"x\r\ny"\r\n\r\n2,z\r\n',
        "unix.csv": "a,b\n1,z\r\n",
    }
    assert read_all(spark, write_files(tmp_path, contents)) == {
        "windows.csv": [["a", "b"], ["1", "x\r\ny"], ["2", "z"]],
        "unix.csv": [["a", "b"], ["1", "z\r"]],
    }


def test_special_characters_in_file_names_are_treated_literally(spark, tmp_path):
    names = ["a [1]*.csv", "x=1/50%+é.csv", "b{c}.csv"]
    contents = {name: f"h\n{i}\n" for i, name in enumerate(names)}
    actual = read_all(spark, write_files(tmp_path, contents))
    assert actual == {key: parse_csv(text) for key, text in contents.items()}


def test_listing_filters_by_prefix_and_groups_part_files(spark, tmp_path):
    keys = [
        "in/a.csv",
        "in/deep/B.csv.csv",
        "in/c.CSV",
        "in/d.csv.bak",
        "inner.csv",
        "out/e.csv",
    ]
    keys += ["in/big.csv/part-1.csv", "in/big.csv/part-0.csv", "in/big.csv/_SUCCESS"]
    files = list_csv_files(spark, write_files(tmp_path, dict.fromkeys(keys, "")), "in/")
    assert [(file.key, file.table_name, len(file.parts)) for file in files] == [
        ("in/a.csv", "a", 1),
        ("in/big.csv", "big", 2),
        ("in/deep/B.csv.csv", "b", 1),
    ]
