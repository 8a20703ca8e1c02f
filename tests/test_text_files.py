"""Round-trip tests for the text readers and writers. All names and malformed records are synthetic."""

import bz2
import re
from datetime import date

import pytest

from revscope.functions.records import FIELDS
from revscope.operators.edits import parse_edits
from revscope.session import session_settings
from revscope.sinks.text import (
    publish_delimited,
    publish_tuples,
    write_records,
    write_tuples,
)
from revscope.sources.log_text import read_dump_records, read_records
from revscope.sources.rankings import (
    parse_ranking,
    parse_saved_counts,
    filter_invalid_lines,
)
from revscope.sources.tables import read_log
from tests.compare import assert_same_rows, read_report_lines, collect_rows
from tests.made_up import (
    EDGE_CASE_NAMES,
    generate_edge_case_tables,
    make_df,
    make_record,
)


def override_split_size(spark, n_bytes):
    return session_settings(spark, {"spark.sql.files.maxPartitionBytes": str(n_bytes)})


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_well_formed_records_are_read_intact_across_input_splits(
    spark, tmp_path, newline
):
    records = [make_record(revision_id=i) for i in range(40)]
    (tmp_path / "log.txt").write_bytes(
        "\n\n".join(records).replace("\n", newline).encode()
    )
    with override_split_size(spark, 131):
        assert_same_rows(
            collect_rows(read_records(spark, str(tmp_path), newline)),
            [(text,) for text in records],
        )


def test_log_round_trip_preserves_edits(spark, awkward_dir, tmp_path):
    log = read_log(spark, awkward_dir)
    fields = [name for name in FIELDS if name != "category_line"]
    write_records(log, str(tmp_path))
    with override_split_size(spark, 1000):
        actual = collect_rows(parse_edits(read_records(spark, str(tmp_path)), *fields))
    assert actual == collect_rows(parse_edits(log, *fields))


def dump_records(spark, dump_dir, block_size):
    """Read dumps with the given split size and collect their records.

    The reader scans eagerly, so the split size applies only to the dumps, not to the table it materializes.
    """
    with override_split_size(spark, block_size):
        records = read_dump_records(spark, str(dump_dir))
    assert not any(str(dump_dir) in path for path in records.inputFiles())
    return collect_rows(records)


def reference_split_records(text):
    return re.findall(r"[^\n]+(?:\n[^\n]+)*", text.replace("\r\n", "\n"))


@pytest.mark.parametrize("block_size", [37, 400, 10**6])
def test_dump_reader_returns_each_record_exactly_once(spark, tmp_path, block_size):
    dumps = {
        name: text or ""
        for name, text in generate_edge_case_tables(seed=2)["dump_files"]
    }
    for name, text in dumps.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        (name, record)
        for name, text in dumps.items()
        for record in reference_split_records(text)
    ]
    assert_same_rows(dump_records(spark, tmp_path, block_size), expected)


def test_dump_reader_handles_single_byte_splits(spark, tmp_path):
    text = "\na\nb\n\n\nc\r\n\r\nd\r\ne\n \nf\n\n\n\ng"
    (tmp_path / "dump").write_bytes(text.encode())
    assert dump_records(spark, tmp_path, 1) == [
        ("dump", record) for record in ["a\nb", "c", "d\ne\n \nf", "g"]
    ]


@pytest.mark.parametrize("block_size", [1, 10**6])
def test_bare_carriage_return_is_not_a_line_ending(spark, tmp_path, block_size):
    dumps = {
        "bare": "a\r\n\r\nb\r",
        "alone": "a\n\n\r",
        "whole": "a\r\n\r\nb\r\n",
        "inside": "\na\rb\r\r\n\nc",
    }
    for name, text in dumps.items():
        (tmp_path / name).write_bytes(text.encode())
    actual = dump_records(spark, tmp_path, block_size)
    assert_same_rows(
        actual,
        [
            (name, record)
            for name, text in dumps.items()
            for record in reference_split_records(text)
        ],
    )


@pytest.mark.parametrize("name", ["_b.txt", ".c.txt", "d.txt._COPYING_", "2014/_e.txt"])
def test_dump_ignored_by_spark_raises_error_with_file_name(spark, tmp_path, name):
    (tmp_path / "2014").mkdir()
    (tmp_path / name).write_text(make_record())
    with pytest.raises(ValueError, match=re.escape(name)):
        read_dump_records(spark, str(tmp_path))


def test_compressed_dumps_with_same_file_name_are_read_separately(spark, tmp_path):
    for folder in ("one", "two"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "dump.bz2").write_bytes(bz2.compress(b"a\n\nb"))
    assert [
        text for _, text in collect_rows(read_dump_records(spark, str(tmp_path)))
    ] == ["a", "a", "b", "b"]


def test_write_tuples_serializes_nested_structs_and_nulls(spark, tmp_path):
    df = make_df(
        spark,
        "pair struct<name: string, n: bigint>, day date, share double",
        [(("a,b", 7), None, 0.25)],
    )
    write_tuples(df, str(tmp_path))
    assert read_report_lines(tmp_path) == ["((a,b,7),null,0.25)"]


@pytest.mark.parametrize("publish", [publish_tuples, publish_delimited])
def test_report_round_trip_preserves_edge_case_names(spark, tmp_path, publish):
    rows = [
        (day, name, 2**40)
        for name in EDGE_CASE_NAMES
        for day in (None, date(2014, 1, 2))
    ]
    assert_same_rows(
        collect_rows(
            publish(
                make_df(spark, "day date, name string, n bigint", rows), str(tmp_path)
            )
        ),
        rows,
    )


def test_publish_tuples_rejects_multiple_string_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="ambiguous"):
        publish_tuples(
            make_df(spark, "a string, b string", [("x,y", "z")]), str(tmp_path)
        )


def test_saved_counts_split_at_the_last_comma(spark):
    lines = [
        "(Paris,_Texas,7)",
        "(Up_(film),3)",
        "(,5000000000)",
        "(a,-1)",
        "(a,1",
        "(a,1)\r",
        "(7)",
        "",
        None,
    ]
    counts = parse_saved_counts(
        make_df(spark, "line_text string", [(line,) for line in lines])
    )
    assert collect_rows(counts) == [
        ("", 5_000_000_000),
        ("Paris,_Texas", 7),
        ("Up_(film)", 3),
    ]


def test_trailing_semicolons_are_not_fields(spark):
    lines = make_df(
        spark,
        "line_text string",
        [("1;Ann;1,234;;",), ("2;Bob;;note",), ("3;Cy;;",), (None,)],
    )
    assert collect_rows(parse_ranking(lines, "editor")) == [
        ("Ann", "1,234"),
        ("Bob", ""),
    ]
    assert collect_rows(filter_invalid_lines(lines, "editor")) == [("3;Cy;;",), (None,)]
