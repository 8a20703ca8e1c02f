"""Tests for parsing fields from raw records. The malformed records are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from revscope.functions.names import link_host
from revscope.functions.records import FIELDS
from revscope.operators.edits import filter_invalid_records, parse_edits, valid_records
from tests.made_up import make_df, make_log, make_record


def parse_single_record(spark, text, *fields):
    return tuple(parse_edits(make_log(spark, text), *fields).first())


def test_parses_all_fields_of_valid_record(spark):
    lines = {
        "CATEGORY": "B  A B ",
        "IMAGE": "i.png",
        "MAIN": "M",
        "TALK": "T",
        "USER": "U",
        "USER_TALK": "V",
        "OTHER": "Qaa:O",
        "EXTERNAL": "http://a.example",
        "TEMPLATE": "Box",
        "COMMENT": " two  words ",
        "MINOR": "1",
        "TEXTDATA": "042",
    }
    text = make_record(
        "Paris,_Texas", "ip:192.0.2.1", "2014-03-09T02:30:00Z", 5_000_000_000, **lines
    )
    assert dict(zip(FIELDS, parse_single_record(spark, text, *FIELDS))) == {
        "article_id": 1,
        "revision_id": 5_000_000_000,
        "title": "Paris,_Texas",
        "ts_text": "2014-03-09T02:30:00Z",
        "day": date(2014, 3, 9),
        "edited_at": datetime(2014, 3, 9, 2, 30),
        "editor": "ip:192.0.2.1",
        "editor_id": "7",
        "is_anonymous": True,
        "category_line": "CATEGORY B  A B ",
        "categories": ["B", "A", "B"],
        "images": ["i.png"],
        "main_links": ["M"],
        "talk_links": ["T"],
        "user_links": ["U"],
        "user_talk_links": ["V"],
        "other_links": ["Qaa:O"],
        "external_links": ["http://a.example"],
        "templates": ["Box"],
        "comment_text": " two  words ",
        "is_minor": True,
        "text_size": 42,
    }


def test_valid_record_requires_six_header_tokens(spark):
    valid = ["a b c d e f", "     f", "a b c d e \t"]
    invalid = [
        "a b c d e",
        "a b c d e   ",
        "a b c d e\nf g",
        "\na b c d e f",
        "a\tb\tc\td\te\tf",
        "",
        None,
    ]
    log = make_log(spark, *valid, *invalid)
    assert [row.record_text for row in valid_records(log).collect()] == valid
    assert [row.record_text for row in filter_invalid_records(log).collect()] == invalid


def test_double_space_shifts_subsequent_fields(spark):
    assert parse_single_record(
        spark, "REVISION 1 2  Alpha junk Ann", "title", "ts_text", "editor"
    ) == ("", "Alpha", "junk")


def test_missing_lines_parse_as_empty_arrays_and_nulls(spark):
    fields = [
        "editor_id",
        "categories",
        "templates",
        "comment_text",
        "is_minor",
        "text_size",
    ]
    assert parse_single_record(spark, "REVISION 1 2 Alpha junk Ann", *fields) == (
        None,
        [],
        [],
        None,
        None,
        None,
    )


def test_tags_are_skipped_by_position_not_by_name(spark):
    assert parse_single_record(
        spark, "X 1 2 Alpha junk Ann\nWRONG CATEGORY_x", "categories"
    ) == (["CATEGORY_x"],)
    assert parse_single_record(
        spark, "X 1 2 Alpha junk Ann\n CATEGORY A", "categories"
    ) == (["CATEGORY", "A"],)


@pytest.mark.parametrize(
    ("stamp", "day", "edited_at"),
    [
        ("0001-01-01T00:00:00Z", date(1, 1, 1), datetime(1, 1, 1)),
        ("2012-02-29T23:59:59Z", date(2012, 2, 29), datetime(2012, 2, 29, 23, 59, 59)),
        ("2014-02-03T24:00:00Z", date(2014, 2, 3), None),
        ("2014-02-03T23:59:60Z", date(2014, 2, 3), None),
        ("2014-02-03T10:00:00", date(2014, 2, 3), None),
        ("2014-02-03", date(2014, 2, 3), None),
        ("2014-02-29T10:00:00Z", None, None),
        ("2014-2-3T10:00:00Z", None, None),
        ("0000-01-01T00:00:00Z", None, None),
    ],
)
def test_dates_and_timestamps_are_parsed_strictly(spark, stamp, day, edited_at):
    edits = parse_edits(make_log(spark, make_record(stamp=stamp)), "day", "edited_at")
    assert edits.toArrow().to_pylist() == [{"day": day, "edited_at": edited_at}]


def test_numeric_fields_accept_up_to_eighteen_ascii_digits(spark):
    raw_ids = ["9" * 18, "0" * 19, "+1", "-1", "1.0", "1\r", "٣"]
    edits = parse_edits(
        make_log(spark, *[make_record(revision_id=raw_id) for raw_id in raw_ids]),
        "revision_id",
    )
    assert [row.revision_id for row in edits.collect()] == [10**18 - 1] + [None] * 6


def test_link_host_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTPS://WWW.A.Example:80/x": "a.example",
        "a.example?q=http://b.example": "a.example",
        "www.www.a.example#top": "www.a.example",
        "ftp://a.example": "ftp",
        "http://É.Example": "É.example",
        "http://www./": "",
    }
    links = make_df(spark, "link string", [(link,) for link in expected_hosts])
    assert (
        dict(links.select("link", link_host(F.col("link"))).collect()) == expected_hosts
    )
