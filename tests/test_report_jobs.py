"""Tests that compare the output files of the report and validation jobs with hand-computed results."""

import pytest

from revscope import cli
from revscope.plans.report_suite import run_report_suite
from revscope.plans.validation import report_then_validate, run_validation
from revscope.reports import editors, queries
from tests.compare import read_report_lines, collect_rows
from tests.made_up import NOON, make_df, make_log, make_record, write_tables

# Synthetic log. Revision 5 has no editor; revision 7 has an invalid timestamp and only a header line.
RECORDS = [
    "REVISION 1 1 Alpha 2006-01-01T00:00:00Z Ann 1\nCATEGORY A B A",
    "REVISION 1 2 Alpha 2006-01-01T23:59:59Z ip:192.0.2.1 ip:192.0.2.1\nCATEGORY Geopolitics",
    "REVISION 2 3 Paris,_Texas 2006-01-02T05:00:00Z Ann 1\nCATEGORY Politics  C C A",
    "REVISION 3 4 Beta 2006-01-02T06:00:00Z Bob\nCATEGORY\nCOMMENT politic",
    "REVISION 3 5 Beta 2006-01-02T07:00:00Z  \nCATEGORY A",
    "REVISION 4 6 Gamma 2006-01-03T00:00:00Z IP:Cy 3\nCATEGORY A B C",
    "REVISION 4 7 Gamma junk Bob 2",
]
RANKINGS = {
    "top_articles": ["(Alpha,2)", "(Gamma,2)", "(Beta,1)", "(Paris,_Texas,1)"],
    "top_editors": ["(Ann,2)", "(Bob,2)", "(IP:Cy,1)"],
    "top_categories": ["(A,2)", "(B,2)", "(C,2)", "(Geopolitics,1)", "(Politics,1)"],
}
UNORDERED = {
    "editor_focus_share": [f"({2 / 3},{1 - 2 / 3})"],
    "top_article_category_counts": [
        "(A,3)",
        "(B,2)",
        "(C,2)",
        "(Geopolitics,1)",
        "(Politics,1)",
    ],
    "topic_edits_per_day": ["(2006-01-01,1)"],
    "anonymous_share": [f"2015;{1 / 6};{1 - 1 / 6}"],
    "editor_activity_summary": [f"2015;3;0;0;0;0;0;0;{5 / 3}"],
    "registered_edits_per_day": ["2006-01-01;1", "2006-01-02;2", "2006-01-03;1", ";1"],
    "top_editor_edits_per_day": [
        "2006-01-01;Ann;1",
        "2006-01-02;Ann;1",
        "2006-01-02;Bob;1",
        "2006-01-03;IP:Cy;1",
        ";Bob;1",
    ],
}
ARTICLE_LINES = [
    "rank;title",
    "1;Paris,_Texas;main;3;1,234",
    "2;Alpha;main;;9",
    "3;Alpha;main;;n/a",
    "4;alpha;;;1",
]
EDITOR_LINES = ["1;Bob;12+;steward", "2;Ann;", "3;Dee;5"]
ARTICLE_MATCHES = [
    "((Alpha,9),(Alpha,2))",
    "((Alpha,n/a),(Alpha,2))",
    "((Paris,_Texas,1,234),(Paris,_Texas,1))",
]
EDITOR_MATCHES = ["((Bob,2),(Bob,12+))"]


def write_text_file(path, lines, separator="\n"):
    path.write_text(separator.join(lines))
    return str(path)


def test_suite_writes_ten_reports_and_overwrites_previous_output(spark, tmp_path):
    out = tmp_path / "out"
    run_report_suite(
        spark,
        write_text_file(tmp_path / "old.txt", ["REVISION 9 9 Old junk Dee"]),
        str(out),
    )
    metrics = run_report_suite(
        spark, write_text_file(tmp_path / "log.txt", RECORDS, "\n\n"), str(out)
    )

    assert {report_dir.name for report_dir in out.iterdir()} == {*RANKINGS, *UNORDERED}
    assert {name: read_report_lines(out / name) for name in RANKINGS} == RANKINGS
    assert {
        name: sorted(read_report_lines(out / name)) for name in UNORDERED
    } == UNORDERED
    metric_rows = collect_rows(metrics)
    assert len(metric_rows) == 41
    assert ("top_editor_edits_per_day", "null;Bob", 1, 1.0) in metric_rows
    assert ("editor_activity_summary", "", 9, 5 / 3) in metric_rows


@pytest.mark.parametrize(
    ("option", "separator"), [("--crlf", "\r\n\r\n"), ("--tolerant", "\r\n\n\n")]
)
def test_alternative_line_endings_produce_same_reports(
    spark, tmp_path, option, separator
):
    log_path = write_text_file(
        tmp_path / "log.txt",
        [text.replace("\n", "\r\n") for text in RECORDS],
        separator,
    )
    cli.main(["reports", log_path, str(tmp_path), option], spark)
    assert {name: read_report_lines(tmp_path / name) for name in RANKINGS} == RANKINGS


@pytest.mark.parametrize(
    ("separator", "newline"), [("\n\n\n", "\n"), ("\r\n\r\n", "\n"), ("\n\n", "\r\n")]
)
def test_mismatched_record_delimiter_fails_before_writing(
    spark, tmp_path, separator, newline
):
    log_path = write_text_file(tmp_path / "log.txt", [make_record()] * 100, separator)
    with pytest.raises(
        ValueError, match="only 1 records can be read, and 99 records follow"
    ):
        run_report_suite(spark, log_path, str(tmp_path / "out"), newline=newline)
    assert not (tmp_path / "out").exists()


def test_logs_warning_with_dropped_record_count(spark, tmp_path, caplog):
    run_report_suite(
        spark,
        write_text_file(tmp_path / "log.txt", [*RECORDS, "\n" + make_record()], "\n\n"),
        str(tmp_path / "out"),
    )
    assert (
        "dropped 2 of 8 records" in caplog.text
        and "1 records follow extra blank lines" in caplog.text
    )


def test_standalone_reports_match_suite_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, revision_log=[(i, NOON, text) for i, text in enumerate(RECORDS)]
    )
    list_reports = {
        "editor_category_list": [
            "(Ann,A B C Politics)",
            "(IP:Cy,A B C)",
            "(ip:192.0.2.1,Geopolitics)",
        ]
    }
    for name, lines in (RANKINGS | UNORDERED | list_reports).items():
        getattr(queries, name)(spark, data_dir, str(tmp_path / "out"))
        assert sorted(read_report_lines(tmp_path / "out" / name)) == sorted(lines)


def test_empty_log_produces_null_shares(spark, tmp_path):
    metrics = run_report_suite(
        spark, write_text_file(tmp_path / "log.txt", []), str(tmp_path / "out")
    )
    assert read_report_lines(tmp_path / "out" / "editor_focus_share") == ["(null,null)"]
    assert [
        row[3] for row in collect_rows(metrics.where("report = 'anonymous_share'"))
    ] == [2015.0, None, None]


def test_jobs_fail_before_writing_when_a_path_is_missing(spark, tmp_path):
    existing_path = write_text_file(tmp_path / "in.txt", [])
    missing_path = str(tmp_path / "absent")
    out = tmp_path / "out"
    with pytest.raises(FileNotFoundError, match="log_path"):
        run_report_suite(spark, missing_path, str(out))
    with pytest.raises(ValueError, match="out_dir"):
        run_report_suite(spark, existing_path, "")
    with pytest.raises(FileNotFoundError, match="saved_editors"):
        run_validation(
            spark, existing_path, existing_path, existing_path, missing_path, str(out)
        )
    assert not out.exists()


def test_cli_chains_reports_into_validation(spark, tmp_path):
    out = tmp_path / "out"
    cli.main(
        [
            "reports",
            write_text_file(tmp_path / "log.txt", RECORDS, "\n\n"),
            str(out),
            "--year",
            "2006",
        ],
        spark,
    )
    article_csv = write_text_file(tmp_path / "a.csv", ARTICLE_LINES)
    editor_csv = write_text_file(tmp_path / "e.csv", EDITOR_LINES)
    cli.main(
        [
            "validate",
            article_csv,
            str(out / "top_articles"),
            editor_csv,
            str(out / "top_editors"),
            str(out),
        ],
        spark,
    )

    assert read_report_lines(out / "anonymous_share")[0].startswith("2006;")
    assert sorted(read_report_lines(out / "article_matches")) == ARTICLE_MATCHES
    assert read_report_lines(out / "editor_matches") == EDITOR_MATCHES


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "top_editors: The 20 accounts" in capsys.readouterr().out
    cli.main(["query", "top_editors", small_dir, str(tmp_path)], spark)
    assert spark.read.parquet(str(tmp_path / "top_editors.parquet")).count() == len(
        read_report_lines(tmp_path / "top_editors")
    )


def test_report_then_validate_writes_rankings_and_matches(spark, tmp_path):
    rankings = [
        make_df(spark, "line_text string", list(zip(lines)))
        for lines in (ARTICLE_LINES, EDITOR_LINES)
    ]
    report_then_validate(make_log(spark, *RECORDS), *rankings, str(tmp_path))
    assert read_report_lines(tmp_path / "top_articles") == RANKINGS["top_articles"]
    assert read_report_lines(tmp_path / "top_editors") == RANKINGS["top_editors"]
    assert sorted(read_report_lines(tmp_path / "article_matches")) == ARTICLE_MATCHES
    assert read_report_lines(tmp_path / "editor_matches") == EDITOR_MATCHES


def test_wide_export_writes_header_and_one_row(spark, small_dir, tmp_path):
    row = queries.pivot_counts_wide(spark, small_dir, str(tmp_path)).first()
    expected = ["YEAR;politics;arts;music;places;nature;sport", ";".join(map(str, row))]
    assert read_report_lines(tmp_path / "pivot_counts_wide") == expected


def test_histogram_bounds_are_inclusive_and_counts_are_64_bit(spark):
    totals = [1, 5, 6, 10, 11, 15, 16, 20, 21, 25, 26, 30, 31, 2**40]
    counts = make_df(spark, "n_edits bigint", [(total,) for total in totals])
    assert collect_rows(editors.activity_histogram(counts)) == [(2,) * 7]
    assert collect_rows(editors.registered_totals(counts)) == [(14, sum(totals))]
    assert editors.activity_histogram(counts, bounds=[1, 100]).first().asDict() == {
        "n_0_1": 1,
        "n_2_100": 12,
        "n_101_plus": 1,
    }
