"""Test data builders. All names, addresses and malformed records are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revscope.functions.records import LINE_TAGS
from revscope.sources.tables import SCHEMAS, table_path

NOON = datetime(2012, 6, 1, 12)

# U+FF21 sorts before U+10330 by code point, but after it in UTF-16.
EDGE_CASE_NAMES = [
    "",
    "a,b",
    "(c)",
    "d;e",
    '"f"',
    "g\\",
    "null",
    "#h",
    "\ti\r",
    "é",
    "e\u0301",
    "\uff21",
    "\U00010330",
]
TITLES = EDGE_CASE_NAMES + [f"Page_{i}" for i in range(14)]
EDITORS = EDGE_CASE_NAMES + [
    "IP:Cy",
    "ip:192.0.2.1",
    "ip:192.0.2.2",
    "ip:",
    "Page_1",
    "Group_1",
]
CATEGORIES = (
    EDGE_CASE_NAMES
    + ["Geopolitics", "Politics", "CATEGORY_x", "50%"]
    + [f"Group_{n}" for n in range(14)]
)
LINKS = [
    "HTTP://WWW.A.example:80/x",
    "https://a.example?q",
    "www.www.b.example#top",
    "http://http://c.example",
    "ftp://d.example",
    "É.example",
    "http://www./",
    "",
    None,
]
# The first two fall around New York's daylight saving transitions, where an hour is skipped or repeated.
HISTORY_STARTS = [
    datetime(2012, 3, 11, 1, 30),
    datetime(2012, 11, 4, 0, 30),
    datetime(2012, 12, 31, 23),
    datetime(2013, 1, 30, 23, 30),
    datetime(2013, 6, 1),
]
LOG_STARTS = [
    datetime(2014, 3, 9, 1, 30),
    datetime(2014, 11, 2, 0, 30),
    datetime(1969, 12, 31, 23, 30),
]
EDGE_CASE_TIMESTAMPS = [
    "junk",
    "2014-02-30T10:00:00Z",
    "2014-02-03T24:00:00Z",
    "2014-02-03T23:59:60Z",
    "2014-02-03",
    "2014-2-3T10:00:00Z",
    "2014-02-03T10:00:00",
    "2014-02-03T10:00:00Z\r",
    "0000-01-01T00:00:00Z",
    "0001-02-01T00:00:00Z",
    "1582-10-10T00:00:00Z",
    "9999-12-01T00:00:00Z",
]


def _arrow_table(ddl: str, rows: list) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(spark: SparkSession, ddl: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. ``ddl`` is a DDL schema string or a table name."""
    ddl = SCHEMAS.get(ddl, ddl)
    return spark.createDataFrame(_arrow_table(ddl, rows), ddl)


def write_file(path: Path, table: str, rows: list) -> None:
    """Write rows to a single Parquet file using the given table's schema."""
    pq.write_table(_arrow_table(SCHEMAS[table], rows), path)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        write_file(Path(table_path(str(data_dir), name)), name, tables.get(name, []))
    return str(data_dir)


def make_record(
    title="Alpha",
    editor="Ann",
    stamp="2014-01-01T10:00:00Z",
    revision_id=1,
    **overrides: str,
) -> str:
    """Build the text of a valid record. Keyword arguments such as ``CATEGORY="A B"`` set its tagged lines."""
    values = {
        "REVISION": f"1 {revision_id} {title} {stamp} {editor} 7",
        "MINOR": "0",
        "TEXTDATA": "10",
        **overrides,
    }
    return "\n".join(
        f"{tag} {values[tag]}" if tag in values else tag for tag in LINE_TAGS
    )


def make_log(
    spark: SparkSession, *texts: str | None, received_at=datetime(2014, 1, 1, 11)
) -> DataFrame:
    """Create a revision log DataFrame from record texts, numbered from 1."""
    return make_df(
        spark,
        "revision_log",
        [(n, received_at, text) for n, text in enumerate(texts, start=1)],
    )


def make_history(spark: SparkSession, *revisions: dict) -> DataFrame:
    """Create a revisions DataFrame. By default, rows share a title and editor and are one minute apart."""
    rows = [
        {
            "revision_id": n,
            "title": "Alpha",
            "editor": "Ann",
            "edited_at": NOON + timedelta(minutes=n),
            **overrides,
        }
        for n, overrides in enumerate(revisions, start=1)
    ]
    return make_df(spark, "revisions", rows)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate random rows for every table, using low-cardinality values to force duplicates and ties."""
    rng = random.Random(seed)
    counts = [
        "7",
        "7",
        "3",
        "1,234",
        " 12 ",
        "12+",
        "n/a",
        "",
        "-4",
        "9" * 18,
        "9" * 19,
    ]
    malformed = [None, "", ";;;", "rank;name", "(a,1", "a,1)", "(1)", "(a,1) "]

    def generate_lines(template: str, names: list[str]) -> list[tuple]:
        name_variants = names + [name.replace("_", " ") for name in names]
        formatted = [
            template.format(rng.choice(name_variants), rng.choice(counts))
            for _ in range(60)
        ]
        return [(line,) for line in malformed + formatted]

    terms = [
        "politic",
        "Politics",
        "%",
        ".",
        "(c)",
        "Group_1",
        "\U00010330",
        "GORY_x",
        "",
        None,
    ]
    return {
        "revision_log": _generate_log(rng),
        "dump_files": _generate_dumps(rng),
        "revisions": _generate_history(rng),
        "article_ranking": generate_lines("1;{};main;;{};;", TITLES),
        "editor_ranking": generate_lines("1;{};{}", EDITORS),
        "saved_article_counts": generate_lines("({},{})", TITLES),
        "saved_editor_counts": generate_lines("({},{})", EDITORS),
        "editor_labels": [
            (name, rng.choice([True, False, None]), date(2014 + n % 2, 6, 1))
            for n, name in enumerate(EDITORS)
        ],
        "topic_terms": [
            (rng.choice(["politics", "arts", "sport", "", None]), rng.choice(terms))
            for _ in range(25)
        ],
    }


def _random_skewed_name(rng: random.Random, names: list[str], rare_prefix: str) -> str:
    """Sample a name with skew: one hot key a third of the time, and occasionally a rare name."""
    return rng.choices(
        [names[-1], rng.choice(names), f"{rare_prefix}{rng.randrange(40)}"], [3, 5, 1]
    )[0]


def _random_timestamp(rng: random.Random, starts: list[datetime]) -> datetime:
    days = rng.choice([0, 0, 0, 0, 1, 2, 7, 28, 29, 30, 31])
    return rng.choice(starts) + timedelta(
        days=days, minutes=10 * rng.randrange(16), seconds=rng.choice([0, 0, 1])
    )


def _generate_record(rng: random.Random, edited_at: datetime) -> str | None:
    text = make_record(
        title=_random_skewed_name(rng, TITLES, "Stub_"),
        editor=_random_skewed_name(rng, EDITORS, "Guest_"),
        stamp=(
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.15
            else f"{edited_at.isoformat()}Z"
        ),
        revision_id=(
            rng.choice(["x", "+1", "٣", "9" * 19])
            if rng.random() < 0.1
            else rng.randrange(500, 800)
        ),
        CATEGORY=" ".join(rng.choices(CATEGORIES, k=rng.randrange(4))),
        MAIN=" ".join(rng.choices(TITLES, k=rng.randrange(3))),
        COMMENT=rng.choice(["", "politic", " two  spaces "]),
        MINOR=rng.choice(["0", "1", "1 x", " 1", "yes"]),
        TEXTDATA=rng.choice(["10", "007", "-1", "1.5", ""]),
    )
    lines = text.split("\n")
    malformed = [
        None,
        "",
        "\n" + text,
        "\n\n" + text,
        text + "\n",
        " " + text,
        text.replace(" 7\n", "   \n", 1),
        text.replace("\nCATEGORY", "\npolitic", 1),
        text.replace("\nCATEGORY", "\n CATEGORY", 1),
        text.replace("\nIMAGE", "\n", 1),
        " ".join(lines[0].split(" ")[:5]) + "  \n" + lines[1],
        "\n".join(lines[: rng.choice([1, 2, 10, 11, 12])]),
    ]
    return rng.choice(malformed) if rng.random() < 0.25 else text


def _generate_log(rng: random.Random) -> list[tuple]:
    deliveries = []
    for _ in range(450):
        edited_at = _random_timestamp(rng, LOG_STARTS)
        delay = timedelta(hours=rng.choice([-1, 1, 1, 24, 25, 2000]))
        deliveries.append(
            (edited_at.replace(second=0) + delay, _generate_record(rng, edited_at))
        )
    deliveries += rng.choices(deliveries, k=50)
    return rng.sample(
        [(i, *delivery) for i, delivery in enumerate(deliveries)], len(deliveries)
    )


def _generate_dumps(rng: random.Random) -> list[tuple]:
    dumps = [("null.txt", None), ("empty.txt", ""), ("blank.txt", "\n\r\n\n")]
    for name in ["plain.txt", "a b+c%20é.txt", "crlf.txt", "cut.txt"]:
        records = [
            _generate_record(rng, _random_timestamp(rng, LOG_STARTS)) or ""
            for _ in range(15)
        ]
        text = "".join(text + "\n" * rng.choice([2, 2, 3, 4, 5]) for text in records)
        dumps.append(
            (
                name,
                {"crlf.txt": text.replace("\n", "\r\n"), "cut.txt": text[:-70]}.get(
                    name, text
                ),
            )
        )
    return dumps


def _generate_history(rng: random.Random) -> list[dict]:
    def sample_array(names: list, max_size: int) -> list | None:
        return (
            None
            if rng.random() < 0.1
            else rng.choices([*names, None], k=rng.randrange(max_size + 1))
        )

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    # Reuse a few states per title to produce reverts and edit wars.
    states: dict[tuple, dict] = {}
    rows = []
    for revision_id in range(600):
        title = _random_skewed_name(rng, TITLES, "Stub_")
        state = {
            "text_size": rng.choice([0, 10, 10, 500]),
            "categories": sample_array(CATEGORIES, 3),
            "main_links": sample_array([*TITLES, *(f"Stub_{i}" for i in range(45))], 3),
        }
        edited_at = _random_timestamp(rng, HISTORY_STARTS) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1, 999_999])
        )
        rows.append(
            {
                **states.setdefault((title, rng.randrange(3)), state),
                **({"text_size": None} if rng.random() < 0.05 else {}),
                "revision_id": revision_id,
                "article_id": maybe_null(len(title)),
                "title": title,
                "edited_at": maybe_null(edited_at),
                "editor": _random_skewed_name(rng, EDITORS, "Guest_"),
                "images": sample_array(EDGE_CASE_NAMES, 2),
                "templates": sample_array(EDGE_CASE_NAMES, 3),
                "external_links": sample_array(LINKS, 3),
                "comment_text": rng.choice([None, "", "tidy up"]),
                "is_minor": rng.choice([None, True, False]),
            }
        )
    rows += rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))
