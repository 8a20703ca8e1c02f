"""Test corpus builders and brute-force reference helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Callable, Sequence
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.tables import SCHEMAS
from revscope.sources.tables import table_path
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_df

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "kept",
    "removed",
    "count",
    "node",
    "word",
    "host",
    "slot",
    "position",
    "first",
    "group",
)


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a heavily skewed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows(rng: random.Random) -> list[tuple]:
    """Return rows with null or duplicate IDs; null, blank, huge or repetitive text; and odd whitespace and Unicode."""
    text = random_text(rng, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n\v\f"),
        (None, None),
        (None, text),
        (-9004, text.upper()),
        (9005, duplicate_text := random_text(rng, 50)),
        (9005, duplicate_text),
        (9006, random_text(rng, 40)),
        (9006, random_text(rng, 40)),
        (9007, "x" * 300_000),
        (9008, "\n".join(random_text(rng, 3000, 10**7) for _ in range(20))),
        (9009, "la " * 2000),
        (9010, "É é \x00 a\x00\x1c İΣ \U0001f600 é"),
        (2**63 - 2, "one"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names. Operators must pass them through unchanged."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_docs(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows with the conflicting columns added."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", list(rows))
    ).repartition(3)


def assert_kept(filtered_df: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that a filter retained exactly the expected ``(doc_id, text)`` rows, with other columns intact."""
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        collect_rows(filtered_df), [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return words_of((text or "").translate(_ASCII_LOWERCASE_MAP))


def are_similar(a: set, b: set, percent: int = 80) -> bool:
    """Return whether both sets are non-empty and their Jaccard similarity meets the ``percent`` threshold."""
    return bool(a and b) and 100 * (n_common := len(a & b)) >= percent * (
        len(a) + len(b) - n_common
    )


def reference_components(
    items: Sequence, has_edge: Callable
) -> tuple[list[set[int]], list[int]]:
    """Compare all pairs and return each item's connected component (as a set of indexes) and degree."""
    components = [{index} for index in range(len(items))]
    degrees = [0] * len(items)
    for a, b in combinations(range(len(items)), 2):
        if has_edge(items[a], items[b]):
            degrees[a] += 1
            degrees[b] += 1
            if components[a] is not components[b]:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    return components, degrees


def smallest_id(rows: Sequence[tuple], indexes: set[int]) -> int | None:
    """Return the minimum non-null ID among the rows at ``indexes``, or None if there is none."""
    return min(
        (rows[index][0] for index in indexes if rows[index][0] is not None),
        default=None,
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as a SQL query over the corpus tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(collect_rows(result), expected.fetchall())
