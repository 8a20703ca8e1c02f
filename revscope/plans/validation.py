"""Validation job that joins saved counts to external rankings and writes the matches for manual review."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope import filesystem
from revscope.operators.edits import explode_edits_by_kind, parse_edits
from revscope.operators.frames import union_kinds
from revscope.operators.ranking import TOP_K, top_per_group, top_rows
from revscope.reports.comparison import match_counts
from revscope.session import run_concurrently
from revscope.sinks.text import write_tuples
from revscope.sources.rankings import parse_ranking, parse_saved_counts, read_lines
from revscope.workspace import checkpoint, materialize

# Order of the two (name,count) tuples in an output line, by kind.
_MATCH_LAYOUT = {
    "article": ("external_count", "n_edits"),
    "editor": ("n_edits", "external_count"),
}


def run_validation(
    spark: SparkSession,
    article_ranking: str,
    saved_articles: str,
    editor_ranking: str,
    saved_editors: str,
    out_dir: str,
    *,
    newline: str = "\n",
) -> DataFrame:
    """Run ``write_matches`` on four text files or directories."""
    paths = {
        "article_ranking": article_ranking,
        "saved_articles": saved_articles,
        "editor_ranking": editor_ranking,
        "saved_editors": saved_editors,
    }
    filesystem.validate_job_paths(spark, out_dir, **paths)
    lines = {name: read_lines(spark, path, newline) for name, path in paths.items()}
    return write_matches(**lines, out_dir=out_dir)


def write_matches(
    article_ranking: DataFrame,
    saved_articles: DataFrame,
    editor_ranking: DataFrame,
    saved_editors: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Join ranking lines to saved ``(name,count)`` lines on name, skipping malformed lines.

    Overwrites ``article_matches`` and ``editor_matches`` under ``out_dir`` with nested tuple lines
    and returns ``(kind, name, external_count, n_edits)``.
    """
    matches = {
        "article": match_counts(
            parse_saved_counts(saved_articles),
            parse_ranking(article_ranking, "article"),
        ),
        "editor": match_counts(
            parse_saved_counts(saved_editors), parse_ranking(editor_ranking, "editor")
        ),
    }

    def save_matches(kind: str) -> DataFrame:
        materialized = materialize(matches[kind])
        count_structs = [
            F.struct("name", count).alias(f"with_{count}")
            for count in _MATCH_LAYOUT[kind]
        ]
        write_tuples(
            materialized.select(count_structs),
            filesystem.join(out_dir, f"{kind}_matches"),
        )
        return materialized

    written = run_concurrently(
        article_ranking.sparkSession, *(partial(save_matches, kind) for kind in matches)
    )
    return union_kinds(**dict(zip(matches, written)))


def report_then_validate(
    records: DataFrame,
    article_ranking: DataFrame,
    editor_ranking: DataFrame,
    out_dir: str,
    k: int = TOP_K,
) -> DataFrame:
    """Save a log's top articles and editors, then validate the saved files against the external rankings."""
    spark = records.sparkSession
    edits_by_kind = explode_edits_by_kind(parse_edits(records, "title", "editor"))
    counts = edits_by_kind.groupBy("kind", "name").agg(F.count("*").alias("n_edits"))
    top_counts = checkpoint(
        top_per_group(counts, ["kind"], [F.desc("n_edits"), "name"], k)
    )

    def save(kind: str) -> DataFrame:
        path = filesystem.join(out_dir, f"top_{kind}s")
        kind_counts = top_counts.where(F.col("kind") == kind).select("name", "n_edits")
        write_tuples(top_rows(kind_counts, "n_edits", "name", k), path)
        return read_lines(spark, path)

    saved_articles, saved_editors = run_concurrently(
        spark, partial(save, "article"), partial(save, "editor")
    )
    matches = write_matches(
        article_ranking, saved_articles, editor_ranking, saved_editors, out_dir
    )
    return matches.select("kind", "name", "n_edits", "external_count")
