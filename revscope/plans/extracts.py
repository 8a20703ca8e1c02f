"""Extract filtered subsets of a large log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope import filesystem
from revscope.operators.edits import POLITICS_KEYWORD, parse_edits, topic_edits
from revscope.sinks.text import write_records


def extract_topic(
    log: DataFrame, out_dir: str, keyword: str = POLITICS_KEYWORD
) -> DataFrame:
    """Write the edits matching a topic keyword as separate logs for anonymous and registered editors.

    The logs are written to ``out_dir/logs/editor_kind=<kind>`` and are valid input for any job that reads a text log.
    Returns ``(record_id, editor_kind, record_text)``.
    """
    edits = parse_edits(
        log, "record_id", "record_text", "is_anonymous", "category_line"
    )
    editor_kind = F.when(F.col("is_anonymous"), "anonymous").otherwise("registered")
    extract = topic_edits(edits, keyword).select(
        "record_id", editor_kind.alias("editor_kind"), "record_text"
    )
    write_records(
        extract, filesystem.join(out_dir, "logs"), partition_by=["editor_kind"]
    )
    return extract
