"""Split log text into records.

Strict parsing uses exactly one blank line as the delimiter and needs only a scan. Lenient parsing,
for dumps of unknown origin, treats any sequence of consecutive non-empty lines as a record.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope import filesystem
from revscope.workspace import materialize

# Glob for the file names that Spark's file listing ignores.
_IGNORED_FILES_GLOB = "{_*,.*,*._COPYING_}"
_BOM_BYTES = 3


def read_records(spark: SparkSession, path: str, newline: str = "\n") -> DataFrame:
    """Read ``(record_text)`` from files whose records are separated by exactly one blank line.

    Line endings within records are normalized from ``newline`` to LF. With consecutive blank lines,
    the result depends on Spark's input split boundaries; use ``read_dump_records`` for such files.
    """
    text = F.col("value")
    if newline != "\n":
        text = F.replace(text, F.lit(newline), F.lit("\n"))
    return spark.read.text(path, lineSep=newline * 2).select(text.alias("record_text"))


def records_from_blobs(blobs: DataFrame, column: str) -> DataFrame:
    """Explode a multi-record text column into ``record_no`` (1-based) and ``record_text``.

    Uses strict parsing, so a third consecutive LF is kept at the start of the next record.
    """
    other_columns = [name for name in blobs.columns if name != column]
    record_texts = F.array_remove(F.split(column, "\n\n"), "")
    records = blobs.select(
        *other_columns, F.posexplode(record_texts).alias("record_no", "record_text")
    )
    return records.withColumn("record_no", F.col("record_no") + 1)


def read_dump_records(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, record_text)`` from files with any mix of LF, CRLF and extra blank lines.

    Files are read incrementally. Records are assembled during the scan, within each chunk (the lines
    of one file split in one Arrow batch). Only a chunk's first and last group of lines can belong to a
    record that crosses a chunk boundary, so only those lines are shuffled and reassembled per file.

    Spark cannot read files whose names start with ``_`` or ``.``, so a ``ValueError`` listing them is raised.
    """
    _reject_ignored_files(spark, path)
    fragments = materialize(
        _assemble_inner_records(_read_lines(spark, path)), "at_edge"
    )
    inner_records = fragments.where("NOT at_edge").select(
        "file", F.col("text").cast("string").alias("record_text")
    )
    records = inner_records.unionByName(
        _assemble_boundary_records(fragments.where("at_edge"))
    )
    return records.select(_base_name(F.col("file")).alias("file_name"), "record_text")


def _reject_ignored_files(spark: SparkSession, path: str) -> None:
    ignored = (
        [path]
        if filesystem.is_file(spark, path)
        and path.rpartition("/")[2].startswith(("_", "."))
        else []
    )
    while filesystem.find_last_match(spark, child_glob := filesystem.join(path, "*")):
        ignored += filesystem.matches(spark, filesystem.join(path, _IGNORED_FILES_GLOB))
        path = child_glob
    if rejected := [
        name
        for name in ignored
        if not name.endswith("/_SUCCESS") and filesystem.size(spark, name)
    ]:
        raise ValueError(
            f"Spark would skip these dumps because of their names; rename them: {', '.join(rejected)}"
        )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"),
        # Used only for ordering within a file block, which is deterministic across task retries.
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").cast("binary").alias("text"),
    )


def _assemble_inner_records(lines: DataFrame) -> DataFrame:
    """Assemble the complete records within each chunk and flag the remaining lines as ``at_edge``.

    The last line of each chunk stores the chunk's size in ``n_bytes``.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            raw_text = batch["text"]
            metadata = batch.drop_columns("text")
            text = pc.if_else(
                pc.ends_with(raw_text, "\r"), pc.binary_slice(raw_text, 0, -1), raw_text
            )
            is_blank = pc.binary_length(text).to_numpy() == 0
            is_new_chunk = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file", "block")
                )
            )
            chunk_starts = np.flatnonzero(
                np.append(True, is_new_chunk.to_numpy(zero_copy_only=False))
            )
            chunk_ends = np.append(chunk_starts[1:], len(batch)) - 1
            is_inner = np.zeros(len(batch), bool)
            n_bytes = np.zeros(len(batch), np.int64)
            n_bytes[chunk_ends] = np.add.reduceat(
                pc.binary_length(raw_text).to_numpy() + np.int64(1), chunk_starts
            )
            for start, end in zip(chunk_starts, chunk_ends):
                if len(blank_idx := start + np.flatnonzero(is_blank[start:end])):
                    is_inner[blank_idx[0] : blank_idx[-1]] = True

            line_idx = np.flatnonzero(is_inner & ~is_blank)
            offsets = np.flatnonzero(is_blank[line_idx - 1])
            records = pa.ListArray.from_arrays(
                np.append(offsets, len(line_idx)).astype(np.int32), text.take(line_idx)
            )
            boundary_idx = np.flatnonzero(~is_inner)
            for row_idx, texts, at_edge in (
                (line_idx[offsets], pc.binary_join(records, b"\n"), False),
                (boundary_idx, raw_text.take(boundary_idx), True),
            ):
                columns = [
                    *metadata.take(row_idx).columns,
                    texts,
                    n_bytes[row_idx],
                    np.full(len(row_idx), at_edge),
                ]
                yield pa.record_batch(
                    columns, names=[*batch.column_names, "n_bytes", "at_edge"]
                )

    return lines.mapInArrow(
        assemble,
        lines.selectExpr("*", "0L AS n_bytes", "true AS at_edge").schema.toNullable(),
    )


def _assemble_boundary_records(lines: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file").orderBy("block", "line_no")
    # n_bytes assumes an LF per line, so it overcounts by one without a trailing LF. It excludes any byte order mark.
    size_diff = F.sum("n_bytes").over(file_window) - F.col("file_size")
    is_unterminated = F.lead("line_no").over(file_window).isNull() & size_diff.isin(
        1, 1 - _BOM_BYTES
    )
    line = F.col("text").cast("string")
    text = F.when(
        line.endswith("\r") & ~is_unterminated, F.left(line, F.length(line) - 1)
    ).otherwise(line)
    numbered = lines.withColumn("text", text).withColumn(
        "run", F.count_if(F.col("text") == "").over(file_window)
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("block", "line_no", "text"))
    ).getField("text")
    lines_by_record = numbered.where(F.col("text") != "").groupBy("file", "run")
    return lines_by_record.agg(
        F.array_join(sorted_lines, "\n").alias("record_text")
    ).select("file", "record_text")


def _base_name(uri: Column) -> Column:
    # Escape "+" first: it is a literal in a path, but url_decode would convert it to a space.
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )
