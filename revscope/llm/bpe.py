"""Byte-pair encoding and decoding using word and token lookup tables.

A corpus has far fewer distinct words than total words, so each is encoded once and its token ids are
joined back to its occurrences. The most frequent words are the hot keys of that join, so they are
broadcast in a size-bounded lookup table. The remaining words use a shuffle join.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revscope.llm.blocks import Columns, map_blocks
from revscope.llm.documents import KEY_SCHEMA, join_results, select_keyed_texts
from revscope.llm.ragged import RaggedArray
from revscope.workspace import IntermediateTables

# Together these limits bound the size of the broadcast table.
MAX_BROADCAST_WORDS = 2**20
_MAX_BROADCAST_WORD_BYTES = 32

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"

_TEXT_BLOCK_BYTES = 10 * 2**20
_INDEX_BLOCK_BYTES = 2**20
_WORDS_PER_CALL = 1024


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled.

    It must encode words independently of surrounding whitespace, as tokenizers with end-of-word suffixes do.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sample_text = " It's  one\ttwo,\r\n3 "
    expected_ids = tokenizer.encode(sample_text, add_special_tokens=False).ids
    if expected_ids != _encode_words(tokenizer, sample_text.split()).values.tolist():
        raise ValueError(
            f"{path} encodes white space, so its words cannot be encoded one by one"
        )
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Encode ``(doc_id, text)`` rows to ``(doc_id, ids)``, matching the tokenizer's output on the full text.

    No special tokens are added. Null or empty text yields no token ids. Rows with a null or duplicate
    ``doc_id`` are encoded independently, empty input yields empty output, and other columns are ignored.
    ``max_broadcast_words`` affects only the join strategy, never the result.
    """
    indexed_docs, merge_ids = _prepare_encoding(docs, tokenizer, max_broadcast_words)

    def encode_block(block: pa.RecordBatch) -> Columns:
        return {"doc_id": block["doc_id"], "ids": merge_ids(block)}

    return map_blocks(
        indexed_docs,
        encode_block,
        _ENCODED_SCHEMA,
        _INDEX_BLOCK_BYTES,
        _uncompressed_size,
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, ids, text)``, matching the tokenizer with special tokens kept.

    Null and out-of-vocabulary token ids are skipped, and a null ``ids`` array is treated as empty.
    """
    decode_ids = _build_decoder(encoded.sparkSession, tokenizer)

    def decode_block(block: pa.RecordBatch) -> Columns:
        return {
            "doc_id": block["doc_id"],
            "ids": block["ids"],
            "text": decode_ids(block["ids"]),
        }

    df = encoded.select(F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>"))
    return map_blocks(df, decode_block, _DECODED_SCHEMA)


def round_trip(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""
    indexed_docs, merge_ids = _prepare_encoding(docs, tokenizer, max_broadcast_words)
    decode_ids = _build_decoder(docs.sparkSession, tokenizer)

    def round_trip_block(block: pa.RecordBatch) -> Columns:
        ids = merge_ids(block)
        return {"doc_id": block["doc_id"], "ids": ids, "text": decode_ids(ids)}

    return map_blocks(
        indexed_docs,
        round_trip_block,
        _DECODED_SCHEMA,
        _INDEX_BLOCK_BYTES,
        _uncompressed_size,
    )


def _prepare_encoding(
    docs: DataFrame, tokenizer: Tokenizer, max_broadcast_words: int
) -> tuple[DataFrame, Callable[[pa.RecordBatch], pa.ListArray]]:
    """Return documents joined to their rare-word token ids, and a function that merges in the common-word ids."""
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    with IntermediateTables(spark, "bpe") as staging:
        word_table = staging.store(_build_word_table(texts, tokenizer))
        is_common = _is_common(word_table, max_broadcast_words)
        common = spark.sparkContext.broadcast(
            _collect_by_count_desc(word_table.where(is_common))
        )
        rare_words = staging.store(
            _extract_rare_words(texts, common)
            .join(word_table.where(~is_common), "word")
            .drop("word", "n")
        )
        ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
        rare_ids = staging.keep(
            rare_words.groupBy("key")
            .agg(ordered_ids.alias("ids"))
            .select(
                "key",
                F.flatten("ids").alias("rare_ids"),
                F.transform("ids", F.size).alias("rare_sizes"),
            )
        )
    return join_results(_encode_word_indices(texts, common), rare_ids, "left").drop(
        "key"
    ), partial(_merge_token_ids, common)


def _build_decoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[pa.ListArray], pa.Array]:
    """Build a function that decodes lists of token ids to text using a vocabulary lookup table.

    The table is bounded by the vocabulary size and indexed by id, so it is broadcast for a map-side join.
    """
    n_ids = max(tokenizer.get_vocab().values()) + 1
    vocab = spark.sparkContext.broadcast(
        pa.array(map(tokenizer.id_to_token, range(n_ids)), pa.string())
    )
    decoder = tokenizer.decoder

    def decode_ids(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = vocab.value.take(pa.array(ids, mask=(ids < 0) | (ids >= n_ids)))
        rows = RaggedArray.of_sizes(
            ids, id_lists.value_lengths().fill_null(0).to_numpy()
        )
        offsets = rows.where(tokens.is_valid().to_numpy(zero_copy_only=False)).offsets
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            (decoder.decode(row.as_py()) for row in token_lists), pa.string()
        )

    return decode_ids


def _split_words(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> RaggedArray:
    ids, sizes = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        sizes.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return RaggedArray.of_sizes(np.concatenate(ids), np.concatenate(sizes))


def _build_word_table(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``(word, n, ids)`` with the frequency and token ids of each distinct word in the corpus."""
    broadcast_tokenizer = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def count_words(block: pa.RecordBatch) -> Columns:
        counts = _split_words(block["text"]).flatten().value_counts()
        return {"word": counts.field("values"), "n": counts.field("counts")}

    def encode_distinct_words(block: pa.RecordBatch) -> Columns:
        ids = _encode_words(broadcast_tokenizer.value, block["word"].to_pylist())
        return {"word": block["word"], "n": block["n"], "ids": ids.to_arrow()}

    counts = map_blocks(
        texts.select("text"), count_words, "word string, n bigint", _TEXT_BLOCK_BYTES
    )
    words = counts.groupBy("word").agg(F.sum("n").alias("n"))
    return map_blocks(
        words, encode_distinct_words, "word string, n bigint, ids array<int>"
    )


def _is_common(word_table: DataFrame, max_words: int) -> Column:
    """Return a predicate that selects at most ``max_words`` of the most frequent short words."""
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    # A corpus of N words has fewer than sqrt(2N) distinct frequencies, so this unpartitioned window is small.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("n")))
    histogram = (
        word_table.where(is_short)
        .groupBy("n")
        .count()
        .withColumn("n_words", cumulative_count)
    )
    frequency_cutoff = (
        histogram.where(F.col("n_words") > max_words).agg(F.max("n")).first()[0]
    )
    return is_short & (F.col("n") > (frequency_cutoff or 0))


def _collect_by_count_desc(words: DataFrame) -> pa.Table:
    return (
        words.toArrow()
        .sort_by([("n", "descending")])
        .drop_columns("n")
        .combine_chunks()
    )


def _lookup_common_words(
    texts: pa.Array, common: pa.Table
) -> tuple[pa.Array, RaggedArray]:
    """Return the words in ``texts`` and each word's row index in ``common``, or -1 if absent."""
    word_lists = _split_words(texts)
    words = word_lists.flatten()
    dict_encoded = words.dictionary_encode()
    # Hashing the block's few distinct words and probing with the table is cheaper than the reverse.
    codes = (
        pc.index_in(common["word"].cast(pa.string()), value_set=dict_encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    matched_rows = np.flatnonzero(codes >= 0)
    word_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
    word_indices[codes[matched_rows]] = matched_rows
    return words, RaggedArray(
        word_indices[dict_encoded.indices.to_numpy()], word_lists.offsets.to_numpy()
    )


def _extract_rare_words(texts: DataFrame, common: Broadcast) -> DataFrame:
    def extract(block: pa.RecordBatch) -> Columns:
        words, word_indices = _lookup_common_words(block["text"], common.value)
        rare_indices = np.flatnonzero(word_indices.values < 0)
        rows, positions = word_indices.locate(rare_indices)
        return {
            "key": block["key"].take(rows),
            "position": positions.astype(np.int32),
            "word": words.take(rare_indices),
        }

    return map_blocks(
        texts.select("key", "text"),
        extract,
        f"{KEY_SCHEMA}, position int, word string",
        _TEXT_BLOCK_BYTES,
    )


def _encode_word_indices(texts: DataFrame, common: Broadcast) -> DataFrame:
    """Encode each text as compressed indices into the common-word table to reduce shuffle size."""

    def index_words(block: pa.RecordBatch) -> Columns:
        _, word_indices = _lookup_common_words(block["text"], common.value)
        packed = pa.array(
            [_compress(word_indices.row(row)) for row in range(len(block))], pa.binary()
        )
        return {
            "key": block["key"],
            "doc_id": block["doc_id"],
            "n_words": word_indices.sizes,
            "numbers": packed,
        }

    return map_blocks(
        texts,
        index_words,
        f"{KEY_SCHEMA}, doc_id bigint, n_words int, numbers binary",
        _TEXT_BLOCK_BYTES,
    )


def _compress(numbers: np.ndarray) -> bytes:
    # Frequent words have small indices, so grouping bytes by significance (byte shuffling) improves compression.
    return pa.compress(
        numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def _decompress(packed: bytes, n_numbers: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed, 4 * n_numbers, "zstd", asbytes=True), np.uint8
    ).reshape(4, n_numbers)
    return np.frombuffer(planes.T.tobytes(), np.int32)


def _uncompressed_size(block: pa.RecordBatch) -> int:
    # Repetitive text compresses to almost nothing regardless of length, so nbytes alone underestimates the size.
    return block.nbytes + 4 * pc.sum(block["n_words"]).as_py()


def _merge_token_ids(common: Broadcast, block: pa.RecordBatch) -> pa.ListArray:
    """Merge the token ids of each document's common and rare words, preserving word order."""
    n_words = block["n_words"].to_pylist()
    word_indices = RaggedArray.of_sizes(
        np.concatenate([*map(_decompress, block["numbers"].to_pylist(), n_words)]),
        n_words,
    )
    is_rare = word_indices.values < 0
    common_ids = RaggedArray.from_arrow(
        common.value["ids"].take(word_indices.values[~is_rare]).combine_chunks()
    )
    token_counts = np.empty(len(is_rare), np.int64)
    token_counts[~is_rare], token_counts[is_rare] = (
        common_ids.sizes,
        block["rare_sizes"].flatten().to_numpy(),
    )
    rare_token_mask = np.repeat(is_rare, token_counts)
    ids = np.empty(len(rare_token_mask), np.int32)
    ids[~rare_token_mask], ids[rare_token_mask] = (
        common_ids.values,
        block["rare_ids"].flatten().to_numpy(),
    )
    return RaggedArray.of_sizes(
        ids, word_indices.reduce(np.add, token_counts)
    ).to_arrow()
