"""Tokenization of text batches into 64-bit word and n-gram hashes. Null text is treated as empty."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revscope.llm.ragged import RaggedArray

_WHITE_SPACE = "\t\n\v\f\r"
_ASCII_SYMBOLS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_OTHER_SYMBOLS = r"[^\x00-\x7F\pL\pN\pM]"

# Byte translation tables that map every separator to a space.
_WHITE_SPACE_TABLE = bytes.maketrans(_WHITE_SPACE.encode(), b" " * len(_WHITE_SPACE))
_LOWERCASE_TABLE = _WHITE_SPACE_TABLE.translate(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
)
_ALPHANUMERIC_TABLE = bytes.maketrans(
    _ASCII_SYMBOLS.encode(), b" " * len(_ASCII_SYMBOLS)
)

_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def tokenize_exact(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace and hash each word as is."""
    return _hash_words(texts, _WHITE_SPACE_TABLE)


def tokenize_lowercase(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace and hash each word, lowercasing ASCII letters only."""
    return _hash_words(texts, _LOWERCASE_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> RaggedArray:
    """Hash each lowercased run of Unicode letters and digits, dropping punctuation and whitespace."""
    return _hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SYMBOLS, " "),
        _ALPHANUMERIC_TABLE,
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to an integer array."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def sequence_hashes(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each position, hash the words at the given offsets from it, zero-padding past the end of the array."""
    hashes = np.zeros(len(words), np.uint64)
    for offset in offsets:
        shifted = words[offset:]
        hashes[: len(shifted)] += shifted
        hashes *= _GOLDEN
    return hashes


def window_starts(words: RaggedArray, width: int) -> RaggedArray:
    """Return the flat start indices of each text's sliding windows of ``width`` words."""
    return RaggedArray.ranges(
        words.offsets[:-1], np.maximum(words.sizes - width + 1, 0)
    )


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's shingles of ``width`` words, in order. A shorter, non-empty text yields one shingle."""
    hashes = sequence_hashes(words.values, range(width))
    is_short = (words.sizes > 0) & (words.sizes < width)
    short_texts = words.slices(words.offsets[:-1][is_short], words.sizes[is_short])
    hashes[words.offsets[:-1][is_short]] = short_texts.reduce(
        np.add, mix_bits(short_texts.values ^ mix_bits(short_texts.positions()))
    )
    sizes = np.maximum(words.sizes - width + 1, is_short)
    return RaggedArray(mix_bits(hashes), words.offsets).slices(
        words.offsets[:-1], sizes
    )


def _hash_words(texts: pa.Array, translation_table: bytes) -> RaggedArray:
    # A leading space separates each text from the previous one; eight trailing spaces keep 8-byte reads in bounds.
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " " * 7, " "
    )
    text_offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    data = (
        padded.buffers()[2][: text_offsets[-1]]
        .to_pybytes()
        .translate(translation_table)
    )
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def hash_chunks(byte_offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix_bits(
            (uint64_view[byte_offsets] & _BYTE_MASKS[np.minimum(n_remaining, 8)])
            + n_remaining.view(np.uint64) * _MIX_A
        )

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    chunks = RaggedArray.ranges(
        np.ones_like(long_word_indices), (lengths[long_word_indices] - 1) // 8
    )
    word_indices = np.repeat(long_word_indices, chunks.sizes)
    chunk_offsets = 8 * chunks.values
    hashes[long_word_indices] += chunks.reduce(
        np.add,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return RaggedArray(hashes, np.searchsorted(starts, text_offsets))
