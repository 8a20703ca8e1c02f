"""Test that per-word encoding and join-based decoding match the tokenizer's output on full texts."""

import hashlib
import os
import random

import pytest
from tokenizers import decoders

from revscope.llm import bpe
from revscope.llm.blocks import map_blocks
from revscope.llm.queries import token_digests, word_tokenizer
from revscope.llm.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_docs, edge_case_rows
from tests.made_up import make_df


@pytest.fixture(scope="module")
def tokenizer():
    return word_tokenizer()


def reference_tokenize(tokenizer, rows):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("max_broadcast_words", [0, 50, 10**6])
def test_encode_and_decode_match_tokenizer(spark, tokenizer, max_broadcast_words):
    rng = random.Random(9)
    fragments = [
        *" \n\t\r\x0b\x1c\x85 　́\x00'sΣİß1.中\U0001f600",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "It",
        "'ll",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(400)
    ] + edge_case_rows(rng)
    result = bpe.decode(
        bpe.encode(make_docs(spark, rows), tokenizer, max_broadcast_words), tokenizer
    )
    assert_same_rows(collect_rows(result), list(reference_tokenize(tokenizer, rows)))


def test_token_digests_match_reference_on_sample_corpus(spark, tokenizer, medium_dir):
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (" ".join(map(str, ids)), text)
            ),
        )
        for doc_id, ids, text in reference_tokenize(tokenizer, rows)
    ]
    assert_same_rows(collect_rows(token_digests(spark, medium_dir)), expected)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    encoded = make_df(
        spark,
        "doc_id bigint, ids array<int>",
        [(1, None), (2, [0, None, -1, 10**6, 1])],
    )
    assert collect_rows(bpe.decode(encoded, tokenizer).drop("ids")) == [
        (1, ""),
        (2, tokenizer.decode([0, 1])),
    ]


@pytest.mark.parametrize(
    "decoder",
    [decoders.ByteLevel(), decoders.BPEDecoder(), None],
    ids=["bytes", "ends", "none"],
)
def test_decode_matches_tokenizer_on_random_ids(spark, decoder):
    rng = random.Random(4)
    tokenizer = word_tokenizer()
    tokenizer.decoder = decoder
    # The lowest IDs are single bytes, so most of these sequences are not valid UTF-8.
    rows = [(doc_id, rng.choices(range(600), k=doc_id % 20)) for doc_id in range(300)]
    result = bpe.decode(
        make_df(spark, "doc_id bigint, ids array<int>", rows), tokenizer
    )
    assert_same_rows(
        collect_rows(result),
        [(*row, tokenizer.decode(row[1], skip_special_tokens=False)) for row in rows],
    )


def test_block_size_is_bounded_for_repetitive_texts(spark, tokenizer, monkeypatch):
    def map_blocks_spy(df, transform, *args):
        def transform_and_check_size(block):
            columns = transform(block)
            assert "ids" not in columns or len(columns["ids"].flatten()) < 300_000
            return columns

        return map_blocks(df.coalesce(1), transform_and_check_size, *args)

    monkeypatch.setattr(bpe, "map_blocks", map_blocks_spy)
    result = bpe.round_trip(
        make_docs(spark, [(doc_id, "la " * 50_000) for doc_id in range(20)]), tokenizer
    )
    assert collect_rows(result.selectExpr("size(ids)")) == [(50_000,)] * 20


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_empty_input(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(make_docs(spark, []), tokenizer), tokenizer).collect()
        == []
    )
