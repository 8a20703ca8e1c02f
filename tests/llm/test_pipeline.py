"""Tests that each corpus pipeline stage takes effect and preserves the document columns."""

import random

import corpus_pipeline
from revscope.llm.queries import word_tokenizer
from revscope.llm.tables import SCHEMAS, read_table
from revscope.workspace import materialize
from tests.llm.corpus import edge_case_rows, with_conflicting_columns
from tests.made_up import make_df


def test_each_stage_removes_expected_content(spark, medium_dir):
    clean_labels = read_table(spark, medium_dir, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    corpus = (
        read_table(spark, medium_dir, "documents")
        .join(clean_labels, "doc_id")
        .where("lang = 'en'")
        .orderBy("doc_id")
    )
    words = " ".join(row.text for row in corpus.collect()).split()
    rng = random.Random(1)
    first, second, third, fourth = (rng.choices(words, k=240) for _ in range(4))

    def wrap_words(doc_words, width):
        return "\n".join(
            " ".join(doc_words[i : i + width]) for i in range(0, len(doc_words), width)
        )

    # Synthetic cases built from clean documents: junk, duplicate lines, a rewrapped duplicate, benchmark contamination.
    texts = {
        1: wrap_words(first, 40),
        2: " ".join(f"{word}%%%" for word in second),
        3: wrap_words(first[:40] + third, 40),
        4: wrap_words(first, 40),
        5: wrap_words(first, 80),
        6: wrap_words(fourth, 40)
        + "\n"
        + read_table(spark, medium_dir, "benchmark").first().text,
    }
    docs = make_df(
        spark,
        SCHEMAS["documents"],
        [(n, text, "en", "site", len(text)) for n, text in texts.items()],
    )
    docs = with_conflicting_columns(docs)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, medium_dir))
        assert result.dtypes == docs.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in result.collect()))
        docs = result
    assert ids_by_stage == [[1, 3, 4, 5, 6], [1, 3, 5, 6], [1, 3, 6], [1, 3]]

    expected = {1: texts[1], 3: wrap_words(third, 40)}
    assert (
        dict(docs.where("n_chars = length(text)").select("doc_id", "text").collect())
        == expected
    )
    tokens = dict(
        corpus_pipeline.tokenize(spark, docs, medium_dir)
        .select("doc_id", "ids")
        .collect()
    )
    assert tokens == {
        n: word_tokenizer().encode(text, add_special_tokens=False).ids
        for n, text in expected.items()
    }


def test_each_stage_handles_edge_cases_and_empty_input(spark, small_dir):
    rows = [(*row, None, None, None) for row in edge_case_rows(random.Random(2))]
    for _, stage in corpus_pipeline.STAGES:
        result = stage(
            spark,
            with_conflicting_columns(make_df(spark, SCHEMAS["documents"], rows)),
            small_dir,
        ).collect()
        assert len(result) <= len(rows) and {row.doc_id for row in result} <= {
            row[0] for row in rows
        }
        assert (
            stage(spark, make_df(spark, SCHEMAS["documents"], []), small_dir).collect()
            == []
        )


def test_pipeline_retains_most_sample_documents_without_duplicate_ids(spark, small_dir):
    ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, small_dir).where("n_tokens > 0").collect()
    ]
    assert 0.5 < len(ids) / read_table(
        spark, small_dir, "documents"
    ).count() < 0.95 and len(set(ids)) == len(ids)
