"""Tests that license detection ignores formatting and that size-based pruning does not change scores."""

import random
import textwrap
from itertools import pairwise

from revscope.llm.license_templates import LicenseTemplate, default_templates
from revscope.llm.licenses import scan_licenses
from revscope.llm.queries import document_licenses
from revscope.llm.tables import read_table
from tests.compare import assert_same_rows, final_plan, collect_rows
from tests.llm.corpus import (
    make_docs,
    replace_random_words,
    edge_case_rows,
    random_text,
)


def test_detects_every_template_embedded_as_comment(spark):
    rng = random.Random(1)
    templates = default_templates()
    wrapper = textwrap.TextWrapper(30, subsequent_indent=" * ", break_long_words=False)
    comments = [wrapper.fill(template.text.upper()) for template in templates]
    rows = [
        (doc_id, f"{random_text(rng, 300)} {comment} {random_text(rng, 300)}")
        for doc_id, comment in enumerate(comments)
    ]
    result = scan_licenses(make_docs(spark, rows)).selectExpr(
        "doc_id", "licenses", "dice", "matches[0].first_word"
    )
    assert_same_rows(
        collect_rows(result),
        [(n, [template.license], 1.0, 300) for n, template in enumerate(templates)],
    )


def test_detects_customized_license_and_second_notice(spark):
    bsd_text = next(
        template.text
        for template in default_templates()
        if template.license == "BSD-3-Clause"
    )
    # The copyright holder is fictitious.
    text = (
        bsd_text.replace("the copyright holder", "Example Widget Works Ltd")
        + "\nx\nLicensed under CC BY-SA 4.0"
    )
    row = scan_licenses(make_docs(spark, [(1, text)])).first()
    assert (row.license, row.licenses) == (
        "BSD-3-Clause",
        ["BSD-3-Clause", "CC-BY-SA-4.0"],
    ) and 0.9 < row.dice < 1


def test_matches_brute_force(spark):
    def dice(a, b):
        a, b = set(pairwise(a)), set(pairwise(b))
        return 2 * len(a & b) / (len(a) + len(b))

    rng = random.Random(2)
    templates = [
        LicenseTemplate(f"L{i}", random_text(rng, 20 + 3 * i)) for i in range(25)
    ]
    texts = [
        replace_random_words(rng, rng.choice(templates).text, rng.randrange(6)).split()[
            rng.randrange(12) :
        ]
        for _ in range(300)
    ]
    result = scan_licenses(
        make_docs(spark, list(enumerate(map(" ".join, texts)))), templates, min_dice=0.8
    ).collect()
    for row in result:
        words = texts[row.doc_id]
        assert row.matches or all(
            dice(words, template.text.split()) < 0.8 for template in templates
        )
        for name, score, start, n_words in row.matches:
            passage = words[start : start + n_words]
            assert (
                (score, name)
                == max((dice(passage, text.split()), name) for name, text in templates)
                >= (0.8,)
            )
    assert 100 < sum(row.license is not None for row in result) < 300


def test_detects_sample_corpus_licenses_without_shuffle(spark, large_dir):
    license_by_marker = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0",
        "rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    scanned = document_licenses(spark, large_dir)
    assert "Exchange" not in final_plan(scanned)
    rows = scanned.join(read_table(spark, large_dir, "documents"), "doc_id").collect()
    expected = {
        (row.doc_id, name)
        for row in rows
        for marker, name in license_by_marker.items()
        if marker in row.text
    }
    actual = {(row.doc_id, name) for row in rows for name in row.licenses}
    assert len(actual ^ expected) < 0.03 * len(expected)


def test_handles_edge_cases_and_empty_input(spark):
    rows = edge_case_rows(random.Random(3))
    assert_same_rows(
        collect_rows(scan_licenses(make_docs(spark, rows))),
        [(doc_id, None, None, [], []) for doc_id, _ in rows],
    )
    assert scan_licenses(make_docs(spark, [])).collect() == []
