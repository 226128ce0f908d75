"""Test licence scanning against brute-force template matching. All texts are synthetic."""

from __future__ import annotations

from fractions import Fraction
from random import Random

import pytest

from ordermart.llm import licenses
from ordermart.llm.queries import license_report
from tests.llm.support import assert_native_plan, documents, generate_text, tokenize
from tests.support import assert_rows_equal, rows_of


@pytest.mark.parametrize("share", ["0.3", "0.7", "1"])
def test_candidate_filters_have_no_false_negatives(many_partitions, share):
    rng = Random(7)
    templates = [
        (f"t{n}", generate_text(rng, rng.randint(1, 14), 20)) for n in range(12)
    ]
    blocks = [
        [generate_text(rng, rng.randrange(40), 26) for _ in range(4)] for _ in range(40)
    ]
    expected = []
    for doc_id, texts in enumerate(blocks):
        for block_id, text in enumerate(texts):
            for template_id, (_, template_text) in enumerate(templates):
                template_tokens = set(tokenize(template_text))
                overlap = len(template_tokens.intersection(tokenize(text)))
                if overlap >= Fraction(share) * len(template_tokens):
                    expected.append(
                        (doc_id, block_id, template_id, overlap / len(template_tokens))
                    )

    docs = documents(many_partitions, enumerate(".\n".join(texts) for texts in blocks))
    scanned_df = licenses.scan_licenses(docs, templates, float(share))
    matches_df = scanned_df.selectExpr("doc_id", "inline(matches)")
    assert expected
    assert_rows_equal(
        matches_df.select("doc_id", "block", "template", "containment"), expected
    )


def test_license_report_handles_notices_and_edge_cases(spark, tmp_path):
    rows = [
        (0, "Licensed under CC BY-NC 4.0."),
        (1, "x ALL rights.\nReserved; cc-by cc_by ccby, général public license"),
        (2, "It is licensed under the Apache\nLicense, version 2.0 or so"),
        (3, "Released under the other licence.\nMIT License"),
        (4, "GNU Lesser General Public License, version 3"),
        (5, "word " * 200_000 + "all rights reserved"),
        (6, None),
        (6, ""),
        *[(None, "Released under the MIT License")] * 2,
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        license_report(spark, str(tmp_path)),
        [
            (0, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0", 1.0),
            (1, 12, 3, 1, 6, "cc-by,reserved", "cc-by,reserved", 0.0),
            (2, 12, 0, None, None, "", "apache-2.0", 1.0),
            (3, 7, 0, None, None, "", "", 0.0),
            (4, 7, 1, 2, 2, "gpl", "gpl,lgpl-3.0", 1.0),
            (5, 200_003, 1, 200_000, 200_000, "reserved", "reserved", 0.0),
            *[(6, 0, 0, None, None, "", "", 0.0)] * 2,
            *[(None, 5, 0, None, None, "", "mit", 1.0)] * 2,
        ],
    )


def test_labels_every_notice_in_a_block(spark, tmp_path):
    mit = "Released under the MIT License"
    apache = "Licensed under the Apache License, Version 2.0"
    gpl, lgpl = (
        f"GNU {variant}General Public License version 3" for variant in ("", "Lesser ")
    )
    cases = {
        f"{mit}. {apache}.": "apache-2.0,mit",
        f"{mit} or the {lgpl}": "gpl,lgpl-3.0,mit",
        f"{gpl} or the {lgpl}": "gpl,gpl-3.0,lgpl-3.0",
        f"Terms.\n{lgpl}, {gpl}": "gpl,gpl-3.0,lgpl-3.0",
    }
    documents(spark, enumerate(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = license_report(spark, str(tmp_path))
    assert_rows_equal(report_df.select("doc_id", "labels"), enumerate(cases.values()))


def test_nested_template_is_best_match_only_when_it_occurs_separately(spark):
    templates = [("old", "Open Terms 2"), ("new", "Open Terms 2.1")]
    texts = ["Open Terms 2.1, Open Terms 2.1", "Open Terms 2.1, Open Terms 2"]
    scanned_df = licenses.scan_licenses(documents(spark, enumerate(texts)), templates)
    best_matches_df = scanned_df.selectExpr("doc_id", "inline(matches)").filter(
        "is_best"
    )
    assert_rows_equal(
        best_matches_df.select("doc_id", "label"), [(0, "new"), (1, "new"), (1, "old")]
    )


def test_license_report_uses_no_python_udfs(spark, tiny_data, monkeypatch):
    monkeypatch.setattr(licenses, "stage", lambda df: df)
    assert_native_plan(license_report(spark, tiny_data))


def test_accepts_empty_input_and_rejects_template_without_words(spark):
    assert rows_of(licenses.scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="needs a word"):
        licenses.scan_licenses(documents(spark, []), [("blank", "...")])
