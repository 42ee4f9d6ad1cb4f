"""Tests for licence family classification on unseen wording. The notices are synthetic."""

import re
import textwrap
from random import Random

import pytest

from hearthlog.llm import queries
from hearthlog.llm.license_notices import HARD_NEGATIVES, TEMPLATES
from hearthlog.llm.licenses import (
    summarise_licenses_by_document,
    scan_licenses,
    train_license_model,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, physical_plan, sample_folder

UNSEEN_LICENSE_TEXTS = {
    "This plug-in is released under the MIT license, see below.": "MIT",
    "// Copyright 2019 Acme. All rights reserved. Licensed under the MIT License.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Licensed under the GNU General Public License, version 2 or later.": "GPL",
    "The library is licensed under the GNU Lesser General Public License.": "LGPL",
    "Photo by A. Painter, licensed under CC BY-SA 4.0": "CC-BY-SA",
    "Figures are licensed under CC BY 4.0.": "CC-BY",
    "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!": "CC-BY-NC",
    "© 2024 Some Press – ALL RIGHTS RESERVED": "proprietary",
    "/* SPDX-License-Identifier: BSD-3-Clause */": "BSD",
    "My uncle lost his fishing license in the general election year.": "unknown",
    "Sie kam mit ihrem Bruder, und er blieb mit uns.": "unknown",
    "We reserved a table for all 4 of us.": "unknown",
    "The public library has version 3 of the software.": "unknown",
    "Nothing to see here": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def assert_license_families(spark, model, families_by_text):
    docs_df = create_documents_df(spark, families_by_text)
    summary_df = summarise_licenses_by_document(
        docs_df, scan_licenses(docs_df, model)
    ).join(docs_df, "doc_id")
    assert_rows(summary_df["text", "license"], families_by_text.items())


def test_classifies_templates_and_hard_negatives(spark, model):
    families_by_text = {
        text: family for family, texts in TEMPLATES.items() for text in texts
    }
    assert_license_families(
        spark, model, families_by_text | dict.fromkeys(HARD_NEGATIVES, "unknown")
    )


def test_classifies_unseen_wording(spark, model):
    assert_license_families(spark, model, UNSEEN_LICENSE_TEXTS)


def test_prediction_is_confirmed_only_by_template_match(spark, model):
    texts = [
        "Released under the MIT License.",
        "Is the MIT License any good, or the MIT canteen?",
    ]
    matches_df = scan_licenses(create_documents_df(spark, texts), model).where(
        "probability BETWEEN 0.5 AND 1"
    )
    assert_rows(
        matches_df["doc_id", "family", "confirmed"],
        [(0, "MIT", True), (1, "MIT", False)],
    )


def test_notice_takes_precedence_over_mention_of_another_license(spark, model):
    mention = (
        "Combine it with a work licensed under the GNU Affero General Public License."
    )
    assert_license_families(spark, model, {f"{mention}\n{TEMPLATES['GPL'][1]}": "GPL"})


def test_custom_paragraph_break_treats_wrapped_lines_as_one_paragraph(spark, model):
    wrapped_text = "Title\n\n" + TEMPLATES["BSD"][0].replace(", ", ",\n")
    matches_df = scan_licenses(
        create_documents_df(spark, [wrapped_text]), model, paragraph_break=r"\n\s*\n"
    )
    assert_rows(
        matches_df["paragraph_no", "family", "template_share"], [(1, "BSD", 1.0)]
    )


def test_wrapped_notices_are_found_once_by_default(spark, model):
    notices = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    wrapped_notices = [
        (family, "\n# ".join(textwrap.wrap(text, width, break_long_words=False)))
        for family, text in notices
        for width in (12, 40, 70)
    ]
    wrapped_notices.append(
        ("MIT,proprietary", "all rights reserved\nlicensed under the mit license")
    )
    docs_df = create_documents_df(
        spark, [f"Title\n{text}\nThe end" for _, text in wrapped_notices]
    )
    summary_df = summarise_licenses_by_document(docs_df, scan_licenses(docs_df, model))
    expected = [
        (n, families, len(families.split(",")))
        for n, (families, _) in enumerate(wrapped_notices)
    ]
    assert_rows(summary_df["doc_id", "licenses", "n_confirmed"], expected)


def test_handles_edge_case_rows(spark, model):
    multi_license_text = (
        "All rights reserved.\n\nReleased under the GNU GPL.\nAll rights reserved."
    )
    long_text = generate_text(Random(16), 200_000) + " Licensed under the ISC License."
    rows = [
        (1, None),
        (2, ""),
        (3, multi_license_text),
        (3, multi_license_text),
        (None, long_text),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "family", "gram", "words", "license"
    )
    summary_df = summarise_licenses_by_document(docs_df, scan_licenses(docs_df, model))
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(summary_df)
    )
    expected = [
        (1, "", 0),
        (2, "", 0),
        *[(3, "GPL,proprietary", 3)] * 2,
        (None, "ISC", 1),
    ]
    assert_rows(summary_df["doc_id", "licenses", "n_confirmed"], expected)
    assert scan_licenses(docs_df.limit(0), model).isEmpty()


def test_detects_licenses_in_sample_documents(spark):
    keywords = {
        "Apache": "Apache L",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU G",
        "MIT": "MIT L",
    }
    keywords["proprietary"] = "rights reserved"
    expected = [
        (
            row["doc_id"],
            ",".join(
                family for family, keyword in keywords.items() if keyword in row["text"]
            ),
        )
        for row in read_sample_rows("documents", "sf0.01")
    ]
    summary_df = queries.document_licenses(spark, sample_folder("sf0.01"))
    assert_rows(summary_df["doc_id", "licenses"], expected)
