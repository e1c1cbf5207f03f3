"""Test licence family classification on unseen paragraphs and on the sample corpus."""

from __future__ import annotations

import pytest

from gridlens.llm.corpus import read_table
from gridlens.llm.licences import (
    UNKNOWN,
    LicenceModel,
    fit_licence_model,
    scan_licences,
)
from tests.llm.texts import (
    assert_native_projection,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, sample_folder) -> LicenceModel:
    return fit_licence_model(read_table(spark, sample_folder, "documents"))


def test_classifies_unseen_notices_without_false_positives(spark, model):
    # These notices are synthetic test data.
    cases = {
        "Our tool is released under the MIT licence, see COPYING.": "mit",
        "# Licensed under the Apache\n# License, Version 2.0": "apache",
        "The code is distributed under the terms of the GNU Lesser General Public License 2.1": "lgpl",
        "It is licensed under the GNU General Public License, version 3 or later.": "gpl",
        "The server is licensed under the GNU Affero General Public License v3": "agpl",
        "Photos are available under CC BY-SA 4.0 unless noted": "cc-by-sa",
        "Photos are licensed under CC BY 4.0 unless noted": "cc-by",
        "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "(c) 2031 Nobody Ltd. ALL RIGHTS RESERVED": "proprietary",
        f"{generate_text(1, 20_000)} released under the BSD License {generate_text(2, 50)}": "bsd",
        "Licensed under the Eclipse Public License 1.0": UNKNOWN,
        "Released under the Quux License": UNKNOWN,
        "My driving license was issued near MIT.": UNKNOWN,
        "": UNKNOWN,
        None: UNKNOWN,
    }
    docs = make_documents(spark, [(None, text) for text in cases])
    scanned_df = scan_licences(
        with_conflicting_columns(docs, "licence", "notices"), model
    )
    assert_native_projection(scanned_df)
    assert [row.licence for row in scanned_df.collect()] == list(cases.values())


def test_classifies_paragraphs_independently_and_requires_template_match(spark, model):
    text = f"{generate_text(1, 20)}.\nAll rights reserved.\n\nReleased under the MIT License.\nMIT license"
    first, duplicate = scan_licences(
        make_documents(spark, [(1, text)] * 2), model
    ).collect()
    assert [
        (notice.paragraph, notice.family, notice.confirmed) for notice in first.notices
    ] == [
        (1, "proprietary", True),
        (2, "mit", True),
        (3, "mit", False),
    ]
    assert first.licences == ["mit", "proprietary"] and first == duplicate


def test_detects_all_sample_corpus_notices_without_false_positives(
    spark, sample_folder, model
):
    phrases = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General Public",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    rows = scan_licences(read_table(spark, sample_folder, "documents"), model).collect()
    assert {row.licence for row in rows} == {UNKNOWN, *phrases}
    assert all(
        row.licences
        == [family for family, phrase in phrases.items() if phrase in row.text]
        for row in rows
    )
