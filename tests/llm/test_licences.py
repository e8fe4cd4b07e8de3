"""Tests for the licence classifier on wording not seen in training. The notices are synthetic."""

import re

import pytest

from riskspark.llm import queries
from riskspark.llm.licences import LicenceClassifier
from tests.comparing import get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, to_multiset
from tests.odd_tables import read_records

UNSEEN_NOTICES = {
    "Copyright 2020 A. Person. This library is released under the MIT licence; see COPYING.": "mit",
    'Licensed under the Apache License, Version 2.0 (the "License");': "apache",
    "// spdx-license-identifier: BSD-3-Clause": "bsd",
    "Our tool is distributed under the GNU General Public License, version 3 or later.": "gpl",
    "The codec is distributed under the GNU Lesser General Public License.": "lgpl",
    "The server is published under the GNU Affero General Public License!": "agpl",
    "Photo by somebody, licensed under CC BY 4.0": "cc-by",
    "Photo by somebody, licensed under CC BY-SA 4.0": "cc-by-sa",
    "Photo by somebody, licensed under CC BY-NC-SA 4.0": "cc-by-nc",
    "© 2019 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    f"{generate_text(1, 300)}. Released under the ISC License. {generate_text(2, 300)}": "isc",
    "He was released under supervision and went to MIT to get a license.": "unknown",
    "The Apache people have rights, and all land is reserved.": "unknown",
    "Licensed under the Frobnicator Community License.": "unknown",
    "Er kam mit dem Zug.": "unknown",
}
SAMPLE_NOTICES = {
    "MIT License": "mit",
    "Apache License": "apache",
    "General Public License": "gpl",
    "CC BY-NC": "cc-by-nc",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return LicenceClassifier.fit(documents(spark, make_edge_case_rows()))


def test_classifies_unseen_notices_and_rejects_hard_negatives(spark, classifier):
    texts = [
        f"{generate_text(seed, 40)}\n{notice}\n{generate_text(-seed, 5)}"
        for seed, notice in enumerate(UNSEEN_NOTICES)
    ]
    results = (
        classifier.scan(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.licence for row in results] == list(UNSEEN_NOTICES.values())
    notices = [notice for row in results for notice in row.notices]
    assert all(
        n.paragraph == 1
        and 0.5 < n.probability <= 1
        and n.confirmed == (n.similarity >= 0.8)
        for n in notices
    )


def test_edge_case_rows_have_no_licence_and_long_text_is_fully_scanned(
    spark, classifier
):
    lines = [
        "All rights reserved.",
        *(generate_text(seed, 20) for seed in range(3000)),
        "License: MIT",
        "License: MIT",
    ]
    results = classifier.scan(
        documents(spark, [*make_edge_case_rows(), (99, "\n".join(lines))])
    ).collect()
    expected = [(doc_id, "unknown") for doc_id, _ in make_edge_case_rows()] + [
        (99, "proprietary", "proprietary", "mit")
    ]
    assert to_multiset(
        (row.doc_id, row.licence, *row.licences) for row in results
    ) == to_multiset(expected)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert LicenceClassifier.fit(docs).scan(docs).collect() == []


def test_query_detects_licences_without_python_udfs_or_shuffle(spark, small_dir):
    result_df = queries.licence_scan(spark, small_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|RDD", get_physical_plan(result_df)
    )
    expected = {
        row["doc_id"]: {
            family for phrase, family in SAMPLE_NOTICES.items() if phrase in row["text"]
        }
        for row in read_records(small_dir, "documents")
    }
    assert (
        any(expected.values())
        and {row.doc_id: set(row.licences) for row in result_df.collect()} == expected
    )
