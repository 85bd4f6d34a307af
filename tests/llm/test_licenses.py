"""Licences are told from their relatives, and cut texts report what is left.  The notices' surroundings are made up."""

import pytest

from fareflow.llm import licenses
from fareflow.llm.license_texts import NOTICES, WHOLE_TEXTS

GPL_2_HEADER = """
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
"""
LGPL_HEADER = """
This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""


def found(spark, *texts):
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[(r.license, round(r.coverage, 2)) for r in sorted(rows, key=lambda r: r.first_byte) if r.doc_id == i] for i in range(len(texts))]


def names(found_rows):
    return [[name for name, _ in row] for row in found_rows]


def test_every_wording_has_its_own_name(spark):
    wordings = [(name, text) for name, texts in NOTICES.items() for text in texts] + [*WHOLE_TEXTS.items()]
    got = found(spark, *[f"some words before {text} and some behind" for _, text in wordings])
    assert got == [[(name, 1.0)] for name, _ in wordings]


def test_relatives_are_told_apart(spark):
    gpl_3, agpl = GPL_2_HEADER.replace("version 2", "version 3"), GPL_2_HEADER.replace("GNU", "GNU Affero").replace("version 2", "version 3")
    unversioned = GPL_2_HEADER.split("; either")[0]
    assert names(found(spark, GPL_2_HEADER, gpl_3, LGPL_HEADER, agpl, unversioned)) == [["GPL-2.0"], ["GPL-3.0"], ["LGPL-2.1"], ["AGPL-3.0"], ["GPL"]]
    assert names(found(spark, "Licensed under CC BY-NC-SA 4.0", "Released under the BSD License", "licensed under the MIT License")) == [["CC-BY-NC-SA-4.0"], [], ["MIT"]]


@pytest.mark.parametrize("name", ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"])
def test_a_cut_text_has_lower_coverage(spark, name):
    words = WHOLE_TEXTS[name].split()
    half = " ".join(words[-len(words) // 2 :])
    [[(_, coverage)]] = found(spark, half + " the weather in the north was fine and the boats of the harbour left in the morning")
    assert 0.4 < coverage < 0.6


def test_a_phrase_repeated_before_the_notice_hides_nothing(spark):
    [rows] = found(spark, "free of charge and so " * 30 + WHOLE_TEXTS["MIT"])
    assert rows == [("MIT", 1.0)]


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "All rights reserved."), (1, "All rights reserved."), (None, None)], "doc_id long, text string")
    assert licenses.find_licenses(docs).count() == 2
    assert licenses.find_licenses(docs.limit(0)).count() == 0
