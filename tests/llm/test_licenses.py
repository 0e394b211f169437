"""Tests for the license template automaton, checked against regular expressions and real license notices."""

import random
import re

import pytest

from chatgauge.llm import queries
from chatgauge.llm.license_templates import Template
from chatgauge.llm.licenses import scan_licenses
from tests.llm.plain import split_alphanumeric
from tests.llm.support import (
    assert_adds_columns,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_tuples

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of it."""
NOTICES = {
    MIT_GRANT: ["mit"],
    MIT_GRANT.replace("Software", "MATERIALS").replace(
        "this software and", "\n * these fonts and"
    ): ["mit"],
    MIT_GRANT.replace("free of charge", "for a fee"): [],
    MIT_GRANT.replace("this software", "word " * 9): [],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "the GNU Lesser General Public License as published by the Free Software Foundation, either version 3": [
        "gpl",
        "lgpl-3.0",
    ],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc",
    ],
    "submit license, mit licenses, émit license, general public": [],
    "license": [],
    f"{generate_text(1, 300_000)} MIT_License": ["mit"],
}


def test_match_requires_all_mandatory_words(spark):
    results = (
        scan_licenses(make_documents_df(spark, list(enumerate(NOTICES))))
        .drop("text")
        .collect()
    )
    assert [row.licenses for row in results] == list(NOTICES.values())
    assert all((row.score > 0) == bool(row.licenses) for row in results)
    assert 1 > results[0].score > 0.99 > results[4].score > results[-1].score
    assert results[-1].matches == [("mit name", "mit", 300_000, 300_002)]


def test_nested_optional_and_variable_regions_match_equivalent_regex(spark):
    markup = (
        'a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;name="x";match="b b|c|">> d '
        '<<var;name="y";original="<year>";match=".+">> a <<beginOptional>>d<<endOptional>>'
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcd", k=30)) for _ in range(300)]
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    results = scan_licenses(
        docs_df, [Template("t", "l", markup)], max_free_words=2
    ).collect()
    expected = [
        [match.span(1) for match in re.finditer("(?=(a(bc?)?(bb|c|)d.{0,2}?a))", text)]
        for text in texts
    ]
    assert [
        [(match.start, match.end) for match in row.matches] for row in results
    ] == expected
    assert sum(map(len, expected)) > 100


@pytest.mark.parametrize(
    "markup",
    ["a <<endOptional>>", "a <<beginOptional>>b", "<<beginOptional>>a<<endOptional>>"],
)
def test_rejects_invalid_templates(spark, markup):
    with pytest.raises(ValueError, match="template 'broken'"):
        scan_licenses(make_documents_df(spark, []), [Template("broken", "l", markup)])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    assert_adds_columns(
        spark, scan_licenses, ["n_words", "matches", "licenses", "score"], ["labels"]
    )


def test_report_counts_and_locates_license_names(spark, data_dir):
    license_names = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    expected = []
    for doc_id, text in read_parquet_rows(data_dir, "documents", "doc_id", "text"):
        words = split_alphanumeric(text)
        matches = {
            i: key
            for i in range(len(words))
            for key, name in license_names.items()
            if words[i : i + len(name)] == name
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    report = collect_sorted_tuples(queries.license_findings(spark, data_dir), "*")
    assert [row[:6] for row in report] == sorted(expected)
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(",")) for row in report
    )
    assert ("gpl", "gpl,gpl-3.0") in {row[5:7] for row in report}
