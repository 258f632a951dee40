"""Tests that license detection ignores formatting but requires the exact wording."""

import textwrap

from orderloom.llm.license_texts import ALL_RIGHTS_RESERVED, list_known_license_texts
from orderloom.llm.licenses import read_license_folder, scan_licenses
from orderloom.llm.queries import license_findings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    documents,
    read_column_by_doc_id,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

LICENSE_TEXTS = {
    license_id: text.strip()
    for license_id, text in list_known_license_texts()
    if text.startswith("\n")
}
LICENSE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Released under the MIT License.": "MIT",
}


def test_matching_ignores_formatting_but_not_wording(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    respelled = mit.replace("sublicense", "sub-licence").replace("HOLDERS", "owners")
    comment = textwrap.indent(textwrap.fill(LICENSE_TEXTS["Apache-2.0"], 50), " * ")
    bulleted = bsd.replace("1.", "*").replace("2.", "(b)").replace("3.", "-")
    two_notices = "# SPDX-License-Identifier: MIT\nLicensed under GPLv2"
    cases = [
        (
            f"The MIT Licence\r\n\r\nCopyright (c) 2020 Some One\r\n\r\n{mit}",
            ["MIT"],
            "permissive",
        ),
        (
            respelled.replace('"', "”").replace(" and ", " & ").swapcase(),
            ["MIT"],
            "permissive",
        ),
        (
            f"© Some One. All rights reserved.\n{bulleted}",
            ["BSD-3-Clause"],
            "permissive",
        ),
        (
            f"/* Copyright 2019 X\n{comment}\n */\n\nint main() {{}}",
            ["Apache-2.0"],
            "permissive",
        ),
        (two_notices, ["GPL-2.0-only", "MIT"], "copyleft"),
        (
            "A story.\nCopyright 1999 X. All Rights Reserved.",
            [ALL_RIGHTS_RESERVED],
            "proprietary",
        ),
        (mit.replace("hereby granted", "hereby not granted"), [], None),
        (f"{mit} The Software shall be used for Good.", [], None),
        ("Not released under the MIT License.", [], None),
        ("Copyright 2020 Some One", [], None),
    ]
    result_df = scan_licenses(
        documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    rows = sorted(
        result_df.select("doc_id", "license_ids", "terms", "license_matches").collect()
    )
    assert [(row.license_ids, row.terms) for row in rows] == [
        case[1:] for case in cases
    ]
    assert rows[3].license_matches[0] == (0, comment.count("\n") + 2, "Apache-2.0")
    assert rows[4].license_matches == [(0, 0, "MIT"), (1, 1, "GPL-2.0-only")]


def test_custom_catalog_with_duplicate_and_null_texts(spark, tmp_path):
    for name in ("Own-1.0", "Own-1.0-alias"):
        (tmp_path / f"{name}.txt").write_text(
            "Copyright <year> <owner>\n\nDo as you\n\nplease.\n"
        )
    nulls_df = make_df(
        spark, [("Nothing", None), (None, "do")], "license_id string, text string"
    )
    docs_df = documents(spark, [(1, "DO AS YOU PLEASE"), (2, "do"), (3, None)])
    result_df = scan_licenses(
        docs_df, read_license_folder(spark, tmp_path).union(nulls_df)
    )
    assert sorted(collect_rows(result_df.select("doc_id", "license_ids", "terms"))) == [
        (1, ["Own-1.0", "Own-1.0-alias"], "unclassified"),
        (2, [], None),
        (3, [], None),
    ]


def test_handles_edge_case_rows(spark, as_if_large):
    licensed_rows = [
        (doc_id, f"{text}\nReleased under the MIT License.")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs_df = with_colliding_columns(documents(spark, EDGE_CASE_ROWS + licensed_rows))
    result_df = scan_licenses(docs_df, max_broadcast_wordings=0)
    expected = [(row[0], ids) for ids in ([], ["MIT"]) for row in EDGE_CASE_ROWS]
    assert_same_rows(collect_rows(result_df.select("doc_id", "license_ids")), expected)
    assert_columns_pass_through(result_df, "terms")


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licenses(documents(spark, []))) == []


def test_detects_notices_in_sample_documents(spark, medium_data):
    matches_by_doc_id = dict(
        collect_rows(
            license_findings(spark, medium_data).select("doc_id", "license_matches")
        )
    )
    for doc_id, text in read_column_by_doc_id(medium_data, "documents", "text").items():
        expected = {
            LICENSE_NOTICES[line]
            for line in text.split("\n")
            if line in LICENSE_NOTICES
        }
        assert {match.license_id for match in matches_by_doc_id[doc_id]} == expected
