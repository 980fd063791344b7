"""Licence detection ignores formatting but needs exact wording. Copyright holders are fictional."""

import re
import textwrap
from pathlib import Path

import pyarrow.parquet
import pytest

from civitally.llm.jobs import document_licences
from civitally.llm.licences.catalogue import BSD_2_CLAUSE, BSD_3_CLAUSE, MIT
from civitally.llm.licences.scan import build_catalogue, read_catalogue, scan_licences
from tests.llm.rows import make_documents_df, plan, make_df
from tests.tables import collect_by_key

SYSTEM_LICENCES = Path("/usr/share/common-licenses")
COMMENTED_MIT = textwrap.indent(
    textwrap.fill(MIT.replace("sublicense", "sub-licence"), 50), " * "
)
BSD_OWNER_VARIANT = (
    BSD_3_CLAUSE.replace("HOLDER", "OWNER")
    .replace(" and ", " & ")
    .replace("\n", "\r\n")
)
CASES = [
    (f"MIT License\n\nCopyright (c) 2021 Ann Example\n{MIT}", ["MIT"], True),
    (f"/*\n * © Example Ltd\n{COMMENTED_MIT.upper()}\n */", ["MIT"], True),
    (
        f"Copyright 1999, Example.\r\nAll rights reserved.\r\n{BSD_OWNER_VARIANT}",
        ["BSD-3-Clause"],
        True,
    ),
    (
        BSD_2_CLAUSE.replace("above copyright", "above\ncopyright"),
        ["BSD-2-Clause"],
        True,
    ),
    (MIT.replace("free of charge", "for a fee"), [], False),
    (f"{MIT} Not for use on Sundays.", [], False),
    ("Intro.\n\nThis work is licenced under\nthe MIT Licence\n\nMore.", ["MIT"], False),
    (
        "SPDX-License-Identifier: ISC\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "ISC"],
        False,
    ),
    ("This is not released under the MIT License.", [], False),
    ("Licensed under GPLv2+", [], False),
    ("Some filler.\n" * 100_000 + "Licensed under GPLv2", ["GPL-2.0-only"], False),
    *[(text, [], False) for text in (None, "", "...\n\n!", "Copyright 2020 Example")],
]


def test_detects_licences_from_canonical_texts_and_notices(spark):
    rows = [(key, text) for key, (text, _, _) in enumerate(CASES)]
    result = scan_licences(make_documents_df(spark, [*rows, rows[0], (None, MIT)]))
    expected = {key: case[1:] for key, case in enumerate(CASES)} | {
        None: (["MIT"], True)
    }
    assert collect_by_key(result, "id", "licences", "is_licence_text") == expected
    assert not re.search("Python|Pandas|MapInArrow|Cartesian|NestedLoop", plan(result))


def test_handles_custom_catalogue_and_empty_input(spark):
    entries = [
        ("House", "Ask us first."),
        ("Twin", "ASK US FIRST"),
        ("Dash", "--"),
        ("Nil", None),
    ]
    catalogue = build_catalogue(make_df(spark, entries, "licence string, text string"))
    result = scan_licences(
        make_documents_df(spark, [(1, "Ask us, first"), (2, "")]), catalogue=catalogue
    )
    assert collect_by_key(result, "id", "licences") == {1: ["House", "Twin"], 2: []}
    assert (
        scan_licences(make_documents_df(spark, []), catalogue=catalogue).collect() == []
    )


def test_read_catalogue_normalises_files_to_match_stored_digests(spark, tmp_path):
    (tmp_path / "BSD-3-Clause.txt").write_text(
        f"Copyright 1999, Example.\n{BSD_OWNER_VARIANT}"
    )
    (tmp_path / "Blank.txt").write_text("\n")
    assert collect_by_key(
        read_catalogue(spark, str(tmp_path)), "licence", "digest"
    ) == {
        "BSD-3-Clause": "efb4863361df74d33da13e27f030067844f7b8bad1115f1d2f9ad6bb870370c6"
    }


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="this system carries no licence texts"
)
def test_matches_long_licences_by_digest(spark):
    names = ("Apache-2.0", "GPL-3", "MPL-2.0")
    apache, gpl, mozilla = ((SYSTEM_LICENCES / name).read_text() for name in names)
    cases = [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2021 Ann Example"),
            "Apache-2.0",
        ),
        (apache.partition("APPENDIX")[0].replace("http:", "https:"), "Apache-2.0"),
        (textwrap.indent(gpl.upper(), "# "), "GPL-3.0-only"),
        (mozilla.replace("License", "Licence"), "MPL-2.0"),
        (apache.replace("irrevocable", "revocable"), None),
    ]
    result = scan_licences(
        make_documents_df(spark, [(key, case[0]) for key, case in enumerate(cases)])
    )
    expected = {key: [licence] for key, (_, licence) in enumerate(cases) if licence}
    assert collect_by_key(result.where("is_licence_text"), "id", "licences") == expected


def test_detects_all_licence_notices_in_documents(spark, typical):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        row["doc_id"]: next(
            filter(None, map(notices.get, row["text"].splitlines())), None
        )
        for row in pyarrow.parquet.read_table(
            f"{typical}/documents.parquet"
        ).to_pylist()
    }
    assert (
        collect_by_key(document_licences(spark, typical), "doc_id", "licence")
        == expected
    )
    assert set(expected.values()) == {None, *notices.values()}
