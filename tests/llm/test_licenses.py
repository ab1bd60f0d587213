"""Tests for license detection across formatting variants. The copyright holders are fictional."""

import hashlib
import textwrap

from roadpulse.llm import jobs
from roadpulse.llm.license_texts import TEXTS
from roadpulse.llm.licenses import read_licenses, scan_licenses
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    make_paragraph,
)


def test_ignores_formatting_spelling_variants_and_copyright_lines(spark):
    wrapped_lines = textwrap.wrap(TEXTS["MIT"].replace("sublicense", "sub-licence"), 24)
    bsd = TEXTS["BSD-3-Clause"].replace("HOLDER OR", "OWNER OR").replace("1. ", "* ")
    texts = [
        f"The MIT Licence\n\nCopyright (c) 2021 Example Ltd\n{TEXTS['MIT']}",
        "\r\n".join(
            f" // {line}" for line in ["© 1999 A. Person", *wrapped_lines]
        ).upper(),
        f"Copyright 2004-2009, Example Ltd.\nAll rights reserved.\n{bsd}",
        TEXTS["MIT"] + "The Software shall be used for good.",
        f"{make_paragraph(0, 2)}\n{TEXTS['MPL-2.0']}\n{make_paragraph(1, 2)}\nSPDX-License-Identifier: Apache-2.0",
        "It is not released under the MIT License.",
        "Copyright 2020 Example Ltd. Licensed under CC BY-SA 4.0",
    ]
    scanned_df = scan_licenses(make_documents(spark, texts))
    rows = scanned_df.orderBy("doc_id").collect()
    expected = ["MIT", "MIT", "BSD-3-Clause", None, None, None, "CC-BY-SA-4.0"]
    assert [row.license for row in rows] == expected
    assert [row.licenses for row in rows[2:6]] == [
        [expected[2]],
        [],
        ["Apache-2.0", "MPL-2.0"],
        [],
    ]
    assert not any(
        name in get_physical_plan(scanned_df) for name in ("Python", "Arrow")
    )


def test_matches_named_holder_and_legacy_wording_but_not_modified_terms(spark):
    bsd_with_holder = TEXTS["BSD-3-Clause"].replace(
        "the copyright holder nor", "Example\n& Sons, Inc. nor"
    )
    cases = [
        *TEXTS.items(),
        ("BSD-3-Clause", bsd_with_holder),
        ("BSD-3-Clause", bsd_with_holder.replace(" the name", "\nthe\nname")),
        ("ISC", TEXTS["ISC"].replace("and/or", "and")),
        (
            None,
            bsd_with_holder.replace(
                "without specific prior written permission", "at will"
            ),
        ),
    ]
    expected, texts = zip(*cases)
    assert collect_by_doc_id(
        scan_licenses(make_documents(spark, texts)), "license"
    ) == dict(enumerate(expected))


def test_finds_all_license_notices_in_sample_corpus(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    texts = collect_by_doc_id(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    assert collect_by_doc_id(jobs.document_licenses(spark, sample_dir), "licenses") == {
        doc_id: [
            license_id
            for notice, license_id in notices.items()
            if notice in text.split("\n")
        ]
        for doc_id, text in texts.items()
    }


def test_handles_edge_case_rows_with_licenses_read_from_files(
    spark, tmp_path, as_if_large
):
    for license_id in ("Long-1.0", "Long-2.0"):
        (tmp_path / f"{license_id}.txt").write_text(make_paragraph("long", 4_000))
    rows = scan_licenses(
        make_edge_case_documents(spark), read_licenses(spark, str(tmp_path))
    ).collect()
    assert len(rows) == 7
    license_by_doc = {row.doc_id: row.license for row in rows if row.licenses}
    assert license_by_doc == {4: "Long-1.0", 6: "Long-1.0"}
    assert {collect_by_doc_id(rows, "digest")[n] for n in (1, 2, 3)} == {
        hashlib.sha256().hexdigest()
    }


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
