from __future__ import annotations

import textwrap
from pathlib import Path

import pytest

from cardscreen.llm import licenses
from tests.llm.corpora import make_documents, sha256, make_dirty_documents
from tests.support import assert_rows

LICENSE_TEXTS_DIR = Path(licenses.__file__).parent / "license_texts"
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def test_license_matching_ignores_formatting_but_rejects_modified_terms(cramped):
    mit = (LICENSE_TEXTS_DIR / "MIT.txt").read_text()
    bsd = (LICENSE_TEXTS_DIR / "BSD-3-Clause.txt").read_text()
    # The copyright holders are fictitious.
    cases = [
        (
            "MIT Licence\r\n\r\nCopyright (c) 2031 Nobody\r\n"
            + mit.replace("sublicense", "sub-licence"),
            "MIT",
            ["MIT"],
        ),
        (
            textwrap.indent(textwrap.fill(mit.upper().replace('"', "”"), 40), " * "),
            "MIT",
            ["MIT"],
        ),
        (
            "# © Nobody\nAll rights reserved.\n"
            + bsd.replace("2.", "b)").replace(" HOLDER", "\nOWNER"),
            "BSD-3-Clause",
        ),
        (mit.replace("free of charge", "for a fee"), None, []),
        (mit + "One more clause.", None, []),
        (
            "Words.\nLicensed under CC BY-NC 4.0.\n// SPDX-License-Identifier: ISC",
            None,
            ["CC-BY-NC-4.0", "ISC"],
        ),
        ("Words.\n\nReleased under\nthe MIT License.\n\nMore.", None, ["MIT"]),
        ("This is not released under the MIT License.", None, []),
        (
            "word " * 200_000 + "\nAll rights reserved.",
            None,
            ["LicenseRef-All-Rights-Reserved"],
        ),
        (None, None, []),
        ("...", None, []),
    ]
    result_df = licenses.scan_licenses(
        make_dirty_documents(cramped, {n: case[0] for n, case in enumerate(cases)})
    )
    expected = [
        (n, case[1], case[2] if len(case) > 2 else [case[1]])
        for n, case in enumerate(cases)
    ]
    assert_rows(result_df.select("doc_id", "license", "licenses"), expected)


def test_scan_uses_license_catalog_loaded_from_directory(spark, tmp_path):
    for name, text in {
        "House.txt": "Do as you like.",
        "Twin.txt": "DO AS YOU LIKE",
        "Blank.txt": "--",
    }.items():
        (tmp_path / name).write_text(text)
    catalog = licenses.read_license_folder(spark, str(tmp_path))
    result_df = licenses.scan_licenses(
        make_documents(spark, {1: "do as\nyou like!", 2: ""}), catalog
    )
    assert_rows(
        result_df,
        [(1, "House", ["House"], sha256("doasyoulike")), (2, None, [], sha256(""))],
    )


@pytest.mark.skipif(
    not (SYSTEM_LICENSES_DIR / "Apache-2.0").exists(),
    reason="the system has no licence texts",
)
def test_bundled_digests_match_full_license_texts(spark):
    texts = {
        n: (SYSTEM_LICENSES_DIR / name).read_text()
        for n, name in enumerate(["Apache-2.0", "GPL-3"])
    }
    result_df = licenses.scan_licenses(make_documents(spark, texts)).select(
        "doc_id", "license"
    )
    assert_rows(result_df, [(0, "Apache-2.0"), (1, "GPL-3.0-only")])
