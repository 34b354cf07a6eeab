"""License detection by matching digests of canonicalized text.

Copies of a license differ in case, wrapping, punctuation, the copyright line and a few spellings. Once those are
normalized, loosely following the SPDX matching guidelines, equal digests mean the same license, and scanning is a
single hash join. Only full texts match: a whole document, or a paragraph or line that is a notice. A license with
one modified clause deliberately does not match the original.
"""

from __future__ import annotations

import csv
from itertools import product
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from cardscreen.llm.corpus import get_document_texts
from cardscreen.operators.joins import lookup_join
from cardscreen.store.scratch import materialize

_LICENSE_TEXTS_DIR = Path(__file__).parent / "license_texts"
_COPYRIGHT_LINE = r"(?:copyright\h*(?:\(c\)|©|\d{4}|[<\[])|©|\(c\)\h*\d{4}).*(?:\r?\n[^\p{L}\n]*all rights reserved\.?)?"
_CLAUSE_NUMBER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"
_IGNORED_PATTERN = rf"(?m)^[^\p{{L}}\p{{N}}\n]*?(?:{_COPYRIGHT_LINE}|{_CLAUSE_NUMBER})"

# Spelling variants that do not change the meaning of a license, mapped to their canonical form.
_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# One-line notices are generated from every combination of subject, verb, article and license alias.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_ARTICLES = ("", "the", "the terms of the")
_LICENSE_ALIASES = {
    "MIT": ("MIT",),
    "ISC": ("ISC",),
    "BSD-2-Clause": ("BSD 2-Clause",),
    "BSD-3-Clause": ("BSD 3-Clause",),
    "Apache-2.0": ("Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0"),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License, version 2.0"),
    "GPL-2.0-only": ("GPLv2", "GNU General Public License, version 2"),
    "GPL-3.0-only": ("GPLv3", "GNU General Public License, version 3"),
    "LGPL-3.0-only": ("LGPLv3", "GNU Lesser General Public License, version 3"),
    "AGPL-3.0-only": ("AGPLv3", "GNU Affero General Public License, version 3"),
    "CC0-1.0": ("CC0 1.0",),
    **{
        f"CC-{terms}-4.0": (f"CC {terms} 4.0",)
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
}


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return each document with the ``license`` matching its full text, if any, and its ``canonical_sha256``.

    ``licenses`` is the sorted list of licenses matching the full text or any paragraph or line. ``known_licenses``
    has ``license`` and ``digest`` columns, as produced by ``compute_license_digests``; if several licenses share a
    digest, the name that sorts first is used. Only digests are shuffled, and ``known_licenses`` is broadcast only
    if Spark estimates it to be small enough.

    Null and empty texts match nothing, and texts of any length are read in full. Null and duplicate ids are
    handled as in ``deduplicate_by_doc_id``.
    """
    known_licenses = (
        load_common_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    catalog = materialize(
        known_licenses.groupBy(unhex("digest").alias("digest")).agg(
            F.min("license").alias("name")
        )
    )

    texts = get_document_texts(docs).select(
        "doc_id", _canonicalize_lines(col("text")).alias("lines")
    )
    paragraphs = transform(split("lines", "\n\n"), _remove_line_breaks)
    segments = array_distinct(
        concat(
            array(_remove_line_breaks(col("lines"))), paragraphs, split("lines", "\n")
        )
    )
    digests = texts.select(
        "doc_id", posexplode_outer(segments).alias("at", "unit")
    ).select(
        "doc_id",
        (col("at") == 0).alias("is_whole"),
        unhex(_digest(col("unit"))).alias("digest"),
    )
    matches = lookup_join(digests, catalog, "digest").filter(
        "is_whole OR name IS NOT NULL"
    )
    return matches.groupBy("doc_id").agg(
        F.max(when(col("is_whole"), col("name"))).alias("license"),
        sort_array(collect_set("name")).alias("licenses"),
        lower(F.hex(F.max(when(col("is_whole"), col("digest"))))).alias(
            "canonical_sha256"
        ),
    )


def compute_license_digests(texts: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each ``license`` from its ``text``, dropping texts that normalize to empty."""
    canonical = texts.select(
        "license", _remove_line_breaks(_canonicalize_lines(col("text"))).alias("unit")
    )
    return canonical.filter("unit != ''").select(
        "license", _digest(col("unit")).alias("digest")
    )


def read_license_folder(spark: SparkSession, path: str) -> DataFrame:
    """Compute digests from a folder of text files, each named after its license, such as the SPDX license list."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return compute_license_digests(
        spark.read.text(path, wholetext=True)
        .select(license_id, "value")
        .toDF("license", "text")
    )


def load_common_licenses(spark: SparkSession) -> DataFrame:
    """Load the digests of widely used licenses and their common one-line notices.

    Short licenses are bundled as text and match with or without their title. Long ones are bundled as digests.
    """
    texts = [
        (path.stem, path.read_text(encoding="utf-8"))
        for path in sorted(_LICENSE_TEXTS_DIR.glob("*.txt"))
    ]
    texts += [(name, f"{name} License\n{text}") for name, text in texts]
    texts.append(("LicenseRef-All-Rights-Reserved", "All rights reserved."))
    for license_id, aliases in _LICENSE_ALIASES.items():
        texts.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        titles = [*aliases, f"{aliases[0]} License"]
        texts += [
            (license_id, " ".join(words))
            for words in product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, titles
            )
        ]
    header, *digest_rows = csv.reader(
        (_LICENSE_TEXTS_DIR / "digests.csv").read_text(encoding="utf-8").splitlines()
    )

    def create_df(rows: list, *columns: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), list(columns))
        )

    return compute_license_digests(create_df(texts, "license", "text")).union(
        create_df(digest_rows, *header)
    )


def _canonicalize_lines(text: Column) -> Column:
    """Normalize text to lowercase letters, digits and newlines, removing copyright lines and clause numbers."""
    text = regexp_replace(lower(text), _IGNORED_PATTERN, "")
    for variant, canonical in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(replace(text, lit(" ")), r"[^\p{L}\p{N}\n]+", "")


def _remove_line_breaks(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _digest(segment: Column) -> Column:
    """Return the SHA-256 digest, treating "copyright owner" as "copyright holder".

    This replacement runs last because a line break may fall between the two words.
    """
    return sha2(replace(segment, lit("copyrightowner"), lit("copyrightholder")), 256)
