"""License notices are detected at any offset, and texts without a notice produce no matches."""

import math
import random

import pyarrow as pa
import pytest

from tests.compare import to_multiset
from tests.llm.corpus import BLANK_TEXTS, documents, preserves_columns, prose, words
from tierpay.llm.license_templates import TEMPLATES
from tierpay.llm.licenses import LicenseScanner, required_band_count, scan_licenses


def make_gnu_header(title, version):
    return f"""/* Frobnicator, a program made up for the test.
     * This library is free software; you can redistribute it and/or
     * modify it under the terms of the GNU {title}
     * License as published by the Free Software Foundation; either version
     * {version} of the License, or (at your option) any later version.
     *
     * This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.
     * See the GNU {title} License for more details. */"""


# Realistic notices mapped to their expected license IDs. Unrecognized notices map to "".
NOTICES = {
    make_gnu_header("Affero General Public", 3): "AGPL-3.0",
    make_gnu_header("Lesser General Public", 2.1): "LGPL-2.1",
    make_gnu_header("Lesser General Public", 3): "LGPL-3.0",
    make_gnu_header("Library General Public", 2): "LGPL-2.0",
    make_gnu_header("General Public", 2): "GPL-2.0",
    make_gnu_header("General Public", 3): "GPL-3.0",
    make_gnu_header("General Public", 4): "",
    make_gnu_header("General Public", 2.5): "",
    make_gnu_header("Stricter General Public", 3): "",
    "It is licensed under the GNU General Public License, version 1.": "GPL-1.0",
    "It is licensed under the GNU General Public License, version 9.": "",
    "Modify it under the terms of the GNU General Public License version 2 as published": "GPL-2.0",
    "Released under the AGPLv3, and the manual under GFDL v1.3.": "AGPL-3.0 GFDL-1.3",
    "Distributed under the GNU Lesser General Public Licence v2.1 or later": "LGPL-2.1",
    "A talk on whether the GNU General Public License, Version 2.0, is too long.": "",
    "Photo: CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
    "Text is available under cc-by-sa-3.0; more terms may apply.": "CC-BY-SA-3.0",
    """This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0
    International License.""": "CC-BY-NC-SA-4.0",
    "Creative Commons Attribution – Non-Commercial – No Derivatives 3.0": "CC-BY-NC-ND-3.0",
    "<a href='https://creativecommons.org/licenses/by-nd/2.5/'>terms</a>": "CC-BY-ND-2.5",
    "Licensed under CC BY-NC 7.0, or CC BY-XY 4.0": "",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    "# SPDX-License-Identifier: AGPL-3.0-only\nimport os": "AGPL-3.0",
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT */": "GPL-2.0 MIT",
    "SPDX-License-Identifier: MIT-0": "MIT-0",
    "SPDX-License-Identifier: MIT-CMU": "",
    "SPDX-License-Identifier: BSD-3-Clause-Clear": "",
    "Licensed under the Apache License, Version 3.0": "",
    "This file is subject to the Mozilla Public License Version 1.1 (the 'License')": "MPL-1.1",
    """Copyright (c) Example Ltd. All rights reserved. Redistribution and use in source and binary
    forms, with or without modification, are permitted provided that the following conditions are
    met: * Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. * Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution. * Neither the name of
    Example Ltd nor the names of its contributors may be used to endorse or promote products derived
    from this software without prior written permission.""": "All-Rights-Reserved BSD-3-Clause",
}


def brute_force_containment(text_tokens, template_tokens):
    text_shingles, template_shingles = (
        list(zip(tokens, tokens[1:], tokens[2:]))
        for tokens in (text_tokens, template_tokens)
    )
    window_size = math.ceil(1.25 * len(template_shingles))
    max_overlap = max(
        len(set(text_shingles[i : i + window_size]) & set(template_shingles))
        for i in range(len(text_shingles))
    )
    return max_overlap / len(set(template_shingles))


@pytest.mark.parametrize("length", [3, 4, 9, 27, 53, 150])
def test_scan_matches_brute_force_sliding_window(length):
    rng = random.Random(length)
    template = words(length, seed=length)
    texts = []
    for offset in range(140):
        edited = list(template)
        for _ in range(rng.randrange(2 + length // 7)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = words(rng.randrange(4), rng.random())
        texts.append(words(offset, offset) + edited + words(rng.randrange(3, 9), 0))
    scanner = LicenseScanner(
        [("Made-Up", " ".join(template)), *TEMPLATES], 0.8, 3, 1e-6
    )
    matches_per_doc = scanner.scan(pa.array(map(" ".join, texts))).to_pylist()
    expected_scores = [brute_force_containment(text, template) for text in texts]
    assert [
        [match["containment"] for match in matches] for matches in matches_per_doc
    ] == [[score] if score >= 0.8 else [] for score in expected_scores]
    assert 10 < sum(map(len, matches_per_doc)) < 135


@pytest.mark.parametrize("similarity", [0.1, 0.25, 0.8])
def test_band_count_is_minimal_for_false_negative_rate(similarity):
    bands = required_band_count(similarity, 1e-6)
    assert (1 - similarity**2) ** bands <= 1e-6 < (1 - similarity**2) ** (bands - 1)


def test_notices_match_exact_license_variant(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(NOTICES)))
    assert {row.text: " ".join(row.licenses) for row in scanned_df.collect()} == NOTICES


def test_each_template_matches_only_its_own_license(spark):
    translation_table = str.maketrans(" ", "\xa0", "[]")
    rows = [
        (
            i,
            f"{prose(i, i)}\n# {template.upper().translate(translation_table)}\n{prose(3, 0)}",
        )
        for i, (_, template) in enumerate(TEMPLATES)
    ]
    licenses_by_id = dict(
        scan_licenses(documents(spark, rows)).select("doc_id", "licenses").collect()
    )
    assert licenses_by_id == {i: [name] for i, (name, _) in enumerate(TEMPLATES)}


def test_handles_edge_case_rows(spark):
    two_notice_text = (
        f"All rights reserved. {prose(30_000, 1)} Released under the MIT License."
    )
    clean_texts = [
        *BLANK_TEXTS,
        "...",
        prose(50, 2),
        "All rights, under the MIT seal, reserved",
    ]
    docs = documents(
        spark,
        [
            (1, two_notice_text),
            (1, two_notice_text),
            (None, two_notice_text),
            *((2, text) for text in clean_texts),
        ],
    )
    scanned_df = scan_licenses(docs.selectExpr("*", "0 AS licenses"))
    assert preserves_columns(scanned_df, docs)
    assert scanned_df.filter("licenses = array()").count() == len(clean_texts)
    assert to_multiset(scanned_df.selectExpr("inline(license_matches)")) == {
        ("All-Rights-Reserved", 1.0, 0, 3): 3,
        ("MIT", 1.0, 240_004, 240_008): 3,
    }
    assert scan_licenses(docs.limit(0)).collect() == []


def test_rejects_template_shorter_than_shingle_width(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [("MIT", "MIT License")])
