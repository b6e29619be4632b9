"""Tests for licence detection. Notices use standard wording; copyright holders and surrounding text are synthetic."""

from pyspark.sql import functions as F

from gridtally.llm.jobs import document_licences
from gridtally.llm.licence_catalogue import (
    COMMON_LICENCES,
    USAGE_CATEGORIES,
    Catalogue,
    Rule,
)
from gridtally.llm.licences import scan_licences
from tests.building import make_dataframe
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_no_shuffle_or_python_udf,
    read_sample_rows,
)

BSD_2_CLAUSE_HEADER = """/* Copyright (c) 2020 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_NON_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Nobody may be used to endorse or promote products derived from
 *    this software without specific prior written permission. */"""
MIT_PERMISSION_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software.\n"
MIT_NOTICE_CLAUSE = "# The above copyright notice and this permission notice shall be included in all copies.\n"
GPL = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""

LICENCE_CASES = {
    BSD_2_CLAUSE_HEADER: (["BSD-2-Clause"], "permissive"),
    BSD_2_CLAUSE_HEADER + BSD_NON_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    MIT_PERMISSION_GRANT + MIT_NOTICE_CLAUSE: (["MIT"], "permissive"),
    MIT_NOTICE_CLAUSE + MIT_PERMISSION_GRANT: ([], "unrecognised"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "words without an end\nRELEASED UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "Licensed under the Apache License, Version 2.0 (the License).": (
        ["Apache-2.0"],
        "permissive",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0. More.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: LGPL-2.1-or-later": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "Distributed under AGPLv3.": (["AGPL-3.0-only"], "copyleft"),
    "Available under the GPL. See chapter 3.": (["GPL"], "copyleft"),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": (
        ["CC-BY-NC-SA-3.0"],
        "non_commercial",
    ),
    "Licensed under CC BY-ND 4.0. Released under CC0. Licensed under CC BY-ND 4.0.": (
        ["CC-BY-ND-4.0", "CC0-1.0"],
        "no_derivatives",
    ),
    "© Nobody, all rights reserved": (
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    "This is not licensed under the MIT License.": ([], "unrecognised"),
    "Somebody lost a driving licence.": ([], "unrecognised"),
    "Kaffee mit Milch. The seat is reserved.": ([], "none"),
    "Plain words. " * 100_000
    + "Released under the ISC license.": (["ISC"], "permissive"),
    "": ([], "none"),
    None: ([], "none"),
}


def test_detects_licences_by_ordered_sentence_matches(spark):
    scan_results = (
        scan_licences(make_dataframe(spark, DOCS_SCHEMA, enumerate(LICENCE_CASES)))
        .select("licence_scan.*")
        .collect()
    )
    assert [(row.licences, row.usage) for row in scan_results] == list(
        LICENCE_CASES.values()
    )
    assert scan_results[0].sentences == [
        "Copyright",
        "AllRights",
        "BSDPreamble",
        "BSDSource",
        "BSDBinary",
    ]


def test_custom_catalogue_handles_edge_case_rows(spark):
    rules = (
        Rule("Lend-and-Return", "permissive", "Lend Thanks? Return"),
        Rule("Lend", "proprietary", "Lend"),
    )
    catalogue = Catalogue(
        ("may",),
        ("must",),
        {"borrow": "lend"},
        {"Lend": "may lend", "Return": "must return"},
        rules,
    )
    rows = [
        (1, "You may borrow it. Fine. You must return it."),
        (None, "You may lend it. It may break. Must return."),
    ]
    docs_df = make_dataframe(spark, DOCS_SCHEMA, rows * 2).withColumn(
        "licence_scan", F.lit("replaced")
    )
    actual = [
        (row.doc_id, row.licence_scan.licences)
        for row in scan_licences(docs_df, catalogue).collect()
    ]
    assert actual == [(1, ["Lend-and-Return"]), (None, ["Lend"])] * 2
    assert scan_licences(docs_df.limit(0), catalogue).collect() == []


def test_rules_reference_only_known_sentences_and_usage_categories():
    for rule in COMMON_LICENCES.rules:
        assert rule.usage in USAGE_CATEGORIES
        assert {name.rstrip("?") for name in rule.sentences.split()} <= set(
            COMMON_LICENCES.sentences
        )


def test_job_detects_exactly_the_licences_in_sample_documents(spark, medium_data):
    licence_by_phrase = {
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    rows = read_sample_rows(medium_data, "documents")
    expected = {
        row["doc_id"]: [
            licence
            for phrase, licence in licence_by_phrase.items()
            if phrase in row["text"]
        ]
        for row in rows
    }
    result_df = document_licences(spark, medium_data)
    assert {row.doc_id: row.licences for row in result_df.collect()} == expected
    assert_no_shuffle_or_python_udf(result_df)
