import random
import textwrap

import pyarrow.parquet as pq
import pytest

from attemptlake.llm import queries
from attemptlake.llm.license_templates import PERMISSIVE, TEMPLATES, LicenseTemplate
from attemptlake.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_per_text,
    get_executed_plan,
    random_text,
)

MIT = TEMPLATES[0].wording


def embed_in_comment(rng, license_text):
    comment = textwrap.indent(textwrap.fill(license_text, rng.randint(30, 90)), " * ")
    before, after = (random_text(rng, rng.randint(0, 200)) for _ in range(2))
    return f"{before}\n{comment.upper()}\n{after}"


def test_detects_every_template_standalone_and_in_comment(spark):
    rng = random.Random(0)
    texts = [
        text
        for template in TEMPLATES
        for text in (template.wording, embed_in_comment(rng, template.wording))
    ]
    scans = evaluate_per_text(spark, texts, scan_licenses("text"))
    assert [scan[:2] for scan in scans] == [
        ([template.license], template.category)
        for template in TEMPLATES
        for _ in range(2)
    ]
    assert all(
        finding.edits == 0 < finding.saved_bytes
        for scan in scans
        for finding in scan.findings
    )


def test_compression_ranking_matches_exhaustive_alignment(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            embed_in_comment(rng, template.wording)
            for template in rng.sample(TEMPLATES, 4)
        )
        for _ in range(80)
    ]

    def collect_findings(**options):
        scans = evaluate_per_text(spark, texts, scan_licenses("text", **options))
        return [[finding[:5] for finding in scan.findings] for scan in scans]

    assert collect_findings() == collect_findings(winners=len(TEMPLATES))


def test_accepts_changed_holder_but_rejects_negation_and_changed_version(spark):
    # The altered licenses are synthetic test data.
    texts = [
        MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE LTD"),
        MIT.replace("hereby granted", "hereby not granted"),
        next(
            template.wording for template in TEMPLATES if template.license == "GPL-2.0"
        ).replace(" 2 ", " 7 "),
        "Released under the XYZ License. She lost her driving licence and had no permission.",
    ]
    renamed, negated, wrong_version, unrelated = evaluate_per_text(
        spark, texts, scan_licenses("text")
    )
    assert renamed.licenses == ["MIT"] and renamed.findings[0].edits == 5
    assert renamed.findings[0].differences == [
        ("the authors or copyright holders", "example ltd")
    ]
    assert negated.licenses == [] and negated.findings[0].differences == [("", "not")]
    assert wrong_version.licenses == [] and wrong_version.findings[0].differences == [
        ("2", "7")
    ]
    assert unrelated == ([], None, [])


def test_short_notices_allow_rewording_but_require_matching_name_and_version(spark):
    # The notices are synthetic test data.
    notices = {
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "under the GNU General Public License v3.0": ["GPL-3.0"],
        "under the terms of the MIT license": ["MIT"],
        "Under an ISC Licence; images under the CC BY-NC 4.0": ["CC-BY-NC-4.0", "ISC"],
        "under the GNU Lesser General Public License V2.1": ["LGPL-2.1"],
        "under the GNU General Public License v2.1": [],
        "under the GNU General Public License": [],
        "under the Apache License 1.1": [],
        "under the terms of the XYZ license": [],
        "under the non-MIT license": [],
    }
    scans = evaluate_per_text(spark, notices, scan_licenses("text"))
    assert [scan.licenses for scan in scans] == list(notices.values())
    assert [
        (scan.findings[0].edits, scan.findings[0].differences) for scan in scans[:3]
    ] == [
        (1, [("version", "")]),
        (2, [("version 3", "v 3.0")]),
        (3, [("", "the terms of")]),
    ]


def test_adjacent_notices_report_offsets_and_strictest_category(spark):
    text = "é😀 Released under the MIT License. Images: licensed under CC BY-NC-SA 4.0."
    (scan,) = evaluate_per_text(spark, [text], scan_licenses("text"))
    assert scan[:2] == (["CC-BY-NC-SA-4.0", "MIT"], "restricted")
    matched_texts = [text[finding.start : finding.end] for finding in scan.findings]
    assert matched_texts == ["under the MIT License", "under CC BY-NC-SA 4.0"]


def test_handles_edge_case_repeated_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["word " * 1_000_000 + MIT] * 2,
        "All rights reserved. " * 9000,
        MIT * 12,
    ]
    *edge_cases, long_scan, duplicate_scan, notices, licenses = evaluate_per_text(
        spark, texts, scan_licenses("text")
    )
    assert edge_cases == [([], None, [])] * len(EDGE_CASE_TEXTS)
    assert long_scan == duplicate_scan and long_scan.findings[0].start == 5_000_000
    assert (
        len(notices.findings),
        [finding.edits for finding in licenses.findings],
    ) == (9000, [0] * 12)
    assert evaluate_per_text(spark, [], scan_licenses("text")) == []


def test_custom_templates_require_a_cue(spark):
    templates = [
        LicenseTemplate(
            "LicenseRef-Tea", PERMISSIVE, "If we meet one day, you may buy me a tea."
        )
    ]
    with pytest.raises(ValueError, match="cues"):
        scan_licenses("text", templates)
    (scan,) = evaluate_per_text(
        spark, [templates[0].wording], scan_licenses("text", templates, cues="buy")
    )
    assert scan.licenses == ["LicenseRef-Tea"]


def test_query_detects_exactly_the_declared_licenses(spark, medium_data):
    license_markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    result = queries.license_scan(spark, medium_data)
    assert get_executed_plan(result).count("ArrowEvalPython") == 1
    assert dict(result.select("doc_id", "licenses").collect()) == {
        doc["doc_id"]: [
            name for name, marker in license_markers.items() if marker in doc["text"]
        ]
        for doc in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    }
