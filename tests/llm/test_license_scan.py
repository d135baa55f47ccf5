import random

import pytest

from farpoint.llm import license_scan
from farpoint.llm.license_scan import LicenseScanner, scan_licenses
from farpoint.llm.license_templates import CUE_REGEX, TEMPLATES, load_license_texts
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import make_documents_df, collect_by_key, generate_text

LICENSE_BODIES = dict(load_license_texts())
SCANNER = LicenseScanner([*TEMPLATES, *LICENSE_BODIES.items()], f"(?i){CUE_REGEX}")
MIT = "Released under the MIT License."


def scan_findings(text):
    return [(f.license, f.confirmed, f.missing, f.added) for f in SCANNER.scan(text)]


@pytest.mark.parametrize(
    ("name", "wording"), TEMPLATES, ids=[name for name, _ in TEMPLATES]
)
def test_identifies_each_template_regardless_of_formatting(name, wording):
    prefix = f"é😀 {generate_text(90, 1)} "
    reformatted = wording.upper().replace(" ", "!!\n * ")
    (finding,) = SCANNER.scan(f"{prefix}{reformatted} {generate_text(90, 2)}")
    assert finding[:3] == (name, len(prefix), len(prefix) + len(reformatted))
    assert finding.confirmed and finding.missing == finding.added == []
    assert scan_findings(wording) == [(name, True, [], [])]


def test_detects_short_notices_in_random_surrounding_text():
    shortest_templates = sorted(TEMPLATES, key=lambda template: len(template[1]))[:10]
    for seed in range(1_000):
        (name, wording), language = (
            shortest_templates[seed % 10],
            ("en", "de", "ru")[seed % 3],
        )
        prefix = generate_text(seed % 70, seed, language)
        suffix = generate_text(seed % 90, -seed, language)
        assert scan_findings(f"{prefix}\n{wording}.\n{suffix}") == [
            (name, True, [], [])
        ]


def test_confirms_match_and_lists_minor_differences():
    assert scan_findings(
        "Licenced under the terms of the GNU General Public Licence v3"
    ) == [("GPL-3.0", True, [], ["the", "terms", "of"])]


@pytest.mark.parametrize(
    "text",
    [
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1",
        "Licensed under the GNU General Public License, version 4",
        "Released under the Acme License.",
        "It is no longer released under the MIT License.",
        "This file isn't licensed under the MIT License.",
        "Released under the MIT License, for non-commercial purposes only.",
        f"{TEMPLATES[2][1]} for non-commercial purposes only.",
        "A Secondary License means the GNU General Public License, Version 2.0.",
        LICENSE_BODIES["MIT"].replace("to do so,", "to do so, for academic use only,"),
    ],
    ids=lambda text: text[-30:],
)
def test_reports_match_with_material_differences_as_unconfirmed(text):
    assert [confirmed for _, confirmed, _, _ in scan_findings(text)] == [False]


@pytest.mark.parametrize("name", LICENSE_BODIES)
def test_full_license_text_does_not_match_licenses_it_references(name):
    commented_body = (
        LICENSE_BODIES[name].replace("51 Franklin", "59 Temple").replace("\n", "\n # ")
    )
    text = f"{generate_text(300, 1)}\n{commented_body}\n{generate_text(300, 2)}\nLicensed under CC BY 4.0."
    assert [finding[:2] for finding in scan_findings(text)] == [
        (name, True),
        ("CC-BY-4.0", True),
    ]


def test_detects_consecutive_license_texts():
    names = ["LGPL-3.0", "GPL-3.0", "MIT", "MIT", "BSD-2-Clause", "BSD-3-Clause"]
    text = "\n".join(LICENSE_BODIES[name] for name in names)
    assert [finding[:2] for finding in scan_findings(text)] == [
        (name, True) for name in names
    ]


def test_prefiltered_scan_matches_brute_force_template_diff():
    rng = random.Random(0)
    templates = [license_scan._Template(*pair) for pair in TEMPLATES]
    for seed in range(300):
        notice_words = rng.choice(TEMPLATES)[1].split()
        edit_index = rng.randrange(len(notice_words))
        notice_words[edit_index : edit_index + seed % 2] = rng.choice(
            [[], ["also"], ["not"], ["9"]]
        )
        text = f"{generate_text(30, seed)}. {' '.join(notice_words)}. {generate_text(30, -seed)}"
        tokens = license_scan._words(text, 0, len(text))
        matches = filter(
            None,
            (
                license_scan._compare(text, tokens, 0, template)
                for template in templates
            ),
        )
        _, best = max(matches, key=lambda match: match[0], default=(0, None))
        expected = [best.license] if best and best.confirmed else []
        assert [
            name for name, confirmed, _, _ in scan_findings(text) if confirmed
        ] == expected, text


def test_ignores_license_keywords_in_ordinary_prose():
    assert (
        scan_findings(
            "She lost her driving licence, and with it the permission to park."
        )
        == []
    )


def test_reports_each_of_many_adjacent_notices_once():
    text = f"{MIT} All rights reserved. Licensed under CC BY-NC 4.0.\n" * 40
    names = [name for name, confirmed, _, _ in scan_findings(text) if confirmed]
    assert names == ["MIT", "All-Rights-Reserved", "CC-BY-NC-4.0"] * 40


def test_handles_edge_case_rows_and_very_long_text(spark):
    rows = [
        (1, MIT),
        (1, MIT),
        (2, None),
        (3, ""),
        (4, f"{generate_text(200_000, 0)} {MIT}"),
        (None, MIT),
    ]
    assert collect_sorted_tuples(
        scan_licenses(make_documents_df(spark, rows)).drop("findings")
    ) == [(doc_id, bool(text), ["MIT"] * bool(text)) for doc_id, text in rows]
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_custom_templates_break_ties_by_order_and_require_a_cue(spark):
    wording = "Free for study at home and in schools"
    docs_df = make_documents_df(spark, [(1, wording)])
    templates = [("Study", wording), ("Twin", wording)]
    assert collect_by_key(scan_licenses(docs_df, templates, "study"), "licenses") == {
        1: ["Study"]
    }
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(docs_df, templates)
