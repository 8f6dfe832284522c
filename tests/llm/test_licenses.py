"""All repositories and copyright holders in these tests are fictional."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from forecourt.llm import license_templates as wordings
from forecourt.llm.licenses import scan_licenses
from forecourt.operators import lookups
from forecourt.operators.lookups import BROADCAST_SETTING
from tests.helpers import get_physical_plan
from tests.llm.samples import LONG_TEXT, generate_text

FILES_SCHEMA = "doc_id long, repository string, path string, text string"


def make_header_comment(*paragraphs: str) -> str:
    """Return a source file with the given paragraphs as its line-wrapped header comment."""
    wrapped = "\n\n".join(
        textwrap.fill(" ".join(paragraph.split())) for paragraph in paragraphs
    )
    return textwrap.indent(wrapped, "# ", lambda _: True) + "\n\nimport os\n"


def run_license_scan(table, files: list[tuple], **options: object) -> list:
    return sorted(
        scan_licenses(
            table(FILES_SCHEMA, [(n, *file) for n, file in enumerate(files)]), **options
        ).collect()
    )


def test_identifies_license_notices_at_any_position(table):
    copyright_notice = "Copyright (c) 2020 Acme Ltd. All rights reserved."
    cases = {
        make_header_comment(copyright_notice, wordings.APACHE_HEADER): "Apache-2.0",
        make_header_comment(copyright_notice, wordings.MIT): "MIT",
        make_header_comment(
            copyright_notice, wordings.BSD_CONDITIONS, wordings.BSD_DISCLAIMER
        ): "BSD-2-Clause",
        make_header_comment(
            copyright_notice,
            wordings.BSD_CONDITIONS,
            wordings.BSD_ENDORSEMENT,
            wordings.BSD_DISCLAIMER,
        ): "BSD-3-Clause",
        make_header_comment(
            wordings.TEMPLATES["LGPL-2.1"][0].replace("program", "library")
        ): "LGPL-2.1",
        make_header_comment(copyright_notice): "LicenseRef-Proprietary",
        "// SPDX-License-Identifier: GPL-2.0\nint x;": "GPL-2.0",
        f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{generate_text(50, 1)}. LICENSED UNDER CC BY 4.0. {generate_text(50, 2)}": "CC-BY-4.0",
        "She lost her driving license under the table.": None,
    }
    assert [
        row.license
        for row in run_license_scan(table, [("r", "a.py", text) for text in cases])
    ] == list(cases.values())


def test_each_template_matches_its_own_license(table):
    cases = [
        (name, text) for name, texts in wordings.TEMPLATES.items() for text in texts
    ]
    rows = run_license_scan(table, [("r", "a.py", text) for _, text in cases])
    assert [(row.license, row.origin, row.similarity) for row in rows] == [
        (name, "own", 1) for name, _ in cases
    ]


def test_short_notice_overrides_directory_license(table):
    files = {
        ("r", "LICENSE", wordings.MIT): "MIT",
        (
            "r",
            "a.md",
            f"{generate_text(50, 1)}. Released under CC BY-NC 4.0. {generate_text(50, 2)}",
        ): "CC-BY-NC-4.0",
        ("r", "b.py", "# Released\n# under GPL-3.0\n\nimport os"): "GPL-3.0",
    }
    assert [row.license for row in run_license_scan(table, list(files))] == list(
        files.values()
    )


def test_file_with_declared_license_does_not_inherit_directory_license(table):
    cc_license_name = "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    notices = {
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0",
        f"This work is licensed under a {cc_license_name}.": "CC-BY-NC-ND-4.0",
        "This file is licensed under the GPL-3.0.": "GPL-3.0",
        "This file is licensed under the Acme Research Terms.": "NOASSERTION",
        **{
            f"/* SPDX-License-Identifier: {name} */": name
            for name in ("BUSL-1.1", "SSPL-1.0", "EPL-2.0")
        },
        "// SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note": "GPL-2.0",
        "// SPDX-License-Identifier: MIT OR Apache-2.0": "Apache-2.0 AND MIT",
        "// SPDX-License-Identifier: (MIT AND Acme-1.0)": "MIT AND NOASSERTION",
        "// SPDX-License-Identifier: Acme-1.0": "NOASSERTION",
        "He was released under guard.": "ISC",
    }
    _, *rows = run_license_scan(
        table,
        [
            ("r", "LICENSE", wordings.ISC),
            *(("r", "a.c", f"{text}\nint x;") for text in notices),
        ],
    )
    assert dict(zip(notices, (row.license for row in rows))) == notices


def test_results_match_brute_force_tf_idf_search(table):
    def count_terms(text: str) -> Counter:
        tokens = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", text.lower())
        return Counter([*tokens, *pairwise(tokens)])

    def vectorize(text: str) -> dict:
        idf = {
            term: math.log(1 + len(wordings.TEMPLATES) / doc_freq.get(term, 1))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def find_best_match(text: str) -> tuple[str | None, float | None]:
        query = vectorize(text)
        neg_cosines = [
            (-round(sum(query[t] * vector.get(t, 0) for t in query), 9), name)
            for name, vector in vectors
        ]
        return (
            (min(neg_cosines)[1], pytest.approx(-min(neg_cosines)[0]))
            if min(neg_cosines)[0] <= -0.7
            else (None, None)
        )

    templates = [
        (name, text) for name, texts in wordings.TEMPLATES.items() for text in texts
    ]
    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in templates for term in count_terms(text)
        }
    )
    vectors = [(name, vectorize(text)) for name, text in templates]
    rng = random.Random(1)
    # Drop random words from each template. Each text is one sentence on one line, so it forms a single passage.
    texts = [
        " ".join(word.strip(".") for word in text.split() if rng.random() < 0.8)
        for _, text in templates
    ]
    texts = [text for text in texts if not re.search(r"ed under|SPDX|\.\W*\s", text)]
    rows = run_license_scan(table, [("r", "a", text) for text in texts])
    expected = list(map(find_best_match, texts))
    assert [(row.license, row.similarity) for row in rows] == expected
    assert 20 < expected.count((None, None)) < len(texts) - 20


def test_ties_are_broken_by_license_name(table):
    assert (
        run_license_scan(
            table,
            [("r", "a", "share it")],
            templates={"B": ["share it"], "A": ["share it"]},
        )[0].license
        == "A"
    )


def test_custom_templates_support_any_vocabulary_and_threshold(table):
    templates = {"A": ["share it freely"], "B": ["ask me first"], "C": ["42"]}
    files = [
        ("r", "a", text) for text in ("Share it freely!", "me", "v42", "something else")
    ]
    assert [
        row.license for row in run_license_scan(table, files, templates=templates)
    ] == ["A", None, None, None]
    assert [
        row.license
        for row in run_license_scan(table, files, templates=templates, threshold=0.4)
    ] == ["A", "B", "C", None]


def test_bundled_licenses_are_reported_and_inherited_without_duplicates(table):
    copyright_notice = "All rights reserved."
    bsd_clauses = (
        wordings.BSD_CONDITIONS,
        wordings.BSD_ENDORSEMENT,
        wordings.BSD_DISCLAIMER,
    )
    files = {
        (
            "r",
            "a.py",
            f"{make_header_comment(wordings.MIT)}{generate_text(50, 1)}\nLicensed under CC BY-NC 4.0.",
        ): "CC-BY-NC-4.0 AND MIT",
        ("r", "b.py", f"{copyright_notice}\nLicensed under MIT."): "MIT",
        (
            "r",
            "c.py",
            make_header_comment(copyright_notice, *bsd_clauses),
        ): "BSD-3-Clause",
        (
            "r",
            "LICENSE",
            make_header_comment(
                copyright_notice,
                wordings.MIT,
                "For the parser:",
                wordings.APACHE_HEADER,
            ),
        ): "Apache-2.0 AND MIT",
        (
            "r",
            "COPYING",
            make_header_comment(wordings.ISC, wordings.MIT),
        ): "ISC AND MIT",
        ("r", "src/d.py", "pass"): "Apache-2.0 AND ISC AND MIT",
    }
    assert [row.license for row in run_license_scan(table, list(files))] == list(
        files.values()
    )


def test_similarity_is_cosine_of_tf_idf_vectors(table):
    (row,) = run_license_scan(
        table,
        [("r", "a", "license alpha extra")],
        templates={"A": ["license alpha"], "B": ["license beta"]},
    )
    shared_idf_sq = math.log(2) ** 2
    rare_idf_sq = math.log(3) ** 2
    assert (row.license, row.similarity) == (
        "A",
        pytest.approx(
            math.sqrt(
                (shared_idf_sq + 2 * rare_idf_sq) / (shared_idf_sq + 4 * rare_idf_sq)
            )
        ),
    )


@pytest.mark.parametrize("broadcast_bytes", [2**26, 600])
def test_file_inherits_from_nearest_licensed_directory_in_its_repository(
    table, configure, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    files = {
        ("r", "LICENSE", wordings.MIT): ("MIT", "own", "LICENSE"),
        ("r", "./src//deep/a.py", "pass"): ("MIT", "inherited", "LICENSE"),
        ("r", "src/license.py", "pass"): ("MIT", "inherited", "LICENSE"),
        ("r", "src/b.py", make_header_comment(wordings.MPL_HEADER)): (
            "MPL-2.0",
            "own",
            "src/b.py",
        ),
        ("r", "lib/LICENSE-APACHE", wordings.APACHE_HEADER): (
            "Apache-2.0",
            "own",
            "lib/LICENSE-APACHE",
        ),
        ("r", "lib/Licence.md", wordings.ISC): ("ISC", "own", "lib/Licence.md"),
        ("r", "lib/x/c.py", None): (
            "Apache-2.0 AND ISC",
            "inherited",
            "lib/LICENSE-APACHE",
        ),
        ("r", "library/d.py", ""): ("MIT", "inherited", "LICENSE"),
        ("r", "lib/odd/COPYING", "Ask me first."): (
            "NOASSERTION",
            "own",
            "lib/odd/COPYING",
        ),
        ("r", "lib/odd/e.py", "pass"): ("NOASSERTION", "inherited", "lib/odd/COPYING"),
        ("other", "src/a.py", "pass"): (None, "none", None),
        (None, "LICENSE", wordings.MIT): ("MIT", "own", "LICENSE"),
        (None, "a.py", "pass"): (None, "none", None),
        ("r", None, "pass"): (None, "none", None),
        ("r", "/", "pass"): (None, "none", None),
    }
    assert [
        (row.license, row.origin, row.license_path)
        for row in run_license_scan(table, list(files))
    ] == list(files.values())


def test_returns_one_result_per_edge_case_row(odd_documents, no_documents):
    location_columns = {"repository": col("source"), "path": col("lang")}
    assert [
        row.origin
        for row in scan_licenses(odd_documents.withColumns(location_columns)).collect()
    ] == ["none"] * 9
    assert scan_licenses(no_documents.withColumns(location_columns)).isEmpty()


def test_passages_are_tokenized_once_and_never_sorted(table, monkeypatch):
    plans = []
    original_checkpoint = lookups.checkpoint
    monkeypatch.setattr(
        lookups,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    rows = run_license_scan(
        table,
        [("r", "a.py", text) for text in (wordings.MIT, wordings.ISC, wordings.MIT)],
    )
    assert [(row.license, row.similarity) for row in rows] == [
        ("MIT", 1),
        ("ISC", 1),
        ("MIT", 1),
    ]
    plan_nodes = [node for plan in plans for node in plan.split("\n\n")]
    assert sum("regexp_extract_all" in node for node in plan_nodes) == 1
    operator_matches = [
        re.match(r"\(\d+\) (Exchange|Sort)", node)
        for node in plan_nodes
        if "passages#" in node
    ]
    assert [match[1] for match in operator_matches if match] == ["Exchange"]
