"""License detection tests. Sample files and copyright holders are synthetic."""

import math
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from comptoir.llm.licenses import (
    ALL_RIGHTS_RESERVED,
    UNKNOWN_LICENSE,
    default_templates,
    scan_licenses,
)
from comptoir.sources.tables import from_rows
from tests.compare import rows_of
from tests.llm.corpora import sort_rows, with_clashing_columns

FILE_SCHEMA = "doc_id long, repo string, path string, text string"
MIT = "Released under the MIT License."
GPL = "This work is licensed under the GNU General Public License, version 3."


def test_detects_every_template_in_comment_header(spark):
    templates = [
        row
        for row in default_templates(spark).collect()
        if row.license != ALL_RIGHTS_RESERVED
    ]
    rows = []
    for doc_id, template in enumerate(templates):
        lines = textwrap.wrap(" ".join(template.text.split()), 110)
        header = "".join(
            f"# {line}\n" for line in ["Copyright (c) 2020 Nobody Inc.", "", *lines]
        )
        rows.append(
            (doc_id, "repo", f"{doc_id}.py", f"{header}\nimport os\nprint(os.name)\n")
        )
    actual = rows_of(
        scan_licenses(from_rows(spark, rows, FILE_SCHEMA)), "doc_id", "license"
    )
    assert actual == [
        (doc_id, template.license) for doc_id, template in enumerate(templates)
    ]


def test_detects_every_template_at_common_line_widths(spark):
    rows, expected = [], []
    for template in default_templates(spark).collect():
        normalized_text = " ".join(template.text.split())
        for width in range(60, 81):
            header = "".join(
                f"# {line}\n" for line in textwrap.wrap(normalized_text, width)
            )
            expected.append((len(rows), template.license))
            rows.append(
                (len(rows), "repo", "main.py", f"{header}import os\nprint(os.name)\n")
            )
    assert (
        rows_of(scan_licenses(from_rows(spark, rows, FILE_SCHEMA)), "doc_id", "license")
        == expected
    )


def test_scores_full_header_when_only_one_line_has_license_keyword(spark):
    lines = [
        "This Source Code Form is subject to the terms of the Mozilla Public",
        "License, v. 2.0. If a copy of the MPL was not distributed with this",
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ]
    code = "".join(f"value{n} = compute({n})\n" for n in range(100))
    layouts = [
        "# {}\n# {}\n# {}\n",
        "// {}\r\n// {}\r\n// {}\r\n",
        "/* {}\n * {}\n * {} */\n",
        "<!-- {}\n   - {}\n   - {} -->\n",
        '"""{}\n{}\n{}"""\n',
        "{}\n{}\n{}\n\n",
        textwrap.indent(code * 200, "# ") + "#\n# {}\n# {}\n# {}\n",
    ]
    rows = [
        (n, "a", f"{n}.c", layout.format(*lines) + code)
        for n, layout in enumerate(layouts)
    ]
    result_df = scan_licenses(
        from_rows(spark, [*rows, (-1, "a", "LICENSE", MIT)], FILE_SCHEMA)
    )
    headers = rows_of(
        result_df.where("doc_id >= 0 AND score > 0.9"), "license", "origin"
    )
    assert headers == [("MPL-2.0", "header")] * len(layouts)


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    cases = [
        ("a", "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        ("a", "src/deep/main.c", "int main;", "MIT", "inherited", "LICENSE"),
        ("a", "src/license.py", None, "MIT", "inherited", "LICENSE"),
        ("a", "lib/COPYING.txt", GPL, "GPL-3.0", "license_file", "lib/COPYING.txt"),
        ("a", "lib/LICENSE", "", UNKNOWN_LICENSE, "license_file", "lib/LICENSE"),
        ("a", "./lib//x/y.c", "", "GPL-3.0", "inherited", "lib/COPYING.txt"),
        (
            "a",
            "library/y.c",
            "My driving licence ran out.",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        ("a", "lib/own.c", "code\n" * 200_000 + MIT, "MIT", "header", "lib/own.c"),
        (
            "a",
            "lib/both.c",
            f"All rights reserved.\n{MIT}",
            "MIT",
            "header",
            "lib/both.c",
        ),
        (
            "a",
            "odd/LICENCE.md",
            "Ask me first.",
            UNKNOWN_LICENSE,
            "license_file",
            "odd/LICENCE.md",
        ),
        ("a", "odd/z.c", "code", UNKNOWN_LICENSE, "inherited", "odd/LICENCE.md"),
        ("a", None, "code", None, None, None),
        ("b", "src/main.c", "code", None, None, None),
        (
            "b",
            "",
            "Copyright 2020 Nobody Inc. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "header",
            "",
        ),
        (None, "LICENSE", GPL, "GPL-3.0", "license_file", "LICENSE"),
        (None, "main.c", "code", "GPL-3.0", "inherited", "LICENSE"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    files_df = with_clashing_columns(
        from_rows(spark, [(n, *case[:3]) for n, case in cases_with_ids], FILE_SCHEMA)
    )
    actual = rows_of(
        scan_licenses(files_df), "doc_id", "license", "origin", "license_path"
    )
    assert actual == sort_rows((doc_id, *case[3:]) for doc_id, case in cases_with_ids)


def test_full_license_texts_are_identified_and_inherited(spark):
    license_dir = Path("/usr/share/common-licenses")
    spdx_ids = {name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    spdx_ids |= {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
        "BSD": "BSD-3-Clause",
    }
    spdx_ids |= {"GPL-1": "GPL-1.0", "LGPL-2": "LGPL-2.0", "MPL-1.1": "MPL-1.1"}
    if not all((license_dir / name).exists() for name in spdx_ids):
        pytest.skip("this system keeps no copies of the common licences")
    rows = [
        (0, name, "COPYING", (license_dir / name).read_text("utf-8"))
        for name in spdx_ids
    ]
    rows += [(1, name, "src/main.c", "int main;") for name in spdx_ids]
    result_df = scan_licenses(from_rows(spark, rows, FILE_SCHEMA)).where("score > 0.85")
    assert rows_of(result_df, "repo", "license", "origin") == sorted(
        (*entry, origin)
        for entry in spdx_ids.items()
        for origin in ("inherited", "license_file")
    )


def test_score_is_tfidf_cosine_similarity(spark):
    templates = {"Open": "use use and share freely", "Closed": "do not share"}
    text = "use and share and enjoy freely"

    def compute_tfidf(document):
        doc_freq = Counter(
            term for template in templates.values() for term in set(template.split())
        )
        term_counts = Counter(document.split()).items()
        return {
            t: (1 + math.log(n)) * (1 + math.log(3 / (1 + max(doc_freq[t], 1))))
            for t, n in term_counts
        }

    text_vector = compute_tfidf(text)
    template_vector = compute_tfidf(templates["Open"])
    dot_product = sum(
        weight * template_vector.get(term, 0) for term, weight in text_vector.items()
    )
    cosine = (
        dot_product
        / math.hypot(*text_vector.values())
        / math.hypot(*template_vector.values())
    )
    files_df = from_rows(spark, [(1, "a", "LICENSE", text)], FILE_SCHEMA)
    result_df = scan_licenses(
        files_df, from_rows(spark, templates.items(), "license string, text string")
    )
    assert rows_of(result_df, "license", "score") == [
        ("Open", pytest.approx(cosine, abs=1e-6))
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(from_rows(spark, [], FILE_SCHEMA)).collect() == []
