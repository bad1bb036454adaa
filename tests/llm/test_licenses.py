"""Tests for license scanning, using synthetic repositories, files and copyright lines.

Only the texts in ``license_files`` are real: verbatim copies from requests and from Debian.
"""

import math
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import pyspark
import pytest

from deedstat.llm.license_notices import NOTICES, ALL_RIGHTS_RESERVED
from deedstat.llm.licenses import scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, make_text

MIT = f"Copyright (c) 2001 Nobody\n\n{textwrap.fill(NOTICES['MIT'][3])}\n\nMore terms follow."
APACHE_HEADER = textwrap.indent(textwrap.fill(NOTICES["Apache-2.0"][3], 40), " * ")
GPL = "This work is licensed under the GNU General Public License, version {}."
GPL_HEADER = """Copyright (C) 2019 Nobody
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""


def files(spark, rows):
    extra_columns = [
        f"'extra' AS {name}"
        for name in [*CONFLICTING_COLUMNS, "license", "directory", "origin"]
    ]
    df = spark.createDataFrame(rows, "doc_id LONG, path STRING, text STRING")
    return df.selectExpr("*", *extra_columns)


def words(text):
    return re.findall(r"[0-9a-z]+", text.lower())


def test_uses_header_license_or_inherits_from_nearest_directory(spark):
    cases = [
        ("a/LICENSE", MIT, "MIT", "a/LICENSE", 3, "license_file"),
        ("a/x/y/z/deep.c", make_text(1, 50), "MIT", "a/LICENSE", 3, "inherited"),
        (
            "a/own.c",
            f"/*\n{APACHE_HEADER}\n */\ncode",
            "Apache-2.0",
            "a/own.c",
            2,
            "header",
        ),
        ("a/lib/COPYING", GPL.format(2), "GPL-2.0", "a/lib/COPYING", 1, "license_file"),
        (
            "a/lib/LICENSE.md",
            "be kind",
            "NOASSERTION",
            "a/lib/LICENSE.md",
            None,
            "license_file",
        ),
        ("/a/./lib//sub/f.c", None, "GPL-2.0", "a/lib/COPYING", 1, "inherited"),
        ("a/library/f.c", "", "MIT", "a/LICENSE", 3, "inherited"),
        ("a/own/licence", None, "NOASSERTION", "a/own/licence", None, "license_file"),
        ("a/own/f.c", "code", "NOASSERTION", "a/own/licence", None, "inherited"),
        ("a/own/f.c", "code", "NOASSERTION", "a/own/licence", None, "inherited"),
        ("b/license.py", "the license is under the mat", None, None, None, "none"),
        (
            "b/end",
            f"{make_text(2, 60_000)}\n\n\n{GPL.format(3)}",
            "GPL-3.0",
            "b/end",
            4,
            "header",
        ),
        (
            "b/kept",
            "text\nALL RIGHTS RESERVED",
            ALL_RIGHTS_RESERVED,
            "b/kept",
            2,
            "header",
        ),
        ("b/both", "All rights reserved.\nLicensed under CC BY-NC 4.0.")
        + ("CC-BY-NC-4.0", "b/both", 2, "header"),
        (None, "Released under the MIT License.", "MIT", None, 1, "header"),
        (None, "code", None, None, None, "none"),
        ("", "code", None, None, None, "none"),
    ]
    ids = [None, 1, 1, *range(3, len(cases))]
    result_df = scan_licenses(
        files(spark, [(doc_id, *case[:2]) for doc_id, case in zip(ids, cases)])
    )
    expected = [(doc_id, case[0], *case[2:]) for doc_id, case in zip(ids, cases)]
    assert_same_rows(result_df.drop("similarity", "declared").collect(), expected)


def test_verbatim_license_files_are_recognized_and_inherited(spark):
    license_dir = Path(__file__).parent / "license_files"
    apache = (license_dir / "apache_without_appendix.txt").read_text()
    bsd = (license_dir / "bsd_regents.txt").read_text()
    cases = [
        ("a/LICENSE", apache, "Apache-2.0", "license_file"),
        ("a/src/f.c", "code", "Apache-2.0", "inherited"),
        ("b/COPYING", bsd, "BSD-3-Clause", "license_file"),
        ("b/src/f.c", "code", "BSD-3-Clause", "inherited"),
        (
            "c/f.py",
            f"{textwrap.indent(bsd, '# ')}\n{make_text(0, 900)}",
            "BSD-3-Clause",
            "header",
        ),
        *((f"d/{n}", make_text(n, 30), None, "none") for n in range(200)),
    ]
    result_df = scan_licenses(
        files(spark, [(n, *case[:2]) for n, case in enumerate(cases)])
    )
    expected = [(case[0], *case[2:]) for case in cases]
    assert_same_rows(result_df.select("path", "license", "origin").collect(), expected)


@pytest.mark.parametrize("others", [0, 300])
def test_stricter_licenses_override_permissive_root_license(spark, others):
    code = textwrap.fill(make_text(0, 900))
    make_spdx_source = "// SPDX-License-Identifier: {}\nint main;".format
    mozilla = (Path(__file__).parent / "license_files" / "mpl_1_1.txt").read_text()
    bundled = f"{mozilla}\n\nThe icons:\nReleased under the MIT License."
    cases = [
        ("LICENSE", MIT, "MIT"),
        ("hash.py", f"{textwrap.indent(GPL_HEADER, '# ')}\n{code}", "GPL-3.0"),
        ("block.c", f"{code}\n/* {GPL_HEADER} */\n{code}", "GPL-3.0"),
        ("mixed.c", f"{GPL.format(2)} Really.\n\n{code}\n\n{MIT}", "GPL-2.0"),
        ("bsd.c", make_spdx_source("BSD-3-Clause"), "BSD-3-Clause"),
        (
            "bsd.html",
            "<p><!-- SPDX-License-Identifier: bsd-2-clause --> a b c d",
            "BSD-2-Clause",
        ),
        ("later.c", make_spdx_source("GPL-2.0-or-later"), "GPL-2.0"),
        ("kernel.h", make_spdx_source("GPL-2.0+ WITH Linux-syscall-note"), "GPL-2.0"),
        ("mistagged.c", f"{make_spdx_source('MIT')}\n{GPL_HEADER}", "GPL-3.0"),
        (
            "eclipse.c",
            f"All rights reserved.\n{make_spdx_source('EPL-2.0')}",
            "NOASSERTION",
        ),
        ("both.c", make_spdx_source("MIT AND GPL-2.0"), "NOASSERTION"),
        (
            "own/LICENSE",
            "Copyright 2020 Nobody Ltd.\nAll rights reserved.",
            ALL_RIGHTS_RESERVED,
        ),
        ("own/f.c", code, ALL_RIGHTS_RESERVED),
        ("dual/LICENSE", MIT, "MIT"),
        ("dual/LICENSE.GPL", f"{GPL.format(2)} Really.", "GPL-2.0"),
        ("dual/f.c", code, "GPL-2.0"),
        *(
            (f"tools/{name}", "code", "MIT")
            for name in ["license.py", "license_test.go", "f.c"]
        ),
        *((f"other/{n}", make_text(n, 30), "MIT") for n in range(others)),
    ]
    for name in [
        "LICENSE.GPL",
        "LICENSE.GPL3",
        "COPYING-GPL",
        "GPL-LICENSE.txt",
        "COPYING3",
    ]:
        cases += [
            (f"{name}/{name}", GPL_HEADER, "GPL-3.0"),
            (f"{name}/f.c", "code", "GPL-3.0"),
        ]
    for name, text in {"mozilla": mozilla, "bundled": bundled}.items():
        cases += [
            (f"{name}/LICENSE", text, "NOASSERTION"),
            (f"{name}/f.c", "code", "NOASSERTION"),
        ]
    rows = [(n, f"r/{path}", text) for n, (path, text, _) in enumerate(cases)]
    rows_by_path = {
        row.path[2:]: row for row in scan_licenses(files(spark, rows)).collect()
    }
    assert {path: row.license for path, row in rows_by_path.items()} == {
        c[0]: c[2] for c in cases
    }
    assert rows_by_path["eclipse.c"][-3:] == (2, "header", "EPL-2.0")
    assert (
        rows_by_path["bsd.c"].similarity == 1
        and rows_by_path["block.c"].similarity > 0.95
    )


@pytest.mark.parametrize("others", [0, 300])
def test_restriction_without_template_blocks_permissive_inheritance(spark, others):
    restrictions = [
        "This program and the accompanying materials are made available under the\n"
        "terms of the Eclipse Public License 2.0 which accompanies this distribution.",
        "The contents of this file are subject to the terms of the\n"
        "Common Development and Distribution License.",
        "Frobnicator driver, under GPLv2 like its siblings.",
        "Use of this software is governed by the Business Source\nLicense included nearby.",
        "PROPRIETARY AND CONFIDENTIAL",
    ]
    benign_headers = [
        "Unlike GPL code, this needs no offer of source.",
        "Look under the eplorer tab.",
    ]

    def make_source(header):
        return f"/*\n{textwrap.indent(header, ' * ')}\n */\n{textwrap.fill(make_text(0, 300))}"

    cases = [
        ("mit/LICENSE", MIT, "MIT", "license_file", 3),
        ("gpl/COPYING", GPL.format(2), "GPL-2.0", "license_file", 1),
        ("gpl/f.c", make_source(restrictions[2]), "GPL-2.0", "inherited", 1),
        ("bare/f.c", make_source(restrictions[2]), "NOASSERTION", "header", 2),
        *(
            ("mit/f.c", make_source(text), "NOASSERTION", "header", 2)
            for text in restrictions
        ),
        *(
            ("mit/f.c", make_source(text), "MIT", "inherited", 3)
            for text in benign_headers
        ),
        *((f"mit/{n}", make_text(n, 30), "MIT", "inherited", 3) for n in range(others)),
    ]
    result_df = scan_licenses(
        files(spark, [(n, *case[:2]) for n, case in enumerate(cases)])
    )
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert_same_rows(
        result_df.select("doc_id", "license", "origin", "line").collect(), expected
    )


def test_matches_gpl2_only_and_asf_headers(spark):
    gpl2_only_header = """This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License version 2 as
    published by the Free Software Foundation."""
    asf_source = Path(pyspark.__file__).read_text(encoding="utf-8")
    rows = [
        (0, "r/LICENSE", MIT),
        (1, "r/f.c", f"{gpl2_only_header}\ncode"),
        (2, "r/f.py", asf_source),
    ]
    actual = sorted(scan_licenses(files(spark, rows)).collect())
    assert [row.license for row in actual] == ["MIT", "GPL-2.0", "Apache-2.0"]
    assert min(row.similarity for row in actual) > 0.9


def test_cosine_similarity_matches_dense_tfidf_and_prefilter_keeps_all_matches(spark):
    rng = random.Random(0)
    templates = {name: [make_text(name, 12, vocabulary=60)] for name in "ABC"}

    def make_line(seed):
        sampled_words = rng.sample(
            templates[rng.choice("ABC")][0].split(), rng.randrange(5, 13)
        )
        return (
            " ".join(sampled_words)
            + " "
            + make_text(seed, rng.randrange(5), vocabulary=200)
        )

    texts = [
        make_line(n) + rng.choice(["\n", "\n\n"]) + make_line(-n) for n in range(120)
    ]
    doc_freq = Counter(word for text in texts for word in set(words(text)))

    def vectorize(text):
        weights = {
            word: (1 + math.log(count))
            * (1 + math.log((len(texts) + 1) / (doc_freq[word] + 1)))
            for word, count in Counter(words(text)).items()
        }
        return Counter(
            {word: w / math.hypot(*weights.values()) for word, w in weights.items()}
        )

    def find_best_match(text):
        cosine, name = max(
            (
                sum(
                    weight * vectorize(passage)[word]
                    for word, weight in vectorize(template).items()
                ),
                name,
            )
            for passage in [text, *text.splitlines()]
            for name, [template] in templates.items()
        )
        return (name, cosine) if cosine >= 0.8 else (None, None)

    expected = [(n, *find_best_match(text)) for n, text in enumerate(texts)]
    assert 20 < sum(name is None for _, name, _ in expected) < 100
    result_df = scan_licenses(
        files(spark, [(n, f"r/{n}", t) for n, t in enumerate(texts)]), templates
    )
    assert_same_rows(
        result_df.select("doc_id", "license", "similarity").collect(), expected
    )


def test_handles_empty_table_and_null_text(spark):
    assert scan_licenses(files(spark, [])).collect() == []
    assert scan_licenses(files(spark, [(1, "a", None)])).first().origin == "none"
