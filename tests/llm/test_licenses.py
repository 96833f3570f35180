"""Test license detection on handwritten cases and against brute-force Dice coefficients."""

import random

from tests.llm.support import (
    TEXT_SCHEMA,
    generate_words,
    get_executed_plan,
    prose,
    shingle_set,
    add_conflicting_columns,
)
from tests.support import frame, collect_rows
from viewguard.llm.license_templates import TEMPLATES
from viewguard.llm.licenses import scan_licenses

FULL_MIT = max((template for name, template in TEMPLATES if name == "MIT"), key=len)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_detects_notices_anywhere_in_document(spark):
    cases = [
        (f"{prose(1)}\nReleased under the MIT License.\n{prose(2)}", ["MIT"]),
        (
            f"{prose(3)} LICENSED under the Apache Licence,\nversion 2.0. {prose(4)}",
            ["Apache-2.0"],
        ),
        (f"{prose(5, 4000)}\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        (
            f"MIT License\n\nCopyright (c) 2020 Made Up\n\n{FULL_MIT.replace('merge', 'x')}",
            ["MIT"],
        ),
        (
            "© Made Up. All rights reserved.\nLicensed under CC BY 4.0",
            ["CC-BY-4.0", ALL_RIGHTS_RESERVED],
        ),
        ("This work is licensed under the Made Up License.", []),
        ("Not all rights reserved for guests apply to the MIT campus.", []),
        ("", []),
        (None, []),
        (None, []),
    ]
    docs = frame(spark, [(None, text) for text, _ in cases], TEXT_SCHEMA)
    result_df = scan_licenses(
        add_conflicting_columns(docs, "matches", "license", "dice")
    )
    actual = collect_rows(result_df)
    assert [row[-1] for row in actual] == [licenses for _, licenses in cases]
    assert actual[2] == (None, "CC-BY-NC-4.0", "restricted", 1.0, ["CC-BY-NC-4.0"])
    assert actual[-1] == (None, None, None, None, [])
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Exchange")
    )


def test_detects_notices_embedded_in_sentences(spark):
    # The notices and copyright holders are fictional.
    cases = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("© 2020 Acme Corp, all rights reserved.", [ALL_RIGHTS_RESERVED]),
        ("Copyright 2020 Acme Corp All rights reserved.", [ALL_RIGHTS_RESERVED]),
        ("All rights\nreserved by Acme Corp and its partners.", [ALL_RIGHTS_RESERVED]),
        (
            "The tool is released under the GPLv3 and comes with no warranty.",
            ["GPL-3.0"],
        ),
        (
            "We offer all of it under the Apache License, Version 2.0 to anyone.",
            ["Apache-2.0"],
        ),
        (
            "Code is licensed under the MIT License and prose is licensed under CC BY 4.0 here.",
            ["CC-BY-4.0", "MIT"],
        ),
        (
            "Unless it says otherwise this work is licensed under CC BY-NC-SA 4.0 by Acme Corp.",
            ["CC-BY-NC-SA-4.0"],
        ),
        (
            "Unless it says otherwise this work is licensed under the Made Up License.",
            [],
        ),
        ("We thank you all. Rights reserved for guests end today.", []),
        ("and it is released under the ISC License " * 2000, ["ISC"]),
    ]
    result_df = scan_licenses(
        frame(spark, [(None, text) for text, _ in cases], TEXT_SCHEMA)
    )
    assert collect_rows(result_df.select("licenses")) == [
        (licenses,) for _, licenses in cases
    ]


def test_detects_spdx_tags_and_bsd_clauses_in_source_comments(spark):
    second_clause = """ * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer in the
 *    documentation and/or other materials provided with the distribution."""
    third_clause = """ * 3. Neither the name of Made Up nor the names of its contributors
 *    may be used to endorse or promote products derived from this software
 *    without specific prior written permission."""
    cases = [
        ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
        ("x = 1\n# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        ("/* SPDX-License-Identifier: CC-BY-NC-SA-4.0 */", ["CC-BY-NC-SA-4.0"]),
        ("// SPDX-License-Identifier: Zlib", []),
        (f"{prose(1)}\n{second_clause}\n{prose(2)}", ["BSD-2-Clause"]),
        (
            f"{prose(1)}\n{second_clause}\n{third_clause}\n{prose(2)}",
            ["BSD-2-Clause", "BSD-3-Clause"],
        ),
    ]
    result_df = scan_licenses(
        frame(spark, [(None, text) for text, _ in cases], TEXT_SCHEMA)
    )
    assert collect_rows(result_df.select("licenses")) == [
        (licenses,) for _, licenses in cases
    ]


def test_pruned_scan_matches_brute_force_and_breaks_ties_by_name(spark):
    rng = random.Random(1)
    templates = [
        (f"size {size}", " ".join(generate_words(1, size)))
        for size in (4, 7, 10, 13, 40)
    ]
    templates.append(("a twin", templates[2][1]))
    texts = []
    for _ in range(300):
        words = generate_words(1, rng.choice([3, 5, 7, 9, 12, 19, 27, 40, 59]))
        for _ in range(rng.randrange(3)):
            words.insert(rng.randrange(len(words) + 1), "other")
        texts.append(" ".join(words))

    def score_windows(words):
        for name, template in templates:
            template_shingles = shingle_set(template, 2)
            length = len(template.split())
            for start in range(len(words)):
                if tuple(words[start : start + 2]) in template_shingles:
                    shingles = shingle_set(" ".join(words[start : start + length]), 2)
                    dice = (
                        2
                        * len(shingles & template_shingles)
                        / (
                            max(len(shingles), len(template_shingles))
                            + len(template_shingles)
                        )
                    )
                    yield dice, name, set(range(start, start + length - 1))

    def find_best_match(text):
        shingles = shingle_set(text, 2)
        template_sets = [(name, shingle_set(t, 2)) for name, t in templates]
        candidates = [
            (-2 * len(shingles & s) / (len(shingles) + len(s)), name)
            for name, s in template_sets
        ]
        hits = list(score_windows(text.split()))
        for dice, name, span in hits:
            if dice == 1 or not any(
                d >= dice and n != name and s & span for d, n, s in hits
            ):
                candidates.append((-dice, name))
        neg_dice, name = min(candidates)
        return (name, -neg_dice) if -neg_dice >= 0.8 else (None, None)

    result_df = scan_licenses(frame(spark, enumerate(texts), TEXT_SCHEMA), templates)
    assert collect_rows(result_df.select("license", "dice")) == list(
        map(find_best_match, texts)
    )
