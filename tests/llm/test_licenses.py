"""Licence notices and texts are found where they are stated, by name."""

from reelpulse.llm import licenses


def test_every_template_is_found_inside_other_text(spark):
    filler = "some other words that go on for a while and then stop "
    rows, want = [], {}
    for i, (name, texts) in enumerate(licenses.TEMPLATES.items()):
        for j, text in enumerate(texts):
            for k in range(12):
                doc = 1000 * i + 100 * j + k
                rows.append((doc, " ".join((filler * 3).split()[:k * 2 + 1]) + f" ({text.upper() if k % 2 else text})\n" + filler * k, 1.0))
                want[doc] = name
    rows += [(-1, None, 1.0), (-2, "", 1.0), (-3, "licensed", 1.0), (-4, "the software licensed here has no licence at all, " * 400, 1.0), (None, "Released under the MIT License.", 1.0), rows[0]]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, contained double")).collect()
    assert {(r.doc_id, r.license) for r in found} == {*want.items(), (None, "MIT")} and len(found) == len(want) + 1
    assert all(0.8 <= r.contained <= 1 for r in found)


def test_versions_are_told_apart(spark):
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the "
              "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = licenses.TEMPLATES["BSD-2-Clause"][-1]
    texts = {
        notice.format("General", 2): {"GPL-2.0"}, notice.format("General", 3): {"GPL-3.0"}, notice.format("Affero General", 3): {"AGPL-3.0"},
        notice.format("Lesser General", 3): {"LGPL-3.0"}, f"{notice.format('General', 2)} {notice.format('General', 3)}": {"GPL-2.0", "GPL-3.0"},
        notice.format("Lesser General", 3).replace("program", "library"): {"LGPL-3.0"}, notice.format("Lesser General", 2.1).replace("program", "library"): {"LGPL-2.1"},
        bsd: {"BSD-2-Clause"}, licenses.TEMPLATES["BSD-3-Clause"][-1].replace("the copyright holder nor", "Example Organisation nor"): {"BSD-3-Clause"}, licenses.TEMPLATES["BSD-3-Clause"][1]: {"BSD-3-Clause"}, bsd.split(":")[0]: {"BSD"},
        "Licensed under CC BY-SA 4.0": {"CC-BY-SA-4.0"}, "Released under CC0 1.0 Universal": {"CC0-1.0"}, "Licensed under the ISC License": {"ISC"}}
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, names in enumerate(texts.values()) for name in names}


def test_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
