import random

from tabreg.llm.licenses import license_notices


def test_notices_are_found_and_named(spark):
    rng = random.Random(9)
    usual = ["the", "of", "this", "work", "is", "under", "version", "public", "free", "use"]

    def prose():
        return " ".join(rng.choice(usual) if rng.random() < 0.4 else f"w{rng.randrange(2000)}ing" for _ in range(rng.randrange(3, 40))) + "."

    notices = {"Apache-2.0": "licensed under the Apache License, version 2.0", "CC-BY-NC": "This page is licensed under CC BY-NC 4.0.",
               "CC-BY": "This page is licensed under CC BY 4.0.", "MIT": "Code released under the MIT License",
               "GPL": "Licensed under the GNU General Public License, version 2.", "all rights reserved": "(c) 2024 Someone. All rights reserved.",
               "unknown": "Licensed under the Frobnicator Public Licence, version 7."}
    rows, truth = [], {}
    for i in range(400):
        lines = [prose() for _ in range(rng.randrange(1, 8))]
        if i % 10 == 0:
            family = list(notices)[i // 10 % len(notices)]
            at = rng.randrange(len(lines) + 1)
            lines.insert(at, notices[family])
            truth[i, at] = family
        rows.append((i, "\n".join(lines), 0.5))
    rows += [(1000, None, 0.5), (1001, "", 0.5), (1002, "\n\n", 0.5), (None, "All rights reserved.", 0.5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, probability double").repartition(3)
    out = license_notices(df).collect()
    found = {(r.doc_id, r.paragraph): r.family for r in out}
    assert found.pop((None, 0)) == "all rights reserved"
    assert found == truth
    assert all(r.text == notices[r.family] for r in out if r.doc_id is not None)
    assert license_notices(df.limit(0)).count() == 0


def test_notices_wrapped_over_lines(spark):
    # The usual headers of three licences, wrapped at 80 columns; the names in them are made up.
    notices = {
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
        "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
        "GPL": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""}
    rng = random.Random(3)
    prose = [" ".join(f"w{rng.randrange(500)}ing" for _ in range(12)) for _ in range(60)]
    rows = [(i, f"{prose[i]}\n\n{text}\n\n{prose[i + 20]}") for i, text in enumerate(notices.values())]
    rows += [(i, "\n".join(prose[i:i + 5])) for i in range(3, 50)]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(i, 2, f) for i, f in enumerate(notices)]
    assert all(notices[r.family].startswith(r.text) and "\n" in r.text for r in found)


def test_licences_that_differ_in_a_word(spark):
    notices = {
        "This program is licensed under the GNU Affero General Public License v3.0.": "AGPL",
        "Licensed under the GNU Lesser General Public License, version 3.": "LGPL",
        "Licensed under the GNU General Public License, version 3.": "GPL",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "unknown",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "unknown",
        "This page is licensed under CC BY-SA 4.0.": "CC-BY-SA",
        "# SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL",
        "SPDX-License-Identifier: Zlib": "unknown",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "unknown",
        "Licensed under the European Union Public Licence.": "unknown",
        "This is free and unencumbered software released into the public domain.": "unknown"}
    rng = random.Random(6)
    rows = [*enumerate(notices)] + [(i, " ".join(f"w{rng.randrange(500)}ing" for _ in range(12))) for i in range(20, 80)]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.text: r.family for r in found} == notices
