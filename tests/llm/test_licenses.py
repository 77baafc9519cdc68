from __future__ import annotations

from citypulse.llm.licenses import NOTICES, license_notices, train_on


def test_notices_are_found_and_other_lines_are_not(spark, odd_documents):
    rows, expected = [], {}
    for family, own in NOTICES.items():
        for notice in own:
            expected[len(rows)] = family
            rows.append((len(rows), f"An opening line.\n{notice}\nThe end"))
            expected[len(rows)] = family
            rows.append((len(rows), f"Here some words come first. {notice.upper()} And more of them follow."))
    for other in ["They license their name to others.", "A driving license, version 2 of it.", "license", None, ""]:
        rows.append((len(rows), other))
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = license_notices(documents, train_on(documents)).collect()
    assert {r.doc_id: r.family for r in found} == expected
    assert all(r.paragraph == (1 if r.doc_id % 2 == 0 else 0) for r in found)
    assert license_notices(odd_documents, train_on(odd_documents)).count() == 0


STANDARD = [
    ("BSD", 1, """Copyright (c) The Authors.
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:"""),
    ("MIT", 0, """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""),
    ("GPL", 2, """#!/bin/sh
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""),
    ("GPL", 0, "it under the terms of the GNU General Public License as published by"),
    ("LGPL", 0, """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version."""),
    ("AGPL", 0, "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007"),
    ("Apache", 0, """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License."""),
    ("MPL", 0, """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""),
    ("MIT", 1, "#!/bin/sh\n# SPDX-License-Identifier: MIT"),
    ("CC BY-SA", 0, "SPDX-License-Identifier: CC-BY-SA-4.0"),
]


def test_standard_headers_are_found_over_line_breaks(spark):
    rows = [(k, text) for k, (_, _, text) in enumerate(STANDARD)]
    rows.append((len(rows), "/* SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause) */"))
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = {(r.doc_id, r.family, r.paragraph) for r in license_notices(documents, train_on(documents)).collect()}
    expected = {(k, family, line) for k, (family, line, _) in enumerate(STANDARD)}
    assert found == expected | {(len(STANDARD), "GPL", 0), (len(STANDARD), "BSD", 0)}


def test_licences_are_not_taken_for_their_neighbours(spark, no_documents):
    cases = {
        "SPDX-License-Identifier: CC-BY-ND-4.0": {"CC BY-ND"},
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": {"CC BY-NC-SA"},
        "SPDX-License-Identifier: ISC": {"ISC"},
        "SPDX-License-Identifier: MIT-0": {"MIT-0"},
        "<!-- SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 -->": {"GPL"},
        "SPDX-License-Identifier: (EPL-2.0 OR Apache-2.0) and more words": {"EPL-2.0", "Apache"},
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": {"CC BY-ND"},
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License": {"CC BY-NC-SA"},
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License": {"CC BY-NC-ND"},
        "This text is not released under the MIT license.": set(),
        "This project is not licensed under the MIT license.": set(),
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
        # Licences that nothing was learned about.
        "Licensed under the Eclipse Public License, Version 2.0.": set(),
        "Licensed under the Educational Community License, Version 2.0.": set(),
        "This project is licensed under the Zlib license.": set(),
        "Released under the Artistic License.": set(),
        "This Source Code Form is subject to the terms of the Sun Public License, v. 1.0.": set(),
        "under the terms of the European Union Public License": set(),
    }
    rows = list(enumerate(cases))
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = {k: set() for k, _ in rows}
    for r in license_notices(documents, train_on(no_documents)).collect():
        found[r.doc_id].add(r.family)
    assert {text: found[k] for k, text in rows} == cases


def test_no_rows_and_a_very_long_text(spark, no_documents):
    model = train_on(no_documents)
    assert license_notices(no_documents, model).count() == 0
    text = "some words of code and license texts \n" * 30_000 + "Released under the MIT License."
    documents = spark.createDataFrame([(1, text), (1, text), (1, "Released under the BSD License.")], "doc_id BIGINT, text STRING")
    assert {(r.family, r.paragraph) for r in license_notices(documents, model).collect()} == {("MIT", 30_000), ("BSD", 0)}
