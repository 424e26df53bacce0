"""The licence classifier on notices it did not see and on ordinary text."""

from __future__ import annotations

import pytest

from faregrid.llm import licences

PLAIN = [f"The {a} {b} went to the {c} on a {d} day." for a in ("old", "new", "red") for b in ("taxi", "driver", "rider") for c in ("park", "town") for d in ("dry", "wet")]


@pytest.fixture(scope="module")
def model():
    return licences.train(PLAIN)


@pytest.mark.parametrize("text,family", [
    ("This file is released under the MIT License since 2019.", "MIT"), ("licensed under the apache license version 2.0", "Apache-2.0"),
    ("Our data: Licensed under CC BY-NC 4.0.", "CC-BY-NC"), ("(c) 2013 Some Taxi Company. All rights reserved.", "proprietary"),
    ("This program is licensed under the GNU General Public License, version 2.", "GPL"),
    ("This library is distributed under the GNU Lesser General Public License, version 2.1.", "LGPL"), ("SPDX-License-Identifier: AGPL-3.0-only", "AGPL"),
    ("Our server is licensed under the GNU Affero General Public License.", "AGPL"), ("The code is released under the ISC License.", "ISC"),
    ("Made available under the terms of the Eclipse Public License 2.0.", "EPL"), ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("Photos: Licensed under CC BY-ND 4.0.", "CC-BY-ND"), ("Text: Licensed under CC BY-SA 4.0.", "CC-BY"),
    ("Distributed under the Boost Software License, Version 1.0.", "unknown"), ("SPDX-License-Identifier: Zlib", "unknown"),
    ("This work is licensed under the European Union Public Licence, version 1.2.", "unknown"), ("Licensed under the Artistic License 2.0.", "unknown"),
    ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely.", "unknown"),
])
def test_notices(model, text, family):
    assert model.classify(text, 0.7, 0.5)[0] == family


@pytest.mark.parametrize("text", [*PLAIN[:3], "", "He lost his license in May.", "A license to print money.", "The general public was not amused.",
                                  "The club was licensed under the old gaming act.", "The album was released under a new name."])
def test_other_text(model, text):
    assert model.classify(text, 0.7, 0.5) is None


#: Headers as they stand in source files, wrapped and behind comment marks.
HEADERS = {
    "GPL": """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU General Public
License for more details.""",
    "LGPL": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.""",
}


@pytest.mark.parametrize("family", HEADERS)
@pytest.mark.parametrize("mark", ["", "# ", " * "])
def test_wrapped_headers_are_one_notice(model, family, mark):
    text = f"{PLAIN[0]}\n" + "\n".join(mark + line for line in HEADERS[family].split("\n")) + f"\n\n{PLAIN[1]}\n{PLAIN[2]}"
    found = [(number, model.classify(p, 0.7, 0.5)) for number, p in model.paragraphs(text)]
    assert [(number, hit[0]) for number, hit in found if hit] == [(2, family)]


def test_notices_among_the_lines_of_the_corpus(spark):
    """Half of all documents begin with a notice, so half of the lines taken for ordinary text are none."""
    notices = {"Released under the MIT License.": "MIT", "This work is licensed under the GNU General Public License, version 3.": "GPL", "All rights reserved.": "proprietary",
               "Licensed under the Apache License, Version 2.0.": "Apache-2.0", HEADERS["MIT"]: "MIT", HEADERS["LGPL"]: "LGPL"}
    rows = [(i, PLAIN[i % len(PLAIN)] if i % 2 else f"{list(notices)[i // 2 % len(notices)]}\n\n{PLAIN[0]}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.find_licences(docs, licences.fit_licence_model(docs)).collect()
    assert sorted((r.doc_id, r.line_no, r.family) for r in found) == [(i, 1, list(notices.values())[i // 2 % len(notices)]) for i in range(0, 600, 2)]


def test_documents(spark, model):
    docs = spark.createDataFrame([(1, f"Intro\n{PLAIN[0]}\nAll rights reserved.", 0), (2, None, 0), (3, "", 0), (None, "All rights reserved.", 0)], "doc_id long, text string, family int")
    found = licences.find_licences(docs, model)
    assert {(r.doc_id, r.line_no, r.family) for r in found.collect()} == {(1, 3, "proprietary"), (None, 1, "proprietary")}
    assert licences.find_licences(docs.limit(0), licences.fit_licence_model(docs.limit(0))).count() == 0
