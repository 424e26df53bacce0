"""Licence notices in documents, by a trained paragraph classifier.

Neighbouring lines that share word pairs with known notices make a paragraph, so a notice that is wrapped over
several lines is read as one.  A softmax regression over word n-grams (one to three words) tells licence families apart.
It is trained on pieces of known notices; as notices of unknown licences, on the same ones with other words for those
that only a few families use; and, as ordinary text, on lines of the corpus and on sentences that merely speak of licences.
Its temperature is fitted on texts it was not trained on, so that probabilities mean what they say.  A family
counts only if it is probable enough and the paragraph shares enough n-grams with one of the family's notices;
any other notice is of an unknown licence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices by licence family (SPDX names), as they stand in files and pages.
NOTICES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license. See LICENSE file in the project root for full license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. The software is provided as is, without warranty of any kind, express or implied.",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an as is basis, without warranties or conditions of any kind, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose. See the GNU General Public License for more details. You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose. See the GNU Lesser General Public License for more details. You should have received a copy of the GNU Lesser General Public License along with this program.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "AGPL": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose. See the GNU Affero General Public License for more details. You should have received a copy of the GNU Affero General Public License along with this program.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice in the documentation.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "ISC": [
        "Released under the ISC License.", "Licensed under the ISC license.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "EPL": [
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.", "Released under the Unlicense.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "SPDX-License-Identifier: Unlicense",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License.", "Licensed under CC BY-SA 4.0.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC-ND 4.0.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
    ],
    "proprietary": ["All rights reserved.", "Copyright by the author. All rights reserved. No part of this publication may be reproduced without written permission."],
}
#: Sentences that use the words of notices without being one.
OTHER = [
    "You need a driving license before you rent a car.", "The city will license new taxis under the public transport act.", "A general rule for public work.",
    "The university of the Massachusetts region released a new version of its report.", "All passengers reserved their seats.", "The foundation published the terms of the contract.",
    "Their copyright dispute went to court.", "Free software was a topic of the meeting.", "Use of the park is free of charge.", "The rights of workers were reserved for a later debate.",
    "The bar was licensed under the gaming act.", "Drivers are licensed under a new city law.", "The song was released under a different name.", "She got her license last summer.", "They lost the licence of the shop in June.",
    "His license was taken away.", "A boat needs a license too.", "The report is available under the title of the series.",
]
_TOKEN = re.compile(r"[^\W_]+")
#: Two of these in a row stand in any English text.
_COMMON = set("a all and any are as at be but by can for from has have if in is it may no not of on one or out see such that the their they this to under was were will with you your".split())


def ngrams(text: str) -> set[str]:
    words = _TOKEN.findall(text.lower())
    return {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


@dataclass
class LicenceModel:
    families: list[str]  # the last two are notices of other licences and everything else
    columns: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    notices: dict[str, list[set[str]]]
    telling: set[tuple[str, str]]  # pairs of neighbouring words by which lines of notices are found

    def classify(self, paragraph: str, least_probability: float, least_overlap: float) -> tuple[str, float, float] | None:
        """(family, probability, overlap), or None if the paragraph is no notice.  If it reads like one but is of no
        family here, the family is "unknown" and the probability that of a notice of any kind."""
        grams = ngrams(paragraph)
        at = [self.columns[g] for g in grams if g in self.columns]
        if len(at) < 3:
            return None
        p = _softmax((_scores(self.weights, self.bias, [at]) / self.temperature))[0]
        # Share of the shorter of the two in common: a notice may stand in a longer paragraph, or be cut.
        overlap = lambda family: max(len(grams & n) / min(len(grams), len(n)) for n in self.notices[family])
        best = int(p[:-2].argmax())
        if p[best] >= least_probability and (share := overlap(self.families[best])) >= least_overlap:
            return self.families[best], float(p[best]), share
        any_notice = float(1 - p[-1])
        return ("unknown", any_notice, max(map(overlap, self.notices))) if any_notice >= least_probability else None

    def paragraphs(self, text: str) -> Iterator[tuple[int, str]]:
        """Number of the first line, and text, of each run of lines with telling pairs; one other line may lie between."""
        run: list[str] = []
        first = last = 0
        for number, line in enumerate(text.split("\n"), 1):
            words = _TOKEN.findall(line.lower())
            if self.telling.isdisjoint(zip(words, words[1:])):
                continue
            if run and number > last + 2:
                yield first, " ".join(run)
                run = []
            first, last = first if run else number, number
            run.append(line)
        if run:
            yield first, " ".join(run)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _scores(weights: np.ndarray, bias: np.ndarray, rows: list[list[int]]) -> np.ndarray:
    return np.stack([weights[r].sum(axis=0) / np.sqrt(len(r) or 1) for r in rows]) + bias


def train(paragraphs: list[str], epochs: int = 30, rate: float = 0.5, seed: int = 3) -> LicenceModel:
    """Fit the classifier; ``paragraphs`` are examples of ordinary text."""
    rng = np.random.default_rng(seed)
    families = [*NOTICES, "unknown", "other"]
    notices = {k: [ngrams(t) for t in texts] for k, texts in NOTICES.items()}
    known = {g for texts in notices.values() for n in texts for g in n}
    users = Counter(w for texts in notices.values() for w in {g for n in texts for g in n if " " not in g})
    others = sorted({w for t in paragraphs for w in _TOKEN.findall(t.lower())} - set(users)) or ["other"]
    examples = []
    for family, texts in NOTICES.items():
        for text in texts:
            words = text.split()
            for turn in range(24):  # whole, cut at either end, or with text around it
                a, b = (0, len(words)) if turn % 3 else sorted(rng.choice(len(words) + 1, 2, replace=False))
                around = [paragraphs[rng.integers(len(paragraphs))]] if turn % 3 == 2 and paragraphs else []
                if b - a >= min(4, len(words)):
                    examples.append((" ".join(words[a:b] + [w for t in around for w in t.split()[:12]]), families.index(family)))
                if turn % 4 == 1:  # the notice of a licence with another name
                    renamed = _TOKEN.sub(lambda m: m[0] if users[m[0].lower()] > 4 else others[rng.integers(len(others))], text)
                    examples.append((renamed, len(families) - 2))
    # Notices occur among the lines of the corpus too, and must not be taken for ordinary text.
    every = [n for texts in notices.values() for n in texts]
    like = lambda grams: any(len(grams & n) >= max(3, min(len(grams), len(n)) / 2) for n in every)
    examples += [(t, len(families) - 1) for t in [*(t for t in paragraphs if not like(ngrams(t))), *OTHER * 10]]
    columns = {g: i for i, g in enumerate(sorted(known | {g for t in OTHER for g in ngrams(t)}))}
    rows, y = [[columns[g] for g in sorted(ngrams(t)) if g in columns] for t, _ in examples], np.array([k for _, k in examples])
    held = rng.random(len(rows)) < 0.2
    weights, bias = np.zeros((len(columns), len(families))), np.zeros(len(families))
    for epoch in range(epochs):
        for at in np.array_split(rng.permutation(np.flatnonzero(~held)), max(1, int((~held).sum()) // 32)):
            batch = [rows[i] for i in at]
            error = _softmax(_scores(weights, bias, batch))
            error[np.arange(len(at)), y[at]] -= 1
            step = rate / (1 + 0.1 * epoch)
            for r, e in zip(batch, error):
                weights[r] -= step * e / np.sqrt(len(r) or 1) / 4
            bias -= step * error.mean(axis=0)
    scores, truth = _scores(weights, bias, [rows[i] for i in np.flatnonzero(held)]), y[held]
    loss = {t: -np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.2, 5, 40)}
    pairs = {tuple(g.split()) for texts in notices.values() for n in texts for g in n if g.count(" ") == 1}
    telling = {p for p in pairs if not _COMMON.issuperset(p)}
    return LicenceModel(families, columns, weights, bias, float(min(loss, key=loss.get)), notices, telling)


def fit_licence_model(docs: DataFrame, sample_docs: int = 2000) -> LicenceModel:
    """Train with one line from each of about ``sample_docs`` documents as ordinary text."""
    share = min(1.0, sample_docs / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64(F.lit("licences"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    lines = drawn.select(F.substring(F.element_at(F.split(F.coalesce("text", F.lit("")), "\n"), 1), 1, 500).alias("line"))
    return train(sorted(r.line for r in lines.where("line <> ''").limit(2 * sample_docs).collect()))


def find_licences(docs: DataFrame, model: LicenceModel, least_probability: float = 0.7, least_overlap: float = 0.5) -> DataFrame:
    """(doc_id, line_no, family, probability, overlap) for each paragraph that is or holds a licence notice; ``line_no`` is
    its first line.

    Lines count from 1.  Null and empty texts have none; repeated rows give repeated results; other columns are
    ignored; an empty table gives an empty result."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for row, text in enumerate(batch.column(1)):
                for number, paragraph in model.paragraphs(text.as_py() or ""):
                    if hit := model.classify(paragraph, least_probability, least_overlap):
                        at.append(row)
                        found.append((number, *hit))
            columns = list(zip(*found)) or [()] * 4
            types = (pa.int32(), pa.string(), pa.float64(), pa.float64())
            yield pa.record_batch([batch.column(0).take(pa.array(at, pa.int32())), *(pa.array(c, t) for c, t in zip(columns, types))],
                                  names=["doc_id", "line_no", "family", "probability", "overlap"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, line_no int, family string, probability double, overlap double")
