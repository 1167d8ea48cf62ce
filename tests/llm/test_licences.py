from __future__ import annotations

import random
from collections import Counter

from corpus_rows import odd_docs
from tablegraph.llm import licences


def best_dice(text, template):
    """The best coefficient over all passages, tried one by one."""
    g, t = licences.bigrams(text), Counter(licences.bigrams(template))
    return max((2 * (Counter(g[i:j]) & t).total() / (j - i + t.total())
                for i in range(len(g)) for j in range(i + 1, len(g) + 1)), default=0)


def test_pruning_loses_no_match():
    rng = random.Random(2)
    template = "a b c a b d e f a b"
    scan = licences.LicenceScanner({"X": [template]}, 0.6)
    for _ in range(400):
        text = " ".join(rng.choices("a b c d e f g".split(), k=rng.randrange(25)))
        if rng.random() < 0.5:
            w = template.split()
            w[rng.randrange(len(w))] = "z"
            text += " " + " ".join(w)
        best = best_dice(text, template)
        found = scan(text)
        assert bool(found) == (best >= 0.6)
        if found:
            assert abs(max(d for _, d, _, _ in found) - best) < 1e-12


def test_notices_in_documents(spark, odd_docs):
    assert all(r.licences == [] for r in licences.scan_licences(odd_docs).collect())
    text = "Some words.\nLICENSED under the *Apache* License, version 2.0!\nmore. Released under the MIT License."
    row = licences.scan_licences(spark.createDataFrame([(text, 1)], "text string, dice int")).first()
    assert [(p.licence, p.dice) for p in row.licences] == [("Apache-2.0", 1.0), ("MIT", 1.0)]


GNU = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as\n"
       "# published by the Free Software Foundation, either version {} of the\n# License, or (at your option) any later version.")


def test_real_wording_tells_licences_apart():
    scan = licences.LicenceScanner(licences.default_templates(), 0.8)
    named = lambda text: {name for name, *_ in scan("Some words before it. " + text + "\nAnd some words after it.")}
    assert named(GNU.format("", 3)) == {"GPL-3.0"}
    assert named(GNU.format("", 2)) == {"GPL-2.0"}
    assert named(GNU.format("Affero ", 3)) == {"AGPL-3.0"}
    assert named("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007") == {"GPL-3.0"}
    two = """Copyright (c) 2011, Somebody. All rights reserved.
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
"""
    three = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""
    end = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    assert named(two + end) == {"BSD-2-Clause"}
    assert named(two + three + end) == {"BSD-3-Clause"}
    assert named("This is free and unencumbered software released into the public domain.") == {"Unlicense"}
    assert named("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                 "which is available at") == {"EPL-2.0"}


def test_every_template_is_found_as_its_own_licence():
    templates = licences.default_templates()
    scan = licences.LicenceScanner(templates, 0.8)
    for name, texts in templates.items():
        for text in texts:
            assert [found for found, *_ in scan(text)] == [name], text[:80]
