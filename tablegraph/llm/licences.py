"""Finds licence texts in documents by the Dice coefficient of word bigrams.

A passage matches a template if twice their common bigrams, divided by the
bigrams of both, reaches a threshold. A template of b bigrams can only match
passages of b * t / (2 - t) to b * (2 - t) / t bigrams, which also bounds how
many of its bigrams a text must hold before it is looked at closely.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")

CC = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Name in notices, and word for the work, of each GNU licence.
GNU = {"GPL-1.0": ("GNU General Public License", "program"), "GPL-2.0": ("GNU General Public License", "program"),
       "GPL-3.0": ("GNU General Public License", "program"), "AGPL-3.0": ("GNU Affero General Public License", "program"),
       "LGPL-2.0": ("GNU Library General Public License", "library"), "LGPL-2.1": ("GNU Lesser General Public License", "library"),
       "LGPL-3.0": ("GNU Lesser General Public License", "library")}


def gnu_notices(name: str, work: str, version: str) -> list[str]:
    """The ways in which works are put under a GNU licence."""
    terms = f"you can redistribute it and/or modify it under the terms of the {name}"
    return [f"This work is licensed under the {name}, version {version}", f"Released under the {name} v{version}", f"{name} version {version}",
            f"This {work} is free software: {terms} as published by the Free Software Foundation, either version {version} of the License, "
            "or (at your option) any later version",
            f"This {work} is free software; {terms} as published by the Free Software Foundation; version {version} of the License",
            f"This {work} is free software; {terms} version {version} as published by the Free Software Foundation"]


#: Notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License", "Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License", "Licensed under the BSD 3-Clause License"],
    # Shared by all BSD licences; where the rest follows, the full text wins.
    "LicenseRef-BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                       "provided that the following conditions are met"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
} | {f"CC-{k}-4.0": [f"Licensed under CC {k} 4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License",
                     # The sentence of the full text that names the licence; the rest is much alike in all six.
                     "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
                     f"of this Creative Commons {name} 4.0 International Public License"]
     for k, name in CC.items()
} | {k: gnu_notices(name, work, k.split("-")[1].removesuffix(".0")) for k, (name, work) in GNU.items()}


def default_templates() -> dict[str, list[str]]:
    """Notices and full texts by SPDX identifier."""
    out = {name: list(notices) for name, notices in NOTICES.items()}
    for f in files("tablegraph.llm").joinpath("licence_texts").iterdir():
        if f.name.endswith(".txt"):
            out.setdefault(f.name.removesuffix(".txt"), []).append(f.read_text("utf-8"))
    return dict(sorted(out.items()))


def bigrams(text: str) -> list[tuple[str, str]]:
    """Pairs of neighbouring words; case, punctuation and white space don't count."""
    words = WORD.findall(text.lower())
    return list(zip(words, words[1:]))


class LicenceScanner:
    """Templates indexed by their bigrams, so most text is passed over quickly."""

    def __init__(self, templates: dict[str, list[str]], threshold: float):
        self.threshold = threshold
        self.templates = [(name, Counter(bigrams(t))) for name, texts in templates.items() for t in texts]
        self.least = [grams.total() * threshold / (2 - threshold) - 1e-9 for _, grams in self.templates]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for k, (_, grams) in enumerate(self.templates):
            for g in grams:
                self.holders.setdefault(g, []).append(k)

    def _passages(self, k: int, hits: list[tuple[int, tuple[str, str]]]) -> list[tuple[float, int, int]]:
        """(dice, first, last bigram) of the best passage from each start.

        A hit counts in a passage if the template has its bigram more often than
        the passage before it. ``common`` holds the count for each end; when the
        start moves on, only ends up to the hit that takes its place lose one.
        """
        grams = self.templates[k][1]
        size, t = grams.total(), self.threshold
        shortest, longest = math.ceil(self.least[k]), math.floor(size * (2 - t) / t + 1e-9)
        at = np.array([a for a, _ in hits])
        ends = np.searchsorted(at, at + longest)
        found = []
        if not (ends - np.arange(len(at)) >= shortest).any():
            return found
        follower, seen = np.full(len(at), len(at)), {}
        new = np.zeros(len(at), dtype=np.int64)
        for i, (_, g) in enumerate(hits):
            places = seen.setdefault(g, [])
            if len(places) >= grams[g]:
                follower[places[-grams[g]]] = i
            else:
                new[i] = 1
            places.append(i)
        # Ends beyond the reach of a start are counted from ``base`` when it comes near.
        common, reach = np.zeros(len(at), dtype=np.int64), 0
        for i in range(len(at)):
            end = int(ends[i])
            for j in range(reach, end):
                common[j] = (common[j - 1] if j > i else 0) + new[j]
            reach = max(reach, end)
            if end - i >= shortest and common[end - 1] >= shortest:
                dice = 2 * common[i:end] / (at[i:end] - at[i] + 1 + size)
                best = len(dice) - 1 - int(dice[::-1].argmax())
                if dice[best] >= t:
                    found.append((float(dice[best]), int(at[i]), int(at[i + best])))
            nxt = int(follower[i])
            common[i + 1 : min(nxt, reach)] -= 1
            if nxt < len(at) and nxt >= reach:
                new[nxt] = 1
        return found

    def __call__(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(name, dice, first word, end word) of passages that don't overlap.

        Among passages that do, the one with the most common bigrams, less those
        without a counterpart, is taken: a full text wins over a sentence in it.
        """
        hits = [(at, g) for at, g in enumerate(bigrams(text or "")) if g in self.holders]
        common: Counter[int] = Counter()
        for g, n in Counter(g for _, g in hits).items():
            for k in self.holders[g]:
                common[k] += min(n, self.templates[k][1][g])
        found = []
        for k, n in common.items():
            if n < self.least[k]:
                continue
            name, grams = self.templates[k]
            size = grams.total()
            own = self._passages(k, [h for h in hits if h[1] in grams])
            for dice, first, last in apart(sorted(own, key=lambda p: (-p[0], p[1] - p[2], p[1]))):
                both = last - first + 1 + size
                found.append((round((1.5 * dice - 1) * both), dice, name, first, last))
        found.sort(key=lambda p: (-p[0], -p[1], p[3], p[2]))
        return sorted(((name, dice, first, last + 2) for _, dice, name, first, last in apart(found)), key=lambda p: p[2])


def apart(passages: list[tuple]) -> list[tuple]:
    """Those that share no word with an earlier one; the last two fields are bigrams."""
    out, taken = [], []
    for p in passages:
        first, last = p[-2:]
        k = bisect_left(taken, (first,))
        if (k == 0 or taken[k - 1][1] + 1 < first) and (k == len(taken) or last + 1 < taken[k][0]):
            taken.insert(k, (first, last))
            out.append(p)
    return out


def scan_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None, threshold: float = 0.8,
                  text_col: str = "text", into: str = "licences") -> DataFrame:
    """``docs`` with an array ``into`` of (licence, dice, first_word, end_word).

    Passages come in text order and don't overlap. The array is empty for a
    null or blank text. Rows and other columns stay as they are.
    """
    scanner = LicenceScanner(templates or default_templates(), threshold)

    @F.pandas_udf("array<struct<licence: string, dice: double, first_word: int, end_word: int>>")
    def scanned(text: pd.Series) -> pd.Series:
        names = ("licence", "dice", "first_word", "end_word")
        return pd.Series([[dict(zip(names, p)) for p in scanner(t)] for t in text], dtype=object)

    return docs.withColumn(into, scanned(text_col))
