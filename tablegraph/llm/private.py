"""Finds personal data: rules for well-formed values, boosted trees for the rest.

Generators propose overlapping candidate spans with high recall. Rules accept
well-formed e-mail addresses, IPv4 addresses, card and phone numbers outright.
Boosted trees judge the other candidates by their format and the words before
them; a span is redacted if its score reaches its kind's calibrated threshold.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.boosting import BoostedTrees, fit_boosted_trees

KINDS = ("email", "ip", "card", "phone", "secret", "iban", "id_number")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: High-recall candidates of each kind for the trees to judge.
GENERATORS = (
    ("email", re.compile(r"(?<![\w.+-])(?:[\w+-]{1,64}+(?: dot | ?\[dot\] ?| ?\(dot\) ?)){0,3}[\w.+-]{1,64}+ ?(?:\(at\)|\[at\]| at ) ?[\w-]{1,63}+ ?(?:\(dot\)|\[dot\]| dot |\.) ?"
                         r"(?:[\w-]{1,63}+(?: ?(?:\(dot\)|\[dot\]) ?| dot | \. |\.))*[a-z]{2,12}\b")),
    ("phone", re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?[ .-]{1,2}[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}(?![\w-])")),
    ("secret", re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+=*+")),
    ("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")),
    ("id_number", re.compile(r"(?<![\w.-])[0-9]{3}[- ][0-9]{2}[- ][0-9]{4}(?![\w-])")),
)
#: Words that announce a value of each kind.
CUES = {
    "email": ("mail", "contact", "write", "reach", "@"), "phone": ("phone", "tel", "call", "mobile", "cell", "fax", "reach"),
    "secret": ("token", "key", "secret", "password", "passwd", "credential", "bearer"), "iban": ("iban", "account", "bank", "transfer"),
    "id_number": ("ssn", "social", "security", "insurance", "passport"),
}
NEUTRAL = ("version", "page", "see", "figure", "the", "and", "of", "commit", "file", "order", "in", "serial", "score", "at")
#: Words inside a value: paths and identifiers have long ones, random keys have not.
WORD_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
DATE = re.compile(r"(?:19|20)[0-9]{2}[ ./-](?:0[1-9]|1[0-2])[ ./-]|(?:[0-3][0-9][ ./-]){2}(?:19|20)[0-9]{2}")
UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
CONTEXT = 24
STRETCH = 48


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed values, leftmost and without overlap within each kind."""
    out, used = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > used and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            used = domain.end()
            out.append(("email", start, used))
        at = text.find("@", max(at + 1, used))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Format of the candidate and cues in the words before it."""
    value, before = text[start:end], text[max(0, start - CONTEXT) : start].lower()
    digits, upper = sum(map(str.isdigit, value)), sum(map(str.isupper, value))
    letters = sum(map(str.isalpha, value))
    # Distinct characters by stretches, so that a key of any length looks as varied as a short one.
    varied = sum(len(set(value[k : k + STRETCH])) for k in range(0, len(value), STRETCH))
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    return [
        KINDS.index(kind), len(value), digits / len(value), letters / len(value), upper / max(letters, 1),
        varied / len(value), changes / len(value), sum(c in " -.()" for c in value),
        float(any(c in before for c in CUES[kind])), float(any(c in before.split()[-2:] for c in NEUTRAL)),
        float(before[-1:] in "\"'=:"), float("dot" in value or "[at]" in value or "(at)" in value),
        float(set(value.lower()) <= set("0123456789abcdef")), digits,
        letters / max(sum(1 for _ in WORD_PART.finditer(value)), 1), sum(c in "/_-" for c in value) / len(value),
        float(DATE.match(value) is not None), float(UUID.fullmatch(value) is not None),
    ]


def made_up_examples(rng: random.Random, n: int) -> Iterator[tuple[str, str, int]]:
    """(kind, text, label): invented private values, and look-alikes that are none."""
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    word = lambda: "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 9)))
    mixed = lambda k: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=k))
    hexes = lambda k: "".join(rng.choices("0123456789abcdef", k=k))
    day = lambda: f"{rng.randint(1, 28):02}"
    month = lambda: f"{rng.randint(1, 12):02}"
    year = lambda: str(rng.randint(1950, 2049))
    real = {
        "email": lambda: f"{word()}{rng.choice(['.', '.', ' dot ', '[dot]'])}{word()}{rng.choice([' at ', ' [at] ', '(at)'])}{word()}{rng.choice([' dot ', '[dot]'])}com",
        "phone": lambda: rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"0{digits(3)} {digits(3)} {digits(4)}"]),
        "secret": lambda: rng.choice([mixed(rng.randint(20, 48)), hexes(40)]),
        "iban": lambda: f"DE{digits(2)} {digits(4)} {digits(4)} {digits(4)} {digits(4)} {digits(2)}",
        "id_number": lambda: f"{digits(3)}-{digits(2)}-{digits(4)}",
    }
    fake = {
        "email": lambda: f"{word()} at {word()}.{word()[:4]}",
        "phone": lambda: rng.choice([f"{year()}-{month()}-{day()}", f"{day()}.{month()}.{year()}", f"{digits(3)} {digits(3)} {digits(3)}",
                                     f"{year()}-{month()}-{day()} {digits(2)}", f"{year()}.{month()}.{day()} {digits(4)}"]),
        "secret": lambda: rng.choice(["".join(word() for _ in range(4)), "-".join(word() for _ in range(4)), "=" * rng.randint(16, 60),
                                      "".join(word() for _ in range(3)).upper(), digits(16), "/".join(word() for _ in range(5)),
                                      "/" + "/".join(rng.choice([word(), word() + digits(1), f"{word()}-{word()}"]) for _ in range(rng.randint(3, 7))),
                                      "_".join(rng.choice([word(), word(), digits(2)]) for _ in range(rng.randint(4, 7))),
                                      "".join(word().capitalize() for _ in range(rng.randint(3, 6))),
                                      f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", f"{year()}-{month()}-{day()}-{digits(6)}",
                                      "-".join(map(hexes, (8, 4, 4, 4, 12))), hexes(rng.choice([32, 40, 64]))]),
        "iban": lambda: f"AB{digits(2)} {word()[:4].upper():X<4} {word()[:4].upper():X<4}",
        "id_number": lambda: f"{digits(3)} {digits(2)} {digits(4)}",
    }
    for k in range(n):
        kind, label = list(real)[k % len(real)], k // len(real) % 2
        cue = rng.choice(CUES[kind]) if rng.random() < (0.8 if label else 0.05) else rng.choice([*NEUTRAL, word()])
        lead = f"{word()} {word()} {cue}{rng.choice([' ', ': ', ' = ', ' = ' + chr(34)]) if label else ' '}"
        yield kind, lead + "\x00" + (real if label else fake)[kind]() + "\x00 " + word(), label


@dataclass
class PrivateDataModel:
    trees: BoostedTrees
    least: dict[str, float]

    def spans(self, text: str | None) -> list[tuple[str, int, int, bool]]:
        """(kind, start, end, by_rule) in text order, ends exclusive."""
        if not text:
            return []
        sure = rule_spans(text)
        out = [(*s, True) for s in sure]
        found = [(k, *m.span()) for k, g in GENERATORS for m in g.finditer(text)]
        if found:
            taken = sorted((a, b) for _, a, b in sure)
            scores = self.trees.score(np.array([features(k, text, a, b) for k, a, b in found]))
            for score, (k, a, b) in sorted(zip(scores, found), key=lambda x: (-x[0], x[1][1], x[1][0])):
                if score >= self.least[k] and all(b <= c or d <= a for c, d in taken):
                    taken.append((a, b))
                    out.append((k, a, b, False))
        return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def fit_private_data(examples: int = 6000, precision: float = 0.995, seed: int = 11) -> PrivateDataModel:
    """Trains on ``examples`` invented values; a third of them set the thresholds.

    A kind's threshold is the lowest score at which ``precision`` of its held-out
    examples scored as high are private.
    """
    rows = []
    for kind, text, label in made_up_examples(random.Random(seed), examples):
        before, value, after = text.split("\x00")
        rows.append((kind, features(kind, before + value + after, len(before), len(before) + len(value)), label))
    x, y = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    held = np.random.default_rng(seed).random(len(y)) < 1 / 3
    trees = fit_boosted_trees(x[~held], y[~held])
    least = {}
    for kind, _ in GENERATORS:
        of = held & (x[:, 0] == KINDS.index(kind))
        score = trees.score(x[of])
        order = np.argsort(-score)
        right = np.cumsum(y[of][order]) / np.arange(1, of.sum() + 1)
        good = np.flatnonzero(right >= precision)
        least[kind] = max(0.5, float(score[order][good[-1]])) if len(good) else 2.0
    return PrivateDataModel(trees, least)


def find_private_data(docs: DataFrame, model: PrivateDataModel, text_col: str = "text", into: str = "private") -> DataFrame:
    """``docs`` with an array ``into`` of (kind, start, end_, by_rule) spans.

    Positions are code points, ends exclusive. A null or empty text has none.
    Rows and other columns stay as they are.
    """
    names = ("kind", "start", "end_", "by_rule")

    @F.pandas_udf("array<struct<kind: string, start: int, end_: int, by_rule: boolean>>")
    def found(text: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, s)) for s in model.spans(t)] for t in text], dtype=object)

    return docs.withColumn(into, found(text_col))


def redact(text: str | None, spans: list[tuple[str, int, int, bool]]) -> str | None:
    """``text`` with each span replaced by its kind in brackets."""
    if text is None:
        return None
    out, done = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda s: s[1]):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
