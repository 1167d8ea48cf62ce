"""All personal data here is made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from corpus_rows import odd_docs
from tablegraph.llm import private

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def slow_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0,
                "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, *m.span()))
    return out


def test_rules_equal_the_plain_patterns():
    rng = random.Random(3)
    bits = ["a@b.c", "@", "x.y@z-1.example.com", "a@b", ".", " ", "-", "10.0.0.1", "256.1.1.1", "0001.2.3.4", "4111 1111 1111 1111",
            "4111111111111112", "+1 (555) 010-0199", "+", "(", "7", "é", "١", "\n", "a@b@c.de"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randrange(12)))
        assert private.rule_spans(text) == slow_spans(text), text


def test_held_out_examples_are_told_apart():
    model = private.fit_private_data()
    right, wrong, private_ones = 0, 0, 0
    for kind, text, label in private.made_up_examples(random.Random(99), 2000):
        before, value, after = text.split("\x00")
        spans = model.spans(before + value + after)
        hit = any(a < len(before) + len(value) and b > len(before) for _, a, b, _ in spans)
        private_ones += label
        right += hit and label
        wrong += hit and not label
    assert right > 0.85 * private_ones and wrong < 0.04 * private_ones


def test_spans_in_documents(spark, odd_docs):
    model = private.fit_private_data(2000)
    assert all(r.private == [] for r in private.find_private_data(odd_docs, model).collect())
    text = "É 😀 write to ann@example.com, token = \"9f8e7d6c5b4a39281706f5e4d3c2b1a098765432\" now"
    row = private.find_private_data(spark.createDataFrame([(text,)], "text string"), model).first()
    assert [(s.kind, text[s.start:s.end_]) for s in row.private] == [
        ("email", "ann@example.com"), ("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432")]
    assert private.redact(text, [tuple(s) for s in row.private]) == "É 😀 write to [email], token = \"[secret]\" now"


# Written by hand and made up, apart from the examples that the trees learn from.
PRIVATE = [
    "Reach me: «jane dot doe at example dot org» any time", "My mail is «tom.baker [at] uni-example [dot] edu»", "write to «info (at) shop-example.com»",
    "please contact «li.wei(at)example(dot)net»", "Call (office): «(415) 555-0132» after noon", "phone «415-555-0199»", "tel: «0171 555 0123»",
    "fax «212.555.0147», attention Ms Roe", "mobile «(020) 7946-0958»", 'api_key = "«sk9Qw3Zr7Tb1Xm5Nc8Vd2Lf6Hg4Jp0»"',
    "password: «f7Kq29LmzX04hTrPw8sVb3»", "Authorization: bearer «Zx81hQpL0vN3mTs7Yb5Rk2Wd9Gc4»", "secret=«9c1185a5c5e9fc54612808977ee8f548b2258d31»",
    "IBAN «DE89 3704 0044 0532 0130 00» please", "bank account «GB29 NWBK 6016 1331 9268 19»", "ssn «078-05-1120»", "social security no. «219-09-9999»",
]
HARMLESS = [
    "installed in /usr/local/lib/python3/site-packages/numpy today", "ISBN 978-3-16-148410-0, second edition", "on 2024-01-15 10 people came",
    "fixed in commit 9c1185a5c5e9fc54612808977ee8f548b2258d31", "request 550e8400-e29b-41d4-a716-446655440000 failed", "born 12.03.1985 in Rome",
    "see AbstractSingletonProxyFactoryBean for more", "set max_number_of_open_connections to 5", "docs/guides/getting-started/install",
    "from 2019-2020 to 2021-2022", "the file /var/log/nginx/access_log_2023", "we met at noon. then we left", "at 10 000 000 per year",
    "sha256 e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855", "import com/example/project/util/StringHelper",
    "a well-known-state-of-the-art-method", "_______________________________", "released 2024.03.01 1200 copies", "he looked at the house. it was old",
]


def test_hand_written_values_are_found_and_look_alikes_left_alone():
    model = private.fit_private_data()

    def redacted(text):
        return re.sub(r"\[\w+\]", "#", private.redact(text, model.spans(text)))

    missed = [t for t in PRIVATE if redacted(re.sub("[«»]", "", t)) != re.sub("«.*»", "#", t)]
    wrong = [t for t in HARMLESS if model.spans(t)]
    assert len(missed) <= 0.1 * len(PRIVATE), missed
    assert len(wrong) <= 0.1 * len(HARMLESS), wrong


@pytest.mark.parametrize("length", [200, 600, 1600, 5000])
def test_long_keys_are_found_whole(length):
    model, rng = private.fit_private_data(), random.Random(length)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=length))
    text = f'the private key = "{key}" is made up'
    assert private.redact(text, model.spans(text)) == 'the private key = "[secret]" is made up'


def test_addresses_with_several_domain_labels_are_found_whole():
    model = private.fit_private_data()
    for address in ("ann [at] mail [dot] example [dot] com", "ann.lee at mail dot dept dot example dot com", "ann.lee(at)mail[dot]example[dot]com"):
        text = f"contact: {address}. please write soon"
        assert private.redact(text, model.spans(text)) == "contact: [email]. please write soon"


@pytest.mark.parametrize("text", ["a at b" + " dot 1" * 30_000, "a at b.1" * 30_000, "9" * 200_000, "a" * 200_000, "1." * 100_000, "+" * 100_000, "a@" * 100_000, "A1 " * 70_000, "a dot " * 40_000, "a[dot]" * 40_000])
def test_long_runs_take_linear_time(text):
    private.fit_private_data(500).spans(text)
