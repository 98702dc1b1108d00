"""Test PII format detection against reference regexes, and bootstrapping on synthetic contexts.

All addresses, numbers and account names in this module are synthetic test data.
"""

import random
import re

from reachline.llm.pii import BootstrapSettings, find_pii
from reachline.operators.frames import literal_table
from tests.compare import assert_same_rows
from tests.llm.corpora import make_docs_df, make_edge_case_docs, make_random_text


def luhn(number):
    digits = [int(digit) for digit in re.findall("[0-9]", number)][::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda ip: all(int(octet) <= 255 for octet in ip.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda phone: 9 <= len(re.findall("[0-9]", phone)) <= 15,
    ),
}


def find_reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def find_learned_identifiers(spark, texts, **options):
    rows = find_pii(make_docs_df(spark, enumerate(texts)), **options).collect()
    spans = [(texts[doc_id], span) for doc_id, doc_spans in rows for span in doc_spans]
    return sorted(
        text[span.start : span.end] for text, span in spans if span.kind == "identifier"
    )


def test_formats_match_reference_patterns(strained):
    rng = random.Random(1)
    fragments = [
        *"a@b.c _ @ . - + ( ) x 7 é \U0001f600 10.0.0.255 256.1.1.1 0001.2.3.4 1.2.3.4.5".split(),
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "4222222222222",
            "+1 (555) 555-0100",
        ),
        *("+12 34", " ", " ", "\n", "  "),
    ]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(400)
    ]
    docs += [
        *make_edge_case_docs(),
        docs[5],
        (6, docs[7][1]),
        (None, docs[8][1]),
        (500, "a@b.c_d@e.f"),
    ]
    docs += [
        (501, "1" * 100_000),
        (502, "x@y" + ".z" * 20_000),
        (503, "at 10.0.0.1, " * 10_000),
    ]
    actual = [
        (doc_id, tuple(span[:3] for span in spans if span.kind != "identifier"))
        for doc_id, spans in find_pii(
            make_docs_df(strained, docs + [(504, "a" * 10**6 + "@")])
        ).collect()
    ]
    slow_regex_doc_ids = {501}
    expected = [
        (n, () if n in slow_regex_doc_ids else find_reference_spans(text))
        for n, text in docs
    ]
    assert_same_rows(actual, expected + [(504, ())])


def make_bootstrap_texts():
    """Build texts where email seeds yield one context pattern, whose account names yield a second."""
    lines = [f"reach me {name}@example.org" for name in "abcdefghijklmnopqrst"]
    lines += [f"reach me user_{n}00x" for n in range(5)]
    lines += [f"my handle user_{n}00x" for n in range(5)] + [
        "my handle z@example.org"
    ] * 2
    lines += [f"my handle {name}@example.org" for name in "wxy"] + [
        "my handle ghost_42"
    ]
    lines += [f"order number 77{n}1234" for n in range(9)]
    lines += [f"of the {n}@example.net" for n in range(9)] + ["of the model9000"]
    return [f"{make_random_text(n, 9)}. {line}" for n, line in enumerate(lines)] + [
        "of the people " * 200
    ]


def test_bootstrapping_expands_seeds_one_hop_per_iteration(spark):
    accounts = [f"user_{n}00x" for n in range(5)] * 2
    assert find_learned_identifiers(
        spark, make_bootstrap_texts(), settings=BootstrapSettings(iterations=1)
    ) == sorted(accounts)
    assert find_learned_identifiers(spark, make_bootstrap_texts()) == sorted(
        [*accounts, "ghost_42"]
    )


def test_uses_known_values_as_seeds(spark):
    patient_ids = [f"PT-0000{n}" for n in range(7)]
    known_df = literal_table(
        spark, [(value,) for value in [*patient_ids[:6], None]], "value string"
    )
    texts = [f"patient {number}" for number in patient_ids] + ["invoice IN-00001"]
    assert find_learned_identifiers(spark, texts, known=known_df) == patient_ids
