"""Tests for PII detection against reference regexes and on unseen sentences. All addresses and numbers are fake."""

import hashlib
import random
import re

import pytest

from shelfline.llm import queries
from shelfline.llm.pii.detection import find_pii, redact_pii
from shelfline.llm.pii.training import default_detector
from tests import plain
from tests.llm.support import documents
from tests.support import collect_sorted_rows


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(_extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def _find_reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if RULES[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def test_sample_corpus_matches_reference(spark, small_data):
    actual = collect_sorted_rows(queries.personal_data(spark, small_data))
    for row, (doc_id, *counts, digest, spans) in zip(
        plain.read(small_data, "documents"), actual, strict=True
    ):
        base_spans = [
            ":".join(map(str, span)) for span in _find_reference_spans(row["text"])
        ]
        assert doc_id == row["doc_id"] and counts == [
            sum(span.startswith(kind) for span in base_spans) for kind in RULES
        ]
        assert digest == hashlib.sha256(
            ",".join(base_spans).encode()
        ).hexdigest() and set(base_spans) <= set(spans.split(","))
        assert not spans or re.search("[0-9@]", row["text"])


def test_base_spans_match_reference_on_fuzzed_text(spark, detector):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "1.2.3",
        "0255",
        "256",
        "+4",
        "4111111111111111",
        *"_@. -(𝒳é7\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1_000)]
    pii_df = find_pii(documents(spark, enumerate(texts)), detector)
    for text, (_, spans) in zip(
        texts, collect_sorted_rows(pii_df, "doc_id", "pii_spans"), strict=True
    ):
        assert [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["is_base"]
        ] == _find_reference_spans(text)


def test_redaction_uses_format_and_context(spark, detector, capsys):
    non_pii_texts = [
        "Your order 4012 8888 8888 1882 has shipped",
        "tracking number: 555-867-5309",
        "ISBN 978-3-16-148410-1, printed 1999-2004",
        "logged at 2024-03-01 12:30:45 as 1709296245001",
        "pi is 3.1415926535897932 or so",
        'key = "9b0b3c6a43eb78aa99cbd7049c5723915240f37a8"',
        "save it as logo@2x",
    ]
    expected_redactions = {
        "ask jo.doe [at] example [dot] org first": "ask [EMAIL] first",
        "Schreib an jürgen@example.org!": "Schreib an [EMAIL]!",
        "ring (415) 555-0133 tomorrow": "ring [PHONE] tomorrow",
        "my phone is 4155550133": "my phone is [PHONE]",
        "it was +1 (826) 555-0181 192.0.2.204 then": "it was [PHONE] [IP] then",
        "paid with 4012 8888 8888 1882, mistyped": "paid with [CARD], mistyped",
        "both 4111111111111111 5500005555555559 work": "both [CARD] [CARD] work",
        "seen from 2001:db8:85a3::8a2e:370:7334 twice": "seen from [IP] twice",
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        "her SSN is 078-05-1120.": "her SSN is [SSN].",
    }
    redacted_df = redact_pii(
        documents(spark, enumerate([*non_pii_texts, *expected_redactions])), detector
    )
    assert [text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")] == [
        *non_pii_texts,
        *expected_redactions.values(),
    ]
    redacted_df.explain()
    assert not re.search(
        "EvalPython|InArrow|InPandas|Exchange", capsys.readouterr().out
    )


def test_edge_cases_and_very_long_texts(spark, detector):
    non_pii_texts = [
        None,
        "",
        "1" * 100_000,
        "1 " * 50_000,
        "a" * 200_000 + "@",
        "x@y" + "-" * 50_000,
        "+1" + " " * 50_000,
    ]
    cases = [(text, text) for text in non_pii_texts] + [
        ("a@b" + ".c" * 50_000, "[EMAIL]")
    ]
    cases += [
        ("é𝒳 a@b.org\n" * 3_000, "é𝒳 [EMAIL]\n" * 3_000),
        *[("+1.2.3.45678901@c.de", "[EMAIL]")] * 2,
    ]
    docs_df = documents(
        spark,
        [(None, *pair) for pair in cases],
        "doc_id long, text string, wanted string",
    )
    redacted_df = redact_pii(docs_df, detector)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df.selectExpr("text <=> wanted")) == [
        (True,)
    ] * len(cases)
