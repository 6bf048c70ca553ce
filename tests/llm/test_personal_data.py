"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from brickledger.llm import queries
from brickledger.llm.personal_data import (
    HIGH_CONFIDENCE_KINDS,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
    make_documents_df,
)
from tests.support import assert_same_rows, read_rows, values

VALID_CARD_NUMBER = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"
FRAGMENTS = [
    " ",
    " ",
    "-",
    ".",
    ".",
    "@",
    "+",
    "_",
    "(",
    ")",
    "0",
    "7",
    "255",
    "256",
    "é",
    "😀",
]
FRAGMENTS += [
    "a",
    "b.c",
    "x@y.org",
    "10.0.0.1",
    "+1 555 010 0199",
    VALID_CARD_NUMBER,
    "\n",
    "﻿",
    "000001",
]


def extract_digits(span: str) -> list[int]:
    return [int(c) for c in span if c.isdigit()]


def is_card(span: str) -> bool:
    luhn_terms = [
        d * (1 + position % 2)
        for position, d in enumerate(reversed(extract_digits(span)))
    ]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(d // 10 + d % 10 for d in luhn_terms) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 8 <= len(extract_digits(span)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(2000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3." + "0" * 40,
        *random_texts,
    ]


def test_high_confidence_spans_match_reference_regexes(spark, texts):
    for row, text in zip(
        collect_sorted_by_id(
            find_personal_data(with_conflicting_columns(documents(spark, texts)))
        ),
        texts,
    ):
        assert [
            span[:3] for span in row.spans if span.kind in HIGH_CONFIDENCE_KINDS
        ] == find_reference_spans(text)


def test_masking_replaces_exactly_the_detected_spans(spark, texts):
    def mask_spans(text: str, spans: list) -> str:
        parts, offset = [], 0
        for span in sorted(spans, key=lambda span: span.start):
            if span.start >= offset:
                parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
            offset = max(offset, span.end)
        return "".join(parts) + text[offset:]

    docs = with_conflicting_columns(documents(spark, texts))
    detections = collect_sorted_by_id(find_personal_data(docs))
    result = mask_personal_data(docs)
    assert result.columns == docs.columns
    expected = [
        text and mask_spans(text, row.spans) for text, row in zip(texts, detections)
    ]
    assert [row.text for row in collect_sorted_by_id(result)] == expected


def test_spans_are_validated_by_checksum_and_scored_by_context(spark):
    cases = {
        f"pay to {IBAN}.": [("iban", 0.8)],
        f"IBAN: {IBAN}": [("iban", 1.0)],
        IBAN.replace("82", "83"): [],
        "Amex 378282246310005": [("short_card", 0.6)],
        "Amex 378282246310006": [],
        "about 378282246310005": [],
        "1234567812345678 4111111111111111": [("adjoined_card", 0.5)],
        "+1 (555) 555-0199 4111111111111111": [
            ("adjoined_card", 0.5),
            ("local_phone", 0.5),
        ],
        "+1 (555) 555-0199, 4111111111111111": [("card", 0.7), ("phone", 0.6)],
        "call (555) 555-0199": [("local_phone", 0.8)],
        "routing 011000015": [("routing_number", 0.5)],
        "routing 011000016": [],
        "078-05-1120 is my SSN": [("ssn", 0.7)],
        "SSN 666-05-1120": [],
        "SSN" + " far" * 20 + " 078-05-1120": [],
        "version 1.2.3.4": [("ip", 0.3)],
        "server 1.2.3.4": [("ip", 0.9)],
    }
    detections = collect_sorted_by_id(find_personal_data(documents(spark, cases)))
    assert (
        dict(zip(cases, ([(s.kind, s.score) for s in row.spans] for row in detections)))
        == cases
    )


def test_long_runs_and_many_spans_do_not_hang_or_overflow_stack(spark):
    long_runs = [
        "a" * 500_000,
        "7" * 500_000,
        "1 " * 200_000,
        "a@" + "b." * 200_000 + "c",
    ]
    many_emails = "é x@y.org," * 20_000
    masked_rows = collect_sorted_by_id(
        mask_personal_data(documents(spark, [*long_runs, many_emails]))
    )
    assert [row.text for row in masked_rows] == [
        *long_runs[:3],
        "[EMAIL]",
        "é [EMAIL]," * 20_000,
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, VALID_CARD_NUMBER), (1, VALID_CARD_NUMBER), (None, VALID_CARD_NUMBER)]
    masked_df = mask_personal_data(make_documents_df(spark, rows))
    assert_same_rows(masked_df.collect(), [(doc_id, "[CARD]") for doc_id, _ in rows])
    assert find_personal_data(documents(spark, [])).collect() == []


def test_report_counts_and_hashes_high_confidence_spans(spark, small_dir, capsys):
    expected = []
    for row in read_rows(small_dir, "documents"):
        spans = find_reference_spans(row["text"])
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    report = queries.personal_data_spans(spark, small_dir)
    assert_same_rows(values(report, *report.columns[:-1]), expected)
    report.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
