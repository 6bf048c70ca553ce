"""Test the filtered license join against a brute-force comparison of all block-template pairs."""

import random
import re
from fractions import Fraction

import pytest

from brickledger.llm import queries
from brickledger.llm.license_texts import LICENSE_PHRASES
from brickledger.llm.licenses import LicenseScan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    make_documents_df,
)
from tests.support import assert_same_rows, read_rows, values


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def pairs(words: list[str]) -> set[tuple]:
    return set(zip(words, words[1:]))


def mentions(words: list[str]) -> list[tuple]:
    return [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_matching_blocks_match_brute_force(spark, threshold):
    rng = random.Random(threshold)
    vocabulary = [f"w{n}" for n in range(14)]

    def generate_sentence(length: int) -> str:
        return " ".join(rng.choices(vocabulary, range(1, 15), k=length))

    templates = {
        f"label{length}": [generate_sentence(length)]
        for length in (3, 4, 6, 9, 15, 30, 70)
    }
    fragments = [
        *(text for (text,) in templates.values()),
        generate_text(rng, 100),
        generate_sentence(40),
        "w0,\nW1",
    ]
    texts = [
        " ".join(rng.choices(fragments, k=4))[rng.randrange(30) :] for _ in range(60)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    scan = LicenseScan(
        with_conflicting_columns(make_documents_df(spark, rows)),
        templates,
        {},
        float(threshold),
    )
    expected = [
        (
            doc_id,
            start,
            label,
            len(template_bigrams & block_bigrams) / len(template_bigrams),
        )
        for doc_id, words in ((doc_id, words_of(text)) for doc_id, text in rows)
        for start in range(0, len(words), scan.step)
        for block_bigrams in [pairs(words[start : start + 2 * scan.step + 1])]
        for label, template_bigrams in (
            (label, pairs(text.split())) for label, (text,) in templates.items()
        )
        if len(template_bigrams & block_bigrams)
        >= Fraction(threshold) * len(template_bigrams)
    ]
    assert len(expected) > 100
    assert_same_rows(scan.matching_blocks().collect(), expected)


def test_detects_notices_across_lines_and_in_long_texts(spark):
    filler = generate_text(random.Random(1), 100_000)
    reworded_notice = (
        "# Permission is hereby granted, free of charge, to anyone obtaining a copy of\n# this "
        'software and associated documentation files, to deal in the "Software" without restriction'
    )
    cases = {
        f"{filler} {reworded_notice}": ["mit"],
        "Licensed under CC BY-NC 4.0. cc_by, Apache\nLICENSE": [
            "apache",
            "cc-by",
            "cc-by-nc",
        ],
        "the MİT license, submit licenses, cc éby": [],
        filler: [],
        None: [],
    }
    actual = collect_sorted_by_id(LicenseScan(documents(spark, cases)).documents())
    assert [row.labels for row in actual] == list(cases.values())
    assert 0.8 <= actual[0].score < actual[1].score == 1 and actual[2].score == 0
    for row, words in zip(actual, map(words_of, cases)):
        assert (row.n_words, row.mentions) == (len(words), mentions(words))


def test_report_aggregates_mentions_without_python_udfs(spark, sample_dir, capsys):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        label_by_position = dict(mentions(words := words_of(row["text"])))
        position_range = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        expected.append(
            (row["doc_id"], len(words), len(label_by_position), *position_range, labels)
        )
    report = queries.license_labels(spark, sample_dir)
    assert_same_rows(values(report, *report.columns[:6]), expected)
    report.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_empty_input_has_no_labels(spark):
    assert LicenseScan(documents(spark, [])).documents().collect() == []


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        LicenseScan(documents(spark, []), {"odd": ["license"]})
