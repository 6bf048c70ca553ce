"""Detect and mask personal data (PII) using only Spark built-in functions, without a shuffle.

A regular expression finds candidate spans, a validator checks them, and context words raise or
lower each span's score. Patterns use possessive quantifiers and match only from the start of a run
of characters, so they take linear time and constant stack space on any input.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    floor,
    forall,
    format_string,
    get,
    greatest,
    least,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from brickledger.functions.expressions import alias_columns
from brickledger.llm.tasks import sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of a non-empty array, doubling the stride over log n passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(array: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(array)))), array, scan_step)

    return _let(values.cast("array<int>"), scan)


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _has_digit_count_between(span: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(_extract_digits(span)).between(min_digits, max_digits)


def _digit_sum(
    digits: Column, apply_weight: Callable[[Column, Column], Column]
) -> Column:
    values = transform(
        split(digits, ""), lambda digit, i: apply_weight(F.ascii(digit) - 48, i)
    )
    return aggregate(values, lit(0), lambda total, value: total + value)


def passes_luhn(span: Column) -> Column:
    def apply_weight(digit: Column, pos: Column) -> Column:
        return (
            when(pos % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return _digit_sum(reverse(_extract_digits(span)), apply_weight) % 10 == 0


def passes_mod_97(span: Column) -> Column:
    """Validate an IBAN: with its first four characters moved to the end, it must be 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(span, lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def passes_routing_check(span: Column) -> Column:
    """Validate a US bank routing number: digits weighted 3, 7, 1 must sum to a multiple of 10."""
    return (
        _digit_sum(span, lambda digit, pos: digit * lit([3, 7, 1])[pos % 3]) % 10 == 0
    )


def _is_valid_ipv4(span: Column) -> Column:
    return forall(split(span, r"\."), lambda octet: octet.try_cast("int") <= 255)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A validated span has a base ``score``, which nearby ``supporting`` words raise and ``opposing``
    words lower. It is reported if it scores at least ``MIN_SCORE``, or always if ``certain`` is set.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: str
    opposing: str = "order|invoice|serial|tracking|isbn|version|build"
    certain: bool = False

    def spans(self, text: Column) -> Column:
        all_matches = regexp_extract_all(text, lit(self.pattern), 0)
        return _let(
            all_matches,
            lambda matches: when(
                size(matches) > 0,
                _let(
                    split(text, self.pattern), lambda gaps: self._located(matches, gaps)
                ),
            ).otherwise(F.array().cast(_SPANS_TYPE)),
        )

    def _located(self, matches: Column, gaps: Column) -> Column:
        """Build validated, scored spans from the regex matches and the gaps between them.

        End offsets are cumulative gap and match lengths. The adjacent gaps supply the context.
        """

        def build_span(match: Column, i: Column, end: Column) -> Column:
            score = self._score(gaps[i], gaps[i + 1])
            fields = alias_columns(
                kind=lit(self.kind), start=end - F.length(match), end=end, score=score
            )
            return when(self.confirm(match), struct(*fields))

        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        spans = transform(
            _prefix_scan(lengths, operator.add),
            lambda end, i: build_span(matches[i], i, end),
        )
        return F.filter(
            spans, lambda span: span.score >= (0 if self.certain else MIN_SCORE)
        )

    def _score(self, before: Column, after: Column) -> Column:
        context_size = lit(CONTEXT_CHARACTERS)
        context = concat_ws(
            " ", F.right(before, context_size), F.left(after, context_size)
        )
        has_supporting, has_opposing = (
            context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")
            for words in (self.supporting, self.opposing)
        )
        score = F.round(
            self.score + CONTEXT_WEIGHT * (has_supporting - has_opposing), 2
        )
        return greatest(least(score, lit(1.0)), lit(0.0))


_DIGIT_GROUPS_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_CARD_CONTEXT_PATTERN = "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
_PHONE_CONTEXT_PATTERN = "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: lit(True),
        score=0.8,
        supporting="e-?mail|mail|mailto|contact|kontakt|courriel|correo",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_valid_ipv4,
        score=0.6,
        supporting="ip|address|host|server|client|login",
        certain=True,
    ),
    Recognizer(
        "card",
        _DIGIT_GROUPS_PATTERN,
        lambda span: _has_digit_count_between(span, 16, 19) & passes_luhn(span),
        score=0.7,
        supporting=_CARD_CONTEXT_PATTERN,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: _has_digit_count_between(span, 8, 15),
        score=0.6,
        supporting=_PHONE_CONTEXT_PATTERN,
        certain=True,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        passes_mod_97,
        score=0.8,
        supporting="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "short_card",
        _DIGIT_GROUPS_PATTERN,
        lambda span: _has_digit_count_between(span, 13, 15) & passes_luhn(span),
        score=0.3,
        supporting=_CARD_CONTEXT_PATTERN,
    ),
    # The next two catch what the high-confidence recognizers miss when two numbers are adjacent.
    Recognizer(
        "adjoined_card",
        r"[0-9](?<![0-9]{2})(?:(?<=[0-9][ -].)[0-9]{15}(?![0-9])|[0-9]{15}(?=[ -][0-9]))",
        passes_luhn,
        score=0.5,
        supporting=_CARD_CONTEXT_PATTERN,
    ),
    Recognizer(
        "local_phone",
        r"\((?<!\+1 .)[0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])"
        r"|\+1 \([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?=[ .-]++[0-9])",
        lambda span: _has_digit_count_between(span, 10, 11),
        score=0.5,
        supporting=_PHONE_CONTEXT_PATTERN,
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<![\w.-].)[0-9]{8}(?![\w-])",
        passes_routing_check,
        score=0.2,
        supporting="routing|aba|rtn",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000"),
        score=0.4,
        supporting="ssn|social security|taxpayer",
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(
    recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
)


def find_pii_spans(
    text: Column, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> Column:
    """Return an array of (kind, start, end, score), ordered by recognizer and then by start.

    Offsets are zero-based code point positions, and the end is exclusive. Matches of one kind are
    leftmost and non-overlapping, and a match that fails validation is dropped without a retry.
    Spans of different kinds may overlap.
    """
    return _let(
        text,
        lambda bound: concat(*[recognizer.spans(bound) for recognizer in recognizers]),
    )


def find_personal_data(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row, including duplicate rows.

    Null or empty text has no spans. Other columns are ignored, and empty input gives an empty
    result.
    """
    return docs.select(
        "doc_id", find_pii_spans(sanitize_text(), recognizers).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    length: str | None = None,
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and labelled with the kind that starts first. The column named by
    ``length`` is updated to the masked text's character count. Rows without spans or text are
    unchanged.
    """
    masked = _let(
        find_pii_spans(sanitize_text(), recognizers),
        lambda spans: when(size(spans) > 0, _mask_spans(sanitize_text(), spans)),
    )
    with_masked = docs.select(struct("*").alias("document"), masked.alias("masked"))
    columns = {name: col("document")[name] for name in docs.columns}
    columns["text"] = coalesce("masked", columns["text"])
    if length in columns:
        columns[length] = coalesce(F.length("masked"), columns[length])
    return with_masked.select(*alias_columns(**columns))


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(_UTF32_BOM), chunk), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            label = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), label)
            )

        suffix = slice_text(element_at(max_ends, -1), shiftright(F.length(utf32), 2))
        return concat(array_join(transform(sorted_spans, mask_segment), ""), suffix)

    by_start = array_sort(spans, lambda left, right: left.start - right.start)
    # UTF-32 is fixed-width, so slicing by offset does not scan from the start of the text.
    return _let(
        encode(text, "UTF-32"),
        lambda utf32: _let(
            by_start,
            lambda sorted_spans: _let(
                _prefix_scan(sorted_spans.end, greatest),
                lambda max_ends: build_masked_text(utf32, sorted_spans, max_ends),
            ),
        ),
    )
