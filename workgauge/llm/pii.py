"""PII detection using regex matching, validation and context-based scoring.

Uses only built-in Spark functions and requires no shuffle. The patterns are possessive and match only from the
start of a character run, so they run in linear time and cannot overflow the stack on any input.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.functions.columns import bind, is_true, evaluate_once
from workgauge.llm.batches import sanitize_text
from workgauge.llm.spans import MASK, redact_documents, prefix_scan

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.3

# Context keywords that suggest a nearby number is not PII.
_NEGATIVE_CONTEXT = "version|release|build|invoice|order|serial|part|isbn|sku|tracking|dummy|placeholder"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A match of `pattern` that passes `is_valid` gets the base `score`, which nearby `context` keywords boost. If
    `certain` is set, matches are reported regardless of score. `needs` is a substring that every match contains,
    used as a prefilter to skip most regex scans.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = False
    needs: str = ""


def passes_luhn(number: Column) -> Column:
    """Check whether the digits in `number` pass the Luhn checksum."""

    def weight_digit(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    digits = F.reverse(F.regexp_extract_all(number, F.lit("[0-9]"), 0))
    return (
        F.aggregate(F.transform(digits, weight_digit), F.lit(0), lambda acc, x: acc + x)
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN passes the mod-97 checksum. Letters map to the values 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _has_digit_count(number: Column, min_digits: int, max_digits: int) -> Column:
    return F.regexp_count(number, F.lit("[0-9]")).between(min_digits, max_digits)


def _has_valid_octets(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."), lambda octet: is_true(octet.try_cast("int") <= 255)
    )


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        score=0.8,
        context="e-?mail|mailto|contact|write",
        certain=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}+",
        _has_valid_octets,
        score=0.6,
        context="ip|address|host|client|server|login",
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda match: _has_digit_count(match, 12, 19) & passes_luhn(match),
        score=0.6,
        context="card|credit|debit|visa|mastercard|payment|expires|cvv",
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: _has_digit_count(match, 9, 15),
        score=0.6,
        context="phone|telephone|tel|mobile|call|fax",
        certain=True,
        needs="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}+|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?!\w)",
        passes_mod_97,
        score=0.7,
        context="iban|account|bank|transfer",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.3,
        context="ssn|social security|taxpayer",
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+-].)(?<![0-9]\x20.)(?:[0-9]{3}\)\x20?|[0-9]{2}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        lambda match: _has_digit_count(match, 10, 10),
        score=0.3,
        context="phone|telephone|tel|mobile|call|fax",
        needs="-",
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and `spans` (see `pii_spans`) for every row of `docs`, including duplicates.

    Null or empty text has no spans, null IDs are preserved, and empty input produces an empty result.
    """
    return docs.select(
        "doc_id",
        evaluate_once(pii_spans("text", recognizers, min_score)).alias("spans"),
    )


def redact_pii(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace PII in the `text` column with `mask`. Null text stays null.

    If an `n_chars` column exists, it is updated for redacted rows.
    """
    return redact_documents(docs, pii_spans("text"), mask)


def pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (start, kind, end, score) spans, sorted by start and then by recognizer order.

    Offsets are in code points. Each recognizer finds its leftmost non-overlapping matches. Invalid matches are
    dropped without rescanning their substrings. Spans of different kinds may overlap.
    """

    def run_recognizers(sanitized: Column) -> Column:
        spans_by_kind = [
            _recognize_spans(sanitized, rec, rank, min_score)
            for rank, rec in enumerate(recognizers)
        ]
        return F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_kind))))

    return F.transform(
        bind(sanitize_text(text), run_recognizers), lambda span: span.dropFields("rank")
    )


def _recognize_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    """Return the spans for one recognizer, or null if it has no valid matches.

    Spark does not expose match offsets, so they are derived from the cumulative length of the matches and the
    gaps between them. The gaps also provide the context for scoring.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_scored_span(end: Column, i: Column) -> Column:
            match = F.get(matches, i)
            width = F.lit(CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ", F.right(F.get(gaps, i), width), F.left(F.get(gaps, i + 1), width)
            )
            span = F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(recognizer.kind).alias("kind"),
                end.alias("end"),
                _score_with_context(context, recognizer).alias("score"),
            )
            return F.when(recognizer.is_valid(match), span)

        lengths = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )
        scored_spans = F.transform(prefix_scan(lengths, operator.add), to_scored_span)
        return F.filter(
            scored_spans,
            lambda span: span["score"] >= (0.0 if recognizer.certain else min_score),
        )

    def locate_matches(matches: Column) -> Column:
        spans = bind(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.exists(matches, recognizer.is_valid), spans)

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.when(text.contains(recognizer.needs), bind(candidates, locate_matches))


def _score_with_context(context: Column, recognizer: Recognizer) -> Column:
    def has_any(keywords: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{keywords})\b").cast("int")

    score = (
        recognizer.score
        + CONTEXT_BONUS * has_any(recognizer.context)
        - CONTEXT_PENALTY * has_any(_NEGATIVE_CONTEXT)
    )
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 2)
