"""Detect PII by matching regex patterns, validating the matches and scoring them by context.

Detection is a single column expression, so it needs no shuffle and runs no Python on the executors.
The patterns are possessive and anchored at the start of a run, so that a text of a million digits
or letters neither overflows the stack nor takes quadratic time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderscore.llm import validators

MIN_SCORE = 0.5

# The context window on each side of a span, and the score adjustments for context words in it.
_CONTEXT_CHARS = 40
_CONTEXT_BONUS = 0.3
_NEGATIVE_CONTEXT_PENALTY = 0.2

# Words suggesting that a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "tracking",
    "sku",
)

# Country codes, grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "call",
    "mobile",
    "fax",
    "telefon",
    "teléfono",
    "전화",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern``; those that fail ``validate``
    are dropped. The rest get the base ``score``, boosted by nearby context words from ``cues``.
    ``hint`` is a cheap prefilter regex that must match every text containing a candidate; other
    texts are skipped.
    """

    kind: str
    pattern: str
    score: float
    cues: Sequence[str]
    validate: Callable[[Column], Column] | None = None
    hint: str = "[0-9]"


# These base scores pass MIN_SCORE regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "e-mail", "mail", "contact", "courriel", "correo"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        ("ip", "host", "server", "client", "address"),
        validators.is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta", "카드"),
        validators.is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        _PHONE_CONTEXT_WORDS,
        validators.is_phone_number,
        r"\+",
    ),
)

# A valid checksum is sufficient for an IBAN. The other formats are ambiguous and need a context word.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        validators.passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.35,
        ("ssn", "social security", "taxpayer"),
        validators.is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![0-9+(.-].)(?<![0-9)] .)[0-9]{1,3}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![ .-]?\d)",
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its text.

    A span has ``kind``, ``start``, ``end`` and ``score``. Offsets are zero-based, end-exclusive and
    in code points. Spans are ordered by recognizer, then start; spans of different kinds may
    overlap. Null or empty texts have no spans, and long texts are never truncated. Rows are
    processed independently, regardless of their ids. Empty input returns no rows.
    """
    text = F.coalesce("text", F.lit(""))
    candidate_spans = (
        F.when(text.rlike(recognizer.hint), _find_spans(text, recognizer)).otherwise(
            F.array()
        )
        for recognizer in recognizers
    )
    spans = F.filter(
        F.concat(*candidate_spans), lambda span: span["score"] >= min_score
    )
    return docs.select("doc_id", spans.alias("spans"))


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span for each match, with a null score if validation fails.

    Spark does not expose match offsets, so they are computed from cumulative match and gap lengths.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]
        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            _prefix_sums(offset_deltas, F.size(matches)),
            lambda end, i: F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score(matches[i], gaps[i], gaps[i + 1], recognizer).alias("score"),
            ),
        )

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0).alias("matches"),
        F.split(text, recognizer.pattern).alias("gaps"),
    )
    # Wrap the struct in a one-element array so the text is split once rather than once per match.
    return F.transform(F.array(parts), build_spans)[0]


def _score(
    match: Column, text_before: Column, text_after: Column, recognizer: Recognizer
) -> Column:
    context_chars = F.lit(_CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(text_before, context_chars), F.left(text_after, context_chars)
    )

    def score_context(words: Sequence[str], weight: float) -> Column:
        pattern = (
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{IsLatin}})"
        )
        return (
            F.when(context.rlike(pattern), weight).otherwise(0.0)
            if words
            else F.lit(0.0)
        )

    adjustment = score_context(recognizer.cues, _CONTEXT_BONUS) - score_context(
        _NEGATIVE_CONTEXT_WORDS, _NEGATIVE_CONTEXT_PENALTY
    )
    score = F.round(F.least(adjustment + recognizer.score, F.lit(1.0)), 6)
    return F.when(recognizer.validate(match), score) if recognizer.validate else score


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums in O(log n) passes; appending to an array would take quadratic time."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        shift = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - shift), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(size + 1).cast("int")), values, add_shifted
    )
