"""PII detection using only built-in Spark functions.

A regular expression finds candidate spans, a validator filters them, and context words raise or lower their score.
Each document is processed independently, without a shuffle.

The patterns use possessive quantifiers and start only at the beginning of a run, which finds the same matches as the
plain forms while keeping time linear and stack depth constant on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    lit,
    regexp_replace,
    reverse,
    split,
    substr,
    substring,
    transform,
    translate,
    when,
)

from rookwork.llm import spans

MIN_SCORE = 0.4
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
# Context words suggesting that a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version|release|build|order|invoice|serial|isbn|sku|tracking|dummy|sample"
)
# Maps each IBAN length to the country codes that use it (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


class Detector(NamedTuple):
    """Detection rule for one PII type. `hint` is a cheap regex prefilter: only matching texts are scanned for `pattern`."""

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: str


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string passes the Luhn checksum used for card numbers (ISO/IEC 7812)."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _weighted_sum(reverse(digits), weight_digit) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN without spaces passes the mod-97 checksum (ISO 13616)."""

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    char_values = transform(
        split(rotated, ""), lambda char: conv(char, 36, 10).cast("int")
    )
    return aggregate(char_values, lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _weighted_sum(
    digits: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    return aggregate(
        transform(split(digits, "").cast("array<int>"), weight_fn),
        lit(0),
        lambda acc, x: acc + x,
    )


def _always_valid(value: Column) -> Column:
    return lit(True)


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card(value: Column) -> Column:
    return when(
        F.length(_extract_digits(value)).between(14, 19),
        passes_luhn(_extract_digits(value)),
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    normalized = translate(value, " ", "")
    return F.length(normalized).between(15, 34) & passes_mod_97(normalized)


def _is_routing_number(value: Column) -> Column:
    return (
        _weighted_sum(value, lambda digit, index: digit * lit([3, 7, 1])[index % 3])
        % 10
        == 0
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


_DIGIT = "[0-9]"
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# The country-specific length is the only way to distinguish an IBAN's last group from a trailing code or amount.
_KNOWN_COUNTRY_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})(?: ?[A-Z0-9]){{{length - 2}}}"
    for length, countries in IBAN_LENGTHS.items()
)
_GENERIC_IBAN = "(?: ?[A-Z0-9]{4}){3,8}(?: ?[A-Z0-9]{1,3})?"
_IBAN = rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_KNOWN_COUNTRY_IBAN}|{_GENERIC_IBAN})\b"
_LOCAL_PHONE = (
    r"(?<![0-9+-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])"
)
_CARD_WORDS = "card|credit|debit|visa|mastercard|karte|carte|tarjeta"
_PHONE_WORDS = (
    "phone|telephone|tel|mobile|cell|call|fax|telefon|t\u00e9l\u00e9phone|tel\u00e9fono"
)

# The first five reach MIN_SCORE even with the negative context penalty. The others need a supporting context word.
DETECTORS = (
    Detector(
        "email", "@", _EMAIL, _always_valid, 0.8, "e-?mail|contact|courriel|correo"
    ),
    Detector(
        "ip", _DIGIT, _IP_ADDRESS, _is_ip_address, 0.6, "ip|address|host|server|client"
    ),
    Detector("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card, 0.7, _CARD_WORDS),
    Detector("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.6, _PHONE_WORDS),
    Detector(
        "iban", _DIGIT, _IBAN, _is_iban, 0.8, "iban|bank|account|konto|compte|cuenta"
    ),
    Detector(
        "routing", _DIGIT, r"\b[0-9]{9}\b", _is_routing_number, 0.2, "routing|aba"
    ),
    Detector(
        "ssn",
        _DIGIT,
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
        0.3,
        "ssn|social security",
    ),
    Detector("local_phone", _DIGIT, _LOCAL_PHONE, _always_valid, 0.2, _PHONE_WORDS),
)


def find_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
    always: Sequence[str] = (),
) -> DataFrame:
    """Add a `personal_data` column with the PII in each full text, as ordered code point spans with `kind` and `score`.

    Matches of the same kind are leftmost and non-overlapping, and a match that fails validation is not retried in a
    shorter form. Findings of different kinds may overlap. Null or empty text yields no findings. The kinds in `always`
    are reported even if they score below `min_score`.
    """
    return docs.withColumn("personal_data", _pii_findings(detectors, min_score, always))


def redact_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII finding in `text` with its kind in brackets. Null text stays null."""
    findings_expr = _pii_findings(detectors, min_score)
    return docs.withColumn(
        "text",
        spans.let(
            findings_expr, lambda findings: spans.redact_findings(col("text"), findings)
        ),
    )


def _pii_findings(
    detectors: Sequence[Detector], min_score: float, always: Sequence[str] = ()
) -> Column:
    hints = sorted({detector.hint for detector in detectors})

    def detect_all(texts: Column) -> Column:
        return spans.combine_findings(
            [
                _apply_detector(texts[hints.index(detector.hint)], detector)
                for detector in detectors
            ]
        )

    prefiltered_texts = array(
        *(
            when(col("text").rlike(hint), spans.valid_text()).otherwise("")
            for hint in hints
        )
    )
    findings = spans.let(prefiltered_texts, detect_all)
    return F.filter(
        findings, lambda span: (span["score"] >= min_score) | span["kind"].isin(*always)
    )


def _apply_detector(text: Column, detector: Detector) -> Column:
    def score_span(span: Column) -> Column:
        def has_context(words: str) -> Column:
            context = concat_ws(" ", span["before"], span["after"])
            return context.rlike(rf"(?iu)(?<!\p{{L}})({words})(?!\p{{L}})").cast("int")

        score = (
            detector.score
            + CONTEXT_BOOST * has_context(detector.supporting_words)
            - CONTEXT_PENALTY * has_context(NEGATIVE_CONTEXT_WORDS)
        )
        return spans.make_finding(
            span, detector.kind, F.round(greatest(lit(0.0), least(lit(1.0), score)), 2)
        )

    return transform(
        spans.matches(text, detector.pattern, detector.confirm), score_span
    )
