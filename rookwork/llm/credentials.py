"""Secret detection: match known formats by regex, and score literals by the names they are assigned to.

Passwords have no fixed format, so `rookwork.llm.assignments` lexes each text into (name, literal) pairs and applies
constant propagation. In `a = "..."; db_password = a`, the literal is detected because it flows into a sensitive name.
Each document is processed independently, with no shuffle.
"""

from __future__ import annotations

import math
import re
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, regexp_extract, transform

from rookwork.llm import spans
from rookwork.llm.assignments import Constant, alphabet_bitmask, find_assignments
from rookwork.llm.batches import map_texts

MIN_SCORE = 0.5
# Formats treated as secrets in any context: a keyword assignment, a cloud access key and a long hex string.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)""",
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"[0-9a-f]{32,}+",
}
# How strongly the words in a name suggest that it holds a secret. The first matching pattern takes precedence.
NAME_WEIGHTS = (
    (
        r"\b(url|uri|path|file|dir|name|id|type|length|size|count|limit|field|header|prompt|label|expiry)$",
        0.0,
    ),
    (r"(password|passwd|passphrase|secret|token|credentials?)\b|\bpwd\b", 1.0),
    (r"(api|access|private|secret|signing|encryption|master) ?key\b", 1.0),
    (r"\b(pass|pw|auth|authorization|bearer|salt|dsn)\b", 0.7),
)

_MIN_VALUE_CHARS = 8
_FULL_SCORE_ENTROPY_BITS = 24
_PROSE_FACTOR = 0.4
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_NON_PROSE_MASK = alphabet_bitmask(string.digits + "#$%&*+/=@^~")


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a `secrets` column listing all findings in each text, in order, as code point spans with `kind` and `score`.

    `kind` is either a key of `PATTERNS`, which always scores 1, or `literal` for a literal that scores at least
    `min_score`. Findings of different kinds may overlap. A null or empty text has no findings.
    """
    return docs.withColumn("secrets", _secret_findings(min_score))


def redact_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each secret in `text` with its kind in brackets. A null text stays null."""
    return docs.withColumn(
        "text",
        spans.let(
            _secret_findings(min_score),
            lambda findings: spans.redact_findings(col("text"), findings),
        ),
    )


def score_literals(
    text: str, min_score: float = MIN_SCORE
) -> list[tuple[int, int, float]]:
    """Return (start, end, best score) for each literal that forms all or part of a likely secret with a sensitive name."""
    best_scores: dict[Constant, float] = {}
    scored_values = [
        (_name_weight(name) * _value_weight(value), value)
        for name, value in find_assignments(text)
    ]
    for score, value in sorted(scored_values, key=lambda pair: -pair[0]):
        stack = [value] if score >= min_score else []
        while stack:
            if (constant := stack.pop()) not in best_scores:
                best_scores[constant] = score
                stack.extend(constant.parts)
    return sorted(
        (*constant.span, score)
        for constant, score in best_scores.items()
        if constant.span
    )


def _secret_findings(min_score: float) -> Column:
    def score_batch(texts: pa.Array) -> list[list]:
        return [[score_literals(text, min_score) for text in texts.to_pylist()]]

    text = spans.valid_text()
    literals = map_texts(
        text, score_batch, "literals array<struct<start int, end int, score double>>"
    )["literals"]
    literal_findings = transform(
        literals, lambda span: spans.make_finding(span, "literal", span["score"])
    )
    return spans.combine_findings(
        [*(_pattern_findings(text, kind) for kind in PATTERNS), literal_findings]
    )


def _pattern_findings(text: Column, kind: str) -> Column:
    def is_valid_match(value: Column) -> Column:
        if kind != "assign":
            return lit(True)
        return length(regexp_extract(value, PATTERNS[kind], 2)) >= _MIN_VALUE_CHARS

    match_spans = spans.matches(text, PATTERNS[kind], is_valid_match)
    return transform(match_spans, lambda span: spans.make_finding(span, kind, lit(1.0)))


def _name_weight(name: str) -> float:
    words = " ".join(_NAME_WORD.findall(name)).lower()
    return next(
        (weight for pattern, weight in NAME_WEIGHTS if re.search(pattern, words)), 0.0
    )


def _value_weight(value: Constant) -> float:
    """Score a value from 0 to 1 by estimated entropy, discounting unquoted plain words as likely prose or variables."""
    entropy_bits = value.length * math.log2(value.alphabet.bit_count())
    return min(entropy_bits / _FULL_SCORE_ENTROPY_BITS, 1.0) * (
        1.0 if value.quoted or value.alphabet & _NON_PROSE_MASK else _PROSE_FACTOR
    )
