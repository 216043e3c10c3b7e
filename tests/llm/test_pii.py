"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import inline

from rookwork.llm import pii, queries, spans
from tests.llm.corpora import EDGE_CASE_ROWS, documents, write_corpus
from tests.support import assert_same_rows, get_final_plan


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(value)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_report(text):
    matches_by_kind = {
        kind: [m for m in re.finditer(pattern, text) if is_valid(m[0])]
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
    }
    findings = sorted(
        ((match, kind) for kind in matches_by_kind for match in matches_by_kind[kind]),
        key=lambda pair: pair[0].start(),
    )
    serialized_spans = ",".join(
        f"{kind}:{match.start()}:{match.end()}" for match, kind in findings
    )
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_findings_match_regex_reference_without_python_udfs_or_shuffles(
    spark, tmp_path
):
    rng = random.Random(9)
    fragments = [
        "1.",
        "0255.",
        "256.",
        "0.",
        "4111",
        "42",
        "7",
        "+",
        "-",
        " ",
        "(",
        "a@b.c",
        "_",
        "@",
        "😀",
        " version ",
    ]
    weights = [6, 2, 1, 2, 12, 6, 4, 2, 2, 3, 1, 2, 1, 1, 1, 1]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, weights, k=150))) for i in range(300)
    ]
    expected = [(doc_id, *reference_report(text or "")) for doc_id, text in rows]
    assert all(
        sum(row[column_index] for row in expected) > 10 for column_index in range(1, 5)
    )
    report_df = queries.personal_data_scan(spark, write_corpus(tmp_path, rows))
    assert_same_rows(report_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Exchange", get_final_plan(report_df))


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "4111 1111 1111 1111 or 4111 1111 1111 1112": [("card", 0.7)],
        "Visa: 4111-1111-1111-1111": [("card", 1.0)],
        "version 10.0.0.1": [("ip", 0.4)],
        "GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "BE68 5390 0754 7034 BIC ABCDBEBB": [("iban", 0.8)],
        "DE89370400440532013000 250 EUR": [("iban", 0.8)],
        "AT61 1904 3002 3457 3201 BE68 5390 0754 7034": [("iban", 0.8), ("iban", 0.8)],
        "routing 123456781 or 123456780": [("routing", 0.55)],
        "SSN 123-45-6789, 234-56-7890": [("ssn", 0.65), ("ssn", 0.65)],
        "202-555-0100 or 202-555-0101 (mobile)": [
            ("local_phone", 0.55),
            ("local_phone", 0.55),
        ],
        "routing 123456780 or 123456781": [("routing", 0.55)],
        "123456780 and 123-45-6789 and (202) 555-0100": [],
        "SSN 123-45-6789 but not 666-45-6789": [("ssn", 0.65)],
        "Call (202) 555-0100": [("local_phone", 0.55)],
    }
    scanned_rows = pii.find_personal_data(documents(spark, enumerate(cases))).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.personal_data]
        for row in scanned_rows
    } == cases


def make_iban(country, length):
    bban = "7" * (length - 4)
    check_digits = (
        98 - int(bban + "".join(str(int(letter, 36)) for letter in country) + "00") % 97
    )
    return " ".join(re.findall(".{1,4}", f"{country}{check_digits:02}{bban}"))


def test_iban_match_ends_at_country_specific_length(spark):
    country_lengths = [
        (country, length)
        for length, countries in pii.IBAN_LENGTHS.items()
        for country in countries.split()
    ]
    cases = {f"{make_iban(*pair)} EUR": "[IBAN] EUR" for pair in country_lengths} | {
        f"{make_iban('ZZ', 26)}.": "[IBAN]."
    }
    detectors = [detector for detector in pii.DETECTORS if detector.kind == "iban"]
    redacted_df = pii.redact_personal_data(
        documents(spark, enumerate(cases)), detectors
    )
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_match_context_equals_surrounding_text(spark):
    rng = random.Random(10)
    context_chars = spans.CONTEXT_CHARS
    rows = [
        (i, "".join(rng.choices("12 a😀", [1, 1, i, i, i], k=200))) for i in range(30)
    ]
    expected = [
        (doc_id, start, end, text[:start][-context_chars:], text[end:][:context_chars])
        for doc_id, text in rows
        for start, end in (match.span() for match in re.finditer("1", text))
    ]
    matches_col = spans.matches(spans.valid_text(), "[12]", lambda value: value == "1")
    assert_same_rows(
        documents(spark, rows).select("doc_id", inline(matches_col)), expected
    )


def test_redacts_very_long_texts_with_many_findings(spark):
    cases = {
        "\ufeffé a@b.cd,\ufeff 😀 10.0.0.1": "\ufeffé [EMAIL],\ufeff 😀 [IP]",
        "1.2.3.4@b.cd!": "[EMAIL]!",
        "é a@b.cd " * 30_000: "é [EMAIL] " * 30_000,
        "x@" + "a." * 100_000 + "b": "[EMAIL]",
        None: None,
    }
    cases |= {text: text for text in ("7" * 300_000 + "@", "1 " * 150_000, "")}
    redacted_df = pii.redact_personal_data(documents(spark, enumerate(cases))).select(
        "doc_id", "text"
    )
    assert_same_rows(redacted_df, enumerate(cases.values()))


def test_always_reported_kinds_bypass_min_score(spark):
    docs_df = documents(spark, [(1, "version 10.0.0.1, a@b.test")])
    findings = (
        pii.find_personal_data(docs_df, min_score=0.99, always=["ip"])
        .first()
        .personal_data
    )
    assert [span.kind for span in findings] == ["ip"]


def test_report_lists_extra_and_common_kinds_in_offset_order_despite_negative_context(
    spark, tmp_path
):
    rows = [(1, "😀 version 10.0.0.1, ssn 123-45-6789, a@b.test"), (2, None)]
    report_df = queries.personal_data_scan(spark, write_corpus(tmp_path, rows))
    assert_same_rows(
        report_df.select("doc_id", "spans"),
        [(1, "ip:10:18,ssn:24:35,email:37:45"), (2, "")],
    )
