"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from rookwork.llm import credentials, queries
from tests.llm.corpora import EDGE_CASE_ROWS, documents, write_corpus
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def reference_report(text):
    matches_by_kind = {
        "assign": [
            match for match in ASSIGNMENT_PATTERN.finditer(text) if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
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


def test_pattern_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        "Token",
        "API_key",
        "to\u212aen",
        "secret=",
        "=",
        " : ",
        '"',
        "AKIA",
        "ZZ9999",
        "0123abcd" * 2,
        *" 😀é",
    ]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=60))) for i in range(200)
    ]
    rows += [(300, "é token=abcdefgh " * 20_000), (301, "f" * 300_000)]
    report = queries.secret_scan(spark, write_corpus(tmp_path, rows))
    assert_same_rows(
        report.drop("spans"),
        [(doc_id, *reference_report(text or "")) for doc_id, text in rows],
    )
    for row in report.collect():
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("literal:")
        )
        assert hashlib.sha256(pattern_spans.encode()).hexdigest() == row.base_sha256


@pytest.mark.parametrize(
    ("source", "literals"),
    [
        ('dbPassword = "made up!"', ["made up!"]),
        ("a = 'made-up-1'\nb = a\nself.client_secret = b", ["made-up-1"]),
        (
            'left = "mad"; right = "eup9"; AUTH_TOKEN := left + right + "z"',
            ["mad", "eup9", "z"],
        ),
        ("BASE=madeup42\nexport DB_PASS=${BASE}", ["madeup42"]),
        ('k = "madeup42"\nheaders["Authorization"] = f"{k}"', ["madeup42"]),
        ('{"user": "someone1", "private_key": "made\\"up"}', ['made\\"up']),
        ("db:\n  passphrase: madeup#2\n  port: 5432", ["madeup#2"]),
        ('pwd: str = """made\nup"""', ["made\nup"]),
        ("define('SECRET_KEY', 'madeup77');", ["madeup77"]),
        ("<password>madeup88</password> --api-key=madeup99", ["madeup88", "madeup99"]),
        ("it's here: if ready: password = 'madeup11'", ["madeup11"]),
        ('var dbPassword string = "madeup12"', ["madeup12"]),
        (
            'static char password[] = "madeup13", api_key[16] = "madeup14";',
            ["madeup13", "madeup14"],
        ),
        ('#define BASE "madeup15"\n#define SIGNING_KEY BASE', ["madeup15"]),
        (
            "FROM base\nENV DB_PASSWORD madeup16\nENV AUTH_TOKEN=madeup17\nENV MODE madeup18",
            ["madeup16", "madeup17"],
        ),
        (
            '- name: DB_PASSWORD\n  value: "madeup19"\n- name: HOST\n  value: "madeup20"',
            ["madeup19"],
        ),
        ('<add key="ClientSecret" value="madeup21"/>', ["madeup21"]),
        (
            '[{"Name": "base", "Value": "madeup22"}, {"Name": "token", "Value": "${base}"}]',
            ["madeup22"],
        ),
        ('name = "password"\nsize = 3\nvalue = "madeup23"', []),
        ('a = "madeup42"\na = load()\npassword = a', []),
        (
            'password = "changeme"; token = "${FROM_ENV}"; secret = None; password = read("madeup.txt")',
            [],
        ),
        (
            'token_url = "https://example.org/1"; title = "madeup42"; password == "madeup42"',
            [],
        ),
        ("The secret: nobody knows.", []),
    ],
)
def test_detects_literals_that_flow_into_sensitive_names(source, literals):
    assert [
        source[start:end] for start, end, _ in credentials.score_literals(source)
    ] == literals


def test_scales_to_long_assignment_chains():
    assert credentials.score_literals("a=" * 200_000 + "f()") == []
    assert (
        credentials.score_literals(
            f'a = "{"Ab" * 50_000}"\n' + "name = a\nvalue = 1\n" * 5000
        )
        == []
    )
    assert credentials.score_literals(
        'a = "x1"\n' + "a = a + a\n" * 5000 + "secret = a"
    ) == [(5, 7, 1.0)]


def test_redaction_replaces_overlapping_findings_once(spark):
    rows = [
        (1, f"😀 token = {'ab12' * 10} and k = 'made up 1'; pwd = k"),
        (2, None),
        (3, "clean"),
    ]
    expected = [
        (1, "😀 [ASSIGN] and k = '[LITERAL]'; pwd = k"),
        (2, None),
        (3, "clean"),
    ]
    assert_same_rows(
        credentials.redact_secrets(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )
