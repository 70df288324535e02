"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stopclock.llm.queries import secret_findings
from stopclock.llm.secret_scan import scan_secrets
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_corpus, read_documents, make_edge_case_documents

# Maps each input text to its expected (secret literal, assignment target) pairs.
CASES = {
    'dbPwd = "correct horse"': [("correct horse", "dbPwd")],
    "export SMTP_PASS=s3cr3t!pw\nexport SMTP_PORT=2525": [("s3cr3t!pw", "SMTP_PASS")],
    '{"db": {"client_secret": "a\\"b~c~d", "user": "someone1"}}': [
        ('a\\"b~c~d', "client_secret")
    ],
    "env['ACCESS_KEY'] = 'zzz9yyy8'; $pwd => 'p@ss w0rd'": [
        ("zzz9yyy8", "ACCESS_KEY"),
        ("p@ss w0rd", "pwd"),
    ],
    'signing_key: str = """line1\nline2"""': [("line1\nline2", "signing_key")],
    "<password>t0p$ecret</password><user>root12</user>": [("t0p$ecret", "password")],
    "- name: DB_PASSWORD\n  value: hunter22": [("hunter22", "DB_PASSWORD")],
    'url = "https://host/?user=bob&pwd=abc123x&page=2"': [("abc123x", "pwd")],
    'a = "k7Qm"\nb = a + "9xT2"\nc := b\nauth_token = c': [
        ("k7Qm", "auth_token"),
        ("9xT2", "auth_token"),
    ],
    'x=q1w2e3r4\nAuthorization: "Bearer ${x}"': [
        ("q1w2e3r4", "Authorization"),
        ("Bearer ", "Authorization"),
    ],
    'x = "first11"\nx = "second22"\npwd = x\nx = "third33"': [("second22", "pwd")],
    'pwd = "ab1"\npwd += "cd2"': [("ab1", "pwd"), ("cd2", "pwd")],
    '𝄞é key = "Zx81Kq02Lm93Np74"; key = "colour"': [("Zx81Kq02Lm93Np74", "key")],
    '#define WIFI_PWD "open sesame"\nENV PW  t3st1ng': [
        ("open sesame", "WIFI_PWD"),
        ("t3st1ng", "PW"),
    ],
    'char pwd[16] = "in c99"; var dbPass string = "in go 1"': [
        ("in c99", "pwd"),
        ("in go 1", "dbPass"),
    ],
    'x = os.getenv("DB_PWD", "fall back"); db.setPwd("by call")': [
        ("fall back", "DB_PWD"),
        ("by call", "setPwd"),
    ],
    'u = "postgres://app:pg!pw123@db:5432/x"; v = "http://host:808080/a@b"': [
        ("pg!pw123", "password")
    ],
    'pwd = (\n  "one1"\n  "two2"\n)\n"three3"': [("one1", "pwd"), ("two2", "pwd")],
    'pwd = "one1" \\\n  "two2"\n"three3"': [("one1", "pwd"), ("two2", "pwd")],
    "private_key: |\n  bWFkZSB1\n  cA==\nnext: line22": [
        ("bWFkZSB1\n  cA==", "private_key")
    ],
    "base: &shared y4ml-pw1\ndb:\n  pwd: *shared": [("y4ml-pw1", "pwd")],
    'keys = ("pwd", "user name"); set_password(user1234, asked); u = "ftp://user:password@host"': [],
    'pwd = read_line2("prompt text"); pwd == "abc123x"; pwd = other_name': [],
    'pwd = "changeme"; pwd = "${VAULT_PW1}"; pwd = "<fill in>"; pwd = "ab1"; pwd = "unclosed1': [],
    'password_file = "/etc/pw1.txt"; public_key = "Zx81Kq02Lm93Np74"; tokenizer = "model50k"': [],
    "They kept the secret: nobody knew.": [],
}


def expected_base_spans(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    matches = [
        ("assign", match)
        for match in re.finditer(assignment_pattern, text.encode().lower().decode())
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in sorted(matches, key=lambda item: item[1].start())
    ]


@pytest.fixture(scope="module")
def spans_by_text(spark) -> dict[str, list]:
    return {
        list(CASES)[doc_id]: spans
        for doc_id, spans in scan_secrets(
            make_corpus(spark, enumerate(CASES))
        ).collect()
    }


@pytest.mark.parametrize("text", CASES)
def test_literals_are_scored_by_assignment_target(spans_by_text, text):
    literals = [span for span in spans_by_text[text] if span.kind == "literal"]
    assert [(text[span.start : span.end], span.target) for span in literals] == CASES[
        text
    ]


def test_base_findings_exactly_match_regex_reference(spark, small_tables, tmp_path):
    rng = random.Random(2)
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "to\N{KELVIN SIGN}en",
        "passwd",
        "=",
        ": ",
        " ",
        '"',
    ]
    fragments += ["AKIA", "0" * 8, "𝄞", "ab1"]
    fuzz_texts = [
        "".join(rng.choices(fragments, [1] * 10 + [6, 1, 1], k=150)) for _ in range(300)
    ]
    documents = [
        *read_documents(small_tables),
        *make_edge_case_documents(),
        *enumerate(fuzz_texts),
    ]
    pq.write_table(
        pa.table(dict(zip(["doc_id", "text"], zip(*documents)))),
        tmp_path / "documents.parquet",
    )

    expected = []
    for doc_id, text in documents:
        spans = expected_base_spans(text or "")
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
                spans,
            )
        )
    assert all(any(row[column_index] for row in expected) for column_index in (1, 2, 3))
    findings = secret_findings(spark, str(tmp_path)).collect()
    assert_same_rows(
        [
            (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
            for row in findings
        ],
        expected,
    )


def test_long_assignment_chains_and_adversarial_inputs_take_linear_time(spark):
    doubling_chain = (
        'v0 = "a1"\n'
        + "".join(f"v{i + 1} = v{i} + v{i}\n" for i in range(20_000))
        + "pwd = v20000"
    )
    fragments = (
        "a=",
        "a-",
        'a="',
        "a=b + ",
        "<a>",
        "a=${",
        "a: ",
        'a="""',
        " a: |\n",
        "://a:",
        'a=("',
        "setA(",
        "a: &",
    )
    adversarial_texts = [fragment * 100_000 for fragment in fragments]
    spans_by_doc = dict(
        scan_secrets(
            make_corpus(spark, enumerate([doubling_chain, *adversarial_texts]))
        ).collect()
    )
    assert [
        (span.start, span.end, span.target)
        for spans in spans_by_doc.values()
        for span in spans
    ] == [(6, 8, "pwd")]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_corpus(spark, [])).isEmpty()
