"""Tests for secret scanning, using Python regexes as the reference. All credentials are fake."""

import hashlib
import random
import re

from starweave.llm import queries, secrets
from tests.llm.corpus import create_documents_df, sort_rows, collect_sorted_tuples

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
# Fake test credentials; none of them grants access to anything.
FAKE_HEX_SECRET = "3f9a1c07be52d4681a0f7c3e9b25d6e4"
FAKE_ACCESS_KEY = "AKIA" + "Q7MADE0UP4TESTS9"
FAKE_VENDOR_TOKEN = "ghp_" + "m4deUp0n1yForTheseTests"

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_SECRET_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def find_base_secret_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            BASE_SECRET_RULES
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [label for *_, label in sorted(spans)]


def test_base_spans_match_python_regex_search(spark, as_tables):
    rng = random.Random(2)
    fragments = [
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:20],
        FAKE_ACCESS_KEY,
        "AKIA12",
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        ": '",
        *" \n😀",
    ]
    texts = [None, "", "token=token= 12345678", f"😀 secret={FAKE_HEX_SECRET} " * 3000]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    docs = create_documents_df(
        spark, [(n, text, f"s{n % 5}") for n, text in enumerate(texts)], SCHEMA
    )
    rows = queries.secret_scan(spark, as_tables(documents=docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_base_secret_spans(texts[row.doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row.spans.split(","))
        for kind, *_ in BASE_SECRET_RULES:
            assert row[f"n_{kind}"] == sum(label.startswith(kind) for label in expected)


def test_assignment_span_starts_at_variable_name(spark, as_tables):
    docs = create_documents_df(
        spark, [(1, f'😀 token = "{FAKE_HEX_SECRET}"', "s")], SCHEMA
    )
    (row,) = queries.secret_scan(spark, as_tables(documents=docs)).collect()
    assert row.spans == "assign:2:43,hex:11:43"


def test_example_verdict_depends_on_distinct_owners_not_occurrences(spark):
    rows = [
        (n, f"key {FAKE_ACCESS_KEY} {FAKE_VENDOR_TOKEN}1", f"owner{n}/docs")
        for n in range(3)
    ]
    rows += [
        (10 + n, f"{FAKE_HEX_SECRET} {FAKE_VENDOR_TOKEN}2", f"solo/repo{n % 4}")
        for n in range(30)
    ]
    rows += [
        (50, "password = changeme123", None),
        (51, "db://admin:Zq81xw7p@host", None),
    ]
    findings_df = secrets.find_secrets(create_documents_df(spark, rows, SCHEMA))
    assert set(
        collect_sorted_tuples(
            findings_df, "kind", "verdict", "n_owners", "n_repositories"
        )
    ) == {
        ("access", "example", 3, 3),
        ("hex", "live", 1, 4),
        ("vendor", "live", 1, 4),
        ("assign", "placeholder", 1, 1),
        ("url", "live", 1, 1),
    }


def test_redaction_handles_null_and_duplicate_ids(spark):
    cases = [
        (
            1,
            f'😀 token = "{FAKE_HEX_SECRET}" and {FAKE_ACCESS_KEY}',
            '😀 token = "#" and #',
        ),
        (1, f"{FAKE_ACCESS_KEY} first", "# first"),
        (2, "clean", "clean"),
        (3, None, None),
        (None, f"x {FAKE_HEX_SECRET}", "x #"),
        (None, f"x {FAKE_HEX_SECRET}", "x #"),
    ]
    docs = create_documents_df(
        spark, [(doc_id, text, "s") for doc_id, text, _ in cases], SCHEMA
    )
    redacted_df = secrets.redact_secrets(docs, secrets.find_secrets(docs), marker="#")
    assert redacted_df.columns == docs.columns
    expected = [(doc_id, text, "key") for doc_id, _, text in cases]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "key") == sort_rows(
        expected
    )


def test_verdicts_match_brute_force_owner_counts_on_random_corpus(spark):
    rng = random.Random(3)
    # Fake values: high-entropy strings plus three kinds of placeholder.
    high_entropy_values = [f"q{rng.getrandbits(60):x}Z" for _ in range(40)]
    values = high_entropy_values + [
        f"{prefix}{n}" for n in range(5) for prefix in ("changeMe", "1a1a1a1a")
    ]
    values += [f"plain_name_{letter}" for letter in "abcde"]
    sources = [None, *(f"owner{n // 3}/repository{n % 3}" for n in range(15))]
    occurrences = [(n, rng.choice(values), rng.choice(sources)) for n in range(160)]
    expected = []
    for doc_id, value, _ in occurrences:
        repositories = {
            source or "" for _, other, source in occurrences if other == value
        }
        owners = {repository.partition("/")[0] for repository in repositories}
        default_verdict = "live" if value in high_entropy_values else "placeholder"
        verdict = "example" if len(owners) >= 3 else default_verdict
        expected.append((doc_id, len(repositories), len(owners), verdict))
    rows = [
        (doc_id, f"token = {value}", source) for doc_id, value, source in occurrences
    ]
    findings_df = secrets.find_secrets(
        create_documents_df(spark, rows + rows[:30], SCHEMA)
    )
    assert collect_sorted_tuples(
        findings_df, "doc_id", "n_repositories", "n_owners", "verdict"
    ) == sort_rows(expected)
    assert {verdict for *_, verdict in expected} == {"example", "live", "placeholder"}
