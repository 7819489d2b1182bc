"""Test guess cost estimation and secret detection. All passwords, keys and tokens here are fake."""

import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwatt.llm import queries
from stockwatt.llm.kernels.guesses import SEGMENT_COST, GuessEstimator, brute_force_cost
from stockwatt.llm.secret_scan import load_guess_estimator, redact_secrets, with_secrets
from tests.llm.corpus import (
    make_documents_from_texts,
    make_edge_case_docs,
    generate_text,
    read_sample_table,
)
from tests.support import collect_sorted_rows

HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
PASSWORD_PARTS = ["pass", "Word", "1987", "qwer", "aaa", "x", "7", "!", "12.03.99"]


@pytest.fixture(scope="module")
def guesser():
    return load_guess_estimator()


@settings(deadline=None)
@given(st.lists(st.sampled_from(PASSWORD_PARTS), min_size=1, max_size=5).map("".join))
def test_guess_cost_is_minimum_over_all_segmentations(password):
    estimator = GuessEstimator(["password", "pass", "word"])
    brute_force_segments = [
        (start, end, "", (end - start) * brute_force_cost(password))
        for end in range(len(password) + 1)
        for start in range(end)
    ]
    segments = [*estimator.segments(password), *brute_force_segments]

    @cache
    def min_suffix_cost(offset):
        candidate_costs = (
            cost + SEGMENT_COST + min_suffix_cost(end)
            for start, end, _, cost in segments
            if start == offset
        )
        return min(candidate_costs, default=-SEGMENT_COST)

    assert estimator.cheapest(password)[0] == pytest.approx(min_suffix_cost(0))


@pytest.mark.parametrize(
    ("value", "patterns", "least", "most"),
    [
        ("", [], 0, 0),
        ("P@ssw0rd", ["word"], 0, 1),
        ("dragon1987-04-23", ["word", "date"], 6, 8),
        ("********", ["repeat"], 2, 3),
        ("k9Qk9Qk9Qk9Q", ["repeat"], 5, 6),
        ("zxcvbnm,./", ["keyboard walk"], 3, 4),
        ("1qaz2wsx", ["keyboard walk"] * 2, 7, 8),
        ("monkeyJ8#vq", ["word", "brute force"], 12, 13),
    ],
)
def test_each_pattern_is_recognized(guesser, value, patterns, least, most):
    cost, matched_patterns = guesser.cheapest(value)
    assert matched_patterns == patterns and least <= cost <= most


def test_flags_base_patterns_unconditionally_and_other_values_by_guess_cost(
    spark, guesser
):
    cases = {
        f'😀 TOKEN = "{HEX}"': [("assign", HEX), ("hex", HEX)],
        f"apikey:{ACCESS_KEY} {ACCESS_KEY[:-1]}": [
            ("assign", ACCESS_KEY),
            ("access", ACCESS_KEY),
        ],
        f"{HEX[:23]} {HEX[:24]} {HEX.upper()}": [("hex", HEX[:24])],
        "password=changeme secret=test": [("assign", "changeme")],
        "paſſword=abcdefgh toKen=abcdefgh": [],
        "pwd: changeme, passphrase = '********', pwd=qwertyuiop, pwd=${FROM_ENV}": [],
        "pwd = lookUpXq7(name), and the password is everything": [],
        "pwd: j8#Vq2!zL; the password is 'T7$kw9@Xb'": [
            ("credential", "j8#Vq2!zL"),
            ("credential", "T7$kw9@Xb"),
        ],
        "password=abcdef#9Zq!x": [("assign", "abcdef"), ("credential", "abcdef#9Zq!x")],
        "db://me:u7Gq2xV9@host db://me:password@host": [("credential", "u7Gq2xV9")],
        "Authorization: Bearer Zk3vQ9xT1mB7": [("credential", "Zk3vQ9xT1mB7")],
        f"{generate_text(1, 50_000)} token={'zx' * 10**6}": [("assign", "zx" * 10**6)],
    }
    rows = with_secrets(make_documents_from_texts(spark, cases), guesser).collect()
    assert {
        r.text: [(s.kind, r.text[s.start : s.end]) for s in r.secrets] for r in rows
    } == cases


def test_redaction_replaces_all_secrets_and_preserves_other_text(spark, guesser):
    docs_df = make_documents_from_texts(
        spark, [f'é token = "{HEX}" and pwd="j8#Vq2!zL", {ACCESS_KEY}.']
    )
    redacted_df = redact_secrets(docs_df, guesser)
    assert (
        redacted_df.first().text == 'é token = "[SECRET]" and pwd="[SECRET]", [SECRET].'
    )
    assert with_secrets(redacted_df, guesser).first().secrets == []


def test_edge_case_docs_have_no_secrets_and_are_unchanged_by_redaction(
    odd_docs, no_docs, guesser
):
    scanned_df = with_secrets(odd_docs, guesser)
    assert scanned_df.columns == odd_docs.columns
    assert [row.secrets for row in scanned_df.collect()] == [[]] * len(
        make_edge_case_docs()
    )
    assert collect_sorted_rows(
        redact_secrets(odd_docs, guesser)
    ) == collect_sorted_rows(odd_docs)
    assert with_secrets(no_docs, guesser).isEmpty()


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        f'😀 TOKEN = "{HEX}"': ((1, 0, 1), "assign:2:43,hex:11:43", ""),
        f"{ACCESS_KEY}SECRET={ACCESS_KEY}": (
            (1, 2, 0),
            "access:0:26,assign:20:47,access:27:47",
            "",
        ),
        "password=abcdef#9Zq!x": ((1, 0, 0), "assign:0:15", ",credential:9:21"),
        "secret=short": ((0, 0, 0), "", ""),
        None: ((0, 0, 0), "", ""),
    }
    make_documents_from_texts(spark, cases).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert [
        row[1:6]
        for row in collect_sorted_rows(queries.secret_spans(spark, str(tmp_path)))
    ] == [
        (
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + extra_spans,
        )
        for counts, base_spans, extra_spans in cases.values()
    ]


def test_sample_base_spans_match_reference_regexes(spark, sample_folder):
    key_pattern = "(?ai)(?:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": key_pattern + r"""["']? *[:=] *["']?([\w+/.=-]{6,})""",
        "access": "(AKIA[A-Z0-9]{16,})",
        "hex": "([0-9a-f]{24,})",
    }
    expected = []
    for doc in read_sample_table(sample_folder, "documents").to_pylist():
        matches_by_kind = {
            kind: list(re.finditer(pattern, doc["text"]))
            for kind, pattern in patterns.items()
        }
        spans = [
            (kind, *match.span())
            for kind in matches_by_kind
            for match in matches_by_kind[kind]
        ]
        serialized_spans = ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc["doc_id"], *map(len, matches_by_kind.values()), digest))
    assert [
        row[:5]
        for row in collect_sorted_rows(queries.secret_spans(spark, sample_folder))
    ] == expected
