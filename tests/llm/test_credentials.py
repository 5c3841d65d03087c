"""Tests for secret scanning. All keys, passwords and hosts in this module are fake."""

import hashlib
import random
import re
from itertools import product

import pytest
import regex
from pyspark.sql import functions as F

from patronlens.llm import queries
from patronlens.llm.credentials import (
    CREDENTIAL_PATTERNS,
    SCOPE_END,
    SECRET,
    find_secrets,
)
from patronlens.llm.spans import redact
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    conflicting_columns_preserved,
    read_documents,
    write_documents,
)
from tests.support import (
    assert_same_rows,
    executed_plans,
    get_physical_plan,
    collect_rows,
)

ACCESS = "AKIA" + "MADEUP00" * 2
OPAQUE = "madeUp/Secret0" * 3
HEX = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

LINKING_CASES = {
    f"\U0001f600 {ACCESS} and {OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"a lone {OPAQUE} here": [],
    "user=ann at https://db.example/x": [],
    f"{OPAQUE} pwd=tiny1": [],
    "user=ann pwd=tiny1 host: db.example:5432": [
        ("account", "user=ann"),
        ("passcode", "pwd=tiny1"),
        ("host", "host: db.example:5432"),
    ],
    "user=ann\n\npwd=tiny1": [],
    "[one]\nuser=ann\n[two]\npwd=tiny1\nlogin=bob": [
        ("passcode", "pwd=tiny1"),
        ("account", "login=bob"),
    ],
    f"user=ann{' ' * 200}pwd=tiny1": [
        ("account", "user=ann"),
        ("passcode", "pwd=tiny1"),
    ],
    f"user=ann{' ' * 201}pwd=tiny1": [
        ("account", "user=ann"),
        ("passcode", "pwd=tiny1"),
    ],
    f"https://api.example token={HEX}": [
        ("url", "https://api.example"),
        ("assign", f"token={HEX}"),
        ("hex", HEX),
    ],
    "postgres://ann:tiny1@db.example/x": [
        ("url_user", "ann"),
        ("url_password", "tiny1"),
    ],
    f"https://docs.example/view?id={OPAQUE}": [],
}


def reference_report(text: str | None) -> tuple:
    matches_by_kind = [
        [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text or "")
            if len(match[2]) >= 6
        ],
        [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    ]
    spans = sorted(
        (match.start(), kind_idx, match.end())
        for kind_idx, matches in enumerate(matches_by_kind)
        for match in matches
    )
    serialized_spans = ",".join(
        f"{('assign', 'access', 'hex')[kind_idx]}:{start}:{end}"
        for start, kind_idx, end in spans
    )
    return (
        *map(len, matches_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def reference_findings(text: str | None) -> list[tuple]:
    """Find secrets by brute force: run every pattern on the full text and compare all pairs of matches."""
    matches = sorted(
        (match.start(), rule_idx, match.end(), rule)
        for rule_idx, rule in enumerate(CREDENTIAL_PATTERNS)
        for match in regex.finditer(rule.pattern, text or "", regex.ASCII)
        if regex.search(rule.check, match[0], regex.ASCII)
    )
    scope_ends = [start for start, _, _, rule in matches if rule.role == SCOPE_END]
    candidates = [
        (start, end, rule, sum(scope_end <= start for scope_end in scope_ends))
        for start, _, end, rule in matches
        if rule.role != SCOPE_END
    ]
    findings = []
    for start, end, rule, scope in candidates:
        neighbors = [
            other
            for other_start, other_end, other, other_scope in candidates
            if other_scope == scope and (other_end <= start or other_start >= end)
        ]
        linked_to = sorted(
            {
                other.kind
                for other in neighbors
                if (other.role == SECRET) != (rule.role == SECRET)
            }
        )
        if rule.certain or linked_to:
            findings.append((rule.kind, start, end, rule.certain, linked_to))
    return findings


@pytest.fixture(scope="module")
def scanned(spark):
    return find_secrets(
        create_corpus_df(spark, enumerate(LINKING_CASES)).withColumn(
            "secrets", F.lit("replaced")
        )
    )


def test_low_confidence_matches_are_reported_only_when_linked(scanned):
    rows = scanned.collect()
    assert {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    } == LINKING_CASES
    linked_spans = next(row.secrets for row in rows if row.doc_id == 4)
    assert [span.linked_to for span in linked_spans] == [
        ["passcode"],
        ["account", "host"],
        ["passcode"],
    ]
    assert conflicting_columns_preserved(scanned)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(scanned)
    )


def test_matches_are_linked_at_any_distance_but_only_within_scope(spark):
    filler = "retries=3\n" * 2000
    texts = [
        f"[db]\nuser=ann\n{filler}pwd=tiny1",
        f"[db]\nuser=ann\n{filler}[mail]\npwd=tiny1",
    ]
    rows = find_secrets(create_corpus_df(spark, enumerate(texts))).collect()
    links = {
        row.doc_id: [(span.kind, span.linked_to) for span in row.secrets]
        for row in rows
    }
    assert links == {0: [("account", ["passcode"]), ("passcode", ["account"])], 1: []}


def test_findings_can_be_redacted(scanned):
    texts = dict(
        collect_rows(scanned.select("doc_id", redact(F.col("text"), F.col("secrets"))))
    )
    assert (texts[0], texts[2]) == (
        "\U0001f600 <access> and <opaque>",
        list(LINKING_CASES)[2],
    )
    assert texts[9] == "<url> <assign>"


def test_high_confidence_spans_match_reference_regexes(spark, small_data, tmp_path):
    rng = random.Random(7)
    fragments = [
        *"\"' =:\n.é\U0001f600",
        "\n\n",
        "Token",
        "paſswd",
        "API_KEY",
        "secret",
        "token: ",
        "abc",
        "abcde",
    ]
    fragments += ["AKIA", "MADEUP00", ACCESS, HEX[:12], HEX[:23], "user=", "pwd="]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
        f"user=ann {HEX} é " * 3000,
    ]
    rows = [*enumerate([*texts, *(row["text"] for row in read_documents(small_data))])]
    rows += [*rows[20:25], (None, ACCESS), (20, HEX)]
    report_df = queries.scan_secrets(spark, write_documents(tmp_path, rows))
    assert_same_rows(
        collect_rows(report_df.drop("spans")),
        [(doc_id, *reference_report(text)) for doc_id, text in rows],
    )


def test_prefilters_do_not_drop_findings(spark):
    key_names = "password passwd Secret TOKEN api_key apikey pass passphrase pwd PW pin auth user username User_Name login"
    key_names += " uid account_id accountid client_id AppId key_id host hostname server ENDPOINT note"
    separators = ["=", ":", " = ", '": "', "' :", '"  =', " " * 40 + ": ", "\t="]
    candidates = [
        f"{name}{separator}made.up"
        for name, separator in product(key_names.split(), separators)
    ]
    candidates += [
        ACCESS,
        ACCESS[:19],
        HEX[:24],
        HEX[:23],
        HEX.upper(),
        "f" * 24,
        "ftp://a.example",
        "://ann:tiny1@",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LINKING_CASES,
        *map("".join, product(candidates, ["", f" {OPAQUE}", " ftp://a.example"])),
    ]
    rng = random.Random(3)
    fragments = [
        *candidates[-8:],
        *key_names.split(),
        *separators,
        OPAQUE,
        " ",
        "\n\n",
        "é",
        "\U0001f600",
    ]
    texts += ["".join(rng.choices(fragments, k=8)) for _ in range(500)]
    rows = [
        *enumerate(texts),
        (11, texts[11]),
        (11, "nothing here"),
        (None, texts[15]),
        (None, None),
    ]
    actual = (
        find_secrets(create_corpus_df(spark, rows))
        .select("doc_id", "text", "secrets")
        .collect()
    )
    assert_same_rows(
        [
            (doc_id, text, [tuple(span) for span in spans])
            for doc_id, text, spans in actual
        ],
        [(doc_id, text, reference_findings(text)) for doc_id, text in rows],
    )


def test_prefilters_run_before_regex_patterns(spark, tmp_path):
    with executed_plans(spark) as plans:
        queries.scan_secrets(spark, write_documents(tmp_path, enumerate(LINKING_CASES)))
    [extraction_plan] = [plan for plan in plans if "regexp_extract_all" in plan]
    filter_condition = re.search("Condition : .*RLIKE.*", extraction_plan)[0]
    assert (
        0
        < filter_condition.find("Contains(")
        < min(
            filter_condition.index(rule.pattern)
            for rule in CREDENTIAL_PATTERNS
            if rule.role == SECRET
        )
    )
    assert len(
        re.findall(r"CASE WHEN \(?RLIKE", extraction_plan)
    ) == extraction_plan.count("regexp_extract_all")


def test_handles_empty_input(spark):
    assert find_secrets(create_corpus_df(spark, [])).count() == 0
