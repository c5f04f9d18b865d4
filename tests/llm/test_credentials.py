import random
import re
from hashlib import sha256

from hazeline.llm import queries
from hazeline.llm.credentials import scan_secrets
from tests.llm.corpora import documents, sort_null_safe, edge_case_rows

# All keys, passwords and hosts in this file are fake test data.
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP12" * 2
FAKE_SECRET_KEY = "madeUp/Key" * 4

STRONG_PATTERNS = (
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
)


def scan_texts(spark, texts, **scan_options):
    findings_by_id = dict(
        scan_secrets(documents(spark, list(enumerate(texts))), **scan_options).collect()
    )
    return [
        [(kind, text[start:end]) for kind, _, end, start in findings_by_id[n]]
        for n, text in enumerate(texts)
    ]


def test_strong_findings_match_reference_regex_scan(large_data_session, tmp_path):
    def build_expected_row(doc_id, text):
        spans_by_pattern = [
            [
                match.span()
                for match in re.finditer(regex, text or "")
                if len(match[1]) >= min_length
            ]
            for _, regex, min_length in STRONG_PATTERNS
        ]
        spans = sorted(
            (start, pattern_index, end)
            for pattern_index, pattern_spans in enumerate(spans_by_pattern)
            for start, end in pattern_spans
        )
        serialized_spans = ",".join(
            f"{STRONG_PATTERNS[pattern_index][0]}:{start}:{end}"
            for start, pattern_index, end in spans
        )
        return (
            doc_id,
            *map(len, spans_by_pattern),
            sha256(serialized_spans.encode()).hexdigest(),
        )

    fragments = ["token", "API_KEY", "paſſwd", "to\u212aen", *"=: \"'\n😀é", " = "]
    fragments += ["AKIA", "A1" * 7, "0af" * 4, "0af" * 7, "x"]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(400)
    ] + edge_case_rows()
    rows += [(500, "token=abcdef " * 20_000)] + [
        (None, "token=token: abcdefg secret=abcdef")
    ] * 2
    documents(large_data_session, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.secret_findings(large_data_session, str(tmp_path)).drop("spans")
    assert sort_null_safe(result.collect()) == sort_null_safe(
        build_expected_row(*row) for row in rows
    )


def test_weak_findings_require_complementary_credential_part(spark):
    cases = {
        f"😀 {FAKE_ACCESS_KEY_ID} and {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("secret", FAKE_SECRET_KEY),
        ],
        f"only {FAKE_SECRET_KEY}": [],
        "user=ann at https://db.example.test": [],
        "pwd=abcd pass=efgh": [],
        "sql://ann:hunter@db.example.test:5432/x": [
            ("identifier", "ann"),
            ("secret", "hunter"),
            ("endpoint", "db.example.test:5432"),
        ],
        f"client_id: app-1\nclient_secret: {FAKE_SECRET_KEY}": [
            ("identifier", "app-1"),
            ("assign", FAKE_SECRET_KEY),
        ],
        "Server=db1;Pwd=abcd;": [("endpoint", "db1"), ("secret", "abcd")],
    }
    assert scan_texts(spark, list(cases)) == list(cases.values())


def test_credential_parts_pair_only_within_max_distance_and_scope(spark):
    expected_count_by_gap = {
        " " * 20: 2,
        " " * 21: 1,
        "\n": 2,
        "\n \n": 1,
        "\n[other]\n": 1,
    }
    texts = [
        f"{' ' * padding}{FAKE_ACCESS_KEY_ID}{gap}{FAKE_SECRET_KEY}"
        for padding in range(0, 25, 4)
        for gap in expected_count_by_gap
    ]
    assert (
        list(map(len, scan_texts(spark, texts, reach=20)))
        == list(expected_count_by_gap.values()) * 7
    )


def test_credential_parts_pair_at_any_distance_within_scope_by_default(spark):
    tokens = ["madeUpToken/" * repeats for repeats in (60, 5000)]
    profiles = [
        f"[default]\naws_access_key_id = {FAKE_ACCESS_KEY_ID}\naws_session_token = {token}"
        for token in tokens
    ]
    cases = {
        f"{FAKE_SECRET_KEY}{' ' * 9000}{FAKE_ACCESS_KEY_ID}": [
            ("secret", FAKE_SECRET_KEY),
            ("access", FAKE_ACCESS_KEY_ID),
        ],
        f"user={'MadeUpName' * 4}": [],
    }
    for profile, token in zip(profiles, tokens):
        strong_findings = [("access", FAKE_ACCESS_KEY_ID), ("assign", token)]
        cases[f"{profile}\naws_secret_access_key = {FAKE_SECRET_KEY}"] = [
            *strong_findings,
            ("secret", FAKE_SECRET_KEY),
        ]
        cases[f"{profile}\n[other]\naws_secret_access_key = {FAKE_SECRET_KEY}"] = (
            strong_findings
        )
    assert scan_texts(spark, list(cases)) == list(cases.values())


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
