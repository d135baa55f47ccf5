"""Tests for secret scanning and redaction. All keys and passwords in this file are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farpoint.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.frames import make_df, collect_sorted_tuples
from tests.llm.corpus import make_documents_df, collect_by_key, generate_text

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
RANDOM_KEY = "q7Xv2LpZ9mK4wR8tYb3NcH6j"


def entropy(run, width):
    windows = (
        Counter(run[i : i + width]).values() for i in range(len(run) - width + 1)
    )
    return max(
        -sum(n / width * math.log2(n / width) for n in counts) for counts in windows
    )


def is_allowlisted(run):
    return any(re.search(pattern, run) for pattern in ALLOW_LIST)


def mask_allowlisted_segments(text, alphabet):
    chars = list(text)
    escaped_alphabet = re.escape(alphabet.replace("/", ""))
    for segment in re.finditer(f"[{escaped_alphabet}]{{3,}}", text):
        if is_allowlisted(segment[0]):
            for i in range(
                max(0, segment.start() - 1), min(len(text), segment.end() + 1)
            ):
                chars[i] = " "
    return "".join(chars)


def brute_force(text):
    spans = [
        ("assign", *m.span())
        for m in ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    spans += [
        (char_class.kind, *run.span())
        for char_class in CHARACTER_CLASSES
        for run in re.finditer(
            f"[{re.escape(char_class.alphabet)}]+",
            mask_allowlisted_segments(text, char_class.alphabet),
        )
        if len(run[0]) >= char_class.window
        and entropy(run[0], char_class.window) >= char_class.min_bits
        and not is_allowlisted(run[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts):
    spans_by_id = collect_by_key(
        scan_secrets(make_documents_df(spark, enumerate(texts)))
    )
    return [list(map(tuple, spans_by_id[key])) for key in range(len(texts))]


def test_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "TOKEN",
        "api_key",
        "paſſword",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
        "\n",
        "AKIA",
    ]

    def random_fragment():
        alphabet = rng.choice(
            ["0123456789abcdef", *(c.alphabet for c in CHARACTER_CLASSES)]
        )
        run = "".join(
            rng.choices(alphabet, k=rng.choice([3, 7, 8, 11, 12, 20, 31, 32]))
        )
        return rng.choice(
            [run, f"{rng.choice(fragments[:4])}=", *rng.choices(fragments, k=3)]
        )

    texts = ["".join(random_fragment() for _ in range(20)) for _ in range(300)]
    expected = [brute_force(text) for text in texts]
    assert scan_texts(spark, texts) == expected
    assert len({span[0] for spans in expected for span in spans}) == 6


def test_incremental_entropy_matches_per_window_computation(spark):
    rng = random.Random(1)
    char_class = CHARACTER_CLASSES[2]
    runs = [
        "".join(rng.choices(string.ascii_letters[:n], k=19 + n)) for n in range(1, 50)
    ]
    df = make_df(spark, [(run,) for run in runs], "run string")
    assert collect_by_key(
        df.select("run", max_window_entropy(F.col("run"), char_class).alias("bits"))
    ) == (
        pytest.approx({run: entropy(run, char_class.window) for run in runs}, abs=1e-9)
    )


def test_allow_list_suppresses_false_positives_but_not_known_formats(spark):
    non_secrets = [
        "3f2504e0-4f89-41d3-9a0c-0305e82c3301",
        "getElementsByClassNameQuickly",
        "docs/v2/quick-jumping-wizards",
        "thequickbrownfoxjumpsoverlazy",
        f"sha256-{RANDOM_KEY}",
        f"EXAMPLE{RANDOM_KEY}",
    ]
    *non_secret_spans, embedded_key_spans, known_format_spans = scan_texts(
        spark, [*non_secrets, "z" * 99 + RANDOM_KEY, "token=changeme"]
    )
    assert non_secret_spans == [[]] * len(non_secrets)
    assert (embedded_key_spans, known_format_spans) == (
        [("entropy_base64", 0, 123)],
        [("assign", 0, 14)],
    )


def test_preserves_urls_and_identifiers_but_redacts_embedded_keys(spark):
    non_secrets = [
        "https://en.wikipedia.org/wiki/2018_FIFA_World_Cup_qualification",
        "XMLHttpRequestUploadHandler",
        "parseJSONFromUTF8ByteBuffer",
        "src/main/java/org/acme/WebMvcConfigurerAdapter",
        "com/2024/05/17/why-jazz-is-back-in-vogue/amp",
        "lib/x86_64-linux-gnu/qt5/plugins",
    ]
    key_with_slashes = f"{RANDOM_KEY[:9]}/{RANDOM_KEY[9:17]}/a/{RANDOM_KEY[17:]}"
    keys = [
        f"org/dummy/{RANDOM_KEY}",
        f"com/hooks/{RANDOM_KEY}/status",
        key_with_slashes,
    ]
    redacted = collect_by_key(
        redact_secrets(make_documents_df(spark, enumerate(non_secrets + keys)), "*"),
        "text",
    )
    assert redacted == dict(
        enumerate([*non_secrets, "org/dummy/*", "com/hooks/*/status", "*"])
    )


def test_random_keys_have_low_false_negative_rate():
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(2_000)]
    assert sum(not brute_force(key) for key in keys) <= 4


def test_very_long_run_is_reported_as_single_span(spark):
    run = "".join(random.Random(0).choices("GHJKLMNPQRghjkmnpqr089+", k=400_000))
    assert scan_texts(spark, [run]) == [[("entropy_base64", 0, len(run))]]


def test_scans_and_redacts_long_text_with_many_secrets(spark):
    text = f"{generate_text(100_000, 0)} é {'token=abcdefgh 😀 ' * 5_000}{RANDOM_KEY}"
    assert scan_texts(spark, [text]) == [brute_force(text)]
    expected = text.replace("token=abcdefgh", "*").replace(RANDOM_KEY, "*")
    assert (
        redact_secrets(make_documents_df(spark, [(1, text)]), "*").first().text
        == expected
    )


def test_redaction_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    duplicate_row = (1, f'{RANDOM_KEY} é token = "{"9f3a" * 8}" end')
    docs_df = make_documents_df(
        spark, [duplicate_row, duplicate_row, (2, None), (3, ""), (None, "plain")]
    )
    expected = [
        *[(1, '[SECRET] é [SECRET]" end')] * 2,
        (2, None),
        (3, ""),
        (None, "plain"),
    ]
    assert collect_sorted_tuples(redact_secrets(docs_df)) == collect_sorted_tuples(
        make_documents_df(spark, expected)
    )
    assert collect_sorted_tuples(scan_secrets(docs_df))[2:] == [
        (2, []),
        (3, []),
        (None, []),
    ]
    assert scan_secrets(make_documents_df(spark, [])).count() == 0


def test_query_plans_have_no_python_udf_or_shuffle(spark, capsys):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "STRING(id) AS text")
    scan_secrets(docs_df).explain()
    redact_secrets(docs_df).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
