"""All keys and passwords in this module are fake test data."""

import math
import random
import re
from collections import Counter

import pytest
from corpus_rows import index_by_id, uses_python_udf, table, make_texts_df
from pyspark.sql.functions import col

from candlewright.llm import secret_scan
from candlewright.llm.secret_scan import CHARACTER_CLASSES, find_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
RANDOM_KEY = "q7Xv2LmZ9pRt4KwB8nYc3HdJ6sFg1TzA"


def find_pattern_spans(text):
    spans = [
        (match.start(), order, (kind, match.start(), match.end()))
        for order, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def collect_secret_spans(spark, texts, **options):
    spans_by_id = index_by_id(
        find_secrets(make_texts_df(spark, texts), **options), "secrets"
    )
    return [
        [tuple(span[:3]) for span in spans_by_id[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_known_patterns_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "QZ7" * 3,
    ]
    parts += ["0a1b2c3d4e5f", "😀", "é\n", "x.y"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    texts += ["token=token = abcdefgh", "😀 secret=hunter22 " * 20_000]
    actual = [
        [s for s in spans if "entropy" not in s[0]]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == [find_pattern_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize("chars", CHARACTER_CLASSES, ids=lambda chars: chars.kind)
def test_incremental_window_entropy_matches_brute_force(spark, chars):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    sizes = [
        chars.window - 1,
        chars.window,
        3_000,
        *(rng.randint(20, 80) for _ in range(40)),
    ]
    texts = [
        "".join(rng.choices(chars.alphabet[-rng.randint(1, 66) :], k=size))
        for size in sizes
    ]
    entropy_df = make_texts_df(spark, texts).withColumn(
        "bits", secret_scan.max_window_entropy(col("text"), chars)
    )
    for doc_id, bits in index_by_id(entropy_df, "bits").items():
        starts = range(len(texts[doc_id]) - chars.window + 1)
        max_entropy = max(
            (entropy(texts[doc_id][i : i + chars.window]) for i in starts), default=None
        )
        assert bits == pytest.approx(max_entropy, abs=1e-5)


def test_detects_high_entropy_keys_despite_padding(spark):
    texts = [f"é {RANDOM_KEY}.", "x" * 200 + RANDOM_KEY, "9F3A07C1D85BE2461A7C"]
    assert collect_secret_spans(spark, texts) == [
        [("entropy_base64", 2, 34)],
        [("entropy_base64", 0, 232)],
        [("entropy_hex", 0, 20), ("entropy_upper", 0, 20)],
    ]


def test_scores_entire_key_when_shorter_than_window(spark):
    sizes = range(16, 25)
    keys = [f"é {RANDOM_KEY[:size]}==" for size in sizes]
    # Four repeats in 16 characters give 3.5 bits, just meeting the threshold; five give 3.375.
    borderline_key = RANDOM_KEY[:12] + RANDOM_KEY[:4]
    non_secrets = [
        RANDOM_KEY[:11] + RANDOM_KEY[:5],
        RANDOM_KEY[:15],
        "createDocumentFragment",
    ]
    assert collect_secret_spans(spark, [*keys, borderline_key, *non_secrets]) == [
        *([("entropy_base64", 2, 2 + size)] for size in sizes),
        [("entropy_base64", 0, 16)],
        *([] for _ in non_secrets),
    ]


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    allowed_texts = [
        "thequickbrownfoxjumpsoverlazydogs",
        "JumpsOverTheLazyQuickBrownFox",
        "docs/quick-brown-fox/jumps2021/lazy_vow",
        f"sha256-{RANDOM_KEY}",
        "3141592653589793208467",
        f"token={RANDOM_KEY}EXAMPLE",
    ]
    assert all(
        any("entropy" in s[0] for s in spans)
        for spans in collect_secret_spans(spark, allowed_texts, allow_list=())
    )
    assert collect_secret_spans(spark, [*allowed_texts, "ab-" * 50_000]) == [[]] * 5 + [
        [("assign", 0, 45)],
        [],
    ]


def test_handles_edge_case_rows(spark):
    rows = [(None, None, 1), (1, "", 1), *[(2, "token=abcdef", 1)] * 2]
    scanned_df = find_secrets(
        table(spark, "doc_id long, text string, secrets int", rows)
    )
    actual = [
        row[0]
        for row in scanned_df.select(secret_scan.format_spans("secrets")).collect()
    ]
    assert actual == ["", "", "assign:0:12", "assign:0:12"]
    assert not uses_python_udf(scanned_df)
    assert collect_secret_spans(spark, []) == []
