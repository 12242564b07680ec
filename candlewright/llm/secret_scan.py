"""Detect credentials in text using known patterns and sliding-window entropy.

Patterns catch weak secrets next to a keyword. Entropy catches random keys in any format.
The scan is one column expression: it runs in the JVM and needs no shuffle.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from candlewright.functions.columns import ColumnOrName
from candlewright.llm.expressions import let, null_to_empty, prefix_sums


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose matches are secrets if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet whose runs are secrets if any window has ``min_bits`` of entropy per character.

    If ``min_length`` is set, runs from that length up to the window size are scored as a whole.
    Their threshold is scaled in proportion to their maximum entropy, log2 of their length.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    min_length: int | None = None


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretPattern("hex", r"[0-9a-f]{24,}", min_length=24),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0, 16
    ),
)

# High-entropy false positives. A pattern may match anywhere in a candidate.
ALLOW_LIST = (
    r"^[0-9]+$",  # numbers
    r"^[A-Z+/_-]+$",  # uppercase words
    r"^(?:(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]*+(?:[+/_-]|$))++$",  # paths and slugs
    r"^(?:[A-Z]{0,4}+[a-z]{2,}+|[+/_-])++[0-9]*+$",  # camelCase identifiers
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|abcdefghij|0123456789",  # placeholders and alphabets
)

_MATCH_ARRAY_TYPE = "array<struct<start:int,value:string>>"


def find_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, the spans (kind, start, end, bits) found anywhere in ``text``.

    Offsets are 0-based, end-exclusive and in code points. Spans are ordered by start and then by
    kind, with patterns before character classes. Spans of different kinds may overlap. ``bits``
    is a run's maximum window entropy, or null for a pattern match. The allow list suppresses only
    entropy spans. A class skips a run shorter than its window if it fills another class's window.

    Null or empty text has no spans. Rows are scanned independently, so duplicates are preserved
    and empty input gives empty output. Other columns pass through; ``secrets`` is overwritten.
    """

    def scan(text: Column) -> Column:
        spans_by_kind = [_find_pattern_spans(text, pattern) for pattern in patterns]
        spans_by_kind += [
            _find_entropy_spans(text, char_class, char_classes, allow_list)
            for char_class in char_classes
        ]
        # The sort is stable, so spans with the same start stay ordered by kind.
        return array_sort(
            concat(*spans_by_kind), lambda left, right: left["start"] - right["start"]
        )

    return documents.withColumn("secrets", let(null_to_empty("text"), scan))


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a run's sliding windows.

    With counts c in a window of w characters, the entropy is log2(w) - sum(c * log2(c)) / w. Each
    step changes two counts, so only two terms are updated. Returns null if the run is too short.
    """

    def entropy_term(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def scan_windows(symbols: Column) -> Column:
        def update_state(acc: Column, step: Column) -> Column:
            counts = acc["counts"]
            incoming = step["enters"]
            outgoing = step["leaves"]
            increase = entropy_term(counts[incoming] + 1) - entropy_term(
                counts[incoming]
            )
            decrease = when(
                outgoing >= 0,
                entropy_term(counts[outgoing]) - entropy_term(counts[outgoing] - 1),
            ).otherwise(0)
            total = acc["total"] + when(
                incoming != outgoing, increase - decrease
            ).otherwise(0)
            return build_state(
                transform(
                    counts,
                    lambda c, s: c
                    + (s == incoming).cast("int")
                    - (s == outgoing).cast("int"),
                ),
                total,
                when(step["is_full"], least(acc["least"], total)),
            )

        steps = transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("enters"),
                coalesce(get(symbols, i - char_class.window), lit(-1)).alias("leaves"),
                (i + 1 >= char_class.window).alias("is_full"),
            ),
        )
        zero_counts = array_repeat(lit(0), len(char_class.alphabet))
        initial_state = build_state(zero_counts, lit(0.0), lit(None).cast("double"))
        min_total = aggregate(
            steps, initial_state, update_state, lambda acc: acc["least"]
        )
        return F.round(log2(lit(char_class.window)) - min_total / char_class.window, 6)

    characters = regexp_extract_all(run, lit("."), 0)
    return let(
        transform(characters, lambda c: position(c, lit(char_class.alphabet)) - 1),
        scan_windows,
    )


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        group = regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(group if rule.group else match["value"]) >= rule.min_length

    matches = F.filter(_matches(text, rule.pattern), is_long_enough)
    return transform(matches, lambda match: _build_span(rule.kind, match, lit(None)))


def _find_entropy_spans(
    text: Column,
    char_class: CharacterClass,
    char_classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> Column:
    def score_run(run: Column) -> Column:
        value = run["value"]
        bits = when(F.length(value) < char_class.window, _shannon_entropy(value))
        return _build_span(
            char_class.kind, run, bits.otherwise(max_window_entropy(value, char_class))
        )

    def is_high_entropy(span: Column) -> Column:
        length = least(span["end"] - span["start"], lit(char_class.window))
        return span["bits"] >= char_class.min_bits * (
            log2(length) / log2(lit(char_class.window))
        )

    runs = _matches(
        text,
        f"[{re.escape(char_class.alphabet)}]{{{char_class.min_length or char_class.window},}}",
    )
    other_class_patterns = [
        f"^[{re.escape(other.alphabet)}]{{{other.window},{char_class.window - 1}}}$"
        for other in char_classes
        if other.window < char_class.window
    ]
    if exclude_pattern := "|".join(
        f"(?:{pattern})" for pattern in [*allow_list, *other_class_patterns]
    ):
        runs = F.filter(runs, lambda run: ~run["value"].rlike(exclude_pattern))
    return F.filter(transform(runs, score_run), is_high_entropy)


def _shannon_entropy(run: Column) -> Column:
    """Compute a short run's Shannon entropy as the per-character mean of log2(length / count)."""

    def add_surprisal(acc: Column, character: Column) -> Column:
        count = F.length(run) - F.length(replace(run, character))
        return acc + log2(F.length(run) / count)

    characters = regexp_extract_all(run, lit("."), 0)
    return F.round(aggregate(characters, lit(0.0), add_surprisal) / F.length(run), 6)


def _build_span(kind: str, match: Column, bits: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        match["start"].alias("start"),
        (match["start"] + F.length(match["value"])).alias("end"),
        bits.cast("double").alias("bits"),
    )


def _matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches as (start, value).

    Spark does not report match offsets, so they come from prefix sums of match and gap lengths.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_sums(
            zip_with(gaps, values, lambda g, v: F.length(g) + F.length(v))
        )
        matches = zip_with(
            ends,
            values,
            lambda end, v: struct((end - F.length(v)).alias("start"), v.alias("value")),
        )
        return when(size(values) > 0, matches).otherwise(
            array().cast(_MATCH_ARRAY_TYPE)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)
