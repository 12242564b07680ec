import random
from collections import Counter

import pytest
from comparing import get_physical_plan
from corpus_rows import index_by_id, table, make_texts_df

from candlewright.llm.line_dedup import remove_repeated_lines
from candlewright.session import using_settings


def brute_force_dedup(texts, width):
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(*(nonblank_indices[offset:] for offset in range(width))):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        remaining_lines = [line for i, line in enumerate(lines) if i not in removed]
        results[doc_id] = "\n".join(remaining_lines), len(removed)
    return results


def test_removes_later_occurrences_and_merges_overlapping_windows(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\n b\r\n\nc\nd\ny\na\nb",
        "a\nb\nc\nd",
        "p\nq\nr\n-\np\nq\nr\n",
    ]
    assert index_by_id(
        remove_repeated_lines(make_texts_df(spark, texts)), "text", "removed"
    ) == {
        0: ("a\nb\nc\nd", []),
        1: ("x\ny\na\nb", [(1, 5)]),
        2: ("", [(0, 3)]),
        3: ("p\nq\nr\n-\n", [(4, 6)]),
    }


@pytest.mark.parametrize("width", [1, 3])
def test_matches_brute_force(spark, width):
    rng = random.Random(width)
    lines = [*"abcdefghij", "ab", "é", " a", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(200)]
    texts += [
        "\n".join(str(rng.randrange(30)) for _ in range(50_000)),
        *["k\nl\nm"] * 100,
    ]
    cleaned_df = remove_repeated_lines(make_texts_df(spark, texts), width)
    assert index_by_id(cleaned_df, "text", "n_removed") == brute_force_dedup(
        texts, width
    )


def test_handles_long_text_with_many_removed_ranges(spark):
    unique_lines = [f"line {i}" for i in range(50_000)]
    text = "\n".join(f"a\nb\nc\n{line}" for line in unique_lines)
    cleaned_row = remove_repeated_lines(make_texts_df(spark, [text])).first()
    assert cleaned_row.text.split("\n") == [*"abc", *unique_lines]


def test_skew_join_splits_hot_key_across_tasks(spark):
    documents = spark.range(3_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) as doc_id",
        r"'a\nb\nc' as text",
        "sha(string(id)) as payload",
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with using_settings(spark, skew_join_settings):
        cleaned_df = remove_repeated_lines(documents)
        assert Counter(row.text for row in cleaned_df.collect()) == {
            "a\nb\nc": 1_500,
            "": 1_500,
        }
    assert "skew=true" in get_physical_plan(cleaned_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a\nb\nc"),
        (3, "a\nb\nc"),
        (None, "x\ny\nz"),
        (4, "x\ny\nz"),
    ]
    schema = "doc_id long, text string, removed string, document int"
    cleaned_df = remove_repeated_lines(
        table(spark, schema, [(*row, "old", 7) for row in rows])
    )
    assert cleaned_df.columns == ["doc_id", "text", "removed", "document", "n_removed"]
    assert Counter(
        map(tuple, cleaned_df.select("doc_id", "text").collect())
    ) == Counter([*rows[:5], (4, "")])
    assert remove_repeated_lines(make_texts_df(spark, [])).count() == 0


@pytest.mark.parametrize("name", ["removed", "n_removed", "row", "rest"])
def test_handles_column_name_collisions(spark, name):
    rows = [(1, "a\nb\nc", 7), (2, "a\nb\nc\nd", 7)]
    cleaned_df = remove_repeated_lines(
        table(spark, f"doc_id long, text string, {name} int", rows)
    )
    assert [row.asDict() for row in sorted(cleaned_df.collect())] == [
        {name: 7} | {"doc_id": 1, "text": "a\nb\nc", "removed": [], "n_removed": 0},
        {name: 7} | {"doc_id": 2, "text": "d", "removed": [(0, 2)], "n_removed": 3},
    ]
