import math
import random
from collections import Counter

import pytest
from corpus_rows import index_by_id, table
from pyspark.sql.functions import lit, repeat

from candlewright.llm import mixing

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, words long"
SCHEDULE_SCHEMA = "source string, schedule array<double>"


def place(spark, rows, schedules, **options):
    documents = table(spark, DOCUMENT_SIZE_SCHEMA, rows)
    return mixing.assign_positions(
        documents, "words", table(spark, SCHEDULE_SCHEMA, schedules), **options
    )


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    documents = table(
        spark, "source string", [[s] for s in ("b", None, "é", "a", "B", "a")]
    )
    schedules_df = mixing.assign_schedules_round_robin(documents, [[3], [1], [2, 4]])
    assert index_by_id(schedules_df, "schedule") == {
        "B": [3],
        "a": [1],
        "b": [2, 4],
        "é": [3],
        None: [1],
    }


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    rng = random.Random(1)
    source_sizes = {"small": 1_000, "middle": 4_000, None: 10_000}
    rows = [
        (rng.getrandbits(60), source, size)
        for source, total in source_sizes.items()
        for size in [5, 15, 30] * (total // 50)
    ]
    schedules = [("small", [4.0, 2.0]), ("middle", [2.0]), (None, [0.0, 2.0, 0.0])]
    positions_df = place(spark, rows, schedules, budget=1.5)
    # A 3:2:1 split of 22,500 exceeds the cap for "small"; a 2:1 split of the remainder then
    # exceeds the cap for "middle".
    targets = {"small": 2_000, "middle": 8_000, None: 12_500}
    sampled_sizes = Counter()
    for row in positions_df.collect():
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            targets[row.source],
        )
        assert len(row.positions) in (1, 2)
        sampled_sizes[row.source] += row.size * len(row.positions)
    assert all(
        abs(sampled_sizes[source] - target) <= 15 for source, target in targets.items()
    )
    reversed_df = place(spark, rows[::-1], schedules, budget=1.5)
    assert index_by_id(reversed_df, "positions") == index_by_id(
        positions_df, "positions"
    )


@pytest.mark.parametrize("budget", [0.1, 1.1])
def test_selects_short_document_when_long_document_would_exceed_target(spark, budget):
    # The short document meets each source's target exactly, regardless of sampling order.
    rows = [
        (2 * n + i, f"s{n}", size) for n in range(12) for i, size in enumerate([10, 90])
    ]
    positions_df = place(
        spark, rows, [(f"s{n}", [1.0]) for n in range(12)], budget=budget
    )
    for row in positions_df.collect():
        assert len(row.positions) == int(budget) + (row.size == 10)
        assert row.size == 90 or row.positions[-1] == pytest.approx(1 - 5 / row.target)


def test_shuffles_rows_with_null_ids(spark):
    positions_df = place(
        spark, [(None, "a", size) for size in range(1, 40)], [("a", [1.0])]
    )
    sizes = [
        row.size for row in mixing.explode_in_training_order(positions_df).collect()
    ]
    assert sizes != sorted(sizes) == list(range(1, 40))


def test_positions_follow_inverse_schedule_cdf_and_define_training_order(spark):
    inverse_cdfs = {
        "rising": math.sqrt,
        "falling": lambda p: 1 - math.sqrt(1 - p),
        "flat": lambda p: p,
        "late": lambda p: (1 + math.sqrt(p)) / 2,
    }
    schedules = zip(inverse_cdfs, [[0.0, 2.0], [2.0, 0.0], [1.0], [0.0, 0.0, 4.0]])
    rows = [
        (doc_id, source, 10) for doc_id, source in enumerate(list(inverse_cdfs) * 50)
    ]
    positions_df = place(spark, rows, schedules, budget=2.0)
    ordered_rows = mixing.explode_in_training_order(positions_df).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    for source, inverse_cdf in inverse_cdfs.items():
        source_rows = [row for row in ordered_rows if row.source == source]
        expected = [inverse_cdf((i + 0.5) / 100) for i in range(100)]
        assert [row.position for row in source_rows] == pytest.approx(expected)
        assert [row.epoch for row in source_rows] == [0] * 50 + [1] * 50
        assert [row.doc_id for row in source_rows[:50]] == [
            row.doc_id for row in source_rows[50:]
        ]


def test_parquet_round_trip_preserves_training_order(spark, tmp_path):
    ordered_df = spark.range(500, numPartitions=7).withColumn(
        "text", repeat(lit("x"), "id")
    )
    ordered_df.write.parquet(path := f"{tmp_path}/mix")
    indexed_df = mixing.with_sample_index(spark.read.parquet(path).select("id", "text"))
    assert index_by_id(indexed_df, "reading_no") == {i: i for i in range(500)}
    assert mixing.with_sample_index(spark.range(1)).collect() == [(0, None)]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (None, "a", 4),
        (2, "a", None),
        (3, "zero", 0),
        (4, "new", 12),
    ]
    schema = f"{DOCUMENT_SIZE_SCHEMA}, target string, `row` int, `a.b` int"
    documents = table(spark, schema, [(*row, "x", 7, 8) for row in rows])
    schedules = table(
        spark, SCHEDULE_SCHEMA, [("a", [1.0]), ("a", [1.0]), ("zero", [5.0])]
    )
    positions_df = mixing.assign_positions(documents, "words", schedules)
    actual = Counter(
        (row.doc_id, row.target, len(row.positions)) for row in positions_df.collect()
    )
    assert actual == {
        (1, 24, 2): 2,
        (None, 24, 2): 1,
        (2, 24, 0): 1,
        (3, 0, 0): 1,
        (4, 0, 0): 1,
    }
    assert (
        mixing.explode_in_training_order(positions_df).select("row", "`a.b`").collect()
        == [(7, 8)] * 6
    )
    assert mixing.assign_positions(documents.limit(0), "words", schedules).count() == 0


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="weights must be"):
        place(spark, [(1, "a", 1)], [("a", [1.0, -1.0])])
