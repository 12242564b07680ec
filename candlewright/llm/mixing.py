"""Data mixing with source weights that vary over the course of training.

A source's *schedule* gives its weight at evenly spaced points from the start of training (0)
to its end (1), with linear interpolation between them. Its integral determines how many tokens
the source contributes, and its shape determines when: a document's *position* is the point at
which the source's cumulative token demand reaches the midpoint of that document.
"""

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    floor,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    raise_error,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from candlewright.functions.columns import ColumnOrName, to_column
from candlewright.llm.execution import materialize, get_shuffle_partitions
from candlewright.llm.expressions import indices, let, prefix_sums
from candlewright.operators import ordering
from candlewright.operators.joins import join_dimension

_HASH_BITS = 63


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    sources = ordering.with_global_row_number(
        documents.select("source").distinct(), asc_nulls_last("source")
    )
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = (col("row_no") - 1) % len(schedules)
    return sources.select("source", schedule_array[schedule_index].alias("schedule"))


def assign_positions(
    documents: DataFrame,
    size: ColumnOrName,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and the ``positions`` at which a row is sampled.

    ``schedules`` has one row (source, schedule) per source; a single weight is a constant
    schedule. A total of ``budget`` times the corpus size is allocated in proportion to the
    schedule integrals. Each source is capped at ``max_epochs`` times its own size, and the excess
    is redistributed. Each source is shuffled by a hash of ``doc_id`` and ``seed`` and repeated
    until the next document would exceed its target. Documents are never split, so the gap is
    filled by the remaining document closest to it in size. The error is at most half a document.

    Every row is returned and counts as a document, including duplicates and null ids. A null
    source is treated as a regular source. Rows with a null or non-positive size, and sources with
    no schedule or weight, get no positions. Existing columns with the output names are replaced.
    Empty input gives empty output. Ties and rows without an id are ordered by content, so the
    result is independent of partitioning.

    No task processes an entire source: each is split into slices, offset by their running totals.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative and max_epochs must be positive")
    slice_bits = (4 * get_shuffle_partitions(documents.sparkSession)).bit_length()
    fallback_key = when(col("doc_id").isNull(), to_json(struct("*")))
    sort_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", fallback_key), 1)
    rows = documents.select(
        struct("*").alias("row"),
        _source_join_key(),
        greatest(to_column(size).cast("long"), lit(0)).alias("size"),
        sort_hash.alias("draw"),
        shiftright(sort_hash, _HASH_BITS - slice_bits).alias("slice"),
    )
    sizes = materialize(rows.drop("row"))
    slices = materialize(
        sizes.groupBy("origin", "slice").agg(F.sum("size").alias("size"))
    )
    slice_offsets = slices.select(
        "origin", "slice", _preceding_size_sum(["origin"], ["slice"]).alias("start")
    )
    plan = slice_offsets.join(
        _compute_source_targets(slices, schedules, budget, max_epochs), "origin"
    )
    plan = plan.join(
        materialize(_find_last_epoch_fillers(_with_offset(sizes, plan))),
        "origin",
        "left",
    )

    positions = transform(
        _sample_midpoints(), lambda midpoint: _invert_schedule(midpoint / col("target"))
    )
    row = col("row")
    for name in ("size", "source_size", "target"):
        row = row.withField(name, col(name))
    return (
        _with_offset(rows, plan, xxhash64(to_json("row")))
        .select(row.withField("positions", positions).alias("row"))
        .select("row.*")
    )


def explode_in_training_order(positioned_df: DataFrame) -> DataFrame:
    """Return one row per sample, with its ``epoch`` and ``position``, range-sorted by position."""
    other_columns = struct(
        *(
            positioned_df[f"`{name}`"]
            for name in positioned_df.drop("positions").columns
        )
    )
    samples = positioned_df.select(other_columns.alias("row"), posexplode("positions"))
    row = col("row").withField("epoch", col("pos")).withField("position", col("col"))
    return (
        samples.select(row.alias("row"))
        .select("row.*")
        .orderBy("position", "source", "doc_id")
    )


def with_sample_index(samples: DataFrame) -> DataFrame:
    """Add a 0-based ``reading_no`` to :func:`explode_in_training_order` rows read from Parquet.

    The order is recovered from file names and row indices, since Spark reads files in any order.
    The index is null for rows that do not come from files.
    """
    try:
        metadata = samples.metadataColumn("_metadata")
        rows = samples.select(struct("*"), metadata["file_path"], metadata["row_index"])
    except AnalysisException:
        return samples.withColumn("reading_no", lit(None).cast("long"))
    rows = rows.toDF("row", "file", "index")
    # Part numbers can exceed their zero padding, so sort by name length first.
    order_by = ["name_length", "file"]
    files = rows.groupBy(length("file").alias("name_length"), "file")
    row_counts = ordering.sort_with_slice_id(
        files.agg((F.max("index") + 1).alias("rows")), *order_by
    )
    file_offsets = ordering.with_preceding_sum(
        row_counts, [], order_by, "rows", "start"
    ).select("file", "start")
    row = col("row").withField("reading_no", col("start") + col("index"))
    return (
        join_dimension(rows, materialize(file_offsets), ["file"])
        .select(row.alias("row"))
        .select("row.*")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct("source").alias("origin")


def _preceding_size_sum(
    partition_by: list[str], order_by: list[ColumnOrName]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _with_offset(df: DataFrame, plan: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Join each slice's plan and add ``offset``, the total size of earlier rows in the source."""
    offset_in_slice = _preceding_size_sum(
        ["origin", "slice"], ["draw", "size", *tie_breakers]
    )
    joined_df = df.withColumn("inside", offset_in_slice).join(plan, ["origin", "slice"])
    return joined_df.withColumn("offset", col("start") + col("inside"))


def _full_epochs() -> Column:
    return floor(try_divide("target", "source_size"))


def _last_epoch_size() -> Column:
    return col("target") - _full_epochs() * col("source_size")


def _fits_last_epoch() -> Column:
    return col("offset") + col("size") <= _last_epoch_size()


def _find_last_epoch_fillers(df: DataFrame) -> DataFrame:
    """Find the start of each source's last-epoch gap and the offset of the best-fitting row.

    Ties go to the earliest row. A source is omitted if no row brings it closer to its target.
    """
    candidates = df.filter(~_fits_last_epoch() & (col("size") > 0))
    by_size = candidates.groupBy("origin", "size", _last_epoch_size().alias("end")).agg(
        F.min("offset").alias("closer")
    )
    gap = col("end") - col("gap_start")
    error = F.abs(gap - col("size"))
    return (
        by_size.withColumn(
            "gap_start", F.min("closer").over(Window.partitionBy("origin"))
        )
        .filter(error < gap)
        .groupBy("origin", "gap_start")
        .agg(F.min(struct(error, "closer"))["closer"].alias("closer"))
    )


def _sample_midpoints() -> Column:
    """Return the source's cumulative size at the midpoint of each sample of a row."""
    offset = col("offset")
    size = col("size")
    epochs = _full_epochs()

    def midpoint(epoch: Column, start: Column) -> Column:
        return when(size > 0, epoch * col("source_size") + start + size / 2)

    last_epoch_offset = when(_fits_last_epoch(), offset).when(
        offset == col("closer"), col("gap_start")
    )
    full_epoch_midpoints = transform(
        indices(epochs), lambda epoch: midpoint(epoch, offset)
    )
    return array_compact(
        array_append(full_epoch_midpoints, midpoint(epochs, last_epoch_offset))
    )


def _compute_source_targets(
    slices: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, integrated schedule and target."""
    sizes = slices.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(sizes.join(_integrate_schedules(schedules), "origin", "left"))
    weight = coalesce(array_max("areas"), lit(0.0))
    cap = max_epochs * col("source_size")
    # Water-filling: raise the tokens per unit of weight until no further source hits its cap.
    rate = 0.0
    while True:
        is_capped = rate * weight >= cap
        remaining_budget = F.sum(
            budget * col("source_size") - when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.withColumn("target", least(rate * weight, cap))
        rate = next_rate


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``areas``, the cumulative area under the schedule at the end of each segment."""
    weights = col("schedule").cast("array<double>")
    is_valid = forall(weights, lambda weight: (weight >= 0) & (weight < math.inf))
    knots = (
        when(
            ~is_valid.eqNullSafe(True),
            raise_error(lit("weights must be finite and >= 0")),
        )
        .when(F.size(weights) == 1, concat(weights, weights))
        .otherwise(weights)
    )
    schedule = col("schedule")
    num_segments = F.size("schedule") - 1
    areas = transform(
        indices(num_segments),
        lambda i: (schedule[i] + schedule[i + 1]) / 2 / num_segments,
    )
    deduplicated = schedules.groupBy(_source_join_key()).agg(
        F.max(knots).alias("schedule")
    )
    return deduplicated.withColumn("areas", prefix_sums(areas))


def _invert_schedule(fraction: Column) -> Column:
    """Return the position where a source reaches ``fraction`` of its target (0 < fraction < 1)."""
    schedule = col("schedule")
    areas = col("areas")
    num_segments = F.size(areas)
    target_area = fraction * array_max(areas)

    def solve_in_segment(segment: Column) -> Column:
        remainder = (
            target_area - coalesce(get(areas, segment - 1), lit(0.0))
        ) * num_segments
        weight = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        # Solve weight*x + slope*x^2/2 = remainder, in a form that is also valid for zero slope.
        sqrt_discriminant = sqrt(
            greatest(weight * weight + 2 * slope * remainder, lit(0.0))
        )
        return (segment + 2 * remainder / (weight + sqrt_discriminant)) / num_segments

    return let(
        F.size(F.filter(areas, lambda area: area < target_area)), solve_in_segment
    )
