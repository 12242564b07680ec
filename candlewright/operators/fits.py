"""Per-symbol models of prices and intraday activity, fitted to the trade tape."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    count_if,
    lag,
    lit,
    log,
    log1p,
    max_by,
    stddev_samp,
    transform,
    var_samp,
)

from candlewright import market
from candlewright.functions import clock
from candlewright.operators import bars
from candlewright.operators.joins import join_dimension
from candlewright.session import run_concurrently
from candlewright.sources.workspace import checkpoint_dataframe

MIN_RETURNS = 5
MIN_TRADES = 30
PROFILE_BIN_WIDTH = 30 * clock.MINUTE
NUM_CLUSTERS = 4
NUM_KMEANS_RUNS = 4
NEWTON_STEPS = 40

# At or above this shape value the closed form is within 1e-7 of the optimum; Newton steps only add noise.
_CLOSED_FORM_THRESHOLD = 1000


def fit_geometric_random_walk(trades: DataFrame) -> DataFrame:
    """Fit the daily drift and volatility of a geometric random walk to each symbol's closes."""
    closes = (
        bars.filter_priced_trades(trades)
        .groupBy("symbol", "trade_date")
        .agg(bars.last_trade()["rate"].alias("close"))
    )
    previous_close = lag("close").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return (
        closes.withColumn("log_return", log(col("close") / previous_close))
        .groupBy("symbol")
        .agg(
            F.count("log_return").alias("return_count"),
            stddev_samp("log_return").alias("volatility"),
            (avg("log_return") + var_samp("log_return") / 2).alias("drift"),
            max_by("close", "trade_date").alias("last_close"),
        )
        .filter(col("return_count") >= MIN_RETURNS)
    )


def fit_intraday_beta(trades: DataFrame) -> DataFrame:
    """Fit a beta distribution to each symbol's intraday trade times by maximum likelihood.

    The sufficient statistics are the means of log(x) and log(1 - x). Spark aggregates those, and
    the likelihood is then maximized from one row per symbol.
    """
    session_ms = market.session_length() // clock.MILLISECOND
    elapsed_ms = clock.count_whole_units(
        clock.MILLISECOND, clock.time_since_open("trade_time")
    )
    normalized_times = trades.select(
        "symbol", (elapsed_ms / session_ms).alias("x")
    ).filter("symbol is not null and x > 0 and x < 1")
    hashed_bit = call_function("shiftleft", lit(1).cast("bigint"), F.hash("x"))
    symbol_stats = checkpoint_dataframe(
        normalized_times.groupBy("symbol")
        .agg(
            F.count("*").alias("trade_count"),
            avg(log("x")).alias("log_x"),
            avg(log1p(-col("x"))).alias("log_rest"),
            bit_count(bit_or(hashed_bit)).alias("distinct_at_least"),
        )
        .filter(col("trade_count") >= MIN_TRADES)
    )
    # Each time hashes to one of 64 bits, so the bit count is a lower bound on distinct times. Only
    # symbols whose bound is below the minimum need the shuffle for an exact distinct count.
    symbols_to_check = symbol_stats.filter(
        col("distinct_at_least") < MIN_TRADES
    ).select("symbol")
    excluded_symbols = (
        join_dimension(normalized_times, symbols_to_check, ["symbol"], "left_semi")
        .groupBy("symbol")
        .agg(count_distinct("x").alias("distinct_times"))
        .filter(col("distinct_times") < MIN_TRADES)
    )
    fit_udf = arrow_udf(_fit_beta, "struct<alpha: double, beta: double>")
    return (
        symbol_stats.join(excluded_symbols, "symbol", "left_anti")
        .withColumn("fit", fit_udf("log_x", "log_rest"))
        .select("symbol", "trade_count", "fit.*")
    )


def _digamma_and_trigamma(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximate digamma and trigamma using ten recurrence steps and an asymptotic series."""
    recurrence_terms = 1 / (x + np.arange(10)[:, None])
    z = 1 / (x + 10)
    digamma = -np.log(z) - z / 2 - z**2 / 12 + z**4 / 120 - z**6 / 252 + z**8 / 240
    trigamma = z + z**2 / 2 + z**3 / 6 - z**5 / 30 + z**7 / 42
    return digamma - recurrence_terms.sum(axis=0), trigamma + (
        recurrence_terms**2
    ).sum(axis=0)


def _fit_beta(log_x: pa.Array, log_rest: pa.Array) -> pa.Array:
    """Solve the likelihood equations by Newton's method, vectorized across symbols."""
    targets = np.array([log_x.to_numpy(), log_rest.to_numpy()])
    geometric_means = np.exp(targets)
    shape = 0.5 + geometric_means / (
        2 * np.maximum(1 - geometric_means.sum(axis=0), np.finfo(float).eps)
    )
    needs_refinement = shape.min(axis=0) < _CLOSED_FORM_THRESHOLD
    (a, b), (target_a, target_b) = (
        shape[:, needs_refinement],
        targets[:, needs_refinement],
    )
    for _ in range(NEWTON_STEPS):
        (psi_a, psi1_a), (psi_b, psi1_b), (psi_ab, psi1_ab) = map(
            _digamma_and_trigamma, (a, b, a + b)
        )
        residual_a = psi_a - psi_ab - target_a
        residual_b = psi_b - psi_ab - target_b
        determinant = psi1_a * psi1_b - psi1_ab * (psi1_a + psi1_b)
        # Clamp each parameter to at least half its previous value so that both stay positive.
        a = np.maximum(
            a - ((psi1_b - psi1_ab) * residual_a + psi1_ab * residual_b) / determinant,
            a / 2,
        )
        b = np.maximum(
            b - ((psi1_a - psi1_ab) * residual_b + psi1_ab * residual_a) / determinant,
            b / 2,
        )
    shape[:, needs_refinement] = a, b
    return pa.StructArray.from_arrays(list(shape), ["alpha", "beta"])


def cluster_intraday_profiles(
    trades: DataFrame, max_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster symbols by the distribution of their trades over the session's half-hour bins.

    K-means can converge to a poor local optimum, so the lowest-cost model of several runs is used.
    """
    bins = range(market.session_length() // PROFILE_BIN_WIDTH)
    counts = (
        trades.filter(col("symbol").isNotNull() & clock.in_market_hours("trade_time"))
        .select(
            "symbol",
            clock.count_whole_units(
                PROFILE_BIN_WIDTH, clock.time_since_open("trade_time")
            ).alias("bin"),
        )
        .filter(col("bin") < len(bins))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("trade_count"),
            array(*(count_if(col("bin") == n) for n in bins)).alias("half_hour_trades"),
        )
        .filter(col("trade_count") >= MIN_TRADES)
    )
    bin_fractions = transform(
        "half_hour_trades", lambda count: count / col("trade_count")
    )
    # Sort so that seeded initialization picks the same symbols on every run.
    profiles = checkpoint_dataframe(
        counts.sortWithinPartitions("symbol").withColumn(
            "features", array_to_vector(bin_fractions)
        )
    )
    num_clusters = profiles.select(bin_fractions).distinct().limit(max_clusters).count()
    if num_clusters < 2:
        return counts.withColumn("cluster_no", lit(0))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_no"
        ).fit(profiles)

    fit_jobs = [partial(fit_kmeans, seed) for seed in range(NUM_KMEANS_RUNS)]
    models = run_concurrently(trades.sparkSession, fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).drop("features")
