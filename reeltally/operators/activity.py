"""Distribution of each movie's valid ratings by star value and over time."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from reeltally.functions.cells import HALF_STAR_RATINGS
from reeltally.functions.ranges import bucketize
from reeltally.functions.times import to_epoch_day, to_utc_year
from reeltally.operators.ratings import compute_rating_totals
from reeltally.session import limit_task_size, compute_task_count
from reeltally.sources.workspace import (
    materialize_and_clean_up,
    materialize,
    collect_metrics,
)

# A movie or user with more ratings than this is a hot key, and its history is split into periods.
RATINGS_PER_PERIOD = 250_000

_RATINGS_PER_TASK = 1_000_000
_ENTITY_TYPES = ("user", "movie")


def compute_yearly_totals(valid: DataFrame) -> DataFrame:
    """Compute rating totals per ``movie_id`` and UTC ``rated_year``."""
    return compute_rating_totals(
        valid, "movie_id", to_utc_year("rated_ts").alias("rated_year")
    )


def compute_rating_distribution(valid: DataFrame) -> DataFrame:
    """Compute each movie's rating histogram, exact median and population standard deviation.

    There are only ten possible ratings, so ten counts per movie are sufficient and individual
    ratings never need to be sorted or collected.
    """
    bins = [f"stars_{index}" for index in range(len(HALF_STAR_RATINGS))]
    rating_bins = list(zip(HALF_STAR_RATINGS, bins))
    bin_counts = valid.groupBy("movie_id").agg(
        expr("count(*) AS rating_count"),
        expr("avg(rating) AS mean"),
        *(
            expr(f"count_if(rating = {stars}D) AS {name}")
            for stars, name in rating_bins
        ),
    )

    def nth_lowest_sql(rank_sql: str) -> str:
        when_clauses = (
            f"WHEN {' + '.join(bins[: index + 1])} >= {rank_sql} THEN {stars}D"
            for index, stars in enumerate(HALF_STAR_RATINGS)
        )
        return f"CASE {' '.join(when_clauses)} END"

    middle_sum = f"{nth_lowest_sql('(rating_count + 1) div 2')} + {nth_lowest_sql('rating_count div 2 + 1')}"
    sum_of_squares = " + ".join(
        f"{name} * pow({stars}D - mean, 2)" for stars, name in rating_bins
    )
    return bin_counts.selectExpr(
        "movie_id",
        "rating_count",
        f"array({', '.join(bins)}) AS histogram",
        f"({middle_sum}) / 2 AS rating_median",
        f"sqrt(({sum_of_squares}) / rating_count) AS rating_stddev",
    )


def join_day_range(
    anchors: DataFrame, daily: DataFrame, start: int, end: int
) -> DataFrame:
    """Join each anchor (movie_id, day) to its ``daily`` rows at day offsets ``start`` to ``end``.

    Output rows hold the anchor ``day`` and their offset as ``distance``. The cost scales with the
    number of anchors, which is usually far cheaper than a window over every day of every movie.
    """
    distance = explode(sequence(lit(start), lit(end))).alias("distance")
    return (
        anchors.select("movie_id", "day", distance)
        .withColumn("day", expr("day + distance"))
        .join(daily, ["movie_id", "day"])
        .withColumn("day", expr("day - distance"))
    )


def detect_rating_bursts(
    valid: DataFrame, min_ratings: int = 10, factor: int = 10, prior_days: int = 30
) -> DataFrame:
    """Find UTC days when a movie's rating count reached ``factor`` times its prior daily mean."""
    daily = materialize(
        compute_rating_totals(valid, "movie_id", to_epoch_day("rated_ts").alias("day"))
    )
    candidate_days = daily.filter(col("rating_count") >= min_ratings)

    def count_and_mean(prefix: str, condition: str) -> list[Column]:
        count = f"sum(if({condition}, rating_count, 0))"
        mean = f"try_divide(sum(if({condition}, rating_sum, 0)), {count})"
        return [expr(f"{count} AS {prefix}_count"), expr(f"{mean} AS {prefix}_avg")]

    return (
        join_day_range(materialize(candidate_days), daily, -prior_days, 0)
        .groupBy("movie_id", date_from_unix_date("day").alias("rated_on"))
        .agg(
            *count_and_mean("day", "distance = 0"),
            *count_and_mean("prior", "distance < 0"),
        )
        .filter(col("day_count") * prior_days >= col("prior_count") * factor)
    )


def _explode_by_entity(ratings: DataFrame) -> DataFrame:
    """Emit each rating once per entity type (``side``), so one scan covers users and movies."""
    ids = array(*(f"{side}_id" for side in _ENTITY_TYPES))
    return ratings.select(posexplode(ids).alias("side", "id"), "rating", "rated_ts")


def _is_entity_type(side: str) -> Column:
    return col("side") == _ENTITY_TYPES.index(side)


def _filter_entity_type(df: DataFrame, side: str) -> DataFrame:
    return (
        df.filter(_is_entity_type(side))
        .drop("side")
        .withColumnRenamed("id", f"{side}_id")
    )


def _get_hot_key_histories(ratings: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Return the :func:`_explode_by_entity` rows for hot keys, filtering before the explode."""
    for side in _ENTITY_TYPES:
        key = f"{side}_id"
        ids = hot_keys.filter(_is_entity_type(side)).select("id")
        joined = ratings.join(broadcast(ids), col(key) == col("id"), "left")
        ratings = joined.drop(key).withColumnRenamed("id", key)
    hot_ratings = ratings.filter("user_id IS NOT NULL OR movie_id IS NOT NULL")
    return _explode_by_entity(hot_ratings).filter("id IS NOT NULL")


def _compute_period_boundaries(
    hot_ratings: DataFrame, hot_keys: DataFrame
) -> dict[str, list[int]]:
    """Return boundary timestamps for each entity type that has hot keys.

    Boundaries are about :data:`RATINGS_PER_PERIOD` ratings apart.
    """
    counts = {
        side: F.sum(when(_is_entity_type(side), col("count"))) for side in _ENTITY_TYPES
    }
    boundary_exprs = {}
    for side, count in collect_metrics(hot_keys, **counts).items():
        if count:
            num_periods = count // RATINGS_PER_PERIOD + 1
            quantiles = [index / num_periods for index in range(1, num_periods)]
            timestamps = when(_is_entity_type(side), col("rated_ts"))
            boundary_exprs[side] = percentile_approx(
                timestamps, quantiles, 10 * num_periods
            )
    return collect_metrics(hot_ratings, **boundary_exprs) if boundary_exprs else {}


def _period_index(bounds: list[int]) -> Column:
    return bucketize(
        col("rated_ts"), sorted({*bounds, *(bound + 1 for bound in bounds)})
    )


def _compute_prior_period_totals(
    hot_ratings: DataFrame, bounds: dict[str, list[int]]
) -> DataFrame:
    """Compute the rating count and sum of all earlier periods, for each hot key and period."""
    period = coalesce(
        *(
            when(_is_entity_type(side), _period_index(bounds.get(side, [])))
            for side in _ENTITY_TYPES
        )
    )
    window = Window.partitionBy("side", "id").orderBy("period")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return compute_rating_totals(
        hot_ratings.withColumn("period", period), "side", "id", "period"
    ).select(
        "side",
        "id",
        "period",
        F.sum("rating_count").over(preceding).alias("carried_count"),
        F.sum("rating_sum").over(preceding).alias("carried_sum"),
    )


def _with_prior_totals(
    rows: DataFrame,
    side: str,
    hot_keys: DataFrame,
    bounds: list[int],
    offsets: DataFrame,
    num_tasks: int,
) -> DataFrame:
    """Add to each rating the count and sum of its user's or movie's strictly earlier ratings.

    Rows are shuffled once. Hot keys are summed per period, then offset by the totals of earlier
    periods. Each boundary second is its own period, and its ratings do not count towards each
    other, so it can be salted to spread even a single-second spike across tasks.
    """
    key = f"{side}_id"
    count_col = f"{side}_prior_count"
    sum_col = f"{side}_prior_sum"
    period = _period_index(bounds)
    is_hot_key = isnotnull("count")
    salt = when(col("rated_ts").isin(bounds), xxhash64("user_id", "movie_id"))
    partition_cols = key, "period", "lane"
    window = Window.partitionBy(*partition_cols).orderBy("rated_ts")
    preceding = window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(broadcast(_filter_entity_type(hot_keys, side)), key, "left")
        .withColumns(
            {"period": when(is_hot_key, period), "lane": when(is_hot_key, salt)}
        )
        .repartition(num_tasks, *partition_cols)
        .withColumns(
            {
                count_col: F.count("rating").over(preceding),
                sum_col: F.sum("rating").over(preceding),
            }
        )
        .join(_filter_entity_type(offsets, side), [key, "period"], "left")
        .select(
            *rows.columns,
            (col(count_col) + zeroifnull("carried_count")).alias(count_col),
            (zeroifnull(sum_col) + zeroifnull("carried_sum")).alias(sum_col),
        )
    )


@materialize_and_clean_up
def with_prior_means(valid: DataFrame) -> DataFrame:
    """Add to each rating the count and mean of its movie's and user's strictly earlier ratings."""
    spark = valid.sparkSession
    observation = Observation()
    ratings = valid.select("user_id", "movie_id", "rating", "rated_ts")
    df = materialize(ratings.observe(observation, F.count("*").alias("size")))
    row_count = observation.get["size"]
    with limit_task_size(spark, row_count):
        counts = _explode_by_entity(df).groupBy("side", "id").count()
        hot_keys = materialize(counts.filter(col("count") > RATINGS_PER_PERIOD))
    hot_ratings = _get_hot_key_histories(df, hot_keys)
    bounds = _compute_period_boundaries(hot_ratings, hot_keys)
    # Without hot keys there are no period offsets, so skip the scan.
    offsets = materialize(
        _compute_prior_period_totals(
            hot_ratings if bounds else hot_ratings.limit(0), bounds
        )
    )
    num_tasks = compute_task_count(spark, row_count, _RATINGS_PER_TASK)
    for side in _ENTITY_TYPES:
        df = _with_prior_totals(
            df, side, hot_keys, bounds.get(side, []), offsets, num_tasks
        )
    return df.selectExpr(
        "user_id",
        "movie_id",
        "rating",
        "timestamp_seconds(rated_ts) AS rated_at",
        "movie_prior_count",
        "try_divide(movie_prior_sum, movie_prior_count) AS movie_prior_avg",
        "user_prior_count",
        "try_divide(user_prior_sum, user_prior_count) AS user_prior_avg",
    )
