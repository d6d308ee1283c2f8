"""Detect rating campaigns: throwaway accounts that coordinate to inflate or deflate ratings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, struct, when

from reeltally.functions.times import to_epoch_day
from reeltally.operators.activity import join_day_range
from reeltally.operators.catalogue import parse_catalogue
from reeltally.operators.charts import with_weighted_score
from reeltally.operators.components import connected_components, link_by_shared_key
from reeltally.operators.running import with_row_number
from reeltally.sources.workspace import materialize

_SURGE_DAYS = 3
_SURGE_KEY = ["movie_id", "day", "direction"]


@dataclass(frozen=True)
class CampaignRules:
    """Thresholds for campaign detection.

    A rating is *extreme* if it is at most ``low`` or at least ``high`` stars. A movie has a *surge*
    on a day if, in the three-day window centred on it, extreme ratings in one direction number at
    least ``min_accounts``, reach ``factor`` times their rate in the ``context_days`` on either
    side, and make up at least ``one_sidedness`` of the excess rating volume. A premiere draws
    mixed ratings, so it does not qualify.

    An account is *suspect* if at least a ``devotion`` fraction of its ratings are extreme ratings
    within surges, which excludes regular users who happened to agree. Suspects who share a surge
    are linked, and a connected component of at least ``min_accounts`` is a campaign.
    """

    low: float = 1.0
    high: float = 4.5
    min_accounts: int = 8
    factor: float = 5.0
    context_days: int = 30
    one_sidedness: float = 0.75
    devotion: float = 0.5


def _detect_surges(ratings: DataFrame, rules: CampaignRules) -> DataFrame:
    """Return the (movie_id, day, direction) of every surge."""
    daily = materialize(
        ratings.groupBy("movie_id", "day").agg(
            expr("count(*) AS total"),
            expr("count_if(direction = 1) AS up"),
            expr("count_if(direction = -1) AS down"),
        )
    )
    candidate_days = materialize(
        daily.filter(greatest("up", "down") * _SURGE_DAYS >= rules.min_accounts)
    )
    max_offset = rules.context_days + 1
    in_surge_window = F.abs("distance") <= 1

    def observed(count_col: str) -> Column:
        return F.sum(when(in_surge_window, col(count_col)))

    def expected(count_col: str) -> Column:
        context_total = F.sum(when(in_surge_window, 0).otherwise(col(count_col)))
        return context_total * _SURGE_DAYS / (2 * rules.context_days)

    def excess(count_col: str) -> Column:
        return observed(count_col) - expected(count_col)

    is_surge = (
        (observed("pushes") >= rules.min_accounts)
        & (observed("pushes") >= expected("pushes") * rules.factor)
        & (excess("pushes") >= excess("total") * rules.one_sidedness)
    )
    return (
        join_day_range(candidate_days, daily, -max_offset, max_offset)
        .selectExpr("*", "stack(2, 1, up, -1, down) AS (direction, pushes)")
        .groupBy(*_SURGE_KEY)
        .agg(is_surge.alias("is_surge"))
        .filter("is_surge")
        .drop("is_surge")
    )


def detect_campaign_accounts(
    valid: DataFrame, rules: CampaignRules = CampaignRules()
) -> DataFrame:
    """Return (user_id, campaign_id) for every account in a campaign.

    ``campaign_id`` is the campaign's lowest user id. ``valid`` is scanned several times.
    """
    rating = col("rating")
    direction = when(rating >= rules.high, 1).when(rating <= rules.low, -1).otherwise(0)
    ratings = valid.withColumns(
        {"day": to_epoch_day("rated_ts"), "direction": direction}
    )
    surge_days = materialize(
        _detect_surges(ratings, rules)
        .withColumn("surge", struct(*_SURGE_KEY))
        .withColumn("day", expr("explode(sequence(day - 1, day + 1))"))
    )
    surge_ratings = materialize(ratings.join(surge_days, _SURGE_KEY, "left_semi"))
    suspects = (
        surge_ratings.selectExpr("user_id", "true AS pushed")
        .unionByName(valid.selectExpr("user_id", "false AS pushed"))
        .groupBy("user_id")
        .agg(expr("count_if(pushed) / count_if(NOT pushed) AS devotion"))
        .filter(col("devotion") >= rules.devotion)
    )
    suspect_surges = surge_ratings.join(materialize(suspects), "user_id").join(
        surge_days, _SURGE_KEY
    )
    components = connected_components(
        link_by_shared_key(suspect_surges, "user_id", "surge")
    )
    campaigns = (
        components.groupBy("component")
        .count()
        .filter(col("count") >= rules.min_accounts)
    )
    return components.join(materialize(campaigns), "component").selectExpr(
        "node AS user_id", "component AS campaign_id"
    )


def rank_excluding_accounts(
    movies: DataFrame, valid: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Rank every rated movie by weighted score, with and without ratings from ``accounts``.

    The ``clean_`` columns exclude those accounts; ``clean_place`` is null if only they rated the
    movie. ``campaign_id`` is the lowest id of any campaign that rated it, and null for most movies.
    """
    totals = materialize(
        valid.join(accounts, "user_id", "left")
        .groupBy("movie_id")
        .agg(
            expr("min(campaign_id) AS campaign_id"),
            expr("count(*) AS rating_count"),
            expr("sum(rating) AS rating_sum"),
            expr("count_if(campaign_id IS NULL) AS clean_count"),
            expr("sum(rating) FILTER (WHERE campaign_id IS NULL) AS clean_sum"),
        )
        .join(parse_catalogue(movies).drop("genres"), "movie_id")
    )
    raw_totals = totals.selectExpr(
        "movie_id", "false AS clean", "rating_count", "rating_sum"
    )
    clean_totals = totals.filter("clean_count > 0").selectExpr(
        "movie_id",
        "true AS clean",
        "clean_count AS rating_count",
        "clean_sum AS rating_sum",
    )
    scores = with_weighted_score(raw_totals).unionByName(
        with_weighted_score(clean_totals)
    )
    ranks = (
        with_row_number(scores, "place", ["clean"], [desc("score"), "movie_id"])
        .groupBy("movie_id")
        .agg(
            expr("max(place) FILTER (WHERE NOT clean) AS place"),
            expr("max(place) FILTER (WHERE clean) AS clean_place"),
        )
    )
    return totals.join(ranks, "movie_id").selectExpr(
        "movie_id",
        "title AS movie_name",
        "campaign_id",
        "rating_count",
        "rating_sum / rating_count AS rating_avg",
        "place",
        "clean_count",
        "try_divide(clean_sum, clean_count) AS clean_avg",
        "clean_place",
    )
