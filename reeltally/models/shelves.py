"""Score users against the catalogue within tasks, so that only their top movies are shuffled.

A genre group (``shelf``) holds the movies with the same set of genres, ordered by popularity. They
share one affinity weight per user, so every user ranks a group in the same order and needs only
its top candidates (``front``). Users are hash-partitioned into blocks and genre groups into
stripes, and a task scores one block against one stripe at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, pmod, xxhash64

from reeltally.session import ROWS_PER_TASK, compute_task_count
from reeltally.sources.workspace import materialize

SHELVES_PER_STRIPE = 8_192

_CELLS_PER_CHUNK = 1 << 18
# Round scores before comparing them, so that floating-point summation order cannot break ties.
SCORE_DIGITS = 6

_SCORES_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "movie_id": pa.int64(), "score": pa.float64()}
)


class _Stripe:
    """A partition of genre groups, with their genres and candidate movies stored as flat arrays."""

    def __init__(self, groups: pa.Table):
        labels, candidates = (
            groups[name].combine_chunks() for name in ("labels", "front")
        )
        genre_names, baseline_rates = labels.flatten().flatten()
        self.genres = genre_names.unique()
        self.label = pc.index_in(genre_names, self.genres).to_numpy()
        self.usual = np.zeros(len(self.genres))
        self.usual[self.label] = baseline_rates.to_numpy()
        self.widths = labels.value_lengths().to_numpy()
        _, self.movie_id, self.raters = (
            field.to_numpy() for field in candidates.flatten().flatten()
        )
        self.sizes = candidates.value_lengths().to_numpy()
        self.starts = self.sizes.cumsum() - self.sizes
        self.shelf = np.repeat(np.arange(len(groups)), self.sizes)
        self.goes_on = groups["goes_on"].to_numpy()

    def mean_lifts(
        self, genre_counts: np.ndarray, movie_counts: np.ndarray
    ) -> np.ndarray:
        """Compute a (group, user) matrix of mean lifts from a (genre, user) matrix of counts."""
        lifts = (genre_counts + 1) / (np.outer(self.usual, movie_counts) + 1)
        label_starts = self.widths.cumsum() - self.widths
        total = lifts[self.label[label_starts]]
        for offset in range(1, self.widths.max()):
            has_label = self.widths > offset
            total[has_label] += lifts[self.label[label_starts[has_label] + offset]]
        return total / self.widths[:, None]

    def best(
        self,
        ids: np.ndarray,
        weights: np.ndarray,
        seen: np.ndarray,
        seen_by: np.ndarray,
        length: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the :func:`score_top_candidates` rows for the users in ``ids``.

        ``seen`` and ``seen_by`` hold the candidate and user indices of already rated pairs.
        """
        top_scores = weights * self.raters[self.starts, None]
        # The best unseen top-ranked movies of the groups already fill a list, so prune lower scores.
        unseen_scores = np.vstack([top_scores, np.full((length, len(ids)), -np.inf)])
        is_top = seen == self.starts[self.shelf[seen]]
        unseen_scores[self.shelf[seen[is_top]], seen_by[is_top]] = -np.inf
        cutoff = (
            np.partition(unseen_scores, -length, axis=0)[-length]
            - 2 * 10.0**-SCORE_DIGITS
        )
        group, user = np.nonzero(top_scores >= cutoff)

        seen_counts = np.bincount(
            self.shelf[seen] * len(ids) + seen_by, minlength=weights.size
        )
        depth = seen_counts[group * len(ids) + user] + length
        exhausted = (depth > self.sizes[group]) & self.goes_on[group]
        top_movies = self.movie_id[self.starts[group[exhausted]]]
        yield pa.record_batch(
            [ids[user[exhausted]], top_movies, [None] * len(top_movies)],
            schema=_SCORES_SCHEMA,
        )

        depth = np.minimum(depth, self.sizes[group])
        offsets = np.repeat(self.starts[group] + depth - depth.cumsum(), depth)
        candidate = np.arange(len(offsets)) + offsets
        user = np.repeat(user, depth)
        score = self.raters[candidate] * weights[self.shelf[candidate], user]
        eligible = (score >= cutoff[user]) & ~np.isin(
            candidate * len(ids) + user, seen * len(ids) + seen_by
        )
        user = user[eligible]
        movie = self.movie_id[candidate[eligible]]
        score = score[eligible]
        order = np.lexsort((movie, -score.round(SCORE_DIGITS), user))
        order = order[
            np.arange(len(order)) - user[order].searchsorted(user[order]) < length
        ]
        yield pa.record_batch(
            [ids[user[order]], movie[order], score[order]], schema=_SCORES_SCHEMA
        )


def _score_tile(
    user_data: pa.Table, groups: pa.Table, length: int, taste_weight: float
) -> Iterator[pa.RecordBatch]:
    if not len(groups):
        return
    stripe = _Stripe(groups)
    user_data = user_data.sort_by("user_id")
    users = user_data.select(["user_id", "movie_count"]).drop_null()
    ids, movie_counts = (column.to_numpy() for column in users)
    user_index = pc.index_in(user_data["user_id"], pa.array(ids))

    def stack_non_null(**columns: pa.ChunkedArray) -> np.ndarray:
        rows = pa.table({"user": user_index, **columns}).drop_null()
        return np.array([column.to_numpy() for column in rows], np.int64)

    counts = stack_non_null(
        genre=pc.index_in(user_data["genre"], stripe.genres),
        count=user_data["genre_count"],
    )
    seen = stack_non_null(
        entry=pc.index_in(user_data["movie_id"], pa.array(stripe.movie_id))
    )
    chunk_size = _CELLS_PER_CHUNK // max(len(groups), len(stripe.genres)) + 1
    for start in range(0, len(ids), chunk_size):
        bounds = start, start + chunk_size
        chunk = slice(*bounds)
        user, genre, count = counts[:, slice(*counts[0].searchsorted(bounds))]
        genre_counts = np.zeros((len(stripe.genres), len(ids[chunk])))
        genre_counts[genre, user - start] = count
        weights = stripe.mean_lifts(genre_counts, movie_counts[chunk]) ** taste_weight
        user, candidate = seen[:, slice(*seen[0].searchsorted(bounds))]
        yield from stripe.best(ids[chunk], weights, candidate, user - start, length)


def score_top_candidates(
    user_counts: DataFrame,
    groups: DataFrame,
    seen: DataFrame,
    length: int,
    taste_weight: float,
) -> DataFrame:
    """Return each user's top ``length`` unseen candidates per stripe as (user_id, movie_id, score).

    ``user_counts`` has one ``movie_count`` row per user and one ``genre_count`` row per user and
    ``genre``. ``groups`` has ``labels`` as (genre, usual), the candidates in ``front`` as (rank,
    movie_id, raters), and ``goes_on``, which is true if the group has more movies. A row with a
    null score holds the top movie of a group that must be scanned past its candidates for that user.
    """
    num_blocks = compute_task_count(seen.sparkSession, seen.count(), ROWS_PER_TASK)
    num_stripes = groups.count() // SHELVES_PER_STRIPE + 1

    def explode_range(count: int) -> Column:
        return expr(f"explode(sequence(0L, {count - 1}L))")

    def score_cogroup(user_table: pa.Table, group_table: pa.Table) -> pa.Table:
        batches = _score_tile(user_table, group_table, length, taste_weight)
        return pa.Table.from_batches(batches, _SCORES_SCHEMA).combine_chunks()

    groups = groups.withColumn("stripe", pmod(xxhash64("labels.genre"), num_stripes))
    candidates = groups.select("stripe", explode("front.movie_id").alias("movie_id"))
    user_data = (
        seen.join(materialize(candidates), "movie_id")
        .unionByName(
            user_counts.withColumn("stripe", explode_range(num_stripes)),
            allowMissingColumns=True,
        )
        .withColumn("block", pmod(xxhash64("user_id"), num_blocks))
    )
    users_by_tile, groups_by_tile = (
        df.repartition(num_blocks * num_stripes, "block", "stripe").groupBy(
            "block", "stripe"
        )
        for df in (user_data, groups.withColumn("block", explode_range(num_blocks)))
    )
    output_schema = "user_id bigint, movie_id bigint, score double"
    return users_by_tile.cogroup(groups_by_tile).applyInArrow(
        score_cogroup, output_schema
    )
