"""Test the monthly archive with late-arriving events, retries and interruptions."""

import pytest

from reeltally.functions.times import SECONDS_PER_DAY
from reeltally.jobs.archive import RatingArchive
from reeltally.sources.schemas import RATING_FEED, RATINGS
from tests.awkward import BASE_TIMESTAMP
from tests.support import Stopped, collect_rows, temporarily_corrupt


def test_late_events_and_compaction_touch_only_affected_partition(
    spark, tmp_path, stop_before
):
    def make_february_events(*event_ids):
        events = [
            (event_id, BASE_TIMESTAMP, "1", "1", "4", str(40 * SECONDS_PER_DAY))
            for event_id in event_ids
        ]
        return spark.createDataFrame(events, RATING_FEED)

    archive = RatingArchive(spark, str(tmp_path / "archive"))
    timestamps = ["5", "5", "junk", str(35 * SECONDS_PER_DAY)]
    archive.load(
        spark.createDataFrame([("1", "1", "2", ts) for ts in timestamps], RATINGS)
    )
    with temporarily_corrupt(tmp_path.glob("archive/*/part=0*/*.parquet")):
        archive.add("a", make_february_events(1, 2))
        for step in (
            lambda: archive.add("b", make_february_events(2, 3, 3)),
            archive.merge_files,
        ):
            stop_before("archive")
            with pytest.raises(Stopped):
                step()
            step()
            step()
        february_df = archive.read_month(1970, 2)
        assert (february_df.count(), len(february_df.inputFiles())) == (4, 1)
    report_df = (
        archive.monthly_report()
        .orderBy("month_start")
        .select("export_rows", "feed_rows")
    )
    assert collect_rows(report_df) == [(1, 0), (2, 0), (1, 3)]
