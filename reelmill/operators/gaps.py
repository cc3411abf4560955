"""Report the progress of each collection run and detect unfetched data.

Failed API calls are not logged, so missing data has to be inferred from related log rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    sort_array,
)

from reelmill.functions.lists import list_length
from reelmill.functions.numbers import integer_divide
from reelmill.functions.text import is_filled
from reelmill.operators.ingest import RUN_CHANNEL_KEY, RUN_VIDEO_KEY, with_channel_check
from reelmill.operators.items import (
    channel_items,
    explode_items,
    search_items,
    video_items,
)
from reelmill.operators.ranking import add_row_numbers
from reelmill.schemas import CALL_KEY, CHANNEL_ENDPOINT, SEARCH_ENDPOINT, VIDEO_ENDPOINT

# Maximum number of ids the API accepts per request.
IDS_PER_REQUEST = 50

_SEARCH = ["run_id", "category"]


def search_paging(log: DataFrame) -> DataFrame:
    """Count the pages, results and newly discovered videos for each search in each run.

    ``has_more_pages`` distinguishes a search that stopped early from one that reached the last page.
    """
    page_stats = (
        log.filter(col("endpoint") == SEARCH_ENDPOINT)
        .select(
            *CALL_KEY,
            "category",
            list_length(col("response.items.id")).alias("results"),
            is_filled(col("response.nextPageToken")).alias("has_next"),
        )
        .distinct()
        .groupBy(_SEARCH)
        .agg(
            count("*").alias("page_count"),
            F.sum("results").alias("result_count"),
            max_by("has_next", "seq").alias("has_more_pages"),
        )
    )
    new_video_counts = (
        _get_first_hits(log).groupBy(_SEARCH).agg(count("*").alias("new_videos"))
    )
    return page_stats.join(new_video_counts, _SEARCH, "left").fillna({"new_videos": 0})


def unfetched_videos(log: DataFrame) -> DataFrame:
    """Return videos in a run's search results whose details were not fetched in that run."""
    fetched = (
        explode_items(log, VIDEO_ENDPOINT, {"video_id": "id"})
        .select(RUN_VIDEO_KEY)
        .distinct()
    )
    return _get_first_hits(log).join(fetched, RUN_VIDEO_KEY, "left_anti")


def find_missing_channels(log: DataFrame, stored_channels: DataFrame) -> DataFrame:
    """Return channels a run's videos reference but the run did not fetch, flagging stored ones."""
    by_channel = video_items(log).groupBy(*RUN_CHANNEL_KEY)
    missing = _filter_unfetched_channels(
        by_channel.agg(count_distinct("video_id").alias("video_count")), log
    )
    flagged = with_channel_check(missing, stored_channels, spread_by=["run_id"])
    return flagged.select(
        *RUN_CHANNEL_KEY, "video_count", col("has_channel").alias("is_stored")
    )


def build_retry_requests(log: DataFrame, size: int = IDS_PER_REQUEST) -> DataFrame:
    """Build the API requests to complete each run, with up to ``size`` comma-separated ``ids`` each.

    The requests cover unfetched videos and missing channels. Once the responses are ingested under
    the same run, the pending videos are accepted.
    """
    videos = unfetched_videos(log).select(*_SEARCH, lit(VIDEO_ENDPOINT), "video_id")
    missing_channels = _filter_unfetched_channels(
        _get_first_category(video_items(log), RUN_CHANNEL_KEY), log
    )
    channels = missing_channels.select(*_SEARCH, lit(CHANNEL_ENDPOINT), "channel_id")
    group_keys = [*_SEARCH, "endpoint"]
    request_no = integer_divide(col("place") - 1, size) + 1
    return (
        add_row_numbers(
            videos.union(channels).toDF(*group_keys, "id"), group_keys, ["id"], "place"
        )
        .groupBy(*group_keys, request_no.alias("request_no"))
        .agg(
            count("*").alias("id_count"),
            array_join(sort_array(collect_list("id")), ",").alias("ids"),
        )
    )


def _get_first_hits(log: DataFrame) -> DataFrame:
    return _get_first_category(search_items(log), RUN_VIDEO_KEY)


def _get_first_category(items: DataFrame, keys: list[str]) -> DataFrame:
    return items.groupBy(keys).agg(min_by("category", "seq").alias("category"))


def _filter_unfetched_channels(channels: DataFrame, log: DataFrame) -> DataFrame:
    fetched = channel_items(log).select(RUN_CHANNEL_KEY).distinct()
    return channels.join(fetched, RUN_CHANNEL_KEY, "left_anti")
