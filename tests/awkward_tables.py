"""A full set of small edge-case tables with many nulls, ties, duplicates and malformed values.

All data is synthetic, and the malformed text is intentional.
"""

import json
import random
from datetime import datetime, timedelta

from tests.building import (
    make_log_row,
    channel,
    make_channel_item,
    video,
    make_video_item,
)

TITLES = [
    None,
    "",
    " ",
    'How to, "quoted"',
    "TOP 10\\",
    "two\nlines",
    "how\nto",
    "a b 📈",
    " padded ",
    "null",
    "Éa",
]
CATEGORIES = [
    None,
    "",
    "Tech",
    "Tech",
    "Tech",
    "tech",
    "Tech ",
    "Gaming",
    "sci-FI",
    "3d études",
]
DAYS = [None, "Monday", "Monday", "Friday", "Sunday", "monday", "Someday"]
TAGS = [
    "a",
    "A",
    "b",
    " b",
    "c ",
    "é",
    "É",
    "e",
    "",
    " ",
    "no_tags",
    'q"',
    "x\\",
    "d",
    "f",
    "g",
]
VIEWS = [1, 1, 10, 10, 100, 1000, 9_999, 10_000, 100_000, 250_000, 1_000_000, 10**10]
RATES = ["0", "0", "1.5", "1.5", "3", "4.5", "4.5001", "9.9999", "9.9999", "250"]
COUNTERS = [
    None,
    "",
    "0",
    "3",
    "7",
    "1000",
    " 12 ",
    "+5",
    "-5",
    "007",
    "1.5",
    "1,204",
    "n/a",
    "3000000000",
    "9223372036854775808",
]
PUBLISH_TIMES = [
    None,
    "",
    "2023",
    "2024-02-30",
    "2024-01-01T25:00:00Z",
    "2024-02-29",
    "2024-03-10T02:30:00",
    "2024-01-01T01:00:00+05:30",
    "2024-12-31T23:59:59.25-08:00",
    "2024-06-01T10:00:00Z",
    "2024-06-02T10:00:00Z",
    "2024-06-03 10:15Z",
    "2024-06-04T10:00:00-0330",
]
DURATIONS = [
    None,
    "",
    "PT",
    "P0D",
    "P1DT2H",
    "PT1.5S",
    "pt5m",
    "PT29S",
    "PT3M",
    "PT1H2M3S",
    "PT90M",
]
SEARCH_IDS = [
    None,
    "",
    "v1",
    "[]",
    '{"videoId": ""}',
    '{"videoId": 7}',
    '{"videoId": "v1"',
]


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    return dict(
        search_categories=[
            dict(category=f"search {i}", search_order=i, search_text="text")
            for i in range(1, 131)
        ],
        channels=[rng.channel(f"c{i}") for i in range(24)],
        videos=[rng.video(f"v{i}") for i in range(150)],
        videos_cleaned=[rng.fact(f"v{i}") for i in range(100, 500)],
        channel_updates=rng.delivered(
            rng.channel(rng.channel_id()) | dict(update_id=i) for i in range(30)
        ),
        video_updates=rng.delivered(
            rng.video(rng.video_id()) | dict(update_id=i) for i in range(120)
        ),
        response_log=rng.delivered(rng.calls()),
        backup_lines=rng.delivered(map(rng.backup_line, rng.calls())),
        csv_records=[],
    )


class _RandomRowGenerator(random.Random):
    def channel_id(self):
        return "c0" if self.random() < 1 / 3 else f"c{self.randrange(30)}"

    def video_id(self):
        return "v0" if self.random() < 1 / 3 else f"v{self.randrange(120, 180)}"

    def time(self):
        return datetime(2025, 7, 2) - timedelta(
            days=self.randrange(240), hours=self.randrange(24)
        )

    def with_gaps(self, row, *columns):
        return row | {column: None for column in columns if self.random() < 0.15}

    def delivered(self, rows):
        duplicated_rows = [
            row for row in rows for _ in range(self.choice([1, 1, 1, 2, 3]))
        ]
        return self.sample(duplicated_rows, len(duplicated_rows))

    def channel(self, channel_id):
        row = channel(
            channel_id,
            channel_name=self.choice(["", "Shared", f"name of {channel_id}"]),
            subscriber_count=self.choice([0, 0, 50, 10**6]),
            country=self.choice(["", "NA", "NA"]),
        )
        nullable_columns = (
            "channel_name",
            "subscriber_count",
            "total_video_count",
            "country",
        )
        return self.with_gaps(row, *nullable_columns)

    def complete_video(self, video_id):
        return video(
            video_id,
            title=self.choice(TITLES),
            channel_id=self.channel_id(),
            category=self.choice(CATEGORIES),
            published_at=self.time(),
            upload_hour=self.choice([None, 0, 0, 7, 17, 18, 23, 24]),
            upload_day=self.choice(DAYS),
            view_count=self.choice([0, *VIEWS]),
            like_count=self.choice([None, 0, 5, 800]),
            comment_count=self.choice([None, 3]),
            duration_seconds=self.choice([29, 30, 180, 181, 600, 601]),
            tags=",".join(self.choices(TAGS, k=self.choice([0, 1, 2, 3, 30]))),
            tag_count=self.randrange(9),
            title_length=self.choice([-1, 0, 30, 31, 60, 61, 100, 101]),
            engagement_rate=self.choice([*RATES, f"{self.uniform(0, 300):.4f}"]),
            like_to_view_ratio=self.choice(RATES),
            collected_at=self.time(),
        )

    def video(self, video_id):
        nullable_columns = (
            "view_count",
            "duration_seconds",
            "tags",
            "tag_count",
            "title_length",
        )
        return self.with_gaps(
            self.complete_video(video_id), *nullable_columns, "engagement_rate"
        )

    def fact(self, video_id):
        row = self.complete_video(video_id)
        fact_fields = dict(
            performance_tier=self.choice(
                ["Viral", "High", "High", "Medium", "Low", "viral"]
            ),
            duration_category=self.choice(["Short", "Medium", "Long"]),
            subscriber_count=self.choice([0, 50, 50, 50, 10**6]),
        )
        fact_row = channel(row["channel_id"]) | row | fact_fields
        return self.with_gaps(
            fact_row, "channel_name", "country", "published_at", "collected_at"
        )

    def item(self, endpoint):
        if endpoint == "search":
            valid_id = json.dumps({"videoId": self.video_id()})
            return dict(id=valid_id if self.random() < 0.7 else self.choice(SEARCH_IDS))
        counter_names = (
            "viewCount",
            "likeCount",
            "commentCount",
            "subscriberCount",
            "videoCount",
        )
        statistics = {name: self.choice(COUNTERS) for name in counter_names}
        if endpoint == "channels":
            item = make_channel_item(
                self.channel_id(), statistics=statistics, title=self.choice(TITLES)
            )
            return self.with_gaps(item, "id", "snippet", "statistics")
        item = make_video_item(
            self.choice([self.video_id()] * 9 + ["", None]),
            self.choice([self.channel_id()] * 9 + ["", None]),
            statistics=statistics,
            duration=self.choice(DURATIONS),
            title=self.choice(TITLES),
            publishedAt=self.choice(PUBLISH_TIMES),
            tags=self.choice([None, [], [" "], [None, "　a ", "b,c"], ["a", "a"]]),
        )
        return self.with_gaps(item, "statistics", "contentDetails")

    def calls(self):
        for run_id in range(1, 6):
            for seq in range(1, 25):
                endpoint = self.choice(["search", "videos", "videos", "channels"])
                items = [self.item(endpoint) for _ in range(self.randrange(12))]
                if self.random() < 0.2:
                    items.insert(0, None)
                # These timestamps span the daylight saving time gap in the session time zone.
                call_time = datetime(2025, 3, 9, 1, 40) + timedelta(
                    minutes=30 * self.randrange(4)
                )
                category = self.choice(["Tech", "Gaming", "tech"])
                row = make_log_row(
                    run_id,
                    seq,
                    endpoint,
                    *items,
                    category=category,
                    collected_at=call_time,
                )
                yield self.choice(
                    [row] * 8 + [row | dict(response=None), row | dict(response={})]
                )

    def backup_line(self, row):
        metadata = {name: row[name] for name in ("run_id", "seq", "collected_at")}
        if row["endpoint"] == "search.list":
            hits = [
                {"id": {"videoId": self.video_id()}},
                {"id": {"channelId": "c1"}},
                {},
            ]
            row = row | dict(
                query='a "search"', response=dict(items=hits, nextPageToken="p2")
            )
        payload_fields = {
            name: value for name, value in row.items() if name not in metadata
        }
        line = json.dumps(payload_fields | dict(Endpoint="other")).replace(
            '"1000"', "1000"
        )
        truncated = [line[:-1], line[: len(line) // 2]]
        malformed = [*truncated, line + line, line + " x", f"[{line}]", "", "null"]
        return metadata | dict(
            payload=line if self.random() < 0.8 else self.choice(malformed)
        )
