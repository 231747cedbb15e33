"""Small synthetic test tables covering edge cases: nulls, duplicates, extreme values and malformed text."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from tests.support import MULTIGRAPH_EDGES, make_hub_graph

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
BASE_TIME = datetime(2026, 6, 2, tzinfo=timezone.utc)


def timestamp_at(hours: float = 0, micros: int = 0) -> datetime:
    return BASE_TIME + timedelta(hours=hours, microseconds=micros)


def make_archive_rows(lines: list[str]) -> list[tuple]:
    """Build rows that split the lines across three files, with file name order differing from line order."""
    return [
        (7 * index - 20, "cab"[3 * index // len(lines)] + ".txt", line)
        for index, line in enumerate(lines)
    ]


FOLLOWS = [
    *make_hub_graph(1),
    *MULTIGRAPH_EDGES,
    *[(9, 0)] * 30,
    *[(None, 1), (1, None), (None, None), (77, 77)],
    *[(LARGEST, SMALLEST), (SMALLEST, -5), (-5, LARGEST)],
    *[
        (999, 1000),
        (1000, 1001),
        (1001, 999),
        (9999, 10000),
        (10000, 9999),
        (9999, 0),
        (50000, 50001),
    ],
]


def _random_changes(count: int) -> list[tuple]:
    rng = random.Random(2)
    changes = []
    for change_id, (follower, followed) in enumerate(
        make_hub_graph(2, 28, count), start=100
    ):
        event_hour = rng.randrange(-20, 30)
        change_type = rng.choice(["follow", "follow", "unfollow"])
        changes.append(
            (
                change_id,
                follower,
                followed,
                change_type,
                timestamp_at(event_hour),
                timestamp_at(event_hour + rng.choice([0, 1, 2, 17])),
            )
        )
    return changes


FOLLOW_CHANGES = [
    # Late-arriving event: a follow arrives a day after the unfollow that supersedes it.
    (1, 1, 2, "unfollow", timestamp_at(5), timestamp_at(5)),
    (2, 1, 2, "follow", timestamp_at(4), timestamp_at(30)),
    # Tied event times, an arrival in the last microsecond of a day, and an account that loses its only follower.
    (3, 50000, 50001, "follow", timestamp_at(-3), timestamp_at(0, -1)),
    (4, 50000, 50001, "unfollow", timestamp_at(-3), timestamp_at(0)),
    # A follow reciprocated immediately, after exactly 24 hours, and just outside the 24-hour window.
    (5, 60, 61, "follow", timestamp_at(0), timestamp_at(1)),
    (6, 61, 60, "follow", timestamp_at(0), timestamp_at(1, 1)),
    (7, 61, 60, "follow", timestamp_at(24), timestamp_at(23)),
    (8, 61, 60, "follow", timestamp_at(24, 1), timestamp_at(25)),
    (9, 62, 62, "follow", timestamp_at(1, 999_999), timestamp_at(2)),
    *[(10, 3, 1, "unfollow", timestamp_at(2), timestamp_at(2))] * 20,
    (11, None, 1, "follow", timestamp_at(1), timestamp_at(1)),
    (12, 1, None, "follow", timestamp_at(1), timestamp_at(1)),
    (13, 1, 63, "follow", None, timestamp_at(1)),
    *[
        (14 + n, 1, 63, change_type, timestamp_at(1), timestamp_at(1))
        for n, change_type in enumerate([None, "FOLLOW", "follow ", "mute"])
    ]
    * 2,
    *_random_changes(70),
]

WATCHLIST = [(0,), (3,), (3,), (None,), (7,), (77,), (1000,), (123456,), (SMALLEST,)]

PAGE_LINKS = [
    *make_hub_graph(3, 20, 70),
    *[
        (1, 30),
        (30, 31),
        (31, 32),
        (32, 30),
        (2, 40),
        (40, 40),
        (3, 50),
        (3, 50),
        (LARGEST, -1),
    ],
    *[(60, None), (None, 61), (None, None)],
]

CRAWLED_PAGES = [
    *enumerate([0.0, 2.5, None, -1.0, float("nan"), float("inf"), 1e-300, 0.25]),
    *[(50, 3.0), (60, 0.5), (70, None), (-9, 4.0)],
]

EDGE_LINES = [
    *(f"{src},{dst}" for src, dst in make_hub_graph(4, 12, 90) + MULTIGRAPH_EDGES),
    *[
        "",
        "   ",
        "\t",
        "7",
        "7,",
        ",7",
        ",",
        "7,,8",
        "7;8",
        "7 8",
        "1,2,",
        "1,2,extra,fields",
    ],
    *[
        "01,1",
        "1,01",
        "+3,-4",
        "007,50000",
        "50001,1",
        "1.0,2",
        "1,1e3",
        "1,22a",
        "22A,1",
        "1,NULL",
        "1,#2",
    ],
    *[
        f"1,{LARGEST}",
        f"1,{LARGEST + 1}",
        f"{SMALLEST},1",
        f"{SMALLEST - 1},1",
        "１,２",
        "1,2 ",
    ],
    *[
        " 1,2",
        "1, 2",
        "1,2 ",
        "1, ",
        "1,2 ",
        '"1","2"',
        '"a,b","c"',
        '"",""',
        "1,a\\",
        "1,(2)",
        "1,\\N",
    ],
    *["zé,1", "1,zé", "1,\U0001f331", "\U0001f331,ｚ", "ｚ,1"],
    *["1,2 3,4\t5,6\f7,8", " 1,2  9 3,4 ", "1,2\v3,4"],
]

PAGE_LINES = [
    *[
        "1 1.0 2 3",
        "2 0.5 1 1 2",
        "3 8.38E-5 ",
        "4 1.0",
        "Home 2 home 1",
        "home 0 zé unlisted",
    ],
    *[
        "  5   1.5   1  2  ",
        "6 1.0 a\tb",
        "7\t1.0\t1",
        "",
        "  ",
        "8",
        "1 1.0 2 3",
        "1 0.25 4 Home 4",
    ],
    *(
        f"2 {score} 9"
        for score in [
            "NaN",
            "Infinity",
            "1.0E999",
            "n/a",
            "1,0",
            "-1.0",
            "+1",
            ".5",
            "1e9",
        ]
    ),
    "hub 3.0 " + " ".join(map(str, range(40))),
]

ANSWER_LINES = [
    *[
        "1,0,1 2 3 4 5",
        "1,0,1 2 3 4 5",
        "1,2,5 4 3 2 1,note",
        "x y,1.0,  -1  +2 37.5 1.2E3 0 ",
        "2,-0,1 1 1 1 1",
    ],
    *[
        "",
        "3",
        "3,1",
        ",1,1 2 3 4 5",
        "4,,1 2 3 4 5",
        "4, 1,1 2 3 4 5",
        "4,1.5,1 2 3 4 5",
        "4,3,1 2 3 4 5",
    ],
    *[
        "4,-1,1 2 3 4 5",
        "4,good,1 2 3 4 5",
        "4,1e999,1 2 3 4 5",
        "5,1,",
        "5,1,1 2 3 4",
        "5,1,1 2 3 4 5 6",
    ],
    *(
        f"5,1,1 2 3 4 {feature}"
        for feature in ["1E999", "-1E999", "NaN", "?", "12k", "1d", "5\t"]
    ),
    "5,1,1,2,3,4,5",
]

ANSWERS = [
    *((n, n % 3, 1000 * (n % 3) + n, n % 7, 4, -(n**5), n // 2) for n in range(40)),
    *[(40, 0, 2**31 - 1, 0, 4, -(2**31), 0)] * 9,
    *[(41, None, 5, 5, 4, 5, 5)] * 2,
    *[
        (42, None, None, 5, 5, 5, 5),
        (43, 1, 5, None, 5, 5, 5),
        (44, 3, 5, 5, 5, 5, 5),
        (45, -1, 5, 5, 5, 5, 5),
    ],
]

TABLES = {
    "follows": FOLLOWS,
    "follow_changes": FOLLOW_CHANGES,
    "watchlist": WATCHLIST,
    "page_links": PAGE_LINKS,
    "crawled_pages": CRAWLED_PAGES,
    "answers": ANSWERS,
    "edge_lines": make_archive_rows(EDGE_LINES)[::-1],
    "page_lines": make_archive_rows(PAGE_LINES)[::-1],
    "answer_lines": make_archive_rows(ANSWER_LINES),
}
