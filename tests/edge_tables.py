"""A small dataset of edge cases: poles, the date line, ties, boundary values, nulls and duplicates.

All ids, addresses and deliberately malformed strings are synthetic.
"""

import math
import random
from datetime import date, timedelta

from tests.support import get_cell_code

START_TS = 1_578_960_000
DAY = 86_400
ZERO_ID = "00000000-0000-0000-0000-000000000000"

# Mid-latitude, far north, both sides of the date line, both poles and the origin.
TOWN_COORDINATES = [
    (40.00013, -75.00027),
    (71.30041, 25.50008),
    (-16.80022, 179.99983),
    (-16.80031, -179.99971),
]
TOWN_COORDINATES += [(89.99953, 10.00012), (-89.99978, -120.00033), (0.00002, -0.00003)]
INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 2.0),
    (2.0, math.nan),
    (90.0, 0.0),
    (0.0, 180.0),
    (math.inf, 0.0),
]
INVALID_CELLS = [None, -1, 6_480_000_000_000, 2**63 - 1, -(2**63)]

DEVICES = [f"device-{n:02d}" for n in range(40)]
EDGE_CASE_DEVICES = [None, "", ZERO_ID, "DEVICE-01", " device-02", "d" * 100, "d" * 101]
LIST_IDS = [5627, 5627, 5627, 1528, 1528, 7, 8, None]
NAMES = [" corner café", "Corner Café ", "corner\tcafé", 'The "Shop"', "", " ", None]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\rlf\r\n",
    "\ttab",
    "#1",
    "Ærø 茶",
]
ADDRESSES = [
    *(
        "12 Oak St.",
        "12  oak st",
        "12 Oak St. ",
        "12 Oka St",
        "12 Óak St",
        "12 Oak Str",
        " 12 Oak St",
        "12\tOak St",
    ),
    *(
        "12 Oak St #4",
        "12 Oak St # 4",
        "12 Oak St Unit 4",
        "12 Oak St Apt #4",
        "12 Oak St Apt B",
        "12 Oak St apt\n4",
    ),
    *(
        "9 Unity Row",
        "PO Box 12 Unit A",
        "P.O. Box 5",
        "pobox5",
        "5b Elm Ste200",
        "5 éSte 2",
        "1 A St\nApt 2",
    ),
    *(
        "12 Oak St",
        "12",
        "12 A",
        "12 😀",
        ".",
        "\t",
        "  ",
        "",
        None,
        "7 " + "long note " * 120,
    ),
    "7 " + "long note " * 60 + "lung nota " + "long note " * 59,
]
STATUSES = ["OK", "OK", "OK", "ok", "NEW", "", None]
VALID_FIELD_VALUES = [
    ["a", "b", " a", '"a', "é" * 100, "NULL", "", r"\N"],
    ["1", "-2", "007", "9" * 18, "", r"\N"],
    ["2020-02-29", "0001-01-01", "", r"\N"],
    ["web", "m" * 50, r"\N"],
    ["5", "3000000000", "-0", ""],
]
INVALID_FIELD_VALUES = [
    ["é" * 101, "a\tb"],
    ["NULL", "+1", " 1", "1.0", "9" * 19, "-", "١"],
    ["2019-02-29", "2020-1-5", "2020-01-05 ", "0000-01-01", "2020-01-05T00:00", "NULL"],
    ["m" * 51],
    ["five", "1e3", "5\t"],
]


def generate_edge_case_tables(seed=7):
    """Generate the rows of all input tables, keyed by table name."""
    generator = _RowGenerator(seed)
    return {
        "target_locations": [generator.location(n) for n in range(60)],
        "device_signals": generator.with_repeats(
            [generator.signal() for _ in range(2_500)], later="received_ts"
        ),
        "location_lists": [
            (n, f"list {n}", *generator.list_state()) for n in (5627, 1528, *range(30))
        ],
        "list_updates": generator.with_repeats(
            [generator.list_update() for _ in range(250)]
        ),
        "campaigns": [generator.campaign(n) for n in range(10)],
        "impressions": generator.with_repeats(
            [generator.impression(n) for n in range(1_500)]
        ),
        "store_visits": generator.with_repeats(
            [generator.store_visit() for _ in range(900)]
        ),
        "audience_feeds": generator.with_repeats(
            [generator.feed_row() for _ in range(500)] + generator.opt_outs()
        ),
        "household_records": [generator.record(n) for n in range(400)],
        "household_links": generator.with_repeats(
            [generator.link() for _ in range(25)]
        ),
        "parcels": generator.with_repeats([generator.parcel() for _ in range(90)]),
        "staged_lines": [
            generator.line(file_id, n) for file_id in range(1, 7) for n in range(1, 80)
        ],
    }


class _RowGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.spots = [self.near(town) for town in TOWN_COORDINATES for _ in range(4)]

    def near(self, town):
        lon = (town[1] + self.uniform(-0.0003, 0.0003) + 180) % 360 - 180
        return town[0] + self.uniform(-0.0002, 0.0002), lon

    def mostly(self, value, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else value

    def with_repeats(self, rows, later=None):
        duplicates = self.sample(rows, len(rows) // 8)
        if later:
            duplicates = [
                row | {later: row[later] + self.choice([0, DAY, 9 * DAY])}
                for row in duplicates
            ]
        return self.sample(rows + duplicates, len(rows) + len(duplicates))

    def position(self):
        return self.mostly(self.choice(self.spots), INVALID_POSITIONS)

    def device(self):
        return self.mostly(
            DEVICES[int(self.random() ** 2 * len(DEVICES))], EDGE_CASE_DEVICES
        )

    def time(self):
        """Generate timestamps whose gaps fall on, or one second past, the 30-minute, one-day and two-week limits."""
        ts = (
            START_TS
            + self.choice([0, 0, 1, 2, 14]) * DAY
            + self.choice([-2, -1, 0, 1, 2, 12, 13]) * 1_800
        )
        return self.mostly(ts + self.choice([-1, 0, 0, 1]), [None, 0, -5, ts * 1_000])

    def day(self):
        return self.mostly(
            date(2020, 1, 15)
            + timedelta(self.choice([-15, -14, -7, -6, 0, 0, 16, 17, 30])),
            [None],
        )

    def location(self, location_id):
        lat, lon = self.position()
        mapped_position = self.choice(
            [(lat, lon), (lat, lon), (None, None), self.position()]
        )
        details = [
            self.choice(NAMES),
            f"S{location_id}",
            self.choice(ADDRESSES),
            *self.choices(TEXTS, k=4),
        ]
        region = [self.choice([1, None]), self.choice(["North", "north", None])]
        status = self.mostly(self.choice([0, 2, 3, 5]), [1, 6, None])
        return (
            location_id,
            self.choice(LIST_IDS),
            status,
            lat,
            lon,
            *details,
            *region,
            *mapped_position,
        )

    def signal(self):
        max_offset = self.choice([2, 9, 17])
        cell = get_cell_code(
            *self.choice(TOWN_COORDINATES),
            self.randint(-max_offset, max_offset),
            self.randint(-max_offset, max_offset),
        )
        device, ts = self.device(), self.time()
        home_ip = (
            f"10.0.0.{DEVICES.index(device) // 3 * 2 + self.choice([0, 0, 0, 0, 1])}"
            if device in DEVICES
            else None
        )
        edge_case_ips = [
            "",
            "9.9.9.9",
            "255.255.255.255",
            "256.1.1.1",
            "001.02.3.4",
            "1.2.3.4\n",
            "::1",
            "1.2.3",
        ]
        return {
            "device_id": device,
            "grid_cell_id": self.mostly(cell, INVALID_CELLS),
            "observation_ts": ts,
            "source_type": self.mostly(
                "primary", [None, "Primary", "secondary", "s" * 50, "s" * 51]
            ),
            "ip_address": self.mostly(
                home_ip, [*edge_case_ips, f"10.1.1.{self.randrange(90)}"]
            ),
            "observation_date": self.day(),
            "campaign_id": self.choice([None, 1]),
            "received_ts": (ts or START_TS)
            + self.mostly(0, [-1, *(n * DAY + s for n in (1, 2, 7) for s in (0, 1))]),
        }

    def list_state(self):
        dates = [None, date(1999, 1, 1), date(2020, 1, 1), date(2020, 1, 2)]
        return self.choice(STATUSES), self.choice(dates), self.choice(dates)

    def list_update(self):
        list_id = self.mostly(int(self.random() ** 2 * 28), [None, 999])
        return (
            list_id,
            self.choice(["feed", "feed", "snapshot"]),
            *self.list_state(),
            self.time(),
        )

    def campaign(self, campaign_id):
        start = self.mostly(date(2020, 1, 1), [None, date(2020, 2, 1)])
        end = self.choice([None, date(2020, 1, 15)])
        return (
            campaign_id,
            self.choice(NAMES),
            self.mostly("active", ["Active", None]),
            start,
            end,
            self.choice(LIST_IDS),
        )

    def campaign_id(self):
        return self.mostly(int(self.random() ** 2 * 8), [None, 99])

    def impression(self, impression_id):
        channel = self.choice(["mobile", "desktop", "Mobile", None])
        return (
            impression_id,
            self.campaign_id(),
            self.device(),
            channel,
            self.day(),
            self.time(),
            *self.position(),
        )

    def store_visit(self):
        return (
            self.campaign_id(),
            self.device(),
            self.mostly(self.randrange(60), [None]),
            self.time(),
        )

    def feed_row(self):
        week = date(2020, 1, 13) + timedelta(self.choice([-21, -7, 0, 0]))
        segment = self.mostly(f"segment_{self.choice('abcd')}", [None, "", "Segment_A"])
        score = self.mostly(self.random(), [None, 1e-7, 1.0])
        dates = self.mostly(week, [None]), self.mostly(week + timedelta(2), [None])
        feed = self.mostly("weekly", ["ip_matched", "lookalike"])
        return self.device(), feed, segment, self.choice(TEXTS), score, *dates

    def opt_outs(self):
        return [
            {"device_id": device, "feed": "suppression"}
            for device in (None, "", *DEVICES[3::9])
        ]

    def record(self, record_id):
        zip_parts = [
            self.mostly(
                self.choice(["01234", "55555"]),
                [None, "1234", "01234\n", " 0123", "0123A", "1234567890"],
            ),
            self.mostly(f"000{self.randrange(9)}", [None, "001"]),
            self.mostly("01", [None, "１２"]),
        ]
        stored_key = self.mostly(
            self.choice([None, ""]), ["55555000101", "short", "ｚ", "😀"]
        )
        ids = self.mostly(None, range(100, 130)), self.mostly(None, [77])
        locality = self.choice([" ab", "AB ", "", None]), self.choice(TEXTS)
        return (
            record_id,
            *zip_parts,
            stored_key,
            *ids,
            *locality,
            self.choice(ADDRESSES),
            self.mostly(None, TEXTS),
        )

    def link(self):
        key = self.mostly(
            f"{self.choice(['01234', '55555'])}000{self.randrange(6)}01",
            [None, "00000000000"],
        )
        return (
            key,
            self.mostly(self.randrange(100, 120), [None]),
            self.choice(["primary", "supplementary", "other"]),
        )

    def parcel(self):
        return (
            self.randrange(50),
            self.mostly(self.randrange(100, 130), [None]),
            *self.position(),
        )

    def line(self, file_id, line_no):
        fields = [self.choice(values) for values in VALID_FIELD_VALUES]
        if file_id == 2 or (file_id > 2 and self.random() < 0.3):
            invalid_index = self.randrange(5)
            fields[invalid_index] = self.choice(INVALID_FIELD_VALUES[invalid_index])
            fields = self.mostly(fields, [[], fields[:2]])
        return file_id, line_no, "\t".join(fields), date(2020, 1, 1 + file_id % 3)
