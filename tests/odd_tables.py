"""Small edge-case tables for tests. All data, including the malformed lines, is synthetic.

Low-cardinality keys and tightly clustered timestamps make ties, event chains and boundary cases
common. Every column has nulls, rows are duplicated, and timestamps include the Unix epoch,
pre-epoch dates and the far future.
"""

from datetime import datetime, timedelta, timezone
from random import Random

MIDNIGHT = 1_709_251_200
MAX_ID = 2**63 - 1

# Most timestamps cluster around minute, hour and day boundaries; the rest are extreme outliers.
_USUAL_TIMES = [
    MIDNIGHT + offset for offset in (-86_400, -3_600, 0, 60, 1_800, 3_600, 86_400)
]
_RARE_TIMES = [-200_000, 0, 9_999_999_980]
_USERS = [1, 1, 1, 2, 3, 0, -7, MAX_ID, -MAX_ID - 1, None]
_TRANSACTIONS = ["a", "a", "a", "b", "A", " ", "007", "é" * 300, "", None]
_MALFORMED_LINES = [
    "",
    ",,,,",
    "# comment",
    "1;2;3;pv;100",
    " 1,2,3,pv, 100",
    '"1",2,3.0,pv,100',
    "1,2,-3,-4,-5",
    "1,2,2147483648,10000000000,10000000000",
    "1,2,3,1709251200000,1709251200000",
    "9223372036854775808,2,٣,٤,100",
    "1,2,3 ,4 ,100 ",
]
_REQUEST_CORRUPTIONS = [
    *[
        ("::1", " ::1"),
        ("::1", '"'),
        (" - ", "\t- "),
        ("] ", "]  "),
        (" HTTP", " x HTTP"),
    ],
    *[
        ("29/Feb", "30/Feb"),
        ("01/Mar", "00/Mar"),
        ("Feb", "FEB"),
        ("2024", "2023"),
        (":23", ":24"),
    ],
    *[
        ("+08", "+15"),
        ("00]", "60]"),
        ("200 ", "20 "),
        ("007", "7x"),
        ("007", "1" * 19),
    ],
]


def generate_edge_case_tables(seed=0):
    """Return a mapping of table name to generated rows."""
    rng = Random(seed)

    def sample_epoch_seconds():
        centres = _RARE_TIMES if rng.random() < 0.1 else _USUAL_TIMES
        return rng.choice(centres) + rng.randint(-8, 16)

    def generate_rows(min_rows, *column_values, timestamp_fn=sample_epoch_seconds):
        rows = []
        while len(rows) < min_rows:
            row = (
                *map(rng.choice, column_values),
                None if rng.random() < 0.03 else timestamp_fn(),
            )
            rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
        return rows

    def add_arrival_seq(rows):
        sequence_numbers = rng.sample(range(-1_000, 1_000_000), len(rows))
        return [(seq, *row) for seq, row in zip(sequence_numbers, rows)]

    def to_csv_log(rows):
        def format_field(value):
            if isinstance(value, int) and value >= 0:
                return rng.choice(["", "", "+", "00"]) + str(value)
            return "" if value is None else str(value)

        lines = [
            ",".join(map(format_field, row)) + rng.choice(["", "", ',x,"'])
            for row in rows
        ]
        log_rows = [
            (f"file-{rng.randrange(25)}.csv", line) for line in lines + _MALFORMED_LINES
        ]
        return add_arrival_seq(log_rows)

    def generate_behavior_events():
        event_types = ["pv"] * 8 + [
            "cart",
            "cart",
            "fav",
            "buy",
            "buy",
            "PV",
            "pv ",
            "",
            None,
        ]
        item_ids = [10, 10, 10, 11, 12, 13, -5, MAX_ID, None]
        burst_events = [
            (2, 11, 100, "pv", MIDNIGHT + 3_600 + i // 40) for i in range(110)
        ]
        crawler_events = [
            (3, 12, 200, "pv", MIDNIGHT + 3_600 * hour) for hour in range(20)
        ]
        return (
            generate_rows(
                500, _USERS, item_ids, [100, 100, 200, -(2**31), None], event_types
            )
            + burst_events
            + crawler_events
        )

    def generate_order_events():
        event_types = (
            ["create"] * 4 + ["pay"] * 4 + ["modify", "cancel", "refund", "PAY", None]
        )
        order_ids = [7] * 15 + [*range(-2, 30), MAX_ID, None]
        return generate_rows(300, order_ids, event_types, [*_TRANSACTIONS, "c"])

    def generate_receipt_events():
        return generate_rows(
            200, [*_TRANSACTIONS, "d"], ["wallet", "card", "Card", "钱包", "", None]
        )

    devices = ["d1", "d1", "d2", "D2", "d3", "d4", "", None]
    marketing_actions = [
        "view",
        "view",
        "download",
        "install",
        "install",
        "uninstall",
        "Uninstall",
        None,
    ]
    ip_addresses = [
        "10.0.0.1",
        "10.0.0.1",
        "10.0.0.2",
        "::1",
        "10.0.0.1, 10.0.0.2",
        "",
        None,
    ]
    login_outcomes = ["fail"] * 7 + ["success"] * 3 + ["locked", " fail", None]
    site_event_types = ["signup", "signup", "purchase", "purchase", "view", None]

    def sample_epoch_millis():
        centre = rng.choice([MIDNIGHT, MIDNIGHT, MIDNIGHT + 7_200, MIDNIGHT + 86_400])
        return centre * 1_000 + rng.choice([-5_001, -1, 0, 1, 4_999])

    def sample_epoch_micros():
        return (MIDNIGHT + 54_000 * rng.randrange(12)) * 10**6 + rng.choice([-1, 0, 1])

    def generate_access_log_line():
        tz = timezone(timedelta(minutes=rng.choice([0, 480, -210])))
        timestamp = datetime.fromtimestamp(sample_epoch_seconds(), tz).strftime(
            "%d/%b/%Y:%H:%M:%S %z"
        )
        target = rng.choice(
            ["/", "/", "/a", "/A", "/a?", "/a?b?c", "?q", "/é", "/\uffee", "/😀"]
        )
        suffix = rng.choice(["200 -", "404 007", '200 99999999999 "-" "a browser"'])
        line = f'::1 - - [{timestamp}] "get {target} HTTP/1.1" {suffix}'
        return (
            line.replace(*rng.choice(_REQUEST_CORRUPTIONS), 1)
            if rng.random() < 0.2
            else line
        )

    site_events = generate_rows(
        150, range(5), _USERS, site_event_types, timestamp_fn=sample_epoch_micros
    )
    return {
        "behavior_events": add_arrival_seq(generate_behavior_events()),
        "marketing_events": generate_rows(
            250,
            devices,
            marketing_actions,
            ["web", "Web", None],
            timestamp_fn=sample_epoch_millis,
        ),
        "login_events": add_arrival_seq(
            generate_rows(500, _USERS, ip_addresses, login_outcomes)
        ),
        "order_events": add_arrival_seq(generate_order_events()),
        "receipt_events": add_arrival_seq(generate_receipt_events()),
        "behavior_log": to_csv_log(generate_behavior_events()),
        "order_log": to_csv_log(generate_order_events()),
        "receipt_log": to_csv_log(generate_receipt_events()),
        "access_log": [
            (seq, f"host{seq % 3}/access.log", generate_access_log_line())
            for seq in range(400)
        ],
        "account_reviews": [
            (1, True, False),
            (2, False, False),
            (3, None, True),
            (99, True, True),
        ],
        "events": [
            (event_id, ts, user_id, event_type)
            for event_id, user_id, event_type, ts in site_events
        ],
    }
