"""Synthetic input tables for tests, with many ties, duplicates and deliberately malformed text."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import make_timestamp

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us")
_MEMBER_FIELDS = {"traveller": _TEXT, "origin": _TEXT}
_BOOKING_FIELDS = {
    f"{leg}_{field}": _TEXT
    for leg in ("out", "return")
    for field in ("price", "depart", "arrive")
}
_COLUMNS = {
    "timetable_lines": {"line_no": _LONG, "line_text": _TEXT},
    "timetable_changes": {
        "change_id": _LONG,
        "line_no": _LONG,
        "line_text": _TEXT,
        "changed_at": _TIME,
    },
    "travel_groups": {
        "group_id": _TEXT,
        "group_seq": _LONG,
        "members": pa.list_(pa.struct(_MEMBER_FIELDS)),
    },
    "roster_entries": {
        "entry_id": _LONG,
        "group_id": _TEXT,
        "pos": _INT,
        **_MEMBER_FIELDS,
        "entered_at": _TIME,
    },
    "candidates": {
        "candidate_id": _LONG,
        "group_id": _TEXT,
        "genes": pa.list_(_INT),
        "created_at": _TIME,
    },
    "plan_requests": {"request_id": _LONG, "group_ids": _TEXT, "requested_at": _TIME},
    "bookings": {
        "group_id": _TEXT,
        "pos": _INT,
        **_MEMBER_FIELDS,
        **_BOOKING_FIELDS,
        "booked_at": _TIME,
    },
    "meeting_airports": {"airport": _TEXT, "airport_name": _TEXT},
}

NAMES = [
    "Ana",
    "Ana",
    "ana",
    " Bo ",
    "",
    None,
    'Cy "C", Jr.',
    "two\nlines",
    "a\r\nb\r",
    "Zoë 名",
    "\\",
    "#1",
    '""',
]
MALFORMED_LINES = [
    "",
    " \t\r",
    "origin,dest,depart,arrive,price",
    "AAA,HUB,6:00,8:00",
    "AAA,HUB,6:00,8:00,100,",
    "AAA,HUB,24:00,8:00,100",
    "AAA,HUB,6:00,7:60,x",
    "AAA,HUB, 6:00,8:00,100",
    "AAA,HUB,６:00,8:00,100",
    "AAA,HUB,6:00,8:00,12.5",
    "AAA,HUB,6:00,8:00,",
    "AAA,HUB,6:00,8:00,1234567890",
    "AAA,HUB,6:00,8:00,\t100",
    "AAA,HUB,6:00,8:00,100\f",
    "AAA,HUB,6:00,8:00,100\rAAA,HUB,6:00,8:00,100",
]
# Number of flights (to HUB, from HUB) per airport. Only the first six have both legs and are plannable.
_ROUTES = {
    "AAA": (14, 12),
    "BBB": (10, 10),
    "CCC": (3, 7),
    "DDD": (1, 1),
    "Å'B": (4, 2),
    "HUB": (2, 1),
    "OUT": (3, 0),
    "BCK": (0, 3),
}
_SERVED_ORIGINS = list(_ROUTES)[:6]
_UNSERVED_ORIGINS = ["OUT", "BCK", "FAR", "END", "aaa", "AAA ", "", None]
_OTHER_ROUTES = [
    "FAR AAA",
    "FAR BBB",
    "AAA FAR",
    "BBB OUT",
    "BCK AAA",
    "END FAR",
    "FAR END",
    "FAR FAR",
    "AAA AAA",
]


def write_tables(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in _COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def awkward(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate small tables covering every kind of edge-case row, in random order."""
    rng = random.Random(seed)
    lines, groups = _lines(rng), _groups(rng)
    tables = {
        "timetable_lines": lines,
        "travel_groups": groups,
        "candidates": _generate_candidates(rng, groups),
        "timetable_changes": _add_duplicates(rng, _generate_changes(rng, lines)),
        "roster_entries": _add_duplicates(rng, _generate_entries(rng)),
        "plan_requests": _add_duplicates(rng, _generate_requests(rng, groups)),
        "bookings": _add_duplicates(rng, _bookings(rng, groups, lines)),
        "meeting_airports": [
            ("HUB", "Hub"),
            ("ALT", None),
            ("AAA", "Home"),
            ("NIL", "No flights"),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def skewed(hot_rows: int = 6_000) -> dict[str, list[tuple]]:
    """Generate the edge-case tables with most rows of each on one hot key (route, group, airport or line)."""
    rng, tables = random.Random(5), awkward()
    row_ids = range(10**13, 10**13 + hot_rows)
    booking_fields = ("100", "6:07", "8:07", "100", "6:07", "8:07")
    tables["timetable_lines"] += [
        (row_id, _generate_flight_line(rng, "AAA", "HUB")) for row_id in row_ids
    ]
    tables["timetable_lines"].append((1, "AAA,HUB,6:07,8:07,100"))
    tables["travel_groups"] += [
        (
            f"H{row_id}",
            row_id,
            [_generate_member(rng, "AAA"), _generate_member(rng, "BBB")],
        )
        for row_id in row_ids[::2]
    ]
    tables["candidates"] += [
        (
            row_id,
            f"H{row_ids[0]}",
            rng.choices(range(10), k=4),
            _generate_timestamp(rng),
        )
        for row_id in row_ids
    ]
    tables["timetable_changes"] += [
        (row_id, 1, _generate_flight_line(rng, "AAA", "HUB"), _generate_timestamp(rng))
        for row_id in row_ids[::20]
    ]
    tables["roster_entries"] += [
        (
            row_id,
            "crowd",
            3 * i,
            "Ana",
            rng.choice(_SERVED_ORIGINS[:3]),
            _generate_timestamp(rng),
        )
        for i, row_id in enumerate(row_ids)
    ]
    tables["plan_requests"] += [
        (row_id, f"H{row_ids[0]}", _generate_timestamp(rng)) for row_id in row_ids
    ]
    tables["bookings"] += [
        ("crowd", pos, "Ana", "AAA", *booking_fields, _generate_timestamp(rng))
        for pos in range(hot_rows)
    ]
    return tables


def _generate_timestamp(rng):
    return make_timestamp(7 * rng.randrange(12))


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_flight_line(rng, origin, dest):
    depart, arrive = (
        rng.choice(["{}:{}", "{}:{:02}", "{:02}:{:02}"]).format(
            rng.choice([0, 9, 10, 11, 23]), rng.choice([0, 45])
        )
        for _ in range(2)
    )
    price = rng.choice(
        ["100"] * 8 + ["145", "160", "+85", "0040", " 100", "0", "-1", "999999999"]
    )
    return rng.choice(["{}", "{}", "{}\r", "\t{} "]).format(
        f"{origin},{dest},{depart},{arrive},{price}"
    )


def _lines(rng):
    routes = [route.split() for route in _OTHER_ROUTES for _ in range(5)]
    for airport, (num_outbound, num_return) in _ROUTES.items():
        routes += [(airport, "HUB")] * num_outbound + [("HUB", airport)] * num_return
    for airport in ("AAA", "BBB", "CCC", "OUT"):
        routes += [(airport, "ALT"), ("ALT", airport)] * 3
    texts = [
        _generate_flight_line(rng, *route) for route in routes
    ] + MALFORMED_LINES * 2
    rng.shuffle(texts)
    return [(3_000_000_007 * (i - 20), text) for i, text in enumerate(texts)]


def _generate_member(rng, origin):
    return {"traveller": rng.choice(NAMES), "origin": origin}


def _groups(rng):
    member_lists = [None, [], [None], [_generate_member(rng, "AAA"), None]]
    member_lists += [
        [_generate_member(rng, "AAA"), _generate_member(rng, origin)]
        for origin in _UNSERVED_ORIGINS
    ]
    group_sizes = [1, 2, 3] * 7 + [5, 9, 20]
    member_lists += [
        [
            _generate_member(rng, origin)
            for origin in rng.choices(_SERVED_ORIGINS, k=size)
        ]
        for size in group_sizes
    ]
    group_ids = [f"G{i}" for i in range(len(member_lists) - 5)] + [
        "a,b",
        "g20",
        " G20",
        "～",
        "\U0001f600",
    ]
    return [
        (group_id, rng.randrange(-8, 12), members)
        for group_id, members in zip(group_ids, member_lists)
    ]


def _generate_candidates(rng, groups):
    rows = []
    for group_id, _, members in [*groups[:12], *groups[13:], ("unknown", 0, [None])]:
        num_genes = 2 * len(members or [])
        gene_lists = [
            rng.choices(range(upper_bound), k=num_genes)
            for upper_bound in [1, 1, 10, 10, 11] + [2, 3] * rng.randrange(12)
        ]
        gene_lists += [None, [], [0] * (num_genes + 1), [0] * (num_genes - 1)]
        gene_lists += [
            [0] * (num_genes - 1) + [last_gene] for last_gene in (None, -1, 10, 9)
        ]
        rows += [(group_id, genes, _generate_timestamp(rng)) for genes in gene_lists]
    rng.shuffle(rows)
    return [(5_000_000_011 * (i - 9), *row) for i, row in enumerate(rows)]


def _generate_changes(rng, lines):
    rows = []
    for change_id in range(-5, 150):
        line_no, text = rng.choice(
            [*lines[::2], (5, "FAR,HUB"), (6, "HUB,OUT"), (7, "AAA,HUB")]
        )
        origin, dest = [*text.strip().split(","), "HUB"][:2]
        repriced = f"{text.rpartition(',')[0]},77"
        new_texts = [
            None,
            text,
            repriced,
            rng.choice(MALFORMED_LINES),
            _generate_flight_line(rng, "BBB", dest),
            _generate_flight_line(rng, origin, dest),
        ]
        rows.append(
            (change_id, line_no, rng.choice(new_texts), _generate_timestamp(rng))
        )
    only_outbound_line_no = next(
        line_no for line_no, text in lines if "DDD,HUB" in text
    )
    return [
        *rows,
        (900, only_outbound_line_no, None, make_timestamp(99)),
        (901, 8, "HUB,OUT,9:00,10:00,5\n", make_timestamp(99)),
    ]


def _generate_entries(rng):
    origins = _SERVED_ORIGINS * 12 + _UNSERVED_ORIGINS
    member_keys = [
        (f"R{rng.randrange(25)}", 4 * rng.randrange(-1, 5)) for _ in range(110)
    ]
    return [
        (
            entry_id,
            *key,
            rng.choice(NAMES),
            rng.choice(origins),
            _generate_timestamp(rng),
        )
        for entry_id, key in enumerate(member_keys)
    ]


def _generate_requests(rng, groups):
    group_ids = [group_id for group_id, _, _ in groups] + ["nobody", "", " G13"]
    texts = [None, "", ",", "G14,G14,"] + [
        ",".join(rng.choices(group_ids, k=rng.randrange(1, 6))) for _ in range(20)
    ]
    return [
        (request_id, text, _generate_timestamp(rng))
        for request_id, text in enumerate(texts)
    ]


def _bookings(rng, groups, lines):
    def generate_leg(origin, dest):
        route_flights = [
            text.strip().split(",")
            for _, text in lines
            if text.strip().startswith(f"{origin},{dest},")
        ]
        _, _, depart, arrive, price = rng.choice(
            [fields for fields in route_flights if len(fields) == 5]
            or [_generate_flight_line(rng, origin, dest).strip().split(",")]
        )
        corrupted_legs = [
            ("7", depart, arrive),
            (price, "3:33", arrive),
            (f"{price} ", depart, arrive),
            (price, depart, None),
        ]
        return rng.choice(
            [(price, depart, arrive)] * 25
            + corrupted_legs
            + [(price, f"{depart}\n", arrive)]
        )

    rows = []
    for group_id, _, members in [*groups[:-2], ("unknown", 0, [None])]:
        origins = [member and member["origin"] for member in members or []]
        origins = rng.choice([origins] * 5 + [origins[1:], [*origins, "AAA"]])
        for pos, origin in enumerate(origins, start=rng.choice([0] * 9 + [-1, 1])):
            booking_fields = (
                *generate_leg(origin, "HUB"),
                *generate_leg("HUB", origin),
            )
            rows.append(
                (
                    group_id,
                    pos,
                    rng.choice(NAMES),
                    origin,
                    *booking_fields,
                    _generate_timestamp(rng),
                )
            )
    return rows
