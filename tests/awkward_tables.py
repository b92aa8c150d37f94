"""Small versions of the standard tables, covering the edge cases their schemas allow.

All text, including the deliberately malformed lines, is synthetic. Sequence numbers include
negative and very large values, timestamps span the epoch and are out of order relative to ``seq``,
and the data is skewed toward one hot key.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from millrace.sources.tables import SCHEMAS
from tests.support import to_arrow_table, from_epoch_ms

WORDS = ["the"] * 8 + [
    "The",
    "THE",
    "",
    "",
    "a\tb",
    "x,y)",
    "c\rd",
    "Été",
    "été",
    "😀",
    "～",
]
WORDS += [
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{NO-BREAK SPACE}",
    "\N{BYTE ORDER MARK}mark",
    "null",
]
KEYS = ["a"] * 4 + ["b", "A", "", " a", "c", "😀", "～", None]
BAD_EVENT_LINES = [
    None,
    "",
    " ",
    "5",
    "5 ",
    " 5 a",
    "5\ta",
    "1.5 a",
    "5\n a",
    "٥ a",
    f"{2**63} a",
]


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> Path:
    """Write every standard table as Parquet. Those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return data_dir


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def random_seqs(count: int) -> list[int]:
        gaps = (choice([1, 1, 2, 64, 64, 64, 97, 2**50]) for _ in range(count - 1))
        return list(accumulate(gaps, initial=-(2**53)))

    def maybe_null(value: object) -> object:
        return choice([value] * 15 + [None])

    def random_sender() -> int | None:
        return choice([1, 1, 2, rng.randrange(100), None])

    def random_line() -> str:
        return " ".join(rng.choices(WORDS, k=rng.randrange(7)))

    def random_body() -> str | None:
        line_endings = ["\n", "\r\n", "\r\r\n", "\n\n", "", "\r"]
        text = "".join(
            random_line() + choice(line_endings) for _ in range(rng.randrange(5))
        )
        return choice([text] * 8 + [None, "\n"])

    def random_arrivals(count: int) -> list[tuple]:
        """Generate (seq, arrival time, event time) tuples over a few minutes spanning the epoch."""
        rows = []
        for index, seq in enumerate(random_seqs(count)):
            now_ms = -40_000 + index // 4 * 2_000
            event_ms = now_ms - choice(
                [0, 0, 1, 999, 1_000, 1_001, 3_000, 7_001, 14_000, 26_000, -1_000]
            )
            arrival_ms = now_ms + choice([0, 0.5, 199.999, 200, -0.001, -2_500, 2_500])
            rows.append(
                (
                    seq,
                    from_epoch_ms(arrival_ms),
                    event_ms if rng.random() < 0.97 else -(10**15),
                )
            )
        return rows

    def random_amount() -> int | None:
        return choice(
            [rng.randint(-7_000, 7_000)] * 8 + [None, 0, 2**53 + 1, -(2**53) - 3]
        )

    def random_record() -> tuple:
        return choice([*KEYS, "x,y", "l\nf", "c\r"]), choice(
            [1, -5, 2**31 - 1, -(2**31), None]
        )

    def random_event_line(event_ms: int) -> str | None:
        key = choice(KEYS) or ""
        variants = [f"{event_ms} {key}"] * 6 + [
            f"{event_ms:+025} {key}  ",
            f"{event_ms} {key} more fields",
        ]
        return choice([*variants, choice(BAD_EVENT_LINES)])

    def random_printed_line() -> str | None:
        valid = [
            f"({choice([*WORDS, '(', ','])},{rng.randint(-9, 9)})",
            str(rng.randrange(6)),
        ]
        invalid = [
            None,
            "(a,1",
            " (a,1)",
            "(a,1)\n",
            "(a,+1)",
            f"(a,{2**63})",
            "1" * 19,
            "-1",
            "3\n",
        ]
        return choice(valid * 4 + [choice(invalid), "007", "(l\nf,2)"])

    file_rows = [
        (
            n,
            choice("xxy"),
            choice("pqrstu"),
            from_epoch_ms(rng.randrange(8)),
            random_body(),
        )
        for n in range(40)
    ]
    printed_rows = [
        (job, n, rng.randrange(3), random_printed_line())
        for job in (1, 2)
        for n in range(80)
    ]
    tables = {
        "text_files": file_rows + file_rows[::5],
        "documents": [
            (n, random_body(), choice(["en", "de", None]), "web", 0) for n in range(20)
        ],
        "line_feed": [
            (seq, arrival_time, maybe_null(random_line()))
            for seq, arrival_time, _ in random_arrivals(160)
        ],
        "event_lines": [
            (seq, arrival_time, random_sender(), random_event_line(event_ms))
            for seq, arrival_time, event_ms in random_arrivals(400)
        ],
        "timed_events": [
            (
                seq,
                arrival_time,
                choice([0, 0, 1, 7]),
                random_sender(),
                choice(KEYS),
                maybe_null(event_ms),
                random_amount(),
            )
            for seq, arrival_time, event_ms in random_arrivals(400)
        ],
        "events": [
            (
                n // 2,
                maybe_null(from_epoch_ms(n * 900_000 + choice([-0.5, 0, 3_000]))),
                1,
                choice(KEYS),
                0.0,
                "",
            )
            for n in range(-30, 33)
        ],
        "readings": [
            (seq, choice([7] * 5 + [*range(-4, 6), None]), random_amount())
            for seq in random_seqs(400)
        ],
        "saved_averages": [
            (key, count, rng.randint(-99, 99))
            for key, count in [(7, 4), (0, 0), (1, 1), (2, 2), (-3, -2), (99, 3)]
        ],
        "sink_records": [(seq, *random_record()) for seq in random_seqs(400)],
        "saved_buffers": [
            (
                lane,
                choice(
                    [
                        None,
                        [],
                        [random_record()],
                        [random_record(), None, (None, None), random_record()],
                    ]
                ),
            )
            for lane in [-65, -1, 0, 1, 2, 3, 4, 5, 63, 64, 65, 66, 127, 128]
        ],
        "counter_runs": [
            (run_id, choice([5, 5, -1, 2**40]), choice([None, 0, -3, 1, 2, 9]))
            for run_id in random_seqs(41)
        ],
        "printed_lines": printed_rows + printed_rows[::3],
        "window_settings": [
            (1, "bounded", 10_000, 3_000, None, None),
            (2, "bounded", 1, 0, -1, ["a"]),
            (3, "periodic", 7_000, 1_000, 200, None),
            (4, "periodic", 10_000, 20_000, 5_000, []),
            (5, "punctuated", 10_000, -1, 0, ["", None, "b", "b"]),
            (6, "punctuated", 10_000, None, None, []),
            (7, "punctuated", 10_000, None, None, [None]),
            (8, "punctuated", 10_000, 0, 1, None),
            (9, "periodic", 10_000, 0, 0, None),
            (10, "bounded", 0, 0, None, None),
            (11, "bounded", 10_000, None, None, None),
            (12, "Bounded", 10_000, 0, None, None),
            (13, None, None, None, None, None),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def with_nanosecond_clock(tables: Mapping[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Return the tables with one sender's event times in nanoseconds, beyond double precision."""
    events = []
    for index, row in enumerate(sorted(tables["timed_events"], key=lambda row: row[0])):
        event_ns = 1_700_000_000_000_000_001 + index * 1_000_000_007
        events.append((*row[:5], event_ns, row[6]) if row[3] == 2 else row)
    return {**tables, "timed_events": events}
