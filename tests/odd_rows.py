"""Edge-case rows for every input table. All data, including the malformed text, is synthetic.

Values are sampled from small pools so that nulls, ties, duplicates and boundary values often occur together.
"""

import csv
import io
from random import Random

from chalkbook.schemas import WEIGHT_LOG, WORKOUT_LOG, LogSpec
from tests.rows import make_entry, lift, reading, make_upload

_ATHLETES = (-7, 0, 1, 2**40)
_DAYS = (
    None,
    -20_200,
    -430,
    -63,
    0,
    0,
    1,
    2,
    6,
    7,
    14,
    15,
    28,
    30,
    211,
    212,
    226,
    275,
    302,
    303,
    304,
    2_000,
)
_DAY_TYPES = (
    None,
    "pull",
    "pull",
    " Pull",
    "abs",
    "legs",
    "push",
    "  ",
    "pull\t",
    "RÜCKEN",
)
_EXERCISES = (
    None,
    "",
    " ",
    "row",
    "row",
    "ROW ",
    "row (left)",
    "calf raise",
    "seated calf_raise",
    "Incline Chest Press",
    'dip, "ring"',
    "100%\\effort",
    "two\nlines",
    "null",
    "curl 💪",
    "curl ｆ",
)
_SIDES = (None, None, None, "left", "LEFT", "right", " ", "both")
_LIFT_WEIGHTS = (
    None,
    0,
    "0.01",
    "-0.01",
    -30,
    100,
    100,
    "100.01",
    110,
    "9999.99",
    "-9999.99",
)
_REPS = (None, 0, -6, 1, 5, 6, 6, 8, 9, 12, 2**31 - 1, -(2**31))
_BODY_WEIGHTS = (
    None,
    0,
    "0.35",
    "-180.25",
    "81.65",
    180,
    180,
    "180.15",
    "181.01",
    "999.99",
)
_MINUTES = (0, 0, 30, 60, 90.001, 125, 150, 179.5, 240, 1439, 1441, 20_000)
_INVALID_VALUES = (
    "2025-02-30",
    "2025",
    "6.0",
    "1e2",
    " ",
    "10000",
    "2147483648",
    "x" * 101,
)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows keyed by table name. Their IDs do not collide with those in the sample tables."""
    random = Random(5)
    return {
        "workout_log": [
            *(_random_lift(random) for _ in range(2_500)),
            lift(athlete=-1),
            lift(None, athlete=-3),
        ],
        "weight_log": [
            *(_random_reading(random) for _ in range(400)),
            reading(athlete=-2),
            reading(None, athlete=-3),
        ],
        "workout_feed": _random_feed(
            random, [_random_lift(random) for _ in range(500)]
        ),
        "weight_feed": _random_feed(
            random, [_random_reading(random) for _ in range(60)]
        ),
        "log_uploads": [
            make_upload(
                -number,
                _random_csv(random, WORKOUT_LOG, _random_lift),
                _random_csv(random, WEIGHT_LOG, _random_reading),
                athlete=random.choice((*_ATHLETES, -number)),
                minutes=random.choice(_MINUTES),
            )
            for number in range(1, 60)
        ],
        "exercise_plan": [
            ("row", None, None, None, None),
            ("ROW ", True, 9, 1, 2),
            ("", True, 0, 8, 5),
        ],
    }


def _random_lift(random: Random) -> tuple:
    choice = random.choice
    return lift(
        choice(_DAYS),
        choice(_LIFT_WEIGHTS),
        choice(_REPS),
        athlete=choice(_ATHLETES),
        day_type=choice(_DAY_TYPES),
        exercise=choice(_EXERCISES),
        side=choice(_SIDES),
        number=choice((None, -1, 1, 1, 1, 2, 3)),
    )


def _random_reading(random: Random) -> tuple:
    return reading(
        random.choice(_DAYS),
        random.choice(_BODY_WEIGHTS),
        athlete=random.choice(_ATHLETES),
    )


def _random_feed(random: Random, rows: list[tuple]) -> list[tuple]:
    entries = [
        make_entry(-number, random.choice(_MINUTES), row)
        for number, row in enumerate(rows, start=1)
    ]
    return entries + random.choices(entries, k=len(entries) // 5)


def _random_csv(random: Random, log: LogSpec, make_row) -> str | None:
    if random.random() < 0.1:
        return random.choice((None, ""))
    records = [
        dict(zip(log.columns, make_row(random)[1:], strict=True))
        for _ in range(random.randrange(6))
    ]
    if records and random.random() < 0.4:
        random.choice(records)[random.choice(log.columns)] = random.choice(
            _INVALID_VALUES
        )
    header = random.sample(
        [*log.columns, "notes"], k=len(log.columns) + random.choice((0, 1, 1))
    )
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        header,
        restval='felt "ok",\r\n\r\nmostly',
        extrasaction="ignore",
        lineterminator=random.choice(("\n", "\r\n", "\n\n")),
        quoting=random.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)),
    )
    writer.writeheader()
    writer.writerows(records + records[:1])
    return buffer.getvalue()
