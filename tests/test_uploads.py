"""Tests for parsing and validating uploaded CSV text. The malformed files are synthetic."""

import csv
import io
from datetime import date
from random import Random

from chalkbook.schemas import UPLOADS_SCHEMA, WEIGHT_LOG, WORKOUT_LOG
from chalkbook.sources.uploads import (
    validate_files,
    parse_upload_lines,
    read_log_files,
    rejected_values,
    parse_text_records,
    select_typed_records,
)
from tests.compare import assert_same_rows
from tests.rows import (
    collect_column,
    make_df,
    lbs,
    make_upload,
    make_weight_csv,
    make_workout_csv,
)

INVALID_VALUE_CASES = [
    ("date", "2025", "malformed"),
    ("date", "2025-3-1", "malformed"),
    ("date", "2025-02-29", "malformed"),
    ("date", "0000-01-01", "malformed"),
    ("date", "2025-03-01 evening", "malformed"),
    ("date", "2025-03-01\n", "malformed"),
    ("reps", " ", "malformed"),
    ("reps", "6.0", "malformed"),
    ("reps", "\t6", "malformed"),
    ("reps", "٦", "malformed"),
    ("reps", "2147483648", "out_of_range"),
    ("set_number", "-" + "9" * 50, "out_of_range"),
    ("weight_lbs", ".", "malformed"),
    ("weight_lbs", "1e2", "malformed"),
    ("weight_lbs", "NaN", "malformed"),
    ("weight_lbs", "12,5", "malformed"),
    ("weight_lbs", "9999.995", "out_of_range"),
    ("weight_lbs", "9" * 60, "out_of_range"),
    ("side", " " + "x" * 10, "too_long"),
    ("exercise", "💪" * 101, "too_long"),
]

VALID_VALUE_CASES = [
    ("date", " 2024-02-29 ", date(2024, 2, 29)),
    ("date", "0001-01-01", date(1, 1, 1)),
    ("reps", " +6 ", 6),
    ("reps", "-2147483648", -(2**31)),
    ("reps", "0" * 50 + "7", 7),
    ("weight_lbs", "0", 0),
    ("weight_lbs", "5.", 5),
    ("weight_lbs", "+.5", lbs("0.5")),
    ("weight_lbs", "-1.005", lbs("-1.01")),
    ("weight_lbs", "9999.994" + "9" * 60, lbs("9999.99")),
    ("weight_lbs", "0" * 60 + "1", 1),
    ("side", " left" + " " * 20, " left     "),
    ("exercise", "💪" * 100, "💪" * 100),
]


def build_single_value_uploads(spark, cases):
    return make_df(
        spark,
        UPLOADS_SCHEMA,
        [
            make_upload(i, f'{name}\n"{text}"', athlete=i)
            for i, (name, text, _) in enumerate(cases)
        ],
    )


def generate_random_csv(rng):
    def generate_field():
        if rng.random() < 0.3:
            return (
                '"'
                + "".join(
                    rng.choices(
                        ['""', ",", "\n", "\r\n", "a", "\\"], k=rng.randrange(4)
                    )
                )
                + '"'
            )
        return "".join(
            rng.choices(
                ["a", " ", "é", "\\", 'b"', ";", "\t", "$1"], k=rng.randrange(3)
            )
        )

    header = rng.choices(
        [*WORKOUT_LOG.columns, '"reps"', "Reps", " date", ""], k=rng.randrange(9)
    )
    lines = [
        ",".join(header),
        *(
            ",".join(generate_field() for _ in range(rng.randrange(10)))
            for _ in range(6)
        ),
    ]
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    return text.rstrip("\r\n") if rng.random() < 0.5 else text


def test_parsed_records_match_stdlib_csv_reader(spark):
    rng = Random(11)
    csv_texts = [
        None,
        "",
        "\n",
        'reps\n""',
        *(generate_random_csv(rng) for _ in range(600)),
    ]
    expected = [
        (
            upload_id,
            record_no,
            *(record.get(name) or None for name in WORKOUT_LOG.columns),
        )
        for upload_id, text in enumerate(csv_texts)
        for record_no, record in enumerate(
            csv.DictReader(io.StringIO(text, newline="")), start=1
        )
    ]
    uploads_df = make_df(
        spark, "upload_id long, workout_csv string", enumerate(csv_texts)
    )
    assert_same_rows(parse_text_records(uploads_df, WORKOUT_LOG), expected)


def test_long_quoted_field_is_not_truncated(spark):
    long_value = 'a "quote",\n' * 100_000
    text = (
        'exercise,reps\n"' + long_value.replace('"', '""') + '",5' + ",surplus" * 50_000
    )
    (record,) = parse_text_records(
        make_df(spark, UPLOADS_SCHEMA, [make_upload(1, text)]), WORKOUT_LOG
    ).collect()
    assert (record.exercise, record.reps) == (long_value, "5")


def test_invalid_values_are_reported_and_fail_file_validation(spark):
    uploads_df = build_single_value_uploads(spark, INVALID_VALUE_CASES)
    assert_same_rows(
        rejected_values(uploads_df, WORKOUT_LOG).select(
            "column_name", "raw_value", "reason"
        ),
        INVALID_VALUE_CASES,
    )
    assert collect_column(
        validate_files(parse_upload_lines(uploads_df, WORKOUT_LOG)), "loadable"
    ) == [False] * len(INVALID_VALUE_CASES)


def test_boundary_values_are_accepted(spark):
    uploads_df = build_single_value_uploads(spark, VALID_VALUE_CASES)
    assert rejected_values(uploads_df, WORKOUT_LOG).collect() == []
    rows = (
        select_typed_records(parse_upload_lines(uploads_df, WORKOUT_LOG), WORKOUT_LOG)
        .orderBy("athlete_id")
        .collect()
    )
    assert [
        row[name] for row, (name, _, _) in zip(rows, VALID_VALUE_CASES, strict=True)
    ] == [value for _, _, value in VALID_VALUE_CASES]


def test_validation_rejects_only_missing_files_and_invalid_values(spark):
    csv_texts = [
        None,
        "",
        make_weight_csv(),
        "date;weight_lbs\nx;y",
        make_weight_csv("999.994", ""),
        make_weight_csv("999.995"),
    ]
    uploads_df = make_df(
        spark,
        UPLOADS_SCHEMA,
        [
            make_upload(upload_id, weight=text)
            for upload_id, text in enumerate(csv_texts)
        ],
    )
    validation_df = (
        validate_files(parse_upload_lines(uploads_df, WEIGHT_LOG))
        .orderBy("upload_id")
        .select("record_count", "loadable")
    )
    assert validation_df.collect() == [
        (0, False),
        (0, True),
        (0, True),
        (1, True),
        (2, True),
        (1, False),
    ]


def test_read_log_files_returns_one_upload_per_athlete_partition(spark, tmp_path):
    csv_texts = {
        (4, "workout"): make_workout_csv(5),
        (4, "weight"): make_weight_csv(180),
        (9, "workout"): make_workout_csv(6),
    }
    for (athlete_id, log_type), text in csv_texts.items():
        (tmp_path / f"athlete_id={athlete_id}").mkdir(exist_ok=True)
        (tmp_path / f"athlete_id={athlete_id}" / f"{log_type}_log.csv").write_text(text)
    uploads_df = read_log_files(spark, str(tmp_path)).select(
        "athlete_id", "workout_csv", "weight_csv"
    )
    assert_same_rows(
        uploads_df,
        [
            (4, make_workout_csv(5), make_weight_csv(180)),
            (9, make_workout_csv(6), None),
        ],
    )
