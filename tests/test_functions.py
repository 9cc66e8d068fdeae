"""Tests for column expressions. All malformed dates and lines are synthetic."""

import csv
import random
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from epispark.functions.csv_records import matches_layout, record_fields, strict_number
from epispark.functions.dates import (
    epi_week,
    lenient_date,
    strict_date,
    week_end,
    week_start,
)
from epispark.functions.moments import Moments
from epispark.functions.rates import percent
from epispark.operators.shapes import literal_table
from tests.tables import format_csv_line


def apply_to_strings(spark, column_fn, texts) -> list:
    return [
        row[0]
        for row in literal_table(spark, zip(texts), "text string")
        .select(column_fn("text"))
        .collect()
    ]


def test_strict_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02",
        "2024-02-2T",
        "0000-01-01",
        None,
    ]
    assert apply_to_strings(spark, strict_date, ["2024-02-29", *invalid]) == [
        date(2024, 2, 29)
    ] + [None] * len(invalid)


def test_lenient_date_parses_supported_formats(spark):
    valid = [
        "2022-03-07",
        "2022-3-7",
        " 2022-03-07 ",
        "2022-03-07 23:59:59",
        "2022/03/07",
        "03/07/2022",
        "20220307",
    ]
    invalid = [
        "27/03/2022",
        "3/7/2022",
        "2022-03-07 24:00:00",
        "2022-03-07T10:00:00",
        "\t2022-03-07",
        "20220230",
    ]
    assert apply_to_strings(spark, lenient_date, valid + invalid) == [
        date(2022, 3, 7)
    ] * len(valid) + [None] * len(invalid)


def test_weeks_match_iso_calendar(spark):
    days = [date(2019, 12, 20) + timedelta(days=n) for n in range(2_600)]
    weeks_df = literal_table(spark, zip(days), "day date").select(
        *epi_week("day").values(), week_start("day"), week_end("day")
    )
    for day, row in zip(days, weeks_df.collect()):
        year, week, weekday = day.isocalendar()
        monday = day - timedelta(days=weekday - 1)
        assert tuple(row) == (
            year,
            week,
            f"{year}-W{week:02d}",
            monday,
            monday + timedelta(days=6),
        )


def test_calendar_basis_assigns_january_first_to_calendar_year(spark):
    week_columns = epi_week(lit(date(2022, 1, 1)), "calendar")
    assert tuple(spark.range(1).select(*week_columns.values()).first()) == (
        2022,
        52,
        "2022-W52",
    )


def test_percent_rounds_half_away_from_zero(spark):
    for numerator, rounded in (
        spark.range(-2_000, 2_001).select("id", percent("id", lit(2_000), 1)).collect()
    ):
        tenths = int(Fraction(1_000 * abs(numerator), 2_000) + Fraction(1, 2))
        assert abs(rounded) == tenths / 10
    assert spark.range(1).select(percent("id", "id", 1)).first()[0] is None


@pytest.mark.parametrize(("count", "above"), [(5, False), (6, True), (0, False)])
def test_exceeded_by_threshold_is_exclusive(spark, count, above):
    baseline = Moments(lit(4), lit(4), lit(16))  # Weekly counts of 0, 0, 0 and 4.
    assert (
        spark.range(1).select(baseline.exceeded_by(lit(count), 2)).first()[0] is above
    )


def test_record_fields_parses_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a,"\\ é', k=rng.randint(0, 4))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['",' * 50_000, "end"])
    lines = [
        format_csv_line(record, rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)))
        for record in records
    ]
    assert apply_to_strings(spark, record_fields, lines) == records


def test_record_fields_returns_null_for_malformed_quoting(spark):
    assert (
        apply_to_strings(
            spark, record_fields, ['a,"b', 'a"b,c', '"a"b,c', '"a" ,c', '"a""']
        )
        == [None] * 5
    )


def test_numeric_fields_accept_only_plain_decimals(spark):
    texts = ["-07.50", "1e3", " 7", "7.", ".5", "+1", "NaN", "７", "7\n"]
    assert apply_to_strings(spark, strict_number, texts) == [-7.5] + [None] * 8
    lines = ["x,", 'x,"1.5"', "x,1,", "x", "x,one"]
    assert apply_to_strings(
        spark, lambda line: matches_layout(line, [False, True]), lines
    ) == [True, True, False, False, False]
