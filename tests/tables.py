"""Builders for test input tables. All rows, including the malformed ones, are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from epispark.definitions import AGE_GROUPS, VALID_CODES
from epispark.schemas import ALL_FEEDS, CASES, CONTACTS, LAB_RESULTS, Feed

START_TIMESTAMP = datetime(2020, 12, 1, tzinfo=timezone.utc)
HOT_CASE_ID = "CS-HOT"
CATCH_ALL_CASE_ID = "CS-001"


def create_arrow_table(feed: Feed, rows: list[dict]) -> pa.Table:
    """Build a table with the feed's schema, defaulting to unique IDs, sequential ``row_no`` and hourly ``received_at``."""
    rows_with_defaults = [
        {
            feed.id_column: f"ID-{n}",
            "row_no": n,
            "received_at": START_TIMESTAMP + timedelta(hours=n),
        }
        | row
        for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(feed.schema))


def create_feed_df(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(feed, rows), feed.schema)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for feed in ALL_FEEDS:
        pq.write_table(
            create_arrow_table(feed, tables.get(feed.name, [])),
            output_dir / f"{feed.name}.parquet",
        )
    return str(output_dir)


def make_weekly_cases(counts: list[int], first_week: date, **fields) -> list[dict]:
    """Build case rows for one disease and jurisdiction, with ``counts[i]`` cases in week ``i``."""
    return [
        {
            "disease_name": "Pox",
            "jurisdiction_id": "J1",
            "report_date": str(first_week + timedelta(weeks=week)),
        }
        | fields
        for week, count in enumerate(counts)
        for _ in range(count)
    ]


def format_csv_line(values, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def format_case_line(**fields) -> str:
    return format_csv_line(fields.get(name) for name in CASES.fields)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with nulls, duplicates, hot keys, ties, malformed values and weeks spanning year boundaries."""
    generator = _RandomRowGenerator(seed)
    return {
        "cases": generator.delivered([generator.case() for _ in range(900)]),
        "lab_results": generator.delivered([generator.lab() for _ in range(400)]),
        "contacts": generator.delivered([generator.contact() for _ in range(700)]),
        "jurisdictions": [
            {
                "jurisdiction_id": f"J{n}",
                "jurisdiction_name": f'Shire "{n}", Upper',
                "region": ("North", "Søuth")[n % 2],
                "population_2022": population,
                "urban_rural_class": "Mixed",
                "health_department_capacity": "Low",
            }
            for n, population in enumerate((80_000, 80_000, 0, 1_600_000), start=1)
        ],
        "case_links": [
            {
                "link_id": n,
                "source_case_id": generator.case_link(),
                "linked_case_id": generator.case_link(hot=0.02),
            }
            for n in range(350)
        ],
        "case_file_lines": [
            {
                "line_id": 100 * file_no + n,
                "file_name": f"f{file_no}.csv",
                "line_no": n,
                "line_text": generator.line(n),
            }
            for file_no, line_count in enumerate((90, 1, 60))
            for n in range(1, line_count + 1)
        ],
    }


class _RandomRowGenerator(random.Random):
    _BAD_DAYS = (
        *(
            "2021-02-30",
            "unknown",
            "2021-1-3",
            "01/03/2021",
            "13/01/2021",
            "20210103",
            "2021/01/03",
            "2021-01",
        ),
        *(
            " 2021-01-03",
            "2021-01-03\n",
            "2021-01-03 23:59:59",
            "2021-01-03 25:00:00",
            "２０２１-01-03",
        ),
        "0000-01-03",
    )
    _REMARK = ' said "no", then\\\r\nleft\n#\r é😀 '

    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random() < null_rate else value

    def day(self) -> str | None:
        if self.random() < 0.1:
            return self.choice(self._BAD_DAYS)
        year_start = date(self.choice((2021, 2021, 2022, 2023, 2024, 2025)), 1, 1)
        return self.maybe(
            str(
                min(
                    year_start + timedelta(days=self.randint(-35, 20)),
                    date(2024, 12, 31),
                )
            )
        )

    def code(self, feed: Feed, field: str) -> str | None:
        return self.maybe(
            self.choice((*VALID_CODES[feed][field] * 4, "y", "Y ", "Ｙ", "NA"))
        )

    def case_id(self) -> str:
        return f"CS-{self.randint(1, 450):03d}" + self.choice(
            ("",) * 20 + ("-DUP", "-DUP-DUP", " ", "-dup")
        )

    def case_link(self, hot: float = 1 / 3) -> str | None:
        return (
            CATCH_ALL_CASE_ID
            if self.random() < hot
            else self.maybe(self.choice((*[self.case_id()] * 60, HOT_CASE_ID)))
        )

    def delivered(self, rows: list[dict]) -> list[dict]:
        for row, row_no in zip(rows, self.sample(range(1, 3 * len(rows)), len(rows))):
            days = self.choice((0, 0, 366, 1096, 1461)) + self.randint(0, 60)
            delay = timedelta(
                days=days,
                hours=self.choice((0, 0, 13)),
                microseconds=self.choice((0, 0, 1)),
            )
            row.update(row_no=row_no, received_at=START_TIMESTAMP + delay)
        return rows

    def case(self) -> dict:
        return {
            **{field: self.code(CASES, field) for field in VALID_CODES[CASES]},
            **{field: self.day() for field in CASES.date_fields},
            "case_id": self.choices(
                (HOT_CASE_ID, CATCH_ALL_CASE_ID, self.case_id()), (33, 1, 66)
            )[0],
            "disease_code": self.maybe("X", 0.03),
            "disease_name": self.maybe(
                self.choice((*["Pox"] * 8, "pox", "Pox ", "Ｆlu", "😀", "Rash, red"))
            ),
            "report_source": self.choice(("Ward", "Ward", "NA", self._REMARK)),
            "jurisdiction_id": self.maybe(self.choice(("J1", "J1", "J2", "J3", "j1"))),
            "age_years": self.maybe(
                self.choice((-1, 0.3, 4.9, 5, 17.5, 18, 49.9, 64.1, 65, 120, 120.5))
            ),
            "age_group": self.maybe(self.choice((*AGE_GROUPS, "adult")), 0.4),
            "race_ethnicity": self.maybe(self.choice(("A", "b", 'Other ("mixed")'))),
            "days_to_close": self.maybe(
                self.choice((-3, -0.5, 0, 7, 7.5, 21, 22, 400))
            ),
            "data_source": self.maybe(self.choice(("Portal", "Paper"))),
            "completeness_score": self.maybe(
                self.choice((-1, 0, 62.5, 87.5, 87.5, 100, 100, 125))
            ),
        }

    def lab(self) -> dict:
        return {
            **{field: self.day() for field in LAB_RESULTS.date_fields},
            "lab_id": "LR-HOT" if self.random() < 0.2 else f"LR-{self.randint(1, 600)}",
            "case_id": self.case_link(),
            "specimen_type": self.maybe("Swab", 0.03),
            "test_type": self.maybe(self.choice(("Strip", "Culture")), 0.03),
            "result": self.choice(("Positive", self.code(LAB_RESULTS, "result"))),
            "pathogen_detected": self.maybe(self._REMARK, 0.9),
            "lab_name": self.maybe(self.choice(("Central", "Møll")), 0.03),
            "days_to_result": self.maybe(self.choice((-1, 0, 2.5))),
        }

    def contact(self) -> dict:
        return {
            "contact_id": (
                "CT-HOT" if self.random() < 0.2 else f"CT-{self.randint(1, 800)}"
            ),
            "case_id": self.case_link(),
            "contact_date": self.day(),
            "exposure_setting": self.maybe(
                self.choice(("Home", "Home", "Work", self._REMARK))
            ),
            "contact_status": self.maybe(
                self.choice(("Completed", "Under Monitoring", "Lost to Follow-up"))
            ),
            "became_case": self.code(CONTACTS, "became_case"),
            "days_monitored": self.maybe(self.choice((-1, 0, 0.2, 1, 14, 14.5, 1e300))),
        }

    def line(self, line_no: int) -> str:
        if line_no == 1:
            return "\ufeff" + format_csv_line(CASES.fields)
        case = self.case()
        values = [
            None if case[name] is None else " ".join(str(case[name]).splitlines())
            for name in CASES.fields
        ]
        edge_case_lines = (
            *(
                "",
                format_csv_line(CASES.fields),
                format_csv_line(values[:9]),
                format_csv_line([*values, "more"]),
                "," * 21,
            ),
            *(
                format_csv_line(values, csv.QUOTE_ALL),
                format_csv_line(values, csv.QUOTE_ALL)[:-1],
                'C"S' + format_csv_line(values),
            ),
            *(
                format_csv_line([*values[:7], number, *values[8:]])
                for number in ("1e3", " 7", "7.", "NaN", "-007")
            ),
            format_csv_line(["", *values[1:]], csv.QUOTE_ALL),
        )
        return (
            self.choice(edge_case_lines)
            if self.random() < 0.5
            else format_csv_line(values)
        )
