"""Definitions and schemas of the surveillance input feeds."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
WHOLE = LongType()
INSTANT = TimestampType()

# Metadata added on delivery: the row's position in the source files and its arrival timestamp.
DELIVERY_COLUMNS = ("row_no", "received_at")


@dataclass(frozen=True, eq=False)
class Feed:
    """An input table definition: name, record ID column, CSV name and schema."""

    name: str
    id_column: str
    csv_name: str
    schema: StructType

    @property
    def fields(self) -> list[str]:
        """Names of the sender-provided columns, in schema order."""
        return [name for name in self.schema.names if name not in DELIVERY_COLUMNS]

    @property
    def date_fields(self) -> list[str]:
        """Names of the fields that hold date strings."""
        return [name for name in self.fields if name.endswith("_date")]

    @property
    def number_fields(self) -> list[str]:
        """Names of the double-typed measurement fields."""
        return [name for name in self.fields if self.schema[name].dataType == NUMBER]

    def subset(self, *names: str) -> StructType:
        """Return a schema containing only the named columns."""
        return StructType([self.schema[name] for name in names])


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CASES = Feed(
    name="cases",
    id_column="case_id",
    csv_name="cases_raw.csv",
    schema=_schema(
        row_no=WHOLE,
        case_id=TEXT,
        disease_code=TEXT,
        disease_name=TEXT,
        report_date=TEXT,
        onset_date=TEXT,
        report_source=TEXT,
        jurisdiction_id=TEXT,
        age_years=NUMBER,
        age_group=TEXT,
        sex=TEXT,
        race_ethnicity=TEXT,
        hospitalized=TEXT,
        icu_admission=TEXT,
        died=TEXT,
        case_status=TEXT,
        investigation_status=TEXT,
        close_date=TEXT,
        days_to_close=NUMBER,
        imported_flag=TEXT,
        outbreak_associated=TEXT,
        data_source=TEXT,
        completeness_score=NUMBER,
        received_at=INSTANT,
    ),
)

LAB_RESULTS = Feed(
    name="lab_results",
    id_column="lab_id",
    csv_name="lab_results_raw.csv",
    schema=_schema(
        row_no=WHOLE,
        lab_id=TEXT,
        case_id=TEXT,
        specimen_type=TEXT,
        collection_date=TEXT,
        result_date=TEXT,
        test_type=TEXT,
        result=TEXT,
        pathogen_detected=TEXT,
        lab_name=TEXT,
        days_to_result=NUMBER,
        received_at=INSTANT,
    ),
)

CONTACTS = Feed(
    name="contacts",
    id_column="contact_id",
    csv_name="contacts_raw.csv",
    schema=_schema(
        row_no=WHOLE,
        contact_id=TEXT,
        case_id=TEXT,
        contact_date=TEXT,
        exposure_setting=TEXT,
        contact_status=TEXT,
        became_case=TEXT,
        days_monitored=NUMBER,
        received_at=INSTANT,
    ),
)

JURISDICTIONS = Feed(
    name="jurisdictions",
    id_column="jurisdiction_id",
    csv_name="jurisdictions.csv",
    schema=_schema(
        jurisdiction_id=TEXT,
        jurisdiction_name=TEXT,
        region=TEXT,
        population_2022=WHOLE,
        urban_rural_class=TEXT,
        health_department_capacity=TEXT,
    ),
)

CASE_LINKS = Feed(
    name="case_links",
    id_column="link_id",
    csv_name="case_links.csv",
    schema=_schema(
        link_id=WHOLE,
        source_case_id=TEXT,
        linked_case_id=TEXT,
        exposure_setting=TEXT,
        link_date=TEXT,
    ),
)

CASE_FILE_LINES = Feed(
    name="case_file_lines",
    id_column="line_id",
    csv_name="case_files",
    schema=_schema(line_id=WHOLE, file_name=TEXT, line_no=WHOLE, line_text=TEXT),
)

# Senders may resend or amend records in these feeds, so IDs are not unique until the data is cleaned.
MESSAGE_FEEDS = (CASES, LAB_RESULTS, CONTACTS)
CORE_FEEDS = (*MESSAGE_FEEDS, JURISDICTIONS)
ALL_FEEDS = (*CORE_FEEDS, CASE_LINKS, CASE_FILE_LINES)
