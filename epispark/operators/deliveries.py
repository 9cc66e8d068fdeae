"""Validate, parse and merge the raw lines of delivered case files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    expr,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from epispark.functions.columns import counts, first_match, present
from epispark.functions.csv_records import (
    matches_layout,
    is_integer,
    is_number,
    record_fields,
    strict_number,
)
from epispark.functions.dates import strict_date
from epispark.operators.keys import join_on_id, keep_first
from epispark.operators.skew import lookup_join, bloom_prefilter
from epispark.schemas import CASES, Feed

# The first line of a file is its header.
IS_RECORD = "line_no != 1 AND line_text != ''"


def is_well_formed(feed: Feed = CASES) -> Column:
    """Check that a line has the feed's exact field count, valid quoting and only numbers in numeric fields."""
    return matches_layout(
        "line_text", (field in feed.number_fields for field in feed.fields)
    )


def parse_records(lines: DataFrame, feed: Feed = CASES) -> DataFrame:
    """Parse lines into the feed's fields by position and add a ``malformed`` flag, skipping headers and empty lines.

    Malformed lines retain any fields that could be parsed. If the quoting is invalid, all fields are null.
    """
    string_cols = {
        field: expr(f"nullif(get(_values, {index}), '')")
        for index, field in enumerate(feed.fields)
    }
    numeric_cols = {
        field: strict_number(string_cols[field]) for field in feed.number_fields
    }
    return (
        lines.where(IS_RECORD)
        .withColumn("_values", record_fields("line_text"))
        .withColumns(
            {**string_cols, **numeric_cols, "malformed": ~is_well_formed(feed)}
        )
        .drop("_values")
    )


def malformed_lines(lines: DataFrame, feed: Feed = CASES) -> DataFrame:
    """Return the unparsed lines that fail validation, excluding headers and empty lines."""
    return lines.where(IS_RECORD).where(~is_well_formed(feed))


def receipts(lines: DataFrame, feed: Feed = CASES) -> DataFrame:
    """Count the accepted, rejected (malformed) and skipped (header or empty) lines per file."""
    status = first_match(
        {"skipped": f"NOT ({IS_RECORD})", "accepted": is_well_formed(feed)},
        otherwise="rejected",
    )
    conditions = {
        f"{name}_lines": col("verdict") == name
        for name in ("accepted", "rejected", "skipped")
    }
    return (
        lines.withColumn("verdict", status)
        .groupBy("file_name")
        .agg(*counts(**conditions))
    )


def infer_types(lines: DataFrame, feed: Feed = CASES) -> DataFrame:
    """Count each column's values by type and infer the narrowest type that fits them all.

    Scans every well-formed record instead of sampling, so a single text value late in a file is not missed.
    """
    values = col("values")
    is_data_row = (array_size(values) == len(feed.fields)) & (
        get(values, 0) != feed.fields[0]
    )
    type_checks = {
        "empty": "value = ''",
        "integer": is_integer("value"),
        "decimal": is_number("value"),
        "date": present(strict_date("value")),
    }
    type_counts = (
        lines.where("line_no > 1")
        .select(record_fields("line_text").alias("values"))
        .select(posexplode(when(is_data_row, values)).alias("place", "value"))
        .select("place", first_match(type_checks, otherwise="text").alias("kind"))
        .groupBy("place")
        .agg(
            *counts(
                **{f"n_{kind}": col("kind") == kind for kind in (*type_checks, "text")}
            )
        )
    )
    inference_rules = {
        "string": "n_text > 0 OR (n_date > 0) = (n_integer + n_decimal > 0)",
        "date": "n_date > 0",
        "double": "n_decimal > 0",
    }
    column_names = posexplode(lit(feed.fields)).alias("place", "column_name")
    return (
        lines.sparkSession.range(1, numPartitions=1)
        .select(column_names)
        .join(type_counts, "place", "left")
        .fillna(0)
        .select((col("place") + 1).alias("column_position"), "*")
        .withColumns(
            {
                "inferred_type": first_match(inference_rules, "bigint"),
                "nullable": col("n_empty") > 0,
            }
        )
        .drop("place")
    )


def is_usable_case() -> Column:
    """Check that a line can be merged into the case table: well-formed, with a non-empty id in its first field."""
    return (
        (col("line_no") > 1) & is_well_formed() & ~col("line_text").rlike(r'\A(?:"")?,')
    )


def get_latest_case_records(lines: DataFrame) -> DataFrame:
    """Return the fields and ``line_id`` of the last usable line for each case."""
    records = parse_records(lines.where(is_usable_case())).select(
        *CASES.fields, "line_id"
    )
    return keep_first(records, ["case_id"], [desc("line_id")])


def detect_case_changes(
    stored: DataFrame, incoming: DataFrame, merge_no: int
) -> DataFrame:
    """Return the ``incoming`` cases that are new or changed, tagged with ``merge_action`` and ``merge_no``.

    ``stored`` holds the original cases under merge number 0, plus the changes from each later merge. It is
    prefiltered so that only rows for incoming ids are shuffled.
    """
    candidates = bloom_prefilter(stored, incoming, "case_id", incoming.count())
    current = keep_first(candidates, ["case_id"], [desc("merge_no")])
    record = struct(*incoming.columns)
    action = first_match(
        {"updated": "merge_action != 'inserted'"}, otherwise="inserted"
    )
    return (
        join_on_id(
            incoming,
            current.select("case_id", "merge_action", record.alias("was")),
            "case_id",
            how="left",
        )
        .where(~record.eqNullSafe(col("was")))
        .withColumns({"merge_action": action, "merge_no": lit(merge_no)})
        .drop("was")
    )


def merge_deliveries(stored: DataFrame) -> DataFrame:
    """Return each case as of its latest merge. The original rows are shuffled only if the deliveries are large."""
    upserts = stored.where("merge_no > 0")
    upserted_ids = upserts.select("case_id").distinct()
    unchanged = lookup_join(
        stored.where("merge_no = 0"),
        upserted_ids,
        "case_id",
        "left_anti",
        spread_by=None,
    )
    return unchanged.unionByName(keep_first(upserts, ["case_id"], [desc("merge_no")]))
