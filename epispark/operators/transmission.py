"""Transmission chain analysis based on the case links recorded by investigators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sqrt,
    struct,
)

from epispark.functions.columns import (
    counts,
    alias_columns,
    present,
    row_count,
    sum_where,
    sums,
)
from epispark.functions.dates import utc_day, week_start
from epispark.functions.rates import ratio, percent_of_group
from epispark.operators.distributions import describe_counts, value_counts
from epispark.operators.graphs import connected_components, distances_from_roots
from epispark.operators.keys import select_by_id
from epispark.operators.skew import find_hot_keys, salted_join
from epispark.sources.workspace import checkpoint

_MAX_DAYS_FROM_REPORT = 365


def valid_edges(links: DataFrame) -> DataFrame:
    """Return links as ``source`` and ``target`` edges, dropping self-loops and null ids but keeping duplicates."""
    edges = links.select(
        *alias_columns(source="source_case_id", target="linked_case_id")
    )
    return edges.where("source != target")


def linked_pairs(
    links: DataFrame, cases: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return distinct links between known cases, with their ``fields`` in ``source_case`` and ``target_case``."""
    edges = valid_edges(links)
    hot_keys = find_hot_keys(
        edges.select(explode(array("source", "target")).alias("end")), ["end"]
    )
    pairs = edges.distinct()
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        case_details = select_by_id(
            cases, "case_id", endpoint, struct(*fields).alias(f"{endpoint}_case")
        )
        pairs = salted_join(
            pairs, case_details, endpoint, spread_by=other_endpoint, hot=hot_keys
        )
    return pairs


def clusters(links: DataFrame) -> DataFrame:
    """Assign each linked case to a cluster: its connected component in the undirected link graph."""
    return connected_components(valid_edges(links)).toDF(
        "case_id", "cluster_id", "cluster_size"
    )


def generations(links: DataFrame) -> DataFrame:
    """Return each linked case's nearest index case, transmission generation and number of direct infections."""
    return distances_from_roots(valid_edges(links)).select(
        *alias_columns(
            case_id="node",
            generation="distance",
            index_case_id="root",
            direct_cases="out_degree",
        )
    )


def jurisdiction_flows(links: DataFrame, cases: DataFrame) -> DataFrame:
    """Count infections between and within jurisdictions, by the source case's disease."""
    group_cols = alias_columns(
        disease_name=col("source_case.disease_name"),
        source_jurisdiction=col("source_case.jurisdiction_id"),
        linked_jurisdiction=col("target_case.jurisdiction_id"),
    )
    return (
        linked_pairs(
            links,
            cases.where(present("jurisdiction_id")),
            ["disease_name", "jurisdiction_id"],
        )
        .groupBy(*group_cols)
        .agg(row_count("infections"))
        .withColumn(
            "pct_of_source",
            percent_of_group("infections", ["disease_name", "source_jurisdiction"]),
        )
    )


def serial_intervals(links: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute quartiles of the serial interval (days from source onset to secondary case onset) per disease."""
    interval_counts = checkpoint(_interval_counts(links, cases))
    negative = interval_counts.groupBy("disease_name").agg(
        sum_where("value < 0", "frequency").alias("negative_pairs")
    )
    return (
        describe_counts(interval_counts, ["disease_name"], method="lowest")
        .join(negative, "disease_name")
        .select(
            "disease_name",
            col("n").alias("pairs"),
            "negative_pairs",
            *alias_columns(p25_days="p25", median_days="p50", p75_days="p75"),
        )
    )


def has_plausible_onset(cases: DataFrame) -> Column:
    """Return a condition that is false if onset is over a year from the report date, as with placeholder dates.

    Falls back to the received date, if available, when the report date is null.
    """
    ref_date = (
        coalesce("report_date", utc_day("received_at"))
        if "received_at" in cases.columns
        else "report_date"
    )
    return coalesce(
        F.abs(datediff(ref_date, "onset_date")) <= _MAX_DAYS_FROM_REPORT, lit(True)
    )


def reproduction_numbers(
    links: DataFrame, cases: DataFrame, infectious_days: int = 28
) -> DataFrame:
    """Estimate the instantaneous reproduction number per disease and onset week (Cori et al., 2013).

    Each case's infectiousness is distributed over the ``infectious_days`` after onset according to the disease's
    observed serial intervals. The estimate is null for weeks with no infectious cases. Cases that are not
    ``plausible`` are counted as ``implausible_onsets`` in their week and excluded from all estimates.
    """
    interval_weights = (
        _interval_counts(links, cases.where("plausible"))
        .where(col("value").between(1, infectious_days))
        .withColumn(
            "weight",
            ratio(
                "frequency", F.sum("frequency").over(Window.partitionBy("disease_name"))
            ),
        )
    )
    conditions = {"onsets": "plausible", "implausible_onsets": "NOT plausible"}
    daily_keys = ["disease_name", "onset_date"]
    daily = checkpoint(
        cases.where(present(*daily_keys))
        .groupBy(*daily_keys)
        .agg(*counts(**conditions))
    )
    onsets = daily.groupBy(
        "disease_name", week_start("onset_date").alias("week_start")
    ).agg(*sums(*conditions))
    infectiousness = (
        daily.where("onsets > 0")
        .join(interval_weights, "disease_name")
        .groupBy(
            "disease_name",
            week_start(date_add("onset_date", "value")).alias("week_start"),
        )
        .agg(F.sum(col("onsets") * col("weight")).alias("infectiousness"))
    )
    weekly = onsets.join(infectiousness, ["disease_name", "week_start"], "left")
    return weekly.withColumns(
        {
            "reproduction_number": ratio("onsets", "infectiousness"),
            "standard_error": ratio(sqrt("onsets"), "infectiousness"),
        }
    )


def _interval_counts(links: DataFrame, cases: DataFrame) -> DataFrame:
    fields = ["disease_name", "onset_date"]
    intervals = (
        linked_pairs(links, cases.where(present(*fields)), fields)
        .where("source_case.disease_name = target_case.disease_name")
        .selectExpr(
            "source_case.disease_name",
            "datediff(target_case.onset_date, source_case.onset_date) AS days",
        )
    )
    return value_counts(intervals, "days", ["disease_name"])
