"""Reporting delay metrics and nowcasting of recent case counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    percentile_approx,
    product,
    sequence,
    try_divide,
    unix_micros,
    when,
)

from epispark.functions.columns import (
    alias_columns,
    present,
    row_count,
    explode_rows,
    sum_where,
)
from epispark.functions.dates import (
    MICROS_PER_DAY,
    strict_date,
    utc_day,
    utc_midnight,
    week_start,
    weeks_between,
)
from epispark.functions.rates import percent
from epispark.operators.keys import ARRIVAL_ORDER, keep_first, prefixed_key

DELAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def delay_counts(raw: DataFrame) -> DataFrame:
    """Count cases by disease, report week and delay in weeks until their first row was received."""
    delay = greatest(weeks_between("report_date", utc_day("received_at")), lit(0))
    return (
        keep_first(
            raw.withColumn("report_date", strict_date("report_date")),
            ["case_id"],
            ARRIVAL_ORDER,
        )
        .where(present("disease_name", "report_date"))
        .groupBy(
            "disease_name",
            *alias_columns(week_start=week_start("report_date"), delay_weeks=delay),
        )
        .agg(row_count("case_count"))
    )


def reporting_triangle(raw: DataFrame) -> DataFrame:
    """Extend ``delay_counts`` with the cumulative count and percentage of a week's cases received by each delay."""
    week_window = Window.partitionBy("disease_name", "week_start")
    running_total = F.sum("case_count").over(week_window.orderBy("delay_weeks"))
    metrics = {
        "known_so_far": running_total,
        "pct_known": percent(running_total, F.sum("case_count").over(week_window)),
    }
    return delay_counts(raw).withColumns(metrics)


def nowcast(raw: DataFrame, as_of: date, n_weeks: int = 8) -> DataFrame:
    """Estimate counts for the last ``n_weeks`` from data received before ``as_of``, adjusting for late reports.

    Uses the chain-ladder method: development factors between consecutive delay weeks are estimated from
    older weeks, and each recent week's count is multiplied by its remaining factors.
    """
    last_day = lit(as_of - timedelta(days=1))
    received = raw.where(col("received_at") < utc_midnight(lit(as_of))).withColumn(
        "report_date", when(strict_date("report_date") <= last_day, col("report_date"))
    )
    development_factor = try_divide(
        sum_where("age > step AND delay_weeks <= step + 1", "case_count"),
        sum_where("age > step AND delay_weeks <= step", "case_count"),
    )
    remaining_steps_window = Window.partitionBy("disease_name").orderBy(desc("step"))
    return (
        delay_counts(received)
        .withColumn("age", weeks_between("week_start", last_day))
        .withColumn("step", explode(sequence(lit(0), lit(n_weeks - 1))))
        .groupBy("disease_name", "step")
        .agg(
            *alias_columns(
                known_count=sum_where("age = step", "case_count"),
                factor=coalesce(development_factor, lit(1.0)),
            )
        )
        .select(
            "disease_name",
            date_sub(week_start(last_day), col("step") * 7).alias("week_start"),
            "known_count",
            (col("known_count") * product("factor").over(remaining_steps_window)).alias(
                "nowcast_count"
            ),
        )
    )


def delay_quantiles(cases: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute approximate quantiles of the onset-to-report and report-to-receipt delays, in days.

    The relative rank error is at most ``1 / accuracy``. Quantile sketches are merged before the shuffle,
    so their size is nearly independent of group size.
    """
    receipt_delay_micros = unix_micros("received_at") - unix_micros(
        utc_midnight("report_date")
    )
    measures = {
        "onset_to_report": datediff("report_date", "onset_date").cast("double"),
        "report_to_receipt": receipt_delay_micros / MICROS_PER_DAY,
    }
    group_keys = ["measure", "disease_name", "jurisdiction_id"]
    quantiles = percentile_approx("days", list(DELAY_QUANTILES.values()), accuracy)
    return (
        cases.select(
            "*",
            explode_rows(
                {"measure": lit(name), "days": days} for name, days in measures.items()
            ),
        )
        .where("days >= 0")
        .groupBy(*prefixed_key(cases, group_keys))
        .agg(row_count("n"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(DELAY_QUANTILES)}
        )
        .select(*group_keys, "n", *DELAY_QUANTILES)
    )
