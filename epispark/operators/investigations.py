"""Investigation timeliness and backlog metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    greatest,
    product,
    when,
)

from epispark.definitions import (
    CLOSURE_TARGET_DAYS,
    INVESTIGATION_CLOSED,
    INVESTIGATION_OPEN,
)
from epispark.functions.columns import (
    ColumnOrName,
    counts,
    holds,
    alias_columns,
    present,
    row_count,
    explode_rows,
    sum_where,
)
from epispark.functions.dates import week_end
from epispark.functions.rates import percent, rounded_mean
from epispark.operators.series import accumulate_changes
from epispark.operators.shapes import scalar_aggregate
from epispark.sources.workspace import checkpoint


def timeliness(
    cases: DataFrame, prompt_days: int = 7, target_days: int = CLOSURE_TARGET_DAYS
) -> DataFrame:
    """Compute the mean duration of closed investigations and how many met each target, per disease and jurisdiction."""
    days = col("days_to_close")
    on_target_col = f"closed_{target_days}d"
    conditions = {
        f"closed_{prompt_days}d": days <= prompt_days,
        on_target_col: days <= target_days,
        f"exceeded_{target_days}d": days > target_days,
    }
    return (
        cases.where(holds(INVESTIGATION_CLOSED) & present(days))
        .groupBy("disease_name", "jurisdiction_id")
        .agg(
            row_count("total_cases"),
            rounded_mean(days).alias("avg_days_to_close"),
            *counts(**conditions),
        )
        .withColumn("pct_meeting_target", percent(on_target_col, "total_cases", 1))
    )


def weekly_backlog(
    cases: DataFrame, target_days: int = CLOSURE_TARGET_DAYS
) -> DataFrame:
    """Count open and overdue investigations per jurisdiction as of each Sunday.

    A case is open from its report date (inclusive) to its close date (exclusive). A case without a close date
    stays open if its status is open, and is otherwise never counted.
    """
    report_date = col("report_date")
    close_date = col("close_date")
    is_still_open = close_date.isNull() & holds(INVESTIGATION_OPEN)
    event_weeks = alias_columns(
        opened=week_end(report_date),
        overdue=week_end(date_add(report_date, target_days + 1)),
        closed=when(is_still_open, None).otherwise(
            week_end(greatest(report_date, close_date))
        ),
    )
    intervals = checkpoint(
        cases.where(present(report_date))
        .groupBy("jurisdiction_id", *event_weeks)
        .agg(row_count("cases"), F.max(report_date).alias("last_report"))
    )

    def build_delta(
        week: ColumnOrName, open_sign: int = 0, overdue_sign: int = 0
    ) -> dict[str, Column]:
        case_count = col("cases")
        return {
            "week_end": week,
            "open_cases": case_count * open_sign,
            "overdue_cases": case_count * overdue_sign,
        }

    overdue_end_week = when(present("closed"), greatest("closed", "overdue"))
    deltas = (
        build_delta("opened", open_sign=1),
        build_delta("closed", open_sign=-1),
        build_delta("overdue", overdue_sign=1),
        build_delta(overdue_end_week, overdue_sign=-1),
    )
    changes = intervals.select("jurisdiction_id", explode_rows(deltas)).where(
        present("week_end")
    )
    backlog = accumulate_changes(
        changes,
        ["jurisdiction_id"],
        "week_end",
        scalar_aggregate(intervals, F.max("last_report")),
        step=7,
    )
    return backlog.select("jurisdiction_id", "week_end", "open_cases", "overdue_cases")


def closure_curves(cases: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier percentage of investigations still open by days since report, per jurisdiction.

    Averaging only closed investigations is biased in favour of jurisdictions that leave difficult ones open.
    Open investigations are therefore right-censored at the latest report date and count as at risk until then.
    """
    duration = datediff("close_date", "report_date")
    open_since = when(
        col("close_date").isNull() & holds(INVESTIGATION_OPEN), col("report_date")
    )
    intervals = checkpoint(
        cases.groupBy(
            "jurisdiction_id", *alias_columns(took=duration, open_since=open_since)
        ).agg(row_count("cases"), F.max("report_date").alias("last_report"))
    )
    observed_days = coalesce(
        "took",
        datediff(scalar_aggregate(intervals, F.max("last_report")), "open_since"),
    )
    duration_window = Window.partitionBy("jurisdiction_id").orderBy("days")
    return (
        intervals.withColumn("days", observed_days)
        .where("days >= 0")
        .groupBy("jurisdiction_id", "days")
        .agg(
            *alias_columns(
                leaving=F.sum("cases"), closed=sum_where(present("took"), "cases")
            )
        )
        .withColumn(
            "at_risk", F.sum("leaving").over(duration_window.orderBy(desc("days")))
        )
        .where("closed > 0")
        .withColumn(
            "pct_still_open",
            100 * product(1 - col("closed") / col("at_risk")).over(duration_window),
        )
        .select("jurisdiction_id", "days", "at_risk", "closed", "pct_still_open")
    )
