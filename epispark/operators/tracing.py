"""Contact tracing coverage, outcome and workload metrics.

``summarized`` is a table of cases with their contact counts: either the output of ``with_contact_summary`` or the
analytical table.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    date_add,
    desc,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from epispark.definitions import BECAME_CASE, SERIES_KEYS
from epispark.functions.columns import (
    counts,
    holds,
    indicator,
    alias_columns,
    present,
    row_count,
    explode_rows,
    sum_where,
)
from epispark.functions.rates import percent, ratio
from epispark.operators.keys import keep_top_n
from epispark.operators.series import accumulate_changes
from epispark.operators.shapes import scalar_aggregate, with_share_of_total
from epispark.operators.skew import HotKeys, salted_join
from epispark.sources.workspace import checkpoint

_TRACED = "n_contacts_identified > 0"

# Caps the monitoring period to avoid overflow. A longer period would end after every valid date anyway.
_DAYS_IN_CALENDAR = date.max.toordinal()


def tracing_performance(summarized: DataFrame) -> DataFrame:
    """Compute completion, secondary attack and loss-to-follow-up rates per jurisdiction and disease."""
    return (
        summarized.where(holds(_TRACED) & present(*SERIES_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(
            row_count("total_cases_traced"),
            *alias_columns(
                total_contacts=F.sum("n_contacts_identified"),
                contacts_completed=F.sum("n_contacts_completed"),
                contacts_ltf=F.sum("n_lost_to_followup"),
                contacts_became_cases=F.sum("n_contacts_became_case"),
            ),
        )
        .withColumns(
            {
                "pct_contacts_completed": percent(
                    "contacts_completed", "total_contacts", 1
                ),
                "secondary_attack_rate": percent(
                    "contacts_became_cases", "total_contacts", 1
                ),
                "loss_to_followup_rate": percent("contacts_ltf", "total_contacts", 1),
            }
        )
    )


def coverage(summarized: DataFrame) -> DataFrame:
    """Compute the percentage of cases with traced contacts and the average contacts per traced case, by disease."""
    traced_cases = count_if(holds(_TRACED))
    total_contacts = F.sum("n_contacts_identified")
    return summarized.groupBy("disease_name").agg(
        row_count("total_cases"),
        *alias_columns(
            cases_with_contacts=traced_cases,
            pct_cases_traced=percent(traced_cases, count("*"), 1),
            total_contacts=total_contacts,
            avg_contacts_per_case=ratio(total_contacts, traced_cases, 1),
        ),
    )


def attack_rates(summarized: DataFrame) -> DataFrame:
    """Compute secondary attack and loss-to-follow-up rates by the source case's disease."""
    total, infected, lost = map(
        F.sum, ("n_contacts_identified", "n_contacts_became_case", "n_lost_to_followup")
    )
    return (
        summarized.where(_TRACED)
        .groupBy("disease_name")
        .agg(
            *alias_columns(
                total_contacts=total,
                became_cases=infected,
                secondary_attack_rate=percent(infected, total, 1),
                lost_to_followup=lost,
                loss_to_followup_rate=percent(lost, total, 1),
            )
        )
    )


def setting_mix(contacts: DataFrame) -> DataFrame:
    """Compute the share of contacts and the attack rate for each non-null exposure setting."""
    setting_counts = (
        contacts.where(present("exposure_setting"))
        .groupBy("exposure_setting")
        .agg(row_count("contact_count"), *counts(became_cases=BECAME_CASE))
    )
    return (
        with_share_of_total(setting_counts, "contact_count", "pct_of_total", 1)
        .select("exposure_setting", "contact_count", "pct_of_total", "became_cases")
        .withColumn("attack_rate", percent("became_cases", "contact_count", 1))
    )


def top_spreaders(summarized: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cases with the most secondary cases per disease and jurisdiction."""
    count_cols = alias_columns(
        secondary_cases="n_contacts_became_case", total_contacts="n_contacts_identified"
    )
    spreaders = summarized.select("case_id", *SERIES_KEYS, *count_cols).where(
        "secondary_cases > 0"
    )
    order_by = [desc("secondary_cases"), desc("total_contacts"), "case_id"]
    return keep_top_n(spreaders, SERIES_KEYS, order_by, top_n, "spreader_rank").select(
        "case_id",
        "disease_name",
        "jurisdiction_id",
        "spreader_rank",
        "secondary_cases",
        "total_contacts",
    )


def spread_concentration(summarized: DataFrame, share: float = 0.8) -> DataFrame:
    """Measure how concentrated secondary cases are among the traced cases of each disease.

    ``dispersion`` is the method-of-moments estimate of the negative binomial k. Smaller values indicate more
    superspreading, and it is null if the counts are not overdispersed. ``pct_top_spreaders`` is the smallest
    percentage of cases that accounts for ``share`` of the secondary cases.

    Tracers record contacts of unknown origin under one placeholder id, which would look like a superspreader. Each
    disease therefore has one row with ``scope`` 'all' and one with 'without_largest'. ``pct_from_largest`` is the
    highest percentage of secondary cases attributed to a single id.
    """
    secondary = col("n_contacts_became_case")
    cases = col("cases")
    is_largest = secondary == F.max(secondary).over(Window.partitionBy("disease_name"))
    scopes = [
        {"scope": lit("all"), "cases": cases},
        {"scope": lit("without_largest"), "cases": "but_largest"},
    ]
    window = Window.partitionBy("disease_name", "scope")
    preceding = window.orderBy(secondary.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining = F.sum(secondary * cases).over(window) * share - zeroifnull(
        F.sum(secondary * cases).over(preceding)
    )
    cases_needed = when(
        secondary > 0, least(cases, greatest(remaining / secondary, lit(0)))
    )
    n, total, sum_squares = (F.sum(cases * secondary**power) for power in range(3))
    excess_variance = n * sum_squares - total * total - n * total
    return (
        summarized.where(_TRACED)
        .groupBy("disease_name", secondary)
        .agg(row_count("cases"))
        .withColumn("but_largest", cases - indicator(is_largest))
        .select("disease_name", secondary, explode_rows(scopes))
        .where(cases > 0)
        .withColumn("needed", cases_needed)
        .groupBy("disease_name", "scope")
        .agg(
            *alias_columns(
                traced_cases=F.sum(cases),
                mean_secondary_cases=total / n,
                dispersion=when(excess_variance > 0, total * total / excess_variance),
                pct_without_spread=percent(sum_where(secondary == 0, cases), n),
                pct_top_spreaders=percent(F.sum("needed"), n),
                pct_from_largest=percent(F.max(secondary), total),
            )
        )
    )


def daily_workload(
    cases: DataFrame, contacts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Count the contacts under monitoring and those starting monitoring, per jurisdiction and day.

    ``hot_keys`` identifies the cases with very many contacts. If omitted, they are detected from the contacts.
    """
    monitoring_days = ceil(least("days_monitored", lit(_DAYS_IN_CALENDAR))).cast("int")
    monitored = contacts.where(
        present("contact_date") & (col("days_monitored") > 0)
    ).select(
        "contact_id",
        "case_id",
        *alias_columns(
            start="contact_date", end=date_add("contact_date", monitoring_days)
        ),
    )
    case_jurisdictions = cases.select("case_id", "jurisdiction_id")
    periods = checkpoint(
        salted_join(
            monitored,
            case_jurisdictions,
            "case_id",
            spread_by="contact_id",
            hot=hot_keys,
        )
        .groupBy("jurisdiction_id", "start", "end")
        .agg(row_count("size"))
    )
    deltas = (
        {"monitoring_date": "start", "contacts_monitored": "size", "started": "size"},
        {
            "monitoring_date": "end",
            "contacts_monitored": -col("size"),
            "started": lit(0),
        },
    )
    changes = periods.select("jurisdiction_id", explode_rows(deltas))
    return accumulate_changes(
        changes,
        ["jurisdiction_id"],
        "monitoring_date",
        scalar_aggregate(periods, F.max("start")),
    ).select(
        "jurisdiction_id",
        "monitoring_date",
        "contacts_monitored",
        *alias_columns(contacts_started="started_change"),
    )
