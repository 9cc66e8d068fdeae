"""Record version history (SCD Type 2) and change detection for batches of amendments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from epispark.functions.columns import (
    Condition,
    counts,
    alias_columns,
    row_count,
    explode_rows,
    sum_where,
)
from epispark.operators.keys import (
    ARRIVAL_ORDER,
    window_by_key,
    keep_first,
    latest_first,
    prefixed_key,
    with_sort_prefix,
)
from epispark.operators.skew import (
    bloom_prefilter,
    route_hot_keys,
    split_running_totals,
)
from epispark.operators.validation import find_duplicate_rows
from epispark.schemas import Feed


def versions(raw: DataFrame, key: str, tracked_cols: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a key's consecutive reports with equal ``tracked_cols``."""
    reports = with_sort_prefix(
        raw.select(key, *ARRIVAL_ORDER, struct(*tracked_cols).alias("state")), key
    )
    starts = route_hot_keys(
        reports,
        [key],
        lambda rows: _version_starts_by_window(rows, key),
        lambda rows: _version_starts_by_join(rows, key),
    )
    return starts.select(
        key,
        col("version_no").cast("int"),
        "state.*",
        *alias_columns(
            n_reports=coalesce("next.report_no", col("report_no_total") + 1)
            - col("report_no"),
            valid_from="received_at",
            valid_to=col("next.received_at"),
            is_current=col("next").isNull(),
        ),
    )


def _version_starts_by_window(reports: DataFrame, key: str) -> DataFrame:
    """Return each version's first report with its ``report_no``, ``version_no`` and the next version's start."""
    key_window = window_by_key(reports, [key])
    arrival_window = key_window.orderBy(*ARRIVAL_ORDER)
    return (
        reports.withColumns(
            {
                "report_no": row_number().over(arrival_window),
                "previous": lag("state").over(arrival_window),
            }
        )
        .withColumn("report_no_total", count("*").over(key_window))
        .where("state IS DISTINCT FROM previous")
        .withColumn("version_no", row_number().over(arrival_window))
        .withColumn(
            "next", lead(struct("report_no", "received_at")).over(arrival_window)
        )
    )


def _version_starts_by_join(reports: DataFrame, key: str) -> DataFrame:
    """Find version starts for hot keys too large for one task, using row-number self-joins instead of lag/lead."""
    numbered = split_running_totals(
        reports, [key], ARRIVAL_ORDER, {"report_no": lit(1)}
    )
    previous_states = numbered.select(
        key, *alias_columns(report_no=col("report_no") + 1, previous="state")
    )
    changed = numbered.join(previous_states, ["report_no", key], "left").where(
        "state IS DISTINCT FROM previous"
    )
    starts = split_running_totals(
        changed, [key], ["report_no"], {"version_no": lit(1)}
    ).drop("version_no_total")
    next_starts = starts.select(
        key,
        *alias_columns(
            version_no=col("version_no") - 1, next=struct("report_no", "received_at")
        ),
    )
    return starts.join(next_starts, ["version_no", key], "left")


def amendments(raw: DataFrame, feed: Feed) -> DataFrame:
    """Compare the first and latest rows of duplicate ids and count filled-in, changed and blanked values per field."""
    fields = [field for field in feed.fields if field != feed.id_column]
    values = struct(*(col(field).cast("string").alias(field) for field in fields))
    pairs = (
        {"field": lit(field), "was": col("first")[field], "now": col("latest")[field]}
        for field in fields
    )
    change_counts = counts(
        filled_in="was IS NULL AND now IS NOT NULL",
        changed="was != now",
        blanked="was IS NOT NULL AND now IS NULL",
    )
    return (
        find_duplicate_rows(raw, feed.id_column)
        .groupBy(*prefixed_key(raw, [feed.id_column]))
        .agg(
            *alias_columns(
                first=min_by(values, "row_no"),
                latest=max_by(values, struct(*ARRIVAL_ORDER)),
            )
        )
        .select(explode_rows(pairs))
        .groupBy("field")
        .agg(row_count("repeated_records"), *change_counts)
    )


def current_versions(rows: DataFrame, key: str) -> DataFrame:
    """Return the latest row for each key, by arrival order."""
    return keep_first(rows, [key], latest_first())


def build_changelog(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the ``incoming`` rows that become current (``sign`` 1) and the rows they supersede (``sign`` -1).

    ``incoming`` must have one row per key. Rows that are no newer than a stored version are ignored.
    A Bloom filter limits the shuffle of ``stored`` to the incoming keys plus a few false positives.
    """
    candidates = bloom_prefilter(stored, incoming, key, incoming.count()).withColumn(
        "_arriving", lit(False)
    )
    recency_window = window_by_key(incoming, [key]).orderBy(
        *latest_first(), "_arriving"
    )
    rank = row_number().over(recency_window)
    sign = when((rank == 1) & col("_arriving"), 1).when(
        (rank == 2) & lag("_arriving").over(recency_window), -1
    )
    return (
        candidates.unionByName(incoming.withColumn("_arriving", lit(True)))
        .withColumn("sign", sign)
        .where("sign IS NOT NULL")
        .drop("_arriving")
    )


def net_count_deltas(
    changelog: DataFrame, by: Sequence[str], conditions: Mapping[str, Condition]
) -> DataFrame:
    """Compute the net change in each conditional count per group from the output of ``build_changelog``."""
    return changelog.groupBy(*by).agg(
        *(
            sum_where(condition, "sign").alias(name)
            for name, condition in conditions.items()
        )
    )
