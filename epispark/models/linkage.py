"""Record linkage to detect duplicate cases entered under unrelated IDs.

Two cases are match candidates if they share a disease and jurisdiction and were reported within a few days of
each other. Each agreeing field is weighted by its surprisal in bits, so rare values score higher than common
ones and missing values score zero. Candidates match if either:

- they agree on every field except at most two that are missing from one of them, regardless of case volume; or
- they differ in at most two scored fields and score high enough to identify one case among that week's cases.
  Conflicting values require a higher score than missing values.

Blocking avoids pairwise comparison. Each case gets one signature per combination of fields that can be omitted,
and adjacent cases with the same signature are linked. This yields the same connected components as comparing
all pairs.
"""

import json
import math
import operator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    expr,
    from_json,
    least,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from epispark.definitions import SERIES_KEYS
from epispark.functions.columns import (
    count_true,
    alias_columns,
    present,
    row_count,
    explode_rows,
)
from epispark.operators.cleaning import base_id
from epispark.operators.graphs import connected_components
from epispark.operators.keys import keep_top_n
from epispark.operators.series import aggregate_by_report_week
from epispark.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    with_group_aggregates,
)
from epispark.sources.workspace import checkpoint, temporary_table

# Scored fields and their prior weights. Each value has a prior frequency of 1 in 2 ** bits cases.
PRIOR_BITS = {
    "age_years": 6,
    "days_to_close": 5,
    "onset_date": 3,
    "race_ethnicity": 2,
    "report_source": 2,
    "investigation_status": 2,
    "sex": 1,
    "case_status": 1,
}
PRIOR_CASES = 100
# These fields are too uninformative to score, but near-exact matches must also agree on them.
FLAGS = (
    "hospitalized",
    "icu_admission",
    "died",
    "imported_flag",
    "outbreak_associated",
)
# Cases that agree on every field match unless they are too sparse to reach this score.
NEAR_MATCH_BITS = 15
# Reduction in the margin, in bits, when cases differ only by values missing from one of them.
MISSING_ALLOWANCE_BITS = 3

_MAX_DIFFERENCES = 2
_MAX_FREQUENT_VALUES = 200


def find_duplicate_groups(
    cases: DataFrame, max_days_apart: int = 3, margin_bits: int = 11
) -> DataFrame:
    """Group matching cases transitively and compare each one with the first case in its group.

    ``match_score`` is the agreement with that case in bits, and ``conflicting_fields`` counts fields with
    differing non-null values. ``is_resubmission`` flags IDs with a copy suffix, and ``unrelated_ids`` is false
    when the whole group shares one base ID. Cases missing a disease, jurisdiction or report date are never
    matched.
    """
    key_cols = [*SERIES_KEYS, "report_date"]
    with temporary_table(
        cases.where(present(*key_cols)).select(
            "case_id", *key_cols, *PRIOR_BITS, *FLAGS
        )
    ) as records:
        weights = compute_match_weights(records)
        groups = connected_components(
            _link_records(records, weights, max_days_apart, margin_bits)
        )
        members = groups.toDF("case_id", "group_id", "group_size")
        hot_keys = find_hot_keys(members, ["group_id"])
        group_aggs = {"unrelated_ids": F.max(base_id("case_id") != base_id("group_id"))}
        members = with_group_aggregates(
            members, ["group_id"], group_aggs, hot_keys
        ).join(records, "case_id")
        reference_cases = records.select(
            *alias_columns(group_id="case_id", first=struct(*PRIOR_BITS))
        )
        field_matches = {
            field: col(field) == col("first")[field] for field in PRIOR_BITS
        }
        comparison_cols = alias_columns(
            match_score=reduce(
                operator.add,
                (
                    when(field_matches[field], weights[field]).otherwise(0)
                    for field in weights
                ),
            ),
            conflicting_fields=count_true(
                ~is_match for is_match in field_matches.values()
            ),
            is_resubmission=col("case_id") != base_id("case_id"),
        )
        joined = salted_join(
            members, reference_cases, "group_id", spread_by="case_id", hot=hot_keys
        )
        return checkpoint(
            joined.select(
                "case_id",
                "group_id",
                "group_size",
                *key_cols,
                *comparison_cols,
                "unrelated_ids",
            )
        )


def compute_match_weights(records: DataFrame) -> dict[str, Column]:
    """Return each scored field's match weight: the surprisal of its value in bits, or null if missing.

    Values outside a field's top ``_MAX_FREQUENT_VALUES`` get the weight of the rarest value in that set.
    ``onset_date`` keeps its prior, because overall frequencies overstate how rare an onset date is among
    cases reported around the same time.
    """
    counted_fields = [field for field in PRIOR_BITS if field != "onset_date"]
    values = records.select(
        explode_rows(
            {"field": lit(field), "value": col(field).cast("string")}
            for field in counted_fields
        )
    )
    frequencies = (
        values.where(present("value")).groupBy("field", "value").agg(row_count("n"))
    )
    top_values = keep_top_n(
        frequencies, ["field"], [desc("n"), "value"], _MAX_FREQUENT_VALUES, "rank"
    ).collect()

    def build_weight_expr(field: str) -> Column:
        value_counts = {row.value: row.n for row in top_values if row.field == field}
        pseudocount = PRIOR_CASES / 2 ** PRIOR_BITS[field]
        total = sum(value_counts.values()) + PRIOR_CASES
        surprisal = {
            value: math.log2(total / (n + pseudocount))
            for value, n in value_counts.items()
        }
        weight = from_json(lit(json.dumps(surprisal)), "map<string, double>")[
            col(field).cast("string")
        ]
        return when(
            present(field),
            coalesce(weight, lit(max(surprisal.values(), default=PRIOR_BITS[field]))),
        )

    return {field: build_weight_expr(field) for field in PRIOR_BITS}


def compute_match_thresholds(cases: DataFrame, margin_bits: int) -> DataFrame:
    """Compute the ``required`` score per series: the bits needed to identify a case in its week, plus a margin."""
    weighted_weekly_count = F.sum(col("case_count") ** 2) / F.sum("case_count")
    return (
        aggregate_by_report_week(cases, SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg((log2(weighted_weekly_count) + margin_bits).alias("required"))
    )


def _link_records(
    records: DataFrame,
    weights: dict[str, Column],
    max_days_apart: int,
    margin_bits: int,
) -> DataFrame:
    series_key = struct(*SERIES_KEYS).alias("series")
    thresholds = checkpoint(
        compute_match_thresholds(records, margin_bits).select(series_key, "required")
    )
    dedup_keys = [*SERIES_KEYS, "report_date", *PRIOR_BITS, *FLAGS]
    keyed_records = with_group_aggregates(
        records, dedup_keys, {"first_alike": F.min("case_id")}
    ).select("*", series_key)
    scored = checkpoint(
        lookup_join(keyed_records, thresholds, "series", spread_by="case_id")
        .select(
            *("case_id", "first_alike", "report_date", "required"),
            *alias_columns(
                series=xxhash64("series"),
                flags=xxhash64(*(coalesce(flag, lit("")) for flag in FLAGS)),
                hashes=array(*(xxhash64(lit(field), field) for field in PRIOR_BITS)),
                bits=array(*weights.values()),
                lenient=col("required") - MISSING_ALLOWANCE_BITS,
            ),
        )
        .withColumn(
            "score",
            expr("aggregate(bits, 0D, (total, more) -> total + zeroifnull(more))"),
        )
        .withColumn(
            "whole", expr("aggregate(hashes, series, (whole, one) -> whole ^ one)")
        )
        .where(col("score") >= least("lenient", lit(NEAR_MATCH_BITS)))
    )
    # Link exact duplicates (including report date) directly, and build signatures only for the first of each set.
    exact_edges = scored.where("case_id != first_alike").select(
        *alias_columns(source="first_alike", target="case_id")
    )
    return exact_edges.unionByName(
        _link_adjacent_cases(
            _build_blocking_signatures(scored.where("case_id = first_alike")),
            max_days_apart,
        )
    )


def _build_blocking_signatures(scored: DataFrame) -> DataFrame:
    """Generate the blocking signatures for each case.

    When ``vouches`` is true, the case is an anchor: it matches every case with that signature whose report
    date is close enough.
    """
    field_indices = [*range(len(PRIOR_BITS)), *[-1] * _MAX_DIFFERENCES]
    omission_sets = from_json(
        lit(json.dumps(sorted(set(combinations(field_indices, _MAX_DIFFERENCES))))),
        "array<array<int>>",
    )
    omitted_indices = [f"left_out[{n}]" for n in range(_MAX_DIFFERENCES)]
    remaining_score = expr(
        " - ".join(
            ["score", *(f"zeroifnull(get(bits, {idx}))" for idx in omitted_indices)]
        )
    )
    omits_only_nulls = expr(
        " AND ".join(f"get(bits, {idx}) IS NULL" for idx in omitted_indices)
    )
    signature = expr(
        " ^ ".join(
            ["whole", *(f"zeroifnull(get(hashes, {idx}))" for idx in omitted_indices)]
        )
    )
    signature_with_flags = signature.bitwiseXOR(
        when(remaining_score < col("lenient"), col("flags")).otherwise(0)
    )
    is_anchor = omits_only_nulls | (remaining_score >= col("required"))
    return (
        scored.withColumn("left_out", explode(omission_sets))
        .where(remaining_score >= least("lenient", lit(NEAR_MATCH_BITS)))
        .select(
            "case_id",
            "report_date",
            *alias_columns(signature=signature_with_flags, vouches=is_anchor),
        )
    )


def _link_adjacent_cases(signatures: DataFrame, max_days_apart: int) -> DataFrame:
    """Link each case to the previous and next anchor case with the same signature, within ``max_days_apart``."""
    window = Window.partitionBy("signature").orderBy("report_date", "case_id")
    anchor_expr = "if(vouches, struct(report_date, case_id), NULL)"
    nearest_anchors = array(
        *(
            expr(f"{func}({anchor_expr}) IGNORE NULLS").over(window)
            for func in ("lag", "lead")
        )
    )
    return (
        signatures.withColumn("nearest", nearest_anchors)
        .withColumn("other", explode("nearest"))
        .where(F.abs(datediff("report_date", "other.report_date")) <= max_days_apart)
        .select(*alias_columns(source=col("other.case_id"), target="case_id"))
        .distinct()
    )
