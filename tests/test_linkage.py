"""Test record linkage against brute-force pairwise matching and injected duplicates. All cases are synthetic."""

import itertools
import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from epispark.models import linkage
from epispark.plans.cleaning import probable_duplicate_persons
from tests.comparison import assert_same_rows
from tests.tables import write_tables
from tests.test_graphs import compute_expected_clusters

MONDAY = date(2024, 5, 6)


def make_case_report(case: dict, case_id: str) -> dict:
    report_date = str(MONDAY + timedelta(case["day"]))
    return case | {
        "case_id": case_id,
        "disease_name": "Pox",
        "jurisdiction_id": "J1",
        "report_date": report_date,
    }


def test_duplicate_groups_match_brute_force_comparison(spark, tmp_path, at_scale):
    rng = random.Random(6)
    cases = [
        {
            **{
                field: rng.choice((1, 1, 2, 3, None))
                for field in ("age_years", "days_to_close")
            },
            **{
                field: rng.choice(("M", "F", "F", None))
                for field in ("sex", "race_ethnicity", "report_source")
            },
            **{
                field: rng.choice("aab")
                for field in ("case_status", "investigation_status")
            },
            "onset_date": rng.choice(("2024-05-01", "2024-05-02", None)),
            "day": rng.randrange(7),
        }
        for _ in range(220)
    ]
    cases = [
        make_case_report(case, f"C{i:03d}")
        for i, case in enumerate(cases + [cases[0]] * 30)
    ]
    threshold = math.log2(len(cases)) + 1
    value_counts = {
        field: Counter(case[field] for case in cases if case[field])
        for field in linkage.PRIOR_BITS
    }
    value_counts["onset_date"].clear()

    def compute_weight(field: str, value) -> float:
        return -math.log2(
            (value_counts[field][value] + 100 / 2 ** linkage.PRIOR_BITS[field])
            / (value_counts[field].total() + 100)
        )

    def score_pair(a: dict, b: dict) -> float:
        return sum(
            compute_weight(field, a[field])
            for field in value_counts
            if a[field] == b[field] is not None
        )

    def is_match(a: dict, b: dict) -> bool:
        differing_fields = [field for field in value_counts if a[field] != b[field]]
        null_on_one_side = any(
            all(case[field] is None for field in differing_fields) for case in (a, b)
        )
        return (
            abs(a["day"] - b["day"]) <= 3
            and len(differing_fields) <= 2
            and score_pair(a, b) >= threshold - 3 * null_on_one_side
        )

    matches = [
        (a["case_id"], b["case_id"])
        for a, b in itertools.combinations(cases, 2)
        if is_match(a, b)
    ]
    cases_by_id = {case["case_id"]: case for case in cases}
    expected = [
        (*row, score_pair(cases_by_id[row[0]], cases_by_id[row[1]]))
        for row in compute_expected_clusters(matches)
    ]
    groups_df = probable_duplicate_persons(
        spark, write_tables(tmp_path, cases=cases), margin_bits=1
    )
    assert len({row[1] for row in expected}) > 10
    assert_same_rows(
        groups_df.select("case_id", "group_id", "group_size", "match_score"), expected
    )


def generate_realistic_case(rng: random.Random) -> dict:
    def maybe_null(value, null_rate: float):
        return None if rng.random() < null_rate else value

    day = rng.randrange(7)
    return {
        "day": day,
        "age_years": maybe_null(rng.randrange(90), 0.07),
        "days_to_close": maybe_null(rng.randrange(40), 0.3),
        "onset_date": maybe_null(
            str(MONDAY + timedelta(day - rng.randrange(12))), 0.15
        ),
        "race_ethnicity": maybe_null(rng.choice("aaabbcdefg"), 0.18),
        "report_source": rng.choice("aabcde"),
        "investigation_status": rng.choice("aabcd"),
        "sex": rng.choice("MF"),
        "case_status": rng.choice("aabc"),
        **{flag: maybe_null(rng.choice("YNNNN"), 0.08) for flag in linkage.FLAGS},
    }


@pytest.mark.parametrize("cases_a_week", [100, 10_000])
def test_detects_injected_duplicates_at_low_and_high_case_volume(
    spark, tmp_path, cases_a_week
):
    rng = random.Random(cases_a_week)
    originals = [generate_realistic_case(rng) for _ in range(cases_a_week)]
    complete_indices = [
        i
        for i, case in enumerate(originals)
        if case["age_years"] and case["days_to_close"]
    ]
    injected = {}
    for i, kind in zip(
        complete_indices[: 30 + cases_a_week // 100],
        itertools.cycle(("same", "both_blank", "one_blank")),
    ):
        if kind == "both_blank":
            originals[i]["race_ethnicity"] = None
        overrides = {"day": abs(originals[i]["day"] - 1)} | (
            {"sex": None} if kind == "one_blank" else {}
        )
        injected[f"R{i}"] = (kind, f"C{i}", originals[i] | overrides)
    cases = [make_case_report(case, f"C{i}") for i, case in enumerate(originals)]
    cases += [
        make_case_report(case, case_id) for case_id, (_, _, case) in injected.items()
    ]
    cases.append(
        make_case_report(
            originals[complete_indices[-1]], f"C{complete_indices[-1]}-DUP"
        )
    )

    input_dir = write_tables(tmp_path, cases=cases)
    results_by_id = {
        row.case_id: row
        for row in probable_duplicate_persons(spark, input_dir).collect()
    }
    group_ids = {case_id: row.group_id for case_id, row in results_by_id.items()}
    true_positives = Counter(
        kind
        for dup_id, (kind, original_id, _) in injected.items()
        if group_ids.get(dup_id, dup_id) == group_ids.get(original_id)
    )
    recall = {
        kind: true_positives[kind] / n
        for kind, n in Counter(kind for kind, *_ in injected.values()).items()
    }
    assert recall["same"] == recall["both_blank"] == 1 and recall["one_blank"] > 0.7
    predicted_duplicates = [
        row
        for row in results_by_id.values()
        if row.unrelated_ids and row.case_id != row.group_id
    ]
    assert true_positives.total() > 0.8 * len(predicted_duplicates)
    assert [
        row.unrelated_ids for row in results_by_id.values() if row.is_resubmission
    ] == [False]
