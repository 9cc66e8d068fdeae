import json
from datetime import date, timedelta
from pathlib import Path

from epispark.plans.outbreaks import alert_rule_backtest
from epispark.plans.runs import public_use_release
from tests.comparison import assert_same_rows
from tests.tables import make_weekly_cases, write_tables
from tests.test_outputs import read_csv_rows


def test_release_suppresses_fields_or_withholds_cases_for_k_anonymity(
    spark, tmp_path, out
):
    base_case = {
        "disease_name": "Pox",
        "report_date": "2024-01-05",
        "jurisdiction_id": "J1",
    }
    base_case |= {"age_group": "65+", "sex": "F"}
    cases = [base_case | {"race_ethnicity": race} for race in "aabc"]
    cases += [
        base_case | {"jurisdiction_id": "J2", "sex": "M"},
        base_case | {"jurisdiction_id": "J3", "died": "yes"},
    ]
    cases += [{"disease_name": "Rare"}]
    release_df = public_use_release(
        spark, write_tables(tmp_path, cases=cases), out, min_cases=2
    )
    assert_same_rows(
        release_df.drop("disease_name", "report_month", "hospitalized"),
        [
            (1, None, None, None, None, None),
            (2, None, None, None, None, "U"),
            *(
                (record_no, "J1", "65+", "F", race, None)
                for record_no, race in ((3, None), (4, None), (5, "a"), (6, "a"))
            ),
        ],
    )
    assert [row["record_no"] for row in read_csv_rows(f"{out}/release")] == list(
        "123456"
    )
    assert json.loads(Path(out, "suppression.json").read_text()) == {
        **{
            f"{field}_suppressed": 2
            for field in ("race_ethnicity", "sex", "age_group", "jurisdiction_id")
        },
        "report_month_suppressed": 0,
        "cases_withheld": 1,
        "cases_released": 6,
    }


def test_backtest_counts_alerts_outbreaks_and_delay(spark, tmp_path):
    """Weekly counts are 9, 0, 0, 0, 6, 40; a second disease extends the date range to 60 weeks."""
    monday = date(2023, 1, 2)
    cases = make_weekly_cases([9], monday) + make_weekly_cases(
        [6, 40], monday + timedelta(weeks=4), outbreak_associated="Y"
    )
    cases += make_weekly_cases([1] * 60, monday, disease_name="Steady")
    scores_df = alert_rule_backtest(
        spark, write_tables(tmp_path, cases=cases), k=[3]
    ).where("disease_name = 'Pox'")
    assert_same_rows(
        scores_df.drop("k", "disease_name"),
        [
            ("rolling", 2, 1, 2, 1, 1, 1.0),
            ("prior_years", 3, 2, 2, 1, 1, 0.0),
            ("range", 0, 0, 2, 1, 0, None),
        ],
    )
