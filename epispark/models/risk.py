"""Risk models for hospitalization and contact-to-case conversion."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, when

from epispark.functions.columns import alias_columns, present, row_count
from epispark.operators.skew import HotKeys, salted_join
from epispark.sources.workspace import checkpoint

# Feature hashing needs no vocabulary, so unseen values and long free text require no special handling.
_NUM_HASH_FEATURES = 1 << 14
# A small ridge (L2) penalty keeps the coefficients of rare categories finite.
_RIDGE_PENALTY = 0.005
_MIN_RISK = 1e-6


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression for a Y/N outcome, with categorical and numeric features defined as SQL expressions."""

    outcome: str
    categories: Mapping[str, str]
    numbers: Mapping[str, str]

    def with_label(self, df: DataFrame) -> DataFrame:
        """Add ``label``: 1 for the outcome 'Y', 0 for 'N' and null for anything else."""
        return df.withColumn(
            "label", when(col(self.outcome) == "Y", 1).when(col(self.outcome) == "N", 0)
        )

    def train(self, df: DataFrame) -> PipelineModel:
        """Fit on the labeled rows and return a pipeline model that includes the feature transformations.

        Rows with identical features and label are first aggregated into one weighted row, so the optimizer
        iterates over distinct combinations rather than individual records.
        """
        features = {
            f"_{name}": f"coalesce({sql}, '')" for name, sql in self.categories.items()
        }
        features |= {
            f"_{name}": f"CAST(coalesce({sql}, 0) AS DOUBLE)"
            for name, sql in self.numbers.items()
        }
        select_list = ", ".join(f"{sql} AS {name}" for name, sql in features.items())
        feature_transformer = SQLTransformer(
            statement=f"SELECT *, {select_list} FROM __THIS__"
        )
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        )

        # Add one row with null features per class so the fit is well-defined even when a class is absent.
        pseudo_observations = df.sparkSession.range(2, numPartitions=1).select(
            *alias_columns(label="id", weight=lit(1))
        )
        train_df = checkpoint(
            feature_transformer.transform(self.with_label(df).where(present("label")))
            .groupBy(*features, "label")
            .agg(row_count("weight"))
            .unionByName(pseudo_observations, allowMissingColumns=True)
        )
        regression = LogisticRegression(
            family="binomial", weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-4
        )
        return PipelineModel(
            [feature_transformer, hasher, regression.fit(hasher.transform(train_df))]
        )

    def score(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        """Add ``label`` and ``risk``, the predicted outcome probability clipped to exclude 0 and 1."""
        probability = vector_to_array(col("probability"))[1]
        risk = greatest(least(probability, lit(1 - _MIN_RISK)), lit(_MIN_RISK))
        return self.with_label(model.transform(df)).select(
            *df.columns, "label", risk.alias("risk")
        )


# Age in whole years, falling back to a typical age for the age group when missing or out of range.
_AGE = """coalesce(
    CASE WHEN age_years BETWEEN 0 AND 120 THEN floor(age_years) END,
    CASE age_group WHEN '0-4' THEN 2 WHEN '5-17' THEN 11 WHEN '18-49' THEN 35 WHEN '50-64' THEN 57
                   WHEN '65+' THEN 75 END)"""

HOSPITALIZATION = RiskModel(
    outcome="hospitalized",
    categories={
        "disease": "disease_name",
        "sex": "sex",
        "imported": "imported_flag",
        "life_stage": f"CASE WHEN {_AGE} < 1 THEN 'infant' WHEN {_AGE} < 5 THEN 'toddler' "
        f"WHEN {_AGE} >= 5 THEN 'older' END",
    },
    numbers={"decades_over_45": f"greatest({_AGE} - 45, 0) / 10"},
)

CONTACT_CONVERSION = RiskModel(
    outcome="became_case",
    categories={
        "setting": "exposure_setting",
        "disease": "disease_name",
        "outbreak": "outbreak_associated",
        "source_age": "CASE WHEN age_years < 0 OR age_years > 120 THEN NULL WHEN age_years < 18 THEN 'child' "
        "WHEN age_years >= 18 THEN 'adult' END",
        "delay_known": "CAST(datediff(report_date, onset_date) BETWEEN 0 AND 60 AS STRING)",
    },
    numbers={
        "weeks_undetected": "CASE WHEN datediff(report_date, onset_date) BETWEEN 0 AND 60 "
        "THEN least(datediff(report_date, onset_date), 14) / 7 END"
    },
)

_EXPOSING_CASE_FIELDS = (
    "disease_name",
    "age_years",
    "outbreak_associated",
    "onset_date",
    "report_date",
)


def build_patient_features(cases: DataFrame) -> DataFrame:
    """Select the ``HOSPITALIZATION`` input columns for cases that have a report date."""
    input_cols = [
        "disease_name",
        "age_years",
        "age_group",
        "sex",
        "imported_flag",
        "hospitalized",
    ]
    return cases.where(present("report_date")).select(
        "case_id", "report_date", *input_cols
    )


def build_exposure_features(
    contacts: DataFrame, cases: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build the ``CONTACT_CONVERSION`` inputs by joining contacts that have a contact date to their source case."""
    dated_contacts = contacts.where(present("contact_date")).select(
        "contact_id", "case_id", "contact_date", "exposure_setting", "became_case"
    )
    source_cases = cases.select("case_id", *_EXPOSING_CASE_FIELDS)
    return salted_join(
        dated_contacts, source_cases, "case_id", spread_by="contact_id", hot=hot_keys
    )
