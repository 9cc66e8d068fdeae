"""Contact totals per case, updated incrementally from the contact tracing feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from epispark.definitions import BECAME_CASE, LOST_TO_FOLLOWUP, UNDER_MONITORING
from epispark.operators.keys import ARRIVAL_ORDER
from epispark.schemas import CONTACTS
from epispark.sources.amended_counts import IncrementalCounts
from epispark.streaming.runner import Consumer, foreach_batch_writer

TOTALS = {
    "n_contacts": "true",
    "n_became_case": BECAME_CASE,
    "n_lost_to_followup": LOST_TO_FOLLOWUP,
    "n_under_monitoring": UNDER_MONITORING,
}


class ContactTotals(Consumer):
    """Maintains totals per case. A follow-up supersedes the contact's previous message and may change its case."""

    FIELDS = ("contact_id", "case_id", "contact_status", "became_case", *ARRIVAL_ORDER)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = IncrementalCounts(
            spark,
            folder,
            CONTACTS.subset(*self.FIELDS),
            "contact_id",
            ["case_id"],
            TOTALS,
        )

    def writers(self, contacts: DataFrame) -> list[DataStreamWriter]:
        """Return the writer that applies each batch of messages to the totals."""
        messages = contacts.select(*self.FIELDS)
        return [
            foreach_batch_writer(
                messages,
                lambda df, batch_id: self.totals.apply(batch_id, df),
                self.folder,
            )
        ]

    def result(self) -> DataFrame:
        """Return the totals for cases that currently have contacts."""
        return self.totals.counts.read()
