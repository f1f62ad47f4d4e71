"""Load, export and maintain the stored collection of drink documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.jobs import Outcome
from millrace.operators.ranking import first_rows
from millrace.plans import documents
from millrace.sources.files import write_json
from millrace.sources.tables import Table

COLLECTION_SCHEMA = (
    "doc_id bigint, name string, type string, price double, country string, available boolean, "
    "vintage int, region string, grape array<string>, "
    "rating struct<sommelier: double, users: array<int>>, volume double, abv double, "
    "tags array<string>, age int, stock int"
)


class DocumentStore:
    """The document collection and a quarantine table for malformed documents."""

    def __init__(self, spark: SparkSession, path: str):
        self.collection = Table(
            spark, f"{path}/collection", COLLECTION_SCHEMA, sort_by=["type"]
        )
        self.quarantine = Table(
            spark, f"{path}/quarantine", "doc_id bigint, body string"
        )
        self.exports = f"{path}/exports"

    def load(self, docs: DataFrame) -> Outcome:
        """Overwrite the collection with ``docs``, so reruns do not create duplicates."""
        drinks = documents.collection(docs)
        counts = {
            "unreadable": self.quarantine.replace(
                documents.find_malformed_documents(docs)
            ),
            "documents": self.collection.replace(drinks.withColumn("stock", lit(None))),
        }
        loaded = self.collection.read().drop("stock")
        return Outcome(loaded, counts, {"unreadable": self.quarantine.read()})

    def export(self) -> str:
        """Write the collection as JSON Lines, omitting null fields, and return the path."""
        return write_json(self.collection.read(), f"{self.exports}/collection")

    def maintain(self, name: str, price: float, stock: int) -> Outcome:
        """Reprice the first match for ``name``, set all stock, and delete unavailable documents."""
        snapshot = self.collection.read()
        matches_name = col("name") == name
        repriced = documents.reprice_first(snapshot, matches_name, price)
        num_remaining = self.collection.replace(documents.restock(repriced, stock))
        return Outcome(
            self.collection.read(),
            {"documents": num_remaining, "deleted": snapshot.count() - num_remaining},
            {"repriced": first_rows(repriced, 1, ["doc_id"], matches_name)},
        )
