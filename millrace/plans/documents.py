"""Parse, query and update a collection of drink documents with sparse and nested fields."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, desc_nulls_last, lit

from millrace.functions.json_values import (
    json_boolean,
    json_integer,
    json_list,
    json_number,
    json_struct,
    json_text,
)
from millrace.operators.changes import delete_where, update_first, update_where
from millrace.operators.rows import decode_documents, project

FIELDS = {
    "name": json_text,
    "type": json_text,
    "price": json_number,
    "country": json_text,
    "available": json_boolean,
    "vintage": json_integer,
    "region": json_text,
    "grape": json_list(json_text),
    "rating": json_struct(sommelier=json_number, users=json_list(json_integer)),
    "volume": json_number,
    "abv": json_number,
    "tags": json_list(json_text),
    "age": json_integer,
}


def collection(docs: DataFrame, *fields: str) -> DataFrame:
    """Parse the well-formed documents in ``doc_id, body`` rows into ``fields`` (default: all).

    A field of the wrong type becomes null, and the rest of its document still loads.
    """
    readers = {name: FIELDS[name] for name in fields or FIELDS}
    decoded = decode_documents(docs.select("doc_id", "body"), "body", readers)
    return project(decoded.filter("well_formed"), drop=["body", "well_formed"])


def find_malformed_documents(docs: DataFrame) -> DataFrame:
    """The bodies that are not one JSON object."""
    decoded = decode_documents(docs.select("doc_id", "body"), "body", {})
    return decoded.filter("NOT well_formed").drop("well_formed")


def restore_from_export(exported: DataFrame) -> DataFrame:
    """Restore the collection from the ``body`` rows of its JSON export, preserving document ids."""
    readers = {"doc_id": partial(json_integer, data_type="bigint"), **FIELDS}
    return decode_documents(exported.select("body"), "body", readers).select(*readers)


def top_rated(
    drinks: DataFrame, drink_type: str = "wine", threshold: float = 4.5
) -> DataFrame:
    """Return drinks of the given type whose nested sommelier rating is above ``threshold``."""
    matches = drinks.filter(
        (col("type") == drink_type) & (col("rating.sommelier") > threshold)
    )
    return project(matches, keep=["doc_id", "name", "price", "rating.sommelier"])


def mean_price_by_country(drinks: DataFrame, drink_type: str = "beer") -> DataFrame:
    """Return the mean price per country for the given drink type, highest first."""
    by_country = drinks.filter(col("type") == drink_type).groupBy("country")
    return by_country.agg(avg("price").alias("avg_price")).orderBy(
        desc_nulls_last("avg_price"), "country"
    )


def reprice_first(drinks: DataFrame, condition: Column, price: float) -> DataFrame:
    """Update the price of the matching document with the lowest ``doc_id``."""
    return update_first(drinks, condition, {"price": lit(price)}, "doc_id")


def restock(drinks: DataFrame, stock: int) -> DataFrame:
    """Set the stock of every document, then delete those marked as not available."""
    stocked = update_where(drinks, lit(True), {"stock": lit(stock)})
    return delete_where(stocked, ~col("available"))
