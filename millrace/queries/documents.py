"""Queries over JSON documents: drinks, characters, species and organisations."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.documents import DocumentStore
from millrace.operators.profiling import distinct_values
from millrace.operators.rows import project
from millrace.plans import characters, documents
from millrace.queries.inputs import read_json_feed
from millrace.sources.workspace import create_scratch_folder


def _read_drinks(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return documents.collection(read_json_feed(spark, data_dir, "drinks"), *fields)


def document_collection_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export the drink documents as one collection with sparse and nested fields.

    The command ``load-documents`` does this for your own files and locations.
    """
    store = DocumentStore(spark, create_scratch_folder(spark, "documents"))
    load_result = store.load(read_json_feed(spark, data_dir, "drinks"))
    store.export()
    return load_result.rows


def document_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update one drink's price, set stock on all, delete unavailable drinks and return the rest.

    The command ``maintain-documents`` does this for your own files and locations.
    """
    store = DocumentStore(spark, create_scratch_folder(spark, "documents"))
    store.load(read_json_feed(spark, data_dir, "drinks"))
    updated_drinks = store.maintain(
        name="Quorvel Night Stout", price=2.99, stock=100
    ).rows
    return updated_drinks.select(
        "doc_id", "name", "type", "price", "country", "available", "stock"
    )


def document_export_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the documents from the collection's JSON export, as a round-trip check of the backup."""
    store = DocumentStore(spark, create_scratch_folder(spark, "documents"))
    store.load(read_json_feed(spark, data_dir, "drinks"))
    return documents.restore_from_export(spark.read.text(store.export()).toDF("body"))


def document_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and price of each drink."""
    return project(_read_drinks(spark, data_dir, "name", "price"), drop=["doc_id"])


def top_rated_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wines with a sommelier rating above 4.5."""
    return documents.top_rated(
        _read_drinks(spark, data_dir, "name", "type", "price", "rating")
    )


def beer_price_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean beer price per country, highest first."""
    return documents.mean_price_by_country(
        _read_drinks(spark, data_dir, "type", "price", "country")
    )


def document_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries in the drinks collection."""
    return distinct_values(_read_drinks(spark, data_dir, "country"), "country")


def character_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate characters by name, species, homeworld and birth year.

    The command ``study-characters`` does this for your own files and locations.
    """
    return characters.dedup_characters(read_json_feed(spark, data_dir, "characters"))


def top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten species by character count."""
    return characters.top_species(character_dedup(spark, data_dir))


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return character counts and mean species height per classification."""
    species = characters.dedup_species(read_json_feed(spark, data_dir, "species"))
    return characters.classification_summary(species, character_dedup(spark, data_dir))


def character_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five oldest, five youngest and five highest-BMI characters."""
    return characters.character_extremes(character_dedup(spark, data_dir))


def organization_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the leaders and members of all organisations into one table.

    The command ``study-characters`` does this for your own files and locations.
    """
    return characters.organization_members(
        read_json_feed(spark, data_dir, "organizations")
    )
