"""Parse and summarize fictional characters, species and organizations stored as JSON documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, greatest, lit, when

from millrace.functions.arithmetic import body_mass_index, rounded_decimal_mean
from millrace.functions.json_values import Reader, json_number, json_text
from millrace.functions.text import split_list
from millrace.operators.cleaning import dedup_by_key
from millrace.operators.joins import count_by_dimension
from millrace.operators.ranking import top_rows_per_group, top_values
from millrace.operators.rows import decode_documents, filter_by_values, stack_columns

CHARACTER_FIELDS = {
    "name": json_text,
    "species": json_text,
    "homeworld": json_text,
    "year_born": json_number,
    "height": json_number,
    "weight": json_number,
}
SPECIES_FIELDS = {
    "name": json_text,
    "classification": json_text,
    "designation": json_text,
    "average_height": json_number,
}
ORGANIZATION_FIELDS = {"name": json_text, "leader": json_text, "members": json_text}


def _parse_records(docs: DataFrame, fields: Mapping[str, Reader]) -> DataFrame:
    decoded = decode_documents(docs.select("doc_id", "body"), "body", fields)
    return decoded.filter("well_formed").select("doc_id", *fields)


def dedup_characters(docs: DataFrame) -> DataFrame:
    """Deduplicate by name, species, homeworld and birth year, keeping the first document."""
    dedup_keys = ["name", "species", "homeworld", "year_born"]
    return dedup_by_key(_parse_records(docs, CHARACTER_FIELDS), dedup_keys, ["doc_id"])


def dedup_species(docs: DataFrame) -> DataFrame:
    """Return the distinct species records. Names are not necessarily unique."""
    return _parse_records(docs, SPECIES_FIELDS).drop("doc_id").distinct()


def top_species(characters: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` species with the most characters. Null species form their own group."""
    return top_values(characters, "species", k, "character_count")


def classification_summary(species: DataFrame, characters: DataFrame) -> DataFrame:
    """Return character counts and the mean species height per classification.

    ``total_character_count`` counts the rows of an outer join, in which a species without
    characters contributes one row. ``matched_count`` counts matched characters only.
    """
    species_dim = species.withColumnRenamed("name", "species")
    species_counts = count_by_dimension(
        species_dim, characters, "species", "characters"
    )
    return species_counts.groupBy("classification").agg(
        F.sum(greatest("characters", lit(1))).alias("total_character_count"),
        F.sum("characters").alias("matched_count"),
        rounded_decimal_mean("average_height", 1).alias("average_height_class"),
    )


def character_extremes(characters: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` characters in each ranking: oldest, youngest and highest BMI."""
    scores = {
        "oldest": col("year_born"),
        "youngest": col("year_born"),
        "bmi": body_mass_index("weight", "height"),
    }
    unpivoted = stack_columns(
        characters, scores, "ranking", "score", keep=["doc_id", "name"]
    )
    score = col("score")
    sort_key = when(col("ranking") == "oldest", score).otherwise(-score)
    top = top_rows_per_group(
        unpivoted.filter(score.isNotNull()), "ranking", k, [sort_key, "doc_id"]
    )
    return top.select("ranking", "place", "doc_id", "name", "score")


def organization_members(
    docs: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """List the leaders and members of all organizations, or only of those in ``names``."""
    organizations = filter_by_values(
        _parse_records(docs, ORGANIZATION_FIELDS), "name", names
    )
    role_lists = {role: split_list(role) for role in ("leader", "members")}
    unpivoted = stack_columns(
        organizations, role_lists, "listed_in", "people", keep=["doc_id", "name"]
    )
    return unpivoted.select(
        "doc_id",
        col("name").alias("organization"),
        "listed_in",
        explode_outer("people").alias("member_name"),
    )
