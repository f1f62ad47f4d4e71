"""Test report sort order and optional parameters."""

import pytest
from pyspark.sql.functions import col

from millrace.plans import characters, titles
from millrace.queries.inputs import read_json_feed, table
from tests.compare import collect_rows

REPORT_SORT_KEYS = {
    "beer_price_by_country": ["-avg_price"],
    "retail_price_catalogue": ["-price_count"],
    "retail_ambiguous_items": ["-price_count"],
    "retail_mean_ticket": ["dimension", "-avg_total_spent"],
    "retail_seasonality": ["period_kind", "period_no"],
    "session_daily_events": ["event_date"],
    "session_event_counts": ["event_count"],
    "activity_high_ratings": ["-usability_rating", "user_id"],
    "title_yearly_output": ["-release_year"],
    "sensor_critical_readings": ["reading_time"],
}


def test_zero_fill_ranks_genres_with_single_title_type(spark, awkward_dir):
    films_df = titles.clean_titles(table(spark, awkward_dir, "film_titles"))
    films_df = films_df.filter(col("title_type") == "movie")
    assert collect_rows(titles.genre_type_counts(films_df, k=1)) == [(1, "", 1, None)]
    assert collect_rows(titles.genre_type_counts(films_df, k=1, zero_filled=True)) == [
        (1, "Drama", 2, 0)
    ]


def test_members_can_be_filtered_by_organization(spark, awkward_dir):
    organizations_df = read_json_feed(spark, awkward_dir, "organizations")
    members_df = characters.organization_members(organizations_df, ["Guild"])
    assert sorted(row.member_name for row in members_df.collect()) == [
        "",
        "",
        "A",
        "A",
        "A,B",
    ]
