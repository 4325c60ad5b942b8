"""Small landing tables built in memory for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ludex.sources.landing import LandingTables

LANDINGS_SCHEMA = (
    "landing_id bigint, path string, entity string, kind string, extracted_at string, record_count bigint, "
    "source string, api_version string, written_at timestamp_ntz"
)
LINES_SCHEMA = "landing_id bigint, pos int, payload string"


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def landing(landing_id, path, entity, kind, extracted_at, record_count, written_at):
    return (landing_id, path, entity, kind, extracted_at, record_count,
            None if entity is None else "catalogue-api", None if entity is None else "v4", t(written_at))


def make_tables(spark: SparkSession, landings, game_lines=(), company_lines=(), lookup_lines=(), countries=(), fetch_log=()) -> LandingTables:
    return LandingTables(
        spark,
        landings=spark.createDataFrame(list(landings), LANDINGS_SCHEMA),
        game_lines=spark.createDataFrame(list(game_lines), LINES_SCHEMA),
        company_lines=spark.createDataFrame(list(company_lines), LINES_SCHEMA),
        lookup_lines=spark.createDataFrame(list(lookup_lines), LINES_SCHEMA),
        countries=spark.createDataFrame(list(countries), "numeric_code int, alpha3 string, name string"),
        fetch_log=spark.createDataFrame(
            list(fetch_log),
            "run_id bigint, entity string, page_no int, cursor_in bigint, cursor_out bigint, page_rows int, "
            "status string, requested_at timestamp_ntz, landing_id bigint",
        ),
    )
