"""Queries that build, export and inspect the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import exports
from reeltally.jobs.views import register_silver
from reeltally.operators.inspection import describe, preview
from reeltally.operators.silver import text_silver, build_typed_silver
from reeltally.plans.definitions import with_ctes
from reeltally.sources.tables import RawTables
from reeltally.sources.workspace import new_scratch_path


def silver_views_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``live_silver`` view over the raw inputs without materializing it."""
    tables = RawTables(spark, data_dir)
    return register_silver(tables.movies, tables.ratings)


SILVER_VIEW_SQL = with_ctes("SELECT * FROM view_silver")


def silver_sorted_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export text silver to files sorted by year and mean rating, with a global row number."""
    tables = RawTables(spark, data_dir)
    path = f"{output or new_scratch_path(spark)}/listing"
    return exports.export_listing(text_silver(tables.movies, tables.ratings), path)


SORTED_SILVER_SQL = with_ctes("""
    SELECT row_number() OVER (
               ORDER BY year NULLS FIRST, rating_avg DESC NULLS LAST, movie_id::BIGINT
           ) AS position, year, movie_name, rating_avg
    FROM text_silver""")


def silver_genre_slice(
    spark: SparkSession, data_dir: str, output: str | None = None, genre: str = "Action"
) -> DataFrame:
    """Write silver partitioned by genre, then read one genre's movies with a non-null year."""
    tables = RawTables(spark, data_dir)
    path = f"{output or new_scratch_path(spark)}/silver_by_genre"
    exports.write_partitioned_by_genre(
        build_typed_silver(tables.movies, tables.ratings), path
    )
    return exports.read_genre(spark, path, genre).filter("year IS NOT NULL")


ACTION_SLICE_SQL = with_ctes(
    "SELECT * FROM typed_silver WHERE genre = 'Action' AND year IS NOT NULL"
)


def _register_inspection_views(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Register the inputs (with their source schemas) and silver as ``inspected_<name>`` views."""
    raw_tables = RawTables(spark, data_dir)
    tables = {name: raw_tables.read(name) for name in ("movies", "ratings")}
    tables["silver"] = build_typed_silver(**tables)
    for name, df in tables.items():
        df.createOrReplaceTempView(f"inspected_{name}")
    return {name: spark.table(f"inspected_{name}") for name in tables}


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual column names and types of the raw inputs and the silver table."""
    return describe(_register_inspection_views(spark, data_dir))


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows from each input and ten from silver for manual inspection."""
    return preview(
        _register_inspection_views(spark, data_dir),
        {"movies": 5, "ratings": 5, "silver": 10},
    )
