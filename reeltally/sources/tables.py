"""Parquet input and output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.sources import schemas


@dataclass(frozen=True)
class RawTables:
    """Reader for the raw tables in ``data_dir``, each a ``<name>.parquet`` file or folder."""

    spark: SparkSession
    data_dir: str

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table, inferring the schema from its files if none is given."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.data_dir}/{name}.parquet")

    @property
    def movies(self) -> DataFrame:
        """The raw catalogue export."""
        return self.read("movies", schemas.MOVIES)

    @property
    def ratings(self) -> DataFrame:
        """The raw ratings export."""
        return self.read("ratings", schemas.RATINGS)

    @property
    def rating_feed(self) -> DataFrame:
        """Ratings received after the export; an event may be delivered more than once."""
        return self.read("rating_feed", schemas.RATING_FEED)

    @property
    def movie_changes(self) -> DataFrame:
        """Catalogue changes since the export; may contain late or duplicate records."""
        return self.read("movie_changes", schemas.MOVIE_CHANGES)

    @property
    def movie_csv_lines(self) -> DataFrame:
        """Unparsed lines from the source catalogue CSV files."""
        return self.read("movie_csv_lines", schemas.CSV_LINES)

    @property
    def rating_csv_lines(self) -> DataFrame:
        """Unparsed lines from the source ratings CSV files."""
        return self.read("rating_csv_lines", schemas.CSV_LINES)


def store(rows: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any existing output, and read the result back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(schema or rows.schema).parquet(path)
