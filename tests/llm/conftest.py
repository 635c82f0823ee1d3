from collections.abc import Callable

import duckdb
import pytest
from pyspark.sql import DataFrame

from shelfmark.llm import linking, vector_tiles
from tests.comparing import assert_rows_equal


@pytest.fixture
def small_tiles(configure: Callable[[dict], None], large_scale: None) -> None:
    """Reduce tile sizes so that a few hundred rows exercise the large-scale code paths."""
    configure(
        {
            linking.TILE_MEMBERS.key: 4,
            vector_tiles.TILE_QUERIES.key: 8,
            vector_tiles.TILE_CANDIDATES.key: 50,
        }
    )


@pytest.fixture
def matches_sql(sample_dir: str) -> Callable[[DataFrame, str], None]:
    def assert_matches_sql(actual_df: DataFrame, sql: str) -> None:
        with duckdb.connect() as connection:
            for table in ("documents", "embeddings"):
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
                )
            expected = connection.sql(sql)
            assert actual_df.columns == list(expected.columns)
            assert_rows_equal(actual_df, expected.fetchall())

    return assert_matches_sql
