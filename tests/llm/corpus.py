"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockside.crosscheck import statement
from tests.compare import assert_same_table
from tests.rows import make_df

# Column names the operators use themselves, added to test inputs to catch name collisions.
_CONFLICTING_COLUMNS = """version found doc size hash position value name level kept keep_id label score block
    words bitmap edits n_lines _salt taken log_weight"""


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of `(doc_id, text)` and any `extra_schema` columns.

    Also adds columns whose names conflict with those used by the operators.
    """
    docs_df = make_df(
        spark, f"doc_id long, text string{extra_schema and ', '}{extra_schema}", rows
    ).repartition(3)
    return docs_df.withColumns(
        dict.fromkeys([*_CONFLICTING_COLUMNS.split(), "odd.name"], lit("extra"))
    )


def prose(seed: int, num_words: int) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(5000 ** rng.random())}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def assert_matches_reference_sql(
    actual_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that `actual_df` matches the result of the named DuckDB reference query."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        assert_same_table(
            actual_df.toArrow(), connection.sql(statement(query_name)).to_arrow_table()
        )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
