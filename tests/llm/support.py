"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.tables import SCHEMAS

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyzé"):
    """Generate random words; texts from different seeds rarely have words in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )
    return " ".join(words)


def make_arrow_table(name, rows):
    """Convert tuples to an Arrow table with a corpus schema; missing trailing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    """Create a multi-partition DataFrame with the schema of the named corpus table."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), SCHEMAS[name]
    ).repartition(3)


def with_extra_columns(df, *column_names):
    """Add literal columns to ``df``, each with its own name as the value."""
    return df.withColumns({name: F.lit(name) for name in column_names})


def write_corpus(data_dir, **tables):
    """Write the corpus tables as Parquet and return the directory; omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
