"""Small synthetic test corpora generated from random syllables."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "sk ra tor vik ung hal fj ør ne st".split(),
    "south": "la mi ño ca sa do ra te ía lu".split(),
    "east": "ка ро ми зна ще по ли ту ва ны".split(),
}

# Column names that operators use internally, included to test for name collisions.
COLLIDING_COLUMN_NAMES = (
    "row key data spans found more counts fingerprint leader kept quality n_words size order "
    "stream length piece offset sections start end _slice _task _lane a.b"
).split()

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def generate_text(seed: object, n_words: int = 80, language: str = "north") -> str:
    """Generate deterministic text with ten words per sentence and three sentences per line."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents with null ids and texts, blank or long texts, and duplicate rows and ids."""
    return [
        (None, generate_text("no id")),
        (None, generate_text("no id either")),
        (None, None),
        (-5, None),
        (900, ""),
        (901, " \t\n\v\f\r"),
        (902, "ÀB   ǅ İ 😀😀 a\x00b\x1fc d <|endoftext|>"),
        (903, generate_text("long", 30_000)),
        (904, "x" * 70_000),
        (905, generate_text("twice")),
        (905, generate_text("twice")),
        (906, generate_text("one text")),
        (906, generate_text("another text")),
        (2**62, "one"),
    ]


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls and appending the colliding columns."""
    schema = SCHEMAS[name]
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for column in COLLIDING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            column, pa.array([column] * len(arrow_table), pa.string())
        )
    return arrow_table


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], name: str = "documents"
) -> DataFrame:
    """Create a Spark DataFrame from ``table(name, rows)``."""
    return spark.createDataFrame(table(name, rows))


def write_data_dir(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write each table as Parquet and return the directory path. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


def check_and_collect_documents(result: DataFrame) -> Counter:
    """Assert that pass-through columns are intact and return counts of (doc_id, text) pairs."""
    assert result.columns == [*SCHEMAS["documents"].names, *COLLIDING_COLUMN_NAMES]
    rows = result.collect()
    assert all(list(row[3:]) == COLLIDING_COLUMN_NAMES for row in rows)
    return Counter(row[:2] for row in rows)
