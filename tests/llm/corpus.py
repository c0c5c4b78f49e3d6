"""Helpers for building small test corpora. All text is synthetic."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ren tu sha bel or in vé ding ü".split()
_COMMON_WORDS = "the of and to in is".split()
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id label score kept component_id n_shingles spans words row key size shard slot rank ids n_tokens node salt "
    "place item_id coverage seed labels _slice curve_index odd.name digest keep_id _page vector weight copies phrase "
    "count draw"
).split()


def prose(seed: int, words: int = 80) -> str:
    """Generate text from random pseudo-words mixed with a few stop words."""
    rng = Random(seed)

    def make_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(
        rng.choice(_COMMON_WORDS) if rng.random() < 0.25 else make_word()
        for _ in range(words)
    )


def documents(spark: SparkSession, rows, id_column: str = "doc_id") -> DataFrame:
    """Create a multi-partition DataFrame from ``(id, text)`` pairs or plain texts, which get their index as id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    columns = {
        id_column: pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with those used by the operators."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_corpus_tables(data_dir: Path, **tables: DataFrame) -> str:
    """Write the given tables as Parquet in the directory layout that the jobs expect."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
