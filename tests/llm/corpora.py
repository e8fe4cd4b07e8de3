"""Small synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Names that the operators use for their own intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    *(
        "id_rank",
        "text_hash",
        "facts",
        "pieces",
        "repeats",
        "shared",
        "place",
        "bucket",
        "address",
        "slot",
        "page_2",
    ),
    *(
        "partner",
        "component_id",
        "dropped",
        "kept",
        "keep_id",
        "normalised",
        "score",
        "toxic",
        "finds",
        "count",
    ),
    *(
        "pool",
        "start",
        "ids",
        "word",
        "words",
        "n_words",
        "label",
        "notices",
        "draw",
        "load",
    ),
)


def generate_text(seed: object, n_words: int) -> str:
    """Generate ``n_words`` random pseudo-words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = ("ba", "ke", "ni", "vo", "zu", "wé", "ña", "gü", "pha", "dre")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Build rows covering nulls, blank and very long texts, unusual whitespace and Unicode, and duplicate texts, rows and IDs."""
    base_text = generate_text("plain", 120)
    shared_passage = generate_text("passage", 60)
    return [
        *enumerate(
            [
                None,
                "",
                " ",
                "\t\n\x0b\x0c\r ",
                None,
                "one",
                "One",
                "two words",
                "TWO\nwords",
                "a b c d e",
            ]
        ),
        (10, base_text),
        (11, base_text.replace(" ", " \n")),
        (12, f" {base_text} "),
        (13, base_text.upper()),
        (14, replace_random_words(base_text, 1, 1)),
        (-(2**63), f"{generate_text(1, 30)} {shared_passage}"),
        (2**62, f"{shared_passage}\n\n{generate_text(2, 80)}\t{shared_passage}"),
        (
            20,
            "no\xa0break and\x1cother\x85spaces \U0001f4b3 café İΣ \0 <|endoftext|> it's 42",
        ),
        (21, f"{generate_text('long', 150_000)} {shared_passage}"),
        (22, "x" * 200_000),
        (23, "again " * 300),
        (24, "again " * 70),
        *[(30, generate_text("thrice", 70))] * 3,
        (31, generate_text("first of its id", 70)),
        (31, generate_text("second of its id", 70)),
        (32, generate_text("second of its id", 70)),
        (None, base_text),
        (None, generate_text("nameless", 70)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``rows``, with an extra column for each name in ``COLLIDING_COLUMN_NAMES``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).repartition(n_partitions)
    return docs.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra")))


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first task attempt for partition 1 after it has emitted its output."""

    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise RuntimeError("a failure made up for the test")

    return df.mapInArrow(fail_once, df.schema)


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders null IDs last."""
    return float("inf") if doc_id is None else doc_id


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows))


def run_reference_sql(query: str, data_dir: str) -> Counter:
    """Run a query in DuckDB over the corpus tables in ``data_dir`` and return the rows as a multiset."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return to_multiset(connection.sql(query).fetchall())
