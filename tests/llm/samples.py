"""Small document datasets for tests. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key_id",
    "key_hash",
    "positions",
    "counts",
    "kept",
    "label",
    "node",
    "number",
    "all_go",
    "a.b",
]
_SYLLABLES = ["ka", "lo", "mi", "ré", "su", "tñ", "vo", "ße", "ni", "pa", "语", "do"]


def random_words(seed: object, word_count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(word_count)
    ]


def text(seed: object, word_count: int) -> str:
    return " ".join(random_words(seed, word_count))


def edge_case_docs() -> list[Doc]:
    """Return documents covering nulls, empty and very long text, unusual whitespace, and duplicate rows and IDs."""
    shared_text = text("shared", 60)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c\n"),
        (903, "one"),
        (904, "a b c\x1cd\x85e \x00 😀 İ ǅ <|endoftext|> it's\r\n\r\n"),
        (905, text("twice", 50)),
        (905, text("twice", 50)),
        (906, f"{text('first', 30)}\n{shared_text}"),
        (906, f"{shared_text}\n{text('second', 30)}"),
        (None, shared_text),
        (None, text("no id", 45)),
        (None, None),
        (0, shared_text),
        (-(2**63), text("least", 40)),
        (2**63 - 1, text("least", 40)),
        (
            907,
            "\n".join(text(f"long {line_number}", 100) for line_number in range(800))
            + "\n"
            + shared_text,
        ),
        (908, "x" * 3_000),
        (909, "la " * 700),
    ]


def create_documents_df(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    docs = list(docs)
    ids = [doc_id for doc_id, _ in docs]
    texts = [body for _, body in docs]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(partitions)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_docs(data_dir) -> list[Doc]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    ]


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, recursively converting lists and structs to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(to_hashable, rows))


def contiguous_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ranges."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
