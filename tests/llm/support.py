"""Synthetic corpus generators and brute-force reference implementations of the operators."""

import random
import string
from collections.abc import Callable, Iterable
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "doc",
    "digest",
    "component",
    "kept",
    "lines",
    "words",
    "start",
    "label",
    "score",
    "a.b",
)


def create_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, adding columns that clash with internal ones."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def generate_random_words(rng: random.Random, num_words: int) -> list[str]:
    letters = string.ascii_lowercase + "éñß"
    return [
        "".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(num_words)
    ]


def generate_random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_random_words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_random_text(rng, 1)
    return " ".join(words)


def find_connected_components(nodes: Iterable, has_edge: Callable[..., bool]) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_jaccard_components(sets: dict, threshold: str) -> dict:
    min_jaccard = Fraction(threshold)

    def is_similar(left, right) -> bool:
        small, large = sorted((sets[left], sets[right]), key=len)
        if (
            not small
            or len(small) * min_jaccard.denominator < len(large) * min_jaccard.numerator
        ):
            return False
        overlap = len(small & large)
        return overlap * min_jaccard.denominator >= min_jaccard.numerator * (
            len(small) + len(large) - overlap
        )

    return find_connected_components(sets, is_similar)


def build_shingles(sequence, width: int) -> set:
    starts = range(max(1, len(sequence) - width + 1)) if sequence else ()
    return {sequence[start : start + width] for start in starts}
