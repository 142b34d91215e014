"""Test data builders for the corpus tests. All generated texts and vectors are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345",
    "naïve 😀 中文 \x00",
    "word " * 60_000,
]


def table(spark, schema, rows, num_partitions=2):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(data).repartition(num_partitions)


def documents(spark, texts):
    return table(spark, "doc_id long, text string", enumerate(texts))


def read_stored_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or None
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ten", "ru", "sa", "ve", "no", "di", "pe"),
):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def replace_random_words(text, num_replacements, seed):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
