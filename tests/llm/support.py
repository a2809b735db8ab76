"""Test data and DataFrame helpers for the text operators. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tillmart.llm.columns import ddl_to_arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "a a a a a a a a a a a a a a a a a a a a",
    "ÉCOLE école Straße 漢字 🙂 \x00\x1f x y",
    "line\nline\n\n \n \nline \nline\r\nline",
    "12 34 #*$%&|<> !?",
    "  it's we'll\n\n\nend <|endoftext|> of  text   x  ",
]


def create_df(spark, rows, ddl):
    schema = ddl_to_arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark, texts):
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_random_texts(count, vocabulary, max_words, seed=0):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, max_words)))
        for _ in range(count)
    ]


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
