"""Synthetic test corpora and reference implementations of logic shared by the operators."""

import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tastemill.llm.tasks.arrays import from_binary

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
EMBEDDINGS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

# Column names that the operators use internally.
CLASHING_NAMES = """row doc variant draw rank node component class_id kept fingerprint spans copied bucket origin size
    copies score log_ratio weight label fold identity point n_links ids length start row_id list a.b""".split()


def table(spark, rows, schema=DOCUMENTS, partitions=3):
    """Build a DataFrame from null-padded rows, adding columns whose names collide with the operators' internal ones."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_cols = [
        lit("extra").alias(name) for name in CLASHING_NAMES if name not in schema.names
    ]
    return (
        spark.createDataFrame(arrow_table)
        .repartition(partitions)
        .select("*", *extra_cols)
    )


def read_sample_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def select(sql, **tables):
    connection = duckdb.connect()
    for name, rows in tables.items():
        connection.register(name, rows)
    return connection.execute(sql).fetchall()


def make_text_block(texts):
    return from_binary(pa.array([text.encode() for text in texts], pa.binary()))


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((components[src], components[dst]))
        if min_label != max_label:
            components = {
                node: min_label if label == max_label else label
                for node, label in components.items()
            }
    return components


def edit_distance(source, target):
    target, row = np.array(target), np.arange(len(target) + 1)
    for i, item in enumerate(source, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (target != item)))
        row = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return row[-1]
