"""Reference implementations and assertion helpers for tests."""

import math
import os
from collections import defaultdict

import duckdb
import numpy as np

from tastemill.plans import dataset_sql
from tastemill.schemas import INPUT_TABLES
from tastemill.sources.locations import Location
from tastemill.sources.workspace import shared_folder

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = f"{data_dir}/{name}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    return connection


def select(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def to_spark_type(duckdb_type):
    name = str(duckdb_type).lower()
    return (
        f"array<{to_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else SPARK_TYPES.get(name, name)
    )


def is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    def sort_key(row):
        return [repr(v) for v in row if not isinstance(v, float)], [
            f"{v:.5g}" for v in row if isinstance(v, float)
        ]

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert is_close(row, expected_row, tolerance), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).execute(sql)
    expected_dtypes = [
        (column[0], to_spark_type(column[1])) for column in expected.description
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} is not {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected.fetchall())


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Return the total number of rows output by Parquet scans. The query must already have run."""

    def count_in_subtree(node):
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_in_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        return sum(count_in_subtree(children.apply(i)) for i in range(children.size()))

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def list_checkpoints(spark):
    """Return the names of the checkpoints and scratch tables in the session's shared folder."""
    folder = Location(spark, shared_folder(spark))
    return {
        *Location(spark, spark.sparkContext.getCheckpointDir()).names(),
        *(folder / "tastemill").names(),
    }


def load_filtered_ratings(data_dir):
    return select(
        data_dir,
        f"WITH {dataset_sql.FILTERED_RATINGS} SELECT user_id, product_id, score FROM kept",
    )


def served_vectors(data_dir):
    def load_vectors(columns, table):
        rows = select(
            data_dir, f"WITH {dataset_sql.SERVED_VECTORS} SELECT {columns} FROM {table}"
        )
        return {key: np.array(vector) for key, vector in rows}

    return load_vectors("user_id, taste", "served_users"), load_vectors(
        "product_id, traits", "served_products"
    )


def solve_ridge(ratings, fixed_factors, reg_param=0.1):
    """Fit one ridge regression per ID from (id, other_id, score) ratings, using the fixed factors as features."""
    groups = defaultdict(list)
    for entity_id, other_id, score in ratings:
        if other_id in fixed_factors:
            groups[entity_id].append([*fixed_factors[other_id], score])
    factors = {}
    for entity_id, rows in groups.items():
        design = np.array(rows)[:, :-1]
        target = np.array(rows)[:, -1]
        penalty = reg_param * len(rows) * np.eye(design.shape[1])
        factors[entity_id] = np.linalg.solve(
            design.T @ design + penalty, design.T @ target
        )
    return factors


def brute_force_top_k(
    queries,
    candidates,
    count=5,
    hidden=(),
    score=lambda a, b: sum(x * y for x, y in zip(a, b)),
):
    """Score all pairs not in `hidden` and return the top `count` (query, rank, candidate, score) rows per query."""
    rows = []
    for query, vector in queries.items():
        scores = [
            (-float(score(vector, v)), key)
            for key, v in candidates.items()
            if (query, key) not in hidden
        ]
        rows += [
            (query, rank, key, -value)
            for rank, (value, key) in enumerate(sorted(scores)[:count], start=1)
        ]
    return rows


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(list(errors)))))
