"""Test helpers for building small tables, comparing results and inspecting query plans."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.plans.catalog import reference_sql

START = datetime(2024, 1, 1)


def day(number):
    """Return the date for a day number, where day 1 is Monday, 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def at(seconds):
    return START + timedelta(seconds=seconds)


def to_epoch_millis(timestamp):
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_typed_trades_df(spark, rows):
    """Build a trades DataFrame from (symbol, trade_id, seconds after `START`, price, qty, quote_qty) tuples."""
    typed_rows = [
        (symbol, trade_id, at(seconds), *(Decimal(str(amount)) for amount in amounts))
        for symbol, trade_id, seconds, *amounts in rows
    ]
    schema = """symbol string, trade_id bigint, ts timestamp_ntz, price decimal(18,8),
        qty decimal(18,8), quote_qty decimal(18,8)"""
    return make_df(spark, typed_rows, schema)


def land(folder, rows_by_table):
    """Write each landed table's rows to the data directory as Parquet."""
    Path(folder).mkdir(exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(rows, table.schema), table.path(folder))
    return str(folder)


def arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df):
    return arrow_to_tuples(df.toArrow())


def collect_column(df, column_name, order_by):
    return df.orderBy(order_by).toArrow()[column_name].to_pylist()


def assert_close(actual, expected, tolerance=1e-9):
    """Assert that two sequences match, comparing floats within `tolerance`. Null equals only null."""
    assert len(actual) == len(expected), f"{actual} != {expected}"
    for actual_value, expected_value in zip(actual, expected, strict=True):
        if isinstance(actual_value, float) and expected_value is not None:
            is_match = math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
        else:
            is_match = actual_value == expected_value
        assert is_match, f"{actual} != {expected}"


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. Either argument may be a list or a DataFrame."""

    def sort_rows(rows):
        rows = rows if isinstance(rows, list) else collect_rows(rows)
        return sorted(
            rows, key=lambda row: [_null_safe_sort_key(value) for value in row]
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert_close(actual_row, expected_row)


def _null_safe_sort_key(value):
    if isinstance(value, float):
        value = float(f"{value:.7g}")
    return (value is None, 0 if value is None else value)


def run_sql(sql, data_dir):
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name, data_dir):
    """Run one of the library's reference SQL files and return the result as a pandas DataFrame."""
    return run_sql(reference_sql(name), data_dir).to_pandas()


def submit_all(func, names):
    """Call `func` for each name in a thread pool and return the futures keyed by name.

    On small tables, query time is dominated by planning, which is single-threaded.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def nodes(plan):
    """Yield the nodes of an executed plan in pre-order. A reused shuffle appears only once."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from nodes(plan.children().apply(index))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan()


def get_executed_plan_nodes(df):
    df._jdf.queryExecution().toRdd().count()
    return list(nodes(get_physical_plan(df)))


def get_shuffle_bytes_per_task(plan_nodes):
    """Yield the bytes per task for each shuffle read, after AQE splits skewed partitions."""
    for reader, node in pairwise(plan_nodes):
        if node.nodeName() != "ShuffleQueryStage":
            continue
        if reader.nodeName() == "AQEShuffleRead":
            partition_specs = reader.partitionSpecs()
            sizes = [
                partition_specs.apply(index).dataSize()
                for index in range(partition_specs.size())
            ]
            yield [size if isinstance(size, int) else size.get() for size in sizes]
        else:
            yield list(node.mapStats().get().bytesByPartitionId())
