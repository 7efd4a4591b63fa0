"""Synthetic documents and helpers for the corpus operator tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

# Names the operators use for temporary columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"_key _KEY_ _found _copy _clean _outcome _removed _block1 _block2 key found hash chunk place".split(),
    *"size words name number block start fingerprint score quality norm shard payload document".split(),
    "a.b",
    "a`b c",
]


def prose(seed, words=40):
    """Generate a line of random words, a quarter of them stop words. Different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to"])
            if i % 4 == 1
            else "".join(
                rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9))
            )
        )
        for i in range(words)
    )


def make_documents_df(spark, rows):
    return make_df(spark, list(rows), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_conflicting_columns_preserved(df):
    table = df.toArrow()
    assert len(table)
    for name in CONFLICTING_COLUMN_NAMES:
        assert table[name].to_pylist() == [[(name, 1)]] * len(table)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def get_plan_string(df):
    return df._jdf.queryExecution().executedPlan().toString()
