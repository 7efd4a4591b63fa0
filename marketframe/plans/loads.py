"""Validate, transform and write landed data, and read back the results.

Tables are written to `output`, which defaults to a new directory under `spark.checkpoint.dir`. Loads are idempotent.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.attribute_history import attribute_versions
from marketframe.operators.bars import DOLLAR, build_threshold_bars
from marketframe.operators.panel import get_announced_quarters, monthly_panel
from marketframe.operators.returns import with_returns
from marketframe.plans import companies, currencies, inflation, responses, stocks
from marketframe.session import with_small_tasks
from marketframe.sources.laid_out import BUCKETED_TRADES, BucketedPrices, BucketedTrades
from marketframe.sources.landed import PAYLOADS, PRICES, PROFILES, TRADES
from marketframe.sources.response_fields import (
    CONTAINERS,
    build_field_inventory,
    flatten_json_values,
)
from marketframe.sources.strict_trades import (
    load_by_symbol_and_day,
    load_all_or_nothing,
)
from marketframe.storage.results import require_same_input, write_result
from marketframe.workspace import new_work_folder


def strict_trades_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    max_share: float = 0.0,
    fail: bool = False,
) -> DataFrame:
    """Publish trades all-or-nothing per symbol and day, and return the counts.

    A symbol's day is rejected if the fraction of trades with invalid numeric values exceeds
    `max_share`. If `fail` is set, a rejection raises an error.
    """
    output = output or new_work_folder(spark, "strict-trades")
    return load_by_symbol_and_day(TRADES.read(spark, data_dir), output, max_share, fail)


def gated_trades_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    max_share: float = 0.01,
) -> DataFrame:
    """Publish all trades, or none if the fraction with invalid numeric values exceeds `max_share`.

    Return the invalid value count per column, collected in the same pass.
    """
    metrics = load_all_or_nothing(
        TRADES.read(spark, data_dir),
        output or new_work_folder(spark, "gated-trades"),
        max_share,
    )
    rows = [
        (col_name, n_invalid, metrics.n_rows, metrics.n_faulty, metrics.published)
        for col_name, n_invalid in metrics.by_fault.items()
    ]
    return spark.createDataFrame(
        rows,
        "amount string, n_junk long, n_trades long, n_with_junk long, published boolean",
    )


def response_fields_inventory(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all scalar JSON response values to `values` and return the types and occurrence counts per path."""
    values = flatten_json_values(PAYLOADS.read(spark, data_dir))
    scalar_values = values.filter(~F.col("json_type").isin(*CONTAINERS))
    write_result(
        spark,
        lambda: scalar_values,
        output or new_work_folder(spark, "fields"),
        "values",
        replace=True,
    )
    return build_field_inventory(values)


def company_attribute_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Write company attribute changes to `attribute_history` for point-in-time lookups."""
    build_versions = partial(
        attribute_versions, PROFILES.read(spark, data_dir, symbols)
    )
    return write_result(
        spark,
        build_versions,
        output or new_work_folder(spark, "history"),
        "attribute_history",
        replace=True,
    )


def monthly_stock_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Write each stock's monthly returns, volatility, dividends, FX rate and latest quarterly results to `panel`."""
    queries = (
        inflation.real_monthly_returns,
        stocks.annualized_realized_volatility,
        companies.corporate_actions,
        currencies.prices_in_eur,
        responses.quarterly_earnings,
        companies.financial_statements,
    )
    session = with_small_tasks(spark, PRICES.size(spark, data_dir))
    *time_series, earnings, statements = (
        query(session, data_dir, symbols=symbols) for query in queries
    )
    build_panel = partial(
        monthly_panel, *time_series, get_announced_quarters(earnings, statements)
    )
    return write_result(
        spark,
        build_panel,
        output or new_work_folder(spark, "panel"),
        "panel",
        replace=True,
    )


def bucketed_dollar_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    buckets: int | None = None,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write trades to a bucketed table on first use, then build dollar bars without shuffling the trades."""
    table = _get_or_create_bucketed_table(
        BucketedTrades, spark, data_dir, output, buckets
    )
    return build_threshold_bars(
        table.current(symbols, start, end), DOLLAR, BUCKETED_TRADES
    )


def bucketed_daily_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    buckets: int | None = None,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write prices to a bucketed table on first use, then compute returns without a shuffle."""
    table = _get_or_create_bucketed_table(
        BucketedPrices, spark, data_dir, output, buckets
    )
    return with_returns(
        table.current(symbols, start, end).select("symbol", "date", "adj_close")
    )


def _get_or_create_bucketed_table(
    kind: type[BucketedTrades | BucketedPrices],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    buckets: int | None,
) -> BucketedTrades | BucketedPrices:
    """Return the table in `output`, populating it on first use. Defaults to one bucket per shuffle partition."""
    table_path = f"{output or new_work_folder(spark, 'bucketed')}/{kind.source.name}"
    require_same_input(spark, [kind.source.path(data_dir)], table_path)
    table = kind(
        spark,
        table_path,
        buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    if not table.is_filled:
        table.land(kind.source.read(spark, data_dir))
    return table
