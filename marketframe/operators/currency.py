"""Look up, apply and derive daily exchange rates.

`rates` always has one positive `rate` per `base`, `quote` and `date`, in quote units per base unit.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.operators.series import PAIR_DAYS, with_next
from marketframe.workspace import truncate_lineage

# Rates are forward-filled over weekends and holidays, but are considered stale after this many days.
RATE_LIFETIME_DAYS = 7


def is_pair(base: str, quote: str) -> Column:
    """Return a predicate that matches the rates of one currency pair."""
    return (F.col("base") == base) & (F.col("quote") == quote)


def forward_fill_rates(
    rates: DataFrame, lifetime_days: int = RATE_LIFETIME_DAYS
) -> DataFrame:
    """Forward-fill each rate daily until the next one, for at most `lifetime_days`.

    This turns an as-of lookup into an equi-join, so the large side needs no sort.
    """
    end_date = F.least(F.date_add("date", lifetime_days), F.date_sub("_next", 1))
    dates = F.explode(F.sequence("date", end_date)).alias("date")
    return with_next(rates, PAIR_DAYS, {"_next": "date"}).select(
        "base", "quote", dates, "rate"
    )


def with_rate(
    df: DataFrame,
    rates: DataFrame,
    base: str,
    quote: str,
    lifetime_days: int = RATE_LIFETIME_DAYS,
) -> DataFrame:
    """Add the pair's effective rate on each row's `date` as a column such as `usd_eur`; null if there is none."""
    rate_col = f"{base}_{quote}".lower()
    daily_rates = forward_fill_rates(rates.filter(is_pair(base, quote)), lifetime_days)
    # Safe to broadcast: a single pair has only one row per day.
    lookup = F.broadcast(daily_rates.select("date", F.col("rate").alias(rate_col)))
    return df.join(lookup, "date", "left").select(*df.columns, rate_col)


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    columns: Sequence[str],
    base: str,
    quote: str,
    lifetime_days: int = RATE_LIFETIME_DAYS,
) -> DataFrame:
    """Add the daily rate and a converted copy of each column, such as `close_eur`."""
    joined = with_rate(df, rates, base, quote, lifetime_days)
    rate = F.col(joined.columns[-1])
    return joined.withColumns(
        {f"{name}_{quote.lower()}": F.col(name) * rate for name in columns}
    )


def rebase_rates(rates: DataFrame, old_base: str, new_base: str) -> DataFrame:
    """Rebase rates from `old_base` to `new_base`, on the dates that have a rate for that pair."""
    is_new_base = F.col("quote") == new_base
    conversion_rates = rates.filter(is_pair(old_base, new_base)).select(
        "date", F.col("rate").alias("_link")
    )
    old_base_rates = rates.filter(
        (F.col("base") == old_base) & (F.col("quote") != old_base)
    )
    # Safe to broadcast: a single pair has only one row per day.
    return old_base_rates.join(F.broadcast(conversion_rates), "date").select(
        F.when(is_new_base, old_base).otherwise(F.col("quote")).alias("quote"),
        "date",
        (F.when(is_new_base, 1.0).otherwise(F.col("rate")) / F.col("_link")).alias(
            "rate"
        ),
    )


def chain_rates(rates: DataFrame, origin: str) -> DataFrame:
    """Compute daily cross rates from `origin` to every reachable currency, along the shortest path.

    Runs a breadth-first search over all dates at once, one join per hop, until no new currency
    is found. Ties between equally short paths are broken lexicographically by currency code.
    """
    edges = truncate_lineage(_build_rate_edges(rates).filter(F.col("target") != origin))
    frontier = edges.filter(F.col("currency") == origin).select(
        "date",
        F.col("target").alias("currency"),
        F.array("currency", "target").alias("path"),
        F.col("factor").alias("rate"),
    )
    levels = [frontier]
    while True:
        # Edges are bidirectional, so a hop can only revisit currencies from the last two levels.
        frontier = truncate_lineage(
            _expand_frontier(frontier, edges, reduce(DataFrame.union, levels[-2:]))
        )
        if frontier.isEmpty():
            break
        levels.append(frontier)
    return reduce(DataFrame.union, levels).select(
        "date",
        "currency",
        (F.size("path") - 1).alias("hops"),
        F.array_join("path", ">").alias("path"),
        "rate",
    )


def _build_rate_edges(rates: DataFrame) -> DataFrame:
    """Build edges in both directions for every rate. A quoted rate takes precedence over an inverted one."""

    def build_edge(source: str, target: str, factor: Column, is_quoted: bool) -> Column:
        return F.struct(
            F.col(source).alias("currency"),
            F.col(target).alias("target"),
            factor.alias("factor"),
            F.lit(is_quoted).alias("quoted"),
        )

    rate = F.col("rate")
    edges = F.array(
        build_edge("base", "quote", rate, True),
        build_edge("quote", "base", 1 / rate, False),
    )
    return (
        rates.select("date", F.inline(edges))
        .groupBy("date", "currency", "target")
        .agg(F.max_by("factor", "quoted").alias("factor"))
    )


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, visited: DataFrame
) -> DataFrame:
    """Return the lexicographically smallest path to each unvisited currency one hop from the frontier."""
    candidate_path = F.struct(
        F.array_append("path", F.col("target")).alias("path"),
        (F.col("rate") * F.col("factor")).alias("rate"),
    )
    return (
        frontier.join(edges, ["date", "currency"])
        .select(
            "date", F.col("target").alias("currency"), candidate_path.alias("chain")
        )
        .join(visited, ["date", "currency"], "left_anti")
        .groupBy("date", "currency")
        .agg(F.min("chain").alias("chain"))
        .select("date", "currency", "chain.*")
    )
