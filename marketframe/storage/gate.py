"""Publish a table only if its share of invalid rows, measured during the write, is within a threshold."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marketframe.functions.columns import ColumnOrName
from marketframe.storage.results import DataQualityError, write_result


@dataclass(frozen=True)
class QualityMetrics:
    """Total, invalid and per-violation row counts, and whether the table was published."""

    n_rows: int
    n_faulty: int
    by_fault: Mapping[str, int]
    published: bool


def write_with_quality_gate(
    df: DataFrame,
    violations: Mapping[str, Column],
    max_share: float,
    output: str,
    name: str,
    columns: Sequence[ColumnOrName] = ("*",),
    partition: Sequence[str] = (),
) -> QualityMetrics:
    """Replace `<output>/<name>` with `columns` of `df`, unless over `max_share` of the rows have a violation.

    Violations are observed by the tasks that write the staging output, so the input is read once, the
    counts match exactly the rows written, and retried tasks are not double-counted. If the threshold is
    exceeded, readers continue to see the previous table, if any.
    """
    if not violations or not 0 <= max_share <= 1:
        raise ValueError(
            "there must be a fault to look for, and max_share must be from 0 to 1"
        )
    observation = Observation()
    conditions = [F.lit(True), reduce(or_, violations.values()), *violations.values()]
    observed_df = df.observe(
        observation,
        *(F.count_if(cond).alias(str(i)) for i, cond in enumerate(conditions))
    )

    def get_metrics() -> QualityMetrics:
        n_rows, n_invalid, *counts = (
            observation.get[str(i)] for i in range(len(conditions))
        )
        published = not n_invalid or n_invalid / n_rows <= max_share
        return QualityMetrics(
            n_rows, n_invalid, dict(zip(violations, counts, strict=True)), published
        )

    def check_quality() -> None:
        if not get_metrics().published:
            raise DataQualityError(name)

    with suppress(DataQualityError):
        write_result(
            df.sparkSession,
            lambda: observed_df.select(*columns),
            output,
            name,
            True,
            partition,
            check_quality,
        )
    return get_metrics()
