"""Tests for loading price files. Input lines are synthetic, and some are deliberately malformed."""

import pytest

from marketframe.sources.price_files import load_price_files
from tests.support import assert_same_rows, at, day, collect_rows

VALID_LINES = {
    "csv": [
        "symbol,date,open,high,low,close,adj_close,volume,fetched_at",
        '" A,""1"" ",2024-01-01,1,1,1,1,1,5,2024-01-01 00:00:01',
        '" A,""1"" ",2024-01-01,NaN,,Infinity,2.5,1e2,,2024-01-01 00:00:02.000001',
    ],
    "json": [
        '{"symbol": " A,\\"1\\" ", "date": "2024-01-01", "open": 1, "fetched_at": "2024-01-01 00:00:01"}',
        '{"symbol": " A,\\"1\\" ", "date": "2024-01-01", "open": "NaN", "close": 2.5, "adj_close": 100,'
        ' "fetched_at": "2024-01-01 00:00:02.000001"}',
    ],
}
MALFORMED_LINES = {
    "csv": [
        "B,never,1,1,1,1,1,5,2024-01-01 00:00:00",
        "B,2024-01-01,cheap,1,1,1,1,5,2024-01-01 00:00:00",
        "B,2024-01-01,1",
    ],
    "json": [
        '{"symbol": "B", "date": "never", "fetched_at": "2024-01-01 00:00:00"}',
        '{"symbol": "B", "date": "2024-01-01", "open": "cheap", "fetched_at": "2024-01-01 00:00:00"}',
        '{"symbol": "B", "da',
    ],
}


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_load_quarantines_malformed_lines_and_is_idempotent(
    spark, tmp_path, file_format
):
    input_path = tmp_path / "prices.txt"
    input_path.write_text(
        "\n".join(VALID_LINES[file_format] + MALFORMED_LINES[file_format])
    )
    for _ in range(2):
        prices = load_price_files(
            spark, str(input_path), file_format, str(tmp_path / "out")
        )

    assert collect_rows(prices) == [
        (' A,"1" ', day(1), None, None, None, 2.5, 100.0, None, at(2.000001))
    ]
    quarantine = spark.read.parquet(
        str(tmp_path / "out" / "lines" / "status=quarantined")
    )
    assert_same_rows(
        quarantine.select("raw_line"),
        [(line,) for line in MALFORMED_LINES[file_format]],
    )


def test_load_fails_on_reordered_csv_columns(spark, tmp_path):
    input_path = tmp_path / "prices.csv"
    input_path.write_text("\n".join(VALID_LINES["csv"]).replace("high,low", "low,high"))
    with pytest.raises(Exception, match="header does not conform"):
        load_price_files(spark, str(input_path), "csv", str(tmp_path / "out"))
