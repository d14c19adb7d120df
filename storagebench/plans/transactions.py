"""Jobs over the transaction table: the benchmark actions and block reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storagebench.operators import transactions as tx
from storagebench.operators.sketches import distinct_counts, store_months
from storagebench.schemas import TRANSACTION_COLUMNS
from storagebench.session import new_run_dir, use_utc
from storagebench.sources.tables import read_table


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "transactions")


def coinbase_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose ``is_coinbase`` flag is true (the benchmark's boolean filter)."""
    return tx.filter_flag(_transactions(spark, data_dir))


def month_range_transactions(
    spark: SparkSession, data_dir: str, start: str = "2023-01-01", end: str = "2023-03-01"
) -> DataFrame:
    """Rows of January and February 2023 (the benchmark's time-range filter)."""
    return tx.filter_month_range(_transactions(spark, data_dir), start, end)


def even_block_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in even-numbered blocks (the benchmark's numeric filter)."""
    return tx.filter_even(_transactions(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First/last time, rows and fee per month and coinbase flag."""
    return tx.monthly_summary(_transactions(spark, data_dir))


def monthly_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of (month, coinbase flag) groups: the aggregation action's value."""
    return tx.monthly_group_count(_transactions(spark, data_dir))


def distinct_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact distinct whole rows of the table."""
    return tx.distinct_row_count(_transactions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, distinct values and the commonest value's rows for each column of the extracted slice."""
    return tx.column_profile(tx.extract_transactions(_transactions(spark, data_dir)))


def monthly_distinct_store(
    spark: SparkSession, data_dir: str, store: str | None = None, months: list[str] | None = None
) -> DataFrame:
    """Distinct values per month and column, in the month and up to it, from stored summaries.

    With ``store``, the summaries of ``months`` (by default all) are added to those already there.
    """
    store = store or new_run_dir(spark, "monthly-distinct")
    store_months(_transactions(spark, data_dir), store, months)
    return distinct_counts(spark, store)


def block_concat_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``block_hash_number_time`` keys (concatenate-and-distinct action)."""
    return tx.block_concat_keys(_transactions(spark, data_dir))


def approx_block_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct block keys, about 1% standard error."""
    return tx.approx_block_key_count(_transactions(spark, data_dir))


def approx_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: rows and approximate distinct hashes."""
    return tx.approx_distinct_transactions(_transactions(spark, data_dir))


def latest_transactions(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The ``n`` newest transactions, ranked (the benchmark's sort action)."""
    return tx.latest_rows(_transactions(spark, data_dir), n)


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block: hash, time, distinct transactions, sizes, fees, coinbase rows."""
    return tx.block_summary(_transactions(spark, data_dir))


def top_fee_blocks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` blocks that collected the most fees."""
    return tx.top_fee_blocks(_transactions(spark, data_dir), k)


def daily_transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: transactions, fees, virtual size and fee rate."""
    return tx.daily_transaction_stats(_transactions(spark, data_dir))


def fee_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fee-rate percentiles per month."""
    return tx.fee_rate_percentiles(_transactions(spark, data_dir))


def rolling_fee_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fees and their seven-day rolling total."""
    return tx.rolling_fee_7d(_transactions(spark, data_dir))


def block_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and number gap from each block to the previous present block."""
    return tx.block_interval_stats(_transactions(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes stored more than once, with their copy count."""
    return tx.duplicate_transactions(_transactions(spark, data_dir))


# Reference SQL (DuckDB) -----------------------------------------------------------

_TX_COLUMNS_SQL = (
    "hash, size, virtual_size, version, lock_time, block_hash, block_number, block_timestamp, "
    "block_timestamp_month, input_count, output_count, input_value, output_value, is_coinbase, fee"
)

ALL_TRANSACTIONS_SQL = f"SELECT {_TX_COLUMNS_SQL} FROM transactions"

EXTRACT_TRANSACTIONS_SQL = f"""
SELECT {_TX_COLUMNS_SQL} FROM transactions
WHERE block_timestamp_month > DATE '2022-12-31' AND block_timestamp_month < DATE '2024-10-01'
"""

EXTRACT_DEV_SAMPLE_SQL = f"""
SELECT {_TX_COLUMNS_SQL} FROM transactions
WHERE block_timestamp_month > DATE '2022-12-31' AND block_timestamp_month < DATE '2023-02-01'
LIMIT 100000
"""


def _csv_decimal(c: str) -> str:
    return f"CASE WHEN {c} = 0 THEN '0E-9' ELSE CAST({c} AS VARCHAR) END AS {c}"


CSV_UNTYPED_READ_SQL = f"""
SELECT nullif(trim(hash), '') AS hash, CAST(size AS VARCHAR) AS size, CAST(virtual_size AS VARCHAR) AS virtual_size,
  CAST(version AS VARCHAR) AS version, CAST(lock_time AS VARCHAR) AS lock_time,
  nullif(trim(block_hash), '') AS block_hash, CAST(block_number AS VARCHAR) AS block_number,
  strftime(block_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS block_timestamp,
  CAST(block_timestamp_month AS VARCHAR) AS block_timestamp_month,
  CAST(input_count AS VARCHAR) AS input_count, CAST(output_count AS VARCHAR) AS output_count,
  {_csv_decimal('input_value')}, {_csv_decimal('output_value')},
  CAST(is_coinbase AS VARCHAR) AS is_coinbase, {_csv_decimal('fee')}
FROM transactions
"""

COINBASE_TRANSACTIONS_SQL = f"SELECT {_TX_COLUMNS_SQL} FROM transactions WHERE is_coinbase"

MONTH_RANGE_TRANSACTIONS_SQL = f"""
SELECT {_TX_COLUMNS_SQL} FROM transactions
WHERE block_timestamp_month >= DATE '2023-01-01' AND block_timestamp_month < DATE '2023-03-01'
"""

EVEN_BLOCK_TRANSACTIONS_SQL = f"SELECT {_TX_COLUMNS_SQL} FROM transactions WHERE block_number % 2 = 0"

MONTHLY_SUMMARY_SQL = """
SELECT block_timestamp_month, is_coinbase,
  min(block_timestamp) AS timestamp_minimo, max(block_timestamp) AS timestamp_maximo,
  count(*) AS quantidade_de_linhas, sum(fee) AS soma_fee
FROM transactions GROUP BY block_timestamp_month, is_coinbase
"""

EXTRACT_MONTHLY_SUMMARY_SQL = f"""
SELECT block_timestamp_month, is_coinbase,
  min(block_timestamp) AS timestamp_minimo, max(block_timestamp) AS timestamp_maximo,
  count(*) AS quantidade_de_linhas, sum(fee) AS soma_fee
FROM ({EXTRACT_TRANSACTIONS_SQL}) GROUP BY block_timestamp_month, is_coinbase
"""

MONTHLY_GROUP_COUNT_SQL = """
SELECT count(*) AS group_count FROM (SELECT DISTINCT block_timestamp_month, is_coinbase FROM transactions)
"""

DISTINCT_ROW_COUNT_SQL = """
SELECT (SELECT count(*) FROM transactions) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS distinct_rows
"""

BLOCK_CONCAT_KEYS_SQL = """
WITH t AS (
  SELECT block_hash, block_number, block_timestamp AT TIME ZONE 'UTC' AS ts,
         epoch_us(block_timestamp) % 1000000 AS frac
  FROM transactions
)
SELECT DISTINCT concat_ws('_', block_hash, CAST(block_number AS VARCHAR),
  strftime(ts, '%Y-%m-%d %H:%M:%S') ||
  CASE WHEN frac <> 0 THEN '.' || rtrim(lpad(CAST(frac AS VARCHAR), 6, '0'), '0') ELSE '' END
) AS concat_values
FROM t
"""

LATEST_TRANSACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY block_timestamp DESC NULLS LAST, hash) AS INTEGER) AS rank,
  {_TX_COLUMNS_SQL}
FROM transactions ORDER BY block_timestamp DESC NULLS LAST, hash LIMIT 1
"""

_BLOCKS_SQL = """
blocks AS (
  SELECT block_number, max(block_hash) AS block_hash, max(block_timestamp) AS block_timestamp,
    count(DISTINCT hash) AS transactions, sum(size) AS total_size,
    sum(virtual_size) AS total_virtual_size, CAST(sum(fee) AS DECIMAL(38,9)) AS total_fee,
    count(*) FILTER (WHERE is_coinbase) AS coinbase_transactions
  FROM (SELECT DISTINCT * FROM transactions) GROUP BY block_number
)"""

BLOCK_SUMMARY_SQL = f"WITH {_BLOCKS_SQL} SELECT * FROM blocks"

TOP_FEE_BLOCKS_SQL = f"""
WITH {_BLOCKS_SQL}
SELECT CAST(row_number() OVER (ORDER BY total_fee DESC NULLS LAST, block_number) AS INTEGER) AS rank,
  block_number, total_fee, transactions
FROM blocks ORDER BY total_fee DESC NULLS LAST, block_number LIMIT 10
"""

DAILY_TRANSACTION_STATS_SQL = """
WITH u AS (SELECT DISTINCT * FROM transactions)
SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS transactions,
  CAST(sum(fee) AS DECIMAL(38,9)) AS total_fee, sum(virtual_size) AS total_virtual_size,
  CAST(sum(fee) FILTER (WHERE is_coinbase = false AND fee IS NOT NULL) AS DOUBLE)
    / NULLIF(CAST(sum(virtual_size) FILTER (WHERE is_coinbase = false AND fee IS NOT NULL) AS DOUBLE), 0)
    AS fee_rate
FROM u GROUP BY 1
"""

ROLLING_FEE_7D_SQL = """
WITH u AS (SELECT DISTINCT * FROM transactions),
daily AS (
  SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS transactions,
    coalesce(sum(fee), 0) AS daily_fee
  FROM u GROUP BY 1
),
cal AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT min(day) AS lo, max(day) AS hi FROM daily), generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
),
filled AS (
  SELECT cal.day, coalesce(daily.transactions, 0) AS transactions,
    CAST(coalesce(daily.daily_fee, 0) AS DECIMAL(38,9)) AS daily_fee
  FROM cal LEFT JOIN daily USING (day)
)
SELECT a.day, a.transactions, a.daily_fee,
  CAST(sum(b.daily_fee) AS DECIMAL(38,9)) AS fee_7d,
  CAST(sum(b.daily_fee) AS DOUBLE) / 7 AS avg_daily_fee_7d
FROM filled a JOIN filled b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.day, a.transactions, a.daily_fee
"""

BLOCK_INTERVAL_STATS_SQL = """
WITH b AS (SELECT block_number, max(block_timestamp) AS block_timestamp FROM transactions GROUP BY 1),
l AS (
  SELECT block_number, block_timestamp,
    lag(block_number) OVER (ORDER BY block_number) AS prev_block_number,
    lag(block_timestamp) OVER (ORDER BY block_number) AS prev_ts
  FROM b
)
SELECT block_number, prev_block_number, block_number - prev_block_number AS gap_blocks, block_timestamp,
  CAST(trunc((epoch_us(block_timestamp) - epoch_us(prev_ts)) / 1000000) AS BIGINT) AS interval_sec
FROM l WHERE prev_block_number IS NOT NULL
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT hash, count(*) AS copies, max(block_number) AS block_number
FROM transactions GROUP BY hash HAVING count(*) > 1
"""

COLUMN_PROFILE_SQL = f"WITH slice AS ({EXTRACT_TRANSACTIONS_SQL})" + " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name, (SELECT count(*) FROM slice) AS row_count, (SELECT count(*) FROM slice WHERE {c} IS NULL) AS null_count,
  count(*) AS distinct_count, coalesce(max(n), 0) AS top_value_count
FROM (SELECT count(*) AS n FROM slice WHERE {c} IS NOT NULL GROUP BY {c})"""
    for c in TRANSACTION_COLUMNS
)
