"""Operators over the transaction table.

The first group is the benchmark workload itself: the extract window and the
eight actions every encoded copy is timed on. The second group are block,
day and month reports over the same table.

Rows that share a ``hash`` are exact copies, so "each transaction once" is a
``dropDuplicates`` on ``hash``: a shuffle on a uniformly spread key whose
partial aggregation collapses copies before they leave the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storagebench.functions import concat_key, micros, row_hash
from storagebench.operators.aggregates import range_parts
from storagebench.schemas import BLOCK_KEY_COLUMNS, TRANSACTION_COLUMNS
from storagebench.session import cut_lineage

MONTH = "block_timestamp_month"
HASHED_TYPES = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _date(value: str) -> Column:
    return F.lit(value).cast("date")


# Extract window and the benchmark's filters -----------------------------------


def extract_transactions(df: DataFrame, after: str = "2022-12-31", before: str = "2024-10-01") -> DataFrame:
    """The 15-column slice with ``after < month < before`` (both exclusive)."""
    month = F.col(MONTH)
    return df.where((month > _date(after)) & (month < _date(before))).select(*TRANSACTION_COLUMNS)


def extract_sample(
    df: DataFrame, n: int = 100000, after: str = "2022-12-31", before: str = "2023-02-01"
) -> DataFrame:
    """Development extract: the window cut to at most ``n`` rows, in no order."""
    return extract_transactions(df, after, before).limit(n)


def filter_flag(df: DataFrame, col: str = "is_coinbase") -> DataFrame:
    """Rows whose flag is true; false and NULL are dropped."""
    return df.where(F.col(col) == F.lit(True))


def filter_month_range(df: DataFrame, start: str = "2023-01-01", end: str = "2023-03-01") -> DataFrame:
    """Half-open month range ``start <= month < end``."""
    month = F.col(MONTH)
    return df.where((month >= F.lit(start)) & (month < F.lit(end)))


def filter_even(df: DataFrame, col: str = "block_number") -> DataFrame:
    """Rows whose number is even, negatives and 0 included; NULL dropped."""
    return df.where(F.col(col) % 2 == 0)


def project_block_columns(df: DataFrame) -> DataFrame:
    return df.select(*BLOCK_KEY_COLUMNS)


def with_concat_key(df: DataFrame, cols: list[str] | None = None, sep: str = "_") -> DataFrame:
    """Add ``concat_values``: the parts as text joined by ``sep``, NULLs skipped."""
    return df.withColumn("concat_values", concat_key(*(cols or BLOCK_KEY_COLUMNS), sep=sep))


def block_concat_keys(df: DataFrame) -> DataFrame:
    """Distinct block keys of the concatenate-and-distinct action."""
    return with_concat_key(project_block_columns(df)).select("concat_values").distinct()


def record_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("rows"))


def distinct_count(df: DataFrame) -> DataFrame:
    """Number of distinct whole rows; NULLs compare equal.

    Numbers, times and texts are compared by 128 bits of hash, so a row is shuffled as
    16 bytes however long its texts are. Among a billion different rows, two share a hash
    with a chance of about 1 in 10^21. Columns of other types are compared as they are.
    """
    plain = [f.name for f in df.schema.fields if f.dataType == T.StringType() or isinstance(f.dataType, HASHED_TYPES)]
    others = [F.col(f"`{c}`") for c in df.columns if c not in plain]
    rows = df.select(row_hash(plain, 1).alias("_hash1"), row_hash(plain, 2).alias("_hash2"), *others)
    return rows.distinct().agg(F.count("*").alias("distinct_rows"))


def group_count(df: DataFrame) -> DataFrame:
    """Number of groups of the monthly summary (Catalyst prunes its aggregates)."""
    return monthly_summary(df).agg(F.count("*").alias("group_count"))


def distinct_key_count(df: DataFrame) -> DataFrame:
    """Number of distinct block keys, compared by their hashes like the rows of ``distinct_count``."""
    keys = with_concat_key(project_block_columns(df)).select("concat_values")
    return distinct_count(keys).withColumnRenamed("distinct_rows", "distinct_keys")


def distinct_row_count(df: DataFrame) -> DataFrame:
    """Rows and distinct whole rows (NULLs equal) in one aggregation.

    Grouping by every column both counts copies and removes them, so a single
    shuffle serves both numbers; copies collapse map-side first.
    """
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").alias("distinct_rows"),
    )


def monthly_summary(df: DataFrame) -> DataFrame:
    """Per (month, coinbase flag): first and last time, rows and fee total."""
    return df.groupBy(MONTH, "is_coinbase").agg(
        F.min("block_timestamp").alias("timestamp_minimo"),
        F.max("block_timestamp").alias("timestamp_maximo"),
        F.count("*").alias("quantidade_de_linhas"),
        F.sum("fee").alias("soma_fee"),
    )


def monthly_group_count(df: DataFrame) -> DataFrame:
    """Number of (month, coinbase flag) groups, NULL being a value of its own."""
    return df.select(MONTH, "is_coinbase").distinct().agg(F.count("*").alias("group_count"))


def latest_rows(df: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` newest rows (NULL times last, then hash) with a rank column.

    Sort plus limit plans as a distributed top-k (``TakeOrderedAndProject``);
    only the ``n`` survivors are numbered.
    """
    order = [F.col("block_timestamp").desc_nulls_last(), F.col("hash").asc_nulls_last()]
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *TRANSACTION_COLUMNS)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct values and the rows of the commonest value.

    One scan counts every value of every column: a grouping set per column keeps values
    in their own type, and a value held by many rows shrinks to one row per task before
    the shuffle. A table without rows still gives one row per column.
    """
    columns = df.columns
    values = df.groupingSets([[c] for c in columns], *columns).agg(F.count("*").alias("_n"), F.grouping_id().alias("_set"))
    known = F.greatest(*(F.col(f"`{c}`").isNotNull() for c in columns), F.lit(False))  # all other columns are NULL here
    counts = values.groupBy("_set").agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(~known, F.col("_n"))).alias("null_count"),
        F.count_if(known).alias("distinct_count"),
        F.max(F.when(known, F.col("_n"))).alias("top_value_count"),
    )
    last = len(columns) - 1
    sets = [F.struct(F.lit(c).alias("column_name"), F.lit((1 << len(columns)) - 1 - (1 << (last - i))).cast("bigint").alias("_set")) for i, c in enumerate(columns)]
    named = df.sparkSession.range(1).select(F.inline(F.array(*sets)))
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count", "top_value_count")]
    return named.join(counts, "_set", "left").select("column_name", *filled)


# Reports ------------------------------------------------------------------------


def unique_transactions(df: DataFrame, *cols: str) -> DataFrame:
    """Each transaction once, keeping ``hash`` and ``cols``.

    Copies share their hash and every other value, so a ``distinct`` over the
    hash and the wanted columns removes exactly the copies. Unlike
    ``dropDuplicates``, it carries no string aggregation buffer, so Spark
    keeps the hash-based aggregate and collapses copies map-side.
    """
    return df.select("hash", *cols).distinct()


def block_summary(df: DataFrame) -> DataFrame:
    """Per block: hash, latest time, transactions, sizes, fees, coinbase rows.

    The heavy aggregation groups by (block, block hash) with fixed-width
    buffers only; the string pick of the block hash runs afterwards over at
    most a few rows per block.
    """
    unique = unique_transactions(
        df, "size", "virtual_size", "block_hash", "block_number", "block_timestamp", "is_coinbase", "fee"
    )
    per_hash = unique.groupBy("block_number", "block_hash").agg(
        F.max("block_timestamp").alias("block_timestamp"),
        F.count("*").alias("transactions"),
        F.sum("size").alias("total_size"),
        F.sum("virtual_size").alias("total_virtual_size"),
        F.sum("fee").alias("total_fee"),
        F.count_if(F.col("is_coinbase") == F.lit(True)).alias("coinbase_transactions"),
    )
    return per_hash.groupBy("block_number").agg(
        F.max("block_hash").alias("block_hash"),
        F.max("block_timestamp").alias("block_timestamp"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("total_size").cast("bigint").alias("total_size"),
        F.sum("total_virtual_size").cast("bigint").alias("total_virtual_size"),
        F.sum("total_fee").cast("decimal(38,9)").alias("total_fee"),
        F.sum("coinbase_transactions").cast("bigint").alias("coinbase_transactions"),
    )


def top_fee_blocks(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` blocks with the highest fee totals, NULL totals last."""
    order = [F.col("total_fee").desc_nulls_last(), F.col("block_number").asc()]
    top = block_summary(df).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "block_number",
        "total_fee",
        "transactions",
    )


def _fee_paying(df: DataFrame) -> Column:
    return (F.col("is_coinbase") == F.lit(False)) & F.col("fee").isNotNull()


def daily_transaction_stats(df: DataFrame) -> DataFrame:
    """Per UTC day: transactions, fee and virtual size totals and the fee rate."""
    paying = _fee_paying(df)
    return (
        unique_transactions(df, "block_timestamp", "fee", "virtual_size", "is_coinbase")
        .groupBy(F.to_date("block_timestamp").alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            F.sum("fee").cast("decimal(38,9)").alias("total_fee"),
            F.sum("virtual_size").alias("total_virtual_size"),
            F.sum(F.when(paying, F.col("fee"))).cast("double").alias("_fee"),
            F.sum(F.when(paying, F.col("virtual_size"))).cast("double").alias("_vsize"),
        )
        .withColumn("fee_rate", F.try_divide("_fee", "_vsize"))
        .drop("_fee", "_vsize")
    )


def fee_rate_percentiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile fee rate per month.

    ``percentile_approx`` keeps a bounded sketch per group, so a month holding
    most of the rows costs no more memory than a small one.
    """
    rated = unique_transactions(df, MONTH, "fee", "virtual_size", "is_coinbase").where(
        _fee_paying(df) & (F.col("virtual_size") > 0)
    )
    rate = F.col("fee").cast("double") / F.col("virtual_size").cast("double")
    q = F.percentile_approx(rate, [0.5, 0.9, 0.99], accuracy)
    return (
        rated.groupBy(MONTH)
        .agg(F.count("*").alias("transactions"), q.alias("_q"))
        .select(
            MONTH,
            "transactions",
            F.col("_q")[0].alias("p50_rate"),
            F.col("_q")[1].alias("p90_rate"),
            F.col("_q")[2].alias("p99_rate"),
        )
    )


def approx_distinct_transactions(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact rows and a HyperLogLog++ estimate of distinct hashes."""
    return df.groupBy(MONTH).agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("hash", rsd).alias("approx_distinct_hashes"),
    )


def approx_block_key_count(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct block keys."""
    key = concat_key(*BLOCK_KEY_COLUMNS)
    return df.agg(F.approx_count_distinct(key, rsd).alias("approx_keys"))


def rolling_fee_7d(df: DataFrame) -> DataFrame:
    """Daily fee and the fee of the seven days ending each day.

    Every day's total is sent to the seven days it belongs to and summed
    there, an equi-aggregation rather than a window over one partition. The
    calendar of missing days is generated from the one-row min/max. The
    daily totals (one row per day) are checkpointed once, so the large
    table is scanned and de-duplicated a single time for all three uses.
    """
    daily = cut_lineage(
        unique_transactions(df, "block_timestamp", "fee")
        .groupBy(F.to_date("block_timestamp").alias("day"))
        .agg(
            F.count("*").alias("transactions"),
            F.coalesce(F.sum("fee"), F.lit(0).cast("decimal(38,9)")).alias("daily_fee"),
        )
    )
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"),
        F.col("daily_fee"),
    )
    window_fee = spread.groupBy("day").agg(F.sum("daily_fee").alias("fee_7d"))
    zero = F.lit(0).cast("decimal(38,9)")
    return (
        calendar.join(daily, "day", "left")
        .join(window_fee, "day", "left")
        .select(
            "day",
            F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
            F.coalesce("daily_fee", zero).cast("decimal(38,9)").alias("daily_fee"),
            F.coalesce("fee_7d", zero).cast("decimal(38,9)").alias("fee_7d"),
            (F.coalesce("fee_7d", zero).cast("double") / 7.0).alias("avg_daily_fee_7d"),
        )
    )


def block_interval_stats(df: DataFrame) -> DataFrame:
    """Gap in numbers and seconds between each block and the previous present one.

    Blocks are put into ranges of about equal size, so an outlying number does not
    crowd them. Within a range a block takes the row before it; the first one takes
    the last block of the range before, from a table with one row per range.
    """
    blocks = range_parts(df.groupBy("block_number").agg(F.max("block_timestamp").alias("block_timestamp")), "block_number")
    in_part = Window.partitionBy("_part").orderBy("block_number")
    local = blocks.select(
        "_part",
        "block_number",
        "block_timestamp",
        F.lag("block_number").over(in_part).alias("_prev_number"),
        F.lag("block_timestamp").over(in_part).alias("_prev_ts"),
    )
    tails = blocks.groupBy("_part").agg(
        F.max_by(F.struct("block_number", "block_timestamp"), "block_number").alias("_tail")
    )
    carried = tails.select("_part", F.lag("_tail").over(Window.orderBy("_part")).alias("_carry"))
    joined = local.join(carried, "_part", "left")
    prev_number = F.coalesce("_prev_number", F.col("_carry.block_number"))
    prev_ts = F.when(F.col("_prev_number").isNotNull(), F.col("_prev_ts")).otherwise(
        F.col("_carry.block_timestamp")
    )
    return (
        joined.select(
            "block_number",
            prev_number.alias("prev_block_number"),
            "block_timestamp",
            prev_ts.alias("_prev_ts"),
        )
        .where(F.col("prev_block_number").isNotNull())
        .select(
            "block_number",
            "prev_block_number",
            (F.col("block_number") - F.col("prev_block_number")).alias("gap_blocks"),
            "block_timestamp",
            ((micros("block_timestamp") - micros("_prev_ts")) / F.lit(1_000_000)).cast("bigint").alias(
                "interval_sec"
            ),
        )
    )


def duplicate_transactions(df: DataFrame) -> DataFrame:
    """Hashes stored in more than one row, with the copy count and block."""
    return (
        df.groupBy("hash")
        .agg(F.count("*").alias("copies"), F.max("block_number").alias("block_number"))
        .where(F.col("copies") > 1)
    )
