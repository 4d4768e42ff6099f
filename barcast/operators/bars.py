"""Validation, versioning and monitoring of the raw daily-bar feed.

A delivered line is valid when its symbol is not blank, its trade date is an existing
``YYYY-MM-DD`` date and its adjusted close is a number above 0. Among the valid lines
of one (symbol, trading day) the newest knowledge wins: latest ``as_of``, ties to the
larger ``snap_id``. Re-sent copies of a line share its ``snap_id`` and values, so every
rule here is insensitive to repeats and to arrival order.

Scale notes: the only shuffles are hash aggregations on the bar key (or on
``snap_id``), all of which combine map-side first. A symbol whose intraday snapshots
make it a hot key is spread over its trading days, and each day's snapshots collapse
to one row in the partial aggregation before the exchange.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast import config
from barcast.functions import finite_positive, normalise_symbol, parse_iso_date, utc_date

BAR_COLS = ("open", "high", "low", "close", "adj_close", "volume")
CLEAN_BAR_COLS = ("symbol", "bar_date") + BAR_COLS + ("as_of", "snap_id")
REASONS = ("bad_symbol", "bad_date", "bad_adj_close")
# Lines that one task collapses, in at most about 200 MB.
LINES_PER_TASK = 1_000_000


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the normalised symbol ``sym``, the parsed ``bar_date`` and the first failing
    ``reason`` (null for a valid line) to raw bar lines."""
    sym = normalise_symbol("symbol")
    bar_date = parse_iso_date("trade_date")
    return (
        lines.withColumns({"sym": sym, "bar_date": bar_date})
        .withColumn(
            "reason",
            F.when(F.col("sym") == "", F.lit("bad_symbol"))
            .when(F.col("bar_date").isNull(), F.lit("bad_date"))
            .when(~finite_positive("adj_close"), F.lit("bad_adj_close")),
        )
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with ``symbol`` replaced by its normalised form."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNull())
        .drop("symbol", "reason")
        .withColumnRenamed("sym", "symbol")
    )


def _newest_key() -> Column:
    return F.struct("as_of", "snap_id")


def _newest_number() -> Column:
    """``_newest_key`` as one number: publication time, then ``snap_id`` in the lower 64 bits.

    Unlike a struct, a decimal can be updated in place, so the aggregation hashes its rows
    instead of sorting all of them first.
    """
    wide = "decimal(20,0)"
    low = F.col("snap_id").cast(wide) + F.lit(Decimal(2**63))
    return (F.unix_micros("as_of").cast(wide) * F.lit(Decimal(2**64)) + low).cast("decimal(38,0)")


def latest_versions(valid: DataFrame) -> DataFrame:
    """One row per (symbol, bar_date): the values of the newest valid line."""
    values = BAR_COLS + ("as_of", "snap_id")
    return (
        valid.withColumn("newest", _newest_number())
        .groupBy("symbol", "bar_date")
        .agg(*[F.max_by(c, "newest").alias(c) for c in values])
    )


def clean_bars(lines: DataFrame) -> DataFrame:
    """Clean bars from raw lines: validate, then keep the newest version per bar."""
    return latest_versions(valid_lines(lines))


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines, one row per ``snap_id``, with the first failing reason."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("snap_id", "symbol", "trade_date", "reason", "as_of", "source_file")
        .dropDuplicates(["snap_id"])
    )


def reject_counts(quarantined: DataFrame) -> DataFrame:
    """Number of rejected lines per reason, with a zero row for an unused reason."""
    spark = quarantined.sparkSession
    reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    counts = quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    return reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def utc_instant(text: str) -> Column:
    """Timestamp literal of a ``YYYY-MM-DD HH:MM:SS`` text read as UTC."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def known_at(lines: DataFrame, moment: str = config.AS_OF_DEFAULT) -> DataFrame:
    """Lines published at or before ``moment`` (UTC): the feed as it was known then."""
    return lines.where(F.col("as_of") <= utc_instant(moment))


def bars_as_of(lines: DataFrame, moment: str = config.AS_OF_DEFAULT) -> DataFrame:
    """Clean bars exactly as they were known at ``moment`` (point-in-time view)."""
    return clean_bars(known_at(lines, moment))


def filter_years(
    bars: DataFrame,
    first_year: int = config.STUDY_FIRST_YEAR,
    last_year: int = config.STUDY_LAST_YEAR,
) -> DataFrame:
    """Bars of the study years, as a date range so that it prunes Parquet row groups."""
    lo, hi = config.study_bounds(first_year, last_year)
    return bars.where((F.col("bar_date") >= F.lit(lo)) & (F.col("bar_date") < F.lit(hi)))


def bar_revisions(lines: DataFrame) -> DataFrame:
    """Bars delivered in more than one version, with first and final adjusted close."""
    distinct_lines = valid_lines(lines).dropDuplicates(["snap_id"])
    return (
        distinct_lines.groupBy("symbol", "bar_date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
            F.min_by("adj_close", _newest_key()).alias("first_adj_close"),
            F.max_by("adj_close", _newest_key()).alias("last_adj_close"),
        )
        .where(F.col("versions") >= 2)
    )


def late_arrivals(lines: DataFrame, max_delay_days: int = config.LATE_DELAY_DAYS) -> DataFrame:
    """Per symbol, lines published more than ``max_delay_days`` after their trading day."""
    delay = F.datediff(utc_date("as_of"), F.col("bar_date"))
    late = (
        valid_lines(lines)
        .withColumn("delay", delay)
        .where(F.col("delay") > max_delay_days)
        .dropDuplicates(["snap_id"])
    )
    return late.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("late_lines"), F.max("delay").cast("int").alias("max_delay_days")
    )


def delivery_summary(lines: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Per delivered file: lines, repeats, rejects, symbols, trading-day and arrival range.

    First collapses repeats per (file, snap_id), then aggregates per file, so a file that
    holds a large share of the feed is still combined in parallel. A task remembers all its
    lines to find repeats, so more lines get more tasks. Symbols are counted apart: a text
    among the collapsed values would make each task sort its lines.
    """
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), lines.count() // lines_per_task + 1)
    lines = classify_lines(lines)
    narrow = lines.select("source_file", "snap_id", "reason", "bar_date", "as_of")
    per_line = narrow.repartition(tasks, "source_file", "snap_id").groupBy("source_file", "snap_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count("reason").alias("rejected_copies"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.min("as_of").alias("first_as_of"),
        F.max("as_of").alias("last_as_of"),
    )
    symbols = lines.where(F.col("sym") != "").select("source_file", "sym").distinct()
    symbols = symbols.groupBy(F.col("source_file").alias("file")).agg(F.count(F.lit(1)).alias("symbols"))
    return (
        per_line.groupBy("source_file")
        .agg(
            F.sum("copies").alias("lines"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.sum("rejected_copies").alias("rejected"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min("first_as_of").alias("first_as_of"),
            F.max("last_as_of").alias("last_as_of"),
        )
        .join(symbols, F.col("source_file").eqNullSafe(F.col("file")), "left")
        .withColumn("symbols", F.coalesce("symbols", F.lit(0)))
        .select(
            "source_file",
            F.col("lines").cast("bigint").alias("lines"),
            F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
            (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("repeated_lines"),
            F.col("rejected").cast("bigint").alias("rejected"),
            F.col("symbols").cast("bigint").alias("symbols"),
            "first_date",
            "last_date",
            "first_as_of",
            "last_as_of",
        )
    )


# Reference SQL (DuckDB) over the raw table ``bar_snapshots``: classified lines and clean bars.
BAR_LINES_SQL = r"""
bar_lines AS (
  SELECT *,
         upper(regexp_replace(symbol, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS sym,
         regexp_replace(trade_date, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS td
  FROM bar_snapshots
),
parsed_lines AS (
  SELECT *, CASE WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(td AS DATE) END AS bar_date
  FROM bar_lines
),
classified_lines AS (
  SELECT *,
         CASE WHEN sym = '' THEN 'bad_symbol'
              WHEN bar_date IS NULL THEN 'bad_date'
              WHEN adj_close IS NULL OR isnan(adj_close) OR adj_close <= 0 THEN 'bad_adj_close'
         END AS reason
  FROM parsed_lines
),
valid_lines AS (
  SELECT sym AS symbol, bar_date, open, high, low, close, adj_close, volume, as_of, snap_id, source_file
  FROM classified_lines WHERE reason IS NULL
),
clean_bars AS (
  SELECT symbol, bar_date, open, high, low, close, adj_close, volume, as_of, snap_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_date ORDER BY as_of DESC, snap_id DESC) AS rn
    FROM valid_lines) WHERE rn = 1
)"""

STUDY_BARS_SQL = (
    BAR_LINES_SQL
    + """,
study_bars AS (
  SELECT * FROM clean_bars WHERE bar_date >= DATE '2008-01-01' AND bar_date < DATE '2019-01-01'
)"""
)

CLEAN_BARS_QUERY_SQL = "WITH " + BAR_LINES_SQL + "\nSELECT * FROM clean_bars"

QUARANTINE_SQL = (
    "WITH "
    + BAR_LINES_SQL
    + """
SELECT DISTINCT snap_id, symbol, trade_date, reason, as_of, source_file
FROM classified_lines WHERE reason IS NOT NULL"""
)

REJECT_COUNTS_SQL = (
    "WITH "
    + BAR_LINES_SQL
    + """,
rejected AS (SELECT DISTINCT snap_id, reason FROM classified_lines WHERE reason IS NOT NULL),
reasons(reason) AS (VALUES ('bad_symbol'), ('bad_date'), ('bad_adj_close'))
SELECT r.reason, CAST(count(q.snap_id) AS BIGINT) AS lines
FROM reasons r LEFT JOIN rejected q ON q.reason = r.reason
GROUP BY r.reason"""
)

FILTER_YEARS_SQL = "WITH " + STUDY_BARS_SQL + "\nSELECT * FROM study_bars"

BARS_AS_OF_SQL = (
    "WITH "
    + BAR_LINES_SQL.replace(
        "FROM bar_snapshots", "FROM bar_snapshots WHERE as_of <= TIMESTAMPTZ '2012-06-30 00:00:00+00'"
    )
    + "\nSELECT * FROM clean_bars"
)

BAR_REVISIONS_SQL = (
    "WITH "
    + BAR_LINES_SQL
    + """,
distinct_valid AS (SELECT DISTINCT * FROM valid_lines)
SELECT symbol, bar_date, CAST(count(*) AS BIGINT) AS versions,
       min(as_of) AS first_as_of, max(as_of) AS last_as_of,
       arg_min(adj_close, (as_of, snap_id)) AS first_adj_close,
       arg_max(adj_close, (as_of, snap_id)) AS last_adj_close
FROM distinct_valid GROUP BY symbol, bar_date HAVING count(*) >= 2"""
)

LATE_ARRIVALS_SQL = (
    "WITH "
    + BAR_LINES_SQL
    + """,
late AS (
  SELECT DISTINCT snap_id, symbol, CAST(CAST(timezone('UTC', as_of) AS DATE) - bar_date AS INTEGER) AS delay
  FROM valid_lines
)
SELECT symbol, CAST(count(*) AS BIGINT) AS late_lines, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM late WHERE delay > 3 GROUP BY symbol"""
)

DELIVERY_SUMMARY_SQL = (
    "WITH "
    + BAR_LINES_SQL
    + """
SELECT source_file,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT snap_id) AS BIGINT) AS distinct_lines,
       CAST(count(*) - count(DISTINCT snap_id) AS BIGINT) AS repeated_lines,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST(count(DISTINCT CASE WHEN sym <> '' THEN sym END) AS BIGINT) AS symbols,
       min(bar_date) AS first_date, max(bar_date) AS last_date,
       min(as_of) AS first_as_of, max(as_of) AS last_as_of
FROM classified_lines GROUP BY source_file"""
)
