"""Jobs over the landed sales rows (``sales_rows``) and the landing log.

Each ``run_*`` function takes a session and the folder holding the Parquet
tables, and returns a lazy DataFrame. Where a job's result can be stated in
SQL, the ``*_SQL`` constant beside it states it over the same tables; the
test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhub.functions.nulls import NULL_TOKENS
from tillhub.operators import keys, landing, profile, quality, transform
from tillhub.session import new_work_dir, read_table
from tillhub.sources.csv import normalize_nulls
from tillhub.sources.versions import complete_versions, read_latest, write_version

# Columns of a landed retail-sales file, in file order.
SALES_COLUMNS = (
    "transaction_id",
    "sale_date",
    "customer_id",
    "gender",
    "age",
    "product_category",
    "quantity",
    "price_per_unit",
    "total_amount",
    "remarks",
    "source_file",
)
SALES_DATA_COLUMNS = tuple(c for c in SALES_COLUMNS if c != "source_file")
KEY_COLUMNS = ("transaction_id", "customer_id")


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_rows")


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _per_column_union(template: str, columns=SALES_COLUMNS) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in columns)


# --- flagship transform -------------------------------------------------------


def run_customer_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales row with a customer id, with that customer's number of rows."""
    return transform.customer_transactions(_sales(spark, tables_dir))


CUSTOMER_TRANSACTIONS_SQL = """
SELECT s.customer_id, s.age, s.gender, s.total_amount, c.transactions
FROM sales_rows s
JOIN (SELECT customer_id, COUNT(*) AS transactions
      FROM sales_rows WHERE customer_id IS NOT NULL GROUP BY customer_id) c
  ON s.customer_id = c.customer_id
"""


def run_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows per customer id; NULL is its own group."""
    return transform.customer_counts(_sales(spark, tables_dir))


COUNT_BY_KEY_SQL = "SELECT customer_id, COUNT(*) AS count FROM sales_rows GROUP BY customer_id"


def run_customer_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers numbered by sales rows, most first, ties by id, NULL last."""
    return transform.customer_rank(_sales(spark, tables_dir))


CUSTOMER_RANK_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY count DESC, customer_id ASC NULLS LAST) AS position,
       customer_id, count
FROM (SELECT customer_id, COUNT(*) AS count FROM sales_rows GROUP BY customer_id) c
"""


# --- quality ------------------------------------------------------------------


def run_key_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, null and distinct counts of the sale key in one pass."""
    return quality.key_metrics(_sales(spark, tables_dir), "transaction_id")


KEY_METRICS_SQL = """
SELECT COUNT(*) AS row_count,
       COUNT(*) - COUNT(transaction_id) AS null_count,
       CAST(COUNT(DISTINCT transaction_id) + MAX(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS distinct_count
FROM sales_rows
"""


def run_check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null check of the sale and customer ids."""
    return quality.check_not_null(_sales(spark, tables_dir), KEY_COLUMNS)


def _figures_sql(col: str) -> str:
    return (
        f"SELECT '{col}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({col}) AS null_count, "
        f"COUNT(DISTINCT {col}) + MAX(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM sales_rows"
    )


_FIGURES = "(" + "\nUNION ALL\n".join(_figures_sql(c) for c in KEY_COLUMNS) + ") f"

CHECK_NOT_NULL_SQL = f"""
SELECT 'not_null' AS check_name, column_name, row_count, CAST(null_count AS BIGINT) AS violations,
       null_count = 0 AND row_count > 0 AS passed
FROM {_FIGURES}
"""


def run_check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness check of the sale and customer ids, each alone."""
    return quality.check_unique(_sales(spark, tables_dir), KEY_COLUMNS)


CHECK_UNIQUE_SQL = f"""
SELECT 'unique' AS check_name, column_name, row_count, CAST(row_count - distinct_count AS BIGINT) AS violations,
       row_count = distinct_count AS passed
FROM {_FIGURES}
"""


def run_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both checks for the key columns plus one that the table lacks (an error)."""
    return quality.quality_suite(_sales(spark, tables_dir), [*KEY_COLUMNS, "order_ref"])


QUALITY_SUITE_SQL = f"""
WITH r AS (
  SELECT 'not_null' AS check_name, column_name, row_count, CAST(null_count AS BIGINT) AS violations,
         CASE WHEN null_count = 0 AND row_count > 0 THEN 'passed' ELSE 'failed' END AS status
  FROM {_FIGURES}
  UNION ALL
  SELECT 'unique', column_name, row_count, CAST(row_count - distinct_count AS BIGINT),
         CASE WHEN row_count = distinct_count THEN 'passed' ELSE 'failed' END
  FROM {_FIGURES}
  UNION ALL SELECT 'not_null', 'order_ref', NULL, NULL, 'error'
  UNION ALL SELECT 'unique', 'order_ref', NULL, NULL, 'error'
)
SELECT check_name, column_name, CAST(row_count AS BIGINT) AS row_count, violations, status,
       CASE WHEN SUM(CASE WHEN status = 'error' THEN 1 ELSE 0 END) OVER () > 0 THEN 'error'
            WHEN SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) OVER () > 0 THEN 'failed'
            ELSE 'passed' END AS verdict
FROM r
"""


# --- profiles -----------------------------------------------------------------


def run_column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True NULLs per column of the sales rows."""
    return profile.column_null_counts(_sales(spark, tables_dir))


COLUMN_NULL_COUNTS_SQL = _per_column_union(
    "SELECT '{c}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS null_count FROM sales_rows"
)


def run_key_distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values per column, NULL counted as one value."""
    return profile.distinct_counts(_sales(spark, tables_dir))


KEY_DISTINCT_COUNT_SQL = _per_column_union(
    "SELECT '{c}' AS column_name, CAST(COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT)"
    " AS distinct_count FROM sales_rows"
)


def run_null_token_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value tokens and empty strings per column, before normalization."""
    return profile.null_token_census(_sales(spark, tables_dir))


NULL_TOKEN_CENSUS_SQL = _per_column_union(
    "SELECT '{c}' AS column_name, {c} AS token, COUNT(*) AS occurrences FROM sales_rows"
    " WHERE {c} IN (''," + _sql_list(NULL_TOKENS).replace("{", "{{").replace("}", "}}") + ") GROUP BY {c}"
)


def run_normalize_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows with tokens and empty text turned into NULL."""
    return normalize_nulls(_sales(spark, tables_dir))


NORMALIZE_NULLS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN (''," + _sql_list(NULL_TOKENS) + f") THEN NULL ELSE {c} END AS {c}" for c in SALES_COLUMNS
) + " FROM sales_rows"


def run_approx_key_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null sale ids (HyperLogLog++)."""
    return profile.approx_distinct(_sales(spark, tables_dir), "transaction_id")


def run_approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row and null counts and estimated distinct values per column."""
    return profile.approx_profile(_sales(spark, tables_dir))


def run_approx_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding at least one percent of the rows with a customer id."""
    return profile.heavy_hitters(_sales(spark, tables_dir), "customer_id", 0.01)


def run_approx_transaction_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of sales rows per customer."""
    return profile.count_quantiles(_sales(spark, tables_dir), "customer_id")


# --- sale keys ----------------------------------------------------------------


def run_duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale ids on more than one row: repeats versus conflicting versions."""
    return keys.duplicate_ids(_sales(spark, tables_dir))


DUPLICATE_TRANSACTION_IDS_SQL = f"""
SELECT transaction_id, COUNT(*) AS occurrences, COUNT(DISTINCT source_file) AS files,
       COUNT(DISTINCT ROW({", ".join(SALES_DATA_COLUMNS)})) AS variants
FROM sales_rows WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING COUNT(*) > 1
"""


def run_quarantine_bad_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split sales rows into a clean table and a quarantine table with reasons.

    The labelled rows are computed once and written in one pass, partitioned
    by acceptance: ``labeled/accepted=true`` is the clean table and
    ``labeled/accepted=false`` the quarantine with its reasons (under a fresh
    folder of the shared work area). The result reads both back as one frame.
    """
    labeled = keys.label_bad_keys(_sales(spark, tables_dir))
    out = f"{new_work_dir(spark, 'quarantine')}/labeled"
    labeled = labeled.withColumn("accepted", F.col("reason").isNull())
    labeled.write.partitionBy("accepted").parquet(out)
    return spark.read.schema(labeled.schema).parquet(out).drop("accepted")


QUARANTINE_BAD_KEYS_SQL = f"""
SELECT s.*, CASE WHEN s.transaction_id IS NULL THEN 'null_key'
                 WHEN c.n > 1 THEN 'duplicate_key' END AS reason
FROM sales_rows s
LEFT JOIN (SELECT transaction_id, COUNT(*) AS n FROM sales_rows
           WHERE transaction_id IS NOT NULL GROUP BY transaction_id) c
  ON s.transaction_id = c.transaction_id
"""


def merge_sales(spark: SparkSession, landed_rows: DataFrame, landed_files: DataFrame, table: str) -> DataFrame:
    """Merge landed rows into the stored table keyed by sale id, newest landing wins.

    The result is a new version of the table at ``table``, which is started if
    it has none. Rows without a sale id are set aside in a folder of their own.
    Merging the same rows again gives the same rows.
    """
    landed_rows.where(F.col("transaction_id").isNull()).write.parquet(f"{new_work_dir(spark, 'merge')}/set_aside")
    stored = read_latest(spark, table) if complete_versions(spark, table) else None
    write_version(keys.merge_landed(stored, landed_rows, landed_files), table)
    return read_latest(spark, table)


def run_transaction_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all landed rows into a hub table of its own."""
    landed = read_table(spark, tables_dir, "landed_files")
    return merge_sales(spark, _sales(spark, tables_dir), landed, f"{new_work_dir(spark, 'upsert')}/hub")


TRANSACTION_UPSERT_SQL = f"""
WITH f AS (SELECT file_name, MIN(landed_at) AS landed FROM landed_files GROUP BY file_name),
r AS (
  SELECT s.*, ROW_NUMBER() OVER (
    PARTITION BY s.transaction_id
    ORDER BY (f.landed IS NULL) DESC, f.landed DESC, s.source_file DESC,
             {", ".join(f"s.{c} DESC NULLS LAST" for c in SALES_DATA_COLUMNS)}) AS rn
  FROM sales_rows s LEFT JOIN f ON s.source_file = f.file_name
  WHERE s.transaction_id IS NOT NULL
)
SELECT {", ".join(SALES_COLUMNS)} FROM r WHERE rn = 1
"""


# --- landing ------------------------------------------------------------------


def run_landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported versus actual rows per landed file."""
    return landing.reconcile_landings(read_table(spark, tables_dir, "landed_files"), _sales(spark, tables_dir))


LANDING_RECONCILIATION_SQL = """
WITH log AS (
  SELECT file_name, COUNT(*) AS landings,
         (ARRAY_AGG(row_count ORDER BY landed_at DESC))[1] AS reported
  FROM landed_files GROUP BY file_name
), act AS (SELECT source_file AS file_name, COUNT(*) AS actual FROM sales_rows GROUP BY source_file)
SELECT COALESCE(log.file_name, act.file_name) AS file_name,
       CAST(COALESCE(landings, 0) AS BIGINT) AS landings,
       CAST(reported AS BIGINT) AS reported,
       CAST(COALESCE(actual, 0) AS BIGINT) AS actual,
       CASE WHEN COALESCE(landings, 0) = 0 THEN 'unlogged'
            WHEN reported IS NULL THEN 'unreported'
            WHEN reported = COALESCE(actual, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM log FULL OUTER JOIN act ON log.file_name = act.file_name
"""


PROFILE_COLUMNS = ("customer_id", "customer_name", "email", "city", "signup_date", "loyalty_tier", "updated_at")


def run_varchar_overflow_rows(spark: SparkSession, tables_dir: str, width: int = 255) -> DataFrame:
    """Columns of the sales rows and customer profiles with values over 255 characters."""
    return landing.varchar_overflow(
        {
            "sales_rows": _sales(spark, tables_dir),
            "customer_profiles": read_table(spark, tables_dir, "customer_profiles"),
        },
        width,
    )


VARCHAR_OVERFLOW_ROWS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS long_values, "
        f"CAST(MAX(LENGTH({c})) AS INTEGER) AS max_length FROM {t} WHERE LENGTH({c}) > 255 HAVING COUNT(*) > 0"
        for t, cols in (("sales_rows", SALES_COLUMNS), ("customer_profiles", PROFILE_COLUMNS))
        for c in cols
    ]
)


# --- customer profiles and landing lag -----------------------------------------


def run_customer_profile_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current profile of each customer: its latest change wins."""
    return keys.current_rows(read_table(spark, tables_dir, "customer_profiles"), "customer_id", "updated_at")


CUSTOMER_PROFILE_CURRENT_SQL = f"""
SELECT {", ".join(PROFILE_COLUMNS)} FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in PROFILE_COLUMNS)}) AS rn
  FROM customer_profiles WHERE customer_id IS NOT NULL
) p WHERE rn = 1
"""


def run_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first-landing day: rows landed, rows more than a day late, longest lag."""
    return landing.landing_lag(_sales(spark, tables_dir), read_table(spark, tables_dir, "landed_files"))


LANDING_LAG_SQL = """
WITH f AS (SELECT file_name, CAST(MIN(landed_at) AS DATE) AS landing_day FROM landed_files GROUP BY file_name),
r AS (SELECT f.landing_day, TRY_CAST(s.sale_date AS DATE) AS sale_day
      FROM sales_rows s LEFT JOIN f ON s.source_file = f.file_name)
SELECT landing_day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE date_diff('day', sale_day, landing_day) > 1) AS late_rows,
       CAST(MAX(date_diff('day', sale_day, landing_day)) AS INTEGER) AS max_lag_days
FROM r GROUP BY landing_day
"""


def run_customer_id_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids written several ways (case, surrounding spaces) in the sales rows."""
    return keys.key_spellings(_sales(spark, tables_dir), "customer_id")


CUSTOMER_ID_SPELLINGS_SQL = """
SELECT upper(trim(customer_id, ' ')) AS normalized_id, COUNT(DISTINCT customer_id) AS spellings, COUNT(*) AS rows
FROM sales_rows WHERE customer_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT customer_id) > 1
"""
