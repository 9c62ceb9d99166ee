"""Churn program: profile and clean the subscriber export, explore churn.

The subscriber export keeps ``TotalCharges`` as text with a single space for
"no bill yet", repeats some rows exactly, and uses "No internet service" as a
third value of six service columns.  The jobs here profile the raw export,
clean it into typed rows and describe who churns.  The model-training job is
in ``sparkfold.plans.churn_model``.

Every job is a function ``(spark, data_dir)`` returning a DataFrame.  Where
SQL can state the result, DuckDB SQL for it sits beside the job (DuckDB
dialect, tables as views under their own names) and the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.numbers import parse_decimal
from sparkfold.operators import cleaning, profiling, splitting
from sparkfold.operators.relational import sql_query
from sparkfold.operators.features import frequency_index, one_hot_table, scale_column
from sparkfold.sources import tables
from sparkfold.sources.tables import SERVICE_COLUMNS

SEED = 1123
NUMERIC_COLUMNS = ("tenure", "MonthlyCharges", "TotalCharges")
TEXT_COLUMNS = (
    "customerID", "gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "TotalCharges", "Churn",
)
CROSSTAB_ATTRIBUTES = (
    "gender", "SeniorCitizen", "Dependents", "InternetService",
    "OnlineSecurity", "TechSupport", "Contract", "PaperlessBilling",
)
CATEGORY_COLUMNS = (
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "Churn",
)


def clean_subscribers(raw: DataFrame) -> DataFrame:
    """Typed, usable subscriber rows.

    One row per customerID (exact repeats collapse); rows whose TotalCharges
    is missing, blank or not a decimal number are dropped; TotalCharges
    becomes a double; "No internet service" becomes "No" in the six service
    columns.  Everything else passes through untouched.
    """
    deduped = cleaning.dedupe_by_key(raw, "customerID")
    typed = deduped.withColumn("TotalCharges", parse_decimal("TotalCharges"))
    usable = cleaning.drop_nulls(typed, ["TotalCharges"], how="all")
    recoded = cleaning.recode_values(usable, SERVICE_COLUMNS, {"No internet service": "No"})
    return recoded.select(*[f.name for f in tables.SUBSCRIBERS.fields])


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_subscribers(tables.subscribers(spark, data_dir))


# --- cleaning -----------------------------------------------------------------

def subscriber_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subscriber rows, one per customerID; see ``clean_subscribers``."""
    return cleaned(spark, data_dir)


_DECIMAL_RE = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'"

CLEAN_SUBSCRIBERS_SQL = f"""
WITH one_per_key AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY customerID) AS rn
    FROM subscribers) WHERE rn = 1
), typed AS (
  SELECT * EXCLUDE (rn, TotalCharges),
    CASE WHEN regexp_matches(TotalCharges, {_DECIMAL_RE})
         THEN CAST(trim(TotalCharges, E' \\t\\n\\r\\f\\v') AS DOUBLE) END AS TotalCharges
  FROM one_per_key
)
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
  MultipleLines, InternetService,
  CASE WHEN OnlineSecurity = 'No internet service' THEN 'No' ELSE OnlineSecurity END AS OnlineSecurity,
  CASE WHEN OnlineBackup = 'No internet service' THEN 'No' ELSE OnlineBackup END AS OnlineBackup,
  CASE WHEN DeviceProtection = 'No internet service' THEN 'No' ELSE DeviceProtection END AS DeviceProtection,
  CASE WHEN TechSupport = 'No internet service' THEN 'No' ELSE TechSupport END AS TechSupport,
  CASE WHEN StreamingTV = 'No internet service' THEN 'No' ELSE StreamingTV END AS StreamingTV,
  CASE WHEN StreamingMovies = 'No internet service' THEN 'No' ELSE StreamingMovies END AS StreamingMovies,
  Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn
FROM typed WHERE TotalCharges IS NOT NULL
"""

SUBSCRIBER_CLEAN_SQL = CLEAN_SUBSCRIBERS_SQL


# --- raw profiles -------------------------------------------------------------

def subscriber_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs and blank texts per raw column, every stored row counted."""
    raw = tables.subscribers(spark, data_dir)
    return profiling.null_counts(raw, blanks=True)


SUBSCRIBER_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS \"column\", "
    f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE regexp_matches(\"{f.name}\", '^\\s*$')) AS blanks "
       if f.dataType.simpleString() == "string" else "CAST(0 AS BIGINT) AS blanks ")
    + "FROM subscribers"
    for i, f in enumerate(tables.SUBSCRIBERS.fields))


def subscriber_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min, max of tenure and the charges after cleaning."""
    return profiling.describe_numeric(cleaned(spark, data_dir), NUMERIC_COLUMNS)


SUBSCRIBER_DESCRIBE_SQL = f"WITH c AS ({CLEAN_SUBSCRIBERS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM c"
    for c in NUMERIC_COLUMNS)


def subscriber_describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw text columns as stored: count, code-point min/max, numeric moments."""
    return profiling.describe_text(tables.subscribers(spark, data_dir), TEXT_COLUMNS)


def _describe_text_sql(table: str, cols) -> str:
    parts = []
    for c in cols:
        num = (f"CASE WHEN regexp_matches(\"{c}\", {_DECIMAL_RE}) "
               f"THEN CAST(trim(\"{c}\", E' \\t\\n\\r\\f\\v') AS DOUBLE) END")
        parts.append(
            f"SELECT '{c}' AS \"column\", count(\"{c}\") AS count, "
            f"min(\"{c}\" COLLATE C) AS min, max(\"{c}\" COLLATE C) AS max, "
            f"count({num}) AS numeric, avg({num}) AS mean, stddev_samp({num}) AS stddev "
            f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


SUBSCRIBER_DESCRIBE_TEXT_SQL = _describe_text_sql("subscribers", TEXT_COLUMNS)


def subscriber_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five raw rows first in customerID order, untouched."""
    return profiling.preview(tables.subscribers(spark, data_dir), "customerID", 5)


SUBSCRIBER_PREVIEW_SQL = (
    "SELECT * FROM subscribers ORDER BY customerID COLLATE C LIMIT 5")


# --- exploration --------------------------------------------------------------

def churn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned subscribers per Churn value (NULL its own group)."""
    return sql_query(spark, "SELECT Churn, count(*) AS churn_count FROM {churn} GROUP BY Churn",
                     churn=cleaned(spark, data_dir))


CHURN_COUNTS_SQL = (f"WITH c AS ({CLEAN_SUBSCRIBERS_SQL})\n"
                    "SELECT Churn, count(*) AS churn_count FROM c GROUP BY Churn")


def churn_segment_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many churned and retained subscribers there are and what they pay on average."""
    df = cleaned(spark, data_dir).where(F.col("Churn").isNotNull())
    return (df.groupBy(F.col("Churn").alias("churn"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.avg("MonthlyCharges").alias("mean_monthly"),
                   F.avg("TotalCharges").alias("mean_total")))


CHURN_SEGMENT_CHARGES_SQL = (
    f"WITH c AS ({CLEAN_SUBSCRIBERS_SQL})\n"
    "SELECT Churn AS churn, count(*) AS rows, avg(MonthlyCharges) AS mean_monthly, "
    "avg(TotalCharges) AS mean_total FROM c WHERE Churn IS NOT NULL GROUP BY Churn")


def churn_segment_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of both charges for churned and for retained subscribers."""
    df = cleaned(spark, data_dir).where(F.col("Churn").isin("Yes", "No"))
    return profiling.describe_by_segment(df, "Churn", ("MonthlyCharges", "TotalCharges"),
                                         key_alias="churn")


CHURN_SEGMENT_DESCRIBE_SQL = f"WITH c AS ({CLEAN_SUBSCRIBERS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT Churn AS churn, '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max "
    f"FROM c WHERE Churn IN ('Yes', 'No') GROUP BY Churn"
    for c in ("MonthlyCharges", "TotalCharges"))


def churn_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn against eight attributes, long form, zero cells included."""
    return profiling.crosstab_long(cleaned(spark, data_dir), "Churn", CROSSTAB_ATTRIBUTES,
                                   row_alias="churn")


CHURN_CROSSTABS_SQL = (
    f"WITH c AS ({CLEAN_SUBSCRIBERS_SQL}),\n"
    "long AS (" + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS attribute, Churn AS churn, CAST({a} AS VARCHAR) AS value FROM c"
        for a in CROSSTAB_ATTRIBUTES) + "),\n"
    "churns AS (SELECT DISTINCT churn FROM long),\n"
    "vals AS (SELECT DISTINCT attribute, value FROM long),\n"
    "observed AS (SELECT attribute, churn, value, count(*) AS n FROM long GROUP BY ALL)\n"
    "SELECT v.attribute, ch.churn, v.value, coalesce(o.n, 0) AS count\n"
    "FROM vals v CROSS JOIN churns ch LEFT JOIN observed o\n"
    "  ON o.attribute = v.attribute AND o.churn IS NOT DISTINCT FROM ch.churn\n"
    "  AND o.value IS NOT DISTINCT FROM v.value")


def charges_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of monthly and total charges over cleaned subscribers."""
    return profiling.pearson_corr(cleaned(spark, data_dir), "MonthlyCharges", "TotalCharges")


CHARGES_CORRELATION_SQL = (
    f"WITH c AS ({CLEAN_SUBSCRIBERS_SQL}),\n"
    "p AS (SELECT MonthlyCharges x, TotalCharges y FROM c WHERE MonthlyCharges IS NOT NULL "
    "AND TotalCharges IS NOT NULL)\n"
    "SELECT count(*) AS pairs, CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND "
    "stddev_samp(y) > 0 THEN greatest(-1.0, least(1.0, covar_samp(x, y) / "
    "(stddev_samp(x) * stddev_samp(y)))) END AS correlation FROM p")


# --- split and features -------------------------------------------------------

def subscriber_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'test' per cleaned customerID, by key hash with seed 1123 (about 70/30)."""
    df = cleaned(spark, data_dir)
    return df.select("customerID",
                     splitting.split_label("customerID", SEED, 0.7).alias("split"))


SUBSCRIBER_SPLIT_SQL = (
    f"WITH c AS ({CLEAN_SUBSCRIBERS_SQL})\n"
    "SELECT customerID, CASE WHEN CAST(('0x' || substr(md5('1123:' || customerID), 1, 8)) "
    "AS BIGINT) % 100 < 70 THEN 'train' ELSE 'test' END AS split FROM c")


def churn_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn values ranked by count (ties by value): 0.0 for the most frequent."""
    df = cleaned(spark, data_dir).where(F.col("Churn").isNotNull())
    idx = frequency_index(df, ["Churn"])
    return idx.select(F.col("value").alias("churn"), F.col("idx").cast("double").alias("label"),
                      "rows")


CHURN_LABEL_INDEX_SQL = (
    f"WITH c AS ({CLEAN_SUBSCRIBERS_SQL}),\n"
    "g AS (SELECT Churn AS churn, count(*) AS rows FROM c WHERE Churn IS NOT NULL GROUP BY 1)\n"
    "SELECT churn, CAST(row_number() OVER (ORDER BY rows DESC, churn COLLATE C) - 1 AS DOUBLE) "
    "AS label, rows FROM g")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every categorical column's values ranked by count (ties by value), long form."""
    return frequency_index(cleaned(spark, data_dir), CATEGORY_COLUMNS)


CATEGORY_INDEX_SQL = (
    f"WITH c AS ({CLEAN_SUBSCRIBERS_SQL}),\n"
    "long AS (" + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS \"column\", {a} AS value FROM c" for a in CATEGORY_COLUMNS) + "),\n"
    "g AS (SELECT \"column\", value, count(*) AS rows FROM long WHERE value IS NOT NULL "
    "GROUP BY ALL)\n"
    "SELECT \"column\", value, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY rows DESC, "
    "value COLLATE C) - 1 AS INTEGER) AS idx, rows FROM g")


def contract_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract indexed by frequency and one-hot encoded with the last category dropped."""
    df = cleaned(spark, data_dir).where(F.col("Contract").isNotNull())
    return one_hot_table(df, "Contract").withColumnRenamed("value", "contract")


CONTRACT_ONE_HOT_SQL = (
    f"WITH c AS ({CLEAN_SUBSCRIBERS_SQL}),\n"
    "g AS (SELECT Contract AS contract, count(*) AS rows FROM c WHERE Contract IS NOT NULL "
    "GROUP BY 1),\n"
    "i AS (SELECT contract, CAST(row_number() OVER (ORDER BY rows DESC, contract COLLATE C) - 1 "
    "AS INTEGER) AS idx, rows, count(*) OVER () AS k FROM g)\n"
    "SELECT contract, idx, rows, list_transform(range(CAST(k - 1 AS BIGINT)), "
    "lambda j: CASE WHEN j = idx THEN 1.0 ELSE 0.0 END) AS encoding FROM i")


def total_charges_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """TotalCharges divided by its sample standard deviation, not centred."""
    df = cleaned(spark, data_dir).select("customerID", "TotalCharges")
    return scale_column(df, "TotalCharges", "scaled")


TOTAL_CHARGES_SCALED_SQL = (
    f"WITH c AS ({CLEAN_SUBSCRIBERS_SQL}),\n"
    "s AS (SELECT stddev_samp(TotalCharges) AS s FROM c)\n"
    "SELECT customerID, TotalCharges, CASE WHEN s.s IS NULL OR s.s = 0 THEN 0.0 "
    "ELSE TotalCharges / s.s END AS scaled FROM c, s")
