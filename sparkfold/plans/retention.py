"""Who stays, for how long, and what their leaving would cost.

Survival estimates by contract and tenure, the revenue they let expect over
the next year, and the attribute combinations among which churn is high.  All
of these work on counts: the cleaned subscribers are grouped once, and
everything after that sees one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.operators.survival import product_limit
from sparkfold.plans.churn import CLEAN_SUBSCRIBERS_SQL, cleaned
from sparkfold.session import scratch_path
from sparkfold.sources import tables

FORECAST_MONTHS = 12


def observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned subscribers of which contract, tenure and churn are known."""
    return cleaned(spark, data_dir).where("Contract is not null and tenure is not null and Churn is not null")


def churn_survival_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """contract, tenure, at_risk, churned, survival: the share that stays beyond each month."""
    found = product_limit(observed(spark, data_dir), "Contract", "tenure", F.col("Churn") == "Yes")
    return found.select(F.col("Contract").alias("contract"), "tenure", "at_risk", F.col("ended").alias("churned"), "survival")


CHURN_SURVIVAL_BY_CONTRACT_SQL = f"""
WITH k AS ({CLEAN_SUBSCRIBERS_SQL}),
g AS (SELECT Contract AS contract, tenure, count(*) AS n, count(*) FILTER (WHERE Churn = 'Yes') AS churned
      FROM k WHERE Contract IS NOT NULL AND tenure IS NOT NULL AND Churn IS NOT NULL GROUP BY ALL),
r AS (SELECT contract, tenure, churned, CAST(sum(n) OVER (PARTITION BY contract ORDER BY tenure DESC) AS BIGINT) AS at_risk
      FROM g)
SELECT contract, tenure, at_risk, churned,
  product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM r
"""


def subscriber_revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """contract, month (0 to 12), subscribers and revenue still there after so many months.

    Today's subscribers are counted by contract and tenure; each count meets the
    survival at its later tenures in a window over both, not in a range join.
    """
    survival = churn_survival_by_contract(spark, data_dir).select("contract", "tenure", "survival")
    charge = F.coalesce(F.nanvl("MonthlyCharges", F.lit(0.0)), F.lit(0.0))
    today = (observed(spark, data_dir).where(F.col("Churn") != "Yes").groupBy(F.col("Contract").alias("contract"), "tenure")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(charge).alias("charges")))
    later = today.join(survival, ["contract", "tenure"]).select(
        "contract", "n", "charges", F.col("survival").alias("now"),
        F.explode(F.sequence(F.lit(0), F.lit(FORECAST_MONTHS))).alias("month"), "tenure").withColumn(
        "tenure", F.col("tenure") + F.col("month"))
    # The survival at the longest tenure up to the one asked for; known tenures stand before equal ones asked for.
    known = Window.partitionBy("contract").orderBy("tenure", F.col("month").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reached = survival.unionByName(later, allowMissingColumns=True).withColumn(
        "then", F.last("survival", ignorenulls=True).over(known)).where("month is not null")
    chance = F.col("then") / F.col("now")
    return reached.groupBy("contract", "month").agg(F.sum(F.col("n") * chance).alias("subscribers"),
                                                    F.sum(F.col("charges") * chance).alias("revenue"))


SUBSCRIBER_REVENUE_FORECAST_SQL = f"""
WITH k AS ({CLEAN_SUBSCRIBERS_SQL}), s AS ({CHURN_SURVIVAL_BY_CONTRACT_SQL}),
t AS (SELECT Contract AS contract, tenure, CASE WHEN isnan(MonthlyCharges) THEN 0 ELSE coalesce(MonthlyCharges, 0) END AS charge
      FROM k WHERE Contract IS NOT NULL AND tenure IS NOT NULL AND Churn <> 'Yes'),
m AS (SELECT t.*, CAST(month AS INTEGER) AS month FROM t, range({FORECAST_MONTHS + 1}) r(month)),
c AS (SELECT m.*, b.survival / a.survival AS chance
      FROM m JOIN s a ON a.contract = m.contract AND a.tenure = m.tenure
      ASOF JOIN s b ON b.contract = m.contract AND b.tenure <= m.tenure + m.month)
SELECT contract, month, sum(chance) AS subscribers, sum(chance * charge) AS revenue FROM c GROUP BY ALL
"""


ATTRIBUTES = tuple(f.name for f in tables.SUBSCRIBERS.fields
                   if f.name == "SeniorCitizen" or f.dataType.simpleString() == "string"
                   and f.name not in ("customerID", "TotalCharges", "Churn"))
LEAST_SHARE = 0.01


def _combinations(items: Column) -> Column:
    """All sets of one, two or three of an array's elements, in the array's order."""
    def rest(i: Column) -> Column:
        return F.slice(items, i + 2, F.size(items))

    pairs = F.flatten(F.transform(items, lambda a, i: F.transform(rest(i), lambda b: F.array(a, b))))
    triples = F.flatten(F.flatten(F.transform(items, lambda a, i: F.transform(
        rest(i), lambda b, j: F.transform(rest(i + 1 + j), lambda c: F.array(a, b, c))))))
    return F.concat(F.transform(items, lambda a: F.array(a)), pairs, triples)


def churn_risk_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of up to three attribute values with more churn than each of their parts.

    profile, subscribers, churned, churn_rate, lift over the rate of all.  The
    subscribers are counted once per distinct combination of all attributes.  A
    group holds at least 1% of them, so values that fewer share are dropped, and
    only the combinations left are taken apart into groups.
    """
    table = scratch_path(spark, "churn-profiles")
    (cleaned(spark, data_dir).where(F.col("Churn").isNotNull()).groupBy(*ATTRIBUTES)
     .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Churn") == "Yes").alias("churned")).write.parquet(table))
    named = F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in ATTRIBUTES]))
    profiles = spark.read.parquet(table).select(named.alias("items"), "n", "churned")
    total = profiles.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.sum("churned").alias("churned")).first()
    least = total["n"] * LEAST_SHARE
    singles = profiles.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    # At most 100 values an attribute reach this share.
    frequent = [r["item"] for r in singles.where(F.col("n") >= least).collect()]
    collapsed = (profiles.select(F.filter("items", lambda v: v.isin(frequent)).alias("items"), "n", "churned")
                 .groupBy("items").agg(F.sum("n").alias("n"), F.sum("churned").alias("churned")))
    groups = (collapsed.select(F.explode(_combinations(F.col("items"))).alias("values"), "n", "churned")
              .groupBy("values").agg(F.sum("n").alias("subscribers"), F.sum("churned").alias("churned"))
              .where(F.col("subscribers") >= least)
              .withColumn("churn_rate", F.col("churned") / F.col("subscribers")))
    parts = groups.select("values", F.explode(F.filter(_combinations(F.col("values")), lambda p: F.size(p) < F.size("values")))
                          .alias("part"))
    highest = (parts.join(groups.select(F.col("values").alias("part"), "churn_rate"), "part")
               .groupBy("values").agg(F.max("churn_rate").alias("part_rate")))
    overall = total["churned"] / total["n"] if total["n"] else 0.0
    return (groups.join(highest, "values", "left")
            .where((F.col("churn_rate") > overall) & (F.col("churn_rate") > F.coalesce("part_rate", F.lit(-1.0))))
            .select(F.array_join("values", " & ").alias("profile"), "subscribers", "churned", "churn_rate",
                    F.try_divide("churn_rate", F.lit(overall)).alias("lift")))


_ITEMS_SQL = "\nUNION ALL\n".join(
    f"SELECT customerID, {i} AS place, '{c}=' || {c} AS item, Churn = 'Yes' AS left_us FROM k WHERE {c} IS NOT NULL"
    for i, c in enumerate(ATTRIBUTES))

CHURN_RISK_GROUPS_SQL = f"""
WITH k AS (SELECT * FROM ({CLEAN_SUBSCRIBERS_SQL}) WHERE Churn IS NOT NULL),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS rate FROM k),
i AS ({_ITEMS_SQL}),
s AS (SELECT item AS x, NULL AS y, NULL AS z, count(*) AS n, count(*) FILTER (WHERE left_us) AS churned FROM i GROUP BY ALL
      UNION ALL
      SELECT p.item, q.item, NULL, count(*), count(*) FILTER (WHERE p.left_us)
      FROM i p JOIN i q ON p.customerID = q.customerID AND p.place < q.place GROUP BY ALL
      UNION ALL
      SELECT p.item, q.item, r.item, count(*), count(*) FILTER (WHERE p.left_us)
      FROM i p JOIN i q ON p.customerID = q.customerID AND p.place < q.place
      JOIN i r ON p.customerID = r.customerID AND q.place < r.place GROUP BY ALL),
g AS (SELECT s.*, churned / s.n AS rate FROM s, a WHERE s.n * 100 >= a.n),
parts AS (SELECT x, y, z, unnest(CASE WHEN z IS NULL THEN [[x, NULL], [y, NULL]]
                                 ELSE [[x, NULL], [y, NULL], [z, NULL], [x, y], [x, z], [y, z]] END) AS part
          FROM g WHERE y IS NOT NULL),
h AS (SELECT p.x, p.y, p.z, max(g.rate) AS rate FROM parts p
      JOIN g ON g.z IS NULL AND g.x = p.part[1] AND g.y IS NOT DISTINCT FROM p.part[2] GROUP BY ALL)
SELECT concat_ws(' & ', g.x, g.y, g.z) AS profile, g.n AS subscribers, g.churned, g.rate AS churn_rate,
  g.rate / a.rate AS lift
FROM g CROSS JOIN a LEFT JOIN h ON g.x = h.x AND g.y IS NOT DISTINCT FROM h.y AND g.z IS NOT DISTINCT FROM h.z
WHERE g.rate > a.rate AND g.rate > coalesce(h.rate, -1)
"""
