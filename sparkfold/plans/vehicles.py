"""Vehicle segmentation program: type, impute, scale and cluster fuel-economy records.

The vehicle records keep horsepower as text with ``?`` for unknown and have
no key; repeated rows are separate vehicles.  The jobs type and impute the
records, scale seven features by their sample standard deviation (not
centred), cluster them with k-means and describe the clusters in original
units.  Clusters are numbered by ascending mean mpg (ties by mean weight),
so the numbering does not depend on the fit's internal order.

One fit serves the segmentation report, the centres, the per-vehicle
assignments and the cost: the fitting job writes the assignments to a table
in the shared folder and the reports read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold import jobstore
from sparkfold.functions.numbers import parse_decimal
from sparkfold.operators import cleaning, clustering, profiling
from sparkfold.operators.features import scale_vectors, stddev_table
from sparkfold.operators.nearest import nearest_better
from sparkfold.operators.regression import fit_least_squares
from sparkfold.session import scratch_path
from sparkfold.sources import tables

SEED = 1123
FEATURES = ("mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration",
            "model_year")
DESCRIBED = FEATURES + ("origin",)
TEXT_COLUMNS = ("horsepower", "car_name")


def clean_vehicles(raw: DataFrame) -> DataFrame:
    """horsepower becomes a nullable double ('?', blanks and non-numbers are NULL)."""
    return raw.withColumn("horsepower", parse_decimal("horsepower"))


def impute_vehicles(typed: DataFrame) -> DataFrame:
    """Missing horsepower becomes the mean of the known values (all rows counted)."""
    return cleaning.impute_mean(typed, ["horsepower"])


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_vehicles(tables.vehicles(spark, data_dir))


def imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_vehicles(typed(spark, data_dir))


# --- cleaning and profiles ----------------------------------------------------

def vehicle_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle row with horsepower typed as a nullable number."""
    return typed(spark, data_dir)


_DECIMAL_RE = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'"
_HP_SQL = (f"CASE WHEN regexp_matches(horsepower, {_DECIMAL_RE}) "
           "THEN CAST(trim(horsepower, E' \\t\\n\\r\\f\\v') AS DOUBLE) END")

VEHICLE_CLEAN_SQL = (
    f"SELECT mpg, cylinders, displacement, {_HP_SQL} AS horsepower, weight, acceleration, "
    "model_year, origin, car_name FROM vehicles")


def vehicle_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed vehicles with missing horsepower filled by the mean of the known values."""
    return imputed(spark, data_dir)


VEHICLE_IMPUTE_SQL = (
    f"WITH t AS ({VEHICLE_CLEAN_SQL}), m AS (SELECT avg(horsepower) AS m FROM t)\n"
    "SELECT mpg, cylinders, displacement, coalesce(horsepower, m.m) AS horsepower, weight, "
    "acceleration, model_year, origin, car_name FROM t, m")


def vehicle_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs (and NaN in doubles) per typed column, every row counted."""
    return profiling.null_counts(typed(spark, data_dir), nan_as_null=True)


VEHICLE_NULL_COUNTS_SQL = f"WITH t AS ({VEHICLE_CLEAN_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS \"column\", count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.name in ("mpg", "displacement", "horsepower", "acceleration")
       else "") + ") AS nulls FROM t"
    for i, f in enumerate(tables.VEHICLES.fields))


def vehicle_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min, max of every numeric column after typing."""
    return profiling.describe_numeric(typed(spark, data_dir), DESCRIBED)


VEHICLE_DESCRIBE_SQL = f"WITH t AS ({VEHICLE_CLEAN_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM t"
    for c in DESCRIBED)


def vehicle_describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """horsepower and car_name as stored: count, code-point extremes, numeric moments."""
    return profiling.describe_text(tables.vehicles(spark, data_dir), TEXT_COLUMNS)


VEHICLE_DESCRIBE_TEXT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, min({c} COLLATE C) AS min, "
    f"max({c} COLLATE C) AS max, "
    f"count(CASE WHEN regexp_matches({c}, {_DECIMAL_RE}) THEN 1 END) AS numeric, "
    f"avg(CASE WHEN regexp_matches({c}, {_DECIMAL_RE}) "
    f"THEN CAST(trim({c}, E' \\t\\n\\r\\f\\v') AS DOUBLE) END) AS mean, "
    f"stddev_samp(CASE WHEN regexp_matches({c}, {_DECIMAL_RE}) "
    f"THEN CAST(trim({c}, E' \\t\\n\\r\\f\\v') AS DOUBLE) END) AS stddev FROM vehicles"
    for c in TEXT_COLUMNS)


# --- scaling ------------------------------------------------------------------

def scaled_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed vehicles with ``features``: the seven features over their sample stddev."""
    df, _ = scale_vectors(imputed(spark, data_dir), FEATURES, "features")
    return df


def vehicle_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """car_name and the seven scaled features as a list of doubles, one row per vehicle."""
    return scaled_vehicles(spark, data_dir).select(
        "car_name", vector_to_array("features").alias("features"))


_STD_SQL = f"WITH t AS ({VEHICLE_IMPUTE_SQL}), s AS (SELECT " + ", ".join(
    f"stddev_samp({c}) AS s_{c}" for c in FEATURES) + " FROM t)\n"

VEHICLE_FEATURES_SCALED_SQL = _STD_SQL + "SELECT car_name, [" + ", ".join(
    f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END" for c in FEATURES
) + "] AS features FROM t, s"


def vehicle_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaler's fitted state: each feature's sample stddev over imputed vehicles."""
    return stddev_table(imputed(spark, data_dir), FEATURES)


VEHICLE_SCALER_STATS_SQL = f"WITH t AS ({VEHICLE_IMPUTE_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS feature, stddev_samp({c}) AS stddev FROM t"
    for i, c in enumerate(FEATURES))


# --- expected fuel economy ----------------------------------------------------

BUILD = ("cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year")


def vehicle_expected_mpg(spark: SparkSession, data_dir: str) -> DataFrame:
    """car_name, model_year, mpg and the mpg that a vehicle's build and year let expect.

    Least squares over all vehicles; two passes over the table, the fit and the
    projection.  Horsepower is left out where no vehicle has it.
    """
    df = imputed(spark, data_dir)
    known = BUILD if df.where(F.col("horsepower").isNotNull()).limit(1).count() else [c for c in BUILD if c != "horsepower"]
    fit = fit_least_squares(df, known, "mpg")
    expected = fit.expected() if fit else F.lit(None).cast("double")
    return df.select("car_name", "model_year", "mpg", expected.alias("expected_mpg"))


# --- thriftier replacements ---------------------------------------------------

SIMILARITY = ("cylinders", "displacement", "horsepower", "weight", "acceleration")
# A replacement goes at least so many times as far on a gallon.
THRIFTIER = 1.25


def vehicle_thriftier_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle with a similar one that needs clearly less fuel, null if there is none.

    Similar means near in the scaled features of the build; the distance given
    is at most 10% above that of the nearest such vehicle.  A feature that
    doesn't vary, or that no vehicle has, has no influence.
    """
    df = imputed(spark, data_dir)
    spread = df.agg(*[F.stddev_samp(c).alias(c) for c in SIMILARITY]).first()
    axes = [f"scaled_{c}" for c in SIMILARITY]
    scaled = df.select("car_name", "model_year", "mpg", *[
        (F.col(c) / spread[c] if spread[c] else F.lit(0.0)).alias(a) for c, a in zip(SIMILARITY, axes)])
    matched = nearest_better(scaled, axes, "mpg", THRIFTIER, ["car_name", "model_year", "mpg"])
    return matched.select("car_name", "model_year", "mpg", F.col("match.car_name").alias("match_name"),
                          F.col("match.model_year").alias("match_year"), F.col("match.mpg").alias("match_mpg"), "distance")


# --- segmentation -------------------------------------------------------------

@dataclass(frozen=True)
class Segmentation:
    """A fitted segmentation: the written assignments table and the centres."""

    assignments_path: str
    centres: tuple[tuple[float, ...], ...]
    k: int


def _fit_segmentation(spark: SparkSession, data_dir: str, k: int) -> Segmentation:
    points = scaled_vehicles(spark, data_dir).withColumn("scaled", vector_to_array("features"))
    model = clustering.fit_kmeans(points, k, SEED)
    assigned = model.transform(points)
    # Number clusters by mean mpg, then mean weight: k rows reach the driver.
    order = (assigned.groupBy("__raw_cluster")
             .agg(F.avg("mpg").alias("mpg"), F.avg("weight").alias("weight"))
             .orderBy("mpg", "weight", "__raw_cluster").collect())
    mapping = {r["__raw_cluster"]: i for i, r in enumerate(order)}
    raw_centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    centres = [None] * len(order)
    for raw, new in mapping.items():
        centres[new] = raw_centres[raw]
    numbered = clustering.renumber(assigned, mapping, "__raw_cluster", "cluster")
    centre_of = F.element_at(clustering.centres_literal(centres), F.col("cluster") + 1)
    out = numbered.select(
        "car_name", *FEATURES, "origin", "scaled", "cluster",
        F.sqrt(clustering.squared_distance(F.col("scaled"), centre_of)).alias("distance"))
    path = scratch_path(spark, f"vehicle-assignments-k{k}")
    out.write.parquet(path)
    return Segmentation(path, tuple(centres), k)


def segmentation(spark: SparkSession, data_dir: str, k: int = 4) -> Segmentation:
    key = ("vehicle_segmentation", jobstore.input_key(spark, [tables.table_path(data_dir, "vehicles")]),
           k, SEED)
    return jobstore.fetch(spark, key, lambda: _fit_segmentation(spark, data_dir, k))


def assignments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return spark.read.parquet(segmentation(spark, data_dir, k).assignments_path)


def _profile(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    assigned = assignments(spark, data_dir, k)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(c).alias(c) for c in FEATURES])


def vehicle_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, scale, cluster into four groups; size and mean features of each cluster."""
    return _profile(spark, data_dir, 4)


def vehicle_segmentation_k3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same segmentation with three clusters."""
    return _profile(spark, data_dir, 3)


def vehicle_kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four centres in scaled units: the mean scaled vector of each cluster's members."""
    means = clustering.member_means(assignments(spark, data_dir, 4), "cluster", "scaled",
                                    len(FEATURES))
    return means.select("cluster", F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                 F.col(f"m{i}").alias("value"))
        for i, c in enumerate(FEATURES)])))


def vehicle_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle with its imputed features, cluster and scaled distance to the centre."""
    return assignments(spark, data_dir, 4).select("car_name", *FEATURES, "cluster", "distance")


def vehicle_origin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-cluster segmentation by region of make: vehicles and mean features.

    One row per (origin, cluster) present: origin, cluster, rows, share of
    the region's vehicles in that cluster, and the mean of the seven
    features in original imputed units.  Shows how each region's vehicles
    spread over the segments.  One grouped aggregate over the written
    assignments, and a window over the handful of (origin, cluster) rows.
    """
    grouped = assignments(spark, data_dir, 4).groupBy("origin", "cluster").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in FEATURES])
    region = Window.partitionBy("origin")
    return grouped.select("origin", "cluster", "rows",
                          (F.col("rows") / F.sum("rows").over(region)).alias("share"),
                          *FEATURES)


def vehicle_cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared scaled distances and the number of vehicles."""
    return assignments(spark, data_dir, 4).agg(
        F.lit(4).cast("int").alias("k"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.col("distance") * F.col("distance")), F.lit(0.0)).alias("cost"))


SWEEP_KS = (2, 3, 4, 5, 6)


def vehicle_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and silhouette of the segmentation for k = 2 to 6, to help choose k.

    Each k is a separate k-means fit on the same scaled vehicles (seed 1123);
    the scaled points are written once and read by every fit.  cost is the
    within-cluster sum of squared distances; silhouette is Spark's squared
    Euclidean silhouette, computed from per-cluster sums in one pass.
    """
    path = scratch_path(spark, "vehicle-scaled-points")
    scaled_vehicles(spark, data_dir).select("features").write.parquet(path)
    points = spark.read.parquet(path)
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="__raw_cluster",
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    rows = []
    for k in SWEEP_KS:
        model = clustering.fit_kmeans(points, k, SEED)
        assigned = model.transform(points)
        n = assigned.count()
        sil = evaluator.evaluate(assigned) if model.summary.k > 1 else None
        rows.append((k, n, float(model.summary.trainingCost), sil))
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("rows", T.LongType()),
                           T.StructField("cost", T.DoubleType()),
                           T.StructField("silhouette", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def fixed_centre_costs(points: DataFrame, centres: dict[int, tuple[float, ...]],
                       id_alias: str) -> DataFrame:
    """Assign rows (``scaled`` arrays) to given centres; members and cost per centre."""
    ids = sorted(centres)
    assigned = clustering.assign_to_centres(points, [centres[i] for i in ids], ids,
                                            features_col="scaled")
    return clustering.centre_summary(assigned, ids, id_alias=id_alias)


ASSIGNMENT_SCHEMA = T.StructType([
    T.StructField("car_name", T.StringType()),
    *[T.StructField(c, T.IntegerType() if c in ("cylinders", "weight", "model_year")
                    else T.DoubleType()) for c in FEATURES],
    T.StructField("cluster", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
])
