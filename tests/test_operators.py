"""Operators on small rows built here, including NULLs, sentinels, ties and constants."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from sparkfold.operators import (cleaning, clustering, features, metrics, profiling, relational,
                                 splitting, text)


def test_sentinels_casts_and_fill(spark):
    df = spark.createDataFrame([("?", 1, None), (" ", None, float("nan")), ("10", 3, 2.5),
                                ("1e5", 4, None), (" 7.5 ", 5, 1.0)], "s string, i int, d double")
    out = cleaning.cast_columns(cleaning.sentinel_to_null(df, "s", "?"), "s").collect()
    assert [r["s"] for r in out] == [None, None, 10.0, None, 7.5]
    filled = cleaning.fill_nulls(df, 2.7, ["i", "d"]).collect()
    assert [r["i"] for r in filled] == [1, 2, 3, 4, 5]
    assert [r["d"] for r in filled] == [2.7, 2.7, 2.5, 2.7, 1.0]
    assert cleaning.drop_nulls(df, ["d"]).count() == 2
    imputed = cleaning.impute_mean(df.select(F.col("i").cast("double").alias("i")), ["i"]).collect()
    assert [r["i"] for r in imputed] == [1.0, 3.25, 3.0, 4.0, 5.0]
    none_known = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r["x"] for r in cleaning.impute_mean(none_known, ["x"]).collect()] == [None, None]


def test_recode_and_dedupe(spark):
    df = spark.createDataFrame([("a", "No internet service"), ("a", "No internet service"),
                                ("b", "Yes"), ("c", None)], "k string, v string")
    out = cleaning.recode_values(cleaning.dedupe_by_key(df, "k"), ["v"], {"No internet service": "No"})
    assert sorted(out.collect(), key=lambda r: r["k"]) == [("a", "No"), ("b", "Yes"), ("c", None)]


def test_describe_text_on_sentinels(spark):
    df = spark.createDataFrame([("?",), ("10",), ("9",), ("100",), (None,)], "h string")
    r = profiling.describe_text(df, ["h"]).first()
    assert (r["count"], r["min"], r["max"], r["numeric"]) == (4, "10", "?", 3)
    assert math.isclose(r["mean"], 119 / 3)
    one = profiling.describe_text(spark.createDataFrame([("5",)], "h string"), ["h"]).first()
    assert one["stddev"] is None and one["mean"] == 5.0


def test_describe_numeric_and_segments(spark):
    df = spark.createDataFrame([("x", 1, 2.0), ("x", 3, None), ("y", None, 5.0)],
                               "g string, a int, b double")
    rows = {r["column"]: r for r in profiling.describe_numeric(df).collect()}
    assert rows["a"]["count"] == 2 and rows["a"]["mean"] == 2.0 and rows["a"]["min"] == 1.0
    assert rows["b"]["stddev"] == pytest.approx(math.sqrt(4.5))
    seg = {(r["g"], r["column"]): r for r in profiling.describe_by_segment(df, "g", ["a", "b"]).collect()}
    assert seg[("y", "a")]["count"] == 0 and seg[("y", "a")]["mean"] is None
    assert seg[("x", "b")]["stddev"] is None


def test_correlation_guards(spark):
    with_null = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, None)], "x double, y double")
    r = profiling.pearson_corr(with_null, "x", "y").first()
    assert r["pairs"] == 3 and r["correlation"] == pytest.approx(1.0)
    constant = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0)], "x double, y double")
    assert profiling.pearson_corr(constant, "x", "y").first()["correlation"] is None


def test_crosstabs_long_and_wide(spark):
    df = spark.createDataFrame([("Yes", "a"), ("No", "a"), ("No", None), (None, "b")], "c string, v string")
    long = {(r["row"], r["value"]): r["count"] for r in profiling.crosstab_long(df, "c", ["v"]).collect()}
    assert long == {("No", "a"): 1, ("No", None): 1, ("No", "b"): 0, ("Yes", "a"): 1, ("Yes", None): 0,
                    ("Yes", "b"): 0, (None, "a"): 0, (None, None): 0, (None, "b"): 1}
    wide = {r["c"]: (r["a"], r["b"]) for r in profiling.crosstab_wide(df, "c", "v", ["a", "b"]).collect()}
    assert wide == {"Yes": (1, 0), "No": (1, 0), None: (0, 1)}


def test_null_counts_and_schema_profile(spark):
    df = spark.createDataFrame([(None, " ", 1.0), ("x", "", float("nan")), ("y", "z", None)],
                               "`a b` string, c string, d double")
    rows = profiling.null_counts(df, blanks=True, nan_as_null=True).collect()
    assert [(r["column"], r["nulls"], r["blanks"]) for r in rows] == [("a b", 1, 0), ("c", 0, 2), ("d", 2, 0)]
    prof = profiling.profile_schema(df, "t").collect()
    assert [(r["position"], r["column"], r["type"], r["non_null"]) for r in prof] == [
        (1, "a b", "string", 2), (2, "c", "string", 3), (3, "d", "double", 2)]


def test_frequency_index_ties_and_one_hot(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    idx = {r["value"]: r["idx"] for r in features.frequency_index(df, ["v"]).collect()}
    assert idx == {"c": 0, "a": 1, "b": 2}
    codes = {r["value"]: r["encoding"] for r in features.one_hot_table(df, "v").collect()}
    assert codes == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}


def test_scaling_without_centring(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0)], "x double, y double")
    scaled, _ = features.scale_vectors(df, ["x", "y"], "s")
    rows = [list(r["s"]) for r in scaled.collect()]
    assert rows[0] == pytest.approx([math.sqrt(2), 0.0]) and rows[1] == pytest.approx([2 * math.sqrt(2), 0.0])


def test_formula_and_pipeline(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.0), (3.0, 4.0, 1.0)], "a double, b double, label double")
    out = features.formula_features(df, "label ~ a + b").collect()
    assert [list(r["features"]) for r in out] == [[1.0, 2.0], [3.0, 4.0]]
    piped, model = features.feature_pipeline(df, [features.assembler(["a"], "v"), features.std_scaler("v", "w")])
    assert len(model.stages) == 2 and "w" in piped.columns


def _scored(spark, tp, fp, fn, tn):
    rows = [(1.0, 1.0)] * tp + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(0.0, 0.0)] * tn
    return spark.createDataFrame(rows, "label double, prediction double")


def test_metrics_known_values(spark):
    s = _scored(spark, 3, 1, 2, 9)
    assert tuple(metrics.confusion_matrix(s).first()) == (3, 1, 2, 9)
    assert tuple(metrics.prediction_tally(s).first()) == (15, 12, 3)
    assert metrics.accuracy(s).first()["accuracy"] == pytest.approx(0.8)
    assert metrics.roc_area_value(s) == pytest.approx(0.75)
    assert metrics.pr_area_value(s) == pytest.approx(2 / 3)
    f1 = {r["label"]: r["f1"] for r in metrics.f1_by_label(s).collect()}
    assert f1[0.0] == pytest.approx(6 / 7) and f1[1.0] == pytest.approx(2 / 3)
    constant = _scored(spark, 0, 0, 5, 10)
    assert metrics.roc_area_value(constant) == pytest.approx(0.5)
    assert metrics.pr_area_value(constant) == pytest.approx(1 / 3)
    one_class = _scored(spark, 0, 0, 0, 4)
    assert metrics.roc_area_value(one_class) is None and metrics.pr_area_value(one_class) is None
    empty = _scored(spark, 0, 0, 0, 0)
    assert metrics.accuracy(empty).first()["accuracy"] is None


def test_compare_models_tie_goes_to_later(spark):
    scores = spark.createDataFrame([("first", 0.7, 0), ("second", 0.7, 1), ("third", None, 2)],
                                   "model string, metric double, order int")
    flags = {r["model"]: r["better"] for r in metrics.compare_models(scores).collect()}
    assert flags == {"first": False, "second": True, "third": False}


def test_hash_split_known_figures(spark):
    ids = spark.range(1000).withColumnRenamed("id", "k")
    train, test = splitting.train_test_split(ids, "k", 1123, 0.7)
    assert train.count() == 679 and train.agg(F.sum("k")).first()[0] == 339263
    assert train.count() + test.count() == 1000
    folds = splitting.with_split(ids, "k", 1123, 0.7, folds=3).groupBy("fold").count().collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2]
    a, b = splitting.train_test_split(ids, None, 7, 0.7)
    assert a.count() + b.count() == 1000


def test_idf_example_and_vocabulary(spark):
    docs = spark.createDataFrame([(1, ["a", "a", "b", "z"]), (2, ["a", "c", "b"]), (3, ["a", "c"])],
                                 "id long, tokens array<string>")
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=400).transform(docs)
    table = {r["bucket"]: r for r in text.idf_table(spark, text.fit_idf(tf, min_doc_freq=0)).collect()}
    h = HashingTF(numFeatures=400)
    assert table[h.indexOf("a")]["idf"] == 0.0
    assert table[h.indexOf("b")]["idf"] == pytest.approx(math.log(4 / 3))
    assert table[h.indexOf("z")]["df"] == 1 and table[h.indexOf("z")]["idf"] == 0.0
    vocab = [(r["term"], r["idx"], r["total"], r["df"]) for r in
             text.vocabulary(docs, "tokens", 2, 2).orderBy("idx").collect()]
    assert vocab == [("a", 0, 4, 3), ("b", 1, 2, 2)]


def test_fixed_centre_assignment_ties_and_empty_centres(spark):
    pts = spark.createDataFrame([([0.0, 0.0],), ([1.0, 0.0],), ([2.0, 0.0],)], "f array<double>")
    assigned = clustering.assign_to_centres(pts, [[0.5, 0.0], [1.5, 0.0], [9.0, 9.0]], [4, 6, 8],
                                            features_col="f")
    assert [r["cluster"] for r in assigned.collect()] == [4, 4, 6]
    summary = {r["cluster"]: (r["members"], r["cost"]) for r in
               clustering.centre_summary(assigned, [4, 6, 8]).collect()}
    assert summary == {4: (2, 0.5), 6: (1, 0.25), 8: (0, 0.0)}


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, 70), (2, 82)], "`car id` int, `model year` int")
    out = relational.project(df, "`car id` AS id", "cast(`model year` AS double) AS year")
    assert out.dtypes == [("id", "int"), ("year", "double")]
    assert relational.filter_rows(out, "year > 75", F.col("id") == 2).count() == 1
    q = relational.sql_query(spark, "SELECT count(*) AS n FROM {cars} WHERE `model year` = 70", cars=df)
    assert q.first()["n"] == 1


def test_job_store_builds_once_under_concurrency(spark):
    import threading
    import time
    from sparkfold import jobstore
    calls = []

    def build():
        calls.append(1)
        time.sleep(0.2)
        return "fitted"

    results = []
    threads = [threading.Thread(target=lambda: results.append(jobstore.fetch(spark, ("k", 1), build)))
               for _ in range(4)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert results == ["fitted"] * 4 and len(calls) == 1


def test_csv_round_trip_and_no_overwrite(spark):
    import os
    import tempfile
    from pyspark.errors import AnalysisException
    from sparkfold.sources.csv import read_csv, write_csv
    # Made-up texts for the test: separators, quotes, tabs, line breaks, blanks.
    rows = [(1, 'a,b "quoted"'), (2, "line\nbreak\tand tab"), (3, ""), (4, None), (5, " "),
            (6, "  padded  ")]
    df = spark.createDataFrame(rows, "id long, t string").repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, multi_line=True)
    assert back.dtypes == [("id", "int"), ("t", "string")]
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    with pytest.raises(AnalysisException):
        write_csv(df, path)


def test_one_large_partition_becomes_many_csv_files(spark, tmp_path):
    from sparkfold.sources.csv import read_csv, write_csv
    path = write_csv(spark.range(0, 450_000, 1, 1), str(tmp_path / "out"))
    back = read_csv(spark, path, multi_line=True)
    sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 450_000 and max(sizes) <= 200_000


def test_decimal_parsing_against_python(spark):
    import random
    import re
    from sparkfold.functions.numbers import DECIMAL_PATTERN, parse_decimal
    rng = random.Random(7)
    alphabet = "0123456789..+-  \t\nae?x"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    texts += [" ", "?", "1889.5", " 42 ", "-0.5", ".5", "5.", "+7", "1e5", "NaN", "1.2.3", None]
    pattern = re.compile(DECIMAL_PATTERN.replace(r"\s", r"[ \t\n\x0b\f\r]"))

    def expected(t):
        if t is None:
            return None
        m = pattern.match(t)
        return float(m.group(1)) if m else None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_decimal("t").alias("v")).collect()}
    assert all(got[i] == expected(t) for i, t in enumerate(texts)), [
        (t, got[i], expected(t)) for i, t in enumerate(texts) if got[i] != expected(t)][:5]


def test_query_leaves_the_callers_views(spark):
    spark.range(3).createOrReplaceTempView("churn")
    relational.sql_query(spark, "SELECT * FROM {churn}", churn=spark.range(7)).collect()
    assert spark.table("churn").count() == 3
    spark.catalog.dropTempView("churn")


def test_crosstab_of_many_classes(spark):
    rows = spark.range(12_000).selectExpr("cast(id AS string) AS c", "id % 2 AS v")
    found = profiling.crosstab_long(rows, "c", ["v"])
    assert found.count() == 24_000
    assert found.agg(F.sum("count")).first()[0] == 12_000


def test_kmeans_reports_a_fit_that_has_not_ended(spark):
    points = features.assembler(["x"], "features").transform(spark.range(4000).selectExpr("rand(3) AS x").repartition(16))
    assert clustering.fit_kmeans(points, 5, 1).summary.numIter > 2
    with pytest.raises(RuntimeError):
        clustering.fit_kmeans(points, 5, 1, max_iter=2)


def test_local_session_without_a_shared_folder(spark):
    from types import SimpleNamespace

    from sparkfold import session
    bare = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=spark.sparkContext)
    folder = session.shared_dir(bare)
    assert session.shared_dir(bare) == folder
    spark.range(3).write.parquet(session.scratch_path(bare, "numbers"))
