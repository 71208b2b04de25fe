"""Jobs that relate the final k=3 clusters to the labels devices guessed.

Labels are normalized (trimmed of characters up to U+0020, lower-cased by
Unicode rules); null or empty ones mean "unlabeled". Per-cluster label counts
are a (cluster, label) aggregate; picking each cluster's commonest label is a
``row_number() = 1`` window, which runs a partial group limit before it
shuffles, so no cluster's labels are ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.functions.geometry import CentroidSet, nearest
from pointcluster.functions.hashing import hash_fraction_filter
from pointcluster.functions.labels import normalize_label
from pointcluster.plans.common import SEED, load_readings
from pointcluster.plans.kmeans_sql import READINGS_SQL, lloyd_sql, nearest_sql, sample_start_sql
from pointcluster.plans.evaluation_jobs import fit_and_label

TEST_FRACTION = 0.2
# Most label centroids shipped to the tasks (labels travel as literals).
MAX_LABEL_CENTROIDS = 100_000

_NORMALIZED = "NULLIF(lower(regexp_replace(label, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), '')"

_LABELLED_POINTS = (
    "SELECT 0 AS g, reading_id AS pid, reading_id AS hid, x, y, " + _NORMALIZED + " AS label FROM ("
    + READINGS_SQL + ")"
)


def _with_final_labels(final_sql: str) -> str:
    """The global fit over labelled readings, plus a CTE ``f`` of each reading's final cluster and label.

    ``final_sql`` may start with more CTEs (", name AS (...)") before its SELECT.
    """
    final_labels = (
        ", f AS (SELECT a.pid, a.cid AS cluster_id, a.d, p.label FROM ("
        + nearest_sql("p", "c10")
        + ") a JOIN p ON a.pid = p.pid)\n"
    )
    return lloyd_sql(_LABELLED_POINTS, sample_start_sql(3), 10, final_labels + final_sql)


CLUSTER_LABEL_CROSSTAB_SQL = _with_final_labels(
    "SELECT cluster_id, label, count(*) AS n FROM f WHERE label IS NOT NULL GROUP BY 1, 2"
)

_TOP = """
top AS (SELECT cluster_id, label, n FROM (SELECT cluster_id, label, count(*) AS n FROM {src} WHERE label IS NOT NULL
        GROUP BY 1, 2) QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, label) = 1)
"""

CLUSTER_LABEL_PURITY_SQL = _with_final_labels(
    ", " + _TOP.format(src="f") + """
SELECT c.cid AS cluster_id, coalesce(t.labeled, 0) AS labeled, top.label AS top_label, top.n AS top_count,
       top.n / t.labeled AS purity
FROM c10 c
LEFT JOIN (SELECT cluster_id, count(*) AS labeled FROM f WHERE label IS NOT NULL GROUP BY 1) t ON t.cluster_id = c.cid
LEFT JOIN top ON top.cluster_id = c.cid
"""
)

PREDICT_LABELS_BY_CLUSTER_SQL = _with_final_labels(
    ", " + _TOP.format(src="f") + """
SELECT f.pid AS reading_id, f.cluster_id, top.label AS predicted_label
FROM f LEFT JOIN top ON top.cluster_id = f.cluster_id WHERE f.label IS NULL
"""
)

LABEL_HOLDOUT_ACCURACY_SQL = _with_final_labels(
    ", k AS (SELECT *, ('0x' || substr(md5('42:' || CAST(pid AS VARCHAR)), 1, 13))::BIGINT < 0.2 * 4503599627370496 AS is_test "
    "FROM f WHERE label IS NOT NULL), "
    + _TOP.format(src="(SELECT * FROM k WHERE NOT is_test)") + """
, per AS (
  SELECT k.cluster_id, count(*) FILTER (WHERE NOT is_test) AS train, count(*) FILTER (WHERE is_test) AS test,
         count(*) FILTER (WHERE is_test AND k.label = top.label) AS correct
  FROM k LEFT JOIN top ON top.cluster_id = k.cluster_id GROUP BY k.cluster_id)
SELECT cluster_id, train, test, correct, correct / test AS accuracy FROM per WHERE test > 0
UNION ALL
SELECT NULL, sum(train), sum(test), sum(correct), sum(correct) / sum(test) FROM per
"""
)

LABEL_CENTROID_CLASSIFIER_SQL = f"""
WITH r AS (SELECT reading_id, x, y, {_NORMALIZED} AS label FROM ({READINGS_SQL})),
c AS (SELECT label, avg(x) AS cx, avg(y) AS cy FROM r WHERE label IS NOT NULL GROUP BY label)
SELECT r.reading_id, c.label AS predicted_label,
       sqrt((r.x - c.cx) * (r.x - c.cx) + (r.y - c.cy) * (r.y - c.cy)) AS distance
FROM r LEFT JOIN c ON TRUE WHERE r.label IS NULL
QUALIFY row_number() OVER (PARTITION BY r.reading_id ORDER BY distance, c.label) = 1
"""


def _labelled_clusters(spark: SparkSession, tables_dir: str) -> tuple[CentroidSet, DataFrame]:
    model, labelled = fit_and_label(spark, tables_dir, ["label"])
    return model, labelled.withColumn("label", normalize_label(F.col("label")))


def top_label(counts: DataFrame, group: str = "cluster_id") -> DataFrame:
    """The commonest label per group from ``(group, label, n)``; ties to the smallest label."""
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("label"))
    return counts.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def _model_clusters(spark: SparkSession, model: CentroidSet) -> DataFrame:
    return spark.createDataFrame([(i,) for i in model.ids], "cluster_id int")


def cluster_label_crosstab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per final cluster and normalized label."""
    _, labelled = _labelled_clusters(spark, tables_dir)
    return labelled.where(F.col("label").isNotNull()).groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("n"))


def cluster_label_purity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per final cluster: labeled readings, the commonest label, its count and its share."""
    model, labelled = _labelled_clusters(spark, tables_dir)
    counts = labelled.where(F.col("label").isNotNull()).groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("cluster_id").agg(F.sum("n").alias("labeled"))
    top = top_label(counts).select("cluster_id", F.col("label").alias("top_label"), F.col("n").alias("top_count"))
    # At most k clusters, so these joins are tiny.
    out = _model_clusters(spark, model).join(totals, "cluster_id", "left").join(top, "cluster_id", "left")
    return out.select(
        "cluster_id",
        F.coalesce("labeled", F.lit(0)).cast("bigint").alias("labeled"),
        "top_label",
        "top_count",
        (F.col("top_count") / F.col("labeled")).alias("purity"),
    )


def predict_labels_by_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unlabeled reading with its cluster and the cluster's commonest label."""
    _, labelled = _labelled_clusters(spark, tables_dir)
    counts = labelled.where(F.col("label").isNotNull()).groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("n"))
    learned = top_label(counts).select("cluster_id", F.col("label").alias("predicted_label"))
    unlabeled = labelled.where(F.col("label").isNull()).select("reading_id", "cluster_id")
    # learned has at most k rows: a bounded broadcast.
    return unlabeled.join(F.broadcast(learned), "cluster_id", "left").select("reading_id", "cluster_id", "predicted_label")


def label_holdout_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster labels learned on a hashed 80% training split, scored on the held-out 20%.

    One row per cluster with a test reading, plus an overall row with a null
    cluster_id.
    """
    _, labelled = _labelled_clusters(spark, tables_dir)
    known = labelled.where(F.col("label").isNotNull()).withColumn(
        "is_test", hash_fraction_filter(SEED, "reading_id", TEST_FRACTION)
    )
    train_counts = known.where(~F.col("is_test")).groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("n"))
    learned = top_label(train_counts).select("cluster_id", F.col("label").alias("learned"))
    scored = known.join(F.broadcast(learned), "cluster_id", "left")
    per_cluster = scored.groupBy("cluster_id").agg(
        F.count(F.when(~F.col("is_test"), 1)).alias("train"),
        F.count(F.when(F.col("is_test"), 1)).alias("test"),
        F.count(F.when(F.col("is_test") & (F.col("label") == F.col("learned")), 1)).alias("correct"),
    )
    # Spark reuses the shuffle of the counts per cluster for the total.
    overall = per_cluster.agg(
        F.lit(None).cast("int").alias("cluster_id"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("train", "test", "correct")),
    )
    rows = per_cluster.where(F.col("test") > 0).unionByName(overall)
    accuracy = F.when(F.col("test") > 0, F.col("correct") / F.col("test"))
    return rows.select("cluster_id", "train", "test", "correct", accuracy.alias("accuracy"))


def label_centroid_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify unlabeled readings by the nearest per-label centroid (ties to the smallest label).

    The label centroids (one per distinct normalized label) are counted before
    they are collected and shipped to the tasks.
    """
    pts = load_readings(spark, tables_dir, ["label"]).withColumn("label", normalize_label(F.col("label")))
    centroids = pts.where(F.col("label").isNotNull()).groupBy("label").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"))
    n = centroids.count()
    if n > MAX_LABEL_CENTROIDS:
        raise ValueError(f"{n} label centroids exceed the shipped-model limit")
    rows = sorted(centroids.collect(), key=lambda r: r["label"])
    unlabeled = pts.where(F.col("label").isNull()).select("reading_id", "x", "y")
    if not rows:
        return unlabeled.select(
            "reading_id", F.lit(None).cast("string").alias("predicted_label"), F.lit(None).cast("double").alias("distance")
        )
    labels = [r["label"] for r in rows]
    model = CentroidSet(tuple(range(len(rows))), tuple(r["cx"] for r in rows), tuple(r["cy"] for r in rows))
    best = nearest(F.col("x"), F.col("y"), [model])
    names = F.array(*[F.lit(v) for v in labels])
    return unlabeled.withColumn("__b", best).select(
        "reading_id",
        F.element_at(names, F.col("__b.cluster_id") + 1).alias("predicted_label"),
        F.col("__b.distance").alias("distance"),
    )
