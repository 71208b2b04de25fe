"""Devices and labels compared with the nearest ones around them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.labels import composed, normalize_label
from pointcluster.plans.common import load_readings
from pointcluster.plans.kmeans_sql import READINGS_SQL
from pointcluster.plans.neighbours import with_neighbours

NEIGHBOURS = 5
#: How many labelled readings around a reading vote on its label.
VOTERS = 15

NEAREST_DEVICES_SQL = f"""
WITH m AS (SELECT device_id, avg(x) AS x, avg(y) AS y FROM ({READINGS_SQL}) GROUP BY device_id), d AS (
  SELECT a.device_id, b.device_id AS neighbor_id, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
  FROM m a JOIN m b ON a.device_id <> b.device_id
)
SELECT device_id, CAST(row_number() OVER (PARTITION BY device_id ORDER BY distance, neighbor_id) AS INTEGER) AS rank, neighbor_id, distance
FROM d QUALIFY rank <= {NEIGHBOURS}
"""

SUSPECT_LABELS_SQL = f"""
WITH r AS (
  SELECT reading_id, x, y, nfc_normalize(lower(regexp_replace(label, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))) AS label
  FROM ({READINGS_SQL})
), l AS (SELECT * FROM r WHERE label <> ''), near AS (
  SELECT a.reading_id, a.label, b.label AS suggested_label,
         row_number() OVER (PARTITION BY a.reading_id ORDER BY sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)), b.reading_id) AS rank
  FROM l a JOIN l b ON a.reading_id <> b.reading_id QUALIFY rank <= {VOTERS}
)
SELECT reading_id, label, suggested_label, CAST(count(*) AS INTEGER) AS votes
FROM near GROUP BY ALL HAVING label <> suggested_label AND 2 * votes > least({VOTERS}, (SELECT count(*) - 1 FROM l))
"""


def nearest_places(places: DataFrame, id_col: str, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` places nearest to each place: ``(id_col, rank, neighbor_id, distance)``.

    ``places`` has a unique ``id_col``, ``x`` and ``y``. Equal distances rank by id.
    """
    found = with_neighbours(places, id_col, k)
    ranked = found.select(id_col, F.posexplode("answer").alias("before", "near"))
    return ranked.select(id_col, (F.col("before") + 1).alias("rank"), "near.neighbor_id", "near.distance")


def nearest_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five devices whose mean reading lies closest to each device's own."""
    means = load_readings(spark, tables_dir, ["device_id"]).groupBy("device_id").agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
    return nearest_places(means, "device_id")


def suspect_labels(labelled: DataFrame, voters: int = VOTERS) -> DataFrame:
    """Readings that most of the labelled readings around them contradict.

    ``labelled`` has a unique ``reading_id``, ``x``, ``y`` and a non-null
    ``label``. Returns ``reading_id``, ``label``, ``suggested_label`` and
    ``votes`` where more than half of the ``voters`` nearest others share one
    label that isn't the reading's own.
    """

    def outvoted(readings: pa.Table, near: pa.ListArray) -> pa.Array:
        said = near.flatten().field("label").dictionary_encode()
        # Every reading has equally many neighbours. A label that more than half of them share is also the middle one.
        codes = np.sort(said.indices.to_numpy().reshape(len(near), -1), axis=1)
        if not codes.size:
            return pa.nulls(len(near), pa.struct({"suggested_label": pa.string(), "votes": pa.int32()}))
        middle = codes[:, codes.shape[1] // 2]
        votes = (codes == middle[:, None]).sum(axis=1)
        suggested = said.dictionary.take(pa.array(middle))
        found = pa.StructArray.from_arrays([suggested, pa.array(votes.astype(np.int32))], ["suggested_label", "votes"])
        wrong = pc.and_(pc.not_equal(suggested, readings["label"].combine_chunks()), pa.array(2 * votes > codes.shape[1]))
        return pc.if_else(wrong, found, None)

    found = with_neighbours(labelled, "reading_id", voters, outvoted, "struct<suggested_label: string, votes: int>", ("label",))
    return found.select("reading_id", "label", "answer.suggested_label", "answer.votes")


def suspect_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose label disagrees with most of the 15 labelled readings nearest to them, with the label these share."""
    labelled = load_readings(spark, tables_dir, ["label"]).withColumn("label", normalize_label(F.col("label")))
    labelled = labelled.where(F.col("label").isNotNull()).withColumn("label", composed("label"))
    return suspect_labels(labelled)
