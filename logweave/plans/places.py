"""Jobs over located visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators.joins import point_in_boxes
from logweave.sources.tables import load_table

REVERSE_GEOCODE_SQL = """
SELECT v.visit_id, v.longitude, v.latitude, coalesce(min_by(b.province, ((max_lon - min_lon) * (max_lat - min_lat), b.province)), '') AS province
FROM visit_points v LEFT JOIN region_boxes b
  ON v.longitude BETWEEN b.min_lon AND b.max_lon AND v.latitude BETWEEN b.min_lat AND b.max_lat
GROUP BY ALL
"""


def reverse_geocode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province of each visit; empty outside all boxes and without coordinates. On an edge shared by
    boxes the smaller box counts, then the first name."""
    visits = load_table(spark, base_dir, "visit_points").select("visit_id", "longitude", "latitude")
    return point_in_boxes(visits, load_table(spark, base_dir, "region_boxes"), "longitude", "latitude", "province",
                          key="visit_id").select("visit_id", "longitude", "latitude", "province")
