"""Jobs over ``locations``: counts and queued address inserts with generated ids.

Two id rules are offered for inserting queued requests:

* ``location_insert_procedure`` keeps the procedure's rule, id = current
  count of ids + 1, which collides when ids have gaps.  Requests run one at
  a time, but the outcome has a closed form: inserted ids are N+1, N+2, ...
  (N the starting count) until the first of them that is already taken;
  that request and every later one try the same taken id and are rejected,
  since a rejection does not grow the count.  So the job needs one count,
  one minimum and a rank per request, with no sequential loop.
* ``location_insert_max_id`` uses the largest id plus the request's rank,
  which never collides.

Ranks come from a distributed range sort, never a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.ordering import with_position
from recordflow.session import new_output_dir
from recordflow.sources.sinks import write_and_read, write_table
from recordflow.sources.tables import LOCATIONS, read_table

ADDRESS = ["street_address", "postal_code", "city", "state_province", "country_id"]


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "locations")


def _ranked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "location_requests")
    return with_position(requests, [F.col("req_seq").asc()], "rank")


def count_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All locations, and those with a postal code (blank-padded codes count)."""
    return _locations(spark, data_dir).agg(F.count(F.lit(1)).alias("n_locations"),
                                           F.count("postal_code").alias("n_postal"))


COUNT_POSTAL_CODES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_locations, CAST(count(postal_code) AS BIGINT) AS n_postal
FROM locations
"""


def location_insert_max_id(spark: SparkSession, data_dir: str,
                           output: str | None = None) -> DataFrame:
    """Insert every request with id = largest existing id + its rank in ``req_seq`` order."""
    locations = _locations(spark, data_dir)
    top = locations.agg(F.coalesce(F.max("location_id"), F.lit(0)).alias("m")).scalar()
    ranked = _ranked_requests(spark, data_dir).withColumn(
        "location_id", (top + F.col("rank")).cast("bigint"))
    new_rows = ranked.select("location_id", *ADDRESS)
    write_table(locations.unionByName(new_rows),
                output or new_output_dir(spark, "locations_enlarged"))
    return ranked.select("req_seq", "location_id", *ADDRESS)


LOCATION_INSERT_MAX_ID_SQL = """
SELECT req_seq,
       CAST((SELECT coalesce(max(location_id), 0) FROM locations)
            + row_number() OVER (ORDER BY req_seq) AS BIGINT) AS location_id,
       street_address, postal_code, city, state_province, country_id
FROM location_requests
"""


def location_insert_procedure(spark: SparkSession, data_dir: str,
                              output: str | None = None) -> DataFrame:
    """Insert requests one at a time with id = count of ids + 1; a taken id rejects.

    Writes the new locations table and keeps rejected requests as data.
    """
    locations = _locations(spark, data_dir)
    n = locations.agg(F.count("location_id")).scalar()
    # Smallest j >= 1 with N + j already taken: the first request to collide.
    first_taken = locations.filter(F.col("location_id") > n) \
        .agg(F.min(F.col("location_id") - n)).scalar()
    ranked = _ranked_requests(spark, data_dir)
    inserted = first_taken.isNull() | (F.col("rank") < first_taken)
    tried = (F.lit(n) + F.when(inserted, F.col("rank")).otherwise(first_taken)).cast("bigint")
    decided = ranked.withColumn("location_id", tried).withColumn(
        "status", F.when(inserted, F.lit("inserted")).otherwise(F.lit("rejected")))
    stored = write_and_read(spark, decided, "location_requests_decided")
    out = output or new_output_dir(spark, "locations_procedure")
    new_rows = stored.filter(F.col("status") == "inserted").select(*LOCATIONS.fieldNames())
    write_table(locations.unionByName(new_rows), f"{out}/locations")
    write_table(stored.filter(F.col("status") == "rejected"), f"{out}/rejected")
    return stored.select("req_seq", "location_id", "status")
