"""Jobs over audience lists: shared-audience pairs and what is built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import audience as A
from viewpulse.operators import logs as L
from viewpulse.operators.pairs import group_pair_load
from viewpulse.operators.ranking import top_k_per_group
from viewpulse.plans.log_jobs import GUIDE_LOG_FIELDS_SQL, guide_logs
from viewpulse.sources.files import read_table, require_new, write_lines
from viewpulse.sources.workspace import new_run_dir

AUDIENCE_LINES = "audience_lines"
SIMILAR_LIMIT = 10


def audience_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, AUDIENCE_LINES)


def audiences(spark: SparkSession, tables: str) -> DataFrame:
    """Validated ``(file_name, line_no, ca_id, clients)`` rows."""
    return A.parse_audiences(audience_lines(spark, tables).select("file_name", "line_no", "value"))


# DuckDB: audience lines split like Java; weighted = listings per (client, ca_id).
AUDIENCE_FIELDS_SQL = r"""
WITH split_lines AS (
  SELECT file_name, line_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '|'), '|') END AS p
  FROM audience_lines),
audiences AS (
  SELECT file_name, line_no, p[1] AS ca_id,
         CASE WHEN p[2] = '' THEN ['']
              WHEN rtrim(p[2], chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(p[2], chr(9)), chr(9)) END AS clients
  FROM split_lines WHERE len(p) >= 2),
edges AS (SELECT unnest(clients) AS client, ca_id FROM audiences),
weighted AS (SELECT client, ca_id, count(*) AS m FROM edges GROUP BY 1, 2),
pair_totals AS (
  SELECT a.ca_id AS ca_id_1, b.ca_id AS ca_id_2, CAST(sum(a.m * b.m) AS BIGINT) AS total,
         count(*) AS shared
  FROM weighted a JOIN weighted b ON a.client = b.client AND a.ca_id < b.ca_id GROUP BY 1, 2)
"""


def common_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Shared clients, with multiplicity, for every pair of ids a < b."""
    return A.common_pairs(audiences(spark, tables))


COMMON_PAIRS_SQL = AUDIENCE_FIELDS_SQL + "SELECT ca_id_1, ca_id_2, total FROM pair_totals"


def pair_lines(pairs: DataFrame) -> DataFrame:
    """'id1,id2,n' text lines, nothing quoted."""
    return pairs.select(F.concat_ws(",", "ca_id_1", "ca_id_2", F.col("total").cast("string")).alias("value"))


def pair_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the pair counts as 'id1,id2,n' text files into a new folder; the
    rows returned are the written files read back."""
    output = output or new_run_dir(spark, "pair_job")
    require_new(spark, output)
    write_lines(pair_lines(common_pairs(spark, tables)), output)
    return spark.read.text(output)


PAIR_LINES_SQL = AUDIENCE_FIELDS_SQL + "SELECT ca_id_1 || ',' || ca_id_2 || ',' || total::VARCHAR AS value FROM pair_totals"


def audience_edges(spark: SparkSession, tables: str) -> DataFrame:
    """One (client, ca_id) row per list entry."""
    return A.audience_edges(audiences(spark, tables))


AUDIENCE_EDGES_SQL = AUDIENCE_FIELDS_SQL + "SELECT client, ca_id FROM edges"


def client_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Per client and id, how often the client is listed under it."""
    return A.listings(audiences(spark, tables)).withColumnRenamed("m", "listings")


CLIENT_LISTINGS_SQL = AUDIENCE_FIELDS_SQL + "SELECT client, ca_id, m AS listings FROM weighted"


def client_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Per client, one row for every two of its listings under ids a < b."""
    return A.client_pairs(audiences(spark, tables))


CLIENT_PAIRS_SQL = (AUDIENCE_FIELDS_SQL + "SELECT a.client, a.ca_id AS ca_id_1, b.ca_id AS ca_id_2 FROM edges a "
                    "JOIN edges b ON a.client = b.client AND a.ca_id < b.ca_id")


def distinct_audience_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct clients shared by every pair of ids a < b."""
    return A.shared_clients(audiences(spark, tables))


DISTINCT_PAIRS_SQL = AUDIENCE_FIELDS_SQL + "SELECT ca_id_1, ca_id_2, shared FROM pair_totals"


def jaccard_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Jaccard similarity of every pair of ids sharing a client."""
    return A.jaccard_pairs(audiences(spark, tables))


JACCARD_PAIRS_SQL = (AUDIENCE_FIELDS_SQL + ", sizes AS (SELECT ca_id, count(*) AS n FROM weighted GROUP BY 1) "
                     "SELECT ca_id_1, ca_id_2, shared, CAST(s1.n + s2.n - shared AS BIGINT) AS union_size, "
                     "shared / (s1.n + s2.n - shared) AS jaccard FROM pair_totals "
                     "JOIN sizes s1 ON s1.ca_id = ca_id_1 JOIN sizes s2 ON s2.ca_id = ca_id_2")


def top_similar_ids(spark: SparkSession, tables: str, k: int = SIMILAR_LIMIT) -> DataFrame:
    """For every id, the ``k`` ids sharing the most clients (with multiplicity)."""
    both_ways = A.symmetric(A.common_pairs(audiences(spark, tables)))
    ranked = top_k_per_group(both_ways, ["ca_id"], k, [F.desc("total"), F.asc("other_id")])
    return ranked.select("ca_id", F.col("rank").cast("int"), "other_id", "total")


TOP_SIMILAR_IDS_SQL = (AUDIENCE_FIELDS_SQL + ", both_ways AS (SELECT ca_id_1 AS ca_id, ca_id_2 AS other_id, total "
                       "FROM pair_totals UNION ALL SELECT ca_id_2, ca_id_1, total FROM pair_totals) "
                       "SELECT ca_id, rank, other_id, total FROM (SELECT *, CAST(row_number() OVER (PARTITION BY ca_id "
                       "ORDER BY total DESC, other_id) AS INTEGER) AS rank FROM both_ways) WHERE rank <= 10")


def audience_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Per id: lines, list entries and distinct clients."""
    return A.audience_sizes(audiences(spark, tables))


AUDIENCE_SIZES_SQL = (AUDIENCE_FIELDS_SQL + "SELECT a.ca_id, a.lines, a.entries, "
                      "CAST(coalesce(c.clients, 0) AS BIGINT) AS clients FROM "
                      "(SELECT ca_id, count(*) AS lines, CAST(sum(len(clients)) AS BIGINT) AS entries "
                      "FROM audiences GROUP BY 1) a LEFT JOIN "
                      "(SELECT ca_id, count(*) AS clients FROM weighted GROUP BY 1) c ON a.ca_id = c.ca_id")


def client_pair_load(spark: SparkSession, tables: str) -> DataFrame:
    """Per client: listings, distinct ids and the pair work it adds to the
    shared-audience count, which exposes skewed clients before pairing."""
    return group_pair_load(A.listings(audiences(spark, tables)), "client", "m")


CLIENT_PAIR_LOAD_SQL = (AUDIENCE_FIELDS_SQL + "SELECT client, CAST(sum(m) AS BIGINT) AS entries, count(*) AS ids, "
                        "CAST((sum(m) * sum(m) - sum(m * m)) / 2 AS BIGINT) AS pair_weight FROM weighted GROUP BY 1")


def split_audience_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines, malformed lines) of an audience table, without failing."""
    checked = A.with_audience_fields(lines.select("file_name", "line_no", "value"))
    valid = checked.where("valid").select("file_name", "line_no", "value")
    malformed = checked.where(~F.col("valid")).select("file_name", "line_no", "value")
    return valid, malformed


def audience_line_validation(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write valid lines onward and malformed ones to quarantine; return the
    malformed rows (repeats reported each time)."""
    output = output or new_run_dir(spark, "audience_line_validation")
    valid, malformed = split_audience_lines(audience_lines(spark, tables))
    valid.write.mode("errorifexists").parquet(f"{output}/valid")
    malformed.write.mode("errorifexists").parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/quarantine")


MALFORMED_AUDIENCE_LINES_SQL = (AUDIENCE_FIELDS_SQL.split("audiences AS")[0].rstrip().rstrip(",")
                                + " SELECT file_name, line_no, value FROM split_lines WHERE len(p) < 2")


def audience_table_load(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the parsed nested table (file_name, line_no, ca_id, clients) and
    return it read back."""
    output = output or new_run_dir(spark, "audience_table")
    audiences(spark, tables).select("file_name", "line_no", "ca_id", "clients").write.mode(
        "errorifexists").parquet(output)
    return spark.read.parquet(output)


AUDIENCE_TABLE_SQL = AUDIENCE_FIELDS_SQL + "SELECT file_name, line_no, ca_id, clients FROM audiences"


def audience_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Per audience id and file day: its lines that day and the clients
    listed under it for the first time that day, to follow how lists grow."""
    aud = audiences(spark, tables).withColumn(
        "file_day", F.regexp_extract("file_name", r"(?:^|/)audience/(\d{4}-\d{2}-\d{2})/", 1))
    lines = aud.groupBy("ca_id", "file_day").agg(F.count(F.lit(1)).alias("lines"))
    first_seen = (aud.select("ca_id", "file_day", F.explode("clients").alias("client"))
                  .groupBy("ca_id", "client").agg(F.min("file_day").alias("file_day")))
    new = first_seen.groupBy("ca_id", "file_day").agg(F.count(F.lit(1)).alias("new_clients"))
    return lines.join(new, ["ca_id", "file_day"], "left").select(
        "ca_id", "file_day", "lines", F.coalesce("new_clients", F.lit(0)).cast("bigint").alias("new_clients"))


AUDIENCE_GROWTH_SQL = AUDIENCE_FIELDS_SQL + r"""
, dated AS (SELECT *, regexp_extract(file_name, 'audience/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS file_day FROM audiences),
first_seen AS (SELECT ca_id, client, min(file_day) AS file_day FROM (SELECT ca_id, file_day, unnest(clients) AS client FROM dated) GROUP BY 1, 2),
per_line AS (SELECT ca_id, file_day, count(*) AS lines FROM dated GROUP BY 1, 2),
new AS (SELECT ca_id, file_day, count(*) AS new_clients FROM first_seen GROUP BY 1, 2)
SELECT p.ca_id, p.file_day, p.lines, coalesce(n.new_clients, 0) AS new_clients
FROM per_line p LEFT JOIN new n ON p.ca_id = n.ca_id AND p.file_day = n.file_day
"""


def audience_viewing_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Per audience id: distinct clients, those seen viewing in the guide logs
    and their view lines, to check lists against actual viewing.

    Logs are reduced to one row per device before the join, so a busy
    device costs one row; listings are one row per (client, id).
    """
    views = L.count_by(L.viewing_devices(guide_logs(spark, tables)), "device", name="views")
    members = A.listings(audiences(spark, tables)).select("ca_id", "client")
    joined = members.join(views.withColumnRenamed("device", "client"), "client", "left")
    return joined.groupBy("ca_id").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count("views").alias("viewing_clients"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("view_lines"),
    )


AUDIENCE_VIEWING_REACH_SQL = (
    "WITH views AS (SELECT device, count(*) AS views FROM ("
    + GUIDE_LOG_FIELDS_SQL + "SELECT device FROM logs) WHERE device <> '' GROUP BY 1) "
    "SELECT ca_id, count(*) AS clients, count(v.views) AS viewing_clients, "
    "CAST(coalesce(sum(v.views), 0) AS BIGINT) AS view_lines FROM ("
    + AUDIENCE_FIELDS_SQL + "SELECT DISTINCT client, ca_id FROM edges) m "
    "LEFT JOIN views v ON v.device = m.client GROUP BY ca_id")
