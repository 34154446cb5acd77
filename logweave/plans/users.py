"""Per-user jobs over the calls parsed from ``log_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.graph import component_labels
from logweave.operators import users as U
from logweave.operators.parse import parse_fields, with_args_map
from logweave.plans.lines import ARGS_MAP_SQL_EXPR, PARSED_LINES_CTE
from logweave.session import use_checkpoint_root
from logweave.sources.tables import read_table


def user_calls(lines: DataFrame) -> DataFrame:
    """Valid calls with their argument map, time and position."""
    calls = parse_fields(lines).where(F.col("methodName").isNotNull())
    return with_args_map(calls, keep=["file_id", "line_no", "ts", "methodName"])


def _calls_with_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls that name a user, parsed once and checkpointed.

    The per-user jobs read their calls in two plan branches (per-bucket order
    and the bucket summary).  The calls are much smaller than the raw lines, so
    writing them once to the checkpoint folder beats parsing every line twice,
    and it also cuts the lineage a lost executor would have to replay.
    """
    use_checkpoint_root(spark)
    calls = user_calls(read_table(spark, tables_dir, "log_lines", parallel=True))
    with_user = calls.withColumn("user_id", F.try_element_at("args", F.lit("userId"))).where(
        F.col("user_id").isNotNull()
    )
    return with_user.select("user_id", "ts", "file_id", "line_no", "methodName").checkpoint()


def method_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each method followed by the same user's next method."""
    return U.method_transitions(_calls_with_user(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's calls grouped into sessions split by 30 minutes of silence."""
    return U.user_sessions(_calls_with_user(spark, tables_dir), gap_minutes=30)


def peak_hour_contacts_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most people each user addressed within an hour, to spot spammers and scrapers."""
    use_checkpoint_root(spark)
    calls = user_calls(read_table(spark, tables_dir, "log_lines", parallel=True))
    keys = {"user_id": "userId", "target_id": "targetId"}
    contacts = calls.select("ts", *[F.try_element_at("args", F.lit(key)).alias(name) for name, key in keys.items()])
    return U.peak_contacts(contacts.where("user_id is not null and target_id is not null").checkpoint())


def contact_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped into communities linked by calls from one user to another."""
    calls = user_calls(read_table(spark, tables_dir, "log_lines", parallel=True))
    edges = calls.select(
        F.try_element_at("args", F.lit("userId")).alias("src"),
        F.try_element_at("args", F.lit("targetId")).alias("dst"),
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return component_labels(edges).toDF("user_id", "component")




_USER_CALLS_CTE = PARSED_LINES_CTE + f""", calls AS (
  SELECT file_id, line_no, ts, methodName, {ARGS_MAP_SQL_EXPR} AS args FROM parsed WHERE methodName IS NOT NULL
), uc AS (
  SELECT *, element_at(args, 'userId')[1] AS user_id FROM calls
)
"""

PEAK_HOUR_CONTACTS_BY_USER_SQL = _USER_CALLS_CTE + """, contacts AS (
  SELECT DISTINCT user_id, element_at(args, 'targetId')[1] AS target_id, ts FROM uc
  WHERE user_id IS NOT NULL AND element_at(args, 'targetId')[1] IS NOT NULL
), hours AS (
  SELECT a.user_id, a.ts, count(DISTINCT b.target_id) AS targets
  FROM contacts a JOIN contacts b ON a.user_id = b.user_id AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 1 HOUR
  GROUP BY a.user_id, a.ts
)
SELECT user_id, max(targets) AS peak_targets, first(ts ORDER BY targets DESC, ts) AS peak_start FROM hours GROUP BY user_id
"""

USER_LAST_SEEN_SQL = _USER_CALLS_CTE + """, seen AS (SELECT *, element_at(args, 'deviceId')[1] AS device FROM uc WHERE user_id IS NOT NULL)
SELECT user_id, max(ts) AS last_seen, first(methodName ORDER BY ts DESC, methodName DESC) AS last_method,
       first(device ORDER BY ts DESC, device DESC) FILTER (WHERE device IS NOT NULL) AS device_id,
       max(ts) FILTER (WHERE device IS NOT NULL) AS device_seen
FROM seen GROUP BY user_id
"""

METHOD_TRANSITIONS_SQL = _USER_CALLS_CTE + """
SELECT from_method, to_method, count(*) AS transitions FROM (
  SELECT lag(methodName) OVER (PARTITION BY user_id ORDER BY ts, file_id, line_no) AS from_method,
         methodName AS to_method
  FROM uc WHERE user_id IS NOT NULL)
WHERE from_method IS NOT NULL GROUP BY ALL
"""

USER_SESSIONS_SQL = _USER_CALLS_CTE + """
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS calls FROM (
  SELECT user_id, ts, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s FROM (
    SELECT user_id, ts,
           CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                  OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS new
    FROM uc WHERE user_id IS NOT NULL))
GROUP BY user_id, s
"""
