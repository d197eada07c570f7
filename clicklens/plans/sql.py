"""Reference SQL shared by the jobs' DuckDB cross-checks.

Each job module keeps the SQL of what it computes beside its code; these are
the common subqueries.  They run over views named click_log, scoring_log and
score_log.
"""

VALID_CLICKS_SQL = """
clicks AS (
  SELECT DISTINCT ON (click_seq) *,
         click_time AT TIME ZONE 'UTC' AS t_utc,
         CAST(epoch(click_time) AS BIGINT) AS t_s
  FROM click_log
  WHERE ip BETWEEN 0 AND 4294967295
    AND app BETWEEN 0 AND 65535 AND device BETWEEN 0 AND 65535
    AND os BETWEEN 0 AND 65535 AND channel BETWEEN 0 AND 65535
    AND click_time IS NOT NULL AND is_attributed IN (0, 1)
)"""

RAW_CLICKS_ONCE_SQL = """
raw AS (
  SELECT DISTINCT ON (click_seq) *,
         click_time AT TIME ZONE 'UTC' AS t_utc
  FROM click_log
)"""

VALID_SCORING_SQL = """
scoring AS (
  SELECT *, click_time AT TIME ZONE 'UTC' AS t_utc
  FROM scoring_log
  WHERE ip BETWEEN 0 AND 4294967295
    AND app BETWEEN 0 AND 65535 AND device BETWEEN 0 AND 65535
    AND os BETWEEN 0 AND 65535 AND channel BETWEEN 0 AND 65535
    AND click_time IS NOT NULL
)"""

SCORED_SQL = """
scored AS (SELECT * FROM score_log WHERE score IS NOT NULL)"""


def with_clicks(body: str) -> str:
    return f"WITH {VALID_CLICKS_SQL}\n{body}"
