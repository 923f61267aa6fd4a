"""Shared DuckDB fragments for the statements that state what the jobs return."""

# Current interactions: the latest event per pair (null timestamp earliest,
# ties to the higher rating), withdrawn pairs (rating 0) removed.
CURRENT_INTERACTIONS_CTE = """
current AS (
  SELECT user_id, item_id, rating, "timestamp" FROM (
    SELECT user_id, item_id, rating, "timestamp",
           row_number() OVER (PARTITION BY user_id, item_id
                              ORDER BY "timestamp" DESC NULLS LAST, rating DESC) AS rn
    FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL)
  WHERE rn = 1 AND rating <> 0)
"""

# Mean-rating cells: the mean of all events per pair, zero means removed.
RATING_CELLS_CTE = """
cells AS (
  SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n
  FROM ratings WHERE item_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY user_id, item_id HAVING avg(rating) <> 0)
"""

# Clean play-log rows: all six fields present, no placeholder track name and a
# signed base-10 listener number after the five-character prefix.
CLEAN_LISTENS_CTE = """
clean AS (
  SELECT CAST(substr(userid, 6) AS BIGINT) AS user_id,
         traname || ' - ' || artname AS label,
         traid, "timestamp" AS played_at
  FROM listens
  WHERE userid IS NOT NULL AND "timestamp" IS NOT NULL AND artid IS NOT NULL
    AND artname IS NOT NULL AND traid IS NOT NULL AND traname IS NOT NULL
    AND traname NOT IN ('[Untitled]', 'Untitled')
    AND regexp_full_match(substr(userid, 6), '[+-]?[0-9]+')
    AND TRY_CAST(substr(userid, 6) AS BIGINT) IS NOT NULL)
"""


def pair_hash_sql(seed: int, *parts: str) -> str:
    """DuckDB form of the seeded unit hash of ``seed:part1:part2...``."""
    text = " || ':' || ".join([f"'{seed}'"] + [f"CAST({p} AS VARCHAR)" for p in parts])
    return f"(CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT)::DOUBLE / 4294967296.0)"
