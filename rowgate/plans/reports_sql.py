"""DuckDB statements of what the raw-record profiles and the staging reports return.

Each restates one report over the given tables (``movie_rows``,
``staged_movies``, ``stored_rejects``, ``customer_records``, ``field_rules``)
without any code shared with the Spark plans, so tests can compare the two.
"""

from __future__ import annotations

from rowgate.plans.validation_sql import _WS, _strip

# Raw movie columns and the header names they are reported under.
_RAW = [("rank", "Rank"), ("title", "Title"), ("genre", "Genre"), ("description", "Description"),
        ("director", "Director"), ("actors", "Actors"), ("year", "Year"),
        ("runtime_minutes", "Runtime (Minutes)"), ("rating", "Rating"), ("votes", "Votes"),
        ("revenue_millions", "Revenue (Millions)"), ("metascore", "Metascore")]

_STAGED = ("rank_num, title, genre, description, director, actors, year, runtime_minutes, "
           "rating, votes, revenue_millions, metascore")

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{h}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, {_WS}) = '') AS n_blank, "
    f"count(DISTINCT {c}) AS n_distinct, CAST(max(length({c})) AS INTEGER) AS max_chars FROM movie_rows"
    for c, h in _RAW)

_RAW_COLS = ", ".join(c for c, _ in _RAW)

DEDUPE_RAW_ROWS_SQL = f"""
SELECT row_id, copies, first_received_at, last_received_at FROM (
  SELECT row_id,
    row_number() OVER w AS pos,
    count(*) OVER g AS copies,
    min(received_at) OVER g AS first_received_at,
    max(received_at) OVER g AS last_received_at
  FROM movie_rows
  WINDOW g AS (PARTITION BY source_file, line_no, {_RAW_COLS}),
         w AS (PARTITION BY source_file, line_no, {_RAW_COLS} ORDER BY received_at, row_id)
) WHERE pos = 1"""

REDELIVERIES_PER_FILE_SQL = f"""
SELECT source_file, sum(copies) AS n_records, count(*) AS n_distinct_records,
       sum(copies) - count(*) AS n_repeat_copies
FROM (SELECT source_file, count(*) AS copies FROM movie_rows GROUP BY source_file, line_no, {_RAW_COLS})
GROUP BY source_file"""

DEDUPE_STAGED_MOVIES_SQL = f"""
SELECT {_STAGED}, count(*) AS copies FROM staged_movies GROUP BY ALL"""

_MOVIES = f"(SELECT DISTINCT {_STAGED} FROM staged_movies)"

GENRE_BREAKDOWN_SQL = f"""
SELECT part AS genre, count(*) AS n_movies, avg(rating) AS avg_rating FROM (
  SELECT DISTINCT m.movie, m.rating, trim(g.part, {_WS}) AS part
  FROM (SELECT row_number() OVER () AS movie, * FROM {_MOVIES}) m,
       unnest(string_split(m.genre, ',')) AS g(part)
) WHERE part <> '' GROUP BY part"""

YEARLY_SUMMARY_SQL = f"""
SELECT year, count(*) AS n_movies, avg(rating) AS avg_rating,
       sum(revenue_millions) AS total_revenue_millions, avg(metascore) AS avg_metascore
FROM {_MOVIES} GROUP BY year"""

TOP_RATED_PER_YEAR_SQL = f"""
SELECT year, CAST(position AS INTEGER) AS position, title, rating, votes, rank_num FROM (
  SELECT *, row_number() OVER (PARTITION BY year
         ORDER BY rating DESC, votes DESC, title ASC, rank_num ASC) AS position
  FROM {_MOVIES}
) WHERE position <= 3"""

REJECT_TREND_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS day, reason, count(*) AS n_rejects FROM (
  SELECT DISTINCT id, created_at, m.reason
  FROM stored_rejects, unnest(string_split(error_reason, '; ')) AS m(reason)
  WHERE error_reason IS NOT NULL
) WHERE reason <> '' GROUP BY ALL"""


def _rule_msg(column: str, kind: str) -> str:
    order = {"missing": "msg_missing, msg_type, msg_range",
             "type": "msg_type, msg_range, msg_missing",
             "range": "msg_range, msg_type, msg_missing"}[kind]
    return (f"(SELECT coalesce({order}) FROM field_rules WHERE dataset = 'customers' "
            f"AND profile = 'strict' AND source_column = '{column}' LIMIT 1)")


# Customer records under the customers rules: a positive 64-bit id and a name.
_CUSTOMER_VERDICTS = f"""
WITH cells AS (
  SELECT record_id, received_at, {_strip('customer_id')} AS id_text,
         {_strip('customer_name')} AS customer_name, {_strip('email')} AS email
  FROM customer_records
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS customer_id
  FROM cells
), verdicts AS (
  SELECT *, concat_ws('; ',
    CASE WHEN id_text = '' THEN {_rule_msg('customer_id', 'missing')}
         WHEN customer_id IS NULL THEN {_rule_msg('customer_id', 'type')}
         WHEN customer_id < 1 THEN {_rule_msg('customer_id', 'range')} END,
    CASE WHEN customer_name = '' THEN {_rule_msg('customer_name', 'missing')} END) AS error_reason
  FROM typed
)"""

INGEST_FROM_SPEC_SQL = _CUSTOMER_VERDICTS + """
SELECT record_id, error_reason = '' AS is_valid, error_reason, customer_id, customer_name, email
FROM verdicts"""

LATEST_CUSTOMER_PER_ID_SQL = _CUSTOMER_VERDICTS + """
SELECT customer_id, record_id, received_at, customer_name, email FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, record_id DESC) AS pos
  FROM verdicts WHERE error_reason = ''
) WHERE pos = 1"""

DECODE_STORED_REJECTS_SQL = "SELECT id, source_file, " + ", ".join(
    f"json_extract_string(raw_record, '$.\"{h}\"') AS {c}" for c, h in _RAW) + (
    ", error_reason, created_at FROM stored_rejects")

STAGING_TABLE_SCAN_SQL = f"SELECT {_STAGED} FROM staged_movies"

REJECT_DEFAULTS_SQL = "SELECT source_file, '{}' AS raw_record, error_reason FROM reject_logs"
