"""DuckDB statements of what the validation reports return.

They restate the movie rules directly in SQL over the ``movie_rows`` table,
with no code shared with the Spark plans, so tests can compare the Spark
results with an independent statement of the same rules.  Patterns and bounds
are written out here; only the message texts are looked up in ``field_rules``.
Every parse is gated by a pattern because DuckDB's casts round fractions.
"""

from __future__ import annotations

# Unicode white space stripped by strict cleaning, as a DuckDB string literal.
_WS = "(chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))"

_INT = "'[+-]?[0-9]+'"
_NUM = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_LINT = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)'"
_LFLT = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?'"


def _strip(c: str) -> str:
    return f"trim(coalesce({c}, ''), {_WS})"


def _ctrim(c: str) -> str:
    return f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _sint(c: str) -> str:
    t = _strip(c)
    return f"(CASE WHEN regexp_full_match({t}, {_INT}) THEN TRY_CAST({t} AS INTEGER) END)"


def _snum(c: str) -> str:
    t = _strip(c)
    return f"(CASE WHEN regexp_full_match({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END)"


def _lint(c: str) -> str:
    t = _ctrim(c)
    whole = f"regexp_extract({t}, '^[+-]?[0-9]*')"
    return (f"(CASE WHEN regexp_full_match(coalesce({t}, ''), {_LINT}) THEN "
            f"(CASE WHEN regexp_matches({whole}, '[0-9]') THEN TRY_CAST({whole} AS INTEGER) ELSE 0 END) END)")


def _lflt(c: str) -> str:
    t = _ctrim(c)
    lo = f"lower({t})"
    return (f"(CASE WHEN regexp_full_match(coalesce({t}, ''), {_LFLT}) "
            f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS FLOAT) "
            f"WHEN {lo} IN ('nan', '+nan', '-nan') THEN 'nan'::FLOAT "
            f"WHEN {lo} IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::FLOAT "
            f"WHEN {lo} IN ('-inf', '-infinity') THEN '-inf'::FLOAT END)")


def _sblank(c: str) -> str:
    return f"({_strip(c)} = '')"


def _lblank(c: str) -> str:
    return f"(coalesce(trim({c}, ' '), '') = '')"


# Parsed values and blank flags of every checked cell under both profiles.
PARSED_CTE = f"""
parsed AS (
  SELECT row_id, source_file, received_at, title AS raw_title,
    {_sblank('title')} AS sb_title, {_lblank('title')} AS lb_title,
    {_sblank('rank')} AS sb_rank, {_lblank('rank')} AS lb_rank,
    {_sblank('year')} AS sb_year, {_lblank('year')} AS lb_year,
    {_sblank('runtime_minutes')} AS sb_runtime, {_lblank('runtime_minutes')} AS lb_runtime,
    {_sblank('rating')} AS sb_rating, {_lblank('rating')} AS lb_rating,
    {_sblank('votes')} AS sb_votes, {_lblank('votes')} AS lb_votes,
    {_sblank('revenue_millions')} AS sb_revenue, {_lblank('revenue_millions')} AS lb_revenue,
    {_sblank('metascore')} AS sb_metascore, {_lblank('metascore')} AS lb_metascore,
    {_sint('rank')} AS s_rank, {_lint('rank')} AS l_rank,
    {_sint('year')} AS s_year, {_lint('year')} AS l_year,
    {_sint('runtime_minutes')} AS s_runtime, {_lint('runtime_minutes')} AS l_runtime,
    {_snum('rating')} AS s_rating, {_lflt('rating')} AS l_rating,
    {_sint('votes')} AS s_votes, {_lint('votes')} AS l_votes,
    {_snum('revenue_millions')} AS s_revenue, {_lflt('revenue_millions')} AS l_revenue,
    {_sint('metascore')} AS s_metascore, {_lint('metascore')} AS l_metascore
  FROM movie_rows
)"""

# Per-field failure kind ('missing', 'type', 'range' or NULL) under both profiles.
KINDS_CTE = """
kinds AS (
  SELECT *,
    CASE WHEN sb_title THEN 'missing' END AS sk_title,
    CASE WHEN sb_rank THEN 'missing' WHEN s_rank IS NULL THEN 'type' WHEN s_rank <= 0 THEN 'range' END AS sk_rank,
    CASE WHEN sb_year THEN 'missing' WHEN s_year IS NULL THEN 'type' WHEN s_year < 1900 OR s_year > 2030 THEN 'range' END AS sk_year,
    CASE WHEN sb_runtime THEN 'missing' WHEN s_runtime IS NULL THEN 'type' WHEN s_runtime < 1 OR s_runtime > 400 THEN 'range' END AS sk_runtime,
    CASE WHEN sb_rating THEN 'missing' WHEN s_rating IS NULL THEN 'type' WHEN s_rating < 0 OR s_rating > 10 THEN 'range' END AS sk_rating,
    CASE WHEN sb_votes THEN 'missing' WHEN s_votes IS NULL THEN 'type' WHEN s_votes < 0 THEN 'range' END AS sk_votes,
    CASE WHEN sb_revenue THEN 'missing' WHEN s_revenue IS NULL THEN 'type' WHEN s_revenue < 0 THEN 'range' END AS sk_revenue,
    CASE WHEN sb_metascore THEN 'missing' WHEN s_metascore IS NULL THEN 'type' WHEN s_metascore < 0 OR s_metascore > 100 THEN 'range' END AS sk_metascore,
    CASE WHEN lb_title THEN 'missing' END AS lk_title,
    CASE WHEN lb_rank THEN 'missing' WHEN l_rank IS NULL THEN 'type' WHEN l_rank <= 0 THEN 'range' END AS lk_rank,
    CASE WHEN lb_year THEN 'missing' WHEN l_year IS NULL THEN 'type' WHEN l_year < 1900 OR l_year > 2030 THEN 'range' END AS lk_year,
    CASE WHEN lb_runtime THEN 'missing' WHEN l_runtime IS NULL THEN 'type' WHEN l_runtime < 1 OR l_runtime > 400 THEN 'range' END AS lk_runtime,
    CASE WHEN lb_rating THEN 'missing' WHEN l_rating IS NULL THEN 'type' WHEN l_rating < 0 OR l_rating > 10 THEN 'range' END AS lk_rating,
    CASE WHEN lb_votes THEN 'missing' WHEN l_votes IS NULL THEN 'type' WHEN l_votes < 0 THEN 'range' END AS lk_votes,
    CASE WHEN lb_revenue THEN 'missing' WHEN l_revenue IS NULL THEN 'type' WHEN l_revenue < 0 THEN 'range' END AS lk_revenue,
    CASE WHEN lb_metascore THEN 'missing' WHEN l_metascore IS NULL THEN 'type' WHEN l_metascore < 0 OR l_metascore > 100 THEN 'range' END AS lk_metascore
  FROM parsed
)"""

# Message of a failure kind, looked up in the rule table.  A kind whose own
# message is null takes the first one given among type, range and missing.
_FALLBACK = {"missing": ("msg_missing", "msg_type", "msg_range"),
             "type": ("msg_type", "msg_range", "msg_missing"),
             "range": ("msg_range", "msg_type", "msg_missing")}

_FIELDS = [("Title", "title"), ("Rank", "rank"), ("Year", "year"), ("Runtime (Minutes)", "runtime"),
           ("Rating", "rating"), ("Votes", "votes"), ("Revenue (Millions)", "revenue"),
           ("Metascore", "metascore")]


def _msg(profile: str, header: str, kind: str) -> str:
    return (f"(SELECT coalesce({', '.join(_FALLBACK[kind])}) FROM field_rules "
            f"WHERE dataset = 'movies' AND profile = '{profile}' AND source_column = '{header}' LIMIT 1)")


def _msgs_cte() -> str:
    cols = []
    for profile, k, m in (("strict", "sk", "sm"), ("lenient", "lk", "lm")):
        for i, (header, short) in enumerate(_FIELDS, start=1):
            whens = " ".join(f"WHEN '{kind}' THEN {_msg(profile, header, kind)}" for kind in _FALLBACK)
            cols.append(f"    CASE {k}_{short} {whens} END AS {m}{i}")
    return "\nmsgs AS (\n  SELECT *,\n" + ",\n".join(cols) + "\n  FROM kinds\n),\n"


# Messages per field under both profiles, then the joined reasons.
VERDICTS_CTE = _msgs_cte() + """verdicts AS (
  SELECT *,
    list_filter([sm1, sm2, sm3, sm4, sm5, sm6, sm7, sm8], lambda x: x IS NOT NULL) AS strict_list,
    list_filter([lm1, lm2, lm3, lm4, lm5, lm6, lm7, lm8], lambda x: x IS NOT NULL) AS lenient_list,
    concat_ws('; ', sm1, sm2, sm3, sm4, sm5, sm6, sm7, sm8) AS strict_reason,
    concat_ws('; ', lm1, lm2, lm3, lm4, lm5, lm6, lm7, lm8) AS lenient_reason
  FROM msgs
)"""

_WITH = "WITH " + ",".join([PARSED_CTE, KINDS_CTE, VERDICTS_CTE])

VALIDATE_STRICT_SQL = _WITH + """
SELECT row_id, strict_reason = '' AS is_valid, strict_reason AS error_reason FROM verdicts"""

VALIDATE_LENIENT_SQL = _WITH + """
SELECT row_id, lenient_reason = '' AS is_valid, lenient_reason AS error_reason FROM verdicts"""

COLLECT_REASONS_SQL = _WITH + """
SELECT row_id, strict_list AS strict_reasons, lenient_list AS lenient_reasons FROM verdicts"""

SPLIT_VALID_REJECTED_SQL = _WITH + """
SELECT row_id, 'strict' AS profile, CASE WHEN strict_reason = '' THEN 'valid' ELSE 'rejected' END AS side FROM verdicts
UNION ALL
SELECT row_id, 'lenient', CASE WHEN lenient_reason = '' THEN 'valid' ELSE 'rejected' END FROM verdicts"""

RUN_SUMMARY_SQL = _WITH + """
SELECT 'strict' AS profile, count(*) AS rows_read, count(*) FILTER (WHERE strict_reason = '') AS rows_inserted,
       count(*) FILTER (WHERE strict_reason <> '') AS rows_rejected FROM verdicts
UNION ALL
SELECT 'lenient', count(*), count(*) FILTER (WHERE lenient_reason = ''),
       count(*) FILTER (WHERE lenient_reason <> '') FROM verdicts"""

PROFILE_DISAGREEMENTS_SQL = _WITH + """
SELECT row_id, strict_reason, lenient_reason FROM verdicts
WHERE (strict_reason = '') <> (lenient_reason = '')"""

REJECT_REASON_COUNTS_SQL = _WITH + """
SELECT profile, reason, count(*) AS n_rows FROM (
  SELECT 'strict' AS profile, unnest(strict_list) AS reason FROM verdicts
  UNION ALL
  SELECT 'lenient', unnest(lenient_list) FROM verdicts
) GROUP BY profile, reason"""

REJECT_REASON_COMBINATIONS_SQL = _WITH + """
SELECT profile, error_reason, count(*) AS n_rows, CAST(max(n) AS INTEGER) AS n_messages FROM (
  SELECT 'strict' AS profile, strict_reason AS error_reason, len(strict_list) AS n FROM verdicts
  UNION ALL
  SELECT 'lenient', lenient_reason, len(lenient_list) FROM verdicts
) WHERE error_reason <> '' GROUP BY profile, error_reason"""

REJECTS_PER_FILE_SQL = _WITH + """
SELECT source_file, count(*) AS n_records,
       count(*) FILTER (WHERE strict_reason <> '') AS n_rejected_strict,
       count(*) FILTER (WHERE lenient_reason <> '') AS n_rejected_lenient,
       (count(*) FILTER (WHERE strict_reason <> ''))::DOUBLE / count(*) AS strict_reject_rate
FROM verdicts GROUP BY source_file"""


def _matrix_rows() -> str:
    fields = [("Title", "title"), ("Rank", "rank"), ("Year", "year"),
              ("Runtime (Minutes)", "runtime"), ("Rating", "rating"), ("Votes", "votes"),
              ("Revenue (Millions)", "revenue"), ("Metascore", "metascore")]
    parts = []
    for prof, k in (("strict", "sk"), ("lenient", "lk")):
        for header, short in fields:
            parts.append(
                f"SELECT '{prof}' AS profile, '{header}' AS field, "
                f"count(*) FILTER (WHERE {k}_{short} = 'missing') AS n_missing, "
                f"count(*) FILTER (WHERE {k}_{short} = 'type') AS n_type, "
                f"count(*) FILTER (WHERE {k}_{short} = 'range') AS n_range FROM kinds")
    return "\nUNION ALL\n".join(parts)


FIELD_FAILURE_MATRIX_SQL = "WITH " + ",".join([PARSED_CTE, KINDS_CTE]) + "\n" + _matrix_rows()

PREVIEW_SQL = _WITH + """
SELECT * FROM (SELECT 'valid' AS side, row_id, strict_reason AS error_reason, raw_title AS title
               FROM verdicts WHERE strict_reason = '' ORDER BY row_id LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'rejected', row_id, strict_reason, raw_title
               FROM verdicts WHERE strict_reason <> '' ORDER BY row_id LIMIT 5)"""

CLEAN_PROJECTION_STRICT_SQL = _WITH + f""",
clean AS (SELECT v.row_id, m.* FROM verdicts v JOIN movie_rows m USING (row_id) WHERE v.strict_reason = '')
SELECT row_id,
  {_sint('rank')} AS rank_num, {_strip('title')} AS title, {_strip('genre')} AS genre,
  {_strip('description')} AS description, {_strip('director')} AS director, {_strip('actors')} AS actors,
  {_sint('year')} AS year, {_sint('runtime_minutes')} AS runtime_minutes, {_snum('rating')} AS rating,
  {_sint('votes')} AS votes, {_snum('revenue_millions')} AS revenue_millions,
  CAST({_sint('metascore')} AS DOUBLE) AS metascore
FROM clean"""


def _ltext(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE trim({c}, ' ') END)"


CLEAN_PROJECTION_LENIENT_SQL = _WITH + f""",
clean AS (SELECT v.row_id, m.* FROM verdicts v JOIN movie_rows m USING (row_id) WHERE v.lenient_reason = '')
SELECT row_id,
  {_lint('rank')} AS rank_num, {_ltext('title')} AS title, {_ltext('genre')} AS genre,
  {_ltext('description')} AS description, {_ltext('director')} AS director, {_ltext('actors')} AS actors,
  {_lint('year')} AS year, {_lint('runtime_minutes')} AS runtime_minutes, {_lflt('rating')} AS rating,
  {_lint('votes')} AS votes, {_lflt('revenue_millions')} AS revenue_millions,
  {_lint('metascore')} AS metascore
FROM clean"""

_COLS = ["rank", "title", "genre", "description", "director", "actors", "year",
         "runtime_minutes", "rating", "votes", "revenue_millions", "metascore"]

STRIP_TEXT_SQL = "SELECT row_id, " + ", ".join(f"{_strip(c)} AS {c}" for c in _COLS) + " FROM movie_rows"

TRIM_TEXT_SQL = "SELECT row_id, " + ", ".join(f"trim({c}, ' ') AS {c}" for c in _COLS) + " FROM movie_rows"

_INTS = ["rank", "year", "runtime_minutes", "votes", "metascore"]
_NUMS = ["rating", "revenue_millions"]

TO_INT_SQL = "SELECT row_id, " + ", ".join(f"{_sint(c)} AS {c}" for c in _INTS) + " FROM movie_rows"

TO_FLOAT_SQL = "SELECT row_id, " + ", ".join(f"{_snum(c)} AS {c}" for c in _NUMS) + " FROM movie_rows"

LENIENT_INT_SQL = "SELECT row_id, " + ", ".join(f"{_lint(c)} AS {c}" for c in _INTS) + " FROM movie_rows"

LENIENT_FLOAT_SQL = "SELECT row_id, " + ", ".join(f"{_lflt(c)} AS {c}" for c in _NUMS) + " FROM movie_rows"

_HEADERS = {"rank": "Rank", "title": "Title", "year": "Year", "runtime_minutes": "Runtime (Minutes)",
            "rating": "Rating", "votes": "Votes", "revenue_millions": "Revenue (Millions)",
            "metascore": "Metascore"}

CHECK_REQUIRED_SQL = "\nUNION ALL\n".join(
    f"SELECT row_id, '{h}' AS field, {_sblank(c)} AS blank_strict, {_lblank(c)} AS blank_lenient FROM movie_rows"
    for c, h in _HEADERS.items())

CHECK_INTEGER_SQL = "\nUNION ALL\n".join(
    f"SELECT row_id, '{_HEADERS[c]}' AS field, CASE WHEN NOT {_sblank(c)} THEN {_sint(c)} IS NOT NULL END AS strict_ok, "
    f"{_lint(c)} IS NOT NULL AS lenient_ok FROM movie_rows" for c in _INTS)

CHECK_NUMBER_SQL = "\nUNION ALL\n".join(
    f"SELECT row_id, '{_HEADERS[c]}' AS field, CASE WHEN NOT {_sblank(c)} THEN {_snum(c)} IS NOT NULL END AS strict_ok, "
    f"{_lflt(c)} IS NOT NULL AS lenient_ok FROM movie_rows" for c in _NUMS)

_RANGES = {"year": (1900, 2030, "int"), "runtime_minutes": (1, 400, "int"),
           "rating": (0, 10, "num"), "metascore": (0, 100, "int")}


def _range_rows() -> str:
    parts = []
    for c, (lo, hi, kind) in _RANGES.items():
        s = _sint(c) if kind == "int" else _snum(c)
        lz = _lint(c) if kind == "int" else _lflt(c)
        parts.append(f"SELECT row_id, '{_HEADERS[c]}' AS field, ({s} < {lo} OR {s} > {hi}) AS strict_out, "
                     f"({lz} < {lo} OR {lz} > {hi}) AS lenient_out FROM movie_rows")
    return "\nUNION ALL\n".join(parts)


CHECK_RANGE_SQL = _range_rows()

CHECK_LOWER_BOUND_SQL = "\nUNION ALL\n".join([
    f"SELECT row_id, 'Rank' AS field, {_sint('rank')} <= 0 AS strict_bad, {_lint('rank')} <= 0 AS lenient_bad FROM movie_rows",
    f"SELECT row_id, 'Votes', {_sint('votes')} < 0, {_lint('votes')} < 0 FROM movie_rows",
    f"SELECT row_id, 'Revenue (Millions)', {_snum('revenue_millions')} < 0, {_lflt('revenue_millions')} < 0 FROM movie_rows",
])
