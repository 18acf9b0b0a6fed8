"""DuckDB SQL fragments that restate the line parsing, for checking the jobs.

They are composed into the per-job SQL constants of the plan modules, which
state each job's result over the same Parquet tables registered as views.
Times come out as naive UTC timestamps.
"""

# time text -> timestamp: day of one or two digits, a month name of three
# letters or in full (any case), four-digit year, two-digit clock fields.
_PARSE_TIME = """CASE WHEN regexp_full_match({tt}, '[0-9]{{1,2}}/[A-Za-z]+/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN coalesce(try_strptime({tt}, '%d/%b/%Y:%H:%M:%S'), try_strptime({tt}, '%d/%B/%Y:%H:%M:%S')) END"""

TIME_TEXT = "CASE WHEN value LIKE '% % % %' THEN substr(split_part(value, ' ', 4), 2) END"


def parse_time(tt: str) -> str:
    return _PARSE_TIME.format(tt=tt)


TOPIC_REQUESTS = f"""
topic_lines AS (
  -- bytes that are not UTF-8 stay as escapes; the fields parsed are ASCII
  SELECT coalesce(try(decode(value)), CAST(value AS VARCHAR)) AS value, "partition", "offset", topic,
         timezone('UTC', "timestamp") AS ts
  FROM topic_records WHERE value IS NOT NULL
),
topic_tt AS (
  SELECT *, split_part(value, ' ', 1) AS ip, {TIME_TEXT} AS tt FROM topic_lines
),
requests AS (
  SELECT *, {parse_time('tt')} AS t FROM topic_tt
),
timed AS (
  SELECT *, date_trunc('minute', t) AS "start", date_trunc('minute', t) + INTERVAL 1 MINUTE AS "end"
  FROM requests WHERE t IS NOT NULL
),
minute_counts AS (
  SELECT "start", "end", ip, count(*) AS "count" FROM timed GROUP BY ALL
),
alerts AS (
  SELECT * FROM minute_counts WHERE "count" > 100
)"""

FILE_REQUESTS = f"""
file_tt AS (
  SELECT file_name, line_no, value, split_part(value, ' ', 1) AS ip, {TIME_TEXT} AS tt,
         CASE WHEN value LIKE '% % % % %' THEN split_part(value, ' ', 5) END AS zone_token
  FROM log_lines
),
file_requests AS (
  SELECT *, {parse_time('tt')} AS t FROM file_tt
),
file_timed AS (
  SELECT *, date_trunc('minute', t) AS "start", date_trunc('minute', t) + INTERVAL 1 MINUTE AS "end"
  FROM file_requests WHERE t IS NOT NULL
),
file_alerts AS (
  SELECT "start", "end", ip, count(*) AS "count" FROM file_timed GROUP BY ALL HAVING count(*) > 100
)"""

IS_DOTTED_QUAD = """(regexp_full_match({ip}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
   AND list_bool_and(list_transform(string_split({ip}, '.'), lambda x: CAST(x AS INTEGER) <= 255)))"""


def is_dotted_quad(ip: str) -> str:
    return IS_DOTTED_QUAD.format(ip=ip)
