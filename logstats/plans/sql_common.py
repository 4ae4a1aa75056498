"""DuckDB SQL building blocks for the reference queries that tests compare the jobs with.

``PARSED_LINES_SQL`` is a ``WITH`` prefix defining ``parsed``: every ``log_lines``
row with its tokens, time text, level, message, ``time_ns``, ``matched`` and
``match_length`` under the default pattern, and ``k``, the interval of the
default grid (18:00 to 19:00 by one minute), null outside it.
"""

PARSED_LINES_SQL = r"""
WITH cleaned AS (
  SELECT file_id, line_no, host, value,
         rtrim(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ' ') AS clean
  FROM log_lines
), tokenised AS (
  SELECT *, string_split(clean, ' ') AS tokens FROM cleaned
), fields AS (
  SELECT *, tokens[1] AS time_text,
         CASE WHEN len(tokens) >= 3 THEN tokens[3] END AS level,
         tokens[-1] AS message
  FROM tokenised
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{0,9})?)?')
      THEN ((CAST(substr(time_text, 1, 2) AS BIGINT) * 60 + CAST(substr(time_text, 4, 2) AS BIGINT)) * 60
            + CASE WHEN length(time_text) >= 8 THEN CAST(substr(time_text, 7, 2) AS BIGINT) ELSE 0 END)
           * 1000000000 + CAST(rpad(substr(time_text, 10, 9), 9, '0') AS BIGINT)
    END AS time_ns,
    regexp_matches(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') AS matched
  FROM fields
), parsed AS (
  SELECT *,
    CASE WHEN matched THEN CAST(length(regexp_extract(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', 0)) AS BIGINT) END
      AS match_length,
    CASE WHEN time_ns BETWEEN 18 * 60 * 60000000000 AND 19 * 60 * 60000000000
      THEN CAST(greatest(1, (time_ns - 18 * 60 * 60000000000 + 60000000000 - 1) // 60000000000) AS INTEGER) END AS k
  FROM timed
)
"""

# HH:mm labels of interval k on the default grid (18:00, width 1).
FIRST_LABEL_SQL = "printf('%02d:%02d', (18 * 60 + k) // 60, (18 * 60 + k) % 60)"
LAST_LABEL_SQL = "printf('%02d:%02d', (18 * 60 + k) // 60, (18 * 60 + k) % 60)"
