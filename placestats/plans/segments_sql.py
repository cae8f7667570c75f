"""Reference SQL (DuckDB dialect) for the segment trend jobs.

Each constant is one self-contained statement over the tables ``tickets``,
``street_segments`` and ``county_codes``, written straight from the rules,
row by row, with none of the bucketing or pre-aggregation of the Spark
plans.  Tests run them and compare results with the Spark jobs.
"""

from __future__ import annotations

_KEY = "list_transform(string_split({c}, '-'), lambda p: TRY_CAST(p AS BIGINT))"
_VALID = (
    "(regexp_full_match({c}, '[0-9]+(-[0-9]+)?') AND "
    "NOT list_contains(list_transform(string_split({c}, '-'), lambda p: TRY_CAST(p AS BIGINT) IS NULL), true))"
)


def _key(c: str) -> str:
    return f"CASE WHEN {_VALID.format(c=c)} THEN {_KEY.format(c=c)} END"


def _bound(c: str) -> str:
    return f"CASE WHEN {c} = '' THEN [0::BIGINT] ELSE {_key(c)} END"


def _decimal(key: str) -> str:
    return (
        f"CASE WHEN len({key}) = 2 THEN CAST(CAST({key}[1] AS VARCHAR) || '.' || CAST({key}[2] AS VARCHAR) AS DOUBLE) "
        f"ELSE CAST({key}[1] AS DOUBLE) END"
    )


def _classified(years=(2015, 2016, 2017, 2018, 2019)) -> str:
    yl = ", ".join(f"'{y}'" for y in years)
    return f"""
classified AS (
  SELECT t.*, c.borough AS c_borough,
    CASE
      WHEN t.issue_date IS NULL OR t.issue_date = '' OR t.violation_county IS NULL OR t.violation_county = ''
        OR t.house_number IS NULL OR t.house_number = '' OR t.street_name IS NULL OR t.street_name = '' THEN 'blank'
      WHEN string_split(t.issue_date, '/')[3] IS NULL OR string_split(t.issue_date, '/')[3] NOT IN ({yl}) THEN 'year'
      WHEN c.alias IS NULL THEN 'county'
      WHEN NOT {_VALID.format(c='t.house_number')} THEN 'house_number'
    END AS reason
  FROM tickets t LEFT JOIN county_codes c ON t.violation_county = c.alias
),
clean AS (
  SELECT summons_number, plate_id, source_file, issue_date,
         CAST(string_split(issue_date, '/')[3] AS INTEGER) AS year,
         c_borough AS borough, lower(street_name) AS street,
         {_KEY.format(c='house_number')} AS house_key
  FROM classified WHERE reason IS NULL
),
clean_s AS (
  SELECT *, CAST(house_key[-1] % 2 AS INTEGER) AS side FROM clean
)"""


_INTERVALS = f"""
sides AS (
  SELECT segment_id, borough, full_name, label, 1 AS side, left_low AS lo, left_high AS hi FROM street_segments
  UNION ALL
  SELECT segment_id, borough, full_name, label, 0 AS side, right_low AS lo, right_high AS hi FROM street_segments
),
named AS (
  SELECT segment_id, borough, side, {_bound('lo')} AS low, {_bound('hi')} AS high,
         list_distinct(list_filter([lower(full_name), lower(label)], lambda n: n IS NOT NULL AND n <> '')) AS names
  FROM sides
),
intervals AS (
  SELECT DISTINCT segment_id, name, borough, side, low, high FROM (
    SELECT segment_id, unnest(CASE WHEN len(names) = 0 THEN [NULL::VARCHAR] ELSE names END) AS name,
           borough, side, low, high
    FROM named)
)"""

_MATCHES = """
matches AS (
  SELECT c.summons_number, c.year, c.plate_id, i.segment_id, c.side, i.name
  FROM clean_s c JOIN intervals i
    ON c.borough = i.borough AND c.street = i.name AND c.side = i.side
   AND c.house_key >= i.low AND c.house_key <= i.high
)"""


def _trend_cte(years, counts="matches", ids="SELECT DISTINCT segment_id FROM street_segments") -> str:
    cols = ",\n  ".join(
        f"CAST(coalesce(sum(CASE WHEN m.year = {y} THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_{y}" for y in years
    )
    return f"""
per_segment AS (
  SELECT ids.segment_id,
  {cols}
  FROM ({ids}) ids LEFT JOIN {counts} m ON ids.segment_id = m.segment_id
  GROUP BY ids.segment_id
)"""


def _slope(years) -> str:
    k = len(years)
    total = sum(years)
    w = [k * y - total for y in years]
    den = sum(a * b for a, b in zip(w, years))
    num = " + ".join(f"({wi}) * n_{y}" for wi, y in zip(w, years))
    return f"CAST(({num}) AS DOUBLE) / {den}"


def _trend_select(years, counts="matches", ids="SELECT DISTINCT segment_id FROM street_segments") -> str:
    return f"""{_trend_cte(years, counts, ids)}
SELECT *, {_slope(years)} AS slope FROM per_segment ORDER BY segment_id"""


_Y5 = (2015, 2016, 2017, 2018, 2019)
_Y7 = tuple(range(2014, 2021))

CLEAN_TICKETS_SQL = f"""WITH {_classified()}
SELECT summons_number, year, borough, street, house_key, side FROM clean_s"""

TICKET_REJECTS_SQL = f"""WITH {_classified()}
SELECT summons_number, source_file, issue_date, violation_county, house_number, street_name, reason
FROM classified WHERE reason IS NOT NULL"""

SEGMENT_INTERVALS_SQL = f"""WITH {_INTERVALS}
SELECT segment_id, name, borough, side, low, high FROM intervals"""

ADDRESS_MATCHES_SQL = f"""WITH {_classified()}, {_INTERVALS}, {_MATCHES}
SELECT summons_number, year, segment_id, side, name FROM matches"""

SEGMENT_TREND_SQL = f"""WITH {_classified()}, {_INTERVALS}, {_MATCHES}, {_trend_select(_Y5)}"""

SEGMENT_TREND_YEARS_SQL = f"""WITH {_classified(_Y7)}, {_INTERVALS}, {_MATCHES}, {_trend_select(_Y7)}"""

TOP_RISING_SEGMENTS_SQL = f"""WITH {_classified()}, {_INTERVALS}, {_MATCHES}, {_trend_select(_Y5)}
""".replace(
    "ORDER BY segment_id", "ORDER BY slope DESC, segment_id LIMIT 100"
)

SEGMENT_TREND_LINES_SQL = f"""WITH {_classified()}, {_INTERVALS}, {_MATCHES}, {_trend_cte(_Y5)}
SELECT '(''' || segment_id || ''', ' || n_2015 || ', ' || n_2016 || ', ' || n_2017 || ', ' || n_2018 || ', '
       || n_2019 || ', ' || CAST(CAST(-2 * n_2015 - n_2016 + n_2018 + 2 * n_2019 AS DOUBLE) / 10 AS VARCHAR) || ')' AS line
FROM per_segment"""

_DEC_INTERVALS = f"""
sides AS (
  SELECT segment_id, borough, full_name, label, 1 AS side, left_low AS lo, left_high AS hi FROM street_segments
  UNION ALL
  SELECT segment_id, borough, full_name, label, 0 AS side, right_low AS lo, right_high AS hi FROM street_segments
),
named AS (
  SELECT segment_id, borough, side,
         CASE WHEN lo = '' THEN 0.0 ELSE {_decimal(_key('lo'))} END AS low,
         CASE WHEN hi = '' THEN 0.0 ELSE {_decimal(_key('hi'))} END AS high,
         list_distinct(list_filter([lower(full_name), lower(label)], lambda n: n IS NOT NULL AND n <> '')) AS names
  FROM sides
),
intervals AS (
  SELECT DISTINCT segment_id, name, borough, side, low, high FROM (
    SELECT segment_id, unnest(CASE WHEN len(names) = 0 THEN [NULL::VARCHAR] ELSE names END) AS name,
           borough, side, low, high
    FROM named)
),
matches AS (
  SELECT c.summons_number, c.year, i.segment_id
  FROM clean_s c JOIN intervals i
    ON c.borough = i.borough AND c.street = i.name AND c.side = i.side
   AND {_decimal('c.house_key')} >= i.low AND {_decimal('c.house_key')} <= i.high
)"""

SEGMENT_TREND_DECIMAL_KEY_SQL = f"""WITH {_classified()}, {_DEC_INTERVALS}, {_trend_select(_Y5)}"""

SEGMENT_YEAR_COUNTS_SQL = f"""WITH {_classified()}, {_INTERVALS}, {_MATCHES}
SELECT segment_id, year, count(*) AS n FROM matches GROUP BY segment_id, year"""

SEGMENT_YEAR_COUNTS_DENSE_SQL = f"""WITH {_classified()}, {_INTERVALS}, {_MATCHES},
grid AS (SELECT DISTINCT segment_id, y.year FROM street_segments, (VALUES (2015), (2016), (2017), (2018), (2019)) y(year))
SELECT g.segment_id, g.year, CAST(count(m.segment_id) AS BIGINT) AS n
FROM grid g LEFT JOIN matches m ON g.segment_id = m.segment_id AND g.year = m.year
GROUP BY g.segment_id, g.year"""

_FIRST_ROWS = f"""
ticket_rows AS (SELECT row_number() OVER () AS rid, * FROM clean_s),
kept AS (
  SELECT * FROM street_segments
  WHERE left_low <> '' AND left_high <> '' AND right_low <> '' AND right_high <> ''
    AND label <> '' AND borough IS NOT NULL AND full_name <> ''
),
krows AS (
  SELECT row_no, segment_id, borough, lower(full_name) AS fn, lower(label) AS lb, 1 AS side,
         {_key('left_low')} AS low, {_key('left_high')} AS high FROM kept
  UNION ALL
  SELECT row_no, segment_id, borough, lower(full_name), lower(label), 0,
         {_key('right_low')}, {_key('right_high')} FROM kept
),
fits AS (
  SELECT t.rid, t.summons_number, t.year, k.row_no, k.segment_id
  FROM ticket_rows t JOIN krows k
    ON t.borough = k.borough AND (t.street = k.fn OR t.street = k.lb) AND t.side = k.side
   AND t.house_key >= k.low AND t.house_key <= k.high
),
firsts AS (
  SELECT rid, any_value(summons_number) AS summons_number, any_value(year) AS year,
         min(row_no) AS row_no, arg_min(segment_id, row_no) AS segment_id
  FROM fits GROUP BY rid
)"""

ADDRESS_FIRST_MATCH_SQL = f"""WITH {_classified()}, {_FIRST_ROWS}
SELECT summons_number, year, segment_id, row_no FROM firsts"""

SEGMENT_TREND_FIRST_MATCH_SQL = f"""WITH {_classified()}, {_FIRST_ROWS}, {_trend_select(_Y5, counts='firsts', ids='SELECT DISTINCT segment_id FROM kept')}"""

ADDRESS_JOIN_AUDIT_SQL = f"""WITH {_classified()},
sides AS (
  SELECT borough, full_name, label, 1 AS side, {_bound('left_low')} AS low, {_bound('left_high')} AS high FROM street_segments
  UNION ALL
  SELECT borough, full_name, label, 0 AS side, {_bound('right_low')}, {_bound('right_high')} FROM street_segments
),
pairs AS (
  SELECT row_number() OVER () AS pid, * FROM (
    SELECT borough, lower(full_name) AS name, side, low, high FROM sides
    UNION ALL
    SELECT borough, lower(label) AS name, side, low, high FROM sides)
),
m AS (
  SELECT p.pid, count(c.summons_number) AS m
  FROM pairs p LEFT JOIN clean_s c
    ON c.borough = p.borough AND c.street = p.name AND c.side = p.side
   AND c.house_key >= p.low AND c.house_key <= p.high
  GROUP BY p.pid
)
SELECT CAST(sum(greatest(m, 1)) AS BIGINT) AS n FROM m"""

_PER_TICKET = f"""
ticket_rows AS (SELECT row_number() OVER () AS rid, * FROM clean_s),
per_ticket AS (
  SELECT t.rid, any_value(t.borough) AS borough, any_value(t.street) AS street, count(i.segment_id) AS m
  FROM ticket_rows t LEFT JOIN intervals i
    ON t.borough = i.borough AND t.street = i.name AND t.side = i.side
   AND t.house_key >= i.low AND t.house_key <= i.high
  GROUP BY t.rid
)"""

UNMATCHED_TICKETS_SQL = f"""WITH {_classified()}, {_INTERVALS}, {_PER_TICKET}
SELECT borough, street, count(*) AS tickets,
       EXISTS (SELECT 1 FROM intervals i WHERE i.borough = p.borough AND i.name = p.street) AS street_known
FROM per_ticket p WHERE m = 0 GROUP BY borough, street"""

MATCH_MULTIPLICITY_SQL = f"""WITH {_classified()}, {_INTERVALS}, {_PER_TICKET}
SELECT CAST(m AS BIGINT) AS matches, count(*) AS tickets FROM per_ticket GROUP BY m"""

BOROUGH_YEAR_COUNTS_SQL = f"""WITH {_classified()}
SELECT borough, year, count(*) AS n FROM clean_s GROUP BY borough, year"""

STREET_YEAR_COUNTS_SQL = f"""WITH {_classified()}
SELECT borough, street, year, count(*) AS n FROM clean_s GROUP BY borough, street, year"""

SOURCE_FILE_YEAR_COUNTS_SQL = f"""WITH {_classified()}
SELECT source_file, year, count(*) AS n FROM clean_s GROUP BY source_file, year"""

DAILY_TICKET_COUNTS_SQL = f"""WITH {_classified()},
dated AS (
  SELECT *, CASE WHEN regexp_full_match(string_split(issue_date, '/')[1], '[0-9]{{1,2}}')
                  AND regexp_full_match(string_split(issue_date, '/')[2], '[0-9]{{1,2}}')
             THEN TRY_CAST(string_split(issue_date, '/')[3] || '-' || lpad(string_split(issue_date, '/')[1], 2, '0')
                           || '-' || lpad(string_split(issue_date, '/')[2], 2, '0') AS DATE) END AS issue_day
  FROM clean_s
)
SELECT issue_day, borough, count(*) AS n FROM dated WHERE issue_day IS NOT NULL GROUP BY issue_day, borough"""

SEGMENT_ROWS_EXCLUDED_SQL = """
SELECT row_no, segment_id,
  CASE WHEN left_low IS NULL OR left_low = '' THEN 'left_low'
       WHEN left_high IS NULL OR left_high = '' THEN 'left_high'
       WHEN right_low IS NULL OR right_low = '' THEN 'right_low'
       WHEN right_high IS NULL OR right_high = '' THEN 'right_high'
       WHEN label IS NULL OR label = '' THEN 'label'
       WHEN borough IS NULL THEN 'borough'
       WHEN full_name IS NULL OR full_name = '' THEN 'full_name' END AS field
FROM street_segments
WHERE field IS NOT NULL"""

_LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY summons_number
      ORDER BY received_at DESC, violation_code DESC, source_file ASC NULLS FIRST,
               plate_id ASC NULLS FIRST, registration_state ASC NULLS FIRST, issue_date ASC NULLS FIRST,
               violation_time ASC NULLS FIRST, violation_county ASC NULLS FIRST,
               house_number ASC NULLS FIRST, street_name ASC NULLS FIRST) AS rn
    FROM tickets_all)
  WHERE rn = 1
)"""

TICKET_UPSERT_SQL = f"""WITH tickets_all AS (SELECT * FROM tickets), {_LATEST}
SELECT summons_number, plate_id, registration_state, issue_date, violation_code, violation_time,
       violation_county, house_number, street_name, source_file, received_at
FROM latest"""

SEGMENT_TREND_DEDUPLICATED_SQL = (
    f"WITH tickets_all AS (SELECT * FROM tickets), {_LATEST}, "
    + f"{_classified()}, {_INTERVALS}, {_MATCHES}, {_trend_select(_Y5)}".replace(
        "FROM tickets t LEFT JOIN", "FROM latest t LEFT JOIN"
    )
)

TICKET_CSV_INGEST_SQL = f"""WITH {_classified()}
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason = 'blank') AS blank,
       count(*) FILTER (WHERE reason = 'year') AS year,
       count(*) FILTER (WHERE reason = 'county') AS county,
       count(*) FILTER (WHERE reason = 'house_number') AS house_number
FROM classified GROUP BY source_file"""

STREET_TREND_SQL = f"""WITH {_classified()},
per_street AS (
  SELECT borough, street,
    CAST(sum(CASE WHEN year = 2015 THEN 1 ELSE 0 END) AS BIGINT) AS n_2015,
    CAST(sum(CASE WHEN year = 2016 THEN 1 ELSE 0 END) AS BIGINT) AS n_2016,
    CAST(sum(CASE WHEN year = 2017 THEN 1 ELSE 0 END) AS BIGINT) AS n_2017,
    CAST(sum(CASE WHEN year = 2018 THEN 1 ELSE 0 END) AS BIGINT) AS n_2018,
    CAST(sum(CASE WHEN year = 2019 THEN 1 ELSE 0 END) AS BIGINT) AS n_2019
  FROM clean_s GROUP BY borough, street
)
SELECT *, {_slope(_Y5)} AS slope FROM per_street"""
