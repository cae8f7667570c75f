"""Reference SQL (DuckDB dialect) for the post and zone jobs.

Straight from the rules: every post is tested against every edge of every
zone whose box covers it, with no grid.  Statements read ``post_lines``,
``zones`` and ``watch_terms``.
"""

from __future__ import annotations

from placestats.functions import geo

_FIELD = r'\|("(?:[^"]|"")*(?:"[^|]*)?|[^|]*)'
_FIELD_COMMA = r',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)'


def split_sql(expr: str, sep: str = "|") -> str:
    """Field list of a delimited record (quotes as in the Spark splitter)."""
    pat = _FIELD if sep == "|" else _FIELD_COMMA
    return (
        f"list_transform(regexp_extract_all('{sep}' || {expr}, '{pat}', 1), lambda f: "
        "CASE WHEN starts_with(f, '\"') THEN replace(regexp_extract(f, '(?s)^\"((?:[^\"]|\"\")*)', 1), '\"\"', '\"') "
        "|| regexp_extract(f, '(?s)^\"(?:[^\"]|\"\")*\"(.*)$', 1) ELSE f END)"
    )


def _d(v: float) -> str:
    return f"'{v!r}'::DOUBLE"


def _proj(lon: str, lat: str) -> tuple[str, str]:
    phi = f"(({lat}) * {_d(geo.DEG)})"
    es = f"({_d(geo.E)} * sin({phi}))"
    t = f"(tan({_d(3.141592653589793 / 4)} - {phi} / 2) / power((1.0 - {es}) / (1.0 + {es}), {_d(geo.E / 2)}))"
    rho = f"({_d(geo.SEMI_MAJOR_M * geo.CONE_F)} * power({t}, {_d(geo.CONE_N)}))"
    theta = f"({_d(geo.CONE_N)} * ((({lon}) - {_d(geo.LON_0)}) * {_d(geo.DEG)}))"
    x = f"(({rho} * sin({theta}) + {_d(geo.FALSE_EASTING_M)}) * {_d(geo.FEET_PER_METRE)})"
    y = f"(({_d(geo.RHO_0)} - {rho} * cos({theta}) + {_d(geo.FALSE_NORTHING_M)}) * {_d(geo.FEET_PER_METRE)})"
    return x, y


_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _coord(c: str, lo: int, hi: int) -> str:
    v = f"CASE WHEN regexp_full_match({c}, '{_NUM}') THEN TRY_CAST({c} AS DOUBLE) END"
    return f"CASE WHEN ({v}) BETWEEN {lo} AND {hi} THEN ({v}) END"


_PX, _PY = _proj("lon_d", "lat_d")


def posts_cte(repair: bool = True) -> str:
    fields = (
        f"CASE WHEN contains(f0[1], '|') THEN {split_sql('f0[1]')} ELSE f0 END" if repair else "f0"
    )
    return f"""
raw AS (SELECT line_id, source_file, line, {split_sql('line')} AS f0 FROM post_lines),
split AS (SELECT line_id, source_file, line, {fields} AS fields FROM raw),
posts AS (
  SELECT line_id, source_file, fields[1] AS post_id, fields[2] AS lat, fields[3] AS lon,
         fields[4] AS posted, fields[7] AS text
  FROM split WHERE line <> '' AND len(fields) >= 7
),
pts0 AS (
  SELECT *, {_coord('lat', -90, 90)} AS lat_d, {_coord('lon', -180, 180)} AS lon_d FROM posts
),
pts AS (
  SELECT *, {_PX} AS x, {_PY} AS y FROM pts0 WHERE lat_d IS NOT NULL AND lon_d IS NOT NULL
)"""


_VX, _VY = _proj("v[1]", "v[2]")
_WX, _WY = _proj("w[1]", "w[2]")

ZONE_EDGES = f"""
zparts AS (SELECT zone_id, generate_subscripts(geometry, 1) AS pi, geometry FROM zones),
zrings AS (SELECT zone_id, pi, generate_subscripts(geometry[pi], 1) AS ri, geometry[pi] AS part FROM zparts),
zverts AS (SELECT zone_id, pi, ri, generate_subscripts(part[ri], 1) AS vi, part[ri] AS ring FROM zrings),
zpairs AS (SELECT zone_id, pi, ring[vi] AS v, ring[vi % len(ring) + 1] AS w FROM zverts),
edges AS (SELECT zone_id, pi, {_VX} AS x1, {_VY} AS y1, {_WX} AS x2, {_WY} AS y2 FROM zpairs),
zbox AS (SELECT zone_id, min(x1) AS minx, max(x1) AS maxx, min(y1) AS miny, max(y1) AS maxy FROM edges GROUP BY zone_id)"""


def contained_cte(points: str = "pts") -> str:
    return f"""
cand AS (
  SELECT p.line_id, p.x, p.y, b.zone_id FROM {points} p JOIN zbox b
    ON p.x BETWEEN b.minx AND b.maxx AND p.y BETWEEN b.miny AND b.maxy
),
pe AS (
  SELECT c.line_id, c.zone_id, e.pi, c.x, c.y, e.x1, e.y1, e.x2, e.y2,
         (e.x2 - e.x1) * (c.y - e.y1) - (c.x - e.x1) * (e.y2 - e.y1) AS cr
  FROM cand c JOIN edges e ON c.zone_id = e.zone_id
),
inpart AS (
  SELECT line_id, zone_id, pi FROM pe GROUP BY line_id, zone_id, pi
  HAVING NOT bool_or(cr = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                     AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
     AND sum(CASE WHEN ((y1 > y) <> (y2 > y)) AND ((cr > 0) = (y2 > y1)) THEN 1 ELSE 0 END) % 2 = 1
),
first_zone AS (SELECT line_id, min(zone_id) AS zone_id FROM inpart GROUP BY line_id),
last_zone AS (SELECT line_id, max(zone_id) AS zone_id FROM inpart GROUP BY line_id)"""


TERMS = """
terms AS (SELECT DISTINCT term FROM watch_terms WHERE term <> '')"""


def _phrases(text: str, whole: bool = True) -> str:
    bound = "least(7, len(t))" if whole else "greatest(1, least(7, len(t) - 1))"
    return (
        f"(SELECT flatten(list_transform(range(1, {bound} + 1), lambda n: list_transform(range(1, len(t) - n + 2), "
        f"lambda s: array_to_string(t[s:s+n-1], ' ')))) FROM (SELECT string_split({text}, ' ') AS t))"
    )


def _rate(counts: str) -> str:
    return f"""
SELECT c.zone_id, CASE WHEN z.population IS NULL OR z.population = 0 THEN NULL
                       ELSE CAST(c.posts AS DOUBLE) / z.population END AS rate
FROM {counts} c LEFT JOIN zones z ON c.zone_id = z.zone_id ORDER BY c.zone_id"""


_HIT = "EXISTS (SELECT 1 FROM terms WHERE contains(p.text, terms.term))"

PARSE_POST_LINES_SQL = f"""WITH {posts_cte()}
SELECT line_id, post_id, lat, lon, text FROM posts"""

POST_POINTS_SQL = f"""WITH {posts_cte()}
SELECT line_id, lon_d AS lon, lat_d AS lat, x, y FROM pts"""

POST_REJECTS_SQL = f"""WITH {posts_cte()},
reasons AS (
  SELECT line_id, source_file,
    CASE WHEN line = '' THEN 'empty'
         WHEN len(fields) < 7 THEN 'short'
         WHEN {_coord('fields[2]', -90, 90)} IS NULL OR {_coord('fields[3]', -180, 180)} IS NULL THEN 'coordinates'
    END AS reason
  FROM split
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

POST_DEDUP_SQL = f"""WITH {posts_cte()}
SELECT post_id, min(line_id) AS line_id, arg_min(lat, line_id) AS lat, arg_min(lon, line_id) AS lon,
       arg_min(text, line_id) AS text
FROM posts GROUP BY post_id"""

WATCH_TERM_LIST_SQL = f"WITH {TERMS} SELECT term FROM terms"

WATCH_TERM_LIST_FIRST_FIELD_SQL = f"""
SELECT DISTINCT t AS term FROM (SELECT {split_sql('term', ',')}[1] AS t FROM watch_terms) WHERE t <> ''"""

POST_TERM_HITS_SQL = f"""WITH {posts_cte()}, {TERMS}
SELECT p.line_id, t.term FROM posts p JOIN terms t ON contains(p.text, t.term)"""

POST_PHRASE_HITS_SQL = f"""WITH {posts_cte()}, {TERMS},
ph AS (SELECT line_id, {_phrases('text')} AS phrases FROM posts)
SELECT ph.line_id, t.term FROM ph JOIN terms t ON list_contains(ph.phrases, t.term)"""

POST_NGRAM_TERMS_SQL = f"""WITH {posts_cte()},
toks AS (SELECT line_id, string_split(text, ' ') AS t FROM posts),
runs AS (
  SELECT line_id, unnest(flatten(list_transform(range(1, least(7, len(t)) + 1), lambda n:
           list_transform(range(1, len(t) - n + 2), lambda s:
             {{'start': CAST(s AS INTEGER), 'n': CAST(n AS INTEGER), 'phrase': array_to_string(t[s:s+n-1], ' ')}})))) AS r
  FROM toks
)
SELECT line_id, r.start AS start, r.n AS n, r.phrase AS phrase FROM runs"""

_VERTS = """
zv AS (SELECT zone_id, unnest(flatten(flatten(geometry))) AS v FROM zones)"""

ZONE_BOUNDS_SQL = f"""WITH {_VERTS}
SELECT zone_id, min(v[1]) AS min_lon, min(v[2]) AS min_lat, max(v[1]) AS max_lon, max(v[2]) AS max_lat
FROM zv GROUP BY zone_id"""

ZONE_BOX_CANDIDATES_SQL = f"""WITH {posts_cte()}, {_VERTS},
b AS (SELECT zone_id, min(v[1]) AS min_lon, min(v[2]) AS min_lat, max(v[1]) AS max_lon, max(v[2]) AS max_lat
      FROM zv GROUP BY zone_id)
SELECT p.line_id, b.zone_id FROM pts p JOIN b
  ON p.lon_d BETWEEN b.min_lon AND b.max_lon AND p.lat_d BETWEEN b.min_lat AND b.max_lat"""

POINT_ZONE_FIRST_SQL = f"""WITH {posts_cte()}, {ZONE_EDGES}, {contained_cte()}
SELECT line_id, zone_id FROM first_zone"""

POINT_ZONE_LAST_SQL = f"""WITH {posts_cte()}, {ZONE_EDGES}, {contained_cte()}
SELECT line_id, zone_id FROM last_zone"""


def _term_rate(pick: str) -> str:
    return f"""WITH {posts_cte()}, {TERMS}, {ZONE_EDGES},
hit_pts AS (SELECT * FROM pts p WHERE {_HIT}), {contained_cte('hit_pts')},
counts AS (SELECT zone_id, count(*) AS posts FROM {pick} GROUP BY zone_id)
{_rate('counts')}"""


ZONE_TERM_RATE_SQL = _term_rate("first_zone")
ZONE_TERM_RATE_LAST_ZONE_SQL = _term_rate("last_zone")


def _phrase_rate(whole: bool) -> str:
    return f"""WITH {posts_cte()}, {TERMS}, {ZONE_EDGES},
ph AS (SELECT p.*, {_phrases('p.text', whole)} AS phrases FROM pts p),
hit_pts AS (SELECT * FROM ph WHERE EXISTS (SELECT 1 FROM terms WHERE list_contains(ph.phrases, terms.term))),
{contained_cte('hit_pts')},
counts AS (SELECT zone_id, count(*) AS posts FROM last_zone GROUP BY zone_id)
{_rate('counts')}"""


ZONE_PHRASE_RATE_SQL = _phrase_rate(True)
ZONE_PHRASE_RATE_SHORT_NGRAMS_SQL = _phrase_rate(False)

ZONE_POST_RATE_ALL_SQL = f"""WITH {posts_cte()}, {ZONE_EDGES}, {contained_cte()},
counts AS (SELECT zone_id, count(*) AS posts FROM last_zone GROUP BY zone_id)
{_rate('counts')}"""

ZONE_TERM_COUNTS_SQL = f"""WITH {posts_cte()}, {TERMS}, {ZONE_EDGES},
hit_pts AS (SELECT * FROM pts p WHERE {_HIT}), {contained_cte('hit_pts')}
SELECT f.zone_id, any_value(z.population) AS population, count(*) AS posts
FROM first_zone f LEFT JOIN zones z ON f.zone_id = z.zone_id GROUP BY f.zone_id"""

ZONE_TERM_RATE_BY_LIST_SQL = f"""WITH {posts_cte()}, {ZONE_EDGES}, {contained_cte()},
lterms AS (SELECT DISTINCT list_no, term FROM watch_terms WHERE term <> ''),
lhits AS (SELECT DISTINCT p.line_id, l.list_no FROM pts p JOIN lterms l ON contains(p.text, l.term)),
counts AS (SELECT h.list_no, f.zone_id, count(*) AS posts FROM lhits h JOIN first_zone f ON h.line_id = f.line_id
           GROUP BY h.list_no, f.zone_id)
SELECT c.list_no, c.zone_id, c.posts,
       CASE WHEN z.population IS NULL OR z.population = 0 THEN NULL ELSE CAST(c.posts AS DOUBLE) / z.population END AS rate
FROM counts c LEFT JOIN zones z ON c.zone_id = z.zone_id"""

ZONE_PHRASE_RATE_BY_LIST_SQL = f"""WITH {posts_cte()}, {ZONE_EDGES}, {contained_cte()},
lterms AS (SELECT DISTINCT list_no, term FROM watch_terms WHERE term <> ''),
ph AS (SELECT p.line_id, {_phrases('p.text')} AS phrases FROM pts p),
lhits AS (SELECT DISTINCT ph.line_id, l.list_no FROM ph JOIN lterms l ON list_contains(ph.phrases, l.term)),
counts AS (SELECT h.list_no, l.zone_id, count(*) AS posts FROM lhits h JOIN last_zone l ON h.line_id = l.line_id
           GROUP BY h.list_no, l.zone_id)
SELECT c.list_no, c.zone_id, c.posts,
       CASE WHEN z.population IS NULL OR z.population = 0 THEN NULL ELSE CAST(c.posts AS DOUBLE) / z.population END AS rate
FROM counts c LEFT JOIN zones z ON c.zone_id = z.zone_id"""

ZONE_TERM_SHARE_SQL = f"""WITH {posts_cte()}, {TERMS}, {ZONE_EDGES}, {contained_cte()},
flagged AS (SELECT p.line_id, {_HIT} AS hit FROM pts p)
SELECT f.zone_id, count(*) AS posts, CAST(sum(CASE WHEN g.hit THEN 1 ELSE 0 END) AS BIGINT) AS term_posts,
       CAST(sum(CASE WHEN g.hit THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS share
FROM first_zone f JOIN flagged g ON f.line_id = g.line_id GROUP BY f.zone_id"""

ZONE_TERM_HITS_BY_TERM_SQL = f"""WITH {posts_cte()}, {TERMS}, {ZONE_EDGES}, {contained_cte()}
SELECT f.zone_id, t.term, count(*) AS posts
FROM first_zone f JOIN pts p ON f.line_id = p.line_id JOIN terms t ON contains(p.text, t.term)
GROUP BY f.zone_id, t.term"""

ZONE_PHRASE_HITS_BY_TERM_SQL = f"""WITH {posts_cte()}, {TERMS}, {ZONE_EDGES}, {contained_cte()},
ph AS (SELECT p.line_id, {_phrases('p.text')} AS phrases FROM pts p)
SELECT l.zone_id, t.term, count(*) AS posts
FROM last_zone l JOIN ph ON l.line_id = ph.line_id JOIN terms t ON list_contains(ph.phrases, t.term)
GROUP BY l.zone_id, t.term"""

ZONE_DAILY_TERM_POSTS_SQL = f"""WITH {posts_cte()}, {TERMS}, {ZONE_EDGES},
hit_pts AS (SELECT * FROM pts p WHERE {_HIT}), {contained_cte('hit_pts')}
SELECT f.zone_id, CAST(TRY_STRPTIME(p.posted, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS posts
FROM first_zone f JOIN pts p ON f.line_id = p.line_id
WHERE TRY_STRPTIME(p.posted, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY f.zone_id, day"""

BOROUGH_TERM_SURGES_SQL = f"""WITH zone_days AS ({ZONE_DAILY_TERM_POSTS_SQL}),
days AS (SELECT z.borough, d.day, CAST(sum(d.posts) AS BIGINT) AS posts
         FROM zone_days d JOIN zones z ON d.zone_id = z.zone_id GROUP BY z.borough, d.day),
past AS (
  SELECT d.borough, d.day, d.posts,
         coalesce((SELECT sum(e.posts) FROM days e WHERE e.borough = d.borough AND e.day BETWEEN d.day - 28 AND d.day - 1), 0)
           / 28.0::DOUBLE AS expected
  FROM days d WHERE (SELECT min(e.day) FROM days e WHERE e.borough = d.borough) <= d.day - 28
)
SELECT borough, day, posts, expected, CASE WHEN expected > 0 THEN (posts - expected) / sqrt(expected) END AS score FROM past"""

ZONE_HOTSPOTS_SQL = f"""WITH term_posts AS ({ZONE_TERM_COUNTS_SQL}),
rates AS (SELECT z.zone_id, z.geometry, coalesce(t.posts, 0)::DOUBLE / z.population AS rate
          FROM zones z LEFT JOIN term_posts t ON z.zone_id = t.zone_id WHERE z.population > 0),
corners AS (SELECT DISTINCT zone_id, rate, v[1] AS lon, v[2] AS lat
            FROM (SELECT zone_id, rate, unnest(flatten(flatten(geometry))) AS v FROM rates)),
near AS (SELECT DISTINCT a.zone_id, b.zone_id AS other, b.rate FROM corners a JOIN corners b ON a.lon = b.lon AND a.lat = b.lat
         WHERE a.zone_id <> b.zone_id
         UNION ALL SELECT zone_id, zone_id, rate FROM rates),
sums AS (SELECT zone_id, count(*) AS k, sum(rate) AS r FROM near GROUP BY zone_id),
every AS (SELECT count(*) AS n, avg(rate) AS m, CASE WHEN min(rate) < max(rate) THEN stddev_pop(rate) END AS s FROM rates)
SELECT z.zone_id, z.rate, k - 1 AS neighbours,
       CASE WHEN n > k THEN (r - k * m) / (s * sqrt((n * k - k * k) / (n - 1)::DOUBLE)) END AS score
FROM rates z JOIN sums ON z.zone_id = sums.zone_id CROSS JOIN every"""
