"""Reference SQL (DuckDB dialect) for the rare-word jobs.

Posts are parsed without whole-line repair; a post matches when its text
contains a non-empty watch term.  Statements read ``post_lines``,
``watch_terms`` and, for the per-zone ranking, ``zones``.
"""

from __future__ import annotations

from placestats.plans.zones_sql import TERMS, ZONE_EDGES, contained_cte, posts_cte

_MATCHING = """
matching AS (
  SELECT p.* FROM posts p WHERE EXISTS (SELECT 1 FROM terms WHERE contains(p.text, terms.term))
),
freq AS (
  SELECT w AS word, count(*) AS freq FROM (
    SELECT unnest(string_split(replace(text, ',', ''), ' ')) AS w FROM matching WHERE length(text) >= 3)
  GROUP BY w
),
word_cand AS (
  SELECT DISTINCT line_id, unnest(string_split(replace(text, ',', ''), ' ')) AS word
  FROM matching WHERE len(string_split(text, ' ')) >= 3
),
ranked AS (
  SELECT c.line_id, c.word, f.freq,
         row_number() OVER (PARTITION BY c.line_id ORDER BY f.freq, c.word) AS rank
  FROM word_cand c JOIN freq f ON c.word = f.word
),
picks AS (SELECT line_id, CAST(rank AS INTEGER) AS rank, word, freq FROM ranked WHERE rank <= 3),
votes AS (SELECT word, count(*) AS votes FROM picks GROUP BY word)"""

_BASE = f"WITH {posts_cte(repair=False)}, {TERMS}, {_MATCHING}"

WORD_FREQUENCY_SQL = f"{_BASE} SELECT word, freq FROM freq"

RAREST_WORDS_PER_POST_SQL = f"{_BASE} SELECT line_id, rank, word, freq FROM picks"

WORD_VOTES_SQL = f"{_BASE} SELECT word, votes FROM votes"

TOP_RARE_WORDS_SQL = f"{_BASE} SELECT word, votes FROM votes ORDER BY votes DESC, word LIMIT 100"

RARE_WORDS_BY_ZONE_SQL = f"""{_BASE}, {ZONE_EDGES},
picking AS (SELECT * FROM pts WHERE line_id IN (SELECT line_id FROM picks)),
{contained_cte('picking')},
zvotes AS (
  SELECT f.zone_id, p.word, count(*) AS votes FROM picks p JOIN first_zone f ON p.line_id = f.line_id
  GROUP BY f.zone_id, p.word
),
zranked AS (
  SELECT zone_id, word, votes, row_number() OVER (PARTITION BY zone_id ORDER BY votes DESC, word) AS rank
  FROM zvotes
)
SELECT zone_id, CAST(rank AS INTEGER) AS rank, word, votes FROM zranked WHERE rank <= 10"""

WATCH_TERM_CANDIDATES_SQL = f"""WITH {posts_cte()}, {TERMS},
flagged AS (SELECT p.text, EXISTS (SELECT 1 FROM terms WHERE contains(p.text, terms.term)) AS hit FROM posts p),
used AS (SELECT unnest(string_split(replace(text, ',', ''), ' ')) AS word, hit FROM flagged),
counts AS (SELECT word, count(*) FILTER (hit) AS matching, count(*) FILTER (NOT hit) AS other FROM used WHERE word <> '' GROUP BY word),
every AS (SELECT sum(matching)::DOUBLE AS a, sum(other)::DOUBLE AS b FROM counts),
shares AS (SELECT *, (matching + other) / (a + b) AS p FROM counts CROSS JOIN every WHERE a > 0 AND b > 0)
SELECT word, matching, other,
       2 * (matching * ln(matching / (a * p)) + CASE WHEN other > 0 THEN other * ln(other / (b * p)) ELSE 0 END) AS score
FROM shares
WHERE matching / a > other / b
  AND NOT EXISTS (SELECT 1 FROM terms WHERE contains(shares.word, terms.term))
  AND word NOT IN (SELECT unnest(string_split(replace(term, ',', ''), ' ')) FROM terms)"""
