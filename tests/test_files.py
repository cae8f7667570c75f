"""File-to-file runs and the upsert table, over files staged from the
test tables in fresh temporary folders."""

from __future__ import annotations

import ast
import glob
import json

import pytest
from pyspark.sql import functions as F

from placestats.plans import files, segments, words, words_sql, zones, zones_sql
from placestats.sources.files import TICKET_FIELDS, SEGMENT_FIELDS
from placestats.sources.tables import read_table
from tests import oracle


def _stage_csv(df, positions: dict[str, int], width: int, out: str, partition: str | None = None):
    by_pos = {i: name for name, i in positions.items()}
    cols = [
        F.col(by_pos[i]).cast("string").alias(f"c{i:02d}") if i in by_pos else F.lit("").alias(f"c{i:02d}")
        for i in range(width)
    ]
    extra = [partition] if partition else []
    w = df.select(*cols, *extra).write.option("header", True).option("escape", '"')
    w = w.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partition:
        w = w.partitionBy(partition)
    w.csv(out)


def test_segment_trend_files(spark, sf01, scratch):
    tickets = read_table(spark, sf01, "tickets")
    segs = read_table(spark, sf01, "street_segments").orderBy("row_no")
    _stage_csv(tickets, TICKET_FIELDS, 43, f"{scratch}/tickets", "source_file")
    _stage_csv(segs.coalesce(1), SEGMENT_FIELDS, 29, f"{scratch}/segments")
    lines = files.segment_trend_files(
        spark, f"{scratch}/segments", f"{scratch}/tickets", read_table(spark, sf01, "county_codes"), f"{scratch}/out"
    )
    want = [r.line for r in segments.segment_trend_lines(spark, sf01).collect()]
    assert [r.line for r in lines.collect()] == want
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == want


def test_zone_and_word_files(spark, sf01, scratch):
    spark.read.parquet(f"{sf01}/post_lines.parquet").orderBy("line_id").select("line").coalesce(1).write.text(f"{scratch}/posts")
    terms = read_table(spark, sf01, "watch_terms").collect()
    paths = []
    for n in (1, 2):
        p = f"{scratch}/terms{n}.txt"
        with open(p, "w", encoding="utf-8") as fh:
            fh.write("".join(r.term + "\n" for r in terms if r.list_no == n))
        paths.append(p)
    feats = [
        {"type": "Feature", "properties": {"plctract10": r.zone_id, "plctrpop10": r.population},
         "geometry": {"type": "MultiPolygon", "coordinates": r.geometry}}
        for r in read_table(spark, sf01, "zones").collect()
    ]
    with open(f"{scratch}/zones.geojson", "w") as fh:
        json.dump({"type": "FeatureCollection", "features": feats}, fh)
    got = [r.line for r in files.zone_term_rate_files(spark, f"{scratch}/posts", f"{scratch}/zones.geojson", paths, f"{scratch}/zr").collect()]
    want = zones.zone_term_rate(spark, sf01).collect()
    assert [ast.literal_eval(line) for line in got] == [(r.zone_id, r.rate) for r in want]
    top = [r.line for r in files.top_rare_words_files(spark, f"{scratch}/posts", paths, f"{scratch}/tw").collect()]
    exp = [f"('{r.word}', {r.votes})" for r in words.top_rare_words(spark, sf01).collect()]
    assert top == exp


@pytest.mark.parametrize(
    "job,sql",
    [
        (files.store_distinct_posts, zones_sql.POST_DEDUP_SQL),
        (files.store_post_rejects, zones_sql.POST_REJECTS_SQL),
        (files.store_zone_term_rate, zones_sql.ZONE_TERM_RATE_SQL),
        (files.store_zone_phrase_rate, zones_sql.ZONE_PHRASE_RATE_SQL),
        (files.store_top_rare_words, words_sql.TOP_RARE_WORDS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_stored_results_match_reference_sql(spark, sf01, duck01, job, sql):
    ok, msg = oracle.compare(job(spark, sf01), duck01, sql)
    assert ok, msg


def test_stored_lines_hold_every_value_in_order(spark, sf01, scratch, monkeypatch):
    monkeypatch.setattr(files, "new_shared_path", lambda spark, name: f"{scratch}/{name}")
    for job, name in ((files.store_zone_term_rate, "zone-term-rate"), (files.store_top_rare_words, "top-rare-words")):
        rows = [tuple(r) for r in job(spark, sf01).collect()]
        parts = sorted(glob.glob(f"{scratch}/{name}/lines/part-*"))
        assert [ast.literal_eval(line) for p in parts for line in open(p, encoding="utf-8")] == rows


def test_text_lines_read_back(spark, scratch):
    words_in = ["plain", "don't", 'say "x"', """both ' and " """, "back\\slash'", "\\", "two\nlines\r\t", "nul\0", "é\x1f", ""]
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words_in)], "word string, votes long")
    files.write_text_lines(files.word_lines(rows), f"{scratch}/lines")
    with_breaks = spark.read.option("lineSep", "\n").text(f"{scratch}/lines").collect()
    assert sorted((ast.literal_eval(r.value) for r in with_breaks), key=lambda t: t[1]) == [(w, i) for i, w in enumerate(words_in)]
    usual = [w for w in words_in if w.isprintable()]
    lines = files.word_lines(rows).collect()
    assert {r.line for r in lines} >= {repr((w, words_in.index(w))) for w in usual}
