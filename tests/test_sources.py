"""Readers and sinks round-trip through fresh temporary folders.

Every record below is made up for the test.
"""

from __future__ import annotations

import csv
import io
import json
import os
import random
import re

from placestats.functions.address import house_key_array
from placestats.functions.text import split_fields
from placestats.operators.posts import parse_posts
from placestats.operators.terms import term_list, term_list_first_field
from placestats.sources.files import (
    read_geojson_zones,
    read_post_files,
    read_segment_csv,
    read_term_files,
    read_ticket_csv,
    write_csv,
    write_text_lines,
)


def _python_fields(line: str, sep: str) -> list[str]:
    rows = list(csv.reader([line], delimiter=sep))
    return rows[0] if rows else []


def test_splitter_agrees_with_python_csv(spark):
    rng = random.Random(11)
    alphabet = ['a', 'b', ' ', '|', '"', ',']
    lines = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 14))) for _ in range(600)}
    lines |= {'a|b', '|a', 'a|', '"a|b"|c', '"a""b"|c', '"ab"cd|e', 'a"b|c', '"open|x', '""', '"""|x'}
    lines = sorted(ln for ln in lines if ln)
    for sep in ("|", ","):
        df = spark.createDataFrame([(ln,) for ln in lines], "line string")
        got = {r.line: list(r.f) for r in df.select("line", split_fields("line", sep).alias("f")).collect()}
        for ln in lines:
            assert got[ln] == _python_fields(ln, sep), (sep, ln)


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _ticket_line(width: int, summons: int, street: str, house: str = "11") -> str:
    f = [""] * width
    f[0], f[1], f[2], f[4], f[5] = str(summons), "PLT", "NY", "01/05/2016", "21"
    f[19], f[21], f[23], f[24] = "0900A", "NY", house, street
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(f)
    return buf.getvalue()


def test_ticket_csv_folder(spark, scratch):
    header = ",".join(f"h{i}" for i in range(43))
    _write(
        f"{scratch}/tickets/a.csv",
        "\n".join([header, _ticket_line(41, 1, "MAIN ST"), _ticket_line(42, 2, "MAIN ST"),
                   _ticket_line(43, 3, "BROADWAY, UPPER")]) + "\n",
    )
    _write(f"{scratch}/tickets/b.csv", "\n".join([header, _ticket_line(42, 4, 'SAY "HI" ST')]) + "\n")
    rows = {r.summons_number: r for r in read_ticket_csv(spark, f"{scratch}/tickets").collect()}
    assert set(rows) == {2, 3, 4}
    assert rows[3].street_name == "BROADWAY, UPPER"
    assert rows[4].street_name == 'SAY "HI" ST'
    assert rows[2].source_file == "a.csv" and rows[4].source_file == "b.csv"
    assert rows[2].violation_code == 21


def test_segment_csv(spark, scratch):
    def line(seg, borough, label):
        f = [""] * 29
        f[0], f[2], f[3], f[4], f[5], f[10], f[13], f[28] = seg, "1", "99", "2", "98", label, borough, "MAIN STREET"
        return ",".join(f)

    _write(f"{scratch}/seg.csv", "\n".join([",".join(["x"] * 29), line("7", "1", "MAIN ST"), line("8", "", "")]) + "\n")
    rows = read_segment_csv(spark, f"{scratch}/seg.csv").orderBy("row_no").collect()
    assert [r.segment_id for r in rows] == ["7", "8"]
    assert rows[1].borough is None and rows[1].label == ""


def test_post_files(spark, scratch):
    good = '1|40.7|-73.9|2019-01-01 10:00:00|5|en|the "red" hat'
    quoted_text = '2|40.7|-73.9|2019-01-01 10:00:00|5|en|"a | pipe"'
    whole = '"3|40.7|-73.9|2019-01-01 10:00:00|5|en|whole line"'
    short = "4|40.7|-73.9|2019-01-01 10:00:00|5|en"
    _write(f"{scratch}/posts/p.txt", "\n".join([good, quoted_text, whole, short, ""]) + "\n")
    posts = {r.post_id: r for r in parse_posts(read_post_files(spark, f"{scratch}/posts")).collect()}
    assert set(posts) == {"1", "2", "3"}
    assert posts["1"].text == 'the "red" hat'
    assert posts["2"].text == "a | pipe"
    assert posts["3"].text == "whole line"
    no_repair = {r.post_id for r in parse_posts(read_post_files(spark, f"{scratch}/posts"), repair=False).collect()}
    assert no_repair == {"1", "2"}


def test_geojson_zones(spark, scratch):
    fc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"plctract10": "A", "plctrpop10": "10"},
             "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
            {"type": "Feature", "properties": {"plctract10": "B", "plctrpop10": "20"},
             "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [0, 1], [1, 1], [0, 0]]],
                                                                   [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
        ],
    }
    _write(f"{scratch}/zones.geojson", json.dumps(fc))
    z = {r.zone_id: r for r in read_geojson_zones(spark, f"{scratch}/zones.geojson").collect()}
    assert len(z["A"].geometry) == 1 and len(z["B"].geometry) == 2
    assert z["A"].geometry[0][0][1] == [1.0, 0.0]
    assert z["B"].population == 20


def test_term_files(spark, scratch):
    _write(f"{scratch}/t1.txt", "zorbex\n\nblue haze\nsherm, wet\n")
    _write(f"{scratch}/t2.txt", "zorbex\nk+2\n")
    terms = read_term_files(spark, [f"{scratch}/t1.txt", f"{scratch}/t2.txt"])
    assert sorted(r.term for r in term_list(terms).collect()) == ["blue haze", "k+2", "sherm, wet", "zorbex"]
    assert sorted(r.term for r in term_list_first_field(terms).collect()) == ["blue haze", "k+2", "sherm", "zorbex"]


def _part_lines(folder: str, suffix: str) -> list[str]:
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-") and name.endswith(suffix):
            with open(os.path.join(folder, name)) as fh:
                out.extend(fh.read().splitlines())
    return out


def test_sinks_round_trip(spark, scratch):
    rows = [(f"('{i}', {i * 2})", i) for i in range(40)]
    df = spark.createDataFrame(rows, "line string, i int").repartition(5).orderBy("i")
    write_text_lines(df, f"{scratch}/lines")
    assert _part_lines(f"{scratch}/lines", ".txt") == [r[0] for r in rows]
    rates = spark.createDataFrame([("Z1", 0.5), ("Z2", None), ("Z0", 1.25)], "zone_id string, rate double")
    write_csv(rates.orderBy("zone_id"), f"{scratch}/csv")
    assert _part_lines(f"{scratch}/csv", ".csv") == ["Z0,1.25", "Z1,0.5", "Z2,"]


def test_filters_do_not_split_the_lines_again(spark, scratch):
    _write(f"{scratch}/t/a.csv", "\n".join(["header", _ticket_line(42, 1, "MAIN ST"), _ticket_line(42, 2, 'SAY "HI" ST')]) + "\n")
    some = read_ticket_csv(spark, f"{scratch}/t").where("house_number = '11' AND street_name LIKE 'SAY%' AND violation_county IS NOT NULL")
    assert some._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert [r.street_name for r in some.collect()] == ['SAY "HI" ST']


def test_generated_code_of_ticket_lines_is_short_enough_to_be_compiled(spark, scratch):
    _write(f"{scratch}/t/a.csv", "\n".join(["header", _ticket_line(42, 1, "MAIN ST")]) + "\n")
    read_ticket_csv(spark, f"{scratch}/t").createOrReplaceTempView("ticket_lines")
    code = spark.sql("EXPLAIN CODEGEN SELECT * FROM ticket_lines").first()[0]
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    # The JVM only interprets methods beyond 8000 bytes.
    assert sizes and max(sizes) <= 8000


def test_house_numbers_as_keys(spark):
    big = "9223372036854775808"
    want = {"12": [12], "012-05": [12, 5], "12-": None, "-5": None, "1-2-3": None, "7\n": None, "": None, None: None,
            big: None, f"1-{big}": None, f"{big}-1": None}
    rows = spark.createDataFrame([(n,) for n in want], "n string").select("n", house_key_array("n").alias("key"))
    assert {r.n: r.key for r in rows.collect()} == want
