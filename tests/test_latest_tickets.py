"""Which version of a ticket stays, and how much of it is shuffled to find out.

The tickets are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from placestats.operators.tickets import latest_tickets

SCHEMA = (
    "summons_number long, plate_id string, registration_state string, issue_date string, violation_code int, violation_time string,"
    " violation_county string, house_number string, street_name string, source_file string, received_at timestamp"
)
EARLY, LATE = dt.datetime(2016, 1, 1, 12, 0, 0, 1), dt.datetime(2016, 1, 1, 12, 0, 0, 2)


def ticket(number, received_at, code=1, source="b.csv", plate="P", street="MAIN ST"):
    return (number, plate, "NY", "01/01/2016", code, None, "NY", "12", street, source, received_at)


def test_latest_version_with_its_own_values(spark):
    kept = [
        ticket(1, LATE),
        ticket(2, LATE, code=7),
        ticket(3, LATE, source="a.csv", plate="Z"),
        ticket(4, LATE, plate="A", street="Z ST"),
        ticket(5, LATE, street=None),
        ticket(6, None, code=None),
        ticket(None, LATE),
        ticket(7, dt.datetime(1969, 12, 31, 23, 59, 59, 5), code=-3),
    ]
    dropped = [
        ticket(1, EARLY, code=9),
        ticket(2, LATE, code=6, source="a.csv"),
        ticket(3, LATE, source="b.csv", plate="A"),
        ticket(4, LATE, plate="B", street="A ST"),
        ticket(5, LATE, street=""),
        ticket(6, LATE, code=9),
        ticket(6, None, code=9),
        ticket(None, EARLY),
        kept[0],
    ]
    found = latest_tickets(spark.createDataFrame(dropped + kept, SCHEMA).repartition(5))
    assert found.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
    assert {tuple(r) for r in found.collect()} == set(kept)
    assert found.count() == len(kept)


def test_every_moment_of_receipt_keeps_a_version(spark):
    rows = [ticket(1, EARLY), ticket(1, EARLY, code=2), ticket(1, LATE)]
    found = latest_tickets(spark.createDataFrame(rows, SCHEMA), ("summons_number", "received_at")).collect()
    assert {tuple(r) for r in found} == set(rows[1:])


def test_each_column_is_shuffled_once(spark):
    found = latest_tickets(spark.createDataFrame([ticket(1, LATE)], SCHEMA))
    node = found._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().apply(0)
    assert leaves(json.loads(node.schema().json())) == len(found.columns)


def leaves(kind) -> int:
    """Values in a row of a type, counting those within structs."""
    return sum(leaves(f["type"]) for f in kind["fields"]) if isinstance(kind, dict) and "fields" in kind else 1
