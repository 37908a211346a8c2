"""Column defaults fill only omitted columns; removing an author clears the
references to it and keeps the rows."""

import datetime as dt

from inkstone.operators.deletes import clear_references
from inkstone.operators.merge import conform_schema
from inkstone.sources.schemas import AUTHORS, READERS


def test_defaults_fill_omitted_columns_only(spark):
    now = dt.datetime(2025, 6, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([("a1", None), ("a2", "Name")], "author_id string, author_name string")
    out = {r.author_id: r for r in conform_schema(rows, AUTHORS, "authors", now).collect()}
    assert out["a1"].is_verified is False and out["a1"].follower_count == 0
    assert out["a1"].author_name is None and out["a2"].author_name == "Name"
    assert out["a1"].joined_at.replace(tzinfo=dt.timezone.utc) == now
    explicit = spark.createDataFrame([("r1", None)], "reader_id string, membership_type string")
    assert conform_schema(explicit, READERS, "readers", now).first().membership_type is None
    omitted = spark.createDataFrame([("r1",)], "reader_id string")
    assert conform_schema(omitted, READERS, "readers", now).first().membership_type == "free"


def test_clear_references(spark):
    reads = spark.createDataFrame([("i1", "a1"), ("i2", "a2"), ("i3", None)], "impression_id string, author_id string")
    removed = spark.createDataFrame([("a1",), ("a1",)], "id string")
    out = {r.impression_id: r.author_id for r in clear_references(reads, "author_id", removed).collect()}
    assert out == {"i1": None, "i2": "a2", "i3": None}
