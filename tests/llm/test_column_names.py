"""Rows keep their other columns, whatever these are called."""

import pytest

from inkstone.llm.decontamination import without_contaminated
from inkstone.llm.mixing import mixed
from inkstone.llm.sharding import shuffled_into_shards
from inkstone.llm.simhash import without_near_duplicates
from inkstone.llm.toxicity import without_toxic

NAMES = ["part", "at", "offset", "row", "place", "text_hash", "toxicity", "_toxicity", "_text_hash", "_row", "_found", "_kept", "Row_", "n", "id", "rate"]


@pytest.fixture(scope="module")
def crowded(spark):
    rows = [(i, f"text number {i} about {i * 7} things and {i * i} more", "web", *(f"{c}{i}" for c in NAMES)) for i in range(30)]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])


@pytest.mark.parametrize("stage", ["toxicity", "near duplicates", "leaks", "mixing", "shards"])
def test_columns_of_any_name_stay(spark, crowded, stage):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, "an item that no text holds at all")], "item_id long, text string")
    found = {
        "toxicity": lambda: without_toxic(crowded, labels),
        "near duplicates": lambda: without_near_duplicates(crowded),
        "leaks": lambda: without_contaminated(crowded, items),
        "mixing": lambda: mixed(crowded),
        "shards": lambda: shuffled_into_shards(crowded, 4, ["doc_id"]).drop("shard", "slot"),
    }[stage]()
    assert sorted(found.columns) == sorted(crowded.columns)
    rows = found.collect()
    assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in NAMES)
