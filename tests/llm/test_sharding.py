import numpy as np
import pytest

from tessera.llm import sharding


def test_slots_are_shared_evenly_and_rarely_move():
    names = [f"s{i}" for i in range(20)]
    before = np.array(names)[sharding.lookup_table(names, 4099)]
    counts = np.unique(before, return_counts=True)[1]
    assert len(counts) == 20 and counts.max() - counts.min() <= 1
    after = np.array(names[:-1])[sharding.lookup_table(names[:-1], 4099)]
    stayed = before != "s19"
    assert (before[stayed] == after[stayed]).mean() > 0.9


@pytest.mark.parametrize("names, slots", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_bad_tables(names, slots):
    with pytest.raises(ValueError):
        sharding.lookup_table(names, slots)


def test_every_row_has_its_shard(spark):
    rows = [(i, "clash") for i in range(500)] + [(None, "x"), (None, "y"), (7, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, shard string")
    found = sharding.place(docs, ["a", "b", "c"], 101).collect()
    table = sharding.lookup_table(["a", "b", "c"], 101)
    assert len(found) == len(rows)
    assert all("abc"[table[r.slot]] == r.shard for r in found)
    assert len({r.shard for r in found if r.doc_id is None}) == len({r.shard for r in found if r.doc_id == 7}) == 1
    assert sharding.place(docs.limit(0), ["a"], 101).count() == 0
