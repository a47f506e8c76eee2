import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tailgauge.llm.queries import hash_tree_sharding
from tailgauge.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    shard_for_key,
    write_shards,
)
from tailgauge.llm.tables import read_table
from tests.llm.corpus import uses_python_udf, table

TREE = ShardTree.regular(2, 2, 2)
NUM_KEYS = 40_000


def count_shard_moves(spark, old_tree, new_tree):
    key = F.col("id")
    pair_counts = (
        spark.range(NUM_KEYS)
        .groupBy(
            shard_for_key(key, old_tree).alias("a"),
            shard_for_key(key, new_tree).alias("b"),
        )
        .count()
    )
    return {
        (row.a, row.b): row["count"] for row in pair_counts.collect() if row.a != row.b
    }


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distributes_keys_in_proportion_to_shard_weights(spark):
    shard_specs = [
        ("east", "a", 1),
        ("east", "a", 3),
        ("east", "b", 2),
        ("west", "a", 4),
        ("west", "b", 0),
    ]
    tree = ShardTree(
        tuple(Shard(shard_id, *spec) for shard_id, spec in enumerate(shard_specs))
    )
    counts = Counter(
        row[0]
        for row in spark.range(NUM_KEYS)
        .select(shard_for_key(F.col("id"), tree))
        .collect()
    )
    assert [counts[shard_id] / NUM_KEYS for shard_id in range(4)] == pytest.approx(
        [0.1, 0.3, 0.2, 0.4], abs=0.01
    )
    assert counts[4] == 0


@pytest.mark.parametrize("tree", [TREE, TREE.grown()])
def test_adding_shard_moves_keys_only_to_new_shard(spark, tree):
    moves = count_shard_moves(spark, tree, tree.grown())
    assert {target for _, target in moves} == {len(tree.shards)}
    assert sum(moves.values()) / NUM_KEYS == pytest.approx(
        1 / (len(tree.shards) + 1), abs=0.01
    )


def test_reweighting_within_rack_moves_keys_only_within_that_rack(spark):
    first, second = TREE.shards[:2]
    reweighted_tree = TREE.with_shard(first._replace(weight=1.5)).with_shard(
        second._replace(weight=0.5)
    )
    assert count_shard_moves(spark, TREE, reweighted_tree).keys() == {(1, 0)}


def test_increasing_shard_weight_moves_keys_only_into_enclosing_subtrees(spark):
    moves = count_shard_moves(
        spark, TREE, TREE.with_shard(TREE.shards[0]._replace(weight=3))
    )
    allowed_targets = {1: {0}, 2: {0, 1}, 3: {0, 1}} | dict.fromkeys(
        range(4, 8), {0, 1, 2, 3}
    )
    assert moves and all(target in allowed_targets[source] for source, target in moves)


def test_handles_hot_key_null_keys_and_column_collisions(spark, every_group_is_hot):
    keys = [*range(300), *[7] * 300, None, None]
    schema = "doc_id long, text string, shard string, lot string, row string"
    documents = table(spark, [(key, None, "x", "y", "z") for key in keys], schema)
    assigned = assign_shards(documents, TREE)
    result = assigned.collect()
    assert assigned.columns == ["doc_id", "text", "lot", "row", "shard", "slot"]
    assert Counter((row.doc_id, row.lot, row.row) for row in result) == Counter(
        (key, "y", "z") for key in keys
    )
    assert len({row.shard for row in result if row.doc_id == 7}) == 1
    assert not uses_python_udf(assigned)
    assert_contiguous_slots(result)


def test_slots_do_not_depend_on_partitioning(spark):
    documents = spark.range(500).toDF("doc_id")
    assert set(assign_shards(documents, TREE).collect()) == set(
        assign_shards(documents.repartition(5), TREE).collect()
    )


def test_handles_empty_input(spark):
    assert assign_shards(table(spark, []), TREE).isEmpty()


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = [(doc_id, "long " * 200_000 if doc_id == 3 else "") for doc_id in range(100)]
    write_shards(table(spark, rows), TREE, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((row.doc_id, row.text) for row in written_rows) == rows
    assert_contiguous_slots(written_rows)


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "a", "a", -1),), (Shard(0, "a", "a"), Shard(0, "b", "a"))]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_report_has_expected_sizes_checksums_and_shard_assignments(spark, sample_data):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample_data, "documents").collect()
    }
    rows = hash_tree_sharding(spark, sample_data).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_slots(rows)
