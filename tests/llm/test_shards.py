"""Test global key counts across shards, with both single-level and multi-level shuffles."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from auctionlake.llm import shards
from auctionlake.llm.shards import ShardKeys, ShardedCorpus, lookup_counts
from auctionlake.llm.suffix_array import remove_repeated_bytes
from auctionlake.llm.suffix_trees import remove_repeated_passages
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(("fan_out", "levels"), [(256, 1), (8, 2), (4, 3)])
def test_global_key_counts_match_reference_and_respect_fan_out_limit(
    spark, monkeypatch, fan_out, levels
):
    keys_by_doc = np.random.default_rng(1).integers(0, 20_000, (400, 100))
    keys_by_doc[:, :3] = 7
    doc_counts = Counter()
    tags_by_key = defaultdict(set)
    max_rows_sent = []
    original_answered = ShardedCorpus._answered
    for doc_id, doc_keys in enumerate(keys_by_doc.tolist()):
        doc_counts.update(set(doc_keys))
        for key in doc_keys:
            tags_by_key[key].add(doc_id % 2)

    def extract_keys(shard):
        hashes = np.array(" ".join(shard.texts.to_pylist()).split(), np.uint64)
        doc_ids = np.repeat(shard.ids, 100)
        return ShardKeys(hashes, doc_ids, doc_ids % 2 * 2 + 2)

    def build_count_table(shard, key_counts):
        hashes = extract_keys(shard).hashes
        return pa.table(
            [hashes.astype(np.int64), *lookup_counts(key_counts, hashes)],
            ["key", "holders", "mixed"],
        )

    def record_fan_out(self, sent_df, *args):
        max_rows_sent.append(
            sent_df.groupBy("shard").count().agg(F.max("count")).first()[0]
        )
        return original_answered(self, sent_df, *args)

    monkeypatch.setattr(shards, "_FAN_OUT", fan_out)
    monkeypatch.setattr(ShardedCorpus, "_answered", record_fan_out)
    corpus = ShardedCorpus(
        documents(
            spark,
            [
                (doc_id, " ".join(map(str, doc_keys)))
                for doc_id, doc_keys in enumerate(keys_by_doc)
            ],
        ),
        2000,
    )
    monkeypatch.setattr(corpus, "_buckets", 37)
    actual_df = corpus.map(
        build_count_table,
        corpus.census(extract_keys, 2),
        "key bigint, holders bigint, mixed boolean",
    )

    expected = {
        (key, n, len(tags_by_key[key]) > 1) if n >= 2 else (key, 0, False)
        for key, n in doc_counts.items()
    }
    assert set(map(tuple, actual_df.collect())) == expected
    assert len(max_rows_sent) == levels and max(max_rows_sent) <= fan_out


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_multi_level_shuffle_does_not_change_deduplication_results(
    spark, monkeypatch, remove
):
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {generate_text(doc_id % 7, 40, 'bb')}")
        for doc_id in range(60)
    ]
    docs = documents(spark, [*rows, *make_edge_case_rows()])
    single_level_rows = collect_rows(remove(docs))
    assert any(row["removed"] for row in single_level_rows)
    monkeypatch.setattr(shards, "_FAN_OUT", 4)
    assert_same_rows(remove(docs, shard_bytes=5000), single_level_rows)
