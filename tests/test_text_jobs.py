"""Variants that go round in circles, and segmentation of very long texts."""

from __future__ import annotations

import random
import time

from logweave.plans import access_enrich, text


def test_circles_of_variants_end(spark):
    rows = [("a", "a"), ("b", "c"), ("c", "b"), ("d", "b"), ("e", "d"), ("f", "g"), ("g", "h"), ("h", "i"), ("i", "j"), ("x", "f")]
    rows += [(f"r{i}", f"r{(i + 1) % 5}") for i in range(5)]
    found = text.final_terms(spark.createDataFrame(rows, "variant string, term string")).collect()
    assert {tuple(r) for r in found} == {("d", "b"), ("e", "b"), *((v, "j") for v in "fghix")}
    assert not text.final_terms(spark.createDataFrame([("a", "a")], "variant string, term string")).collect()


def test_trie_and_join_cut_alike(spark):
    draw = random.Random(1)
    terms = {"".join(draw.choices("abcé", k=draw.randint(1, 5))) for _ in range(30)}
    dictionary = spark.createDataFrame([(t,) for t in terms] + [("",), (None,)], "term string")
    texts = spark.createDataFrame([(i, "".join(draw.choices("abcéx", k=draw.randint(0, 40)))) for i in range(60)] + [(99, None)], "id int, text string")
    by_trie, by_join = (sorted(map(tuple, text.segment(texts, "text", dictionary, ["id"], most_terms=n).select("term", "pos").collect())) for n in (1000, 3))
    assert by_trie == by_join and len(by_trie) > 200


def test_a_text_of_a_million_characters_is_cut_in_seconds(spark):
    dictionary = spark.createDataFrame([("ab",), ("aba",), ("c" * 50,)], "term string")
    long = "abac" * 300_000
    started = time.monotonic()
    counts = text.segment(spark.createDataFrame([(1, long)], "id int, text string"), "text", dictionary, ["id"]).groupBy("term").count().collect()
    assert {tuple(r) for r in counts} == {("aba", 300_000), ("c", 300_000)} and time.monotonic() - started < 30


def test_a_hot_domain_is_split_over_tasks(spark, scratch):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    (spark.range(60_000).selectExpr("id log_id", "id event_ms", "timestamp_millis(id) arrival_ts", "uuid() user_id", "'' province", "'' ip",
                                    "if(id % 2 = 0, 'hot.example', concat('d', id)) domain", "'' url", "'a' biz", "id traffic", "200 status")
     .repartition(8).write.parquet(f"{scratch}/access_log.parquet"))
    owners = spark.createDataFrame([("1", "hot.example", 5), ("2", "d1", 5)], "owner_id string, domain string, updated_ms long")
    owners.write.parquet(f"{scratch}/domain_owners.parquet")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for job in (access_enrich.domain_owner_lookup, access_enrich.owner_asof_enrichment):
            joined = job(spark, scratch)
            assert len(joined.collect()) == 60_000
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
