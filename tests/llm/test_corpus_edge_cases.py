"""Broken pages, labels that nothing tells apart, clashing names and the order of the finished corpus. All rows are made up."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import contamination, quality, repeats, simhash, warc

HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|head)\b.*?</\1\s*>", re.I | re.S)


@pytest.mark.parametrize("part", ["<!-- a ", "<script>x ", "<title>t ", "<title ", "<p ", "<a<b", "<head></scripT ", "</title <title> ", "<!--<style>"])
def test_a_megabyte_of_unclosed_tags_takes_no_time(part):
    began = time.process_time()
    warc.derived_records(part * (1_000_000 // len(part)), "u", "s", None, None)
    assert time.process_time() - began < 1


def test_hidden_parts_go_as_a_plain_pattern_finds_them():
    rnd = random.Random(2)
    parts = ["<!--", "-->", "<script>", "</SCRIPT >", "<head x>", "</head>", "<style", "</style>", "text", ">", "<", "\n", "<!-->"]
    for _ in range(3000):
        page = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 12)))
        assert warc._without_hidden(page) == HIDDEN.sub(" ", page)
    assert warc.page_title("<title>a <b>\n</title ><title>c</title>") == "a <b>" and warc.page_title("<title>a") is None


def test_labels_that_nothing_tells_apart_score_their_mean(spark):
    docs = spark.createDataFrame([(i, "the same text") for i in range(20)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 2).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels)
    assert {round(r["score"], 6) for r in quality.score_quality(docs, model, ["doc_id"]).collect()} == {0.1}


def test_items_may_have_ids_of_any_type(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven"), (2, None), (3, "")], "doc_id int, text string")
    items = spark.createDataFrame([(7, "two three four five six")], "item_id int, text string")
    for kind in ("int", "long", "string", "short"):
        found = contamination.contained_items(docs, items.withColumn("item_id", F.col("item_id").cast(kind)))
        assert [tuple(r) for r in found.collect()] == [(1, "7" if kind == "string" else 7, 1.0)]
    assert sorted(r.doc_id for r in contamination.drop_contaminated(docs, items).collect()) == [2, 3]


def test_column_names_may_clash_with_internal_ones(spark):
    docs = spark.createDataFrame([(1, None, True), (2, "kept", False)], "doc_id long, text string, __null boolean")
    assert sorted(map(tuple, repeats.drop_repeats(docs).collect())) == [(1, None, True), (2, "kept", False)]


def test_the_corpus_comes_in_training_order(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001").select("position", "doc_id").collect()
    assert len(rows) > 50 and [tuple(r) for r in rows] == sorted(map(tuple, rows))


def test_stages_take_null_texts_and_repeated_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(3).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", -F.col("doc_id") - 1)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs.union(odd).union(odd), folder)
        assert set(docs.columns) <= set(result.columns) and result.count() > 0, name
        assert stage(spark, docs.where("false"), folder).count() == 0, name


@pytest.mark.parametrize("block_words", [20, 2_000_000])
def test_contained_items_equal_brute_force_in_blocks_of_any_size(spark, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    rnd = random.Random(12)
    prose = lambda n: [f"w{rnd.randrange(40)}" for _ in range(n)]
    items = {i: prose(rnd.choice([2, 4, 5, 8, 30, 45])) for i in range(25)}
    texts = {}
    for i in range(40):
        held = list(items[rnd.randrange(25)])
        if i % 3 == 0:
            held[rnd.randrange(len(held))] = "other"
        texts[i] = prose(rnd.randint(0, 300)) + held + prose(rnd.randint(0, 50))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(50, None), (51, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(99, None)], "item_id long, text string")

    def shingles(words, size):
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    expected = {}
    for i, text in texts.items():
        for k, item in items.items():
            wanted = shingles(item, min(5, len(item)))
            share = len(wanted & shingles(text, min(5, len(item)))) / len(wanted)
            if share >= 0.8:
                expected[i, k] = share
    found = contamination.contained_items(docs, benchmark).collect()
    assert len(found) == len(expected) > 30 and {(r.doc_id, r.item_id): r.containment for r in found} == expected
    clean = [r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()]
    assert sorted(clean) == sorted(({*texts} | {50, 51}) - {i for i, _ in expected})


def test_near_duplicates_without_an_id_or_with_a_repeated_one(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (1, "e f g h"), (1, "e f g h"), (1, "i j k l"), (0, "e f g h")],
                                 "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, kept), key=str) == [(0, "e f g h"), (1, "i j k l"), (None, "a b c d")]
