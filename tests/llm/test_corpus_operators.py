"""The corpus operators against brute force, round trips and hand-made cases. All rows are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import chat, contamination, ngram_filter, quality, repeats, simhash, topk, toxicity, warc

DOCS = "doc_id long, text string, source string, n int, fp int"


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    passages = [prose(60) for _ in range(4)]
    docs = []
    for i in range(40):
        text = prose(rnd.randint(0, 150))
        for _ in range(rnd.randint(0, 3)):
            begin, at = rnd.randint(0, 200), rnd.randint(0, len(text))
            text = text[:at] + rnd.choice(passages)[begin:begin + rnd.randint(150, 400)] + text[at:]
        docs.append((i, text))
    return docs + [(100, docs[3][1]), (101, docs[3][1]), (102, "And " * 90), (103, "And " * 60), (104, None), (105, ""), (None, docs[5][1]),
                   (107, "ab" * 101), (108, "x" * 201), (108, "x" * 201)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if n % 7 == 0 else f"s{n % 3}", 1, 2) for n, (i, t) in enumerate(texts)], DOCS).cache()


@pytest.mark.parametrize("length", [60, 200])
def test_repeats_equal_brute_force(docs, texts, length):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(x[i:i + length] for _, x in data for i in range(len(x) - length + 1))
    expected = []
    for key, x in data:
        gone = bytearray(len(x))
        for i in range(len(x) - length + 1):
            if seen[x[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        expected.append((key, len(x), sum(gone), runs, hashlib.sha256(bytes(v for v, g in zip(x, gone) if not g)).hexdigest()))
    found = [tuple(r) for r in repeats.removal_report(docs, length=length).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_drop_repeats_keeps_rows_columns_and_nulls(docs):
    cleaned = repeats.drop_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    rows = {r.doc_id: r.text for r in cleaned.collect()}
    assert rows[104] is None and rows[105] == "" and rows[108] == ""


@pytest.mark.parametrize("node_rows", [4096, 16])
def test_links_connect_what_brute_force_connects(spark, node_rows):
    rnd = random.Random(3)
    values = {0, (1 << 64) - 1} | {rnd.getrandbits(64) for _ in range(100)}
    for _ in range(4):
        values |= {v ^ 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64) for v in rnd.sample(sorted(values), 80)}
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), 3, node_rows)
    components = {r.node: r.component for r in simhash.connected_components(links).collect()}
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            least = min(label[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= 3)
            changed |= least != label[i]
            label[i] = least
    groups = lambda names: {frozenset(v for v, n in zip(signed, names) if n == m) for m in set(names)}
    assert groups([components.get(v, v) for v in signed]) == groups(label)


def test_near_duplicates_keep_one_document(docs):
    kept = simhash.drop_near_duplicates(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert 3 in ids and not {100, 101} & set(ids) and ids.count(108) == 1 and 104 in ids and 105 not in ids


def test_topk_equals_brute_force_with_ties(spark):
    rnd = np.random.default_rng(1)
    vectors = rnd.integers(-3, 4, (300, 6)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 4), (902, [float("nan")] * 6), (903, [])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = {(r.query_id, r["rank"]): (r.id, r.score) for r in topk.exact_topk(table.where("id % 50 = 0"), table, 5, shard_rows=20).collect()}
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(300), -scores))[:5]
        assert [found[q, n + 1] for n in range(5)] == [(int(i), scores[i]) for i in best]
    assert len(found) == 30


def test_topk_broadcasts_no_matrices(spark, capsys):
    table = spark.range(300).select("id", F.array(F.col("id") % 7.0, F.lit(1.0)).alias("vector"))
    found = topk.exact_topk(table.where("id % 50 = 0"), table, 5, shard_rows=20)
    assert len(found.collect()) == 30
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_benchmark_items_are_found_word_for_word(spark):
    rnd = random.Random(2)
    filler = lambda n: " ".join(f"w{rnd.randrange(5000)}" for _ in range(n))
    item = filler(30)
    docs = spark.createDataFrame([(1, filler(3000) + " " + item.upper() + ". " + filler(20)), (2, filler(500)), (3, None), (4, ""), (5, item[:len(item) // 2]),
                                  (6, "two words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "two, words"), (9, "two, words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in contamination.contained_items(docs, benchmark).collect()}
    assert found == {(1, 7): 1.0, (6, 9): 1.0}
    assert {r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()} == {2, 3, 4, 5}


def test_short_items_are_found_in_long_documents(spark):
    rnd = random.Random(8)
    words = [f"w{i}" for i in range(900)]
    texts = {i: [rnd.choice(words) for _ in range(rnd.randint(200, 3000))] for i in range(30)}
    items = {}
    for i, text in texts.items():
        for length in (3, 5, 6, 9):
            begin = rnd.randrange(len(text) - length)
            items[i * 10 + length] = (i, " ".join(text[begin:begin + length]))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, t) for k, (_, t) in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contained_items(docs, benchmark).collect()}
    assert {(i, k) for k, (i, _) in items.items()} <= found


@pytest.mark.parametrize("text", ["", "plain", "</s>[INST] ok [/INST]", "\\</s>", "\\\\[INST] \\", " [/INST]", "<s>[ROLE] x\n", "a </s> b\\"])
@pytest.mark.parametrize("role", ["user", "assistant", "system", "", "x </s>\n"])
def test_turns_survive_the_round_trip(role, text):
    line = chat.formatted(role, text)
    assert [t[:2] for t in chat.parse(line + chat.formatted("assistant", text))] == [(role, text), ("assistant", text)]


def test_conversations_are_read_back(spark):
    rows = [(1, 1, "assistant", "b </s>"), (1, 0, "user", "a"), (1, 2, "assistant", None), (None, 0, None, "x")]
    found = {r.conv_id: r for r in chat.read_back(chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb </s>\nassistant\n\n").hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (3, 6, hashlib.sha256(b"b </s>").hexdigest())
    assert found[None].n_turns == 1


def test_ngram_scores(spark, docs, texts):
    model = ngram_filter.fit_ngrams(docs)
    rows = ngram_filter.score_ngrams(docs, model).collect()
    counts = Counter(w for _, t in texts for w in [*(t or "").encode().lower().split(), None])
    total = sum(counts.values())
    expected = sorted((str(i), len((t or "").split()) + 1, round(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [
        *(t or "").encode().lower().split(), None]), 6)) for i, t in texts)
    assert sorted((str(r.doc_id), r.n_tokens, round(r.base_score, 6)) for r in rows) == expected
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_ngram_scores_equal_a_plain_model(spark):
    """Against exact counts, rounded as the filter rounds them; few probes find a bit that another n-gram has set."""
    rnd = np.random.default_rng(6)
    trained, asked = ([" ".join(f"w{int(w)}" for w in rnd.zipf(1.3, 40) % 400) for _ in range(150)] for _ in range(2))
    docs = spark.createDataFrame(list(enumerate(trained)), "doc_id long, text string")
    rows = {r.doc_id: r for r in ngram_filter.score_ngrams(docs.sparkSession.createDataFrame(list(enumerate(asked)), docs.schema), ngram_filter.fit_ngrams(docs)).collect()}
    words, pairs = Counter(), Counter()
    for t in trained:
        tokens = [*t.split(), None]
        words.update(tokens)
        pairs.update(zip([None, *tokens], tokens))
    total = sum(words.values()) + len(words) + 1

    def rounded(n):
        return n if n < 1.5 else 1.5 ** (np.floor(np.log(n) / np.log(1.5) + 1e-9) + 0.5)

    errors = []
    for i, t in enumerate(asked):
        tokens, score = [*t.split(), None], 0.0
        for before, token in zip([None, *tokens], tokens):
            alone = (rounded(words[token]) + 1) / total
            after = min(rounded(pairs[before, token]) / max(1, rounded(words[before])), 1)
            score += np.log10(min(1, 0.25 * after + 0.75 * alone if words[before] else alone))
        errors.append(abs(rows[i].score / score - 1))
        assert rows[i].n_known == sum(words[w] > 0 for w in tokens)
    assert np.median(errors) < 0.01 and max(errors) < 0.05


def test_pairs_seen_once_count_in_a_large_corpus(spark):
    common = spark.range(101, numPartitions=16).select("id", F.repeat(F.lit("a "), 1_000_000).alias("text"))
    pair = spark.createDataFrame([(200, "zig zag")], "id long, text string")
    model = ngram_filter.fit_ngrams(common.union(pair))
    asked = pair.union(spark.createDataFrame([(201, "zag zig")], pair.schema))
    scores = {r.doc_id: r.score for r in ngram_filter.score_ngrams(asked, model, "id").collect()}
    assert model.tokens == 101_000_104 and scores[200] > scores[201] + 5


def test_filter_gives_counts_back():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 32, 20000, dtype=np.uint64))
    counts = np.random.default_rng(1).zipf(1.8, len(keys)).clip(1, 10 ** 6).astype(float)
    part = ngram_filter.filter_part(keys, counts, 1.0)
    held = ngram_filter.CountFilter(part, np.array([0, len(part)]), 1.0)
    found = held.counts(keys << np.uint64(32))
    assert (found >= counts / 1.5).all() and np.mean(found <= counts * 1.5) > 0.95


def _labelled(spark, every=5):
    rnd = random.Random(9)
    rows, labels = [], []
    for i in range(400):
        words = [f"{rnd.choice('bcdfg')}{rnd.choice('aeiou')}{rnd.choice('lmnrst')}" for _ in range(60)]
        toxic, good = int(i % every == 0), int(i % 4 != 0)
        if toxic:
            words[rnd.randrange(60)] = "blockhead"
        text = ". ".join(" ".join(words[j:j + 10]) for j in range(0, 60, 10))
        rows.append((i, text if good else text.replace(" ", "### ")))
        labels.append((i, good, toxic))
    rows += [(1000, None), (1001, "")]
    labels += [(2000, 1, 1), (None, 1, 1), (3, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_documents_and_sentences(spark):
    docs, labels = _labelled(spark)
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 300 or doc_id is null"))
    rows = toxicity.score_toxicity(docs, model).collect()
    held = [r for r in rows if 300 <= r.doc_id < 400]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in held]) > 0.95
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all("blockhead" in texts[r.doc_id][s.begin:s.end] for r in held for s in r.sentences)
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_scores_equal_a_plain_noisy_or(spark):
    model = toxicity.ToxicityModel({"vile": 3.0, "scum": 2.0, "vile-": 0.5}, -2.0, 0.01)
    texts = {1: "Fine words. You vile scum! Vilely done", 2: "", 3: None, 4: "clean", 5: "scum\nscum"}
    rows = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), model).collect()}
    chance = [[1 / (1 + np.exp(-x)) for x in logits] for logits in ([3.0, -1.5], [], [], [], [0.0, 0.0])]
    for i, sentences in enumerate(chance, 1):
        assert abs(rows[i].score - (1 - 0.99 * np.prod([1 - p for p in sentences]))) < 1e-12
    assert [texts[1][s.begin:s.end].strip() for s in rows[1].sentences] == ["You vile scum"]


def test_toxicity_when_half_or_all_of_the_labels_are_toxic(spark):
    docs, labels = _labelled(spark, every=2)
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 300"))
    held = toxicity.score_toxicity(docs, model).where("doc_id between 300 and 399").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in held]) > 0.95
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 1")).document("any text")[0] == 1


def test_quality_on_held_out_documents(spark):
    docs, labels = _labelled(spark)
    model = quality.fit_quality(docs, labels.where("doc_id < 300 or doc_id is null"))
    rows = quality.score_quality(docs, model, ["doc_id"]).select("doc.doc_id", "score").collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 != 0) for r in rows if 300 <= r.doc_id < 400]) > 0.95
    assert len(rows) == 402


def test_derived_records_refer_to_their_response(spark):
    pages = spark.createDataFrame([(1, "http://a.example", "<head><title>A &amp; B</title></head><p>x<br>y</p><script>z</script>"), (2, None, None)],
                                  "page_id long, url string, html string")
    rows = {(r.page_id, r.record_type): r for r in warc.derive(pages).collect()}
    text, facts = rows[1, "conversion"], rows[1, "metadata"]
    assert text.block == "x\ny" and "title: A & B\r\n" in facts.block and text.refers_to == facts.refers_to
    assert text.block_digest == warc.digest(b"x\ny") and len(rows) == 4 and rows[2, "conversion"].block == ""
    assert b"WARC-Refers-To: " + text.refers_to.encode() in warc.serialised(text.asDict())


def test_ngram_answers_take_little_room():
    """A filter's part answers with a small number for each key, which compresses to less than a byte."""
    rnd = np.random.default_rng(5)
    keys = np.unique(rnd.integers(0, 1 << 32, 40_000, dtype=np.uint64)).astype(np.uint32)
    counts = np.floor(rnd.pareto(0.7, len(keys)) + 1)
    bits = ngram_filter.filter_part(keys.astype(np.uint64), counts, 1.0).tobytes()
    rows = [(None, 0, bits), (7, 0, ngram_filter.squeezed_keys(keys))]
    batch = pa.RecordBatch.from_pylist([dict(zip(("run", "part", "data"), r)) for r in rows],
                                       pa.schema([("run", pa.int64()), ("part", pa.int64()), ("data", pa.binary())]))
    answer, = (a.as_py() for b in ngram_filter._answered(iter([batch])) for a in b.column("data"))
    assert len(answer) < 0.75 * len(keys)
    found = ngram_filter.level_counts(ngram_filter.unsqueezed(answer).astype(float), 1.0)
    assert np.mean(np.abs(found / counts - 1) < 0.25) > 0.9
