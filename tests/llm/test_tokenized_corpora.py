"""Packing, tokenizer alignment and the prefix trie against brute force. All texts and turns are made up for the tests."""

import hashlib
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlens.llm import alignment, packing, prefixes
from cohortlens.llm.tokens import vocabulary

TEXTS = [None, "", " ", "  ", "a", "a ", " a", "a  b", "a   b \n c\n\n  d", "tab\t  two", "don't we'll 12345 x_y", "Ünïcödé ça là ß 漢字かな", "▁ odd ▁▁ mark", "a b   c",
         "<|endoftext|> and </s> or <s>", "x" * 5000, "ab " * 900, "same text here", "same text here", "é ́a", "a\x1c\x1d b\x0b c\r\n d", "\U0001f600 \U0001f468‍\U0001f469", "\0 nul", "end.\nNext: (a)  [b] -- c!"]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    signs = ["a", "b", "é", " ", " ", "  ", "\n", "The", "ing", "'s", "9", "-", "漢", "\t"]
    return TEXTS + ["".join(rnd.choice(signs) for _ in range(rnd.randint(1, 60))) for _ in range(150)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 5 else i, t, "kept out", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, offset int").repartition(3).cache()


def test_packed_pieces_hold_the_ids_of_whole_texts(docs, texts):
    model = Tokenizer.from_str(vocabulary("word_bpe_49k.json").decode())
    expected = Counter()
    for i, text in enumerate(texts):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            cut = ids[start:start + 64]
            expected[None if i == 5 else i, piece, start, len(cut), zlib.crc32(cut.tobytes())] += 1
    packed = packing.pack(packing.token_pieces(docs, vocabulary("word_bpe_49k.json"), capacity=64), capacity=64)
    rows = packed.collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in rows) == expected
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
    for parts in held.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))] and sum(p[1] for p in parts) <= 64
    assert len(held) <= 1.02 * sum(r.length for r in rows) / 64 + 1
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    assert whole == {k: b"".join(p[2] for p in v) for k, v in held.items()}


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_best_fit_one_by_one(seed):
    rnd = random.Random(seed)
    lengths = sorted((min(40, int(rnd.expovariate(0.2 / (seed + 1))) + 1) for _ in range(400)), reverse=True)
    gaps = []
    for n in lengths:
        best = min((g for g in range(len(gaps)) if gaps[g] >= n), key=gaps.__getitem__, default=None)
        if best is None:
            gaps.append(40)
            best = len(gaps) - 1
        gaps[best] -= n
    runs = packing.best_fit(Counter(lengths), 40)
    ends = [r.position for r in runs[1:]] + [len(lengths)]
    left = defaultdict(lambda: 40)
    for run, end in zip(runs, ends):
        for i in range(end - run.position):
            n = lengths[run.position + i]
            assert 40 - left[run.sequence + i // run.each] == run.offset + i % run.each * n
            left[run.sequence + i // run.each] -= n
    assert sorted(left.values()) == sorted(gaps) and min(gaps) >= 0


def test_packing_of_empty_tables_and_bad_lengths(spark, docs):
    assert packing.pack(packing.token_pieces(docs.where("false"), vocabulary("word_bpe_49k.json"))).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(9,)], "length long"), capacity=8)


def brute_alignment(texts):
    a, b = Tokenizer.from_str(vocabulary("byte_bpe_50k.json").decode()), SentencePieceProcessor(model_proto=vocabulary("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    letters = alignment.byte_alphabet()
    found, counts = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
        if text and (b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode()):
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        owner_a, owner_b = ([i for i, t in enumerate(side) for _ in t] for side in (bytes_a, bytes_b))
        links = sorted(set(zip(owner_a, owner_b)))
        ends_a, ends_b = ({sum(map(len, side[:i + 1])): i + 1 for i in range(len(side))} for side in (bytes_a[:3000], bytes_b[:3000]))
        groups, i, j = [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append(",".join(map(str, ids_a[i:ends_a[end]])) + "|" + ",".join(map(str, ids_b[j:ends_b[end]])))
            i, j = ends_a[end], ends_b[end]
        pairs = [(ids_a[i], ids_b[j]) for i, j in links]
        counts.update(pairs)
        found.append((len(ids_a), len(ids_b), len(groups), ";".join(groups), pairs))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(*f[:3], len(f[4]), f[3], sum(counts[p] == best[p[1]] for p in f[4]), sum(counts[p] for p in f[4])) for f in found]


def test_alignment_equals_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(alignment, "PAIRS_PER_PART", 100)
    monkeypatch.setattr(alignment, "RUN_BYTES", 700)
    found = alignment.align_tokenizers(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    expected = [(None if i == 5 else i, *row) for i, row in enumerate(brute_alignment(texts))]
    assert sorted(map(tuple, found.select("id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect()), key=str) == sorted(expected, key=str)


def test_tokenizers_keep_to_the_thread_of_their_task():
    """In a process of its own, since a tokenizer's threads stay once they are started."""
    code = """if True:
        import os
        from cohortlens.llm.alignment import Aligner
        from cohortlens.llm.tokens import kept_in_worker, vocabulary
        aligner = kept_in_worker(Aligner, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
        before = len(os.listdir("/proc/self/task"))
        list(aligner.documents([" ".join(f"word{i}" for i in range(5000))]))
        print(len(os.listdir("/proc/self/task")) - before)
    """
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True).stdout.strip() == "0"


def test_alignment_of_an_empty_table(docs):
    assert alignment.align_tokenizers(docs.where("false"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).count() == 0


def brute_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    last = lambda c: (c is None, c or 0)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted((c for c in convs if len(conversations[c]) == len(node)), key=last)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        rows.append((min(convs, key=last), len(node), min(members[node[:-1]], key=last) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
                     sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members) for n in below), saved,
                     hashlib.sha256(",".join("" if c is None else str(c) for c in ends).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("most_cells", [1 << 24, 4])
def test_trie_equals_brute_force(spark, monkeypatch, most_cells):
    """With hardly any cells the screening proves nothing, and every prefix is grouped."""
    monkeypatch.setattr(prefixes, "MAX_CELLS", most_cells)
    rnd = random.Random(8)
    says = ["", "hello", "hello there", "a b c", "9  x"]
    made = {c: [(rnd.choice(["user", "assistant"]), rnd.choice(says[:2 + (c or 0) % 4])) for _ in range(rnd.randint(0, 6))] for c in [*range(60), 100, 9, None]}
    made |= {c: made[3] for c in (200, 201, 1000)} | {77: [("user", f"turn {i}") for i in range(40)], 78: []}
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    found = prefixes.prefix_trie(turns.repartition(5), spark.createDataFrame([(c,) for c in made], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == brute_trie(made)
    assert found.schema.names == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def test_trie_of_no_conversations_and_of_repeated_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefixes.prefix_trie(empty).count() == 0
    twice = spark.createDataFrame([(1, 0, "user", "a b")] * 2 + [(2, 0, "user", "a b")], empty.schema)
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_children, r.saved_tokens) for r in prefixes.prefix_trie(twice).collect()}
    assert found == {(1, 0): (2, 1, 2), (1, 1): (2, 1, 2), (1, 2): (1, 0, 0)}
    assert prefixes.prefix_trie(twice.where(F.lit(False)), twice.select("conv_id")).select("n_convs").collect()[0][0] == 2
