"""Vocabulary files on the workers.

A tokenizer's file is read where the job starts and travels with the task, so
executors need no copy of it. What a worker has built from it stays in the
Python process for the tasks that follow.
"""

from __future__ import annotations

import hashlib
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, islice
from types import ModuleType
from typing import Any

import numpy as np

# What an entry of a word cache counts besides the characters of its word.
WORD_SIZE = 60
WORDS_A_TEXT, TEXTS_AT_ONCE = 50, 20


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def kept_in_worker(build: Callable[..., Any], *files: bytes) -> Any:
    """``build(*files)``, made once per Python process rather than once per task.

    Tokenizers then keep to the task's own thread, unless TOKENIZERS_PARALLELISM
    is set: the other cores have tasks of their own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    kept = vars(sys.modules.setdefault("cohortlens_worker", ModuleType("cohortlens_worker")))
    key = build.__name__ + hashlib.md5(b"".join(files)).hexdigest()
    if key not in kept:
        kept[key] = build(*files)
    return kept[key]


class WordCache(dict):
    """What was worked out for words, kept until it holds ``limit`` characters and then begun anew."""

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.held = limit, 0

    def fill(self, words: Iterable[str], build: Callable[[list[str]], Iterable[tuple[str, Any]]]) -> None:
        """Make sure that all of ``words`` are there; those that lack are built together."""
        if self.held > self.limit:
            self.clear()
            self.held = 0
        new = [w for w in dict.fromkeys(words) if w not in self]
        self.update(build(new))
        self.held += sum(map(len, new)) + WORD_SIZE * len(new)


def encode_words(model: Any, words: list[str], mark: str) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """The ids of ``words`` as a ``tokenizers`` model encodes each alone: some words, their ids on end, and how many each has.

    Plain words are joined by ``mark``, which takes less time; ``mark`` must be
    one token that doesn't grow together with them.
    """
    def alone(some: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        ids = [e.ids for e in model.encode_batch_fast(some, add_special_tokens=False)]
        return some, np.array([i for own in ids for i in own], np.int64), np.array([len(own) for own in ids], np.int64)

    [between] = model.encode(mark, add_special_tokens=False).ids
    plain = [w.isprintable() and " " not in w[1:] for w in words]
    joined, other = (batched([w for w, p in zip(words, plain) if p == kind], WORDS_A_TEXT) for kind in (True, False))
    while texts := list(islice(joined, TEXTS_AT_ONCE)):
        for some, encoded in zip(texts, model.encode_batch_fast([mark.join(t) for t in texts], add_special_tokens=False)):
            ids = np.array(encoded.ids, np.int64)
            counts = np.diff(np.flatnonzero(ids == between), prepend=-1, append=len(ids)) - 1
            yield (list(some), ids[ids != between], counts) if len(counts) == len(some) else alone(list(some))
    yield from (alone(list(some)) for some in other)
