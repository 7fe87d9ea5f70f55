"""Repeated strings against brute force, on texts made up here."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tenantflow.llm.window_dedup import WINDOW, documents_without_repeated_windows, remove_repeated_windows, still_equal


def without_repeats(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(hashlib.md5(b[i:i + WINDOW]).digest() for b in data for i in range(len(b) - WINDOW + 1))
    found = []
    for b in data:
        gone = np.zeros(len(b) + 2, bool)
        for i in range(len(b) - WINDOW + 1):
            if seen[hashlib.md5(b[i:i + WINDOW]).digest()] > 1:
                gone[i + 1:i + WINDOW + 1] = True
        edges = (np.flatnonzero(gone[1:] != gone[:-1])).tolist()
        found.append((bytes(x for x, y in zip(b, gone[1:]) if not y), list(zip(edges[::2], edges[1::2]))))
    return found


def made_up_texts():
    random = np.random.default_rng(7)
    words = ["".join(random.choice(list("abcdeé ü"), random.integers(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(random.choice(words, n))
    passage, short = prose(150), prose(40)[:300]
    texts = [prose(n) + passage[a:b] + prose(n) for n, a, b in [(3, 0, 700), (90, 100, 600), (9, 250, 649), (50, 0, 400), (2, 300, 701), (0, 1, 401)]]
    texts += [prose(40) + short + prose(40) for _ in range(5)]
    long = prose(9000)
    texts += [long, long[:20000] + "!" + long[20000:], "-" * 1500, "ab" * 700 + prose(60), "x" + "-" * 399, "=" * 400, prose(4) + "=" * 400]
    return [*texts, texts[3], None, "", "a", passage[:399]]


@pytest.mark.parametrize("group", [10_000, 1])
def test_equals_brute_force_when_tasks_or_spark_compare(spark, group):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, digit string")
    found = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in remove_repeated_windows(docs, group).collect()}
    assert [found[i] for i in range(len(texts))] == without_repeats(texts)


def test_repeated_rows_and_ids(spark):
    text, other = "".join(map(str, range(300))), "".join(map(str, range(900, 600, -1)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, other), (2, text[:200]), (None, other + "!")], "doc_id long, text string")
    found = sorted((r.text, len(r.kept)) for r in remove_repeated_windows(docs).collect())
    assert found == sorted([(text, 0), (text, 0), (other, 0), (text[:200], 200), (other + "!", 1)])


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_equal_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    found = {r.doc_id: r for r in documents_without_repeated_windows(spark, folder).collect()}
    assert len(found) == len(docs)
    for doc, (kept, spans) in zip(docs, without_repeats([d.text for d in docs])):
        r = found[doc.doc_id]
        assert (r.n_removed, r.n_spans, r.kept_sha256) == (sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("numbers, left", [([], []), ([4], []), ([4, 5], []), ([4, 5, 4], [0, 2]), ([4, 4, 5, 4], [0, 1, 3])])
def test_numbers_that_are_not_alone(numbers, left):
    assert still_equal(np.array(numbers, np.uint64)).tolist() == left


def test_texts_that_share_less_than_a_window(spark):
    parts = ["".join(map(str, range(n, n + 300))) for n in (1000, 2000, 3000)]
    docs = spark.createDataFrame([(1, parts[0] + parts[1][:200]), (2, parts[2] + parts[1][:200])], "doc_id long, text string")
    assert all(not r.removed for r in remove_repeated_windows(docs).collect())
