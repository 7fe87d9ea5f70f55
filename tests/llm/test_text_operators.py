"""Text operators on small rows, made up here, against plain versions of the same rules."""

import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tenantflow.llm import bpe, language_id, line_dedup, mixing, ngram_join, pii, sharding

KIND = "doc_id long, text string, lang string, source string, size long, gone string"
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen".split()


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(WORDS[i * i % 16] + str(i % 97) for i in range(3000))
    texts = [None, "", " \n\t ", "one", "one two", "ONE two", " ".join(WORDS), " ".join(WORDS) + " more", " ".join(WORDS), long, long + " end",
             "mail a.b@c.de or +1 (555) 010-9999, 10.0.0.1 and 4111 1111 1111 1111", "İΣ 中文 <|endoftext|> it's!", "|||"]
    rows = [(i, t, "en" if i % 2 else None, [None, "b", "a"][i % 3], -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[6]], KIND)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], KIND)


def test_empty_tables_give_no_rows(none):
    model = language_id.fit_languages(none)
    assert model is None
    definition = bpe.read_definition()
    for df in (pii.find_personal_data(none), mixing.mix_sources(none), sharding.shard_documents(none), ngram_join.group_near_duplicates(none),
               line_dedup.remove_repeated_chunks(none), bpe.encode_documents(none, definition), language_id.predict_languages(none, model)):
        assert df.collect() == []


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for r in docs.distinct().collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower() if (r.text or "").isascii() else r.text)
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for i, j in itertools.combinations(sets, 2):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    found = ngram_join.group_near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_encoding_equals_the_tokenizers_library_and_decodes(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    definition = bpe.read_definition()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in bpe.decode_documents(bpe.encode_documents(docs, definition), definition).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_certain_personal_data_is_found_and_votes_decide_on_the_rest(docs):
    found = {r.doc_id: r.spans for r in pii.find_personal_data(docs).collect()}
    assert [s["kind"] for s in found[11]] == [0, 1, 2, 3] and not any(s for i, s in found.items() if i != 11)
    accepted = pii.train_span_classifier([(0, "++0", 500), (3, "++0", 40), (3, "-+-", 4)])
    assert (3, "++0") in accepted and (3, "-+-") not in accepted


def test_languages_of_held_out_texts(spark):
    own = {"xx": ["baba", "boba", "abob"], "yy": ["kiki", "tiki", "ikit"], "zz": ["sunu", "nusu", "unus"]}
    rows = [(i, " ".join(own[lang][(i * k) % 3] for k in range(1, 9)), lang) for i in range(60) for lang in own]
    docs = spark.createDataFrame(rows + [(99, None, "xx"), (99, "12 !", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 40"))
    found = language_id.predict_languages(docs.where("doc_id >= 40"), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 99 else "und") and 0 <= r.score <= 1 for r in found)


def test_repeated_passages_go_but_for_the_first(spark):
    passage = "\n".join(" ".join(WORDS[i:] + WORDS[:i]) for i in range(12))
    line = " ".join(WORDS * 4)
    texts = {1: "start\n" + passage + "\nown end", 2: "other start\nof two lines\n" + passage, 3: "a\n" + line, 4: line + "\nb", 5: None, 6: "", 7: "a\nb"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(docs).collect()}
    assert all(found[i].text == texts[i] and found[i].removed_lines == 0 for i in (1, 3, 5, 6, 7))
    assert found[4].text == "b" and found[2].removed_lines >= 6 and found[2].text.startswith("other start")


def test_passages_on_short_lines_go_whole_whatever_stands_around_them(spark):
    own = lambda *at: [" ".join(f"{w}{'-'.join(map(str, at))}" for w in WORDS[:9]), "own " + "-".join(map(str, at))]
    texts, left = {}, {}
    for case, (n_lines, n_words) in enumerate(itertools.product(range(2, 9), (51, 60, 77, 100))):
        words = [f"{WORDS[i % 16]}{case}x{i}" for i in range(n_words)]
        passage = [" ".join(words[i * n_words // n_lines:(i + 1) * n_words // n_lines]) for i in range(n_lines)]
        for copy in range(3):
            before, after = own(case, copy, 0)[copy == 1:], own(case, copy, 1)[:copy]
            texts[3 * case + copy] = "\n".join(before + passage + after)
            left[3 * case + copy] = "\n".join(before + (passage if copy == 0 else []) + after)
    equal = "\n".join([" ".join(WORDS[:10])] * 7)
    docs = spark.createDataFrame([*texts.items(), (900, equal)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(docs).collect()}
    assert found == left | {900: "\n".join(equal.split("\n")[:2])}


def _without_repeats(texts):
    """The same rule in plain Python: all shortest runs by their text, without hashes or chunks."""
    places = {}
    for doc, text in sorted(texts.items()):
        lines = text.split("\n")
        enough = lambda a, b: sum(len(x.split()) for x in lines[a:b]) >= 20 and sum(bool(x.split()) for x in lines[a:b]) >= 2
        n, runs = len(lines), set()
        for i in range(n):
            runs |= {(i, b) for b in range(i + 1, n + 1) if enough(i, b) and not enough(i, b - 1)}
            runs |= {(a, i + 1) for a in range(i + 1) if enough(a, i + 1) and not enough(a + 1, i + 1)}
            runs |= {(i, i + 1)} if len(lines[i].split()) >= 50 else set()
        for a, b in runs:
            places.setdefault("\n".join(lines[a:b]), []).append((doc, a, b))
    gone = set()
    for (kept, *others) in map(sorted, places.values()):
        for doc, a, b in others:
            gone |= {(doc, i) for i in range(max(a, kept[2]) if doc == kept[0] else a, b)}
    return {doc: "\n".join(x for i, x in enumerate(text.split("\n")) if (doc, i) not in gone) for doc, text in texts.items()}


def test_repeated_passages_equal_brute_force(spark):
    random, texts = np.random.default_rng(5), {}
    for doc in range(400):
        most = random.choice([2, 3, 5, 12, 60])
        lines = [" ".join(random.choice(WORDS, random.integers(0, most + 1))) for _ in range(random.integers(1, 30))]
        if doc % 3 and doc > 9:                                        # a part of an earlier text, anywhere in this one
            other = texts[random.integers(0, doc)].split("\n")
            a, at = random.integers(0, len(other)), random.integers(0, len(lines) + 1)
            lines[at:at] = other[a:a + random.integers(1, 20)]
        texts[doc] = "\n".join(lines)
    want = _without_repeats(texts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(docs).collect()} == want != texts


def test_lines_that_share_a_hash_are_told_apart():
    lines = [" ".join(WORDS[i:i + 12]) for i in (0, 1, 2, 3)]
    texts = pa.array(["\n".join(lines[:2]), "\n".join(lines[2:])])
    part, block = pa.RecordBatch.from_arrays([pa.array([1, 2]), texts], ["doc_id", "text"]), line_dedup.Lines(texts)
    block.hashes[:] = 7                                                # as if all four lines had the same hash
    every, none = np.full(1 << 19, 0xFFFFFFFF, np.uint32), np.zeros(1 << 19, np.uint32)
    assert len(set(line_dedup.run_rows(part, block, every, none).column("run").to_pylist())) == 1
    assert len(set(line_dedup.run_rows(part, block, every, every).column("run").to_pylist())) == 2


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (i % 9 + 1), "abc"[i % 3] if i % 50 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    targets = {(r.source_size, r.target) for r in found}
    assert len(targets) == 4 and sum(t for _, t in targets) == pytest.approx(sum(r.size for r in found))
    for target in {r.target for r in found}:
        assert abs(sum(r.taken for r in found if r.target == target) - target) <= 9
    assert all(r.taken <= 3 * r.size for r in found) and sorted(found) == sorted(mixing.mix_sources(docs).collect())


def test_one_row_of_each_group_stays_and_rows_without_an_id_too(spark, tmp_path):
    text = lambda i: " ".join(f"{w}{i}" for w in WORDS)
    rows = [(None, text(1), "a"), (None, text(2), "a"), (4, text(2), "a"), (5, text(3), "a"), (5, text(3), "a"), (6, text(3), "a"), (7, text(4), "a"), (7, text(5), "a")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(5, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    left = corpus_pipeline.without_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert sorted(map(str, left.collect())) == sorted(map(str, spark.createDataFrame([rows[i] for i in (0, 1, 3, 6, 7)], left.schema).collect()))
    left.write.parquet(f"{tmp_path}/left")
    mixed = corpus_pipeline.mixed_sources(spark, spark.read.parquet(f"{tmp_path}/left"), str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in mixed} == {rows[i][:2] for i in (0, 1, 3, 6, 7)}


def test_shards_keep_equal_texts_together(docs):
    found = sharding.shard_documents(docs, 3).collect()
    shard = {}
    assert all(shard.setdefault(r.text_crc32, r.shard) == r.shard for r in found)
    for s in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))
    bins, sums = sharding.difference([[s, 0, 0] for s in (8, 7, 6, 5, 4, 3, 3)])
    assert sorted(sums) == [12, 12, 12] and len(bins) == 7


def test_shards_stay_balanced_when_a_task_works_in_blocks(spark):
    groups = spark.range(5000).selectExpr("id AS grp", "1 + id * id % 1009 AS size").coalesce(2)
    found = sharding.assign_shards(groups, 7, block=300).join(groups, "grp").groupBy("shard").agg(F.sum("size").alias("size"), F.count("grp").alias("n")).collect()
    assert len(found) == 7 and sum(r.n for r in found) == 5000
    assert max(r.size for r in found) - min(r.size for r in found) <= 1009
    batches = [pa.record_batch({"x": list(range(n))}) for n in (0, 5, 1, 7, 0)]
    assert [len(b) for b in sharding.blocks(iter(batches), 4)] == [4, 4, 4, 1] and list(sharding.blocks(iter([]), 4)) == []


def test_similar_long_texts_pass_bitmaps_of_different_sizes(spark):
    def text(first, n):
        return " ".join(f"w{i}" for i in range(first, first + n))

    # Sets of 4,092 and 4,100 shingles have bitmaps of 16,384 and 32,768 bits.
    rows = [(1, text(0, 4096)), (2, text(0, 4104)), (3, text(1000, 4096)), (4, text(20_000, 4104))]
    found = {r.doc_id: r.component_id for r in ngram_join.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4}


def test_groups_of_similar_texts_give_fewer_edges_than_texts(spark, monkeypatch):
    # Each text lacks other words of a common one: all are like it, and no two others are like each other.
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words)] + [" ".join(w if i % 40 != k else f"x{k}-{i}" for i, w in enumerate(words)) for k in range(40)]
    texts += [" ".join(w if i % 28 != k else f"y{k}-{i}" for i, w in enumerate(words)) for k in range(28)]
    made = []

    def counted(*args):
        edges = found(*args).cache()
        made.append(edges.count())
        return edges

    found = ngram_join.candidate_edges
    monkeypatch.setattr(ngram_join, "candidate_edges", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for limit in (4_000, 5):  # whole tiles and blocks, and such in parts
        monkeypatch.setattr(ngram_join, "TILE_SETS", limit)
        monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 250 * limit)
        groups = {r.doc_id: r.component_id for r in ngram_join.group_near_duplicates(docs).collect()}
        assert groups == {i: 0 if i <= 40 else i for i in range(len(texts))}
    assert 0 < made[0] < len(texts)


def test_links_that_join_groups_equal_brute_force():
    random = np.random.default_rng(3)
    for _ in range(60):
        origins = [random.choice(1000, 60, False) for _ in range(3)]
        sets = []
        for _ in range(random.integers(1, 40)):
            one, new = origins[random.integers(3)].copy(), random.integers(0, 14)
            one[random.choice(60, new, False)] = random.choice(10**6, new, False) + 1000
            sets.append(np.unique(one).astype(np.uint64))
        similar = {(i, j) for i, j in itertools.combinations(range(len(sets)), 2)
                   if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}
        found = ngram_join.joining_links(np.arange(len(sets)), sets, 75)
        assert {tuple(sorted(pair)) for pair in found} <= similar and len(found) < len(sets)
        group = list(range(len(sets)))
        for i, j in found:
            group = [group[i] if g == group[j] else g for g in group]
        assert all(group[i] == group[j] for i, j in similar)
