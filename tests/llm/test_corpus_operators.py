"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shipflow.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    repeated_units,
    text_classifier,
    token_codec,
    token_files,
    top_vectors,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, node string, family string"
VOCABULARY = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sa") for b in ("lor", "nem", "dus", "vik", "par", "gon", "tes")]


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(VOCABULARY) for _ in range(n)]


def documents(spark, texts, sources=None):
    rows = [(k, t, "en", (sources or ["a", "b", None])[k % 3], 0, "x", "y", "z") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd(spark):
    return documents(spark, [None, "", " \n ", "!!!", "one", "a b c", "x " * 30_000]).union(documents(spark, [None, ""]))


@pytest.mark.parametrize("ids", [[], [5], [0] * 700, list(range(9000)), [token_codec.ID_LIMIT - 1] * 3])
def test_codec_round_trip(ids):
    assert token_codec.decode_ids(token_codec.encode_ids(np.array(ids, np.int64))).tolist() == ids


def test_codec_random_ids_and_damage():
    ids = np.random.default_rng(3).integers(0, 50_000, 20_000)
    block = token_codec.encode_ids(ids)
    assert (token_codec.decode_ids(block) == ids).all()
    with pytest.raises(ValueError):
        token_codec.decode_ids(block[:-400] + bytes(400))
    with pytest.raises(ValueError):
        token_codec.encode_ids(np.array([token_codec.ID_LIMIT]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_file_holds_what_the_tokenizer_gives(spark, tmp_path, name):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["It's  a Test,\nisn't it?", None, "", "<|endoftext|> é́ x\x1cy", "word " * 500]
    token_files.write_token_file(documents(spark, texts), f"{tmp_path}/t", vocabulary, end_id=2)
    got = token_files.read_token_file(spark, f"{tmp_path}/t").orderBy("doc_id").collect()
    plain = Tokenizer.from_file(vocabulary)
    want = [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert [row["ids"] for row in got] == want
    assert [row["start"] for row in got] == [sum(map(len, want[:k])) for k in range(len(want))]
    sums = token_files.token_checksums(spark, f"{tmp_path}/t").orderBy("doc_id").collect()
    assert [row["ids_crc32"] for row in sums] == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in want]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = prose(rng, rng.choice([7, 40, 90]))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY)
            texts.append(" ".join(copy))
    texts += ["a b", "A  b", None, "", " "]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = near_duplicates.near_duplicates(spark, documents(spark, texts), 85).orderBy("doc_id").collect()
    assert [row["n_shingles"] for row in got] == [len(s) for s in sets]
    assert [row["component_id"] for row in got] == group


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(1)
    for percent in (80, 85, 95):
        distance = near_duplicates.allowed_distance(percent)
        one = rng.integers(0, 1 << 16, (200, near_duplicates.SLOTS)).astype(np.uint64)
        other = one.copy()
        for row in other:
            row[rng.choice(near_duplicates.SLOTS, distance, replace=False)] ^= np.uint64(1)
        keys = near_duplicates.chunk_keys(one, distance) == near_duplicates.chunk_keys(other, distance)
        assert keys.any(axis=1).all()


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SIGNATURES, 4])
def test_documents_that_share_a_passage_are_no_family(spark, monkeypatch, block):
    rng = random.Random(6)
    passage = " ".join(prose(rng, 60))
    texts = [f"{passage} {' '.join(prose(rng, 45))}" for _ in range(40)]
    texts += [f"{text} once" for text in texts[:3]]
    largest, links = [], near_duplicates._links

    def seen(spark, sets, percent):
        largest.extend(row["count"] for row in sets.groupBy("family").count().collect())
        return links(spark, sets, percent)

    monkeypatch.setattr(near_duplicates, "_links", seen)
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", block)
    got = near_duplicates.near_duplicates(spark, documents(spark, texts)).orderBy("doc_id").collect()
    assert [row["component_id"] for row in got] == [*range(40), 0, 1, 2]
    assert max(largest) < 10


def test_changed_benchmark_passage_is_found(spark):
    rng = random.Random(9)
    item = prose(rng, 30)
    changed = list(item)
    changed[4], changed[17] = "other", "words"
    noise = [" ".join(f"{w}{rng.randrange(99)}x" for w in prose(rng, 60)) for _ in range(4)]
    texts = [*noise, f"{noise[0]} {' '.join(changed).upper()}, {noise[1]}"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short")], "item_id long, text string")
    got = decontamination.contaminated(spark, documents(spark, texts), items).collect()
    assert [(row["doc_id"], row["item_id"], row["agreeing"]) for row in got] == [(4, 1, 28)]


def test_short_benchmark_items_and_a_changed_first_word_are_found(spark):
    nine = "balor konem midus tuvik repar sagon tates korin lorem"
    texts = [f"Dus vik other {nine[6:]} gon", "Gon balor, konem midus. Dus", "balor konem other midus", "Tates", None]
    items = spark.createDataFrame([(1, nine), (2, "Balor konem midus"), (3, "tates"), (4, "")], "item_id long, text string")
    got = decontamination.contaminated(spark, documents(spark, texts), items).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 8, 9), (0, 3, 1, 1), (1, 2, 3, 3), (3, 3, 1, 1)]


def test_license_lines(spark):
    got = licenses.license_notices(spark, documents(spark, ["text\nReleased under the MIT license", "no licence here", None])).collect()
    assert [(row["doc_id"], row["line"], row["license"]) for row in got] == [(0, 1, "MIT")]


def test_license_line_of_exactly_the_least_likeness(spark):
    got = licenses.license_notices(spark, documents(spark, ["2024 All rights reserved."])).collect()
    assert [(row["doc_id"], row["line"], row["license"]) for row in got] == [(0, 0, "all-rights-reserved")]


def test_license_texts_wrapped_and_inside_lines(spark):
    texts = dict.fromkeys(license for license, _ in licenses.NOTICES) | dict(licenses.NOTICES)
    wrapped = ["Balor konem", *(f" * {line}" for line in textwrap.wrap(texts["MIT"], 60)), "midus tuvik of the"]
    bsd = ["repar of the", *textwrap.wrap(texts["BSD-3-Clause"].replace("copyright holder nor", "Balor Konem Midus Inc nor"), 50)]
    docs = ["Copyright 2020 Foo Inc. All rights reserved.", "\n".join(wrapped), "\n".join(bsd),
            "Sagon\nReleased under\nthe MIT License. Tates", f"Lor nem {' '.join(texts['GPL-3.0'].split())} dus vik", texts["BSD-2-Clause"].strip()]
    got = {}
    for row in licenses.license_notices(spark, documents(spark, docs)).collect():
        got.setdefault(row["doc_id"], {})[row["line"]] = row["license"]
    assert got == {
        0: {0: "all-rights-reserved"}, 1: dict.fromkeys(range(1, len(wrapped) - 1), "MIT"), 2: dict.fromkeys(range(1, len(bsd)), "BSD-3-Clause"),
        3: {1: "MIT", 2: "MIT"}, 4: {0: "GPL-3.0"},
        5: {k: "BSD-2-Clause" for k, line in enumerate(docs[5].split("\n")) if line}}


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    docs = documents(spark, [" ".join(prose(rng, rng.randrange(5, 40))) for _ in range(900)])
    rows = mixing.mix_sources(spark, docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(spark, docs.repartition(5)).collect()))
    for source in ("a", "b", None):
        mine = [row for row in rows if row["source"] == source]
        assert abs(sum(row["taken"] for row in mine) - mine[0]["target"]) <= 40
        assert all(row["taken"] <= 2 * row["size"] for row in mine)
    assert mixing.source_targets([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 250 / 3, 500 / 3])


def test_mix_draws_documents_by_their_importance(spark):
    rng = random.Random(5)
    docs = documents(spark, [" ".join(prose(rng, 20)) for _ in range(6000)])
    docs = docs.withColumn("source", F.lit("a"))
    weight = F.when(F.col("doc_id") % 3 == 0, 3.0).when(F.col("doc_id") % 3 == 1, 1.0)
    rows = mixing.mix_sources(spark, docs, share=0.2, importance=weight).collect()
    drawn = [sum(row["copies"] for row in rows if row["doc_id"] % 3 == k) / 2000 for k in range(3)]
    assert drawn == pytest.approx([0.45, 0.15, 0], abs=0.04)
    assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= 20


def test_mix_of_rows_without_id_meets_the_target(spark):
    rng = random.Random(6)
    docs = documents(spark, [" ".join(prose(rng, rng.randrange(5, 40))) for _ in range(900)]).withColumn(
        "doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    rows = mixing.mix_sources(spark, docs).collect()
    for source in ("a", "b", None):
        mine = [row for row in rows if row["source"] == source]
        assert abs(sum(row["taken"] for row in mine) - mine[0]["target"]) <= 40


def test_top_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = np.round(rng.normal(size=(3000, 8)), 1)
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(9000, None), (9100, [float("nan")] * 8), (9200, [None] * 8), (9300, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_vectors.top_vectors(spark, frame, frame.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    whole = np.floor(points * 1024).astype(np.int64)
    want = []
    for query in range(0, 3000, 100):
        score = whole @ whole[query]
        best = [k for k in np.lexsort((np.arange(3000), -score)) if k != query][:10]
        want += [(query, rank + 1, k, score[k]) for rank, k in enumerate(best)]
    assert [tuple(row) for row in got] == want


def test_repeated_sentences_are_cut_out(spark):
    shared = "Balor konem midus tuvik repar sagon tates."
    texts = [f"Début first. {shared}", f"Other é words here. {shared} Rest", "Too short.", "Too short."]
    docs = documents(spark, texts)
    repeats = repeated_units.repeated_units(spark, docs)
    found = sorted((row["doc_id"], texts[row["doc_id"]][row["start"] : row["end"]], row["first_doc_id"]) for row in repeats.collect())
    assert found == [(1, shared, 0), (3, "Too short.", 2)]
    left = {row["doc_id"]: row["text"] for row in repeated_units.without_repeats(docs, repeats).collect()}
    assert left == {0: texts[0], 1: "Other é words here.  Rest", 2: texts[2], 3: ""}


def test_rows_that_share_an_id_repeat_each_other(spark):
    line, other = "Balor konem midus tuvik", "Repar sagon tates"
    rows = [(1, line), (1, line), (1, f"{other}\n{line}"), (2, f"{other}\n{other}"), (None, line)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, row string")
    repeats = repeated_units.repeated_units(spark, docs)
    assert sorted((r["doc_id"], r["start"], r["own_copy"]) for r in repeats.collect()) == [
        (1, 0, True), (1, 18, False), (2, 0, False), (2, 18, False)]
    left = sorted(r["text"] for r in repeated_units.without_repeats(docs, repeats).collect())
    assert left == sorted([line, line, f"{other}\n", "\n", line])


def test_short_lines_repeat_and_short_sentences_inside_a_line_do_not(spark):
    texts = ["Share this\nBalor konem. Midus tuvik", "Repar sagon\n share THIS \n\nTates. Midus tuvik", "Midus tuvik repar. Balor konem."]
    got = repeated_units.repeated_units(spark, documents(spark, texts)).collect()
    assert [(row["doc_id"], texts[row["doc_id"]][row["start"] : row["end"]], row["first_doc_id"]) for row in got] == [(1, "share THIS", 0)]


def test_lines_of_several_sentences_repeat_whole(spark):
    line, long = "Balor konem. Midus tuvik! Repar sagon.", "Tates balor konem midus tuvik repar sagon. Dus vik."
    texts = [f"{line}\n{long}", f"Korin\n{line}\n{long}\nLorem"]
    docs = documents(spark, texts)
    repeats = repeated_units.repeated_units(spark, docs)
    assert sorted(texts[1][row["start"] : row["end"]] for row in repeats.collect()) == sorted([line, long, long[:-9]])
    left = {row["doc_id"]: row["text"] for row in repeated_units.without_repeats(docs, repeats).collect()}
    assert left == {0: texts[0], 1: "Korin\n\n\nLorem"}


def test_language_and_swapped_terms(spark):
    texts = ["the cat and the dog are here", "der Hund und die Katze sind hier"] * 20
    rows = [(k, t, "en" if k % 2 == 0 else "de") for k, t in enumerate(texts)]
    model = language.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = language.identify_languages(spark, documents(spark, ["and the dog", "und die Katze", None, "12 !"]), model).orderBy("doc_id")
    assert [row["lang_pred"] for row in got.collect()] == ["en", "de", "und", "und"]


def test_neutral_mentions_score_lower_with_agreement(spark):
    rng = random.Random(8)
    attacks = [" ".join([*prose(rng, 8), "muslims", "awful"]) for _ in range(150)]
    neutral = [" ".join([*prose(rng, 8), "christians"]) for _ in range(150)]
    docs = documents(spark, attacks + neutral)
    labels = spark.createDataFrame([(k, int(k < 150)) for k in range(300)], "doc_id long, toxic int")
    mention = documents(spark, ["muslims live here"])
    scores = [toxicity.score_toxicity(spark, mention, toxicity.train_toxicity(spark, docs, labels, a)).first()["score"] for a in (0.0, 2.0)]
    assert scores[1] < scores[0]


def test_held_out_quality_and_toxicity(spark, sf001):
    from shipflow.llm import quality

    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    for job, label in ((quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")):
        rows = job(spark, sf001).where("held_out").join(labels, "doc_id").collect()
        assert np.mean([row["predicted"] == row[label] for row in rows]) > 0.85


def test_odd_and_empty_rows_have_defined_results(spark):
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    weights = np.zeros(text_classifier.BUCKETS, np.float32)
    for docs in (odd(spark), odd(spark).limit(0)):
        n = docs.count()
        assert near_duplicates.near_duplicates(spark, docs).count() == n
        assert [row["doc_id"] for row in decontamination.contaminated(spark, docs, items).collect()] == ([5] if n else [])
        assert licenses.license_notices(spark, docs).count() == 0
        assert mixing.mix_sources(spark, docs).count() == n
        assert repeated_units.repeated_units(spark, docs).count() == 0
        assert text_classifier.score(spark, docs, weights, lower=True, frequencies=False).count() == n
        assert language.identify_languages(spark, docs, language.train_languages(docs)).count() == n
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_vectors.top_vectors(spark, empty, empty).count() == 0


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 60")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() == docs.count() > 0


def test_pipeline_stages_on_odd_rows(spark, sf001):
    rng = random.Random(8)
    schema = "doc_id long, text string, lang string, source string, n_chars int, _copies int, score string, lang_pred string, copies int"
    texts = [" ".join(prose(rng, 60)) for _ in range(8)]
    passage = spark.read.parquet(f"{sf001}/benchmark.parquet").where("text is not null").first()["text"]
    # Made up: null ids, an id with two texts, a row twice, and a benchmark passage under the id of a clean text.
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[4]), (2, texts[4]), (3, texts[5]), (3, passage), (4, texts[6]),
            (5, None), (6, ""), (7, "!?")]
    docs = spark.createDataFrame([(k, text, "en", "s", 0, 5, "own", "own", 5) for k, text in rows], schema)
    kept = [sorted((row["doc_id"] or 0, row["text"] or "") for row in stage(spark, docs, sf001).collect())
            for _, stage in corpus_pipeline.STAGES[:-1]]
    rows = [(k or 0, text or "") for k, text in rows]
    assert kept[0] == sorted(row for row in rows if row[1] not in ("", "!?"))
    assert kept[1] == sorted(set(rows))
    assert kept[2] == sorted(row for row in rows if row[1] != passage)
    assert len(kept[3]) > len(rows) // 2 and set(kept[3]) <= set(rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns
        assert {row["score"] for row in out.collect()} == {"own"}
        assert stage(spark, docs.limit(0), sf001).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() == len(rows)
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), sf001).count() == 0
