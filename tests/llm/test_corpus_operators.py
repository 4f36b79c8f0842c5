"""Each corpus operator against a plain computation, on small tables with odd rows."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from roadwatch.llm.components import connected_components
from roadwatch.llm.encoding import Encoder, read_tokenizer
from roadwatch.llm.key_index import build_index, find
from roadwatch.llm.licenses import scan_licenses
from roadwatch.llm.line_dedup import remove_repeated_passages
from roadwatch.llm.near_dedup import near_duplicates
from roadwatch.llm.packing import pack_documents
from roadwatch.llm.pieces import PieceModel, decode_pieces, encode_pieces
from roadwatch.llm.section_tokens import count_section_tokens
from roadwatch.llm.token_shards import find_documents, read_shards, write_shards
from roadwatch.llm.toxicity import best_segments, fit_toxicity, score_toxicity
from roadwatch.llm.vector_dedup import near_duplicate_vectors

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, score string, doc string"
#: Texts made up for these tests: nothing, white space, one word, other scripts, a special token, and a very long one.
ODD = [None, "", " ", "\n\n", "word", "a  b\n c\t", "日本語 のテスト 😀", "x <|endoftext|> y", "long " * 30_000]


def documents(spark, texts, lang="en"):
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, lang, "kept", None) for i, t in enumerate(texts)] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed, words=200, vocabulary=3000):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(words))


def test_encoder_gives_the_ids_of_the_whole_text():
    encoder, r = Encoder(read_tokenizer(BPE)), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "Bé", "'s", ",", ".", "1", "日", "<|endoftext|>", "\x1c", "\x85", "​"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(14))) for _ in range(5000)]
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.ids(texts)] == expected


def test_key_index_finds_every_key_and_no_other():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 20_000))
    index = build_index(keys, np.arange(len(keys)))
    assert (find(index, keys) == np.arange(len(keys))).all()
    assert (find(index, keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
    assert len(find(build_index(keys[:0], keys[:0]), keys[:3])) == 3


def test_token_shards_read_back_in_key_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roadwatch.llm.token_shards.SHARD_BYTES", 200)
    docs = documents(spark, ODD + [prose(k) for k in range(20)])
    write_shards(docs.unionByName(docs.where("doc_id = 4")), f"file://{tmp_path}/shards", BPE, end_id=2)
    tokenizer, start, expected = Tokenizer.from_file(BPE), 0, []
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for key, text in sorted(rows + [(4, "word")], key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = read_shards(spark, f"file://{tmp_path}/shards").collect()
    assert sorted((tuple(r)[:4] for r in found), key=lambda r: r[1]) == expected
    wanted = spark.createDataFrame([(6,), (4,), (999,), (None,)], "k long")
    looked_up = {r.key: r.ids for r in find_documents(spark, f"file://{tmp_path}/shards", wanted).collect()}
    assert looked_up == {k: tokenizer.encode(ODD[k], add_special_tokens=False).ids + [2] for k in (4, 6)}


def test_packing_loses_no_token_and_pads_nothing(spark):
    docs = documents(spark, ODD + [prose(k, 40 + 9 * k) for k in range(60)])
    pieces = pack_documents(docs, BPE, end_id=0, length=128).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.key].append((p.start, p.length, bytes(p.ids)))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    tokenizer = Tokenizer.from_file(BPE)
    for r in docs.collect():
        joined = np.frombuffer(b"".join(i for _, _, i in sorted(by_doc[r.doc_id])), "<u4").tolist()
        assert joined == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at & (at - 1) == 0 and at <= 128


def test_pieces_score_best_and_decode_to_the_same_text(spark):
    with open(PIECES, "rb") as f:
        model = PieceModel(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    normal = {library.id_to_piece(i): library.get_score(i) for i in range(library.vocab_size()) if not library.is_byte(i)}
    for word in set(prose(1).split()) | set("the straße called élégant thousands of unbelievable information".split()):
        text = "▁" + word
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[k] + normal.get(text[k:end], -1e12) for k in range(end)))
        pieces = [library.id_to_piece(i) for i in model.best(text)]
        assert "".join(pieces) == text and sum(normal[p] for p in pieces) == best[-1]
    docs = documents(spark, ODD)
    assert all(r.decoded == (r.text or "") for r in decode_pieces(encode_pieces(docs, PIECES), PIECES).collect())


def test_section_counts_add_up_to_the_document(spark):
    docs = documents(spark, ODD + ["one\ntwo\n\n\nthree é"])
    for rule in ("first", "last"):
        total = collections.Counter()
        for r in count_section_tokens(docs, BPE, ["text", "score"], crossing=rule).collect():
            total[r.doc_id] += r.n_tokens
        tokenizer = Tokenizer.from_file(BPE)
        for r in docs.collect():
            text = (r.text or "") + "\n" + (r.score or "")
            assert total[r.doc_id] == len(tokenizer.encode(text, add_special_tokens=False).ids)
    lines = count_section_tokens(docs.where("doc_id = 9"), BPE, ["text"]).orderBy("line").collect()
    assert [r.n_chars for r in lines] == [4, 4, 1, 1, 7]


def test_near_duplicates_equal_an_exact_comparison(spark):
    r, texts = random.Random(3), list(ODD)
    for family in range(12):
        words = prose(family, 120).split()
        texts.append(" ".join(words))
        for _ in range(r.choice([1, 2, 30])):  # more than a small node holds
            copy = list(words)
            for _ in range(r.randrange(5)):
                copy[r.randrange(len(copy))] = f"new{r.randrange(10_000)}"
            texts.append(" ".join(copy).upper())
    texts += ["two words", "Two  words"]
    docs = documents(spark, texts)
    found = {x.doc_id: x for x in near_duplicates(docs, shingle=3, percent=85).collect()}
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append(set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if x and 100 * both >= 85 * (len(x) + len(sets[j]) - both) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if k == high else k for k in root]
    assert {i: (found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(texts))} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))
    }
    assert found[None].kept


def test_documents_at_the_threshold_stay_in_a_large_family(spark):
    r, base = random.Random(8), [f"w{i}" for i in range(1000)]

    def copy(changes):
        words = list(base)
        for at in r.sample(range(5, 995, 6), changes):
            words[at] = f"new{r.random()}"
        return " ".join(words)

    # Forty copies are nearly equal; each of the others is similar to these only, by 0.81.
    texts = [copy(1) for _ in range(40)] + [copy(20) for _ in range(100)]
    found = near_duplicates(documents(spark, texts), shingle=5, percent=80).where("doc_id is not null").collect()
    assert [x.doc_id for x in found if x.component_id != 0] == []


def test_near_vectors_are_found_and_counted(spark):
    r = np.random.default_rng(4)
    base = r.normal(size=(400, 32))
    near = base + r.normal(size=base.shape) * np.linalg.norm(base, axis=1, keepdims=True) / np.sqrt(32) * 0.33
    vectors = [v.tolist() for v in (*base, *near, base[0], base[0])]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, i % 2 if i < 800 and i >= 400 and i % 7 == 0 else 0) for i, v in enumerate(vectors)]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000, base[1].tolist(), None), (None, base[1].tolist(), 0)]
    found = {x.vec_id: x for x in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([x[2] for x in rows[: len(vectors)]])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    counts = np.array([found[i].n_links for i in range(len(vectors))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.9 * linked.sum() > 100
    assert found[800].component_id == 0 and not found[800].kept and counts[0] >= 2
    assert all(found[2000 + i].n_links == 0 for i in range(5)) and found[2006].component_id == 2005
    assert found[3000].n_links == 0 and found[None].kept


def test_links_within_a_large_group_of_near_vectors_are_found(spark):
    r = np.random.default_rng(6)
    group = r.normal(size=64) + r.normal(size=(4000, 64)) * 0.23  # cosines about 0.95
    vectors = np.concatenate([group, r.normal(size=(6000, 64))])
    rows = [(i, v, 0) for i, v in enumerate(vectors.tolist())]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    unit = group / np.linalg.norm(group, axis=1, keepdims=True)
    links = int((unit @ unit.T >= 0.93).sum()) - len(group)
    assert 0.99 * links <= sum(x.n_links for x in found.select("n_links").collect()) <= links


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(50)] + [(300, 301), (301, 302), (302, 300), (400, 400)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(61)}, 100: 100, **{200 + i: 100 for i in range(50)}, **dict.fromkeys((300, 301, 302), 300)}


def test_best_segments_are_maximal():
    r = random.Random(5)
    for _ in range(300):
        scores = [r.choice([-3, -2, -1, 1, 2, 3]) for _ in range(r.randrange(1, 12))]

        def split(low, high):  # the best segment, then the same on either side
            best = max(((sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
            return [] if best[0] <= 0 else split(low, best[2]) + [best[0]] + split(best[3], high)

        assert sorted(s for *_, s in best_segments(list(range(len(scores))), scores, 0.0)) == sorted(split(0, len(scores)))


def test_toxic_texts_score_high_on_unseen_documents(spark):
    # Insults made up for the test.
    texts = [prose(k, 150) for k in range(300)]
    toxic = [k % 3 == 0 for k in range(300)]
    texts = [t.replace(" ", " blorg snarf ", 3) if bad else t for t, bad in zip(texts, toxic)]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(k, int(toxic[k])) for k in range(200)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((scored[k].score >= 0.7) == toxic[k] for k in range(300))
    assert scored[0].passages and all(0 <= r.score <= 1 for r in scored.values()) and scored[301].score < 0.5
    blind = score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).select("score").distinct()
    assert blind.count() >= 1


def test_repeated_passages_stay_once(spark):
    def lines(seed, n):
        return [prose(f"{seed}-{k}", 25) for k in range(n)]

    passage = lines("shared", 4)
    texts = ["\n".join(["Hello."] + lines(k, 3) + (passage if k % 2 else []) + lines(k + 100, 2)) for k in range(20)] + ODD
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for k, text in enumerate(texts):
        gone = 4 if k % 2 and 1 < k < 20 else 0
        expected = "\n".join(x for x in text.split("\n") if x not in passage) if gone else text
        assert (found[k].text, found[k].removed_lines) == (expected, gone)
    assert found[None].text == "no id" and found[3].score == "kept"


def test_lines_of_different_documents_are_no_passage(spark):
    for k in range(6):
        a, b, long = prose(f"a{k}", 25), prose(f"b{k}", 25), prose(f"c{k}", 60)
        texts = [f"{prose(1, 9)}\n{a}\n{prose(2, 9)}", f"{b}\n{prose(3, 9)}", f"{a}\n{b}", f"x\n{a}\n{b}", long, f"{prose(4, 9)}\n{long}\ny"]
        found = {r.doc_id: r.removed_lines for r in remove_repeated_passages(documents(spark, texts)).collect()}
        assert found[0] == found[1] == found[2] == found[4] == 0  # a and b are new together in the third
        assert found[3] in (0, 2) and found[5] in (0, 1)  # a short passage may go unnoticed, but never in part


def test_license_names_and_identifiers(spark):
    expected = {
        "SPDX-License-Identifier: Apache-2.0": "apache", "// SPDX-License-Identifier: MPL-2.0": "mpl", "Licensed as BSD-3-Clause": "bsd",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense", "CC0 1.0 Universal": "cc0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": "epl",
        "under the terms of the GNU Lesser General Public License as published": "gpl,lgpl",
        "BSD 2 or 2 clause": "", "the license identifier of MIT": "", "this is free software in the public domain": "",
    }
    found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, list(expected))).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_license_phrases_equal_a_plain_search(spark):
    r = random.Random(8)
    texts = [r.choice([" ", "-", "\n"]).join(r.choice(["MIT", "license", "apache", "General", "public", "é"]) for _ in range(r.randrange(60))) for _ in range(80)]
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    found = {row.doc_id: row for row in scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = sorted((at, label) for label, phrase in phrases.items() for at in range(len(words)) if words[at : at + len(phrase)] == phrase)
        starts = [at for at, _ in places]
        assert tuple(found[i])[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def test_license_phrases_and_notices(spark):
    texts = [
        "Released under the MIT License. Not the MIT-License? The mit\nlicense!", "GNU General Public License, or general public", "mit é license",
        "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the following conditions are met:",
        *ODD,
    ]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in scan_licenses(docs.unionByName(docs.where("doc_id = 1"))).collect()}
    assert tuple(found[0])[1:7] == (12, 3, 3, 10, "mit", "mit") and found[0].score == 1
    assert tuple(found[1])[2:7] == (1, 1, 1, "gpl", "gpl")
    assert tuple(found[2])[2:7] == (0, None, None, "", "")
    assert found[3].labels == "bsd" and found[3].base_labels == "" and 0.8 < found[3].score < 1
    assert len(found) == len(texts) + 1


def test_creative_commons_notices_in_their_usual_wording(spark):
    expected = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "licensed under the Creative Commons Attribution-Share Alike 3.0 Unported license": "cc-by-sa",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        "distributed under the terms of the Creative Commons Attribution License": "cc-by",
        "Licensed under CC BY 3.0": "cc-by",
        "Text under CC BY-SA 4.0, pictures under CC-BY-NC-ND-2.0": "cc-by-nc-nd,cc-by-sa",
        "Creative Commons Attribution is one of several licenses": "",
        # Each "Z" moves what follows by one word.
        "You may not use this file except in compliance with the license. You may obtain Z a copy Z of the license at": "apache",
    }
    found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, list(expected))).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())
