"""Training-data operators on small rows built here, against brute force, exact round
trips and held-out labels.  All texts, insults included, are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from vitrine.llm import bpe, fingerprints, hamming, language_model, licences, mixing, near_duplicates, quality, toxicity, warc
from vitrine.llm.language_model import score_documents

DOCUMENTS = "doc_id long, text string, source string, score double, node long, bucket string"
RNG = random.Random(7)
WORDS = ["".join(RNG.choices("abcdefghijklmnoprstuvw", k=RNG.randint(2, 9))) for _ in range(600)]


def prose(seed: int, size: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(size)).capitalize() + "."


def table(spark, texts, sources=None):
    """Rows with columns named like the operators' own intermediate ones."""
    rows = [(i, t, sources[i] if sources else "a", 0.5, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD = [None, "", " \n\t ", "one", "Ünï çødé 漢字 🎉", "word " * 40_000, "word " * 40_000]


def classes_by_brute_force(texts):
    """For each text the smallest place among those connected to it by similarities of 0.8 or more."""
    def runs(text):
        words = (text or "").lower().split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))

    bags = [runs(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            either = (bags[i] | bags[j]).total()
            if (not either) or (bags[i] & bags[j]).total() / either >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_match_brute_force(spark):
    texts = [prose(i) for i in range(12)]
    draw = random.Random(1)
    for i in range(12):
        words = texts[i].split()
        for _ in range(draw.choice([1, 2, 4, 8])):
            words[draw.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += [texts[0].upper(), texts[3] + " " + prose(99, 60), "a b", "a b", "a c", None, "", " "]

    root = classes_by_brute_force(texts)
    found = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))
    kept = near_duplicates.without_near_duplicates(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    assert kept.columns == table(spark, texts).columns


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(0)
    keys = draw.integers(0, 2 ** 63, 300).astype(np.uint64)
    one, two = draw.integers(1, 9, 200), draw.integers(1, 9, 200)
    bags = [dict(zip(keys[:200].tolist(), one)), dict(zip(keys[100:].tolist(), two))]
    shared = sum(min(bags[0][k], bags[1][k]) for k in bags[0].keys() & bags[1].keys())
    truth = shared / (one.sum() + two.sum() - shared)
    made = near_duplicates.signatures(np.r_[keys[:200], keys[100:]], np.repeat([0, 1], 200), np.r_[one, two], 2)
    assert abs((made[0] == made[1]).mean() - truth) < 0.07


def test_large_group_of_near_copies_is_one_class(spark):
    base = prose(5, 200).split()
    texts = [" ".join(base[:i] + ["edit"] + base[i + 1:]) for i in range(150)]
    assert {r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()} == {0}


def test_unlike_near_copies_in_one_group_match_brute_force(spark):
    base, draw, texts = prose(6, 240).split(), random.Random(2), []
    for i in range(100):
        words = list(base)
        for place in draw.sample(range(240), draw.choice([2, 4, 6, 9, 14])):
            words[place] = f"edit{draw.randrange(3)}"
        texts.append(" ".join(words))
    root = classes_by_brute_force(texts)
    assert 5 < len(set(root)) < 95
    found = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))


def test_near_copies_below_the_threshold_are_rarely_compared(spark, monkeypatch):
    base, compared, compare = prose(7, 200), [], near_duplicates._compared
    texts = [base + "".join(f" own{i}x{k}" for k in range(30)) for i in range(150)]

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_compared", counting)
    found = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i for i in range(150)}
    assert 0 < sum(compared) < 20 * len(texts)


def test_each_near_duplicate_link_is_settled_once(spark, monkeypatch):
    base, draw, texts, found, settled = prose(6, 240).split(), random.Random(2), [], [], []
    compare, settle = near_duplicates._compared, near_duplicates.components
    for i in range(100):
        words = list(base)
        for place in draw.sample(range(240), draw.choice([2, 4, 6, 9, 14])):
            words[place] = f"edit{draw.randrange(3)}"
        texts.append(" ".join(words))

    def comparing(*args):
        links = compare(*args)
        found.append(links.count())
        return links

    def settling(edges):
        settled.append(edges.count())
        return settle(edges)

    monkeypatch.setattr(near_duplicates, "_compared", comparing)
    monkeypatch.setattr(near_duplicates, "components", settling)
    classes = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in classes} == dict(enumerate(classes_by_brute_force(texts)))
    assert len(found) > 1 and found[0] and settled == found


def test_byte_bpe_equals_reference_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = bpe.read_ranks(path)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(tokens)})
    texts = [*ODD, prose(1), "<|endoftext|> it's 12345\r\n\r\n   x y", "\x00\x01▁", "a" * 30_000]
    rows = table(spark, texts).withColumn("ids", bpe.encode(F.col("text"), tokens)).withColumn(
        "back", bpe.decode(F.col("ids"), tokens)).collect()
    for row in rows:
        assert row.ids == known.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_mix_meets_targets_and_repeats(spark):
    texts = [prose(i, 5 + i % 90) for i in range(900)] + [None, ""]
    sources = ["a" if i % 3 else f"s{i % 7}" for i in range(900)] + [None, "empty"]
    documents = table(spark, texts, sources)
    plan = mixing.mixing_plan(documents).join(documents.select("doc_id", "source"), "doc_id").collect()
    sizes, targets, taken = Counter(), {}, Counter()
    for r in plan:
        assert r.size == len((r_text := texts[r.doc_id] or "").split()) and r.taken <= 3 * r.size, r_text
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert all(0 <= t <= 1 for t in r.times) and r.times == sorted(r.times)
    total, weights = sum(sizes.values()), {}
    for place, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        weights[source] = (5, 2, 1)[place % 3]
    full = {s for s in sizes if not sizes[s]}
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s in sizes if s not in full and level * weights[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    for source, size in sizes.items():
        want = 3 * size if source in full else level * weights[source]
        assert targets[source] == pytest.approx(want) and abs(taken[source] - want) <= 60
    again = mixing.mixing_plan(documents.repartition(5)).collect()
    assert {r.doc_id: r.times for r in again} == {r.doc_id: r.times for r in plan}
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.count() == sum(len(r.times) for r in plan)


def test_language_model_counts_and_probabilities(spark):
    texts = [prose(i, 60) for i in range(80)] + ODD[:5] + ["Word word"]
    rows = score_documents(table(spark, texts), F.crc32(F.col("doc_id").cast("string")) % 7 != 2).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for t in texts]
    seen = Counter(w for i, ws in enumerate(tokens) if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    size, types = seen.total(), len(seen)
    assert len(rows) == len(texts)
    for r in rows:
        mine = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(seen[w] > 0 for w in mine), size)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (size + types + 1)) for w in mine))
        assert r.score < 0
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_learns_from_all_blocks(spark, monkeypatch):
    documents = table(spark, [prose(i, 20 + i) for i in range(60)])
    whole = {r.doc_id: r.score for r in score_documents(documents, F.lit(True)).collect()}
    monkeypatch.setattr(language_model, "BLOCK_ROWS", 4)
    parts = {r.doc_id: r.score for r in score_documents(documents, F.lit(True)).collect()}
    assert parts == pytest.approx(whole)


def test_classifiers_tell_held_out_texts(spark):
    texts, toxic, good = [], [], []
    for i in range(240):
        words = prose(i).split()
        bad, junk = i % 3 == 0, i % 4 == 0
        if bad:
            words[i % 100:i % 100] = ["nitwitted"] * 2
        texts.append(" | ".join(words) if junk else " ".join(words))
        toxic.append(int(bad))
        good.append(int(not junk))
    documents = table(spark, texts + ODD)
    labels = spark.createDataFrame([*((i, good[i], toxic[i]) for i in range(160)), (None, 1, 1), (161, None, None)],
                                   "doc_id long, quality int, toxic int")
    bad = toxicity.fit_toxicity(documents, labels, per_class=100)
    fine = quality.fit_quality(documents, labels, per_class=100)
    rows = documents.select("doc_id", toxicity.toxicity_score(F.col("text"), bad).alias("bad"),
                            quality.quality_score(F.col("text"), fine).alias("fine")).collect()
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.bad <= 1 and 0 <= r.fine <= 1 for r in rows)
    held_out = [r for r in rows if 161 < r.doc_id < 240]
    assert np.mean([(r.bad >= 0.3) == toxic[r.doc_id] for r in held_out]) > 0.95
    assert np.mean([(r.fine >= 0.7) == good[r.doc_id] for r in held_out]) > 0.95
    nothing = labels.limit(0)
    assert quality.fit_quality(documents, nothing).prior == 0.5
    score = toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(documents, nothing))
    assert documents.select(score).first()[0] == pytest.approx(0.5)


def test_quality_tells_texts_by_their_words(spark):
    """Both kinds are plain lower-case words, made up for the test; the last ones have no spaces."""
    def drawn(i):
        pool, draw = (WORDS[:400] if i % 3 else WORDS[200:]), random.Random(i)
        if i % 5:
            return " ".join(draw.choice(pool) for _ in range(120))
        return "".join(chr(0x4E00 + draw.randrange(300) + 150 * (i % 3 == 0)) for _ in range(150))

    documents = table(spark, [drawn(i) for i in range(450)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    rows = documents.filter("doc_id >= 300").select("doc_id", quality.quality_score(F.col("text"), model).alias("s"))
    assert np.mean([(r.s >= 0.7) == (r.doc_id % 3 > 0) for r in rows.collect()]) > 0.95


def test_archives_round_trip_and_salvage(spark, tmp_out):
    html = ["<p>a</p>", None, "", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "<p>a</p>", "é\r\n\r\n" * 500, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\n", h, "d") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{tmp_out}/pages")
    rows = warc.resolved(warc.read_archives(spark, f"{tmp_out}/pages")).collect()
    largest = {h or "": i for i, h in enumerate(html)}
    assert len(rows) == len(html)
    for r in rows:
        page = int(r.record_id.removeprefix(warc.PAGE_URN))
        raw = (html[page] or "").encode()
        first = largest[html[page] or ""]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (r.payload_bytes, r.record_type) == (len(raw), "response" if first == page else "revisit")
        assert r.refers_to == (None if first == page else f"{warc.PAGE_URN}{first}")


def record(name: str, payload: bytes) -> bytes:
    return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode() + payload + b"\r\n\r\n"


def test_salvage_goes_on_after_damage():
    """The archives are broken on purpose."""
    import gzip
    parts = [record(f"r{i}", bytes([65 + i]) * 400) for i in range(4)]
    broken = parts[0] + parts[1][:200] + parts[2] + b"noise" + parts[3]
    found = list(warc.salvage(broken))
    assert [r.headers["warc-record-id"] for r in found if not r.error] == ["<r0>", "<r2>", "<r3>"]
    assert [r.size for r in found if r.error] == [200, 5]
    members = [gzip.compress(p) for p in parts]
    members[1] = members[1][:20] + b"\x00" * 10 + members[1][30:]
    found = list(warc.salvage(b"".join(members)))
    assert [r.headers["warc-record-id"] for r in found if not r.error] == ["<r0>", "<r2>", "<r3>"]
    assert any(r.error for r in found) and list(warc.salvage(b"")) == []


def test_salvage_keeps_what_inflates_before_damage():
    """The archives are broken on purpose."""
    import gzip
    draw = random.Random(4)
    packed = gzip.compress(b"".join(record(f"r{i}", draw.randbytes(400)) for i in range(100)))
    checksum = packed[:-8] + bytes([packed[-8] ^ 1]) + packed[-7:]
    found = list(warc.salvage(checksum + gzip.compress(record("next", b"x"))))
    assert [r.headers["warc-record-id"] for r in found if not r.error] == [*(f"<r{i}>" for i in range(100)), "<next>"]
    stream = zlib.compressobj(wbits=31)
    sound = stream.compress(b"".join(record(f"r{i}", draw.randbytes(400)) for i in range(50))) + stream.flush(zlib.Z_FULL_FLUSH)
    found = list(warc.salvage(sound + b"\xff" * 3000 + gzip.compress(record("next", b"x"))))
    assert [r.size for r in found if r.error] == [3000] and sum(not r.error for r in found) == 51


def test_damage_to_a_written_archive_costs_one_record(spark, tmp_out):
    """The archive is broken on purpose."""
    import gzip
    from pathlib import Path
    pages = spark.createDataFrame([(i, f"http://x/{i}", prose(i)) for i in range(50)] + [(50, "http://x/50", "é" * 9_000_000)],
                                  "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{tmp_out}/pages")
    files = [f.read_bytes() for f in Path(tmp_out, "pages").glob("part-*")]
    assert sum(gzip.decompress(f).count(b"WARC/1.1\r\n") for f in files) == 51
    assert sum(not r.error for f in files for r in warc.salvage(f)) == 51
    raw = max(files, key=lambda f: sum(1 for _ in warc.salvage(f)))
    whole = sum(1 for _ in warc.salvage(raw))
    broken = raw[:60] + b"\xff" * 20 + raw[80:]
    assert whole > 1 and sum(not r.error for r in warc.salvage(broken)) == whole - 1


def test_fingerprints_find_edits(spark):
    lines = [prose(i, 30) for i in range(20)]
    edited = lines[:15] + ["changed"] + lines[16:]
    one, two = fingerprints.tree("\n".join(lines)), fingerprints.tree("\n".join(edited))
    assert fingerprints.edited_paragraphs(one, two) == [15]
    assert 0.9 < fingerprints.alike(one, two) < 1 and fingerprints.alike(one, one) == 1
    assert fingerprints.alike(one, fingerprints.tree("")) == 0
    assert len({fingerprints.tree(t) for t in ("", "\n", " ", "a", "a\n", "\na")}) == 6
    got = table(spark, ODD).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    assert [r.f for r in got] == [fingerprints.tree(t or "") for t in ODD]


def test_fingerprints_locate_moved_paragraphs():
    lines = [prose(i, 30) for i in range(20)]
    swapped = [*lines[:9], lines[10], lines[9], *lines[11:]]
    found = fingerprints.edited_paragraphs(*(fingerprints.tree("\n".join(x)) for x in (lines, swapped)))
    assert len(found) == 1 and found[0] in (9, 10)
    draw = random.Random(8)
    for _ in range(200):
        one, two = ([draw.choice("abcd") for _ in range(draw.randint(1, 20))] for _ in range(2))
        common = [[0] * (len(two) + 1) for _ in range(len(one) + 1)]
        for i, x in enumerate(one):
            for j, y in enumerate(two):
                common[i + 1][j + 1] = common[i][j] + 1 if x == y else max(common[i][j + 1], common[i + 1][j])
        out = fingerprints._out_of_order(one, two)
        rest, left = [y for j, y in enumerate(two) if j not in out], iter(one)
        assert len(rest) == common[-1][-1] and all(y in left for y in rest)


def test_licences_are_found_in_long_texts(spark):
    grant = "\n".join(re.findall(r".{1,70}(?:\s|$)", licences.TEMPLATES["MIT"][2]))
    texts = [*ODD, prose(1) + "\n" + "licensed under CC-BY-NC 4.0\n" + prose(2), prose(3) + "\n" + grant,
             "A License to sing, version 3.", licences.TEMPLATES["GPL-3.0"][0]]
    rows = table(spark, texts).select("doc_id", licences.licence_passages(F.col("text")).alias("found")).orderBy("doc_id").collect()
    assert [[p.licence for p in r.found] for r in rows] == [[]] * 7 + [["CC-BY-NC-4.0"], ["MIT"], [], ["GPL-3.0"]]
    assert rows[7].found[0].first_line == 1 and rows[8].found[0].first_line == 1


def licences_of(spark, texts):
    rows = table(spark, texts).select("doc_id", licences.licence_passages(F.col("text")).alias("found"))
    return [[(p.licence, p.first_line, p.last_line) for p in r.found] for r in rows.orderBy("doc_id").collect()]


def test_licence_notices_inside_lines_are_found(spark):
    """The holder is made up."""
    notice = "Copyright (c) 2021 Jane Doe. Released under the MIT License."
    texts = [notice, f"{prose(1)} {notice} {prose(2)}", f"a\n{prose(3)} released under the\nMIT license {prose(4)}",
             "Licensed under the Apache License, Version 1.1."]
    assert licences_of(spark, texts) == [[("MIT", 0, 0)], [("MIT", 0, 0)], [("MIT", 1, 2)], []]


def test_licences_and_versions_are_told_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} Public\n"
           "License as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) "
           "any later version.")
    texts = {
        gnu.format("program", "General", "2"): "GPL-2.0", gnu.format("program", "General", "3"): "GPL-3.0",
        gnu.format("library", "Lesser General", "2.1"): "LGPL-2.1", gnu.format("program", "Affero General", "3"): "AGPL-3.0",
        gnu.format("library", "Lesser General", "3"): "LGPL-3.0", gnu.format("library", "Library General", "2"): "LGPL-2.0",
        "Distributed under the BSD 3-Clause License.": "BSD-3-Clause", "Available under the GPLv2.": "GPL-2.0",
        "Licensed under the Mozilla Public License 2.0": "MPL-2.0", "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0"}
    texts |= {body: name for name, bodies in licences.TEMPLATES.items() for body in bodies}
    found = licences_of(spark, list(texts))
    assert [[p[0] for p in each] for each in found] == [[name] for name in texts.values()]


def test_every_licence_of_a_text_is_found(spark):
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    texts = [both, "\n".join([prose(1), licences.TEMPLATES["ISC"][0], prose(2), *["Licensed under CC BY 4.0."] * 3])]
    assert licences_of(spark, texts) == [[("MIT", 0, 0), ("Apache-2.0", 0, 0)],
                                         [("ISC", 1, 1), *(("CC-BY-4.0", i, i) for i in (3, 4, 5))]]


def test_nearest_codes_equal_exhaustive_search(spark):
    draw = np.random.default_rng(3)
    codes = draw.integers(-2 ** 63, 2 ** 63 - 1, 400)
    codes[200:260] = codes[0]
    codes[260:400] = codes[:140] ^ (1 << draw.integers(0, 62, 140))
    rows = [(i, int(c)) for i, c in enumerate(codes)]
    frame = spark.createDataFrame([*rows, rows[5], (None, 1), (999, None)], "id long, code long")
    found = hamming.nearest_codes(frame, frame.filter("id % 20 = 0"), k=7).orderBy("id", "rank").collect()
    for query in range(0, 400, 20):
        want = sorted((int(np.bitwise_count(np.uint64((int(c) ^ int(codes[query])) & (2 ** 64 - 1)))), i)
                      for i, c in enumerate(codes) if i != query)[:7]
        assert [(r.distance, r.neighbour) for r in found if r.id == query] == want


def test_codes_of_long_vectors_use_every_component(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((300, 150))
    vectors[:, :64] = 1
    frame = spark.createDataFrame([*enumerate(vectors.tolist()), (300, None)], "id long, vector array<double>")
    codes = frame.select("id", hamming.sign_code(F.col("vector")).alias("code"))
    found = hamming.nearest_codes(codes, codes.filter("id < 10"), k=5).orderBy("id", "rank").collect()
    for query in range(10):
        apart = ((vectors > 0) != (vectors[query] > 0)).sum(1)
        want = sorted((int(d), i) for i, d in enumerate(apart) if i != query)[:5]
        assert [(r.distance, r.neighbour) for r in found if r.id == query] == want


def test_empty_tables_give_empty_results(spark):
    none = table(spark, ["x"]).limit(0)
    codes = none.select(F.col("doc_id").alias("id"), F.col("node").alias("code"))
    for result in (near_duplicates.near_duplicate_classes(none), mixing.mixing_plan(none), mixing.mixed_documents(none),
                   score_documents(none, F.lit(True)), hamming.nearest_codes(codes, codes)):
        assert result.count() == 0
