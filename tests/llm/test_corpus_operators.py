"""Each corpus operator against a plain version of the same rule, on small rows made up for the tests."""

import base64
import hashlib
import io
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratavault.llm import decontamination, jaccard_join, language_id, license_scan, line_dedup, packing, quality_rules
from stratavault.llm import sharding, token_counts, warc

WORDS = ("amber basin cedar delta ember flint grove heron inlet jasper kelp lumen mesa north opal pine quartz ridge slate "
         "tundra umber vale willow xenon yarrow zephyr").split()
SCHEMA = "doc_id long, text string, lang string, source string, content string, size int"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Documents with NULLs, repeated rows, near copies, a long text and columns named like the operators' own."""
    texts = [prose(1, 80), prose(1, 80), prose(1, 80) + " extra", prose(2, 90), prose(3, 5000), "", None, "  \n\t ", "one",
             "one two", prose(2, 90) + " and more", "Under the MIT License.\nMIT license, CC BY 4.0", "İ K ÉTÉ Σας ſ <|endoftext|> x",
             "İ\u0323 i\u0323\u0307 \u1e0a\u0323"]
    made = [(i, t, "en", f"site{i % 3}", "x", 1) for i, t in enumerate(texts)]
    return [*made, made[3], (None, "no id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_similar_documents_equal_all_pairs(docs, rows):
    sets = []
    for _, text, *_ in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [r[0] for r in rows]
    want = sorted((str(ids[i]), len(sets[i]), str(min((ids[j] for j in range(len(ids)) if group[j] == group[i] and ids[j] is not None),
                                                        default=None))) for i in range(len(ids)))
    got = jaccard_join.similar_documents(docs, 3, 90).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want
    assert sum(r["first"] for r in got) == len(set(group))


def test_operators_take_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    assert jaccard_join.similar_documents(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert line_dedup.without_boilerplate(none).count() == 0
    assert quality_rules.judged(none, labels).count() == 0
    assert sharding.sharded(none).count() == 0
    assert language_id.identify(none).count() == 0
    assert decontamination.contaminated(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_benchmark_items_are_found_exactly_and_nearly(spark):
    item = prose(7, 50)
    near = " ".join([*item.split()[:-2], "changed"])
    docs = spark.createDataFrame([(1, f"{prose(8, 300)}\n{item.upper()}! {prose(9, 40)}"), (2, prose(10, 400)), (3, near), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, ""), (7, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, items).collect()}
    assert found.keys() == {(1, 5), (3, 5)}
    assert (found[1, 5].start, found[1, 5].similarity) == (300, 1.0) and 0.8 <= found[3, 5].similarity < 1


def test_notices_of_sister_licences_are_told_apart(spark):
    notice = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    rows = [(1, notice.format("program", "")), (2, notice.format("library", "Lesser ")), (3, "under the terms of the GNU General Public License"),
            (4, "under the terms of the GNU Lesser General Public License")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == {1: "gpl", 2: "lgpl", 3: "gpl", 4: "lgpl"}


def test_lines_of_windows_files_are_blank_without_text(spark):
    docs = spark.createDataFrame([(1, "one\r\n\r\n\t\r\ntwo", "s")], "doc_id long, text string, source string")
    assert line_dedup.without_boilerplate(docs).first()["n_lines"] == 2


def test_boilerplate_lines_stay_in_the_first_document(spark):
    docs = spark.createDataFrame([(i, f"own {i}\n shared \n", f"s{i}", 0) for i in range(12)] + [(20, None, "s", 0), (21, "own", None, 0)],
                                 "doc_id long, text string, source string, n_removed int")
    got = {r.doc_id: r for r in line_dedup.without_boilerplate(docs, min_sites=12).collect()}
    assert got[0].text == "own 0\n shared \n" and got[5].text == "own 5\n" and got[5].n_removed == 1
    assert got[20].text is None and got[21].text == "own"
    assert all(r.n_removed == 0 for r in line_dedup.without_boilerplate(docs, min_sites=13).collect())


def test_license_phrases_and_notices(docs):
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (got[11].n_words, got[11].n_base, got[11].first_word, got[11].last_word, got[11].base_labels) == (10, 3, 2, 6, "cc-by,mit")
    assert (got[6].n_words, got[6].n_base, got[6].first_word, got[6].labels) == (0, 0, None, "")
    assert got[7].n_words == 0 and got[9].n_words == 2


def test_repeated_rows_vote_once(spark):
    # The second text, made up for the test, has too little of the notice.
    texts = ["Under the MIT License", "redistribution and use in source and binary things"]
    rows = [(i, t) for i, t in enumerate(texts)] * 2 + [(None, texts[0])] * 3
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_base, r.first_word, r.last_word, r.labels) == ((0, None, None, "") if r.doc_id == 1 else (1, 2, 2, "mit"))


def test_notice_with_an_inserted_word(spark):
    text = ("Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated "
            "documentation files")
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_base, row.labels) == (0, "mit") and row.score < 1


def test_packing_is_whole_and_gapless(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    vocabulary = Tokenizer.from_file(path)
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array([*vocabulary.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        want += [(str(doc_id), a, zlib.crc32(ids[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)]
    got = packing.pack_documents(docs, path, 64).collect()
    assert sorted((str(r.doc_id), r.start, r.ids_crc32) for r in got) == sorted(want)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_very_long_white_space_is_encoded(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    text = "a" + "\n" * 1_200_000 + "b <|endoftext|>"
    want = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids) + 1
    got = packing.token_pieces(spark.createDataFrame([(1, text), (2, "b")], "doc_id long, text string"), path, 2048)
    assert {r.doc_id: r.n for r in got.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()} == {1: want, 2: 2}


def test_local_search_empties_a_bin():
    bins = Counter([(3, 6), (4, 4), (3,)])  # 9, 8 and 3 of 10, which two bins can hold
    left = packing.searched(bins, 10, 2)
    assert sorted(map(len, left.elements())) == [2, 3] and 10 in map(sum, left)


def test_packing_search_leaves_no_exchange_untried():
    def sequences(lengths, capacity):
        start = packing.best_fit(lengths, capacity)
        bins = packing.searched(start.copy(), capacity, packing.fewest_bins(np.array(lengths), capacity))
        assert sorted(n for held in bins.elements() for n in held) == sorted(lengths)
        assert all(sum(held) <= capacity for held in bins)
        return start.total(), bins.total()

    assert sequences([6, 4, 4, 3, 3], 10) == (2, 2)
    # Whole bins are 1034 + 522 + 492 and 532 + 532 + 492 + 492; the search gets there for few and for many pieces alike.
    for times, most in ((10, 16), (4000, 6010)):
        start, left = sequences([1034, 532, 522, 492, 492] * times, 2048)
        assert left <= most < start



def test_token_counts_equal_the_library(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    vocabulary = Tokenizer.from_file(path)
    want = sorted((str(r[0]), len((r[1] or "").encode()), len(vocabulary.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    for frequent in (3, 1000):
        got = token_counts.token_counts(docs, path, frequent).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want


def test_exact_binomial_bound(spark):
    from math import comb
    row = spark.range(1).select(quality_rules._at_most(F.lit(3).cast("long"), F.lit(200).cast("long"), 0.05).alias("p")).first()
    assert row.p == pytest.approx(sum(comb(200, i) * 0.05 ** i * 0.95 ** (200 - i) for i in range(4)))


def test_quality_rejects_only_what_labels_prove(spark):
    good = [(i, prose(i, 60), "en") for i in range(1500)]
    junk = [(2000 + i, " ".join(w + "###$$$" for w in prose(i, 60).split()), "en") for i in range(5)]
    docs = spark.createDataFrame([*good, *junk, (3000, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(1500)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judged(docs, labels).collect()}
    assert all(kept[i] for i in range(1500)) and not any(kept[2000 + i] for i in range(5)) and not kept[3000]


def test_quality_cutoffs_need_few_labels(spark):
    # Made-up junk in a language with 250 good documents, beside one with ten.
    good = [(i, prose(i, 60), "fr" if i < 250 else "es") for i in range(260)]
    junk = [(2000 + i, " ".join(w + "###$$$" for w in prose(i, 60).split()), "fr") for i in range(5)]
    docs = spark.createDataFrame([*good, *junk], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(260)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judged(docs, labels).collect()}
    assert all(kept[i] for i in range(260)) and not any(kept[2000 + i] for i in range(5))


def test_a_rule_that_does_not_suit_a_language_leaves_the_others(spark):
    good = spark.range(1000).selectExpr("'fi' stratum", "50L n_words", "1000L word_chars", "0L n_symbols", "0L n_dup_lines",
                                        "0L n_repeat_words")
    row = quality_rules.risk_controlled_cutoffs(good, 0.02, 0.05).first()
    assert row.long_words is None and row.symbols < 1


def test_shards_are_contiguous_and_even(docs, rows):
    got = sharding.sharded(docs, 4).collect()
    assert len(got) == len(rows)
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    ordered = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    assert ordered == sorted(ordered, key=lambda i: (i is not None, i or 0))


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(i, f"http://a/{i}", f"<p>{prose(i % 7, 30)}</p>" if i % 5 else None) for i in range(60)] + [(None, None, "alone")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(df, f"file://{tmp_path}/archives")
    with open(archives.first()["path"].removeprefix("file://"), "rb") as file:
        assert next(warc.frames(file)).startswith(b"WARC/1.1")  # the file is an archive as it is, in no further compression
    got = warc.read_archives(archives).collect()
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    assert len(got) == len(pages)
    for r in got:
        html = dict((i, h or "") for i, _, h in pages)[r.page_id]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert r.payload_bytes == len(html) and r.refers_to == (None if first[html] == r.page_id else first[html])
        assert r.payload == (html.encode() if r.record_type == "response" else None)


def test_archives_of_other_writers(spark, tmp_path):
    # Records made up in the form that crawlers write.
    def made(kind, record_id, content_type, block, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 2024-05-01T00:00:00Z", *more,
                f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http, body = b"HTTP/1.1 200 OK\r\nServer: x\r\nodd line\r\n\r\n", "<p>été</p>".encode()
    digest = f"WARC-Payload-Digest: sha1:{warc.payload_digest(body)}"
    records = [made("warcinfo", "urn:uuid:1", "application/warc-fields", b"software: crawler\r\n"),
               made("response", "urn:uuid:2", "application/http; msgtype=response", http + body, digest, "WARC-Target-URI: http://a/"),
               made("response", "urn:uuid:3", "application/http;msgtype=response", http + body),
               made("revisit", "urn:uuid:4", "application/http; msgtype=response", http, digest, "WARC-Refers-To: <urn:uuid:2>")]
    with open(tmp_path / "crawl.warc.zst", "wb") as out:
        writer = warc.Writer(out, [])
        for data in records:
            writer.write(data)
    got = {r.record_id: r for r in warc.read_archives(spark.createDataFrame([(f"file://{tmp_path}/crawl.warc.zst",)], "path string")).collect()}
    assert [got[f"urn:uuid:{i}"].record_type for i in (1, 2, 3, 4)] == ["warcinfo", "response", "response", "revisit"]
    assert got["urn:uuid:1"].payload == b"software: crawler\r\n" and got["urn:uuid:2"].url == "http://a/"
    assert got["urn:uuid:2"].payload == got["urn:uuid:3"].payload == body
    assert {got[f"urn:uuid:{i}"].payload_digest for i in (2, 3, 4)} == {warc.payload_digest(body)}
    assert (got["urn:uuid:4"].refers_to_record, got["urn:uuid:4"].payload_bytes, got["urn:uuid:4"].page_id) == ("urn:uuid:2", None, None)
    with pytest.raises(ValueError, match="digest"):
        warc.parsed(made("response", "urn:uuid:5", "application/http", http + b"other", digest))


def test_damaged_archives_are_refused():
    out = io.BytesIO()
    warc.Writer(out, []).write(warc.record(1, "u", b"payload"))
    with pytest.raises(ValueError, match="ends inside a record"):
        list(warc.frames(io.BytesIO(out.getvalue()[:-3])))
    with pytest.raises(ValueError, match="has not"):
        warc.parsed(warc.record(1, "u", b"payload")[:-6])


def test_languages_of_held_out_documents(spark):
    # Made-up languages: words of the same letters in other orders.
    tongues = {"en": "the and thing with of", "de": "der und ich mit von", "fr": "le et chose avec de", "es": "el y cosa con los"}
    made = [(i, " ".join(np.random.default_rng(i).choice(tongues[k].split(), 40)), k) for i in range(200) for k in [list(tongues)[i % 4]]]
    docs = spark.createDataFrame([*made, (900, None, "en"), (901, "123 !", "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(docs).collect()}
    assert all(got[i].lang_pred == k for i, _, k in made)
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[901].score == 0


def words_by_hand(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_equal_counting_by_hand(spark):
    texts = [None, "", " \n ", "a b\n\na b\n a b\n#x | <y>", prose(1, 30) + "\n" + prose(1, 30), "x " * 40, "été 日本 \u00a0 z\r\nété", prose(2, 3000)]
    rows = [(i, t, "en", 7) for i, t in enumerate(texts)] + [(None, texts[3], None, 7), (3, texts[3], "en", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int").repartition(3)

    def by_hand(text):
        words, lines = words_by_hand(text), [x for x in (text or "").split("\n") if words_by_hand(x)]
        starts = range(len(words) - 7)
        often = Counter(tuple(words[k:k + 8]) for k in starts)
        covered = {k + j for k in starts if often[tuple(words[k:k + 8])] > 1 for j in range(8)}
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered),
                len(words) < 20 or 100 * len(covered) > 30 * len(words))

    got = quality_rules.judged(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert (sorted(str((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)) for r in got)
            == sorted(str((i, *by_hand(t))) for i, t, *_ in rows))


def test_license_phrases_equal_searching_all_words(spark):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    mix = "gnu general public license apache cc by mit License, the MIT".split()
    texts = [" ".join(np.random.default_rng(i).choice(mix, i)) for i in range(60)] + ["the GNU General-Public\nLICENSE", "cc\u00e9 by cc by"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    for r in license_scan.scan_licenses(docs).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert {x for _, x in places} <= {*r.labels.split(",")}


def test_shard_sizes_and_checksums(docs, rows):
    got = sharding.sharded(docs, 4).collect()
    want = [(str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows]
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == sorted(want)
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert max(sizes.values()) <= sum(sizes.values()) / 4 + max(r.size for r in got)


def test_boilerplate_equals_counting_sites_by_hand(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "\n".join(f"line {k}" for k in rng.integers(0, 30, 6)), f"site{i % 9}") for i in range(80)] + [(90, "", "site1"), (91, None, None)]
    sites, first = {}, {}
    for i, text, site in rows:
        for line in filter(str.strip, (text or "").split("\n")):
            sites.setdefault(line, set()).add(site)
            first.setdefault(line, i)
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, line int").repartition(4)
    got = {r.doc_id: r for r in line_dedup.without_boilerplate(docs, min_sites=8).collect()}
    assert len(got) == len(rows) and any(r.n_removed for r in got.values())
    for i, text, _ in rows:
        kept = [x for x in (text or "").split("\n") if not x.strip() or len(sites[x]) < 8 or first[x] == i]
        assert got[i].text == (None if text is None else "\n".join(kept)), i


def test_leaks_equal_comparing_all_windows(spark):
    # Items of 30 words; copies with changed words at their end, from nearly equal to far apart.
    items = {i: prose(700 + i, 30).split() for i in range(12)}
    docs = {100 + 10 * i + n: [*prose(800 + i, 20).split(), *items[i][:30 - n], *["changed"] * n] for i in items for n in range(8)}

    def shingles(words):
        return Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))

    want = set()
    for d, words in docs.items():
        for i, item in items.items():
            own = shingles(item)
            for k in range(len(words) - 29):
                window = shingles(words[k:k + 30])
                if (own & window).total() >= 0.8 * (own | window).total():
                    want.add((d, i))
    found = decontamination.contaminated(
        spark.createDataFrame([(d, " ".join(w)) for d, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert {(100 + 10 * i, i) for i in items} <= want <= got
