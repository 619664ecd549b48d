"""Small made-up rows against plain-Python versions of each operator, with odd rows among them."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pnlcast.llm import bpe, decontamination, exact_dedup, license_scan, near_dedup, personal_data, quality, scratch, token_blocks, url_filter, web_archive

SCHEMA = "doc_id long, text string, kept string, digest string"  # two columns whose names the operators use themselves


def docs(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], schema)


def by_id(frame):
    return {row[0]: row for row in frame.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.tokenizer_file())


TEXTS = [None, "", "  \n\t ", "a", "It's we'll 'quoted' 12345 ", "日本語 é́ \U0001f600", "x" * 3000, "the cat " * 900, "<|endoftext|> a<|endoftext|>", "a  b\n\n c"]


def test_bpe_matches_the_tokenizers_library(spark, tokenizer):
    found = by_id(bpe.token_fingerprints(docs(spark, TEXTS), bpe.tokenizer_file()))
    decoded = by_id(bpe.decode_documents(bpe.encode_documents(docs(spark, TEXTS), bpe.tokenizer_file()), bpe.tokenizer_file()))
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert decoded[i].text == (text or "")
    assert bpe.token_fingerprints(docs(spark, []), bpe.tokenizer_file()).count() == 0


def test_token_blocks_round_trip(spark, tokenizer):
    stored = token_blocks.write_token_blocks(docs(spark, TEXTS), bpe.tokenizer_file(), scratch.Scratch(spark, "test"))
    found, start = by_id(token_blocks.read_token_blocks(*stored)), 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].ids) == (start, ids)
        start += len(ids)
    sums = by_id(token_blocks.token_block_checksums(docs(spark, TEXTS), bpe.tokenizer_file()))
    assert sums[0].ids_crc32 == zlib.crc32(np.array([0], "<u4").tobytes())
    assert token_blocks.token_block_checksums(docs(spark, []), bpe.tokenizer_file()).count() == 0


def test_a_block_is_read_from_its_checkpoints_and_damage_is_noticed():
    ids = (np.random.default_rng(1).zipf(1.3, 600_000) % 5000).astype(np.uint32)
    table = token_blocks.FrequencyTable(np.bincount(ids))
    block = token_blocks.encode_block(ids, table)
    assert np.array_equal(token_blocks.decode_block(block, table), ids)
    assert np.array_equal(token_blocks.decode_block(block, table, 400_000, 400_100), ids[400_000:400_100])
    with pytest.raises(ValueError, match="checksum"):
        token_blocks.decode_block(block[:-1] + bytes([block[-1] ^ 1]), table)


def test_near_duplicates_match_all_pairs(spark):
    random = np.random.default_rng(7)
    base = [f"w{n}" for n in random.integers(0, 500, 120)]
    texts = [None, "", " ", "one", "ONE", "one two", "One\ttwo"]
    for _ in range(60):  # edited copies, some of them too far from each other
        edited = list(base)
        for at in random.integers(0, 120, random.integers(0, 14)):
            edited[at] = f"e{random.integers(0, 10_000)}"
        texts.append(" ".join(edited))
    sets = []
    for text in texts:
        words = [w.lower() for w in (text or "").split()]
        sets.append(set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} - {()})
    smallest = list(range(len(texts)))
    for _ in texts:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and right and 100 * len(left & right) >= 80 * len(left | right):
                    smallest[a] = min(smallest[a], smallest[b])
    found = by_id(near_dedup.near_duplicates(docs(spark, texts), 2, 80))
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(texts))] == [
        (len(sets[i]), smallest[i], smallest[i] == i) for i in range(len(texts))
    ]
    assert near_dedup.drop_near_duplicates(docs(spark, texts), 2).columns == ["doc_id", "text", "kept", "digest"]
    assert near_dedup.near_duplicates(docs(spark, [])).count() == 0


def test_half_similar_texts_make_few_pairs(spark, monkeypatch):
    random = np.random.default_rng(5)
    texts = []
    for n in range(150):  # made-up copies whose own edits keep any two of them below 80%
        words = [f"w{i}" for i in range(120)]
        for at in random.choice(60, 6, replace=False) * 2:
            words[at] = f"e{n}-{at}"
        texts.append(" ".join(words))
    compared, linked = [], near_dedup._linked

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return linked(pairs, sets, percent)

    monkeypatch.setattr(near_dedup, "_linked", counted)
    found = by_id(near_dedup.near_duplicates(docs(spark, texts), 2, 80))
    assert all(row.kept for row in found.values())
    assert compared[-1] < len(texts)


def test_signature_places_agree_as_often_as_sets_overlap():
    random = np.random.default_rng(3)
    values = random.integers(0, 2**63, 1500).astype(np.uint64)
    sets = [values[:1000], values[250:1250]]  # similarity 0.6
    owners = np.repeat([0, 1], 1000)
    shares = []
    for salt in range(20):
        signature = near_dedup.super_minhash(near_dedup.mix(np.concatenate(sets) ^ np.uint64(salt)), owners, 2, 150)
        shares.append((signature[0] == signature[1]).mean())
    assert abs(np.mean(shares) - 0.6) < 0.03


def test_exact_duplicates(spark):
    texts = ["b  a", "b a", "b\n\ta", None, "", "B a", " b a", "x" * 100_000, "x" * 100_000]
    found = by_id(exact_dedup.exact_duplicates(docs(spark, texts)))
    assert [(found[i].keep_id, found[i].group_size, found[i].kept) for i in range(len(texts))] == [
        (0, 3, True), (0, 3, False), (0, 3, False), (3, 2, True), (3, 2, False), (5, 1, True), (6, 1, True), (7, 2, True), (7, 2, False)
    ]
    assert found[1].text_sha256 == hashlib.sha256(b"b a").hexdigest()
    assert exact_dedup.exact_duplicates(docs(spark, [])).count() == 0
    unnamed = spark.createDataFrame([(None, "a"), (4, "a"), (9, "a")], "doc_id long, text string")
    assert {row[0] for row in exact_dedup.drop_exact_duplicates(unnamed).collect()} == {4}


def test_contamination(spark):
    item = " ".join(f"t{n}" for n in range(20))
    short = "just five words in here"
    texts = [f"before {item} after", f"X {item.upper()[:-4]}", " ".join(f"t{n}" for n in range(12)), f"{short}! {short}", None, "", "k " * 400 + short]
    benchmark = spark.createDataFrame([(1, item), (2, short), (10, item), (3, None), (4, "")], "item_id long, text string")
    found = by_id(decontamination.contamination(docs(spark, texts), benchmark))
    assert [(found[i].n_words, found[i].n_hit, found[i].n_items, found[i].contaminated) for i in range(len(texts))] == [
        (22, 20, 2, True), (20, 19, 2, True), (12, 0, 0, False), (10, 10, 1, True), (0, 0, 0, False), (0, 0, 0, False), (405, 5, 1, False)
    ]
    assert found[0].items_sha256 == hashlib.sha256(b"1,10").hexdigest()
    assert decontamination.drop_contaminated(docs(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_contamination_of_random_texts_matches_a_plain_search(spark):
    random = np.random.default_rng(11)

    def text(length):  # few different words, so that windows often occur by chance
        return " ".join(random.choice(["a", "B", "c1", "é"], length))

    items = {f"i{n}": text(length) for n, length in enumerate([1, 2, 5, 7, 0, 9])}
    texts = [text(length) for length in (0, 1, 3, 8, 40, 90, 200)] + [f"x {items['i5']} y. {items['i3']}", None]
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = by_id(decontamination.contamination(docs(spark, texts), benchmark, window=6))
    places = {}
    for row in decontamination.benchmark_matches(docs(spark, texts), benchmark, window=6).where("kind = 'phrase'").collect():
        places.setdefault((row.doc_id, row.item_id), set()).update(range(row.start, row.end))
    expected = {}
    for i, own in enumerate(texts):
        words = (own or "").replace(".", "").lower().split()
        for item, other in items.items():
            terms = other.lower().split()
            for at in range(max(1, len(terms) - 5) if terms else 0):
                window = terms[at : at + 6]
                for start in range(len(words) - len(window) + 1):
                    if words[start : start + len(window)] == window:
                        expected.setdefault((i, item), set()).update(range(start, start + len(window)))
        hit = set().union(*(where for (doc, _), where in expected.items() if doc == i))
        ids = sorted(item for doc, item in expected if doc == i)
        assert (found[i].n_words, found[i].n_hit, found[i].n_items) == (len(words), len(hit), len(ids))
        assert found[i].items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert places == expected


def test_reworded_passages_are_near_matches(spark):
    item = " ".join(f"w{n}" for n in range(13))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.benchmark_matches(docs(spark, [f"z {item}", item.replace("w6", "new new"), "w6 w6"]), benchmark)
    assert sorted((row.doc_id, row.kind, row.start, row.end) for row in found.collect()) == [(0, "phrase", 1, 14), (1, "near", 0, 13)]


def test_personal_data_spans(spark):
    # made-up addresses and numbers
    texts = ["mail a.b@c.example or x@y", "1.2.3.4 and 300.1.1.1", "é 4111 1111 1111 1111, +1 (555) 555-5555", None, "9" * 40_000, "a@b.c%d@e.fg"]
    found = by_id(personal_data.personal_data(docs(spark, texts)))
    assert [found[i].spans for i in (0, 1, 2, 3, 5)] == ["email:5:18", "ip:0:7", "card:2:21,phone:23:40", "", "email:0:5,email:5:12"]
    assert found[2].base_sha256 == hashlib.sha256(b"card:2:21,phone:23:40").hexdigest()
    assert personal_data.personal_data(docs(spark, [])).count() == 0


def test_reliable_labelers_outweigh_a_random_one():
    votes = {(1, 1, 1, 1, 0): 40, (1, 1, 1, 1, 1): 40, (0, 0, 0, 0, 1): 40, (0, 0, 0, 0, 0): 40}
    belief = personal_data.labeler_reliability(votes)
    assert min(belief[(1, 1, 1, 1, 0)], belief[(1, 1, 1, 1, 1)]) > 0.9 > 0.1 > max(belief[(0, 0, 0, 0, 1)], belief[(0, 0, 0, 0, 0)])


def test_license_labels(spark):
    texts = ["Used under the MIT\nLicense. Under the mit license!", "GNU General Public License, version 3", "CC BY-NC 4.0", "mit der Zeit", None, "all rights reserved"]
    found = by_id(license_scan.scan_licenses(docs(spark, texts)))
    assert [(found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels, found[i].labels) for i in range(len(texts))] == [
        (2, 1, 5, "mit", "mit"), (0, None, None, "", "gpl-3"), (1, 0, 0, "cc-by-nc", "cc-by-nc"), (0, None, None, "", ""), (0, None, None, "", ""), (0, None, None, "", "all-rights-reserved")
    ]
    assert len({row.pattern for row in license_scan.rules(spark).collect()}) > 200


def test_url_rules_and_names(spark):
    urls = ["http://A.Example.org/es/1?q#f", "https://example.org/en/12", "no scheme", None, "http://x.com?/fr/", "http://freecasino.net/play", "http://b.net/fr/a"]
    html = "<p>free casino free casino play page page net</p>"
    pages = spark.createDataFrame([(i, url, html) for i, url in enumerate(urls)] + [(100 + i, f"http://news{i}.net/page", html) for i in range(30)], "page_id long, url string, html string")
    found = by_id(url_filter.filter_urls(pages, [("org/", "allow"), ("example.org/es/", "block"), ("com/fr/", "allow")]))
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(5)] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "org/"), ("", "", None), ("", "", None), ("x.com", "", None)
    ]
    assert (found[0].verdict, found[5].verdict, found[6].verdict) == ("block", "block", "allow")
    counts = spark.createDataFrame([("free", 50), ("casino", 20), ("fre", 1)], "word string, n long")
    names = spark.createDataFrame([("freecasino",), ("casinofree",)], "name string")
    assert by_id(url_filter.segment_names(names, counts))["freecasino"].words == ["free", "casino"]


def test_archives(spark):
    long = "é" * 80
    pages = spark.createDataFrame([(5, "http://a/", long), (2, None, long), (9, "http://b/", "short"), (1, "u", "short"), (7, "u", None)], "page_id long, url string, html string")
    found = by_id(web_archive.archive_pages(pages))
    assert [(i, found[i].payload_bytes, found[i].record_type, found[i].refers_to) for i in sorted(found)] == [
        (1, 5, "response", None), (2, 160, "response", None), (5, 160, "revisit", 2), (7, 0, "response", None), (9, 5, "response", None)
    ]
    assert found[5].payload_digest == hashlib.sha256(long.encode()).hexdigest()
    kept = scratch.Scratch(spark, "test")
    index = web_archive.write_archives(pages, kept)
    chosen = web_archive.read_archives(index.where("page_id = 2"), kept.path("archives")).collect()
    assert [(row.url, bytes(row.payload).decode()) for row in chosen] == [(None, long)]
    assert web_archive.archive_pages(pages.limit(0)).count() == 0


def test_records_have_the_headers_of_their_format(spark):
    pages = spark.createDataFrame([(1, "http://a/", "x" * 200, 0), (1, "http://a/", "x" * 200, 0), (None, None, "y", 0), (3, "http://b/", "x" * 200, 0)], "page_id long, url string, html string, offset int")
    kept = scratch.Scratch(spark, "test")
    headers = []
    for row in web_archive.write_archives(pages, kept).collect():
        with open(kept.path(f"archives/{row.archive}").removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            headers.append(web_archive.parse_record(file.read(row.length))[0])
    required = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "Content-Length", "Content-Type"}
    assert all(required <= set(found) for found in headers)
    assert len({found["WARC-Record-ID"] for found in headers}) == 4
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", found["WARC-Date"]) for found in headers)


def test_quality_on_held_out_texts(spark):
    random = np.random.default_rng(5)
    rows = []
    for i in range(400):  # made-up prose, half of it shouted
        words = ["".join(random.choice(list("aeinorst"), 5)) for _ in range(40)]
        good = i % 2
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!" for w in words), good))
    frame = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, quality int")
    found = by_id(quality.score_documents(frame, frame.select("doc_id", "quality")))
    held = [i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert {i for i in range(400) if found[i].held_out} == set(held)
    assert np.mean([found[i].predicted == i % 2 for i in held]) > 0.95
    assert found[1000].score == found[1001].score


def test_regex_of_words_is_the_complement_of_the_separators():
    text = "".join(map(chr, range(300)))
    assert [w for w in re.split(decontamination.SEPARATORS, text) if w] == re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def test_filters_judge_rows_that_repeat_an_id_one_by_one(spark):
    long = " ".join(f"w{n}" for n in range(60))
    item = " ".join(f"t{n}" for n in range(20))
    rows = [(3, long), (3, long), (2, "other"), (2, long), (1, f"{long} end"), (1, "third"), (5, item), (5, "clean")]
    frame = spark.createDataFrame([(i, text, "x", "y") for i, text in rows], SCHEMA)

    def left(kept):
        return sorted((row.doc_id, row.text) for row in kept.collect())

    rest = [(1, "third"), (2, "other"), (5, "clean"), (5, item)]
    assert left(exact_dedup.drop_exact_duplicates(frame)) == sorted([*rest, (1, f"{long} end"), (2, long)])
    assert left(near_dedup.drop_near_duplicates(frame)) == sorted([*rest, (1, f"{long} end")])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert left(decontamination.drop_contaminated(frame, benchmark)) == sorted(row for row in rows if row != (5, item))

    good, bad = "quiet words in a calm line", "LOUD!! WORDS!! IN!! A!! LINE!!"  # made-up prose, half of it shouted
    labelled = [(i, good if i % 2 else bad, i % 2) for i in range(300)]
    frame = spark.createDataFrame([*labelled, (1000, good, None), (1000, bad, None)], "doc_id long, text string, quality int")
    kept = quality.drop_low_quality(frame.select("doc_id", "text"), frame.select("doc_id", "quality"))
    assert left(kept.where("doc_id = 1000")) == [(1000, good)]



SPDX_IDS = {
    "mit": "MIT", "apache-2": "Apache-2.0", "apache-1": "Apache-1.1", "gpl-3": "GPL-3.0-only", "gpl-2": "GPL-2.0-or-later", "lgpl-3": "LGPL-3.0-only", "lgpl-2.1": "LGPL-2.1-or-later",
    "agpl-3": "AGPL-3.0-only", "gfdl": "GFDL-1.3-only", "bsd-2": "BSD-2-Clause", "bsd-3": "BSD-3-Clause", "bsd-4": "BSD-4-Clause", "mpl-2": "MPL-2.0", "mpl-1.1": "MPL-1.1", "epl-2": "EPL-2.0",
    "epl-1": "EPL-1.0", "eupl": "EUPL-1.2", "cddl": "CDDL-1.0", "cpl": "CPL-1.0", "isc": "ISC", "zlib": "Zlib", "boost": "BSL-1.0", "artistic-2": "Artistic-2.0", "php": "PHP-3.01",
    "postgresql": "PostgreSQL", "openssl": "OpenSSL", "unlicense": "Unlicense", "wtfpl": "WTFPL", "ofl": "OFL-1.1", "odbl": "ODbL-1.0", "ms-pl": "MS-PL", "cc0": "CC0-1.0", "cc-by": "CC-BY-4.0",
    "cc-by-sa": "CC-BY-SA-4.0", "cc-by-nd": "CC-BY-ND-4.0", "cc-by-nc-sa": "CC-BY-NC-SA-4.0", "cc-by-nc-nd": "CC-BY-NC-ND-4.0",
}
NOTICES = [
    ("Licensed under the GPLv3", "gpl-3"), ("released under the GNU GPLv2", "gpl-2"), ("GNU GPL v3", "gpl-3"), ("under the terms of the GPL", "gpl"), ("the LGPL", "lgpl"), ("All rights reserved.", "all-rights-reserved"), ("LGPL-2.1-or-later", "lgpl-2.1"), ("LGPLv2.1+", "lgpl-2.1"),
    ("GNU General Public License as published by the Free Software Foundation, either version 3 of the License", "gpl-3"), ("GNU Lesser General Public License v3.0", "lgpl-3"), ("the AGPL", "agpl"),
    ("MPL-2.0", "mpl-2"), ("Mozilla Public License, v. 2.0", "mpl-2"), ("EPL 2.0", "epl-2"), ("a simple example to replace", ""),
    ("Creative Commons Attribution 4.0", "cc-attribution"), ("Creative Commons Attribution-ShareAlike", "cc-attribution-sharealike"), ("Creative Commons Attribution-NonCommercial", "cc-attribution-noncommercial"),
    ("dual Artistic License", "artistic"), ("Python Software Foundation License", "python"), ("released under public domain", "public-domain"), ("Zero-Clause BSD", "bsd-0"),
]


def test_short_names_and_identifiers_of_licenses(spark):
    notices = [(f"SPDX-License-Identifier: {name}", label) for label, name in SPDX_IDS.items()] + NOTICES
    found = by_id(license_scan.scan_licenses(docs(spark, [text for text, _ in notices])))
    # the base phrase "cc by nc" counts wherever it stands
    expected = [(text, f"cc-by-nc,{label}" if label.startswith("cc-by-nc-") else label) for text, label in notices]
    assert [(text, found[i].labels) for i, (text, _) in enumerate(notices)] == expected
    assert {*SPDX_IDS, *(label for _, label in NOTICES), "cc-by-nc", ""} == {*license_scan.LICENSES, ""}



def test_keywords_lose_no_match_of_their_rules(spark):
    notices = ["Common Development and Distribution License", "FreeBSD license", "0BSD", "PSF license", *(f"under {name} license" for name in SPDX_IDS.values()), *(text for text, _ in NOTICES)]
    found = by_id(license_scan.scan_licenses(docs(spark, notices)))
    assert [found[i].labels for i in range(4)] == ["cddl", "bsd-2", "bsd-0", "python"]
    rules = license_scan.rules(spark).collect()
    for i, text in enumerate(notices):
        words = " ".join(re.findall("[a-z0-9]+", text.lower()))
        matching = [rule for rule in rules if re.search(rule.pattern, words)]
        assert all(rule.keyword in words.split() and rule.clue in words for rule in matching)
        assert bool(matching) == bool(found[i].labels)



def test_only_copied_payloads_become_revisits(spark):
    one, two, own = "a" * 200, "b" * 200, "c" * 200
    pages = spark.createDataFrame([(1, "u", one), (2, "u", two), (5, "u", one), (5, "u", own), (6, "u", one), (6, "u", two)], "page_id long, url string, html string")
    names = {hashlib.sha256(text.encode()).hexdigest(): text[0] for text in (one, two, own)}
    found = sorted((row.page_id, names[row.payload_digest], row.refers_to or 0) for row in web_archive.archive_pages(pages).collect())
    assert found == [(1, "a", 0), (2, "b", 0), (5, "a", 1), (5, "c", 0), (6, "a", 1), (6, "b", 2)]



def test_rules_for_places_do_not_spread_to_other_places(spark):
    urls = [f"http://s{i}.com/de/{i}" for i in range(60)] + [f"http://example.org/es/{i}" for i in range(60)] + [f"http://s{i}.net/en/{i}" for i in range(60)] + ["http://m.com/es/1"]
    pages = spark.createDataFrame([(i, url, "<p>page</p>") for i, url in enumerate(urls)], "page_id long, url string, html string")
    found = by_id(url_filter.filter_urls(pages, [("com/de/", "block"), ("example.org/es/", "block")]))
    assert (found[0].verdict, found[60].verdict, found[180].rule, found[180].verdict) == ("block", "block", None, "allow")



def test_long_keys_and_short_passwords_are_found(spark):
    # made-up credentials among made-up book numbers
    hexes = [hashlib.sha512(str(i).encode()).hexdigest() for i in range(40)]
    texts = [f'token = "{x[:40]}" and more' for x in hexes] + [f"isbn {9781000000000000 + i} in print" for i in range(40)]
    secrets = [("key = ", hexes[0]), ("my password: ", "hunter2"), ('{"pwd": "', "b4 c$d"), ("Login:\nPassword=", "x-Y9!z")]
    found = by_id(personal_data.personal_data(docs(spark, [*texts, *(f'{before}{value}" end' for before, value in secrets)])))
    assert found[0].spans == "secret:9:49" and found[40].spans == ""
    assert [found[80 + i].spans for i in range(len(secrets))] == [f"secret:{len(before)}:{len(before) + len(value)}" for before, value in secrets]
