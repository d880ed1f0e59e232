"""Each corpus operator against a brute-force version or a round trip, on small
rows made up for the test: nulls, blanks, repeated rows, clashing columns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from promolens.llm import (decontamination, language_id, line_dedup, quality_rules, sentencepiece_codec, simhash,
                           suffix_dedup, token_counts, url_reputation, warc_archive)
from promolens.llm.components import connected_components
from promolens.llm.queries import URL_RULES, tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, removed_lines string"
WORDS = ["alpha", "béta", "gamma", "delta", "epsilon", "zeta", "eta", "theta", "iota", "kappa"]


def sentence(seed: int, n: int = 40) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts, sources=None):
    rows = [(i, t, "en" if i % 2 else None, (sources or {}).get(i, f"s{i % 3}"), None, "own", "own")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def odd(spark):
    texts = [None, "", " \n\t", "a", "one  two   three\r\n", "😀 \x00 é", sentence(1), sentence(1), sentence(2, 3000), "x" * 5000]
    docs = table(spark, texts)
    return docs.union(docs.limit(3)).union(docs.limit(1).withColumns({c: F.lit(None).cast(t) for c, t in docs.dtypes}))


def test_every_operator_takes_odd_and_empty_tables(spark, odd, scratch):
    bench = spark.createDataFrame([(1, sentence(1)), (1, sentence(1)), (None, None), (2, "")], "item_id long, text string")
    model = language_id.train(odd)
    pages = odd.select(F.col("doc_id").alias("page_id"), F.concat(F.lit("http://a.b/\n"), "text").alias("url"),
                       F.col("text").alias("html"), "key")
    for name, docs, web in (("odd", odd, pages), ("empty", odd.limit(0), pages.limit(0))):
        n = docs.count()
        assert line_dedup.remove_repeated_lines(docs).count() == n
        assert quality_rules.quality_rules(docs).count() == n
        assert sentencepiece_codec.encode_decode(docs, tokenizer("piece_bpe_32k.model")).count() == n
        assert token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).count() == n
        assert simhash.near_duplicates(docs).count() == n
        assert language_id.identify_languages(docs, model).count() == n
        assert suffix_dedup.remove_repeated_strings(docs).count() == n
        assert decontamination.contained_items(docs, bench).count() == 2 * (n > 0)
        assert decontamination.contained_items(docs, bench.limit(0)).count() == 0
        assert url_reputation.filter_urls(web, web.select("url", F.lit(1).alias("bad"))).count() == n
        warc_archive.write_archive(web, f"{scratch}/{name}")
        assert warc_archive.describe_records(warc_archive.read_records(spark, f"{scratch}/{name}")).count() == n
    assert language_id.train(odd.limit(0)).predict(["text"]) == [("und", 0.0)]


def test_lines_on_many_sites_stay_once(spark):
    texts = ["shared line\nown %d\n\nshared line" % i for i in range(12)] + ["rare\nown 12", "rare"]
    docs = table(spark, texts, {i: f"s{i}" for i in range(14)})
    out = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(docs, min_sites=10).collect()}
    assert out[0] == ("shared line\nown 0\n", 1)
    assert all(out[i] == (f"own {i}\n", 2) for i in range(1, 12))
    assert out[12] == ("rare\nown 12", 0) and out[13] == ("rare", 0)


def test_passages_mostly_on_one_large_site_go_and_chance_repeats_stay(spark):
    texts = [f"a passage that many documents share\nSo it is.\nown {i}" for i in range(25)]
    docs = table(spark, texts, {i: "large" if i < 19 else f"s{i}" for i in range(25)})
    out = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert out == {i: (texts[i], 0) if i == 0 else (f"So it is.\nown {i}", 1) for i in range(25)}


def test_a_common_line_is_spread_over_tasks(spark):
    lines = spark.range(3000).select(
        F.col("id").alias("key"), F.lit(0).alias("t1"), F.lit(0).alias("at"),
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("l1"), F.lit(0).alias("l2"))
    found = spark.createDataFrame([(-1, 0, 1000)] + [(i, 0, 1) for i in range(1, 3000, 3)], "l1 long, l2 int, places long")
    joined = line_dedup.find_lines(lines, found, "inner")
    assert joined.count() == 2000 and joined.where("l1 = -1").select("task").distinct().count() >= 2


def test_quality_counts_equal_brute_force(spark):
    texts = [sentence(i, 30) + "\n" + sentence(i % 3, 12) + " #a*\n" + sentence(i % 3, 12) for i in range(8)]
    for row in quality_rules.measure(table(spark, texts)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = texts[row.doc_id].split("\n")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), 2, len(lines) - len(set(lines)), len(again))


def test_quality_bounds_withstand_many_bad_documents(spark):
    """Symbols per 1,000 characters, made up for the test: a source with a third
    of junk, one of junk only, and one whose good texts hold many symbols."""
    symbols = ([("mixed", 350 if i % 3 == 0 else i % 5) for i in range(600)] + [("junk", 310 + i % 90) for i in range(300)]
               + [("tables", 80 + i % 50) for i in range(100)] + [("plain", i % 5) for i in range(300)])
    rows = [(i, "en", source, 200, 1000, n, 0, 0, 10) for i, (source, n) in enumerate(symbols)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_words long, word_chars long, "
                                           "n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long")
    for row in quality_rules.judge(measured).collect():
        assert row.kept == (row.n_symbols < 300), row


def test_quality_bounds_follow_the_language(spark):
    """Word lengths made up for the test: ten letters are usual in one language, and too many in the other."""
    usual = {"de": 10, "en": 5}
    rows = [(i, lang, "web", 100, 100 * length + i % 40, 0, 0, 0, 10) for i, (lang, length) in enumerate(
        [(lang, length) for lang, length in usual.items() for _ in range(200)] + [("en", 10)] * 20)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_words long, word_chars long, "
                                           "n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long")
    for row in quality_rules.judge(measured).collect():
        assert row.failed == ([] if row.doc_id < 400 else ["word_length"]) and row.kept == (row.doc_id < 400)


def test_tokens_equal_the_libraries(spark, odd):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab ▁ \n'sté語<|endoftext|>1.", k=rng.randrange(60))) for _ in range(300)]
    docs = table(spark, [*texts, "a <|endoftext|> b<|endoftext|>", *[r.text for r in odd.collect()]])
    pieces = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in sentencepiece_codec.encode_decode(docs, tokenizer("piece_bpe_32k.model")).collect():
        assert r.ids == pieces.encode(text[r.doc_id]) and r.decoded == pieces.decode(r.ids)
    for r in token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect():
        assert r.n_tokens == len(plain.encode(text[r.doc_id], add_special_tokens=False))
        assert r.n_bytes == len(text[r.doc_id].encode())


def test_very_long_runs_of_spaces_and_letters_are_encoded_in_time():
    from sentencepiece import SentencePieceProcessor

    from promolens.llm.bpe import PieceEncoder
    path = tokenizer("piece_bpe_32k.model")
    encoder, library = PieceEncoder(open(path, "rb").read()), SentencePieceProcessor(model_file=path)
    for text in (" " * 200_000 + "end", "a  " + "".join(random.Random(1).choices("abcdeé", k=200_000))):
        assert encoder.encode(text).tolist() == library.encode(text)


def test_fingerprints_and_links_equal_brute_force(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(60)]
    near = [x ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for x in base for _ in range(4)]
    bits = sorted({x - (1 << 64) if x >> 63 else x for x in base + near})
    found = simhash.fingerprint_links(spark.createDataFrame(list(enumerate(bits)), "node long, bits long"))
    expected = {(i, j) for (i, a), (j, b) in combinations(enumerate(bits), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert {tuple(sorted(r)) for r in found.collect()} == expected
    text = "One two THREE four five six"
    shingles = [" ".join(text.lower().split()[i:i + 4]) for i in range(3)]
    hashes = [r.h % (1 << 64) for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(
        F.xxhash64("s").alias("h")).collect()]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)


@pytest.mark.parametrize("max_bits, segments, chain", [(4, 5, 2), (7, 9, 3)])
def test_groups_equal_brute_force(spark, max_bits, segments, chain):
    rng = random.Random(6)
    texts = []
    for size in (1, 2, 5, 40, 90):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(120)]
        for _ in range(size):
            own = list(base)
            for _ in range(rng.randrange(3)):
                own[rng.randrange(120)] = "changed"
            texts.append(" ".join(own))
    texts += [None, "", texts[0]]
    rng.shuffle(texts)
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # the smallest number spreads over links until nothing changes
        new = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= max_bits) for a in prints]
        if new == group:
            break
        group = new
    found = simhash.near_duplicates(table(spark, texts), max_bits=max_bits, segments=segments, chain=chain)
    assert {r.doc_id: r.component for r in found.collect()} == dict(enumerate(group))


def test_a_large_group_makes_few_links(spark):
    flips = [0] + [1 << a | 1 << b for a, b in combinations(range(40), 2)]  # 781 fingerprints, two bits from one
    distinct = spark.createDataFrame(list(enumerate(flips)), "node long, bits long")
    links = simhash.centre_links(distinct)
    assert links.count() <= 5 * len(flips)
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 130)}


def test_url_rules_and_reputation(spark):
    urls = ["http://Example.ORG/es/a", "http://x.example.org/en/12?q", "http://a.com/de/1", "http://a.com/fr/1",
            "http://evil.net/a", "http://good.net/a", "no address", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = spark.createDataFrame([("http://evil.net/x", 1)] * 60 + [("http://good.net/x", 0)] * 60, "url string, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.filter_urls(pages, seen, URL_RULES).collect()}
    assert got[0] == ("example.org", "/es/a", "example.org/es/", "block")
    assert got[1] == ("x.example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][2:] == ("com/de/", "block") and got[3][2:] == ("com/fr/", "allow")
    assert got[4][2:] == (None, "block") and got[5][2:] == (None, "allow")
    assert got[6] == got[7] == ("", "", None, "allow")


def test_hosts_without_labels_are_judged_by_the_levels_above(spark):
    labelled = ([(f"http://{h}.spam.net/", 1) for h in "abcd" for _ in range(20)] + [(f"http://{h}.fine.net/", 0) for h in "abcd" for _ in range(20)]
                + [(f"http://{h}.bad/", 1) for h in "abcdefgh" for _ in range(20)] + [(f"http://{h}.org/", 0) for h in "abcdefgh" for _ in range(20)])
    expected = {"new.spam.net": "block", "new.fine.net": "allow", "new.bad": "block", "new.org": "allow",
                "other.net": "allow", "new.unseen": "allow"}
    pages = spark.createDataFrame([(i, f"http://{host}/") for i, host in enumerate(expected)], "page_id long, url string")
    got = url_reputation.filter_urls(pages, spark.createDataFrame(labelled, "url string, bad int")).collect()
    assert {r.host: r.verdict for r in got} == expected and all(0 < r.bad_rate < 1 for r in got)


def test_registered_domains(spark, tmp_path):
    expected = {"shop.foo.com.sg": "foo.com.sg", "a.github.io": "a.github.io", "10.0.0.1": "10.0.0.1", "[::1]:80": "[::1]",
                "me@www.example.com:8080": "example.com", "a.b.co.uk": "b.co.uk", "localhost": "localhost", "co.uk": "co.uk", "": ""}
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    assert {r.host: r.domain for r in url_reputation.with_levels(hosts).collect()} == expected
    (tmp_path / "list").write_text("// made up for the test\ncom\nuk\nco.uk\n*.ck\n!www.ck\n\na.b.example.com\n")
    rules = url_reputation.read_suffixes(spark, str(tmp_path / "list"))
    expected = {"x.y.co.uk": "y.co.uk", "x.y.z.ck": "y.z.ck", "x.www.ck": "www.ck", "p.q.a.b.example.com": "q.a.b.example.com",
                "b.example.com": "example.com", "x.foo.org": "foo.org", "1.2.3.4": "1.2.3.4"}
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    assert {r.host: r.domain for r in url_reputation.with_levels(hosts, rules).collect()} == expected


def test_languages_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    model = language_id.train(docs.where("doc_id % 4 != 2"))
    held = docs.where("doc_id % 4 = 2 and lang is not null")
    right = language_id.identify_languages(held, model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_benchmark_items_are_found_in_long_documents(spark):
    items = [sentence(100 + i, 30) for i in range(5)]
    edited = items[2].split()
    edited[0] = "other"
    docs = table(spark, [sentence(1, 2000) + " " + items[0].upper() + ". " + sentence(2, 2000), " ".join(edited), sentence(3, 500)])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.contained_items(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 2)} and found[0, 0] == 1.0 and 0.8 <= found[1, 2] < 1


def test_benchmark_search_equals_brute_force(spark):
    """Items of any length, also in a script without spaces."""
    rng = random.Random(8)
    items = [" ".join(rng.choices(WORDS, k=n)) for n in (1, 2, 3, 4, 4, 5, 6, 9, 15)] + ["", None, "今天天气很好我们去", "好吗"]
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 40))) for _ in range(40)]
    texts += [f"x {i} y" for i in items[6:9]] + ["他说今天天气很好我们去公园，好吗？", "天气好", None, ""]

    def shingles(text, n):
        words = re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}, len(words)

    expected = set()
    for i, item in enumerate(items):
        n = min(5, shingles(item, 1)[1])
        own = shingles(item, n)[0] if n else set()
        expected |= {(d, i) for d, text in enumerate(texts) if own and len(own & shingles(text, n)[0]) >= 0.8 * len(own)}
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contained_items(table(spark, texts), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and found.count() == len(expected)
    long_only = decontamination.contained_items(table(spark, texts), bench, min_words=5)
    assert {(r.doc_id, r.item_id) for r in long_only.collect()} == {(d, i) for d, i in expected if i in (5, 6, 7, 8, 11)}


def test_archive_gives_records_back(spark, scratch):
    html = {0: "é" * 600, 1: "é" * 600, 2: "short", 3: "short", 4: None, 5: "a\r\n\r\nb" * 300}
    pages = spark.createDataFrame([(k, f"http://a/{k}", v) for k, v in html.items()], "page_id long, url string, html string")
    warc_archive.write_archive(pages, str(scratch / "archive"))
    assert spark.read.parquet(str(scratch / "archive/payloads")).count() == 4
    records = warc_archive.read_records(spark, str(scratch / "archive"))
    got = {r.page_id: tuple(r)[1:] for r in warc_archive.describe_records(records).collect()}
    for k, v in html.items():
        raw = (v or "").encode()
        assert got[k] == (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if k == 0 else "response", 1 if k == 0 else None)
    warc_archive.write_warc_files(records.coalesce(1), str(scratch / "files"))
    written = next((scratch / "files").glob("part-*")).read_bytes()
    assert written == b"".join(bytes(r.record) for r in records.coalesce(1).collect())


def test_repeated_strings_equal_brute_force(spark):
    rng = random.Random(9)
    long = ["".join(rng.choices("abcdé", k=400)) for _ in range(3)]
    texts = [long[0], "x" + long[0][50:260] + long[1], long[1] + long[1], "y" * 350, long[2][:120] + long[0][:99], long[2], long[2]]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        raw = text.encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        expected[i] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(raw, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in suffix_dedup.remove_repeated_strings(table(spark, texts)).collect()}
    assert got == expected
