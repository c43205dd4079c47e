"""The training data operators against brute force, round trips and held-out answers, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import time
import uuid

import numpy as np
import pytest
import tiktoken.load
import xxhash
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pedalflow.llm import byte_bpe, decontaminate, jobs, language, passages, personal_data, quality, simhash, suffixes, trees, vectors, warc

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "né", "ru", "to"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts that share passages, with nulls, blanks, copies, a long repeated word and an extra column."""
    shared = prose(1, 60)
    texts = [None, "", " \n", "one", "one", shared, f"{prose(2, 40)} {shared}", f"{shared} {prose(3, 50)}", "ab " * 900, "ab " * 500,
             prose(4, 300), prose(4, 300), prose(4, 299) + " x", "Ünïcode 😀 it's 12 345\n\n  end"]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string").repartition(3)


def rows_of(docs):
    return sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect())


def test_near_duplicates_match_all_pairs(docs):
    def plain(text):
        words = text.lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in rows_of(docs)}
    for distance in (2, 3):
        group = {i: i for i in prints}
        for _ in prints:
            group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= distance) for i in prints}
        got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, max_distance=distance).collect()}
        assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_tokens_equal_the_rank_library_and_decode(docs):
    ranks = jobs.multilingual_ranks()
    plain = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={}, mergeable_ranks=tiktoken.load.load_tiktoken_bpe(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    found = byte_bpe.encoded(docs, ranks)
    texts = {i: t.decode() for i, t in rows_of(docs)}
    for r in found.collect():
        text = texts[r.id]
        assert r.ids == plain.encode_ordinary(text)
        ends = np.cumsum([0, *(len(plain.decode_single_token_bytes(i)) for i in r.ids)])
        places = [n for n, c in enumerate(text) for _ in c.encode()]  # the code point of each byte
        assert r.starts == [places[a] for a in ends[:-1]] and r.ends == [places[b - 1] + 1 for b in ends[1:]]
    assert {r.id: bytes(r.bytes).decode() for r in byte_bpe.decoded(found, ranks).collect()} == texts


def test_leaks_survive_substitutions(spark):
    item = prose(9, 30).split()
    changed = item[:10] + ["other"] + item[11:]
    texts = [f"{prose(5, 80)} {' '.join(changed).upper()}, {prose(6, 20)}", prose(7, 200), None, "", " ".join(item)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (10, " ".join(item))], "item_id long, text string")
    for block in (100_000, 20):
        got = decontaminate.leaked_items(docs, benchmark, block_seeds=block)
        assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(0, 7), (4, 7)]
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()) == [1, 2, 3]


@pytest.mark.parametrize("n, substituted", [(12, 2), (15, 3)])
def test_leaks_survive_every_pattern_of_substitutions(spark, n, substituted):
    item, around = [f"w{i}" for i in range(n)], "before {} after"
    patterns = list(itertools.combinations(range(n), substituted))
    texts = [around.format(" ".join("other" if i in p else w for i, w in enumerate(item))) for p in patterns]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontaminate.leaked_items(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert sorted((r.doc_id, r.n_agreeing) for r in got.collect()) == [(i, n - substituted) for i in range(len(patterns))]


def test_short_items_leak_nowhere_but_are_named(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(12)] + [(20, "w9x0 w9x1 W9X2, w9x3 w9x4 w9x5 w9x6 w9x7 w9x8"), (21, "Yes.")]
    texts = [(n, f"before {text.upper()}, after") for n, text in items] + [(30, "so yes indeed")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.leaked_items(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [*((n, n) for n in range(7, 12)), (20, 9)]
    named = {r.item_id: (r.n_tokens, r.reported_as) for r in decontaminate.searched_items(benchmark).collect()}
    assert named == {n: (n, n if n > 6 else None) for n in range(12)} | {20: (9, 9), 21: (1, None)}


def test_repeated_passages_match_brute_force(docs):
    texts, places = {i: t.split() for i, t in rows_of(docs)}, {}
    for i, words in texts.items():
        for at in range(len(words) - 34):
            places.setdefault(tuple(words[at:at + 35]), []).append((i, at))
    gone = {(i, at + n) for found in places.values() if len(found) > 1 for i, at in found for n in range(35)}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.without_repeated_passages(docs).collect()}
    assert got == {i: (len(w), sum((i, n) in gone for n in range(len(w))), b" ".join(x for n, x in enumerate(w) if (i, n) not in gone).decode())
                   for i, w in texts.items()}


def test_earlier_strings_match_brute_force(docs):
    first, want = {}, {}
    for i, text in rows_of(docs):
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first.setdefault(text[at:at + 50], i) < i:
                gone[at:at + 50] = b"\1" * 50
        want[i] = (len(text), sum(gone), bytes(b for b, g in zip(text, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in suffixes.without_earlier_strings(docs).collect()}
    assert got == want


def test_texts_with_one_id_are_cut_apart(spark):
    shared, own = prose(1, 60), [prose(20 + i, 70) for i in range(3)]
    rows = [(5, own[0]), (5, f"{own[1]} {shared}"), (3, shared), (5, None), (7, own[2]), (7, own[2]), (None, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = passages.without_repeated_passages(docs).select("doc_id", "kept").collect()
    assert sorted(map(str, found)) == sorted(f"Row(doc_id={i}, kept={k!r})" for i, k in [
        (5, own[0]), (5, own[1]), (3, ""), (5, ""), (7, ""), (7, ""), (None, shared)])
    found = suffixes.without_earlier_strings(docs).where("doc_id is not null").collect()
    assert sorted((r.doc_id, bytes(r.kept).decode().rstrip()) for r in found) == sorted(
        [(5, own[0]), (5, own[1]), (3, shared), (5, ""), (7, own[2]), (7, own[2])])


def test_long_runs_of_one_byte_are_sorted_in_linear_time():
    began = time.process_time()
    order = suffixes.suffix_array(np.full(1_000_000, 45, np.uint8), 50)
    assert time.process_time() - began < 5 and order.tolist() == list(range(999_999, -1, -1))


def test_common_prefixes_match_plain_comparison():
    data = ("karu lomi " * 9 + "karu to").encode()
    order = sorted(range(len(data)), key=lambda i: data[i:])
    got = suffixes.common_prefixes(np.frombuffer(data, np.uint8), np.array(order), 50)
    assert got.tolist() == [dict(zip(order[1:], (min(len(os.path.commonprefix([data[a:], data[b:]])), 50) for a, b in zip(order, order[1:])))).get(i, 0)
                            for i in range(len(data))]


def test_suffix_array_sorts_suffixes():
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choice("aaabé ") for _ in range(rng.randint(0, 60))).encode()
        assert suffixes.suffix_array(np.frombuffer(text, np.uint8), 200).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_quality_and_language_on_held_out_rows(spark):
    # Made-up texts: bad ones are shouted and full of signs.
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs.drop("quality"), docs.where("doc_id < 150")).collect()}
    assert len(scores) == 242 and all((scores[i] >= 0.5) == bool(q) for i, _, q in rows[150:])
    words = {"en": "the quick brown foxes jumping over lazy dogs while they sleep".split(),
             "xx": "kalomi runéto mirulo tokané loruka némito rukalo".split()}
    spoken = lambda i, lang: " ".join(random.Random(i).choices(words[lang], k=25))
    langs = spark.createDataFrame([(i, spoken(i, "xx" if i % 2 else "en"), "xx" if i % 2 else "en") for i in range(40)]
                                  + [(50, None, None), (51, "12 !", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.languages(langs, language.language_dictionaries(langs.where("doc_id < 20"))).collect()}
    assert all(found[i] == ("xx" if i % 2 else "en") for i in range(40)) and found[50] == found[51] == language.UNKNOWN


def test_personal_data(spark):
    # Made-up addresses and numbers; the card number only passes the check digit test.
    text = "mail a.b@c-d.org, call +1 (202) 555-0100 or pay 4111 1111 1111 1111 from 10.0.0.255, not 10.0.0.256 or x@y"
    model = personal_data.SpanModel()
    base, spans = personal_data.find_spans(text, model)
    assert [(k, text[a:b]) for k, a, b in base] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0100")] and base == spans
    docs = spark.createDataFrame([(1, text, "k"), (2, None, None)], "doc_id long, text string, base string")
    got = {r.doc_id: r.redacted for r in personal_data.personal_data(docs, personal_data.train_spans(docs)).collect()}
    assert got == {1: "mail [email], call [phone] or pay [card] from [ip], not 10.0.0.256 or x@y", 2: None}


def test_personal_data_in_loose_forms(spark):
    # Made-up names, addresses and numbers throughout.
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = [f"{prose(i, 20)} {prose(i, 1)}.{digits(2)}@mail{i % 7}.example.com {prose(i + 1, 20)} +1 ({digits(3)}) 555-{digits(4)} {prose(i + 2, 9)}"
             for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal_data.train_spans(docs)
    loose = {"lomi ru.27 (at) mail3 (dot) example (dot) com karu": "lomi [email] karu", "toka (202) 555-0143 mito": "toka [phone] mito",
             "mika 1 303 555 0188 loru": "mika [phone] loru"}
    plain = ["lomi 2023-01-15 karu", "toka 1939-1945 mito", "mika 12 @ 4.50 loru", "ruka 3344905725237643 lo", "kalo at mito.ruka lo"]
    found = {t: personal_data.redact(t, personal_data.find_spans(t, model)[1]) for t in [*loose, *plain]}
    assert found == loose | {t: t for t in plain}


def test_thresholds_use_all_examples_of_few_texts(spark):
    # Made-up numbers.
    numbers = [f"+1 ({200 + i}) 555-{1000 + 7 * i}" for i in range(400)]
    texts = [" ".join(f"{prose(i + j, 12)} {numbers[i + j]}" for j in range(40)) + " end" for i in range(0, 400, 40)]
    model = personal_data.train_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), max_texts=10)
    assert model.thresholds[personal_data.KINDS.index("phone")] < 1


def test_every_text_of_a_large_table_teaches(spark):
    # Made-up numbers, all in one text among many empty ones.
    text = " ".join(f"{prose(i, 12)} +1 ({200 + i}) 555-{1000 + 7 * i}" for i in range(400)) + " end"
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 7, text).otherwise("").alias("text"))
    assert personal_data.train_spans(docs).thresholds[personal_data.KINDS.index("phone")] < 1


def test_split_values_come_from_every_row(spark):
    # Made-up rows: ten of 60,000 differ, and only their smallest value tells where to split.
    rows = spark.range(60_000).select(F.array(F.when(F.col("id") % 6000 == 0, F.col("id") / 6000 + 1).otherwise(0.0)).alias("x"))
    rows = rows.select(array_to_vector("x").alias("features"), (F.col("x")[0] > 0).cast("double").alias("label"))
    fitted = DecisionTreeClassifier(maxDepth=1, maxBins=trees.max_bins(60_000)).fit(rows)
    assert trees.nodes(fitted)[0].threshold == 0.5


def test_quality_learns_from_every_label(spark):
    # Made-up statistics: bad texts hold symbols, and a share of the ids' hashes would hold good texts only.
    bad = F.pmod(F.xxhash64("id"), F.lit(120_000)) >= 50_000
    rows = spark.range(120_000).select(F.col("id").alias("doc_id"), F.when(bad, 0).otherwise(1).alias("label"), *[
        (F.when(bad, 0.5).otherwise(0.0) if s == "symbols" else F.lit(1.0)).alias(s) for s in quality.STATISTICS])
    score = quality.fit_rules(rows).score()
    assert rows.where((score >= 0.5) != (F.col("label") == 1)).count() == 0


def test_very_long_texts_of_numbers_take_linear_time():
    # Made-up numbers; a model that accepts every look-alike.
    eager = personal_data.SpanModel(((1.0, [trees.Node(-1, 0.0, -1, -1, 1.0)]),), (0.0,) * len(personal_data.KINDS))
    seconds = []
    for n in (10_000, 40_000):
        text = " and ".join(f"202 555 {i:06}" for i in range(n))
        began = time.process_time()
        assert len(personal_data.find_spans(text, eager)[1]) == n
        seconds.append(time.process_time() - began)
    assert seconds[1] < 8 * seconds[0]


def test_language_samples_come_from_whole_texts(spark):
    text = "".join(f"{i:04} " for i in range(2000))
    got = spark.createDataFrame([(text, 1000), ("short", 1000), (text, 50)], "text string, share int").select(
        language.spread_pieces(F.col("text"), F.col("share")).alias("x")).collect()
    assert text[:140] in got[0].x and got[0].x.endswith(text[-140:]) and 900 < len(got[0].x) < 1010
    assert got[1].x == "short" and len(got[2].x) == 50
    docs = spark.createDataFrame([(i, text, "en") for i in range(3)] + [(9, "kurz", "de")], "doc_id long, text string, lang string")
    found = language.language_dictionaries(docs, size=30_000)
    assert found["de"] == b"kurz" and 27_000 < len(found["en"]) <= 30_000


def test_learning_languages_reads_the_texts_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up texts; ids and texts that repeat, and letters beyond the first 65,536 code points.
    rows = [(i % 7, f"{'Ｚ𝒜éa'[i % 4]} {i % 3}", "en" if i % 2 else "de") for i in range(60)] + [(None, "null", "de"), (1, None, "de"), (2, "", "en"), (3, "x", None)]
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame(rows, schema)
    found = language.language_dictionaries(docs.mapInArrow(counted, schema))
    assert read.value == 2 * len(rows)
    taught = docs.where("length(text) > 0 and lang is not null").orderBy("lang", F.xxhash64("doc_id"), "text").collect()
    assert found == {lang: b" ".join(r.text.lower().encode() for r in taught if r.lang == lang) for lang in ("de", "en")}


def test_each_dictionary_goes_over_all_texts_in_turn():
    turns = []

    class Shortener:
        def __init__(self, name, share):
            self.name, self.share = name, share

        def compress(self, data):
            turns.append(self.name)
            return data[:int(len(data) * self.share)]

    compressors = [(name, Shortener(name, share)) for name, share in (("de", 0.5), ("en", 0.25), ("fr", 0.25))]
    sizes = language.compressed_sizes(["ÄBCDEFG", None, "", "12 !", "½ ²", "abcd" * 4], compressors)
    assert sizes == [[4, 2, 2], [], [], [], [], [8, 4, 4]] and turns == ["de", "de", "en", "en", "fr", "fr"]
    assert [language.closest_language(x, compressors) for x in (sizes[0], sizes[1], [8, 4, 5])] == [("en", 0.0), (language.UNKNOWN, 0.0), ("en", 1 - 4 / 5)]
    assert language.closest_language([8, 4, 5], compressors, 0.5)[0] == language.UNKNOWN
    assert language.closest_language([7], compressors[:1]) == ("de", 1.0)


def test_archive_round_trip_over_many_ranges(spark, scratch):
    noise = random.Random(1)
    pages = [(i, f"http://h/ü{i}", "".join(chr(noise.randint(32, 0x2000)) for _ in range(3000))) for i in range(30)]
    pages += [(100 + i, None, "same " * 400) for i in range(3)] + [(200, "u", None), (201, "u", "short"), (202, "u", "short")]
    path = os.path.join(scratch, f"archive-{uuid.uuid4().hex}")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = {int(r.page_id): r for r in warc.read_archive(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == sorted(p[0] for p in pages)
    for i, _, html in pages:
        data = (html or "").encode()
        revisit = i in (100, 101)
        assert (got[i].digest, got[i].payload_bytes, got[i].refers_to) == (hashlib.sha1(data).hexdigest(), len(data), "102" if revisit else None)
        assert (got[i].payload is None) if revisit else (bytes(got[i].payload) == data)


def test_nearest_vectors(spark):
    data = np.random.default_rng(5).standard_normal((600, 16)).round(3)
    data[300:340] = data[0]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vectors.nearest(df, df.where(F.col("vec_id") % 20 == 0), k=10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = 0
    for q in range(0, 600, 20):
        order = [i for i in np.lexsort((np.arange(600), -(data @ data[q]))) if i != q][:10]
        assert sorted(got[q]) == list(range(1, 11))
        hits += len({*order} & {*got[q].values()})
    assert hits >= 0.9 * 300 and len(got) == 30
    assert vectors.nearest(df.limit(0), df).count() == 0


def test_nearest_vectors_of_varied_length(spark):
    random = np.random.default_rng(6)
    data = random.standard_normal((3000, 16)) * random.lognormal(0, 1, (3000, 1))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in vectors.nearest(df, df.where(F.col("vec_id") % 20 == 0)).collect()}
    best = {(q, i) for q in range(0, 3000, 20) for i in [i for i in np.argsort(-(data @ data[q])) if i != q][:20]}
    assert len(got & best) >= 0.9 * len(best)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int, item_id long")
    for found in (simhash.near_duplicates(none), byte_bpe.encoded(none, jobs.multilingual_ranks()), decontaminate.leaked_items(none, none),
                  passages.without_repeated_passages(none), suffixes.without_earlier_strings(none), quality.quality_scores(none, none),
                  language.languages(none, language.language_dictionaries(none)), personal_data.personal_data(none, personal_data.train_spans(none))):
        assert found.count() == 0
