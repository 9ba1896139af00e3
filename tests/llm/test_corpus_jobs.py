"""Operators on texts against plain Python versions, over small rows made up for the tests."""

import base64
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanlens.llm import (
    chat_perspectives, compression_rules, decontamination, jaccard_join, kneser_ney, language_id, minhash, packing,
    set_links, sharding, url_rules, wavelet)

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACED = re.compile("[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, _n int, shard int, hits int"  # the last ones clash with names of results


def made_up_texts() -> list[str | None]:
    """Texts with near copies, repeats, a very long one, and odd ones."""
    draw = random.Random(3)
    words = ["Alpha", "beta", "gämma", "delta,", "eps.", "zeta", "Eta's", "theta", "12", "x y", "<|endoftext|>", "iota"]
    out: list[str | None] = [None, "", "  \n", "one", "One", "a b c", "!?", "a  b\n\nc", "日本語 です"]
    for _ in range(25):
        text = [draw.choice(words) + draw.choice(["", "", "q", "r"]) for _ in range(draw.randint(12, 90))]
        out.append(" ".join(text))
        for _ in range(draw.randint(0, 3)):
            text[draw.randrange(len(text))] = "changed"
            out.append(" ".join(text))
    return [*out, out[20], out[20], " ".join(draw.choice(words) for _ in range(30_000)), "same line\n" * 40]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ["en", "de", None][k % 3], 1, 2, 3) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_benchmark_passages(spark, docs, none, texts):
    items = [(1, " ".join(texts[30].split()[2:20])), (2, "one"), (2, "one"), (3, None), (4, ""), (None, "a b c")]
    found = {r.doc_id: r.hits for r in decontamination.with_benchmark_hits(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for k, text in texts.items():
        words, hit, ids = ALPHANUMERIC.findall((text or "").translate(LOWER)), set(), set()
        for item, passage in items:
            pattern = ALPHANUMERIC.findall((passage or "").translate(LOWER))
            size = min(10, len(pattern))
            for i in range(len(pattern) - size + 1 if size else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == pattern[i : i + size]:
                        hit.update(range(j, j + size))
                        ids |= {str(item)} if item else set()
        assert (found[k].n_words, found[k].n_hit, found[k]["items"]) == (len(words), len(hit), sorted(ids))
    small = decontamination.with_benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"), group_bytes=40)
    assert {r.doc_id: (r.hits.n_hit, r.hits["items"]) for r in small.collect()} == {
        k: (v.n_hit, v["items"]) for k, v in found.items()}
    assert decontamination.with_benchmark_hits(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def components_by_all_pairs(texts, percent):
    """{id: (shingles, smallest id that links reach)}, comparing every two sets."""
    sets = {}
    for k, text in texts.items():
        words = SPACED.findall((text or "").translate(LOWER))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    home = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and home[a] != home[b]:
                low, high = sorted((home[a], home[b]))
                home = {k: low if v == high else v for k, v in home.items()}
    return {k: (len(v), home[k]) for k, v in sets.items()}


@pytest.mark.parametrize("frequent,percent", [(64, 75), (1, 75), (1, 50), (64, 85)])
def test_near_duplicates_equal_all_pairs(docs, none, texts, frequent, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    monkeypatch.setattr(set_links, "BLOCK_CLASSES", frequent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs, percent=percent).collect()}
    assert got == components_by_all_pairs(texts, percent)
    if frequent == 64:
        assert jaccard_join.near_duplicates(none).count() == 0


def drifting_copies(n: int, seed: int = 6) -> dict[int, str]:
    """One text changed a little again and again, in several lines of descent."""
    draw = random.Random(seed)
    out = [[f"w{draw.randrange(9999)}" for _ in range(80)]]
    while len(out) < n:
        text = list(out[draw.randrange(len(out))])
        for _ in range(draw.randint(1, 3)):
            text[draw.randrange(80)] = f"x{draw.randrange(9999)}"
        out.append(text)
    return dict(enumerate(map(" ".join, out)))


@pytest.mark.parametrize("find,percent", [(jaccard_join.near_duplicates, 75), (minhash.near_copies, 85)])
def test_large_groups_of_drifting_copies_equal_all_pairs(spark, find, percent, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_CLASSES", 50)
    texts = drifting_copies(240)
    want = components_by_all_pairs(texts, percent)
    assert len({c for _, c in want.values()}) > 1
    found = find(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == want


def test_work_on_a_group_grows_with_its_members_and_not_with_their_pairs(spark, monkeypatch):
    sent = []
    written = set_links.write_table
    monkeypatch.setattr(set_links, "write_table", lambda df, path: (sent.append((path, out := written(df, path))), out)[1])

    def rows(n):
        sent.clear()
        docs = spark.createDataFrame(list(drifting_copies(n).items()), "doc_id long, text string")
        assert jaccard_join.near_duplicates(docs).count() == n
        return sum(df.count() for path, df in sent if "likely-pairs" in path or "unruled" in path or "joins-across" in path)

    few, many = rows(150), rows(600)
    assert few and many < 6 * few


def test_minhash_finds_near_copies(docs, none, texts):
    want = components_by_all_pairs(texts, 85)
    for r in minhash.near_copies(docs).collect():
        assert (r.n_shingles, r.component_id) == want[r.doc_id] and r.kept == (r.component_id == r.doc_id)
    assert minhash.near_copies(none).count() == 0


def test_minhash_codes_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(1)
    hits = []
    for _ in range(400):
        both, a, b = (draw.integers(0, 2**63, n, dtype=np.uint64) for n in (160, 20, 20))
        x, y = (minhash.codes(np.append(both, own)) for own in (a, b))
        hits.append(x == y)
    assert abs(np.mean(hits) - 0.8**2) < 0.02 and len({*minhash.codes(both)}) == 16


def test_marks_in_blocks_pass_the_same_pairs_as_one_by_one():
    draw = np.random.default_rng(8)
    base = draw.integers(0, 2**63, 90, dtype=np.uint64)
    sets = [np.union1d(draw.choice(base, n, replace=False), draw.integers(0, 2**63, 9, dtype=np.uint64))
            for n in draw.integers(1, 90, 80)]
    sizes, marks = np.array([len(x) for x in sets]), [set_links.bit_marks(x) for x in sets]
    groups, sides = draw.integers(0, 20, 80), draw.integers(0, 2, 80)
    for side in (None, sides):
        found = zip(*(x.tolist() for x in set_links.likely_pairs(sizes, marks, groups, side, 75)))
        want = [(i, j) for i in range(80) for j in range(i) if groups[i] != groups[j]
                and (side is None or side[i] != side[j]) and set_links.may_link(sizes[i], sizes[j], marks[i], marks[j], 75)]
        assert want and sorted((max(p), min(p)) for p in found) == want


def test_shards_are_even_and_keep_equal_texts_together(docs, none):
    same = docs.select("*", F.xxhash64("text").alias("same"), F.lit("own").alias("row"))
    out = sharding.balanced_shards(same, ["same"], shards=7)
    assert out.columns == [*[c for c in same.columns if c != "shard"], "shard", "slot"]
    placed = out.collect()
    by, copies = defaultdict(list), defaultdict(set)
    for r in placed:
        by[r.shard].append(r.slot)
        copies[r.text].add(r.shard)
    assert len(placed) == docs.count() and max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by.values()) and {(r._n, r.hits, r.row) for r in placed} == {(1, 3, "own")}
    # a shard's edge may fall into one group
    assert sum(len(s) - 1 for s in copies.values()) <= 6
    kept = sharding.balanced_shards(same, ["same"], shards=7, shard_col="part", slot_col="place")
    assert {r.shard for r in kept.collect()} == {2}
    assert sharding.balanced_shards(none.select("doc_id", "text"), ["text"]).count() == 0


def test_rounds_of_label_propagation_cut_fewer_links(spark):
    """Each document has two kinds of links, which no single order of the documents can serve."""
    draw = random.Random(5)
    rows = []
    for k in range(3000):
        group = draw.randrange(300)
        rows.append((k, group if draw.random() < 0.5 else 1000 + k, group if draw.random() < 0.8 else None))
    docs = spark.createDataFrame(rows, "doc_id long, copy long, passage long")

    def cut(rounds):
        spread = defaultdict(set)
        for r in sharding.balanced_shards(docs, ["copy", "passage"], shards=8, rounds=rounds).collect():
            spread["copy", r.copy].add(r.shard)
            spread["passage", r.passage].add(r.shard)
        return sum(len(s) - 1 for (_, value), s in spread.items() if value is not None)

    assert cut(3) < 0.5 * cut(0)


def test_lines_that_documents_share(spark):
    a, b, c = ("a" * 120, "b" * 120, "c" * 120)
    rows = [(1, f"{a}\nx\n{b}"), (2, f"{b}\n{b}"), (3, f"x\n{a}"), (4, f"x\n{c}\n{c}"), (5, None), (6, ""), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.low, r.high) for r in sharding.shared_lines(docs).collect()}
    assert got.keys() == {1, 2, 3} and set(got[1]) == {got[2][0], got[3][0]} and got[2][0] == got[2][1] != got[3][0]
    assert sharding.shared_lines(docs.limit(0)).count() == 0


def test_url_rules(spark):
    urls = [None, "", "x", "http://Example.ORG/es/1", "http://a.example.org/en/12?q=1", "https://notexample.org/es/",
            "http://example.org", "ftp://shop.com/de/a#b", "http://b.com/x/feed/rss", "http://b.com/de/", "http://b.com/de/"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: tuple(r.url_check) for r in url_rules.judge_urls(pages, url_rules.SITES + url_rules.PAGES).collect()}
    assert [got[k][2:] for k in range(len(urls))] == [
        (None, "allow"), (None, "allow"), (None, "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
        ("org/", "allow"), (None, "allow"), ("com/de/", "block"), (None, "block"), ("com/de/", "block"), ("com/de/", "block")]
    assert got[3][:2] == ("example.org", "/es/1") and got[0][:2] == ("", "")
    assert url_rules.judge_urls(pages.limit(0), url_rules.SITES).count() == 0


def test_very_long_urls_and_columns_named_like_those_inside(spark):
    long = "http://a.net/" + "a/" * 100_000
    rows = [(1, long, "own", 7, 8), (2, long + "feed/rss", "own", 7, 8), (3, long + "add-to-cart", "own", 7, 8), (4, long + "no-add-to-cart", "own", 7, 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, r string, _place int, _page int")
    got = url_rules.judge_urls(pages, url_rules.SITES + url_rules.PAGES)
    assert got.columns == [*pages.columns, "url_check"]
    assert sorted((r.page_id, r.r, r._place, r._page, r.url_check.verdict) for r in got.collect()) == [
        (1, "own", 7, 8, "allow"), (2, "own", 7, 8, "block"), (3, "own", 7, 8, "block"), (4, "own", 7, 8, "allow")]


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_equals_its_formula(docs, none, texts, spark, order):
    # made up so that a word, a pair, a triple and the words after a context are counted over 255 times
    often = "so it goes " * 300 + " ".join(f"the w{i} the end" for i in range(300))
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(100_001, often)], "doc_id long, text string"))
    texts = {**texts, 100_001: often}
    model = kneser_ney.fit(docs.where("doc_id % 4 != 0"), part_bytes=2000, order=order)
    tokens = {k: SPACED.findall((t or "").translate(LOWER)) + ["\n"] for k, t in texts.items()}
    pairs = Counter(p for k, x in tokens.items() if k % 4 for p in zip(["\r"] + x, x))
    triples = Counter(p for k, x in tokens.items() if k % 4 for p in zip(["\r"] + x, x, x[1:]))
    count = Counter(w for k, x in tokens.items() if k % 4 for w in x)
    places, n_pairs = Counter(b for _, b in pairs), len(pairs)
    if order == 3:
        pairs = Counter((b, c) for _, b, c in triples) + Counter({p: n for p, n in pairs.items() if p[0] == "\r"})
    single, double, *triple = model.discounts
    assert len(triple) == order - 2
    cut = lambda d, n: d[min(n, 3) - 1] if n else 0.0
    taken = sum(cut(single, n) for n in places.values())
    after, back = Counter(), Counter()
    for d, grams in ((double, pairs), *((d, triples) for d in triple)):
        for g, n in grams.items():
            after[g[:-1]] += n
            back[g[:-1]] += cut(d, n)

    def chance(*gram):
        b = gram[-1]
        if len(gram) == 1:
            return (places[b] - cut(single, places[b]) + taken / (len(count) + 1)) / n_pairs
        d, n, p = (double, pairs[gram], chance(b)) if len(gram) == 2 else (triple[0], triples[gram], chance(*gram[1:]))
        return (n - cut(d, n) + back[gram[:-1]] * p) / after[gram[:-1]] if after[gram[:-1]] else p

    for before in [("one",), ("a", "b")][: order - 1]:
        assert sum(chance(*before, b) for b in [*count, "\t"]) == pytest.approx(1)
    for r in docs.select("doc_id", kneser_ney.scored(spark, model).alias("s")).collect():
        x = tokens[r.doc_id]
        assert r.s.n_tokens == len(x) and r.s.n_known == sum(w in count for w in x)
        grams = [("\r", *x)[max(0, i + 2 - order) : i + 2] for i in range(len(x))]
        assert r.s.score == pytest.approx(sum(math.log10(chance(*g)) for g in grams))
    assert none.select(kneser_ney.scored(spark, kneser_ney.fit(none, order=order))).count() == 0


def test_quality_measures(docs, none, texts):
    for r in compression_rules.judged(docs).collect():
        text, q = texts[r.doc_id] or "", r.quality
        words = SPACED.findall(text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeats = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeats))
        assert not (q.kept and q.base_failed)
    assert compression_rules.judged(none).count() == 0


def test_compression_bands_tell_prose_from_noise_and_repeats():
    import pyarrow as pa

    noise = "".join(random.Random(1).choices([chr(c) for c in range(33, 127)], k=6000))
    measured = compression_rules.measure_texts(pa.array(["word " * 2000, noise])).to_pylist()
    assert measured[0]["ratio"] < 0.08 and measured[1]["ratio"] > 0.78


# prose, base64 and stuttering text made up for the test
PROSE = {
    "en": "The ferry left the harbour shortly after dawn, and most of the passengers stayed below because of the wind. "
          "Only an old carpenter sat on deck, mending a chair that nobody had asked for. He said that work kept his "
          "hands warm, and that a chair is always needed somewhere. When the island came into sight he put his tools "
          "away, folded his blanket and looked for his ticket in every pocket twice. A girl found it under the bench, "
          "laughed, and got an apple for her trouble. By noon the rain had stopped, the market was full of people, and "
          "the chair stood in front of the bakery with a small sign that offered it to anyone who felt tired.",
    "de": "Die Bäckerin öffnete ihren Laden jeden Morgen um fünf, obwohl vor sechs selten jemand kam. Sie mochte die "
          "ruhige Stunde, in der nur der Ofen knackte und draußen die ersten Vögel zu hören waren. Später holten die "
          "Schüler ihre Brötchen, danach kamen Handwerker, Lehrer und zuletzt der Pfarrer, der immer sein Geld vergaß.",
    "ru": "Старый смотритель маяка каждый вечер поднимался по узкой лестнице и зажигал лампу. Внизу шумело море, а в "
          "деревне уже закрывали ставни. Он любил это время, потому что никто не задавал вопросов и можно было спокойно "
          "пить чай, глядя на далёкие огни кораблей.",
    "zh": "清晨 的 雾 还没有 散去, 渔夫 已经 把 小船 推进 了 河里。 他的 孙女 坐在 岸边 读书, 偶尔 抬头 看看 水面 上 的 白鹭。 "
          "中午 他们 一起 回家, 奶奶 煮好 了 鱼汤 和 米饭, 邻居 也 带来 自己 种 的 青菜。",
}


def test_compression_decides_on_what_the_word_counts_let_pass(spark):
    draw = random.Random(4)
    words = PROSE["en"].split() + PROSE["de"].split()
    good = [*PROSE.values(), *(PROSE["en"][:n] for n in (120, 160, 220, 320, 450))]
    good += [" ".join(draw.choice(words) for _ in range(n)) for n in (250, 500, 3000)]
    coded = [base64.encodebytes(draw.randbytes(n)).decode() for n in (700, 1500, 3000, 9000, 40_000)]
    stutter = [" ".join(w for w in dict.fromkeys(words[:n]) for _ in range(5)) for n in (8, 12, 25, 60, 150)]
    rows = [(k, t, t in good) for k, t in enumerate(good + coded + stutter)]
    for r in compression_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, good boolean")).collect():
        assert not r.quality.base_failed and r.quality.kept == r.good, (len(r.text.encode()), r.text[:60], r.quality)


def test_language_identification(spark, none):
    draw = random.Random(5)
    sounds = {"aa": ["sha", "tho", "ing", "wer"], "bb": ["ção", "lhe", "ñu", "que"]}
    rows = [(k, " ".join("".join(draw.choices(sounds[x], k=3)) for _ in range(draw.randint(3, 60))), x)
            for k, x in enumerate(["aa", "bb"] * 60)]
    train = spark.createDataFrame(rows[:90] + [(900, None, "aa"), (901, "123", None)], "doc_id long, text string, lang string")
    model = language_id.fit(train)
    rest = spark.createDataFrame([*rows[90:], (1000, None, "und"), (1001, "12 !?", "und"), (1002, "", "und")], train.schema)
    seen = rest.select("lang", language_id.predicted(spark, model).alias("p")).collect()
    assert all(r.lang == r.p.language and 0 <= r.p.probability <= 1 for r in seen)
    assert [tuple(r.p) for r in train.select(language_id.predicted(spark, language_id.fit(none)).alias("p")).limit(1).collect()] == [("und", 0.0)]


def test_documents_stay_where_none_names_its_language(spark, docs, texts):
    kept = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in kept.collect()} == {k for k, t in texts.items() if any(c.isalpha() for c in t or "")}


def test_packed_pieces_hold_every_id_once(docs, none, texts):
    path, plain = tokenizer("word_bpe_49k.json")
    pieces = packing.pack(packing.encoded_documents(docs, path), sequence_tokens=64).collect()
    held, full = defaultdict(list), defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == full[r.sequence_id] and r.start == len(held[r.doc_id])
        held[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        full[r.sequence_id] += r.length
    assert held == {k: plain.encode(t or "", add_special_tokens=False).ids + [1] for k, t in texts.items()}
    assert all(n == 64 for k, n in full.items() if k < max(full)) and sorted(full) == list(range(len(full)))
    assert packing.pack(packing.encoded_documents(none, path)).count() == 0


def test_token_files_round_trip(spark, docs, none, texts, tmp_path):
    path, plain = tokenizer("byte_bpe_50k.json")
    wavelet.write_token_shards(docs, f"file://{tmp_path}/a", path, shard_tokens=500)
    at = 0
    for r in wavelet.read_token_shards(spark, f"file://{tmp_path}/a").orderBy("doc_id").collect():
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)
    assert wavelet.write_token_shards(none, f"file://{tmp_path}/b", path).count() == 0


def test_token_shards_start_where_the_ones_before_end(spark, tmp_path):
    # sizes and partition numbers whose bytes look like the first of a longer UTF-8 character
    sizes = {0: 194, 1: 225, 195: 51_394, 240: 3}
    for part, n in sizes.items():
        ids = np.arange(n) % 7
        shard = wavelet.Shard(part, 0, pa.array([part]), np.array([n]), wavelet.WaveletMatrix.of(ids, 3))
        (tmp_path / f"part-{part:06d}-000000.wmx").write_bytes(shard.to_bytes())
    got = wavelet.read_token_shards(spark, f"file://{tmp_path}").orderBy("doc_id").select("doc_id", "start", "n_tokens").collect()
    assert [tuple(r) for r in got] == [(0, 0, 194), (1, 194, 225), (195, 419, 51_394), (240, 51_813, 3)]


def test_wavelet_matrix_answers_from_its_planes():
    ids = np.random.default_rng(2).integers(0, 9, 1000)
    matrix = wavelet.WaveletMatrix.of(ids, 4)
    assert (matrix.ids() == ids).all() and (matrix.access(np.arange(1000)) == ids).all()
    for token in range(17):
        assert matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, 300) == (ids[:300] == token).sum()


def test_every_speaker_gets_a_point_of_view(spark):
    # invented chat turns
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
             (1, 3, "ann", None), (2, None, None, "alone"), (None, 0, "ann", "lost"), (3, 0, "eve", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.speaker): r for r in chat_perspectives.perspectives(df).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (3, "eve")}
    bob = got[1, "bob"]
    assert bob.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n"
                        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=ann\n<|im_end|>\n")
    assert [bob.text[s.start : s.end] for s in bob.learned] == ["Hello<|im_end|>"]
    cut = {(r.part, r.speaker): r for r in chat_perspectives.perspectives(df, max_turns=1).where("conv_id = 1").collect()}
    assert set(cut) == {(k, who) for k in range(4) for who in ("ann", "bob")}
    system = "<|im_start|>system\nBe kind.<|im_end|>\n"
    for who in ("ann", "bob"):
        assert all(cut[k, who].text.startswith(system) for k in range(4))
        assert system + "".join(cut[k, who].text.removeprefix(system) for k in range(4)) == got[1, who].text
    assert [[r.text[s.start : s.end] for s in r.learned] for r in (cut[k, "bob"] for k in range(4))] == [[], [], ["Hello<|im_end|>"], []]
    assert chat_perspectives.perspectives(df.limit(0)).count() == 0
