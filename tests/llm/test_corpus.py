"""Corpus jobs against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quai.llm.bpe import encoder
from quai.llm.fingerprints import PrefixHashes, fingerprint_of, shared_part
from quai.llm.languages import held_out, profiles, with_language
from quai.llm.near_duplicates import near_duplicates
from quai.llm.packing import pack, plan
from quai.llm.pages import main_text
from quai.llm.quality import judged, text_statistics
from quai.llm.repeats import without_repeats
from quai.llm.resampling import resampled
from quai.llm.shards import interleaved_shards
from quai.llm.tokens import with_decoded_text, with_token_ids
from quai.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, `group` string, band string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, exact and near copies, shared passages, null, empty and very long ones."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdeéß"), 4)) for _ in range(900)]
    draw = lambda n: [str(w) for w in rng.choice(words, n)]
    base, passage = draw(120), draw(40)
    out = [" ".join(base), " ".join(base), " ".join(base).upper(), None, "", " \t\n", "one", "one two three"]
    out += [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (3, 50, 100)]
    out += [" ".join(draw(30) + passage + draw(30)) + "\nlast line" for _ in range(6)]
    out += [" ".join(draw(60)) for _ in range(20)] + [" ".join(draw(30_000)), "same " * 80]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i, t, "xx", "hot" if i % 3 else None, 0, "g", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, texts[0], None, None, None, None, None)], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeats_match_brute_force(docs):
    cut, first = by_id(without_repeats(docs)), {}
    for row in docs.where("doc_id is not null").orderBy("doc_id").collect():
        words, gone = WORD.findall(row["text"] or ""), set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), row["doc_id"]) < row["doc_id"]:
                gone |= set(range(i, i + 13))
        got = cut[row["doc_id"]]
        assert (got["n_words"], got["n_removed"]) == (len(words), len(gone))
        assert WORD.findall(got["text"] or "") == [w for i, w in enumerate(words) if i not in gone]
        assert gone or got["text"] == row["text"]
        assert got["group"] == "g"
    assert cut[None]["n_removed"] == 0


def test_near_duplicates_match_brute_force(docs, texts):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, head = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((head[i], head[j]))
                head = [low if h == high else h for h in head]
    got = by_id(near_duplicates(docs, size=4))
    for i, h in enumerate(head):
        assert (got[3 * i]["component_id"], got[3 * i]["n_shingles"]) == (3 * h, len(sets[i]))
        assert got[3 * i]["kept"] == (h == i)
    assert got[None]["kept"]


def test_tokens_match_the_tokenizers_library(docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    for row in with_decoded_text(with_token_ids(docs, vocabulary, decoded="at_once"), vocabulary).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], dtype="<u4").tolist() == ids
        assert row["decoded"] == row["at_once"] == library.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(docs, vocabulary):
    rows, size = pack(docs, vocabulary, 256).collect(), 256
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= size
    lengths = {r["doc_id"]: len(np.frombuffer(r["ids"], "<u4")) + 1 for r in with_token_ids(docs, vocabulary).collect()}
    found = Counter()
    for r in rows:
        found[r["doc_id"]] += r["length"]
    assert found == lengths
    assert len(sequences) <= -(-sum(lengths.values()) // size) * 1.1 + 1


def test_plan_uses_every_piece():
    counts = {7: 3, 5: 4, 3: 9, 2: 1, 10: 2}
    used = Counter()
    for lengths, times in plan(counts, 10):
        assert sum(lengths) <= 10
        used.update({n: k * times for n, k in Counter(lengths).items()})
    assert used == counts


def test_statistics_match_brute_force(docs):
    for row in text_statistics(docs, ["doc_id", "text"]).collect():
        text = row["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_dup_lines"] == len(lines) - len(set(lines)) and row["n_repeat_words"] == len(repeated)


def test_learned_rules_reject_what_labels_call_low(spark):
    # Made-up documents: the low-quality ones are full of symbols.
    rows = [(i, " ".join(f"w{(i * 7 + k * k) % 997}{'y' * (i % 9)}{'%%' if i % 4 == 0 else ''}" for k in range(70))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 160)], "doc_id long, quality int")
    kept = by_id(judged(docs, labels, ["doc_id"]))
    assert all(r["kept"] == (i % 4 != 0) for i, r in kept.items())


def test_shards_hold_the_mixture(spark):
    docs = spark.range(1000).selectExpr("id doc_id", "case when id % 3 = 0 then 'hot' when id % 100 = 1 then null else 'b' end source")
    rows = interleaved_shards(docs, 7).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
        assert abs(sum(r["source"] == "hot" for r in rows if r["shard"] == shard) - 334 / 7) <= 2


def test_main_text_leaves_out_menus_and_repeated_containers(spark):
    # Made-up pages of one site; the box's class says nothing, its few texts do.
    page = ('<html><head><title>t</title></head><body><nav><li>menu {0}</li></nav><div class="x7">box {1}</div>'
            '<div class="ad">buy</div><div class="text"><h1>Title {0}</h1><p>one  &amp;\n two {0}<br></div>'
            '<script>"</p>"</script><footer>end</footer></body></html>')
    rows = [(i, "http://a.example/p", page.format(i, i % 3)) for i in range(300)] + [(300, None, None), (301, "x", "")]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\none & two {i}" for i in range(300)} | {300: "", 301: ""}


def test_shards_share_sources_of_one_row(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "if(id % 2 = 0, 'hot', concat('site', id)) source")
    single = Counter(r["shard"] for r in interleaved_shards(docs, 4).collect() if r["source"] != "hot")
    assert all(190 < single[shard] < 310 for shard in range(4))


def page_texts(spark, rows):
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    return [r["text"] for r in main_text(pages).orderBy("page_id").collect()]


def test_main_text_stays_if_a_third_of_the_pages_are_copies(spark):
    # Made-up pages of one site: the first hundred hold the same text under different menus.
    texts = [f"text {max(i, 99)} of the site" for i in range(300)]
    rows = [("http://a.example/p", f'<body><nav>menu {i}</nav><div class="w"><div class="x1">{t}</div><div class="x2">note</div></div></body>')
            for i, t in enumerate(texts)]
    assert page_texts(spark, rows) == texts


def test_names_do_not_remove_what_holds_most_of_the_text(spark):
    # Made-up pages whose wrappers are named after the sidebar next to the text.
    wrappers = ('div class="has-sidebar"', 'div class="no-sidebar"', 'section id="content-sidebar"', "form")
    texts = [f"story {i} with its own words {i * i}" for i in range(240)]
    rows = [(f"http://{i % 4}.example/p", f'<body><{wrappers[i % 4]}><article>{t}</article><div class="sidebar">about us</div>'
             f'</{wrappers[i % 4].split()[0]}></body>') for i, t in enumerate(texts)]
    assert page_texts(spark, rows) == texts


def test_notices_of_small_sites_go_at_any_table_size(spark):
    # Made-up pages: six sites share a notice, one site of eight pages has its own, and 6,000 other pages have none.
    page = '<body><div class="{}">{}</div><div class="x2">text {} of this page</div></body>'
    rows = [(f"http://s{i % 6}.example/", page.format("x1", "we use things", i)) for i in range(6)]
    rows += [("http://own.example/", page.format("x3", "open on Mondays", i)) for i in range(6, 14)]
    rows += [(f"http://t{i % 3000}.example/", f'<body><div class="x2">text {i} of this page</div></body>') for i in range(14, 6014)]
    assert page_texts(spark, rows) == [f"text {i} of this page" for i in range(6014)]


@pytest.mark.parametrize("count", [1, 100, 200, 300])
def test_comments_and_forms_go_at_any_size_of_site(spark, count):
    # Made-up pages whose comments are longer than the article and differ on every page.
    page = ('<body><article>story {0}</article><div class="comments">I think that {0} is wrong, says reader {0}</div>'
            '<form>your name {0}</form></body>')
    assert page_texts(spark, [("http://a.example/", page.format(i)) for i in range(count)]) == [f"story {i}" for i in range(count)]


def test_unusual_markup_keeps_the_article(spark):
    # Made-up pages: no end of the head, empty drawings, an article's own header, a caption and a formula.
    pages = ['<html><head><title>t</title><meta charset="utf-8"><body><p>one</p></body></html>',
             '<body><p>one <svg/>two</p><svg width="1"/><p>three</p><svg><text>no</text></svg><iframe><p>four</p></body>',
             '<body><header>site</header><article><header><h1>Title</h1></header><figure><img><figcaption>caption</figcaption></figure>'
             '<p>as <math><mi>x</mi></math> grows</p><footer>by me</footer></article></body>']
    got = page_texts(spark, [(f"http://{i}.example/", p) for i, p in enumerate(pages)])
    assert got == ["one", "one two\nthree\nfour", "Title\ncaption\nas x grows"]


def test_long_words_with_a_pattern_stay_apart(vocabulary):
    # The two words are complements: any polynomial hash modulo 2**64 is the same for both.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    hashes = split_words([one.encode(), other.encode()]).hashes
    assert hashes[0] != hashes[1]
    library, coder = Tokenizer.from_file(vocabulary), encoder(vocabulary)
    for text in (one, other):
        assert coder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_languages_on_held_out_documents(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/documents.parquet").withColumn("test", held_out(F.col("doc_id")))
    got = with_language(docs, profiles(docs.where("not test"))).where("test").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert got[0] > 0.98
    odd = with_language(spark.createDataFrame([(None,), ("",), ("12 %",)], "text string"), profiles(docs.limit(50)))
    assert {r["lang_pred"] for r in odd.collect()} == {"und"}


def test_letters_of_all_planes_have_a_language(spark):
    # Full-width Latin, Arabic presentation forms, mathematical letters and Gothic.
    texts = ["ｆｕｌｌ ｗｉｄｔｈ", "ﺳﻼﻡ", "𝐛𝐨𝐥𝐝", "𐌲𐌿𐍄𐌹𐍃𐌺"]
    docs = spark.createDataFrame([(t, f"l{i}") for i, t in enumerate(texts)], "text string, lang string")
    assert all(r["lang_pred"] == r["lang"] for r in with_language(docs, profiles(docs)).collect())


def test_resampling_prefers_target_text(spark):
    # Made-up documents of two kinds; only one kind is wanted.
    rows = [(i, " ".join(f"{'good' if i % 2 else 'bad'}{(i * k) % 50}" for k in range(60))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = resampled(docs, docs.where("doc_id % 2 = 1 and doc_id < 200"), 0.5)
    ids = [r["doc_id"] for r in drawn.collect()]
    assert len(ids) == 200 and sum(i % 2 for i in ids) > 190


def test_prefix_hashes_find_spans_and_extensions(texts):
    long = texts[-2]
    a, b = PrefixHashes(long), PrefixHashes(long[:700] + "#" + long[701:])
    assert a.common_extension(0, b, 0) == 700
    assert a.common_extension(701, b, 701) == len(long) - 701
    assert a.spans([5], 30)[0] == PrefixHashes(long[5:35]).spans([0], 30)[0]
    assert fingerprint_of(None) == fingerprint_of("")
    half = long[: len(long) // 2]
    assert 0.4 < shared_part(fingerprint_of(long), fingerprint_of(half)) < 0.9
    assert shared_part(fingerprint_of(long), fingerprint_of(long)) == 1


def test_empty_tables_stay_empty(spark, docs, vocabulary):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (without_repeats(none), near_duplicates(none), pack(none, vocabulary), with_token_ids(none, vocabulary),
                   judged(none, labels, ["doc_id"]), interleaved_shards(none.select("doc_id", "source"), 4),
                   with_language(none, profiles(none)), resampled(none, none, 0.5)):
        assert result.count() == 0
