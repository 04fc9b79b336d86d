"""The text operators against brute force, on small rows with nulls, repeats and ties."""

import base64
import hashlib
import os
import random
import re
import time

import pytest
import xxhash
from pyspark.sql import functions as F

from gradwell.llm import (
    decontamination,
    exact_dedup,
    html_text,
    near_dedup,
    packing,
    quality,
    repeated_passages,
    sharding,
    token_counts,
    web_archive,
)
from gradwell.llm.components import components
from gradwell.llm.rows import drop_ids, one_row_per_id

# Made-up words; the texts below are invented for the tests.
WORDS = "amber brook cedar delta ember fjord grove heath inlet jetty knoll lagoon marsh nook orchard pond quarry reef".split()
SCHEMA = "doc_id long, text string, digest string, n long, mask long"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, n) for n in (1, 4, 30, 80, 200, 400, 900)]
    rows = list(enumerate([*base, base[3], base[3].upper(), base[4] + " tail", "x. " + base[5], "", None, "  ", "a" * 3000]))
    shared = prose(rng, 25)
    rows += [(40 + i, prose(rng, 12) + " " + shared + " " + prose(rng, 5)) for i in range(6)]
    rows += [(60, "ÄÖ " * 40), (61, "äö " * 40), (62, "short"), (63, "short")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns named like the operators' own, and a repeated row and one without an id."""
    rows = [(i, t, "d", None, 1) for i, t in [*texts, texts[2], (None, "no id")]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_largest_id_and_the_index_remembers(spark, docs, texts, scratch):
    index = exact_dedup.DigestIndex(spark, scratch, buckets=4)
    got = {r.doc_id: r for r in exact_dedup.deduplicate(docs, index).collect()}
    lower = lambda t: (t or "").encode().lower()
    for i, t in texts:
        same = [j for j, u in [*texts, texts[2]] if lower(u) == lower(t)]
        assert got[i].text_sha256 == hashlib.sha256(lower(t)).hexdigest()
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
    later = spark.createDataFrame([(900, texts[3][1]), (901, "new here")], "doc_id long, text string")
    again = {r.doc_id: r.keep_id for r in exact_dedup.deduplicate(later, exact_dedup.DigestIndex(spark, scratch, 4)).collect()}
    assert again == {900: got[3].keep_id, 901: 901}


def test_fingerprints_and_groups_match_all_pairs(spark, docs, texts):
    def expected(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        n = min(3, len(words))
        h = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: expected(t) for i, t in texts}
    root = {i: i for i in prints}
    for _ in range(4):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_dedup.near_duplicates(docs, 3, 3).filter("doc_id is not null").collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {i: (prints[i], root[i]) for i in prints}


def test_crowded_shards_are_divided_without_losing_links(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    values = sorted({centre ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(7))) for _ in range(150)})
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    got = {r.node: r.root for r in components(near_dedup.links(nodes, 3, shard_size=60)).collect()}
    root = list(range(len(values)))
    for _ in range(4):
        for a, x in enumerate(values):
            for b, y in enumerate(values):
                if (x ^ y).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert [got.get(i, i) for i in range(len(values))] == root


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, j) for j in range(8, 60)] + [(3, 3), (7, 8)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{j: 7 for j in range(8, 60)}}


def test_repeated_passages_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, t in sorted(texts):
        raw = (t or "").encode()
        gone, own = bytearray(len(raw)), {raw[k : k + 50] for k in range(len(raw) - 49)}
        for k in range(len(raw) - 49):
            if raw[k : k + 50] in seen:
                gone[k : k + 50] = b"\1" * 50
        seen |= own
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        expected[i] = (len(raw), sum(gone), len(re.findall(rb"\x01+", gone)), kept)
    limit, spark = "spark.sql.sources.bucketing.maxBuckets", docs.sparkSession
    for at_once, buckets in ((4 << 20, "100000"), (1000, "100000"), (1000, "3")):
        spark.conf.set(limit, buckets)
        try:
            rows = repeated_passages.remove_repeats(docs, 50, at_once).collect()
        finally:
            spark.conf.unset(limit)
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


def test_phrases_cover_every_window_once():
    text = (b"ab" * 500) + bytes(range(256)) * 3
    _, start, windows = repeated_passages.phrases(text, 50)
    covered = [w for s, n in zip(start.tolist(), windows.tolist()) for w in range(s, s + n)]
    assert covered == list(range(len(text) - 49))


def test_shards_are_even_and_gapless(docs, texts):
    rows = sharding.assign_shards(docs, 5).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts) + 2
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    loose = sharding.assign_shards(docs, 5, load_factor=3.0)
    assert loose.count() == len(rows)


def test_keys_leave_home_only_when_it_is_full(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    home = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 4, load_factor=4.0).collect()}
    placed = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 4).collect()}
    assert len(placed) == 2000
    for shard in range(4):
        wanted = sum(s == shard for s in home.values())
        assert sum(placed[i] == s == shard for i, s in home.items()) == min(wanted, 500)


def test_benchmark_items_inside_long_texts(spark, docs):
    rng = random.Random(9)
    items = [(1, prose(rng, 30)), (2, prose(rng, 12)), (3, "too short"), (4, None), (5, prose(rng, 60))]
    half = " ".join(items[4][1].split()[:30])
    found = [(100, prose(rng, 3000) + " " + items[0][1].upper() + "! " + prose(rng, 50)), (101, items[1][1]), (102, half)]
    more = docs.unionByName(spark.createDataFrame([(i, t, "", 0, 0) for i, t in found], SCHEMA))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_items(more, benchmark).collect()}
    assert got == {(100, 1): 1.0, (101, 2): 1.0}


def test_benchmark_items_shorter_than_a_shingle(spark):
    items = [(1, "Quartz"), (2, "violet heron, 7"), (3, "a b c d"), (4, "..."), (5, "one two three four five")]
    texts = [(1, "The VIOLET heron 7 flew."), (2, "violet heron and 7 quartz, quartz"), (3, "a b c d"), (4, "a b c"), (5, None)]
    texts += [(6, "so one two three four five a b c d")]
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    got = decontamination.find_items(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 2), (2, 1), (3, 3), (6, 3), (6, 5)]
    assert {(r.n_shingles, r.n_found, r.containment) for r in got} == {(1, 1, 1.0)}


def test_benchmark_items_with_several_texts_need_the_words_of_all(spark):
    rng = random.Random(4)
    first, second = prose(rng, 24), prose(rng, 24)
    items = spark.createDataFrame([(1, first), (1, second), (1, first), (2, "short one"), (2, second)], "item_id long, text string")
    texts = [(1, first), (2, f"{first} and {second}"), (3, f"{second} short one")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_shingles, r.n_found) for r in decontamination.find_items(docs, items).collect()}
    assert got == {(2, 1): (40, 40), (2, 2): (21, 20), (3, 2): (21, 21)}


def test_packing_gives_every_text_back(docs, texts, tokenizer):
    from tokenizers import Tokenizer

    whole_text, capacities = Tokenizer.from_file(tokenizer), [16, 64, 256]
    rows = packing.pack_documents(docs, capacities, tokenizer).filter("doc_id is not null").collect()
    whole, used = {}, {}
    for r in rows:
        whole.setdefault(r.doc_id, {})[r.piece] = r.text
        used.setdefault((r.sequence_id, r.capacity), []).append((r.seq_offset, r.n_tokens))
        assert r.n_tokens == len(whole_text.encode(r.text, add_special_tokens=False))
        assert r.n_bytes == len(r.text.encode())
    assert {i: "".join(p[k] for k in sorted(p)) for i, p in whole.items()} == {i: t or "" for i, t in texts}
    for (_, capacity), places in used.items():
        ends = [o + n for o, n in sorted(places)]
        assert ends[-1] <= capacity
        assert all(a <= b for a, (b, _) in zip(ends, sorted(places)[1:]))


def test_packing_costs_little_more_than_the_best():
    capacities, rng = [8, 16, 32], random.Random(6)
    price = lambda used: next(64 + c + c * c / 16384 for c in capacities if c >= used)

    def best(lengths, sequences=()):
        """The least cost over all ways to deal the texts to sequences."""
        if not lengths:
            return sum(map(price, sequences))
        n, rest = lengths[0], lengths[1:]
        joined = [best(rest, (*sequences[:k], u + n, *sequences[k + 1 :])) for k, u in enumerate(sequences) if u + n <= 32]
        return min([best(rest, (*sequences, n)), *joined])

    spent = least = 0
    for _ in range(40):
        lengths = [rng.randrange(1, 25) for _ in range(7)]
        spent += sum({k: price(c) for k, _, c in packing.pack(lengths, capacities)}.values())
        least += best(lengths)
    assert least <= spent <= 1.05 * least


def test_token_counts_equal_the_tokenizer(docs, texts, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    odd = ["a \x1c b\x85 c  \n\n d", "x<|endoftext|> y", "it's  3 %%% \t", "　wide\xa0 space ", "  ", "don 't\r\n"]
    counter = token_counts.TokenCounter(tokenizer, batch_bytes=50, remembered=2000, stretch=100)
    rng = random.Random(2)
    # Made-up text without white space: letters, Chinese characters, digits, marks, and all of them.
    kinds = ["etaoinshrdlu", "的一是不了人我在有他这中大来上，。", "".join(map(chr, range(0x5000, 0x5200))), "0123456789", "=-_*'.", "ab'st的。19=é🙂", "a"]
    odd += ["".join(rng.choices(kind, k=5000)) for kind in kinds] + [" ".join(kinds) * 40]
    for text in [*odd, *(t or "" for _, t in texts)]:
        assert counter.count(text) == len(whole.encode(text, add_special_tokens=False))
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, tokenizer, 512).collect()}
    assert all(got[i] == len(whole.encode(t or "", add_special_tokens=False)) for i, t in texts)


def test_a_word_is_tokenized_once_whatever_marks_follow(tokenizer):
    from tokenizers import Tokenizer

    whole, counter, encoded = Tokenizer.from_file(tokenizer), token_counts.TokenCounter(tokenizer), []
    encode = counter._encode
    counter._encode = lambda batch: (encoded.extend(batch), encode(batch))
    text = "A brooklet brooklet, brooklet. brooklet!? forêt; мир... brooklet's brooklet<|endoftext|> 3rd\u3000 x\xa0 y\u2028"
    assert counter.count(text) == len(whole.encode(text, add_special_tokens=False))
    assert sorted(encoded) == sorted(["A", " brooklet's", " brooklet<|endoftext|>", " 3rd\u3000 x\xa0 y\u2028"])


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a.example.com/x", "<p>é</p>"), (2, "http://b.example.com/y", "<p>é</p>"), (3, None, None)]
    pages += [(4, "http://a.example.com/x", "other"), (5, "not a url\n", ""), (6, "http://[bad", "z" * 5000)]
    frame = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    web_archive.write_archive(frame, scratch, "2026-01-01T00:00:00Z", block_captures=2)
    first = {(h or ""): min(i for i, _, g in pages if (g or "") == (h or "")) for _, _, h in pages}
    got = {r.page_id: r for r in web_archive.look_up(spark, scratch, frame).collect()}
    for i, _, h in pages:
        raw = (h or "").encode()
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert got[i].payload_bytes == len(raw)
        assert got[i].refers_to == (None if first[h or ""] == i else first[h or ""])
        assert got[i].record_type == ("revisit" if got[i].refers_to else "response")
        assert got[i].refers_to or bytes(got[i].payload) == raw
    one = web_archive.look_up(spark, scratch, frame.filter("page_id = 1"))
    assert sorted(r.page_id for r in one.collect()) == [1, 4]


def test_archive_gives_urls_that_share_a_key_once(spark, scratch):
    pages = [(1, "http://a.example.com/x\ny", "one"), (2, "http://a.example.com/x%0Ay", "two"), (3, "http://a.example.com/x", "3")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archive(frame, scratch, "2026-01-01T00:00:00Z")
    assert sorted(r.page_id for r in web_archive.look_up(spark, scratch, frame).collect()) == [1, 2, 3]


def test_archive_finds_urls_after_one_that_fills_several_ranges(spark, scratch):
    hosts = ["a"] * 900 + ["b"] * 3 + ["c"] * 900 + ["d"] * 3
    frame = spark.createDataFrame([(i, f"http://{h}.example.com/", str(i)) for i, h in enumerate(hosts)], "page_id long, url string, html string")
    settings = {"spark.sql.shuffle.partitions": "48", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        web_archive.write_archive(frame, scratch, "2026-01-01T00:00:00Z", block_captures=10)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r.page_id for r in web_archive.look_up(spark, scratch, frame).collect()) == list(range(len(hosts)))


def test_main_text_of_pages():
    long = "Rain fell on the harbour, and the boats, all of them, stayed in until the wind had turned again."
    page = (
        "<html><head><title>T</title><script>var a='</p><p>no';</script></head><body><header><p>Site, name</p></header>"
        "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='cookie-notice'>We use cookies, a lot.</div>"
        f"<article><h1>Head &amp; line</h1><p>{long}<p>A\n <b>second</b>&nbsp;part<br>here</p><div><p>{long}</p></div>"
        f"<div class='ad'>Buy, buy, buy</div><form><input>Name</form><section id=comments><p>{long}</p></section></article>"
        "<aside><p>More, to read, here</p></aside><footer>&copy; us</footer><!-- end"
    )
    assert html_text.main_text(page) == f"Head & line\n\n{long}\n\nA second part here\n\n{long}"
    plain = f"<body><div id=top><a href=x>One</a> <a href=y>Two</a></div><div><div><h2>H</h2><p>{long}</p><p>{long}</p></div></div>"
    assert html_text.main_text(plain) == f"H\n\n{long}\n\n{long}"
    assert [html_text.main_text(p) for p in ("", "<nav>x</nav>", "<", "<!--", "a < b")] == ["", "", "<", "", "a < b"]


def test_main_text_of_an_article_in_unequal_sections():
    line = "Rain fell on the harbour, and the boats, all of them, stayed in until the wind, at last, had turned again."
    section = lambda name, n: "<section>" + "".join(f"<p>{name} {i}: {line}</p>" for i in range(n)) + "</section>"
    page = (
        "<body><div><a href=x>One</a> <a href=y>Two</a></div><div><p>A lead.</p></div><div>Bare text"
        f"{section('long', 50)}<blockquote>Quoted.</blockquote><pre>code</pre>{section('short', 5)}<section><p>The end.</p></section></div>"
    )
    parts = ["A lead.", "Bare text", *(f"long {i}: {line}" for i in range(50)), "Quoted.", "code"]
    assert html_text.main_text(page) == "\n\n".join([*parts, *(f"short {i}: {line}" for i in range(5)), "The end."])


def test_main_text_inside_marked_wrappers():
    line = "Rain fell on the harbour, and the boats, all of them, stayed in until the wind, at last, had turned again."
    body, text = f"<p>{line}</p>" * 3, "\n\n".join([line] * 3)
    nav, talk = "<nav>Menu</nav>", f"<div id=comments>{f'<article class=comment><p>{line}</p></article>' * 9}</div>"
    opening = ["<form>", "<div class='content has-sidebar'>", "<div id=no-sidebar>", "<div class=sidebar-left>", "<div class=widget>", "<header>"]
    for tag in opening:
        end = f"</{tag[1:-1].split()[0]}>"
        assert html_text.main_text(f"<body>{nav}{tag}<article>{body}</article>{end}") == text
        assert html_text.main_text(f"<body>{nav}<main>{tag}<article>{body}</article>{end}</main>") == text
        if tag != "<header>":
            assert html_text.main_text(f"<body>{nav}{tag}{body}{end}") == text
            assert html_text.main_text(f"<body>{nav}{tag}<article>{body}</article>{talk}{end}") == text
    assert html_text.main_text(f"<main><div>{body}</div>{talk}</main>") == text
    assert html_text.main_text(f"<head><title>T</title><body>{body}") == text
    for page in ("<div class=ad>{0}</div><article>Short.</article>", "<article>Short.<div class=ad>{0}</div></article>"):
        assert html_text.main_text(page.format(body)) == "Short."


def test_main_text_judges_whole_names():
    line = "Rain fell on the harbour, and the boats, all of them, stayed in until the wind, at last, had turned again."
    kept = [
        ("<h2 id='comments'>", "Comments on law"), ("<h2 id=search>", "The search"), ("<p class='notice-board'>", "A board"),
        ("<div class='form-of-government'>", "A republic"), ("<div class='shared-memory'>", "Memory"), ("<p class=ad>", "Anno"),
    ]
    gone = "".join(f"<div class='{n}'>Gone</div>" for n in ("ad", "ad-slot left", "cookieNotice", "user_comments", "site-footer"))
    parts = "".join(f"{tag}{text}</{tag[1:].split()[0]}>" for tag, text in kept)
    expected = "\n\n".join([line, *(text for _, text in kept)])
    assert html_text.main_text(f"<article><p>{line}</p>{parts}{gone}</article>") == expected


@pytest.mark.parametrize("part, n", [("<div>x", 100_000), ("<a", 500_000), ("<b></i>x", 60_000), ("<!a", 300_000), ("<span>x", 60_000)])
def test_main_text_takes_linear_time(part, n):
    seconds = []
    for times in (n // 8, n):
        began = time.process_time()
        html_text.main_text("5 > 3 " + part * times)
        seconds.append(time.process_time() - began)
    assert seconds[1] < 24 * max(seconds[0], 0.02)


def test_quality_on_held_out_labels(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.train(read("documents"), read("labels"), ~held_out)
    scored = quality.score_documents(read("documents"), model).filter(held_out).join(read("labels"), "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95


def test_empty_tables(spark, empty, scratch, tokenizer):
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        exact_dedup.deduplicate(empty, exact_dedup.DigestIndex(spark, f"{scratch}-index", 2)),
        near_dedup.near_duplicates(empty, 3, 3),
        repeated_passages.remove_repeats(empty),
        sharding.assign_shards(empty, 4),
        decontamination.find_items(empty, items),
        packing.pack_documents(empty, [64], tokenizer),
        token_counts.count_tokens(empty, tokenizer, 512),
        quality.score_documents(empty, quality.train(empty, spark.createDataFrame([], "doc_id long, quality int"), F.lit(True))),
        html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_rows_are_dropped_by_id(spark, docs, texts):
    left = drop_ids(docs, spark.createDataFrame([(1,), (2,), (None,)], "doc_id long"))
    assert left.columns == docs.columns
    assert left.count() == len(texts) + 2 - 3
    assert one_row_per_id(docs).count() == len(texts) + 1
