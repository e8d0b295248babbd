"""The text operators on small rows built here, against plain Python versions."""

import base64
import collections
import gzip
import hashlib
import math
import os
import time
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from avialytics.llm import (context_tree, exact_dedup, jaccard, line_dedup, main_text, mixing, packing, quality, queries,
                            top_k, warc)
from avialytics.llm.columns import word_count
from avialytics.llm.labelled_pages import labelled_pages
from avialytics.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, size int"
LONG = " ".join(f"word{i % 997}x{i % 89}" for i in range(40_000))
# Invented texts: copies, white space only, nulls, line breaks, a long text and a tie.
ROWS = [(1, "One two  three four", "en", "a", 1), (2, "One two three four", "en", "a", 1), (3, None, None, None, None),
        (4, "", "en", "b", 2), (5, " \n\t ", "de", None, 3), (6, LONG, "en", "b", 4), (7, LONG + " end", "en", "c", 4),
        (8, "one two three FOUR", "en", "c", 5), (9, "short", "en", "c", 5), (9, "short", "en", "c", 5)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_top_k_matches_all_products_with_ties(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.integers(-3, 4, 5).tolist() for i in range(60)}
    rows = [(i, [x / 256 for x in v]) for i, v in vectors.items()]
    rows += [(100, None), (101, [0.1, None, 0.0, 0.0, 0.0]), (102, [float("nan")] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, e array<double>").select(
        "vec_id", top_k.quantised("e").alias("vector"))
    got = top_k.exact_top_k(table, F.col("vec_id") % 10 == 0, k=4, shard_rows=7, query_rows=2, fan_in=2).collect()
    expected = set()
    for query in range(0, 60, 10):
        ranked = sorted((-int(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        expected |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(ranked[:4])}
    assert {tuple(row) for row in got} == expected


def test_exact_duplicates(documents, empty):
    rows = {row.doc_id: row for row in exact_dedup.exact_duplicates(documents).collect()}
    assert (rows[2].keep_id, rows[2].group_size, rows[2].kept) == (1, 2, False)
    assert rows[4].keep_id == 3 and rows[5].keep_id == 5 and rows[7].keep_id == 7
    assert rows[1].text_sha256 == hashlib.sha256(b"One two three four").hexdigest()
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_chunks_follow_content():
    text = LONG.encode()
    ends = exact_dedup.chunk_ends(text)
    moved = exact_dedup.chunk_ends(b"new start " + text) - 10
    assert ends[-1] == len(text) and len(set(ends) & set(moved)) > 0.9 * len(ends)
    assert np.diff(exact_dedup.chunk_ends(b"a" * 300_000), prepend=0).max() <= exact_dedup.LONGEST_CHUNK


def test_repeated_lines(spark, empty):
    rows = [(i, f"Own {i}\n  Shared LINE\t\nrare {i % 5}", i) for i in range(12)] + [(20, None, 0), (None, "shared line", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    got = {row.doc_id: row for row in line_dedup.drop_repeated_lines(table, 10).collect()}
    assert got[3].text == "Own 3\nrare 3" and (got[3].n_lines, got[3].n_dropped) == (3, 1)
    assert got[20].text == "" and got[20].n_lines == 1 and got[None].n_dropped == 1
    first = {row.doc_id: row.n_dropped for row in line_dedup.drop_repeated_lines(table.dropna(), 10, keep_first=True).collect()}
    assert first[0] == 0 and first[1] == 1
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_packing_keeps_every_token(documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(documents, path, capacity=256).collect()
    tokenizer, parts, filled = Tokenizer.from_file(path), collections.defaultdict(list), collections.defaultdict(list)
    for piece in pieces:
        parts[piece.doc_id].append((piece.start, np.frombuffer(piece.ids, "<u4").tolist()))
        filled[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, text, *_ in ROWS[:-2]:
        ids = [token for _, own in sorted(parts[doc_id]) for token in own]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for own in filled.values():
        own.sort()
        assert all(at + length == after for (at, length), (after, _) in zip(own, own[1:])) and sum(own[-1]) <= 256
    assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("text", ["a  b", " x  y\x1cz \x85q\r\n\r\n k", "it's  don't\n 's", "<|endoftext|> a  ", " "])
def test_word_tokenizer_equals_the_whole_one(text):
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    whole = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert packing.WordTokenizer(definition).encode(text).tolist() == whole


def test_archives_round_trip(spark, tmp_path):
    # An invented page that holds what looks like another record.
    pages = [(1, "u", "same"), (2, "u\r\nX: y", "same"), (3, None, None), (4, "u", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "out"))
    rows = {int(row.metadata.fields["page-id"]): row for row in
            warc.captures(warc.read_records(spark, str(tmp_path / "out"))).collect()}
    assert len(rows) == 4 and rows[1].record_type == "revisit" and rows[1].refers_to == rows[2].record_id
    assert bytes(rows[4].payload).decode() == pages[3][2] and rows[3].payload_bytes == 0
    assert rows[2].request.target_uri == "u%0D%0AX: y"


def test_every_page_comes_back_from_the_archives(spark, tmp_path):
    # Pages without an id, with a repeated one, and repeated whole.
    pages = [(1, "u", "one"), (1, "u", "other"), (5, "u", "one"), (5, "u", "one"), (None, "u", "one"), (None, "u", None),
             (None, None, "ünique"), (7, "u", ""), (8, "u", "long " * 300_000)]
    table = spark.createDataFrame([(*page, 0) for page in pages], "page_id long, url string, html string, row int")
    table.write.parquet(str(tmp_path / "pages.parquet"))
    got = [tuple(row) for row in queries.archived_captures(spark, str(tmp_path)).collect()]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        largest = max((other for other, _, text in pages if (text or "") == (html or "")), key=lambda other: (other is not None, other))
        first = largest == page_id and not any(row[0] == page_id and row[1] == len(payload) and row[3] == "response" for row in expected)
        expected.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         *(("response", None) if first else ("revisit", largest))))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    table.limit(0).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert queries.archived_captures(spark, str(tmp_path / "none")).count() == 0


def test_damaged_archives_are_reported():
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    whole = gzip.compress(record * 2000)
    assert [row[1] for row in warc.parse_archive(whole)] == ["resource"] * 2000
    for broken in (whole[:-20], record * 2000 + record[:-6], record * 2000 + b"more"):
        *read, last = warc.parse_archive(broken, "name")
        assert len(read) > 1000 and last[1] == "damaged" and last[3] == "name"


def test_text_likelihoods(documents, empty):
    rows = context_tree.text_likelihoods(documents, F.col("doc_id") != 8, block_bytes=1 << 16).collect()
    assert len(rows) == len(ROWS) and all(row.score < 0 for row in rows)
    by_id = {row.doc_id: row for row in rows}
    assert by_id[8].n_tokens == 5 and by_id[8].n_known == 5 and not by_id[8].trained
    assert context_tree.text_likelihoods(empty, F.lit(True)).count() == 0


def test_likelihood_is_that_of_the_weighted_trees(spark):
    depth, texts = 3, {0: "abracadabra", 1: "abra cadabra", 2: "abrupt"}
    counts, children = collections.defaultdict(lambda: [0, 0]), collections.defaultdict(set)

    def decisions(text):
        whole = b"\xfe" * depth + text.encode() + b"\xff"
        for at in range(depth, len(whole)):
            bits = f"{whole[at]:08b}"
            for place in range(8):
                yield [(bits[:place], whole[at - level:at]) for level in range(depth + 1)], int(bits[place])

    for number in (0, 1):
        for path, bit in decisions(texts[number]):
            for level, node in enumerate(path):
                counts[node][bit] += 1
                if level:
                    children[path[level - 1]].add(node)

    def block(node):
        zeros, ones = counts[node]
        return math.gamma(zeros + 0.5) * math.gamma(ones + 0.5) / math.gamma(zeros + ones + 1) / math.pi

    def weighted(node):
        if len(node[1]) == depth:
            return block(node)
        return (block(node) + math.prod(map(weighted, children[node]))) / 2

    def predicted(path, bit):
        own = (counts[path[0]][bit] + 0.5) / (sum(counts[path[0]]) + 1)
        if len(path) == 1:
            return own
        stop = block(path[0]) / 2 / weighted(path[0])
        return stop * own + (1 - stop) * predicted(path[1:], bit)

    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in context_tree.text_likelihoods(table, F.col("doc_id") < 2, depth=depth).collect():
        expected = sum(math.log10(predicted(path, bit)) for path, bit in decisions(texts[row.doc_id]))
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_mix_meets_targets(spark, documents, empty):
    rows = [(i, "w " * (i % 7), "big" if i % 3 else None) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, word_count(), F.col("place") + 1).collect()
    taken, target = collections.Counter(), {}
    for row in mixed:
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert 0 <= row.taken <= 3 * row.size
    assert all(abs(taken[source] - target[source]) <= 1 for source in target)
    again = mixing.mix_sources(table.repartition(7), word_count(), F.col("place") + 1).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in mixed}
    assert mixing.mix_sources(documents, word_count(), F.lit(1)).count() == len(ROWS)
    assert mixing.mix_sources(empty, word_count(), F.lit(1)).count() == 0


def test_capped_sources_share_their_excess(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 100, 1.0), ("c", 190, 2.0)], "source string, source_size long, weight double")
    target = {row.source: row.target for row in mixing.source_targets(sources).collect()}
    assert target == pytest.approx({"a": 30, "b": 90, "c": 180})


def test_similar_documents_match_all_pairs(spark, empty):
    draw = np.random.default_rng(5)
    base = [f"w{i}" for i in range(60)]
    texts = {0: None, 1: "  ", 2: "a b", 3: "A  b", 4: "a b c"}
    for i in range(5, 60):
        words = list(base) if i % 2 else [f"{i % 8}v{j}" for j in range(60)]
        for at in draw.integers(0, 60, draw.integers(0, 5)):
            words[at] = f"x{draw.integers(0, 50)}"
        texts[i] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for options in ({}, {"tile_rows": 4}, {"tile_rows": 4, "joint_rows": 2, "block_bytes": 500}):
        got = jaccard.similar_documents(table, words=3, percent=80, **options).collect()
        assert {row.doc_id: (row.n_ngrams, row.component_id) for row in got} == {i: (len(sets[i]), group[i]) for i in texts}
    assert jaccard.similar_documents(empty).count() == 0


def test_splitting_texts_takes_little_memory(monkeypatch):
    monkeypatch.setattr(jaccard, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    # Made-up texts of numbers, 8 MB in all.
    texts = [" ".join(str(100_000 + 1000 * i + j) for j in range(1000)) for i in range(1200)]
    batch = pa.record_batch([pa.array(range(1200), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    split = jaccard._split(5, np.uint64(0.6 * 2.0 ** 64), 8, 1 << 23)
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in split(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows > 8 and peak < 5 * batch.nbytes


@pytest.mark.parametrize("n_ngrams, tile_rows", [(2000, 16), (20_000, 160)])
def test_a_large_group_is_dealt_to_more_cells(spark, n_ngrams, tile_rows):
    group = spark.range(2400).select(F.lit(1).alias("bucket"), F.col("id").alias("doc_id"), F.lit(n_ngrams).alias("n_ngrams"), F.lit(False).alias("settled"))
    dealt = jaccard._dealt(group, tile_rows)
    sizes = [row["count"] for row in dealt.groupBy("cell").count().collect()]
    weight = n_ngrams // 2000
    assert sum(sizes) == 2400 * 150 and max(sizes) * weight < 4 * 8 * tile_rows
    assert dealt.groupBy("row_tile", "column_tile").count().agg(F.max("count")).first()[0] * weight < 5 * tile_rows


def test_work_on_near_copies_grows_with_their_number(spark):
    # All but 20 documents are connected already: only those 20 meet the others.
    group = spark.range(2400).select(F.lit(1).alias("bucket"), F.col("id").alias("doc_id"), F.lit(5).alias("n_ngrams"), (F.col("id") >= 20).alias("settled"))
    assert jaccard._dealt(group, 100).count() == 2380 + 20 * 25
    assert jaccard._dealt(group.where("settled"), 100).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (7, 7)], "left long, right long")
    got = {row.node: row.component for row in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_quality_separates_noise(spark):
    draw = np.random.default_rng(1)
    words = ["the", "river", "runs", "over", "stones", "and", "under", "old", "bridges", "slowly"]
    good = [(i, " ".join(draw.choice(words, 80)), "en") for i in range(60)]
    # Invented noise: symbols after every word, and one word over and over.
    noise = [(100, "river### stones$$$ old%%% " * 20, "en"), (101, "stones " * 200, "en"), (102, None, None)]
    table = spark.createDataFrame(good + noise, "doc_id long, text string, lang string")
    kept = {row.doc_id: row.kept for row in quality.rate_quality(table, table.where("doc_id < 60").select("doc_id")).collect()}
    assert not kept[100] and not kept[101] and sum(kept[i] for i in range(60)) >= 57 and len(kept) == 63
    assert quality.rate_quality(table, table.limit(0).select("doc_id")).where("kept").count() == 63


def test_thresholds_follow_all_trusted_text(spark):
    draw = np.random.default_rng(2)
    common, rare = "the river runs over stones and under old bridges slowly".split(), "zwölf boxkämpfer jagen viktor quer".split()
    rows = [(i, " ".join(draw.choice(rare if i % 20 == 0 else common, 60)), "en") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rated = quality.rate_quality(table, table.select("doc_id"), max_trusted=12)
    assert rated.where("kept").count() >= 0.98 * len(rows)


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><article><p>Some text here.</p></article>",
    "<head><style>p {}</style><title>T</title><article><p>Some text here.</p></article>",
    "<head><script>a = '<p>no</p>'</script><title>a < b</title></head><article><p>Some text here.</p></article>",
    "<head><script>left open</head><body><article><p>Some text here.</p></article>",
    "<article><p>Some <svg class='x'/>text here.</p></article>",
    "<article><p>Some <svg><path/><text>no</text></svg>text here.</p></article>"])
def test_text_after_open_heads_and_empty_drawings(page):
    assert [text for text, _, _ in main_text.blocks(page)] == ["Some text here."]


@pytest.fixture(scope="module")
def labeller():
    return main_text.BlockLabeller.train(labelled_pages())


ARTICLE = "<h1>The title here</h1><p>First paragraph of the article, with some words.</p>{}<p>Second one, which ends the text.</p>"


# Invented boxes of a page that are no part of its article.
@pytest.mark.parametrize("box", [
    "<nav><a href=/>Home</a> <a href=/b>About us</a></nav>", "<ul class='menu'><li><a href=/>Home</a><li><a href=/x>News</a></ul>",
    "<form><p>Sign up for our letter</p><input><button>Send</button></form>", "<select><option>One<option>Two</select>",
    "<aside><p>Read this other story too.</p></aside>", '<div class="advert"><p>Buy our new shoes today.</p></div>',
    "<header>My site</header>", "<footer>Copyright 2020</footer>", "<div class='cookie-banner'><p>We use cookies.</p></div>",
    "<section id=comments><p>Nice article, thanks!</p><p>I disagree with all of it.</p></section>", "<title>Some page title</title>"])
def test_boxes_in_and_around_an_article(labeller, box):
    text = "The title here First paragraph of the article, with some words. Second one, which ends the text."
    for element in ("article", "main", "div class=content"):
        page = f"{box}<{element}>{ARTICLE.format(box)}</{element.split()[0]}>{box}"
        for frame in ("{}", "<body>{}", "<html><body>{}</body></html>"):
            assert labeller.text(frame.format(page)) == text


@pytest.mark.parametrize("part", ["<script ", "<!-- ", "<a ", "<p '", "<head><script ", "<svg/", '<a b="', "<", "</script>"])
def test_damaged_markup_is_read_once(part):
    # Read anew for every tag, a megabyte would take minutes.
    start = time.monotonic()
    main_text.blocks(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 20


def test_main_text_on_unseen_pages(spark, labeller):
    wrong = total = 0
    for page in labelled_pages(100, seed=9):
        found = main_text.blocks(page)
        wrong += sum(a != b for a, (_, _, b) in zip(labeller.labels([x for _, x, _ in found]), found))
        total += len(found)
    assert wrong < 0.02 * total
    pages = spark.createDataFrame([(1, "<nav><a href=x>Menu</a></nav><article><h1>A&amp;B</h1><p>Some <b>bo</b>ld\n text.<br>More.</article>"),
                                   (2, None), (3, "<p"), (4, "<script>x</p>")], "page_id long, html string")
    text = {row.page_id: row.text for row in main_text.extract_main_text(pages, labeller).collect()}
    assert text[1] == "A&B Some bold text. More." and text[2] == "" and text[4] == ""
