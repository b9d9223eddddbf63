"""Operators on texts against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import bpe, html, jaccard, language, lines, packing, passages, repetition
from ledgerflow.operators.graph import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, n_words long, component_id string"


def made_up_texts() -> list[tuple[int, str | None]]:
    """Invented texts with shared passages, near-copies, repeats and odd characters."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéüß") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, line = " ".join(words(60)), "A shared line of more than twenty characters"
    texts: list[str | None] = [None, "", "  \n\t", "one", "Two words", "\x1cx\x85y\xa0z", "<|endoftext|> x <|ENDOFTEXT|>", "a b " * 400]
    for i in range(40):
        base = words(rng.randint(5, 300))
        texts.append(" ".join(base))
        if i % 3 == 0:
            near = list(base)
            near[rng.randrange(len(near))] = "changed"
            texts += [" ".join(near), " ".join(base)]
        if i % 4 == 0:
            texts.append(" ".join(words(20)) + "\n" + passage + "\n " + line.upper() + "\t\n" + " ".join(words(15)))
    texts.append(" ".join(words(30_000)))
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts in a table that also has columns named like the operators' results."""
    return spark.createDataFrame([(i, t, -1, "x") for i, t in rows], SCHEMA).repartition(3)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoding_equals_the_tokenizers_library(docs, rows):
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in repetition.quality_report(docs).collect()}
    for i, text in rows:
        words, windows = WORD.findall(text or ""), defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k : k + 5])].append(k)
        repeated = {x for at in windows.values() if len(at) > 1 for k in at for x in range(k, k + 5)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_suffix_array_orders_suffixes():
    rng = np.random.default_rng(1)
    for _ in range(20):
        symbols = rng.integers(0, 3, rng.integers(0, 60))
        order, common = repetition.suffix_array(symbols)
        suffixes = sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())
        assert order.tolist() == suffixes
        for k in range(1, len(symbols)):
            a, b = symbols[order[k - 1] :].tolist(), symbols[order[k] :].tolist()
            assert common[k] == len(os.path.commonprefix([a, b]))


def test_shared_lines(docs, rows):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = {r.doc_id: r for r in lines.drop_shared_lines(docs).collect()}
    for i, text in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        assert got[i].text == "\n".join(kept)
        assert (got[i].line_report.n_lines, got[i].line_report.n_dropped) == (len(every), len(every) - len(kept))
    assert any(r.line_report.n_dropped for r in got.values())


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_jaccard_components(docs, rows, size, percent):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if v in (a, b) else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_one_row_of_each_group_survives_both_steps(spark):
    # Invented texts: ids that repeat or are missing must not decide which rows are copies.
    rng = random.Random(8)
    text = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(80))
    repeated, nameless, near, clean = text(), text(), text(), text()
    rows = [(1, repeated)] * 3 + [(None, nameless)] * 3 + [(2, near), (3, near + " end"), (3, clean), (None, near + " more"), (4, None), (4, None)]
    once = jaccard.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    by_text = lambda found: sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    left = sorted([(1, repeated), (None, nameless), (2, near), (3, clean), (4, None), (4, None)], key=str)
    assert by_text(once) == left
    assert by_text(passages.drop_repeated_passages(once)) == left


def test_passages_in_common_do_not_gather_unrelated_documents(spark):
    # Invented texts: each document shares a quarter of its words with the next one, and every tenth is a near-copy.
    rng = random.Random(4)
    passage = [[f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(401)]
    texts = [passage[i] + [f"w{rng.randrange(10**6)}" for _ in range(120)] + passage[i + 1] for i in range(400)]
    texts += [[*text, "end"] for text in texts[::10]] + [[*texts[0], f"end{i}"] for i in range(40)]
    source = spark.createDataFrame([(i, i, " ".join(text)) for i, text in enumerate(texts)], "row long, doc_id long, text string")
    sizes = connected_components(jaccard.agreeing_sets(source, 5, 80)).groupBy("component").count()
    *others, largest = sorted(r["count"] for r in sizes.collect())
    assert largest == 42 and len(others) >= 39 and max(others) <= 4


def test_large_regions_split_exactly():
    rng, sets = np.random.default_rng(3), []
    for c in range(12):
        base = rng.choice(10_000, 60, replace=False) + c * 10_000
        sets += [np.unique(np.where(rng.random(60) < 0.04, rng.integers(1 << 40, size=60), base)) for _ in range(40)]
    bounds = np.cumsum([0, *map(len, sets)])
    region = jaccard.Region(np.concatenate(sets).astype(np.uint64), bounds, 90)
    region.join(np.arange(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j]))
            if 100 * both >= 90 * (len(a) + len(sets[j]) - both):
                assert region.root(i) == region.root(j)


def test_repeated_passages(docs, rows):
    words = {i: WORD.findall(t or "") for i, t in rows}
    times = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    for i, w in words.items():
        gone = {x for k in range(len(w) - 34) if times[tuple(w[k : k + 35])] > 1 for x in range(k, k + 35)}
        assert (got[i].passage_report.n_words, got[i].passage_report.n_removed) == (len(w), len(gone))
        assert WORD.findall(got[i].text or "") == [x for k, x in enumerate(w) if k not in gone]


def test_packing_keeps_every_token(docs, rows):
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    total = 0
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        for r in pieces[i]:
            part = ids[r.start : r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
        assert sum(r.length for r in pieces[i]) == len(ids)
    assert len(sequences) <= -(-total // 4096) + 1


def test_local_search_empties_bins():
    lengths = np.array([6, 6, 5, 5, 5, 4, 4, 4, 1])
    spread = np.arange(9)
    better = packing.improve(lengths, spread, 10)
    assert np.bincount(better, weights=lengths).max() <= 10
    assert len(set(better.tolist())) <= 5


def test_visible_text_layout():
    page = (
        "<title>t</title><body><h1>Head &amp; tail</h1><p>one<p>two<ul><li>a<li>b</ul>"
        "<table><tr><th>Name<th>Qty<tr><td>fig tree<td>22</table><div style='display:none'>no</div><script>x</script>end"
    )
    assert html.visible_text(page) == "Head & tail\n\none\n\ntwo\n\n- a\n- b\n\nName      Qty\nfig tree  22\n\nend"
    assert html.visible_text(None) == html.visible_text("") == ""
    assert html.visible_text("<div>" * 20_000 + "deep") == "deep"


def test_a_head_left_open_ends_where_content_begins():
    start = "<html><head><meta charset=utf-8>\n<title>T</title><style>p {}</style>\n"
    for body in ("<p>Hello", "Hello", "<template><p>no</template><b>Hello</b>", "</head><p>Hello", "<body>Hello", "<noscript><p>no</p></noscript>Hello"):
        assert html.visible_text(start + body) == "Hello"
    assert html.visible_text(start + "<script>x</script>") == ""


def test_layout_of_lists_tables_and_fields():
    for page, text in {
        "<ul><li><p>one</p></li><li><div><p>two</p></div></li><li></li><li>three</ul>": "- one\n\n- two\n\n-\n- three",
        "<table><tr><td>a<td>b<td>c<tr><td colspan=2>wide<td>d<tr><td>long cell<td>e<td>f</table>": "a          b  c\nwide          d\nlong cell  e  f",
        "Size <select><option>S<optgroup><option selected>M</optgroup><option>L</select> only": "Size M only",
        "<select><option>S<option>L</select>": "S",
        "<svg><title>no</title><defs><text>no</text></defs><text>Label</text></svg>": "Label",
        "shown <a href='x": "shown",
        "1 < 2 <!-- no": "1 < 2",
    }.items():
        assert html.visible_text(page) == text


def test_long_odd_texts_take_linear_time(spark):
    # Made-up worst cases: tags that never close, and texts of many lines that all repeat.
    assert html.visible_text("x" + "<a " * 300_000) == "x"
    text = "\n".join(f"a line that is repeated, number {i}" for i in range(100_000))
    found = lines.drop_shared_lines(spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.select("doc_id", "line_report.n_dropped").collect()) == [(0, 100_000), (1, 100_000), (2, 0)]


def test_other_columns_may_have_any_name(spark):
    names = ["_doc", "_drop", "_lines", "_kept", "_text", "_starts", "_copied", "id", "lines", "row", "places", "text_hash", "a", "b", "c0", "report"]
    row = (1, "some words", *range(len(names)))
    table = spark.createDataFrame([row, row], ["doc_id", "text", *names])
    for operator in (lines.drop_shared_lines, passages.drop_repeated_passages):
        found = operator(table)
        assert found.columns[:-1] == table.columns and [tuple(r)[:-1] for r in found.collect()] == [row, row]


def test_every_pair_of_a_bin_can_be_exchanged():
    lengths = np.array([1] * 100 + [7, 7, 9])
    found = packing.exchanges(lengths, list(range(103)))
    assert set(found) == {1, 7, 9, 2, 8, 10, 14, 16}
    assert all(lengths[list(items)].sum() == size and len(set(items)) == len(items) for size, items in found.items())


def test_held_out_languages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = language.document_languages(spark, small_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in out) >= 0.9 * len(out)
    blank = spark.createDataFrame([(1, None), (2, "12 %"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(blank, language.train(docs)).collect()} == {"und"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = bpe.vocabulary_path()
    for result in (
        bpe.encode_texts(none, path),
        repetition.quality_report(none),
        lines.drop_shared_lines(none),
        jaccard.similar_documents(none),
        passages.drop_repeated_passages(none),
        packing.pack_documents(none, path),
        language.identify(none, None),
    ):
        assert result.count() == 0
