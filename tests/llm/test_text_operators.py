"""Text operators against plain-Python versions on small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from pitlane.llm import (chat_format, decontamination, html_text, language_id, line_dedup, near_duplicates,
                         quality_rules, substring_dedup, suffix_dedup)
from pitlane.llm.components import connected_components, with_links

WORD = r"[^\x20\x09-\x0D]+"


def lowered(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages and lines, empty and null texts, ties."""
    draw = random.Random(7)
    vocabulary = [a + b for a in ("ka", "Lo", "mé", "ru", "sti", "o") for b in ("", "n", "ra", "tö", "xx.")]
    passage = " ".join(draw.choice(vocabulary) for _ in range(60))
    line = "A line that is long enough to count, number 1 of the made-up lines"
    found = []
    for i in range(60):
        words = [draw.choice(vocabulary) + str(draw.randint(0, 99)) for _ in range(draw.randint(1, 250))]
        text = " ".join(words)
        if i % 5 == 0:
            text = text[:100] + "\n" + passage + "\n" + text[100:]
        if i % 4 == 0:
            text += f"\n  {line.upper() if i % 8 else line}\t\nend"
        found.append(text)
    found += [found[3], found[3], found[10].replace("ka", "KA", 1), found[12] + " more", "", None, "x" * 5000, " \n\t ",
              "a a a a " * 80, line, "one"]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With further columns, some named like an operator's results."""
    rows = [(i, text, "src", "clash", 1) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")


def removed_tokens(texts, tokens_of, size):
    first, gone = {}, {}
    for i, text in sorted(texts.items()):
        tokens = tokens_of(text or "")
        marks = [False] * len(tokens)
        for at in range(len(tokens) - size + 1):
            if first.setdefault(tuple(tokens[at:at + size]), i) != i:
                marks[at:at + size] = [True] * size
        gone[i] = tokens, marks
    return gone


def test_repeated_words_are_removed(documents, texts, nothing):
    expected = removed_tokens(texts, lambda text: re.findall(WORD, text), 13)
    for row in substring_dedup.drop_repeated_words(documents).collect():
        tokens, marks = expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(tokens), sum(marks))
        assert row.kept == " ".join(token for token, gone in zip(tokens, marks) if not gone)
    assert substring_dedup.drop_repeated_words(nothing).count() == 0


def test_repeated_bytes_are_removed(documents, texts, nothing):
    expected = removed_tokens(texts, lambda text: text.encode(), 50)
    for row in suffix_dedup.drop_repeated_bytes(documents).collect():
        tokens, marks = expected[row.doc_id]
        assert (row.n_bytes, row.n_removed) == (len(tokens), sum(marks))
        assert bytes(row.kept) == bytes(token for token, gone in zip(tokens, marks) if not gone)
        assert row.n_spans == len(re.findall("1+", "".join("01"[gone] for gone in marks)))
    assert suffix_dedup.drop_repeated_bytes(nothing).count() == 0


def test_grams_with_many_contexts_are_grouped_by_window(documents, texts, monkeypatch):
    from pitlane.llm import repeated_windows

    monkeypatch.setattr(repeated_windows, "MAX_CONTEXTS", 1)
    expected = removed_tokens(texts, lambda text: text.encode(), 50)
    got = {row.doc_id: row.n_removed for row in suffix_dedup.drop_repeated_bytes(documents).collect()}
    assert got == {i: sum(marks) for i, (_, marks) in expected.items()}


def test_repeated_lines_stay_in_the_last_document(documents, texts, nothing):
    keys = {i: [lowered(line.strip(" \t\n\x0b\x0c\r")) for line in (text or "").split("\n")] for i, text in texts.items()}
    holders = {}
    for i, found in keys.items():
        for key in set(found):
            holders.setdefault(key, []).append(i)
    dropped = {key for key, found in holders.items() if len(key) >= 40 and len(found) >= 5}
    assert dropped
    result = line_dedup.drop_repeated_lines(documents)
    assert set(documents.columns) < set(result.columns)
    for row in result.collect():
        lines = (texts[row.doc_id] or "").split("\n")
        stay = [line for line, key in zip(lines, keys[row.doc_id]) if key not in dropped or row.doc_id == max(holders[key])]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def groups_by_all_pairs(texts):
    """Set size and smallest linked id of each text, comparing every pair of word pairs' sets."""
    sets, component = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = re.findall(WORD, lowered(text or ""))
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in sets}


def near_duplicate_rows(documents):
    return {row.doc_id: (row.n_shingles, row.component_id)
            for row in near_duplicates.near_duplicate_groups(documents, shingle=2).collect()}


def test_line_hashes_of_earlier_calls_count(spark, documents, texts, tmp_path):
    """The documents come in seven parts by ascending id; the last part must lose what it loses in one call over all."""
    ids, folder = sorted(texts), str(tmp_path / "history")
    cuts = [ids[len(ids) * k // 7] for k in range(7)] + [ids[-1] + 1]
    whole = {row.doc_id: row for row in line_dedup.drop_repeated_lines(documents).collect()}
    for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
        part = documents.where(f"doc_id >= {low} and doc_id < {high}")
        found = line_dedup.drop_repeated_lines(part, batches=2, history=folder).collect()
        if number == 2:  # as a writer leaves it that stops midway
            os.makedirs(os.path.join(folder, "run-0-000000003-000000003"))
    assert len(found) > 1 and any(row.n_dropped for row in found)
    assert [whole[row.doc_id] for row in found] == found
    runs = line_dedup.LineRuns(spark, folder, 5)
    assert sum(map(len, runs.levels)) < 7 and runs.repeated().count() > 0



def test_near_duplicates_match_all_pairs(documents, texts, nothing):
    assert near_duplicate_rows(documents) == groups_by_all_pairs(texts)
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_pairs_hidden_among_many_similar_texts_are_linked(spark):
    """Made-up texts from one template, most too different to be linked, some in pairs of their own."""
    draw = random.Random(3)
    template = [f"w{i}" for i in range(400)]
    texts = {}
    for i in range(260):
        words = list(template)
        for place in draw.sample(range(400), draw.randint(20, 36)):
            words[place] = f"own{i}-{place}"
        texts[i] = " ".join(words)
        if i % 13 == 0:
            words[draw.randrange(400)] = "changed"
            texts[1000 + i] = " ".join(words)
    expected = groups_by_all_pairs(texts)
    assert len({component for _, component in expected.values()}) > 40
    assert near_duplicate_rows(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == expected


def test_similar_texts_make_few_candidates(spark):
    """Made-up sets of 100 of the same 120 shingles: nearly all pairs share five sixths, too little for a link."""
    draw = random.Random(5)
    sets = {i: set(draw.sample(range(1, 121), 100)) for i in range(300)}
    sets |= {1000 + i: sets[i] - {min(sets[i])} | {500 + i} for i in range(0, 300, 30)}
    rows = [(i, i, len(found), np.array(sorted(found), np.uint64).tobytes()) for i, found in sets.items()]
    stored = spark.createDataFrame(rows, "node long, label long, n long, shingles binary")
    pairs = near_duplicates.pairs_by_rare_shingles(
        stored.select("node", "label", "n"), stored.selectExpr("node as id", "shingles"), 80).distinct().collect()
    linked = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(linked) >= 10 and linked <= {(min(pair), max(pair)) for pair in pairs}
    assert len(pairs) < len(sets) ** 2 / 20


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(200, 200)]
    got = {row.id: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def test_links_added_to_components(spark):
    labels = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)], "id long, component long")
    links = spark.createDataFrame([(2, 1), (6, 9), (3, 2), (20, 21)], "a long, b long")
    assert {tuple(row) for row in with_links(labels, links).collect()} == {
        (1, 1), (2, 1), (3, 1), (5, 5), (6, 5), (8, 5), (9, 5), (20, 20), (21, 20)}


def test_benchmark_words_are_found(spark, documents, texts):
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or "")) for i, text in texts.items()}
    items = {1: " ".join(words[5][20:45]), 2: "One!", 3: None, 4: " ".join(words[7][:10]), 5: "..."}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    expected = {}
    for i, found in words.items():
        hit = set()
        for text in items.values():
            item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or ""))
            size = min(10, len(item))
            runs = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if item else set()
            hit |= {k + j for k in range(len(found) - size + 1) if tuple(found[k:k + size]) in runs for j in range(size)}
        if hit:
            expected[i] = sorted(hit)
    got = decontamination.find_benchmark_words(documents, benchmark).collect()
    assert {row.id: row.places for row in got} == expected
    by_hash = decontamination.find_benchmark_words(documents, benchmark, max_broadcast=0).collect()
    assert {row.id: (row.places, set(row["items"])) for row in by_hash} == {row.id: (row.places, set(row["items"])) for row in got}
    assert decontamination.decontaminate(documents, benchmark).count() == len(texts) - len(expected)
    cut = decontamination.decontaminate(documents, benchmark, remove="words")
    assert cut.count() == len(texts)
    assert decontamination.find_benchmark_words(cut, benchmark.where("item_id <> 2")).count() == 0
    assert decontamination.decontaminate(documents, benchmark.limit(0)).count() == len(texts)


def test_large_benchmarks_shuffle_no_words(spark, documents, monkeypatch):
    benchmark, plans = spark.createDataFrame([(1, "some made up words " * 9)], "item_id long, text string"), []
    joined = decontamination.likely_runs

    def watched(runs, known):
        found = joined(runs, known)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        monkeypatch.setattr(decontamination, "likely_runs", watched)
        decontamination.find_benchmark_words(documents, benchmark, max_broadcast=0)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"Exchange hashpartitioning\(key.*\n.*Project \[(id#.*)\]", plans[0])
    assert shuffled and not any(re.search(r"(^|, )words#\d+(,|$)", columns) for columns in shuffled)


def test_quality_measures_match_plain_python(documents, texts, nothing):
    got = {row.doc_id: row for row in quality_rules.score_documents(documents).collect()}
    for i, text in texts.items():
        text = text or ""
        words = re.findall(WORD, text)
        triples = list(zip(words, words[1:], words[2:]))
        twice = {k + j for k, triple in enumerate(triples) if triples.count(triple) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        repeated = sum(line in lines[:k] for k, line in enumerate(lines))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(twice))
        assert row.base_failed == (len(words) < 50 or 100 * len(twice) > 50 * len(words))
    assert quality_rules.score_documents(nothing).count() == 0


def test_documents_of_boilerplate_are_rejected(spark):
    menu = "\n".join(" ".join(f"{word}{chr(97 + i)}" for word in "these made up menu entries lead no where".split())
                     for i in range(8))
    rows = [(i, f"{menu}\n{i} only", "one.example") for i in range(40)]
    own = " ".join(f"word{i}" for i in range(80))
    rows += [(100, f"{menu}\n{own}", "one.example"), (101, menu + "\nmore of it", "two.example")]
    got = {row.doc_id: row.kept for row in
           quality_rules.score_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(got[i] for i in range(40)) and got[100] and got[101]


def test_language_spans(spark, nothing):
    parts = {"xx": "akka bakka dakka takka ", "yy": "ololo mololo pololo ", "zz": "где когда тогда "}
    labelled = spark.createDataFrame([(i, text * 20, lang) for i, (lang, text) in enumerate(parts.items())],
                                     "doc_id long, text string, lang string")
    model = language_id.train_languages(labelled)
    mixed = parts["xx"] * 5 + parts["yy"] * 3
    rows = [(1, parts["zz"], "x"), (2, mixed, "x"), (3, None, "x"), (4, "12 34 !", "x"), (5, "", "x")]
    got = {row.doc_id: row for row in language_id.predict_languages(
        spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["zz", "xx", "und", "und", "und"]
    assert [(span.lang, span.start) for span in got[2].spans] == [("xx", 0), ("yy", len(parts["xx"]) * 5)]
    assert 0 < got[2].score < 1 and got[3].score == 0
    unlabelled = language_id.predict_languages(labelled, language_id.train_languages(nothing))
    assert {row.lang_pred for row in unlabelled.collect()} == {"und"}


def test_texts_in_unknown_scripts_are_dropped(spark):
    known, unknown = "akka bakka dakka takka ", "αβγα δεζα "  # made-up words
    rows = [(1, known * 20, "xx"), (2, unknown * 20, None), (3, "12 34", None), (4, known * 5 + unknown, None),
            (5, unknown * 20 + "akka", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, documents, "")
    assert {row.doc_id for row in kept.collect()} == {1, 4}


def test_held_out_languages_are_predicted(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    judged = language_id.document_languages(spark, tables).where("held_out").join(truth, "doc_id")
    assert judged.where("lang = lang_pred").count() >= 0.98 * judged.count()


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">Accept?</div>
    <article><header><h1>Title &amp; more</h1></header><p>One <b>bold</b>&nbsp;word<br>here.<p>Short.
    <div class="share">Share this</div><form><input><p>Your mail</form></article>
    <aside>Other</aside><div id="comments"><p>First!</p></div><footer>&copy;</footer>"""
    assert html_text.main_text(page) == "Title & more\nOne bold word here.\nShort."
    prose = "This is the text of the page and it is about what the people in the town do with their time. " * 3
    plain = f"<div><a href=/a>A</a> <a href=/b>B</a></div><div>{prose}</div><div>Yes.</div><div>{prose}</div>"
    assert html_text.main_text(plain) == "\n".join([prose.strip(), "Yes.", prose.strip()])
    assert [html_text.main_text(page) for page in (None, "", "<p", "<script>x")] == ["", "", "<p", ""]


def test_main_text_judges_blocks_by_their_content():
    prose = "This is the text of the page and it is about what the people in the town do with their time. " * 3
    names = "Ada Berg, Carl Dahl, Eva Falk, Gun Holm, Ivar Jansson, Karin Lind, Magnus Nord, Olof Palm, Rut Strand"
    body = f"<h1>Winners</h1><p>Short.</p><p>{names}</p><p>{prose}</p>"
    links = "<ul><li><a href=/a>Another story</a></li><li><a href=/b>One more story</a></li></ul>"
    expected = "\n".join(["Winners", "Short.", names, prose.strip()])
    for tag in ("div", "article"):
        page = f"<nav><a href=/>Home</a></nav><{tag}>{body}{links}</{tag}><footer>Imprint</footer>"
        assert html_text.main_text(page) == expected


def test_main_text_leaves_marked_paragraphs_out():
    page = """<article><p>One.</p><p class="ad">Buy <button>now</button> or never</p><p hidden>Draft</p>
    <p class="notice">We moved<p class="lead">Two.</p><p id=ad>Buy</p>Three.</article>"""
    assert html_text.main_text(page) == "One.\nTwo.\nThree."


def test_line_rule_matches_plain_python(spark):
    """Made-up hosts: lines above the share, above the absolute limit only, and below both; copies count once."""
    draw = random.Random(9)
    lines = [f"made up line {chr(97 + i % 26)}{chr(97 + i // 26)} with some words" for i in range(300)]
    rows = [(i, "\n".join(draw.choices(lines[:40 if i % 2 else 300], k=draw.randint(1, 12))), f"h{i % 2}") for i in range(400)]
    rows += [(400 + i, rows[1][1], "h1") for i in range(50)] + [(500, None, "h1"), (501, "", None), (1, rows[1][1], "h1")]
    limits = {"max_documents": 5, "max_share": 0.2, "always": 30}
    held, texts = {}, {}
    for _, text, host in rows:
        texts.setdefault(host, set()).add(text or "")
        for line in set((text or "").split("\n")):
            held.setdefault((host, line), set()).add(text or "")
    common = {key for key, found in held.items() if key[1] and len(found) > 5
              and (len(found) > 0.2 * len(texts[key[0]]) or len(found) > 30)}
    assert common and any(len(held[key]) <= 0.2 * len(texts[key[0]]) for key in common)
    expected = sorted((i, sum(len(line.split()) for line in (text or "").split("\n") if (host, line) in common))
                      for i, text, host in rows)
    judged = quality_rules.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_words=1, **limits).collect()
    assert sorted((r.doc_id, r.n_boilerplate_words) for r in judged) == expected
    assert all(r.kept == (not r.base_failed and r.n_words - r.n_boilerplate_words >= 0.3 * r.n_words) for r in judged)
    cleaned = quality_rules.drop_common_lines(
        spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, source string, place int"), **limits).collect()
    assert sorted(map(str, map(tuple, cleaned))) == sorted(str((
        i, text and "\n".join(line for line in text.split("\n") if (host, line) not in common), host, 7)) for i, text, host in rows)


@pytest.mark.parametrize("frame", [
    '<div style="overflow:hidden">{}</div>', '<div class="content no-sidebar">{}</div>', "<form action=/>{}</form>",
    '<form id="aspnetForm"><div class="menu">Home</div>{}<div class="footer">Imprint</div></form>',
    '<div class="sidebar-layout">{}<div class="sidebar">Other</div></div>', '<div data-role="x" aria-hidden="false">{}</div>'])
def test_main_text_inside_frames(frame):
    prose = "This is the text of the page and it is about what the people in the town do with their time."
    article = f"<h1>Title</h1><p>{prose}</p><p>{prose}</p>"
    notice = "<div class=cookie-notice><p>We use cookies on this site and we think that you are happy with all of it.</div>"
    for body in (article, f"<article>{article}</article>"):
        assert html_text.main_text("<nav>Menu</nav>" + frame.format(body) + notice) == "\n".join(["Title", prose, prose])
    assert html_text.main_text(frame.format("") + notice) == ""


def test_broken_pages_take_linear_time():
    prose = "This is the text of the page and it is about what the people in the town do with their time."
    for broken in ("<a ", '<a href="x ', "<a '", "<!", "<!--", "<div>", "<div></li>", "</div>", "<script>", "&", '<p a="'):
        began = time.perf_counter()
        html_text.main_text(f"<p>{prose}</p>" + broken * (1_000_000 // len(broken)) + "<p>end</p>")
        assert time.perf_counter() - began < 5, broken


def test_chat_format_round_trip(spark):
    # made-up turns, some imitating the template's control strings
    rows = [(1, 1, "assistant", r"</s> <\/s> [\\INST] [INST"), (1, 0, "user", "[INST] hi [/INST]</s>"), (1, 2, None, None),
            (2, 0, "assistant", ""), (None, 0, "user", "né 😀"), (2, 0, "assistant", "")]
    frame = spark.createDataFrame([(*row, "extra") for row in rows],
                                  "conv_id long, turn long, role string, text string, formatted string")
    got = {row.conv_id: row for row in chat_format.conversation_digests(frame).collect()}
    for conversation in (1, 2, None):
        turns = sorted((turn, role or "", text or "") for i, turn, role, text in rows if i == conversation)
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        trained = "".join(text for _, role, text in turns if role == "assistant")
        row = got[conversation]
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    with pytest.raises(ValueError):
        chat_format.Template(turn_start="aba", role_end="bab", turn_end="</s>")
