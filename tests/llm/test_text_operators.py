"""The text operators on small rows, against brute force, exact round trips and held-out labels.

All texts, pages and chat turns are made up for the tests; some are broken or hostile on purpose.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tolk.llm import (bpe, chat, language, licenses, near_text, near_vectors, packing, quality_model, quality_rules,
                      web_text)

ENGLISH = "the of and to in that was for on are with they be at this have from or one had by word but what some".split()
GERMAN = "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er".split()
SPACE = r"[^\x20\x09-\x0D]+"
# Columns whose names the operators use inside.
CLASHING = ("id", "of", "row", "key", "length", "v", "fit", "count", "_text", "words")


def prose(seed: int, n: int, words: list[str] = ENGLISH) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "er", "ing", "s"]) for _ in range(n))


def folder(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in CLASHING})


def odd_texts() -> list[str | None]:
    long = prose(1, 3000)
    return [None, "", " \n\t ", "one", "One", "two words", "TWO  words", long, long, long.replace("the", "a", 40), "é" * 5000,
            prose(2, 60), prose(2, 60) + " end", "*** ### $$$", "\n".join(["same line here"] * 9)]


def near_texts_by_hand(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        own = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_near_texts_equal_all_pairs(spark, words):
    base = [prose(3, 80)] + [prose(k, 40) for k in range(4, 9)]
    rng, copies = random.Random(5), []
    for text in base:
        for edits in range(12):  # copies on both sides of the threshold
            own = text.split()
            for _ in range(edits):
                own[rng.randrange(len(own))] = f"new{rng.randrange(99)}"
            copies.append(" ".join(own))
    texts = dict(enumerate(odd_texts() + copies))
    got = near_text.near_duplicate_groups(documents(spark, list(texts.items())), words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_texts_by_hand(texts, words, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    x = np.concatenate([centres + s * rng.standard_normal((12, 16)) for s in (0, 0, 0.1, 0.3, 0.4, 0.5)])
    size = np.where(np.arange(len(x)) % 5 == 0, 1e200, np.where(np.arange(len(x)) % 5 == 1, 1e-200, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x * size[:, None])]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0, None] * 8), (905, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumns({c: F.lit(1) for c in CLASHING})
    got = {r.vec_id: r for r in near_vectors.near_vector_groups(frame, block=20).collect()}
    unit = near_vectors.unit_rows(x)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    root = near_vectors.roots(len(x), [np.nonzero(linked)])
    assert {i: (got[i].n_links, got[i].component_id) for i in range(len(x))} == {
        i: (int(linked[i].sum()), int(root[i])) for i in range(len(x))}
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


@pytest.mark.parametrize("spread", [0.0, 0.2, 0.36, 3.0])
def test_tree_walks_equal_all_pairs(spread):
    """Vectors in narrow, wide and no clusters, within one tree and between two."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((9, 32))
    x = near_vectors.unit_rows(centres[rng.integers(0, 9, 1500)] + spread * rng.standard_normal((1500, 32)) + 1e-12 * rng.standard_normal((1500, 32)))
    weights = rng.integers(1, 4, 1500)
    a, b = near_vectors.CoverTree(x[:800]), near_vectors.CoverTree(x[800:])
    for left, right, w, v in ((a, b, weights[:800], weights[800:]), (a, a, weights[:800], weights[:800])):
        links = near_vectors.Links(left, right, w, v)
        near_vectors.Walk(left, right, links, 0.9)
        linked = left.x @ right.x.T >= 0.9
        if left is right:
            np.fill_diagonal(linked, False)
            assert (links.count_a + links.count_b == linked @ w[left.order]).all()
        else:
            assert (links.count_a == linked @ v[right.order]).all() and (links.count_b == w[left.order] @ linked).all()


def test_licences(spark):
    texts = ["Released UNDER the\nMIT-License. under the mit license", "Apache License, Version 2.0", "This is licensed\nunder cc by nc",
             "This work is licensed under the GNU General Public License, version 3.", "the license of the city of mit", None, ""]
    rows = {r.doc_id: r for r in licenses.find_licenses(documents(spark, list(enumerate(texts)))).collect()}
    assert [(rows[i].n_base, rows[i].first_word, rows[i].last_word, rows[i].base_labels) for i in range(7)] == [
        (2, 1, 5, "mit"), (1, 0, 0, "apache-2"), (1, 4, 4, "cc-by-nc"), (0, None, None, ""), (0, None, None, ""),
        (0, None, None, ""), (0, None, None, "")]
    assert (rows[3].labels, rows[3].score, rows[4].labels, rows[5].n_words) == ("gpl-3", 1.0, "", 0)


def test_usual_notices_and_texts_that_only_share_their_words(spark):
    notices = {
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software")': "mit",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License": "",
        "You can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation, either version 3 of the License, or later.": "gpl-3",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
        "Free Software Foundation, either version 3 of the License": "lgpl-3",
        "This library is licensed under the GNU Lesser General Public License, version 3.": "lgpl-3",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
        "The MIT professor's memo was released late. Under the new rules, every driver needs a license.": "",
    }
    notices["mit and the under license " * 30_000 + "Released under the MIT license"] = "mit"
    texts = [f"{prose(k, 90)}\n{notice}\n{prose(k + 9, 40)}" for k, notice in enumerate(notices)]
    got = {r.doc_id: r.labels for r in licenses.find_licenses(documents(spark, list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(notices.values()))


def test_notices_equal_a_search_of_all_runs(spark):
    """Every run of words against every notice."""
    templates = {"x": ("a b c d e f g h i j",), "y": ("a k l m", "n o p q r s t u v w x")}
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(80))) for _ in range(40)]
    texts += [" ".join(rng.sample(t.split(), len(t.split()))[k % 3:] + ["z"] * (k % 5) + ["a"]) for k in range(30) for ts in templates.values() for t in ts]
    wanted = {}
    for i, text in enumerate(texts):
        words, found = text.split(), {}
        for label, notice in ((label, n.split()) for label, ns in templates.items() for n in ns):
            for start in range(len(words)):
                share = len(set(words[start:start + len(notice) * 3 // 2]) & set(notice)) / len(notice)
                if share >= 0.8 - 1e-9:
                    found[label] = max(share, found.get(label, 0))
        wanted[i] = (",".join(sorted(found)), max(found.values(), default=0.0))
    got = licenses.find_licenses(documents(spark, list(enumerate(texts))), templates=templates, containment=0.8).collect()
    assert {r.doc_id: (r.labels, pytest.approx(r.score)) for r in got} == wanted
    assert len({labels for labels, _ in wanted.values()}) > 2


def test_wrapped_licence_notices(spark):
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public{0}License, v. 2.0. If a copy of the MPL was not distributed"
    bsd = "Redistribution and use in source and binary forms, with or without{0}modification, are permitted provided that"
    gpl = "This program is licensed under the GNU General{0}Public License, version 3."
    sa = "This work is licensed{0}under CC BY-SA 4.0."
    notices = [(text.format(wrap), label) for text, label in ((mpl, "mpl-2"), (bsd, "bsd"), (gpl, "gpl-3"), (sa, "cc-by-sa"))
               for wrap in (" ", "\n", "\r\n * ")]
    notices += [(bsd.format(" ").replace(" ", "\n"), "bsd"), ("Licensed under terms.\n" + prose(1, 200) + "\nThe GNU General Public License, version 3.", "")]
    texts = [prose(i, 37 * i) + "\n" + text + "\n" + prose(i + 50, 90) for i, (text, _) in enumerate(notices)]
    got = {r.doc_id: r.labels for r in licenses.find_licenses(documents(spark, list(enumerate(texts)))).collect()}
    assert got == {i: label for i, (_, label) in enumerate(notices)}


def test_rules_equal_a_count_by_hand(spark):
    texts = odd_texts() + ["a b c a b c d", "x x x x x", prose(9, 200)]
    for r in quality_rules.apply_rules(documents(spark, list(enumerate(texts)))).collect():
        text = texts[r.doc_id] or ""
        words, lines = re.findall(SPACE, text), [x for x in text.split("\n") if re.search(SPACE, x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.kept and r.base_failed)


def test_quality_model_on_held_out_rows(spark):
    rows = [(i, prose(i, 80) if i % 3 else " ".join(w + "###" for w in prose(i, 80).split()), int(i % 3 > 0)) for i in range(300)]
    docs = documents(spark, [r[:2] for r in rows] + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_model.score_quality(docs, labels).collect()}
    held_out = [r for r in rows if got[r[0]].held_out]
    assert len(got) == 302 and len(held_out) > 50
    assert sum(got[i].predicted == label for i, _, label in held_out) >= 0.95 * len(held_out)
    assert {r.score for r in quality_model.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_languages_are_told_from_text_though_some_declare_another(spark):
    rows = [(i, prose(i, 40, GERMAN if i % 2 else ENGLISH), ("en", "de")[(i % 2) ^ (i % 17 == 0)], f"h{i % 5}") for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, "en", None), (901, "123 !", None, "h1")],
                                 "doc_id long, text string, lang string, source string").withColumns({c: F.lit(1) for c in CLASHING})
    got = {r.doc_id: r for r in language.identify_languages(docs, declared=F.col("lang"), host=F.col("source")).collect()}
    assert sum(got[i].language == ("en", "de")[i % 2] and got[i].kept for i in range(200)) >= 196
    assert not got[900].kept and got[901].language is None


def test_texts_in_unknown_languages_are_not_kept(spark):
    rows = [(i, prose(i, 40, GERMAN if i % 2 else ENGLISH), ("en", "de")[i % 2]) for i in range(200)]
    unknown = ["Nel mezzo del cammin di nostra vita mi ritrovai per una selva oscura che la diritta via era smarrita",
               "Все люди рождаются свободными и равными в своем достоинстве и правах", "xqzv kjwp qwrt zxcv bnmk lkjh gfds qpwo eiru tyal skdj fhgz"]
    mixed = prose(900, 60) + " " + prose(901, 40, GERMAN)
    rows += [(300 + i, text, declared) for i, text in enumerate(unknown) for declared in ("en", None)] + [(400, mixed, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {(r.doc_id, r.language, r.kept) for r in language.identify_languages(docs, declared=F.col("lang")).collect()}
    assert got == {(i, ("en", "de")[i % 2], True) for i in range(200)} | {(300 + i, "other", False) for i in range(3)} | {(400, "en", True)}


def test_page_languages_use_markup_address_suffix_domain_and_host(spark):
    page, rows = "<html lang='{}'><body><p>{}</p></body></html>", []
    for i in range(200):
        lang, words, domain = (("en", ENGLISH, "sample.uk"), ("de", GERMAN, "beispiel.de"))[i % 2]
        rows.append((i, f"https://h{i % 6}.{domain}/{i}", page.format(lang, prose(i, 40, words))))
    rows += [(900, "https://new.sample.uk/", page.format("", "in")), (901, "https://new.beispiel.de/", page.format("", "in")),
             (902, "https://plain.example/", page.format("en-GB", "in")), (903, "https://plain.example/", page.format("de-AT", "in"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    docs = pages.join(web_text.extract_pages(pages).select("page_id", "text"), "page_id")
    part = lambda column, pattern: F.nullif(F.regexp_extract(column, pattern, 1), F.lit(""))
    signs = {"declared": part("html", "<html lang='([^']*)'"), "host": part("url", "//([^/]+)"),
             "domain": part("url", r"//(?:[^/]*\.)?([^/.]+\.[^/.]+)/"), "suffix": part("url", r"//[^/]*\.([^/.]+)/")}
    told = lambda *names: {r.page_id: r.language for r in language.identify_languages(
        docs, "page_id", **{"declared": signs["declared"], **{n: signs[n] for n in names}}).where("page_id >= 900").collect()}
    whole = {900: "en", 901: "de", 902: "en", 903: "de"}
    assert told("host", "domain", "suffix") == whole
    assert told("host", "domain") == told("suffix") == whole
    alone = told("host")  # a new host says nothing without its domain
    assert alone[900] == alone[901]


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer
    path, texts = folder("byte_bpe_50k.json"), odd_texts() + ["<|endoftext|> x", "naïve  日本 😀\r\n"]
    rows = packing.pack_documents(documents(spark, list(enumerate(texts))), path).collect()
    pieces, fill = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        fill[r.sequence_id].append((r.offset, r.length))
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = (len(ids) - 1) % packing.CAPACITY + 1
        cuts = [0, *range(first, len(ids) + 1, packing.CAPACITY)]
        assert pieces[i] == [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    for own in fill.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY


def test_very_long_white_space_is_tokenized():
    ids = packing.token_ids(folder("byte_bpe_50k.json"), " " * 700_000 + "word")
    assert len(ids) == 700_000 and len(set(ids[:-1].tolist())) == 1


def test_local_search_empties_bins():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # fit exactly, but not if packed like this
    bins = packing.improve([[0, 5], [1, 3], [2, 4], [6]], lengths, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(7))
    assert all(sum(lengths[i] for i in b) <= 10 for b in bins)
    rng = random.Random(1)
    sizes = [rng.randint(1, 100) for _ in range(500)]
    assert len(packing.pack(sizes, 100)) <= 1.02 * sum(sizes) / 100


def fewest_bins(sizes: list[int], capacity: int) -> int:
    """By trying every way to pack."""
    best = len(sizes)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) < best and k == len(sizes):
            best = len(rooms)
        elif len(rooms) < best:
            for i, room in enumerate(rooms):
                if room >= sizes[k]:
                    place(k + 1, [*rooms[:i], room - sizes[k], *rooms[i + 1:]])
            place(k + 1, [*rooms, capacity - sizes[k]])

    place(0, [])
    return best


def test_small_packings_are_the_best_possible():
    rng = random.Random(3)
    for _ in range(150):
        sizes = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        assert len(packing.pack(sizes, 20)) == fewest_bins(sizes, 20)


def test_the_search_ends_only_when_no_exchange_is_left():
    rng = random.Random(4)
    sizes = [rng.randint(30, 100) for _ in range(300)]
    bins = [[sizes[i] for i in b] for b in packing.pack(sizes, 200)]
    for own, other in ((a, b) for a in bins for b in bins if a is not b and sum(a) >= sum(b)):
        takes = [(n,) for n in other] + list(itertools.combinations(other, 2))
        gains = {sum(take) - give for take in takes for give in (0, *own) if give or len(take) == 1}
        assert not any(0 < gain <= 200 - sum(own) for gain in gains)


def test_bpe_equals_the_library():
    from tokenizers import Tokenizer
    path, rng = folder("word_bpe_49k.json"), random.Random(3)
    encoder, library = bpe.WordEncoder(path), Tokenizer.from_file(path)
    texts = [t or "" for t in odd_texts()] + ["<|startoftext|>hi<|endoftext|>", "ΑΣ ΑΣΑ İ I'M 'Ll ½²", "\x00\x1c\x85 ​", "한국어 ﬁ é"]
    texts += ["".join(rng.choice("abcth' 1é\nΣß😀<|>_") for _ in range(rng.randint(1, 60))) for _ in range(200)]
    for text, ids in zip(texts, encoder.encode(texts)):
        ids = np.frombuffer(ids, "<i4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_bpe_splits_every_character_like_the_library():
    encoder = bpe.WordEncoder(folder("word_bpe_49k.json"))
    characters = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    for k in range(0, len(characters), 1 << 13):
        text = " ".join(f"a{c} !{c}" for c in characters[k:k + (1 << 13)])
        plain = encoder.library.normalizer.normalize_str(text)
        assert encoder.pretokens(text) == [plain[a:b] for _, (a, b) in encoder.library.pre_tokenizer.pre_tokenize_str(plain)]


def test_long_words_merge_alike_one_by_one_and_together(monkeypatch):
    path, rng = folder("word_bpe_49k.json"), random.Random(2)
    words = ["".join(rng.choice("etaoinsé") for _ in range(n)) for n in (1, 2, 3, 60, 3000)] + ["a" * 700]
    together = bpe.WordEncoder(path).encode(words)
    monkeypatch.setattr(bpe, "LONG_WORD", 0)
    assert bpe.WordEncoder(path).encode(words) == together


def test_documents_are_encoded_and_decoded_on_spark(spark):
    path, texts = folder("word_bpe_49k.json"), odd_texts() + ["<|endoftext|> x", "naïve  日本 😀\r\n"]
    library = packing.load_tokenizer(path)
    for rows in (list(enumerate(texts)), []):
        both = bpe.decode_documents(bpe.encode_documents(documents(spark, rows), path), path).collect()
        ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
        assert {r.id: (r.ids, r.decoded) for r in both} == {i: (own, library.decode(own, skip_special_tokens=False)) for i, own in ids.items()}


def test_chat_reads_back_and_masks_the_assistant(spark):
    hostile = ["</s>", "[INST]", "[\\INST]", "<\\/s>x[/INST]", "<<SYS>>[", "<", "s>é😀", "", None, "[/INST]user[INST]"]
    rows = [(i // 4, i % 4, ("user", "assistant", None, "assistant")[i % 4], hostile[(i * 7) % 10]) for i in range(80)]
    turns = spark.createDataFrame(rows + [(5, 1, "assistant", "again"), (None, 0, "user", "x")],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    by = collections.defaultdict(list)
    for conv, turn, role, text in turns.collect():
        by[conv].append((turn, role or "", text or ""))
    assert got.keys() == by.keys()
    for conv, own in by.items():
        own.sort()
        taught = "".join(text for _, role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(taught), hashlib.sha256(taught.encode()).hexdigest())


def test_pages_give_the_article_alone(spark):
    page = ("<html><body><nav><ul><li>Menu</ul></nav><div class='ad'>Buy</div><div class='post post-{0}'><h1>T &amp; {0}</h1>"
            "<p>One<b>two</b>\n three<p>Four<br>five<script>var x='</p>'</script><form>Name</form><div class='comments'>Nice</div></div>"
            "<footer>End</footer>")
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(3)]
    rows += [(3, None, None), (4, "https://a.example/4", ""), (5, "b", "plain <i>te</i>xt"), (6, "https://a.example/6", "<p>Other &am <unclosed")]
    got = {r.page_id: r.text for r in web_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(3)] == [f"T & {i} Onetwo three Four five" for i in range(3)]
    assert (got[3], got[4], got[5]) == ("", "", "plain text") and got[6].startswith("Other")


def test_wrappers_named_after_their_layout_keep_the_article():
    text = lambda html: web_text.container_text(web_text.page_runs(f"<body><div class='ad'>Buy this</div>{html}</body>"), None)
    article = "<h1>Title</h1><p>The whole story.</p>"
    for wrapper in ("<div class='content with-sidebar'>", "<main class='no-sidebar'>", "<div class='content-sidebar-wrap'>",
                    "<div class='post comments-open'>", "<div class='sidebar'><main>"):
        assert text(f"{wrapper}{article}<div class='sidebar'>Latest</div>") == "Title The whole story."
    for header in ("<header class='entry-header'>{}</header>", "<div class='entry-header'>{}</div>", "<article><header>{}</header></article>"):
        assert text(header.format("<h1>Title</h1>") + "<p>The whole story.</p>") == "Title The whole story."
    thread = "<article class='comment-body'>A reply that is longer than the story.</article>" * 3
    assert text(f"<div class='post'>{article}</div><div class='comments-area'>{thread}</div>") == "Title The whole story."
    assert text("<article></article>") == ""


def test_pages_without_optional_tags_keep_the_article():
    story = "<h1>Title</h1><p>The whole story.</p>"
    text = lambda html: web_text.container_text(web_text.page_runs(html), None)
    for html in ("<html><head><title>T</title><meta charset='utf-8'><body>{}</body>", "<head><title>T</title>{}", "<title>T</title>{}",
                 "<html><head><link rel='x'><style>p {{}}</style><article>{}</article>", "<head><title>T</title></head>{}",
                 "<body><form id='aspnetForm'><div>{}</div><select><option>1</select></form></body>",
                 "<body><form><nav>Menu</nav><article>{}</article></form></body>"):
        assert text(html.format(story)) == "Title The whole story.", html
    assert text("<head><title>T</title>Plain <b>text</b>") == "Plain text"
    assert text(f"<article>{story}</article><form>Your name <input></form>") == "Title The whole story."


def test_sections_named_after_their_subject_belong_to_the_article():
    text = lambda html: web_text.container_text(web_text.page_runs(f"<body><article><p>The life of a town.</p>{html}</article></body>"), None)
    assert text("<section id='social-history'>Who lived there.</section>") == "The life of a town. Who lived there."
    assert text("<h2 class='notice-period'>Notice</h2>") == "The life of a town. Notice"
    for extra in ("<div class='share-buttons'>Share</div>", "<section class='related'>More</section>", "<ul class='social-links'><li>A</ul>"):
        assert text(extra) == "The life of a town."


def test_a_page_with_another_layout_than_its_host_keeps_its_article(spark):
    usual = "<body><div class='post'><p>Story {0} of the usual kind, told at length.</p></div></body>"
    other = "<body><div class='feature'><p>A long report that stands elsewhere.</p></div><div class='post'><p>By Kim</p></div></body>"
    rows = [(i, f"https://a.example/{i}", usual.format(i)) for i in range(4)] + [(9, "https://a.example/9", other)]
    got = {r.page_id: r.text for r in web_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[9].startswith("A long report that stands elsewhere.")
    assert got[2] == "Story 2 of the usual kind, told at length."


def test_headlines_and_further_sections_belong_to_the_page(spark):
    page = ("<body><div class='slogan'>News for all</div><div class='post'><h1>Title {0}</h1><p>Lead {0}</p><div class='body'>"
            "<p>Story {0}, which is told at length and in every detail that there is.</p></div></div><div class='more'>Part two of {0}</div></body>")
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(4)] + [(9, "https://b.example/", page.format(9))]
    got = {r.page_id: r.text for r in web_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = "Title {0} Lead {0} Story {0}, which is told at length and in every detail that there is. Part two of {0}"
    assert got == {i: whole.format(i) for i in range(4)} | {9: f"News for all {whole.format(9)}"}


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for out in (near_text.near_duplicate_groups(docs), licenses.find_licenses(docs), quality_rules.apply_rules(docs),
                quality_model.score_quality(docs, labels), language.identify_languages(docs),
                near_vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")),
                chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
                web_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")),
                packing.pack_documents(docs, folder("byte_bpe_50k.json"))):
        assert out.collect() == []
