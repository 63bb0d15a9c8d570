"""Operators that look at one text at a time, and those that learn from texts."""

import os
import re
import textwrap
from collections import Counter, defaultdict
from math import isclose, log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from therapy_analytics.llm import words as w
from therapy_analytics.llm.decontamination import leaked_items
from therapy_analytics.llm.language_model import score_texts
from therapy_analytics.llm.languages import identify_languages, learn_languages
from therapy_analytics.llm.licences import RULES, SENTENCES, recognised_licences
from therapy_analytics.llm.packing import Packer, packed
from therapy_analytics.llm.private_data import replace_private_data, surrogates
from therapy_analytics.llm.quality_rules import COUNTS, anomaly, apply_quality_rules, grow_forest, rule_counts
from therapy_analytics.llm.sampling import sampled
from therapy_analytics.llm.site_quality import site_quality
from therapy_analytics.llm.tokens import WordTokens
from therapy_analytics.llm.url_lists import listed_captures

from .conftest import made_up_text

SPACES = r"[\x20\x09-\x0D]+"


def split(text):
    return [x for x in re.split(SPACES, text or "") if x]


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def test_words_and_windows_match_plain_splitting():
    texts = ["A b c  d", None, "", "\x0bÉa b", " x\n", "a b c d e f a b c d e"]
    found = w.find_words(pa.array(texts, pa.string()))
    got = [found.data[a:b].tobytes().decode() for a, b in zip(found.begin, found.end, strict=True)]
    assert got == [x for t in texts for x in split(t)]
    assert np.diff(found.starts).tolist() == [len(split(t)) for t in texts]
    hashes = w.word_hashes(found, fold_case=True)
    assert len(set(hashes.tolist())) == len({fold(x) for x in got})
    windows, at = w.window_hashes(hashes, found.starts, 5)
    assert np.diff(at).tolist() == [1, 0, 0, 1, 1, 7]
    assert windows[at[5]] == windows[at[5] + 6]


def test_rule_counts_match_a_plain_count(odd_docs, spark):
    repeated = " ".join(["one two three four five six seven eight nine"] * 3)
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(20, repeated), (21, "a # b\nx y\nx y\n\n\nÉ|<\nx y")], "doc_id long, text string"))
    counts = {(r.doc_id, r.n_words): r for r in rule_counts(docs).collect()}
    for doc_id, text in docs.collect():
        own, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        windows = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        covered = {i + k for i in range(len(own) - 7) if windows[tuple(own[i : i + 8])] > 1 for k in range(8)}
        want = [len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]
        assert [counts[doc_id, len(own)][c] for c in COUNTS] == want


def test_forest_gives_outliers_the_highest_scores():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.standard_normal((500, 3)), [[9, 9, 9]]])
    assert anomaly(grow_forest(points), points).argmax() == 500


def test_quality_rules_drop_symbols_and_keep_prose(spark, odd_docs, no_docs):
    good = [(i, made_up_text(i, 100 + i), 1) for i in range(300)]
    bad = [(1000 + i, made_up_text(i, 100 + i).replace(" ", "### ") + "###", 0) for i in range(6)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    judged = {r.doc_id: r.kept for r in apply_quality_rules(rows, rows).collect()}
    assert sum(judged[i] for i in range(300)) >= 297
    assert not any(judged[1000 + i] for i in range(6))
    assert apply_quality_rules(odd_docs, rows).count() == odd_docs.count()
    assert apply_quality_rules(no_docs, rows).count() == 0


def test_site_quality_moves_toward_the_site(spark, odd_docs, no_docs):
    rows = [(i, made_up_text(i, 100), 1, "good") for i in range(100)]
    rows += [(1000 + i, made_up_text(i, 100).replace(" ", "# "), 0, "bad") for i in range(100)]
    rows += [(2000, made_up_text(7000, 100), None, "bad"), (2001, made_up_text(7000, 100), None, "good")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, host string")
    found = {r.doc_id: r for r in site_quality(docs, docs, F.col("host"), F.lit("/")).collect()}
    assert found[0].kept and not found[1000].kept
    assert found[2000].text_score == found[2001].text_score
    assert found[2000].quality_score < found[2001].quality_score
    assert site_quality(odd_docs, docs, F.col("source"), F.col("lang")).count() == odd_docs.count()
    assert site_quality(no_docs, docs, F.col("source"), F.col("lang")).count() == 0
    assert all(r.kept for r in site_quality(odd_docs, docs.limit(0), F.col("source"), F.col("lang")).collect())


def test_packing_returns_every_token_once(odd_docs, no_docs, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").collect()
    docs = odd_docs.sparkSession.createDataFrame([*docs, (30, "a\0b \0 c <|endoftext|> İx É é")], "doc_id long, text string")
    pieces = packed(docs, tokenizer_json).toPandas()
    for doc_id, text in docs.collect():
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() == 1 << (int(own.length.sum()).bit_length() - 1) <= 4096
    assert packed(no_docs, tokenizer_json).count() == 0


def test_packing_places_by_least_sum_of_squares():
    packer = Packer(capacity=16, max_open=100)
    rng = np.random.default_rng(2)
    for need in rng.integers(1, 16, 300).tolist():
        options = {}
        for level in [0, *np.flatnonzero(packer.counts).tolist()]:
            if level + need <= 16:
                after = packer.counts.copy()
                after[level] -= level > 0
                after[level + need] += level + need < 16
                options[level] = int((after**2).sum())
        assert options[packer.best_level(need)] == min(options.values())
        list(packer.add(1, bytes(4 * need)))


def test_leaks_match_plain_containment(spark, odd_docs, no_docs):
    items = [(i, made_up_text(500 + i, 12 + 5 * i)) for i in range(8)] + [(90, "too short"), (91, None), (None, made_up_text(1, 9))]
    docs = []
    for i, text in items[:8]:
        own = text.split()
        for cut in range(0, 8, 2):
            docs.append((100 * i + cut, f"{made_up_text(i, 900)}\n{' '.join(own[cut:]).upper()}  {made_up_text(i + 50, 700)}"))
    windows = lambda text: {tuple(x[k : k + 5]) for x in [text.lower().split()] for k in range(len(x) - 4)}
    want = {(d, i) for d, text in docs for i, item in items[:8] if len(windows(text) & windows(item)) >= 0.8 * len(windows(item))}
    items = spark.createDataFrame(items, "item_id long, text string")
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 8
    assert leaked_items(odd_docs, items).count() == 0 and leaked_items(no_docs, items).count() == 0


def test_scores_beat_word_frequency_on_held_out_texts(spark, odd_docs, no_docs):
    rng = np.random.default_rng(4)
    pairs = [("ka", "lo"), ("mi", "ra"), ("su", "te")]
    texts = [" ".join(x for k in rng.integers(0, 3, 150) for x in pairs[k]) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = score_texts(docs, F.col("doc_id") % 10 == 0).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > scored[1]
    rows = odd_docs.collect()
    counts = Counter(t for r in rows for t in [*split(fold(r.text or "")), ""])
    total, types = sum(counts.values()), len(counts)
    for r in score_texts(odd_docs, F.lit(False)).where("doc_id in (3, 8)").collect():
        own = {3: [""], 8: ["one", "two", ""]}[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), len(own), total)
        assert isclose(r.base_score, sum(log10((counts[t] + 0.1) / (total + 0.1 * (types + 1))) for t in own))
    assert score_texts(no_docs, F.lit(False)).count() == 0
    assert all(r.n_known == 0 for r in score_texts(odd_docs, F.lit(True)).collect())


def test_languages_of_known_and_unknown_words(spark, odd_docs, no_docs):
    rows = [("the house and the garden", "en"), ("das haus und der garten", "de")] * 5
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([(1, "The GARDEN!"), (2, "der Kasten"), (3, None), (4, "12 % ½ ²")], "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert identify_languages(odd_docs, model).count() == odd_docs.count()
    assert {r.lang_pred for r in identify_languages(odd_docs, learn_languages(no_docs)).collect()} == {"und"}


def test_rare_languages_are_learnt_beside_a_large_one(spark):
    rows = [(made_up_text(i % 7, 40) + f" {i}", "en") for i in range(2000)] + [("tere tulemast koju", "et")] * 2
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), max_docs=100, max_words=40)
    assert model.languages == ["en", "et"] and len(model.words) == 40 and "koju" in model.words


def test_private_data_gets_distinct_lasting_surrogates(spark, odd_docs, no_docs):
    # All personal data below is made up for the test.
    texts = ["Mr. Smith met Elizabeth Jones, mail a.b7@mail.example.com", "Call +1 (017) 555-7713 or card 4111 1111 1111 1111; Mr. Smith", "Ольга 10.0.0.1, Version 2.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in replace_private_data(docs, "k").orderBy("doc_id").collect()]
    for gone in ("Smith", "Elizabeth", "Jones", "a.b7@", "555-7713", "4111", "Ольга", "10.0.0.1"):
        assert gone not in " ".join(new)
    assert re.fullmatch(r"Mr\. (\w+) met \w+ \w+, mail [a-z]\.[a-z]\d@[a-z]+\.[a-z]+\.com", new[0])
    assert new[1].endswith("Mr. " + new[0].split()[1]) and re.fullmatch(r"[А-я]+ [\d.]+, Version 2\.0\.", new[2])
    digits = [int(c) for c in re.search(r"card ([\d ]+)", new[1])[1].replace(" ", "")][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    same = replace_private_data(odd_docs, "k")
    assert same.columns == odd_docs.columns and sorted(map(str, same.collect())) == sorted(map(str, odd_docs.collect()))
    assert replace_private_data(no_docs, "k").count() == 0


def test_common_names_keys_and_numbers_are_replaced(spark):
    # All personal data below is made up for the test.
    gone = ["Sarah", "Miller", "Anna", "Schmidt", "Tariq", "Okafor", "Mark", "O'Hara", "555 123 4567", "2001:db8::7", "AKIA" + "Q7" * 8, "ghp_" + "a1B2" * 9]
    text = "Sarah Miller met Anna B. Schmidt and Dr. Tariq Okafor. Mark O'Hara: 555 123 4567, 2001:db8::7, " + " ".join(gone[-2:])
    kept = "Mark the date. Grace under 100 200 300; x[1::2], std::add, 12:30:45."
    docs = spark.createDataFrame([(1, text), (2, kept)], "doc_id long, text string")
    new = [r.text for r in replace_private_data(docs, "k").orderBy("doc_id").collect()]
    assert not [value for value in gone if value in new[0]] and new[1] == kept
    assert re.search(r" 2001(:[0-9a-f]{4}){7}, AKIA[0-9A-Z]{16} ghp_[0-9A-Za-z]{36}$", new[0])


def test_names_in_more_scripts_and_account_numbers_are_replaced(spark):
    # All personal data below is made up for the test.
    gone = ["José", "García", "SARAH", "MILLER", "Γιώργος", "Παπαδόπουλος", "DE89 3704", "GB82WEST", "12345678"]
    text = "José García, SARAH MILLER; Γιώργος Παπαδόπουλος: DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432, 030 12345678."
    kept = "HELEN said SO. AB12 CDEF. Room 030 12; PETER and paul"
    new = [r.text for r in replace_private_data(spark.createDataFrame([(1, text), (2, kept)], "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    assert not [value for value in gone if value in new[0]] and new[1] == kept
    parts = re.fullmatch(r"\w+ \w+, [A-ZÀ-Ž]+ [A-Z]+; [Α-ώ]+ [Α-ώ]+ς: (DE\d\d(?: \d{4}){4} \d\d) or (GB\d\d[A-Z]{4}\d{14}), 0\d\d \d{8}\.", new[0])
    for number in parts.groups():
        plain = number.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_surrogates_that_collide_are_drawn_again(spark):
    values = spark.createDataFrame([(f"Mc{a}{b}",) for a in "abcdefghij" for b in "klmnopqrst"] + [("Babababa",)], "value string")
    found = surrogates(values, "k").toPandas()
    assert len(found) == found.surrogate.nunique() == 101 and not set(found.surrogate) & set(found.value)


def test_short_addresses_never_run_out_of_surrogates(spark):
    # Every address of this form, made up for the test: none of that length is left.
    letters = "abcdefghijklmnopqrstuvwxyz"
    values = spark.createDataFrame([(f"{a}@{b}.example",) for a in letters for b in letters], "value string")
    found = surrogates(values, "k").toPandas()
    assert len(found) == found.surrogate.nunique() == 676 and not set(found.surrogate) & set(found.value)
    assert found.surrogate.str.fullmatch(r"[a-z]+@[a-z]\.example").all()


def test_licences_by_sentence_order(spark, odd_docs, no_docs):
    full = lambda *ids: "\n".join(SENTENCES[i].replace(" of ", "\nof ") for i in ids)
    texts = ["Text.\nReleased under the  mit license\nmore", full("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), full("bsd-binary", "bsd-grant"), full("mit-grant", "mit-condition"), "no license here"]
    found = {r.doc_id: r.licences for r in recognised_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: ["MIT"], 1: ["BSD-3-Clause"], 3: ["MIT"]}
    each = spark.createDataFrame([(i, full(*rule)) for i, (_, rule) in enumerate(RULES)], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in recognised_licences(each).collect()} == {i: [name] for i, (name, _) in enumerate(RULES)}
    assert recognised_licences(odd_docs).count() == 0 and recognised_licences(no_docs).count() == 0


def test_whole_licence_files(spark):
    # Owners and years are made up for the test.
    wrap = lambda *ids: "\n\n".join(textwrap.fill(SENTENCES[i], 70) for i in ids)
    bsd = wrap("bsd-grant", "bsd-source", "bsd-binary", "bsd-names").replace("\nRedistributions", "\n1. Redistributions").replace("the copyright\nholder", "Example\nLab")
    notice = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option) any later version."
    files = {
        "MIT": "MIT License\n\nCopyright (c) 2020 A. Writer\n\n" + wrap("mit-grant", "mit-condition"),
        "BSD-3-Clause": "BSD 3-Clause License\n\nCopyright (c) 2020, A Writer\n" + bsd,
        "ISC": "ISC License\n\nCopyright 2020 A Writer\n\n" + wrap("isc-grant"),
        "GPL-2.0-or-later": "A tool\nCopyright (C) 2020 A Writer\n\n" + notice,
        "GPL-2.0-only": "    GNU GENERAL PUBLIC LICENSE\n       Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc.\n\n" + notice,
        "LGPL-2.1-or-later": notice.replace("General", "Lesser General").replace("version 2 ", "version 2.1 "),
        "AGPL-3.0-or-later": notice.replace("General", "Affero General").replace("version 2", "version 3").replace("Foundation;", "Foundation,"),
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed */",
    }
    docs = spark.createDataFrame(list(enumerate(files.values())), "doc_id long, text string")
    assert {r.doc_id: r.licences for r in recognised_licences(docs).collect()} == {i: [name] for i, name in enumerate(files)}


def test_captures_follow_the_list_of_their_day(spark):
    day = lambda n: f"2024-01-{n:02d}"
    changes = [("Bad.example", 5, True), ("bad.example", 10, False), ("bad.example", 20, True), ("ok.example/x/", 1, True), (None, 1, True)]
    captures = [(f"https://u@www.bad.example:80/{n}?q", n) for n in (4, 5, 9, 10, 25)] + [("http://ok.example/x/y", 2), ("http://ok.example/xy", 2), (None, 3), ("mailto:x", 3), ("http://notbad.example/", 6)]
    changes = spark.createDataFrame([(e, day(n), a) for e, n, a in changes], "entry string, changed_at string, active boolean")
    pages = spark.createDataFrame([(i, u, day(n)) for i, (u, n) in enumerate(captures)] * 2, "page_id long, url string, fetched_at string")
    stamp = lambda df, c: df.withColumn(c, F.to_timestamp(c))
    rows = listed_captures(stamp(pages, "fetched_at"), stamp(changes, "changed_at")).collect()
    verdicts = defaultdict(list)
    for r in rows:
        verdicts[r.page_id].append(r.blocked)
    assert {i for i, v in verdicts.items() if v == [True, True]} == {1, 2, 4, 5} and len(rows) == 20
    assert listed_captures(stamp(pages, "fetched_at").limit(0), stamp(changes, "changed_at")).count() == 0


def test_very_long_addresses_and_names(spark):
    """Texts made up for the test, whose parts repeat far too often to recurse for each."""
    texts = [f"mail a@{'b.' * 30_000}org now", f"for Anna Smith{'-Ab' * 30_000} only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = dict(map(tuple, replace_private_data(docs, "key").collect()))
    assert "b.b.b.b" not in rows[0] and rows[0].endswith(" now")
    assert "Ab-Ab" not in rows[1] and rows[1].startswith("for ") and rows[1].endswith(" only")


def test_numbers_of_a_full_format_get_an_extension(spark):
    """Most numbers of one made-up short format are taken."""
    taken = [f"+{i} {j:02} {k:02} {m:02}" for i in range(1, 3) for j in (10, 11) for k in (20, 21) for m in (30, 31)]
    rows = surrogates(spark.createDataFrame([(v,) for v in taken], "value string"), "key").collect()
    assert len({r.surrogate for r in rows} | set(taken)) == 2 * len(taken)


def test_token_memory_is_bounded(tokenizer_json):
    """Forgetting words changes no ids."""
    texts = [made_up_text(i, 400) + " the same end\0 of each" for i in range(60)]
    column = pa.array([*texts, None, "", " \n", "x" * 50 + " y"])
    large, small = WordTokens(tokenizer_json), WordTokens(tokenizer_json, max_bytes=20_000)
    expected = [np.array(large.tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in column.to_pylist()]
    assert large.of_texts(column) == expected
    assert [small.of_texts(column.slice(i, 1))[0] for i in range(len(column))] == expected
    assert len(small.hashes) < len(large.hashes) / 5
    long = " ".join(texts * 12)
    assert len(long) > w.BATCH_BYTES and large.of_texts(pa.array([long])) == [b"".join(expected[:60] * 12)]


def test_new_words_are_tokenized_a_part_at_a_time(tokenizer_json, monkeypatch):
    """No call of the tokenizer gets all new words of a batch, and the ids stay the same."""
    text = " ".join(f"{made_up_text(i, 3)}{i}" for i in range(9_000))
    tokens, calls = WordTokens(tokenizer_json), []
    encoded = tokens._encoded
    monkeypatch.setattr(tokens, "_encoded", lambda some: calls.append(len(some)) or encoded(some))
    expected = np.array(tokens.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert tokens.of_texts(pa.array([text])) == [expected]
    assert len(calls) > 2 and max(calls) < len(text) * 0.7


def test_samples_keep_their_size(spark):
    """Five times the rows give a sample of the same size, spread over all of them."""
    for n in (20_000, 100_000):
        found = sampled(spark.range(n).selectExpr("id", "id % 1000 AS v"), "id", ["id", "v"], 5_000)
        assert 4_500 < len(found) <= 5_000 and abs(found[:, 0].mean() / n - 0.5) < 0.03
    assert len(sampled(spark.range(90).selectExpr("id"), "id", ["id"], 100)) == 90


def test_licences_named_in_code_and_descriptions(spark):
    """Texts made up for the test around the usual sentences."""
    texts = {
        "#!/bin/sh\n# SPDX-License-Identifier: MIT\n\necho done": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-only */\nint main;": ["GPL-2.0-only"],
        "## License\n\nThis project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.": ["MIT"],
        "Boost Software License - Version 1.0 - August 17th, 2003\n\nMore text.": ["BSL-1.0"],
        "Intro. This is free and unencumbered software released into the public domain. Enjoy.": ["Unlicense"],
        "We know the SPDX-License-Identifier: it names a licence.": None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in recognised_licences(docs).collect()}
    assert [found.get(i) for i in range(len(texts))] == list(texts.values())
