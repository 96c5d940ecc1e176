"""Operators that look at one document at a time."""

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from parity.llm import chat, crf, decontamination, language, licenses, pseudo_likelihood, secrets, toxicity
from parity.llm.words import split_words
from tests.llm.corpora import corpus, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_languages_are_told_apart_on_unseen_texts(spark):
    docs = documents(spark)
    detect = language.language_detector(docs.where("doc_id % 3 <> 0"))
    rows = docs.select("doc_id", "lang", "text", detect("text").alias("d")).collect()
    for r in rows:
        assert 0 <= r.d.score <= 1
        if not any(c.isalpha() for c in r.text or ""):
            assert (r.d.lang, r.d.score) == ("und", 0.0)
        elif r.doc_id is not None and r.doc_id < 120:
            assert r.d.lang == r.lang


def test_without_labels_every_language_is_undetermined(spark):
    docs = documents(spark, [(1, "ka lo", None, None, 0)])
    assert docs.select(language.language_detector(docs)("text")["lang"]).first()[0] == "und"
    assert documents(spark, []).select(language.language_detector(documents(spark, []))("text")).count() == 0


def expected_hits(text, items, size=10):
    """Plain search for every window at every place."""
    words = WORD.findall(ascii_lower(text))
    hit, found = set(), set()
    for item, passage in items:
        own = WORD.findall(ascii_lower(passage))
        windows = [own[i:i + size] for i in range(max(1, len(own) - size + 1))] if own else []
        for w in windows:
            for at in range(len(words) - len(w) + 1):
                if words[at:at + len(w)] == w:
                    hit.update(range(at, at + len(w)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("bound", [200_000, 5])
def test_passages_match_a_plain_search(spark, monkeypatch, bound):
    monkeypatch.setattr(decontamination, "INDEX_WINDOWS", bound)
    long = prose("item", 25)
    items = [(10, long), (9, prose("other", 10)), (3, "Ka, KA"), (4, None), (5, "--")]
    texts = [long, "x " + " ".join(long.split()[4:15]) + " y", " ".join(long.split()[:9]), "ka ka ka. lo", None, "", prose(1, 300) + " " + long]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, items string")
    marked = decontamination.mark_passages(docs, spark.createDataFrame(items, "item_id int, text string"), "found").collect()
    for r in marked:
        assert (r.found.n_words, r.found.n_hit, r.found["items"]) == expected_hits(r.text, items)
        assert r["items"] == "kept"


def test_no_benchmark_means_no_hits(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.mark_passages(documents(spark), none, "f").where("f.n_hit > 0").count() == 0


def test_license_notices_and_statements(spark):
    texts = ["Licensed under CC BY-NC 4.0. All  rights\nreserved", "the GNU General Public License, version 3", "accc by", None, "",
             "Released under the MIT License.", "SPDX-License-Identifier: Apache-2.0", "é cc by é"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(licenses.license_finder()("text").alias("f")).collect()
    found = [r.f for r in rows]
    assert [f.n_base for f in found] == [2, 1, 0, 0, 0, 0, 0, 1]
    assert (found[0].first_word, found[0].last_word, found[0].n_words) == (2, 7, 10)
    assert found[0].labels == ["cc-by", "cc-by-nc", "reserved"] and found[1].labels == ["gpl", "gpl-3.0"]
    assert found[5].labels == ["mit"] and found[6].labels == ["apache-2.0"]
    assert found[3].first_word is None and found[3].score == 0
    assert [(s.start, s.end) for s in found[7].spans] == [(2, 7)]
    assert len(licenses.license_rules()) > 200


@pytest.mark.parametrize("text, labels", [
    ("// SPDX-License-Identifier: MIT\nint x;", {"mit"}),
    ("# SPDX-License-Identifier: (ISC OR MPL-2.0) AND Zlib\n# BSL-1.0", {"isc", "mpl-2.0", "zlib"}),
    ("SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0", {"gpl-2.0"}),
    ("SPDX-License-Identifier: EPL-2.0.", {"epl-2.0"}),
    ("SPDX-License-Identifier: PostgreSQL", {"postgresql"}),
    ("SPDX-License-Identifier: MIT-0", {"mit-0"}),
    (" * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software", {"mit"}),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted", {"bsd"}),
    ("Neither the name of the copyright holder nor the names of its\n# contributors may be used to endorse or promote\n"
     "# products derived from this software", {"bsd-3-clause"}),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
     "provided that the above", {"isc"}),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
     "distributed with this\n * file, You can obtain one at", {"mpl-2.0"}),
    ("Permission is hereby declined, free of charge. The source and binary forms differ.", set()),
])
def test_licenses_without_their_name(text, labels):
    notices, found = licenses.detect(text.lower().encode(), licenses.license_rules())
    assert {d.rule.label for d in found} == labels and not notices


def test_secrets_keep_every_pattern_match_and_learn_their_shape(spark):
    rng = random.Random(3)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    # Invented credentials.
    rows = [(i, f"{prose(i, 20)} password={key()} {prose(i, 9)}" if i % 2 else f"{prose(i, 20)} AKIA{key().upper()} ka", None, None, 0) for i in range(80)]
    docs = documents(spark, rows + corpus(6))
    find = secrets.secret_finder(docs)
    for r in docs.select("text", find("text").alias("f"), secrets.secret_masker(docs)("text").alias("clean")).collect():
        expected = [(a, b, k) for a, b, k, _, _ in secrets.pattern_matches(r.text or "")]
        assert [tuple(s) for s in r.f if s.kind in secrets.PATTERNS] == expected
        assert (r.clean is None) == (r.text is None)
        assert not r.f or "[SECRET]" in r.clean
    tagger = secrets.SecretTagger(secrets.training_pieces(docs))
    unseen = [f"ka lo password = {key()} mi" for _ in range(20)]
    assert sum(bool(s) for s in tagger.find(unseen)) >= 18
    assert not any(tagger.find([prose(i, 50) for i in range(500, 520)]))


def test_secrets_are_covered_to_their_end():
    # Invented credentials; the ranges stand for what a tagger marks.
    def parts(text, *tagged):
        matches = [(a, b) for a, b, _, _, _ in secrets.pattern_matches(text)]
        spans = [(text.index(t), text.index(t) + len(t)) for t in tagged]
        return [text[a:b] for a, b, _ in secrets.beyond_matches(text, spans, matches)]

    assert parts('password="Winter!2024#long" ka') == ["!2024#long"]
    assert parts('password="Winter!2024#long" ka', 'Winter!2024#long"') == ["!2024#long"]
    assert parts("password=Winter!2024#long ka", "Winter!2024#long") == ["!2024#long"]
    assert parts("token: 'a!b@c#d' lo") == ["a!b@c#d"]
    assert parts("secret = §a1b2§ ka", "§a1b2§") == ["§a1b2§"]
    assert parts("ka a1b2c3 lo", "a1b2c3") == []
    assert parts("password='abcdef12' token='ka lo'", "abcdef12'") == []


def test_redaction_leaves_no_rest_of_a_password(spark):
    # Invented passwords.
    docs = documents(spark, [(i, f'{prose(i, 20)} password="Winter!{i}#long" {prose(i, 5)}', None, None, 0) for i in range(40)])
    for r in docs.select("text", secrets.secret_masker(docs)("text").alias("clean")).collect():
        assert "Winter" not in r.clean and "#long" not in r.clean
        assert r.clean.endswith(r.text.rsplit('"', 1)[1])


def test_secrets_without_a_pattern_are_found():
    """Invented keys of forms that no pattern describes, and ordinary text with numbers, names and addresses."""
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    some = lambda n, signs=letters: "".join(rng.choices(signs, k=n))
    forms = [lambda: "ghp_" + some(36), lambda: f"xoxb-{some(11, '0123456789')}-{some(24)}", lambda: some(40, letters + "+/"),
             lambda: some(40, "0123456789ABCDEF"), lambda: f"DB_PWD={some(16)}", lambda: f"mysql://shop:{some(14)}@db.shop.org"]
    tagger = secrets.SecretTagger([(prose(i, 40), list(secrets.text_traits(prose(i, 40)))) for i in range(600)])
    for form in forms:
        texts = [f"{prose(i, 12)} {form()} {prose(i, 8)}" for i in range(1000, 1050)]
        assert sum(bool(secrets.find_spans(t, tagged)) for t, tagged in zip(texts, tagger.find(texts))) >= 40
    clean = [f"{prose(i, 30)} {extra} {prose(i, 9)}" for i in range(2000, 2020) for extra in (
        "https://kalomi.org/ka/lo-12", "ka.lo@kalomi.org", "2024-05-17T10:20", "+49 170 1234567", "ka_lo_mi_ru", "12345678", "KaLoMiRuTen")]
    assert sum(bool(secrets.find_spans(t, tagged)) for t, tagged in zip(clean, tagger.find(clean))) <= len(clean) // 50


def test_masking_joins_what_overlaps():
    spans = [(0, 2, "a"), (1, 4, "b"), (4, 5, "c"), (7, 9, "a")]
    assert secrets.masked("0123456789", spans) == "[SECRET]56[SECRET]9" and secrets.masked("ka", []) == "ka"


def seconds(work, *args):
    from time import process_time
    start = process_time()
    work(*args)
    return process_time() - start


def test_long_texts_cost_in_proportion():
    """Eight times the text with thousands of finds takes about eight times as long, not 64 times."""
    rules = licenses.license_rules()
    notice = b"licensed under the apache license version 2.0 ka lo "
    key = 'password="Winter!2024#long" token=abcdef12 ka '  # Invented.
    find = lambda text: secrets.masked(text, secrets.find_spans(text, [m.span() for m in re.finditer("long|ka", text)]))
    for work, args in ((lambda n: licenses.detect(notice * n, rules), 500), (lambda n: find(key * n), 1000)):
        work(args)
        assert seconds(work, 8 * args) < 24 * max(seconds(work, args), 0.01)


def test_detections_inside_stronger_or_longer_ones_are_dropped():
    text = b"licensed under the apache license version 2.0 and the mit license, spdx-license-identifier: mit " * 3
    rules = licenses.license_rules()
    found = [licenses.Detection(r, *m.span("name" if "name" in r.pattern.groupindex else 0)) for r in rules if not r.notice for m in r.pattern.finditer(text)]
    kept = []
    for d in sorted(found, key=lambda d: (-d.rule.priority, d.start - d.end, d.start)):
        if not any(k.start <= d.start and d.end <= k.end for k in kept):
            kept.append(d)
    assert kept and sorted(kept, key=lambda d: (d.start, d.end)) == sorted(licenses.detect(text, rules)[1], key=lambda d: (d.start, d.end))


def test_pattern_rules():
    text = "Secret: abcde token='a_b-c.d' API_KEY=abcdef " + "AKIA" + "B" * 15 + " " + "f" * 24
    assert [(text[a:b], k) for a, b, k, _, _ in secrets.pattern_matches(text)] == [
        ("token='a_b-c.d", "assign"), ("API_KEY=abcdef", "assign"), ("f" * 24, "hex")]


def test_toxic_texts_are_found_among_unseen_ones(spark):
    rng = random.Random(5)
    # Invented insults, each with several endings.
    def text(i):
        words = prose(i, 60).split()
        if i % 5 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["zorgle", "blimpf"]) + rng.choice(["", "r", "nst"])
        return " ".join(words)
    docs = documents(spark, [(i, text(i), None, None, 0) for i in range(400)] + corpus(6)[6:])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (3, None), (1, 0)], "doc_id long, toxic int")
    score = toxicity.toxicity_scorer(docs, labels)
    rows = docs.select("doc_id", "text", score("text").alias("s")).collect()
    for r in rows:
        assert 0 <= r.s.score <= 1
        if r.doc_id is not None and r.doc_id < 400 and r.text:
            assert (r.s.score >= 0.3) == ("zorgle" in r.text or "blimpf" in r.text)
            assert all(r.text[a:b].startswith(("zorgle", "blimpf")) for a, b in r.s.spans)


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(spark)
    assert {r[0] for r in docs.select(toxicity.toxicity_scorer(docs, none)("text")["score"]).collect()} == {0.5}


def test_chain_matches_enumeration():
    from itertools import product
    rng = np.random.default_rng(0)
    lengths, scores, moves = np.array([3, 1, 4]), rng.normal(size=(8, 3)), rng.normal(size=(3, 3))
    chances, _ = crf.marginals(scores, lengths, moves)
    path, start = crf.best_path(scores, lengths, moves), 0
    for n in lengths:
        own = scores[start:start + n]
        weight = {p: np.exp(sum(own[i, s] for i, s in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in product(range(3), repeat=int(n))}
        for i in range(n):
            for s in range(3):
                assert np.isclose(chances[start + i, s], sum(w for p, w in weight.items() if p[i] == s) / sum(weight.values()))
        assert tuple(path[start:start + n]) == max(weight, key=weight.get)
        start += n


def test_texts_without_a_search_have_no_tags():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 12, 400)
    scores, transitions = rng.normal(size=(lengths.sum(), 3)), rng.normal(size=(3, 3))
    scores[:, 0] += np.repeat(rng.uniform(0, 9, 400), lengths)
    tagged = np.maximum.reduceat(crf.best_path(scores, lengths, transitions), np.cumsum(lengths) - lengths) > 0
    searched = crf.may_leave_outside(scores, lengths, transitions)
    assert not (tagged & ~searched).any() and tagged.any() and not searched.all()
    assert crf.may_leave_outside(np.zeros((4, 3)), np.array([1, 3]), np.zeros((3, 3))).all()


def test_texts_without_anything_like_a_secret_are_not_searched(monkeypatch):
    """Pieces to learn from and texts are made up."""
    model = secrets.SecretTagger([(prose(i, 40), [0.0, 0.0, 1.0]) for i in range(400)])
    searched = []
    monkeypatch.setattr(secrets, "best_path", lambda scores, lengths, moves: searched.extend(lengths) or crf.best_path(scores, lengths, moves))
    texts = [prose(1000 + i, 60) for i in range(50)] + ["", f"ka lo {'aB3dE5gH' * 5} mi"]
    found = list(model.find(texts))
    assert len(searched) < 25
    monkeypatch.setattr(secrets, "may_leave_outside", lambda scores, lengths, moves: lengths > 0)
    assert found == list(model.find(texts)) and len(found) == len(texts)


def test_every_license_rule_names_what_its_matches_hold():
    rules = licenses.license_rules()
    assert all(rule.keyword for rule in rules)
    for text in ("© 2020 Ka Lo", "©1999 ka", "Available under the © 2021"):
        assert [d.rule.label for d in licenses.detect(licenses.lower_ascii(text), rules)[1]] == ["copyright-notice"]
    assert licenses.detect(licenses.lower_ascii("ka 2020 © lo"), rules) == ([], [])


def test_neighbours_make_words_likelier_than_frequency_alone(spark):
    docs = documents(spark)
    vocabulary = pseudo_likelihood.build_vocabulary(docs)
    network = pseudo_likelihood.train_network(pseudo_likelihood.encode_documents(docs, vocabulary), vocabulary)
    around, words = pseudo_likelihood._windows([vocabulary.look_up(split_words(prose(i, 50, "yy")))[0] for i in range(900, 940)])
    frequency = np.log(vocabulary.counts / vocabulary.counts.sum())[words]
    assert network.log_chances(around, words).mean() > frequency.mean()
    every = np.arange(pseudo_likelihood.ENTRIES)
    assert np.isclose(np.exp(network.log_chances(np.repeat(around[:1], len(every), 0), every)).sum(), 1, atol=1e-4)
    texts = {(r.doc_id, len(WORD.findall(ascii_lower(r.text)))) for r in docs.collect()}
    scored = pseudo_likelihood.score_documents(docs).collect()
    assert len(scored) == docs.count() and {(r.doc_id, r.n_words) for r in scored} == texts
    assert all(r.log_chance < 0 if r.n_words else r.log_chance == 0 for r in scored)
    assert pseudo_likelihood.score_documents(documents(spark, [])).count() == 0


def test_rare_words_count_with_their_own_probability(spark, monkeypatch):
    frequent = " ".join(f"ka{i}" for i in range(pseudo_likelihood.FREQUENT))
    # Two texts differ only in words of one class, seen 31 times and once.
    texts = [frequent] * 40 + ["ka1 tasol ka2"] * 31 + ["ka1 qqqql ka2", None, ""]
    docs = documents(spark, [(i, t, None, None, 0) for i, t in enumerate(texts)])
    for listed in (50_000, 8):
        monkeypatch.setattr(pseudo_likelihood, "LISTED", listed)
        chance = {r.doc_id: r.log_chance for r in pseudo_likelihood.score_documents(docs).collect()}
        assert len(chance) == len(texts) and chance[72] == chance[73] == 0
        assert np.isclose(chance[70] - chance[71], np.log(31), atol=1e-6)


def test_training_hides_every_word_once():
    texts = [[1] * n for n in (5, 0, 1, 8, 3)]
    hidden = np.concatenate([pseudo_likelihood.hidden_places(texts, turn) for turn in range(pseudo_likelihood.ROUNDS)])
    assert sorted(hidden) == list(range(17))


@pytest.fixture(scope="module")
def codec():
    return chat.ChatCodec({bytes([i]): i for i in range(256)} | {b"ka": 256, b" ka": 257})


def test_chats_read_back_exactly(spark, codec):
    from hashlib import sha256
    # Invented turns, some of which imitate the marks between turns.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|x <\\\\| <<|", "ka é \U0001f600\r\n", "", None, "<|im_end|>"]
    turns = [(c, t, ["user", "assistant", None][(c + t) % 3], texts[(c * 7 + t) % 6], "x") for c in range(5) for t in range(6)] + [(None, 0, "assistant", "ka", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, tokens string")
    formatted = chat.format_conversations(df, codec)
    rows = {r.conv_id: r for r in chat.summarize_conversations(formatted, codec).collect()}
    for conv in {t[0] for t in turns}:
        own = [(r or "", t or "") for c, _, r, t, _ in turns if c == conv]
        said = "".join(t for r, t in own if r == "assistant")
        assert rows[conv].n_turns == len(own)
        assert rows[conv].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (rows[conv].loss_chars, rows[conv].loss_sha256) == (len(said), sha256(said.encode()).hexdigest())
    marks = {codec.start, codec.end}
    for r in formatted.collect():
        assert [t for t in r.tokens if t in marks] == [codec.start, codec.end]
    assert chat.summarize_conversations(formatted.limit(0), codec).count() == 0


def test_long_labelled_texts_train_the_toxicity_model(spark):
    # Invented insults in texts that are all longer than the sample takes of one.
    insult = lambda i: ["zukork", "zukorkin", "vradnul", "vradnulo"][i % 4]
    text = lambda i, bad: " ".join(w if j % 40 or not bad else insult(i + j // 40) for j, w in enumerate(prose(i, 5000).split()))
    docs = documents(spark, [(i, text(i, i % 2), None, None, 0) for i in range(40)])
    assert docs.where(F.length("text") <= toxicity.LONGEST_TEXT).count() == 0
    score = toxicity.toxicity_scorer(docs, spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int"))
    unseen = documents(spark, [(i, text(i, i % 2), None, None, 0) for i in range(100, 110)])
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in unseen.select("doc_id", score("text")["score"].alias("score")).collect())


def test_every_language_is_learned(spark):
    """250 made-up languages, each with letters of its own."""
    text = lambda i, n: " ".join(chr(0x4E00 + 7 * i + n % 3) + chr(0x4E00 + 7 * i + 3 + n % 4) for n in range(n, n + 12))
    docs = documents(spark, [(i * 10 + n, text(i, n), f"l{i}", None, 0) for i in range(250) for n in range(5)])
    detect = language.language_detector(docs)
    unseen = documents(spark, [(i, text(i, 7), None, None, 0) for i in range(250)])
    found = unseen.select("doc_id", detect("text")["lang"].alias("lang")).collect()
    assert sum(r.lang == f"l{r.doc_id}" for r in found) >= 240


def _peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_tagging_many_tokens_takes_bounded_memory():
    tagger = crf.ChainTagger(3, lambda token: (int(token) % crf.BUCKETS,))
    texts = ([str(i * 1000 + j) for j in range(1000)] for i in range(600))
    sizes = []
    assert _peak_mb(lambda: sizes.extend(n for _, own in tagger.passes(texts, iter(lambda: (), None)) for n in own)) < 80
    assert sizes == [1000] * 600


def test_scores_do_not_depend_on_how_texts_are_grouped(monkeypatch):
    texts = [[f"{i * j % 17}" for j in range(i % 9)] for i in range(60)]
    tagger = crf.ChainTagger(2, lambda token: (int(token),)).fit(texts, [[int(t) % 2 for t in own] for own in texts])
    score = lambda: np.concatenate([scores for scores, _ in tagger.passes(texts, ((),) * len(texts))])
    whole = score()
    monkeypatch.setattr(crf, "PASS_TOKENS", 20)
    monkeypatch.setattr(crf, "CACHED_TOKENS", 5)
    assert (score() == whole).all() and (score() == whole).all()


def test_learning_languages_takes_little_more_memory_than_the_sample():
    presence = np.random.default_rng(1).random((1500, language.BITS), dtype=np.float32) < 0.02
    labels = [f"l{i % 5}" for i in range(len(presence))]
    assert _peak_mb(lambda: language.LanguageModel.fit(presence, labels)) < 150
