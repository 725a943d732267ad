"""Encoding, licences, personal data, quality and languages. All texts, numbers and addresses are made up for the tests."""

import itertools
import math
import os
import random
from collections import Counter
from functools import lru_cache

import pytest

from dinerlake.llm import language_id, piece_encoding, quality
from dinerlake.llm.licenses import TEMPLATES, LicenseIndex, license_report
from dinerlake.llm.personal_data import find_personal_data, mask, personal_data_report


@pytest.fixture(scope="module")
def encoder():
    return piece_encoding.Encoder(piece_encoding.load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def test_texts_come_back_exactly(encoder):
    texts = ["", " ", "  two  blanks ", "line\n\tand tab\r\n", "漢字 é ﬁ 😀", "a ▁ b", "x" * 500, "many words " * 2000]
    assert [encoder.decode(ids) for ids, _, _ in encoder.encode(texts)] == texts


def test_search_finds_the_best_of_all_segmentations(encoder):
    known = encoder.vocabulary.known
    for word in (" the", " others", "string", " ab"):
        every = []
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            places = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
            parts = [word[a:b] for a, b in itertools.pairwise(places)]
            if all(p in known for p in parts):
                every.append(sum(known[p][1] for p in parts))
        every.sort(reverse=True)
        assert [s.score for s in encoder.segment(word, 4)] == pytest.approx(every[:4])
        _, score, second = encoder.encode([word[1:]])[0] if word[0] == " " else (None, every[0], every[1])
        assert (score, second) == pytest.approx((every[0], every[1]))


def test_n_best_of_long_and_repetitive_words(encoder):
    assert len(encoder.segment("x" * 100_000, 2)) == 2
    # Every way to cut a word is looked at, so that ties count as often as they come.
    for word in ("xxxxxxxx", "ababab", " aaaa"):
        every = []
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            places = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
            parts = [encoder.vocabulary.known.get(word[a:b]) for a, b in itertools.pairwise(places)]
            if all(parts):
                every.append(sum(score for _, score in parts))
        assert [s.score for s in encoder.segment(word, 9)] == pytest.approx(sorted(every, reverse=True)[:9])


def test_every_distinct_word_is_searched_once(encoder, monkeypatch):
    fresh, asked = piece_encoding.Encoder(encoder.vocabulary), []
    monkeypatch.setattr(fresh, "segment", lambda word, n: asked.append(word) or encoder.segment(word, n))
    got = fresh.encode(["some words, some more", "", "more words"]) + fresh.encode(["more"])
    assert sorted(asked) == [" more", " some", " words", " words,"]
    for text, (ids, score, second) in zip(("some words, some more", "", "more words", "more"), got):
        best, *others = encoder.n_best(text, 2)
        assert (tuple(ids), score) == (best.ids, pytest.approx(best.score))
        assert second == (pytest.approx(others[0].score) if others else None)


def test_words_that_begin_alike_share_their_lattice(encoder):
    words = [" strong", " stronger", " strongest", " string", " st漢", " st漢字", "st", "", " strong"]
    looked_up = []

    class Counted(dict):
        def get(self, key, default=None):
            looked_up.append(key)
            return super().get(key, default)

    shared = piece_encoding.Encoder(encoder.vocabulary)
    shared._pieces = Counted(shared._pieces)
    for word in words:
        assert shared.segment(word, 5) == piece_encoding.Encoder(encoder.vocabulary).segment(word, 5)
    looked_up.clear()
    shared.segment(" stronger", 2)
    assert looked_up and all(" stronger".endswith(key) or " stronge".endswith(key) for key in looked_up)


def test_encoding_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "good day", 5)], "doc_id long, text string, score int")
    got = piece_encoding.encode_documents(rows, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert [(r.doc_id, r.n_pieces > 0, r.exact) for r in got] == [(1, False, True), (2, False, True), (3, True, True)]


def test_licenses_are_told_from_their_variants():
    index = LicenseIndex()
    for name, text in TEMPLATES:
        inside = f"Made up, {text.upper()} and so on."
        assert [(n.license, n.coverage) for n in index.scan(inside)] == [(name, 1.0)]
    # Each differs from a known notice by a word or two.
    assert [[n.license for n in index.scan(text)] for text in (
        "Released under MIT License", "licensed under the GNU General Public License, version 4", "Licensed under CC BY-SA 2.5",
        "licensed under a Creative Commons Attribution-NonCommercial 2.0 Generic License", "Licensed under the Apache License, Version 3.0",
        "is licensed under the terms of the GNU Affero General Public License, version 3")] == [["MIT"], [], [], [], [], ["AGPL-3.0"]]


def test_license_notices(spark):
    index = LicenseIndex()
    text = "Some words. Released under the\nMIT license! And: licensed under the Apache License version 2.0 too."
    found = index.scan(text)
    assert [n.license for n in found] == ["MIT", "Apache-2.0"]
    assert text[found[0].start:found[0].end] == "Released under the\nMIT license!"
    # One word missing from a long notice lowers its coverage, a few words alone are no notice.
    assert index.scan("Permission is hereby granted free of charge to any person obtaining a copy of this "
                      "and associated documentation files")[0].coverage == 0.95
    assert index.scan("licensed under the sun") == [] and index.scan(None) == [] and index.scan("") == []
    got = license_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    assert [r.licenses for r in got] == [["Apache-2.0", "MIT"], []]


def test_personal_data_needs_valid_checksums(spark):
    text = "é mail a.b@c.org, 10.0.0.255 or 10.0.0.256, card 4539 5787 6362 1486 not 4539 5787 6362 1487, call +49 30 1234567."
    found = [(s.kind, text[s.start:s.end]) for s in find_personal_data(text)]
    assert found == [("email", "a.b@c.org"), ("ip", "10.0.0.255"), ("card", "4539 5787 6362 1486"), ("phone", "+49 30 1234567")]
    assert [s.kind for s in find_personal_data("IBAN DE89 3704 0044 0532 0130 00")] == ["iban"]
    assert find_personal_data("IBAN DE88 3704 0044 0532 0130 00") == []
    assert [s.kind for s in find_personal_data("my ssn is 123-45-6789")] == ["identity"] and not find_personal_data("part 123-45-6789")
    assert mask("write a@b.de now") == "write <email> now" and mask(None) is None
    assert find_personal_data("a" * 200_000 + "@" + "1" * 200_000) == []  # linear in texts without blanks
    got = personal_data_report(spark.createDataFrame([(1, None), (2, text)], "doc_id long, text string")).collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got] == [(0, 0, 0, 0), (1, 1, 1, 1)]


def test_account_numbers_before_words_in_capitals():
    for number, after in (("ES91 2100 0418 4502 0005 1332", "BIC CAIXESBB"), ("AT61 1904 3002 3457 3201", "BANK"),
                          ("DE89 3704 0044 0532 0130 00", "SWIFT"), ("AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332")):
        found = find_personal_data(f"IBAN {number} {after}")
        assert (found[0].kind, found[0].start, found[0].end) == ("iban", 5, 5 + len(number))
    assert mask("IBAN ES91 2100 0418 4502 0005 1332 BIC CAIXESBB") == "IBAN <iban> BIC CAIXESBB"


def _sentence(rng, syllables):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(60))


def test_odd_texts_are_rejected_and_ordinary_ones_kept(spark):
    rng = random.Random(1)
    rows = [(n, _sentence(rng, ["an", "the", "re", "ing", "ou"]), "en") for n in range(60)]
    rows += [(100, "#$ %& " * 80, "en"), (101, "QZX!! JKV!! " * 40, None), (102, None, "en"), (103, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in quality.quality_report(docs, docs.where("doc_id < 40").select("doc_id")).collect()}
    assert got == {n: n < 100 for n, _, _ in rows}


def test_capitals_are_told_apart(spark):
    rng = random.Random(3)
    rows = [(n, _sentence(rng, ["AN", "THE", "RE", "ING", "OU"]), "en") for n in range(60)]
    rows += [(100, _sentence(rng, ["QX", "ZVK", "JW", "KPG", "XB"]), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in quality.quality_report(docs, docs.where("doc_id < 40").select("doc_id")).collect()}
    assert got == {n: n < 100 for n, _, _ in rows}


class PlainModel:
    """Interpolated modified Kneser-Ney over strings of up to five characters, straight from its definition."""

    def __init__(self, texts):
        self.n = {5: Counter(("\x02" * 4 + text)[i:i + 5] for text in texts for i in range(len(text)))}
        for k in (4, 3, 2, 1):
            self.n[k] = Counter(gram[1:] for gram in self.n[k + 1])
        self.cuts = {}
        for k, grams in self.n.items():
            n = [max(1, sum(times == i for times in grams.values())) for i in (1, 2, 3, 4)]
            share = n[0] / (n[0] + 2 * n[1])
            self.cuts[k] = [0, *(min(i + 0.9, max(0.1, i + 1 - (i + 2) * share * n[i + 1] / n[i])) for i in range(3))]

    @lru_cache(maxsize=None)
    def probability(self, gram):
        if not gram:
            return 1 / 1024
        cut, after = self.cuts[len(gram)], [times for known, times in self.n[len(gram)].items() if known[:-1] == gram[:-1]]
        if not after:
            return self.probability(gram[1:])
        times = self.n[len(gram)][gram]
        return (times - cut[min(times, 3)] + sum(cut[min(t, 3)] for t in after) * self.probability(gram[1:])) / sum(after)


def test_surprises_equal_a_plain_model(spark):
    rng = random.Random(2)
    texts = [_sentence(rng, ["an", "the", "re", "ing", "ou"]) for _ in range(8)]
    plain = PlainModel(texts)
    asked = [*texts[:2], "other än words", "Q", "", None, "the\nthe"]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(asked)], "doc_id long, text string, lang string")
    got = quality.text_surprises(docs, *quality.train(spark.createDataFrame([(text,) for text in [*texts, None, ""]], "text string")))
    for r in got.collect():
        text = asked[r.doc_id] or ""
        want = -sum(math.log(plain.probability(("\x02" * 4 + text)[i:i + 5])) for i in range(len(text)))
        assert (r.surprise, r.chars) == (pytest.approx(want, rel=1e-4), len(text))


def test_quality_without_rows_or_trusted_texts(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, None, None)], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long")
    assert {r.doc_id: r.kept for r in quality.quality_report(docs, none).collect()} == {1: True, 2: False}
    assert quality.quality_report(docs.limit(0), none).collect() == []


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    sounds = {"en": ["the", "ing", "wh"], "de": ["sch", "ung", "ver"], "fr": ["eau", "que", "oi"], "es": ["cion", "los", "ado"]}
    rows = [(n, _sentence(rng, sounds[lang]), lang, n % 4 == 2) for n, lang in enumerate(sorted(sounds) * 30)]
    rows = [(i, t, lang, i % 7 == 2) for i, t, lang, _ in rows] + [(900, None, "en", True), (901, "12 + 3", None, True)]
    got = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in got.collect()}
    assert all(found[i][0] == lang for i, _, lang, _ in rows[:-2])
    assert found[900] == found[901] == ("und", 0.0)
