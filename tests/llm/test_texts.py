"""Text operators against brute force and the tokenizer itself, odd rows included."""

import math
import os
import random
import re

import pytest

from cohortlab.llm import byte_pairs, language, likelihood, pii, word_pieces
from cohortlab.llm.jobs import vocabulary_path

ODD = [None, "", "   ", "a", "é" * 300, "x" * 5000, "12 34 " * 900, "🙂\u0085\t\n  end ", "A b A b A b"]


def texts(spark, rows, kind="text string"):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], f"doc_id long, {kind}")


def test_tokens_equal_the_tokenizers_own(spark, monkeypatch):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(vocabulary_path())
    draw = random.Random(1)
    rows = ODD + ["".join(draw.choice("ab the'sé12 \n,<|endoftext|>") for _ in range(80)) for _ in range(60)]
    rows += ["the <|endoftext|> end<|endoftext|>"] * 2
    docs = texts(spark, rows).selectExpr("*", "'old' AS ids", "'old' AS decoded")  # clashing columns
    decoded = byte_pairs.decode(byte_pairs.encode(docs, vocabulary_path(), lexicon_share=0.01), vocabulary_path())
    for row in decoded.collect():
        text = rows[row.doc_id] or ""
        assert row.ids == own.encode(text, add_special_tokens=False).ids
        assert row.decoded == text
    monkeypatch.setattr(byte_pairs, "CACHED_WORDS", 3)
    together = byte_pairs.encode_and_decode(docs, vocabulary_path(), lexicon_share=0.01)
    assert together.columns == decoded.columns
    assert sorted(together.collect(), key=str) == sorted(decoded.collect(), key=str)
    assert byte_pairs.encode(docs.limit(0), vocabulary_path()).count() == 0
    assert byte_pairs.encode_and_decode(docs.limit(0), vocabulary_path()).count() == 0


def test_a_very_long_word(spark):
    text = "".join(random.Random(9).choices("abcdefgh", k=3_000_000))
    row = byte_pairs.encode_and_decode(texts(spark, [text]), vocabulary_path()).first()
    assert row.decoded == text and len(row.ids) < len(text)


def test_lexicon_finds_exactly_its_words():
    entries = {w.encode(): bytes([i, 0, 0, 0] * 2) for i, w in enumerate(["the", "then", "then a", "pen", "é", "pens"])}
    lexicon = byte_pairs.Lexicon(byte_pairs.compile_lexicon(entries))
    assert lexicon.find(list(entries)) == list(entries.values())
    assert lexicon.find([b"th", b"thens", b"", b"q"]) == [None] * 4


def test_piece_counts_equal_greedy_matching(spark):
    with open(vocabulary_path(), encoding="utf-8") as file:
        pieces = set(byte_pairs.Vocabulary(file.read()).ids)

    def greedy(word):
        n = 0
        while word:
            size = next(s for s in range(min(len(word), 140), 0, -1) if word[:s] in pieces)
            word, n = word[size:], n + 1
        return n

    rows = ODD + ["unbelievably interesting thntionwh,, words"]
    for row in word_pieces.piece_counts(texts(spark, rows), vocabulary_path()).collect():
        words = (rows[row.doc_id] or "").encode().split()
        assert (row.n_words, row.n_pieces) == (len(words), sum(greedy(b" " + w) for w in words))


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_equals_plain_matching(spark):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) < 256),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    draw = random.Random(2)  # all numbers and addresses here are made up for the test
    rows = ODD + ["".join(draw.choice("ab@@..--++0011239  ()é🙂%_") for _ in range(150)) for _ in range(300)]
    rows += ["a.b@c.de 4111 1111 1111 1111 +1 (555) 010-9999 10.0.0.255 a@b.c@d.e 1.2.3.4.5.6.7.8"]
    for row in pii.find_spans(texts(spark, rows)).collect():
        expected = [(k, m.start(), m.end()) for k, (p, ok) in kinds.items()
                    for m in re.finditer(p, rows[row.doc_id] or "") if ok(m.group())]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in kinds] == expected


def test_checksums_and_context_decide_and_masks_hide(spark):
    rows = ["pay GB82 WEST 1234 5698 7654 32 now, not GB83 WEST 1234 5698 7654 32",  # made-up accounts
            "ssn 123-45-6789", "part 123-45-6789", None]
    found = {r.doc_id: [s.kind for s in r.spans] for r in pii.find_spans(texts(spark, rows)).collect()}
    assert found == {0: ["iban"], 1: ["ssn"], 2: [], 3: []}
    masked = {r.doc_id: r.text for r in pii.mask(texts(spark, rows)).collect()}
    assert masked[0].startswith("pay [IBAN] now, not GB83") and masked[1] == "ssn [SSN]"
    assert masked[2] == rows[2] and masked[3] is None


def test_account_numbers_end_at_their_country_s_length(spark):
    rows = ["IBAN GB82WEST12345698765432 BIC ABCDEF12", "NO93 8601 1117 947 12",  # made-up accounts
            "GB82WEST123456987654321", "ZZ82WEST12345698765432"]
    found = {r.doc_id: [s.value for s in r.spans if s.kind == "iban"] for r in pii.find_spans(texts(spark, rows)).collect()}
    assert found == {0: ["GB82WEST12345698765432"], 1: ["NO93 8601 1117 947"], 2: [], 3: []}


def test_personal_data_beside_clashing_columns(spark):
    docs = texts(spark, ["a@b.de", None]).selectExpr("'own' AS _text", "*", "1 AS _email", "2 AS _own", "3 AS _rest",
                                                     "4 AS _joined")
    assert [tuple(r) for r in pii.mask(docs).orderBy("doc_id").collect()] == [
        ("own", 0, "[EMAIL]", 1, 2, 3, 4), ("own", 1, None, 1, 2, 3, 4)]
    assert pii.find_spans(docs).columns == [*docs.columns, "spans"]
    assert pii.mask(docs.limit(0)).count() == 0


def test_masks_cover_every_reported_span(spark):
    draw = random.Random(8)  # all numbers and addresses here are made up for the test
    rows = ["call +33.1.42.68.53.00 now", "é🙂 1.2.3.4@x.de, 10.0.0.1", None, "", "a@b.c " * 500]
    rows += ["".join(draw.choice("ab@@..--++0011239  ()é🙂%_") for _ in range(400)) for _ in range(200)]
    docs = texts(spark, rows).selectExpr("*", "'own' AS spans")
    masked = {r.doc_id: r for r in pii.mask(docs).collect()}
    assert masked[0].text == "call [PHONE] now" and masked[1].text == "é🙂 [EMAIL], [IP]"
    for row in pii.find_spans(docs).collect():
        text, out, end, at = rows[row.doc_id], [], 0, 0
        for s in sorted(row.spans, key=lambda s: (s.start, -s.end)):
            if s.start >= end:
                out += [text[at:s.start], f"[{s.kind.upper()}]"]
            at = end = max(end, s.end)
        expected = text if text is None else "".join(out) + text[at:]
        assert (masked[row.doc_id].text, masked[row.doc_id].spans) == (expected, "own")


def test_languages_of_unseen_texts(spark):
    words = {"en": "the thing with other words that", "de": "der schein und keit ungen auf", "fr": "éau les une que est dans"}
    draw = random.Random(3)
    say = lambda lang: " ".join(draw.choices(words[lang].split(), k=12))
    rows = [(i, say(lang), lang) for i, lang in enumerate([*words] * 20)] + [(99, None, "en"), (98, "x y", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = {i: lang for i, lang in enumerate([*words] * 5)}
    docs = texts(spark, [say(lang) for lang in tests.values()] + [None, "", "12 !?"])
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, lang in tests.items())
    assert [found[i].lang_pred for i in (15, 16, 17)] == ["und"] * 3
    nothing = language.fit_languages(docs.selectExpr("*", "CAST(NULL AS string) AS lang"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_codewords_differ():
    for n in (1, 2, 4, 5, 9, 40):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes.tolist()}) == n


def lattice_path():
    return os.path.join(os.path.dirname(vocabulary_path()), "word_bpe_49k.json")


def test_lattice_sums_all_segmentations():
    with open(lattice_path(), encoding="utf-8") as file:
        lattice = likelihood.Lattice(file.read())
    scores = lattice.first_scores()

    def total(word, at=0):
        if at == len(word):
            return 1.0
        state, found = 0, 0.0
        for end in range(at, len(word)):
            edge = state * 256 + word[end]
            place = lattice.edges.searchsorted(edge)
            if place == len(lattice.edges) or lattice.edges[place] != edge:
                break
            state = lattice.targets[place]
            piece = (lattice.final if end + 1 == len(word) else lattice.inner)[state]
            if piece >= 0:
                found += math.exp(scores[piece]) * total(word, end + 1)
        return found

    words = [b"the", b"thinging", "éa".encode(), b"1a"]
    assert lattice.score(words, scores)[0] == pytest.approx([math.log(total(w)) for w in words])


@pytest.mark.parametrize("share", [1 / 500_000, 1 / 4])
def test_text_likelihoods(spark, monkeypatch, share):
    monkeypatch.setattr(likelihood, "FREQUENT_SHARE", share)
    docs = texts(spark, ["a b A", "b c", None, "d " * 3, "zz"])
    found = {r.doc_id: r for r in likelihood.text_likelihoods(
        docs, docs["doc_id"] < 3, lattice_path()).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens) for i, r in found.items()} == {
        0: (4, 4, 8), 1: (3, 3, 8), 2: (1, 1, 8), 3: (4, 1, 8), 4: (2, 1, 8)}
    log = lambda count: math.log10((count + 0.5) / (8 + 0.5 * 5))
    assert found[1].base_score == pytest.approx(log(2) + log(1) + log(3))
    assert found[3].base_score == pytest.approx(3 * log(0) + log(3))
    assert all(r.score < 0 for r in found.values())
