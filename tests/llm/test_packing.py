"""Packed sequences against the tokenizer itself and a lower bound."""

import random
from collections import defaultdict

import numpy as np

from cohortlab.llm import packing
from cohortlab.llm.jobs import vocabulary_path

VOCABULARY = vocabulary_path(name="word_bpe_49k.json")


def check(pieces, capacity):
    """All pieces of a sequence follow each other without a gap."""
    places = defaultdict(list)
    for row in pieces:
        places[row.sequence_id].append((row.offset, row.length))
    for found in places.values():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [at for at, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= capacity
    return len(places)


def test_tokens_equal_the_tokenizers_own(spark):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(VOCABULARY)
    draw = random.Random(1)
    texts = [None, "", "  ", "ΑΣ ΑΣ' İstanbul", "a\tb\x1cc\x85d e", "don't I'LL 1234 ½²x", "é ́x", "🙂" * 90,
             "x" * 30_000, "the <|endoftext|> end<|startoftext|>"]
    texts += ["".join(draw.choice("ab'sTé́Σσ12 \n\t,!<|endoftext|>🙂 ß") for _ in range(90)) for _ in range(300)]
    docs = spark.createDataFrame([(None if i == 5 else i // 2, t, "old") for i, t in enumerate(texts)],
                                 "doc_id long, text string, length string").withColumnRenamed("doc_id", "_task")
    docs = docs.selectExpr("*", "monotonically_increasing_id() AS row", "'old' AS offset")
    order = {r.row: r.text for r in docs.select("row", "text").collect()}
    packed = packing.pack(packing.token_pieces(docs, VOCABULARY, end_id=1, capacity=50), capacity=50).collect()
    check(packed, 50)
    found = defaultdict(list)
    for row in sorted(packed, key=lambda r: (r.row, r.piece)):
        assert row.start == 50 * row.piece == len(found[row.row])
        found[row.row] += np.frombuffer(row.tokens, "<u4").tolist()
    assert found == {i: own.encode(t or "", add_special_tokens=False).ids + [1] for i, t in order.items()}


def test_sequences_join_their_pieces(spark):
    docs = spark.createDataFrame([(i, "a b c " * i) for i in range(40)], "doc_id long, text string")
    packed = packing.pack(packing.token_pieces(docs, VOCABULARY, end_id=1, capacity=32), capacity=32)
    rows = packing.sequences(packed).collect()
    assert all(len(r.tokens) <= 4 * 32 for r in rows)
    total = packed.selectExpr("sum(length)").first()[0]
    assert sum(len(r.tokens) for r in rows) == 4 * total and len(rows) <= -(-total // 32) + 1
    empty = packing.pack(packing.token_pieces(docs.limit(0), VOCABULARY, end_id=1))
    assert empty.count() == 0


def best_two_fit(lengths, capacity):
    """The rule one sequence at a time, over single pieces."""
    left, n = sorted(lengths, reverse=True), 0
    while left:
        held, gap = [], capacity
        for piece in list(left):
            if piece <= gap:
                held.append(piece)
                left.remove(piece)
                gap -= piece
        if gap:
            pairs = [(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1:]
                     if held[-1] < a + b <= held[-1] + gap]
            if pairs:
                _, a, b = max(pairs)
                left.remove(a)
                left.remove(b)
                left = sorted([*left, held.pop()], reverse=True)
        n += 1
    return n


def test_plan_follows_the_rule():
    draw = random.Random(4)
    for capacity in (7, 20, 100):
        for _ in range(30):
            lengths = [draw.randint(1, capacity) for _ in range(draw.randint(1, 60))]
            plan = packing.plan_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
            used = sum(times for times in {row[3]: row[2] for row in plan.tolist()}.values())
            assert used == best_two_fit(lengths, capacity)
