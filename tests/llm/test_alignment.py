"""Token alignments against plain loops over the tokenizers' own ids."""

import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortlab.llm import alignment
from cohortlab.llm.jobs import vocabulary_path

MODEL = vocabulary_path(name="piece_bpe_32k.model")
TEXTS = [None, "", " ", "a▁b", "<0x41> <s> </s> <|endoftext|>", "🙂 é ́ नमस्ते\n\n  x", "a\x00b", "x" * 4000,
         "the thing is the thing", "the thing is the thing"]


def plain(texts):
    """Per text the groups, as id lists of both sides, and all links."""
    a = Tokenizer.from_file(vocabulary_path())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    letters = alignment.byte_symbols()
    name_a = lambda i: bytes(letters[c] for c in a.id_to_token(i))
    name_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) \
        else b.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        ids = ([(i, len(name_a(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
               [(i, len(name_b(i))) for i in b.encode(text)]) if text and "▁" not in text else ([], [])
        spans = []
        for side in ids:
            at = 0
            spans.append([(i, at, at := at + size) for i, size in side])
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = [[[i for i, s, e in side if start <= s and e <= end] for side in spans]
                  for start, end in zip([0, *ends], ends)]
        yield groups, [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]


@pytest.mark.parametrize("share", [0.0, 0.01, 1.0])
def test_alignments_equal_plain_loops(spark, share):
    draw = random.Random(5)
    texts = TEXTS + ["".join(draw.choice("abthe sing12 \n,é🙂") for _ in range(80)) for _ in range(60)]
    docs = spark.createDataFrame([(i // 2, t, "old", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, pairs string, row long")
    aligned = alignment.align_tokens(docs.selectExpr("*", "'old' AS n", "'old' AS _row"), vocabulary_path(), MODEL)
    found = {r.row: r for r in alignment.with_support(aligned, share).collect()}
    expected = [*plain(texts)]
    counts = Counter(pair for _, links in expected for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    assert len(found) == len(texts)
    for i, (groups, links) in enumerate(expected):
        row = found[i]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.n_best == sum(counts[pair] == best[pair[0]] for pair in links)
        assert row.count_sum == sum(counts[pair] for pair in links)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_support(alignment.align_tokens(docs, vocabulary_path(), MODEL)).count() == 0
