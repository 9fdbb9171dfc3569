"""Token alignment against a plain version, on texts made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from salesmatch.llm.tokenizer_alignment import BYTE_BPE, PIECE_BPE, align_tokenizers, byte_characters

TEXTS = [
    "The quick brown fox, unbelievably quick, jumps over 12,345 dogs.",
    "The quick brown fox, unbelievably quick, jumps over 12,345 dogs.",
    "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich…",
    None,
    "",
    " ",
    "two  spaces\t\ttabs\r\n\n   and lines \n",
    "literal <|endoftext|> and <s></s> <0x0A> marks",
    "the mark ▁ is not a space",
    "日本語 and \U0001f600\U0001f469‍\U0001f4bb emoji \x00\x07 controls",
    "it's they'll 'quoted' we've hard spaces",
    "x" * 3000 + " " + "ab1!" * 500,
]


def plain_alignment(texts, files):
    """Token pairs by comparing every two byte ranges of a text."""
    a_model = Tokenizer.from_file(os.path.join(files, BYTE_BPE))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(files, PIECE_BPE))
    of = byte_characters()
    links, rows = [], []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text or "")
        sides = [
            [(i, bytes(of[c] for c in a_model.id_to_token(i))) for i in a],
            [(i, bytes([i - 3]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()) for i in b],
        ]
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
            sides = [[], []]
        spans = []
        for side in sides:
            at = 0
            spans.append([])
            for i, token in side:
                spans[-1].append((i, at, at + len(token)))
                at += len(token)
        shared = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, before = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for i, _, e in side if before < e <= end) for side in spans))
            before = end
        links.append([(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e])
        rows.append([len(spans[0]), len(spans[1]), len(groups), len(links[-1]), sha256(";".join(groups).encode()).hexdigest() if groups else ""])
    total = Counter(x for own in links for x in own)
    highest = {}
    for (_, j), n in total.items():
        highest[j] = max(n, highest.get(j, 0))
    return [(*r[:4], sum(total[x] == highest[x[1]] for x in own), sum(total[x] for x in own), r[4]) for r, own in zip(rows, links)]


@pytest.mark.parametrize("parts", [1, 4])
def test_alignment_equals_all_pairs_of_byte_ranges(spark, parts):
    files = os.environ["TOKENIZER_DIR"]
    # The long word would take the plain version too long.
    texts = TEXTS[:-1] + ["ab1!" * 50]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(parts)
    found = align_tokenizers(docs, os.path.join(files, BYTE_BPE), os.path.join(files, PIECE_BPE))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == dict(enumerate(plain_alignment(texts, files)))


def test_long_words_null_ids_and_empty_tables(spark):
    files = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(files, BYTE_BPE), os.path.join(files, PIECE_BPE)
    docs = spark.createDataFrame([(None, t, 1, "x") for t in TEXTS], "doc_id long, text string, block int, links string")
    found = align_tokenizers(docs, *paths).collect()
    assert len(found) == len(TEXTS) and all(r.n_links == r.n_a + r.n_b - r.n_groups for r in found)
    assert align_tokenizers(docs.limit(0), *paths).count() == 0
