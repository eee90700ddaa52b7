"""Aligned tokens against a plain byte-by-byte version, on texts made up for the test."""

import os
from collections import Counter

import pytest

from placeframe.llm.token_alignment import ByteTokenizer, PieceTokenizer, align_tokenizers

TEXTS = [None, "", "plain words stand here", "plain words stand here", "  two  spaces\n\tand é ü 漢字 😀 tabs ", "a ▁ bar",
         "<|endoftext|> and <s>", "unbelievably internationalised antidisestablishmentarianism", " ", "x" * 3000, "gap" + " " * 300_000 + "\n end", "plain words", "\x00 nul \x7f"]


def plain_answers(texts, a, b):
    """Every document's numbers and groups, from an owner for each byte."""
    aligned = []
    for text in texts:
        ids = [t.encode([text])[0] if text else [] for t in (a, b)]
        if text and any(b"".join(t.token_bytes[i] for i in own) != b" " + text.encode() for t, own in zip((a, b), ids)):
            ids = [[], []]
        owners = [[k for k, i in enumerate(own) for _ in t.token_bytes[i]] for t, own in zip((a, b), ids)]
        links = sorted(set(zip(*owners)))
        groups, at = [], 0
        for k in range(1, len(owners[0]) + 1):
            if k == len(owners[0]) or all(own[k] != own[k - 1] for own in owners):
                groups.append("|".join(",".join(str(own[x]) for x in sorted(set(o[at:k]))) for own, o in zip(ids, owners)))
                at = k
        aligned.append((ids, [(ids[0][x], ids[1][y]) for x, y in links], groups))
    count = Counter(pair for _, links, _ in aligned for pair in links)
    most = {}
    for (_, y), n in count.items():
        most[y] = max(most.get(y, 0), n)
    return [(len(ids[0]), len(ids[1]), len(groups), len(links), sum(count[p] == most[p[1]] for p in links),
             sum(count[p] for p in links), ";".join(groups)) for ids, links, groups in aligned]


@pytest.mark.parametrize("frequent_pairs", [500_000, 7])
def test_alignment_of_each_document(documents, tokenizer_dir, frequent_pairs):
    paths = [os.path.join(tokenizer_dir, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = (kind(open(path, "rb").read()) for kind, path in zip((ByteTokenizer, PieceTokenizer), paths))
    found = {x[0]: tuple(x[1:]) for x in align_tokenizers(documents(TEXTS), *paths, frequent_pairs).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain_answers(TEXTS, a, b)
    assert found[2] == found[3] and found[4][0] > 0 and found[5][:2] == (0, 0)


def test_alignment_of_an_empty_table(documents, tokenizer_dir):
    paths = [os.path.join(tokenizer_dir, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert align_tokenizers(documents([]), *paths).collect() == []
