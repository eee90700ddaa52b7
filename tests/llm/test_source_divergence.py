"""Divergence between sources against plain Python, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from placeframe.llm import source_divergence as module
from placeframe.llm.source_divergence import source_divergence


def plain_divergence(rows, min_docs, top):
    docs, uses, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang or ""].update(set(terms))
        uses[lang or "", source or ""].update(terms)
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        share = {s: shares(uses[lang, s]) for s in sources}
        usual = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s, p in share.items():
            parts = {"pair": {o: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for o, q in share.items() if o != s},
                     "term": {t: (p[t] - usual[t]) ** 2 // usual[t] for t in kept if uses[lang, s][t] and p[t] > usual[t]}}
            for part, values in parts.items():
                order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, v, k + 1) for k, (item, v) in enumerate(order) if part == "pair" or k < top}
    return out


@pytest.mark.parametrize("block_terms", [4096, 5])
def test_divergence_of_every_source(spark, monkeypatch, block_terms):
    monkeypatch.setattr(module, "BLOCK_TERMS", block_terms)
    r = random.Random(11)
    words = "river Stone light über Ärger 漢字 it's x1y mañana green window TABLE quiet letter".split()
    rows = [(" ".join(r.choices(words, range(1, len(words) + 1), k=r.randrange(1, 60))), r.choice(["en", "de", None]), r.choice(["a", "b", "c", "é", None]))
            for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "en", ""), ("12 3", "fr", "a"), ("once", "fr", "b"), (None, "it", "alone"), ("word " * 50_000, "en", "a")] + rows[:5]
    docs = spark.createDataFrame([(*x, "own", i) for i, x in enumerate(rows)], "text string, lang string, source string, term string, count int")
    assert {tuple(x) for x in source_divergence(docs, 3, 4).collect()} == plain_divergence(rows, 3, 4)
    assert source_divergence(docs.limit(0)).collect() == []


def test_shares_stay_exact_for_very_large_counts(spark):
    count, total = 7 * 10**12 + 3, 9 * 10**14 + 11
    df = spark.createDataFrame([(count, total)], "c bigint, t bigint")
    assert df.select(module._share(df.c, df.t)).first()[0] == 1 + 10**9 * count // total
