"""Divergence of sources against exact arithmetic in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cyclestat.llm import divergence
from cyclestat.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of uneven sources, with missing values, a source without terms and a language without common ones."""
    draw = random.Random(11)
    words = [f"w{''.join(draw.choice('abcdé') for _ in range(3))}" for _ in range(60)] + ["ÉTÉ", "Été", "don't", "x1y"]
    out = [("en", "empty", None), ("en", "empty", "12 34"), ("rare", "a", "once"), ("rare", "b", None), (None, None, "w w")]
    for _ in range(220):
        source = draw.choice(["big", "big", "big", "mid", None])
        n = draw.randint(0, 30)
        out.append((draw.choice(["en", "en", "de", None]), source, " ".join(draw.choice(words[: 64 if source else 20]) for _ in range(n))))
    out.append(("de", "long", "Wort " * 100_000 + "x" * 100_000))
    return out + out[10:30]


def plain(rows, least, top):
    counts, frequency = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c.isascii() else c for c in term) for term in terms]
        counts[lang or "", source or ""].update(terms)
        frequency[lang or ""].update(set(terms))
    expected = set()
    for lang, having in frequency.items():
        kept = [t for t, n in having.items() if n >= least]
        sources = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(sources.values(), Counter())

        def share(counter, term, kept=kept):
            return 1 + 10 ** 9 * (counter[term] + 2) // (sum(counter[t] for t in kept) + 2 * len(kept))

        shares = {s: {t: share(c, t) for t in kept} for s, c in sources.items()}
        average = {t: share(whole, t) for t in kept}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(o, sum(gap(shares[s][t], shares[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, gap(shares[s][t], average[t])) for t in kept if sources[s][t] and shares[s][t] > average[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                expected |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(found[:most], 1)}
    return expected


@pytest.mark.parametrize("max_held", [5, 10 ** 6])
def test_sources_and_terms_match_exact_arithmetic(spark, rows, max_held):
    ensure_checkpoint_dir(spark)
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, source string, text string, place int, term string")
    found = divergence.source_divergences(docs.repartition(5), max_held=max_held, top=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, 10, 4)


def test_an_empty_table_has_no_sources(spark):
    ensure_checkpoint_dir(spark)
    assert divergence.source_divergences(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_are_exact_for_very_large_counts():
    counts = np.array([0, 7, 10 ** 12, 3 * 10 ** 14])
    total, terms = 5 * 10 ** 14, 10 ** 7
    assert divergence.share(counts, total, terms).tolist() == [
        1 + 10 ** 9 * (int(c) + 2) // (total + 2 * terms) for c in counts]
