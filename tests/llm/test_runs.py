import hashlib
import random
import re
from fractions import Fraction

from verdant.llm import periodic_runs as pr

from tests.llm.conftest import prose, table


def runs_by_comparison(words):
    """All runs, found by comparing every word with the one each period later."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k + period == len(words) or words[k] != words[k + period]:
                if k + period - start >= max(24, 3 * period):
                    found.setdefault((start, k + period), period)
                start = k + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping(rng):
    """Made-up words with loops, loops inside loops and loops that break off."""
    kinds, words = rng.choice([1, 2, 3, 6, 60]), []
    for _ in range(rng.randrange(6)):
        period = [str(rng.randrange(kinds)) for _ in range(rng.randrange(1, 45))]
        if rng.random() < 0.5:
            period = period[:2] * rng.randrange(2, 14) + period[2:5]
        words += (period * 6)[:int(len(period) * rng.uniform(0.5, 5.5))]
    return words


def test_runs_match_comparison_of_all_words():
    rng, seen = random.Random(7), 0
    for _ in range(250):
        texts = [looping(rng) for _ in range(rng.randrange(7))]
        expected = [runs_by_comparison(t) for t in texts]
        assert [[tuple(run) for run in runs.tolist()] for runs in pr.find_runs(texts)] == expected
        seen += sum(map(len, expected))
    assert seen > 500


def digests(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = runs_by_comparison(words)
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
    return (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            *(hashlib.sha256(t.encode()).hexdigest() for t in ("".join("%d,%d,%d\n" % r for r in runs), kept)))


def test_digests_of_texts(spark, odd, none):
    rng = random.Random(8)
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(looping(rng)), "en", "a") for i in range(150)]
    rows += [(900, "no\x1cbreak\x85here " * 30, "en", "a"), (901, " a" * 24, "en", "a"), (902, "a " * 23, "en", "a"), (903, "漢 字 " * 12, "en", "a")]
    found = {r.doc_id: tuple(r)[1:] for r in pr.run_digests(table(spark, rows)).collect()}
    assert found == {i: digests(text) for i, text, *_ in rows}
    short = odd.where("doc_id is null or doc_id != 7")
    assert sorted(str(tuple(r)) for r in pr.run_digests(short).collect()) == sorted(str((r.doc_id, *digests(r.text))) for r in short.collect())
    assert pr.periodic_runs(odd).count() == odd.count()
    assert pr.periodic_runs(none).count() == 0


def test_texts_searched_apart_or_together(monkeypatch):
    texts = [looping(random.Random(i)) for i in range(30)] + [prose(1, 3000).split()]
    together = [runs.tolist() for runs in pr.find_runs(texts)]
    assert together == [pr.find_runs([t])[0].tolist() for t in texts]
