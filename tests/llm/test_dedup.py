import random
import time
from collections import defaultdict

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import functions as F

from verdant.llm import exact_dedup, near_dedup, repeated_passages
from verdant.llm.exact_dedup import drop_copies, group_copies
from verdant.llm.near_dedup import drop_near_duplicates, least_matches, near_duplicate_groups, shingle_set, signature, split_words
from verdant.llm.repeated_passages import LENGTH, merged_order, remove_repeated_passages
from verdant.llm.texts import SHUFFLE_CLEANUP, stored

from tests.llm.conftest import prose, table


def test_exact_groups_name_one_row_each(odd):
    groups = defaultdict(list)
    for row in group_copies(odd).collect():
        groups[bytes(row.digest)].append(row)
    assert sum(map(len, groups.values())) == odd.count()
    for rows in groups.values():
        ids = [r.doc_id for r in rows if r.doc_id is not None]
        assert {r.group_size for r in rows} == {len(rows)}
        assert {r.keep_id for r in rows} == {min(ids, default=None)}
        assert sum(r.kept for r in rows) == 1


def test_runs_merge_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 2)
    rows = [(i, prose(i % 7 if i % 3 else 0, 5), "en", "a") for i in range(200)]
    found = group_copies(table(spark, rows).repartition(11)).collect()
    ids = defaultdict(list)
    for i, text, *_ in rows:
        ids[text].append(i)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {i: (min(ids[t]), len(ids[t]), i == min(ids[t])) for i, t, *_ in rows}


def test_largest_id_stays_when_asked(odd):
    kept = {r.doc_id for r in group_copies(odd, largest=True).where("kept and group_size = 4").collect()}
    assert kept == {2}


def test_dropping_copies_keeps_columns_and_texts(odd, none):
    out = drop_copies(odd)
    assert out.columns == odd.columns
    texts = [r.text or "" for r in out.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in odd.collect()})
    assert drop_copies(none).count() == 0


def near_copies():
    """Made-up texts: chains of edits, of which neighbours are similar and ends are not."""
    rng, rows = random.Random(5), []
    for family in range(12):
        words = prose(100 + family, 150).split()
        for step in range(12):
            rows.append((len(rows), " ".join(words), "en", "a"))
            for _ in range(1 + family % 4):
                words[rng.randrange(len(words))] = prose(rng.random(), 1)
    return rows


def test_near_groups_match_brute_force(spark):
    rows = near_copies()
    sets = {i: set(shingle_set(split_words(t)).tolist()) for i, t, *_ in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table(spark, rows), similarity=85).collect()}
    assert got == label
    assert 12 < len(set(label.values())) < len(rows)


def shingle_tables(spark, texts):
    """Shingle sets of the texts, each a group of its own."""
    sets = [(i, shingle_set(split_words(t)).tobytes()) for i, t in enumerate(texts)]
    return spark.createDataFrame(sets, "node long, shingles binary"), spark.createDataFrame([(i, i) for i, _ in sets], "node long, group long")


def test_rare_shingles_find_every_similar_pair(spark):
    texts = [t for _, t, *_ in near_copies()] + [" ".join(prose(100, 150).split()[i:]) for i in range(1, 30)]
    sets, groups = shingle_tables(spark, texts)
    own = {r.node: set(np.frombuffer(r.shingles, np.uint64).tolist()) for r in sets.collect()}
    similar = {(a, b) for a in own for b in range(a) if 100 * len(own[a] & own[b]) >= 85 * len(own[a] | own[b])}
    found = {(r.a, r.b) for r in near_dedup._rare_shingle_pairs(sets, groups, 85).collect()}
    assert len(similar) > 100 and similar <= found


def test_pages_of_one_template_do_not_all_meet(spark):
    # made-up pages: 200 words of template around 24 to 32 words of their own, so about 75 % alike
    template, met = prose(4, 200), []
    for n in (100, 200, 400):
        sets, groups = shingle_tables(spark, [f"{template} {prose(7000 + i, 24 + i % 9)}" for i in range(n)])
        met.append(near_dedup.shingle_meetings(near_dedup.rare_shingles(sets, groups, 85), 85).count())
    assert met[2] <= 4 * met[0] + 400 and met[2] < 4000


def test_near_duplicates_on_odd_rows(odd, none):
    found = near_duplicate_groups(odd).collect()
    assert len(found) == odd.count()
    by_id = {r.doc_id: r for r in found if r.doc_id not in (None, 6)}
    assert by_id[1].component_id == by_id[2].component_id == 1
    assert by_id[3].n_shingles == by_id[4].n_shingles == by_id[5].n_shingles == 0
    assert (by_id[3].component_id, by_id[4].component_id, by_id[5].component_id) == (3, 4, 5)
    out = drop_near_duplicates(odd)
    assert out.columns == odd.columns and sorted(r.doc_id or 0 for r in out.select("doc_id").collect()) == [0, 1, 3, 4, 5, 6, 6, 7, 8, 9, 10, 11]
    assert near_duplicate_groups(none).count() == 0


def test_signatures_estimate_similarity():
    words = prose(7, 2000).split()
    a, b = shingle_set([w.encode() for w in words]), shingle_set([w.encode() for w in words[200:]])
    real = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs((signature(a) == signature(b)).mean() - real) < 0.12
    assert least_matches(85) == sorted(least_matches(85)) and least_matches(90)[-1] > least_matches(80)[-1]


def test_merged_order_sorts_suffixes():
    data = np.frombuffer((prose(3, 50) * 4).encode(), np.uint8)
    order = merged_order(data, np.arange(len(data) - LENGTH + 1))
    strings = [(data[i:i + LENGTH].tobytes(), i) for i in order]
    assert strings == sorted(strings) and len(set(strings)) == len(data) - LENGTH + 1


def passages_by_hand(rows):
    seen, out = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - LENGTH + 1):
            part = data[p:p + LENGTH]
            if part in seen:
                gone[p:p + LENGTH] = True
            seen.add(part)
        out[i] = np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(9)
    shared = [prose(50 + i, 40) for i in range(6)]
    rows = [(i, " ".join(rng.choice(shared) if rng.random() < 0.4 else prose(rng.random(), rng.randint(3, 60)) for _ in range(4))) for i in range(60)]
    rows += [(60, "ab" * 300), (61, "ab" * 60), (62, "é" * 120), (63, rows[5][1]), (64, "short"), (65, "short"), (66, None), (67, shared[0][:100]), (68, shared[0][:99])]
    found = remove_repeated_passages(table(spark, [(i, t, "en", "a") for i, t in rows])).collect()
    texts = {i: (t or "").encode() for i, t in rows}
    assert {r.doc_id: (texts[r.doc_id] if r.kept is None else bytes(r.kept), r.n_removed, r.n_spans) for r in found} == passages_by_hand(rows)


def test_common_passages_never_meet_in_one_task(spark, monkeypatch):
    merge, passage = repeated_passages._merge_bin, prose(77, 40)

    def merge_few(rows):
        assert len(rows) < 1500
        return merge(rows)

    monkeypatch.setattr(repeated_passages, "_merge_bin", merge_few)
    monkeypatch.setattr(repeated_passages, "BIN", 10_000)
    monkeypatch.setattr(repeated_passages, "COMMON", 50)
    # made-up texts: one passage in ever different surroundings, and a separator line
    rows = [(i, f"{prose(3000 + i, 12)} {passage} {prose(9000 + i, 12)}" + ("-" * 200 if i % 10 == 0 else "")) for i in range(600)]
    found = remove_repeated_passages(table(spark, [(i, t, "en", "a") for i, t in rows])).collect()
    texts = {i: t.encode() for i, t in rows}
    assert {r.doc_id: (texts[r.doc_id] if r.kept is None else bytes(r.kept), r.n_removed, r.n_spans) for r in found} == passages_by_hand(rows)


def test_stretches_are_cut_few_at_a_time(monkeypatch):
    monkeypatch.setattr(repeated_passages, "AT_ONCE", 50)
    texts = [prose(i, 120).encode() for i in range(30)]
    starts = [np.arange(0, len(t) - LENGTH - 9, 10) for t in texts]
    rows = pd.DataFrame({"doc_id": range(30), "tag": 0, "packed": [zstandard.compress(t) for t in texts], "name": starts, "parts": starts, "first": starts, "last": [s + 9 for s in starts]})
    found = list(repeated_passages._cut(iter([rows])))
    assert max(map(len, found)) == 50
    cut = [(r.doc_id, r.first, r.bytes) for part in found for r in part.itertuples()]
    assert cut == [(i, s, t[s:s + 9 + LENGTH]) for i, t in enumerate(texts) for s in starts[i].tolist()]


def test_stored_rows_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(",")
        return {f for f in files.split(",") if "shuffle_" in f}

    cleanup, before = spark.conf.get(SHUFFLE_CLEANUP, "false"), shuffled()
    assert stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n")), "counts").schema.names == ["k", "n"]
    for _ in range(50):  # the files go in the background
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == cleanup


def test_repeated_passages_on_odd_rows(odd, none):
    found = remove_repeated_passages(odd).collect()
    assert len(found) == odd.count()
    assert {r.n_removed for r in found if r.doc_id == 1} == {0}
    assert all(r.n_removed == r.n_bytes for r in found if r.doc_id is None and r.n_bytes > 100)
    assert remove_repeated_passages(none).count() == 0


def test_one_text_in_a_third_of_all_rows(spark):
    rows = [(i, prose(1, 30) if i % 3 == 0 else prose(1000 + i, 30), "en", "a") for i in range(300)]
    docs = table(spark, rows)
    assert drop_copies(docs).count() == 201 and drop_near_duplicates(docs).count() == 201
    assert remove_repeated_passages(docs).agg(F.sum((F.col("n_removed") > 0).cast("int"))).first()[0] == 99
