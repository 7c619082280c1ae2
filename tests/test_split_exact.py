"""The game-level split equals an exact-arithmetic recomputation over the modelling games."""

import hashlib
import math
from fractions import Fraction

import pytest

from knightwatch.plans import archive_jobs

LABELS = ["white_win", "draw", "black_win"]


def quotas(counts, take):
    n = sum(counts.values())
    exact = {lab: Fraction(take * c, n) if n else Fraction(0) for lab, c in counts.items()}
    base = {lab: math.floor(q) for lab, q in exact.items()}
    order = sorted(counts, key=lambda lab: (-(exact[lab] - base[lab]), LABELS.index(lab)))
    for lab in order[:take - sum(base.values())]:
        base[lab] += 1
    return base


def expected_split(games):
    counts = {lab: sum(1 for g in games.values() if g == lab) for lab in LABELS}
    n = sum(counts.values())
    test_n = math.ceil(Fraction(15, 100) * n)
    val_n = math.ceil(Fraction(15, 85) * (n - test_n))
    tq, vq = quotas(counts, test_n), quotas(counts, val_n)
    out = {}
    for lab in LABELS:
        ids = sorted((g for g, label in games.items() if label == lab),
                     key=lambda g: (hashlib.md5(f"42:{g}".encode()).hexdigest(), g))
        for i, g in enumerate(ids):
            out[g] = "test" if i < tq[lab] else ("validation" if i < tq[lab] + vq[lab] else "train")
    return out


def test_quota_example():
    assert quotas({"white_win": 900, "draw": 900, "black_win": 200}, 300) == {
        "white_win": 135, "draw": 135, "black_win": 30}
    assert math.ceil(Fraction(15, 85) * (2000 - 300)) == 300


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_split_matches_exact_recomputation(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    games = {r.game_id: r.label for r in archive_jobs.modeling_rows(spark, data_dir).select("game_id", "label")
             .distinct().collect()}
    got = {r.game_id: r.split for r in archive_jobs.stratified_game_split(spark, data_dir).collect()}
    assert got == expected_split(games)
    leaks = [tuple(r) for r in archive_jobs.split_leakage(spark, data_dir).collect()]
    assert all(r[-1] == 0 for r in leaks)


def test_split_tables_agree(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = archive_jobs.modeling_rows(spark, data_dir)
    assign = {r.game_id: r.split for r in archive_jobs.stratified_game_split(spark, data_dir).collect()}
    want = sorted((r.game_id, r.ply, assign[r.game_id]) for r in rows.collect() if r.game_id in assign)
    applied = sorted(tuple(r) for r in archive_jobs.apply_split(spark, data_dir).collect())
    assert applied == want
    assert sorted(tuple(r) for r in archive_jobs.recombine_splits(spark, data_dir).collect()) == want
    sizes = {r.split: (r.rows, r.games) for r in archive_jobs.dataset_sizes(spark, data_dir).collect()}
    for split in ("train", "validation", "test"):
        part = [w for w in want if w[2] == split]
        assert sizes[split] == (len(part), len({w[0] for w in part}))
    assert sizes["all"] == (len(want), len({w[0] for w in want}))
    pairs = [tuple(r) for r in archive_jobs.label_dictionary(spark, data_dir).orderBy("target").collect()]
    assert set(pairs) <= {("white_win", 0), ("draw", 1), ("black_win", 2)} and pairs
