"""Ply extraction equals a character-by-character walk of every game's movetext."""

import os
import re

import pyarrow.parquet as pq
import pytest

from knightwatch.plans import archive_jobs

RESULTS = {"1-0", "0-1", "1/2-1/2", "*"}
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def walk(movetext):
    """Main-line moves with the comments that follow each, skipping variations."""
    plies, depth, i, n = [], 0, 0, len(movetext)
    while i < n:
        c = movetext[i]
        if c == "{":
            j = movetext.find("}", i + 1)
            j = n if j < 0 else j
            if depth == 0 and plies:
                plies[-1][1].append(movetext[i + 1:j])
            i = j + 1
        elif c == "(":
            depth, i = depth + 1, i + 1
        elif c == ")":
            depth, i = max(0, depth - 1), i + 1
        elif c.isspace():
            i += 1
        else:
            j = i
            while j < n and not movetext[j].isspace() and movetext[j] not in "{}()":
                j += 1
            token, i = movetext[i:j], j
            if depth:
                continue
            token = re.sub(r"^[0-9]+\.+", "", token)
            if not token or token.startswith("$") or token in RESULTS:
                continue
            san = token.rstrip("!?")
            if san:
                plies.append([san, []])
    return plies


def annotations(comments):
    text = " ".join(comments)
    cp = mate = clock = None
    m = re.search(r"\[%eval\s+([^\]]+)\]", text)
    if m:
        raw = m.group(1).strip()
        if raw.startswith("#"):
            mate = int(raw[1:]) if re.fullmatch(r"[+-]?[0-9]+", raw[1:]) else None
        elif DECIMAL.fullmatch(raw):
            cp = round(float(raw) * 100)
    m = re.search(r"\[%clk\s+([^\]]+)\]", text)
    if m:
        parts = m.group(1).strip().split(":")
        if 1 <= len(parts) <= 3 and all(DECIMAL.fullmatch(p) for p in parts):
            clock = 0.0
            for p in parts:
                clock = clock * 60 + float(p)
    return cp, mate, clock


def split_movetext(pgn):
    """Text after the leading tag lines, trimmed."""
    lines = pgn.split("\n")
    k = 0
    while k < len(lines) and lines[k].lstrip().startswith("["):
        k += 1
    return "\n".join(lines[k:]).strip()


def expected_rows(data_dir):
    table = pq.read_table(f"{data_dir}/pgn_archive.parquet", columns=["record_id", "pgn"]).to_pylist()
    rows = []
    for rec in table:
        for ply, (san, comments) in enumerate(walk(split_movetext(rec["pgn"])), start=1):
            cp, mate, clock = annotations(comments)
            rows.append((rec["record_id"], ply, "white" if ply % 2 else "black", san, cp, mate,
                         None if clock is None else round(clock, 6)))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ply_extraction_equals_walk(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = sorted(
        (r.record_id, r.ply, r.side_to_move, r.san, r.eval_cp, r.mate_in,
         None if r.clock_seconds is None else round(r.clock_seconds, 6))
        for r in archive_jobs.ply_extraction(spark, data_dir).collect()
    )
    want = expected_rows(data_dir)
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
    assert not diff, diff


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_summaries_equal_walk_over_the_quota(spark, data_root, folder):
    """Game labels, outcome counts and the preview, from the quota statement and the walk."""
    import duckdb

    from knightwatch.operators.selection import QUOTA_SAMPLE_SQL
    from knightwatch.sources.archives import ARCHIVE_MANIFEST_SQL

    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pgn_archive AS SELECT * FROM read_parquet('{data_dir}/pgn_archive.parquet')")
    quota = {r[0]: (r[1], r[2]) for r in con.execute(QUOTA_SAMPLE_SQL).fetchall()}
    ranks = {r[2]: r[0] for r in con.execute(ARCHIVE_MANIFEST_SQL).fetchall()}
    records = {r["record_id"]: r for r in pq.read_table(f"{data_dir}/pgn_archive.parquet").to_pylist()}
    labels, plies = {}, []
    for rid, (gid, label) in quota.items():
        rec = records[rid]
        moves = walk(split_movetext(rec["pgn"]))
        key = (ranks[rec["archive_file"]], rec["record_seq"])
        if gid is not None and moves:
            first_label, count, first_key = labels.get(gid, (label, 0, key))
            labels[gid] = (label, count + len(moves), key) if key < first_key else (first_label, count + len(moves),
                                                                                 first_key)
        for ply, (san, comments) in enumerate(moves, start=1):
            cp, _, clock = annotations(comments)
            plies.append((key + (ply,), gid, ply, san, cp, clock))
    got = sorted(tuple(r) for r in archive_jobs.game_labels(spark, data_dir).collect())
    assert got == sorted((g, v[0], v[1]) for g, v in labels.items())
    counts = {lab: sum(1 for v in labels.values() if v[0] == lab) for lab in ["white_win", "draw", "black_win"]}
    total = sum(counts.values())
    want = [(lab, n, round(n / total, 4) if total else 0.0) for lab, n in counts.items()]
    assert [tuple(r) for r in archive_jobs.outcome_distribution(spark, data_dir).collect()] == want
    first = sorted(p for p in plies if p[4] is not None)[:20]
    want_preview = [(i + 1, p[1], p[2], p[3], p[4], p[5]) for i, p in enumerate(first)]
    got_preview = [tuple(r) for r in archive_jobs.preview_rows(spark, data_dir).orderBy("position").collect()]
    assert [g[:5] for g in got_preview] == [w[:5] for w in want_preview]
    assert all((g[5] is None) == (w[5] is None) and (g[5] is None or abs(g[5] - w[5]) < 1e-6)
               for g, w in zip(got_preview, want_preview))

def test_replay_hands_on_few_games_at_a_time():
    """A worker's memory depends on the games it replays at once, not on those in its partition."""
    import pyarrow as pa

    from knightwatch.operators.positions import _replay_batches

    moves = [{"san": san, "cmt": None} for san in ("e4", "e5", "Nf3", "Nc6")]  # made-up games
    games = pa.RecordBatch.from_pylist(
        [{"record_id": i, "fen_tag": None, "variant": None, "moves": moves} for i in range(1050)])
    done = list(_replay_batches(["record_id"])([games]))
    assert max(b.num_rows for b in done) <= 400
    assert [i for b in done for i in b["record_id"].to_pylist()] == [i for i in range(1050) for _ in moves]


def test_archives_are_dealt_to_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    from knightwatch.plans import stages

    # made-up games of two months
    spark.range(400).selectExpr("id as record_id", "concat('broadcast_2026-0', 1 + id % 2, '.pgn.zst') as archive_file",
                                "id as record_seq", "'[Event \"made up\"]\n\n1. e4 e5 1-0' as pgn").write.parquet(f"{tmp_path}/pgn_archive.parquet")
    monkeypatch.setattr(stages, "ARCHIVE_GAMES_PER_TASK", 10)
    sizes = stages.dealt_games(spark, str(tmp_path)).selectExpr("spark_partition_id() as task").groupBy("task").count().collect()
    assert sum(r["count"] for r in sizes) == 400 and max(r["count"] for r in sizes) <= 20
