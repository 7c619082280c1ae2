"""Live feed numbering, state and features; the stream equals the batch."""

import json

from pyspark.sql import functions as F

from knightwatch.operators import live as L
from knightwatch.sources import live as S
from knightwatch.streaming import live_stream as LS

START = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1"


def feed_rows():
    """A made-up feed: two games, a repeated line, a late line, blanks and bad JSON."""
    header = {"id": "g1", "players": {"white": {"rating": 2500, "user": {"name": "ann"}},
                                      "black": {"rating": "2400", "name": "bo"}},
              "status": {"name": "started"}, "variant": "standard", "speed": "classical", "rated": True}
    lines = [
        ("g1", 1, json.dumps(header)),
        ("g1", 2, json.dumps({"fen": START, "wc": 900, "bc": 900})),
        ("g1", 3, json.dumps({"fen": "f1 b KQkq - 0 1", "lm": "e2e4", "wc": 890, "bc": 900})),
        ("g1", 4, "   "),
        ("g1", 5, '{"fen": "cut'),
        ("g1", 6, json.dumps({"fen": "f2 w KQkq - 0 2", "lastMove": "e7e5", "wc": "880", "bc": 895})),
        ("g1", 7, json.dumps({"fen": "f2 w KQkq - 0 2", "lm": "e7e5", "wc": None, "bc": 890})),
        ("g1", 8, json.dumps({"fen": "f3 x KQkq - 0 2", "lm": "g1f3"})),
        ("g2", 1, ""),
        ("g2", 2, json.dumps({"id": "g2", "players": {"white": {}, "black": {"rating": 2300}}})),
        ("g2", 3, json.dumps({"fen": "q1 b - - 0 1", "lm": "d2d4", "wc": 60, "bc": 60})),
    ]
    rows = [(g, s, line, f"2026-11-01 00:00:{s:02d}") for g, s, line in lines]
    rows.append(rows[2])  # delivered twice
    rows.insert(0, rows[6])  # arrives first
    return rows


def feed(spark):
    return spark.createDataFrame(feed_rows(), "game_id string, seq long, line string, ingest_ts string").withColumn(
        "ingest_ts", F.col("ingest_ts").cast("timestamp"))


def test_batch_numbering_and_features(spark):
    events = S.parse_events(feed(spark))
    moves = L.number_moves(events)
    got = sorted((r.game_id, r.seq, r.ply, r.turn, r.white_rating, r.black_rating) for r in moves.collect())
    assert got == [("g1", 3, 1, 1, 2500, 2400), ("g1", 7, 2, 1, 2500, 2400), ("g1", 8, 3, 2, 2500, 2400),
                   ("g2", 3, 1, 1, None, 2300)]
    summary = {r.game_id: tuple(r)[1:] for r in L.session_summary(events, moves).collect()}
    assert summary == {"g1": (3, 2, 8), "g2": (1, 1, 3)}
    cloud = spark.createDataFrame([("f1 b KQkq - 0 1", 35.0)], "fen string, live_score double")
    feats, rejects = L.live_features(L.enrich_evals(moves, cloud))
    f = {r.seq: r for r in feats.filter("game_id = 'g1'").collect()}
    assert f[3].side_to_move == "black" and f[3].time_left_seconds == 900.0 and f[3].eval_cp_clipped == 35.0
    assert f[7].side_to_move == "white" and f[7].time_left_seconds == 0.0 and f[7].elo_diff == 100.0
    reasons = {(r.game_id, r.seq): r.reason for r in L.live_rejects(events, moves, rejects).collect()}
    assert reasons == {("g1", 5): "bad_json", ("g1", 8): "bad_side", ("g2", 3): "no_header"}


def test_current_state_and_changed_positions(spark):
    events = S.parse_events(feed(spark))
    state = {(r.game_id, r.seq): r for r in L.current_state(events).collect()}
    s6 = state[("g1", 6)]
    assert s6.wc == 880.0 and s6.white_name == "ann" and s6.black_name == "bo" and s6.last_move == "e7e5"
    assert s6.status == "started" and s6.variant == "standard" and s6.white_rating == 2500
    assert state[("g1", 8)].wc == 880.0 and state[("g1", 8)].last_move == "g1f3"
    changed = sorted((r.game_id, r.seq) for r in L.changed_positions(L.current_state(events)).collect())
    assert ("g1", 7) not in changed and ("g1", 6) in changed and ("g1", 3) in changed


def test_stream_equals_batch(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    flat = tmp_path / "feed"
    flat.mkdir()
    rows = feed_rows()
    for i, part in enumerate((rows[:5], rows[5:9], rows[9:])):
        table = pa.table({
            "game_id": [r[0] for r in part], "seq": [r[1] for r in part], "line": [r[2] for r in part],
            "ingest_ts": [dt.datetime.fromisoformat(r[3]).replace(tzinfo=dt.timezone.utc) for r in part],
        })
        pq.write_table(table, flat / f"lines{i}.parquet")
    cloud = spark.createDataFrame([("f1 b KQkq - 0 1", 35.0)], "fen string, live_score double")
    out = str(tmp_path / "out")
    paths = LS.run_live_scoring(spark, str(flat), cloud, out, None, max_files_per_trigger=1)
    streamed = sorted((r.game_id, r.turn, r.side_to_move, r.ply, r.is_fallback)
                      for r in LS.read_predictions(spark, paths).collect())
    events = S.parse_events(feed(spark))
    feats, _ = L.live_features(L.enrich_evals(L.number_moves(events), cloud))
    batch = sorted((r.game_id, r.turn, r.side_to_move, r.ply, True) for r in feats.collect())
    assert streamed == batch
    summary = {r.game_id: (r.processed_moves, r.lines_seen) for r in LS.read_summary(spark, paths).collect()}
    assert summary == {"g1": (3, 8), "g2": (1, 3)}
    # compacting after every micro-batch gives the same table
    compacted = LS.run_live_scoring(spark, str(flat), cloud, str(tmp_path / "out_compacted"), None,
                                    max_files_per_trigger=1, compact_every=1)
    assert sorted((r.game_id, r.turn, r.side_to_move, r.ply, r.is_fallback)
                  for r in LS.read_predictions(spark, compacted).collect()) == streamed
    # a second run resumes from the checkpoint and changes nothing
    again = LS.run_live_scoring(spark, str(flat), cloud, out, None)
    assert sorted((r.game_id, r.turn, r.side_to_move, r.ply, r.is_fallback)
                  for r in LS.read_predictions(spark, again).collect()) == streamed


def test_stream_reads_a_table_of_one_file_or_of_parts(spark, tmp_path):
    import shutil

    from knightwatch.operators import serving
    from knightwatch.plans import live_jobs

    answers = spark.createDataFrame([(1, "f1 b KQkq - 0 1", "{}")], "response_id long, fen string, payload string")
    answers = answers.withColumn("fetched_at", F.lit("2026-11-01").cast("timestamp"))
    feed(spark).repartition(3).write.parquet(f"{tmp_path}/parts/live_lines.parquet")
    feed(spark).coalesce(1).write.parquet(f"{tmp_path}/lines")
    (tmp_path / "single").mkdir()
    shutil.copy(next((tmp_path / "lines").glob("part-*")), tmp_path / "single" / "live_lines.parquet")
    for kind in ("parts", "single"):
        answers.write.parquet(f"{tmp_path}/{kind}/cloud_responses.parquet")
        paths = live_jobs.live_scoring_run(spark, f"{tmp_path}/{kind}", None, f"{tmp_path}/out_{kind}")
        found = sorted((r.game_id, r.turn, r.side_to_move, r.ply) for r in LS.read_predictions(spark, paths).collect())
        assert found == [("g1", 1, "black", 1), ("g1", 1, "white", 2)]
        assert {(r.game_id, r.seq) for r in LS.read_rejects(spark, paths).collect()} == {("g1", 5), ("g1", 8), ("g2", 3)}
        assert {tuple(r) for r in LS.read_summary(spark, paths).collect()} == {("g1", 3, 2, 8), ("g2", 1, 1, 3)}
        stored = LS.stored_predictions(spark, paths)
        log = serving.write_log(stored, f"{tmp_path}/log_{kind}")
        assert {(r.game_id, r.seq) for r in log.collect()} == {("g1", 3), ("g1", 7)}
        asked = spark.createDataFrame([(1, "g1", "1", "b")], "request_id long, game_id string, turn string, side_to_move string")
        assert [r.status for r in serving.lookup_predictions(asked, LS.read_predictions(spark, paths)).collect()] == [200]
        states = spark.createDataFrame([("g1", 3, 1, "f1", 890.0, 900.0, 2500, 2400)], "game_id string, seq long, ply int, fen string, "
                                       "wc double, bc double, white_rating int, black_rating int")
        evals = spark.createDataFrame([], "fen string, eval_cp double, mate_in int")
        assert [r.source for r in serving.resolve_predictions(states, LS.read_predictions(spark, paths), evals).collect()] == ["model"]


def test_stream_keeps_everything_after_pauses_gaps_late_lines_and_restarts(spark, tmp_path):
    """Made-up lines of one game, delivered in four runs that each resume from the stored state."""
    header = json.dumps({"id": "p", "players": {"white": {"rating": 2500}, "black": {"rating": 2400}}})

    def move(side):
        return json.dumps({"fen": f"f {side} - - 0 1", "lm": "e2e4", "wc": 10, "bc": 20})

    runs = [
        [("p", 1, header, "00:00:00"), ("p", 2, move("b"), "00:00:10"), ("p", 4, move("b"), "00:00:30")],  # 3 is missing
        [("p", 6, move("x"), "08:00:00"), ("p", 7, '{"cut', "08:00:05"), ("q", 2, move("b"), "08:00:06")],  # a long pause
        [("p", 3, move("w"), "09:00:00"), ("p", 2, move("b"), "09:00:01")],  # late, and a repeat
        [("q", 1, header, "23:00:00")],
    ]
    feed_dir, out = str(tmp_path / "feed"), str(tmp_path / "out")
    cloud = spark.createDataFrame([], "fen string, live_score double")
    keys = []
    for i in range(len(runs)):
        lines = [spark.createDataFrame(part, "game_id string, seq long, line string, at string").select(
            "game_id", "seq", "line", F.to_timestamp(F.concat(F.lit("2026-11-01 "), "at")).alias("ingest_ts"))
            for part in runs[: i + 1]]
        lines[-1].coalesce(1).write.mode("append").parquet(feed_dir)
        paths = LS.run_live_scoring(spark, feed_dir, cloud, out)
        so_far = lines[0]
        for part in lines[1:]:
            so_far = so_far.unionByName(part)
        events = S.parse_events(so_far)
        moves = L.number_moves(events)
        _, bad = L.live_features(L.enrich_evals(moves, cloud))

        def rows(df):
            return sorted(tuple(r) for r in df.collect())

        assert rows(LS.read_summary(spark, paths)) == rows(L.session_summary(events, moves))
        assert rows(LS.read_rejects(spark, paths)) == rows(L.live_rejects(events, moves, bad))
        keys.append(rows(LS.read_predictions(spark, paths).select("game_id", "turn", "side_to_move", "ply")))
    assert keys[0] == keys[1] == [("p", 1, "black", 2)]
    # the late line makes the second black move ply 3, so it gets a key of its own
    assert keys[2] == [("p", 1, "black", 1), ("p", 1, "white", 2), ("p", 2, "black", 3)]
    assert keys[3] == [*keys[2], ("q", 1, "black", 1)]


def test_numbering_is_the_same_across_run_sizes(spark):
    """Tiny runs split every game; the header may itself carry fen and lm (made-up lines)."""
    extra = [
        ("g3", 1, "  "),
        ("g3", 2, json.dumps({"id": "g3", "fen": START, "lm": "x", "players": {"white": {"rating": "2600"}}})),
        ("g3", 3, json.dumps({"fen": "a b", "lm": "e2e4"})),
        ("g3", 4, "[1, 2]"),
        ("g3", 5, json.dumps({"fen": "c w", "lm": "e7e5"})),
        ("g3", 6, json.dumps({"fen": "d b", "lastMove": "g1f3"})),
        ("g3", 7, json.dumps({"fen": "e b", "lm": None})),
    ]
    rows = feed_rows() + [(g, s, line, f"2026-11-02 00:00:{s:02d}") for g, s, line in extra]
    df = spark.createDataFrame(rows, "game_id string, seq long, line string, ingest_ts string").withColumn(
        "ingest_ts", F.col("ingest_ts").cast("timestamp"))
    events = S.parse_events(df)

    def numbered(run_size):
        return sorted(tuple(r) for r in L.number_moves(events, run_size).select(*L.MOVE_COLUMNS).collect())

    plain = numbered(1 << 20)
    assert numbered(2) == plain and numbered(3) == plain
    g3 = [(r[1], r[2], r[6]) for r in plain if r[0] == "g3"]
    assert g3 == [(3, 1, 2600), (5, 2, 2600), (7, 3, 2600)]
