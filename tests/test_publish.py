"""Publishing runs: refusal without a report, versioned copies, reruns and the latest run."""

from knightwatch.plans import model_jobs


def made_up_outputs(base, name, with_report=True):
    """Made-up model and report folders for the test (only their marker files matter)."""
    model = base / f"{name}_model"
    (model / "metadata").mkdir(parents=True)
    (model / "metadata" / "part-0").write_text("{}")
    report = base / f"{name}_report"
    if with_report:
        (report / "metrics").mkdir(parents=True)
        (report / "metrics" / "part-0").write_text("x")
    return str(model), str(report)


def test_publish_refuses_reruns_and_tracks_latest(spark, tmp_path):
    root = str(tmp_path / "published")
    m1, r1 = made_up_outputs(tmp_path, "a")
    m2, r2 = made_up_outputs(tmp_path, "b", with_report=False)
    m3, r3 = made_up_outputs(tmp_path, "c")
    assert model_jobs.publish_run(spark, root, "2026-11-21", m1, r1)
    assert not model_jobs.publish_run(spark, root, "2026-12-21", m2, r2)
    runs = {r.run_date: tuple(r)[1:] for r in model_jobs.runs_table(spark, root).collect()}
    assert runs == {"2026-11-21": (True, True, True, True), "2026-12-21": (True, False, False, False)}
    first = model_jobs.latest_publication(spark, root)
    assert model_jobs.publish_run(spark, root, "2026-12-21", m3, r3)  # a rerun replaces that date
    runs = {r.run_date: tuple(r)[1:] for r in model_jobs.runs_table(spark, root).collect()}
    assert runs == {"2026-11-21": (True, True, True, False), "2026-12-21": (True, True, True, True)}
    latest = model_jobs.latest_publication(spark, root)
    assert latest != first and (tmp_path / latest["model"].split(str(tmp_path) + "/")[1] / "metadata").is_dir()
    assert (tmp_path / first["model"].split(str(tmp_path) + "/")[1]).is_dir()  # earlier copies stay
