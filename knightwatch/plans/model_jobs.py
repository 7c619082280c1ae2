"""Training, scoring, reporting and publishing jobs for the outcome model.

One training run per (data folder, run date): fit on the train split with
the validation split guiding the stop, score the held-out plies, compute
metrics, save the bundle (models + metadata) and check that the reloaded
bundle scores the same. Reports and publication read the saved outputs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knightwatch import FEATURES
from knightwatch.io import checkpoint_root, input_version, output_dir, path_exists
from knightwatch.operators import diagnostics as D
from knightwatch.operators import features as FT
from knightwatch.operators import metrics as MT
from knightwatch.operators import model as M
from knightwatch.operators import monitoring, selection, splits
from knightwatch.plans import stages
from knightwatch.plans.stages import RUN_DATE

METRIC_NAMES = ["log_loss", "accuracy", "precision_macro", "recall_macro", "f1_macro", "f1_weighted"]


class TrainingRun:
    """Outputs of one training run, written under ``out``."""

    def __init__(self, spark: SparkSession, data_dir: str, run_date: str, params: M.BoostParams | None = None,
                 out: str | None = None):
        self.spark, self.data_dir, self.run_date = spark, data_dir, run_date
        self.params = params or M.BoostParams()
        self.out = out or f"{output_dir(spark, 'training_run', data_dir, run_date)}/{uuid.uuid4().hex}"
        self.bundle_path = f"{self.out}/model"
        rows = stages.training_set(spark, data_dir, run_date)
        self.rows = rows
        train = rows.filter(F.col("split") == "train")
        val = rows.filter(F.col("split") == "validation")
        self.model = M.train_outcome_model(train, val, self.params)
        curve_path = f"{self.out}/validation_curve"
        self.model.curve.write.parquet(curve_path)
        self.curve = spark.read.parquet(curve_path)
        held = rows.filter(F.col("split").isin("validation", "test"))
        scored_path = f"{self.out}/heldout_scores"
        M.score(self.model, held).select(
            "game_id", "ply", "split", "label", *M.PROB_COLUMNS, "predicted_label", "file_rank", "record_seq"
        ).write.parquet(scored_path)
        self.heldout = spark.read.parquet(scored_path)
        self.metrics = MT.model_metrics(self.heldout)
        test = self.metrics.filter(F.col("split") == "test").first()
        test_metrics = {k: float(test[k]) for k in METRIC_NAMES if test is not None and test[k] is not None}
        files = [r["file_name"] for r in stages.manifest(spark, data_dir, run_date).orderBy("file_rank").collect()]
        M.save_bundle(self.model, self.bundle_path, {
            "run_date": str(run_date), "source_files": files, "metrics": test_metrics,
        })
        self.reloaded = M.load_bundle(spark, self.bundle_path)
        first_test = rows.filter(F.col("split") == "test").orderBy("file_rank", "record_seq", "ply")
        self.reload_check = M.reload_check(self.model, self.reloaded, first_test, 5)


def training_run(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> TrainingRun:
    """The session's training run for a date; a new one if the input tables have changed since."""
    key = (data_dir, run_date, input_version(spark, data_dir))
    return stages.memo(spark, "training_run", key, lambda: TrainingRun(spark, data_dir, run_date))


def train_outcome_model(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Probabilities of the fitted model for every training row."""
    run = training_run(spark, data_dir, run_date)
    train = run.rows.filter(F.col("split") == "train")
    return M.score(run.model, train).select("game_id", "ply", *M.PROB_COLUMNS)


def validation_curve(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return training_run(spark, data_dir, run_date).curve.select("round", "val_log_loss", "is_best")


def score_moves(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Test rows scored with the saved (reloaded) bundle."""
    run = training_run(spark, data_dir, run_date)
    test = run.rows.filter(F.col("split") == "test")
    return M.score(run.reloaded, test).select("game_id", "ply", *M.PROB_COLUMNS, "predicted_label")


def model_training_run(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    run = training_run(spark, data_dir, run_date)
    return run.heldout.select("game_id", "ply", "split", "label", *M.PROB_COLUMNS, "predicted_label")


def feature_importance(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    run = training_run(spark, data_dir, run_date)
    return M.split_counts(run.bundle_path, spark)


def reload_check(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return training_run(spark, data_dir, run_date).reload_check


def model_bundle_roundtrip(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    run = training_run(spark, data_dir, run_date)
    return M.bundle_metadata(spark, run.bundle_path).select(
        "feature_cols", "label_order", "label_to_id", "run_date", "source_files", "metrics"
    )


# -- reports and publication -------------------------------------------------------

def test_games_by_outcome(run: TrainingRun) -> DataFrame:
    """Games of the test split per outcome (one label per game), zero-filled in
    label order, with shares."""
    order = F.struct("file_rank", "record_seq", "ply")
    games = run.rows.filter(F.col("split") == "test").groupBy("game_id").agg(
        F.min_by("label", order).alias("label")
    )
    return selection.outcome_distribution(games)


def test_outcome_distribution(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Games per outcome in the run's test split, with shares."""
    return test_games_by_outcome(training_run(spark, data_dir, run_date))


def report_tables(run: TrainingRun) -> dict[str, DataFrame]:
    """The data of the run report, each a small table tagged with run_date."""
    test = run.heldout.filter(F.col("split") == "test")
    metric_rows = metric_table(run.metrics)
    report = MT.classification_report(test).select(
        "label", *[F.round(F.coalesce(c, F.lit(0.0)), 4).alias(c) for c in ("precision", "recall", "f1_score")],
        F.col("support").cast("bigint"),
    )
    counts = test_games_by_outcome(run)
    return {
        "metrics": metric_rows,
        "class_report": report,
        "confusion_matrix": MT.confusion_matrix(test),
        "feature_importance": M.split_counts(run.bundle_path, run.spark),
        "test_class_counts": counts,
        "validation_curve": run.curve,
        "split_sizes": splits.dataset_sizes(run.rows),
    }


def metric_table(metrics: DataFrame) -> DataFrame:
    """Metrics per split as (split, metric, value) rows; weighted F1 for test only."""
    stack = ", ".join(f"'{m}', cast({m} as double)" for m in METRIC_NAMES)
    return metrics.selectExpr("split", f"stack({len(METRIC_NAMES)}, {stack}) as (metric, value)").filter(
        F.col("value").isNotNull()
    )


def write_report(run: TrainingRun, path: str) -> str:
    """Write every report table under ``path/<table>/run_date=<date>``, once
    per session (a second call finds it written)."""
    def write():
        for name, df in report_tables(run).items():
            df.withColumn("run_date", F.lit(str(run.run_date))).write.partitionBy("run_date").parquet(
                f"{path}/{name}"
            )
        return path
    return stages.memo(run.spark, "report", (path,), write)


def publish_run(spark: SparkSession, root: str, run_date: str, model_path: str, report_path: str) -> bool:
    """Publish a run's model and report under its date and as the latest.

    Refuses (returns False, and records the refusal) unless both exist.
    Every publication is a new version: the model and report are copied to
    ``<kind>/run_date=<date>/pub=<id>`` and ``<kind>/latest/pub=<id>``, and a
    row is appended to the runs table. Nothing published earlier is removed;
    readers take each date's newest row (so a rerun replaces that date) and
    the newest published run as the latest (``latest_publication``).
    """
    import uuid

    model_ok = path_exists(spark, f"{model_path}/metadata")
    report_ok = path_exists(spark, f"{report_path}/metrics")
    published = model_ok and report_ok
    pub = uuid.uuid4().hex
    if published:
        for kind, src in (("model", model_path), ("report", report_path)):
            copy_tree(spark, src, f"{root}/{kind}/run_date={run_date}/pub={pub}")
            copy_tree(spark, src, f"{root}/{kind}/latest/pub={pub}")
    row = spark.createDataFrame(
        [(str(run_date), model_ok, report_ok, published, dt.datetime.now(dt.timezone.utc).isoformat(), pub)],
        "run_date string, model_present boolean, report_present boolean, published boolean, "
        "published_at string, pub string",
    )
    row.write.mode("append").partitionBy("run_date").parquet(f"{root}/runs")
    return published


def _current_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each run date's newest publication attempt (one row per date)."""
    runs = spark.read.parquet(f"{root}/runs")
    newest = F.max_by(
        F.struct("model_present", "report_present", "published", "published_at", "pub"), "published_at"
    )
    return runs.groupBy(F.col("run_date").cast("string").alias("run_date")).agg(newest.alias("_r")).select(
        "run_date", "_r.*"
    )


def runs_table(spark: SparkSession, root: str) -> DataFrame:
    current = _current_runs(spark, root)
    # one row per run date: bounded by the number of monthly runs
    latest = current.filter("published").agg(F.max_by("run_date", "published_at").alias("_latest"))
    return current.join(F.broadcast(latest), how="left").select(
        "run_date", "model_present", "report_present", "published",
        F.coalesce(F.col("run_date") == F.col("_latest"), F.lit(False)).alias("is_latest"),
    )


def latest_publication(spark: SparkSession, root: str) -> dict | None:
    """Folders of the latest published model and report, or None."""
    current = _current_runs(spark, root).filter("published")
    row = current.agg(F.max_by("pub", "published_at").alias("pub")).first()
    if row is None or row["pub"] is None:
        return None
    return {kind: f"{root}/{kind}/latest/pub={row['pub']}" for kind in ("model", "report")}


HISTORY_SCHEMA = ("run_date string, " + ", ".join(f"{m} double" for m in METRIC_NAMES)
                  + ", test_games bigint, test_plies bigint, is_latest boolean")


def published_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every published run date with its test metrics and test split sizes, and which run was published last.

    A date published again counts with its newest publication; attempts that
    were refused don't count. The metrics come from the published reports, so
    any application that is given ``root`` sees the same history.
    """
    if not path_exists(spark, f"{root}/runs"):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    newest = F.max(F.struct("published_at", "pub")).alias("newest")
    dates = spark.read.parquet(f"{root}/runs").filter("published").groupBy(
        F.col("run_date").cast("string").alias("run_date")).agg(newest).select("run_date", "newest.*").collect()  # one row a month
    last = max((r["published_at"] for r in dates), default=None)
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for r in dates:
        report = f"{root}/report/run_date={r['run_date']}/pub={r['pub']}"
        sizes = spark.read.parquet(f"{report}/split_sizes").select(
            "split", F.explode(F.create_map(F.lit("test_games"), "games", F.lit("test_plies"), "rows")).alias("metric", "value"))
        values = spark.read.parquet(f"{report}/metrics").select("split", "metric", "value").unionByName(sizes).filter("split = 'test'")
        history = history.unionByName(values.agg(*[
            F.max(F.when(F.col("metric") == name, F.col("value"))).cast("bigint" if name.startswith("test_") else "double").alias(name)
            for name in [*METRIC_NAMES, "test_games", "test_plies"]
        ]).select(F.lit(r["run_date"]).alias("run_date"), "*", F.lit(r["published_at"] == last).alias("is_latest")))
    return history


def copy_tree(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a folder to a new place with the Hadoop file system (any cluster
    store); refuses to write over an existing folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    src_fs, dst_fs = s.getFileSystem(conf), d.getFileSystem(conf)
    if dst_fs.exists(d):
        raise FileExistsError(dst)
    jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, s, dst_fs, d, False, conf)


def publication_root(spark: SparkSession, data_dir: str) -> str:
    """Where the runs over a data folder are published.

    It is the same for every application that sets ``spark.checkpoint.dir``:
    Spark's own checkpoint folder lies below that one and is new each time.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/knightwatch/published/{hashlib.sha1(data_dir.encode()).hexdigest()[:16]}"


def monthly_retrain(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE,
                    publish_root: str | None = None) -> DataFrame:
    """Archives -> trained model, held-out metrics, report, publication.

    Returns one row per (split, metric). A rerun of the same date replaces
    that date's outputs and leaves other dates alone. Without
    ``publish_root`` runs are published where later applications find them.
    """
    run = training_run(spark, data_dir, run_date)
    report_path = write_report(run, f"{run.out}/report")
    root = publish_root or publication_root(spark, data_dir)
    if not publish_run(spark, root, run_date, run.bundle_path, report_path):
        raise RuntimeError(f"run {run_date} not published: model or report missing")
    return metric_table(run.metrics)


def report_history(spark: SparkSession, data_dir: str,
                   run_dates: tuple[str, ...] = ("2026-10-21", "2026-12-21", "2026-11-21"),
                   publish_root: str | None = None) -> DataFrame:
    """Run and publish the monthly job for each date in turn; return the history of published runs.

    Without ``publish_root`` the history starts empty. The models are trained
    side by side, as each uses little of a cluster.
    """
    root = publish_root or f"{output_dir(spark, 'report_history', data_dir, run_dates)}/{uuid.uuid4().hex}"
    stages.games(spark, data_dir), stages.engine_evals(spark, data_dir)  # shared by all runs
    with ThreadPoolExecutor(max_workers=3) as pool:
        list(pool.map(lambda date: training_run(spark, data_dir, date), run_dates))
    for date in run_dates:
        monthly_retrain(spark, data_dir, date, root)
    return published_reports(spark, root)


def published_model(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> M.OutcomeModel:
    """The model that the monthly job published for a date, which runs first if it has not in this session."""
    def publish():
        root = publication_root(spark, data_dir)
        monthly_retrain(spark, data_dir, run_date, root)
        pub = _current_runs(spark, root).filter(F.col("run_date") == run_date).first()["pub"]
        return f"{root}/model/run_date={run_date}/pub={pub}"
    return M.load_bundle(spark, stages.memo(spark, "published_model", (data_dir, run_date, input_version(spark, data_dir)), publish))


def _scored_archive(spark: SparkSession, data_dir: str, run_date: str) -> DataFrame:
    def build():
        plies = FT.training_features(stages.filled_plies(spark, data_dir)).select("record_id", "archive_month", *FEATURES)
        return M.score_distinct(published_model(spark, data_dir, run_date), plies)
    return stages.materialize(spark, "scored_archive", (data_dir, run_date), build, partition_by="archive_month")


def archive_scoring(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Every archived ply with its probabilities from the published model, read back from the table written by month."""
    return _scored_archive(spark, data_dir, run_date).select("record_id", "ply", "scored", *M.PROB_COLUMNS, "predicted_label")


def archive_scoring_audit(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Scored plies of the whole archive, the range of their probability sums and the mean probabilities."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in M.PROB_COLUMNS), F.lit(0.0))
    return D.probability_audit(_scored_archive(spark, data_dir, run_date).withColumn("prob_sum", total))


def model_calibration(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """How often each outcome happened among the test plies, by the probability that the model gave it."""
    return monitoring.calibration(training_run(spark, data_dir, run_date).heldout.filter("split = 'test'"))


def report_publish(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Build and publish the report; returns the metric table of the report."""
    monthly_retrain(spark, data_dir, run_date)
    return metric_table(training_run(spark, data_dir, run_date).metrics)


def report_metrics(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The report's tables stacked as (table, key, value) rows."""
    run = training_run(spark, data_dir, run_date)
    t = report_tables(run)
    parts = [
        t["metrics"].select(F.lit("metrics").alias("table"), F.concat_ws(":", "split", "metric").alias("key"),
                            "value"),
        t["class_report"].select(F.lit("class_report").alias("table"), F.col("label").alias("key"),
                                 F.col("f1_score").alias("value")),
        t["confusion_matrix"].select(F.lit("confusion_matrix").alias("table"),
                                     F.concat_ws(":", "actual", "predicted").alias("key"),
                                     F.col("plies").cast("double").alias("value")),
        t["feature_importance"].select(F.lit("feature_importance").alias("table"), F.col("feature").alias("key"),
                                       F.col("splits").cast("double").alias("value")),
        t["test_class_counts"].select(F.lit("test_class_counts").alias("table"), F.col("label").alias("key"),
                                      F.col("games").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_runs(spark: SparkSession, data_dir: str, run_dates: tuple[str, ...] = (RUN_DATE,),
                 missing_report_for: tuple[str, ...] = ()) -> DataFrame:
    """Publish each run date in order (optionally withholding a report to
    show the refusal) and return the runs table."""
    root = f"{output_dir(spark, 'published_runs', data_dir, run_dates, missing_report_for)}/{uuid.uuid4().hex}"
    for rd in run_dates:
        run = training_run(spark, data_dir, rd)
        report = f"{run.out}/report"
        if rd not in missing_report_for:
            write_report(run, report)
        else:
            report = f"{run.out}/no_report"
        publish_run(spark, root, rd, run.bundle_path, report)
    return runs_table(spark, root)

