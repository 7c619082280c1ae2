"""Jobs that judge the outcome model: against simpler predictors, in later months, and without a feature."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knightwatch import FEATURES, LABELS
from knightwatch.operators import features as FT
from knightwatch.operators import metrics as MT
from knightwatch.operators import model as M
from knightwatch.operators.monitoring import compare_predictors, with_game_heuristic
from knightwatch.plans import stages
from knightwatch.plans.model_jobs import TrainingRun, training_run
from knightwatch.plans.stages import RUN_DATE
from knightwatch.sources.archives import manifest_months

SIDE_BY_SIDE = 3  # trainings at once: each keeps few cores busy


def class_shares(run: TrainingRun) -> list[Column]:
    """The shares of the three outcomes among the run's training plies."""
    counts = {r["label"]: r["count"] for r in run.rows.filter("split = 'train'").groupBy("label").count().collect()}
    return [F.lit(counts.get(label, 0) / max(sum(counts.values()), 1)) for label in LABELS]


def predictor_comparison(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The model, the heuristic, the fixed fallback and plain class shares on the same held-out plies.

    Plies for which the heuristic has no answer are left out for all four.
    """
    run = training_run(spark, data_dir, run_date)
    guesses = stages.materialize(spark, "run_heuristic", (data_dir, run_date), lambda: with_game_heuristic(
        stages.run_plies(spark, data_dir, run_date)).select("game_id", "ply", "white", "draw", "black"))
    plies = run.heldout.join(guesses.filter("white is not null"), ["game_id", "ply"])
    compared = compare_predictors(plies, {
        "model": [F.col(c) for c in M.PROB_COLUMNS], "heuristic": [F.col(c) for c in ("white", "draw", "black")],
        "fallback": [F.lit(M.FALLBACK[c]) for c in M.PROB_COLUMNS], "shares": class_shares(run)}, "split")
    splits = spark.createDataFrame([("validation",), ("test",)], "split string")
    names = [f"{p}_{m}" for m in ("log_loss", "accuracy") for p in ("model", "heuristic", "fallback", "shares")]
    return splits.join(compared, "split", "left").select("split", F.coalesce("plies", F.lit(0)).cast("long").alias("plies"), *names)


def model_staleness(spark: SparkSession, data_dir: str, run_dates: tuple[str, ...] = ("2026-03-21", "2026-06-21", "2026-09-21"),
                    scored_as_of: str = "2026-12-31") -> DataFrame:
    """How well each run's model predicts the months after those it was trained on.

    All eligible games of the later months are scored, not a sample.
    """
    first = min(manifest_months(date)[0] for date in run_dates)

    def eligible_rows():
        rows = FT.modeling_rows(FT.training_features(stages.eligible_plies(spark, data_dir, scored_as_of, first)))
        return rows.select(*FT.MODEL_COLUMNS, F.col("archive_month").cast("string").alias("archive_month"))
    rows = stages.materialize(spark, "eligible_rows", (data_dir, scored_as_of, first), eligible_rows)
    months = [str(r[0]) for r in stages.games(spark, data_dir).select("archive_month").distinct().collect()]
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        runs = list(pool.map(lambda date: training_run(spark, data_dir, date), run_dates))
    out = None
    for date, run in zip(run_dates, runs, strict=True):
        newest = manifest_months(date)[0]
        ages = [(m, 12 * (int(m[:4]) - int(newest[:4])) + int(m[5:]) - int(newest[5:])) for m in months if m > newest]
        later = rows.filter(F.col("archive_month") > newest)
        quality = compare_predictors(M.score(run.model, later), {"model": [F.col(c) for c in M.PROB_COLUMNS], "shares": class_shares(run)},
                                     "archive_month")
        games = later.groupBy("archive_month").agg(F.count_distinct("game_id").alias("games"))
        found = spark.createDataFrame(ages, "archive_month string, age_months int").join(games, "archive_month", "left").join(
            quality, "archive_month", "left").select(
            F.lit(date).alias("run_date"), "archive_month", "age_months", F.coalesce("games", F.lit(0)).cast("long").alias("games"),
            F.coalesce("plies", F.lit(0)).cast("long").alias("plies"), F.col("model_log_loss").alias("log_loss"),
            F.col("model_accuracy").alias("accuracy"), "shares_log_loss")
        out = found if out is None else out.unionByName(found)
    return out


def without(rows: DataFrame, feature: str) -> DataFrame:
    """``rows`` with one value for a feature everywhere, so that no tree can split on it."""
    return rows.withColumn(feature, F.lit("white" if feature == "side_to_move" else 0).cast(rows.schema[feature].dataType))


def feature_ablation(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Held-out quality of the model trained with all features and without each one.

    All models are trained at the same time: a round is many short jobs, which
    leave most of a cluster idle.
    """
    training = stages.training_set(spark, data_dir, run_date)

    def test_scores(feature: str) -> DataFrame:
        rows = without(training, feature)
        model = M.train_outcome_model(rows.filter("split = 'train'"), rows.filter("split = 'validation'"))
        return M.score(model, rows.filter("split = 'test'"))

    with ThreadPoolExecutor(1 + len(FEATURES)) as pool:
        whole_run = pool.submit(training_run, spark, data_dir, run_date)
        lacking = dict(zip(FEATURES, pool.map(test_scores, FEATURES), strict=True))
        run = whole_run.result()
    scored = {"none": run.heldout.filter("split = 'test'"), **lacking}
    tests = run.rows.filter("split = 'test'").count()
    out = None
    for name, rows in scored.items():
        found = MT.model_metrics(rows).select(F.lit(name).alias("left_out"), "log_loss", "accuracy", "f1_macro")
        out = found if out is None else out.unionByName(found)
    whole = MT.model_metrics(scored["none"]).first()  # none without test plies
    names = spark.createDataFrame([(name,) for name in scored], "left_out string")
    return names.join(out, "left_out", "left").select(
        "left_out", F.lit(tests).cast("long").alias("test_plies"), "log_loss", "accuracy", "f1_macro",
        (F.col("log_loss") - F.lit(whole["log_loss"] if whole else None).cast("double")).alias("log_loss_change"))
