"""Three-class boosted-tree outcome model on Spark MLlib.

MLlib boosts trees for two classes only, and gives the first tree full weight.
So the boosting is written here on its regression trees: margins start at the
log of the class shares; each round fits one tree per outcome to the softmax
residuals (weighted, so that a leaf holds a Newton step), and every tree counts
by the learning rate. Fitting stops when the validation log loss has not
improved for ``patience`` rounds; the trees up to the best round are kept.

A bundle is a directory with one MLlib model per class and a one-row JSON
metadata table; loading refuses a bundle without its models, feature list
or label order.
"""

from __future__ import annotations

import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from knightwatch import FEATURES, LABELS
from knightwatch.io import path_exists
from knightwatch.operators.joins import lookup_join

PROB_COLUMNS = ["white_win_prob", "draw_prob", "black_win_prob"]
ROWS_PER_TASK = 100_000  # a round starts some 60 stages, whose tasks cost more to start than to run on fewer rows
FALLBACK = {"white_win_prob": 0.17, "draw_prob": 0.70, "black_win_prob": 0.13, "predicted_label": "draw"}


@dataclass
class BoostParams:
    max_rounds: int = 300
    step_size: float = 0.05
    max_depth: int = 6
    min_rows_per_leaf: int = 50
    feature_fraction: float = 0.8
    patience: int = 30
    seed: int = 42
    max_bins: int = 255


@dataclass
class OutcomeModel:
    models: list[GBTRegressionModel]  # one per label, in label order
    base: list[float]  # each label's margin before the first tree
    best_round: int
    curve: DataFrame | None = None
    metadata: dict = field(default_factory=dict)


def feature_frame(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector: the five features, side coded 0/1."""
    side = F.when(F.col("side_to_move") == "black", 1.0).when(F.col("side_to_move") == "white", 0.0)
    staged = df.withColumn("_side_code", side)
    cols = [c if c != "side_to_move" else "_side_code" for c in FEATURES]
    staged = staged.select("*", *[F.col(c).cast("double").alias(f"_f_{c}") for c in cols])
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in cols], outputCol="features", handleInvalid="keep")
    return assembler.transform(staged).drop("_side_code", *[f"_f_{c}" for c in cols])


def _boosted(spark: SparkSession, trees: list[DecisionTreeRegressionModel], weight: float) -> GBTRegressionModel:
    """One model from ``trees``, each with the same weight."""
    gateway = spark.sparkContext._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    members = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, tree in enumerate(trees):
        members[i], weights[i] = tree._java_obj, weight
    return GBTRegressionModel(regression.GBTRegressionModel(f"boosted_{uuid.uuid4().hex[:12]}", members, weights))


def _shares(margins: list[Column]) -> list[Column]:
    """Class probabilities from margins (softmax)."""
    top = F.greatest(*margins)
    grown = [F.exp(m - top) for m in margins]
    return [g / sum(grown[1:], grown[0]) for g in grown]


def train_outcome_model(train: DataFrame, val: DataFrame, params: BoostParams | None = None) -> OutcomeModel:
    """Boost until the validation log loss stops improving; keep the trees up to the best round.

    ``curve`` has one row per fitted round (round, val_log_loss, is_best).
    Without validation rows ``patience`` rounds are fitted and kept. Margins are
    checkpointed every round, so neither plans nor recovery grow with the rounds.
    The next round's trees are fitted while a round's loss is being computed;
    they are dropped if that loss ends the fit.
    """
    p = params or BoostParams()
    spark = train.sparkSession
    classes = range(len(LABELS))
    names = [f"m{k}" for k in classes]
    counts = {r["target"]: r["count"] for r in train.groupBy("target").count().collect()}
    base = [math.log(max(counts.get(k, 0), 1) / max(sum(counts.values()), 1)) for k in classes]
    rows = feature_frame(train).select("features", "target", F.lit(True).alias("fit")).unionByName(
        feature_frame(val).select("features", "target", F.lit(False).alias("fit")))
    # Every round runs many short jobs, so tasks should be few; each still holds a bounded number of rows.
    state = rows.repartition(1 + sum(counts.values()) // ROWS_PER_TASK).select(
        "*", *[F.lit(b).alias(m) for b, m in zip(base, names)]).checkpoint()
    shares = _shares([F.col(m) for m in names])
    surprise = -F.log(F.greatest(F.element_at(F.array(*shares), F.col("target") + 1), F.lit(1e-15)))

    def fit(k: int, seed: int) -> DecisionTreeRegressionModel:
        slope = F.greatest(shares[k] * (1 - shares[k]), F.lit(1e-6))
        step = ((F.col("target") == k).cast("double") - shares[k]) / slope
        forest = RandomForestRegressor(
            numTrees=1, bootstrap=False, featureSubsetStrategy=str(p.feature_fraction), maxDepth=p.max_depth,
            minInstancesPerNode=p.min_rows_per_leaf, maxBins=p.max_bins, seed=seed, labelCol="step", weightCol="slope")
        return forest.fit(state.filter("fit").select("features", step.alias("step"), slope.alias("slope"))).trees[0]

    trees: list[list[DecisionTreeRegressionModel]] = []
    losses: list[float] = []
    best, loss = 0, None
    with ThreadPoolExecutor(max_workers=len(LABELS) + 1) as pool:
        while True:
            seed = p.seed + len(trees) * len(LABELS)
            grown = list(pool.map(fit, classes, [seed + k for k in classes])) if len(trees) < p.max_rounds else None
            if loss is not None and loss.result()[0] is not None:
                losses.append(loss.result()[0])
                best = losses.index(min(losses)) + 1
            if grown is None or len(trees) - best >= p.patience:
                break
            trees.append(grown)
            for k, tree in enumerate(grown):
                state = tree.setPredictionCol("more").transform(state).withColumn(
                    names[k], F.col(names[k]) + p.step_size * F.col("more")).drop("more")
            state = state.checkpoint(eager=False)
            loss = pool.submit(state.filter("not fit").agg(F.avg(surprise)).first)
    best = best or len(trees)
    curve = spark.createDataFrame([(i, x, i == best) for i, x in enumerate(losses, 1)],
                                  "round int, val_log_loss double, is_best boolean")
    return OutcomeModel([_boosted(spark, [t[k] for t in trees[:best]], p.step_size) for k in classes], base, best, curve)


def score(model: OutcomeModel, df: DataFrame) -> DataFrame:
    """Three probabilities in label order and the most likely label.

    Probabilities are in [0, 1] and sum to 1; ties go to the earlier label.
    """
    out = feature_frame(df)
    for k, m in enumerate(model.models):
        out = m.copy().setPredictionCol(f"_m{k}").transform(out)
    shares = _shares([F.col(f"_m{k}") + b for k, b in enumerate(model.base)])
    out = out.select("*", *[s.alias(name) for s, name in zip(shares, PROB_COLUMNS)])
    probs = F.array(*[F.col(c) for c in PROB_COLUMNS])
    labels = F.array(*[F.lit(x) for x in LABELS])
    best = F.array_position(probs, F.array_max(probs))
    return out.withColumn("predicted_label", F.element_at(labels, best.cast("int"))).drop(
        "features", *[f"_m{k}" for k in range(len(LABELS))]
    )


def score_distinct(model: OutcomeModel, df: DataFrame) -> DataFrame:
    """Score every row with all features by scoring each combination of values once.

    Adds ``scored``, the probabilities and the most likely label; rows that lack
    a feature have ``scored`` false and nulls. Combinations that very many
    rows share are joined back by broadcast. ``df`` is read more than once, so
    pass a materialised table.
    """
    whole = F.lit(True)
    for c in FEATURES:
        whole = whole & F.col(c).isNotNull()
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in FEATURES]).alias("_features")
    complete = df.filter(whole).select("*", key)
    known = score(model, complete.select("_features", *FEATURES).dropDuplicates(["_features"])).select(
        "_features", F.lit(True).alias("scored"), *PROB_COLUMNS, "predicted_label").checkpoint()
    return lookup_join(complete, known, "_features", "inner").drop("_features").unionByName(
        df.filter(~whole).withColumn("scored", F.lit(False)), allowMissingColumns=True)


def score_with_fallback(model: OutcomeModel | None, df: DataFrame) -> DataFrame:
    """Score rows; rows with a null feature, or all rows when no model
    loaded, get the fixed fallback probabilities and ``is_fallback``."""
    fallback_cols = {k: F.lit(v) for k, v in FALLBACK.items()}
    if model is None:
        return df.withColumns(fallback_cols).withColumn("is_fallback", F.lit(True))
    valid = F.lit(True)
    for c in FEATURES:
        valid = valid & F.col(c).isNotNull()
    staged = df.withColumn("_valid", valid)
    good = score(model, staged.filter("_valid")).withColumn("is_fallback", F.lit(False))
    bad = staged.filter(~F.col("_valid")).withColumns(fallback_cols).withColumn("is_fallback", F.lit(True))
    return good.unionByName(bad).drop("_valid")


def split_counts(model_dir: str, spark: SparkSession) -> DataFrame:
    """Split nodes per feature across all trees of all class models."""
    parts = []
    for k in range(len(LABELS)):
        nodes = spark.read.parquet(f"{model_dir}/class_{k}/data")
        parts.append(nodes.filter(F.col("nodeData.leftChild") != -1).select(
            F.col("nodeData.split.featureIndex").alias("feature_index")
        ))
    splits = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("feature_index").agg(
        F.count(F.lit(1)).alias("splits")
    )
    names = spark.createDataFrame(list(enumerate(FEATURES)), "feature_index int, feature string")
    ranked = F.broadcast(names).join(splits, "feature_index", "left").withColumn(
        "splits", F.coalesce("splits", F.lit(0)).cast("bigint")
    )
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc("splits"), "feature_index"))
    return ranked.select("feature", "splits", rank.cast("int").alias("rank"))


# -- bundle --------------------------------------------------------------------

def save_bundle(model: OutcomeModel, path: str, metadata: dict) -> None:
    """Write the class models and a one-row JSON metadata table."""
    spark = SparkSession.builder.getOrCreate()  # also in threads that have no active session
    for k, m in enumerate(model.models):
        m.write().save(f"{path}/class_{k}")
    meta = dict(metadata)
    meta.setdefault("feature_cols", FEATURES)
    meta.setdefault("label_order", LABELS)
    meta.setdefault("label_to_id", {lab: i for i, lab in enumerate(LABELS)})
    meta["best_round"], meta["base_margins"] = model.best_round, model.base
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(
        f"{path}/metadata"
    )


META_SCHEMA = (
    "feature_cols array<string>, label_order array<string>, label_to_id map<string,int>, run_date string, "
    "source_files array<string>, metrics map<string,double>, best_round int, "
    "base_margins array<double>"
)


def bundle_metadata(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(f"{path}/metadata").select(F.from_json("value", META_SCHEMA).alias("m")).select("m.*")


def load_bundle(spark: SparkSession, path: str) -> OutcomeModel:
    """Load a bundle; raise ValueError if models, features or labels are missing."""
    if not path_exists(spark, f"{path}/metadata"):
        raise ValueError(f"bundle at {path} has no metadata")
    meta = bundle_metadata(spark, path).first()
    if meta is None or not meta["feature_cols"] or not meta["label_order"] or not meta["base_margins"]:
        raise ValueError(f"bundle at {path} lacks feature_cols, label_order or base_margins")
    models = []
    for k in range(len(meta["label_order"])):
        if not path_exists(spark, f"{path}/class_{k}"):
            raise ValueError(f"bundle at {path} lacks the model for class {k}")
        models.append(GBTRegressionModel.load(f"{path}/class_{k}"))
    return OutcomeModel(models, meta["base_margins"], meta["best_round"] or 0, None, meta.asDict())


def try_load_bundle(spark: SparkSession, path: str | None) -> OutcomeModel | None:
    """The bundle, or None if it is missing or incomplete (fallback scoring).

    Any other failure, such as unreachable storage, is raised.
    """
    if not path:
        return None
    try:
        return load_bundle(spark, path)
    except ValueError:
        return None


def reload_check(model: OutcomeModel, reloaded: OutcomeModel, rows: DataFrame, n: int = 5) -> DataFrame:
    """Score the first ``n`` rows with both models and compare closely."""
    first = rows.limit(n)
    a = score(model, first).select("game_id", "ply", *[F.col(c).alias(f"a_{c}") for c in PROB_COLUMNS])
    b = score(reloaded, first).select("game_id", "ply", *[F.col(c).alias(f"b_{c}") for c in PROB_COLUMNS])
    close = F.lit(True)
    for c in PROB_COLUMNS:
        close = close & (F.abs(F.col(f"a_{c}") - F.col(f"b_{c}")) <= 1e-8 + 1e-5 * F.abs(F.col(f"b_{c}")))
    return a.join(b, ["game_id", "ply"]).agg(
        F.count(F.lit(1)).cast("int").alias("rows_checked"),
        F.coalesce(F.bool_and(close), F.lit(True)).alias("all_close"),
    )
