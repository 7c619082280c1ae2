"""Landed evaluation-service answers decoded into evaluation tables.

Two services answer "how good is this position": a position engine (loose
payloads: booleans as text, pawns or centipawns, mate as text or float,
sometimes wrapped in a ``data`` object) and a cloud evaluation service (a
list of principal variations). Each payload is parsed once as VARIANT and
decoded with native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.functions import jsonv as J

_TRUE_TEXT = ["1", "true", "yes", "ok", "success"]



# The engine-answer decoding stated in DuckDB SQL over engine_responses, for
# checking the Spark job: accepted answers only, one row per fen, the latest
# fetched_at winning (ties to the larger response_id).
_SQL_NUMBER = r"""CASE WHEN json_type(j, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.{k}') AS DOUBLE)
   WHEN json_type(j, '$.{k}') = 'VARCHAR' AND lower(trim(json_extract_string(j, '$.{k}'))) NOT IN ('', 'none', 'null', 'nan')
     THEN TRY_CAST(trim(json_extract_string(j, '$.{k}')) AS DOUBLE) END"""

ENGINE_EVALS_SQL = f"""
WITH p AS (SELECT response_id, fen, fetched_at,
                  CASE WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' THEN payload END AS j
           FROM engine_responses),
s AS (SELECT *, CASE WHEN j IS NULL THEN NULL
                     WHEN json_type(j, '$.success') IS NULL THEN true
                     WHEN json_type(j, '$.success') = 'BOOLEAN' THEN CAST(json_extract(j, '$.success') AS BOOLEAN)
                     WHEN json_type(j, '$.success') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.success') AS DOUBLE) = 1
                     WHEN json_type(j, '$.success') = 'VARCHAR' THEN lower(trim(json_extract_string(j, '$.success'))) IN ('1', 'true', 'yes', 'ok', 'success')
                     ELSE false END AS ok,
             {_SQL_NUMBER.format(k='evaluation')} AS v, trunc({_SQL_NUMBER.format(k='mate')}) AS m
      FROM p),
a AS (SELECT response_id, fen, fetched_at,
             CASE WHEN m IS NOT NULL AND m <> 0 THEN NULL WHEN abs(v) < 100 THEN CAST(round_even(100 * v, 0) AS INTEGER) ELSE CAST(round_even(v, 0) AS INTEGER) END AS eval_cp,
             CASE WHEN m IS NOT NULL AND m <> 0 THEN CAST(m AS INTEGER) END AS mate_in
      FROM s WHERE j IS NOT NULL AND ok)
SELECT fen, w.eval_cp, w.mate_in, w.response_id FROM (
  SELECT fen, arg_max(struct_pack(eval_cp, mate_in, response_id), (fetched_at, response_id)) AS w
  FROM a WHERE eval_cp IS NOT NULL OR mate_in IS NOT NULL GROUP BY fen)"""

# The first principal variation's score of every cloud answer (DuckDB SQL).
CLOUD_EVALS_SQL = r"""
WITH p AS (SELECT response_id, fen,
                  CASE WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' THEN payload END AS j
           FROM cloud_responses),
f AS (SELECT response_id, fen,
             CASE WHEN json_type(j, '$.pvs[0].cp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.pvs[0].cp') AS DOUBLE) END AS cp,
             CASE WHEN json_type(j, '$.pvs[0].mate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.pvs[0].mate') AS DOUBLE) END AS mate
      FROM p)
SELECT response_id, fen, CAST(cp AS INTEGER) AS score_cp, CASE WHEN cp IS NULL THEN CAST(mate AS INTEGER) END AS mate_in,
       coalesce(cp, mate) AS live_score
FROM f"""

# The dashboard's decoding of engine answers (DuckDB SQL): the data object
# when present, finite numbers only.
_SQL_JSON_NUMBER = r"""CASE WHEN json_type({j}, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract({j}, '$.{k}') AS DOUBLE)
       WHEN json_type({j}, '$.{k}') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string({j}, '$.{k}')) AS DOUBLE) END"""


def _sql_finite_number(j, k):
    x = _SQL_JSON_NUMBER.format(j=j, k=k)
    return f"CASE WHEN isfinite({x}) THEN {x} END"


ENGINE_EVALS_DASHBOARD_SQL = f"""
WITH p AS (SELECT response_id,
                  CASE WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' THEN payload END AS b
           FROM engine_responses),
q AS (SELECT response_id, CASE WHEN json_type(b, '$.data') = 'OBJECT' THEN json_extract(b, '$.data') ELSE b END AS j FROM p),
r AS (SELECT response_id, j, j IS NULL OR coalesce(json_type(j, '$.success') = 'BOOLEAN' AND json_extract_string(j, '$.success') = 'false', false) AS rejected FROM q)
SELECT response_id,
  CASE WHEN NOT rejected THEN CAST(floor(100 * coalesce({_sql_finite_number('j', 'evaluation')}, {_sql_finite_number('j', 'eval')}) + 0.5) AS INTEGER) END AS eval_cp,
  CASE WHEN NOT rejected THEN CAST(trunc({_sql_finite_number('j', 'mate')}) AS INTEGER) END AS mate_in,
  CASE WHEN NOT rejected THEN CAST(trunc({_sql_finite_number('j', 'depth')}) AS INTEGER) END AS depth,
  rejected
FROM r"""



def _engine_decoded(responses: DataFrame) -> DataFrame:
    """Per response: eval_cp, mate_in and a reject reason.

    Fields are read in stages (JSON fields, then numbers, then the score),
    each a column the next stage refers to, so every value is computed once
    per row and the generated code stays small.
    """
    v = J.parse(F.col("payload"))
    staged = responses.select("response_id", "fen", "fetched_at", v.alias("_v"))
    v = F.col("_v")
    fields = staged.select(
        "response_id", "fen", "fetched_at",
        J.is_object(v).alias("_obj"),
        J.get(v, "$.success").alias("_succ"),
        J.get(v, "$.mate").alias("_mate_v"),
        J.get(v, "$.evaluation").alias("_eval_v"),
    )
    succ = F.col("_succ")
    success = (
        ~J.present(succ)
        | F.lower(F.trim(J.text(succ))).isin(_TRUE_TEXT)
        | F.coalesce(J.json_number(succ) == 1, F.lit(False))
    )
    numbers = fields.select(
        "response_id", "fen", "fetched_at", "_obj",
        F.coalesce(success, F.lit(False)).alias("_success"),
        J.number(F.col("_mate_v")).try_cast("long").try_cast("int").alias("_mate"),
        J.number(F.col("_eval_v")).alias("_value"),
    )
    value = F.col("_value")
    cp = F.rint(F.when(F.abs(value) < 100, value * 100).otherwise(value))
    scored = numbers.select(
        "response_id", "fen", "fetched_at", "_obj", "_success",
        F.coalesce(F.col("_mate") != 0, F.lit(False)).alias("_has_mate"), "_mate",
        F.when(F.abs(cp) <= 2147483647, cp.cast("int")).alias("_cp"),
    )
    decoded = scored.select(
        "response_id", "fen", "fetched_at", "_obj", "_success",
        F.when(F.col("_has_mate"), None).otherwise(F.col("_cp")).alias("eval_cp"),
        F.when(F.col("_has_mate"), F.col("_mate")).alias("mate_in"),
    )
    reason = (
        F.when(~F.col("_obj"), "not_object")
        .when(~F.col("_success"), "success_false")
        .when(F.col("eval_cp").isNull() & F.col("mate_in").isNull(), "no_value")
    )
    return decoded.withColumn("reject_reason", reason).drop("_obj", "_success")


def engine_evals(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Engine answers -> (evals, rejects).

    ``evals`` has one row per fen over accepted answers, the latest
    ``fetched_at`` winning, ties to the larger ``response_id``. ``max_by``
    aggregates partially on each partition first, so a position asked very
    often does not overload one task. ``rejects`` lists unusable answers
    with a reason (not_object, success_false, no_value).
    """
    decoded = _engine_decoded(responses)
    accepted = decoded.filter(F.col("reject_reason").isNull())
    best = F.max_by(
        F.struct("eval_cp", "mate_in", "response_id"), F.struct("fetched_at", "response_id")
    )
    evals = accepted.groupBy("fen").agg(best.alias("_b")).select(
        "fen", "_b.eval_cp", "_b.mate_in", "_b.response_id"
    )
    rejects = decoded.filter(F.col("reject_reason").isNotNull()).select(
        "response_id", "fen", F.col("reject_reason").alias("reason")
    )
    return evals, rejects


def engine_evals_dashboard(responses: DataFrame) -> DataFrame:
    """Engine answers decoded the way the display does.

    A ``data`` object replaces the body. Rejected when the payload is not an
    object or ``success`` is the JSON boolean false. Centipawns are
    ``floor(100 x + 0.5)`` of ``evaluation`` (else ``eval``); mate keeps its
    integer part even when zero or when a score is present.
    """
    v = J.parse(F.col("payload"))
    staged = responses.select("response_id", v.alias("_v"))
    v = F.col("_v")
    data = J.get(v, "$.data")
    body = F.when(J.is_object(data), data).otherwise(v)
    staged = staged.select("response_id", J.is_object(v).alias("_obj"), body.alias("_b"))
    b = F.col("_b")
    succ = J.get(b, "$.success")
    success_false = (J.kind(succ) == "BOOLEAN") & (J.text(succ) == "false")
    rejected = ~F.col("_obj") | F.coalesce(success_false, F.lit(False))
    x = F.coalesce(J.number(J.get(b, "$.evaluation")), J.number(J.get(b, "$.eval")))
    cp = F.floor(x * 100 + 0.5)
    mate = J.number(J.get(b, "$.mate"))
    depth = J.number(J.get(b, "$.depth"))
    return staged.select(
        "response_id",
        F.when(~rejected, cp.try_cast("int")).alias("eval_cp"),
        F.when(~rejected, mate.try_cast("long").try_cast("int")).alias("mate_in"),
        F.when(~rejected, depth.try_cast("long").try_cast("int")).alias("depth"),
        rejected.alias("rejected"),
    )


def cloud_evals(responses: DataFrame) -> DataFrame:
    """Cloud answers -> the first line's score per response.

    ``score_cp`` is the first variation's cp when it is a JSON number;
    ``mate_in`` its mate when there is no cp; ``live_score`` is cp, else the
    mate distance used as a plain number (a mate in 3 scores 3).
    """
    v = J.parse(F.col("payload"))
    first = J.get(v, "$.pvs[0]")
    staged = responses.select("response_id", "fen", "fetched_at", first.alias("_f"), J.is_object(v).alias("_obj"))
    f = F.col("_f")
    cp = F.when(F.col("_obj"), J.json_number(J.get(f, "$.cp")).try_cast("long").try_cast("int"))
    mate = F.when(F.col("_obj"), J.json_number(J.get(f, "$.mate")).try_cast("long").try_cast("int"))
    return staged.select(
        "response_id",
        "fen",
        "fetched_at",
        cp.alias("score_cp"),
        F.when(cp.isNull(), mate).alias("mate_in"),
        F.coalesce(cp, mate).cast("double").alias("live_score"),
    )


def latest_cloud_score(cloud: DataFrame) -> DataFrame:
    """One live score per fen: the latest fetched answer, then larger id."""
    return cloud.groupBy("fen").agg(
        F.max_by("live_score", F.struct("fetched_at", "response_id")).alias("live_score")
    )
