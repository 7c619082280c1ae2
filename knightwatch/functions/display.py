"""Display calculations as column expressions: evaluation bands, clocks,
probability normalisation and a model-free outcome estimate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knightwatch.sources.responses import ENGINE_EVALS_SQL


# Bands, score texts and bar shares of the evaluation table (DuckDB SQL).
CLASSIFY_EVALS_SQL = f"""
WITH e AS ({ENGINE_EVALS_SQL})
SELECT fen,
  CASE WHEN mate_in IS NOT NULL THEN CASE WHEN mate_in > 0 THEN 'white mating' ELSE 'black mating' END
       WHEN eval_cp IS NULL THEN 'unavailable'
       WHEN abs(eval_cp) >= 250 THEN CASE WHEN eval_cp > 0 THEN 'white clearly better' ELSE 'black clearly better' END
       WHEN abs(eval_cp) >= 80 THEN CASE WHEN eval_cp > 0 THEN 'white slightly better' ELSE 'black slightly better' END
       ELSE 'balanced' END AS band,
  CASE WHEN mate_in IS NOT NULL THEN 'M' || CAST(mate_in AS VARCHAR)
       WHEN eval_cp IS NULL THEN NULL
       ELSE CASE WHEN eval_cp < 0 THEN '-' ELSE '' END || printf('%.1f', round(CAST(abs(eval_cp) AS DECIMAL(18, 2)) / 100, 1)) END AS score_text,
  CASE WHEN mate_in IS NOT NULL THEN CASE WHEN mate_in > 0 THEN 100.0 ELSE 0.0 END
       WHEN eval_cp IS NULL THEN 50.0
       ELSE 50 + least(greatest(eval_cp, -800), 800) / 16.0 END AS white_share
FROM e"""


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def eval_band(cp: Column, mate: Column) -> Column:
    """Mate first (0 counts as Black's), then unavailable, then by size."""
    mag = F.abs(cp)
    side = F.when(cp > 0, "white").otherwise("black")
    return (
        F.when(mate.isNotNull(), F.when(mate > 0, "white mating").otherwise("black mating"))
        .when(cp.isNull(), "unavailable")
        .when(mag >= 250, F.concat(side, F.lit(" clearly better")))
        .when(mag >= 80, F.concat(side, F.lit(" slightly better")))
        .otherwise("balanced")
    )


def score_text(cp: Column, mate: Column) -> Column:
    """'M<n>' for mate, else pawns to one decimal (half away from zero).

    The sign follows the evaluation itself, and only a minus is written: -4 cp
    reads '-0.0' and 4 cp '0.0'.
    """
    pawns = F.round(F.abs(cp).cast("decimal(12,0)") / 100, 1)
    text = F.regexp_replace(F.format_number(pawns, 1), ",", "")
    sign = F.when(cp < 0, "-").otherwise("")
    return F.when(mate.isNotNull(), F.concat(F.lit("M"), mate.cast("string"))).when(
        cp.isNotNull(), F.concat(sign, text)
    )


def white_share(cp: Column, mate: Column) -> Column:
    """White's share of the evaluation bar in percent."""
    return (
        F.when(mate.isNotNull(), F.when(mate > 0, 100.0).otherwise(0.0))
        .when(cp.isNull(), 50.0)
        .otherwise(50 + F.least(F.greatest(cp.cast("double"), F.lit(-800.0)), F.lit(800.0)) / 16)
    )


def clock_pressure(clock: Column) -> Column:
    s = F.floor(clock + 0.5)
    return F.when(clock.isNull(), None).when(s <= 10, "flag").when(s <= 60, "low").otherwise("normal")


def clock_text(clock: Column) -> Column:
    """m:ss of the rounded clock, floored at 0, minutes not wrapped."""
    s = F.greatest(F.floor(clock + 0.5), F.lit(0)).cast("long")
    return F.when(clock.isNull(), "--:--").otherwise(
        F.concat((s / 60).cast("long").cast("string"), F.lit(":"), F.lpad((s % 60).cast("string"), 2, "0"))
    )


def with_normalized(df: DataFrame, cols: list[str], outs: list[str]) -> DataFrame:
    """Clamp each column to [0, 1] (null or non-finite as 0) and divide by
    the sum; all three null when the sum is 0. Staged columns keep the plan
    small."""
    clamped = {
        f"_n{i}": F.when(_finite(F.col(c)), F.least(F.greatest(F.col(c).cast("double"), F.lit(0.0)), F.lit(1.0)))
        .otherwise(0.0)
        for i, c in enumerate(cols)
    }
    staged = df.withColumns(clamped)
    staged = staged.withColumn("_nsum", sum(F.col(f"_n{i}") for i in range(len(cols))))
    return staged.withColumns(
        {o: F.when(F.col("_nsum") > 0, F.col(f"_n{i}") / F.col("_nsum")) for i, o in enumerate(outs)}
    ).drop("_nsum", *clamped)


def pct(x: Column) -> Column:
    return F.floor(x * 100 + 0.5).cast("int")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, null when an operand is not finite, num < 0 or den <= 0.
    Null operands count as 0."""
    n = F.coalesce(num.cast("double"), F.lit(0.0))
    d = F.coalesce(den.cast("double"), F.lit(0.0))
    ok = _finite(n) & _finite(d) & (n >= 0) & (d > 0)
    return F.when(ok, n / d)


def with_heuristic(df: DataFrame, wc: str, bc: str, white_rating: str, black_rating: str, cp: str, mate: str,
                   outs: tuple[str, str, str] = ("white", "draw", "black")) -> DataFrame:
    """Model-free (white, draw, black) from clocks, ratings and evaluation,
    before normalisation; all null when a ratio is invalid.

    Built as staged columns (base, edge, raw shares, scaled shares) so
    each intermediate is computed once.
    """
    d = df.withColumn("_hx_base", _ratio(F.col(wc), F.col(bc)) * _ratio(F.col(white_rating), F.col(black_rating)))
    base, cpd, m = F.col("_hx_base"), F.col(cp).cast("double"), F.col(mate)
    d = d.withColumn(
        "_hx_e",
        F.when(m.isNotNull(), F.when(m > 0, 3.0).otherwise(-3.0))
        .when(cpd.isNotNull() & (cpd != 0),
              F.signum(cpd) * F.least(F.greatest(F.abs(cpd) / 100, F.lit(0.15)), F.lit(3.0)))
        .when(base < 0.98, -0.15)
        .otherwise(0.15),
    )
    e = F.col("_hx_e")
    be = base * e
    d = d.withColumns({
        "_hx_w": F.when((e > -1) & (e < 1), F.least(F.lit(0.8), be))
        .when(e >= 1, F.least(F.lit(0.8), be / 3))
        .otherwise(F.when(base == 0, 0.0).otherwise(base / (-3 * e))),
        "_hx_b": F.when((e > -1) & (e < 1), F.least(F.lit(0.8), be))
        .when(e >= 1, F.when(base == 0, 0.0).otherwise(1 / (3 * be)))
        .otherwise(F.when(base == 0, 0.8).otherwise(F.least(F.lit(0.8), -e / (3 * base)))),
    })
    d = d.withColumns({
        "_hx_w": F.when(_finite(F.col("_hx_w")) & (F.col("_hx_w") > 0), F.col("_hx_w")).otherwise(0.0),
        "_hx_b": F.when(_finite(F.col("_hx_b")) & (F.col("_hx_b") > 0), F.col("_hx_b")).otherwise(0.0),
    })
    d = d.withColumn(
        "_hx_scale", F.when(F.col("_hx_w") + F.col("_hx_b") > 0.95, 0.95 / (F.col("_hx_w") + F.col("_hx_b"))).otherwise(1.0)
    )
    valid = base.isNotNull()
    w2, b2 = F.col("_hx_w") * F.col("_hx_scale"), F.col("_hx_b") * F.col("_hx_scale")
    return d.withColumns({
        outs[0]: F.when(valid, w2), outs[1]: F.when(valid, 1 - w2 - b2), outs[2]: F.when(valid, b2),
    }).drop("_hx_base", "_hx_e", "_hx_w", "_hx_b", "_hx_scale")
