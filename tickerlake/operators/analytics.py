"""Cross-sectional analytics: return quantiles, industry correlations and
portfolio performance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tag_industry(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach each ticker's ``sic_description`` from one dimension snapshot;
    rows of tickers without one are dropped."""
    titles = dimension.where(F.col("sic_description").isNotNull()).select("ticker", "sic_description").dropDuplicates(
        ["ticker"]
    )
    return rows.join(titles, "ticker")


def approx_return_quantiles(returns: DataFrame, dimension: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of daily returns per industry
    and month, with the exact count. ``percentile_approx`` keeps a mergeable
    sketch per group, so rank error is at most ``n / accuracy``."""
    rows = tag_industry(returns.where(F.col("daily_return").isNotNull()), dimension)
    q = F.percentile_approx("daily_return", [0.5, 0.95], accuracy)
    return (
        rows.withColumn("month", F.trunc("date", "month"))
        .groupBy("sic_description", "month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("sic_description", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def industry_daily_means(returns: DataFrame, dimension: DataFrame) -> DataFrame:
    """``R(industry, date)``: the mean non-NULL daily return of an industry."""
    rows = tag_industry(returns.where(F.col("daily_return").isNotNull()), dimension)
    return rows.groupBy("sic_description", "date").agg(F.avg("daily_return").alias("r"))


_MOMENTS = "a int, b int, n long, sa double, sb double, saa double, sbb double, sab double"


def _block_moments():
    def run(batches):
        cols = ["a", "b", "n", "sa", "sb", "saa", "sbb", "sab"]
        frames = [pdf for pdf in batches if not pdf.empty]
        if not frames:
            yield pd.DataFrame({c: [] for c in cols})
            return
        cells = pd.concat(frames, ignore_index=True)
        # The matrix spans the industry numbers this task has seen; the pair
        # sums are added across tasks afterwards, so widths may differ.
        width = int(cells["k"].max()) + 1
        dates, pos = np.unique(cells["date"].to_numpy(), return_inverse=True)
        x = np.zeros((len(dates), width))
        m = np.zeros((len(dates), width))
        x[pos, cells["k"].to_numpy()] = cells["r"].to_numpy()
        m[pos, cells["k"].to_numpy()] = 1.0
        n, sx, sxx, sxy = m.T @ m, x.T @ m, (x * x).T @ m, x.T @ x
        a, b = np.triu_indices(width, k=1)
        keep = n[a, b] > 0
        a, b = a[keep], b[keep]
        yield pd.DataFrame({
            "a": a.astype("int32"), "b": b.astype("int32"), "n": n[a, b].astype("int64"),
            "sa": sx[a, b], "sb": sx[b, a], "saa": sxx[a, b], "sbb": sxx[b, a], "sab": sxy[a, b],
        })

    return run


def sector_correlation(returns: DataFrame, dimension: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Pearson correlation of daily mean returns for every pair of industries.

    Instead of pairing industries row by row on every date, each task turns
    its block of dates into a dates-by-industries matrix and emits the
    shared-session moment sums of every pair (a Gram matrix, at most
    ``industries^2 / 2`` rows a task); the sums are then added across tasks.
    A date's row holds one value per industry, so a task's matrix is bounded
    by its dates times the number of industries.
    NULL when fewer than two sessions are shared or a side has no variance.
    """
    means = industry_daily_means(returns, dimension)
    names = means.select("sic_description").distinct()
    numbered = names.select(
        "sic_description", (F.row_number().over(Window.orderBy("sic_description")) - 1).cast("int").alias("k")
    )
    cells = means.join(F.broadcast(numbered), "sic_description").select("date", "k", "r")
    partial = cells.repartition("date").mapInPandas(_block_moments(), _MOMENTS)
    sums = partial.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n").cast("double")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    flat_a = va <= F.lit(tolerance) * n * F.col("saa")
    flat_b = vb <= F.lit(tolerance) * n * F.col("sbb")
    corr = F.when((F.col("n") >= 2) & ~flat_a & ~flat_b, cov / F.sqrt(va * vb))
    left = numbered.select(F.col("k").alias("a"), F.col("sic_description").alias("industry_a"))
    right = numbered.select(F.col("k").alias("b"), F.col("sic_description").alias("industry_b"))
    return (
        sums.join(F.broadcast(left), "a").join(F.broadcast(right), "b")
        .select("industry_a", "industry_b", F.col("n").alias("sessions"), corr.alias("correlation"))
    )


def portfolio_performance(grid: DataFrame, holdings: DataFrame) -> DataFrame:
    """Daily value and return of every user's lots.

    A lot (``user_id, ticker, shares, start_date, end_date``) counts on the
    sessions from its start to its end (NULL: still held), once its ticker has
    had a close. It is valued at the latest close, which carries over sessions
    without a bar. ``daily_return`` is in percent and covers the lots held on
    both sessions, so that buying and selling are no gains; it is NULL without
    such a lot. Columns: ``user_id, date, value, daily_return, positions``.
    """
    w = Window.partitionBy("ticker").orderBy("idx")
    price = F.last("c", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    priced = grid.select("ticker", "date", "idx", price.alias("price")).select(
        "ticker", "date", F.trunc("date", "month").alias("month"), "price",
        F.lag("price").over(w).alias("before"), F.lag("date").over(w).alias("session_before"),
    ).where("price IS NOT NULL")
    # Lots meet prices month by month: the lots of a popular ticker spread over
    # as many keys as there are months, and no lot meets a month it misses.
    last = F.broadcast(grid.agg(F.max("date").alias("last")))
    lots = holdings.select("user_id", "ticker", "shares", "start_date", "end_date").join(last).withColumn(
        "until", F.least(F.coalesce("end_date", "last"), "last")
    ).where("start_date <= until")
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    held = lots.withColumn("month", F.explode(months)).join(priced, ["ticker", "month"]).where("date BETWEEN start_date AND until")
    kept = F.when((F.col("start_date") <= F.col("session_before")) & F.col("before").isNotNull(), F.col("shares"))
    values = held.groupBy("user_id", "date").agg(
        F.sum(F.col("shares") * F.col("price")).alias("value"), F.sum(kept * F.col("price")).alias("now"),
        F.sum(kept * F.col("before")).alias("base"), F.count_distinct("ticker").alias("positions"),
    )
    change = (F.try_divide("now", "base") - 1) * 100
    return values.select("user_id", "date", "value", change.alias("daily_return"), "positions")
