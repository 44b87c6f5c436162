"""Worked cases of portfolios and a learnt sentiment, on made-up inputs."""

import datetime as dt
import random

import pytest

from tests.builders import bar_rows, bars_df, holidays_df, weekdays
from tickerlake import schemas
from tickerlake.operators.analytics import portfolio_performance
from tickerlake.operators.bars import Market


def test_lots_count_between_their_dates(spark):
    days = weekdays(5)
    bars = bar_rows("A", [10.0, 11.0, None, 22.0, 11.0], days) + bar_rows("B", [4.0, 5.0], days[3:])
    grid = Market(bars_df(spark, bars), holidays_df(spark)).grid
    lots = [
        ("1", "u", "A", 2.0, days[0], days[3]), ("2", "u", "A", 1.0, days[1], None), ("3", "u", "B", 10.0, days[0], dt.date(2099, 1, 1)),
        ("4", "v", "A", 1.0, days[4] + dt.timedelta(days=30), None), ("5", "v", "B", 1.0, days[4], days[4]), ("6", "w", "C", 1.0, days[0], None),
    ]
    rows = portfolio_performance(grid, spark.createDataFrame(lots, schemas.PORTFOLIO_HOLDINGS)).collect()
    found = {(r.user_id, days.index(r.date)): (r.value, None if r.daily_return is None else round(r.daily_return, 6), r.positions) for r in rows}
    # Buying on day 1 and selling after day 3 change the value, not the return.
    assert found == {
        ("u", 0): (20.0, None, 1), ("u", 1): (33.0, 10.0, 1), ("u", 2): (33.0, 0.0, 1), ("u", 3): (106.0, 100.0, 2),
        ("u", 4): (61.0, round((61 / 62 - 1) * 100, 6), 2), ("v", 4): (5.0, None, 1),
    }


def made_up_articles():
    rng = random.Random(1)
    words = {"positive": ["soars", "record"], "negative": ["slumps", "lawsuit"], "neutral": ["meeting", "agenda"]}
    rows = []
    for i in range(600):
        mood = ["positive", "positive", "negative", "neutral"][i % 4]
        title = " ".join(rng.choices(["market", "share", "week", "group"], k=5) + [rng.choice(words[mood])])
        insights = None if i < 40 else [("A", f" {mood.title()}", None)]
        rows.append((f"{i:04}", title, "u", ["a", "B", None, "b"], None, None, insights, "2025-01-01", dt.date(2025, 1, 1)))
    rows.append(("none", None, "u", ["C"], None, None, [("C", "mixed", None)], "", dt.date(2025, 1, 1)))
    # A later row of an unscored article brings its sentiment.
    return [*rows, *rows[:50], (*rows[0][:6], [("A", "positive", None)], "2025-01-01", dt.date(2025, 1, 2))]
