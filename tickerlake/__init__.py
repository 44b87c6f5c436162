"""tickerlake: a daily US-equity warehouse built on Spark DataFrames.

The library loads vendor price bars, news, listings and company profiles,
shapes them into fact and dimension tables, audits prices before
publishing them, and maintains moving-average, EMA, MACD and volatility
marts on the exchange's trading calendar, either for a whole history in
one job or one session at a time.

Sub-packages:

* ``functions``  -- column-level helpers (epoch conversions, rounding, buffers).
* ``sources``    -- readers with declared schemas, vendor page parsing, ingestion.
* ``operators``  -- ``DataFrame -> DataFrame`` operators (calendar, bars,
  indicators, audit, warehouse, serving, news analytics).
* ``plans``      -- table store, daily/backfill pipelines and ready-to-run jobs.
* ``streaming``  -- Structured Streaming variants of the bar and news loads.
"""

__version__ = "0.1.0"
