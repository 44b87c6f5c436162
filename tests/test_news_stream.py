"""The streamed news fact over a stop, a replayed batch and late re-fetches, on
made-up articles."""

import datetime as dt

import pyarrow as pa

from tickerlake import schemas
from tickerlake.plans.store import Store
from tickerlake.streaming import news


def article(i, day, tickers=("A",)):
    insights = [(t, "neutral", "because") for t in tickers] or None
    return (i, f"title {i} of {day}", "u", list(tickers), None, None, insights, "2025-01-01T00:00:00Z", dt.date(2025, 1, day))


def test_a_stopped_stream_goes_on_without_duplicates(spark, tmp_path):
    source, checkpoint, store = f"{tmp_path}/source", f"{tmp_path}/checkpoint", Store(spark, f"{tmp_path}/store")

    def add(*rows):
        spark.createDataFrame(rows, schemas.NEWS_ARTICLES).coalesce(1).write.mode("append").parquet(source)

    def run():
        query = news.start_news_fact_stream(spark, source, store, checkpoint)
        query.awaitTermination()
        return sorted((r.id, r.title, r.ticker or "", r.date.day) for r in news.read_news_fact(store).collect())

    add(article("x", 2, ()), article("x", 1, ("A", "B")), article("x", 1, ("A", "B")), article("y", 2))
    first = [("x", "title x of 1", "A", 1), ("x", "title x of 1", "B", 1), ("y", "title y of 2", "A", 2)]
    assert run() == first
    assert run() == first
    add(article("y", 3), article("z", 3, ()))
    later = [*first, ("z", "title z of 3", "", 3)]
    assert run() == later
    # The driver dies after writing the last batch and before recording it.
    commits = tmp_path / "checkpoint" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    assert run() == later


def test_python_runs_for_each_task_not_for_each_article():
    rows = [("b", "2025-01-02", "late"), ("a", "2025-01-03", "only"), ("b", "2025-01-01", "z"), ("b", "2025-01-01", "early"), ("b", None, "a")]
    batches = pa.Table.from_pylist([dict(zip(("id", "fetched", "article"), r)) for r in rows]).to_batches(max_chunksize=2)
    (found,) = news._earliest(iter(batches))
    assert found.to_pylist() == [{"id": "a", "article": "only"}, {"id": "b", "article": "early"}]
    assert list(news._earliest(iter([]))) == []
