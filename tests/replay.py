"""Recorded responses in place of a vendor."""

import json


class ReplayTransport:
    """Serves recorded responses from a Parquet file of
    ``url, attempt, http_status, body``: the n-th GET of a URL returns its
    n-th recorded answer (the last one once they run out)."""

    def __init__(self, path: str):
        self.path = path
        self._answers: dict[str, list[tuple[int, str]]] | None = None
        self._calls: dict[str, int] = {}

    def _load(self) -> dict[str, list[tuple[int, str]]]:
        if self._answers is None:
            import pyarrow.parquet as pq

            table = pq.read_table(self.path).to_pandas().sort_values(["url", "attempt"])
            answers: dict[str, list[tuple[int, str]]] = {}
            for row in table.itertuples(index=False):
                answers.setdefault(row.url, []).append((int(row.http_status), row.body))
            self._answers = answers
        return self._answers

    def get(self, url: str) -> tuple[int, str, dict]:
        answers = self._load().get(url)
        if not answers:
            return 404, json.dumps({"status": "NOT_FOUND", "error": "no such resource"}), {}
        n = self._calls.get(url, 0)
        self._calls[url] = n + 1
        status, body = answers[min(n, len(answers) - 1)]
        return status, body, {}
