"""The paged API data source, served from page files (no network)."""

import json
from reelhouse.sinks.zones import  read_staged, write_raw
from reelhouse.sources.sales_api import register


def _page(n, start=0):
    # Made-up sales records for the test.
    return json.dumps(
        [{"client": f"Client {start + i}", "purchase_date": "2024-01-01", "product": "Mug", "price": i} for i in range(n)],
        ensure_ascii=False,
    )


def test_requests_carry_the_token(monkeypatch):
    import urllib.request

    from reelhouse.sources.sales_api import SalesApiReader

    asked = []
    monkeypatch.setenv("AUTH_TOKEN", "made-up token")
    monkeypatch.setattr(urllib.request, "urlopen", lambda request, timeout: asked.append(request) or (_ for _ in ()).throw(OSError("refused")))
    reader = SalesApiReader({"endpoint": "http://api.invalid/sales", "dates": "2024-01-01", "maxRetries": "2", "retryWait": "0"})
    statuses = [row[6] for row in reader.read(reader.partitions()[0])]
    assert statuses == [503] * 3 and {r.get_header("Authorization") for r in asked} == {"made-up token"}


def test_many_feeds_share_a_few_tasks():
    from reelhouse.sources.sales_api import SalesApiReader

    feeds, days = [f"src{i}" for i in range(300)], [f"2024-01-{d:02}" for d in range(1, 31)]
    reader = SalesApiReader({"endpoint": "/none", "sources": json.dumps(feeds), "dates": ",".join(days), "lanes": "2"})
    tasks = [p.work for p in reader.partitions()]
    assert len(tasks) < 300 and max(map(len, tasks)) <= 64
    assert sorted(w for work in tasks for w in work) == sorted((f, d, lane) for f in feeds for d in days for lane in (1, 2))
