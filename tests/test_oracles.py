"""Every job with a SQL statement of its result equals that SQL, run in
DuckDB over the same tables: on the small scale and on the table copy with
nulls, repeated rows and repeated keys."""

import pytest

from compare import data_dir, diff
from tradeflow.plans import feed_jobs, history_reports, line_reports, live_jobs

MODULES = (history_reports, line_reports, feed_jobs, live_jobs)


def _pairs():
    pairs = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[:-4].lower(), None)
                if callable(job):
                    pairs.append((name[:-4].lower(), job, getattr(module, name)))
    pairs.append(("history_ingest_stream", live_jobs.history_ingest_stream,
                  feed_jobs.HISTORY_INGEST_SQL))
    return pairs


PAIRS = _pairs()


def test_every_job_with_sql_is_covered():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_its_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    found = diff(job(spark, folder), folder, sql)
    assert found is None, found
