"""Every query with DuckDB SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from skein.plans import activity, comment_rows, communities, discussions, forecast_quality, forecasts, ingest, matrices, phrases, vocabulary
from skein.streaming import comments as comment_streams
from skein.streaming import counts as count_streams
from skein.streaming import forecasts as forecast_streams
from skein.streaming import notices as notice_streams

MODULES = [communities, activity, comment_rows, discussions, vocabulary, phrases, matrices, forecasts, forecast_quality, ingest]

CASES = [
    (mod, name)
    for mod in MODULES
    for name in sorted(n[: -len("_SQL")].lower() for n in dir(mod) if n.endswith("_SQL") and not n.startswith("_"))
    if hasattr(mod, name)
]

STREAM_CASES = [
    (comment_streams, "streaming_comment_ingest"),
    (comment_streams, "streaming_comment_quarantine"),
    (comment_streams, "comment_quarantine_stream"),
    (count_streams, "streaming_hourly_counts"),
    (count_streams, "streaming_community_month_counts"),
    (comment_streams, "streaming_daily_word_counts"),
    (forecast_streams, "streaming_forecast_upsert"),
    (notice_streams, "streaming_reply_notices"),
]


def test_every_module_has_cases():
    assert len(CASES) >= 55


@pytest.mark.parametrize("mod,name", CASES + STREAM_CASES, ids=[c[1] for c in CASES + STREAM_CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_duckdb_sql(spark, request, mod, name, which):
    data_dir = request.getfixturevalue(which)
    sql = getattr(mod, name.upper() + "_SQL")
    assert_same(getattr(mod, name)(spark, data_dir), data_dir, sql)
