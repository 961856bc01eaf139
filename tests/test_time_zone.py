"""Results do not depend on the session time zone."""

import datetime as dt

from tickflow.plans import ingest, state, topics


def _rows(df):
    out = []
    for row in df.toArrow().to_pylist():
        values = []
        for v in row.values():
            if isinstance(v, dt.datetime):
                v = v.astimezone(dt.timezone.utc) if v.tzinfo else v
            values.append(repr(v))
        out.append(tuple(values))
    return sorted(out)


def test_same_results_in_another_session_zone(spark, tiny_dir):
    jobs = [state.refresh_pair_state, ingest.ingest_outcome_summary, topics.parse_tick_time, topics.typed_topic_encode]
    before = [_rows(job(spark, tiny_dir)) for job in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = [_rows(job(spark, tiny_dir)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after

