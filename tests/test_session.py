"""The session builder applies the settings the jobs expect."""

from __future__ import annotations

from orderpulse.session import RECOMMENDED_CONF, build_session


def test_build_session_applies_settings(spark):
    session = build_session(conf={"spark.sql.shuffle.partitions": "8"})
    for key, value in RECOMMENDED_CONF.items():
        assert session.conf.get(key) == value
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
