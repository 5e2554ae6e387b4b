"""CSV exports keep quotes, blanks, empty text and nulls apart, and read back exactly."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from builders import Area, order_row, request, site, ts
from orderpulse.plans import exports as EX


def test_round_trip_of_awkward_text(spark):
    rows = [(1, "", None, ' a "q" b ', 1.5, "line1\nline2", "ç ã"), (2, None, "x,y", "  ", 0.1 + 0.2, None, "")]
    df = spark.createDataFrame(rows, "id int, e string, n string, q string, v double, m string, u string")
    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp") + "/out"
    back = EX.export_rows(spark, df, folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    text = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.endswith(".csv"))
    assert '" a ""q"" b "' in text and ',"",' in text


def test_stamp_is_local_time():
    assert EX.export_stamp(dt.datetime(2026, 2, 5, 2, 30, tzinfo=dt.timezone.utc)) == "20260204_2330"


def test_order_export_folder_and_rows(spark):
    area = Area(spark)
    t = ts("2026-02-05 12:00")
    area.sites([site(1)])
    area.fetch_log([request(1, 1, "PEDIDOS", t)])
    fields = {"entrega": "1", "qt_pecas": "2", "status": "FIM DE PICKING", "tipo_limite": "D+1",
              "tipo_item": "MONO", "obs": 'nota "com" aspas', "transportadora": ""}
    area.order_feed([order_row(1, 1, 1, t, fields), order_row(1, 2, 1, t, {**fields, "tipo_limite": "D+2"})])
    out = tempfile.mkdtemp(prefix="run-exp-", dir="/tmp")
    back = EX.order_csv_export(spark, area.base, deadline="D+1", as_of=dt.datetime(2026, 2, 5, 15, 0), out=out)
    assert os.path.isdir(os.path.join(out, "pedidos_20260205_1200"))
    got = back.collect()
    assert len(got) == 1 and got[0].note == 'nota "com" aspas' and got[0].carrier == ""


def test_digest_ignores_order_and_finds_any_change(spark):
    schema = "a string, b string, v double"
    rows = [("x", None, 1.0), ("x", None, 1.0), ("", "y", 2.0)]
    digest = EX.row_digest(spark.createDataFrame(rows, schema))
    assert EX.row_digest(spark.createDataFrame(rows[::-1], schema).repartition(3)) == digest
    for changed in (rows[:2], rows + rows[:1], [rows[0], rows[2], rows[2]], [(None, "x", 1.0), *rows[1:]], [*rows[:2], ("", "y", 2.5)],
                    [*rows[:2], (None, "y", 2.0)]):
        assert EX.row_digest(spark.createDataFrame(changed, schema)) != digest
    assert EX.row_digest(spark.createDataFrame([], schema)) == (0, None, None)
