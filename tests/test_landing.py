"""Parsing raw answers: valid arrays land as rows, everything else is quarantined."""

from __future__ import annotations

from builders import Area, request, ts
from orderpulse.plans import landing as LA
from orderpulse.operators import quality as Q
from orderpulse.sources import landing
from orderpulse.sources.tables import LandingArea

# Made-up answers, one per case, including deliberately broken ones.
BODIES = {
    1: '[{"ENTREGA":"007","QT_PECAS":12,"STATUS":"FIM DE PICKING","TIPO_LIMITE":"D+1","CANAL":null,'
       '"OBS":"diz \\"urgente\\"","X":1},{"ENTREGA":"a\\u00e7o","QT_PECAS":" 7 "}]',
    2: "[]",
    3: '{"ENTREGA":"1"}',
    4: '[{"ENTREGA":"1"}',
    5: "<html><body>502 Bad Gateway</body></html>",
    6: None,
    7: "",
    8: "[1, 2]",
    9: "[null]",
}


def build(spark):
    area = Area(spark)
    t = ts("2026-02-05 10:00")
    area.fetch_log([request(i, 1, "PEDIDOS", t) for i in BODIES])
    area.feed_pages([(i, ts("2026-02-05 10:01"), b) for i, b in BODIES.items()])
    return area


def test_rows_and_quarantine(spark):
    area = build(spark)
    a = LandingArea(spark, area.base)
    parsed = LA.parsed_order_pages(a.feed_pages(), a.fetch_log())
    rows = LA.order_page_rows(parsed).orderBy("fetch_id", "row_no").collect()
    assert [(r.fetch_id, r.row_no, r.entrega, r.qt_pecas) for r in rows] == [(1, 1, "007", "12"), (1, 2, "aço", " 7 ")]
    assert rows[0].obs == 'diz "urgente"' and rows[0].canal is None and rows[1].status is None
    reasons = {r.fetch_id: r.reason for r in parsed.where("NOT valid").collect()}
    assert reasons == {3: "not_an_array", 4: "not_json", 5: "not_json", 6: "no_body", 7: "empty_body",
                       8: "element_not_object", 9: "element_not_object"}


def test_landing_twice_adds_nothing(spark):
    area = build(spark)
    out = area.base + "/landed"
    first = LA.order_page_landing(spark, area.base, out=out).count()
    second = LA.order_page_landing(spark, area.base, out=out).count()
    assert first == second == 2
    assert spark.read.parquet(out + "/quarantine").count() == 7


def test_feed_audit_reasons(spark):
    area = build(spark)
    a = LandingArea(spark, area.base)
    audit = {r.fetch_id: (r.ok, r.n_rows, r.error) for r in
             Q.feed_audit(a.fetch_log(), a.order_feed(), a.billing_feed(), a.feed_pages()).collect()}
    assert audit[1] == (True, 2, None)
    assert audit[2] == (False, 0, "empty")
    assert audit[3] == (False, 0, "malformed")
    assert audit[6] == (False, 0, "empty")
    assert audit[7] == (False, 0, "malformed")


def test_answer_files_on_disk(spark):
    import os
    import tempfile

    from orderpulse.sources.landing import read_answer_files

    folder = tempfile.mkdtemp(prefix="run-answers-", dir="/tmp")
    # Made-up saved answers: a valid page, an empty page and a truncated one.
    files = {"a.json": '[{"ENTREGA":"1","QT_PECAS":3},\n {"ENTREGA":"2","CANAL":"TRF"}]', "b.json": "[]",
             "c.json": '[{"ENTREGA":"9"'}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows = read_answer_files(spark, folder).collect()
    good = sorted((r.entrega, r.qt_pecas, r.canal) for r in rows if r._corrupt_record is None)
    assert good == [("1", "3", None), ("2", None, "TRF")]
    assert [r.source_file.endswith("c.json") for r in rows if r._corrupt_record is not None] == [True]


def test_only_one_whole_array_is_valid(spark):
    # Made-up answers that a lenient parser takes for arrays.
    bodies = ['[{"ENTREGA": "1"}]', "[]", '[{"ENTREGA": "1"}] xx', '[{"ENTREGA": "1"}][{"ENTREGA": "2"}]', "[{'ENTREGA': '1'}]",
              '[{"ENTREGA": "it\'s"}]']
    pages = spark.createDataFrame(list(enumerate(bodies)), "fetch_id bigint, body string")
    parsed = landing.parse_answers(pages, landing.ORDER_KEYS).orderBy("fetch_id").collect()
    assert [r.valid for r in parsed] == [True, True, False, False, False, True]
