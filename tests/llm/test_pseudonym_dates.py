"""Dates keep apart whatever their notation."""

from __future__ import annotations

import datetime as dt

from orderpulse.llm import pseudonyms


def test_no_two_dates_share_a_pseudonym(spark):
    days = [dt.date(1999, 1, 1) + dt.timedelta(i) for i in range(2000)]
    texts = sorted({d.strftime(notation) for d in days for notation in ("%d/%m/%Y", "%m/%d/%Y", "%Y-%m-%d")})
    docs = spark.createDataFrame([(i, f"born {t}.") for i, t in enumerate(texts)], "doc_id int, text string").repartition(8)
    rows = pseudonyms.pseudonymize(docs, "key").collect()
    assert all(r.n_date == 1 for r in rows)
    assert len({r.text for r in rows}) == len(texts)
    month_first = [r.text.split()[1] for r in rows if "/" in texts[r.doc_id] and int(texts[r.doc_id].split("/")[1]) > 12]
    assert month_first and all(int(t.split("/")[1]) > 12 for t in month_first)


def test_repeated_and_long_texts(spark):
    # Personal data made up for the test.
    long = "word 12 " * 50_000 + "2024-02-29"
    docs = spark.createDataFrame([(1, long), (1, long), (2, "2024-02-29")], "doc_id int, text string")
    first, second, short = pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()
    assert first == second and first.text[:-10] == long[:-10] and first.text[-10:] == short.text != "2024-02-29"
