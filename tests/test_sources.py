"""Readers: JSON feed landings with bad lines, the country-code CSV."""

from __future__ import annotations

import os

from tunestack.sources.country_codes import read_country_codes_csv
from tunestack.sources.feed import read_feed_json


def test_json_feed_keeps_good_events_and_rejects_bad_lines(spark, scratch):
    # Poll responses made up for the test; the third line is deliberately truncated.
    lines = [
        '{"poll_id": 1, "polled_at": "2025-06-25T00:00:00Z", "events": ['
        '{"event_type": "sale", "items": [{"amount_paid_usd": 7.25, "country": "Chile", '
        '"artist_name": "Luz Quieta", "utc_date": 1750809599.75, "item_type": "t", '
        '"url": "//luzquieta.example/track/marea", "art_url": "https://covers.example/88.jpg"}]}, '
        '{"event_type": "like", "items": []}]}',
        '{"poll_id": 2, "polled_at": "2025-06-25T00:05:00Z", "events": []}',
        '{"poll_id": 3, "polled_at": "2025-06-25T00:10:00Z", "events": [{"event_ty',
    ]
    path = os.path.join(scratch, "feed")
    os.makedirs(path)
    with open(os.path.join(path, "poll.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    events, rejects = read_feed_json(spark, path)
    got = sorted((r.poll_id, r.event_type, len(r.items)) for r in events.collect())
    assert got == [(1, "like", 0), (1, "sale", 1)]
    item = [r for r in events.collect() if r.event_type == "sale"][0].items[0]
    assert item.amount_paid_usd == 7.25 and item.utc_date == 1750809599.75
    assert [r.reason for r in rejects.collect()] == ["document unreadable"]


def test_country_code_csv_keeps_text(spark, scratch):
    path = os.path.join(scratch, "codes.csv")
    with open(path, "w") as f:
        f.write("name,alpha-2,alpha-3,country-code,iso_3166-2,region,sub-region\n"
                'Aldor,AD,ADR,004,ISO 3166-2:AD,,\n'
                '"Isles of Kerr, The",NA,KER,010,ISO 3166-2:NA,Maren,Maren Major\n')
    rows = [tuple(r) for r in read_country_codes_csv(spark, path).orderBy("name").collect()]
    assert rows == [("Aldor", "AD", "ADR", "004", "ISO 3166-2:AD", "", ""),
                    ("Isles of Kerr, The", "NA", "KER", "010", "ISO 3166-2:NA", "Maren",
                     "Maren Major")]
