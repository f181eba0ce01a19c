"""Loading JSON text files: whole records become rows, broken ones are set aside as they stand."""

from __future__ import annotations

import json

from skein.sources.loads import load_comment_dumps, load_forecast_documents


def test_dump_with_broken_lines(spark, tmp_path):
    folder = tmp_path / "dumps"
    folder.mkdir()
    good = {"id": "a", "body": "two\nlines  and \t«é»", "gilded": 2, "created_utc": "1420070400", "edited": None, "unknown": {"x": 1}}
    # Made up for the test: lines that broke off, one of them after all its fields, and one that isn't an object.
    broken = [json.dumps(good)[:-1], '{"id": "b", "bo', "null"]
    (folder / "RC_2015-01.json").write_text("\n".join([json.dumps(good), broken[0], "", json.dumps(good, ensure_ascii=False), broken[1]]) + "\n")
    (folder / "2015-02").mkdir()
    (folder / "2015-02" / "part-0-1234-12ab.txt").write_text("\n".join([broken[2], json.dumps({"id": "c"})]))
    (folder / "other.json").write_text(json.dumps({"id": "d"}))
    found = load_comment_dumps(spark, str(folder), str(tmp_path / "tables"))
    rows = sorted(found.records.collect(), key=lambda r: r.id)
    assert [(r.id, r.batch_month) for r in rows] == [("a", "2015-01"), ("a", "2015-01"), ("c", "2015-02"), ("d", None)]
    assert (rows[0].body, rows[0].gilded, rows[0].created_utc, rows[0].edited) == (good["body"], 2, "1420070400", None) and rows[0] == rows[1]
    assert sorted(map(tuple, found.broken.collect())) == sorted([("2015-01", broken[0]), ("2015-01", broken[1]), ("2015-02", broken[2])])


def test_documents_that_share_a_file(spark, tmp_path):
    folder = tmp_path / "responses"
    folder.mkdir()
    hours = [{"time": 1420070400 + 3600 * k, "temperature": 50.5 + k, "icon": "{\n}"} for k in range(3)]
    document = lambda city, data: json.dumps({"city": city, "fetched_at": "2015-01-01T00:00:00.123456Z", "latitude": 1.5, "longitude": -2.0, "hourly": {"summary": "ok", "data": data}}, indent=2)
    whole, cut = document(" Rome,IT\t", hours), document("Oslo,NO", hours)[:-2]  # cut off on purpose
    (folder / "many.json").write_text("\n".join([cut, whole, document("Bern,CH", []), cut, whole]))
    (folder / "one.json").write_text(whole)
    found = load_forecast_documents(spark, str(folder), str(tmp_path / "tables"))
    rows = found.records.collect()
    assert {r.city for r in rows} == {" Rome,IT\t"} and len(rows) == 9
    assert sorted((r.time, r.temperature, r.icon) for r in rows)[::3] == [(h["time"], h["temperature"], h["icon"]) for h in hours]
    assert found.records.selectExpr("unix_micros(fetched_at) AS t").first().t == 1420070400123456
    assert [r.broken_text for r in found.broken.collect()] == [cut, cut] and found.broken.first().file.endswith("many.json")


def test_no_files_with_records(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "2015-01.json").write_text("\n \n")
    found = load_comment_dumps(spark, str(tmp_path / "files"), str(tmp_path / "tables"))
    assert found.records.count() == 0 and found.broken.count() == 0
