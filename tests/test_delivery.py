"""CSV deliveries: columns by name, broken lines set aside, repeated clicks once."""

from datetime import datetime, timezone

from clicklens.schema import CLICK_LOG_SCHEMA, SCORING_LOG_SCHEMA
from clicklens.sources.delivery import delivered_clicks, delivery_quarantine, ingest_delivery
from clicklens.sources.store import list_children


def utc(hour, micros=0):
    return datetime(2026, 5, 12, hour, 0, 0, micros, tzinfo=timezone.utc).timestamp()


def test_delivery(spark, tmp_path):
    # lines made up for the test, some of them broken on purpose
    files = {
        "clicks/a.csv": """click_seq,ip,app,device,os,channel,click_time,attributed_time,is_attributed
1,10,3,1,13,100,2026-05-12 04:00:00.000001,,0
2,4294967295,3,1,13,100,2026-05-12 05:00:00,2026-05-12 06:00:00,1
3,10,3,1,13,100,yesterday,,0
4,10,3,1,13
5,10,70000,1,13,100,2026-05-12 04:00:00,,0
some text
""",
        "clicks/later/b.csv": """is_attributed,"channel",os,device,app,ip,attributed_time,note,click_time,click_seq\r
0,100,13,1,3,10,,again,2026-05-12 04:00:00.000001,1\r
1,"7",13,1,3,11,,x,2026-05-12T07:00:00,6\r
2,7,13,1,3,11,,x,2026-05-12 07:00:00,7\r
0,7,13,1.5,3,11,,x,2026-05-12 07:00:00,8\r
0,7,13,1,3,11,,x,2026-05-12 07:00:00,\r
""",
        "clicks/c.csv": "click_seq,ip\n9,10\n",
        "scoring/a.csv": "click_id,ip,app,device,os,channel,click_time\n1,10,3,1,13,100,2026-05-12 04:00:00\n2,10,3,1,13,100,2026-05-12 04:00:00\n",
        "scoring/b.csv": "click_time,channel,os,device,app,ip,click_id\n2026-05-12 05:00:00,100,,1,3,10,3\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, newline="")
    run = ingest_delivery(spark, f"{tmp_path}/clicks", f"{tmp_path}/scoring")
    got = sorted(
        tuple(v.replace(tzinfo=timezone.utc).timestamp() if isinstance(v, datetime) else v for v in row)
        for row in delivered_clicks(spark, run).collect()
    )
    assert got == [
        ("test", 1, 10, 3, 1, 13, 100, utc(4), None, None),
        ("test", 2, 10, 3, 1, 13, 100, utc(4), None, None),
        ("train", 1, 10, 3, 1, 13, 100, utc(4, 1), None, 0),
        ("train", 2, 4294967295, 3, 1, 13, 100, utc(5), utc(6), 1),
        ("train", 6, 11, 3, 1, 13, 7, utc(7), None, 1),
    ]
    reasons = {(row.text.strip(), row.reason) for row in delivery_quarantine(spark, run).collect()}
    assert reasons == {
        ("3,10,3,1,13,100,yesterday,,0", "click_time is no timestamp"),
        ("4,10,3,1,13", "5 fields, but 9 columns"),
        ("5,10,70000,1,13,100,2026-05-12 04:00:00,,0", "app out of range"),
        ("some text", "1 fields, but 9 columns"),
        ("2,7,13,1,3,11,,x,2026-05-12 07:00:00,7", "is_attributed not 0 or 1"),
        ("0,7,13,1.5,3,11,,x,2026-05-12 07:00:00,8", "device is no int"),
        ("0,7,13,1,3,11,,x,2026-05-12 07:00:00,", "click_seq is null"),
        ("click_seq,ip", "the file has no header with all columns"),
        ("9,10", "the file has no header with all columns"),
        ("2026-05-12 05:00:00,100,,1,3,10,3", "os is null"),
    }
    assert ingest_delivery(spark, f"{tmp_path}/clicks", f"{tmp_path}/scoring") == run


def test_landed_lines_are_stored_without_sorting_them_by_validity(spark, tmp_path):
    # lines made up for the test, one of them broken on purpose
    for log, schema in (("clicks", CLICK_LOG_SCHEMA), ("scoring", SCORING_LOG_SCHEMA)):
        (tmp_path / log).mkdir()
        values = {"click_time": "2026-05-11 10:00:00", "attributed_time": "", "is_attributed": "0"}
        good = ",".join(values.get(name, "1") for name in schema.names)
        (tmp_path / log / "a.csv").write_text("\n".join([",".join(schema.names), good, "x"]) + "\n")
    run = ingest_delivery(spark, str(tmp_path / "clicks"), str(tmp_path / "scoring"))
    assert delivered_clicks(spark, run).count() == 2 and delivery_quarantine(spark, run).count() == 2
    assert not [name for name in list_children(spark, f"{run}/click_log/lines") if "=" in name]
