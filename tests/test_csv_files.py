import os
import tempfile

import pytest

from growthlens.sources import csv_files, landing, upload


def _write(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


HEADER = "event_id,user_id,session_id,event_type,event_timestamp,product_id,category,revenue,device_type,country"


def test_landing_csv_lines_are_numbered_and_parsed(spark):
    folder = tempfile.mkdtemp(prefix="landing-csv-")
    # Made-up landing lines, including a quoted comma, blanks and malformed values.
    _write(folder, "events_20250301.csv", [
        HEADER,
        '1,usr_1,s1,page_view,2025-03-01T10:00:00Z,SKU-1,"Home, Garden",,mobile,DE',
        "2,usr_2,s2,purchase,2025-03-01 11:00:00+02:00,SKU-2,Audio,12.50,desktop,FR",
        "evt-3,usr_3,s3,page_view,2025-03-01 12:00:00,,,,,",
        "4,,s4,checkout,01/03/2025 10:00,SKU-4,Toys,N/A,tablet,US",
    ])
    _write(folder, "events_20250302.csv", [HEADER, "2,usr_2,s2,purchase,2025-03-02T09:00:00Z,SKU-2,Audio,13.00,desktop,FR"])
    lines = csv_files.read_event_csv(spark, folder).orderBy("file_name", "line_no").collect()
    assert [(os.path.basename(r.file_name), r.line_no) for r in lines] == [
        ("events_20250301.csv", 2), ("events_20250301.csv", 3), ("events_20250301.csv", 4),
        ("events_20250301.csv", 5), ("events_20250302.csv", 2)]
    assert lines[0].category == "Home, Garden" and lines[0].revenue is None
    df = csv_files.read_event_csv(spark, folder)
    reasons = {r.line_no: r.reason for r in landing.quarantine(df).collect()}
    assert reasons == {4: "bad_event_id", 5: "missing_field"}
    assert {r.reason for r in lines} == {None, "bad_event_id", "missing_field"}
    rows = {r.event_id: r for r in landing.accepted(df).collect()}
    assert rows[1].category == "Home, Garden" and rows[1].revenue is None and rows[1].country == "DE"


def test_line_numbers_survive_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="split-csv-")
    _write(folder, "big.csv", [HEADER] + [f"{i},u{i},s{i},page_view,2025-03-01T10:00:00Z,,,,," for i in range(20000)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 1
        df = csv_files.read_event_csv(spark, folder)
        bad = df.where(~(df.line_no == df.event_id.try_cast("long") + 2)).count()
        assert bad == 0 and df.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_upload_csv_reads_one_upload_per_file(spark):
    folder = tempfile.mkdtemp(prefix="upload-csv-")
    # Made-up upload file.
    _write(folder, "upl_demo.csv", ["user_id,group_name,converted,order_value,session_duration_sec",
                                    "u1,control,1,20.00,30", "u2,treatment,0,,12", "u3,treatment,yes,5,1"])
    raw = csv_files.read_upload_csv(spark, folder)
    assert {r.upload_id for r in raw.collect()} == {"upl_demo"}
    parsed = upload.parse_upload(raw).collect()
    assert sorted(r.line_no for r in parsed) == [2, 3]


def test_each_file_goes_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="header-csv-")
    os.makedirs(os.path.join(folder, "day 1+"))
    # Made-up result files: reordered columns, an extra one, CRLF, quotes, a cut-off and an overlong line.
    with open(os.path.join(folder, "day 1+", "a.csv"), "w", newline="") as f:
        f.write("order_value,note,converted,group_name,user_id\r\n"
                '12.50,"a ""b"", c",1,"control",u1\r\n\r\n,,0,treatment,u2\r\n5,x,1\r\n1,,1,control,u3,more')
    _write(folder, "b.csv", ["user_id,grp,converted,order_value", "u1,control,1,2"])
    _write(folder, "c.csv", ["user_id,group_name,converted,order_value,assigned_at", "u1,control,1,3.5,2025-03-01 10:00:00",
                             "u2,control,1,NaN,soon"])
    rows = [tuple(r)[:6] for r in csv_files.read_ab_csv(spark, folder).orderBy("file_name", "line_no").collect()]
    assert rows == [("c.csv", 2, "u1", "control", 1, 3.5), ("day 1+/a.csv", 2, "u1", "control", 1, 12.5),
                    ("day 1+/a.csv", 4, "u2", "treatment", 0, None)]
    assert {tuple(r) for r in csv_files.unparsed_ab_lines(spark, folder).collect()} == {("c.csv", 1), ("day 1+/a.csv", 2)}
    missing = csv_files.missing_columns(spark, folder, ["user_id", "group_name"]).collect()
    assert [(r.file_name, r.missing) for r in missing] == [("b.csv", ["group_name"])]
    with pytest.raises(ValueError, match="b.csv: group_name"):
        csv_files.read_upload_csv(spark, folder)
