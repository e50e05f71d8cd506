"""Reading log lines and text files. The corrupted lines here are made up for the tests."""

import gzip

import pytest

from storepulse.sources.deliveries import split_into_deliveries
from storepulse.sources.logs import ACCESS_LOG, BEHAVIOR_LOG, RECEIPT_LOG
from storepulse.sources.text_files import MAX_OFFSETS_PER_FILE, read_text_lines
from tests.support import make_log_lines_df, collect_sorted_rows, session_settings

EXPECTED_REJECTION_REASONS = {
    "1,2,3,pv,0": None,
    "+1,-2,0003,,9999999999": None,
    "-9223372036854775808,2,-2147483648,pv,-0": None,
    "0" * 50 + '1,2,3,pv,5,extra,"': None,
    "": "too_few_fields",
    "x,2,3,pv": "too_few_fields",
    "1;2;3;pv;5": "too_few_fields",
    ",2,3,pv,5": "bad_number",
    " 1,2,3,pv,5": "bad_number",
    "1,2.0,3,pv,5": "bad_number",
    "1,2,3,pv,5 ": "bad_number",
    "１,2,3,pv,5": "bad_number",
    "1,2,2147483648,pv,5": "bad_number",
    "9223372036854775808,2,3,pv,-5": "bad_number",
    "1,2,3,pv,-1": "bad_time",
    "1,2,3,pv,10000000000": "bad_time",
}


def test_malformed_lines_report_first_rejection_reason(spark):
    parsed_df = BEHAVIOR_LOG.parse(
        make_log_lines_df(spark, log=EXPECTED_REJECTION_REASONS)
    )
    assert (
        dict(collect_sorted_rows(parsed_df, "raw_line", "reason"))
        == EXPECTED_REJECTION_REASONS
    )


def test_text_fields_are_preserved_and_empty_fields_become_null(spark):
    events_df = RECEIPT_LOG.events(
        make_log_lines_df(spark, log=['007, "Card",5', " ,,6"])
    )
    assert collect_sorted_rows(events_df) == [
        (1, "log", "007", ' "Card"', 5),
        (2, "log", " ", None, 6),
    ]


def test_access_log_timestamps_are_converted_to_utc(spark):
    line = '10.4.0.17 - - [01/Jan/1970:08:15:09 +0800] "GET /item/42?a?b HTTP/1.1" 200 - more'
    invalid_lines = [
        line.replace("01/Jan", "32/Jan"),
        line.replace("+08", "+09"),
        line[:-7],
    ]
    lines_df = make_log_lines_df(spark, log=[line, *invalid_lines])
    assert collect_sorted_rows(ACCESS_LOG.events(lines_df)) == [
        (1, "log", "10.4.0.17", 909, "GET", "/item/42", "a?b", 200, None)
    ]
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            ACCESS_LOG.parse(lines_df), "seq", "reason"
        )
    ]
    assert reasons == [None, "bad_time", "bad_time", "bad_form"]


def test_text_lines_are_identified_by_path_and_byte_offset(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a\n\nc")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("é\r\nd\r\n".encode()))
    lines = collect_sorted_rows(read_text_lines(spark, str(tmp_path)))
    assert sorted(
        (name, seq % MAX_OFFSETS_PER_FILE, line) for seq, name, line in lines
    ) == [
        (f"file://{tmp_path}/packed.csv.gz", 0, "é"),
        (f"file://{tmp_path}/packed.csv.gz", 4, "d"),
        (f"file://{tmp_path}/plain.csv", 0, "a"),
        (f"file://{tmp_path}/plain.csv", 2, ""),
        (f"file://{tmp_path}/plain.csv", 3, "c"),
    ]
    assert len({seq for seq, _, _ in lines}) == 5


@pytest.mark.parametrize(("mark", "ending"), [("", "\n"), ("\ufeff", "\r\n")])
def test_input_splits_preserve_lines(spark, tmp_path, mark, ending):
    input_lines = ["é" * (i % 4) if i != 700 else "x" * 999 for i in range(1, 1_500)]
    (tmp_path / "a large.csv").write_bytes((mark + ending.join(input_lines)).encode())
    unsplit_rows = collect_sorted_rows(read_text_lines(spark, str(tmp_path)))
    assert [line for _, _, line in unsplit_rows] == input_lines
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "331",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "30",
    }
    with session_settings(spark, small_split_settings):
        lines_df = read_text_lines(spark, str(tmp_path))
        assert collect_sorted_rows(lines_df) == unsplit_rows
        assert collect_sorted_rows(lines_df.filter("raw_line = 'é'")) == [
            row for row in unsplit_rows if row[2] == "é"
        ]


def test_deliveries_contain_each_row_once_in_order(spark):
    df = spark.range(90).selectExpr("nullif(id, 50) AS seq")
    deliveries = [
        collect_sorted_rows(delivery)
        for delivery in split_into_deliveries(df, "seq", 3)
    ]
    assert len(deliveries) == 3 and all(
        25 <= len(delivery) <= 35 for delivery in deliveries
    )
    assert [row for delivery in deliveries for row in delivery] == collect_sorted_rows(
        df
    )


def test_deliveries_are_written_with_session_settings(spark):
    df = spark.range(5).toDF("seq")
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        settings = spark.conf.getAll
        (delivery_df,) = split_into_deliveries(df, "seq", 1)
        assert spark.conf.getAll == settings
    assert collect_sorted_rows(delivery_df) == collect_sorted_rows(df)
    assert all(name.endswith(".gz.parquet") for name in delivery_df.inputFiles())
    assert spark.catalog.listTables("global_temp", "storepulse_*") == []
