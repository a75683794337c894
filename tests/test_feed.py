import csv
import io
from itertools import product

from pyspark.sql.types import StructType

from txnrisk.jobs.ingest import ingest_feed, merge_feed, read_feed_files
from txnrisk.operators.upsert import ACTION, upsert
from txnrisk.sources.feed import validate_feed
from txnrisk.sources.formats import create_small_table
from txnrisk.sources.outputs import JobOutput, read_output
from txnrisk.sources.tables import FEED_LINES, TRANSACTIONS

# Synthetic lines, each with a different defect, mapped to the expected rejection reason.
BAD_LINES = {
    "": "malformed",
    "id,name,x,flag": "malformed",
    "1,a,2": "malformed",
    "1,a,2,0,": "malformed",
    '1,"a,2,0': "malformed",
    '1,a,2,"0': "malformed",
    "1,a,2d,0": "malformed",
    "1,a,NaN,0": "malformed",
    "1,a, 2,0": "malformed",
    "+1,a,2,0": "malformed",
    "1,a,2,1.0": "malformed",
    '1,"' + 'a""' * 50_000: "malformed",
    "1,a,1e999,0": "number out of range",
    "1,a,2,2147483648": "number out of range",
    "9223372036854775808,a,2,0": "number out of range",
    ",a,2,0": "no id",
    '"",a,2,0': "no id",
}


def run_feed_check(spark, raw_lines):
    records = [(i, "a.Csv", i + 2, line) for i, line in enumerate(raw_lines)]
    lines_df = create_small_table(spark, records, FEED_LINES.schema.toDDL())
    return validate_feed(
        lines_df, StructType.fromDDL("id long, name string, x double, flag int"), "id"
    )


def test_bad_lines_are_quarantined_with_reason(spark):
    feed = run_feed_check(spark, BAD_LINES)
    assert feed.records.isEmpty()
    assert dict(feed.bad_lines.select("line_text", "problem").collect()) == BAD_LINES


def test_csv_writer_output_round_trips(spark):
    names = [
        "".join(chars)
        for length in range(5)
        for chars in product('a ,"\\', repeat=length)
    ]
    records = [
        (-i, name or None, [None, 1e-7, -2.5][i % 3], [None, 1][i % 2])
        for i, name in enumerate(names)
    ]
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerows(records)
    parsed = run_feed_check(spark, buffer.getvalue().splitlines()).records.collect()
    assert [row[1:] for row in sorted(parsed)] == records * 2


def test_merge_preserves_special_characters_in_merchant(spark, tmp_path):
    names = ["a\0b", "\0", "\uffff", "a\uffff", 'x"\0', "\ufeffa\r"]
    fields = [*names, '"\0,""\uffff"']
    records = [
        (i, "a.csv", i + 2, f"{i},,,{field},1.5,,,,,,1")
        for i, field in enumerate(fields)
    ]
    lines_df = create_small_table(spark, records, FEED_LINES.schema.toDDL())
    target = create_small_table(spark, [(0, *[None] * 10)], TRANSACTIONS.schema.toDDL())
    with JobOutput(spark, "merge", tmp_path) as output:
        merged = (
            merge_feed(target, lines_df, output)
            .select("txn_id", "merchant", "amount")
            .collect()
        )
    assert sorted(merged) == [
        (i, name, 1.5) for i, name in enumerate([*names, '\0,"\uffff'])
    ]


def test_directory_ingestion_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "delivery"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "monday.csv").write_text("header\n1,,,shop,9.5,,,,,,0\ncut off\n")
    (input_dir / "tuesday.json").write_text("{}\n")
    for _ in range(2):
        with JobOutput(spark, "ingest", output_dir) as output:
            records = ingest_feed(read_feed_files(spark, input_dir), output)
    assert records.select("line_id", "txn_id", "amount").collect() == [(2, 1, 9.5)]
    quarantine = read_output(spark, output_dir, "quarantine").collect()
    assert quarantine == [(3, "monday.csv", 3, "cut off", "malformed")]
    assert read_output(spark, output_dir, "refused_files").collect() == [
        ("tuesday.json", 1)
    ]


def test_upsert_replaces_entire_row_with_latest_version_and_is_idempotent(spark):
    target = create_small_table(spark, [(1, "old"), (2, "old")], "id long, note string")
    changes = [(9, 2, None), (8, 2, "overruled"), (7, 3, "new")]
    changes = create_small_table(spark, changes, "version long, id long, note string")
    first_result = upsert(target, changes, "id", "version")
    second_result = upsert(first_result.drop(ACTION), changes, "id", "version")
    expected = [(1, "old", "kept"), (2, None, "updated"), (3, "new", "inserted")]
    assert sorted(first_result.collect()) == expected
    assert sorted(second_result.drop(ACTION).collect()) == [
        (1, "old"),
        (2, None),
        (3, "new"),
    ]
