from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, column
from txnrisk.operators.woe import fit_woe, load_woe, save_woe
from txnrisk.sources.batches import list_completed_batches, read_batches, write_batch
from txnrisk.sources.formats import load_table, save_table, create_small_table
from txnrisk.sources.outputs import JobOutput, list_completed_outputs, read_output
from txnrisk.sources.tables import TRANSACTIONS
from txnrisk.sources.workspace import CHECKPOINT_DIR, ScratchTable, get_shared_folder

# Synthetic edge-case strings that commonly break text formats.
TEXTS = [
    " a ",
    " ",
    "\t",
    "a,b",
    '"',
    '""',
    'a""b',
    '"a"',
    "\\",
    'a\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
]
TEXTS += ["\n", "NULL", "\\N", "#a", "\ufeffa", "a\0b", "霜🛒", "x" * 5_000, None]


@pytest.mark.parametrize("name", ["table.CSV", "table.Parquet"])
def test_save_table_overwrites_and_round_trips(spark, tmp_path, name):
    records = [(2**62 + n, text, 0.1**n) for n, text in enumerate(TEXTS)]
    df = create_small_table(spark, records, "id long, text string, x double")
    save_table(spark.range(3), tmp_path / name)
    save_table(df, tmp_path / name)
    assert sorted(load_table(spark, tmp_path / name, df.schema).collect()) == records


def test_rejects_unsupported_suffixes(spark, tmp_path):
    with pytest.raises(ValueError, match="Unsupported suffix"):
        save_table(spark.range(1), tmp_path / "table.json")
    with pytest.raises(ValueError, match="Unsupported suffix"):
        load_table(spark, tmp_path / "table.csv.tmp")


def test_csv_load_infers_schema_and_rejects_missing_columns(spark, tmp_path):
    path = tmp_path / "few.csv"
    path.write_text("txn_id,amount\n1,2.5\n")
    assert load_table(spark, path).dtypes == [("txn_id", "int"), ("amount", "double")]
    with pytest.raises(
        ValueError, match="Missing required columns: credit_card_number"
    ):
        load_table(spark, path, TRANSACTIONS.schema)


def test_save_table_does_not_overwrite_external_files_or_its_input(spark, tmp_path):
    external_path = tmp_path / "notes.csv"
    input_path = tmp_path / "own.parquet"
    external_path.write_text("precious")
    save_table(spark.range(3), input_path)
    for path in (external_path, input_path):
        with pytest.raises(FileExistsError):
            save_table(load_table(spark, input_path), path)
    assert (
        external_path.read_text() == "precious"
        and load_table(spark, input_path).count() == 3
    )


def test_woe_encoding_round_trips(spark, tmp_path):
    records = [(text, n % 2) for n, text in enumerate([*TEXTS, ""])]
    encoding = fit_woe(
        create_small_table(spark, records, "merchant string, is_fraud int"), "merchant"
    )
    save_woe(encoding, tmp_path / "woe")
    assert_same_rows(
        load_woe(spark, tmp_path / "woe", "merchant"), encoding, tolerance=0
    )


def test_interrupted_job_output_is_unreadable_until_rerun(spark, tmp_path):
    with JobOutput(spark, "job", tmp_path) as output:
        output.save_all({"kept": spark.range(1), "obsolete": spark.range(1)})
    with pytest.raises(InterruptedError), JobOutput(spark, "job", tmp_path) as output:
        output.save("kept", spark.range(2))
        raise InterruptedError
    with pytest.raises(FileNotFoundError, match="No finished run"):
        read_output(spark, tmp_path, "kept")

    with JobOutput(spark, "job", tmp_path) as output:
        output.save("kept", spark.range(3))
    assert list_completed_outputs(spark, tmp_path) == ["kept.parquet"]
    assert read_output(spark, tmp_path, "kept").count() == 3


def test_interrupted_batch_is_ignored_until_rewritten(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No finished batch"):
        read_batches(spark, tmp_path)
    for batch_id in (-1, 2, 10):
        write_batch(spark.range(batch_id, batch_id + 1), tmp_path, batch_id)
    with pytest.raises(PySparkException, match="stopped"):
        write_batch(
            spark.range(9).filter("id < 8 OR raise_error('stopped')"), tmp_path, 11
        )
    assert list_completed_batches(spark, tmp_path) == [-1, 2, 10]
    write_batch(spark.range(11, 12), tmp_path, 11)
    assert column(read_batches(spark, tmp_path), "id", "id") == [-1, 2, 10, 11]


def test_scratch_table_uses_shared_folder_and_drops_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    paths_before = set(shared_dir.iterdir())
    table = ScratchTable(spark.range(3))
    assert all(file.startswith(shared_dir.as_uri()) for file in table.rows.inputFiles())
    table.drop()
    assert set(shared_dir.iterdir()) == paths_before


@pytest.mark.parametrize("master", ["yarn", "spark://example:7077"])
def test_shared_folder_has_no_local_fallback_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
