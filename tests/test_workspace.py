"""Tests that intermediate results are written to shared cluster storage and cleanup removes only their directory."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

from martwright.workspace import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    get_shared_folder,
    short_lived_scratch,
)


def first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert first_input_file(materialized_df).is_relative_to(
        spark.conf.get(CHECKPOINT_DIR_SETTING)
    )
    assert materialized_df.count() == 5


def test_shared_folder_falls_back_to_warehouse_dir():
    spark = Mock()
    spark.conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    spark.sparkContext.getCheckpointDir.return_value = None
    assert get_shared_folder(spark) == "hdfs:///warehouse/scratch"


def test_scratch_cleanup_removes_only_files_written_inside_context(spark):
    persistent_file = first_input_file(materialize(spark.range(5), "numbers"))
    with short_lived_scratch(spark):
        temp_file = first_input_file(materialize(spark.range(5), "numbers"))
        assert temp_file.exists()
    assert persistent_file.exists()
    assert not temp_file.exists()
