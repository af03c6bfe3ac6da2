import os
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lexirank-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


# Arrow schemas matching the library's table schemas, for building small tables.
ARROW = {
    "lang_folders": pa.schema([("folder_id", pa.int64()), ("folder_name", pa.string()),
                               ("subfolders", pa.list_(pa.string())), ("created_at", pa.timestamp("us", tz="UTC"))]),
    "text_files": pa.schema([("file_id", pa.int64()), ("folder_id", pa.int64()), ("rel_path", pa.string()),
                             ("file_name", pa.string()), ("size_bytes", pa.int64()),
                             ("modified_at", pa.timestamp("us", tz="UTC"))]),
    "text_lines": pa.schema([("file_id", pa.int64()), ("line_no", pa.int32()), ("text", pa.string())]),
    "file_events": pa.schema([("event_id", pa.int64()), ("file_id", pa.int64()), ("rel_path", pa.string()),
                              ("action", pa.string()), ("event_time", pa.timestamp("us", tz="UTC")),
                              ("received_at", pa.timestamp("us", tz="UTC"))]),
    "analysis_runs": pa.schema([("run_id", pa.int64()), ("submitted_at", pa.timestamp("us", tz="UTC")),
                                ("languages", pa.list_(pa.string())), ("exclude_substrings", pa.list_(pa.string())),
                                ("length_unit", pa.string())]),
    "junk_substrings": pa.schema([("term_id", pa.int64()), ("term", pa.string()),
                                  ("added_at", pa.timestamp("us", tz="UTC"))]),
    "documents": pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string()),
                            ("source", pa.string()), ("n_chars", pa.int64())]),
}


def write_table(folder, name, rows, file_name=None):
    """Write ``rows`` (list of dicts) as one Parquet file ``<name>.parquet`` in ``folder``."""
    schema = ARROW[name]
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(str(folder), file_name or f"{name}.parquet"))


@pytest.fixture
def table_writer():
    return write_table
