"""The declared table schemas match the stored tables."""

import os

import pytest

from lexirank.sources import tables


@pytest.mark.parametrize("name", sorted(tables.SCHEMAS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_declared_schema_matches_files(spark, data_dir, scale, name):
    stored = spark.read.parquet(tables.table_path(os.path.join(data_dir, scale), name)).schema
    declared = tables.SCHEMAS[name]
    assert [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in declared]
