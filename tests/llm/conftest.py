import os
import tempfile

import pytest


@pytest.fixture
def table(spark):
    """Writes rows as a table in a new folder and returns the folder."""
    def write(rows, schema, name="documents"):
        base = tempfile.mkdtemp(prefix="kvflow-test-")
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, f"{name}.parquet"))
        return base
    return write
