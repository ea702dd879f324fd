import pytest


@pytest.fixture()
def table(spark):
    """A table from rows and a schema in words."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
