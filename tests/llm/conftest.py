import pytest

from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def odd_documents(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
