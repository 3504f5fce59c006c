import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])
