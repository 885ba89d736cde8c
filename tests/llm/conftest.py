import pytest

from tests.llm.samples import EDGE_CASE_ROWS, make_docs_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_docs_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs_df(spark, [])


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test with both small-input and large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
