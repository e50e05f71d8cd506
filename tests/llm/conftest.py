import os

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_labelled_rows,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def labelled_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("labelled"), *generate_labelled_rows())
