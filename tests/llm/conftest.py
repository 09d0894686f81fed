import pytest

from tests.llm.corpus import build_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_texts(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_texts"), build_edge_case_corpus())


@pytest.fixture(scope="session")
def odd_texts_rearranged(spark, tmp_path_factory) -> str:
    """The edge-case corpus with each table's rows reversed and split across three files."""
    tables = {name: rows[::-1] for name, rows in build_edge_case_corpus().items()}
    return write_corpus(tmp_path_factory.mktemp("rearranged"), tables, n_files=3)


@pytest.fixture(scope="session")
def no_texts(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_texts"), {})
