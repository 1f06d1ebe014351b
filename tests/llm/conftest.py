"""Shared dataset fixtures for the training-data operator tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to synthetic tables with null, blank, repetitive and unusual texts, and malformed URLs."""
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c\n \n \na b c\n#1 <b> & 5%",
        "ha " * 80,
        *(generate_text(seed % 9, 60) for seed in range(12)),
    ]
    sources = [None, "", "Z", "a", "é", "\U0001f600", "\uffff"]
    urls = [
        None,
        "",
        "net/es/",
        "://",
        "x://NET/es/",
        "http://example.com",
        "http://WWW.Example.com/en/?a=/#b",
    ]
    urls += [
        "http://É.net/fr/1",
        "http://notexample.com/en/",
        "http://a.net:80/es/",
        "http://a.org?u=x://b.net/es/",
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[(i - 3, text, sources[i % 7]) for i, text in enumerate(texts)],
        labels=[(1, 1, 0), (2, None, None), (9, 0, 1), (777, 1, 1)],
        benchmark=[
            (10, "ONE"),
            (9, "one, two!"),
            (2, generate_text(3, 25)),
            (3, None),
            (4, "..."),
            (5, "ha " * 12),
        ],
        pages=[(i, url, None if i % 3 else "<p>Text") for i, url in enumerate(urls)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"))
