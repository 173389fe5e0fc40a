from __future__ import annotations

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def corpus_dirs(sample_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "odd": corpora.write_tables(tmp_path_factory.mktemp("odd_corpus")),
        "empty": corpora.write_tables(
            tmp_path_factory.mktemp("empty_corpus"), empty=True
        ),
    }
