import pytest

from tests.llm.corpus import (
    DOCUMENT,
    make_documents_df,
    make_edge_case_documents,
    read_sample_rows,
)
from tests.rows import records


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, spark, sample_dir, tmp_path_factory):
    """Return a data directory and its document rows. The "odd" and "empty" tables also have conflicting columns."""
    if request.param == "sample":
        return sample_dir, read_sample_rows(sample_dir)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs_df = make_documents_df(
        spark, make_edge_case_documents() if request.param == "odd" else []
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    return data_dir, records(docs_df.select(*DOCUMENT.names))
