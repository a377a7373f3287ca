"""Test the corpus reports against their reference SQL. The pages built here are synthetic."""

import pytest

from reqwatch.llm import plans, plans_sql
from tests.llm.corpus import PAGE, generate_text, read_sample_rows
from tests.rows import write_parquet
from tests.support import assert_matches_sql


def test_quality_verdicts(spark, corpus):
    data_dir, _ = corpus
    assert_matches_sql(
        plans.quality_verdicts(spark, data_dir),
        plans_sql.QUALITY_VERDICTS_SQL,
        data_dir,
    )


def test_exact_copies(spark, corpus):
    data_dir, _ = corpus
    assert_matches_sql(
        plans.exact_copies(spark, data_dir), plans_sql.EXACT_COPIES_SQL, data_dir
    )


@pytest.mark.parametrize("data", ["sample", "copies"])
def test_archived_pages(spark, sample_dir, tmp_path, data):
    bodies = [None, "", "x" * 99, "é" * 50, generate_text("page", 300)] * 3
    duplicate_pages = [
        {"page_id": -i, "url": None, "html": html} for i, html in enumerate(bodies)
    ]
    write_parquet(
        tmp_path / "pages.parquet",
        read_sample_rows(sample_dir, "pages") if data == "sample" else duplicate_pages,
        PAGE,
    )
    assert_matches_sql(
        plans.archived_pages(spark, str(tmp_path)),
        plans_sql.ARCHIVED_PAGES_SQL,
        str(tmp_path),
    )
