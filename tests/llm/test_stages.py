"""Test resuming a multi-stage pipeline and rejecting output directories with stale or unrelated contents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reqwatch.llm.stages import run_resumably
from tests.llm.corpus import DOCUMENT, make_document_rows
from tests.rows import collect_sorted_tuples, write_parquet
from tests.support import dying_before_move


class CountingPipeline:
    """A test pipeline in which each stage appends its name to the text column and counts its runs."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.output = folder / "output"
        self.runs = Counter()
        self.store(["x", None])

    def store(self, texts):
        write_parquet(
            self.folder / "documents.parquet", make_document_rows(texts), DOCUMENT
        )

    def run(self, stage_names="abc"):
        stages = [(name, self._appending(name)) for name in stage_names]
        return collect_sorted_tuples(
            run_resumably(self.spark, stages, str(self.folder), str(self.output)),
            "doc_id",
            "text",
        )

    def _appending(self, name):
        def stage(spark, docs_df, data_dir):
            self.runs[name] += 1
            return docs_df.withColumn("text", F.concat("text", F.lit(name)))

        return stage


@pytest.fixture
def chain(spark, tmp_path):
    return CountingPipeline(spark, tmp_path)


def test_resumes_after_last_completed_stage(chain):
    with dying_before_move(lambda target: target.endswith("/b")):
        chain.run()
    assert chain.run() == chain.run() == [(0, "xabc"), (1, None)]
    assert chain.runs == {"a": 1, "b": 2, "c": 1}


def test_rejects_existing_output_when_stages_or_input_change(chain):
    chain.run("a")
    with pytest.raises(FileExistsError):
        chain.run("ab")
    chain.store(["other", "texts", "now"])
    with pytest.raises(FileExistsError):
        chain.run("a")


def test_rejects_stage_output_when_upstream_output_is_missing(chain):
    chain.run("ab")
    (chain.output / "a").rename(chain.folder / "taken-out")
    with pytest.raises(FileExistsError, match="not all the stages before it"):
        chain.run("ab")


def test_does_not_modify_output_directory_with_unrelated_contents(chain):
    (chain.output / "a").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        chain.run()
    assert [entry.name for entry in chain.output.iterdir()] == ["a"]


def test_empty_corpus_produces_empty_tables(chain):
    chain.store([])
    assert chain.run("ab") == []
