"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with their columns unchanged.
See each operator for how it handles nulls, duplicate rows and empty input.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reqwatch.llm.exact_dedup import drop_exact_duplicates
from reqwatch.llm.mixing import mix_sources
from reqwatch.llm.packing import pack_documents
from reqwatch.llm.plans import read_table, with_checksums
from reqwatch.llm.quality import drop_rejected
from reqwatch.llm.simhash import drop_near_duplicates
from reqwatch.llm.stages import run_resumably
from reqwatch.session import build_session
from reqwatch.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return drop_rejected(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (SimHash of three-word shingles, linked by Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Upsampled documents are repeated with the same id."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a 2048-token sequence."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Pack a corpus, writing one table per stage. A rerun resumes after the last completed stage."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of the run to go on with"
    )
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reqwatch").setLevel(logging.INFO)
    run_resumably(build_session(), STAGES, options.data, options.output)


if __name__ == "__main__":
    main()
