"""Build a training mix from a raw corpus: clean, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All stages preserve
their input columns, and the last one adds ``epoch``. Stages that can modify the text recompute ``n_chars``.

The first stage drops null and empty texts, and the second drops duplicate rows. Null ids and sources, extra columns
and empty tables pass through all stages, as documented on each operator.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.llm.credentials import redact_secrets
from hazemart.llm.decontamination import drop_contaminated
from hazemart.llm.mixing import mix_sources
from hazemart.llm.quality_rules import apply_quality_rules
from hazemart.llm.queries import TRAINING_MIX
from hazemart.llm.simhash import drop_near_duplicates
from hazemart.scratch import materialize_with_cleanup
from hazemart.session import build_session
from hazemart.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines, and drop documents that are short, repetitive or mostly boilerplate."""
    return _refresh_char_count(apply_quality_rules(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark table in the data directory."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, without dropping any documents."""
    return _refresh_char_count(redact_secrets(docs))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and epoch, so that each source has exactly its target share of the words."""
    return _refresh_char_count(mix_sources(docs, TRAINING_MIX))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scans", secret_scans),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Each intermediate result is deleted once the next is written, so the shared directory never holds more than two.
    """
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream, (_, last_stage) = stages
    return materialize_with_cleanup(
        spark, lambda: last_stage(spark, _run_stages(upstream, spark, sf_dir), sf_dir)
    )


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into a training mix."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
