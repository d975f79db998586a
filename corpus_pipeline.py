"""Build a training mix from raw documents: toxicity filtering, line dedup, near dedup, decontamination, mixing.

Each stage consumes the previous stage's output. All but the last preserve their input columns, including extra
ones. Null texts pass every filter, and empty input yields empty output; see each operator for further details.

Run it as `python corpus_pipeline.py DATA OUTPUT`, or with `spark-submit` on a cluster.
"""

import sys
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.llm.command import run_command
from loglantern.llm.decontamination import drop_contaminated
from loglantern.llm.frames import unpack_row
from loglantern.llm.line_dedup import drop_common_lines
from loglantern.llm.mixing import mix_sources
from loglantern.llm.near_duplicates import drop_near_duplicates
from loglantern.llm.tables import read_corpus_table
from loglantern.llm.toxicity import drop_toxic, train_toxicity_model
from loglantern.plans.scratch import materialize, scratch_folder, write_and_reload


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents in `sf_dir` and drop the documents it flags."""
    model = train_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def without_common_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines found in ten or more documents, update `n_chars`, and drop documents that become blank."""
    stripped = drop_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_modified = F.col("n_dropped") > 0
    length = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    return unpack_row(
        stripped.filter(~is_modified | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=length,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs, threshold=0.8)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixed_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample a training mix that downweights the largest sources; `position` gives the training order."""
    return mix_sources(docs).filter("in_mix").drop("in_mix")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_common_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with scratch_folder(spark, "stages") as scratch_dir:
        for name, stage in filter_stages:
            docs = write_and_reload(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn the raw documents of a data folder into a training mix."
    )
    sys.exit(run_command(parser, lambda args: run))
