"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the previous stage's output and the corpus data directory. All but
the last preserve the input columns, regardless of their names. Empty input produces empty output.
Rows with the same ID and text are treated as one document and get the same result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockpulse.llm import (
    corpus,
    decontamination,
    document_model,
    mixing,
    quality,
    secret_scan,
    simhash,
)
from dockpulse.session import build_session
from dockpulse.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents using a classifier trained on the labels in ``sf_dir``.

    Null text is treated as empty, and a null source or language forms its own group.
    """
    model = document_model.fit(
        corpus.documents(spark, sf_dir), corpus.labels(spark, sf_dir)
    )
    rejected_df = quality.classify(docs, model).filter(~col("kept"))
    return corpus.drop_rejected(docs, rejected_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the smallest ID.

    Null and empty texts form a single cluster.
    """
    duplicates_df = simhash.near_duplicates(docs).filter(~col("representative"))
    return corpus.drop_rejected(docs, duplicates_df, keep_repeats=False)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null text are kept."""
    contamination_df = decontamination.find_contamination(
        docs, corpus.benchmark(spark, sf_dir)
    )
    return corpus.drop_rejected(docs, contamination_df.filter("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No rows are dropped."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sample in the mixture, with ``position`` giving the training order.

    Appends ``n_tokens``, ``weight``, ``epoch`` and ``position``, replacing any existing columns
    with those names. Texts without words are never sampled.
    """
    sampled_df = corpus.nest_rows(docs, keep_repeats=False).join(
        mixing.mix(docs), "key"
    )
    mix_columns = {
        name: col(name) for name in ("n_tokens", "weight", "epoch", "position")
    }
    return corpus.unnest_rows(sampled_df, **mix_columns)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the mixture in training order."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    args = parser.parse_args()
    with build_session("dockpulse corpus") as spark:
        run(spark, args.data).orderBy("position", "doc_id").write.parquet(args.output)


if __name__ == "__main__":
    main()
