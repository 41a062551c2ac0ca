"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR STORE_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import stages
from cohortwise.llm.tables import read_corpus_table
from cohortwise.session import build_session
from cohortwise.sources.scratch import materialize, workspace

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("simhash_near_dedup", stages.deduplicate),
    ("benchmark_decontamination", stages.decontaminate),
    ("source_mixing", stages.mix_sources),
    ("token_output", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir`` and return metadata for each stored document.

    Each stage's output is materialised as Parquet in the shared scratch directory and read by the
    next. The token store is written to ``store_dir``; without one, it lasts only until the
    application ends.
    """
    *selection_stages, (_, encode) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as scratch:
        for _, stage in selection_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(encode(spark, docs, sf_dir, store_dir), "stored-documents")


def main() -> None:
    """Run the pipeline from the command line and print the stored document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("store_dir", help="a new folder for the token store")
    args = parser.parse_args()
    stored_docs = run(build_session("corpus pipeline"), args.data_dir, args.store_dir)
    stored_docs.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
