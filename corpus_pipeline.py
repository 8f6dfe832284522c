"""Five-stage pipeline that turns raw documents into a shuffled training mixture.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT [--work FOLDER]

``CORPUS`` contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage reads the previous
stage's full output and persists its own, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation, returns empty output for empty input, and
passes extra columns through unchanged regardless of name, except for the two columns that mixing adds.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.mixing import mix_sources
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.pii import redact_pii
from forecourt.llm.queries import read_table, toxicity_model
from forecourt.llm.toxicity import drop_toxic
from forecourt.session import start_session
from forecourt.sources.files import StoragePath
from forecourt.sources.scratch import create_scratch_dir
from forecourt.sources.stages import StageStore, content_digest


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored >= 0.5 by a classifier trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of any duplicate rows.

    Documents are linked when their five-word shingle similarity is at least 80%. Null and empty texts,
    and rows without an id, are never clustered and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match a benchmark item, including their duplicate rows. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars`` if present. All rows are kept; null texts are unchanged."""
    redacted_df = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    length = coalesce(
        F.length("text").cast(docs.schema["n_chars"].dataType), col("n_chars")
    )
    return redacted_df.withColumn("n_chars", length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output.

    Stage outputs are written to ``work_dir``, by default a new shared directory. Passing the directory of an
    interrupted run resumes after its last completed stage; one built from different documents is rejected.
    """
    work_path = StoragePath(spark, work_dir or create_scratch_dir(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    if work_dir:
        (digest,) = docs.agg(content_digest(docs.columns)).first()
        if StageStore(work_path).value("documents", lambda: digest) != digest:
            raise ValueError(f"{work_dir} holds the stages of other documents")
    for name, stage in STAGES:
        attempts = [
            work_path / name / attempt for attempt in (work_path / name).names()
        ]
        stage_output = next(
            (attempt for attempt in attempts if (attempt / "_SUCCESS").exists()), None
        )
        if stage_output is None:
            stage_output = work_path / name / f"attempt-{len(attempts)}"
            stage(spark, docs, sf_dir).write.parquet(stage_output.path)
        docs = spark.read.parquet(stage_output.path)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and mix a corpus for training."
    )
    parser.add_argument(
        "corpus", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    parser.add_argument(
        "--work",
        help="a shared folder for the stages' results, from which a stopped run resumes",
    )
    args = parser.parse_args(argv)
    mixture_df = run(start_session(), args.corpus, args.work)
    mixture_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
