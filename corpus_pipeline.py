"""Build a training mix from raw documents: filter, deduplicate, decontaminate and interleave.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the output of the previous one. All stages preserve their input columns, and
the last also adds the training order. Every stage processes texts without truncation, passes extra
columns through, and returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.decontamination import drop_contaminated
from marketframe.llm.frames import unique_column_name
from marketframe.llm.line_dedup import remove_repeated_chunks
from marketframe.llm.mixing import mix_sources, compute_temperature_weights
from marketframe.llm.quality import keep_good_documents
from marketframe.llm.queries import MIN_QUALITY_SCORE, train_quality_model, read_table
from marketframe.llm.simhash import drop_near_duplicates
from marketframe.session import build_session
from marketframe.storage.results import require_same_input, write_result
from marketframe.workspace import new_work_folder

MIN_RETAINED_RATIO = 0.5


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop low-scoring documents.

    Scores depend only on the text (null is treated as empty), so duplicate rows are kept or dropped
    together. If no document has a label, all are kept.
    """
    return keep_good_documents(
        docs, train_quality_model(spark, docs, sf_dir), MIN_QUALITY_SCORE
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update `n_chars` and drop documents that lose most of their text.

    Such documents are reduced to fragments that the next stage could not match to their originals.
    Null and empty texts are kept. Each chunk is retained in the document with the lowest id (nulls
    last), and duplicate rows are not deduplicated against each other.
    """
    removed_col = unique_column_name(docs, "_removed")
    original_length_col = unique_column_name(docs, "_before")
    is_modified = F.col(removed_col) > 0
    return (
        remove_repeated_chunks(
            docs.withColumn(original_length_col, F.length("text")),
            count_column=removed_col,
        )
        .filter(
            ~is_modified
            | (F.length("text") >= MIN_RETAINED_RATIO * F.col(original_length_col))
        )
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .drop(removed_col, original_length_col)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null and empty texts form one group. Null ids sort last, and at most one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`.

    Matching uses only the text. Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, weighting each by the square root of its document count.

    The output size is the input size rounded up to a full block, so small sources are oversampled
    and a dominant one is undersampled. Null is treated as its own source, and duplicate rows are
    counted separately.
    """
    return mix_sources(docs, compute_temperature_weights(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix.

    Each stage is written to `<output>/<stage>` as Parquet and read back for the next. An interrupted
    run resumes after its last completed stage when given the same `output` and input.
    """
    output = output or new_work_folder(spark, "corpus")
    require_same_input(
        spark,
        [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")],
        output,
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_result(spark, partial(stage, spark, docs, sf_dir), output, name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    args = parser.parse_args()
    print(
        run(build_session(), args.data_dir, args.output).count(), "documents in the mix"
    )


if __name__ == "__main__":
    main()
