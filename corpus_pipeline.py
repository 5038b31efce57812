"""From raw documents to packed training sequences, in five stages.

Each stage consumes the full output of the previous one. The first four preserve their input columns,
including any extra ones, and pass null ids and metadata through. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, size, struct, when

from auctionlake.llm.decontamination import find_benchmark_leaks
from auctionlake.llm.jobs import read_table
from auctionlake.llm.packing import pack_by_mixture
from auctionlake.llm.quality import co_train, score_quality
from auctionlake.llm.simhash import drop_near_duplicates
from auctionlake.llm.suffix_trees import remove_repeated_passages
from auctionlake.session import build_session, resolve_output_folder
from auctionlake.sources import folders


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the co-trained classifier rejects, including null and blank texts. Duplicate rows get the same result."""
    model = co_train(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(
            _select_with_row_struct(docs, "text", "source", "lang", "n_chars"), model
        )
        .filter("keep")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Duplicate rows share a cluster, as do all texts without words."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document, and drop documents left without words as a result.

    `n_chars` is recomputed for modified texts. All other rows are unchanged, including null and empty texts
    and rows that only duplicate another row with the same id.
    """
    row_without_text = col("row").withField("text", lit(""))
    cleaned = remove_repeated_passages(
        _select_with_row_struct(docs, "doc_id", "text").withColumn(
            "row", row_without_text
        ),
        13,
    )
    is_modified = size("removed") > 0
    n_chars = when(is_modified, length("text").cast("bigint")).otherwise(
        col("row.n_chars")
    )
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        cleaned.filter(~is_modified | (col("text") != ""))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept, and duplicate rows get the same result."""
    flagged = find_benchmark_leaks(
        _select_with_row_struct(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, returned as segments with their ids. A null text yields only its end token."""
    return pack_by_mixture(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    out_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Apply the stages to `documents.parquet` in `sf_dir` and return the packed pieces.

    Each stage is written as Parquet under its name in `out_dir`, by default a new folder in the shared
    one, and is read back for the next. Nothing that exists there is overwritten.

    With `resume`, a stopped run over the same input goes on after its last finished stage. A stage that it
    left half written is done again in a new folder, `<name>_attempt_2` and so on.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = resolve_output_folder(spark, out_dir)
    for name, stage in STAGES:
        path = (
            _resolve_attempt_path(spark, f"{folder}/{name}")
            if resume
            else f"{folder}/{name}"
        )
        if not (resume and folders.is_finished(spark, path)):
            stage(spark, docs, sf_dir).write.options(
                **folders.SUCCESS_MARKER_OPTIONS
            ).parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out_dir", help="the folder in which each stage is stored")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the last stage that is finished there",
    )
    args = parser.parse_args()
    segments = run(
        build_session(), args.data_dir, out_dir=args.out_dir, resume=args.resume
    )
    token_count, sequence_count = (
        segments.agg(F.sum("length"), F.max("sequence_id") + 1).fillna(0).first()
    )
    print(f"Packed {token_count:,} tokens into {sequence_count:,} sequences.")


def _resolve_attempt_path(spark: SparkSession, path: str) -> str:
    """Return the stage's first attempt path that is either complete or does not exist yet."""
    attempt_paths = itertools.chain(
        [path], (f"{path}_attempt_{attempt}" for attempt in itertools.count(2))
    )
    return next(
        candidate
        for candidate in attempt_paths
        if folders.is_finished(spark, candidate) or not folders.exists(spark, candidate)
    )


def _select_with_row_struct(docs: DataFrame, *names: str) -> DataFrame:
    """Select an operator's input columns plus the full row as a `row` struct, avoiding collisions with columns it adds."""
    return docs.select(*names, struct("*").alias("row"))


if __name__ == "__main__":
    main()
