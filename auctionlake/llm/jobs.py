"""Jobs that run each operator on the tables in a corpus directory, using production settings.

`data_dir` contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id,
quality, toxic), `benchmark.parquet` (item_id, text) and `pages.parquet` (page_id, url, html). The jobs
report scores and digests; call the operators directly to get texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from auctionlake.llm.columns import is_in_fold, text_or_empty
from auctionlake.llm.decontamination import find_benchmark_leaks
from auctionlake.llm.language import identify_language, train_language_model
from auctionlake.llm.packing import pack_by_mixture
from auctionlake.llm.quality import co_train_and_score
from auctionlake.llm.resampling import (
    sample_by_weight,
    fit_log_ratios,
    compute_importance_weights,
)
from auctionlake.llm.secret_scan import RULES, find_secrets
from auctionlake.llm.simhash import near_duplicate_groups
from auctionlake.llm.spelling import count_words, group_spellings, extract_words
from auctionlake.llm.suffix_array import remove_repeated_bytes
from auctionlake.llm.suffix_trees import remove_repeated_passages
from auctionlake.llm.toxicity import learn_lexicon, score_toxicity
from auctionlake.llm.wrappers import extract_main_text

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, and cap the session's Arrow batches at about 10 MB unless a limit is already set.

    A task keeps several off-heap copies of each batch, and Spark's default limit allows batches of up to 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 10 << 20)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences that each match the corpus's source mix, and return the layout."""
    pieces_df = pack_by_mixture(read_table(spark, data_dir, "documents"))
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned with 20% of the documents `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(0, 5)
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_terms",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list their benchmark items, allowing edits to 10% of an item's characters."""
    leaks_df = find_benchmark_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id", "contaminated", size("leaks").alias("n_leaks"), "leaks"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning each document's removed byte count and a digest of the remaining text."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        _removed_length().alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's co-trained quality score, `keep` flag, and content and metadata view scores."""
    _, scored_df = co_train_and_score(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored_df.select(
        "doc_id",
        col("quality_score").alias("score"),
        "keep",
        "content_score",
        "metadata_score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its connected component's minimum id (Hamming distance <= 4)."""
    grouped_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return grouped_df.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a network trained with 25% of the documents `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(2, 4)
    predictions_df = identify_language(
        docs, train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, returning removed word counts and a digest of the remaining text."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        _removed_length().alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word of 7+ letters that occurs at least twice to the much more frequent word it may be a misspelling of."""
    return group_spellings(
        count_words(extract_words(read_table(spark, data_dir, "documents")))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a digest of the rule-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        parts = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(parts, ",")

    rule_kinds = [rule.kind for rule in RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its lexical similarity to the benchmark, and rank a 10% sample drawn by that weight."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weighted_df = compute_importance_weights(
        docs, fit_log_ratios(docs, read_table(spark, data_dir, "benchmark"))
    )
    return sample_by_weight(weighted_df.drop("text")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def _removed_length() -> Column:
    return aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
