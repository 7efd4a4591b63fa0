"""Queries that apply the corpus operators, with standard settings, to the tables in a data directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.decontamination import mark_contaminated
from marketframe.llm.frames import materialize_lookup
from marketframe.llm.line_dedup import remove_repeated_chunks
from marketframe.llm.main_text import extract_main_text
from marketframe.llm.mixing import mix_sources, compute_temperature_weights
from marketframe.llm.quality import fit_quality_model, quality_score
from marketframe.llm.rule_ensemble import RuleEnsemble
from marketframe.llm.simhash import find_near_duplicate_groups
from marketframe.llm.substring_dedup import remove_repeated_substrings
from marketframe.llm.top_k import top_inner_products
from marketframe.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from marketframe.llm.warc import read_archives, write_archives
from marketframe.workspace import truncate_lineage, new_work_folder

MIN_QUALITY_SCORE = 0.3

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set used to evaluate the quality model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> RuleEnsemble:
    """Train the quality model on the labels in `data_dir`, excluding the holdout set."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    deduplicated_df = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "n_chunks_removed")


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets `min_score`."""
    docs_df = read_table(spark, data_dir, "documents")
    score = quality_score(F.col("text"), train_quality_model(spark, docs_df, data_dir))
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item ids and highest similarity."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contaminated(docs_df, benchmark_df).select(
        "doc_id",
        "contaminated",
        F.col("matches.item_id").alias("item_ids"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: tuple[UrlRule, ...] = URL_RULES
) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def substring_dedup(spark: SparkSession, data_dir: str, length: int = 50) -> DataFrame:
    """Return substring deduplication statistics for each document, with a checksum of the retained content."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str, exponent: float = 0.5) -> DataFrame:
    """Return documents in training order, weighting each source by its document count raised to `exponent`."""
    docs_df = read_table(spark, data_dir, "documents")
    return mix_sources(docs_df, compute_temperature_weights(docs_df, exponent))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_stride: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top `k` other vectors by inner product for each embedding whose id is divisible by `query_stride`.

    Components are multiplied by `scale` and rounded down, so that scores are exact integers.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % query_stride == 0), vectors_df, k
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata."""
    folder = folder or new_work_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records_df = truncate_lineage(
        read_archives(spark, folder).select(
            "page_id",
            "record_type",
            "record_id",
            F.col("refers_to").alias("original_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        )
    )
    originals_df = records_df.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("original_bytes"),
    ).join(records_df.select("original_id").distinct(), "original_id", "left_semi")
    return records_df.join(
        materialize_lookup(originals_df), "original_id", "left"
    ).select(
        "page_id",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
