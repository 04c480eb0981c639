"""Jobs that run each operator on a corpus directory with the pipeline's settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.corpus import read_table
from stallbook.llm.licenses import scan_licenses
from stallbook.llm.line_dedup import drop_duplicate_lines
from stallbook.llm.mixing import MixPlan, plan_mix, build_size_table
from stallbook.llm.near_duplicates import find_near_duplicate_groups
from stallbook.llm.quality import build_quality_report
from stallbook.llm.secret_patterns import BASE_PATTERNS
from stallbook.llm.secret_scan import scan_secrets
from stallbook.llm.tokens import round_trip
from stallbook.llm.toxicity import fit_toxicity, with_toxicity
from stallbook.llm.training_order import read_training_shards, write_training_shards
from stallbook.operators.running_totals import with_running_totals
from stallbook.scratch import create_scratch_folder

SOURCE_WEIGHTS = [3, 1, 2]
MIX_SCALE = 1.5
MAX_COPIES = 2

FOLDS, HELD_OUT_FOLD = 4, 2
TOXICITY_THRESHOLD = 0.3


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document contains or declares, and the use they permit."""
    return scan_licenses(read_table(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return with_token_digests(read_table(spark, data_dir)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    sizes = build_size_table(read_table(spark, data_dir))
    mixed = (
        plan_default_mix(sizes)
        .with_copies(sizes)
        .withColumn("taken", F.col("size") * F.col("copies"))
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match counts by kind and their ``spans``, plus a ``live`` span for each live secret.

    Each document is treated as a repository and its source as the owner. An assignment's span covers the whole match,
    starting at the keyword; a ``live`` span covers only the secret.
    """

    def format_spans(secrets: Column) -> Column:
        formatted = F.transform(
            secrets,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_sortable_span(
        secret: Column, kind: Column, start_field: str = "start"
    ) -> Column:
        rank = F.array_position(F.lit([*BASE_PATTERNS, "live"]), kind)
        fields = {
            "start": secret[start_field],
            "rank": rank,
            "end": secret["end"],
            "kind": kind,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    base_matches = filter_secrets("kind", *BASE_PATTERNS)
    live_matches = F.transform(
        filter_secrets("verdict", "live"),
        lambda secret: to_sortable_span(secret, F.lit("live"), "value_start"),
    )
    live_spans = F.array_distinct(live_matches)
    spans = F.sort_array(
        F.concat(
            F.transform(
                base_matches, lambda secret: to_sortable_span(secret, secret["kind"])
            ),
            live_spans,
        )
    )
    return scan_secrets(
        read_table(spark, data_dir), owner="source", repository="doc_id"
    ).select(
        "doc_id",
        *[
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ],
        F.sha2(format_spans(base_matches), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        F.size(live_spans).cast("long").alias("n_live"),
        format_spans(filter_secrets("verdict", "example")).alias("example_spans"),
    )


def training_sequences(
    spark: SparkSession, data_dir: str, shard_dir: str | None = None
) -> DataFrame:
    """Write the corpus as training shards, then read them back and list every sequence with a digest of its bytes.

    Without a ``shard_dir``, the shards go to a temporary directory that lasts only as long as the application.
    """
    docs = read_table(spark, data_dir)
    shard_dir = shard_dir or create_scratch_folder(spark, "shards")
    write_training_shards(docs, shard_dir)
    return (
        read_training_shards(spark, shard_dir)
        .withColumn("ids_sha256", F.sha2("token_ids", 256))
        .drop("token_ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the labels of the ``held_out`` fold."""
    docs = read_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    scored = with_toxicity(
        docs,
        fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus without the lines that are within edit distance 1 of an earlier line."""
    return drop_duplicate_lines(read_table(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(read_table(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, quality flag, and distance from the baseline for its language and source."""
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    report = build_quality_report(read_table(spark, data_dir))
    return report.select(
        "doc_id",
        *stat_columns,
        "base_failed",
        "kept",
        F.round("distance", 4).alias("distance"),
    )


def plan_default_mix(sizes: DataFrame) -> MixPlan:
    """Plan a mix that targets ``MIX_SCALE`` times the total word count.

    Sources are sorted by code point, nulls last, and assigned ``SOURCE_WEIGHTS`` round-robin.
    """
    sort_key = F.struct(F.isnull("source"), "source")
    ranked = with_running_totals(
        sizes.select("source").distinct(), sort_key, {"place": F.lit(1)}
    )
    weight = F.lit(SOURCE_WEIGHTS)[
        ((F.col("place") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return plan_mix(
        sizes, ranked.select("source", weight.alias("weight")), MIX_SCALE, MAX_COPIES
    )


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode; add ``n_tokens`` and the SHA-256 of the ids (32-bit little-endian) and of ``decoded``."""
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2("id_bytes", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return round_trip(docs).withColumns(digests).drop("id_bytes")
