"""Queries that run each operator with production settings on a data directory, returning one flat row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemart.llm.columns import text_or_empty
from hazemart.llm.credentials import CREDENTIAL_PATTERNS, scan_secrets
from hazemart.llm.decontamination import find_contamination
from hazemart.llm.examples import assign_fold
from hazemart.llm.license_signatures import COMMON_PHRASES, SIGNATURES
from hazemart.llm.licenses import scan_licenses
from hazemart.llm.line_quality import fit_line_quality, score_line_quality
from hazemart.llm.mixing import MixConfig, cycling_weights, plan_mix
from hazemart.llm.quality_rules import METRIC_COLUMNS, judge_quality
from hazemart.llm.simhash import group_near_duplicates
from hazemart.llm.token_counts import max_prefix_length, count_tokens, tokenizer_path
from hazemart.llm.toxicity import fit_toxicity, score_toxicity
from hazemart.sources.tables import read_table

TRAINING_MIX = MixConfig(cycling_weights([5, 2, 1]), volume=1.5, max_epochs=2)
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes after boilerplate removal."""
    evaluated = judge_quality(_read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_words_left",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with the labels of one of five folds held out."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(F.col("doc_id"), 5).eqNullSafe(0)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(
        score_toxicity(docs, model),
        held_out,
        _array_size(F.col("passages")).alias("n_passages"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as kind:start:end, with counts and a digest of strong-pattern matches."""
    strong_kinds = [pattern.kind for pattern in CREDENTIAL_PATTERNS if pattern.strong]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(_read_documents(spark, data_dir), TRAINING_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with the labels of one of three folds held out."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(F.col("doc_id"), 3).eqNullSafe(1)
    model = fit_line_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    n_bad_lines = _array_size(F.filter("lines", lambda line: ~line.good)).alias(
        "n_bad_lines"
    )
    return _select_predictions(score_line_quality(docs, model), held_out, n_bad_lines)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and a summary of its explicit mentions of the MIT, Apache and GPL families."""
    common_rules = [
        rule
        for rule, signature in enumerate(SIGNATURES)
        if signature[1:] in COMMON_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection.rule.isin(common_rules)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(base_detections).alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], "licenses")).alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's verbatim word overlap with the benchmark and a summary of the matched items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_compact("matches.item_id")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(item_ids).alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context, and how many characters fit."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(TOKENIZER)
    )
    prefix_tokens = F.col("prefix_tokens")
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    max_chars = F.when(
        over_limit, max_prefix_length(prefix_tokens, CONTEXT_TOKENS)
    ).otherwise(F.size(prefix_tokens))
    return token_counts.select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
        max_chars.cast("long").alias("chars_within_limit"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _array_size(items: Column) -> Column:
    return F.size(items).cast("long")


def _select_predictions(
    scored: DataFrame, held_out: Column, extra_column: Column
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        extra_column,
    )
