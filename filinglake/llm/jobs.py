"""Job entry points for the corpus operators. Each takes a Spark session and an input folder and returns a report.

The input tables are described in ``inputs``. Reports contain checksums in place of large or sensitive content.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.llm.clustering import (
    ClusteringConfig,
    assign_embeddings,
    cluster_embeddings,
    read_centroids,
    write_centroids,
)
from filinglake.llm.decontamination import DecontaminationConfig, find_contamination
from filinglake.llm.inputs import (
    read_benchmark,
    read_captures,
    read_documents,
    read_embeddings,
    read_blocklist_history,
)
from filinglake.llm.jaccard import SimilarityConfig, jaccard_join
from filinglake.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from filinglake.llm.license_texts import BASE_PHRASES
from filinglake.llm.licenses import scan_licenses, create_templates_df
from filinglake.llm.packing import (
    PackingConfig,
    pack_documents,
    compute_optimality_gap,
    repack_underfull,
)
from filinglake.llm.periodic_runs import RUN_FIELDS, PeriodicityConfig, collapse_runs
from filinglake.llm.pii import replace_personal_data
from filinglake.llm.repetition import RepetitionRules, measure_repetition
from filinglake.llm.secret_scan import (
    SECRET_KINDS,
    find_common_identifiers,
    find_secrets,
)
from filinglake.llm.sentence_dedup import SpanDedupConfig, remove_repeated_spans
from filinglake.llm.sharding import ShardingConfig, assign_shards, text_size_bytes
from filinglake.llm.url_filter import (
    is_blocked,
    match_url_rules,
    build_validity_intervals,
)
from filinglake.scaling.joins import union_all
from filinglake.scratch import materialize

# Spark config key for the secret used to generate surrogates. Spark redacts keys containing "secret" in its logs.
SURROGATE_SECRET_CONFIG_KEY = "spark.filinglake.surrogates.secret"


def url_filter(
    spark: SparkSession, folder: str, *, max_age_days: int | None = None
) -> DataFrame:
    """Report whether each capture was blocklisted on its fetch date, along with the deciding blocklist entry."""
    return build_blocklist_report(
        read_captures(spark, folder),
        read_blocklist_history(spark, folder),
        max_age_days,
    )


def build_blocklist_report(
    captures: DataFrame, blocklist_history: DataFrame, max_age_days: int | None = None
) -> DataFrame:
    """Return each capture with a ``blocked`` flag and the deciding validity interval from ``blocklist_history``."""
    matched_df = match_url_rules(
        captures.select("page_id", "url", "fetched_at"),
        build_validity_intervals(blocklist_history, max_age_days),
    )
    return matched_df.select(
        "page_id",
        "url",
        "fetched_at",
        is_blocked(F.col("listing")).alias("blocked"),
        "listing.*",
    )


def secret_scan(
    spark: SparkSession, folder: str, *, min_novelty: float = 0.9
) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``; ``base_sha256`` is the checksum of the fixed-pattern findings.
    A span covers the full match, so for an assignment it runs from the name to the end of the value.
    ``novelties`` gives each finding's incompressibility score, and ``n_incompressible`` counts the likely real keys.
    """
    documents = read_documents(spark, folder)
    findings_df = find_secrets(
        documents, find_common_identifiers(documents), min_novelty
    )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            kind_rank = F.array_position(F.lit(list(SECRET_KINDS)), span["kind"])
            label = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
            return F.struct(span["match_start"], kind_rank, label.alias("label"))

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["label"], ","
        )

    return findings_df.select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != "novel")), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings("novel"),
        F.expr(
            "array_join(transform(secrets, found -> string(round(found.novelty, 2))), ',') AS novelties"
        ),
        F.size(F.filter("secrets", lambda span: span["novelty"] >= min_novelty))
        .cast("long")
        .alias("n_incompressible"),
    )


def sequence_packing(
    spark: SparkSession,
    folder: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = PackingConfig.capacity,
    pool_documents: int = PackingConfig.pool_documents,
    max_steps: int = PackingConfig.max_steps,
    exhaustive: bool = False,
) -> DataFrame:
    """Bin-pack tokenized documents into training sequences and report the placement of each piece.

    Underfull sequences are repacked across pools. ``lower_bound`` is a lower bound on the number of sequences in any
    packing, and ``gap`` is how far this packing exceeds it. ``exhaustive`` removes the per-pool search step limit.
    """
    config = PackingConfig(
        capacity,
        pool_documents=pool_documents,
        max_steps=None if exhaustive else max_steps,
    )
    pieces_df = pack_documents(read_documents(spark, folder), tokenizer_file, config)
    digests_df = pieces_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        token_ids_checksum(),
        "sequence_id",
        "offset",
        "room",
    )
    repacked_df = repack_underfull(materialize(digests_df), config).drop("room")
    lower_bound, gap = compute_optimality_gap(repacked_df, capacity)
    return repacked_df.selectExpr(
        "*", f"{lower_bound}L AS lower_bound", f"{gap}L AS gap"
    )


def benchmark_contamination(
    spark: SparkSession, folder: str, *, window: int = DecontaminationConfig.window
) -> DataFrame:
    """Measure each document's overlap with benchmark items and locate its longest overlapping passage."""
    contamination_df = find_contamination(
        read_documents(spark, folder),
        read_benchmark(spark, folder),
        DecontaminationConfig(window),
    )
    return contamination_df.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        *(
            F.col("longest")[field].alias(f"longest_{field}")
            for field in ("words", "start", "item_id", "item_start")
        ),
    )


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the quality filter."""
    rules = RepetitionRules()
    metrics = F.col("repetition")
    base_metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return measure_repetition(read_documents(spark, folder), rules).select(
        "doc_id",
        *(metrics[name].alias(name) for name in base_metric_names),
        rules.fails_basics(metrics).alias("base_failed"),
        rules.keeps(metrics).alias("kept"),
        *(metrics[name].alias(name) for name in ("n_covered_words", "longest_repeat")),
    )


def near_duplicate_classes(
    spark: SparkSession,
    folder: str,
    *,
    threshold_pct: int = SimilarityConfig.threshold_pct,
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster based on the Jaccard similarity of its shingles.

    ``count_links`` adds each document's number of similarity links. Unlike clustering, counting them is quadratic in
    the size of a group of near-duplicates.
    """
    return jaccard_join(
        read_documents(spark, folder),
        SimilarityConfig(threshold_pct=threshold_pct),
        count_links,
    )


def shard_assignment(
    spark: SparkSession,
    folder: str,
    *,
    shards: int = ShardingConfig.shards,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to shards of nearly equal size in bytes.

    Size-balanced assignments are not guaranteed to be stable when a shard is added, so ``grown_shard`` is null.
    """
    text = F.col("text")
    digests_df = read_documents(spark, folder).select(
        "doc_id",
        text_size_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded_df = assign_shards(
        digests_df,
        ShardingConfig(shards, seed),
        group=F.col("text_hash"),
        size=F.col("size"),
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained without the 25% split marked ``held_out``."""
    documents = read_documents(spark, folder)
    return identify_languages(documents, train_excluding_held_out(documents)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.rejected",
    )


def repeated_span_removal(
    spark: SparkSession,
    folder: str,
    *,
    sentences: int = SpanDedupConfig.sentences,
    min_bytes: int = SpanDedupConfig.min_bytes,
    enough_bytes: int | None = SpanDedupConfig.enough_bytes,
    passage_words: int | None = 50,
) -> DataFrame:
    """Deduplicate spans of consecutive sentences across the corpus, keeping the first occurrence.

    Duplicate passages of at least ``passage_words`` words are detected regardless of sentence count; 0 disables this.
    """
    documents = read_documents(spark, folder).select("doc_id", "text")
    return remove_repeated_spans(
        documents, SpanDedupConfig(sentences, min_bytes, enough_bytes, passage_words)
    ).selectExpr(
        "doc_id",
        "text",
        "removed.sentences AS removed_sentences",
        "removed.chars AS removed_chars",
        "removed.spans AS removed_spans",
    )


def personal_data_surrogates(
    spark: SparkSession, folder: str, *, given_names: str | None = None
) -> DataFrame:
    """Replace PII in each document with surrogate values that are consistent across the corpus.

    ``given_names`` is the path to a Parquet table of ``name`` and ``gender`` that extends the built-in given names.
    """
    documents = read_documents(spark, folder).select("doc_id", "text")
    given_names_df = spark.read.parquet(given_names) if given_names else None
    return replace_personal_data(
        documents,
        spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, None),
        given_names=given_names_df,
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(replaced)) AS n_replaced",
        "array_join(array_sort(array_distinct(replaced)), ',') AS replaced_kinds",
    )


def embedding_clusters(
    spark: SparkSession,
    folder: str,
    *,
    clusters: int = ClusteringConfig.clusters,
    rounds: int = ClusteringConfig.rounds,
    dimensions: int = ClusteringConfig.dimensions,
    scale: float = ClusteringConfig.scale,
    bits: int = ClusteringConfig.bits,
    save_centroids: str | None = None,
    use_centroids: str | None = None,
) -> DataFrame:
    """Cluster the embeddings and report each one's distance to its centroid, plus per-cluster and total inertia.

    ``save_centroids`` is a new directory to write the final centroids to. Passing it as ``use_centroids`` in a later
    run assigns embeddings to those clusters, using the saved scale and without updating the centroids.
    """
    config = ClusteringConfig(clusters, rounds, dimensions, scale, bits=bits)
    embeddings = read_embeddings(spark, folder)
    if use_centroids:
        centroids, config = read_centroids(spark, use_centroids, config)
        result = assign_embeddings(embeddings, centroids, config)
    else:
        result = cluster_embeddings(embeddings, config)
    if save_centroids:
        write_centroids(result, config, save_centroids)
    checksum = F.sha2(
        F.array_join(result.centroid().cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    return result.with_inertia().select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        checksum,
        "contenders",
    )


def license_scan(
    spark: SparkSession, folder: str, *, more_templates: str | None = None
) -> DataFrame:
    """Label each document with the licenses whose text, notice or name it contains.

    The ``base`` columns cover only matches of ``BASE_PHRASES``. ``score`` is the best match score, or 0 with no match.
    ``more_templates`` is the path to a Parquet table with ``label``, ``text`` and optionally the other template fields.
    """
    templates_df = create_templates_df(spark)
    if more_templates:
        templates_df = union_all([templates_df, spark.read.parquet(more_templates)])
    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin([phrase.name for phrase in BASE_PHRASES]),
    )

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    scanned_df = scan_licenses(read_documents(spark, folder), templates_df).withColumn(
        "base", base_matches
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        F.expr(
            "array_join(transform(matches, m -> concat_ws(':', m.label, m.start, m.end)), ',') AS spans"
        ),
    )


def periodic_run_report(
    spark: SparkSession,
    folder: str,
    *,
    min_words: int = PeriodicityConfig.min_words,
    min_repetitions: int = PeriodicityConfig.min_repetitions,
) -> DataFrame:
    """Count the periodic runs in each document and locate the one with the most repetitions."""
    return summarize_periodic_runs(
        read_documents(spark, folder), PeriodicityConfig(min_words, min_repetitions)
    )


def summarize_periodic_runs(
    documents: DataFrame, periodicity: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Return each document's run count, most repeated run (first on ties), and checksums of its runs and collapsed text."""

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    serialized_runs = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", *(run[field] for field in RUN_FIELDS)
        ),
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    collapsed_df = collapse_runs(documents.select("doc_id", "text"), periodicity)
    return collapsed_df.withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), pick_more_repetitive)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period AS exponent_milli"),
        F.sha2(F.array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def token_ids_checksum() -> Column:
    """Return the CRC-32 of a packed piece's token IDs."""
    return F.crc32("ids").alias("ids_crc32")


def is_held_out() -> Column:
    """Return whether a document is in the 25% evaluation split; false if ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_excluding_held_out(documents: DataFrame) -> LanguageModel:
    """Train a language identification model on the 75% of documents that are not held out."""
    return train_language_model(documents.filter(~is_held_out()))
