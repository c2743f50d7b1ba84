"""Detect license texts and notices in documents by n-gram diagonal voting, using only native Spark expressions.

Each word n-gram is hashed and joined to an index of its positions in the templates. A hit votes for its *diagonal*:
the position in the document minus the position in the template. An exact copy puts all its votes on one diagonal, and
each inserted or deleted word shifts the remaining hits to the next, so neighbouring diagonals are merged. The span
they cover is then verified by its word-level edit distance from the template.

The corpus is read once, and only hits are shuffled, never the text. All aggregations and windows are keyed by
document, so a very common notice does not create a hot key.
"""

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filinglake.functions.columns import nested_literal, evaluate_once, sql_name
from filinglake.llm.license_texts import STANDARD_TEMPLATES, LicenseTemplate
from filinglake.scaling.joins import broadcast_if_small, fits_broadcast, join_aggregate
from filinglake.scratch import materialize

TEMPLATE_SCHEMA = "struct<name: string, label: string, text: string, required: string, min_score: double>"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Separators that give the same word boundaries as WORD in text that has not been lowercased.
SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Each word is encoded as one character, starting at this code point, so that string functions can align words.
WORD_CODE_POINT_OFFSET = 0x10000
UNKNOWN_WORD_CHAR = "?"


def create_templates_df(
    spark: SparkSession, templates: Iterable[LicenseTemplate] = STANDARD_TEMPLATES
) -> DataFrame:
    """Create the templates DataFrame that :func:`scan_licenses` expects."""
    templates_array = nested_literal(
        [template._asdict() for template in templates], f"array<{TEMPLATE_SCHEMA}>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(templates_array))


def scan_licenses(
    documents: DataFrame, templates: DataFrame, gram_words: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the template ``matches``, sorted by start, for each row of ``documents``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A match has a zero-based
    ``start`` and exclusive ``end`` in words, the ``template`` name, its ``label``, and a ``score``: one minus the
    normalized word edit distance, where words outside any shared n-gram count as mismatches. A template with a
    ``min_score`` of 1 is reported at every occurrence. Among other matches that mostly overlap, only the one with the
    highest count of matching minus edited words is reported, with ties broken by name.

    Null and empty texts have no words and no matches; long texts are scanned in full. Rows with a null or duplicate id
    are scanned independently, other columns are ignored, and empty input returns no rows. Templates are deduplicated,
    and those without a label or with fewer than ``gram_words`` words never match. A null name defaults to the label,
    and a null ``required`` or ``min_score`` takes the :class:`LicenseTemplate` default.
    """
    catalog = _build_template_catalog(templates, gram_words)
    ngram_index = _explode_ngrams(catalog, gram_words, "template").filter(
        F.col("gram")[str(gram_words - 1)].isNotNull()
    )
    ngram_index = materialize(
        ngram_index.withColumnsRenamed({"place": "source", "gram": "template_gram"})
    )
    catalog = catalog.drop("words")
    # The index has a row for nearly every word in the catalog, so one size check covers both.
    if fits_broadcast(ngram_index):
        ngram_index = F.broadcast(ngram_index)
        catalog = F.broadcast(catalog)

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        _tokenize("text").alias("words"),
    )
    ngrams = _explode_ngrams(
        rows.withColumn("n_words", F.size("words").cast("long")),
        gram_words,
        "row",
        "doc_id",
        "n_words",
    )
    # Keep each document's first n-gram, even without a hit, so that every document appears in the output.
    is_first = F.coalesce("place", F.lit(0)) == 0
    hits = materialize(
        ngrams.join(ngram_index, "hash", "left")
        .filter(is_first | F.col("template").isNotNull())
        .withColumn(
            "template",
            F.when(F.col("gram") == F.col("template_gram"), F.col("template")),
        )
        .select("row", "doc_id", "n_words", "template", "place", "source")
    )

    matches = _resolve_overlapping_matches(
        _verify_candidates(
            _merge_diagonals(_group_hits_by_diagonal(hits), catalog),
            catalog,
            gram_words,
        )
    )
    match = F.struct("start", "end", F.col("name").alias("template"), "label", "score")
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    scanned_df = (
        hits.filter(is_first).select("row", "doc_id", "n_words").dropDuplicates(["row"])
    )
    return (
        scanned_df.join(matches_by_row, "row", "left")
        .withColumn("matches", F.coalesce("matches", F.array()))
        .drop("row")
    )


def drop_restricted_licenses(
    documents: DataFrame, templates: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Drop rows in which :func:`scan_licenses` finds any of the ``labels``, leaving the others unchanged.

    A row is dropped even if it also contains a permissive license. The join key is a 64-bit hash of the text, so ids
    are ignored, duplicate rows are kept or dropped together, and null and empty texts are kept. Texts are shuffled
    only if there are too many restricted hashes to broadcast.
    """
    text_hash = F.xxhash64(documents["text"])
    scanned_df = scan_licenses(
        documents.select(text_hash.alias("doc_id"), "text"), templates
    )
    restricted_df = scanned_df.filter(
        F.arrays_overlap("matches.label", nested_literal(list(labels), "array<string>"))
    )
    restricted_hashes = broadcast_if_small(
        materialize(restricted_df.select("doc_id").distinct())
    )
    return documents.join(
        restricted_hashes, text_hash == restricted_hashes["doc_id"], "left_anti"
    )


def strip_license_notices(
    documents: DataFrame,
    templates: DataFrame,
    min_words: int = 20,
    name: str = "licenses",
) -> DataFrame:
    """Remove matches of at least ``min_words`` words from ``text``, and list all matched labels in column ``name``.

    This keeps a model from memorizing boilerplate while still recording the license terms. Shorter matches are usually
    part of a sentence, so they are kept. Each word is removed with its trailing punctuation and whitespace; nothing
    else changes. Overlapping matches are removed together. The labels are distinct and sorted.

    Rows are keyed by text hash, as in :func:`drop_restricted_licenses`. Null and empty texts are unchanged, very long
    texts are processed in full, duplicate rows are preserved, and empty input returns no rows. Only texts with a match
    are shuffled, provided their hashes can be broadcast.
    """
    documents = documents.drop(name)
    row_struct = F.struct(*map(sql_name, documents.columns)).alias("row")
    rows = documents.select(F.xxhash64("text").alias("doc_id"), row_struct)
    scanned_df = scan_licenses(rows.select("doc_id", "row.text"), templates)
    retained_spans = materialize(_find_retained_spans(scanned_df, min_words))
    matched_hashes = broadcast_if_small(retained_spans.select("doc_id"))

    words = F.regexp_extract_all(
        "row.text", F.lit(f"[^{SEPARATOR_CHARS}]+[{SEPARATOR_CHARS}]*"), 0
    )
    retained_segments = F.transform(
        "kept",
        lambda span: F.array_join(
            F.slice("words", span["start"] + 1, span["length"]), ""
        ),
    )
    text = F.concat(
        F.regexp_extract("row.text", rf"\A[{SEPARATOR_CHARS}]*", 0),
        F.array_join(retained_segments, ""),
    )
    stripped_df = (
        join_aggregate(
            rows.join(matched_hashes, "doc_id", "left_semi"), retained_spans, "doc_id"
        )
        .withColumn("words", evaluate_once(words))
        .select(F.col("row").withField("text", text).alias("row"), "labels")
    )
    unmatched_df = rows.join(matched_hashes, "doc_id", "left_anti").select(
        "row", F.array().cast("array<string>").alias("labels")
    )
    return unmatched_df.union(stripped_df).select("row.*", F.col("labels").alias(name))


def _find_retained_spans(scanned_df: DataFrame, min_words: int) -> DataFrame:
    """Return the ``labels`` and the ordered word spans to retain (``kept``) for each ``doc_id`` with a match."""

    def make_span(start: Column, end: Column) -> Column:
        start = F.coalesce(start, F.lit(0))
        return F.struct(
            start.cast("int").alias("start"),
            F.greatest(end - start, F.lit(0)).cast("int").alias("length"),
        )

    # Duplicate texts have identical matches, so deduplicate them before the window.
    matches = scanned_df.select("doc_id", "n_words", F.inline("matches")).distinct()
    is_removed = F.col("end") - F.col("start") >= min_words
    max_removed_end = F.max(F.when(is_removed, F.col("end")))
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trailing_span = make_span(max_removed_end, F.max("n_words"))
    return (
        matches.withColumn(
            "before",
            F.when(
                is_removed,
                make_span(max_removed_end.over(preceding_window), F.col("start")),
            ),
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("label")).alias("labels"),
            F.concat(
                F.sort_array(F.collect_list("before")), F.array(trailing_span)
            ).alias("kept"),
        )
    )


def _tokenize(text: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def _explode_ngrams(
    rows: DataFrame, gram_words: int, *passthrough_cols: str
) -> DataFrame:
    """Explode ``words`` into null-padded n-grams with their position and hash. An empty array gives a null position."""
    shifted = (
        F.slice("words", 1 + shift, F.size("words")) for shift in range(gram_words)
    )
    ngrams = rows.select(
        *passthrough_cols,
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "gram"),
    )
    return ngrams.withColumn("hash", F.xxhash64("gram"))


def _build_template_catalog(templates: DataFrame, gram_words: int) -> DataFrame:
    """Assign ids to the valid templates and encode their ``words`` and ``required`` words as one character per word.

    ``drift`` is the maximum number of inserted or deleted words in a match, which bounds the spread of its diagonals.
    """

    def encode_words(words: Column | str) -> Column:
        code_points = F.transform(
            words,
            lambda word: F.lpad(
                F.hex(WORD_CODE_POINT_OFFSET + F.array_position("words", word)), 8, "0"
            ),
        )
        return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")

    min_score = F.coalesce(
        F.col("min_score").cast("double"),
        F.lit(LicenseTemplate._field_defaults["min_score"]),
    )
    valid_templates = (
        templates.filter(F.col("label").isNotNull())
        .select(
            F.coalesce("name", "label").alias("name"),
            "label",
            _tokenize("text").alias("words"),
            _tokenize("required").alias("required"),
            min_score.alias("min_score"),
        )
        .filter(F.size("words") >= gram_words)
        .distinct()
    )
    max_edit_ratio = 1 / F.least(F.greatest("min_score", F.lit(0.5)), F.lit(1.0)) - 1
    derived_cols = {
        "template": F.monotonically_increasing_id(),
        "spelling": encode_words("words"),
        "required": encode_words("required"),
        "drift": F.least(F.ceil(F.size("words") * max_edit_ratio), F.size("words") - 1),
    }
    return materialize(valid_templates.withColumns(derived_cols))


def _group_hits_by_diagonal(hits: DataFrame) -> DataFrame:
    """Collect the ``hits`` for each document, template and ``diagonal``."""
    diagonal = (F.col("place") - F.col("source")).alias("diagonal")
    grouped_hits = hits.filter(F.col("template").isNotNull()).groupBy(
        "row", "template", diagonal
    )
    # Every downstream grouping key includes the document, so those steps reuse this partitioning.
    return grouped_hits.agg(
        F.collect_list(F.struct("place", "source")).alias("hits")
    ).repartition("row")


def _merge_diagonals(diagonals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge diagonals into bands of sorted ``hits``, assigning each to the most-voted diagonal within ``drift``.

    A template phrase that happens to occur near a copy must not extend the match. Each band is therefore trimmed to
    the first and last hits with the lowest edit cost: the template words omitted plus the distance from the hit's
    diagonal to the peak.
    """
    # Normalize by the drift so that one window frame works for all templates.
    drift_window = (
        Window.partitionBy("row", "template")
        .orderBy(F.expr("diagonal / (drift + 0.5D)"))
        .rangeBetween(-1, 1)
    )
    peak_distance = F.abs(F.col("diagonal") - F.col("peak"))
    first_hit = F.array_min("hits")
    last_hit = F.array_max("hits")
    bounds = F.least("begins", "ends"), F.greatest("begins", "ends")
    return (
        diagonals.join(catalog.select("template", "drift"), "template")
        .withColumn(
            "peak",
            F.max(F.struct(F.size("hits"), "diagonal")).over(drift_window)["diagonal"],
        )
        .groupBy("row", "template", "peak")
        .agg(
            F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.min(
                F.struct(
                    first_hit["source"] + peak_distance,
                    first_hit["place"].alias("place"),
                )
            )["place"].alias("begins"),
            F.max(
                F.struct(
                    last_hit["source"] - peak_distance, last_hit["place"].alias("place")
                )
            )["place"].alias("ends"),
        )
        .select(
            "row",
            "template",
            evaluate_once(F.filter("hits", lambda hit: hit["place"].between(*bounds))),
        )
        .toDF("row", "template", "hits")
    )


def _verify_candidates(
    bands: DataFrame, catalog: DataFrame, gram_words: int
) -> DataFrame:
    """Keep bands that are similar enough to their template, adding ``start``, ``end``, ``score`` and ``merit``."""

    def encode_segment(hit: Column, index: Column) -> Column:
        segment_length = F.coalesce(
            F.get("hits", index + 1)["place"] - hit["place"], F.lit(gram_words)
        )
        return F.rpad(
            F.substr("spelling", hit["source"] + 1, F.lit(gram_words)),
            segment_length,
            F.lit(UNKNOWN_WORD_CHAR),
        )

    max_length = F.greatest(F.length("span"), F.length("spelling"))
    start = F.col("hits")[0]["place"].cast("long")
    return (
        bands.join(catalog, "template")
        .filter(
            gram_words * F.size("hits") / F.length("spelling") >= F.col("min_score")
        )
        .withColumn(
            "span", evaluate_once(F.array_join(F.transform("hits", encode_segment), ""))
        )
        .filter(F.col("span").contains(F.col("required")))
        .withColumn("edits", evaluate_once(F.levenshtein("span", "spelling")))
        .withColumns(
            {
                "score": (max_length - F.col("edits")) / max_length,
                "merit": max_length - 2 * F.col("edits"),
            }
        )
        .filter(F.col("score") >= F.col("min_score"))
        .withColumns(
            {
                "start": start,
                "end": start + F.length("span"),
                "verbatim": F.col("min_score") >= 1,
            }
        )
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep all verbatim matches and the best of each group of overlapping fuzzy matches.

    A match is grouped with an earlier one that contains its midpoint, as happens with versions of the same license.
    """
    position_window = Window.partitionBy("row").orderBy(
        "start", F.desc("end"), "template"
    )
    max_previous_end = F.max(F.when(~F.col("verbatim"), F.col("end"))).over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_group = ~F.col("verbatim") & (
        F.col("start") + F.col("end") >= 2 * F.coalesce(max_previous_end, F.lit(0))
    )
    rank_window = Window.partitionBy("row", "verbatim", "contest").orderBy(
        F.desc("merit"), "name", "label", "start"
    )
    return (
        matches.withColumn("opens", starts_group)
        .withColumn("contest", F.count_if("opens").over(position_window))
        .withColumn("choice", F.row_number().over(rank_window))
        .filter("verbatim OR choice = 1")
    )
