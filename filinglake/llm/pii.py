"""Replace PII in texts with consistent, realistic surrogates, using only native Spark expressions.

Texts without PII pass through without a shuffle. Mentions of a very common entity are aggregated before its surrogate
is generated, and adaptive query execution handles the skewed key when the surrogates are joined back.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.columns import sql_name
from filinglake.llm.person_names import label_names
from filinglake.llm.pii_patterns import (
    ENTITY_PATTERN,
    ENTITY_OR_NAME_WORD_PATTERN,
    PERSON_PATTERN,
    PII_PREFILTER_PATTERN,
    CUE_WINDOW_CHARS,
    CUE_BEFORE_PATTERN,
    ENTITY_PATTERNS,
    CUE_AFTER_PATTERN,
)
from filinglake.llm.surrogates import (
    KINDS_WITH_SEPARATORS,
    format_surrogate,
    build_surrogate_table,
)
from filinglake.scaling.joins import join_aggregate
from filinglake.scratch import materialize

PIECES_SCHEMA = "array<struct<place: int, part: int, piece: string, kind: string>>"
COUNTRY_CODE_PATTERN = r"^(?:\+?1(?=(?:\D*\d){10}$)|\+\d{1,3}(?=\D)|\+\d\d)"


def replace_personal_data(
    documents: DataFrame,
    key: str | None = None,
    name: str = "replaced",
    given_names: DataFrame | None = None,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and list the replaced entity kinds, in order, in column ``name``.

    Detects email addresses, phone, card, bank account and social security numbers, IP addresses, and the names that
    :func:`label_names` recognises, optionally using ``given_names``. Surrogates preserve the script, a name's gender,
    separators, capitalisation, country codes and valid check digits. An entity maps to one surrogate across the input
    regardless of formatting, and distinct entities get distinct surrogates; see :func:`build_surrogate_table`.

    Anyone who knows ``key`` can verify a guessed original value. If omitted, the key is derived from the affected
    texts, so the run is reproducible only with the original data. Null and empty texts are unchanged, very long texts
    are searched in full, ids are ignored, duplicate rows are preserved, and empty input returns no rows.
    """
    documents = documents.drop(name)
    text = documents["text"]
    has_entity = F.coalesce(
        text.rlike(PII_PREFILTER_PATTERN) & text.rlike(ENTITY_PATTERN), F.lit(False)
    )
    row = (
        F.struct(*map(sql_name, documents.columns))
        .withField("text", F.lit(""))
        .alias("row")
    )
    candidates_df = documents.filter(has_entity).select(
        row, "text", text.rlike(PERSON_PATTERN).alias("may_name_someone")
    )
    matched_df = materialize(
        candidates_df.select(
            F.monotonically_increasing_id().alias("number"),
            "row",
            _apply_entity_pattern(
                lambda text, pattern: F.regexp_extract_all(text, pattern, 0)
            ).alias("matches"),
            _apply_entity_pattern(F.split).alias("gaps"),
        )
    )
    mentions = materialize(_find_mentions(matched_df, given_names))
    surrogates = build_surrogate_table(mentions, _derive_key(matched_df, key))
    kind, original, value, surrogate = map(
        F.col, ("kind", "written", "value", "surrogate")
    )
    piece = F.when(kind.isNull(), original).otherwise(
        format_surrogate(kind, original, value, surrogate)
    )
    # Mentions that are not replaced bypass the join, where their null keys would all land in one partition.
    replaced_df = join_aggregate(
        mentions.filter(kind.isNotNull()), surrogates, ["kind", "value"]
    )
    pieces_df = (
        replaced_df.unionByName(
            mentions.filter(kind.isNull()), allowMissingColumns=True
        )
        .groupBy("number")
        .agg(
            F.collect_list(
                F.struct("place", "part", piece.alias("piece"), "kind")
            ).alias("pieces")
        )
    )

    # Part index -1 sorts the text between matches before the parts of the following match.
    gaps = F.transform(
        "gaps", lambda gap, index: F.struct(index, F.lit(-1), gap, F.lit(None))
    )
    sorted_pieces = F.sort_array(F.concat(gaps.cast(PIECES_SCHEMA), "pieces")).alias(
        "pieces"
    )
    rewritten_df = matched_df.join(pieces_df, "number").select("row", sorted_pieces)
    row = F.col("row").withField("text", F.array_join("pieces.piece", ""))
    row = row.withField(name, F.array_compact("pieces.kind"))
    unmatched_df = documents.filter(~has_entity).withColumn(
        name, F.array().cast("array<string>")
    )
    return unmatched_df.union(rewritten_df.select(row.alias("row")).select("row.*"))


def _apply_entity_pattern(regex_fn: Callable[[Column, Column], Column]) -> Column:
    """Apply ``regex_fn(text, pattern)``, also matching capitalised words only if the text may contain a person name."""
    with_name_words, entities_only = (
        regex_fn(F.col("text"), F.lit(p))
        for p in (ENTITY_OR_NAME_WORD_PATTERN, ENTITY_PATTERN)
    )
    return F.when(F.col("may_name_someone"), with_name_words).otherwise(entities_only)


def _find_mentions(matched_df: DataFrame, given_names: DataFrame | None) -> DataFrame:
    """Return one row per match or name part, with null ``kind`` and ``value`` where no replacement is needed."""

    def with_context_cue(match: Column, index: Column) -> Column:
        left_context = F.right(
            F.concat_ws("", F.get("matches", index - 1), F.get("gaps", index)),
            F.lit(CUE_WINDOW_CHARS),
        )
        has_cue = left_context.rlike(CUE_BEFORE_PATTERN) | F.left(
            F.get("gaps", index + 1), F.lit(CUE_WINDOW_CHARS)
        ).rlike(CUE_AFTER_PATTERN)
        return F.struct(
            index.alias("place"),
            match.alias("match"),
            (match.contains(" ") & has_cue).alias("cued"),
        )

    mentions = matched_df.select(
        "number", F.inline(F.transform("matches", with_context_cue))
    )
    match, original = F.col("match"), F.col("written")
    pattern_kinds = (
        F.when(match.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in ENTITY_PATTERNS.items()
    )
    name_parts = F.when(
        F.col("shape") == "person",
        F.regexp_extract_all(match, F.lit(r"[ ,.-]+|[^ ,.-]+"), 0),
    )
    mentions = mentions.withColumn(
        "shape", F.coalesce(*pattern_kinds, F.lit("word"))
    ).select(
        "number",
        "place",
        "shape",
        "cued",
        F.posexplode(name_parts.otherwise(F.array(match))).alias("part", "written"),
    )

    kind = F.when(F.col("shape").isin("person", "word"), F.col("kind")).otherwise(
        F.col("shape")
    )
    without_country_code = F.when(
        F.col("kind") == "phone", F.regexp_replace(original, COUNTRY_CODE_PATTERN, "")
    ).otherwise(original)
    value = F.when(
        F.col("kind").isin(*KINDS_WITH_SEPARATORS),
        F.regexp_replace(without_country_code, r"\P{Alnum}", ""),
    )
    value = value.when(F.col("kind").isNotNull(), original)
    labelled_df = label_names(mentions, given_names).withColumn("kind", kind)
    return labelled_df.select(
        "number",
        "place",
        "part",
        "written",
        "kind",
        "gender",
        F.lower(value).alias("value"),
    )


def _derive_key(matched_df: DataFrame, key: str | None) -> str:
    """Hash the key so that it never appears in a query plan or log. If None, derive it from the matched texts."""
    if key is None:
        checksums = (
            F.sum(F.xxhash64(F.lit(salt), "matches", "gaps").cast("decimal(38,0)"))
            for salt in range(2)
        )
        key = ":".join(map(str, matched_df.agg(*checksums).first()))
    return hashlib.sha256(key.encode()).hexdigest()
