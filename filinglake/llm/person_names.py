"""Detect person names in runs of capitalised words and label each word, using only native Spark expressions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filinglake.functions.columns import nested_literal
from filinglake.llm.pii_patterns import (
    ABBREVIATED_TITLES,
    GENDERED_TITLES,
    GIVEN_NAMES,
    NON_PERSON_WORDS,
    TITLES,
)
from filinglake.scaling.joins import broadcast_if_small


def label_names(parts: DataFrame, given_names: DataFrame | None = None) -> DataFrame:
    """Label each ``part`` of a match with its ``kind`` (``given``, ``surname`` or null) and ``gender``, if known.

    A match of the person pattern counts as a name from its first title or known given name onward, or in full if it
    has a context cue. It is rejected if any of its words indicates a place or an organisation. A title's gender takes
    precedence over the lookup's. Once a name is detected, its words are also labelled elsewhere in the same text.
    ``given_names`` extends the built-in lookup, with columns ``name`` and ``gender`` (``female``, ``male`` or null).
    """
    token = F.col("written")
    part_index = F.col("part")
    in_name = F.col("in_name")
    match_window = Window.partitionBy("number", "place")
    word_window = Window.partitionBy("number", "word")
    is_title = token.isin(ABBREVIATED_TITLES + TITLES)
    is_candidate_word = token.rlike(r"^\p{Lu}.") & ~is_title
    is_known_given_name = F.col("known").isNotNull()

    def first_index_where(condition: Column) -> Column:
        return F.min(F.when(condition, part_index)).over(match_window)

    is_surname_first = F.bool_or(token.contains(",")).over(match_window)
    name_start = F.when(F.col("cued") | is_surname_first, 0).otherwise(
        first_index_where(is_title | is_known_given_name)
    )
    word_count = F.count_if(in_name).over(match_window)
    has_title = F.bool_or(is_title).over(match_window)
    is_name = ((word_count > 1) | has_title) & ~F.bool_or(
        in_name & F.initcap(token).isin(NON_PERSON_WORDS)
    ).over(match_window)
    before_last_space = part_index < F.max(
        F.when(token.endswith(" "), part_index)
    ).over(match_window)
    is_given = F.when(is_surname_first, ~before_last_space).otherwise(
        before_last_space
        & (is_known_given_name | (part_index == first_index_where(in_name)))
    )
    role = F.when(
        in_name & is_name,
        F.when(is_given | (is_known_given_name & (word_count == 1)), "given").otherwise(
            "surname"
        ),
    )
    title_gender = F.coalesce(
        *(
            F.when(token.isin(titles), gender)
            for gender, titles in GENDERED_TITLES.items()
        )
    )
    return (
        parts.withColumn("word", F.lower(token))
        .join(_build_given_name_lookup(parts.sparkSession, given_names), "word", "left")
        .repartition("number")
        .withColumn(
            "in_name",
            F.coalesce(
                (F.col("shape") == "person")
                & is_candidate_word
                & (part_index >= name_start),
                F.lit(False),
            ),
        )
        .withColumns(
            {
                "role": role,
                "gender": F.coalesce(
                    F.max(title_gender).over(match_window), "known.gender"
                ),
            }
        )
        .withColumn(
            "kind",
            F.coalesce(
                "role", F.when(is_candidate_word, F.min("role").over(word_window))
            ),
        )
        .select(*parts.columns, "kind", "gender")
    )


def _build_given_name_lookup(
    spark: SparkSession, extra_names: DataFrame | None
) -> DataFrame:
    """Build a lookup from lowercase given name (``word``) to ``known.gender``, which is null if entries conflict."""
    records = [
        {"name": name, "gender": gender}
        for (_, gender), names in GIVEN_NAMES.items()
        for name in names
    ]
    builtin_names = nested_literal(
        records, "array<struct<name: string, gender: string>>"
    )
    names_df = spark.range(1, numPartitions=1).select(F.inline(builtin_names))
    if extra_names is None:
        return F.broadcast(
            names_df.select(
                F.lower("name").alias("word"), F.struct("gender").alias("known")
            )
        )
    gender_agg = F.expr(
        "struct(IF(min(gender) = max(gender), min(gender), NULL) AS gender) AS known"
    )
    names_df = names_df.union(extra_names.select("name", F.lower("gender")))
    return broadcast_if_small(
        names_df.groupBy(F.lower("name").alias("word"))
        .agg(gender_agg)
        .hint("rebalance")
    )
