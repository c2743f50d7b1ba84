"""Filter web captures against the blocklist rules in effect on their fetch date.

Domain ownership changes, so applying today's list to an old crawl gives both false positives and false negatives.
Blocklists are supplied as a change log, with one row per change:

- ``list_name``;
- ``pattern``: a domain, which also matches its subdomains, with an optional path, which matches everything below it;
- ``day``: the UTC date on which the change takes effect;
- ``action``: ``block``, ``allow`` (an exception to a broader pattern) or ``remove``.

All logic uses Spark expressions. Changes and captures are both deduplicated to one row per list, pattern and day
before sorting, so the as-of join is bounded by the number of days even for a very common host. Each capture then joins
to a single result regardless of the host's history length, and adaptive query execution splits skewed partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.columns import unique_column_name
from filinglake.scaling.joins import join_aggregate
from filinglake.scratch import materialize

# In ascending precedence, used to resolve multiple changes to one entry on the same day.
BLOCKLIST_ACTIONS = ("remove", "allow", "block")
HOST_AND_PATH_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)(?::\d*+)?([^?#\s]*+)"


def build_validity_intervals(
    change_log: DataFrame, max_age_days: int | None = None
) -> DataFrame:
    """Return the intervals during which each list blocked or allowed each pattern.

    Columns: ``list_name``, the normalized ``pattern``, ``action``, ``valid_from`` and ``valid_to``, which is
    exclusive and null if open-ended. With ``max_age_days``, an entry expires unless it is relisted within that time.
    Adjacent intervals are merged. Duplicates and rows without a host, a day or a known action are ignored; a null
    list name is treated as its own list.
    """
    labels, segments = _split_url(F.col("pattern"))
    precedence = F.array_position(
        F.lit(list(BLOCKLIST_ACTIONS)), F.lower(F.trim("action"))
    )
    changes = (
        change_log.filter(
            (F.size(labels) > 0) & F.col("day").isNotNull() & (precedence > 0)
        )
        .groupBy("list_name", _join_url(labels, segments).alias("pattern"), "day")
        .agg(
            F.element_at(
                F.lit(list(BLOCKLIST_ACTIONS)), F.max(precedence).cast("int")
            ).alias("action")
        )
    )
    window = Window.partitionBy("list_name", "pattern").orderBy("day")
    end_day = F.least(
        F.lead("day").over(window), F.date_add("day", F.lit(max_age_days).cast("int"))
    )
    extends_previous = (F.lag("until").over(window) == F.col("day")) & (
        F.lag("action").over(window) == F.col("action")
    )
    return (
        changes.withColumn("until", end_day)
        .withColumn("opens", ~F.coalesce(extends_previous, F.lit(False)))
        .withColumn("period", F.count_if("opens").over(window))
        .filter("action != 'remove'")
        .groupBy("list_name", "pattern", "action", "period")
        .agg(
            F.min("day").alias("valid_from"), F.max_by("until", "day").alias("valid_to")
        )
        .drop("period")
    )


def match_url_rules(
    captures: DataFrame, intervals: DataFrame, output_col: str = "listing"
) -> DataFrame:
    """Add ``output_col`` with the row of ``intervals`` that best matches each ``url`` and ``fetched_at``, or null.

    Among the entries valid on the UTC fetch date, precedence goes to the most host labels, then the longest path,
    then ``block`` over ``allow``, then the list name that sorts last. Scheme, user, port, query, fragment, case and
    percent-encoding are ignored, ``..`` is resolved, and an internationalized host matches its Punycode form. A null
    or hostless URL or a null timestamp never matches. Duplicate rows are preserved and get the same result; empty
    input gives empty output. As in :func:`build_validity_intervals`, an interval supersedes any earlier one for the
    same list and pattern.
    """
    labels, segments = _split_url(F.col("pattern"))
    rules = materialize(
        intervals.withColumns({"labels": F.size(labels), "segments": F.size(segments)})
    )
    max_labels, max_segments = (
        rules.agg(F.max("labels"), F.max("segments")).fillna(0).first()
    )

    day = F.date_from_unix_date(
        F.floor(F.unix_seconds(captures["fetched_at"]) / 86_400).cast("int")
    )
    join_key = unique_column_name(captures, "capture")
    candidates = captures.select("url", day.alias("day")).dropna()
    candidates = candidates.withColumn(
        "pattern",
        F.explode(_generate_candidate_patterns(F.col("url"), max_labels, max_segments)),
    )
    matches = materialize(
        join_aggregate(candidates, rules.select("pattern").distinct(), "pattern")
    )
    best_matches = (
        join_aggregate(
            matches,
            _get_rules_as_of(matches.select("pattern", "day").distinct(), rules),
            ["pattern", "day"],
        )
        .groupBy(F.struct("url", "day").alias(join_key))
        .agg(F.max("rule")["listing"].alias(output_col))
    )
    keyed_captures = captures.drop(output_col).withColumn(
        join_key, F.struct("url", day.alias("day"))
    )
    return join_aggregate(keyed_captures, best_matches, join_key, "left").drop(join_key)


def drop_blocked_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Drop the captures that are blocked according to :func:`match_url_rules`, leaving other rows unchanged."""
    listing_col = unique_column_name(captures, "listing")
    return (
        match_url_rules(captures, intervals, listing_col)
        .filter(~is_blocked(F.col(listing_col)))
        .drop(listing_col)
    )


def is_blocked(listing: Column) -> Column:
    """Return whether a listing from :func:`match_url_rules` blocks its capture. The result is never null."""
    return listing["action"].eqNullSafe("block")


def _get_rules_as_of(pattern_days: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` in effect for each ``pattern`` and ``day``, omitting those with none.

    This is an as-of join: the lookup days are unioned into each list's timeline and forward-filled with the latest
    interval starting on or before them. The ``rule`` struct sorts by precedence.
    """
    listing = F.struct(
        "list_name", "pattern", "action", "valid_from", "valid_to"
    ).alias("listing")
    rule = F.struct("labels", "segments", "action", listing)
    interval_starts = rules.select(
        "list_name", "pattern", F.col("valid_from").alias("day"), rule.alias("begins")
    )
    lookups = pattern_days.join(
        rules.select("list_name", "pattern").distinct(), "pattern"
    )
    as_of_window = Window.partitionBy("list_name", "pattern").orderBy("day")
    return (
        interval_starts.unionByName(lookups, allowMissingColumns=True)
        .withColumn("rule", F.last("begins", ignorenulls=True).over(as_of_window))
        .filter(
            "begins IS NULL AND rule IS NOT NULL AND coalesce(day < rule.listing.valid_to, true)"
        )
        .groupBy("pattern", "day")
        .agg(F.max("rule").alias("rule"))
    )


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into normalized host labels and path segments."""
    host, path = (
        F.regexp_extract(F.lower(url), HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    decoded_path = F.coalesce(
        F.lower(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2b")))), path
    )
    punycode = F.when(
        host.rlike(r"\P{ASCII}"),
        F.try_reflect(F.lit("java.net.IDN"), F.lit("toASCII"), host),
    )
    labels = F.filter(
        F.split(F.coalesce(punycode, host), r"\."), lambda label: ~label.isin("", "*")
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    raw_segments = F.filter(
        F.split(decoded_path, "/"), lambda segment: ~segment.isin("", ".")
    )
    resolved = F.aggregate(
        raw_segments, F.array().cast("array<string>"), resolve_segment
    )
    segments = F.when(decoded_path.contains(".."), resolved).otherwise(raw_segments)
    return labels, F.transform(
        segments,
        lambda segment: F.lower(F.regexp_replace(F.url_encode(segment), r"\+", "%20")),
    )


def _join_url(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _generate_candidate_patterns(
    url: Column, max_labels: int, max_segments: int
) -> Column:
    """Return every pattern matching ``url``, up to ``max_labels`` host labels and ``max_segments`` path segments."""

    def build_patterns(parts: Column) -> Column:
        labels = parts["labels"]
        segments = parts["segments"]
        label_counts = F.slice(
            F.sequence(F.lit(1), F.size(labels)),
            1,
            F.least(F.size(labels), F.lit(max_labels)),
        )
        depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))

        def build_host_patterns(host: Column) -> Column:
            return F.transform(
                depths, lambda depth: _join_url(host, F.slice(segments, 1, depth))
            )

        return F.flatten(
            F.transform(
                label_counts,
                lambda count: build_host_patterns(F.slice(labels, -count, count)),
            )
        )

    labels, segments = _split_url(url)
    return F.transform(
        F.array(F.struct(labels.alias("labels"), segments.alias("segments"))),
        build_patterns,
    )[0]
