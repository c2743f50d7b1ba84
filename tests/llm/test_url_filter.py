import random
import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest

from filinglake.llm.jobs import url_filter
from filinglake.llm.url_filter import (
    drop_blocked_captures,
    match_url_rules,
    build_validity_intervals,
)
from tests.llm.corpora import extra_columns_preserved, with_extra_columns


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def make_timestamp(days, seconds=0):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days, seconds)


@pytest.fixture
def history(spark):
    return lambda rows: spark.createDataFrame(
        rows, "list_name string, pattern string, day date, action string"
    )


@pytest.fixture
def captures(spark):
    return lambda rows: spark.createDataFrame(
        rows, "url string, fetched_at timestamp, expected string"
    )


def test_merges_rule_changes_into_validity_intervals(history):
    changes = [
        (0, "block"),
        (0, "block"),
        (3, " BLOCK "),
        (5, "remove"),
        (6, "remove"),
        (8, "remove"),
        (8, "block"),
    ]
    rows = [
        ("ads", "*.Ads.Example.", day(offset), action)
        for offset, action in [*changes, (20, "allow")]
    ]
    rows += [
        ("ads", None, day(0), "block"),
        ("ads", "", day(0), "block"),
        ("ads", "x.example", None, "block"),
    ]
    rows += [("ads", "x.example", day(0), None), ("ads", "x.example", day(0), "other")]
    rows += [(None, "y.example/A/", day(1), "block")]

    def collect_intervals(**options):
        return {
            tuple(row)
            for row in build_validity_intervals(history(rows), **options).collect()
        }

    assert collect_intervals() == {
        ("ads", "ads.example", "block", day(0), day(5)),
        ("ads", "ads.example", "block", day(8), day(20)),
        ("ads", "ads.example", "allow", day(20), None),
        (None, "y.example/a", "block", day(1), None),
    }
    expiring = [(0, 5), (8, 11), (20, 23), (1, 4)]
    assert {row[3:] for row in collect_intervals(max_age_days=3)} == {
        (day(start), day(end)) for start, end in expiring
    }


def test_handles_url_edge_cases_and_interval_boundaries(history, captures):
    changes = [
        ("bad.example", 1, "block"),
        ("bad.example", 3, "remove"),
        ("bad.example/help desk", 0, "allow"),
    ]
    changes += [("bad.example/help%20desk", 0, "allow"), ("[::1]", 0, "block")]
    intervals = build_validity_intervals(
        history([("list", pattern, day(n), action) for pattern, n, action in changes])
    )
    boundaries = {
        make_timestamp(1, -1): None,
        make_timestamp(1): "block",
        make_timestamp(3, -1): "block",
        make_timestamp(3): None,
    }
    rows = [
        ("http://bad.example", fetched_at, action)
        for fetched_at, action in boundaries.items()
    ]
    expected_by_url = {
        " HTTPS://user:pw@WWW.Bad.Example.:8080/a?b#c": "block",
        "bad.example?next=/help%20desk": "block",
        "http://bad.example//./Help%20D%65sk/more": "allow",
        "http://bad.example/help%20desks": "block",
        "http://bad.example/%zz": "block",
        "http://" + "a." * 5000 + "bad.example" + "/b" * 5000: "block",
        "http://[::1]:80/": "block",
        "http://notbad.example/": None,
        "http://bad.example@good.example/bad.example": None,
        "http:///nowhere": None,
        "": None,
        None: None,
    }
    rows += [
        (url, make_timestamp(2), action) for url, action in expected_by_url.items()
    ] + [("bad.example", None, None), rows[1]]
    extra_columns = ("day", "pattern", "capture", "action")
    captures_df = with_extra_columns(captures(rows), "listing", *extra_columns)
    results = match_url_rules(captures_df, intervals).collect()
    assert len(results) == len(rows) and extra_columns_preserved(
        results, *extra_columns
    )
    assert [
        row.url
        for row in results
        if (row.listing and row.listing.action) != row.expected
    ] == []
    unblocked_rows = drop_blocked_captures(captures_df, intervals).collect()
    assert Counter(row.expected for row in unblocked_rows) == Counter(
        row[2] for row in rows if row[2] != "block"
    )
    assert extra_columns_preserved(unblocked_rows, "listing")


def test_join_matches_history_replay(history, captures):
    rng = random.Random(19)
    actions = ["remove", "allow", "block"]

    def random_url_parts():
        return [*rng.choices("ab", k=rng.randrange(3)), "test"], rng.choices(
            "xy", k=rng.randrange(3)
        )

    def format_url(host, path):
        return "/".join([".".join(host), *path])

    def replay_history(host, path, as_of):
        state = {
            (name, format_url(domain, prefix)): (len(domain), len(prefix), action, name)
            for change_day, _, name, domain, prefix, action in changes
            if change_day <= as_of
            and host[-len(domain) :] == domain
            and path[: len(prefix)] == prefix
        }
        active = [
            (rank, pattern)
            for (_, pattern), rank in state.items()
            if rank[2] != "remove"
        ]
        return (
            " ".join([max(active)[0][3], max(active)[1], max(active)[0][2]])
            if active
            else None
        )

    raw_changes = [
        (rng.randrange(20), rng.choice("LM"), *random_url_parts(), rng.choice(actions))
        for _ in range(150)
    ]
    changes = sorted(
        (change_day, actions.index(action), *rule, action)
        for change_day, *rule, action in raw_changes
    )
    queries = [(*random_url_parts(), rng.randrange(-1, 21)) for _ in range(400)]
    intervals = build_validity_intervals(
        history([(n, format_url(h, p), day(d), a) for d, n, h, p, a in raw_changes])
    )
    rows = [
        (
            f"https://{format_url(h, p)}",
            make_timestamp(d, rng.randrange(86_400)),
            replay_history(h, p, d),
        )
        for h, p, d in queries
    ]
    results = match_url_rules(captures(rows), intervals).collect()
    assert len(results) == 400 and all(
        (row.listing and " ".join(row.listing[:3])) == row.expected for row in results
    )


def test_skewed_host_avoids_range_join_over_full_history(spark, history, capsys):
    changes = [
        (None, "busy.example", day(offset), ("block", "allow", "remove")[offset % 3])
        for offset in range(3000)
    ]
    captures_df = spark.range(60_000).selectExpr(
        "concat('http://busy.example/', id) AS url",
        f"timestamp_seconds({int(make_timestamp(0).timestamp())} + id % 3000 * 86400) AS fetched_at",
        "array('block', 'allow', NULL)[int(id % 3)] AS expected",
    )
    result_df = match_url_rules(captures_df, build_validity_intervals(history(changes)))
    assert result_df.selectExpr(
        "count(*)", "count_if(listing.action <=> expected)"
    ).first() == (60_000, 60_000)
    result_df.explain("formatted")
    assert set(re.findall("Join condition: (.*)", capsys.readouterr().out)) == {"None"}


def test_empty_tables(history, captures):
    captures_df = captures([("http://a.example", make_timestamp(0), None)])
    assert [
        row.listing
        for row in match_url_rules(
            captures_df, build_validity_intervals(history([]))
        ).collect()
    ] == [None]
    assert match_url_rules(
        captures([]),
        build_validity_intervals(history([("l", "a.example", day(0), "block")])),
    ).isEmpty()


def test_job_normalizes_dot_segments_and_idn_hosts(spark, tmp_path):
    rules = dict.fromkeys(
        ["a.example/bad", "b.example", "xn--bcher-kva.example"], "block"
    )
    rules["b.example/ok"] = "allow"
    expected_blocked = {
        "http://a.example/x/../bad": True,
        "http://a.example/../../x/%2E%2e/bad/y": True,
        "http://a.example/bad/..": False,
        "http://a.example/..bad": False,
        "http://b.example/ok/../evil": True,
        "http://b.example/evil/../ok/a..b": False,
        "http://www.BÜCHER.example/": True,
        f"http://{'ü' * 80}..example/": False,
    }
    changes = [("list", pattern, day(1), action) for pattern, action in rules.items()]
    history_df = spark.createDataFrame(
        changes, "list_name string, pattern string, day date, action string"
    )
    history_df.write.parquet(f"{tmp_path}/list_history.parquet")
    pages = [
        (offset, url, make_timestamp(offset))
        for url in expected_blocked
        for offset in (0, 2, 9)
    ]
    captures_df = spark.createDataFrame(
        pages, "page_id long, url string, fetched_at timestamp"
    )
    captures_df.write.parquet(f"{tmp_path}/captures.parquet")
    rows = url_filter(spark, str(tmp_path), max_age_days=5).collect()
    assert len(rows) == len(pages) and all(
        row.blocked == (row.page_id == 2 and expected_blocked[row.url]) for row in rows
    )
