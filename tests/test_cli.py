from datetime import date

import pytest

from filinglake import cli
from filinglake.plans import get_all_jobs
from tests.archives import make_fetch, filing, make_submissions_body, to_sorted_tuples


def test_every_job_has_subcommand_listed_in_help():
    parser = cli.build_parser()
    for name, job in get_all_jobs().items():
        assert parser.parse_args([name, "archive"]).job is job
        assert name in parser.format_help()


def test_options_match_job_signature():
    argv = "company_report archive --tickers A B --as-of 2024-06-30 --years-back 2 --no-save".split()
    options = cli.build_parser().parse_args(argv)
    assert (options.tickers, options.as_of, options.years_back, options.save) == (
        ["A", "B"],
        date(2024, 6, 30),
        2,
        False,
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args("filing_index archive --as-of soon".split())


def test_runs_job_from_command_line(spark, archive, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    archive_dir = archive(
        submissions=[
            make_fetch(
                1,
                make_submissions_body(
                    filing("10-K", "2023-03-01", "a"), filing("10-Q", "2024-05-01", "b")
                ),
            )
        ]
    )
    cli.main(
        ["newest_filings", archive_dir, "--rows", "1", "--result", f"{tmp_path}/result"]
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "form", "filings_count"
    ) == [("10-Q", 2)]
