import pytest

from auctionlake.catalog import get_downstream_jobs, get_jobs
from auctionlake.cli import build_parser, main
from auctionlake.plans.browse import browse_listings
from tests.support import assert_same_rows, june, collect_rows


def test_help_lists_all_jobs():
    help_tokens = build_parser().format_help().split()
    assert all(name in help_tokens for name in [*get_jobs(), *get_downstream_jobs()])


def test_options_are_passed_to_job(spark, messy_dir, tmp_path, capsys):
    options = [
        "--as-of",
        "2025-06-12",
        "--source",
        "All",
        "--day-range",
        "any",
        "--out-dir",
        str(tmp_path),
    ]
    main(
        [
            "browse_listings",
            messy_dir,
            *options,
            "--save",
            str(tmp_path / "result"),
            "--show",
            "2",
        ],
        spark,
    )

    expected_df = browse_listings(
        spark, messy_dir, as_of=june(12), source="All", day_range=None
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), collect_rows(expected_df)
    )
    assert (tmp_path / "combined_auctions_filtered_20250612").is_dir()
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_downstream_job_reads_upstream_output(spark, messy_dir, out_dir):
    main(
        [
            "alert_outbox",
            messy_dir,
            "--as-of",
            "2025-06-17",
            "--out-dir",
            out_dir,
            "--show",
            "0",
        ],
        spark,
    )
    digest = spark.read.parquet(f"{out_dir}/outbox").filter("has_attachment").first()
    main(
        [
            "digest_matches",
            out_dir,
            "2025-06-17",
            str(digest.subscription_id),
            "--save",
            f"{out_dir}/matches",
        ],
        spark,
    )
    assert spark.read.parquet(f"{out_dir}/matches").count() == digest.match_count


def test_spark_conf_is_passed_to_session(spark, empty_dir, monkeypatch):
    captured_conf = {}
    monkeypatch.setattr(
        "auctionlake.cli.build_session",
        lambda conf: captured_conf.update(conf) or spark,
    )
    main(
        [
            "validate_subscriptions",
            empty_dir,
            "--conf",
            "spark.executor.extraJavaOptions=-Dx=1",
            "--show",
            "0",
        ]
    )
    assert captured_conf == {"spark.executor.extraJavaOptions": "-Dx=1"}


def test_invalid_date_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["daily_run", "anywhere", "--as-of", "24/06/2025"])
    assert "--as-of" in capsys.readouterr().err
