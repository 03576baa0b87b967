"""End-to-end tests of the candle job, from input trade files to output candle files."""

from __future__ import annotations

import gzip
from pathlib import Path
from urllib.parse import unquote

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from wickgrid.__main__ import main
from wickgrid.errors import BadInputError
from wickgrid.operators.candles import CandleSettings
from wickgrid.plans.candle_job import run_candle_job, run_candle_jobs
from wickgrid.queries import candle_files
from wickgrid.sources.tables import load_table

# Synthetic trades covering timestamp ties, candle and session boundaries, negative prices and 64-bit ids.
WIDE_CSV = """\
#SYMBOL,X1,MOMENT,ID_DEAL,PRICE_DEAL,X2,X3,X4
AAH1,F,20110111095959999,1,99.00,1,0,S
AAH1,F,20110111100000000,12,10.40,1,0,S
AAH1,F,20110111100000000,11,10.25,1,0,S
AAH1,F,20110111100200000,13,12.00,1,0,S
XAAH1,F,20110111100300000,14,30.45,1,0,S
AAH1,F,20110111100500000,17,11.00,1,0,S
AAH1,F,20110111175959999,18,13.00,1,0,S
AAH1,F,20110111180000000,19,14.00,1,0,S
"""
NARROW_CSV = """\
PRICE_DEAL,ID_DEAL,MOMENT,SYMBOL
9.50,16,20110111100459999,AAH1
9.00,15,20110111100459999,AAH1
-2.00,3000000000,20110112100000000,BBH1
-3.00,3000000001,20110112100001000,BBH1
"""
DAY_SESSION_CANDLES = [
    "AAH1,20110111100000000,10.3,12.0,9.0,9.5",
    "AAH1,20110111100500000,11.0,11.0,11.0,11.0",
    "AAH1,20110111175500000,13.0,13.0,13.0,13.0",
    "BBH1,20110112100000000,-2.0,-2.0,-3.0,-3.0",
    "XAAH1,20110111100000000,30.5,30.5,30.5,30.5",
]
DAY_SESSION_SETTINGS = CandleSettings(time_to="1800")


def list_visible_files(directory: Path) -> list[Path]:
    return sorted(path for path in directory.iterdir() if path.name[0] not in "._")


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for path in list_visible_files(output_dir)
        for line in path.read_text().splitlines()
    ]


@pytest.fixture
def trades(tmp_path):
    trades_dir = tmp_path / "trades"
    trades_dir.mkdir()
    (trades_dir / "a.csv").write_text(WIDE_CSV)
    (trades_dir / "b.csv").write_text(NARROW_CSV)
    return trades_dir


@pytest.mark.parametrize("num_files", [1, 3])
def test_candles_are_ordered_across_files(spark, trades, tmp_path, num_files):
    run_candle_job(
        spark,
        str(trades),
        str(tmp_path / "out"),
        DAY_SESSION_SETTINGS,
        num_files,
        strict=True,
    )
    assert read_output_lines(tmp_path / "out") == DAY_SESSION_CANDLES
    assert len(list_visible_files(tmp_path / "out")) == num_files


def test_cli_with_quoted_pattern_and_width_that_does_not_divide_the_day(
    spark, trades, tmp_path
):
    options = [
        "--securities",
        '"AAH1|BBH1"',
        "--date-to",
        "20110112",
        "--width-ms",
        "420000",
        "--time-to",
        "1800",
    ]
    main(["candles", str(trades), str(tmp_path / "out"), *options])
    assert read_output_lines(tmp_path / "out") == [
        "AAH1,20110111095500000,10.3,10.4,10.3,10.4",
        "AAH1,20110111100200000,12.0,12.0,9.0,11.0",
        "AAH1,20110111175800000,13.0,13.0,13.0,13.0",
    ]


def test_reads_gzip_files_with_bom_and_crlf_line_endings(spark, trades, tmp_path):
    (trades / "b.csv").write_text("SYMBOL,MOMENT,PRICE_DEAL,ID_DEAL\n")
    (trades / "c.csv.gz").write_bytes(
        gzip.compress(NARROW_CSV.replace("\n", "\r\n").encode("utf-8-sig"))
    )
    run_candle_job(
        spark, str(trades), str(tmp_path / "out"), DAY_SESSION_SETTINGS, strict=True
    )
    assert read_output_lines(tmp_path / "out") == DAY_SESSION_CANDLES


def test_files_by_symbol_are_numbered_in_time_order(spark, trades, tmp_path):
    run_candle_job(
        spark,
        str(trades),
        str(tmp_path / "out"),
        DAY_SESSION_SETTINGS,
        num_files=2,
        by_symbol=True,
    )
    file_names = [path.name for path in list_visible_files(tmp_path / "out")]
    assert file_names == [
        "AAH1-r-00000",
        "AAH1-r-00001",
        "BBH1-r-00001",
        "XAAH1-r-00000",
    ]
    assert read_output_lines(tmp_path / "out") == DAY_SESSION_CANDLES
    assert [path.name for path in (tmp_path / "out").glob("_*")] == ["_SUCCESS"]


def test_file_names_are_escaped_and_unique_per_symbol(spark, any_tables):
    result_df = candle_files.candle_files_by_symbol(spark, any_tables)
    assert_matches_sql(
        result_df.drop("file_name"),
        any_tables,
        candle_files.DAY_SESSION_LINES_BY_SYMBOL_SQL,
    )
    files = result_df.select("symbol", "file_name").distinct().collect()
    assert len(files) == len({name for _, name in files})
    assert all(
        unquote(name).startswith(symbol[:120]) and name[-8:] in ("-r-00000", "-r-00001")
        for symbol, name in files
    )


# Synthetic malformed files.
@pytest.mark.parametrize(
    ("text", "line_no", "reason"),
    [
        ("AAH1,20110111100000000,1.0,1", 1, "bad_header"),
        (
            "SYMBOL,MOMENT,PRICE_DEAL,ID_DEAL\n\nAAH1,20110111100000000,1.0",
            3,
            "field_count",
        ),
        (
            "SYMBOL,MOMENT,PRICE_DEAL,ID_DEAL\nAAH1,20111311100000000,1.0,1",
            2,
            "bad_moment",
        ),
    ],
)
def test_bad_input_is_quarantined_or_raises_in_strict_mode(
    spark, trades, tmp_path, text, line_no, reason
):
    (trades / "c.csv").write_text(text)
    output_dir = tmp_path / "out"
    with pytest.raises(BadInputError, match=reason):
        run_candle_job(
            spark, str(trades), str(output_dir), DAY_SESSION_SETTINGS, strict=True
        )
    assert not output_dir.exists()

    run_candle_job(spark, str(trades), str(output_dir), DAY_SESSION_SETTINGS)
    assert read_output_lines(output_dir) == DAY_SESSION_CANDLES
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}.quarantine").drop("run"),
        [("c.csv", line_no, reason, text.split("\n")[-1])],
    )


def test_missing_input_is_reported_and_nothing_is_written(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["candles", str(tmp_path / "nowhere"), str(tmp_path / "out")])
    assert "does not exist" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_existing_output_is_rejected_and_not_overwritten(spark, trades, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["candles", str(trades), str(trades)])
    assert "already exists" in capsys.readouterr().err
    assert sorted(path.name for path in trades.iterdir()) == ["a.csv", "b.csv"]


@pytest.mark.parametrize(
    "setting",
    [
        {"width_ms": 0},
        {"date_from": "2019-12-24"},
        {"time_to": "930"},
        {"time_from": "١٠٠٠"},
    ],
)
def test_malformed_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        CandleSettings(**setting)


def test_each_job_in_table_writes_output_or_rejection_reason(
    spark, awkward_tables, tmp_path
):
    root = tmp_path / "jobs"
    trades_df, jobs_df = (
        load_table(spark, awkward_tables, name) for name in ("trades", "candle_jobs")
    )
    candle_counts = dict(
        run_candle_jobs(trades_df, jobs_df, str(root))
        .groupBy("job_id")
        .count()
        .collect()
    )

    rejection_reasons = dict(spark.read.parquet(str(root / "rejected")).collect())
    assert [
        rejection_reasons[job_id].split()[0] for job_id in sorted(rejection_reasons)
    ] == ["width_ms", "invalid", "time_from"]
    for job_id, num_files in {1: 1, 2: 3, 3: 1, -4: 1, 5: 1, 6: 1}.items():
        job_dir = root / "candles" / str(job_id)
        assert len(list_visible_files(job_dir)) <= num_files
        assert len(read_output_lines(job_dir)) == candle_counts.get(job_id, 0)
