"""The command-line entry point."""

from staysight.__main__ import available, main
from tests.conftest import data_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    names = set(available())
    assert {"booking_summary", "full_build", "daily_refresh", "booking_upsert_stream"} <= names
    assert all(name in out for name in names)
    assert all((fn.__doc__ or "").strip() for fn in available().values())


def test_runs_a_job(spark, capsys):
    assert main(["superhost_performance", data_dir("sf0.001")]) == 0
    assert "total_bookings" in capsys.readouterr().out
