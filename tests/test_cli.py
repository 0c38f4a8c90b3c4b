"""The command line runs one named job over a data folder and prints its result."""

from __future__ import annotations

import pytest

from basketlens.__main__ import main


def test_cli_runs_one_job(spark, sf001, capsys):
    main([sf001, "--job", "promo_split", "--master", "local[8]", "--shuffle-partitions", "8", "--rows", "5"])
    out = capsys.readouterr().out
    assert "price_type" in out and "Full Price" in out


def test_cli_rejects_unknown_job(spark, sf001):
    with pytest.raises(SystemExit):
        main([sf001, "--job", "no_such_job", "--master", "local[8]", "--shuffle-partitions", "8"])
