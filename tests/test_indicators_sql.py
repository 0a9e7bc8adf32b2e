"""Indicator jobs against their reference SQL on the small and the odd tables."""

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir, duck
from tickframe.plans import indicators as jobs
from tickframe.plans import indicators_sql as ref
from tickframe.plans import portfolio

KEYS = ["market", "reg_date"]
CASES = [
    (jobs.rsi, ref.RSI_SQL),
    (jobs.stochastics, ref.STOCHASTICS_SQL),
    (jobs.cci, ref.CCI_SQL),
    (jobs.moving_averages, ref.MOVING_AVERAGES_SQL),
    (jobs.macd, ref.MACD_SQL),
    (jobs.chaikin, ref.CHAIKIN_SQL),
    (jobs.bollinger, ref.BOLLINGER_SQL),
    (jobs.gross_return_zscore, ref.GROSS_RETURN_ZSCORE_SQL),
    (jobs.forward_return, ref.FORWARD_RETURN_SQL),
    (jobs.indicator_panel, ref.INDICATOR_PANEL_SQL),
    (jobs.quantile_long_short, ref.QUANTILE_LONG_SHORT_SQL),
    (portfolio.regime_threshold, ref.REGIME_THRESHOLD_SQL),
    (portfolio.regime_mode_fill, ref.REGIME_MODE_FILL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_factor_ranks_match_reference(spark, folder):
    root = data_dir(folder)
    assert_same(jobs.factor_rank_ic(spark, root), duck(root), ref.FACTOR_RANK_IC_SQL, keys=["factor"], rel=1e-7)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql, keys=KEYS, rel=1e-7)
