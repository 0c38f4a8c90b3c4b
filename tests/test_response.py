"""Response of households to promotions, on rows made up for the tests and worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest

from basketlens.operators import elasticity, response
from basketlens.operators.demand import PAIR, REGRESSION_FEATURES
from basketlens.plans import jobs

LINES = ("household_key long, PRODUCT_ID long, STORE_ID long, DAY int, WEEK_NO int, QUANTITY long, SALES_VALUE double, "
         "RETAIL_DISC double, COUPON_DISC double, COUPON_MATCH_DISC double")


def _lines(spark, rows):
    """Lines of (household, product, store, day, units, discount)."""
    return spark.createDataFrame([(h, p, s, d, (d - 1) // 7 + 1, n, 1.0, off, 0.0, 0.0) for h, p, s, d, n, off in rows], LINES)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([(1, "TEA"), (2, "TEA"), (3, "MISC ITEMS")], "PRODUCT_ID long, COMMODITY_DESC string")


def test_stockpiling_joins_the_lines_of_a_day_and_leaves_out_the_last_purchase(spark, products):
    lines = _lines(spark, [
        (1, 1, 1, 1, 2, 0.0), (1, 2, 1, 1, 2, -1.0),  # one discounted purchase of 4 units, 6 days before the next
        (1, 1, 1, 7, 1, 0.0), (1, 1, 1, 9, 3, None), (1, 1, 1, 13, 50, -1.0),  # full price: 1 unit for 2 days, 3 for 4
        (2, 1, 1, 1, 9, 0.0), (2, 1, 1, 5, 9, 0.0),  # never on discount
        (1, 3, 1, 1, 5, 0.0), (1, 3, 1, 2, 5, -1.0), (1, 3, 1, 3, 5, 0.0), (1, 99, 1, 2, 5, 0.0)])
    assert [tuple(r) for r in response.stockpiling(lines, products).collect()] == [("TEA", 1, 4.0, 2.0, 6.0, 3.0, 2.0, 2.0)]


def test_exposure_lift_compares_stores_of_one_week(spark, products):
    causal = spark.createDataFrame(
        [(1, 1, 1, "5", "0"), (1, 1, 1, "0", "A"), (1, 2, 1, "0", " A "), (1, 3, 1, None, None), (2, 1, 1, "A", " 0"), (2, 2, 1, "1", "")],
        "PRODUCT_ID long, STORE_ID long, WEEK_NO int, display string, mailer string").coalesce(1)
    causal = causal.selectExpr("*", "struct(0L as part, 'a' as file, monotonically_increasing_id() as row) as _row_order")
    lines = _lines(spark, [(1, 1, 1, 1, 6, 0.0), (1, 1, 1, 2, 2, 0.0), (1, 1, 2, 1, 4, 0.0), (1, 1, 9, 1, 70, 0.0), (1, 2, 2, 1, 3, 0.0)])
    got = {r.channel: tuple(r)[2:] for r in response.exposure_lift(lines, products, causal).collect()}
    # Display: store 1 sold 8, stores 2 and 3 sold 4 and 0; product 2 sold 3 and 0.  Mailer: store 2 sold 4, the others 8 and 0.
    assert got == {"display": (2, 5.5, 1.0, 5.5), "mailer": (1, 4.0, 4.0, 1.0)}


def test_lapse_predictions_rest_on_earlier_lines_only(spark):
    rng = np.random.default_rng(5)
    rows = [(h, 1, 1, int(d), 1, 0.0) for h in range(60) for d in rng.integers(1, 280, rng.integers(1, 30))] + [(99, 1, 1, 280, 1, 0.0)]
    last = 40

    def predicted(rows):
        return {(r.cutoff_week, r.household_key): r for r in response.lapsing_households(_lines(spark, rows)).collect()}

    full = predicted(rows)
    changed = predicted([r for r in rows if r[3] <= 7 * (last - 8) or r[0] % 2 == 1])
    seen = {(c, r[0]) for r in rows for c in (last - 8, last) if (r[3] - 1) // 7 + 1 <= c}
    assert set(full) == seen
    for (week, household), row in full.items():
        assert 0 <= row.lapse_probability <= 1
        later = any(r[0] == household and (r[3] - 1) // 7 + 1 > week for r in rows)
        assert row.lapsed == (None if week == last else not later)
        if week < last:
            assert changed[week, household].lapse_probability == row.lapse_probability
    alone = predicted([(1, 1, 1, 1, 1, 0.0)])  # nothing to learn from
    assert {key: (r.lapsed, r.lapse_probability) for key, r in alone.items()} == {(1, 1): (None, 0.5)}


def test_lapse_predictions_beat_the_share_of_all_households(spark, sf01):
    lines = jobs.clean_transactions(spark, sf01)
    rows = response.lapsing_households(lines).toPandas()
    tested = rows[rows.lapsed.notna()]
    outcome = tested.lapsed.astype(float)
    weeks = lines.select("household_key", "WEEK_NO").distinct().toPandas()
    cutoff = weeks.WEEK_NO.max() - 16
    before = set(weeks[weeks.WEEK_NO <= cutoff].household_key)
    stayed = set(weeks[(weeks.WEEK_NO > cutoff) & (weeks.WEEK_NO <= cutoff + 8)].household_key)
    share = len(before - stayed) / len(before)
    assert ((tested.lapse_probability - outcome) ** 2).mean() <= ((share - outcome) ** 2).mean()


def test_segment_moves_count_every_household_once(spark, sf001):
    master = jobs.prepare_master_lines(spark, sf001)
    extra = master.where("household_key = 1 or YEAR_HALF = 2").union(master.where("YEAR_HALF = 1 and household_key % 3 > 0"))
    rows = response.segment_moves(extra.distinct(), k=3, starts=2).collect()
    sold = {r[0]: r[1] for r in extra.distinct().groupBy("YEAR_HALF").sum("SALES_VALUE").collect()}
    assert sum(r.households for r in rows) == extra.select("household_key").distinct().count()
    assert sum(r.revenue_before for r in rows) == pytest.approx(sold[1])
    assert sum(r.revenue_after for r in rows) == pytest.approx(sold[2])
    assert not any(r.from_segment is None and r.to_segment is None for r in rows)
    assert all(r.revenue_before == 0 for r in rows if r.from_segment is None)


def test_prediction_errors_match_least_squares(spark):
    rng = np.random.default_rng(2)
    columns = [*PAIR, "WEEK_NO", "log_quantity", *REGRESSION_FEATURES]
    rows = []
    for name, weeks in (("TEA", range(1, 61)), ("SALT", range(20, 61)), ("OLD", range(1, 30))):  # SALT: 15 weeks to fit on; OLD: none to test
        for trend, week in enumerate(weeks):
            x = [*rng.uniform(0, 1, 4).tolist(), float(rng.integers(0, 2)), float(trend)]
            rows.append((name, "A", week, 3 - 2 * x[0] + 0.1 * float(rng.normal()), *x))
    (got,) = elasticity.prediction_errors(spark.createDataFrame(rows, columns)).collect()
    tea = np.array([r[2:] for r in rows if r[0] == "TEA"])
    fit, test = tea[tea[:, 0] <= 34], tea[tea[:, 0] > 34]

    def design(part):
        return np.column_stack([np.ones(len(part)), part[:, 2:]])

    effects = np.linalg.lstsq(design(fit), fit[:, 1], rcond=None)[0]
    assert tuple(got) == ("TEA", "A", 34, 26, pytest.approx(abs(design(test) @ effects - test[:, 1]).mean()),
                          pytest.approx(abs(fit[:, 1].mean() - test[:, 1]).mean()), True)
