"""Models recover planted structure; all rows are made up for the tests."""

import datetime as dt
import random
from types import SimpleNamespace

from vitrine import schemas
from vitrine.models import churn


def test_churn_model_separates_planted_signal(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(600):
        terminated = 1.0 if i % 3 == 0 else 0.0
        base = 30.0 if terminated else 80.0
        rows.append((i, base + rnd.gauss(0, 8), rnd.randint(5, 20) * 1.0, rnd.random() * 100,
                     rnd.random() * 100, 3.5 + rnd.random(), rnd.random() * 1000,
                     rnd.random() * 50, terminated))
    cols = ["shop_id", *churn.FEATURES, "terminated"]
    df = spark.createDataFrame(rows, cols)
    scored, auc, baseline = churn.churn_risk(df, df.where("terminated = 0"), seed=3)
    assert auc > 0.9 and baseline > 0.9
    assert scored.count() == sum(1 for r in rows if r[-1] == 0.0)


def test_churn_features_come_from_before_the_outcome(spark):
    """One shop, active until March and terminated in April; traffic and ratings differ by month."""
    day = dt.date
    flags = {f: True for f in schemas.BOOLEAN_FLAGS}
    history = [{"period": day(2026, m, 1), "shop_id": 1, "completion_rate": 10 * m, **flags,
                "shop_status": "actif" if m < 4 else "résilié"} for m in range(1, 7)]
    tables = {
        "completion_history": (schemas.COMPLETION_HISTORY, history),
        "review_reply_history": (schemas.REVIEW_REPLY_HISTORY, [
            {"date": day(2026, m, 1), "erp_shop_id": 1, "total_reviews": m, "answered_reviews": 0,
             "response_rate": 0.0} for m in range(1, 7)]),
        "daily_pages_reviews": (schemas.DAILY_PAGES_REVIEWS, [
            {"date": day(2026, m, 9), "erp_shop_id": "1", "page_id": "p", "media": "GMB", "rating": m / 2}
            for m in range(1, 7)]),
        "google_pages_performance_report": (schemas.GOOGLE_PAGES_PERFORMANCE_REPORT, [
            {"date": day(2026, m, 9), "page_id": "p", "business_impressions": 100 * m, "actions_total": m}
            for m in range(1, 7)]),
        "lookup_myspace": (schemas.LOOKUP_MYSPACE, [{"erp_shop_id": "1", "gmb_page_id": "p", "inactive": 1}]),
    }
    frames = {name: spark.createDataFrame([tuple(r.get(c) for c in schemas.column_names(ddl)) for r in rows], ddl)
              for name, (ddl, rows) in tables.items()}
    got = {r.month.month: r for r in churn.shop_months(SimpleNamespace(**frames)).collect()}
    assert [got[m].terminated for m in range(1, 7)] == [1.0, 1.0, 1.0, None, None, None]
    assert (got[3].completion_rate, got[3].total_reviews, got[3].rating, got[3].impressions) == (30, 3, 1.0, 200)
    assert got[1].rating is None and got[1].impressions is None
