"""Call order, share history and keyword rates against plain Python."""

import re
from quarry.plans.campaigns import clean, current_state, raw_campaigns
from quarry.plans.crawl import article_share_history, latest_article_shares


def test_share_history_ends_with_the_latest_count(spark, sf001):
    history = article_share_history(spark, sf001).toPandas().sort_values(["url", "fetch_no"])
    last = history.groupby("url").tail(1).set_index("url")
    latest = latest_article_shares(spark, sf001).toPandas().set_index("url")
    assert len(last) == len(latest) and (last["fetch_no"] == latest["n_fetches"].reindex(last.index)).all()
    assert last["shares"].fillna(-1).equals(latest["shares"].reindex(last.index).fillna(-1))
    before = history.groupby("url")["shares"].shift()
    assert (history["shares"] - before).round(6).fillna(-1e9).tolist() == history["change"].fillna(-1e9).tolist()
