"""Landing CSV files of all feeds: typed tables, rejects with their reason, and the summary per file. The rows are made up."""

import datetime as dt
import os

from retail_metrics.plans import landing
from retail_metrics.sources.schemas import FEED_KEYS, FEEDS


def test_landed_tables_rejects_and_summary(spark, scratch_dir):
    for feed in FEED_KEYS:
        os.makedirs(f"{scratch_dir}/in/{feed}")
        names = [f.name for f in FEEDS[feed].fields if f.name != "source_file"]
        with open(f"{scratch_dir}/in/{feed}/day1.csv", "w", encoding="utf-8") as out:
            out.write(",".join(reversed(names)) + "\n")
    with open(f"{scratch_dir}/in/refund_feed/day2.csv", "w", encoding="utf-8") as out:
        out.write("order_id,product_id,refund_date,reason,ingested_at,ingest_seq\n")
        out.write('1,2,2024-01-31," NA \\ ""é""\nbroken, ",2024-02-01,7\n1,2,2024-02-31,late,2024-02-01,8\n,2,,,,9\n')
    now = dt.datetime(2024, 3, 1, 4)
    summary = landing.land_feeds(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", now).collect()
    assert [tuple(r) for r in summary] == [("refund_feed", "day2.csv", 3, 2, 1, 18)]
    rows = {tuple(r) for r in landing.landed(spark, f"{scratch_dir}/out", "refund_feed").collect()}
    day = dt.date(2024, 1, 31)
    assert rows == {(1, 2, day, ' NA \\ "é"\nbroken, ', now, "day2.csv", 7), (None, 2, None, None, now, "day2.csv", 9)}
    assert landing.landed(spark, f"{scratch_dir}/out", "customer_feed").schema == FEEDS["customer_feed"]
    (reject,) = landing.rejects(spark, f"{scratch_dir}/out").collect()
    assert (reject.table_name, reject.source_file, reject.reject_reason) == ("refund_feed", "day2.csv", "refund_date is not of type date")
    assert reject.fields[:4] == ["1", "2", "2024-02-31", "late"]
