"""Alert cases against a plain version, for alerts that arrive late, twice and out of order."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from cardsentry.streaming.cases import read_cases, start_case_tracking

ALERTS = "cc_num string, trans_num string, trans_time timestamp, amt double"
PAUSE = dt.timedelta(hours=24)


def plain_cases(alerts):
    cards = defaultdict(set)
    for card, *alert in alerts:
        cards[card].add(tuple(alert))
    found = []
    for card, own in cards.items():
        groups = [[a for a in own if a[1] is None]]
        for alert in sorted((a for a in own if a[1] is not None), key=lambda a: a[1]):
            if groups[-1] and groups[-1][-1][1] is not None and alert[1] - groups[-1][-1][1] <= PAUSE:
                groups[-1].append(alert)
            else:
                groups.append([alert])
        found += [(card, g[0][1], g[-1][1], len(g), round(sum(a[2] or 0 for a in g), 6), sorted({a[0] for a in g} - {None}))
                  for g in groups if g]
    return sorted(found, key=str)


def made_up_alerts():
    random.seed(8)
    start = dt.datetime(2024, 7, 1)
    rows = []
    for i in range(300):
        card = random.choice(["busy", "busy", "4001", "4002", "4003"])
        at = None if i % 40 == 0 else start + dt.timedelta(hours=random.randint(0, 24 * (6 if card == "busy" else 60)))
        rows.append((card, None if i % 50 == 1 else f"t{i}", at, None if i % 30 == 2 else float(i)))
    # Exactly 24 hours apart, and one second more.
    edge = [("edge", f"e{i}", start + dt.timedelta(seconds=s), 1.0) for i, s in enumerate((0, 86400, 172801))]
    return rows + edge


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_repeats_and_restarts_give_the_same_cases(spark, scratch, seed):
    alerts = made_up_alerts()
    sent = alerts + random.Random(seed).sample(alerts, 60)
    random.Random(seed).shuffle(sent)

    def deliver(rows):
        spark.createDataFrame(rows, ALERTS).repartition(3).write.mode("append").parquet(f"{scratch}/alerts")
        stream = spark.readStream.schema(ALERTS).option("maxFilesPerTrigger", 2).parquet(f"{scratch}/alerts")
        start_case_tracking(stream, f"{scratch}/slices", f"{scratch}/checkpoint", trigger={"availableNow": True}).awaitTermination()

    for part in (sent[:150], sent[150:300], sent[300:]):
        deliver(part)
        found = read_cases(spark, f"{scratch}/slices")
    got = sorted((tuple(r[:4]) + (round(r.total_amt, 6), r.trans_nums) for r in found.collect()), key=str)
    assert got == plain_cases(alerts)
