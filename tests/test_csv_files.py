"""CSV files read with Spark's CSV source: columns bound by position."""

import datetime as dt

from cardsentry.sources.files import read_cardholders_csv, read_transactions_csv


def test_transactions_bind_by_position(spark, scratch):
    # A made-up file whose header names the columns in another order.
    text = ("trans_num,cc_num,first,last,trans_date,trans_time,unix_time,category,merchant,amt,"
            "merch_lat,merch_long,is_fraud\n"
            '4001,Ana,Ex,t1,2024-01-05,12:14:25,17,travel,"Keeper, ""bees""",x,41.0,-100.0,1\n')
    path = f"{scratch}/tx.csv"
    with open(path, "w") as f:
        f.write(text)
    row = read_transactions_csv(spark, path).first()
    assert row.cc_num == "4001" and row.trans_num == "t1"
    assert row.merchant == 'Keeper, "bees"' and row.amt is None and row.is_fraud == 1.0


def test_cardholders_keep_text_and_written_date(spark, scratch):
    # A made-up cardholder file.
    text = ("cc_num,first,last,gender,street,city,state,zip,lat,long,job,dob\n"
            '4000000000000001,Ana,Example,F,1 Test Way,Sampleton,KS,0501,40.0,-100.0,"Keeper, bees",'
            "1930-03-10T00:00:00.000+05:53\n")
    path = f"{scratch}/customer.csv"
    with open(path, "w") as f:
        f.write(text)
    row = read_cardholders_csv(spark, path).first()
    assert row.zip == "0501" and row.job == "Keeper, bees" and row.dob == dt.date(1930, 3, 10)
