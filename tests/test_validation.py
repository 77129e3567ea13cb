"""Validation rules, the valid/rejected split and keyed de-duplication on made-up lines."""

from cardlake.plans import silver
from cardlake.session import RunIdentity

RAW = ("id bigint, date string, client_id bigint, card_id bigint, amount string, use_chip string, "
       "merchant_id bigint, merchant_city string, merchant_state string, zip string, mcc string, errors string")
GOOD = ("2020-01-05 10:00:00", 1, 2, "$5.00", "Chip Transaction", 3, "X", "NY", "10001", "5411", None)


def line(i, **over):
    names = ["date", "client_id", "card_id", "amount", "use_chip", "merchant_id", "merchant_city",
             "merchant_state", "zip", "mcc", "errors"]
    values = dict(zip(names, GOOD))
    values.update(over)
    return (i, *[values[n] for n in names])


def test_first_failing_rule_names_the_reason(spark):
    # Made-up lines, one per rule, plus lines that must pass.
    rows = [
        line(None),
        line(2, date="not-a-date", amount="N/A"),
        line(3, client_id=None),
        line(4, card_id=None),
        line(5, amount="(5.00)"),
        line(6, mcc="54l1"),
        line(7, use_chip=None),
        line(8, use_chip="   "),
        line(9, use_chip="chip transaction"),
        line(10, amount="$0.00"),
        line(11, amount="$-3.00", merchant_id=None),
        line(12, mcc="9999"),
    ]
    raw = spark.createDataFrame(rows, RAW)
    q = silver.transaction_quarantine(raw, RunIdentity.replay())
    got = {r.transaction_id: r.rejection_reason for r in q.collect()}
    assert got == {None: "INVALID_TRANSACTION_ID", 2: "INVALID_TRANSACTION_DATE", 3: "MISSING_CLIENT_ID",
                   4: "MISSING_CARD_ID", 5: "INVALID_AMOUNT", 6: "MISSING_MCC", 7: "MISSING_TRANSACTION_METHOD",
                   8: "INVALID_TRANSACTION_METHOD", 9: "INVALID_TRANSACTION_METHOD"}
    valid = {r.transaction_id for r in silver.silver_transactions(raw, RunIdentity.replay()).collect()}
    assert valid == {10, 11, 12}


def test_repeats_split_and_dedup(spark):
    rows = [line(1), line(1, amount="N/A"), line(2, amount="N/A"), line(2, amount="N/A"),
            line(3, amount="$9.00"), line(3, amount="$1.00"), line(3, amount="$1.00", merchant_city=None)]
    raw = spark.createDataFrame(rows, RAW)
    run = RunIdentity.replay()
    kept = {r.transaction_id: r for r in silver.silver_transactions(raw, run).collect()}
    assert set(kept) == {1, 3}
    assert str(kept[3].amount) == "1.00" and kept[3].merchant_city == "X"
    rejected = silver.transaction_quarantine(raw, run).collect()
    assert sorted(r.transaction_id for r in rejected) == [1, 2, 2]


def test_cards_keep_one_null_key_row(spark):
    raw = spark.createDataFrame(
        [(None, 1, "Visa", "Debit", "4000000000000042", "02/2024", "123", "YES", "1", "$100", "01/2010", "2015", "No"),
         (None, 2, "Visa", "Debit", "4000000000000043", "02/2024", "123", "YES", "1", "$100", "01/2010", "2015", "No")],
        "id bigint, client_id bigint, card_brand string, card_type string, card_number string, expires string, "
        "cvv string, has_chip string, num_cards_issued string, credit_limit string, acct_open_date string, "
        "year_pin_last_changed string, card_on_dark_web string")
    out = silver.silver_cards(raw, RunIdentity.replay())
    assert out.count() == 1
    assert "cvv" not in out.columns and "card_number" not in out.columns
