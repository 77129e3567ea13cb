"""Raw file scans: CSV bound by header, whole-file and per-line JSON documents, and
the unpivot route for code files; all inputs are made up by the tests."""

import json

import pytest
from pyspark.sql import functions as F

from cardlake.operators.quality import require_columns
from cardlake.operators.reshape import unpivot_columns
from cardlake.plans.audits import REQUIRED_COLUMNS
from cardlake.plans.conform import mcc_entries
from cardlake.plans.ingest import land_raw_files
from cardlake.plans.silver import silver_fraud_labels
from cardlake.session import RunIdentity
from cardlake.sources.landing import documents_from_files, read_feed, scan_csv_strings, scan_json_multiline


def test_csv_columns_bind_by_header(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    (tmp_path / "a" / "part.csv").write_text('id,amount,use_chip\n1,"$1,200.00",Chip Transaction\n2,,x\n')
    (tmp_path / "b" / "part.csv").write_text('use_chip,id,amount\nChip Transaction,1,"$1,200.00"\nx,2,\n')
    a = scan_csv_strings(spark, str(tmp_path / "a")).select("id", "amount", "use_chip")
    b = scan_csv_strings(spark, str(tmp_path / "b")).select("id", "amount", "use_chip")
    assert sorted(a.collect()) == sorted(b.collect())
    assert {f.dataType.simpleString() for f in a.schema.fields} == {"string"}
    assert a.where("id = '1'").first().amount == "$1,200.00"
    assert a.where("id = '2'").first().amount is None
    with pytest.raises(ValueError):
        require_columns(a, ["id", "amount", "use_chip", "merchant_id"], "transactions")


def test_quotes_backslashes_and_spaces_survive(spark, tmp_path):
    (tmp_path / "odd.csv").write_text('id,a,b\n1,"say ""hi"", ok","\\"\n2, é\t,""\n3,"C:\\new, x",\n4," ""","a\\"\n')
    rows = {r.id: (r.a, r.b) for r in scan_csv_strings(spark, str(tmp_path)).collect()}
    assert rows == {"1": ('say "hi", ok', "\\"), "2": (" é\t", None), "3": ("C:\\new, x", None), "4": (' "', "a\\")}


def write_delivery(folder, transactions):
    """Made-up files of all five feeds, with the given files of transaction lines."""
    folder.mkdir()
    for feed in ("card_txns", "card_accounts", "cardholders", "mcc_docs", "fraud_docs"):
        (folder / feed).mkdir()
    for name, text in transactions.items():
        (folder / "card_txns" / name).write_text(text)
    for feed in ("card_accounts", "cardholders"):
        names = REQUIRED_COLUMNS[feed]
        (folder / feed / "all.csv").write_text(",".join(names) + "\n" + ",".join("7" for _ in names) + "\n")
    (folder / "mcc_docs" / "codes.json").write_text('{"5411": "Grocery"}')
    (folder / "fraud_docs" / "labels.json").write_text('{\n  "target": {"1": "Yes"}\n}')
    return {feed: str(folder / feed) for feed in ("card_txns", "card_accounts", "cardholders", "mcc_docs", "fraud_docs")}


def test_files_land_as_feeds_and_replace_only_their_own_lines(spark, tmp_path):
    names = list(REQUIRED_COLUMNS["card_txns"])
    swapped = names[::-1]
    line = {name: name for name in names} | {"id": "1", "client_id": "2", "card_id": "3", "merchant_id": "4"}
    first = ",".join(names) + "\n" + ",".join(line[n] for n in names) + "\n"
    second = ",".join(swapped) + "\n" + 2 * (",".join(line[n] for n in swapped) + "\n")
    landing = str(tmp_path / "landing")
    landed = land_raw_files(spark, write_delivery(tmp_path / "one", {"a.csv": first, "b.csv": second}), landing)
    assert {tuple(r)[:12] for r in landed.collect()} == {tuple(int(v) if v.isdigit() else v for v in line.values())} and landed.count() == 3
    assert [r.body for r in read_feed(spark, landing, "fraud_docs").collect()] == ['{\n  "target": {"1": "Yes"}\n}']
    # A corrected file replaces its lines, and a new delivery adds to the others.
    (tmp_path / "one" / "card_txns" / "b.csv").write_text(first)
    land_raw_files(spark, {f: str(tmp_path / "one" / f) for f in REQUIRED_COLUMNS}, landing)
    landed = land_raw_files(spark, write_delivery(tmp_path / "two", {"c.csv": first}), landing)
    assert sorted((r.src_file.rsplit("/", 1)[-1], r["count"]) for r in landed.groupBy("src_file").count().collect()) == [("a.csv", 1), ("b.csv", 1), ("c.csv", 1)]


def test_a_missing_column_stops_the_landing(spark, tmp_path):
    with pytest.raises(ValueError, match="merchant_id"):
        land_raw_files(spark, write_delivery(tmp_path / "files", {"a.csv": "id,date\n1,2\n"}), str(tmp_path / "landing"))
    assert not (tmp_path / "landing").exists()


def test_mixed_headers_in_one_folder_are_refused(spark, tmp_path):
    (tmp_path / "m").mkdir()
    (tmp_path / "m" / "1.csv").write_text("id,amount\n1,$5.00\n")
    (tmp_path / "m" / "2.csv").write_text("amount,id\n$6.00,2\n")
    with pytest.raises(Exception):
        scan_csv_strings(spark, str(tmp_path / "m")).collect()


def test_label_documents_whole_or_one_per_line(spark, tmp_path):
    # Made-up label files: one pretty-printed document per file, or one document per line.
    docs = [{"target": {"1": "Yes", "07": " no ", "TX-9": "No"}}, {"target": {"7": "maybe", "8": "NO"}}]
    (tmp_path / "whole").mkdir()
    (tmp_path / "lines").mkdir()
    for i, d in enumerate(docs):
        (tmp_path / "whole" / f"{i}.json").write_text(json.dumps(d, indent=4))
    (tmp_path / "lines" / "all.json").write_text("\n".join(json.dumps(d) for d in docs) + "\n")
    run = RunIdentity.replay()
    whole = silver_fraud_labels(documents_from_files(spark, str(tmp_path / "whole")), run)
    lines = silver_fraud_labels(documents_from_files(spark, str(tmp_path / "lines"), one_document_per_line=True), run)
    want = {(1, True), (7, False), (8, False)}
    assert {(r.transaction_id, r.is_fraud) for r in whole.collect()} == want
    assert {(r.transaction_id, r.is_fraud) for r in lines.collect()} == want


def test_code_file_by_unpivot_matches_the_map_route(spark, tmp_path):
    # A made-up code file, pretty-printed, with a padded description and a non-numeric key.
    codes = {"5411": "Grocery stores, supermarkets", "05999": " Misc retail ", "x1": "junk"}
    (tmp_path / "codes.json").write_text(json.dumps(codes, indent=4))
    wide = scan_json_multiline(spark, str(tmp_path / "codes.json"))
    long = unpivot_columns(wide, "code_text", "mcc_description")
    by_unpivot = {(r.code_text, r.mcc_description) for r in long.collect()}
    docs = documents_from_files(spark, str(tmp_path / "codes.json"))
    by_map = {(r.mcc, r.mcc_description) for r in mcc_entries(docs).collect()}
    assert by_unpivot == set(codes.items())
    assert by_map == {(5411, "Grocery stores, supermarkets"), (5999, " Misc retail "), (None, "junk")}
    assert docs.select(F.col("doc_id")).distinct().count() == 1
