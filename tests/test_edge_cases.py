"""Hand-built cases for the catalogue, item, lending and configuration-data rules."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from shelfmark.functions.periods import Period
from shelfmark.functions import codes
from shelfmark.operators import catalog, circulation, items, reference_data, snapshots
from tests.builders import ORGS, frame, tables, ts


def _bib(i, **kw):
    row = {"bibliographic_record_id": i, "record_status_id": 1, "ill_flag": False,
           "creation_date": ts(2023, 5, 1), "browse_title": f"Title {i}", "marc_bib_type": "a",
           "primary_marc_tom_id": 1}
    row.update(kw)
    return row


def _item(i, bib, **kw):
    row = {"item_record_id": i, "associated_bib_record_id": bib, "assigned_branch_id": 20,
           "owning_branch_id": 20, "material_type_id": 1, "record_status_id": 1, "item_status_id": 1,
           "ill_flag": False, "creation_date": ts(2023, 6, 1), "assigned_collection_id": 5,
           "shelf_location_id": 1, "barcode": f"{i:014d}"}
    row.update(kw)
    return row


SHELVES = [
    {"shelf_location_id": 1, "organization_id": 20, "description": "Adult Fiction"},
    {"shelf_location_id": 1, "organization_id": 21, "description": "Children"},
    {"shelf_location_id": 2, "organization_id": 20, "description": "Reference"},
]


def test_missing_tags_needs_none_of_the_set(spark):
    tags = [{"bibliographic_tag_id": 1, "bibliographic_record_id": 1, "tag_number": 300},
            {"bibliographic_tag_id": 2, "bibliographic_record_id": 2, "tag_number": 245}]
    t = tables(spark, organizations=ORGS, shelf_locations=SHELVES, bib_records=[_bib(1), _bib(2)],
               item_records=[_item(10, 1), _item(11, 2)], bib_tags=tags)
    got = catalog.missing_marc_tags(t, [264, 300, 650], branch=20).collect()
    assert [r.item_record_id for r in got] == [11]


def test_isbns_across_bibs_and_within_one(spark):
    tags = [{"bibliographic_tag_id": n, "bibliographic_record_id": b, "tag_number": 20}
            for n, b in [(1, 1), (2, 2), (3, 3), (4, 3)]]
    subs = [{"bibliographic_tag_id": 1, "subfield": "a", "data": "9781111111111"},
            {"bibliographic_tag_id": 2, "subfield": "a", "data": "9781111111111 (pbk.)"},
            {"bibliographic_tag_id": 3, "subfield": "a", "data": "9782222222222"},
            {"bibliographic_tag_id": 4, "subfield": "a", "data": " 9782222222222"}]
    t = tables(spark, bib_tags=tags, bib_subfields=subs)
    dup = {r.isbn: r.entry_count for r in catalog.duplicate_isbns(t).collect()}
    assert dup == {"9781111111111": 2, "9782222222222": 2}
    within = [(r.isbn, r.bibliographic_record_id) for r in catalog.isbns_repeated_within_bib(t).collect()]
    assert within == [("9782222222222", 3)]


def test_bad_barcodes_only_wrong_lengths(spark):
    barcodes = {1: "1" * 13, 2: "1" * 14, 3: "1" * 15, 4: "1" * 14 + " ", 5: None}
    t = tables(spark, item_records=[_item(i, 1, barcode=b) for i, b in barcodes.items()])
    got = sorted((r.item_record_id, r.barcode_length) for r in items.bad_barcodes(t, 20).collect())
    assert got == [(1, 13), (3, 15)]


def test_shared_shelf_ids_are_not_doubled(spark):
    it = [_item(1, 1, shelf_location_id=1), _item(2, 1, shelf_location_id=1, assigned_branch_id=21),
          _item(3, 1, shelf_location_id=None)]
    t = tables(spark, organizations=ORGS, shelf_locations=SHELVES + SHELVES[:1], item_records=it)
    got = sorted(((r.assigned_branch_id, r.shelf_location_id, r.shelf_description, r.item_count)
                  for r in items.shelf_counts(t).collect()), key=repr)
    assert got == sorted([(20, 1, "Adult Fiction", 1), (20, None, None, 1), (21, 1, "Children", 1)], key=repr)
    snap = sorted(((r.name, r.description, r.item_count)
                   for r in snapshots.shelf_location_counts(t).collect()), key=repr)
    assert snap == sorted([("Central", None, 1), ("Central", "Adult Fiction", 1), ("East", "Children", 1)],
                          key=repr)


def test_checkout_type_one_is_local_not_network(spark):
    h = [{"transaction_id": 1, "transaction_type_id": 6001, "organization_id": 20, "staff_id": 5,
          "transaction_date": ts(2024, 8, 1), "tran_client_date": ts(2024, 8, 1)}]
    d = [{"transaction_id": 1, "transaction_sub_type_id": s, "num_value": v}
         for s, v in [(145, 1), (123, 20), (125, 21), (6, 53), (38, 7), (7, 2)]]
    t = tables(spark, organizations=ORGS, transaction_headers=h, transaction_details=d)
    period = Period("2024-07-01", "2025-01-01")
    assert circulation.network_checkouts(t, period).count() == 0
    assert circulation.local_checkouts(t, period).count() == 1


def test_collection_value_text(spark):
    it = [_item(1, 1, price=decimal.Decimal("1000.1000")), _item(2, 1, price=decimal.Decimal("234.0250")),
          _item(3, 1, assigned_collection_id=6, price=None)]
    t = tables(spark, organizations=ORGS, item_records=it)
    got = {r.assigned_collection_id: (r.total_price, r.total_price_text)
           for r in items.collection_value(t).collect()}
    assert got == {5: (decimal.Decimal("1234.1250"), "$1,234.13"), 6: (None, None)}


def test_root_fund_shows_separator_only(spark):
    funds = spark.createDataFrame(
        [(1, "General", None, None, 20, 1), (2, "Books", "BK", 1, 20, None)],
        "fund_id int, name string, alternative_name string, parent_fund_id int, organization_id int, type_id int")
    types = spark.createDataFrame([(1, "Allocated")], "type_id int, type string")
    got = {r.fund_id: (r.parent, r.fund_type) for r in reference_data.fund_list(funds, types, 20).collect()}
    assert got == {1: (" - ", "1-Allocated"), 2: ("1 - General", "-")}


def test_item_search_semantics(spark):
    it = [_item(1, 1, statistical_code_id=3), _item(2, 1, statistical_code_id=None),
          _item(3, 1, statistical_code_id=8, shelf_location_id=None)]
    t = tables(spark, item_records=it)
    assert [r[0] for r in items.item_search(t, exclude={"statistical_code_id": [3]}).collect()] == [3]
    assert items.item_search(t, include={"assigned_branch_id": []}).count() == 0
    got = items.item_search(t, missing=["shelf_location_id"]).collect()
    assert [r[0] for r in got] == [3]


def test_record_lookup_ignores_case_and_trailing_blanks(spark):
    it = [_item(1, 1, barcode="AB12 "), _item(2, 1, barcode="ab12"), _item(3, 1, barcode=None)]
    t = tables(spark, item_records=it)
    listed = frame(spark, "item_records", [_item(9, 1, barcode="Ab12")]).select("barcode")
    got = sorted(r.record_id for r in items.record_lookup(t, "item", listed).collect())
    assert got == [1, 2]
    assert sorted(r.record_id for r in items.record_lookup(t, "item", ["AB12", "AB12"]).collect()) == [1, 2]


def test_bounced_contacts_normalise(spark):
    people = [{"patron_id": 1, "organization_id": 20, "patron_code_id": 1, "record_status_id": 1,
               "registration_date": ts(2020, 1, 1), "email_address": " Someone@Example.org ",
               "barcode": "P1"},
              {"patron_id": 2, "organization_id": 20, "patron_code_id": 1, "record_status_id": 1,
               "registration_date": ts(2020, 1, 1), "phone_voice3": "(555) 123-4567", "barcode": "P2"},
              {"patron_id": 3, "organization_id": 20, "patron_code_id": 1, "record_status_id": 1,
               "registration_date": ts(2020, 1, 1), "barcode": "P3"}]
    t = tables(spark, patrons=people)
    got = sorted(r.patron_id for r in lending_free_bounce(t).collect())
    assert got == [1, 2]


def lending_free_bounce(t):
    from shelfmark.operators import patrons
    # Contacts made up for the test.
    return patrons.bounced_contacts(t, ["someone@example.org"], ["555-123-4567"])


def test_embargo_spellings(spark):
    it = [_item(1, 1, name_of_piece="Embargo"), _item(2, 1, name_of_piece="EMBARGO  "),
          _item(3, 1, name_of_piece="Embargoed"), _item(4, 1, name_of_piece="embargo", item_status_id=7)]
    t = tables(spark, item_records=it)
    got = sorted(r.item_record_id for r in items.embargoed_items(t, dt.datetime(2024, 1, 1)).collect())
    assert got == [1, 2]


def test_staff_logins_rejects_inverted_period():
    import pytest
    with pytest.raises(ValueError):
        Period("2024-07-01", "2024-06-01")


def test_code_list_holds_known_and_used_codes(spark):
    it = [_item(1, 1, item_status_id=1), _item(2, 1, item_status_id=7), _item(3, 1, item_status_id=7),
          _item(4, 1, item_status_id=99)]
    t = tables(spark, item_records=it)
    got = [(r.code_id, r.description, r.records)
           for r in reference_data.code_list(t, ("item_status",)).collect()]
    used = {1: 1, 7: 2}
    assert got == [(i, name, used.get(i, 0)) for i, name in codes.ITEM_STATUS_NAMES.items()] + [(99, None, 1)]


def test_lookup_ids_keeps_existing_ids_once(spark):
    t = tables(spark, bib_records=[_bib(1), _bib(2), _bib(3, record_status_id=2)])
    listed = spark.createDataFrame([(1,), (1,), (3,), (9,), (None,)], "id bigint")
    assert sorted(tuple(r) for r in items.lookup_ids(t, "bib", listed).collect()) == [("bib", 1), ("bib", 3)]
    assert items.lookup_ids(t, "bib", listed.limit(0)).count() == 0


def test_orphan_and_single_copy_bibs(spark):
    bibs = [_bib(1), _bib(2), _bib(3, ill_flag=True), _bib(4)]
    it = [_item(1, 1), _item(2, 2), _item(3, 2), _item(4, 99)]
    t = tables(spark, bib_records=bibs, item_records=it)
    assert sorted(r[0] for r in catalog.orphan_bibs(t).collect()) == [4]
    single = catalog.single_copy_bibs(t, Period("2023-01-01", "2024-01-01")).collect()
    assert [(r.bibliographic_record_id, r.item_count) for r in single] == [(1, 1)]
    counts = {r.bibliographic_record_id: r.item_count for r in catalog.bib_item_counts(t).collect()}
    assert counts == {1: 1, 2: 2, 3: 0, 4: 0}
    assert catalog.branch_exclusive_bibs(t, 20).where(F.col("bibliographic_record_id") == 99).count() == 1


def test_password_resets_join_requests_to_updated_patrons(spark):
    from shelfmark.operators import patrons as pat
    people = [{"patron_id": p, "organization_id": b, "patron_code_id": 1, "record_status_id": 1,
               "registration_date": ts(2020, 1, 1), "update_date": u, "barcode": f"P{p}"}
              for p, b, u in [(1, 20, ts(2024, 3, 1)), (2, 20, ts(2024, 3, 1)), (3, 21, ts(2024, 3, 1)),
                              (4, 20, ts(2023, 3, 1))]]
    # Reset requests made up for the test.
    resets = spark.createDataFrame(
        [("a", 1, ts(2024, 3, 2)), ("b", 1, ts(2024, 3, 5)), ("c", 3, ts(2024, 3, 2)), ("d", 4, ts(2023, 3, 2))],
        "reset_request_id string, patron_id long, expiration_date timestamp_ntz")
    t = tables(spark, organizations=ORGS, patrons=people)
    got = [(r.patron_id, r.reset_requests, r.last_reset_expiry, r.branch_name)
           for r in pat.password_resets(t, resets, 20, Period("2024-01-01", "2025-01-01")).collect()]
    assert got == [(1, 2, ts(2024, 3, 5), "Central")]
    assert pat.password_resets(t, resets, 20, Period("2024-01-01", "2025-01-01"),
                               as_of=dt.datetime(2026, 2, 1)).count() == 0


def test_record_set_items_keeps_item_sets_of_the_owners(spark):
    sets = spark.createDataFrame([(1, "Weeding", 20, 3), (2, "Patrons", 20, 27), (3, "Other", 21, 3)],
                                 "record_set_id long, name string, organization_owner_id int, object_type_id int")
    members = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 10)], "record_set_id long, item_record_id long")
    t = tables(spark, organizations=ORGS, bib_records=[_bib(1)], item_records=[_item(10, 1), _item(11, 2)])
    got = sorted((r.record_set_id, r.item_record_id, r.owner_name, r.browse_title)
                 for r in items.record_set_items(t, sets, members, [20]).collect())
    assert got == [(1, 10, "Central", "Title 1"), (1, 11, "Central", None)]


def test_item_system_blocks_and_templates(spark):
    blocks = spark.createDataFrame([(10, 1), (10, 2), (11, 1), (12, 1)], "item_record_id long, system_block_id int")
    names = spark.createDataFrame([(1, "Item in transit")], "system_block_id int, block_description string")
    t = tables(spark, organizations=ORGS, shelf_locations=SHELVES,
               item_records=[_item(10, 1), _item(11, 1, assigned_branch_id=21), _item(12, 1)])
    got = sorted((r.item_record_id, r.system_block_id, r.block_description)
                 for r in items.item_system_blocks(t, blocks, names, 20).collect())
    assert got == [(10, 1, "Item in transit"), (10, 2, None), (12, 1, "Item in transit")]
    template = {"item_template_id": 5, "organization_owner_id": 20, "assigned_branch_id": 20, "shelf_location_id": 1, "fine_code_id": 3}
    names = [{"code_type": "fine", "code_id": 3, "name": "Per day "}, {"code_type": "collection", "code_id": 3, "name": "Maps"}]
    t = t.with_tables(item_templates=frame(spark, "item_templates", [template]), code_names=frame(spark, "code_names", names))
    row = reference_data.item_templates(t, 20).first()
    assert (row.fine_code, row.collection) == ("3--Per day", "--")
    assert (row.branch, row.shelf_location) == ("20--Central", "1--Adult Fiction")


def test_loan_limits_and_report_subscriptions(spark):
    limits = spark.createDataFrame([(20, 1, 1, 50, 20), (20, 1, 2, 10, 5), (20, 2, 1, 5, 1), (21, 1, 1, 9, 9)],
                                   "organization_id int, patron_code_id int, material_type_id int, "
                                   "max_items int, max_request_items int")
    materials = spark.createDataFrame([(1, "Book")], "material_type_id int, material_type string")
    t = tables(spark, organizations=ORGS)
    got = [(r.material_type_id, r.material_type, r.max_items, r.organization_name)
           for r in reference_data.loan_limit_list(t, limits, 20, 1, materials).collect()]
    assert got == [(1, "Book", 50, "Central"), (2, None, 10, "Central")]
    # Report-server users and subscriptions made up for the test.
    users = spark.createDataFrame([("DOMAIN\\jsmith",), ("DOMAIN\\akhan",)], "user_name string")
    subs = spark.createDataFrame([("s1", "u1"), ("s2", "u2")], "subscription_id string, owner_id string")
    assert [r.user_name for r in reference_data.report_users(users, "%smith%").collect()] == ["DOMAIN\\jsmith"]
    assert [r.subscription_id for r in reference_data.report_subscriptions(subs, "u2").collect()] == ["s2"]
