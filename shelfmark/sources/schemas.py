"""Declared schemas of the library tables.

Every table is read with its declared schema instead of an inferred one, so a
file with a drifted column type fails loudly at the scan rather than silently
changing a join key.  ``NOT_NULL`` and ``KEYS`` state what the loader checks
before a row reaches the reports.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L, I, S, B, T = LongType(), IntegerType(), StringType(), BooleanType(), TimestampNTZType()
MONEY = DecimalType(19, 4)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "organizations": _schema(
        ("organization_id", I), ("parent_organization_id", I), ("organization_code_id", I),
        ("name", S), ("display_name", S), ("abbreviation", S),
    ),
    "shelf_locations": _schema(
        ("shelf_location_id", I), ("organization_id", I), ("description", S),
    ),
    "bib_records": _schema(
        ("bibliographic_record_id", L), ("record_status_id", I), ("ill_flag", B),
        ("browse_title", S), ("browse_author", S), ("browse_call_no", S),
        ("primary_marc_tom_id", I), ("marc_bib_type", S), ("marc_bib_encoding_level", S),
        ("creator_id", I), ("modifier_id", I), ("creation_date", T), ("modification_date", T),
        ("modified_by_authority_job", B), ("imported_date", T), ("imported_file_name", S),
    ),
    "bib_tags": _schema(
        ("bibliographic_tag_id", L), ("bibliographic_record_id", L), ("tag_number", I),
    ),
    "bib_subfields": _schema(
        ("bibliographic_tag_id", L), ("subfield", S), ("data", S),
    ),
    "item_records": _schema(
        ("item_record_id", L), ("associated_bib_record_id", L), ("barcode", S),
        ("assigned_branch_id", I), ("owning_branch_id", I), ("assigned_collection_id", I),
        ("shelf_location_id", I), ("material_type_id", I), ("statistical_code_id", I),
        ("loan_period_code_id", I), ("fine_code_id", I), ("renewal_limit", I),
        ("record_status_id", I), ("item_status_id", I), ("item_status_date", T),
        ("last_circ_transaction_date", T), ("loaning_org_id", I), ("in_transit_sent_branch_id", I),
        ("free_text_block", S), ("ill_flag", B), ("holdable", B), ("holdable_by_pickup", B),
        ("holdable_by_branch", B), ("holdable_by_library", B), ("loanable_outside_system", B),
        ("creation_date", T), ("price", MONEY), ("call_number", S), ("call_number_prefix", S),
        ("classification_number", S), ("cutter_number", S), ("call_number_suffix", S),
        ("volume_number", S), ("name_of_piece", S),
    ),
    "patrons": _schema(
        ("patron_id", L), ("barcode", S), ("organization_id", I), ("patron_code_id", I),
        ("record_status_id", I), ("lifetime_circ_count", I), ("patron_full_name", S),
        ("patron_first_last_name", S), ("email_address", S), ("phone_voice1", S),
        ("phone_voice2", S), ("phone_voice3", S), ("delivery_option_id", I),
        ("registration_date", T), ("update_date", T), ("expiration_date", T),
        ("addr_check_date", T),
    ),
    "transaction_headers": _schema(
        ("transaction_id", L), ("transaction_type_id", I), ("organization_id", I),
        ("staff_id", I), ("workstation_id", I), ("tran_client_date", T), ("transaction_date", T),
    ),
    "transaction_details": _schema(
        ("transaction_id", L), ("transaction_sub_type_id", I), ("num_value", L), ("date_value", T),
    ),
    "item_checkouts": _schema(
        ("item_record_id", L), ("patron_id", L), ("organization_id", I),
        ("check_out_date", T), ("due_date", T), ("renewals", I),
    ),
    "notification_queue": _schema(
        ("patron_id", L), ("item_record_id", L), ("notification_type_id", I),
        ("delivery_option_id", I), ("reporting_org_id", I), ("creation_date", T),
    ),
    "ill_requests": _schema(
        ("ill_request_id", L), ("patron_id", L), ("item_record_id", L),
        ("primary_marc_tom_id", I), ("ill_status_id", I), ("staff_notes1", S),
        ("creation_date", T), ("sys_hold_request_id", L), ("sys_hold_status_id", I),
        ("patron_agency_code", S), ("patron_home_library", S), ("local", B),
        ("hold_till_date", T),
    ),
    "code_names": _schema(("code_type", S), ("code_id", I), ("name", S)),
    "hold_routing_sequences": _schema(
        ("requester_branch_id", I), ("responder_branch_id", I), ("primary_secondary_flag", I),
        ("sequence", I), ("max_days_in_rtf", I),
    ),
    "item_templates": _schema(
        ("item_template_id", L), ("name", S), ("organization_owner_id", I), ("assigned_branch_id", I),
        ("assigned_collection_id", I), ("shelf_location_id", I), ("material_type_id", I),
        ("loan_period_code_id", I), ("fine_code_id", I), ("statistical_code_id", I), ("renewal_limit", I),
        ("name_of_piece", S), ("call_number_prefix", S), ("classification_number", S), ("cutter_number", S),
        ("call_number_suffix", S), ("copy_number", S), ("loanable_outside_system", B), ("holdable", B),
        ("holdable_by_branch", B),
    ),
    "funds": _schema(
        ("fund_id", L), ("name", S), ("alternative_name", S), ("parent_fund_id", L), ("organization_id", I),
        ("type_id", I),
    ),
}

# Columns that may never be NULL in a loaded table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "organizations": ("organization_id", "organization_code_id", "name"),
    "shelf_locations": ("shelf_location_id", "organization_id"),
    "bib_records": ("bibliographic_record_id", "record_status_id", "ill_flag", "creation_date"),
    "bib_tags": ("bibliographic_tag_id", "bibliographic_record_id", "tag_number"),
    "bib_subfields": ("bibliographic_tag_id",),
    "item_records": (
        "item_record_id", "associated_bib_record_id", "assigned_branch_id", "owning_branch_id",
        "material_type_id", "record_status_id", "item_status_id", "ill_flag", "creation_date",
    ),
    "patrons": ("patron_id", "organization_id", "patron_code_id", "record_status_id", "registration_date"),
    "transaction_headers": (
        "transaction_id", "transaction_type_id", "organization_id", "staff_id", "transaction_date",
    ),
    "transaction_details": ("transaction_id", "transaction_sub_type_id"),
    "item_checkouts": ("item_record_id", "patron_id", "check_out_date", "due_date"),
    "notification_queue": (
        "patron_id", "notification_type_id", "delivery_option_id", "reporting_org_id", "creation_date",
    ),
    "ill_requests": ("ill_request_id", "patron_id", "ill_status_id", "creation_date"),
}

# Primary keys; tables without one keep exact repeated rows.
KEYS: dict[str, tuple[str, ...]] = {
    "organizations": ("organization_id",),
    "shelf_locations": ("shelf_location_id", "organization_id"),
    "bib_records": ("bibliographic_record_id",),
    "bib_tags": ("bibliographic_tag_id",),
    "bib_subfields": (),
    "item_records": ("item_record_id",),
    "patrons": ("patron_id",),
    "transaction_headers": ("transaction_id",),
    "transaction_details": (),
    "item_checkouts": ("item_record_id",),
    "notification_queue": (),
    "ill_requests": ("ill_request_id",),
}

# Tables that the loader validates.
LIBRARY_TABLES: tuple[str, ...] = tuple(NOT_NULL)
