"""Master-data migration from a second database into the wholesale model.

People come from four source tables (person, e-mail, phone, password) keyed
by ``business_entity_id``; products from product, subcategory and vendor
tables.  The jobs take those source tables as DataFrames, so they run on
whatever extract the caller provides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.keys import assign_consecutive_keys
from ledgerline.sinks import tables as sink
from ledgerline.sinks.commits import TableGroup
from ledgerline.sources.catalog import catalog

DEFAULT_KEY_OFFSET = 3261

# Length limits of the people target's text columns (characters).
PEOPLE_TARGET_LIMITS = {
    "full_name": 50,
    "preferred_name": 101,
    "logon_name": 50,
    "phone_number": 20,
    "fax_number": 20,
    "email_address": 256,
}
PEOPLE_RULE_NAMES = {
    "phone_number_too_long": "phone_too_long",
    "fax_number_too_long": "fax_too_long",
    "email_address_too_long": "email_too_long",
}

# The open end of a validity period, as the source writes it: 12/31/9999 23:59:59.9999.
OPEN_VALID_TO_TEXT = "12/31/9999 23:59:59.9999"
OPEN_VALID_TO_FORMAT = "MM/dd/yyyy HH:mm:ss.SSSS"


def _full_name(first, middle, last, rule: str) -> F.Column:
    if rule == "as_written":
        # First, a space, the middle name (a space when missing) and the last name, unspaced.
        return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(middle, F.lit(" ")), F.coalesce(last, F.lit("")))
    return F.concat_ws(" ", first, middle, last)


def migrate_people(
    spark: SparkSession,
    person: DataFrame,
    email: DataFrame,
    phone: DataFrame,
    password: DataFrame,
    key_offset: int = DEFAULT_KEY_OFFSET,
    as_of=None,
    full_name_rule: str = "as_written",
    password_column: str = "password_salt",
    password_bytes: int | None = 30,
) -> DataFrame:
    """People rows in the target shape from the second database's person tables.

    Inputs (all keyed by ``business_entity_id``): ``person`` with
    first/middle/last names, ``email`` with ``email_address``, ``phone`` with
    ``phone_number`` and ``password`` with ``password_salt`` and
    ``password_hash``.  The four are inner-joined on the key, so a person
    with two phones yields two rows.  New ``person_id`` keys are consecutive
    above ``key_offset`` in order of (business_entity_id, email, phone,
    password), a total order, so keys do not depend on how the data is
    split.  ``hashed_password`` is the first ``password_bytes`` bytes (None: all) of
    ``password_column`` (by default the salt column).  ``as_of`` stamps
    ``valid_from``; ``full_name_rule='spaced'`` joins names with single
    spaces instead of the default rule (first name, a space, the middle name
    or a space, then the last name).
    """
    joined = (
        person.select("business_entity_id", "first_name", "middle_name", "last_name")
        .join(email.select("business_entity_id", "email_address"), "business_entity_id")
        .join(phone.select("business_entity_id", "phone_number"), "business_entity_id")
        .join(password.select("business_entity_id", F.col(password_column).alias("secret")), "business_entity_id")
    )
    keyed = assign_consecutive_keys(
        joined, ["business_entity_id", "email_address", "phone_number", "secret"], key_offset, key="person_id"
    )
    stamp = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    null_s = F.lit(None).cast("string")
    secret = F.encode("secret", "UTF-8")
    return keyed.select(
        F.col("person_id").cast("bigint"),
        _full_name(F.col("first_name"), F.col("middle_name"), F.col("last_name"), full_name_rule).alias("full_name"),
        F.col("first_name").alias("preferred_name"),
        F.lit(True).alias("is_permitted_to_logon"),
        F.col("email_address").alias("logon_name"),
        F.lit(True).alias("is_external_logon_provider"),
        (secret if password_bytes is None else F.substring(secret, 1, password_bytes)).alias("hashed_password"),
        F.lit(True).alias("is_system_user"),
        F.lit(False).alias("is_employee"),
        F.lit(False).alias("is_salesperson"),
        null_s.alias("user_preferences"),
        "phone_number",
        null_s.alias("fax_number"),
        "email_address",
        F.lit(None).cast("binary").alias("photo"),
        null_s.alias("custom_fields"),
        null_s.alias("other_languages"),
        F.lit(1).cast("bigint").alias("last_edited_by"),
        stamp.alias("valid_from"),
        F.to_timestamp_ntz(F.lit(OPEN_VALID_TO_TEXT), F.lit(OPEN_VALID_TO_FORMAT)).alias("valid_to"),
    )


def people_violations(df: DataFrame) -> DataFrame:
    """(person_id, rule) for every row breaking the people target's key, not-null or length rules."""
    out = sink.constraint_violations(
        df,
        key=["person_id"],
        not_null=["full_name", "preferred_name"],
        max_lengths={c: n for c, n in PEOPLE_TARGET_LIMITS.items() if c in df.columns},
        id_column="person_id",
    )
    mapping = F.create_map(*[F.lit(x) for kv in PEOPLE_RULE_NAMES.items() for x in kv])
    return out.select(
        F.col("id").cast("bigint").alias("person_id"), F.coalesce(mapping[F.col("rule")], F.col("rule")).alias("rule")
    ).distinct()


def people_target_validation(spark: SparkSession, source) -> DataFrame:
    """Every violation of the people target's rules in the people table; empty means the load may go ahead."""
    cat = catalog(spark, source)
    return people_violations(cat.table("people"))


def load_people(df: DataFrame, target: str) -> None:
    """Append migrated people to ``target`` only when no row breaks a rule (otherwise raise)."""
    bad = people_violations(df).limit(5).collect()
    if bad:
        raise sink.ConstraintViolation(f"people rows break the target's rules, e.g. {[tuple(r) for r in bad]}")
    sink.append(df, target)


def migrate_legacy_people(spark: SparkSession, source, as_of: str = "2016-05-31 00:00:00") -> DataFrame:
    """People rows from ``legacy_persons`` and ``legacy_contacts``, with whole passwords.

    A person without a password, an e-mail or a phone row is left out; one with two of a kind has a row for each.
    """
    cat = catalog(spark, source)
    persons = cat.table("legacy_persons").filter("password_salt is not null")
    contacts = cat.table("legacy_contacts")
    email, phone = (
        contacts.filter(F.col("contact_kind") == kind).select("business_entity_id", F.col("contact_value").alias(name))
        for kind, name in (("email", "email_address"), ("phone", "phone_number"))
    )
    return migrate_people(spark, persons, email, phone, persons, as_of=as_of, password_bytes=None)


def load_migrated_people(spark: SparkSession, source, target: str | None = None, as_of: str = "2016-05-31 00:00:00") -> DataFrame:
    """Load the second database's people into the checked people table at ``target`` and return it as read back.

    All rows of :func:`migrate_legacy_people` are checked first.  If any breaks a rule, nothing is loaded and
    ``<target>/violations`` lists what stood in the way; otherwise the rows become the table's content in one step, so
    a rerun repeats nothing.
    """
    target = target or sink.work_location(spark, "load_migrated_people")
    people = migrate_legacy_people(spark, source, as_of).checkpoint()
    violations = people_violations(people).checkpoint()
    if violations.isEmpty():
        sink.write_load(people, f"{target}/people", replace=True)
    else:
        sink.write_load(violations, f"{target}/violations", replace=True)
    return sink.read_loads(spark, f"{target}/people", people.schema)


def person_key_assignment(spark: SparkSession, source, offset: int = DEFAULT_KEY_OFFSET) -> DataFrame:
    """Each person's new key: ``offset`` + position of ``person_id`` in ascending order."""
    cat = catalog(spark, source)
    people = cat.table("people").select("person_id")
    return assign_consecutive_keys(people, ["person_id"], offset, key="new_person_id")


def migrate_products(spark: SparkSession, product: DataFrame, subcategory: DataFrame, vendor: DataFrame) -> DataFrame:
    """One stock-item row per product and vendor, with the vendor's last cost as unit price.

    Products without a subcategory or a vendor are left out (inner joins).
    Inputs: ``product`` (product_id, name, color, list_price, size,
    modified_date, product_subcategory_id), ``subcategory``
    (product_subcategory_id) and ``vendor`` (product_id, business_entity_id,
    last_receipt_cost).
    """
    return _products_with_vendors(product, subcategory, vendor).drop("product_id")


def _products_with_vendors(product: DataFrame, subcategory: DataFrame, vendor: DataFrame) -> DataFrame:
    """Stock-item fields of every product with a subcategory, once for each vendor, beside the old ``product_id``."""
    return (
        product.join(subcategory.select("product_subcategory_id").distinct(), "product_subcategory_id")
        .join(vendor.select("product_id", "business_entity_id", "last_receipt_cost"), "product_id")
        .select(
            "product_id",
            F.col("name").alias("stock_item_name"),
            F.col("color").alias("color"),
            F.col("last_receipt_cost").alias("unit_price"),
            F.col("list_price").alias("recommended_retail_price"),
            F.col("size").alias("size"),
            F.col("modified_date").alias("valid_from"),
            F.col("product_subcategory_id").alias("stock_group_id"),
            F.col("business_entity_id").alias("supplier_id"),
        )
    )


#: Tables that a product load changes together: the stock items it makes and the products it leaves out.
PRODUCT_TARGET = {
    "stock_items": "stock_item_id bigint, stock_item_name string, color string, unit_price decimal(18,2), "
    "recommended_retail_price decimal(18,2), size string, valid_from timestamp_ntz, stock_group_id bigint, supplier_id bigint",
    "left_out": "product_id bigint, reason string",
}


def load_migrated_products(
    spark: SparkSession, product: DataFrame, subcategory: DataFrame, vendor: DataFrame, key_offset: int, target: str | None = None
) -> DataFrame:
    """Load the products of :func:`migrate_products` under new keys and return the stock items as read back.

    Keys follow ``key_offset`` in order of (old product, vendor).  Products that give no stock item are listed in
    ``left_out``: ``no_subcategory``, or ``no_vendor`` if only that is missing.  Both tables of :data:`PRODUCT_TARGET`
    become the whole content of the group at ``target`` in one commit, so a stopped load shows nothing and a rerun
    repeats nothing.
    """
    group = TableGroup(spark, target or sink.work_location(spark, "load_migrated_products"), PRODUCT_TARGET)
    items = assign_consecutive_keys(_products_with_vendors(product, subcategory, vendor), ["product_id", "supplier_id"], key_offset, key="stock_item_id")
    known = subcategory.select("product_subcategory_id", F.lit(True).alias("has_subcategory")).distinct()
    sold = vendor.select("product_id", F.lit(True).alias("has_vendor")).distinct()
    reason = F.when(F.col("has_subcategory").isNull(), "no_subcategory").when(F.col("has_vendor").isNull(), "no_vendor")
    left_out = product.join(known, "product_subcategory_id", "left").join(sold, "product_id", "left").select("product_id", reason.alias("reason"))
    group.commit({"stock_items": items, "left_out": left_out.filter("reason is not null")}, replace=True)
    return group.read("stock_items")


def open_valid_to() -> dt.datetime:
    """The open end of validity as Spark stores it (microsecond precision)."""
    return dt.datetime(9999, 12, 31, 23, 59, 59, 999900)
