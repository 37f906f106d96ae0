"""Declared schemas of the source extracts, change feeds, outbox tables and responses.

Every read goes through one of these schemas, so a file whose types drift fails at the
scan instead of producing silently different values downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)


ACCOUNTS = T.StructType([
    T.StructField("CT_Num", T.StringType()),
    T.StructField("CT_Intitule", T.StringType()),
    T.StructField("CT_Contact", T.StringType()),
    T.StructField("CT_EMail", T.StringType()),
    T.StructField("CT_Telephone", T.StringType()),
    T.StructField("CT_Adresse", T.StringType()),
    T.StructField("CT_Complement", T.StringType()),
    T.StructField("N_CatTarif", T.IntegerType()),
    T.StructField("CT_Encours", MONEY),
    T.StructField("CT_Qualite", T.StringType()),
    T.StructField("CT_Commentaire", T.StringType()),
    T.StructField("CT_Sommeil", T.IntegerType()),
])

DOC_HEADERS = T.StructType([
    T.StructField("DO_Piece", T.StringType()),
    T.StructField("DO_Tiers", T.StringType()),
    T.StructField("DO_Ref", T.StringType()),
    T.StructField("DO_Type", T.IntegerType()),
    T.StructField("DO_Date", T.DateType()),
    T.StructField("DO_TotalTTC", MONEY),
    T.StructField("cbCreateur", T.StringType()),
])

LEDGER_ENTRIES = T.StructType([
    T.StructField("EC_No", T.LongType()),
    T.StructField("EC_Piece", T.StringType()),
    T.StructField("CT_Num", T.StringType()),
    T.StructField("EC_Echeance", T.DateType()),
    T.StructField("EC_Montant", MONEY),
    T.StructField("EC_StatusRegle", T.IntegerType()),
    T.StructField("EC_MontantRegle", MONEY),
    T.StructField("EC_DateRegle", T.DateType()),
    T.StructField("EC_Reference", T.StringType()),
    T.StructField("N_Reglement", T.IntegerType()),
])

CHANGE_COLUMNS = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("change_ts", T.TimestampNTZType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("change_op", T.StringType()),
])


def _with_change_columns(source: T.StructType) -> T.StructType:
    return T.StructType(list(CHANGE_COLUMNS.fields) + list(source.fields))


ACCOUNT_CHANGES = _with_change_columns(ACCOUNTS)
DOC_HEADER_CHANGES = _with_change_columns(DOC_HEADERS)
ENTRY_CHANGES = _with_change_columns(LEDGER_ENTRIES)

CUSTOMER_COLUMNS = T.StructType([
    T.StructField("sage_id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("contact_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("payment_delay", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("credit_limit", MONEY),
    T.StructField("max_days_overdue", T.IntegerType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

INVOICE_COLUMNS = T.StructType([
    T.StructField("sage_id", T.StringType()),
    T.StructField("invoice_number", T.StringType()),
    T.StructField("customer_sage_id", T.StringType()),
    T.StructField("reference", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("notes", T.StringType()),
    T.StructField("created_by", T.StringType()),
])

DUE_DATE_COLUMNS = T.StructType([
    T.StructField("invoice_sage_id", T.StringType()),
    T.StructField("customer_sage_id", T.StringType()),
    T.StructField("sage_ecriture_id", T.LongType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("status_regle", T.IntegerType()),
    T.StructField("montant_regle", MONEY),
    T.StructField("date_regle", T.DateType()),
    T.StructField("reference", T.StringType()),
])

DELIVERY_STATE = [
    T.StructField("synced", T.BooleanType()),
    T.StructField("sync_date", T.TimestampNTZType()),
]


def _staged(business: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("id", T.LongType())] + list(business.fields) + DELIVERY_STATE)


OUTBOX_CUSTOMERS = _staged(CUSTOMER_COLUMNS)
OUTBOX_INVOICES = _staged(INVOICE_COLUMNS)
OUTBOX_DUE_DATES = _staged(DUE_DATE_COLUMNS)

RECEIVER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CYCLE_STEPS = T.StructType([
    T.StructField("step_id", T.LongType()),
    T.StructField("cycle_id", T.LongType()),
    T.StructField("step", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("customers_pending", T.IntegerType()),
    T.StructField("invoices_pending", T.IntegerType()),
    T.StructField("due_dates_pending", T.IntegerType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("sent_keys", T.ArrayType(T.StringType())),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "doc_headers": DOC_HEADERS,
    "ledger_entries": LEDGER_ENTRIES,
    "account_changes": ACCOUNT_CHANGES,
    "doc_header_changes": DOC_HEADER_CHANGES,
    "entry_changes": ENTRY_CHANGES,
    "outbox_customers": OUTBOX_CUSTOMERS,
    "outbox_invoices": OUTBOX_INVOICES,
    "outbox_due_dates": OUTBOX_DUE_DATES,
    "receiver_responses": RECEIVER_RESPONSES,
    "cycle_steps": CYCLE_STEPS,
}

DUE_DATE_ITEM = T.StructType([
    T.StructField("due_date", T.StringType()),
    T.StructField("amount", MONEY),
])
DUE_DATE_LIST = T.ArrayType(DUE_DATE_ITEM, containsNull=False)


@dataclass(frozen=True)
class Entity:
    """One outbox table: its staged name, business key and the source it is fed from.

    ``not_null`` and ``max_length`` are the staging table's column rules: a row that
    breaks one could not be written to the receiving database, so it is quarantined
    (change feeds) or fails the load (backfill).
    """

    name: str
    table: str
    key: str
    business: T.StructType
    source_table: str
    changes_table: str
    source_key: str
    feed_name: str
    not_null: tuple[str, ...]
    max_length: tuple[tuple[str, int], ...]
    accepted_statuses: tuple[str, ...] = ()
    endpoint: str = ""

    @property
    def staged_schema(self) -> T.StructType:
        return TABLE_SCHEMAS[self.table]

    @property
    def business_columns(self) -> list[str]:
        return self.business.fieldNames()

    @property
    def staged_columns(self) -> list[str]:
        return self.staged_schema.fieldNames()


# Length limits of the staging DDL, in characters: varchar(50), varchar(255), varchar(100), varchar(3).
CUSTOMERS = Entity(
    name="customers",
    table="outbox_customers",
    key="sage_id",
    business=CUSTOMER_COLUMNS,
    source_table="accounts",
    changes_table="account_changes",
    source_key="CT_Num",
    feed_name="accounts",
    not_null=("sage_id",),
    max_length=(("sage_id", 50), ("code", 50), ("company_name", 255), ("contact_name", 255),
                ("email", 255), ("phone", 50), ("currency", 3), ("risk_level", 50)),
    accepted_statuses=("created", "updated"),
    endpoint="/sync/customers",
)

INVOICES = Entity(
    name="invoices",
    table="outbox_invoices",
    key="sage_id",
    business=INVOICE_COLUMNS,
    source_table="doc_headers",
    changes_table="doc_header_changes",
    source_key="DO_Piece",
    feed_name="documents",
    not_null=("sage_id", "invoice_number", "customer_sage_id", "invoice_date", "total_amount"),
    max_length=(("sage_id", 50), ("invoice_number", 50), ("customer_sage_id", 50),
                ("reference", 100), ("type", 50), ("currency", 3), ("created_by", 100)),
    accepted_statuses=("created", "updated", "partially_updated"),
    endpoint="/sync/invoices",
)

DUE_DATES = Entity(
    name="due_dates",
    table="outbox_due_dates",
    key="sage_ecriture_id",
    business=DUE_DATE_COLUMNS,
    source_table="ledger_entries",
    changes_table="entry_changes",
    source_key="EC_No",
    feed_name="entries",
    not_null=("invoice_sage_id", "customer_sage_id", "sage_ecriture_id", "due_date", "amount"),
    max_length=(("invoice_sage_id", 50), ("customer_sage_id", 50), ("reference", 100)),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (CUSTOMERS, INVOICES, DUE_DATES)}
OUTBOX_TABLES = (CUSTOMERS.table, INVOICES.table, DUE_DATES.table)
