"""Customer history: call-centre requests and related cases.

Requests are grouped by the raw customer code. Cases are grouped by account key, so codes that
differ only in leading zeros or a card suffix share one history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casedesk.functions import is_true
from casedesk.functions.names import account_key, customer_key
from casedesk.functions.text import title_label
from casedesk.functions.times import is_unset
from casedesk.operators.lookups import join_skewed
from casedesk.operators.ranked_text import label_counts, label_lines, label_pages
from casedesk.operators.skew import find_hot_keys, join_salted
from casedesk.plans.cases import is_open, is_uncancelled, with_process
from casedesk.sources.desk import Desk

REQUEST_LINE_SEPARATOR = "\n\n"
CASE_LINE_SEPARATOR = "\n"

PAGE_ENTRIES = 20

# Row weight for hot key detection: keys with many rows also have long lists, so their joined rows
# are much larger.
LIST_ROW_WEIGHT = 100


def request_items(desk: Desk) -> DataFrame:
    """Return call-centre requests as items keyed by `customer_code` and labelled by reason."""
    return desk.crm_requests.dropna(subset=["customer_code", "reason"]).select(
        "customer_code",
        title_label("reason").alias("label"),
        col("request_id").alias("item_id"),
        is_true(is_unset("closed_at") & is_unset("sla_exit_at")).alias("is_open"),
    )


def case_items(desk: Desk) -> DataFrame:
    """Return uncancelled cases as items keyed by `account_key` and labelled by process."""
    cases = desk.cases.filter(is_uncancelled() & col("customer_code").isNotNull())
    return with_process(desk, cases, title_label("process_name").alias("label")).select(
        account_key("customer_code").alias("account_key"),
        "label",
        col("case_id").alias("item_id"),
        is_true(is_unset("closed_at")).alias("is_open"),
    )


def select_case_customers(cases: DataFrame) -> DataFrame:
    """Select `customer_code` and `account_key` for cases with a non-null customer code."""
    cases_with_code = cases.filter(col("customer_code").isNotNull())
    return cases_with_code.select(
        "customer_code", account_key("customer_code").alias("account_key")
    )


def current_customers(desk: Desk) -> DataFrame:
    """Return the distinct customers with an open case, along with their account keys."""
    cases = desk.cases.filter(is_open() & col("customer_code").isNotNull())
    keys = cases.select(customer_key("customer_code").alias("customer_key")).distinct()
    return keys.withColumn("account_key", account_key("customer_key"))


def crm_reason_counts(desk: Desk) -> DataFrame:
    """Return ranked request counts by reason for each customer."""
    return label_counts(request_items(desk), "customer_code")


def crm_request_lines(desk: Desk) -> DataFrame:
    """List each customer's request ids by reason, marking open requests."""
    return label_lines(
        request_items(desk), "customer_code", REQUEST_LINE_SEPARATOR
    ).drop("outline")


def crm_request_pages(desk: Desk, page_size: int = PAGE_ENTRIES) -> DataFrame:
    """Paginate the entries of `crm_request_lines` to keep row size bounded."""
    return label_pages(
        request_items(desk), "customer_code", REQUEST_LINE_SEPARATOR, page_size
    )


def customer_case_links(desk: Desk) -> DataFrame:
    """Join each current customer to every uncancelled case on their account.

    Equal customer keys imply equal account keys, so one equi-join covers matches on either key.
    """
    cases = case_items(desk).dropDuplicates(["item_id"])
    links = join_skewed(
        cases,
        current_customers(desk),
        "account_key",
        "inner",
        source=desk.cases,
        spread_by=["item_id"],
        census=desk.cases.select(account_key("customer_code").alias("account_key")),
    )
    return links.select(
        "customer_key",
        col("item_id").alias("case_id"),
        col("label").alias("process_label"),
        "is_open",
    )


def case_history_counts(desk: Desk) -> DataFrame:
    """Return ranked case counts by process for each current customer."""
    return _join_to_current_customers(
        desk, label_counts(case_items(desk), "account_key")
    )


def case_history_lines(desk: Desk) -> DataFrame:
    """List each current customer's case ids by process, marking open cases."""
    customers = current_customers(desk)
    lines = label_lines(case_items(desk), "account_key", CASE_LINE_SEPARATOR, customers)
    return _join_to_current_customers(desk, lines.drop("outline"))


def case_history_pages(desk: Desk, page_size: int = PAGE_ENTRIES) -> DataFrame:
    """Paginate the entries of `case_history_lines` to keep row size bounded."""
    return history_pages(desk, current_customers(desk), page_size)


def history_pages(desk: Desk, customers: DataFrame, page_size: int) -> DataFrame:
    """Return paginated case ids for the given distinct (`customer_key`, `account_key`) rows."""
    items = filter_items_by_key(case_items(desk), customers, "account_key")
    pages = label_pages(items, "account_key", CASE_LINE_SEPARATOR, page_size)
    hot_keys = find_hot_keys(case_items(desk), "account_key")
    return join_salted(
        pages, customers, "account_key", "inner", hot_keys, ["page"]
    ).select("customer_key", "page", "body")


def filter_items_by_key(
    items: DataFrame, filter_keys: DataFrame, key: str
) -> DataFrame:
    """Return the items whose key appears in `filter_keys`."""
    keys = filter_keys.select(key).distinct()
    return join_salted(
        items, keys, key, "inner", find_hot_keys(items, key), ["item_id"]
    )


def with_lists(
    df: DataFrame,
    lists: DataFrame,
    key: str,
    how: str,
    salt_col: str,
    key_source: DataFrame,
) -> DataFrame:
    """Add text lists to `df` with a salted join. Their size is unbounded, so avoid a broadcast."""
    hot_keys = find_hot_keys(key_source, key, LIST_ROW_WEIGHT)
    return join_salted(df, lists, key, how, hot_keys, [salt_col], widening=True)


def _join_to_current_customers(desk: Desk, accounts: DataFrame) -> DataFrame:
    """Join the text computed once per account to each of that account's current customers."""
    customers = current_customers(desk)
    joined = with_lists(
        customers, accounts, "account_key", "inner", "customer_key", customers
    )
    return joined.drop("account_key")
