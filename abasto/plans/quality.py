"""Data quality checks on the extracts: code variants, duplicate keys, gaps and inconsistencies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, isnotnull, last

from abasto.extracts import IDLE_STOCK, KEYED_EXTRACTS, ExtractSpec
from abasto.functions import codes
from abasto.functions.measures import RATE_COLUMNS, total
from abasto.functions.sqltext import literal
from abasto.operators import checks
from abasto.operators.lookups import lookup_join, union_all
from abasto.plans import prepare, pricing
from abasto.plans.stock import build_free_stock_lookup

Tables = Mapping[str, DataFrame]


def count_code_spellings(tables: Tables) -> DataFrame:
    """Return each raw material or work order code with its normalized form and row count."""
    raw_codes = union_all(
        table.selectExpr(
            _table_name_expr(name),
            f"'{column}' AS column_name",
            f"{column} AS raw_code",
        )
        for name, table in tables.items()
        for column in prepare.CODE_COLUMNS
        if column in table.columns
    )
    code_counts = (
        raw_codes.dropna().groupBy(raw_codes.columns).agg(expr("count(*) AS n_rows"))
    )
    normalized_code = codes.normalize_code("raw_code").alias("code")
    return code_counts.select(*raw_codes.columns, normalized_code, "n_rows")


def get_published_keys(tables: Tables) -> DataFrame:
    """Return ``req_key`` and ``po_key`` for each row of requisitions, order lines or postings."""
    combined_df = union_all(
        prepare.with_published_keys(prepare.normalize_codes(table)).selectExpr(
            _table_name_expr(name), "*"
        )
        for name, table in tables.items()
    )
    key_columns = [key for key in ("req_key", "po_key") if key in combined_df.columns]
    return combined_df.select("table_name", "src_row", *key_columns)


def lookup_guards(tables: Tables, strict: bool = False) -> DataFrame:
    """Check key uniqueness and count surplus rows for each keyed extract in ``tables``.

    Rows with a null key count as surplus but do not fail the check. With ``strict``, a failed check
    raises ``DuplicateKeyError``.
    """
    extracts = [extract for extract in KEYED_EXTRACTS if extract.name in tables]
    keys = union_all(
        _get_rows_to_check(extract, tables[extract.name]).selectExpr(
            _table_name_expr(extract.name),
            f"IF({_has_key_expr(extract)}, {_key_values_expr(extract)}, NULL) AS key",
        )
        for extract in extracts
    )
    key_counts = keys.groupBy("table_name", "key").agg(expr("count(*) AS n"))
    table_names = literal([extract.name for extract in extracts])
    placeholder_rows = keys.sparkSession.sql(
        f"SELECT explode({table_names}) AS table_name, 0L AS n"
    )
    check_results = (
        union_all([key_counts, placeholder_rows])
        .groupBy("table_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(IF(key IS NULL, n, 0)) AS n_missing"),
            expr("count(key) AS n_keys"),
            expr("count_if(key IS NOT NULL AND n > 1) AS n_repeated"),
        )
        .selectExpr("*", "n_rows - n_keys AS surplus", "n_repeated = 0 AS passed")
    )
    if strict:
        require_key_checks_passed(
            {row.table_name: row.asDict() for row in check_results.collect()}
        )
    return check_results


def format_key_check_failures(check_results: Mapping[str, Mapping]) -> list[str]:
    """Return one message per failure in :func:`lookup_guards` rows keyed by table name."""
    return [
        f"{extract.name} has {result['n_repeated']} repeated keys ({', '.join(extract.key)})"
        for extract in KEYED_EXTRACTS
        if (result := check_results.get(extract.name)) and not result["passed"]
    ]


def require_key_checks_passed(check_results: Mapping[str, Mapping]) -> None:
    """Raise ``DuplicateKeyError`` if any check failed, listing each failing table and its key."""
    if failures := format_key_check_failures(check_results):
        raise checks.DuplicateKeyError("; ".join(failures))


def report_duplicate_keys(tables: Tables) -> DataFrame:
    """Return duplicate keys. A key with a single version has only harmless exact duplicates."""

    def find_duplicates(extract: ExtractSpec) -> DataFrame:
        keyed_df = prepare.normalize_codes(tables[extract.name]).filter(
            _has_key_expr(extract)
        )
        duplicates = checks.find_duplicate_keys(keyed_df, extract.key)
        key_values = f"{_key_values_expr(extract)} AS key_values"
        return duplicates.selectExpr(
            _table_name_expr(extract.name), key_values, "*"
        ).drop(*extract.key)

    return union_all(
        find_duplicates(extract) for extract in KEYED_EXTRACTS if extract.name in tables
    )


def compute_lookup_coverage(requisitions: DataFrame, lookups: Tables) -> DataFrame:
    """Count the lines with a null key, no match, one match or several, for each lookup table.

    Both sides are counted per key and the counts multiplied, so the join fan-out is measured
    without running the join.
    """
    lines = prepare.requisition_lines(requisitions)
    lookups_by_key: dict[str, dict[str, DataFrame]] = {}
    for name, table in lookups.items():
        if "po_no" in table.columns:
            lookups_by_key.setdefault("order_ref", {})[name] = prepare.normalize_keys(
                table
            )
        else:
            lookups_by_key.setdefault("material", {})[name] = prepare.normalize_codes(
                table
            )
    match_counts = [
        _count_matches_per_key(lines, key, tables)
        for key, tables in lookups_by_key.items()
    ]
    placeholder_rows = requisitions.sparkSession.sql(
        f"SELECT explode({literal(list(lookups))}) AS table_name, 0L AS lines, 0L AS matches"
    )
    return (
        union_all([*match_counts, placeholder_rows])
        .groupBy("table_name")
        .agg(
            expr("sum(lines) AS n_lines"),
            expr("sum(IF(key IS NULL, lines, 0)) AS n_null_key"),
            expr("sum(IF(key IS NOT NULL AND matches = 0, lines, 0)) AS n_unmatched"),
            expr("sum(IF(matches = 1, lines, 0)) AS n_single"),
            expr("sum(IF(matches > 1, lines, 0)) AS n_multiple"),
            expr("max(matches) AS max_matches"),
            expr("sum(lines * greatest(matches, 1)) AS n_rows_joined"),
        )
    )


def find_orphan_order_keys(
    requisitions: DataFrame, po_lines: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return order line keys missing from at least one of the three purchasing extracts."""
    tables = {
        "requisitions": requisitions.withColumnRenamed("req_po_item", "po_item"),
        "po_lines": po_lines,
        "postings": postings,
    }
    order_keys = union_all(
        df.selectExpr(_table_name_expr(name), *prepare.ORDER_KEY)
        for name, df in tables.items()
    )
    return (
        prepare.normalize_codes(order_keys.filter("po_no IS NOT NULL"))
        .groupBy(*prepare.ORDER_KEY)
        .agg(*(expr(f"count_if(table_name = '{name}') AS n_{name}") for name in tables))
        .filter("least(n_requisitions, n_po_lines, n_postings) = 0")
    )


def find_missing_rates(po_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return months with orders but no usable exchange rate, each with the last valid rate."""
    month_key = ["currency", "po_year", "po_month"]
    rates = (
        pricing.get_monthly_rates(fx_rates)
        .withColumnsRenamed(
            {column: currency for currency, column in RATE_COLUMNS.items()}
        )
        .unpivot(["po_year", "po_month"], list(RATE_COLUMNS), "currency", "rate")
        .filter("rate <> 0")
    )
    orders = (
        pricing.with_order_month(prepare.order_lines(po_lines))
        .filter(col("currency").isin(*RATE_COLUMNS) & isnotnull("po_date"))
        .select(*month_key, "net_price")
    )
    monthly_totals = (
        union_all([orders, rates])
        .groupBy(*month_key)
        .agg(
            expr("count_if(rate IS NULL) AS n_lines"),
            total("net_price").alias("net_price"),
            expr("max(rate) AS rate"),
        )
    )
    # There is one row per currency and month, so the window partitions stay small.
    running_window = Window.partitionBy("currency").orderBy("po_year", "po_month")
    valid_rate = expr("IF(rate IS NULL, NULL, struct(po_year, po_month, rate))")
    return (
        monthly_totals.withColumn(
            "earlier", last(valid_rate, ignorenulls=True).over(running_window)
        )
        .filter("rate IS NULL")
        .selectExpr(
            *month_key,
            "n_lines",
            "net_price",
            "earlier.po_year AS earlier_year",
            "earlier.po_month AS earlier_month",
            "earlier.rate AS earlier_rate",
        )
    )


def reconcile_stock(idle_stock: DataFrame, stock: DataFrame) -> DataFrame:
    """Return materials whose quantity on the manual idle list does not match the stock extract."""
    idle_quantities = prepare.deduplicate_by_code(idle_stock, "material").select(
        "material", "stock_qty"
    )
    return (
        lookup_join(idle_quantities, build_free_stock_lookup(stock), "material")
        .selectExpr(
            "*",
            "stock_qty - free_qty AS difference",
            """CASE
                WHEN free_qty IS NULL THEN 'not_in_stock'
                WHEN stock_qty IS NULL THEN 'no_quantity'
                WHEN stock_qty <> free_qty THEN 'differs'
            END AS finding""",
        )
        .filter("finding IS NOT NULL")
    )


def _table_name_expr(table_name: str) -> str:
    return f"{literal(table_name)} AS table_name"


def _count_matches_per_key(lines: DataFrame, key: str, lookups: Tables) -> DataFrame:
    """Count ``lines`` and ``matches`` for each lookup table and each join key value in the lines."""
    combined_df = union_all(
        [
            lines.select(key),
            *(
                table.selectExpr(key, _table_name_expr(name))
                for name, table in lookups.items()
            ),
        ]
    )
    count_exprs = (
        f"{literal(name)}, count({key}) FILTER (WHERE table_name = {literal(name)})"
        for name in lookups
    )
    return (
        combined_df.groupBy(key)
        .agg(
            expr("count_if(table_name IS NULL) AS lines"),
            expr(f"map({', '.join(count_exprs)}) AS counts"),
        )
        .filter("lines > 0")
        .selectExpr(
            f"{key} AS key", "lines", "explode(counts) AS (table_name, matches)"
        )
    )


def _get_rows_to_check(extract: ExtractSpec, table: DataFrame) -> DataFrame:
    normalized_df = prepare.normalize_codes(table)
    # Exact duplicates are always dropped from the idle list before use, so ignore them here.
    return (
        normalized_df.selectExpr(*extract.columns).distinct()
        if extract is IDLE_STOCK
        else normalized_df
    )


def _has_key_expr(extract: ExtractSpec) -> str:
    required_columns = [
        column for column in extract.key if column not in extract.optional_key_parts
    ]
    return (
        " AND ".join(f"{column} IS NOT NULL" for column in required_columns) or "true"
    )


def _key_values_expr(extract: ExtractSpec) -> str:
    return f"array({', '.join(f'string({column})' for column in extract.key)})"
