"""Tests for code normalization, cell parsing and business rules, using hand-computed results."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from abasto.functions import codes, measures, parsing, rules
from abasto.functions.sqltext import literal, quoted
from abasto.functions.write_down import STANDARD_POLICY, WriteDownPolicy
from tests.support import create_df


def assert_expression_results(spark, expression, schema, cases):
    """Check ``expression`` against each case: the input values followed by the expected result."""
    results = (
        create_df(spark, schema, [case[:-1] for case in cases])
        .select(expression)
        .collect()
    )
    assert [(*case[:-1], row[0]) for case, row in zip(cases, results)] == list(cases)


def test_literals_and_identifiers_round_trip_through_sql(spark):
    values = ["it's \\ \n ${x}", 7, Decimal("0.25"), date(2024, 2, 29), ["a", "b'"]]
    row = (
        spark.range(1)
        .selectExpr(*map(literal, values), f"1 AS {quoted('a.`b')}")
        .first()
    )
    assert list(row[:-1]) == values
    assert row["a.`b"] == 1
    with pytest.raises(TypeError):
        literal(0.1)


def test_normalize_code_returns_canonical_form(spark):
    changed = [
        ("000123", "123"),
        ("123.00", "123"),
        ("000", "0"),
        ("0.0", "0"),
        ("0" + "9" * 40, "9" * 40),
    ]
    missing = [("", None), ("nan", None), (None, None)]
    unchanged = [
        (code, code)
        for code in ("100", "A-001", "12.5", "0123 ", "012.", "01\n", "NaN", "0٧")
    ]
    assert_expression_results(
        spark,
        codes.normalize_code("code"),
        "code string",
        changed + missing + unchanged,
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("00019.A ", max_size=6), min_size=50, max_size=50))
def test_normalize_code_is_idempotent(spark, raw_codes):
    raw_df = create_df(spark, "raw string", zip(raw_codes))
    normalized_df = raw_df.withColumn("once", codes.normalize_code("raw"))
    for row in normalized_df.withColumn(
        "twice", codes.normalize_code("once")
    ).collect():
        assert row.once == row.twice


def test_non_numeric_work_order_codes_become_null(spark):
    cases = [
        ("0041.0", "41"),
        ("Unknown", None),
        ("CC-4410", None),
        ("41 ", None),
        (None, None),
    ]
    assert_expression_results(
        spark, codes.numeric_code_or_null("code"), "code string", cases
    )


def test_composite_keys_do_not_collide(spark):
    lines = [
        (1, "12", 310),
        (1, "123", 10),
        (1, None, 10),
        (1, "10", None),
        (1, "10/", None),
        (None, "1", 1),
    ]
    lines_df = create_df(spark, "po_no bigint, material string, po_item int", lines)
    hash_keys, join_keys = zip(
        *lines_df.select(codes.po_key(), codes.order_ref()).collect()
    )
    assert hash_keys[2] == hashlib.sha256(b'["1",null,"10"]').hexdigest()
    assert len(set(hash_keys)) == len(set(join_keys)) == len(lines)
    assert hash_keys[-1] is join_keys[-1] is None


@pytest.mark.parametrize(
    ("data_type", "valid", "junk"),
    [
        (
            "bigint",
            {
                "1": 1,
                " 12.7 ": 12,
                "-12.7": -12,
                "4.500012345E9": 4500012345,
                "+.5": 0,
                "5.": 5,
                "0." + "9" * 30: 0,
                "9223372036854775807": 2**63 - 1,
                "1E-999999999": 0,
            },
            [
                "Unknown",
                "nan",
                "1,250.00",
                "9223372036854775808",
                "1E999999999",
                "1\t",
                "٣",
                "1d",
                ".",
            ],
        ),
        ("int", {"2147483647.9": 2**31 - 1, "1e2": 100}, ["2147483648", "3E9"]),
        (
            "int",
            {
                f".{'9' * 20}": 0,
                f"0.{'9' * 20}E0": 0,
                "0E50": 0,
                f"-.{'0' * 60}129e+62": -12,
            },
            ["1e", "e1"],
        ),
        ("decimal(18,3)", {"0E50": 0, "-0.0e+999": 0}, []),
        (
            "decimal(18,2)",
            {
                "2.005": Decimal("2.01"),
                "-2.005": Decimal("-2.01"),
                "1.5e1": 15,
                "1E-9999": 0,
            },
            ["1E16", "Infinity", "NaN", "0x10", ""],
        ),
        (
            "date",
            {
                " 2023-05-01 ": date(2023, 5, 1),
                "2020-02-29 23:59:59": date(2020, 2, 29),
            },
            [
                "2023-02-30",
                "2023-5-1",
                "2023",
                "00.00.0000",
                "0000-01-01",
                "2023-05-01 24:00:00",
            ],
        ),
        (
            "timestamp_ntz",
            {
                "2023-09-03": datetime(2023, 9, 3),
                "2023-05-01 10:02:03": datetime(2023, 5, 1, 10, 2, 3),
            },
            ["2023-05-01T10:02:03", "2023-05-01 10:02"],
        ),
        ("string", {" nan ": " nan "}, [""]),
    ],
)
def test_parsing_casts_valid_text_and_returns_null_otherwise(
    spark, data_type, valid, junk
):
    cases = [*valid.items(), *((text, None) for text in [*junk, None])]
    assert_expression_results(
        spark, expr(parsing.parsed("cell", data_type)), "cell string", cases
    )


def test_unsupported_cell_type_raises():
    with pytest.raises(ValueError, match="binary"):
        parsing.parsed("cell", "binary")


def test_requisition_deletion_flag_accepts_string_or_boolean(spark):
    string_cases = [("tRue", "SOLPED BORRADA"), ("true ", ""), ("X", ""), (None, "")]
    assert_expression_results(
        spark, rules.req_deleted(), "req_deletion_flag string", string_cases
    )
    boolean_cases = [(True, "SOLPED BORRADA"), (False, "")]
    assert_expression_results(
        spark, rules.req_deleted(), "req_deletion_flag boolean", boolean_cases
    )


def test_delivery_status(spark):
    cases = [(None, "PENDIENTE"), (3, "PENDIENTE"), (0, "CONCLUIDO"), (-1, "CONCLUIDO")]
    assert_expression_results(spark, rules.delivery_status(), "open_qty int", cases)


def test_accounting_status(spark):
    cases = [
        (None, "2023-01-01", "SIN OC"),
        (1, None, "CON OC NO CONTAB"),
        (1, "2023-01-01", "CONTABILIZADO"),
    ]
    assert_expression_results(
        spark, rules.accounting_status(), "po_no int, posting_date date", cases
    )


def test_pending_approver_follows_approval_chain(spark):
    schema = "release_strategy int, release_state string, delivery_status string"
    cases = [
        (0, None, "PENDIENTE", "COMPRADOR"),
        (0, "X", "PENDIENTE", "JEFE LOGÍSTICA"),
        (1, "X", "CONCLUIDO", "GERENTE ADM"),
        (1, "XX", "PENDIENTE", None),
        (2, "x", "PENDIENTE", None),
        (2, "XX", "PENDIENTE", "GERENTE GENERAL"),
        (3, "X", "PENDIENTE", "SIN OC"),
        (None, None, "CONCLUIDO", ""),
    ]
    assert_expression_results(spark, rules.pending_approver(), schema, cases)
    custom_chain_expr = rules.pending_approver({3: ["BUYER", "O'NEIL"]})
    assert_expression_results(
        spark, custom_chain_expr, schema, [(3, "X", "PENDIENTE", "O'NEIL")]
    )


def test_commitment(spark):
    schema = (
        "line_type string, req_deleted string, po_deleted string, delivery_status string, "
        "open_qty int, has_posting boolean, free_qty int"
    )
    cases = [
        ("SERVICIO", "", "", "PENDIENTE", None, None, None, "SERV. POR FINALIZAR"),
        ("SERVICIO", "SOLPED BORRADA", "", "PENDIENTE", 1, True, None, ""),
        ("COMPRA", "", "", "PENDIENTE", 2, True, None, "COMPRA POR LLEGAR"),
        ("COMPRA", "", "", "PENDIENTE", 2, None, 5, ""),
        ("COMPRA", "", "", "CONCLUIDO", 0, None, 5, "COMPRA POR RETIRAR"),
        ("COMPRA", "", "OC.BORRADA", "CONCLUIDO", 0, True, 5, ""),
        ("COMPRA", "", "", "CONCLUIDO", -1, True, 5, ""),
    ]
    assert_expression_results(spark, rules.commitment(), schema, cases)


def test_delays_are_computed_only_for_open_lines(spark):
    as_of = date(2023, 1, 31)
    open_status = "COMPRA POR LLEGAR"
    creation_cases = [
        (open_status, "2023-01-01", "2023-01-11", 10),
        (open_status, "2023-01-01", None, 30),
        ("COMPRA POR RETIRAR", "2023-01-01", "2023-01-11", None),
    ]
    schema = "commitment string, req_date date, po_date date"
    assert_expression_results(
        spark, rules.po_creation_days(as_of), schema, creation_cases
    )
    approval_cases = [
        (open_status, "SIN OC", "2023-01-11", "2023-01-14", 3),
        (open_status, "SIN OC", "2023-01-11", None, 20),
        (open_status, "JEFE LOGÍSTICA", "2023-01-11", "2023-01-10", -1),
        (open_status, "JEFE LOGÍSTICA", "2023-01-11", None, None),
        (open_status, "GERENTE ADM", "2023-01-11", "2023-01-14", None),
        ("", "SIN OC", "2023-01-11", "2023-01-14", None),
    ]
    schema = (
        "commitment string, pending_approver string, po_date date, approval_date date"
    )
    assert_expression_results(spark, rules.approval_days(as_of), schema, approval_cases)


def test_elapsed_days_round_down_and_ignore_daylight_saving(spark):
    start = "2023-09-02 12:00:00"
    cases = [
        (start, "2023-09-02 11:59:59.999999", -1),
        (start, "2023-09-03 11:59:59", 0),
        (start, "2023-09-03 12:00:00", 1),
        (start, None, None),
    ]
    assert_expression_results(
        spark,
        measures.elapsed_days("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        cases,
    )


def test_usd_conversion_rounds_half_away_from_zero(spark):
    cases = [
        ("0.05", 2, Decimal("0.03")),
        ("-0.05", 2, Decimal("-0.03")),
        (370, "3.7", 100),
        (1, 0, None),
    ]
    schema = "price decimal(18,2), fx_rate decimal(18,6)"
    assert_expression_results(spark, measures.convert_to_usd("price"), schema, cases)


def test_write_down_tiers(spark):
    schema = "idle_days int, stock_value decimal(18,2), declared_type string"
    amount_by_idle_days = {
        None: 0,
        -3: 0,
        179: 0,
        180: 50,
        360: 50,
        361: 60,
        720: 60,
        721: 100,
    }
    cases = [
        (days, 100, "NO CRITICO", amount)
        for days, amount in amount_by_idle_days.items()
    ]
    cases += [
        (400, 100, "CRITICO", None),
        (400, 100, None, None),
        (400, None, "NO CRITICO", None),
    ]
    assert_expression_results(spark, STANDARD_POLICY.deduction(), schema, cases)

    custom_policy = WriteDownPolicy(((30, "0.125"),))
    assert_expression_results(
        spark,
        custom_policy.deduction(),
        schema,
        [(30, "0.01", "NO CRITICO", Decimal("0.00125"))],
    )
    assert_expression_results(
        spark, custom_policy.age_band(), "idle_days int", [(29, "<30"), (30, ">29")]
    )


@pytest.mark.parametrize("tiers", [(), ((360, "1"), (180, "0.5")), ((180, "50"),)])
def test_invalid_write_down_tiers_raise(tiers):
    with pytest.raises(ValueError):
        WriteDownPolicy(tiers)
