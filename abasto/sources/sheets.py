"""Parse raw sheet rows (``file_id``, ``kind``, ``sheet_row``, ``cells``) into typed tables.

Each sheet is parsed using its own header, so reordered or extra columns are supported. Headers
are resolved to cell positions once per sheet and joined to the data rows; a sheet is never
collected in one place. To read another layout, pass an extract with a different ``layout``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from abasto.extracts import EXTRACTS, HEADER_ALIASES, ExtractSpec
from abasto.functions import parsing
from abasto.functions.sqltext import literal
from abasto.operators.casting import cast_columns, count_cast_failures
from abasto.operators.checks import MissingColumnsError
from abasto.operators.lookups import lookup_join

log = logging.getLogger(__name__)

SHEET_KEY = ("file_id", "kind")

_UNKNOWN_KIND = ExtractSpec("", ())


def extract_header_cells(
    sheet_rows: DataFrame, extracts: Sequence[ExtractSpec] = EXTRACTS
) -> DataFrame:
    """Return each non-empty header cell with its 1-based position, raw text and standard name."""
    return (
        _get_header_rows(sheet_rows, extracts)
        .selectExpr(
            *SHEET_KEY, "posexplode(arrays_zip(raw_headers, headers)) AS (index, cell)"
        )
        .selectExpr(
            *SHEET_KEY,
            "index + 1 AS cell_pos",
            "cell.raw_headers AS raw_header",
            "cell.headers AS header",
        )
        .filter("header IS NOT NULL")
    )


def validate_sheets(
    sheet_rows: DataFrame,
    extracts: Sequence[ExtractSpec] = EXTRACTS,
    strict: bool = False,
) -> DataFrame:
    """Return each sheet's ``missing`` required headers, ``accepted`` flag and ``n_rows``.

    Sheets of an unknown kind are always rejected. With ``strict``, the first rejected sheet raises
    ``MissingColumnsError``.
    """
    sheets = sheet_rows.groupBy(*SHEET_KEY).agg(
        expr(f"any_value(IF({_is_header(extracts)}, cells, NULL), true) AS cells"),
        expr(f"count_if({_is_data(extracts)}) AS n_rows"),
    )
    required_headers = _build_case_by_kind(
        extracts, lambda extract: literal(sorted(extract.headers))
    )
    is_known_kind = (
        f"array_contains({literal([extract.name for extract in extracts])}, kind)"
    )
    validation_df = (
        _with_headers(sheets, extracts)
        .withColumn(
            "missing",
            expr(f"array_except({required_headers}, coalesce(headers, array()))"),
        )
        .selectExpr(
            *SHEET_KEY,
            "missing",
            f"{is_known_kind} AND size(missing) = 0 AS accepted",
            "n_rows",
        )
    )
    if strict and (
        sheet := validation_df.filter("NOT accepted").orderBy(*SHEET_KEY).first()
    ):
        reason = (
            f"lacks the headers {sheet.missing}"
            if sheet.missing
            else "is of no known kind"
        )
        raise MissingColumnsError(f"sheet {sheet.file_id} ({sheet.kind}) {reason}")
    return validation_df


def rejected_sheets(
    sheet_rows: DataFrame, extracts: Sequence[ExtractSpec]
) -> DataFrame:
    """Return the sheets of these extracts that fail validation, with their missing headers."""
    validation_df = validate_sheets(_filter_by_kind(sheet_rows, extracts), extracts)
    return validation_df.filter("NOT accepted").drop("accepted")


def parse_typed_rows(sheet_rows: DataFrame, extract: ExtractSpec) -> DataFrame:
    """Parse the extract's accepted sheets into ``file_id``, ``sheet_row`` and typed columns.

    Invalid values become null and the row is kept; :func:`find_cast_failures` reports them.
    """
    extract_rows = _filter_by_kind(sheet_rows, [extract])
    accepted_positions = _resolve_accepted_positions(extract_rows, [extract])
    data_rows = extract_rows.filter(_is_data([extract])).join(
        accepted_positions, list(SHEET_KEY)
    )
    return cast_columns(
        _select_cell_text(data_rows, extract).drop("positions"), extract.types
    )


def parse_rows_with_defaults(
    sheet_rows: DataFrame, extract: ExtractSpec, types: Mapping[str, str]
) -> DataFrame:
    """Parse the columns in ``types`` from all of the extract's sheets, defaulting empty cells.

    Incomplete sheets are allowed: a column is null where its header is missing. Cast failures are
    logged per column.
    """
    fields = {field.name: field for field in extract.fields}
    if unknown_columns := [column for column in types if column not in fields]:
        raise MissingColumnsError(
            f"{extract.name} has no columns {', '.join(unknown_columns)}"
        )
    projection = replace(extract, fields=tuple(fields[column] for column in types))
    extract_rows = _filter_by_kind(sheet_rows, [projection])
    data_rows = lookup_join(
        extract_rows.filter(_is_data([projection])),
        _resolve_column_positions(extract_rows, [projection]),
        *SHEET_KEY,
    )
    text_df = _select_cell_text(data_rows, projection)
    for column, count in count_cast_failures(text_df, types).items():
        log.warning(
            "%d values of %s.%s are no %s", count, extract.name, column, types[column]
        )
    column_exprs = [
        f"IF(positions[{i}] >= 0, {name}, NULL) AS {name}"
        for i, name in enumerate(types)
    ]
    return cast_columns(text_df, types, fill=True).selectExpr(
        "file_id", "sheet_row", *column_exprs
    )


def find_cast_failures(
    sheet_rows: DataFrame, extracts: Sequence[ExtractSpec] = EXTRACTS
) -> DataFrame:
    """Return the cast failure count and first failing value per accepted sheet and column."""

    def build_typed_cells_expr(extract: ExtractSpec) -> str:
        cell_structs = [
            f"""named_struct('column_name', '{field.name}', 'type', '{field.type}',
                             'cell', get(cells, positions[{index}]))"""
            for index, field in enumerate(extract.fields)
            if field.type != "string"
        ]
        return f"array({', '.join(cell_structs)})"

    types = sorted(
        {field.type for extract in extracts for field in extract.fields} - {"string"}
    )
    failure_cases = " ".join(
        f"WHEN '{t}' THEN {parsing.fails_to_parse('cell', t)}" for t in types
    )
    failure_filter = "FILTER (WHERE junk IS NOT NULL)"
    accepted_positions = _resolve_accepted_positions(sheet_rows, extracts)
    return (
        lookup_join(
            sheet_rows.filter(_is_data(extracts)), accepted_positions, *SHEET_KEY
        )
        .selectExpr(
            *SHEET_KEY,
            "sheet_row",
            f"inline({_build_case_by_kind(extracts, build_typed_cells_expr)})",
        )
        .filter("cell <> ''")
        # Pre-aggregate to keep the many valid cells out of the sort that min_by needs for strings.
        .groupBy(
            *SHEET_KEY,
            "column_name",
            expr(f"IF(CASE type {failure_cases} END, cell, NULL) AS junk"),
        )
        .agg(expr("count(*) AS n"), expr("min(sheet_row) AS sheet_row"))
        .groupBy(*SHEET_KEY, "column_name")
        .agg(
            expr("sum(n) AS n_values"),
            expr(f"sum(n) {failure_filter} AS n_failed"),
            expr(f"min(sheet_row) {failure_filter} AS first_row"),
            expr(f"min_by(junk, sheet_row) {failure_filter} AS first_cell"),
        )
        .filter("n_failed > 0")
    )


def with_src_row(typed_df: DataFrame) -> DataFrame:
    """Replace ``file_id`` and ``sheet_row`` with a ``src_row`` that sorts by file, then row."""
    keyed_df = typed_df.selectExpr("struct(file_id, sheet_row) AS src_row", "*")
    return keyed_df.drop("file_id", "sheet_row")


def _build_case_by_kind(
    extracts: Sequence[ExtractSpec], build_expr: Callable[[ExtractSpec], object]
) -> str:
    """Build SQL that selects ``build_expr(extract)`` for the extract matching a row's ``kind``."""
    default_expr = build_expr(_UNKNOWN_KIND)
    branches = [
        f"WHEN {literal(extract.name)} THEN {build_expr(extract)}"
        for extract in extracts
        if build_expr(extract) != default_expr
    ]
    return (
        f"CASE kind {' '.join(branches)} ELSE {default_expr} END"
        if branches
        else str(default_expr)
    )


def _filter_by_kind(
    sheet_rows: DataFrame, extracts: Sequence[ExtractSpec]
) -> DataFrame:
    return sheet_rows.filter(
        f"kind IN ({', '.join(literal(e.name) for e in extracts)})"
    )


def _is_header(extracts: Sequence[ExtractSpec]) -> str:
    return f"sheet_row = {_build_case_by_kind(extracts, lambda extract: extract.layout.header_row)}"


def _is_data(extracts: Sequence[ExtractSpec]) -> str:
    """Build a predicate for rows below the banner and header with text in a non-ignored column."""
    first_row = _build_case_by_kind(
        extracts, lambda extract: extract.layout.first_data_row
    )
    first_cell = _build_case_by_kind(
        extracts, lambda extract: extract.layout.ignored_columns + 1
    )
    return f"sheet_row >= {first_row} AND array_max(slice(cells, {first_cell}, size(cells))) > ''"


def _get_header_rows(
    sheet_rows: DataFrame, extracts: Sequence[ExtractSpec]
) -> DataFrame:
    return _with_headers(sheet_rows.filter(_is_header(extracts)), extracts)


def _with_headers(header_rows: DataFrame, extracts: Sequence[ExtractSpec]) -> DataFrame:
    """Add ``raw_headers``, and ``headers`` with duplicates suffixed and aliases resolved."""
    ignored_count = _build_case_by_kind(
        extracts, lambda extract: extract.layout.ignored_columns
    )
    uses_aliases = _build_case_by_kind(extracts, lambda extract: extract.uses_aliases)
    alias_cases = " ".join(
        f"WHEN {literal(alias)} THEN {literal(name)}"
        for alias, name in HEADER_ALIASES.items()
    )
    raw_expr = f"transform(cells, (cell, i) -> IF(i >= {ignored_count} AND cell <> '', cell, NULL))"
    duplicate_index = "i - size(array_remove(slice(raw_headers, 1, i), raw))"
    suffixed_expr = f"""transform(raw_headers,
        (raw, i) -> IF({duplicate_index} = 0, raw, concat(raw, '.', {duplicate_index})))"""
    standardized_expr = f"""transform({suffixed_expr},
        name -> IF({uses_aliases}, CASE name {alias_cases} ELSE name END, name))"""
    raw_headers_df = header_rows.selectExpr("*", f"{raw_expr} AS raw_headers")
    return raw_headers_df.selectExpr("*", f"{standardized_expr} AS headers")


def _resolve_column_positions(
    sheet_rows: DataFrame, extracts: Sequence[ExtractSpec]
) -> DataFrame:
    """Resolve each field's cell index per sheet: the leftmost match, or -1 if it is missing."""
    required_headers = _build_case_by_kind(
        extracts, lambda extract: literal(extract.headers)
    )
    positions_expr = f"transform({required_headers}, header -> int(array_position(headers, header)) - 1)"
    return _get_header_rows(sheet_rows, extracts).selectExpr(
        *SHEET_KEY, f"{positions_expr} AS positions"
    )


def _resolve_accepted_positions(
    sheet_rows: DataFrame, extracts: Sequence[ExtractSpec]
) -> DataFrame:
    """Resolve column positions for the sheets that have all required headers."""
    # A plain filter would be pushed down and re-evaluate the header expressions for every field.
    accepted_expr = "explode(filter(array(positions), found -> array_min(found) >= 0))"
    return _resolve_column_positions(sheet_rows, extracts).selectExpr(
        *SHEET_KEY, f"{accepted_expr} AS positions"
    )


def _select_cell_text(data_rows: DataFrame, extract: ExtractSpec) -> DataFrame:
    cell_exprs = [
        f"get(cells, positions[{i}]) AS {name}"
        for i, name in enumerate(extract.columns)
    ]
    return data_rows.selectExpr("file_id", "sheet_row", "positions", *cell_exprs)
