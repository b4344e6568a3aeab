from __future__ import annotations

import re

from abasto.llm import queries
from abasto.llm.line_dedup import drop_common_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_checking_passthrough,
    corpus,
)
from tests.support import sorted_rows, get_physical_plan

FOOTER = "Sign up for our Newsletter to get the best Offers"
ACCENTED = "Écrivez-nous pour recevoir toutes nos Nouvelles"


def test_matches_brute_force_on_edge_case_rows(spark, many_partitions):
    rows = EDGE_CASE_ROWS + [(None, f"{FOOTER}\nkept"), (1, FOOTER), (1, FOOTER)]
    rows += [(2, f"a\n \t{FOOTER.upper()}\r\nb\n"), (3, f"{FOOTER}\n" * 50_000)]
    rows += [(4, f"\v{FOOTER}\f"), (5, f"{FOOTER}\nx\n{FOOTER}"), (0, f" {FOOTER}")]
    rows += [(n, f"{'é' * 40}\n{'é' * 39}\n{ACCENTED}") for n in range(10, 15)]
    rows += [(8, ACCENTED.replace("N", "n")), (9, ACCENTED.lower())]
    rows += [
        (n, "in four documents only, though in five rows") for n in (20, 21, 22, 23, 23)
    ]
    result = collect_checking_passthrough(drop_common_lines(corpus(spark, rows)))
    actual = sorted_rows(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result
    )
    assert actual == sorted_rows(brute_force.line_dedup(rows))
    dropped_counts = {row.doc_id: row.n_dropped for row in result}
    assert [dropped_counts[n] for n in (0, 1, 3, 5, 8, 9, 10, 14, 20)] == [
        0,
        1,
        50_000,
        0,
        1,
        0,
        2,
        0,
        0,
    ]


def test_matches_reference_sql_without_python_udfs(spark, sample):
    result = queries.line_dedup(spark, sample)
    assert_matches_sql(result, sample, "line_dedup")
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
